"""Point-in-time macro rates for each trade date, avoiding look-ahead bias."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.functions.sql import (
    day_literal,
    is_finite,
    is_in_literals,
    safe_divide,
    summarize,
    with_sql,
)
from closebell.marts.daily import DAILY_WINDOW, DAILY_KEYS, get_closing_prices
from closebell.marts.signals import IS_STRONG

RATES = ("usd", "interest")
REGIME_DAYS = 30
MAX_BROADCAST_DAYS = 100_000


class RateCalendar:
    """Daily point-in-time lookup table for each ``NAME_rate`` series.

    An observation is available from the later of its observation and publication dates. Each day
    uses the latest available revision of the most recent available observation. Placeholder values
    that are not finite and positive are ignored. The calendar has one row per day regardless of
    the number of observations or stocks. It is broadcast to avoid shuffling the other side of the
    join, unless outlier dates make it span centuries.
    """

    def __init__(self, observations: DataFrame, rates: Sequence[str] = RATES):
        series_filter = is_in_literals("series", (f"'{name}_rate'" for name in rates))
        valid = with_sql(
            observations.filter(
                f"{series_filter} AND rate > 0 AND {is_finite('rate')}"
            ),
            known_from="greatest(obs_date, date(published_at))",
            observation="struct(obs_date, published_at, obs_id, rate)",
        )
        min_date, max_date = valid.selectExpr(
            "min(known_from)", "max(known_from)"
        ).first()
        self._is_small = not max_date or (max_date - min_date).days < MAX_BROADCAST_DAYS
        self._last_day = day_literal(max_date) if max_date else "CAST(NULL AS date)"
        window = "OVER (PARTITION BY series ORDER BY known_from)"
        periods = with_sql(
            summarize(valid, ["series", "known_from"], newest="max(observation)"),
            known=f"max(newest) {window}",
            known_to=f"coalesce(date_sub(lead(known_from) {window}, 1), {self._last_day})",
        )
        self._days = summarize(
            with_sql(periods, _day="explode(sequence(known_from, known_to))"),
            ["_day"],
            **{
                f"{name}_{field}": f"max(known.{field}) FILTER (WHERE series = '{name}_rate')"
                for name in rates
                for field in ("rate", "obs_date")
            },
        )

    def attach(self, df: DataFrame, lag_days: int = 0, prefix: str = "") -> DataFrame:
        """Add ``NAME_rate`` and ``NAME_obs_date`` as of ``lag_days`` before each trade date."""
        days = self._days.toDF(
            "_day", *(prefix + name for name in self._days.columns[1:])
        )
        asof_date = f"least(date_sub(trade_date, {lag_days}), {self._last_day})"
        calendar = F.broadcast(days) if self._is_small else days
        return with_sql(df, _day=asof_date).join(calendar, "_day", "left").drop("_day")


def with_rate_history(df: DataFrame, observations: DataFrame) -> DataFrame:
    """Add rates as of each trade date, plus ``earlier_*`` rates lagged by ``REGIME_DAYS``."""
    calendar = RateCalendar(observations)
    return calendar.attach(calendar.attach(df), REGIME_DAYS, "earlier_")


def join_signals_with_rates(daily: DataFrame, observations: DataFrame) -> DataFrame:
    """Join each daily signal to the USD and interest rates as of its trade date."""
    return RateCalendar(observations).attach(
        daily.select(*DAILY_KEYS, "algorithmic_signal")
    )


def filter_signals_by_rate_regime(
    daily: DataFrame, observations: DataFrame
) -> DataFrame:
    """Return strong signals, excluding buys when both rates rise and sells when both fall."""
    trend = " + ".join(f"sign({name}_rate - earlier_{name}_rate)" for name in RATES)
    regime = f"""CASE WHEN {trend} IS NULL THEN 'unknown' WHEN {trend} = 2 THEN 'tightening'
        WHEN {trend} = -2 THEN 'easing' ELSE 'mixed' END"""
    df = with_sql(
        with_rate_history(daily.filter(IS_STRONG), observations), macro_regime=regime
    )
    adverse_regime = "IF(algorithmic_signal = 'STRONG_BUY', 'tightening', 'easing')"
    return df.filter(f"macro_regime != {adverse_regime}").select(
        *DAILY_KEYS, "algorithmic_signal", "usd_rate", "interest_rate", "macro_regime"
    )


def convert_to_usd(prices: DataFrame, observations: DataFrame) -> DataFrame:
    """Convert closes and turnover to USD and add the growth factor since the previous close."""
    closes = RateCalendar(observations, ["usd"]).attach(get_closing_prices(prices))
    converted = closes.selectExpr(
        *DAILY_KEYS,
        "usd_rate",
        f"{safe_divide('last_price', 'usd_rate')} AS price_usd",
        f"{safe_divide('trade_turnover', 'usd_rate')} AS turnover_usd",
    )
    return with_sql(
        converted, growth_usd=safe_divide("price_usd", f"lag(price_usd) {DAILY_WINDOW}")
    )
