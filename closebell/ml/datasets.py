"""Label mart rows with the next return and split them into train and test sets by date."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from closebell.functions.sql import day_literal, concat_matching_names, with_sql
from closebell.marts import features as metrics
from closebell.marts.daily import DAILY_WINDOW, DAILY_KEYS
from closebell.marts.signals import MART_KEYS, trade_signals
from closebell.marts.staging import stage_indices, stage_prices

# The model's input features and the first day of the test period.
FEATURES = ("sma_5", "sma_20", "volume_surge_ratio", "rolling_volatility_20d")
CUTOFF = date(2026, 4, 7)

IS_TRAIN = "split = 'train'"
IS_TEST = "split = 'test'"


def drop_incomplete_rows(
    df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Drop rows where any feature is null or NaN."""
    return df.filter(
        " AND ".join(f"{name} IS NOT NULL AND NOT isnan({name})" for name in features)
    )


def label_snapshots(
    mart: DataFrame, features: Sequence[str] = FEATURES, cutoff: date = CUTOFF
) -> DataFrame:
    """Return complete mart rows with ``target`` (the stock's next-row return) and ``split``.

    The next row may be a later snapshot of the same day, and a stock's last training row
    takes its label from the test period. ``label_daily_rows`` avoids both kinds of leakage.
    """
    return drop_incomplete_rows(with_labels(mart, cutoff), features)


def with_labels(mart: DataFrame, cutoff: date = CUTOFF) -> DataFrame:
    """Add ``target`` and ``split`` to all mart rows, including those with missing features."""
    labelled = metrics.JOINED_SERIES.with_window(mart, _target_columns, after=1)
    return _with_split(labelled, cutoff, label_known_on="trade_date")


def find_incomplete_rows(
    mart: DataFrame, features: Sequence[str] = FEATURES, cutoff: date = CUTOFF
) -> DataFrame:
    """Return incomplete mart rows with their labels and the names of their null and NaN features.

    Missing features are identified first, so that labelling need not shuffle the feature columns.
    """
    missing_features = {
        "null_features": concat_matching_names(
            {name: f"{name} IS NULL" for name in features}
        ),
        "nan_features": concat_matching_names(
            {name: f"isnan({name})" for name in features}
        ),
    }
    labelled = with_labels(with_sql(mart, **missing_features), cutoff)
    incomplete = labelled.filter("coalesce(null_features, nan_features) IS NOT NULL")
    return incomplete.select(
        *MART_KEYS, *DAILY_KEYS, *missing_features, "target", "split"
    )


def label_prices(
    prices: DataFrame,
    stocks: DataFrame,
    indices: DataFrame,
    features: Sequence[str] = FEATURES,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Build labelled snapshots from warehouse tables, using one window for labels and features."""
    windowed = metrics.join_with_window_columns(
        stage_prices(prices),
        stocks,
        stage_indices(indices),
        lambda series: metrics.rolling_columns(series) | _target_columns(series),
        after=1,
    )
    labelled = trade_signals(metrics.with_ratios(windowed), "target")
    return _with_split(
        drop_incomplete_rows(labelled, features), cutoff, label_known_on="trade_date"
    )


def label_daily_rows(
    daily: DataFrame, features: Sequence[str] = FEATURES, cutoff: date = CUTOFF
) -> DataFrame:
    """Return complete daily rows with ``target``, ``target_date`` and a leakage-free ``split``."""
    labelled = with_sql(
        daily,
        target=f"lead(daily_change_pct) {DAILY_WINDOW}",
        target_date=f"lead(trade_date) {DAILY_WINDOW}",
    )
    return _with_split(
        drop_incomplete_rows(labelled, features), cutoff, label_known_on="target_date"
    )


def select_z_scores(
    scaled: DataFrame, columns: Sequence[str], features: Sequence[str] = FEATURES
) -> DataFrame:
    """Select ``columns``, each standardized feature as ``z_NAME``, and ``split``."""
    z_score_exprs = [f"_z[{index}] AS z_{name}" for index, name in enumerate(features)]
    unpacked = scaled.withColumn("_z", vector_to_array("features"))
    return unpacked.selectExpr(*columns, *z_score_exprs, "split")


def _target_columns(series: WindowSpec) -> dict[str, Column]:
    return {"target": F.lead("daily_change_pct").over(series)}


def _with_split(df: DataFrame, cutoff: date, label_known_on: str) -> DataFrame:
    """Add the ``split`` column. Test rows need no label, so that the latest day can be scored."""
    split = f"""CASE WHEN trade_date >= {day_literal(cutoff)} THEN 'test'
        WHEN target IS NOT NULL AND {label_known_on} < {day_literal(cutoff)} THEN 'train'
        ELSE 'unused' END"""
    return with_sql(df, split=split)
