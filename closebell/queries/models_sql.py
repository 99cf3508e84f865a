"""DuckDB reference SQL for the model queries that do not require a trained model."""

from closebell.queries.marts_sql import DAILY_SIGNALS, INVESTMENT_SIGNALS

_FEATURES = ("sma_5", "sma_20", "volume_surge_ratio", "rolling_volatility_20d")
_IS_COMPLETE = f"{' + '.join(_FEATURES)} IS NOT NULL"


def _z_scores_sql(fit_condition: str) -> str:
    window_clause = f"FILTER ({fit_condition}) OVER ()"
    return ", ".join(
        f"""coalesce(({name} - avg({name}) {window_clause}) / nullif(stddev_samp({name}) {window_clause}, 0), 0)
            AS z_{name}"""
        for name in _FEATURES
    )


LABELLED_SNAPSHOTS = f"""
SELECT *, lead(daily_change_pct) OVER (
        PARTITION BY stock_symbol ORDER BY trade_date, fact_id, sector_id) AS target,
    CASE WHEN trade_date >= DATE '2026-04-07' THEN 'test'
        WHEN target IS NOT NULL THEN 'train' ELSE 'unused' END AS split
FROM ({INVESTMENT_SIGNALS}) QUALIFY {_IS_COMPLETE}"""

LABELLED_DAYS = f"""
SELECT *, lead(daily_change_pct) OVER history AS target,
    lead(trade_date) OVER history AS target_date,
    CASE WHEN trade_date >= DATE '2026-04-07' THEN 'test'
        WHEN target IS NOT NULL AND target_date < DATE '2026-04-07' THEN 'train'
        ELSE 'unused' END AS split
FROM ({DAILY_SIGNALS})
WINDOW history AS (PARTITION BY stock_symbol ORDER BY trade_date) QUALIFY {_IS_COMPLETE}"""

PREPARE_TRAINING_SETS = f"""
SELECT fact_id, sector_id, stock_symbol, trade_date, target, {_z_scores_sql("true")}, split
FROM ({LABELLED_SNAPSHOTS})"""

LEAK_FREE_TRAINING_SETS = f"""
SELECT stock_symbol, trade_date, target, target_date, {_z_scores_sql("split = 'train'")}, split
FROM ({LABELLED_DAYS})"""

FEATURE_STATISTICS = f"""
WITH readings AS MATERIALIZED (
    SELECT feature, split, reading, target::DOUBLE AS target
    FROM ({LABELLED_SNAPSHOTS}) UNPIVOT (reading FOR feature IN ({", ".join(_FEATURES)})))
SELECT feature, split, count(*) AS row_count, avg(reading) AS mean_value,
    stddev_samp(reading) AS stddev_value, min(reading) AS min_value, max(reading) AS max_value,
    nullif(corr(reading, target), 'NaN') AS target_correlation
FROM (FROM readings WHERE split != 'unused'
    UNION ALL SELECT * REPLACE ('all' AS split) FROM readings)
GROUP BY feature, split"""

FEATURE_DRIFT = f"""
WITH readings AS MATERIALIZED (
    SELECT feature, date_trunc('month', trade_date)::DATE AS month_start, split, reading
    FROM ({LABELLED_DAYS}) UNPIVOT (reading FOR feature IN ({", ".join(_FEATURES)}))),
norms AS (
    SELECT feature, avg(reading) AS mean, nullif(stddev_samp(reading), 0) AS spread,
        min(reading) AS lowest, max(reading) AS highest
    FROM readings WHERE split = 'train' GROUP BY feature)
SELECT feature, month_start, count(*) AS value_count, (avg(reading) - mean) / spread AS mean_shift,
    stddev_samp(reading) / spread AS spread_ratio,
    avg((reading NOT BETWEEN lowest AND highest)::INTEGER) AS outside_share
FROM readings LEFT JOIN norms USING (feature) GROUP BY feature, month_start, mean, spread"""
