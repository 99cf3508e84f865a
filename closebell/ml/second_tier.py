"""A meta-labelling model that uses macro features to decide which forecasts to act on.

The first tier predicts a stock's direction. The second, a logistic regression, estimates the
probability that this direction is correct, given the forecast's magnitude and whether recent
changes in the USD rate and the interest rate agree with it. It is trained on months held out
from the first tier, because in-sample predictions overstate accuracy.
"""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from closebell.analytics.macro import with_rate_history
from closebell.functions.sql import day_literal, with_sql
from closebell.ml.model import TreeSettings, fit_forecaster, fit_scaling
from closebell.ml.registry import ModelRegistry
from closebell.sources.workspace import materialize

FIRST_TIER = "first_tier"
SECOND_TIER = "second_tier"
SECOND_TIER_START = date(2026, 1, 1)

# Use rate changes, since rate levels drift out of the range seen in training. Missing
# changes are imputed as zero.
META_FEATURES = {
    "direction": "sign(prediction)",
    "strength": "log1p(abs(prediction))",
    "usd_with_trade": "sign(prediction) * coalesce(ln(usd_rate) - ln(earlier_usd_rate), 0)",
    "interest_with_trade": "sign(prediction) * coalesce(interest_rate - earlier_interest_rate, 0)",
}


def train_tiers(
    train: DataFrame,
    observations: DataFrame,
    registry: ModelRegistry,
    second_tier_start: date = SECOND_TIER_START,
    settings: TreeSettings = TreeSettings(),
) -> None:
    """Train and save both tiers: the first before ``second_tier_start``, the second from it on."""
    start = day_literal(second_tier_start)
    first_tier_train = train.filter(f"target_date < {start}")
    first_tier = fit_forecaster(
        first_tier_train, fit_scaling(first_tier_train), settings
    )
    holdout_forecasts = first_tier.forecast(
        train.filter(f"trade_date >= {start} AND target != 0")
    )
    examples = _with_meta_features(holdout_forecasts, observations).selectExpr(
        *META_FEATURES, "double(prediction * target > 0) AS label"
    )
    registry.save(FIRST_TIER, first_tier)
    registry.save_pipeline(SECOND_TIER, _fit_meta_model(materialize(examples)))


def predict_tiered_signals(
    daily: DataFrame,
    observations: DataFrame,
    registry: ModelRegistry,
    min_confidence: float = 0.55,
) -> DataFrame:
    """Signal 'BUY' or 'SELL' for non-zero forecasts that meet ``min_confidence``, else 'HOLD'."""
    forecasts = _with_meta_features(
        registry.load(FIRST_TIER).forecast(daily), observations
    )
    scored = registry.load_pipeline(SECOND_TIER).transform(forecasts)
    return scored.withColumn(
        "confidence", vector_to_array("probability")[1]
    ).selectExpr(
        "stock_symbol",
        "trade_date",
        "algorithmic_signal",
        "usd_rate",
        "interest_rate",
        "prediction",
        "confidence",
        f"""CASE WHEN confidence < {min_confidence} OR prediction = 0 THEN 'HOLD'
            WHEN prediction > 0 THEN 'BUY' ELSE 'SELL' END AS trade_signal""",
    )


def _with_meta_features(forecasts: DataFrame, observations: DataFrame) -> DataFrame:
    return with_sql(with_rate_history(forecasts, observations), **META_FEATURES)


def _fit_meta_model(examples: DataFrame) -> PipelineModel:
    """Fit the logistic regression, adding one all-zero example per class as a 50/50 prior."""
    zero_features = [f"0D AS {name}" for name in META_FEATURES]
    class_labels = examples.sparkSession.range(2, numPartitions=1)
    prior = class_labels.selectExpr(*zero_features, "double(id) AS label")
    stages = [
        VectorAssembler(inputCols=list(META_FEATURES), outputCol="features"),
        LogisticRegression(regParam=0.01, predictionCol="is_likely_right"),
    ]
    return Pipeline(stages=stages).fit(examples.unionByName(prior))
