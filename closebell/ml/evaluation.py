"""Model evaluation: error metrics, feature importances and feature statistics."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.functions.sql import safe_divide, summarize, with_sql
from closebell.ml.datasets import FEATURES
from closebell.ml.model import Forecaster
from closebell.operators.ranking import top_n_per_group


def rmse(forecast: str = "prediction") -> str:
    """Return a SQL expression for the RMSE over labelled rows; null if there are none."""
    return f"sqrt(avg(pow({forecast} - double(target), 2)))"


def mean_target(df: DataFrame) -> float | None:
    """Return the mean target, the constant forecast that minimizes squared error."""
    return df.selectExpr("avg(double(target))").first()[0]


def errors_by_segment(forecasts: DataFrame, baseline: float | None) -> DataFrame:
    """Compute model and constant-baseline RMSE per market cap segment and for 'ALL'.

    A ``baseline`` of None means there were no training rows, so both errors are null.
    """
    segmented = forecasts.selectExpr(
        "explode(array(market_cap_segment, 'ALL')) AS market_cap_segment",
        "target",
        "prediction",
    )
    # A placeholder without a prediction keeps the 'ALL' group present when the test set is empty.
    placeholder = segmented.sparkSession.sql("SELECT 'ALL' AS market_cap_segment")
    segmented = segmented.unionByName(placeholder, allowMissingColumns=True)
    return summarize(
        segmented.withColumn("baseline", F.lit(baseline).cast("double")),
        ["market_cap_segment"],
        test_rows="count(prediction)",
        labelled_rows="count(target)",
        baseline_rmse=rmse("baseline"),
        rmse=rmse("IF(baseline IS NULL, NULL, prediction)"),
    )


def compute_masking_importances(forecaster: Forecaster, test: DataFrame) -> DataFrame:
    """Rank features by the RMSE increase when each is replaced with its mean, in one pass."""
    features = forecaster.features
    trees = forecaster.trees
    scaled = forecaster.scaling.transform(
        test.filter("target IS NOT NULL").select("target", *features)
    )
    exploded = trees.transform(scaled).select(
        "target",
        F.col("prediction").alias("base"),
        vector_to_array("features").alias("scores"),
        F.posexplode(F.lit(features)).alias("place", "feature"),
    )
    masked = array_to_vector(
        F.expr("transform(scores, (score, i) -> IF(i = place, 0D, score))")
    )
    errors = summarize(
        trees.transform(exploded.withColumn("features", masked)),
        ["feature"],
        labelled_rows="count(*)",
        base_rmse=rmse("base"),
        masked_rmse=rmse(),
        importance=f"{rmse()} - {rmse('base')}",
    )
    order = ["importance DESC", "feature"]
    return top_n_per_group(
        errors, ["labelled_rows"], order, len(features), "importance_rank"
    )


def describe_features(
    labelled: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute each feature's summary statistics and target correlation, per split and for 'all'."""
    unpivoted = with_sql(labelled, target="double(target)").unpivot(
        ["split", "target"], list(features), "feature", "value"
    )
    splits = with_sql(unpivoted, split="explode(array(split, 'all'))").filter(
        "split != 'unused'"
    )
    label_filter = "FILTER (WHERE target IS NOT NULL)"
    both_vary = f"min(target) < max(target) AND min(value) {label_filter} < max(value) {label_filter}"
    stddev_product = f"stddev_pop(target) * stddev_pop(value) {label_filter}"
    correlation = safe_divide("covar_pop(value, target)", stddev_product)
    return summarize(
        splits,
        ["feature", "split"],
        row_count="count(*)",
        mean_value="avg(value)",
        stddev_value="stddev_samp(value)",
        min_value="min(value)",
        max_value="max(value)",
        target_correlation=f"IF({both_vary}, {correlation}, NULL)",
    )
