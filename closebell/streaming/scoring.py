"""Streaming inference on mart rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from closebell.ml.registry import RETURN_MODEL, ModelRegistry
from closebell.plans.forecast import predict_after_cutoff
from closebell.schemas import PREDICTIONS
from closebell.streaming.runner import StreamConfig


def score_stream(
    mart_rows: DataFrame,
    registry: ModelRegistry,
    output_path: str,
    config: StreamConfig,
    cutoff: date,
    model_name: str = RETURN_MODEL,
) -> StreamingQuery:
    """Append forecasts for rows dated after the cutoff to a Parquet sink, exactly once.

    The model is loaded when the stream starts and is not reloaded until the stream restarts.
    """
    forecasts = predict_after_cutoff(mart_rows, registry.load(model_name), cutoff)
    return config.writer(forecasts).format("parquet").start(output_path)


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """Read the forecasts from the batches committed by ``score_stream``."""
    return spark.read.schema(PREDICTIONS).parquet(path)
