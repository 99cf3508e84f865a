"""Monitor forecast accuracy and feature drift to detect when the model needs retraining."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.functions.sql import safe_divide, summarize, with_sql
from closebell.ml.datasets import FEATURES, IS_TRAIN
from closebell.ml.evaluation import rmse
from closebell.sources.workspace import materialize


def accuracy_by_day(forecasts: DataFrame) -> DataFrame:
    """Compute daily forecast accuracy alongside a zero-return baseline.

    ``hit_rate`` is the directional accuracy among stocks with a non-zero return.
    ``long_short_return`` is the mean return of predicted gainers minus losers, in percent.
    """
    returns = with_sql(forecasts, move="double(target)")
    return summarize(
        returns,
        ["trade_date"],
        forecasts="count(*)",
        outcomes="count(move)",
        rmse=rmse(),
        no_change_rmse=rmse("0"),
        hit_rate=safe_divide("count_if(prediction * move > 0)", "count_if(move != 0)"),
        long_short_return="""avg(move) FILTER (WHERE prediction > 0)
            - avg(move) FILTER (WHERE prediction < 0)""",
    )


def drift_by_month(
    labelled: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Measure monthly feature drift from the training set used to fit the scaler and trees.

    ``mean_shift`` is in training set standard deviations. Trees cannot extrapolate, so
    ``outside_share`` reports the fraction of values outside the training range.
    """
    monthly = labelled.selectExpr(
        "trunc(trade_date, 'month') AS month_start", "split", *features
    )
    unpivoted = materialize(monthly).unpivot(
        ["month_start", "split"], None, "feature", "value"
    )
    train_stats = summarize(
        unpivoted.filter(IS_TRAIN),
        ["feature"],
        mean="avg(value)",
        spread="stddev_samp(value)",
        lowest="min(value)",
        highest="max(value)",
    )
    # The statistics have one row per feature, so they are safe to broadcast.
    joined = unpivoted.join(F.broadcast(train_stats), "feature", "left")
    return summarize(
        with_sql(joined, score=safe_divide("value - mean", "spread")),
        ["feature", "month_start"],
        value_count="count(*)",
        mean_shift="avg(score)",
        spread_ratio="stddev_samp(score)",
        outside_share="avg(int(value < lowest OR value > highest))",
    )
