"""ML jobs: prepare training sets, train, and score. Each reads the previous job's output."""

import logging
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.functions.sql import day_literal
from closebell.marts.daily import DAILY_KEYS
from closebell.marts.signals import MART_KEYS
from closebell.ml import datasets
from closebell.ml.cells import build_weighted_cells
from closebell.ml.datasets import CUTOFF, FEATURES, IS_TEST, IS_TRAIN
from closebell.ml.evaluation import rmse
from closebell.ml.model import (
    Forecaster,
    TreeSettings,
    get_feature_names,
    fit_forecaster,
    fit_scaling,
    fit_trees,
)
from closebell.ml.registry import RETURN_MODEL, ModelRegistry
from closebell.session import run_concurrently, map_concurrently
from closebell.sources.database import Database
from closebell.sources.tables import Table
from closebell.sources.workspace import materialize

log = logging.getLogger(__name__)


class TrainingSets:
    """All labelled rows, the train set and the test set, with raw and scaled feature vectors.

    ``skipped`` lists the excluded mart rows as of the last ``prepare_listing_skipped`` run.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.all_rows = Table(spark, f"{location}/all_rows")
        self.train = Table(spark, f"{location}/train")
        self.test = Table(spark, f"{location}/test")
        self.skipped = Table(spark, f"{location}/skipped")


def fetch_mart(spark: SparkSession, database: Database, table: str) -> DataFrame:
    """Read a published mart from a database and materialize it for reuse in later passes."""
    return materialize(database.read(spark, table, split_by="trade_date"))


def prepare(
    mart: DataFrame,
    sets: TrainingSets,
    registry: ModelRegistry,
    name: str = RETURN_MODEL,
    features: Sequence[str] = FEATURES,
    cutoff: date = CUTOFF,
) -> dict[str, int]:
    """Write training sets of all snapshots, scaled over the full history; return row counts."""
    labelled_df, scaling = run_concurrently(
        registry.spark,
        lambda: datasets.label_snapshots(mart, features, cutoff),
        lambda: fit_scaling(mart, features),
    )
    return _save_training_sets(labelled_df, scaling, sets, registry, name)


def prepare_listing_skipped(
    mart: DataFrame,
    sets: TrainingSets,
    registry: ModelRegistry,
    name: str = RETURN_MODEL,
    features: Sequence[str] = FEATURES,
    cutoff: date = CUTOFF,
) -> dict[str, int]:
    """Run ``prepare`` and also record the rows excluded because of a null or NaN feature.

    Excluded rows do not affect the scaling, but still provide the label for the preceding row.
    """
    row_counts, _ = run_concurrently(
        registry.spark,
        lambda: prepare(mart, sets, registry, name, features, cutoff),
        lambda: sets.skipped.overwrite(
            datasets.find_incomplete_rows(mart, features, cutoff)
        ),
    )
    return row_counts


def prepare_leak_free(
    daily: DataFrame,
    sets: TrainingSets,
    registry: ModelRegistry,
    name: str = RETURN_MODEL,
    features: Sequence[str] = FEATURES,
    cutoff: date = CUTOFF,
) -> dict[str, int]:
    """Write daily training sets with no data leakage from the test period into the train set."""
    labelled_df = materialize(datasets.label_daily_rows(daily, features, cutoff))
    scaling = fit_scaling(labelled_df.filter(IS_TRAIN), features)
    return _save_training_sets(labelled_df, scaling, sets, registry, name)


def train(
    sets: TrainingSets, registry: ModelRegistry, settings: TreeSettings = TreeSettings()
) -> float | None:
    """Fit the tree model on the stored train set and return its RMSE on the labelled test rows.

    The model is saved under the name recorded when the sets were prepared.
    """
    train_df = sets.train.read()
    metadata = sets.train.notes()
    if sets.test.notes() != metadata:
        raise RuntimeError(
            "The train and test sets are from different runs; prepare them again"
        )
    name = metadata["model"]
    model = fit_trees(build_weighted_cells(train_df, metadata["features"]), settings)
    test_rmse = model.transform(sets.test.read()).selectExpr(rmse()).first()[0]
    registry.save_trees(
        name, model, metadata["scaling"], **asdict(settings), test_rmse=test_rmse
    )
    log.info("Saved model %s, whose error on labelled test rows is %s", name, test_rmse)
    return test_rmse


def fit_without_saving_sets(labelled_df: DataFrame) -> tuple[DataFrame, Forecaster]:
    """Fit the same model as ``prepare`` and ``train`` without writing the training sets.

    Also return the labelled rows, projected to the columns that model reports use.
    """
    report_cols = [*DAILY_KEYS, *FEATURES, "market_cap_segment", "target", "split"]
    df = materialize(labelled_df.select(*report_cols))
    return df, fit_forecaster(df.filter(IS_TRAIN), fit_scaling(df))


def train_variant(
    labelled_df: DataFrame,
    features: Sequence[str],
    registry: ModelRegistry,
    variant: str,
) -> Forecaster:
    """Train on an alternative feature set and save the result as a variant of the return model."""
    train_df = labelled_df.filter(IS_TRAIN)
    forecaster = fit_forecaster(train_df, fit_scaling(train_df, features))
    registry.save(f"{RETURN_MODEL}_{variant}", forecaster, **asdict(TreeSettings()))
    return forecaster


def score(
    mart: DataFrame,
    registry: ModelRegistry,
    predictions: Table,
    cutoff: date = CUTOFF,
    name: str = RETURN_MODEL,
) -> None:
    """Score the dates after the cutoff with the saved model and overwrite ``predictions``."""
    predictions.overwrite(predict_after_cutoff(mart, registry.load(name), cutoff))


def predict_after_cutoff(
    mart: DataFrame, forecaster: Forecaster, cutoff: date
) -> DataFrame:
    """Score batch or streaming mart rows after the cutoff. Labels are not required."""
    recent_df = mart.filter(f"trade_date > {day_literal(cutoff)}")
    keys = [name for name in (*MART_KEYS, *DAILY_KEYS) if name in mart.columns]
    return forecaster.forecast(recent_df).select(*keys, "prediction")


def preview(predictions: Table, count: int = 10) -> DataFrame:
    """Return the top ``count`` predictions, ordered by latest date, then highest prediction."""
    df = predictions.read().select(*DAILY_KEYS, "prediction")
    return df.orderBy(F.desc("trade_date"), F.desc("prediction"), "stock_symbol").limit(
        count
    )


def _save_training_sets(
    labelled_df: DataFrame,
    scaling: PipelineModel,
    sets: TrainingSets,
    registry: ModelRegistry,
    name: str,
) -> dict[str, int]:
    # The write needs each partition sorted by split. Sort before feature vectors widen the rows.
    sets.all_rows.overwrite_with_subsets(
        scaling.transform(labelled_df.sortWithinPartitions("split")),
        "split",
        {"train": sets.train, "test": sets.test},
        model=name,
        scaling=registry.save_pipeline(name, scaling),
        features=get_feature_names(scaling),
    )
    train_count, test_count = map_concurrently(
        registry.spark, Table.row_count, (sets.train, sets.test)
    )
    log.info("Stored %d train rows and %d test rows", train_count, test_count)
    return {"train": train_count, "test": test_count}
