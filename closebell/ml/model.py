"""Fit and apply the feature scaling pipeline and the gradient-boosted trees."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.ml.cells import MAX_LEVELS, build_cells_from_scores
from closebell.ml.datasets import FEATURES, drop_incomplete_rows


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for the gradient-boosted trees, which minimize squared error."""

    boosting_rounds: int = 20
    max_depth: int = 5
    learning_rate: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class Forecaster:
    """A fitted scaling pipeline and the GBT model trained on its output."""

    scaling: PipelineModel
    trees: GBTRegressionModel

    @property
    def features(self) -> list[str]:
        """The names of the input feature columns."""
        return get_feature_names(self.scaling)

    def forecast(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``, the next return in percent, dropping rows with missing features."""
        scaled = self.scaling.transform(drop_incomplete_rows(df, self.features))
        return self.trees.transform(scaled).drop("raw_features", "features")


def get_feature_names(scaling: PipelineModel) -> list[str]:
    """Return the input column names of a fitted scaling pipeline."""
    return scaling.stages[0].getInputCols()


def get_scaled_columns(scaling: PipelineModel) -> dict[str, Column]:
    """Return a column expression for each scaled feature, without building a vector per row."""
    scaler = scaling.stages[1]
    stats = zip(
        get_feature_names(scaling), map(float, scaler.mean), map(float, scaler.std)
    )
    return {
        name: (F.col(name) - mean) * (1 / std if std else 0.0)
        for name, mean, std in stats
    }


def fit_scaling(df: DataFrame, features: Sequence[str] = FEATURES) -> PipelineModel:
    """Fit a pipeline that assembles ``raw_features`` and standardizes it into ``features``.

    Constant features are scaled to 0, as are all features if there are no complete rows.
    """
    feature_df = drop_incomplete_rows(df, features).select(*features)
    if feature_df.isEmpty():
        feature_df = df.sparkSession.range(1).selectExpr(
            *(f"0D AS {name}" for name in features)
        )
    stages = [
        VectorAssembler(inputCols=list(features), outputCol="raw_features"),
        StandardScaler(withMean=True, inputCol="raw_features", outputCol="features"),
    ]
    return Pipeline(stages=stages).fit(feature_df)


def fit_trees(
    cells: DataFrame, settings: TreeSettings = TreeSettings()
) -> GBTRegressionModel:
    """Fit a GBT model on training cells from ``build_weighted_cells``."""
    estimator = GBTRegressor(
        labelCol="target",
        weightCol="weight",
        maxBins=MAX_LEVELS,
        maxIter=settings.boosting_rounds,
        maxDepth=settings.max_depth,
        stepSize=settings.learning_rate,
        seed=settings.seed,
    )
    model = estimator.fit(cells)
    model.clear(model.weightCol)
    return model


def fit_forecaster(
    train: DataFrame, scaling: PipelineModel, settings: TreeSettings = TreeSettings()
) -> Forecaster:
    """Train a forecaster on labelled rows with all features, using a fitted scaling pipeline."""
    cells = build_cells_from_scores(
        drop_incomplete_rows(train, get_feature_names(scaling)),
        get_scaled_columns(scaling),
    )
    return Forecaster(scaling, fit_trees(cells, settings))
