"""Hyperparameter tuning and walk-forward validation."""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date
from functools import reduce

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.functions.sql import day_literal, summarize, with_sql
from closebell.marts.daily import DAILY_KEYS
from closebell.ml.cells import build_weighted_cells
from closebell.ml.datasets import FEATURES
from closebell.ml.model import (
    Forecaster,
    TreeSettings,
    fit_forecaster,
    fit_scaling,
    fit_trees,
)
from closebell.ml.registry import RETURN_MODEL, ModelRegistry
from closebell.session import map_concurrently
from closebell.sources.workspace import materialize

TUNED_MODEL = f"{RETURN_MODEL}_tuned"
VALIDATION_START = date(2026, 3, 1)


@dataclass(frozen=True)
class Trial:
    """One hyperparameter combination and its errors, which are None for an empty split."""

    max_depth: int
    boosting_rounds: int
    fit_rmse: float | None
    validation_rmse: float | None

    @property
    def cost(self) -> tuple[float, int, int]:
        """Sort key for model selection: validation RMSE, then model size. Lower is better."""
        return self.validation_rmse or 0.0, self.max_depth, self.boosting_rounds


def tune(
    train: DataFrame,
    registry: ModelRegistry,
    depths: Sequence[int] = (3, 5),
    tree_counts: Sequence[int] = (10, 20, 40),
    validation_start: date = VALIDATION_START,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Grid-search depth and tree count on labelled daily rows, save the best model, report all.

    The end of the training period is held out for validation, so the test period stays unseen.
    A smaller ensemble is a prefix of a larger one, so each depth needs only one fit.
    """
    start = day_literal(validation_start)
    split_flags = [
        f"target_date < {start} AS is_fit",
        f"trade_date >= {start} AS is_validation",
    ]
    df = materialize(train.selectExpr(*DAILY_KEYS, *features, "target", *split_flags))
    scaling = fit_scaling(df.filter("is_fit"), features)
    fit_df, val_df = (
        scaling.transform(df.filter(flag)) for flag in ("is_fit", "is_validation")
    )
    cells = build_weighted_cells(fit_df, features)

    def evaluate_depth(depth: int) -> dict[Trial, GBTRegressionModel]:
        trees = fit_trees(cells, TreeSettings(max(tree_counts), depth))
        errors = (
            _rmse_by_num_trees(trees, split_df, tree_counts)
            for split_df in (fit_df, val_df)
        )
        return {Trial(depth, *result): trees for result in zip(tree_counts, *errors)}

    trials = reduce(
        dict.__or__, map_concurrently(train.sparkSession, evaluate_depth, depths)
    )
    best = min(trials, key=lambda trial: trial.cost)
    settings = TreeSettings(best.boosting_rounds, best.max_depth)
    trees = (
        trials[best]
        if best.boosting_rounds == max(tree_counts)
        else fit_trees(cells, settings)
    )
    registry.save(
        TUNED_MODEL, Forecaster(scaling, trees), **(asdict(settings) | asdict(best))
    )
    return _build_tuning_report(df, list(trials), best)


def walk_forward(
    labelled: DataFrame,
    num_folds: int = 3,
    features: Sequence[str] = FEATURES,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Forecast each of the latest months with a model trained only on labels known before it."""
    columns = [*DAILY_KEYS, *features, "target", "target_date"]
    df = materialize(
        labelled.selectExpr(*columns, "trunc(trade_date, 'month') AS fold_start")
    )

    def select_output(forecasts: DataFrame, train_count: int) -> DataFrame:
        count_expr = f"{train_count}L AS train_rows"
        return forecasts.selectExpr(
            *DAILY_KEYS, "fold_start", count_expr, "target", "prediction"
        )

    empty_result = select_output(with_sql(df.filter("false"), prediction="0D"), 0)

    def run_fold(month: date) -> DataFrame:
        train = df.filter(f"target IS NOT NULL AND target_date < {day_literal(month)}")
        count = train.count()
        if not count:
            return empty_result
        forecaster = fit_forecaster(train, fit_scaling(train, features), settings)
        return select_output(
            forecaster.forecast(df.filter(f"fold_start = {day_literal(month)}")), count
        )

    folds = (
        df.select("fold_start").distinct().orderBy(F.desc("fold_start")).take(num_folds)
    )
    results = map_concurrently(
        df.sparkSession, run_fold, [row.fold_start for row in folds]
    )
    return reduce(DataFrame.unionByName, results, empty_result)


def _rmse_by_num_trees(
    trees: GBTRegressionModel, scaled: DataFrame, tree_counts: Sequence[int]
) -> list[float | None]:
    if scaled.isEmpty():
        return [None] * len(tree_counts)
    mse_by_iteration = trees.evaluateEachIteration(scaled, "squared")
    return [math.sqrt(mse_by_iteration[num_trees - 1]) for num_trees in tree_counts]


def _build_tuning_report(
    df: DataFrame, trials: Sequence[Trial], best: Trial
) -> DataFrame:
    """Return one row per trial. The constant baseline's MSE is target variance + squared bias."""

    def to_struct(trial: Trial) -> Column:
        return F.struct(
            F.lit(trial.max_depth).alias("max_depth"),
            F.lit(trial.boosting_rounds).alias("boosting_rounds"),
            F.lit(trial.fit_rmse).cast("double").alias("fit_rmse"),
            F.lit(trial.validation_rmse).cast("double").alias("validation_rmse"),
            F.lit(trial == best).alias("is_best"),
        )

    fit_target, val_target = (
        f"IF({flag}, double(target), NULL)" for flag in ("is_fit", "is_validation")
    )
    totals = summarize(
        df,
        [],
        fit_rows="count_if(is_fit)",
        validation_rows="count_if(is_validation)",
        baseline_rmse=f"sqrt(var_pop({val_target}) + pow(avg({val_target}) - avg({fit_target}), 2))",
    )
    return totals.select("*", F.inline(F.array(*map(to_struct, trials)))).select(
        "max_depth",
        "boosting_rounds",
        *totals.columns,
        "fit_rmse",
        "validation_rmse",
        "is_best",
    )
