"""Tests for feature scaling, model training and model persistence on synthetic data."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressor

from closebell.functions.sql import day_literal, summarize, with_sql
from closebell.ml import second_tier
from closebell.ml.cells import (
    MAX_LEVELS,
    QUANTILE_LEVELS,
    compute_quantile_levels,
    build_weighted_cells,
)
from closebell.ml.datasets import CUTOFF, FEATURES
from closebell.ml.evaluation import compute_masking_importances, rmse
from closebell.ml.model import (
    TreeSettings,
    fit_forecaster,
    fit_scaling,
    get_scaled_columns,
)
from closebell.ml.monitoring import accuracy_by_day
from closebell.ml.registry import ModelRegistry
from closebell.plans import forecast
from closebell.queries.market import MarketContext
from closebell.schemas import MACRO_RATES, build_schema
from closebell.sources.workspace import materialize
from tests.support import assert_same_rows, make_dataframe, collect_sorted_rows

EXAMPLES_SCHEMA = build_schema(
    id="long", x="double", y="double", target="decimal(12,4)"
)
SMALL_TREE_SETTINGS = TreeSettings(boosting_rounds=3, max_depth=3)


def make_examples_df(spark, x: np.ndarray, y: np.ndarray):
    noise = np.random.default_rng(0).normal(0, 0.3, len(x))
    targets = (Decimal(f"{value:.4f}") for value in np.sin(x) * 3 + (y > 1) + noise)
    rows = zip(range(len(x)), map(float, x), map(float, y), targets)
    return materialize(make_dataframe(spark, rows, EXAMPLES_SCHEMA))


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(1)
    return make_examples_df(spark, rng.normal(2, 2, 5_000), rng.lognormal(size=5_000))


@pytest.fixture(scope="module")
def forecaster(rows):
    return fit_forecaster(rows, fit_scaling(rows, ["x", "y"]), SMALL_TREE_SETTINGS)


def test_fit_on_weighted_cells_matches_fit_on_raw_rows(spark):
    df = make_examples_df(spark, *np.random.default_rng(2).integers(0, 7, (2, 2_000)))
    scaling = fit_scaling(df, ["x", "y"])
    reference_model = GBTRegressor(labelCol="target", maxIter=3, maxDepth=3).fit(
        scaling.transform(df)
    )
    assert_same_rows(
        fit_forecaster(df, scaling, SMALL_TREE_SETTINGS)
        .forecast(df)
        .select("id", "prediction"),
        reference_model.transform(scaling.transform(df)).select("id", "prediction"),
    )


def test_quantile_levels_match_exact_quantiles(spark):
    x, y = np.random.default_rng(4).standard_cauchy((2, 50_001))
    probabilities = (np.arange(QUANTILE_LEVELS) + 0.5) / QUANTILE_LEVELS
    for levels, values in zip(
        compute_quantile_levels(make_examples_df(spark, x, y), ["x", "y"]).values(),
        (x, y),
    ):
        exact_quantiles = np.quantile(values, probabilities, method="inverted_cdf")
        assert levels == pytest.approx(sorted([0, *exact_quantiles]), rel=2**-16)


def test_weighted_cell_rmse_is_close_to_raw_row_rmse_on_continuous_features(spark):
    rng = np.random.default_rng(5)
    df = make_examples_df(spark, rng.normal(2, 2, 80_000), rng.lognormal(size=80_000))
    train_df = df.filter("id < 60000")
    test_df = df.filter("id >= 60000")
    scaling = fit_scaling(train_df, ["x", "y"])
    reference_model = GBTRegressor(labelCol="target", maxIter=5).fit(
        scaling.transform(train_df)
    )
    cell_model = fit_forecaster(train_df, scaling, TreeSettings(boosting_rounds=5))
    forecasts = cell_model.forecast(test_df), reference_model.transform(
        scaling.transform(test_df)
    )
    cell_rmse, reference_rmse = (
        scored_df.selectExpr(rmse()).first()[0] for scored_df in forecasts
    )
    assert cell_rmse <= 1.02 * reference_rmse


def test_cell_weights_sum_to_row_count_and_trees_split_on_cell_boundaries(
    rows, forecaster
):
    scaled_df = forecaster.scaling.transform(rows)
    cell_count, total_weight = (
        build_weighted_cells(scaled_df, ["x", "y"])
        .selectExpr("count(*)", "sum(weight)")
        .first()
    )
    assert cell_count <= MAX_LEVELS**2 < total_weight == rows.count()
    leaves_df = (
        forecaster.trees.trees[0]
        .transform(scaled_df)
        .groupBy("prediction")
        .avg("target")
    )
    for prediction, mean_target in leaves_df.collect():
        assert prediction == pytest.approx(float(mean_target), abs=1e-7)


def test_model_is_independent_of_input_partitioning(spark):
    df = make_examples_df(spark, *np.random.default_rng(3).normal(size=(2, 60_000)))
    forecasts = [
        fit_forecaster(
            train_df, fit_scaling(train_df, ["x", "y"]), SMALL_TREE_SETTINGS
        ).forecast(df)
        for train_df in (df.coalesce(1), df.repartition(7, "x"))
    ]
    assert_same_rows(
        *(scored_df.groupBy("prediction").count() for scored_df in forecasts)
    )


def test_constant_features_scale_to_zero_and_incomplete_rows_get_no_forecast(spark):
    edge_cases = [
        (1, 0.1, -0.0, Decimal(1)),
        (2, 0.1, 0.0, Decimal(3)),
        (3, None, 9.0, Decimal(99)),
    ]
    df = make_dataframe(
        spark, [*edge_cases, (4, 5.0, float("nan"), Decimal(99))], EXAMPLES_SCHEMA
    )
    model = fit_forecaster(df, fit_scaling(df, ["x", "y"]), SMALL_TREE_SETTINGS)
    scaled_df = model.scaling.transform(df.dropna()).select(vector_to_array("features"))
    assert collect_sorted_rows(scaled_df) == [([0.0, 0.0],)] * 2
    assert collect_sorted_rows(model.forecast(df), "id", "prediction") == [
        (1, 2.0),
        (2, 2.0),
    ]


def test_forecaster_handles_values_one_ulp_apart_or_too_large_to_scale(spark):
    nearly_equal = 1 + np.arange(200) % 20 * np.finfo(float).eps
    df = make_examples_df(
        spark, np.r_[nearly_equal, np.zeros(200)], np.r_[1e300, np.ones(399)]
    )
    forecasts_df = fit_forecaster(
        df, fit_scaling(df, ["x", "y"]), SMALL_TREE_SETTINGS
    ).forecast(df)
    assert forecasts_df.selectExpr(rmse()).first()[0] < 0.35


def test_training_rejects_mismatched_sets_from_interrupted_run(spark, tmp_path, rows):
    training_sets = forecast.TrainingSets(spark, str(tmp_path))
    training_sets.train.overwrite(rows, scaling="new")
    training_sets.test.overwrite(rows, scaling="old")
    with pytest.raises(RuntimeError, match="prepare them again"):
        forecast.train(training_sets, ModelRegistry(spark, str(tmp_path / "registry")))


def test_masking_matches_replacing_feature_with_its_mean(rows, forecaster):
    report = {
        row.feature: row
        for row in compute_masking_importances(forecaster, rows).collect()
    }
    for name, mean in zip(forecaster.features, forecaster.scaling.stages[1].mean):
        masked_df = forecaster.forecast(with_sql(rows, **{name: f"{mean}D"}))
        assert report[name].masked_rmse == pytest.approx(
            masked_df.selectExpr(rmse()).first()[0]
        )
    assert report["x"].importance_rank == 1


def test_accuracy_by_day_with_and_without_outcomes(spark):
    past, today = date(2026, 5, 1), date(2026, 5, 4)
    outcomes = [
        (past, 1.0, 2),
        (past, -1.0, 2),
        (past, -1.0, -2),
        (past, 1.0, 0),
        (past, 9.0),
    ]
    schema = build_schema(
        trade_date="date", prediction="double", target="decimal(12,4)"
    )
    assert_same_rows(
        accuracy_by_day(make_dataframe(spark, [*outcomes, (today, 1.0)], schema)),
        [
            (past, 5, 4, 3**0.5, 3**0.5, 2 / 3, 1.0),
            (today, 1, 0, None, None, None, None),
        ],
    )


def test_saved_model_retains_its_training_scaler(spark, tmp_path, rows, forecaster):
    registry = ModelRegistry(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        registry.load("model")
    registry.save("model", forecaster, remark="first")
    registry.save_pipeline("model", fit_scaling(rows.filter("x > 3"), ["x", "y"]))
    assert_same_rows(registry.load("model").forecast(rows), forecaster.forecast(rows))
    assert registry.notes("model") == {"remark": "first"}
    assert registry.load_pipeline("model").stages[1].mean[0] > 3


def test_second_tier_signals_hold_on_adverse_usd_rate_moves(spark, tmp_path):
    first_day = datetime(2025, 9, 1)
    timestamps = [first_day + timedelta(offset) for offset in range(300)]
    usd_rates = [
        (n, "usd_rate", ts.date(), 100 + np.sin(n / 10), ts)
        for n, ts in enumerate(timestamps)
    ]
    rates_df = make_dataframe(spark, usd_rates, MACRO_RATES)
    registry = ModelRegistry(spark, str(tmp_path))
    grid_df = spark.range(30 * 20, 300 * 20).selectExpr(
        "int(id / 20) AS n", "id % 20 AS stock"
    )
    daily_df = with_sql(
        grid_df, own="IF(stock < 10, 1D, -1D)", rise="sin(n / 10) - sin(n / 10 - 3)"
    )
    labelled_df = daily_df.selectExpr(
        "string(stock) AS stock_symbol",
        f"date_add('{first_day.date()}', n) AS trade_date",
        f"date_add('{first_day.date()}', n + 1) AS target_date",
        *(f"own AS {name}" for name in FEATURES),
        "CAST(own - 2 * sign(rise) AS decimal(12, 4)) AS target",
        "'NEUTRAL' AS algorithmic_signal",
    )
    is_test = f"trade_date >= {day_literal(CUTOFF)}"
    second_tier.train_tiers(
        labelled_df.filter(f"NOT {is_test}"),
        rates_df,
        registry,
        settings=SMALL_TREE_SETTINGS,
    )
    signals_df = second_tier.predict_tiered_signals(
        labelled_df.filter(is_test), rates_df, registry
    )
    outcomes_df = signals_df.join(labelled_df, ["stock_symbol", "trade_date"])
    hit_rates_df = summarize(
        outcomes_df, ["trade_signal"], rate="avg(int(prediction * target > 0))"
    )
    hit_rates = dict(collect_sorted_rows(hit_rates_df))
    assert min(hit_rates["BUY"], hit_rates["SELL"]) > 0.9 > 0.1 > hit_rates["HOLD"]


def test_leak_free_train_set_is_independent_of_test_period(spark, odd_tables):
    def build_train_set(factor: int):
        market = MarketContext(spark, odd_tables)
        is_test = f"trade_date >= {day_literal(CUTOFF)}"
        columns = ("sma_5", "daily_change_pct")
        daily_df = with_sql(
            market.daily, **{c: f"{c} * IF({is_test}, {factor}, 1)" for c in columns}
        )
        training_sets = market.site.training_sets
        row_counts = forecast.prepare_leak_free(
            daily_df, training_sets, market.site.registry
        )
        assert row_counts == {
            "train": training_sets.train.read().count(),
            "test": training_sets.test.read().count(),
        }
        return training_sets.train.read().select(
            "trade_date", "target", vector_to_array("features")[0]
        )

    assert_same_rows(build_train_set(1), build_train_set(5))


def test_weighted_cell_partition_count_is_capped(spark):
    features_expr = (
        f"array({', '.join(f'randn({100 * seed})' for seed in range(6))}) AS features"
    )
    df = spark.range(400_000, numPartitions=8).selectExpr(features_expr, "1D AS target")
    cells_df = build_weighted_cells(
        df.withColumn("features", array_to_vector("features")), "abcdef"
    )
    assert cells_df.rdd.getNumPartitions() == 24
    assert cells_df.selectExpr("sum(weight)").first()[0] == 400_000


def test_fit_uses_column_scaling_identical_to_vector_scaling(rows, monkeypatch):
    rows = with_sql(rows, flat="3D")
    scaling = fit_scaling(rows, ["x", "y", "flat", "id", "target"])
    vectors = scaling.transform(rows).select(vector_to_array("features")).collect()
    column_values = rows.select(*get_scaled_columns(scaling).values()).collect()
    assert sorted(map(list, column_values)) == sorted(vector for (vector,) in vectors)
    monkeypatch.setattr(scaling, "transform", None)
    assert fit_forecaster(rows, scaling, TreeSettings(1, 1)).trees.numFeatures == 5
