"""Tests for trained models: output rows, holdout error and absence of look-ahead bias."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from closebell.ml.datasets import CUTOFF, FEATURES, label_prices
from closebell.ml.experiments import VALIDATION_START
from closebell.plans.forecast import fit_without_saving_sets
from closebell.queries import analytics_sql, marts_sql, models_sql
from closebell.queries.market import MarketContext
from tests.support import assert_matches_sql, run_queries, sql_to_pandas

ROW_KEYS = ["fact_id", "sector_id"]
DAILY_KEYS = ["stock_symbol", "trade_date"]
FITTING_QUERIES = (
    "tune_return_model",
    "feeds_to_forecasts",
    "walk_forward_forecasts",
    "train_return_model",
    "score_day_zero",
    "two_tier_trade_signals",
    "stream_day_zero_scoring",
    "top_daily_forecasts",
    "daily_forecast_accuracy",
    "evaluate_return_model",
    "feature_importances",
    "train_with_sector_alpha",
    "train_with_macro_rates",
)


@pytest.fixture(scope="module")
def runs(spark, full_tables):
    return run_queries(spark, full_tables, FITTING_QUERIES)


@pytest.fixture(scope="module")
def result(runs):
    return lambda name: runs[name].result().to_pandas()


@pytest.fixture(scope="module")
def snapshots(full_tables) -> pd.DataFrame:
    return sql_to_pandas(models_sql.LABELLED_SNAPSHOTS, full_tables)


@pytest.fixture(scope="module")
def days(full_tables) -> pd.DataFrame:
    return sql_to_pandas(models_sql.LABELLED_DAYS, full_tables)


def rmse(df: pd.DataFrame, predictions=None) -> float:
    errors = (df.prediction if predictions is None else predictions) - df.target.astype(
        float
    )
    return float(np.sqrt((errors**2).mean()))


def mean_target(df: pd.DataFrame) -> float:
    return df.target.astype(float).mean()


def linear_rmse(
    train_df: pd.DataFrame, test_df: pd.DataFrame, features=FEATURES
) -> float:
    def build_design_matrix(df: pd.DataFrame) -> np.ndarray:
        return np.c_[np.ones(len(df)), df[list(features)]]

    weights = np.linalg.lstsq(
        build_design_matrix(train_df), train_df.target.astype(float)
    )[0]
    return rmse(test_df, build_design_matrix(test_df) @ weights)


def join_and_assert_match(
    actual_df: pd.DataFrame, expected_df: pd.DataFrame, keys: list[str]
) -> pd.DataFrame:
    """Join on the shared columns, asserting a one-to-one row match and finite predictions."""
    joined_df = actual_df.merge(expected_df)
    assert (
        len(joined_df)
        == len(actual_df)
        == len(expected_df)
        == len(joined_df.drop_duplicates(keys))
    )
    assert np.isfinite(joined_df.prediction).all()
    return joined_df


def test_return_model_beats_linear_baseline_on_holdout(result, snapshots):
    scored_df = join_and_assert_match(
        result("train_return_model"), snapshots.query("split != 'unused'"), ROW_KEYS
    )
    train_df = scored_df.query("split == 'train'")
    test_df = scored_df.query("split == 'test'")
    assert rmse(train_df) < rmse(train_df, mean_target(train_df))
    assert rmse(test_df) < linear_rmse(train_df, test_df)
    assert scored_df.groupby(list(FEATURES)).prediction.nunique().max() == 1


@pytest.mark.parametrize("name", ["score_day_zero", "stream_day_zero_scoring"])
def test_scoring_covers_labelled_and_unlabelled_rows_after_cutoff(
    result, snapshots, name
):
    scored_df = join_and_assert_match(
        result(name), snapshots[snapshots.trade_date > CUTOFF], ROW_KEYS
    )
    assert scored_df.target.isna().any()
    assert rmse(scored_df) < linear_rmse(snapshots.query("split == 'train'"), scored_df)


@pytest.mark.parametrize("name", ["score_day_zero", "stream_day_zero_scoring"])
def test_training_is_reproducible_across_runs(result, name):
    joined_df = result(name).merge(result("train_return_model"), on=ROW_KEYS)
    assert np.allclose(joined_df.prediction_x, joined_df.prediction_y, rtol=1e-9)


def test_segment_squared_errors_sum_to_total(result, snapshots):
    report_df = result("evaluate_return_model").set_index("market_cap_segment")
    train_df = snapshots.query("split == 'train'")
    test_df = snapshots.query("split == 'test'")
    segments = {"ALL": test_df, **dict(list(test_df.groupby("market_cap_segment")))}
    assert sorted(report_df.index) == sorted(segments)
    for name, segment_df in segments.items():
        expected = [
            len(segment_df),
            segment_df.target.count(),
            rmse(segment_df, mean_target(train_df)),
        ]
        assert list(report_df.loc[name])[:3] == pytest.approx(expected)
    squared_errors = report_df.rmse**2 * report_df.labelled_rows
    assert squared_errors["ALL"] == pytest.approx(squared_errors.drop("ALL").sum())
    assert report_df.rmse["ALL"] < linear_rmse(train_df, test_df)


def test_feature_importances_are_ranked_by_test_rmse_increase(result, snapshots):
    report_df = result("feature_importances").sort_values("importance_rank")
    assert sorted(report_df.feature) == sorted(FEATURES)
    assert list(report_df.importance_rank) == [1, 2, 3, 4]
    assert set(report_df.labelled_rows) == {
        snapshots.query("split == 'test'").target.count()
    }
    assert report_df.base_rmse.nunique() == 1
    assert list(report_df.importance) == sorted(
        report_df.masked_rmse - report_df.base_rmse, reverse=True
    )
    assert report_df.importance.max() > 0


def test_top_forecasts_are_ten_highest_per_day(spark, full_tables, result):
    market = MarketContext(spark, full_tables)
    _, forecaster = fit_without_saving_sets(label_prices(*market.tables))
    scored_df = (
        forecaster.forecast(market.daily).toPandas().query("trade_date > @CUTOFF")
    )
    by_day = scored_df.sort_values(
        ["prediction", "stock_symbol"], ascending=[False, True]
    ).groupby("trade_date")
    ranked_df = scored_df.assign(
        pick_rank=by_day.cumcount() + 1, candidates=by_day.transform("size")
    )
    picks_df = (
        result("top_daily_forecasts")
        .set_index(["trade_date", "pick_rank"])
        .sort_index()
    )
    expected_df = (
        ranked_df.query("pick_rank <= 10").set_index(picks_df.index.names).sort_index()
    )
    pd.testing.assert_frame_equal(
        picks_df, expected_df[picks_df.columns], check_index_type=False
    )


def test_daily_accuracy_covers_every_test_day(result, days):
    report_df = result("daily_forecast_accuracy").sort_values("trade_date")
    targets = days.query("split == 'test'").groupby("trade_date").target
    assert list(report_df.forecasts) == list(targets.size())
    assert list(report_df.outcomes) == list(targets.count())
    assert report_df.rmse.mean() < report_df.no_change_rmse.mean()


def test_sector_alpha_model_beats_linear_baseline_with_same_features(result, snapshots):
    with_alpha_df = snapshots.dropna(subset="alpha_vs_sector")
    test_df = join_and_assert_match(
        result("train_with_sector_alpha"),
        with_alpha_df.query("split == 'test'"),
        ROW_KEYS,
    )
    features = [*FEATURES, "alpha_vs_sector"]
    assert rmse(test_df) < linear_rmse(
        with_alpha_df.query("split == 'train'"), test_df, features
    )


def test_macro_model_uses_point_in_time_rates(result, days, full_tables):
    rates_df = sql_to_pandas(analytics_sql.JOIN_MACRO_RATES, full_tables).dropna()
    expected_df = days.query("split != 'unused'").merge(rates_df)
    scored_df = join_and_assert_match(
        result("train_with_macro_rates"), expected_df, DAILY_KEYS
    )
    train_df = scored_df.query("split == 'train'")
    test_df = scored_df.query("split == 'test'")
    assert rmse(train_df) < rmse(train_df, mean_target(train_df))
    assert rmse(test_df) < 1.15 * rmse(test_df, mean_target(train_df))


def test_tuning_validates_before_the_test_period(result, days):
    report_df = result("tune_return_model")
    train_df = days.query("split == 'train'")
    fit_df = train_df[train_df.target_date < VALIDATION_START]
    validation_df = train_df[train_df.trade_date >= VALIDATION_START]
    baseline_rmse = rmse(validation_df, mean_target(fit_df))
    assert (
        len(report_df.drop_duplicates(["max_depth", "boosting_rounds"]))
        == len(report_df)
        == 6
    )
    assert set(zip(report_df.fit_rows, report_df.validation_rows)) == {
        (len(fit_df), len(validation_df))
    }
    assert list(report_df.baseline_rmse) == pytest.approx([baseline_rmse] * 6)
    assert list(report_df[report_df.is_best].validation_rmse) == [
        report_df.validation_rmse.min()
    ]
    assert report_df.validation_rmse.min() < baseline_rmse
    assert report_df.fit_rmse.max() < rmse(fit_df, mean_target(fit_df))
    by_depth = report_df.sort_values("boosting_rounds").groupby("max_depth")
    assert by_depth.fit_rmse.is_monotonic_decreasing.all()


def test_walk_forward_folds_train_on_past_data_only(result, days):
    folds_df = days.assign(fold_start=[day.replace(day=1) for day in days.trade_date])
    months = sorted(set(folds_df.fold_start))[-3:]
    scored_df = join_and_assert_match(
        result("walk_forward_forecasts"),
        folds_df[folds_df.fold_start.isin(months)],
        DAILY_KEYS,
    )
    for month, fold_df in scored_df.groupby("fold_start"):
        train_df = days[
            days.target.notna() & (days.target_date.fillna(date.max) < month)
        ]
        assert set(fold_df.train_rows) == {len(train_df)}
        assert rmse(fold_df) < linear_rmse(train_df, fold_df)


def test_second_tier_trades_have_above_average_hit_rate(result, days):
    signals_df = join_and_assert_match(
        result("two_tier_trade_signals"), days.query("split == 'test'"), DAILY_KEYS
    )
    assert set(signals_df.trade_signal) == {"BUY", "SELL", "HOLD"}
    nonzero_target_df = signals_df[signals_df.target.astype(float).abs() > 0]
    is_hit = nonzero_target_df.prediction * nonzero_target_df.target.astype(float) > 0
    assert is_hit[nonzero_target_df.trade_signal != "HOLD"].mean() > max(
        is_hit.mean(), 0.55
    )


def test_end_to_end_pipeline_forecasts_newly_loaded_days(runs, full_tables):
    forecasts = runs["feeds_to_forecasts"].result()
    assert np.isfinite(forecasts["prediction"].to_numpy()).all()
    assert_matches_sql(
        forecasts.drop_columns("prediction"), marts_sql.SCORED_DAYS, full_tables
    )


def test_only_evaluation_and_tuning_return_rows_for_empty_input(spark, empty_tables):
    completed_runs = run_queries(spark, empty_tables, FITTING_QUERIES)
    row_counts = {
        name: len(run.result())
        for name, run in completed_runs.items()
        if len(run.result())
    }
    assert row_counts == {"evaluate_return_model": 1, "tune_return_model": 6}
