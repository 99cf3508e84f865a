"""Data preparation, training, evaluation and scoring queries for the return model."""

from pyspark.sql import DataFrame, SparkSession

from closebell.analytics.macro import RateCalendar
from closebell.analytics.shortlists import select_top_forecasts
from closebell.functions.sql import day_literal
from closebell.marts.daily import DAILY_KEYS
from closebell.marts.signals import DERIVED, MART_KEYS, with_signals
from closebell.ml import datasets, evaluation, experiments, monitoring, second_tier
from closebell.ml.datasets import CUTOFF, FEATURES, IS_TEST, IS_TRAIN
from closebell.ml.model import Forecaster
from closebell.ml.registry import RETURN_MODEL
from closebell.plans import forecast
from closebell.plans.deployment import Deployment
from closebell.plans.workflow import run_pipeline
from closebell.queries.market import MarketContext
from closebell.queries.warehouse import SYNC_TIME
from closebell.schemas import FEED_TABLES
from closebell.sources.workspace import materialize

ROW_KEYS = (*MART_KEYS, *DAILY_KEYS)
AFTER_CUTOFF = f"trade_date > {day_literal(CUTOFF)}"


def prepare_training_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label, standardize, split and store the mart's rows; return them with their z-scores."""
    training_sets = _prepare_deployment(MarketContext(spark, data_dir)).training_sets
    return datasets.select_z_scores(
        training_sets.all_rows.read(), [*ROW_KEYS, "target"]
    )


def leak_free_training_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily training sets without look-ahead bias; return their rows with z-scores."""
    market = MarketContext(spark, data_dir)
    training_sets = market.site.training_sets
    forecast.prepare_leak_free(market.daily, training_sets, market.site.registry)
    return datasets.select_z_scores(
        training_sets.all_rows.read(), [*DAILY_KEYS, "target", "target_date"]
    )


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's summary statistics and target correlation, per split and overall."""
    return evaluation.describe_features(
        datasets.label_prices(*MarketContext(spark, data_dir).tables)
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the monthly drift of each daily feature relative to the training set."""
    return monitoring.drift_by_month(
        datasets.label_daily_rows(MarketContext(spark, data_dir).daily)
    )


def train_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the model; return its forecasts for the stored train and test sets."""
    deployment = _prepare_and_train(MarketContext(spark, data_dir))
    train_test_df = deployment.training_sets.train.read().unionByName(
        deployment.training_sets.test.read()
    )
    forecasts_df = deployment.registry.load().trees.transform(train_test_df)
    return forecasts_df.select(*ROW_KEYS, "split", "target", "prediction")


def evaluate_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model's test error with a constant baseline, by market cap segment."""
    labelled_df, forecaster = _fit_model(MarketContext(spark, data_dir))
    baseline = evaluation.mean_target(labelled_df.filter(IS_TRAIN))
    return evaluation.errors_by_segment(
        forecaster.forecast(labelled_df.filter(IS_TEST)), baseline
    )


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by the increase in test error when each is masked."""
    labelled_df, forecaster = _fit_model(MarketContext(spark, data_dir))
    return evaluation.compute_masking_importances(
        forecaster, labelled_df.filter(IS_TEST)
    )


def score_day_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the saved model's forecasts for the mart's dates after the cutoff."""
    market = MarketContext(spark, data_dir)
    mart = market.site.marts.signals
    mart.overwrite_by_day(market.mart.drop(*DERIVED), finish=with_signals)
    deployment = _prepare_and_train(market, mart.read())
    forecast.score(mart.read_after(CUTOFF), deployment.registry, deployment.predictions)
    return deployment.predictions.read()


def top_daily_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten stocks by the saved model's forecast for each day after the cutoff."""
    market = MarketContext(spark, data_dir)
    registry = market.site.registry
    registry.save(RETURN_MODEL, _fit_model(market)[1])
    return select_top_forecasts(
        registry.load().forecast(market.daily.filter(AFTER_CUTOFF))
    )


def daily_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the daily closes; return the forecast error, hit rate and payoff per test day."""
    market = MarketContext(spark, data_dir)
    _, forecaster = _fit_model(market)
    test_df = datasets.label_daily_rows(market.daily).filter(IS_TEST)
    return monitoring.accuracy_by_day(forecaster.forecast(test_df))


def feeds_to_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from ingestion to scoring; return a forecast per stock and recent day."""
    market = MarketContext(spark, data_dir)
    market.create_buffer()
    market.create_warehouse()
    return run_pipeline(*map(market.read, FEED_TABLES), market.site, SYNC_TIME)


def train_with_sector_alpha(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model with sector alpha as a fifth feature; return its test forecasts."""
    market = MarketContext(spark, data_dir)
    features = [*FEATURES, "alpha_vs_sector"]
    labelled_df = datasets.label_prices(*market.tables, features)
    features_df = materialize(
        labelled_df.select(*ROW_KEYS, *features, "target", "split")
    )
    forecaster = forecast.train_variant(
        features_df, features, market.site.registry, "with_alpha"
    )
    forecasts_df = forecaster.forecast(features_df.filter(IS_TEST))
    return forecasts_df.select(*ROW_KEYS, "alpha_vs_sector", "target", "prediction")


def train_with_macro_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model with both macro rates as extra features; return its forecasts."""
    market = MarketContext(spark, data_dir)
    rate_columns = ["usd_rate", "interest_rate"]
    features = [*FEATURES, *rate_columns]
    labelled_df = datasets.label_daily_rows(market.daily).filter(
        f"{IS_TRAIN} OR {IS_TEST}"
    )
    with_rates_df = RateCalendar(market.read("macro_rates")).attach(labelled_df)
    features_df = materialize(
        with_rates_df.select(*DAILY_KEYS, *features, "target", "split")
    )
    forecaster = forecast.train_variant(
        features_df, features, market.site.registry, "with_rates"
    )
    return forecaster.forecast(features_df).select(
        *DAILY_KEYS, "split", *rate_columns, "target", "prediction"
    )


def tune_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare tree depths and counts on a validation period, and save the best model."""
    market = MarketContext(spark, data_dir)
    train_df = datasets.label_daily_rows(market.daily).filter(IS_TRAIN)
    return experiments.tune(train_df, market.site.registry)


def walk_forward_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each of the last three months with a model trained only on earlier data."""
    return experiments.walk_forward(
        datasets.label_daily_rows(MarketContext(spark, data_dir).daily)
    )


def two_tier_trade_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate forecasts with a macro-rate model; return buy, sell or hold per stock and test day."""
    market = MarketContext(spark, data_dir)
    rates_df = market.read("macro_rates")
    registry = market.site.registry
    columns = [
        *DAILY_KEYS,
        *FEATURES,
        "algorithmic_signal",
        "target",
        "target_date",
        "split",
    ]
    labelled_df = materialize(datasets.label_daily_rows(market.daily).select(*columns))
    second_tier.train_tiers(labelled_df.filter(IS_TRAIN), rates_df, registry)
    return second_tier.predict_tiered_signals(
        labelled_df.filter(IS_TEST), rates_df, registry
    )


def _fit_model(market: MarketContext) -> tuple[DataFrame, Forecaster]:
    return forecast.fit_without_saving_sets(datasets.label_prices(*market.tables))


def _prepare_deployment(
    market: MarketContext, stored_mart_df: DataFrame | None = None
) -> Deployment:
    deployment = market.site
    if stored_mart_df is None:
        table = deployment.table("signals_by_stock")
        table.overwrite(market.mart)
        stored_mart_df = table.read()
    forecast.prepare(stored_mart_df, deployment.training_sets, deployment.registry)
    return deployment


def _prepare_and_train(
    market: MarketContext, stored_mart_df: DataFrame | None = None
) -> Deployment:
    deployment = _prepare_deployment(market, stored_mart_df)
    forecast.train(deployment.training_sets, deployment.registry)
    return deployment
