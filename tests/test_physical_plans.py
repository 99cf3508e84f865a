"""Check Spark physical plans for the properties that keep jobs fast on a cluster."""

import re
import subprocess
import sys
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from pyspark.sql import DataFrameWriter

from closebell.feeds import companies, pages
from closebell.functions.correlation import correlate
from closebell.marts.daily import get_closing_prices
from closebell.marts.features import SMALL_INDEX_ROWS_SETTING
from closebell.marts.signals import build_signal_mart
from closebell.ml.datasets import label_daily_rows
from closebell.plans import forecast, transform
from closebell.plans.live import LiveJobs
from closebell.queries.catalog import all_queries
from closebell.queries.market import MarketContext
from closebell.schemas import INDICES, PRICES, STOCKS
from closebell.sources.workspace import materialize
from tests.support import assert_same_rows, make_dataframe, write_tables

# HotSpot never JIT-compiles a method with more bytecode than this.
HUGE_METHOD_LIMIT = 8_000


@pytest.fixture
def explained(capsys):
    def explain(df, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def market(spark, odd_tables) -> MarketContext:
    return MarketContext(spark, odd_tables)


@pytest.fixture
def writes(monkeypatch):
    """Capture Parquet write plans and return a function that filters them by path substring."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path, *args, **kwargs):
        plans[path] = writer._spark._jvm.PythonSQLUtils.explainString(
            writer._df._jdf.queryExecution(), "formatted"
        )
        original_write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return lambda substring="": [
        plan for path, plan in plans.items() if substring in path
    ]


def count_column_shuffles(column: str, *plans: str) -> int:
    """Count the shuffles in the given plans whose input includes the column."""
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput.*", "\n".join(plans), re.MULTILINE
    )
    return sum(f"{column}#" in columns for columns in exchange_inputs)


def list_operators(plan: str) -> list[str]:
    """Return the plan's operator names in bottom-up order, starting with the scans."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_closing_prices_filter_before_shuffle_and_prune_columns(market, explained):
    plan = explained(get_closing_prices(market.prices).select("last_price"))
    assert list_operators(plan).index("WindowGroupLimit") < list_operators(plan).index(
        "Exchange"
    )
    assert (
        "struct<fact_id:bigint,symbol:string,price:double,extracted_at:timestamp_ntz>"
        in plan
    )
    assert "GreaterThan(price,0.0)" in plan


def test_all_rolling_features_share_one_shuffle_and_one_window(market, explained):
    operators = list_operators(explained(market.mart))
    assert (
        operators.count("Exchange"),
        operators.count("Sort"),
        operators.count("Window"),
    ) == (1, 1, 1)


def test_growing_tables_are_never_forced_to_broadcast(market, explained, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    assert "Broadcast" not in explained(market.mart) + explained(market.daily)


def test_skew_join_splits_hot_keys_when_stocks_are_not_broadcast(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    settings("spark.sql.shuffle.partitions", 40)
    skewed_df = spark.range(30_000, numPartitions=8).selectExpr(
        "id AS fact_id",
        "IF(id % 3 = 0, 'HOT', string(id % 997)) AS symbol",
        "rand(0) AS price",
        "TIMESTAMP_NTZ'2026-01-01 12:00:00' AS extracted_at",
    )
    prices_df = materialize(
        make_dataframe(spark, [], PRICES).unionByName(
            skewed_df, allowMissingColumns=True
        )
    )
    stocks_df = make_dataframe(spark, [("HOT", "Hot", "Tea")], STOCKS)
    indices_df = make_dataframe(
        spark, [(1, "Tea", *[None] * 5, datetime(2026, 1, 1))], INDICES
    )
    mart_df = build_signal_mart(prices_df, stocks_df, indices_df)
    mart_df.collect()
    skewed_join_keys = re.findall(
        r"Join\(skew=true\) \[(\w+)", mart_df._jdf.queryExecution().toString()
    )
    assert set(skewed_join_keys) == {"stock_symbol", "sector"}


def test_watermark_does_not_scan_history_after_sync(spark, tmp_path):
    rows = [{"fact_id": day, "extracted_at": datetime(2026, 5, day)} for day in (1, 2)]
    market = MarketContext(spark, write_tables(tmp_path, fact_stock_prices=rows[:1]))
    price_table = market.create_warehouse().prices
    price_table.pull(make_dataframe(spark, rows[1:], PRICES))
    # Corrupt the history file so that any attempt to read it fails.
    Path(market.path("fact_stock_prices")).write_text("unreadable")
    assert price_table.watermark() == datetime(2026, 5, 2)


@pytest.mark.parametrize(
    "name",
    [
        "validate_price_records",
        "late_buffer_rows",
        "trading_gaps",
        "rolling_signal_reach",
        "macro_filtered_signals",
        "point_in_time_cap_segments",
    ],
)
def test_query_avoids_cartesian_joins_nested_loops_and_python_udfs(
    spark, odd_tables, explained, name
):
    plan = explained(all_queries()[name](spark, odd_tables))
    assert not re.search("Cartesian|NestedLoop|Python|Pandas", plan)


def test_generated_methods_stay_below_jit_size_limit(market, explained, settings):
    settings("spark.sql.adaptive.enabled", False)
    widest_dfs = (
        pages.parse_and_validate_entries(market.read("trade_feed"), pages.TRADE_FEED),
        companies.get_valid_lookups(market.read("company_feed")),
        market.mart,
    )
    for df in widest_dfs:
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explained(df, "codegen"))
        assert max(map(int, method_sizes)) < HUGE_METHOD_LIMIT


def test_each_response_body_is_parsed_once(market, explained):
    entries_df = pages.parse_and_validate_entries(
        market.read("trade_feed"), pages.TRADE_FEED
    )
    assert (
        explained(pages.get_valid_records(entries_df, pages.TRADE_FEED)).count(
            "from_json("
        )
        == 1
    )


def test_task_code_unpickles_without_package_installed():
    script = "import pickle, sys; sys.modules['closebell'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=cloudpickle.dumps(correlate), check=True
    )


def test_daily_labels_reuse_feature_shuffle(market, explained, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = explained(label_daily_rows(market.daily))
    assert count_column_shuffles("last_price", plan) and not count_column_shuffles(
        "sma_50", plan
    )


def test_single_write_populates_all_three_training_set_tables(spark, market, writes):
    training_sets = market.site.training_sets
    forecast.prepare(materialize(market.mart), training_sets, market.site.registry)
    assert len(writes("training_sets")) == 1
    for split, table in {
        "train": training_sets.train,
        "test": training_sets.test,
    }.items():
        (split_dir,) = {path.rpartition("/")[0] for path in table.read().inputFiles()}
        expected_df = training_sets.all_rows.read().where(f"split = '{split}'")
        assert expected_df.columns[-4:] == [
            "target",
            "split",
            "raw_features",
            "features",
        ]
        assert_same_rows(spark.read.parquet(split_dir), expected_df)


def test_large_index_table_adds_no_price_shuffle(market, explained, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings(SMALL_INDEX_ROWS_SETTING, 0)
    # One shuffle for the stocks join, as broadcasting is disabled, and one for everything else.
    assert count_column_shuffles("last_price", explained(market.mart)) == 2


def test_micro_batch_shuffles_new_signals_only_to_partition_by_date(
    market, writes, settings
):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    market.create_warehouse()
    LiveJobs(market, market.site).daily_signals()
    initial_plan, batch_plan = writes("daily_signals/data")
    # The micro-batch's second shuffle is for the existing rows that it leaves unchanged.
    assert (
        count_column_shuffles("sma_50", initial_plan),
        count_column_shuffles("sma_50", batch_plan),
    ) == (1, 2)
    assert not count_column_shuffles("alpha_vs_sector", initial_plan)


def test_listing_skipped_rows_does_not_rematerialize_mart(market, writes):
    site = market.site
    mart_table = market.site.table("supplied")
    mart_table.overwrite(market.mart)
    forecast.prepare_listing_skipped(
        mart_table.read(), site.training_sets, site.registry
    )
    assert not any("sma_50" in plan for plan in writes("/step-"))
    assert count_column_shuffles("sma_20", *writes("training_sets")) == 1


def test_training_sets_are_prepared_from_a_compressed_table(
    spark, odd_tables, monkeypatch
):
    mart_dfs, original_prepare = [], forecast.prepare

    def spy_prepare(mart_df, *args):
        mart_dfs.append(mart_df)
        return original_prepare(mart_df, *args)

    monkeypatch.setattr(forecast, "prepare", spy_prepare)
    all_queries()["prepare_training_sets"](spark, odd_tables)
    footers = [
        pq.read_metadata(path.removeprefix("file://"))
        for path in mart_dfs[0].inputFiles()
    ]
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}
