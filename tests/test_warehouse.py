"""Tests for fact table and stock dimension update rules, using hand-verified rows."""

from datetime import date, datetime

import pytest

from closebell import schemas
from closebell.warehouse import audit
from closebell.warehouse.facts import PRICE_FACTS, Batch, FactTable, PullResult
from tests.support import make_dataframe, collect_sorted_rows


def at(day: int, hour: int = 15) -> datetime:
    return datetime(2026, 5, day, hour)


@pytest.fixture
def prices(spark):
    """Return a factory that builds a price DataFrame from (fact_id, symbol, extracted_at) tuples."""
    columns = ("fact_id", "symbol", "extracted_at")
    return lambda *rows: make_dataframe(
        spark, [dict(zip(columns, row)) for row in rows], schemas.PRICES
    )


@pytest.fixture
def table(spark, tmp_path, prices) -> FactTable:
    fact_table = FactTable(spark, str(tmp_path), PRICE_FACTS)
    fact_table.overwrite(
        prices((1, "old", at(1)), (2, "early", at(2, 9)), (3, "last", at(2)))
    )
    return fact_table


def read_as_dict(table: FactTable) -> dict[int, str]:
    rows = collect_sorted_rows(table.read(), "fact_id", "symbol")
    assert len(rows) == len(dict(rows))
    return dict(rows)


def test_pull_replaces_rows_matching_watermark_or_id_and_skips_late_rows(table, prices):
    source_df = prices(
        (4, "late", at(1)), (5, "same stamp", at(2)), (1, "moved", at(3))
    )
    assert table.pull(source_df) == PullResult(2, at(2), at(3))
    assert read_as_dict(table) == {1: "moved", 2: "early", 5: "same stamp"}
    assert table.pull(source_df) == PullResult(1, at(3), at(3))
    assert read_as_dict(table) == {1: "moved", 2: "early", 5: "same stamp"}


def test_pull_keeps_rows_at_watermark_when_batch_lacks_that_timestamp(table, prices):
    assert table.pull(prices((4, "late", at(1)))) == PullResult(0, at(2), None)
    table.pull(prices((5, "later", at(2, 16))))
    assert read_as_dict(table) == {1: "old", 2: "early", 3: "last", 5: "later"}


def test_merge_rewrites_only_affected_partitions(table, prices):
    table.merge(Batch.of(prices((3, "revised", at(2)), (9, "new", at(5))), PRICE_FACTS))
    written_partitions = {
        path.split("/")[-2]
        for path in table.read().inputFiles()
        if "stored_day" in path
    }
    assert written_partitions == {"stored_day=2026-05-02", "stored_day=2026-05-05"}
    assert read_as_dict(table) == {1: "old", 2: "early", 3: "revised", 9: "new"}


def test_watermark_is_max_timestamp_after_late_append_and_partition_delete(
    table, prices
):
    table.append(prices((4, "late", at(1))))
    assert table.watermark() == at(2)
    table.replace_days([date(2026, 5, 2)], prices())
    assert table.watermark() == at(1)


def test_new_ids_increase_in_feed_order_and_exceed_purged_ids(table, prices):
    table.purge_through(at(2))
    assert read_as_dict(table) == {}
    feed_df = prices(
        (1, "c", at(4)), (9, "b", at(3)), (8, "a", at(3))
    ).withColumnsRenamed({"fact_id": "page_id", "extracted_at": "run_at"})
    table.load_days(
        [date(2026, 5, 3), date(2026, 5, 4)], feed_df.selectExpr("*", "0 AS record_no")
    )
    symbols_by_id = read_as_dict(table)
    assert min(symbols_by_id) > 3
    assert [symbols_by_id[fact_id] for fact_id in sorted(symbols_by_id)] == [
        "a",
        "b",
        "c",
    ]


def test_audit_counts_all_constraint_violations(spark, prices):
    prices_df = prices(
        (1, "A", at(1)), (1, "a", at(1)), (None, None, at(1)), (2, "X" * 21, None)
    )
    stocks_df = make_dataframe(spark, [("A", "Known")], schemas.STOCKS)
    report_df = audit.count_constraint_violations(
        "prices", prices_df.fillna(1.0, "price"), stocks_df
    )
    violations = dict(collect_sorted_rows(report_df, "check_name", "violations"))
    assert violations == {
        "unique_key": 3,
        "not_null": 1,
        "max_length": 1,
        "known_symbol": 2,
    }
