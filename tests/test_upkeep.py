"""Tests for deduplicating snapshots and publishing the warehouse to the SQL catalog."""

from datetime import datetime
from math import nan
from pathlib import Path

import pytest

from closebell import cli, schemas
from closebell.plans import publish
from closebell.queries.market import MarketContext
from closebell.sources.sql_schema import SqlSchema
from closebell.warehouse.repeats import remove_repeats, find_duplicate_snapshots
from tests.support import (
    InjectedFailure,
    make_dataframe,
    collect_sorted_rows,
    write_tables,
)


def price_row(fact_id: int, day: int, microsecond: int = 0, **overrides) -> dict:
    timestamp = datetime(2026, 5, day, 15, 0, 0, microsecond)
    return {
        "fact_id": fact_id,
        "symbol": "A",
        "price": 1.5,
        "extracted_at": timestamp,
        **overrides,
    }


def test_deduplication_keeps_snapshot_with_highest_id(spark, tmp_path, outages):
    duplicate_rows = [price_row(1, 4), price_row(9, 4), price_row(2, 4)]
    duplicate_rows += [
        price_row(n, 5, symbol=None, high=nan, low=low)
        for n, low in ((3, 0.0), (4, -0.0))
    ]
    distinct_rows = [
        price_row(5, 4, 1),
        price_row(6, 4, symbol="a"),
        price_row(7, 4, symbol="A "),
    ]
    distinct_rows += [
        price_row(8, 4, low=0.0),
        price_row(10, 4, low=nan),
        price_row(11, 6),
    ]
    market = MarketContext(
        spark, write_tables(tmp_path, fact_stock_prices=duplicate_rows + distinct_rows)
    )
    table = market.create_warehouse().prices
    duplicates_df = find_duplicate_snapshots(table.read(), table.kind)
    assert collect_sorted_rows(duplicates_df, "row_id", "kept_id", "entity") == [
        (1, 9, "A"),
        (2, 9, "A"),
        (3, 4, None),
    ]

    outages.survive(lambda: remove_repeats(table), market.site.root)
    # Corrupt the external source file so that any attempt to read it fails.
    Path(market.path("fact_stock_prices")).write_text("unreadable")
    assert sorted(collect_sorted_rows(table.read(), "fact_id")) == [
        (n,) for n in range(4, 12)
    ]
    metadata_before = table.notes()
    cli.main(["remove-repeats", "--root", market.site.root])
    assert table.notes() == metadata_before


def test_catalog_points_to_new_data_only_after_rebuild_completes(
    spark, tmp_path, monkeypatch
):
    market = MarketContext(
        spark,
        write_tables(tmp_path, fact_stock_prices=[price_row(1, 4), price_row(2, 5)]),
    )
    warehouse = market.create_warehouse()
    schema = SqlSchema(spark, "moved", f"{tmp_path}/it's new")

    def get_published_counts() -> list[tuple]:
        return collect_sorted_rows(publish.count_published_rows(schema))

    def build_expected_counts(*daily_counts: tuple[int, int, int]) -> list[tuple]:
        names = (publish.SIGNAL_TABLE, publish.FEATURE_TABLE, publish.PRICE_VIEW)
        return [
            (name, object_type, datetime(2026, 5, day).date(), *counts)
            for name, object_type in zip(names, ("table", "table", "view"))
            for day, *counts in daily_counts
        ]

    def inject_failure(_features):
        raise InjectedFailure

    cli.main(["publish-catalog", "--root", market.site.root, "--schema", schema.name])
    revised_df = make_dataframe(
        spark,
        [price_row(3, 5), price_row(4, 5, symbol=None), price_row(5, 6)],
        schemas.PRICES,
    )
    warehouse.prices.replace_days(warehouse.prices.days_of(revised_df), revised_df)
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(publish, "trade_signals", inject_failure)
        publish.publish_analytics(warehouse, schema)
    assert get_published_counts() == build_expected_counts((4, 1, 1), (5, 1, 1))

    publish.publish_analytics(warehouse, schema)
    assert get_published_counts() == build_expected_counts(
        (4, 1, 1), (5, 2, 1), (6, 1, 1)
    )
    # Corrupt the mart's oldest partition so that the query fails unless the partition is pruned.
    (oldest_file,) = tmp_path.glob(
        f"*/{publish.SIGNAL_TABLE}/*/trade_date=2026-05-04/*.parquet"
    )
    oldest_file.write_text("unreadable")
    recent_rows_sql = f"SELECT fact_id FROM moved.{publish.SIGNAL_TABLE} WHERE trade_date > '2026-05-04'"
    assert collect_sorted_rows(spark.sql(recent_rows_sql)) == [(3,), (4,), (5,)]


def test_publish_does_not_overwrite_incompatible_table(spark, tmp_path):
    schema = SqlSchema(spark, "taken", str(tmp_path))
    schema.create()
    spark.range(3).write.saveAsTable("taken.numbers")
    release = schema.store(
        "other", spark.range(1).selectExpr("id", "1 AS part"), "part"
    )
    with pytest.raises(ValueError, match="another form"):
        schema.publish_table("numbers", release)
    assert schema.read("numbers").count() == 3
