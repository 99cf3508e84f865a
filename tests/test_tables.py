"""Tests for table storage, scratch directories and concurrent steps."""

import time
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from closebell.schemas import build_schema
from closebell.session import run_concurrently
from closebell.sources import workspace
from closebell.sources.tables import Table
from closebell.sources.versions import VersionStore
from tests.support import make_dataframe, collect_sorted_rows

EVENTS_SCHEMA = build_schema(name="string", at="timestamp_ntz", amount="long")


def day(day_of_month: int) -> date:
    return date(2026, 1, day_of_month)


def names(df) -> str:
    return "".join(name for (name,) in collect_sorted_rows(df, "name"))


@pytest.fixture
def events(spark):
    """Return a factory that builds events at 23:59 from ``name=day_of_month`` arguments."""

    def make_events(amount: int = 0, **days: int):
        rows = [
            (name, datetime(2026, 1, day_of_month, 23, 59), amount)
            for name, day_of_month in days.items()
        ]
        return make_dataframe(spark, rows, EVENTS_SCHEMA)

    return make_events


@pytest.fixture
def table(spark, tmp_path, events) -> Table:
    events_table = Table(spark, str(tmp_path / "events"), day_column="at")
    events_table.overwrite(events(a=1, b=2, c=3))
    return events_table


def test_replace_days_preserves_other_partitions_and_earlier_snapshots(table, events):
    snapshot_df = table.read()
    table.replace_days([day(2), day(3)], events(d=2, e=4))
    table.append(events(f=1, g=2))
    table.replace_days([day(4)], events())
    assert names(table.read()) == "adfg"
    assert names(table.read(since=day(2))) == "dg"
    assert names(table.read(before=day(2))) == "af"
    assert names(table.read_days([day(1), day(3)])) == "af"
    assert names(table.read_days([])) == ""
    assert names(snapshot_df) == "abc"
    assert set(snapshot_df.inputFiles()) < set(table.read().inputFiles())


@pytest.mark.parametrize("day_column", ["at", None])
def test_upsert_replaces_rows_by_key(spark, tmp_path, events, day_column):
    table = Table(spark, str(tmp_path), day_column)
    table.upsert(events(1, a=1, b=1, c=2), ["name"])
    table.upsert(events(2, b=1, d=3), ["name"])
    assert collect_sorted_rows(table.read(), "name", "amount") == [
        ("a", 1),
        ("b", 2),
        ("c", 1),
        ("d", 2),
    ]


def test_failed_write_leaves_data_and_metadata_unchanged(table, events):
    table.append(events(d=4), progress=1)
    failing_df = events(x=1).selectExpr("name", "at", "bigint(name) AS amount")
    for write in (table.overwrite, table.append):
        with pytest.raises(PySparkException):
            write(failing_df, progress=2)
    assert (names(table.read()), table.notes()) == ("abcd", {"progress": 1})


def test_append_rejects_schema_mismatch(table, events):
    with pytest.raises(ValueError, match="holds"):
        table.append(events(d=4).drop("amount"))


def test_writes_are_visible_across_table_instances(spark, table, events):
    Table(spark, table.location).replace_days([day(3)], events(z=9))
    assert names(table.read()) == names(Table(spark, table.location).read()) == "abz"


def test_reading_replaced_or_new_days_skips_base_files(table, events):
    base_files = set(table.read().inputFiles())
    table.replace_since(day(2), events(d=4))
    assert (names(table.read()), table.last_day()) == ("ad", day(4))
    for df in (table.read(since=day(2)), table.read_days([day(3), day(4)])):
        assert names(df) == "d"
        assert base_files.isdisjoint(df.inputFiles())


def test_compaction_leaves_one_partition_directory_per_day(table, events):
    table.replace_days([day(3)], events(d=2, e=4), progress=1)
    table.append(events(f=4))
    table.compact()
    assert (names(table.read()), table.notes()) == ("abdef", {"progress": 1})
    partition_dirs = {Path(path).parent for path in table.read().inputFiles()}
    assert sorted(path.name for path in partition_dirs) == [
        f"stored_day={day(n)}" for n in (1, 2, 4)
    ]


def test_commit_from_stale_version_fails(spark, tmp_path):
    first_writer = VersionStore(spark, str(tmp_path))
    second_writer = VersionStore(spark, str(tmp_path))
    stale_version = second_writer.current()
    first_writer.publish(first_writer.current(), owner="first")
    with pytest.raises(FileExistsError):
        second_writer.publish(stale_version, owner="second")
    assert second_writer.current()["owner"] == "first"


def test_external_files_are_read_but_never_modified(spark, tmp_path, events):
    source_dir = tmp_path / "source"
    events(a=1, b=2).write.parquet(str(source_dir))
    original_contents = {path: path.read_bytes() for path in source_dir.iterdir()}
    table = Table(spark, str(tmp_path / "table"), "at")
    table.create(EVENTS_SCHEMA, adopt=str(source_dir))
    table.replace_days([day(2)], events(c=2))
    table.create(EVENTS_SCHEMA)
    assert names(table.read()) == "ac"
    assert {
        path: path.read_bytes() for path in source_dir.iterdir()
    } == original_contents


def test_read_raises_for_missing_table_but_not_empty_table(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.create(EVENTS_SCHEMA)
    assert (table.read().schema, table.read().count()) == (EVENTS_SCHEMA, 0)


def test_unreferenced_directories_are_listed_but_not_deleted(table, events):
    assert table.unused_folders() == []
    table.overwrite(events(d=4))
    (unused_dir,) = table.unused_folders()
    assert Path(unused_dir).exists()
    assert not any(unused_dir in path for path in table.read().inputFiles())


def test_temporary_steps_remove_only_their_own_directories(spark, events):
    def get_input_files(df) -> list[Path]:
        return [Path(path.removeprefix("file://")) for path in df.inputFiles()]

    retained_files = get_input_files(workspace.materialize(events(a=1)))
    with workspace.temporary_steps():
        (temp_files,) = run_concurrently(
            spark, lambda: get_input_files(workspace.materialize(events(b=2)))
        )
    assert temp_files and not any(path.exists() for path in temp_files)
    assert retained_files and all(path.exists() for path in retained_files)
    assert str(retained_files[0]).startswith(
        workspace.get_checkpoint_dir(spark).removeprefix("file:")
    )


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", {}.get)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(spark)
    monkeypatch.setattr(
        spark.conf, "get", {"spark.checkpoint.dir": "hdfs:///shared/"}.get
    )
    assert workspace.new_scratch_path(spark, "step").startswith(
        "hdfs:///shared/closebell/step-"
    )


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, lambda: finished.append(time.sleep(0.2)))
    assert finished


@pytest.mark.parametrize("write", [Table.overwrite, Table.overwrite_by_day])
def test_table_compresses_prices_better_than_default_parquet_write(
    spark, tmp_path, write
):
    def get_size_bytes(dir_name: str) -> int:
        return sum(
            path.stat().st_size for path in (tmp_path / dir_name).rglob("*.parquet")
        )

    df = spark.range(50_000, numPartitions=1).selectExpr(
        "DATE'2026-01-01' AS at", "round(rand(0) * 10000, 2) AS price"
    )
    df.write.parquet(str(tmp_path / "plain"))
    write(Table(spark, str(tmp_path / "table"), "at"), df)
    assert get_size_bytes("table") < 0.8 * get_size_bytes("plain")


def test_directory_stays_in_use_while_subset_references_it(
    spark, tmp_path, events, monkeypatch
):
    parent, subset = (
        Table(spark, f"file://{tmp_path}/{name}") for name in ("whole", "subset")
    )
    parent.overwrite_with_subsets(events(a=1, b=2), "name", {"a": subset})
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(subset, "_publish", lambda *args, **kwargs: 1 / 0)
        parent.overwrite_with_subsets(events(c=3), "name", {"a": subset})
    assert (names(parent.read()), names(subset.read()), parent.unused_folders()) == (
        "c",
        "a",
        [],
    )
    parent.overwrite_with_subsets(events(c=3), "name", {"a": subset})
    assert (names(subset.read()), len(parent.unused_folders())) == ("", 2)
