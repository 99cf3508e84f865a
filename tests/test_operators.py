"""Tests comparing the generic operators with pure Python reference implementations."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from closebell.functions.sql import in_date_range
from closebell.operators.components import connected_components
from closebell.operators.lookback import read_rows_before
from closebell.operators.ranking import first_rows, last_rows, aggregate_with_last_row
from closebell.operators.series import MIN_CHUNK_ROWS_SETTING, CHUNK_COLUMN, SeriesSpec
from closebell.operators.smoothing import ewma_sorted
from closebell.operators.spans import collapse_runs
from closebell.schemas import build_schema
from tests.support import assert_same_rows, make_dataframe, collect_sorted_rows

READINGS_SCHEMA = build_schema(key="string", day="date", id="long", value="double")
SERIES = SeriesSpec("key", ("day", "id"), serial="id")
START_DATE = date(2026, 1, 1)


def skewed_readings(num_rows: int, num_days: int = 40) -> list[tuple]:
    """Generate rows with a hot key (about half the rows), many null keys and ids not in date order."""
    rng = Random(num_rows)
    keys = ["hot"] * 10 + [None] * 4 + ["", "ä", "b", "c", "d", "e"]
    return [
        (
            rng.choice(keys),
            START_DATE + timedelta(rng.choice([3, rng.randrange(num_days)])),
            row_id,
            rng.choice([None, *map(float, range(9))]),
        )
        for row_id in range(num_rows)
    ]


def group_by_key(rows: list[tuple]) -> list[list[tuple]]:
    rows_by_key = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[1:3]):
        rows_by_key[row[0]].append(row)
    return list(rows_by_key.values())


@pytest.mark.parametrize("before, after", [(49, 0), (0, 1), (3, 200)])
def test_chunked_window_matches_unchunked_window(spark, settings, before, after):
    settings(MIN_CHUNK_ROWS_SETTING, 10)
    rows = skewed_readings(2_000)
    actual_df = SERIES.with_window(
        make_dataframe(spark, rows, READINGS_SCHEMA),
        lambda window: {"total": F.sum("id").over(window.rowsBetween(-before, after))},
        before,
        after,
    )
    expected = [
        (
            *row,
            sum(
                frame_row[2]
                for frame_row in series[
                    max(position - before, 0) : position + after + 1
                ]
            ),
        )
        for series in group_by_key(rows)
        for position, row in enumerate(series)
    ]
    assert_same_rows(actual_df, expected)


def test_sampled_boundaries_give_balanced_chunks_and_exact_results(spark, settings):
    settings(MIN_CHUNK_ROWS_SETTING, 5_000)
    df = spark.range(200_000).selectExpr(
        "IF(id % 2 = 0, 'hot', string(id % 999)) AS key",
        f"DATE'{START_DATE}' AS day",
        "id",
    )
    chunk_sizes_df = SERIES.split(df, before=49).groupBy("key", CHUNK_COLUMN).count()
    assert chunk_sizes_df.agg(F.max("count")).first()[0] < 10_000
    lagged_df = SERIES.with_window(
        df, lambda window: {"old": F.lag("id", 49).over(window)}, 49
    )
    step_counts_df = (
        lagged_df.filter("key = 'hot'").groupBy(F.expr("id - old AS step")).count()
    )
    assert_same_rows(step_counts_df, [(None, 49), (98, 100_000 - 49)])


def test_short_series_are_not_chunked(spark):
    assert (
        SERIES.split(
            make_dataframe(spark, skewed_readings(500), READINGS_SCHEMA), before=49
        )
        is None
    )


def test_first_and_last_row_selection_returns_full_rows_including_nulls(spark):
    rows = skewed_readings(300)
    readings_df = make_dataframe(spark, rows, READINGS_SCHEMA)
    groups = group_by_key(rows)
    assert_same_rows(
        first_rows(readings_df, ["key"], SERIES.order), [group[0] for group in groups]
    )
    assert_same_rows(
        last_rows(readings_df, ["key"], SERIES.order), [group[-1] for group in groups]
    )
    assert_same_rows(
        aggregate_with_last_row(readings_df, ["key"], SERIES.order, rows="count(*)"),
        [(*group[-1], len(group)) for group in groups],
    )


def test_lookback_returns_last_n_rows_per_key_regardless_of_age(spark):
    since = START_DATE + timedelta(30)
    lookback_rows = 5
    rows = [
        *skewed_readings(600),
        ("new", since, -1, None),
        ("resumed", since, -2, None),
    ]
    rows += [
        ("resumed", START_DATE - timedelta(400 + n), 1000 + n, None) for n in range(9)
    ]
    readings_df = make_dataframe(spark, rows, READINGS_SCHEMA)
    keys_df = readings_df.filter("key IS DISTINCT FROM 'b'")
    actual_df = read_rows_before(
        lambda *date_range: readings_df.filter(in_date_range("day", *date_range)),
        SERIES,
        keys_df,
        since,
        lookback_rows,
    )
    history = group_by_key([row for row in rows if row[1] < since and row[0] != "b"])
    expected = [row for series in history for row in series[-lookback_rows:]]
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize("piece_rows", [10, 100_000])
def test_collapse_runs_merges_spans_across_chunks(spark, settings, piece_rows):
    settings(MIN_CHUNK_ROWS_SETTING, piece_rows)
    rng, rows = Random(1), []
    for key, num_runs in (("hot", 40), ("cold", 2)):
        for _ in range(num_runs):
            value = rng.choice([None, 1.0, 2.0])
            for _ in range(rng.choice([1, 1, 2, 90])):
                rows.append(
                    (key, datetime(2026, 3, 8, 2) + timedelta(0, 0, len(rows)), value)
                )
    expected = []
    for series in group_by_key(rows):
        spans = [list(run) for _, run in groupby(series, key=lambda row: row[2])]
        end_times = [span[0][1] for span in spans[1:]] + [None]
        expected += [
            (*span[0][:2], end, span[0][2], len(span))
            for span, end in zip(spans, end_times)
        ]
    readings_df = make_dataframe(
        spark, rows, build_schema(key="string", at="timestamp_ntz", value="double")
    )
    assert_same_rows(collapse_runs(readings_df, "key", "at", ["value"]), expected)


def test_ewma_preserves_state_across_arrow_batches(spark, settings):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rows, expected = skewed_readings(200), []
    for series in group_by_key(rows):
        average = None
        for *row_key, value in series:
            if value is not None:
                average = (
                    value if average is None else average + (value - average) * 0.3
                )
            expected.append((*row_key, average))
    partitioned_df = make_dataframe(spark, rows, READINGS_SCHEMA).repartition(2, "key")
    sorted_df = partitioned_df.sortWithinPartitions("key", *SERIES.order)
    assert_same_rows(ewma_sorted(sorted_df, "key", {"value": 0.3}), expected)


def test_connected_components_handles_chain_star_and_self_loop(spark):
    chain = Random(3).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (900, 900),
    ]
    edges_df = make_dataframe(
        spark, edges + [(b, a) for a, b in edges[:9]], build_schema(a="long", b="long")
    )
    roots = dict(collect_sorted_rows(connected_components(edges_df)))
    assert set(roots) == {*range(1, 60), *range(101, 200), 500}
    assert Counter(roots.values()) == {0: 59, 100: 100}
