"""Check word- and byte-level substring deduplication against a brute-force sliding-window reference."""

import random
from itertools import compress
from os.path import commonprefix

import numpy as np
import pytest

from closebell.llm import queries, repeats, suffix_sort
from closebell.llm.substring_dedup import remove_repeated_passages
from closebell.llm.suffix_dedup import remove_repeated_bytes
from tests.llm import corpus
from tests.llm.corpus import (
    replace_random_words,
    random_text,
    flags_to_spans,
    table,
    random_words,
)
from tests.support import assert_same_rows, collect_sorted_rows


def edge_case_documents() -> list[tuple]:
    passage = random_words("passage", 200)
    long_text = random_text("long", 70_000)
    repeated_text = random_text("own", 90)
    words_50 = " ".join(passage[:50])
    bytes_400 = random_text("bytes", 200, "abcdefg")[:400]
    return [
        *[(1, None), (2, ""), (3, " \n "), (4, "short"), (5, "short")],
        (10, " ".join(passage)),
        (11, f"{random_text(11, 30)} {words_50} {random_text(-11, 30)}"),
        (
            12,
            f"{random_text(12, 30)} {' '.join(passage[100:149])} {random_text(-12, 30)}",
        ),
        (13, "\t\n ".join(passage[20:90]) + "\n"),
        (14, " ".join(passage).upper()),
        *[(15, f"<{bytes_400}>"), (16, f"[{bytes_400}]"), (17, f"({bytes_400[1:]})")],
        # These two halves would only count as a duplicate if windows crossed document boundaries.
        *[(18, " ".join(passage[130:170])), (19, " " + " ".join(passage[170:]))],
        *[
            (20, f"{repeated_text} {repeated_text}"),
            (21, "a" * 400),
            (22, "b" * 401),
            (23, "\0" * 3_000 + "x"),
        ],
        *[
            (24, "For " * 5_000 + repeated_text[:99] + " to be" * 300),
            (25, "For " * 60),
            (26, "né " * 130),
        ],
        *[(30, long_text), (31, replace_random_words(long_text, 0, 300))],
        *[
            (40, random_text(40, 99)),
            (40, random_text(40, 99)),
            (41, random_text(41, 99)),
            (41, random_text(41, 120)),
        ],
        *[
            (None, words_50),
            (None, random_text(50, 99)),
            (0, random_text(50, 99)),
            (None, None),
        ],
        (-7, random_text(11, 70)),
    ]


def overlapping_documents() -> list[tuple]:
    """Generate documents that share a passage and sometimes a prefix or suffix, plus exact duplicates."""
    passage = random_text("hot", 100)
    texts = [
        f"{random_text(n % 70, 40)} {passage} {random_text(-(n // 2), 40)}"
        for n in range(100)
    ]
    return [
        (n * 37 % 211, text)
        for n, text in enumerate(texts + [random_text("copy", 150)] * 50)
    ]


def two_letter_documents(separator: str) -> list[tuple]:
    rng = random.Random(0)
    lengths = [rng.randrange(200) for _ in range(60)]
    return [
        (n, separator.join(rng.choices("aaab", k=size)))
        for n, size in enumerate(lengths)
    ]


def assert_passages_cut(spark, docs: list[tuple], window: int) -> None:
    result = remove_repeated_passages(
        corpus.with_colliding_columns(table(spark, docs)), window
    ).toArrow()
    flags = corpus.flag_duplicate_words(docs, window)
    expected = [(row[0], len(flags[row]), flags_to_spans(flags[row])) for row in docs]
    assert_same_rows(result.select(["doc_id", "n_words", "removed"]), expected)
    actual_words = [
        (text or "").encode().split() for text in result["text"].to_pylist()
    ]
    expected_words = [
        drop_flagged((row[1] or "").encode().split(), flags[row]) for row in docs
    ]
    assert sorted(actual_words) == sorted(expected_words)
    corpus.assert_colliding_columns_preserved(result)


def assert_bytes_cut(spark, docs: list[tuple], window: int) -> None:
    result = remove_repeated_bytes(
        corpus.with_colliding_columns(table(spark, docs)), window
    ).toArrow()
    flags = corpus.flag_duplicate_bytes(docs, window)
    expected = [
        (
            *row,
            flags_to_spans(flags[row]),
            bytes(drop_flagged((row[1] or "").encode(), flags[row])),
        )
        for row in docs
    ]
    assert_same_rows(result.select(["doc_id", "text", "removed", "kept"]), expected)
    corpus.assert_colliding_columns_preserved(result)


def drop_flagged(items, flags: list[bool]) -> list:
    return list(compress(items, (not flag for flag in flags)))


@pytest.mark.parametrize(
    "check, window", [(assert_passages_cut, 50), (assert_bytes_cut, 400)]
)
def test_handles_edge_cases_and_repeats_of_exact_window_length(spark, check, window):
    check(spark, edge_case_documents(), window)


@pytest.mark.parametrize(
    "check, window", [(assert_passages_cut, 50), (assert_bytes_cut, 400)]
)
def test_finds_repeats_across_partitions_of_skewed_buckets(
    spark, monkeypatch, check, window
):
    monkeypatch.setattr(repeats, "RUNS_PER_PART", 1)
    check(spark, overlapping_documents(), window)


@pytest.mark.parametrize("part", [3, 1_000])
@pytest.mark.parametrize(
    "check, spacing", [(assert_passages_cut, " "), (assert_bytes_cut, "")]
)
def test_handles_low_entropy_texts_with_ties_and_short_periods(
    spark, monkeypatch, check, spacing, part
):
    monkeypatch.setattr(repeats, "RUNS_PER_PART", part)
    check(spark, two_letter_documents(spacing), 24)


def test_preserves_whitespace_around_retained_words(spark):
    docs = [
        (1, "b c d"),
        (2, " a\tb  c\nd\n\ne  f\n"),
        (3, "z\nb c d\n"),
        (4, " x  y "),
        (5, None),
    ]
    result_df = remove_repeated_passages(table(spark, docs), window=3)
    assert collect_sorted_rows(result_df, "doc_id", "text") == [
        docs[0],
        (2, " a\te  f\n"),
        (3, "z"),
        *docs[3:],
    ]


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_bytes])
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(table(spark, [])).collect() == []


@pytest.mark.parametrize(
    "query", [queries.repeated_passages, queries.repeated_byte_spans]
)
def test_texts_are_shuffled_once(spark, full_tables, settings, query):
    settings("spark.sql.adaptive.enabled", False)
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = query(spark, full_tables)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ReusedExchange [doc_id") == 1


@pytest.mark.parametrize("colliding_attempts", [0, 2])
def test_suffix_order_is_exact_even_after_hash_collisions(
    monkeypatch, colliding_attempts
):
    original_prefix_hashes = suffix_sort.prefix_hashes
    attempts = []

    def colliding_prefix_hashes(rows: np.ndarray, attempt: int) -> np.ndarray:
        attempts.append(attempt)
        return original_prefix_hashes(rows, attempt) >> (
            63 if attempt <= colliding_attempts else 0
        )

    monkeypatch.setattr(suffix_sort, "prefix_hashes", colliding_prefix_hashes)
    text = "".join(
        random.Random(0).choices(["abababababa", "b", "é"], [9, 1, 1], k=70)
    ).encode()
    starts = np.arange(len(text))
    rows = suffix_sort.build_suffix_matrix(
        np.frombuffer(text, np.uint8), starts, len(text), 100
    )
    suffix_array, lcp_lengths = suffix_sort.build_suffix_array(rows, starts // 500)
    expected = sorted(
        starts, key=lambda offset: (offset // 500, text[offset : offset + 100])
    )
    common_prefixes = [
        commonprefix([text[a:], text[b:]]) for a, b in zip(expected, expected[1:])
    ]
    assert suffix_array.tolist() == expected
    assert np.minimum(lcp_lengths, 100).tolist() == [
        -1 if rank % 500 == 0 else min(len(common_prefixes[rank - 1]), 100)
        for rank in starts
    ]
    assert len(attempts) == colliding_attempts + 1
