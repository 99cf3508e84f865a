import random

import pytest
from pyspark.sql import functions as F

from closebell.llm import fingerprints, successors
from closebell.llm.fingerprints import (
    diff_digest_sets,
    build_fingerprint,
    diff_fingerprints,
    hash_paragraphs,
)
from closebell.llm.successors import with_next_text
from tests.llm import corpus
from tests.llm.corpus import table
from tests.support import assert_same_rows


def make_paragraphs(numbers) -> str:
    return "\n".join(f"Paragraph {number}." for number in numbers)


@pytest.fixture(scope="module")
def compared(spark):
    rng = random.Random(0)
    text_pairs = [
        (None, None),
        (None, ""),
        (" \n\n", "one"),
        ("one", None),
        ("a\nb\na", " b\r\n\na"),
    ]
    text_pairs += [(make_paragraphs(range(20_000)), make_paragraphs(range(2, 20_001)))]
    text_pairs += [
        (make_paragraphs(range(3_000)), make_paragraphs(range(2_000, 5_000)))
    ]
    text_pairs += [
        tuple(make_paragraphs(rng.sample(range(size + 4), size)) for _ in "ab")
        for size in [*range(40)] * 5
    ]
    digests_df = table(
        spark, text_pairs, "old_text string, new_text string"
    ).withColumns(
        {name: hash_paragraphs(F.col(f"{name}_text")) for name in ("old", "new")}
    )
    old, new = F.col("old"), F.col("new")
    fingerprints_df = digests_df.withColumns(
        {"old_print": build_fingerprint(old), "new_print": build_fingerprint(new)}
    )
    stored_diff = diff_fingerprints(F.col("old_print"), F.col("new_print"))
    return fingerprints_df.withColumns(
        {"found": diff_digest_sets(old, new), "stored": stored_diff}
    ).collect()


def test_digest_diff_matches_exact_set_difference(compared):
    for row in compared:
        old, new = (
            {*map(str.strip, (text or "").split("\n"))} - {""} for text in row[:2]
        )
        assert (len(row.old), len(row.new)) == (len(old), len(new))
        assert row.found.removed == sorted({*row.old} - {*row.new})
        assert row.found.added == sorted({*row.new} - {*row.old})
        assert row.found.likeness == (
            len(old & new) / len(old | new) if old | new else 1
        )
        assert (row.old_print == row.new_print) == (old == new)


def test_table_width_scales_with_diff_size_not_text_size(compared):
    long_similar_pair, dissimilar_pair = compared[5:7]
    assert long_similar_pair.found.width == fingerprints.DEFAULT_WIDTH
    assert 4_000 < fingerprints.NUM_HASHES * dissimilar_pair.found.width < 25_000
    assert max(len(row.old_print) for row in compared) < 1_200


def test_fingerprint_diff_is_exact_within_capacity_and_null_otherwise(compared):
    for row in compared:
        assert row.stored == (
            row.found if row.found.width == fingerprints.DEFAULT_WIDTH else None
        )


@pytest.mark.parametrize("count", [0, 1, 2, 300])
def test_with_next_text_pairs_documents_in_id_order(spark, monkeypatch, count):
    monkeypatch.setattr(successors, "RANGES_PER_PARTITION", 4)
    texts = [None if n % 10 == 4 else f"text {n:03}" for n in range(count)]
    docs = [(n // 2 * 2**55 - 2**62 + 1, text) for n, text in enumerate(texts)]
    docs += docs[-1:] * (count // 100)
    expected = [(*row, next_row[1]) for row, next_row in zip(docs, docs[1:] + docs[:1])]
    input_df = corpus.with_colliding_columns(
        table(spark, [*reversed(docs), *[(None, "no id")] * (count % 7)])
    )
    result = with_next_text(input_df).toArrow()
    expected += [(None, "no id", None)] * (count % 7)
    assert_same_rows(result.select(["doc_id", "text", "next_text"]), expected)
    if count:
        corpus.assert_colliding_columns_preserved(result)
