import numpy as np
import pyarrow as pa
import pytest

from closebell.llm import near_duplicates, odd_sketch
from closebell.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm import corpus
from tests.llm.corpus import replace_random_words, random_text, table, random_words
from tests.support import assert_same_rows, collect_sorted_rows


def test_handles_edge_cases_transitive_matches_and_threshold_boundary(spark):
    words = random_words("line", 400)
    long_text = random_text("long", 250_000)
    docs = [
        *[
            (1, None),
            (2, None),
            (3, ""),
            (4, " \t\n"),
            (5, "Two  words"),
            (6, "two\nWORDS"),
        ],
        *[(7, "ÄRGER"), (8, "ärger"), (9, "two words"), (-(2**63), "two words")],
        # The first pair shares 85 of 100 shingles; the second shares 84.
        *[(10, " ".join(words[:104])), (11, " ".join(words[:89]))],
        *[(12, " ".join(words[200:304])), (13, " ".join(words[200:288]))],
        *[
            (40 - step, " ".join(random_words("chain", 300)[6 * step :][:104]))
            for step in range(20)
        ],
        *[(50, long_text), (51, replace_random_words(long_text, 0, 500))],
        *[
            (60, random_text("a", 50)),
            (60, random_text("a", 50)),
            (60, random_text("b", 50)),
            (61, random_text("b", 50)),
        ],
        *[(None, random_text("a", 50)), (None, None)],
    ]
    result = find_near_duplicate_groups(
        corpus.with_colliding_columns(table(spark, docs)), 0.85
    ).toArrow()
    assert_same_rows(result, corpus.brute_force_near_duplicates(docs, 0.85))
    component_ids = dict(collect_sorted_rows(result, "doc_id", "component_id"))
    assert [component_ids[doc_id] for doc_id in (2, 8, 11, 13, 40, 51, 61)] == [
        2,
        8,
        10,
        13,
        21,
        50,
        60,
    ]


def test_splitting_large_buckets_into_blocks_preserves_matches(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SKETCHES_PER_BLOCK", 16)
    monkeypatch.setattr(near_duplicates, "SETS_PER_BLOCK", 8)
    original = random_text("crowd", 150)
    texts = [original] * 30 + [
        replace_random_words(original, seed, 1 + seed % 5) for seed in range(150)
    ]
    # Pairs that match each other but fall below the similarity threshold against the main cluster.
    texts += [
        replace_random_words(texts[33 + 5 * seed], -seed, 1) for seed in range(20)
    ]
    docs = [(n * 7919 % 1009, text) for n, text in enumerate(texts)]
    expected = corpus.brute_force_near_duplicates(docs, 0.85)
    assert (
        len(
            {
                component_id
                for doc_id, _, component_id, _ in expected
                if component_id != doc_id
            }
        )
        > 10
    )
    assert_same_rows(find_near_duplicate_groups(table(spark, docs), 0.85), expected)


def test_deduplication_keeps_one_full_row_per_group(spark):
    text = random_text("one", 200)
    other_text = random_text("other", 200)
    docs = [
        (3, text, "en"),
        (3, text, "en"),
        (4, replace_random_words(text, 0, 1)),
        (5, other_text),
        (6, None),
    ]
    input_df = corpus.with_colliding_columns(
        table(spark, [*docs, (None, text), (None, text)])
    )
    result = drop_near_duplicates(input_df).toArrow()
    assert result.column_names == input_df.columns
    assert sorted(result["doc_id"].fill_null(0).to_pylist()) == [0, 0, 3, 5, 6]
    corpus.assert_colliding_columns_preserved(result)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(table(spark, [])).count() == 0


def test_sketches_accurately_estimate_high_jaccard_similarity():
    pairs = [
        (
            text := random_text(seed, 400),
            replace_random_words(text, seed, 1 + seed % 10),
        )
        for seed in range(200)
    ]
    shingle_sets = [[corpus.shingles(text) for text in pair] for pair in pairs]
    exact = np.array(
        [len(left & right) / len(left | right) for left, right in shingle_sets]
    )
    sketches = [
        odd_sketch.build_odd_sketches(
            odd_sketch.compute_minhash_signatures(
                *odd_sketch.build_shingle_sets(texts, 5)
            )
        )
        for texts in map(pa.array, zip(*pairs))
    ]
    errors = odd_sketch.estimate_jaccard(*sketches) - exact
    assert abs(errors.mean()) < 0.005
    assert (
        np.std(errors / np.sqrt(exact * (1 - exact) / odd_sketch.NUM_PERMUTATIONS))
        < 1.2
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 0.99, 1])
def test_lsh_bands_fit_signature_and_bound_false_negative_rate(threshold):
    num_bands, rows_per_band = odd_sketch.choose_band_shape(threshold)
    assert num_bands * rows_per_band <= odd_sketch.NUM_PERMUTATIONS
    assert (1 - threshold**rows_per_band) ** num_bands <= 1e-7
