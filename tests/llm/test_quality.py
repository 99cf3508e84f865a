import zlib

import numpy as np
import pyarrow as pa
import pytest

from closebell.llm import queries
from closebell.llm.quality import (
    QualityModel,
    fit_quality_model,
    score_quality,
    count_terms,
)
from tests.llm import corpus
from tests.llm.corpus import random_text, table, random_words
from tests.support import collect_sorted_rows

LABELS_SCHEMA = "doc_id long, quality int"


def make_spam_text(seed: int, num_words: int) -> str:
    """Generate synthetic low-quality text."""
    return " ".join(f"{word.upper()}!!" for word in random_words(seed, num_words))


@pytest.fixture(scope="module")
def model(spark) -> QualityModel:
    docs = [
        (n, random_text(n, 60) if n % 2 else make_spam_text(n, 60)) for n in range(200)
    ]
    labels = [(n, n % 2) for n in range(201)] + [
        (None, 1),
        (1, None),
        (2, 7),
        (3, 1),
        (999, 0),
    ]
    input_df = corpus.with_colliding_columns(
        table(spark, [*docs, docs[0], (200, None), (None, "no id")])
    )
    return fit_quality_model(
        input_df, table(spark, labels, LABELS_SCHEMA), most_examples=120
    )


def test_holdout_recall_per_class_on_full_tables(spark, full_tables):
    labels = dict(corpus.stored(full_tables, "labels", "doc_id", "quality"))
    rows = queries.quality_scores(spark, full_tables).collect()
    assert len(rows) == len(corpus.stored(full_tables, "documents", "doc_id"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean(np.equal(predictions, label)) >= 0.9


def test_model_respects_training_example_limit(model):
    assert 110 < len(model.labels) == len(model.vectors) <= 120


def test_scores_match_brute_force_weighted_knn(spark, model):
    texts = [f"{random_text(-n, n)} {make_spam_text(-n, 300 - n)}" for n in range(300)]
    expected = []
    for vector in np.sqrt(count_terms(pa.array(texts))) @ model.projection:
        similarities = [
            vector @ example / np.linalg.norm(vector) for example in model.vectors
        ]
        weights, labels = zip(*sorted(zip(similarities, model.labels))[-7:])
        expected.append(np.average(labels, weights=weights))
    scores = dict(
        collect_sorted_rows(
            score_quality(table(spark, enumerate(texts)), model), "doc_id", "score"
        )
    )
    assert [scores[n] for n in range(300)] == pytest.approx(expected, abs=1e-8)
    assert any(0.1 < score < 0.9 for score in expected)


def test_handles_edge_case_rows(spark, model):
    texts = [
        None,
        "",
        " \n",
        random_text(-1, 300_000),
        make_spam_text(-1, 50),
        random_text(-2, 50),
        random_text(-2, 50),
    ]
    input_df = corpus.with_colliding_columns(
        table(spark, [(None, text) for text in texts])
    )
    scored = score_quality(input_df, model).toArrow()
    assert scored["score"].to_pylist() == [0, 0, 0, 1, 0, 1, 1]
    corpus.assert_colliding_columns_preserved(scored)


def test_knn_vote_includes_all_tied_neighbours(spark):
    docs_df = table(spark, [(n, "the same words") for n in range(40)])
    tied_model = fit_quality_model(
        docs_df, table(spark, [(n, int(n < 10)) for n in range(40)], LABELS_SCHEMA)
    )
    assert set(
        collect_sorted_rows(score_quality(docs_df, tied_model, neighbours=3), "score")
    ) == {(0.25,)}


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_model = fit_quality_model(table(spark, []), table(spark, [], LABELS_SCHEMA))
    assert collect_sorted_rows(
        score_quality(table(spark, [(1, "words")]), empty_model), "score"
    ) == [(0.5,)]
    assert collect_sorted_rows(
        score_quality(table(spark, [(1, None)]), model), "score"
    ) == [(0.0,)]
    assert score_quality(table(spark, []), model).collect() == []
