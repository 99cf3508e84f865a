"""Text quality scoring with a k-nearest-neighbours (k-NN) classifier.

Each text is a bag of hashed terms: words, word shapes, and word and phrase repeat distances.
A truncated SVD of the labelled texts' TF-IDF vectors defines a latent semantic space. The
labelled vectors are broadcast, and documents are compared against all of them in blocks. The
score is a vote of the nearest neighbours, weighted by cosine similarity.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.llm.arrays import (
    lengths_to_offsets,
    mark_run_starts,
    gram_hashes,
    mix64,
    lengths_to_segment_ids,
    concat_ranges,
    normalize_rows,
)
from closebell.llm.batches import (
    Columns,
    to_binary_array,
    compute_struct_column,
    flatten_bytes,
    map_slices,
)
from closebell.llm.frames import sample_labelled_docs, with_struct_fields
from closebell.llm.words import split_words, hash_strings
from closebell.sources.workspace import temporary_steps

WORD_TERMS = 1_536
SHAPE_TERMS = 448
GAP_TERMS = 32
NUM_TERMS = WORD_TERMS + SHAPE_TERMS + 2 * GAP_TERMS
PHRASE_WORDS = 3
BLOCK_ROWS = 256
POWER_ITERATIONS = 4
TIE_TOLERANCE = 1e-9
TERM_COUNT_DTYPE = np.dtype([("term", "u2"), ("count", "u4")])


class QualityModel(NamedTuple):
    """A term-to-latent-space ``projection`` and the labelled unit ``vectors`` in that space."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, most_examples: int = 8_000, dimensions: int = 48
) -> QualityModel:
    """Fit on at most ``most_examples`` documents whose ``quality`` in ``labels`` is 0 or 1.

    The model holds at most ``(most_examples + NUM_TERMS) * dimensions`` values, regardless of
    corpus size. Rows with a null ``doc_id``, text or quality are ignored.
    """
    valid_labels = labels.filter("quality IN (0, 1)").selectExpr(
        "doc_id", "int(quality) AS label"
    )
    with temporary_steps():
        sample = sample_labelled_docs(docs, valid_labels, most_examples).select(
            "label", "text"
        )
        bags = map_slices(
            sample, _encode_sparse_counts, "label int, bag binary"
        ).toArrow()
    bags = bags.sort_by([("bag", "ascending"), ("label", "ascending")])
    iter_blocks = partial(_iter_dense_blocks, bags["bag"].combine_chunks())
    doc_freq = sum(
        ((block > 0).sum(axis=0) for block in iter_blocks()), np.zeros(NUM_TERMS)
    )
    idf = (1 + np.log((1 + len(bags)) / (1 + doc_freq)))[:, None]
    basis = np.random.default_rng(0).standard_normal(
        (NUM_TERMS, min(dimensions, len(bags)))
    )
    for _ in range(POWER_ITERATIONS if len(bags) else 0):
        gram_product = sum(block.T @ (block @ (idf * basis)) for block in iter_blocks())
        basis, singular_values, _ = np.linalg.svd(
            idf * gram_product, full_matrices=False
        )
        basis *= singular_values > TIE_TOLERANCE * singular_values[0]
    projection = idf * basis
    vectors = np.concatenate(
        [basis[:0], *(block @ projection for block in iter_blocks())]
    )
    return QualityModel(projection, normalize_rows(vectors), bags["label"].to_numpy())


def score_quality(
    docs: DataFrame, model: QualityModel, neighbours: int = 7
) -> DataFrame:
    """Add ``score``: the cosine-weighted fraction of a ``text``'s nearest examples with label 1.

    Examples tied with the farthest of the ``neighbours`` are included. Texts are never truncated,
    and identical texts get the same score. A text that is null or has no words scores 0. A text
    with no similar example, including when the model is empty, scores 0.5. Other columns pass
    through unless they share the output column's name. Empty input gives empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score_batch(batch: pa.RecordBatch) -> Columns:
        blocks = (
            batch["text"][start:][:BLOCK_ROWS]
            for start in range(0, len(batch), BLOCK_ROWS)
        )
        predict = partial(
            _compute_knn_scores, QualityModel(*broadcast_model.value), neighbours
        )
        return {
            "score": np.concatenate([predict(count_terms(texts)) for texts in blocks])
        }

    return with_struct_fields(
        docs, compute_struct_column(score_batch, "score double", text=F.col("text"))
    )


def count_terms(texts: pa.Array) -> np.ndarray:
    """Return the document-term count matrix. Each word adds one term of each of the four types."""
    words = split_words(texts)
    rows = lengths_to_segment_ids(words.counts)
    lowercase_hashes = hash_strings(pc.ascii_lower(words.vocabulary))[words.ids]
    salted_hashes = lowercase_hashes + mix64(rows.astype(np.uint64))
    phrase_hashes = gram_hashes(
        np.pad(salted_hashes, (0, PHRASE_WORDS - 1)), PHRASE_WORDS
    )
    is_full_phrase = (
        np.repeat(words.counts, words.counts) - concat_ranges(0, words.counts)
        >= PHRASE_WORDS
    )
    term_groups = [
        (lowercase_hashes % WORD_TERMS).astype(np.int64),
        WORD_TERMS + _compute_word_shapes(words.vocabulary)[words.ids],
        NUM_TERMS - 2 * GAP_TERMS + _bucket_repeat_distances(salted_hashes),
        NUM_TERMS
        - GAP_TERMS
        + _bucket_repeat_distances(phrase_hashes) * is_full_phrase,
    ]
    flat_indices = np.concatenate([rows * NUM_TERMS + terms for terms in term_groups])
    return np.bincount(flat_indices, minlength=len(texts) * NUM_TERMS).reshape(
        -1, NUM_TERMS
    )


def _compute_word_shapes(vocabulary: pa.Array) -> np.ndarray:
    """Hash each word's shape (its pattern of uppercase, lowercase, digits, symbols) to a term."""
    char_classes = np.arange(256, dtype=np.uint64)
    for first, last in ("09", "AZ", "az"):
        char_classes[ord(first) : ord(last) + 1] = ord(first)
    char_classes[128:] = ord("a")
    data, offsets = flatten_bytes(vocabulary)
    is_run_start = mark_run_starts(
        lengths_to_segment_ids(np.diff(offsets)), char_classes[data]
    )
    offsets = lengths_to_offsets(is_run_start)[offsets]
    run_hashes = mix64(
        char_classes[data[is_run_start]]
        + 256 * concat_ranges(0, np.diff(offsets)).astype(np.uint64)
    )
    return (np.add.reduceat(run_hashes, offsets[:-1]) % SHAPE_TERMS).astype(np.int64)


def _bucket_repeat_distances(values: np.ndarray) -> np.ndarray:
    """Return the bit length of the distance to each value's previous occurrence, or 0 if none."""
    index_bits = np.uint64(len(values).bit_length())
    sorted_keys = np.sort(
        values << index_bits | np.arange(len(values), dtype=np.uint64)
    )
    indices = (sorted_keys % (1 << index_bits)).astype(np.int64)
    buckets = np.empty(len(values), np.int64)
    buckets[indices] = np.frexp(
        np.diff(indices, prepend=0) * ~mark_run_starts(sorted_keys >> index_bits)
    )[1]
    return buckets


def _encode_sparse_counts(batch: pa.RecordBatch) -> Columns:
    counts = count_terms(batch["text"])
    rows, terms = counts.nonzero()
    entries = np.rec.fromarrays([terms, counts[rows, terms]], TERM_COUNT_DTYPE)
    return {
        "label": batch["label"],
        "bag": to_binary_array(entries, lengths_to_offsets((counts > 0).sum(axis=1))),
    }


def _iter_dense_blocks(bags: pa.Array) -> Iterator[np.ndarray]:
    for start in range(0, len(bags), BLOCK_ROWS):
        data, offsets = flatten_bytes(bags[start:][:BLOCK_ROWS])
        entries = data.view(TERM_COUNT_DTYPE)
        counts = np.zeros((len(offsets) - 1, NUM_TERMS))
        counts[
            lengths_to_segment_ids(np.diff(offsets) // TERM_COUNT_DTYPE.itemsize),
            entries["term"],
        ] = entries["count"]
        yield normalize_rows(np.sqrt(counts))


def _compute_knn_scores(
    model: QualityModel, neighbours: int, counts: np.ndarray
) -> np.ndarray:
    scores = np.where(counts.any(axis=1), 0.5, 0.0)
    if len(model.labels):
        similarities = (
            normalize_rows(np.sqrt(counts) @ model.projection) @ model.vectors.T
        )
        kth = -min(neighbours, len(model.labels))
        thresholds = np.maximum(
            np.partition(similarities, kth, axis=1)[:, [kth]] - TIE_TOLERANCE,
            TIE_TOLERANCE,
        )
        rows, neighbour_indices = np.divmod(
            np.flatnonzero(similarities >= thresholds), len(model.labels)
        )
        weights = similarities[rows, neighbour_indices]
        total_weight = np.bincount(rows, weights, len(counts))
        positive_weight = np.bincount(
            rows, weights * model.labels[neighbour_indices], len(counts)
        )
        np.divide(positive_weight, total_weight, out=scores, where=total_weight > 0)
    # Round off floating-point noise, which depends on a row's position in its block.
    return scores.round(9)
