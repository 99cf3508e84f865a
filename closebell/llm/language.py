"""Language identification with error-correcting output codes.

Each language is assigned a codeword. Each bit splits the languages into two classes and has a
naive Bayes classifier over hashed character n-grams. The predicted language is the one whose
codeword is nearest to the classifier margins under loss-weighted decoding, which weights each bit
by its accuracy on that language (Escalera, Pujol and Radeva, 2010). The other bits compensate for
a misclassified one, and a text is flagged as ambiguous if its two nearest codewords nearly tie.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.llm.arrays import softmax, find_equal_runs
from closebell.llm.batches import (
    Columns,
    compute_struct_column,
    map_slices,
    columns_to_numpy,
    matrix_to_list_array,
)
from closebell.llm.frames import sample_labelled_docs, with_struct_fields
from closebell.llm.words import split_words
from closebell.sources.workspace import temporary_steps

UNDETERMINED = "und"
MAX_LANGUAGES = 256
NGRAM_BUCKETS = 1 << 16
MAX_NGRAM_LENGTH = 4
SMOOTHING_WEIGHT = 0.02
# Weights are quantized to integer multiples of this, so sums do not depend on summation order.
WEIGHT_UNIT = 1 / 256


class LanguageModel(NamedTuple):
    """``codewords`` (+1 or -1) and ``reliability`` per language and bit; ``weights`` per n-gram."""

    languages: list[str]
    codewords: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray


def fit_language_model(
    examples: DataFrame, max_docs_per_language: int = 2_048
) -> LanguageModel:
    """Train on ``text`` and ``lang``, using up to ``max_docs_per_language`` documents per language.

    Rows with a null ``doc_id``, text or language are ignored.
    """
    labels = examples.selectExpr("doc_id", "lang AS label")
    with temporary_steps():
        sample = sample_labelled_docs(
            examples, labels, max_docs_per_language, per_label=True
        )
        label_rows = (
            sample.select("label").distinct().orderBy("label").take(MAX_LANGUAGES + 1)
        )
        languages = [row.label for row in label_rows]
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"A model holds at most {MAX_LANGUAGES} languages")
        codebook = codewords(len(languages))
        if not languages:
            return LanguageModel(
                [], codebook, codebook, np.zeros((NGRAM_BUCKETS, 1), np.int32)
            )
        train_df = sample.select(
            (F.array_position(F.lit(languages), F.col("label")) - 1).alias("language"),
            F.make_valid_utf8("text").alias("text"),
        )
        weights = _fit_bit_weights(train_df, codebook)
        return LanguageModel(
            languages,
            codebook,
            _estimate_bit_reliability(train_df, codebook, weights),
            weights,
        )


def identify_languages(
    docs: DataFrame, model: LanguageModel, least_lead: float = 0.1
) -> DataFrame:
    """Predict the language of ``text``, adding ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``.

    A text is ambiguous if its top two scores differ by less than ``least_lead``. Ties go to the
    language that sorts first. Texts are never truncated, and identical texts get identical
    results. If the text is null or has no letters, or the model has no languages, the result is
    ``und`` with score 0 and is not ambiguous. Other columns pass through unless a result column
    has the same name. Empty input produces empty output.
    """
    schema = "lang_pred string, score double, ambiguous boolean"
    predict = partial(_predict_language_batch, model, least_lead)
    return with_struct_fields(
        docs, compute_struct_column(predict, schema, text=F.make_valid_utf8("text"))
    )


def codewords(num_languages: int) -> np.ndarray:
    """Build an exhaustive codebook for up to six languages, or else a well-separated random one."""
    if num_languages <= 6:
        split_masks = np.arange(1, max(2 ** max(num_languages - 1, 0), 2))
        return (split_masks >> np.arange(num_languages)[:, None] & 1) * 2 - 1
    rng = np.random.default_rng(num_languages)
    balanced_splits = np.tile(
        np.arange(num_languages) % 2 * 2 - 1,
        (math.ceil(10 * math.log2(num_languages)), 1),
    )
    candidates = [rng.permuted(balanced_splits, axis=1).T for _ in range(100)]
    return min(
        candidates,
        key=lambda codebook: (codebook @ codebook.T)[
            np.triu_indices(num_languages, 1)
        ].max(),
    )


def score_codewords(margins: np.ndarray, model: LanguageModel) -> np.ndarray:
    """Score each text per language as the softmax of the negative weighted logistic loss."""
    distances = sum(
        np.einsum("tb,lb->tl", np.logaddexp(0, -sign * margins), weights)
        for sign in (1, -1)
        for weights in [model.reliability * (model.codewords == sign)]
    )
    return softmax(-distances)


def _fit_bit_weights(sample: DataFrame, codebook: np.ndarray) -> np.ndarray:
    """Compute each n-gram's quantized log-likelihood ratio between the two classes of each bit."""
    partial_counts = map_slices(
        sample, _count_ngrams, "language long, gram long, count double"
    )
    total_counts = (
        partial_counts.groupBy("language", "gram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    language, ngram, count = columns_to_numpy(total_counts, "language", "gram", "count")
    probs = np.zeros((len(codebook), NGRAM_BUCKETS))
    probs[language, ngram] = count / np.bincount(language, count)[language]
    probs += SMOOTHING_WEIGHT * (probs.mean(axis=0) + 1 / NGRAM_BUCKETS)
    if len(codebook) == 1:
        return np.zeros((NGRAM_BUCKETS, 1), np.int32)
    pos_probs, neg_probs = (
        probs.T @ (mask / mask.sum(axis=0)) for mask in (codebook > 0, codebook < 0)
    )
    return np.rint(np.log(pos_probs / neg_probs) / WEIGHT_UNIT).astype(np.int32)


def _estimate_bit_reliability(
    sample: DataFrame, codebook: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute each bit's accuracy on each language, normalized to sum to one per language."""

    def predict_bits(batch: pa.RecordBatch) -> Columns:
        margins, _ = _compute_margins(batch["text"], weights)
        return {
            "language": batch["language"],
            "signs": matrix_to_list_array(np.sign(margins)),
        }

    predictions = map_slices(sample, predict_bits, "language long, signs array<double>")
    by_bit = predictions.selectExpr("language", "posexplode(signs) AS (bit, sign)")
    means = by_bit.groupBy("language", "bit").agg(F.avg("sign").alias("sign")).toArrow()
    language, bit, mean_sign = columns_to_numpy(means, "language", "bit", "sign")
    accuracy = np.zeros(codebook.shape)
    accuracy[language, bit] = np.maximum(
        (1 + mean_sign * codebook[language, bit]) / 2, 1e-6
    )
    return accuracy / accuracy.sum(axis=1, keepdims=True)


def _extract_char_ngrams(
    vocabulary: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word id, letter flag and n-gram buckets per character of the space-joined words.

    ASCII punctuation and digits are treated as spaces, which may only appear at either end of an
    n-gram. Bucket 0 means there is no valid n-gram.
    """
    joined = "".join(f" {word}" for word in vocabulary.to_pylist()).lower()
    codepoints = np.frombuffer(
        (joined + " " * MAX_NGRAM_LENGTH).encode("utf-32-le"), np.uint32
    )
    is_letter = np.strings.isalpha(codepoints.view("U1"))
    size = len(joined)
    is_word_char = is_letter | (codepoints > 127)
    symbols = np.where(is_word_char, codepoints, ord(" "))
    hashes = np.zeros(size, np.uint32)
    within_word = np.ones(size, bool)
    ngrams = np.empty((MAX_NGRAM_LENGTH, size), np.int64)
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (hashes ^ hashes >> 15 ^ symbols[offset:][:size]) * np.uint32(
            0x9E3779B1
        )
        if offset >= 2:
            within_word &= is_word_char[offset - 1 :][:size]
        has_word_char = is_word_char[:size] | is_word_char[min(offset, 1) :][:size]
        ngrams[offset] = (hashes >> 16) * (within_word & has_word_char)
    return np.cumsum(codepoints[:size] == ord(" ")) - 1, is_letter[:size], ngrams


def _log_scale_frequencies(frequencies: np.ndarray) -> np.ndarray:
    """Apply sublinear term frequency scaling: ``1 + floor(log2(tf))``."""
    return np.frexp(frequencies)[1]


def _count_ngrams(batch: pa.RecordBatch) -> Columns:
    words = split_words(batch["text"])
    languages = batch["language"].to_numpy()
    text_ids, word_ids, frequencies = words.bags()
    char_to_word, _, ngrams = _extract_char_ngrams(words.vocabulary)
    batch_languages = np.unique(languages)
    counts = np.zeros((len(batch_languages), NGRAM_BUCKETS))
    for row, language in zip(counts, batch_languages):
        weights = np.bincount(
            word_ids,
            _log_scale_frequencies(frequencies) * (languages[text_ids] == language),
        )[char_to_word]
        row[1:] = sum(
            np.bincount(buckets, weights, NGRAM_BUCKETS) for buckets in ngrams
        )[1:]
    rows, ngram_ids = counts.nonzero()
    return {
        "language": batch_languages[rows],
        "gram": ngram_ids,
        "count": counts[rows, ngram_ids],
    }


def _compute_margins(
    texts: pa.Array, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's per-bit log odds divided by sqrt(size), and whether it has a letter."""
    words = split_words(texts)
    char_to_word, is_letter, ngrams = _extract_char_ngrams(words.vocabulary)
    by_char = np.column_stack(
        [is_letter, sum(weights.take(buckets, axis=0) for buckets in ngrams)]
    )
    by_word = np.add.reduceat(by_char, find_equal_runs(char_to_word)[0], dtype=np.int64)
    text_ids, word_ids, frequencies = words.bags()
    starts, _ = find_equal_runs(text_ids)
    totals = np.zeros((len(texts), by_char.shape[1]))
    totals[text_ids[starts]] = np.add.reduceat(
        by_word[word_ids] * _log_scale_frequencies(frequencies)[:, None], starts
    )
    letter_counts = totals[:, :1]
    return (
        totals[:, 1:] * WEIGHT_UNIT / np.sqrt(MAX_NGRAM_LENGTH * letter_counts + 1),
        letter_counts[:, 0] > 0,
    )


def _predict_language_batch(
    model: LanguageModel, least_lead: float, batch: pa.RecordBatch
) -> Columns:
    margins, has_letter = _compute_margins(batch["text"], model.weights)
    scores = np.zeros((len(batch), 2 + len(model.languages)))
    if model.languages:
        scores[has_letter, 2:] = score_codewords(margins[has_letter], model)
    second_best, best = np.sort(scores, axis=1)[:, -2:].T
    return {
        "lang_pred": pa.array([UNDETERMINED] * 2 + model.languages).take(
            scores.argmax(axis=1)
        ),
        "score": best,
        "ambiguous": (best > 0) & (best - second_best < least_lead),
    }
