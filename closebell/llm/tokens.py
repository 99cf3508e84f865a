"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from closebell.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from closebell.llm.batches import Columns, to_binary_array, flatten_bytes, map_slices
from closebell.llm.words import split_words

ID = np.dtype("<u4")
MOST_REMEMBERED_WORDS = 300_000
WORDS_PER_CALL = 1_000
PUNCTUATION = '.,;:!?"#$%&*)]'
TRIAL = f" One  TRIAL,\ttwo\n3 words{PUNCTUATION} "


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, longest: int = 2_048, end_id: int = 0
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split into pieces of at most ``longest`` tokens.

    Returns ``doc_id``, the zero-based ``piece`` index, its ``start`` token offset in the document,
    its ``length``, and its ``ids`` as little-endian uint32 values. Null or empty text yields only
    the end token, and texts are never truncated. Each row is processed independently, including
    duplicates and rows without an id. Other columns are ignored. Empty input produces empty output.
    """
    # Workers reuse broadcast values across tasks, so the word cache persists between tasks too.
    shared = docs.sparkSession.sparkContext.broadcast(
        (Tokenizer.from_file(tokenizer_path), {})
    )
    return map_slices(
        docs.selectExpr(
            "CAST(doc_id AS BIGINT) AS doc_id", "make_valid_utf8(text) AS text"
        ),
        partial(_tokenize_and_split_batch, shared, longest, end_id),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _tokenize_and_split_batch(
    shared: Broadcast, longest: int, end_id: int, batch: pa.RecordBatch
) -> Columns:
    ids, offsets = _encode(batch["text"], *shared.value)
    ids = np.insert(ids, offsets[1:], end_id)
    token_counts = np.diff(offsets) + 1
    piece_counts = -(-token_counts // longest)
    row_indices = lengths_to_segment_ids(piece_counts)
    piece_indices = concat_ranges(0, piece_counts)
    lengths = np.minimum(token_counts[row_indices] - piece_indices * longest, longest)
    return {
        "doc_id": batch["doc_id"].take(row_indices),
        "piece": piece_indices,
        "start": piece_indices * longest,
        "length": lengths,
        "ids": to_binary_array(ids, lengths_to_offsets(lengths)),
    }


def _encode(
    texts: pa.Array, tokenizer: Tokenizer, cache: dict[str, bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the offsets that delimit each text.

    A tokenizer that drops whitespace, ignores case and splits off punctuation encodes each word
    independently of context. In that case only uncached words are tokenized, which is several
    times faster.
    """
    encode = partial(tokenizer.encode, add_special_tokens=False)
    if (
        encode(TRIAL).ids
        == _encode_by_word(pa.array([TRIAL]), tokenizer, {})[0].tolist()
    ):
        return _encode_by_word(texts, tokenizer, cache)
    encoded = [np.array(encode(text or "").ids, ID) for text in texts.to_pylist()]
    return np.concatenate(encoded), lengths_to_offsets([len(ids) for ids in encoded])


def _encode_by_word(
    texts: pa.Array, tokenizer: Tokenizer, cache: dict[str, bytes]
) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts)
    parts = _split_trailing_punctuation(words.vocabulary).dictionary_encode()
    encoded_parts = _encode_words_cached(
        parts.dictionary.to_numpy(zero_copy_only=False), tokenizer, cache
    )
    data, offsets = flatten_bytes(encoded_parts.take(parts.indices))
    data, offsets = flatten_bytes(to_binary_array(data, offsets[::2]).take(words.ids))
    return data.view(ID), offsets[lengths_to_offsets(words.counts)] // ID.itemsize


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word into two parts, between its last letter and any trailing ``PUNCTUATION``.

    Parts that contain only ASCII letters are lowercased.
    """
    data, offsets = flatten_bytes(words)
    split_points = (
        offsets[:-1] + pc.binary_length(pc.ascii_rtrim(words, PUNCTUATION)).to_numpy()
    )
    part_offsets = np.repeat(offsets, 2)[:-1]
    part_offsets[1::2] = np.where(
        np.strings.isalpha(data[split_points - 1].view("S1")), split_points, offsets[1:]
    )
    parts = to_binary_array(data, part_offsets).view(pa.large_string())
    return pc.if_else(pc.ascii_is_alpha(parts), pc.ascii_lower(parts), parts)


def _encode_words_cached(
    words: np.ndarray, tokenizer: Tokenizer, cache: dict[str, bytes]
) -> pa.Array:
    """Return each word's token ids as bytes, tokenizing only cache misses."""
    encoded = np.fromiter(map(cache.get, words), object, len(words))
    miss_indices = np.flatnonzero(np.equal(encoded, None))
    for start in range(0, len(miss_indices), WORDS_PER_CALL):
        batch_indices = miss_indices[start : start + WORDS_PER_CALL]
        encoded[batch_indices] = _encode_words(words[batch_indices].tolist(), tokenizer)
    cache.update(zip(words[miss_indices], encoded[miss_indices]))
    # Evict the newest entries first, since words first seen late tend to be the rarest.
    while len(cache) > MOST_REMEMBERED_WORDS:
        for _ in range(MOST_REMEMBERED_WORDS // 8):
            cache.popitem()
    return pa.array(encoded, pa.large_binary())


def _encode_words(words: list[str], tokenizer: Tokenizer) -> np.ndarray:
    """Return each word's token ids as bytes, using a single tokenizer call."""
    encoded = tokenizer.encode(" ".join(words), add_special_tokens=False)
    token_starts = np.fromiter(map(itemgetter(0), encoded.offsets), np.int64)
    word_offsets = token_starts.searchsorted(
        lengths_to_offsets([len(word) + 1 for word in words])
    )
    return to_binary_array(np.array(encoded.ids, ID), word_offsets).to_numpy(
        zero_copy_only=False
    )
