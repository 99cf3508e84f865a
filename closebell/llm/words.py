"""Dictionary-encode the words in a batch of texts so each distinct word is processed once."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from closebell.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    find_equal_runs,
)


class Words(NamedTuple):
    """Words in document order as ``ids`` into a ``vocabulary``, with word ``counts`` per text."""

    ids: np.ndarray
    vocabulary: pa.Array
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word occurrence. Unlike ids, hashes are stable across batches."""
        return hash_strings(self.vocabulary)[self.ids]

    def bags(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return bag-of-words arrays of text index, word id and term frequency, ordered by text."""
        vocab_size = max(len(self.vocabulary), 1)
        text_word_keys = np.sort(
            lengths_to_segment_ids(self.counts) * vocab_size + self.ids
        )
        starts, frequencies = find_equal_runs(text_word_keys)
        return *np.divmod(text_word_keys[starts], vocab_size), frequencies


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace (space, tab, LF, VT, FF, CR). Null text yields no words."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    counts = np.diff(lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()])
    return Words(encoded.indices.to_numpy(), encoded.dictionary, counts)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))
