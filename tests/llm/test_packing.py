import math
import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from closebell.llm import queries, stages, tokens
from closebell.llm.packing import (
    assemble_sequences,
    pack_pieces,
    pack_by_sum_of_squares,
)
from closebell.llm.tokens import tokenize_into_pieces
from tests.llm import corpus
from tests.llm.corpus import random_text, table
from tests.support import assert_same_rows, collect_sorted_rows


def tokenizer_path(filename: str = stages.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def reference_chunks(
    docs: list[tuple], tokenizer_file: str, max_length: int
) -> list[tuple]:
    """Tokenize each text in a single call and split it into chunks of at most ``max_length`` tokens."""
    texts = [text or "" for _, text in docs]
    encodings = Tokenizer.from_file(tokenizer_file).encode_batch(
        texts, add_special_tokens=False
    )
    return [
        (doc_id, start // max_length, start, len(chunk), chunk.tobytes())
        for (doc_id, _), encoding in zip(docs, encodings)
        for token_ids in [np.array([*encoding.ids, 0], "<u4")]
        for start in range(0, len(token_ids), max_length)
        for chunk in [token_ids[start : start + max_length]]
    ]


def count_sequences(packed, capacity: int) -> int:
    """Return the number of sequences, asserting that each is contiguous and within ``capacity``."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in collect_sorted_rows(
        packed, "sequence_id", "offset", "length"
    ):
        sequences[sequence_id].append((offset, length))
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks))
        assert (
            list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= capacity
        )
    return len(sequences)


def test_packing_is_within_one_percent_of_lower_bound_on_full_tables(
    spark, full_tables
):
    docs = corpus.stored(full_tables, "documents", "doc_id", "text")
    expected = [
        (*row, zlib.crc32(token_bytes))
        for *row, token_bytes in reference_chunks(docs, tokenizer_path(), 2048)
    ]
    packed = queries.packed_sequences(spark, full_tables).toArrow()
    assert_same_rows(packed.drop_columns(["sequence_id", "offset"]), expected)
    assert count_sequences(packed, 2048) <= 1.01 * math.ceil(
        sum(row[3] for row in expected) / 2048
    )


@pytest.mark.parametrize("name", [stages.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_token_ids_match_reference_on_edge_cases(spark, monkeypatch, name):
    monkeypatch.setattr(tokens, "MOST_REMEMBERED_WORDS", 100)
    texts = [None, "", " \n", "a " * 63, "a " * 64, "it's O'Neil   's 1234 ?!", " "]
    texts += ["e ́ é ΟΔΟΣ İ ǅ \U0001f600x \x1c\x85\0", "a<|endoftext|>b <|ENDOFTEXT|>"]
    docs = [
        *enumerate(texts),
        (None, "no id"),
        (9, "twice"),
        (9, "twice"),
        (10, random_text(0, 200_000)),
    ]
    chunks_df = tokenize_into_pieces(
        corpus.with_colliding_columns(table(spark, docs)), tokenizer_path(name), 64
    )
    assert_same_rows(chunks_df, reference_chunks(docs, tokenizer_path(name), 64))


def test_each_bin_assignment_minimizes_sum_of_squares():
    def sum_of_squares(bin_loads: Counter) -> int:
        return sum(
            count**2 for load, count in Counter(bin_loads.values()).items() if load < 20
        )

    lengths = np.random.default_rng(0).integers(1, 21, 400)
    bin_loads = Counter()
    for length, assigned_bin in zip(lengths, pack_by_sum_of_squares(lengths, 20)):
        feasible_bins = [
            bin_id
            for bin_id in range(len(bin_loads) + 1)
            if bin_loads[bin_id] + length <= 20
        ]
        costs = {
            bin_id: (
                sum_of_squares(bin_loads + Counter({bin_id: length})),
                -bin_loads[bin_id],
            )
            for bin_id in feasible_bins
        }
        assert costs[assigned_bin] == min(costs.values())
        bin_loads[assigned_bin] += length


def test_sharded_packing_preserves_duplicate_rows_and_extra_columns(spark):
    lengths = [
        (int(length),) for length in np.random.default_rng(0).integers(1, 40, 3_000)
    ]
    input_df = corpus.with_colliding_columns(
        table(spark, lengths + [(64,), (16,)] * 500, "length long")
    )
    packed = pack_pieces(input_df, capacity=64, shard_pieces=500).toArrow()
    assert len(packed) == 4_000
    assert count_sequences(packed, 64) <= 1.01 * sum(packed["length"].to_pylist()) / 64
    corpus.assert_colliding_columns_preserved(packed)


def test_assembled_sequences_preserve_chunk_token_ids(spark):
    docs = [(n, random_text(n, n)) for n in range(40)]
    chunks_df = tokenize_into_pieces(table(spark, docs), tokenizer_path(), 32)
    unpacked = [
        (doc_id, bytes(row.ids[4 * (end - length) : 4 * end]))
        for row in assemble_sequences(pack_pieces(chunks_df, 32)).collect()
        for doc_id, length, end in zip(
            row.doc_ids, row.lengths, accumulate(row.lengths)
        )
    ]
    assert_same_rows(chunks_df.select("doc_id", "ids"), unpacked)


def test_rejects_invalid_chunk_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            table(spark, [(None,), (0,), (8,), (9,)], "length long"), capacity=8
        )


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_pieces(tokenize_into_pieces(table(spark, []), tokenizer_path())).collect()
        == []
    )
