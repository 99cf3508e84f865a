"""Synthetic test documents and pure-Python reference implementations of the operators."""

import os
import random
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import combinations, groupby

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import make_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that the operators use for intermediate columns, and names that need escaping.
COLLIDING_COLUMNS = (
    *(
        "id",
        "tag",
        "row",
        "key",
        "node",
        "group",
        "range",
        "home",
        "guest",
        "shard",
        "slot",
    ),
    *(
        "cut",
        "result",
        "repeats",
        "words",
        "rows",
        "shares",
        "pos",
        "col",
        "a.b",
        "two `words`",
    ),
    "_given_1",
)

Docs = Sequence[tuple]


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    return make_dataframe(spark, rows, StructType.fromDDL(schema))


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add the ``COLLIDING_COLUMNS``, each with its own name as its value."""
    return df.select("*", *(F.lit(name).alias(name) for name in COLLIDING_COLUMNS))


def assert_colliding_columns_preserved(result: pa.Table) -> None:
    for name in COLLIDING_COLUMNS:
        assert set(result[name].to_pylist()) == {name}


def stored(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        os.path.join(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def random_words(
    seed: object, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzäé"
) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(count)]


def random_text(
    seed: object, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzäé"
) -> str:
    return " ".join(random_words(seed, count, alphabet))


def replace_random_words(text: str, seed: object, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    positions = random.Random(str(seed)).sample(range(len(words)), num_edits)
    for position, word in zip(positions, random_words(seed, num_edits)):
        words[position] = word
    return " ".join(words)


def flags_to_spans(flags: Iterable[bool]) -> list[dict]:
    spans, offset = [], 0
    for flag, run in groupby(flags):
        size = len(list(run))
        if flag:
            spans.append({"start": offset, "end": offset + size})
        offset += size
    return spans


def shingles(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 4, 1)) if words else ()
    return frozenset(tuple(words[i : i + 5]) for i in starts)


def brute_force_near_duplicates(docs: Docs, threshold: float) -> list[tuple]:
    """Cluster near-duplicates by computing the Jaccard similarity of every pair of documents."""
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text in docs]
    roots = {doc_id: doc_id for doc_id, _ in docs}
    candidates = [
        (doc_id, doc_shingles)
        for doc_id, doc_shingles in shingle_sets
        if doc_id is not None and doc_shingles
    ]
    min_similarity = Fraction(str(threshold))
    for (left_id, left), (right_id, right) in combinations(candidates, 2):
        if roots[left_id] != roots[right_id] and not left.isdisjoint(right):
            if len(left & right) >= min_similarity * len(left | right):
                low, high = sorted([roots[left_id], roots[right_id]])
                roots = {
                    doc_id: low if root == high else root
                    for doc_id, root in roots.items()
                }
    return [
        (doc_id, len(doc_shingles), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, doc_shingles in shingle_sets
    ]


def flag_duplicate_words(docs: Docs, window: int) -> dict[tuple, list[bool]]:
    """For each distinct row, flag the words in windows that also occur in a lower-id document."""
    words_by_row = {row: (row[1] or "").encode().split() for row in docs}
    doc_ids_by_ngram = defaultdict(set)
    for (doc_id, _), words in words_by_row.items():
        for i in range(len(words) - window + 1 if doc_id is not None else 0):
            doc_ids_by_ngram[b" ".join(words[i : i + window])].add(doc_id)
    flags = {row: [False] * len(words) for row, words in words_by_row.items()}
    for row, words in words_by_row.items():
        for i in range(len(words) - window + 1 if row[0] is not None else 0):
            if min(doc_ids_by_ngram[b" ".join(words[i : i + window])]) < row[0]:
                flags[row][i : i + window] = [True] * window
    return flags


def flag_duplicate_bytes(docs: Docs, window: int) -> dict[tuple, list[bool]]:
    """For each distinct row, flag the bytes in windows that occur more than once."""
    bytes_by_row = {row: (row[1] or "").encode() for row in docs}
    window_counts = Counter(
        hash(text[i : i + window])
        for text in bytes_by_row.values()
        for i in range(len(text) - window + 1)
    )
    flags = {row: [False] * len(text) for row, text in bytes_by_row.items()}
    for row, text in bytes_by_row.items():
        for i in range(len(text) - window + 1):
            if window_counts[hash(text[i : i + window])] > 1:
                flags[row][i : i + window] = [True] * window
    return flags
