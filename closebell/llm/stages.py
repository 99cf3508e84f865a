"""Pipeline stages from raw documents to packed training sequences, with production settings.

Each stage takes a session, the previous stage's output and the data directory. All but the last
preserve the input columns, regardless of their names. Texts are never truncated, and empty input
gives empty output.
"""

import math
import os
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.llm import language, mixing
from closebell.llm.domains import fit_domain_classifier
from closebell.llm.frames import restore_passthrough_columns, alias_passthrough_columns
from closebell.llm.near_duplicates import drop_near_duplicates
from closebell.llm.packing import pack_pieces
from closebell.llm.substring_dedup import remove_repeated_passages
from closebell.llm.tokens import tokenize_into_pieces

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2_048
MIXING_EXPONENT = 0.5
LOW_QUALITY = "low_quality"
LOW_QUALITY_DISCOUNT = 0.25


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``, stored as a single Parquet file or a directory of them."""
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop texts with no letters or an ambiguous language, and fill in null ``lang`` values.

    This drops null and empty texts and those where two languages tie. Duplicate rows get the same
    result. The model trains on documents with a language label; if none has one, all are kept.
    """
    model = language.fit_language_model(docs)
    if not model.languages:
        return docs
    predictions = language.identify_languages(
        alias_passthrough_columns(docs, "text", "lang"), model
    )
    identified_docs = predictions.filter(
        f"lang_pred != '{language.UNDETERMINED}' AND NOT ambiguous"
    )
    return restore_passthrough_columns(
        identified_docs, docs, lang=F.coalesce("lang", "lang_pred")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate group (Jaccard >= 0.8 on five-word shingles).

    Duplicate rows are kept once. Texts with no words and rows with a null id are never matched.
    """
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove 50-word windows found in an earlier document, and drop documents this leaves empty.

    ``n_chars`` is recomputed. Null and empty texts and rows with a null id are left unchanged.
    Rows with the same id are not deduplicated against each other.
    """
    input_docs = alias_passthrough_columns(docs, "doc_id", "text", "n_chars").drop(
        "n_chars"
    )
    deduplicated_docs = remove_repeated_passages(input_docs, window=50)
    remaining_docs = deduplicated_docs.filter("size(removed) = 0 OR text != ''")
    return restore_passthrough_columns(
        remaining_docs, docs, n_chars=F.length("text").cast("long")
    )


def assign_mixing_rates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Run ``compute_mixing_rates``, weighting sources and domains by the square root of their size.

    Training examples come from the ``labels`` table. A high-quality document's domain is its
    language; low-quality documents form a separate domain, downweighted to a quarter. Rates are
    uncapped, so a small source is oversampled as much as its target requires.
    """
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    domain_sql = (
        f"CASE quality WHEN 1 THEN lang WHEN 0 THEN '{LOW_QUALITY}' END AS domain"
    )
    examples = docs.select("doc_id", "lang").join(labels.distinct(), "doc_id")
    classifier = fit_domain_classifier(docs, examples.selectExpr("doc_id", domain_sql))
    compute_tempered_targets = mixing.make_tempered_targets(MIXING_EXPONENT)

    def compute_domain_targets(token_counts: mixing.Weights) -> mixing.Weights:
        weights = compute_tempered_targets(token_counts)
        return {
            **weights,
            LOW_QUALITY: LOW_QUALITY_DISCOUNT * weights.get(LOW_QUALITY, 0),
        }

    return mixing.compute_mixing_rates(
        docs,
        classifier,
        compute_domain_targets,
        compute_tempered_targets,
        most_rate=math.inf,
    )


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample each document zero or more times, according to ``assign_mixing_rates``.

    Copies keep their id. Texts with no words are dropped, null sources count as one source, and
    duplicate rows are sampled identically.
    """
    docs_with_rates = assign_mixing_rates(
        spark,
        alias_passthrough_columns(docs, "doc_id", "text", "lang", "source"),
        data_dir,
    )
    return restore_passthrough_columns(mixing.explode_copies(docs_with_rates), docs)


def pack_sequences(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return the pieces from ``tokenize_documents`` with their token ``ids`` and sequence position.

    The output has everything ``packing.assemble_sequences`` needs to build one row per sequence.
    """
    return pack_pieces(tokenize_documents(docs, tokenizer_dir), SEQUENCE_TOKENS)


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize each document and split its token ids into pieces that fit in a sequence.

    Every row, including duplicates, gets its own pieces. A null or empty text yields only the end
    token. ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_into_pieces(docs, tokenizer_path, SEQUENCE_TOKENS)
