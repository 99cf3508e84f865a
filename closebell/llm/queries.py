"""Queries that run each operator on a full table, called as ``query(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession

from closebell.functions.sql import with_sql
from closebell.llm import language, neighbours, quality, stages
from closebell.llm.near_duplicates import find_near_duplicate_groups
from closebell.llm.packing import pack_pieces
from closebell.llm.stages import read_table
from closebell.llm.substring_dedup import remove_repeated_passages
from closebell.llm.suffix_dedup import remove_repeated_bytes

REMOVED = "aggregate(removed, 0L, (total, span) -> total + span.end - span.start) AS n_removed"


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least 0.85 on five-word shingles."""
    return find_near_duplicate_groups(
        _read_texts(spark, data_dir), threshold=0.85, shingle_words=5
    )


def mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's most likely domain, mixing rate and number of sampled copies.

    Each row also has the target and achieved token counts for its source and for all domains.
    """
    docs_with_rates = stages.assign_mixing_rates(
        spark, read_table(spark, data_dir, "documents"), data_dir
    )
    argmax_sql = "array_max(transform(map_entries(posteriors), one -> struct(one.value, one.key)))"
    return with_sql(docs_with_rates, likeliest=argmax_sql).selectExpr(
        "doc_id",
        "source",
        "n_tokens",
        "likeliest.key AS domain",
        "likeliest.value AS membership",
        "to_json(posteriors) AS posteriors",
        "rate",
        "copies",
        "source_wanted",
        "source_reached",
        "to_json(domains_wanted) AS domains_wanted",
        "to_json(domains_reached) AS domains_reached",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of four folds from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = f"{_fold_sql(4)} = 2"
    model = language.fit_language_model(docs.filter(f"NOT {held_out}"))
    return language.identify_languages(docs.select("doc_id", "text"), model).selectExpr(
        "doc_id",
        f"({held_out}) IS NOT FALSE AS held_out",
        "lang_pred",
        "score",
        "ambiguous",
    )


def repeated_byte_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for removing all 400-byte windows that occur more than once."""
    return remove_repeated_bytes(_read_texts(spark, data_dir), window=400).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        REMOVED,
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for removing 50-word windows found in an earlier document."""
    words_sql = r"array_remove(split(coalesce(text, ''), '\\s'), '')"
    return remove_repeated_passages(_read_texts(spark, data_dir), window=50).selectExpr(
        "doc_id",
        "n_words",
        REMOVED,
        f"sha2(array_join({words_sql}, ' '), 256) AS kept_sha256",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's checksum and position in the packed 2,048-token sequences."""
    pieces = stages.tokenize_documents(_read_texts(spark, data_dir))
    checksummed = pieces.selectExpr(
        "doc_id", "piece", "start", "length", "crc32(ids) AS ids_crc32"
    )
    return pack_pieces(checksummed, stages.SEQUENCE_TOKENS)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out one of five folds of labels from training."""
    docs = _read_texts(spark, data_dir)
    held_out = f"{_fold_sql(5)} = 0"
    labels = read_table(spark, data_dir, "labels").filter(f"NOT {held_out}")
    return quality.score_quality(
        docs, quality.fit_quality_model(docs, labels)
    ).selectExpr(
        "doc_id",
        f"({held_out}) IS NOT FALSE AS held_out",
        "score",
        "int(score >= 0.3D) AS predicted",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the five nearest neighbours of each one whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = neighbours.build_index(vectors, neighbours=5)
    return neighbours.search(index, vectors.filter("vec_id % 50 = 0"), neighbours=5)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _fold_sql(num_folds: int) -> str:
    """Return SQL for a document's fold. Null ids get a null fold and are excluded from training."""
    return f"crc32(string(doc_id)) % {num_folds}"
