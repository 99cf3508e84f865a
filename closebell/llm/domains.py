"""A naive Bayes domain classifier for text, implemented with the DataFrame API."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.functions.sql import summarize, with_sql
from closebell.llm.frames import sample_labelled_docs
from closebell.sources.workspace import materialize

UNKNOWN = "unknown"
MAX_DOMAINS = 32
WORD_BUCKETS = 1 << 17
SMOOTHING_WEIGHT = 0.2


class DomainClassifier(NamedTuple):
    """A fitted model. ``buckets`` has per-domain log-likelihoods (``log_shares``) by word hash."""

    domains: list[str]
    log_priors: list[float]
    buckets: DataFrame


def fit_domain_classifier(
    docs: DataFrame, labels: DataFrame, max_examples: int = 8_000
) -> DomainClassifier:
    """Train on at most ``max_examples`` documents that have a ``domain`` in ``labels``.

    Rows with a null ``doc_id``, text or domain are ignored. If there are no training examples,
    the classifier has the single domain ``unknown``.
    """
    doc_labels = labels.selectExpr("doc_id", "string(domain) AS label")
    training_df = sample_labelled_docs(docs, doc_labels, max_examples)
    doc_counts = dict(
        training_df.groupBy("label").count().orderBy("label").take(MAX_DOMAINS + 1)
    )
    if len(doc_counts) > MAX_DOMAINS:
        raise ValueError(f"A classifier holds at most {MAX_DOMAINS} domains")
    doc_counts = doc_counts or {UNKNOWN: 1}
    words = _explode_distinct_words(training_df, ["label"]).filter("place IS NOT NULL")
    counts_by_domain = F.array(
        *(F.count_if(F.col("label") == domain) for domain in doc_counts)
    )
    bucket_counts = materialize(
        words.groupBy("bucket").agg(counts_by_domain.alias("counts"))
    )
    domain_totals = bucket_counts.selectExpr(
        *(f"sum(counts[{i}])" for i in range(len(doc_counts)))
    ).first()
    likelihoods = [
        f"counts[{i}] / {total or 1}" for i, total in enumerate(domain_totals)
    ]
    smoothing_sql = f"{SMOOTHING_WEIGHT}D * (({' + '.join(likelihoods)}) / {len(likelihoods)} + 1 / {WORD_BUCKETS})"
    log_likelihoods = ", ".join(
        f"ln({likelihood} + {smoothing_sql})" for likelihood in likelihoods
    )
    buckets = bucket_counts.selectExpr(
        "bucket", f"array({log_likelihoods}) AS log_shares"
    )
    return DomainClassifier(
        list(doc_counts), [math.log(count) for count in doc_counts.values()], buckets
    )


def compute_domain_posteriors(
    docs: DataFrame, keys: Sequence[str], classifier: DomainClassifier
) -> DataFrame:
    """Return ``rows`` and ``words`` counts and ``shares`` by ``keys``, which must identify a text.

    ``shares`` holds the posterior probability of each domain. Naive Bayes is overconfident on
    long texts, so the log-likelihood is divided by the square root of the distinct word count.
    A text without words falls back to the priors.
    """
    domain_indices = range(len(classifier.domains))
    # Safe to broadcast: the table has at most WORD_BUCKETS rows of MAX_DOMAINS values.
    joined_df = _explode_distinct_words(docs, keys).join(
        F.broadcast(classifier.buckets), "bucket", "left"
    )
    aggregated_df = summarize(
        joined_df,
        [*keys, "words"],
        rows="count_if(coalesce(place, 0) = 0)",
        different="count(*)",
        **{
            f"evidence_{i}": f"coalesce(sum(log_shares[{i}]), 0)"
            for i in domain_indices
        },
    )
    logits_sql = ", ".join(
        f"{log_prior!r}D + evidence_{i} / sqrt(different * rows)"
        for i, log_prior in enumerate(classifier.log_priors)
    )
    logits_df = with_sql(aggregated_df, logits=f"array({logits_sql})")
    exp_logits_df = with_sql(
        logits_df, odds="transform(logits, logit -> exp(logit - array_max(logits)))"
    )
    posteriors_sql = (
        "transform(odds, one -> one / aggregate(odds, 0D, (sum, other) -> sum + other))"
    )
    return exp_logits_df.selectExpr(
        *keys, "rows", "words", f"{posteriors_sql} AS shares"
    )


def _explode_distinct_words(docs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per distinct word in a text, or one with a null ``place`` if it has none."""
    tokenized_df = docs.selectExpr(
        *keys, r"array_remove(split(coalesce(text, ''), '\\s'), '') AS listed"
    )
    word_counts_df = with_sql(tokenized_df, words="size(listed)")
    exploded_df = word_counts_df.selectExpr(
        *keys, "words", "posexplode_outer(array_distinct(listed)) AS (place, word)"
    )
    bucket_sql = f"nvl2(word, pmod(hash(word), {WORD_BUCKETS}), NULL) AS bucket"
    return exploded_df.selectExpr(*keys, "words", "place", bucket_sql)
