"""Corpus mixing to match target domain and source weights, using only the DataFrame API.

Each document has one source and a probability for every domain, predicted by a classifier. It is
assigned a sampling rate: its expected number of copies. The rates solve a constrained least-squares
problem: the expected token count of each domain and source should match its target, with rates
bounded by 0 and an optional maximum. The solver is projected gradient descent.

A document's gradient depends only on its own posteriors and on the errors of its source and of the
few domains. Each step is therefore a join to the source table followed by an aggregation, and rates
are never collected to the driver. Tokens here are whitespace-separated words.
"""

import logging
import math
from collections.abc import Callable, Mapping, Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.functions.sql import summarize, with_sql
from closebell.llm.domains import DomainClassifier, compute_domain_posteriors
from closebell.llm.frames import (
    with_surrogate_key,
    restore_passthrough_columns,
    alias_passthrough_columns,
)
from closebell.sources.workspace import materialize, materialize_and_clean_up

STEP_SIZES = (1, 2, 4, 16)
STEPS_PER_MATERIALIZATION = 4
MIN_IMPROVEMENT = 0.01

log = logging.getLogger(__name__)

Weights = Mapping[str | None, float]
Targets = Weights | Callable[[Weights], Weights]


class TemperedWeights(NamedTuple):
    """Power-law weights. Each depends only on its own token count, so executors can compute it."""

    exponent: float

    def __call__(self, token_counts: Weights) -> Weights:
        return {
            name: num_tokens**self.exponent for name, num_tokens in token_counts.items()
        }


class DomainTokens(NamedTuple):
    """Input (``present``) and target (``wanted``) token counts per domain."""

    names: list[str]
    present: list[float]
    wanted: list[float]


class RateTrial(NamedTuple):
    """Evaluation results for one candidate ``rate`` SQL expression."""

    rate: str
    sources: DataFrame
    domain_tokens: list[float]
    domain_errors: list[float]
    loss: float
    worst_miss: float


def make_tempered_targets(exponent: float) -> TemperedWeights:
    """Return targets proportional to ``tokens ** exponent``: 1 keeps the mix, 0 is uniform."""
    return TemperedWeights(exponent)


def compute_mixing_rates(
    docs: DataFrame,
    classifier: DomainClassifier,
    domain_targets: Targets,
    source_targets: Targets | None = None,
    budget: float = 1.0,
    most_rate: float = 4.0,
    tolerance: float = 0.002,
) -> DataFrame:
    """Add ``n_tokens``, domain ``posteriors``, the sampling ``rate`` and the number of ``copies``.

    Targets are either weights keyed by name or a function that maps input token counts to such
    weights. They allocate a total of ``budget`` times the corpus token count. A domain or source
    without a weight has a target of 0, and weights for those without tokens are ignored. The source
    key ``None`` covers null sources and any source not listed in fixed weights. With a function,
    every source has its own target: ``make_tempered_targets`` weights are computed on the executors,
    while any other function receives the token counts of all sources on the driver. Without
    ``source_targets``, the source mix is unconstrained.

    Optimization converges when every total is within ``tolerance`` of its target, relative to the
    target or, if that is 0, to the input token count. Targets may conflict or require rates above
    ``most_rate`` (which may be infinite), so it also stops and logs a warning when a step reduces
    the squared error by a fraction less than ``MIN_IMPROVEMENT``. In both cases, the target and
    achieved token counts are reported in ``source_wanted`` and ``source_reached`` for the row's
    source, and in the ``domains_wanted`` and ``domains_reached`` maps for all domains. ``copies`` is
    the rate rounded up or down based on a row hash, so that its expected value equals the rate.

    Null or empty texts have no tokens and a rate of 0. Texts are never truncated. Duplicate rows
    are each counted and get the same result. IDs may be null. Other columns are passed through
    unless they share a name with an output column. Empty input produces empty output.
    """
    keyed_docs = with_surrogate_key(docs, "text", "source")

    def fit_rates() -> DataFrame:
        docs_with_source = keyed_docs.withColumn("origin", _source_key(source_targets))
        posteriors = materialize(
            compute_domain_posteriors(
                docs_with_source, ["id", "tag", "origin"], classifier
            )
        )
        input_tokens = posteriors.selectExpr(
            _domain_tokens_sql("1D", len(classifier.domains))
        ).first()[0]
        target_tokens = _allocate_token_budget(
            domain_targets, classifier.domains, input_tokens, budget
        )
        domains = DomainTokens(classifier.domains, input_tokens, target_tokens)
        sources = _build_source_targets(posteriors, source_targets or {None: 1}, budget)
        initial_rates = with_sql(posteriors, rate=f"{float(min(budget, most_rate))!r}D")
        return _optimize_rates(initial_rates, sources, domains, most_rate, tolerance)

    rate = F.expr("IF(words > 0, rate, 0D)")
    return restore_passthrough_columns(
        keyed_docs.join(materialize_and_clean_up(fit_rates), ["id", "tag"]),
        docs,
        n_tokens=F.col("words").cast("long"),
        posteriors=F.map_from_arrays(F.lit(classifier.domains), "shares"),
        rate=rate,
        copies=F.floor(rate + F.pmod("tag", F.lit(2**32)) / 2**32).cast("int"),
        source_wanted=F.col("source_wanted"),
        source_reached=F.col("source_reached"),
        domains_wanted=F.map_from_arrays(F.lit(classifier.domains), "domains_wanted"),
        domains_reached=F.map_from_arrays(F.lit(classifier.domains), "domains_reached"),
    )


def explode_copies(rated_docs: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a zero-based ``copy`` index."""
    exploded = alias_passthrough_columns(rated_docs, "copies").selectExpr(
        "*", "posexplode(array_repeat(0, copies))"
    )
    return restore_passthrough_columns(exploded, rated_docs, copy=F.col("pos"))


def _source_key(targets: Targets | None) -> Column:
    """Return the join key used to look up a row's source target."""
    source = F.col("source").cast("string")
    if callable(targets):
        return source
    return F.when(
        source.isin([name for name in targets or () if name is not None]), source
    )


def _join_sources(df: DataFrame, sources: DataFrame) -> DataFrame:
    renamed_sources = sources.withColumnRenamed("origin", "name")
    return df.join(renamed_sources, F.expr("origin <=> name"), "left").drop("name")


def _build_source_targets(
    docs: DataFrame, targets: Targets, budget: float
) -> DataFrame:
    """Compute the input (``present``) and target (``wanted``) token counts per ``origin``."""
    source_totals = materialize(
        summarize(docs, ["origin"], present="double(sum(rows * words))")
    )
    if isinstance(targets, TemperedWeights):
        weighted = source_totals.withColumn(
            "weight", F.col("present") ** targets.exponent
        )
    else:
        if callable(targets):
            targets = targets(dict(source_totals.filter("present > 0").collect()))
        weights = [(name, float(weight)) for name, weight in targets.items()]
        weights_df = docs.sparkSession.createDataFrame(
            weights, "origin string, weight double"
        )
        weighted = materialize(_join_sources(source_totals, weights_df))
    weighted = with_sql(weighted, weight="IF(present > 0, coalesce(weight, 0D), 0D)")
    min_weight, total_weight, total_tokens = weighted.selectExpr(
        "min(weight)", "sum(weight)", "sum(present)"
    ).first()
    if (min_weight or 0) < 0:
        raise ValueError("A target weight must not be negative")
    scale = budget * (total_tokens or 0) / (total_weight or 1)
    return weighted.selectExpr("origin", "present", f"weight * {scale:.9e}D AS wanted")


def _allocate_token_budget(
    targets: Targets,
    names: Sequence[str | None],
    input_tokens: list[float],
    budget: float,
) -> list[float]:
    token_counts = {
        name: num_tokens
        for name, num_tokens in zip(names, input_tokens)
        if num_tokens > 0
    }
    weights_by_name = targets(token_counts) if callable(targets) else targets
    weights = [
        weights_by_name.get(name, 0) if name in token_counts else 0 for name in names
    ]
    if min(weights) < 0:
        raise ValueError("A target weight must not be negative")
    return [
        budget * sum(input_tokens) * weight / (sum(weights) or 1) for weight in weights
    ]


def _optimize_rates(
    docs: DataFrame,
    sources: DataFrame,
    domains: DomainTokens,
    most_rate: float,
    tolerance: float,
) -> DataFrame:
    """Optimize each document's ``rate``, picking the best of several step sizes per aggregation.

    Each squared error is divided by the input token count, and each document's gradient by its own
    token count. With this scaling, the first step size is guaranteed to make progress.

    The source table keeps one error column per step since the documents were last materialized, so
    replaying those steps takes a single join.
    """
    max_rate_sql = f"double('{most_rate}')"
    applied_steps = []
    rate_exprs = ["rate"]
    previous_loss = math.inf
    for step in count():
        trials = _evaluate_rates(
            _replay_steps(docs, sources, applied_steps),
            sources.columns,
            rate_exprs,
            domains,
        )
        best = min(trials, key=lambda trial: trial.loss)
        applied_steps = [*applied_steps, best.rate]
        sources = best.sources
        if best.worst_miss <= tolerance:
            return _with_token_totals(
                _replay_steps(docs, sources, applied_steps), best, domains
            )
        if not best.loss < (1 - MIN_IMPROVEMENT) * previous_loss:
            _warn_if_off_target(best, domains, tolerance)
            return _with_token_totals(
                _replay_steps(docs, sources, applied_steps), best, domains
            )
        if step and step % STEPS_PER_MATERIALIZATION == 0:
            docs = materialize(
                _replay_steps(docs, sources, applied_steps).select(docs.columns)
            )
            applied_steps = []
            sources = sources.select("origin", "present", "wanted", "reached")
        error = F.expr("round((reached - wanted) / greatest(present, 1D), 9)")
        sources = sources.withColumn(f"error_{step}", error).drop("reached")
        gradient, previous_loss = (
            _gradient_sql(best.domain_errors, f"error_{step}"),
            best.loss,
        )
        rate_exprs = [
            f"greatest(0D, least({max_rate_sql}, rate - {size} * {gradient}))"
            for size in STEP_SIZES
        ]


def _with_token_totals(
    rated_docs: DataFrame, final_trial: RateTrial, domains: DomainTokens
) -> DataFrame:
    """Add the target and achieved token counts for each document's source and for all domains."""
    return rated_docs.select(
        *("id", "tag", "words", "shares", "rate"),
        F.round("wanted", 3).alias("source_wanted"),
        F.round("reached", 3).alias("source_reached"),
        F.lit([round(tokens, 3) for tokens in domains.wanted]).alias("domains_wanted"),
        F.lit([round(tokens, 3) for tokens in final_trial.domain_tokens]).alias(
            "domains_reached"
        ),
    )


def _warn_if_off_target(
    final_trial: RateTrial, domains: DomainTokens, tolerance: float
) -> None:
    domain_totals = zip(domains.names, final_trial.domain_tokens, domains.wanted)
    log.warning(
        "The mix misses its targets by up to %.2f %%. Sources off target: %d. Domain tokens: %s",
        100 * final_trial.worst_miss,
        final_trial.sources.filter(
            F.expr(_relative_error_sql("reached")) > tolerance
        ).count(),
        ", ".join(
            f"{name} {actual:.0f} of {target:.0f}"
            for name, actual, target in domain_totals
        ),
    )


def _relative_error_sql(actual_col: str) -> str:
    """Build SQL for a source's error relative to its target or, if that is 0, its input tokens."""
    return f"abs({actual_col} - wanted) / IF(wanted > 0, wanted, greatest(present, 1D))"


def _replay_steps(
    docs: DataFrame, sources: DataFrame, applied_steps: Sequence[str]
) -> DataFrame:
    """Join documents to their sources and reapply the ``rate`` updates in order."""
    rated_docs = _join_sources(docs, sources)
    for rate_expr in applied_steps:
        rated_docs = with_sql(rated_docs, rate=rate_expr)
    return rated_docs


def _gradient_sql(domain_errors: list[float], source_error_col: str) -> str:
    """Build SQL for the mean of a document's source error and posterior-weighted domain error."""
    domain_error_sql = " + ".join(
        f"shares[{i}] * {error:.9e}D" for i, error in enumerate(domain_errors)
    )
    return f"({domain_error_sql} + {source_error_col}) / 2"


def _domain_tokens_sql(rate_expr: str, num_domains: int) -> str:
    """Build a SQL aggregate over documents for the expected token count of each domain."""
    sums = (
        f"coalesce(sum(rows * words * {rate_expr} * shares[{i}]), 0D)"
        for i in range(num_domains)
    )
    return f"array({', '.join(sums)})"


def _evaluate_rates(
    rated_docs: DataFrame,
    source_columns: list[str],
    rate_exprs: Sequence[str],
    domains: DomainTokens,
) -> list[RateTrial]:
    """Return one trial per rate expression, with per-source token totals in ``reached``."""
    domain_indices = range(len(domains.present))
    source_aggs, global_aggs = {}, []
    for n in range(len(rate_exprs)):
        source_aggs[f"reached_{n}"] = f"sum(rows * words * rate_{n})"
        source_aggs[f"domains_{n}"] = _domain_tokens_sql(
            f"rate_{n}", len(domain_indices)
        )
        token_sums = ", ".join(
            f"coalesce(sum(domains_{n}[{i}]), 0D)" for i in domain_indices
        )
        squared_error = (
            f"coalesce(sum(pow(reached_{n} - wanted, 2) / greatest(present, 1D)), 0D)"
        )
        max_source_error = f"coalesce(max({_relative_error_sql(f'reached_{n}')}), 0D)"
        global_aggs.append(
            f"struct(array({token_sums}), {squared_error}, {max_source_error})"
        )
    candidate_rates = with_sql(
        rated_docs, **{f"rate_{n}": rate_expr for n, rate_expr in enumerate(rate_exprs)}
    )
    source_totals = materialize(
        summarize(candidate_rates, source_columns, **source_aggs)
    )
    trials = []
    for n, (domain_tokens, squared_error, max_source_error) in enumerate(
        source_totals.selectExpr(*global_aggs).first()
    ):
        domain_totals = list(zip(domain_tokens, domains.wanted, domains.present))
        errors = [
            (actual - target) / (size or 1) for actual, target, size in domain_totals
        ]
        squared_error += sum(
            size * error**2 for size, error in zip(domains.present, errors)
        )
        loss = squared_error / (2 * sum(domains.present) or 1)
        sources = source_totals.selectExpr(*source_columns, f"reached_{n} AS reached")
        relative_errors = (
            abs(actual - target) / (target or size or 1)
            for actual, target, size in domain_totals
        )
        trials.append(
            RateTrial(
                rate_exprs[n],
                sources,
                domain_tokens,
                errors,
                loss,
                max(max_source_error, *relative_errors),
            )
        )
    return trials
