import json
import random
from collections import Counter

import pytest

from closebell.llm import queries, stages
from closebell.llm.domains import DomainClassifier, fit_domain_classifier
from closebell.llm.mixing import (
    explode_copies,
    compute_mixing_rates,
    make_tempered_targets,
)
from tests.llm import corpus
from tests.llm.corpus import table, random_words
from tests.support import collect_sorted_rows

LABEL_SCHEMA = "doc_id long, domain string"
DOMAINS = ["code", "law", "news"]


def make_domain_text(domain: str, seed: int, num_words: int) -> str:
    """Generate text mostly from a shared vocabulary, so short texts have an ambiguous domain."""
    return " ".join(
        random.Random(seed).choices(
            random_words(domain, 15) + random_words("common", 60), k=num_words
        )
    )


def documents(num_docs: int) -> list[tuple]:
    """Generate skewed documents: mostly news, about half from one source. ``lang`` holds the true domain."""
    rng = random.Random(0)
    domains = rng.choices(DOMAINS, [2, 2, 6], k=num_docs)
    sources = rng.choices(["hot", "warm", "cold", None], [5, 2, 2, 1], k=num_docs)
    return [
        (n, make_domain_text(domain, n, 3 + n % 40), domain, source)
        for n, (domain, source) in enumerate(zip(domains, sources))
    ]


def expected_shares(rates) -> Counter:
    """Return the expected token count per domain and source as a fraction of total input tokens."""
    rows, shares = rates.to_pylist(), Counter()
    total_tokens = sum(row["n_tokens"] for row in rows)
    for row in rows:
        for name, membership in [*row["posteriors"], (row["source"], 1)]:
            shares[name] += row["rate"] * row["n_tokens"] * membership / total_tokens
    return shares


@pytest.fixture(scope="module")
def classifier(spark) -> DomainClassifier:
    docs = documents(600)
    labels = [(doc_id, domain) for doc_id, _, domain, _ in docs] + [
        (None, "art"),
        (1, None),
    ]
    return fit_domain_classifier(table(spark, docs), table(spark, labels, LABEL_SCHEMA))


def test_expected_token_shares_match_domain_and_source_targets(spark, classifier):
    domain_targets = {"code": 5, "law": 3, "news": 2, "absent": 9}
    source_targets = {"hot": 1, "warm": 1, None: 1, "cold": 0}
    docs_df = table(spark, documents(2_000))
    result = compute_mixing_rates(
        docs_df, classifier, domain_targets, source_targets, budget=0.5, tolerance=0.001
    ).toArrow()
    target_shares = dict.fromkeys(source_targets, 1 / 6) | {
        "code": 0.25,
        "law": 0.15,
        "news": 0.1,
        "cold": 0,
    }
    assert dict(expected_shares(result)) == pytest.approx(target_shares, abs=0.002)
    rows = result.to_pylist()
    top_posteriors = [
        max(row["posteriors"], key=lambda entry: entry[1]) for row in rows
    ]
    assert (
        sum(domain == row["lang"] for (domain, _), row in zip(top_posteriors, rows))
        > 1_700
    )
    assert sum(probability < 0.9 for _, probability in top_posteriors) > 200
    assert all(
        0 <= row["rate"] <= 4 and abs(row["copies"] - row["rate"]) < 1 for row in rows
    )
    actual_copies, expected_copies = (
        sum(row[name] for row in rows) for name in ("copies", "rate")
    )
    assert actual_copies == pytest.approx(expected_copies, rel=0.05)


def test_equal_sized_sources_have_mean_rate_of_one(spark, classifier):
    docs = [
        (n, make_domain_text(DOMAINS[n % 3], n, 20), None, f"site{n // 2}")
        for n in range(2_000)
    ]
    rates_df = compute_mixing_rates(
        table(spark, docs),
        classifier,
        make_tempered_targets(1),
        make_tempered_targets(0.5),
    )
    mean_rates = [mean for _, mean in rates_df.groupBy("source").avg("rate").collect()]
    assert mean_rates == pytest.approx([1] * 1_000, abs=0.002)


@pytest.mark.parametrize(
    "targets",
    [
        make_tempered_targets(0.5),
        lambda token_counts: make_tempered_targets(0.5)(token_counts),
    ],
)
def test_unequal_sized_sources_match_per_source_targets(spark, settings, targets):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    sizes = {f"site{n}": 5 + n % 60 for n in range(600)} | {None: 9, "": 100}
    docs = [
        (n, make_domain_text("law", n, sizes[source]), None, source)
        for n, source in enumerate(sizes)
    ]
    empty_classifier = fit_domain_classifier(
        table(spark, docs), table(spark, [], LABEL_SCHEMA)
    )
    rates_df = compute_mixing_rates(
        table(spark, docs), empty_classifier, make_tempered_targets(1), targets
    )
    scale = sum(sizes.values()) / sum(size**0.5 for size in sizes.values())
    expected_rates = {source: scale / size**0.5 for source, size in sizes.items()}
    assert dict(collect_sorted_rows(rates_df, "source", "rate")) == pytest.approx(
        expected_rates, rel=0.002
    )


def test_rates_are_capped_for_infeasible_targets(spark, classifier):
    source_targets = {"hot": 0, None: 1}
    docs_df = table(spark, documents(300))
    result = compute_mixing_rates(
        docs_df, classifier, make_tempered_targets(1), source_targets, most_rate=1.5
    ).toArrow()
    assert {
        rate
        for source, rate in collect_sorted_rows(result, "source", "rate")
        if source != "hot"
    } == {1.5}
    assert expected_shares(result)["hot"] < 0.15


def test_missed_targets_are_reported_and_logged(spark, classifier, caplog):
    docs_df = table(spark, documents(300))
    result = compute_mixing_rates(
        docs_df,
        classifier,
        make_tempered_targets(0),
        make_tempered_targets(0),
        most_rate=1.2,
    ).toArrow()
    rows = result.to_pylist()
    shares = expected_shares(result)
    total_tokens = sum(row["n_tokens"] for row in rows)
    domain_tokens = {name: shares[name] * total_tokens for name in DOMAINS}
    for row in rows:
        assert row["source_wanted"] == pytest.approx(total_tokens / 4, abs=0.01)
        assert row["source_reached"] == pytest.approx(
            shares[row["source"]] * total_tokens, abs=0.01
        )
        assert dict(row["domains_wanted"]) == pytest.approx(
            dict.fromkeys(DOMAINS, total_tokens / 3)
        )
        assert dict(row["domains_reached"]) == pytest.approx(domain_tokens, abs=0.01)
    assert shares[None] < 0.2 and "misses its targets" in caplog.text


def test_small_source_is_upsampled_to_its_target(spark, full_tables, caplog):
    sizes = {f"site{n}": 1_000 for n in range(20)} | {"small": 20}
    docs = [
        (-n, make_domain_text("law", n, sizes[source]), None, source)
        for n, source in enumerate(sizes, 1)
    ]
    rates_df = stages.assign_mixing_rates(spark, table(spark, docs), full_tables)
    scale = sum(sizes.values()) / sum(size**0.5 for size in sizes.values())
    expected_rates = {source: scale / size**0.5 for source, size in sizes.items()}
    assert dict(collect_sorted_rows(rates_df, "source", "rate")) == pytest.approx(
        expected_rates, rel=0.002
    )
    assert expected_rates["small"] > 7 and "misses its targets" not in caplog.text


def test_handles_edge_case_rows(spark, classifier):
    docs = [
        (1, None),
        (2, " \n"),
        (None, make_domain_text("law", 0, 30)),
        (3, make_domain_text("news", 0, 200_000)),
    ]
    docs += [(4, make_domain_text("code", 0, 50_000))] * 3
    input_df = corpus.with_colliding_columns(table(spark, docs))
    rates_df = compute_mixing_rates(input_df, classifier, {"code": 2, "news": 1})
    assert collect_sorted_rows(
        rates_df.where("rate = 0 AND n_tokens = 0"), "doc_id"
    ) == [(1,), (2,)]
    assert rates_df.count() == len(docs)
    assert expected_shares(rates_df.toArrow())["code"] == pytest.approx(2 / 3, abs=0.03)
    sampled = explode_copies(rates_df).toArrow()
    assert len(sampled) == sum(
        copies for (copies,) in collect_sorted_rows(rates_df, "copies")
    )
    corpus.assert_colliding_columns_preserved(sampled)


def test_mixes_by_source_only_without_domain_labels(spark):
    docs_df = table(
        spark, [(n, "four words in all", None, "ab"[n % 4 == 0]) for n in range(40)]
    )
    empty_classifier = fit_domain_classifier(docs_df, table(spark, [], LABEL_SCHEMA))
    rates = dict(
        collect_sorted_rows(
            compute_mixing_rates(
                docs_df,
                empty_classifier,
                make_tempered_targets(1),
                make_tempered_targets(0),
            ),
            "source",
            "rate",
        )
    )
    assert rates == pytest.approx({"a": 2 / 3, "b": 2}, abs=0.01)
    assert (
        compute_mixing_rates(
            table(spark, []),
            empty_classifier,
            make_tempered_targets(1),
            make_tempered_targets(0),
        ).collect()
        == []
    )


def test_source_shares_scale_with_sqrt_of_size_on_full_tables(spark, full_tables):
    rates_pdf = queries.mixture_rates(spark, full_tables).toPandas()
    rates_pdf["expected"] = rates_pdf.rate * rates_pdf.n_tokens
    by_source = rates_pdf.groupby("source")[["n_tokens", "expected"]].sum()
    sqrt_tokens = by_source.n_tokens**0.5
    target_tokens = sqrt_tokens / sqrt_tokens.sum() * rates_pdf.n_tokens.sum()
    assert by_source.expected.tolist() == pytest.approx(
        target_tokens.tolist(), rel=0.01
    )
    low_quality_probs = rates_pdf.posteriors.map(
        lambda posteriors: json.loads(posteriors)["low_quality"]
    )
    assert low_quality_probs @ rates_pdf.expected < 0.6 * (
        low_quality_probs @ rates_pdf.n_tokens
    )
