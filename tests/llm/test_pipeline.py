import pytest

import corpus_pipeline
from closebell.llm import stages
from closebell.llm.packing import assemble_sequences
from closebell.sources.workspace import materialize
from tests.llm import corpus
from tests.llm.corpus import table
from tests.llm.test_packing import reference_chunks, tokenizer_path
from tests.support import assert_same_rows, collect_sorted_rows, run_concurrently

RETAINED_BLANK_DOC_IDS = {
    "near_dedup": {1, 2},
    "substring_dedup": {1, 2},
    "mixing": set(),
    "packing": {1, 2},
}


def run_stages(spark, docs_df, data_dir: str) -> dict:
    """Run the stages in order and return the input and each output as Arrow tables, keyed by name."""
    results = {"given": docs_df.toArrow()}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        results[name] = docs_df.toArrow()
    return results


def assert_stages_consistent(results: dict) -> None:
    """Assert that each stage's output is consistent with the previous stage's output."""
    input_rows, filtered, near_deduped, substring_deduped, mixed = (
        collect_sorted_rows(result, "doc_id", "text")
        for result in list(results.values())[:-1]
    )
    for result in list(results.values())[:-1]:
        assert result.schema.names == results["given"].schema.names
        assert result.schema.types == results["given"].schema.types
    assert set(filtered) <= set(input_rows)
    retained_ids = {
        doc_id
        for doc_id, *_, is_retained in corpus.brute_force_near_duplicates(filtered, 0.8)
        if is_retained
    }
    assert [doc_id for doc_id, _ in near_deduped] == sorted(retained_ids, key=str)
    expected_words = {
        doc_id: [word for word, flag in zip(text.split(), flags) if not flag]
        for (doc_id, text), flags in corpus.flag_duplicate_words(
            near_deduped, 50
        ).items()
        if not all(flags)
    }
    assert {
        doc_id: text.split() for doc_id, text in substring_deduped
    } == expected_words
    assert set(mixed) <= set(substring_deduped)
    assert all(
        len(text) == n_chars
        for text, n_chars in collect_sorted_rows(results["mixing"], "text", "n_chars")
    )
    chunks = collect_sorted_rows(results["packing"], "doc_id", "piece")
    assert [doc_id for doc_id, chunk_index in chunks if chunk_index == 0] == [
        doc_id for doc_id, _ in mixed
    ]


def edge_case_documents(data_dir: str) -> list[tuple]:
    docs = corpus.stored(
        data_dir, "documents", "doc_id", "text", "lang", "source", "n_chars"
    )[:80]
    long_text = "\n".join(
        corpus.replace_random_words(text, seed, 1)
        for seed in range(8)
        for _, text, *_ in docs
    )
    edge_cases = [
        (901, None, "en"),
        (902, ""),
        (903, "12 + 34"),
        (None, docs[1][1]),
        (904, long_text),
    ]
    return [*docs, docs[0], *edge_cases]


@pytest.fixture(scope="module")
def runs(spark, full_tables):
    inputs = {
        "test tables": stages.read_table(spark, full_tables, "documents"),
        "odd rows": corpus.with_colliding_columns(
            table(spark, edge_case_documents(full_tables))
        ),
        "no rows": table(spark, []),
    }
    blank_docs_df = table(
        spark, [(1, None), (2, ""), (None, None), (3, "some words", "en", "web", 10)]
    )

    def run_scenario(name: str):
        if name in inputs:
            return run_stages(spark, inputs[name], full_tables)
        if name in RETAINED_BLANK_DOC_IDS:
            return dict(corpus_pipeline.STAGES)[name](
                spark, blank_docs_df, full_tables
            ).toArrow()
        return corpus_pipeline.run(spark, full_tables).toArrow()

    return run_concurrently(
        run_scenario, [*inputs, "in one call", *RETAINED_BLANK_DOC_IDS]
    )


def test_every_stage_takes_effect_on_full_tables(runs):
    results = runs["test tables"].result()
    assert_stages_consistent(results)
    input_docs, filtered, near_deduped, substring_deduped, mixed, _ = results.values()
    assert 0.99 * len(input_docs) <= len(filtered) and len(near_deduped) < len(filtered)
    assert sum(substring_deduped["n_chars"].to_pylist()) < sum(
        near_deduped["n_chars"].to_pylist()
    )
    english_shares = [
        docs["lang"].to_pylist().count("en") / len(docs)
        for docs in (substring_deduped, mixed)
    ]
    assert english_shares[1] < english_shares[0] - 0.1


def test_end_to_end_run_matches_stage_by_stage_run(runs):
    outputs = runs["in one call"].result(), runs["test tables"].result()["packing"]
    assert_same_rows(
        *(chunks.drop_columns(["sequence_id", "offset"]) for chunks in outputs)
    )


def test_output_tokens_match_deduplicated_and_mixed_texts(spark, runs):
    mixed = collect_sorted_rows(
        runs["test tables"].result()["mixing"], "doc_id", "text"
    )
    expected = reference_chunks(mixed, tokenizer_path(), stages.SEQUENCE_TOKENS)
    packed = runs["in one call"].result()
    assert_same_rows(packed.drop_columns(["sequence_id", "offset"]), expected)
    sequences_df = assemble_sequences(spark.createDataFrame(packed))
    (total_bytes,) = sequences_df.selectExpr("sum(length(ids))").first()
    assert total_bytes == sum(len(token_bytes) for *_, token_bytes in expected)


def test_all_stages_handle_edge_case_rows(runs):
    results = runs["odd rows"].result()
    assert_stages_consistent(results)
    languages = dict(collect_sorted_rows(results["language_id"], "doc_id", "lang"))
    assert not {901, 902, 903} & set(languages) and all(languages.values())
    corpus.assert_colliding_columns_preserved(results["mixing"])


@pytest.mark.parametrize("name", RETAINED_BLANK_DOC_IDS)
def test_downstream_stages_handle_unfiltered_blank_documents(runs, name):
    assert {1, 2} & set(
        runs[name].result()["doc_id"].to_pylist()
    ) == RETAINED_BLANK_DOC_IDS[name]


def test_empty_input_returns_no_rows(runs):
    assert not any(map(len, runs["no rows"].result().values()))
