import zlib

import numpy as np
import pytest

from closebell.llm import language, queries
from closebell.llm.language import LanguageModel, fit_language_model, identify_languages
from tests.llm import corpus
from tests.llm.corpus import random_text, table
from tests.support import collect_sorted_rows

# Synthetic languages, each with its own alphabet.
ALPHABETS = {
    "aa": "abcdefg",
    "bb": "defghij",
    "cc": "ijklmno",
    "dd": "nopqrst",
    "ee": "uvwxyzä",
    "ff": "αβγδεζη",
    "gg": "абвгдеж",
    "hh": "日本語文字",
}


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    examples = [
        (random_text((lang, n), 80, ALPHABETS[lang]), lang)
        for lang in ALPHABETS
        for n in range(20)
    ]
    examples += [(None, "zz"), ("unlabelled", None), ("", "aa"), examples[0]]
    rows = [(n, *example) for n, example in enumerate(examples)] + [
        (None, "no id", "yy")
    ]
    return fit_language_model(corpus.with_colliding_columns(table(spark, rows)))


def test_holdout_accuracy_on_full_tables(spark, full_tables):
    labels = dict(corpus.stored(full_tables, "documents", "doc_id", "lang"))
    rows = queries.predicted_languages(spark, full_tables).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.98
    )


def test_identifies_multiple_languages_and_handles_edge_cases(spark, model):
    assert model.languages == list(ALPHABETS)
    cases = [
        (random_text("new", 30, alphabet), lang) for lang, alphabet in ALPHABETS.items()
    ]
    cases += [cases[0], (cases[6][0].upper(), "gg")]
    cases += [(None, "und"), ("", "und"), ("1 + ² €", "und")]
    cases += [
        (
            random_text(1, 5_000, ALPHABETS["aa"])
            + " "
            + random_text(2, 300_000, ALPHABETS["dd"]),
            "dd",
        )
    ]
    input_df = corpus.with_colliding_columns(
        table(spark, [(None, *case) for case in cases])
    )
    result = identify_languages(
        input_df.withColumnRenamed("source", "Score"), model
    ).toArrow()
    assert result["lang_pred"] == result["lang"]
    assert (
        result.column_names.count("score") == 1 and "Score" not in result.column_names
    )
    for lang, score, ambiguous in collect_sorted_rows(
        result, "lang", "score", "ambiguous"
    ):
        assert not ambiguous and (score == 0 if lang == "und" else score > 0.8)
    corpus.assert_colliding_columns_preserved(result)


def test_tied_language_scores_are_flagged_ambiguous(spark):
    examples = [(n, "same text", lang) for n, lang in enumerate(["bb", "aa"])]
    tied_model = fit_language_model(table(spark, examples))
    result_df = identify_languages(table(spark, examples[:1]), tied_model)
    assert collect_sorted_rows(result_df, "lang_pred", "score", "ambiguous") == [
        ("aa", 0.5, True)
    ]


@pytest.mark.parametrize("languages", [4, 6, 7, 40])
def test_decoding_corrects_single_bit_errors(languages):
    codebook = language.codewords(languages)
    uniform_model = LanguageModel(
        [], codebook, np.full(codebook.shape, 1 / codebook.shape[1]), np.zeros(0)
    )
    for flip_mask in 1 - 2 * np.eye(codebook.shape[1]):
        scores = language.score_codewords(3.0 * codebook * flip_mask, uniform_model)
        assert scores.argmax(axis=1).tolist() == list(range(languages))


@pytest.mark.parametrize(
    "examples, expected", [([], ("und", 0)), ([(1, "ab", "aa")], ("aa", 1))]
)
def test_empty_and_single_language_models(spark, examples, expected):
    small_model = fit_language_model(table(spark, examples))
    result_df = identify_languages(table(spark, [(1, "words")]), small_model)
    assert collect_sorted_rows(result_df, "lang_pred", "score") == [expected]


@pytest.mark.parametrize("docs", [[], [(1, None), (2, " ")]])
def test_handles_empty_input_and_blank_text(spark, model, docs):
    result_df = identify_languages(table(spark, docs), model)
    assert collect_sorted_rows(result_df, "lang_pred") == [("und",)] * len(docs)
