"""Tests for training the language identification model and estimating language proportions in mixed texts."""

import zlib

import pytest
from pyspark.sql import functions as F

from orderflow.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from orderflow.llm.queries import language_predictions
from tests.llm.corpora import SYLLABLES, make_edge_case_rows, generate_text
from tests.results import to_multiset, values

LANG_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(corpus):
    examples = [
        (generate_text(seed, 200, language), language)
        for language in SYLLABLES
        for seed in range(500, 505)
    ]
    return fit_language_model(
        corpus(
            [*examples, (None, "dd"), (" ", "ee"), ("unlabelled", None)], LANG_SCHEMA
        )
    )


def test_predicts_language_of_held_out_sample_documents(spark, sample_dir, sample):
    predictions = {
        row.doc_id: row for row in language_predictions(spark, sample_dir).collect()
    }
    held_out = [row for row in sample if zlib.crc32(str(row.doc_id).encode()) % 3 == 1]

    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id, row in predictions.items() if row.held_out
    }
    assert sum(
        predictions[row.doc_id].lang_pred == row.lang for row in held_out
    ) >= 0.95 * len(held_out)
    assert len(predictions) == len(sample) and all(
        0 <= row.score <= 1 for row in predictions.values()
    )


def test_held_out_labels_do_not_leak_into_predictions(spark, sample_dir, tmp_path):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    relabelled_df = docs_df.withColumn(
        "lang", F.expr("if(crc32(string(doc_id)) % 3 = 1, 'xx', lang)")
    )
    relabelled_df.write.parquet(f"{tmp_path}/documents.parquet")

    before_df, after_df = (
        language_predictions(spark, data_dir)
        for data_dir in (sample_dir, str(tmp_path))
    )

    assert to_multiset(before_df, "doc_id", "lang_pred", "score") == to_multiset(
        after_df, "doc_id", "lang_pred", "score"
    )


def test_estimates_language_proportions_and_ignores_single_foreign_word(corpus, model):
    mixtures = [
        {"aa": 300},
        {"bb": 140, "aa": 60},
        {"cc": 100, "aa": 60, "bb": 40},
        {"aa": 40, "cc": 2000},
    ]
    texts = [
        " ".join(
            generate_text(1, count, language) for language, count in mixture.items()
        )
        for mixture in mixtures
    ]
    texts[0] += " " + generate_text(2, 1, "cc")

    predictions = sorted(identify_languages(corpus(enumerate(texts)), model).collect())

    for row, mixture in zip(predictions, mixtures, strict=True):
        proportions = {
            language: count / sum(mixture.values())
            for language, count in mixture.items()
        }
        assert dict(row.languages) == pytest.approx(proportions, abs=0.02)
        assert row.lang_pred == max(proportions, key=proportions.get)
        assert row.score == pytest.approx(max(proportions.values()), abs=0.02)


def test_only_texts_without_letters_are_undetermined(corpus, model):
    predictions_df = identify_languages(corpus(make_edge_case_rows()), model)

    assert model.labels == ["aa", "bb", "cc"]
    assert to_multiset(
        predictions_df.selectExpr("doc_id", "lang_pred = 'und'", "score = 0")
    ) == to_multiset(
        (
            doc_id,
            has_no_letters := not any(map(str.isalpha, text or "")),
            has_no_letters,
        )
        for doc_id, text in make_edge_case_rows()
    )


def test_tie_resolves_to_first_sorted_label_with_half_score(corpus):
    tied_model = fit_language_model(
        corpus([(generate_text(1, 50), "y"), (generate_text(1, 50), "x")], LANG_SCHEMA)
    )

    assert to_multiset(
        identify_languages(corpus([(1, generate_text(2, 9))]), tied_model),
        "lang_pred",
        "score",
    ) == to_multiset([("x", 0.5)])


def test_filter_keeps_requested_languages_and_preserves_columns(corpus, model):
    multilingual_text = " ".join(
        generate_text(1, 40, language) for language in SYLLABLES
    )
    docs_df = corpus(
        [
            (1, generate_text(1, 30)),
            (2, generate_text(1, 30, "bb")),
            (3, multilingual_text),
            (4, "42"),
            (5, None),
        ]
    )

    assert values(filter_by_language(docs_df, model), "doc_id") == [1, 2]
    assert to_multiset(
        filter_by_language(docs_df, model, wanted=["bb"])
    ) == to_multiset(docs_df.filter("doc_id = 2"))


def test_handles_empty_input_and_empty_model(corpus, model):
    empty_model = fit_language_model(corpus([], LANG_SCHEMA))
    docs_df = corpus([(1, "word"), (2, "42")])

    assert identify_languages(corpus([]), model).isEmpty()
    assert values(identify_languages(docs_df, empty_model), "lang_pred") == [
        "und",
        "und",
    ]
    assert values(filter_by_language(docs_df, empty_model), "doc_id") == [1]
