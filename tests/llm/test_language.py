"""Tests for language identification signals (text, URL, declaration) and held-out accuracy."""

import pytest
from pyspark.sql.functions import avg, col

from abasto.llm import queries
from abasto.llm.language import (
    extract_declared_language,
    fit_text_model,
    identify_languages,
)
from abasto.llm.tables import read_table
from tests.llm.corpus import (
    collect_by_id,
    with_conflicting_columns,
    with_duplicate_and_null_ids,
)
from tests.support import get_data_dir, frame, collect_sorted_tuples

# Equal-length synthetic samples of two languages, plus one word common to both.
ENGLISH = "the with what this " * 9
GERMAN = "und eine sich nach " * 9
EITHER = "taxi"
DOCUMENTS_SCHEMA = "doc_id bigint, text string, url string, declared string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (ENGLISH + EITHER, "EN-gb"),
        (GERMAN + EITHER, "de"),
        ("no label", None),
        (None, "de"),
    ]
    return fit_text_model(
        with_conflicting_columns(frame(spark, rows, "text string, lang string"))
    )


def predict_languages(spark, model, rows: list[tuple]) -> list:
    docs = with_duplicate_and_null_ids(
        frame(spark, [(n, *row) for n, row in enumerate(rows)], DOCUMENTS_SCHEMA)
    )
    predictions_by_id = collect_by_id(identify_languages(docs, model))
    return [predictions_by_id.pop(doc_id) for doc_id in range(len(predictions_by_id))]


def test_ambiguous_text_uses_most_specific_available_url_prior(spark, model, any_size):
    unambiguous_rows = [
        *[(GERMAN, "https://de.shop.example/a", None)] * 30,
        *[(ENGLISH, "http://user@WWW.shop.example:8080/b", None)] * 90,
        *[(GERMAN, "//zeitung.test/c", None)] * 30,
        *[(GERMAN, "verlag.co.uk", None)] * 30,
        *[(ENGLISH, "paper.co.uk", None)] * 60,
    ]
    expected = {
        "http://de.shop.example/host": "de",
        "http://new.shop.example/domain": "en",
        "http://new.zeitung.test/domain": "de",
        "http://unheard.test/suffix": "de",
        "http://new.verlag.co.uk/domain": "de",
        "http://unheard.co.uk/suffix": "en",
        "http://unheard.at/country": "de",
        "http://unheard.invalid/corpus": "en",
    }
    predictions = predict_languages(
        spark, model, [(EITHER, url, None) for url in expected] + unambiguous_rows
    )
    assert [row.language for row in predictions[: len(expected)]] == list(
        expected.values()
    )


def test_declared_language_disambiguates_short_text_without_overriding_long_text(
    spark, model
):
    rows = [(EITHER, None, "de-AT"), (EITHER, None, "en")]
    rows += [(ENGLISH, "a.de", "de"), (GERMAN, None, "xx")]
    predictions = predict_languages(spark, model, rows)
    assert [row.language for row in predictions] == ["de", "en", "en", "de"]
    assert all(row.accepted for row in predictions)


def test_language_declared_by_all_documents_has_low_weight(spark, model):
    def get_confidence(german_docs_tag: str) -> float:
        background_rows = [(ENGLISH, None, "en"), (GERMAN, None, german_docs_tag)] * 200
        return predict_languages(
            spark, model, [(EITHER, None, "en"), *background_rows]
        )[0].confidence

    assert get_confidence("en") < 0.55 < 0.99 < get_confidence("de")


def test_handles_edge_case_texts(spark, model):
    texts = [None, "", "12 ... !", "совсем другой язык", GERMAN * 10 + ENGLISH * 20_000]
    predictions = predict_languages(spark, model, [(text, "", "de") for text in texts])
    assert [(row.language, row.accepted) for row in predictions] == [
        ("und", False)
    ] * 4 + [("en", True)]


def test_prior_excludes_own_document_and_ties_resolve_to_first_language(spark, model):
    with_url, without_url = predict_languages(
        spark, model, [(EITHER, "a.example", None), (EITHER, None, None)]
    )
    assert with_url.language == without_url.language == "de"
    assert with_url.confidence == pytest.approx(without_url.confidence)


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert predict_languages(spark, model, []) == []
    empty_model = fit_text_model(frame(spark, [], "text string, lang string"))
    assert (
        predict_languages(spark, empty_model, [(ENGLISH, "a.uk", "en")])[0].language
        == "und"
    )


def test_extracts_declared_language_from_html(spark):
    expected = {
        '<!DOCTYPE html><HTML class="x" Lang = "pt-BR">': "pt",
        "<html xml:lang=fr>": "fr",
        "<html><meta content='es' http-equiv='Content-Language'>": "es",
        '<html data-lang="it" lang=""><p lang="de">': None,
        None: None,
    }
    pages_df = frame(spark, [(page,) for page in expected], "html string")
    assert (
        dict(
            collect_sorted_tuples(
                pages_df.withColumn("declared", extract_declared_language(col("html")))
            )
        )
        == expected
    )


def test_held_out_accuracy(spark):
    docs = read_table(spark, get_data_dir("sf0.01"), "documents")
    held_out_df = docs.where("doc_id % 2 = 0").selectExpr(
        "*", "source as url", "'' as declared"
    )
    predictions_df = identify_languages(
        held_out_df, fit_text_model(docs.where("doc_id % 2 = 1"))
    )
    is_correct = (col("language") == col("lang")) & col("accepted")
    assert (
        predictions_df.join(docs, "doc_id").agg(avg(is_correct.cast("int"))).first()[0]
        > 0.99
    )


def test_predicts_language_for_every_document_and_page_in_shared_dataset(spark):
    sf_dir = get_data_dir("sf0.001")
    predictions = queries.text_languages(spark, sf_dir).toArrow().to_pandas()
    doc_count, page_count = (
        read_table(spark, sf_dir, name).count() for name in ("documents", "pages")
    )
    assert (predictions.doc_id.nunique(), predictions.page_id.nunique()) == (
        doc_count,
        page_count,
    )
    assert len(predictions) == doc_count + page_count
    assert predictions.accepted.mean() > 0.98
