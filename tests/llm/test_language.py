"""Test language identification accuracy on held-out text."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from tests.llm.support import make_corpus_df, generate_random_words
from ticktrail.llm import queries
from ticktrail.llm.language import drop_rejected, fit_language_model, identify_languages
from ticktrail.session import create_local_dataframe
from ticktrail.sources.tables import read_table


@pytest.fixture(scope="module")
def documents(spark, sample_data):
    return read_table(spark, sample_data, "documents")


@pytest.fixture(scope="module")
def model(documents):
    return fit_language_model(documents, sample_per_language=200)


def test_held_out_documents_are_classified_and_accepted(spark, sample_data, documents):
    true_labels = dict(documents.select("doc_id", "lang").collect())
    result = queries.document_languages(spark, sample_data).collect()
    assert len(result) == len(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in result
    )
    assert all(0 <= row.score <= 1 for row in result)
    held_out = [row for row in result if row.held_out]
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out]) > 0.97
    )
    assert np.mean([row.rejected for row in held_out]) < 0.01


def test_each_language_has_multiple_unit_norm_centroids(model):
    assert all(
        model.languages.count(language) > 1 for language in ("de", "en", "es", "fr")
    )
    assert np.allclose(np.linalg.norm(model.centroids.astype(float), axis=0), 1)


def test_model_is_independent_of_partitioning(documents, model):
    refit_model = fit_language_model(documents.repartition(5), sample_per_language=200)
    assert np.array_equal(refit_model.centroids, model.centroids)


def test_handles_edge_cases_and_unknown_languages(spark, documents, model):
    english = (
        documents.filter("lang = 'en' AND n_chars > 3000")
        .orderBy("doc_id")
        .first()
        .text
    )
    # Use random letters to simulate languages the model was not trained on.
    unknown_texts = [
        " ".join(generate_random_words(200, 1, alphabet))
        for alphabet in ("абвгдежзик", "kyvjäxzqw")
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 = ?"),
        (4, unknown_texts[0]),
        (5, unknown_texts[1]),
    ]
    rows += [(6, english * 200), (None, english), (None, english)]
    docs_df = make_corpus_df(spark, rows).selectExpr("*", "'own' AS score")
    result = {row.doc_id: row for row in identify_languages(docs_df, model).collect()}
    assert all(
        (result[doc_id].lang_pred, result[doc_id].score) == ("und", 0)
        for doc_id in (1, 2, 3)
    )
    assert result[4].lang_pred in model.languages
    assert result[6].lang_pred == result[None].lang_pred == "en"
    accepted_df = drop_rejected(docs_df, model)
    assert accepted_df.columns == docs_df.columns
    assert sorted(row.doc_id or 0 for row in accepted_df.collect()) == [0, 0, 6]


@pytest.mark.parametrize(
    "rows, language",
    [
        ([], "und"),
        ([("text", None), (None, "en"), ("123", "en")], "und"),
        ([("some text", "yy"), ("some text", "xx"), ("some text", "xx")], "xx"),
    ],
)
def test_fits_on_empty_or_minimal_training_data(spark, rows, language):
    model = fit_language_model(
        create_local_dataframe(spark, rows, "text string, lang string")
    )
    assert model.classify(b"some text", 0.6)[::2] == (language, False)


def test_empty_table(spark, model):
    assert identify_languages(make_corpus_df(spark, []), model).collect() == []
