"""Tests for language identification on held-out documents and edge cases. The languages are synthetic."""

import random
import re

import pytest
import zstandard

from shelfmetrics.llm import queries
from shelfmetrics.llm.language import LanguageModel
from tests.llm.support import sample_rows
from tests.support.results import rows

SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = {
    "ka": ["ka", "mo", "ti", "lu", "ne", "sa"],
    "br": ["br", "ost", "ich", "und", "pf", "el"],
}


def generate_text(lang: str, num_words: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(num_words)
    )


@pytest.fixture
def labelled(table):
    valid_rows = [
        (n, generate_text(lang, 60, n), lang)
        for n, lang in enumerate(["ka", "ka", "br"] * 30)
    ]
    invalid_rows = [(None, None, "xx"), (200, "123", "yy"), (201, "word", None)]
    return table([*valid_rows, valid_rows[0], *invalid_rows], SCHEMA, "stride excerpt")


def test_training_sample_is_bounded_and_independent_of_partitioning(labelled):
    model = LanguageModel.fit(labelled, excerpts=5, excerpt_chars=100)
    assert list(model.dictionaries) == ["ka", "br"]
    assert all(
        5 * 99 <= len(content) <= 5 * 101 for content in model.dictionaries.values()
    )
    assert model == LanguageModel.fit(
        labelled.coalesce(1), excerpts=5, excerpt_chars=100
    )


def test_handles_edge_case_texts_and_rejects_low_margins(table, labelled):
    texts = [
        None,
        "",
        "12 + 3 = …",
        generate_text("br", 20, 999),
        "q",
        generate_text("ka", 30, 5) + " " + generate_text("br", 100_000, 6),
    ]
    documents = [(n, text, "ka") for n, text in enumerate(texts)]
    documents = table([*documents, documents[3]], SCHEMA, "score row guess")
    model = LanguageModel.fit(labelled)
    predictions = rows(
        model.identify(documents), "doc_id", "lang_pred", "rejected", "score"
    )
    assert predictions[:3] == [(n, "und", True, 0.0) for n in range(3)]
    assert (
        predictions[3] == predictions[4]
        and predictions[3][:3] == (3, "br", False)
        and 0.1 < predictions[3][3] < 1
    )
    assert predictions[5] == (4, "ka", True, 0.0)
    assert predictions[6][:3] == (5, "br", False)
    assert rows(model.accepted(documents)) == rows(documents.where("doc_id IN (3, 5)"))


def test_handles_single_language_empty_model_and_empty_input(table, labelled):
    documents_df = table(
        [
            (1, generate_text("br", 20, 999), None),
            (2, generate_text("ka", 20, 999), None),
        ],
        SCHEMA,
    )
    single_language_df = LanguageModel.fit(labelled.where("lang = 'br'")).identify(
        documents_df, min_margin=0.1
    )
    assert rows(single_language_df, "doc_id", "lang_pred", "rejected") == [
        (1, "br", False),
        (2, "br", True),
    ]
    empty_model = LanguageModel.fit(table([], SCHEMA))
    assert (
        rows(empty_model.identify(documents_df), "lang_pred", "rejected")
        == [("und", True)] * 2
    )
    assert empty_model.identify(table([], SCHEMA)).isEmpty()


def test_held_out_accuracy_on_sample_corpus(spark, sample):
    labels = {row["doc_id"]: row["lang"] for row in sample_rows(sample, "documents")}
    predictions = queries.document_languages(spark, sample).collect()
    held_out = [row for row in predictions if row.held_out]
    assert (
        len(predictions) == len(labels) and 0.2 < len(held_out) / len(predictions) < 0.3
    )
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.97 * len(
        held_out
    )
    assert sum(row.rejected for row in predictions) <= 0.03 * len(predictions)


def test_predictions_match_reference_dictionary_compression(table, labelled):
    model, expected = LanguageModel.fit(labelled), []
    texts = [
        f"{generate_text('ka', n * 97 % 800, n).title()}, 12 É... {generate_text('br', n * 61 % 700, n)}!"
        for n in range(30)
    ]
    for doc_id, text in enumerate(texts):
        normalized, compressed_sizes = (
            re.sub(rb"[^a-z\x80-\xff]+", b" ", text.lower().encode()),
            {},
        )
        for lang, content in model.dictionaries.items():
            parameters = zstandard.ZstdCompressionParameters.from_level(
                5,
                source_size=2048,
                dict_size=len(content),
                min_match=4,
                write_content_size=False,
            )
            dictionary = zstandard.ZstdCompressionDict(
                content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
            )
            dictionary.precompute_compress(compression_params=parameters)
            compress = zstandard.ZstdCompressor(
                dict_data=dictionary, compression_params=parameters
            ).compress
            compressed_sizes[lang] = sum(
                len(compress(normalized[start : start + 2048]))
                for start in range(0, len(normalized), 2048)
            )
        best, runner_up = sorted(compressed_sizes, key=compressed_sizes.get)
        expected.append(
            (
                doc_id,
                best,
                pytest.approx(1 - compressed_sizes[best] / compressed_sizes[runner_up]),
            )
        )
    documents_df = table(
        [(doc_id, text, None) for doc_id, text in enumerate(texts)], SCHEMA
    )
    assert (
        rows(model.identify(documents_df), "doc_id", "lang_pred", "score") == expected
    )
