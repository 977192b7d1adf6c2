"""Tests for language identification, including cross-parsing checked against a brute-force substring search."""

from random import Random
from zlib import crc32

import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents,
    create_edge_case_documents,
    prose,
)
from tests.support import assert_same_rows
from tillhouse.llm.language_id import (
    LanguageModel,
    PhraseCounter,
    build_automaton_edges,
    count_phrases,
    identify_language,
    normalise,
    train,
)


def normalise_to_bytes(*texts):
    return normalise(pa.array(texts)).tobytes()


def count_phrases_brute_force(text, reference):
    phrase_count, start = 0, 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        phrase_count, start = phrase_count + 1, end
    return phrase_count


def test_phrase_counts_match_greedy_search_across_lanes():
    rng = Random(1)

    def generate_text(size):
        return "".join(rng.choices("aab é", k=size))

    references = [
        normalise_to_bytes(generate_text(700), generate_text(9)),
        normalise_to_bytes("ab" * 400),
        normalise_to_bytes(prose(1)),
        normalise_to_bytes(""),
    ]
    texts = [
        "",
        "z",
        generate_text(3000),
        "ab" * 2500,
        "",
        prose(1),
        prose(2, 400),
        "A1B  2, É",
    ]
    counts = count_phrases(
        pa.array(texts),
        [PhraseCounter(build_automaton_edges(ref)) for ref in references],
    )
    assert counts.tolist() == [
        [
            count_phrases_brute_force(normalise_to_bytes(text)[1:], ref)
            for ref in references
        ]
        for text in texts
    ]


@pytest.mark.overlapped
def test_edge_case_rows_are_undetermined_only_when_text_has_no_letters(spark):
    docs = create_edge_case_documents(spark)
    model = train(docs, max_bytes=3000)
    assert (
        model.texts.keys() == {"en", "de", "fr"}
        and sum(map(len, model.texts.values())) <= 3000
    )
    actual_df = identify_language(docs, model).selectExpr(
        "doc_id", "lang_pred != 'und'", "score > 0"
    )
    assert_same_rows(
        actual_df,
        [
            (doc_id, *[any(map(str.isalpha, text))] * 2)
            for doc_id, text in EDGE_CASE_TEXTS
        ],
    )


@pytest.mark.overlapped
def test_ties_break_alphabetically_and_empty_model_returns_undetermined(spark):
    docs = create_documents(spark, ["same"], lang=None)
    assert identify_language(
        docs, LanguageModel({"b": b"same", "a": b"same"})
    ).collect() == [(0, "a", 0.5)]
    assert identify_language(docs, train(docs)).collect() == [(0, "und", 0.0)]
