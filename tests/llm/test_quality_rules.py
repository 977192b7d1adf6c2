"""Tests for the quality metrics and the thresholds' false-rejection guarantee. Low-quality texts are synthetic."""

import re
from collections import Counter
from itertools import accumulate
from math import comb, exp, lgamma, log
from random import Random

import pytest
from pyspark.sql.functions import avg, col

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    LABEL_SCHEMA,
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    generate_edge_case_texts,
    create_documents,
    create_edge_case_documents,
    prose,
)
from tests.support import assert_same_rows, create_df
from tillhouse.llm.corpus import read_documents, read_labels
from tillhouse.llm.quality_rules import (
    apply_rules,
    drop_rejected,
    measure,
    max_allowed_rejections,
)

pytestmark = pytest.mark.overlapped

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_expected_counts(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    num_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    base_failed = len(words) < 50 or 2 * num_repeated > len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        base_failed,
    )


def make_text_with_symbols(seed, num_symbols):
    return prose(seed, 60) + " " + "#" * num_symbols


def test_counts_match_brute_force(spark):
    rng = Random(1)
    small_vocab_texts = [
        "".join(rng.choices(["a ", "b ", "ab\n", "a\r\n", "| "], k=n))
        for n in range(80)
    ]
    half_repeated = " ".join(f"w{n}" for n in [*range(15), *range(45)])
    texts = [
        *generate_edge_case_texts(200),
        *small_vocab_texts,
        half_repeated,
        half_repeated.rpartition(" ")[0],
        "a a a",
        "a a a a",
    ]
    actual_df = measure(create_documents(spark, texts)).select("doc_id", *COUNT_COLUMNS)
    assert_same_rows(
        actual_df,
        [(doc_id, *compute_expected_counts(text)) for doc_id, text in enumerate(texts)],
    )


def test_only_base_rules_apply_to_edge_case_rows_with_too_few_labels(spark):
    docs = create_edge_case_documents(spark)
    labels = create_df(
        spark,
        [(1, 1, 0), (1, 0, 0), (2, None, None), (None, 0, 0), (8, 0, None), (77, 1, 1)],
        LABEL_SCHEMA,
    )
    expected = [
        (doc_id, *compute_expected_counts(text), not compute_expected_counts(text)[-1])
        for doc_id, text in EDGE_CASE_TEXTS
    ]
    assert_same_rows(
        apply_rules(docs, labels).select("doc_id", *COUNT_COLUMNS, "kept"), expected
    )
    filtered_df = drop_rejected(docs, labels)
    assert filtered_df.columns == docs.columns
    assert_same_rows(
        filtered_df.select(docs.columns[:5]),
        [
            row
            for row in EDGE_CASE_ROWS
            if not compute_expected_counts(row[1] or "")[-1]
        ],
    )


def test_binomial_bound_is_exact(spark):
    def compute_exact_bound(trials):
        outcomes = (comb(trials, k) * 4 ** (trials - k) for k in range(trials // 5 + 1))
        return sum(100 * tail <= 5**trials for tail in accumulate(outcomes)) - 1

    sizes = [0, 1, 20, 21, 22, 100, 777, 4000]
    actual_df = create_df(spark, zip(sizes), "n long").select(
        "n", max_allowed_rejections(col("n"), 0.2, 0.01)
    )
    assert_same_rows(actual_df, [(n, compute_exact_bound(n)) for n in sizes])


def test_binomial_bound_holds_for_billions_of_labels(spark):
    trials = 5 * 10**9
    risk = 0.02
    significance = 0.0025

    def binomial_pmf(k):
        log_comb = lgamma(trials + 1) - lgamma(k + 1) - lgamma(trials - k + 1)
        return exp(log_comb + k * log(risk) + (trials - k) * log(1 - risk))

    bound = (
        create_df(spark, [(trials,)], "n long")
        .select(max_allowed_rejections(col("n"), risk, significance))
        .first()[0]
    )
    tail = sum(map(binomial_pmf, range(bound - 100_000, bound + 1)))
    assert tail <= significance < tail + binomial_pmf(bound + 1)


def test_thresholds_are_calibrated_on_high_quality_documents_per_stratum(spark):
    """Good code has more symbols than bad prose, and most symbol-heavy forum documents are labelled low quality."""
    doc_specs = [
        ("prose", 1, 0, 400),
        ("prose", 0, 30, 40),
        ("code", 1, 60, 400),
        ("code", 0, 200, 40),
        ("forum", 1, 0, 370),
        ("forum", 1, 30, 30),
        ("forum", 0, 30, 200),
        ("rare", 1, 0, 20),
        ("rare", 0, 200, 20),
    ]
    rows = [
        (stratum, quality, num_symbols)
        for stratum, quality, num_symbols, count in doc_specs
        for _ in range(count)
    ]
    labels = create_df(
        spark, [(i, quality, 0) for i, (_, quality, _) in enumerate(rows)], LABEL_SCHEMA
    )
    unlabelled_single_symbol_rows = [("prose", 1, 1)] * 10
    rows += unlabelled_single_symbol_rows
    docs = [
        (i, make_text_with_symbols(i, num_symbols), "en", stratum, 0)
        for i, (stratum, _, num_symbols) in enumerate(rows)
    ]
    evaluated_df = apply_rules(
        create_df(spark, docs, DOCUMENT_SCHEMA), labels, stratum="source"
    )
    rejected_counts = Counter(
        rows[row.doc_id][:2] for row in evaluated_df.filter("NOT kept").collect()
    )
    assert (rejected_counts["prose", 0], rejected_counts["code", 0]) == (40, 40)
    assert rejected_counts["forum", 0] < 100 and rejected_counts["rare", 0] == 0
    assert sum(count for (_, quality), count in rejected_counts.items() if quality) <= 2


def test_false_rejection_guarantee_holds_on_held_out_labels(spark, folders):
    labels = read_labels(spark, folders["sf0.1"])
    evaluated_df = apply_rules(
        read_documents(spark, folders["sf0.1"]).repartition(6),
        labels.filter("doc_id % 3 > 0"),
    )
    held_out_df = evaluated_df.filter("NOT base_failed").join(
        labels.filter("doc_id % 3 = 0"), "doc_id"
    )
    for row in (
        held_out_df.groupBy("stratum", "quality")
        .agg(avg(col("kept").cast("int")).alias("kept"))
        .collect()
    ):
        if row.quality:
            assert row.kept >= 0.97
        elif row.stratum == "en":
            assert row.kept <= 0.05
