"""Tests that training samples respect size limits and are unaffected by partitioning or duplicate rows."""

import pytest

from tests.llm.support import create_documents, prose
from tillhouse.llm import language_id
from tillhouse.llm.sampling import sample_documents

pytestmark = pytest.mark.overlapped


def corpus(spark):
    return create_documents(spark, [prose(seed, 20) for seed in range(600)])


def duplicate_rows(docs, num_copies):
    return (
        docs.selectExpr("*", f"explode(sequence(1, {num_copies})) AS copy")
        .drop("copy")
        .repartition(3)
    )


def test_duplicate_rows_do_not_change_sample(spark):
    docs = corpus(spark)
    expected, actual = (
        sorted(sample_documents(df, 50, 10**6).collect())
        for df in (docs, duplicate_rows(docs, 20))
    )
    assert len(expected) == 50 and actual == expected


def test_sample_includes_only_whole_documents_within_byte_limit(spark):
    assert (
        sample_documents(
            create_documents(spark, ["é" * 50] * 30), max_documents=20, max_bytes=750
        ).count()
        == 7
    )


def test_duplicate_rows_do_not_change_language_model(spark):
    docs = corpus(spark)
    assert language_id.train(
        duplicate_rows(docs, 20), passages=50
    ) == language_id.train(docs, passages=50)
