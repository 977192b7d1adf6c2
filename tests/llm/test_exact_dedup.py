"""Tests for exact deduplication, including hash collisions and data skew."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import length, spark_partition_id

from tests.llm.support import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    create_documents,
    create_edge_case_documents,
)
from tests.support import assert_same_rows, get_physical_plan, settings
from tillhouse.llm.exact_dedup import (
    find_duplicate_groups,
    deduplicate_documents,
    sha256,
)


def colliding(text):
    return length(text) % 3


@pytest.mark.overlapped
@pytest.mark.parametrize("digest", [sha256, colliding])
def test_groups_edge_case_rows_by_text_regardless_of_digest(spark, digest):
    groups = defaultdict(list)
    for doc_id, text in EDGE_CASE_TEXTS:
        groups[text].append(doc_id)
    keep_ids = {
        text: max(filter(None, ids), default=None) for text, ids in groups.items()
    }
    expected = [
        (doc_id, keep_ids[text], len(groups[text]), doc_id == keep_ids[text])
        for doc_id, text in EDGE_CASE_TEXTS
    ]
    docs = create_edge_case_documents(spark)
    assert_same_rows(find_duplicate_groups(docs, digest).drop("digest"), expected)
    deduped_df = deduplicate_documents(docs, digest)
    assert deduped_df.columns == docs.columns
    assert_same_rows(
        deduped_df.select(docs.columns[:5]),
        {row for row in EDGE_CASE_ROWS if row[0] == keep_ids[row[1] or ""]},
    )


@pytest.mark.overlapped
def test_does_not_normalise_text(spark):
    assert (
        deduplicate_documents(
            create_documents(
                spark, ["é", "e\N{COMBINING ACUTE ACCENT}", "É", "é ", "é"]
            )
        ).count()
        == 4
    )


@pytest.mark.overlapped
def test_hot_key_is_partially_aggregated_before_each_shuffle(spark):
    docs = spark.range(30_000, numPartitions=6).selectExpr(
        "id AS doc_id", "string(IF(id % 3 = 0, 0, id)) AS text"
    )
    deduped_df = deduplicate_documents(docs)
    assert get_physical_plan(deduped_df).count(
        "partial_max_by"
    ) == 2 and "salt" in get_physical_plan(deduped_df)
    assert deduped_df.filter("text = '0'").collect() == [(29_997, "0")]
    hot_key_df = (
        find_duplicate_groups(docs)
        .filter("doc_id % 3 = 0")
        .select("keep_id", "group_size")
        .distinct()
    )
    assert hot_key_df.collect() == [(29_997, 10_000)]


@pytest.mark.parametrize("salts", [64, 200])
def test_salting_spreads_hot_key_across_partitions(spark, salts):
    docs = spark.range(30_000, numPartitions=6).selectExpr(
        "id AS doc_id", "string(IF(id % 3 = 0, 0, id)) AS text"
    )
    no_aqe_or_broadcast = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, no_aqe_or_broadcast):
        partition_sizes = Counter(
            find_duplicate_groups(docs, salts=salts)
            .select(spark_partition_id())
            .collect()
        )
    assert partition_sizes.total() == 30_000 and max(partition_sizes.values()) < 6000
