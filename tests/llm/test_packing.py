"""Tests that sequence packing preserves all tokens, leaves no gaps within a sequence and wastes little capacity."""

from collections import Counter, defaultdict
from math import ceil
from random import Random
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_edge_case_texts,
    create_documents,
    create_edge_case_documents,
)
from tests.support import assert_same_rows, assert_survives_lost_shuffles
from tillhouse.llm.corpus import BYTE_BPE_FILE, read_documents, get_tokenizer_path
from tillhouse.llm.packing import SumOfSquaresPacker, assemble_sequences, pack


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_tokenizer_path(BYTE_BPE_FILE))


def expected_pieces(tokenizer, texts, capacity):
    for doc_id, text in texts:
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        for piece, end in enumerate(sorted(range(len(token_ids), 0, -capacity))):
            start = max(end - capacity, 0)
            yield doc_id, piece, start, end - start, crc32(
                token_ids[start:end]
            ), token_ids[start:end].tobytes()


def count_gapless_sequences(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_each_placement_minimises_sum_of_squares():
    def sum_squares(gaps):
        return sum(count**2 for gap, count in Counter(gaps).items() if gap)

    rng = Random(1)
    packer = SumOfSquaresPacker(20)
    gaps = []
    for length in rng.choices(range(1, 21), k=400):
        costs = [
            sum_squares([*gaps[:i], gap - length, *gaps[i + 1 :]])
            for i, gap in enumerate(gaps)
            if gap >= length
        ]
        sequence_id, offset = packer.place(length)
        if not costs:
            gaps.append(20)
        assert offset == 20 - gaps[sequence_id]
        gaps[sequence_id] -= length
        assert (
            sum_squares(gaps) == min(costs, default=sum_squares(gaps))
            and gaps[sequence_id] >= 0
        )


@pytest.mark.overlapped
def test_packs_all_edge_case_rows(spark, library):
    rows = pack(
        create_edge_case_documents(spark), get_tokenizer_path(BYTE_BPE_FILE), 1024, 2
    ).collect()
    assert_same_rows(
        [row[:6] for row in rows], expected_pieces(library, EDGE_CASE_TEXTS, 1024)
    )
    count_gapless_sequences(rows, 1024)


@pytest.mark.overlapped
def test_shards_have_disjoint_sequences_and_are_independent_of_partitioning(
    spark, library
):
    texts = generate_edge_case_texts(2000)
    single_partition_rows, multi_partition_rows = (
        pack(
            create_documents(spark, texts).repartition(num_partitions),
            get_tokenizer_path(BYTE_BPE_FILE),
            8,
            2,
            500,
        ).collect()
        for num_partitions in (1, 3)
    )
    assert_same_rows(single_partition_rows, multi_partition_rows)
    assert_same_rows(
        [row[:6] for row in single_partition_rows],
        expected_pieces(library, enumerate(texts), 8),
    )
    assert len({row.sequence_id >> 32 for row in single_partition_rows}) > 3
    count_gapless_sequences(single_partition_rows, 8)


@pytest.mark.overlapped
@pytest.mark.parametrize("hot_id", ["0", "NULL"])
def test_heavily_duplicated_row_is_spread_across_shards(spark, library, hot_id):
    docs = spark.range(6000).selectExpr(
        f"IF(id % 3 = 0, {hot_id}, id) AS doc_id", "'made up' AS text"
    )
    rows = pack(
        docs, get_tokenizer_path(BYTE_BPE_FILE), 64, 2, pieces_per_shard=300
    ).collect()
    assert max(Counter(row.sequence_id >> 32 for row in rows).values()) < 400
    assert_same_rows(
        [row[:6] for row in rows], expected_pieces(library, docs.collect(), 64)
    )
    count_gapless_sequences(rows, 64)


@pytest.mark.overlapped
def test_splitting_assembled_sequences_at_offsets_recovers_pieces(spark, library):
    actual = []
    for row in assemble_sequences(
        pack(
            create_edge_case_documents(spark),
            get_tokenizer_path(BYTE_BPE_FILE),
            1024,
            2,
        )
    ).collect():
        token_ids = np.frombuffer(row.token_ids, "<u4")
        assert len(token_ids) == row.length <= 1024
        actual += zip(
            row.doc_ids, map(bytes, np.split(token_ids, row.offsets[1:])), strict=True
        )
    assert_same_rows(
        actual,
        [
            (piece[0], piece[-1])
            for piece in expected_pieces(library, EDGE_CASE_TEXTS, 1024)
        ],
    )


def test_packing_is_deterministic_after_executor_loss(spark, folders):
    docs = read_documents(spark, folders["sf0.001"]).repartition(2, "doc_id")
    assert_survives_lost_shuffles(
        spark, lambda: pack(docs, get_tokenizer_path(BYTE_BPE_FILE), 1024, 2, 100)
    )
