"""Word shingles with TF-IDF weights, using corpus-wide document frequencies.

Documents are hash-partitioned by id into blocks of a few megabytes, and shingles into the same number of
hash ranges. Each block emits one row of partial counts per range, and each range returns the corpus-wide
counts in the same order. This avoids skew: even a very common shingle costs only one entry per block.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, octet_length, pmod, xxhash64
from xxhash import xxh3_64_intdigest

from tillhouse.llm.batches import (
    repartition_groups_evenly,
    find_run_starts,
    split_words,
    to_blobs,
    to_bytes,
)
from tillhouse.llm.corpus import text_or_empty

BLOCK_BYTES = 8 << 20
# Number of hash bytes used as a shingle's aggregation key within its range. A range holds about a million
# shingles regardless of corpus size, so about one shingle in a million collides and shares its count.
KEY_BYTES = 5


class Shingles(NamedTuple):
    """One entry per (shingle, text) pair, sorted by hash."""

    hashes: np.ndarray
    rows: np.ndarray
    counts: np.ndarray


class WeightedSets(NamedTuple):
    """Weighted shingles in CSR layout: document ``ids[n]`` has entries ``bounds[n]:bounds[n + 1]``, sorted by hash."""

    ids: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray
    weights: np.ndarray
    counts: np.ndarray
    frequencies: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values in place using the SplitMix64 finaliser."""
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def hash_shingles(texts: pa.Array, width: int) -> Shingles:
    """Hash all sliding windows of ``width`` lowercased words. Shorter or empty texts are padded to one window."""
    words, rows = split_words(pc.utf8_lower(texts))
    encoded = words.dictionary_encode()
    hashes = np.fromiter(
        map(xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
    )[encoded.indices.to_numpy()]
    lengths = np.bincount(rows, minlength=len(texts))
    padding_rows = np.repeat(np.arange(len(texts)), np.maximum(width - lengths, 0))
    ends = np.cumsum(lengths)[padding_rows]
    hashes = np.insert(hashes, ends, 0)
    rows = np.insert(rows, ends, padding_rows)

    window_hashes = np.zeros(len(hashes) - width + 1, np.uint64)
    for offset in range(width):
        window_hashes *= 0x9E3779B97F4A7C15
        window_hashes += hashes[offset : offset + len(window_hashes)]
    within_text = rows[: len(window_hashes)] == rows[width - 1 :]
    window_hashes = mix64(window_hashes[within_text])
    rows = rows[width - 1 :][within_text]

    order = np.argsort(window_hashes, kind="stable")
    window_hashes = window_hashes[order]
    rows = rows[order]
    starts = np.flatnonzero(
        np.append(
            True, (window_hashes[1:] != window_hashes[:-1]) | (rows[1:] != rows[:-1])
        )
    )
    return Shingles(
        window_hashes[starts], rows[starts], np.diff(starts, append=len(window_hashes))
    )


def _count_by_hash_range(block_id: int, shingles: Shingles, n_ranges: int) -> pa.Table:
    starts = find_run_starts(shingles.hashes)
    unique_hashes = shingles.hashes[starts]
    counts = np.diff(starts, append=len(shingles.hashes))
    range_ids = ((unique_hashes >> 32) * n_ranges >> 32).astype(np.int32)
    offsets = np.append(find_run_starts(range_ids), len(unique_hashes))
    keys = unique_hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES]
    return pa.table(
        {
            "range": range_ids[offsets[:-1]],
            "sender": np.full(len(offsets) - 1, block_id, np.int32),
            "keys": to_blobs(keys, offsets),
            "counts": to_blobs(counts.astype(np.float32), offsets),
        }
    )


def _sum_block_counts(messages: pa.Table) -> pa.Table:
    """Replace each block's partial counts for one hash range with the totals across all blocks."""
    counts, offsets = to_bytes(messages["counts"].combine_chunks())
    counts = counts.view(np.float32)
    keys = np.zeros((len(counts), 8), np.uint8)
    keys[:, :KEY_BYTES] = to_bytes(messages["keys"].combine_chunks())[0].reshape(
        -1, KEY_BYTES
    )
    codes = (
        pa.array(keys.view(np.uint64).ravel()).dictionary_encode().indices.to_numpy()
    )
    sums = np.bincount(codes, counts).astype(np.float32)[codes]
    return messages.select(["range", "sender"]).append_column(
        "counts", to_blobs(sums, offsets // sums.itemsize)
    )


def _build_weighted_sets(
    ids: np.ndarray, shingles: Shingles, global_counts: pa.Table, n_documents: int
) -> WeightedSets:
    hash_frequencies = to_bytes(
        global_counts.sort_by("range")["counts"].combine_chunks()
    )[0].view(np.float32)
    frequencies = np.repeat(
        hash_frequencies,
        np.diff(find_run_starts(shingles.hashes), append=len(shingles.hashes)),
    )
    counts = shingles.counts.astype(np.float32)
    weights = counts * (1 + np.log((1 + n_documents) / (1 + frequencies)))
    order = np.argsort(
        shingles.rows.astype(np.min_scalar_type(len(ids))), kind="stable"
    )
    offsets = np.append(0, np.cumsum(np.bincount(shingles.rows)))
    return WeightedSets(
        ids,
        offsets,
        shingles.hashes[order],
        weights[order],
        counts[order],
        frequencies[order],
    )


def map_weighted_sets(
    docs: DataFrame,
    func: Callable[[WeightedSets], pa.Table],
    schema: str,
    width: int,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to the weighted shingle sets of each block, skipping documents with a null id.

    A shingle that occurs ``tf`` times in a text and appears in ``df`` of the ``n`` documents has weight
    ``tf * (1 + ln((1 + n) / (1 + df)))``. Rows are deduplicated by id, keeping the lexicographically
    greatest text. Duplicates are combined before any shuffle, so they cannot inflate a block.
    """
    texts = docs.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    doc_stats = texts.groupBy("doc_id").agg(
        count("*").alias("rows"), F.max(octet_length("text")).alias("size")
    )
    totals = doc_stats.agg(
        count("*"), F.sum(col("size") + 8 * width), bool_or(col("rows") > 1)
    )
    n_documents, n_bytes, has_duplicate_ids = totals.first()
    n_blocks = math.ceil((n_bytes or 1) / block_bytes)
    if has_duplicate_ids:
        texts = texts.groupBy("doc_id").agg(F.max("text").alias("text"))

    def repartition_and_group(df: DataFrame, column: str) -> GroupedData:
        return repartition_groups_evenly(df, column, n_blocks).groupBy(column)

    def shingle_block(block: pa.Table) -> Shingles:
        return hash_shingles(block["text"].combine_chunks(), width)

    def count_shingles(block: pa.Table) -> pa.Table:
        return _count_by_hash_range(
            block["block"][0].as_py(), shingle_block(block), n_blocks
        )

    def process_block(block: pa.Table, global_counts: pa.Table) -> pa.Table:
        return func(
            _build_weighted_sets(
                block["doc_id"].to_numpy(),
                shingle_block(block),
                global_counts,
                n_documents,
            )
        )

    blocks = repartition_and_group(
        texts.withColumn("block", pmod(xxhash64("doc_id"), lit(n_blocks)).cast("int")),
        "block",
    )
    partial_counts = blocks.applyInArrow(
        count_shingles, "range int, sender int, keys binary, counts binary"
    )
    global_counts = repartition_and_group(partial_counts, "range").applyInArrow(
        _sum_block_counts, "range int, sender int, counts binary"
    )
    return blocks.cogroup(repartition_and_group(global_counts, "sender")).applyInArrow(
        process_block, schema
    )
