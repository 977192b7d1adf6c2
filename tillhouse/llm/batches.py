"""Vectorised text processing on executors with Arrow and NumPy, in batches of a few megabytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.corpus import text_or_empty

SLICE_BYTES = 4 << 20
MAX_CACHED_WORDS = 500_000

TextFunction = Callable[[pa.Array], Sequence]


def map_texts(
    docs: DataFrame, init_task: Callable[[], TextFunction], columns_ddl: str
) -> DataFrame:
    """Return each row's ``doc_id`` and the columns in ``columns_ddl``, computed from its text.

    ``init_task`` runs once per task. The function it returns receives about ``SLICE_BYTES`` of complete
    texts per call, with nulls replaced by empty strings, and returns one array per column.
    """
    schema = StructType.fromDDL(f"doc_id long, {columns_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = None
        for batch in batches:
            compute = compute or init_task()
            slice_ids = (
                np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // SLICE_BYTES
            )
            for start, end in pairwise([*find_run_starts(slice_ids), len(batch)]):
                batch_slice = batch[start:end]
                yield pa.record_batch(
                    [batch_slice["doc_id"], *compute(batch_slice["text"])],
                    schema=arrow_schema,
                )

    return docs.select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    ).mapInArrow(process_batches, schema)


def repartition_groups_evenly(
    df: DataFrame, group_col: str, num_groups: int
) -> DataFrame:
    """Assign ``num_groups`` equal-sized groups to partitions round-robin, by the integer id in ``group_col``.

    Hash partitioning would give some partitions several groups and leave others empty.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionById(min(num_groups, shuffle_partitions), group_col)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets that delimit each value."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_blobs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the raw bytes of the rows of ``values`` between consecutive ``offsets``."""
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * row_bytes),
        pa.py_buffer(np.ravel(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def byte_pairs(data: np.ndarray) -> np.ndarray:
    """Return the byte bigram ending at each position, encoded as ``256 * previous + current``."""
    pairs = data.astype(np.uint16)
    pairs[1:] |= pairs[:-1] << 8
    return pairs


def split_texts(
    data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split ``to_bytes`` output before each flagged byte. Return the chunks and each text's offsets into them."""
    is_boundary = np.append(split_mask, True)
    is_boundary[offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return to_blobs(data, chunk_offsets), np.searchsorted(chunk_offsets, offsets)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace. Return the non-empty words as bytes and the index of each word's text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().cast(pa.binary())
    is_non_empty = pc.not_equal(pc.binary_length(words), 0)
    return (
        words.filter(is_non_empty),
        pc.list_parent_indices(word_lists).filter(is_non_empty).to_numpy(),
    )


class WordCache:
    """Applies ``compute`` once per distinct word and caches the results for the first ``size`` words seen.

    Frequent words tend to appear early in a corpus. Words first seen after the cache is full are recomputed.
    """

    def __init__(
        self, compute: Callable[[list[bytes]], pa.Array], size: int = MAX_CACHED_WORDS
    ):
        self._compute, self._size = compute, size
        self._words = pa.array([], pa.binary())
        self._results = compute([])

    def __call__(self, words: pa.Array) -> pa.Array:
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        results = pa.concat_arrays(
            [
                self._results,
                self._compute(
                    dict_encoded.dictionary[num_cached:].to_numpy(False).tolist()
                ),
            ]
        )
        self._words, self._results = (
            dict_encoded.dictionary[: self._size],
            results[: self._size],
        )
        return results.take(dict_encoded.indices[num_cached:])
