"""Pack tokenised documents into training sequences, splitting only those that exceed the sequence capacity.

Uses the sum-of-squares bin packing heuristic of Csirik et al. (2006). It balances the number of open
sequences across gap sizes (remaining capacity), so later pieces are likely to find an exact fit.
The original algorithm assumes an unbounded stream and may open sequences just to keep gaps available. A
finite corpus would leave those underfilled, so this version opens a sequence only when no open one has room.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    crc32,
    desc,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    sort_array,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillhouse.llm.batches import repartition_groups_evenly, map_texts, to_blobs
from tillhouse.llm.corpus import text_or_empty
from tillhouse.llm.vocabulary import TextEncoder, Vocabulary, load_vocabulary
from tillhouse.operators.repeating import repeat_rows

TOKEN_ID_DTYPE = np.dtype("<u4")
PIECES_PER_SHARD = 50_000
SEQUENCES_PER_SHARD = 1 << 32


class SumOfSquaresPacker:
    """Bin packer that places each piece to minimise the sum of squared open-sequence counts per gap size."""

    def __init__(self, capacity: int):
        self.capacity, self.sequences = capacity, 0
        self._open: list[list[int]] = [[] for _ in range(capacity + 1)]
        # Change in the sum of squares when a gap size loses or gains a sequence. Full sequences are excluded.
        self._leaving = np.full(capacity + 1, np.inf)
        self._reaching = np.append(0, np.ones(capacity))

    def _recount(self, gap: int) -> None:
        count = len(self._open[gap])
        self._leaving[gap], self._reaching[gap] = (
            1 - 2 * count if count else np.inf
        ), 1 + 2 * count

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece and return its sequence index and offset. Ties are broken by tightest fit."""
        gap = length + int((self._leaving[length:] + self._reaching[:-length]).argmin())
        if self._open[gap]:
            sequence = self._open[gap].pop()
            self._recount(gap)
        else:
            gap, sequence = self.capacity, self.sequences
            self.sequences += 1
        if remaining := gap - length:
            self._open[remaining].append(sequence)
            self._recount(remaining)
        return sequence, self.capacity - gap


def _build_tiktoken_encoder(vocabulary: Vocabulary) -> TextEncoder:
    """Build an encoder that delegates per-word BPE merges to ``tiktoken``, which uses token ids as merge ranks."""
    ranks = {
        token: token_id
        for token_id, token in enumerate(vocabulary["tokens"])
        if token not in vocabulary["added"]
    }
    encode_word = tiktoken.Encoding(
        "words", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary
    return TextEncoder(
        vocabulary, lambda words: {word: encode_word(word.decode()) for word in words}
    )


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Return ``doc_id`` and ``token_ids``: the text's token ids plus ``end_id``, as little-endian 32-bit integers."""
    vocabulary = load_vocabulary(tokenizer_file)
    merged_ids = [token_id for _, _, token_id in vocabulary["merges"]]
    if merged_ids != sorted(merged_ids):
        raise ValueError(
            f"the ids of {tokenizer_file} do not follow the order of its merges"
        )
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def init_task():
        encoder = _build_tiktoken_encoder(broadcast_vocabulary.value)

        def encode_batch(texts: pa.Array) -> list[pa.Array]:
            ids = encoder.encode(texts)
            return [
                to_blobs(
                    ids.values.to_numpy().astype(TOKEN_ID_DTYPE), ids.offsets.to_numpy()
                )
            ]

        return encode_batch

    tokens = map_texts(docs, init_task, "token_ids binary")
    return tokens.withColumn(
        "token_ids", concat("token_ids", lit(TOKEN_ID_DTYPE.type(end_id).tobytes()))
    )


def split_into_pieces(tokens: DataFrame, capacity: int) -> DataFrame:
    """Split each document into pieces of ``capacity`` tokens. Only the first piece can be shorter.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and ``token_ids``.
    """
    n_tokens = (octet_length("token_ids") / TOKEN_ID_DTYPE.itemsize).cast("long")
    end_offsets = F.sequence((n_tokens - 1) % capacity + 1, n_tokens, lit(capacity))
    pieces = tokens.select(
        "doc_id", "token_ids", posexplode(end_offsets).alias("piece", "end")
    )
    start = greatest(col("end") - capacity, lit(0))
    length = least("end", lit(capacity))
    ids = substring(
        "token_ids",
        (start * TOKEN_ID_DTYPE.itemsize + 1).cast("int"),
        (length * TOKEN_ID_DTYPE.itemsize).cast("int"),
    )
    output_columns = {
        "start": start,
        "length": length,
        "ids_crc32": crc32(ids),
        "token_ids": ids,
    }
    return pieces.select(
        "doc_id",
        "piece",
        *(column.alias(name) for name, column in output_columns.items()),
    )


def _with_shard(pieces: DataFrame, shards: int, spread_repeats: bool) -> DataFrame:
    """Add a hash-based ``shard`` column. Duplicates share a hash, so ``spread_repeats`` salts them with a copy index."""
    hash_keys = ["doc_id", "piece", "ids_crc32"]
    if spread_repeats:
        pieces = repeat_rows(
            pieces.groupBy(*pieces.columns).count(), "count", hash_keys, "copy"
        )
        hash_keys.append("copy")
    return pieces.withColumn(
        "shard", pmod(xxhash64(*hash_keys), lit(shards)).cast("int")
    ).drop("copy")


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int, shards: int, spread_repeats: bool = False
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the output of ``split_into_pieces``.

    Pieces are hash-partitioned into ``shards`` so that each shard has a similar length distribution, then each
    is packed independently, longest piece first. The result does not depend on input partitioning or retries.
    ``spread_repeats`` prevents shard skew from heavily duplicated rows, at the cost of two extra shuffles.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard, packer = None, None
        for batch in batches:
            placements = np.empty((len(batch), 2), np.int64)
            for row, (shard, length) in enumerate(
                zip(batch["shard"].tolist(), batch["length"].tolist(), strict=True)
            ):
                if shard != current_shard:
                    current_shard = shard
                    packer = SumOfSquaresPacker(capacity)
                placements[row] = packer.place(length)
            sequence_ids = (
                batch["shard"].to_numpy().astype(np.int64) * SEQUENCES_PER_SHARD
                + placements[:, 0]
            )
            yield batch.append_column("sequence_id", sequence_ids).append_column(
                "offset", placements[:, 1]
            )

    sharded_pieces = _with_shard(pieces, shards, spread_repeats)
    sorted_pieces = repartition_groups_evenly(
        sharded_pieces, "shard", shards
    ).sortWithinPartitions("shard", desc("length"), *pieces.columns)
    schema = (
        StructType(list(sharded_pieces.schema))
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return sorted_pieces.mapInArrow(pack_partition, schema).drop("shard")


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int,
    end_id: int,
    pieces_per_shard: int = PIECES_PER_SHARD,
    include_token_ids: bool = True,
) -> DataFrame:
    """Tokenise, split and pack all rows of ``docs``, including duplicates and null ids. Return one row per piece.

    A null or empty text yields only the end token, and empty input yields no rows. If ``include_token_ids`` is
    false, only the packing plan is returned and no tokens are shuffled.
    """
    # A token's text takes roughly as many bytes as its id, which is accurate enough for sizing shards.
    estimated_pieces = F.sum(
        1 + octet_length(text_or_empty()) / (capacity * TOKEN_ID_DTYPE.itemsize)
    )
    doc_stats = docs.groupBy("doc_id").agg(
        estimated_pieces.alias("pieces"), F.count("*").alias("rows")
    )
    n_pieces, max_rows_per_id = (
        doc_stats.agg(F.sum("pieces"), F.max("rows")).fillna(1).first()
    )
    pieces = split_into_pieces(tokenize(docs, tokenizer_file, end_id), capacity)
    return assign_pieces_to_sequences(
        pieces if include_token_ids else pieces.drop("token_ids"),
        capacity,
        shards=math.ceil(n_pieces / pieces_per_shard),
        spread_repeats=max_rows_per_id > pieces_per_shard,
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate the output of ``pack`` into one row per training sequence, without padding.

    ``token_ids`` holds the concatenated pieces and ``length`` is the token count. ``doc_ids`` and ``offsets`` give
    each piece's source document and start position, which a trainer needs to mask cross-document attention.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("pieces")
    )
    return sequences.select(
        "sequence_id",
        "length",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        aggregate(
            "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("token_ids"),
    )
