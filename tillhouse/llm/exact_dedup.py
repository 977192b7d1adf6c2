"""Exact deduplication with a three-stage salted aggregation, using only built-in functions.

1. Each task deduplicates its own partition; this is the partial aggregation of the first ``groupBy``.
2. The results are grouped by digest and salt, spreading heavily duplicated texts across tasks to avoid skew.
3. The per-salt results, at most ``salts`` rows per text, are merged.

The full text is part of the grouping key at every stage. The digest only speeds up comparisons, so
hash collisions never merge different texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    expr,
    getbit,
    lit,
    max_by,
    pmod,
    sha2,
    struct,
    substring,
    when,
    xxhash64,
)

from tillhouse.llm.corpus import text_or_empty
from tillhouse.sources.scratch import materialize

NUM_SALTS = 64
# Each group tracks its salts in a 64-bit mask; higher salts wrap around and share bits.
SALT_BITS = 64

Digest = Callable[[Column], Column]


def sha256(text: Column) -> Column:
    return sha2(text, 256)


def _salt(salts: int) -> Column:
    return pmod(xxhash64("doc_id"), lit(salts)).cast("int")


def _aggregate_by_salt(
    docs: DataFrame,
    candidate: Column,
    winner_agg: Column,
    digest_fn: Digest,
    salts: int,
) -> DataFrame:
    """Run stages 1 and 2. Each row's ``candidate`` is aliased to ``winner`` and aggregated with ``winner_agg``."""
    candidates_df = docs.select(
        digest_fn(text_or_empty()).alias("digest"),
        _salt(salts).alias("salt"),
        text_or_empty().alias("content"),
        candidate.alias("winner"),
    )
    return candidates_df.groupBy("digest", "salt", "content").agg(
        winner_agg.alias("winner"), count("*").alias("copies")
    )


def find_duplicate_groups(
    docs: DataFrame, digest_fn: Digest = sha256, salts: int = NUM_SALTS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for every row.

    Rows are grouped by identical text, with null treated as empty. ``keep_id`` is the group's largest
    ``doc_id``, with null ids ranked lowest. Repeated rows are each counted and returned with the same
    result. Empty input returns no rows.
    """
    salt_bits = expr(f"bit_or(shiftleft(1L, salt % {SALT_BITS}))").alias("salt_bits")
    groups_df = (
        _aggregate_by_salt(docs, col("doc_id"), F.max("winner"), digest_fn, salts)
        .repartition("digest")
        .groupBy("digest", "content")
        .agg(
            F.max("winner").alias("keep_id"),
            F.sum("copies").alias("group_size"),
            salt_bits,
        )
    )
    # Keep the text only for hash collisions. Other rows can join on the digest without shuffling the text again.
    has_collision = count("*").over(Window.partitionBy("digest")) > 1
    groups_df = materialize(
        groups_df.withColumn("content", when(has_collision, col("content")))
    )
    # Replicate each group across its salts so that the join back to the rows also avoids skew.
    group_salts = F.filter(
        lit(list(range(SALT_BITS))), lambda salt: getbit("salt_bits", salt) == 1
    )
    salted_groups_df = groups_df.withColumn("salt", explode(group_salts))
    salt = (_salt(salts) % SALT_BITS).alias("salt")
    salted_docs_df = docs.select(
        "doc_id",
        digest_fn(text_or_empty()).alias("digest"),
        salt,
        text_or_empty().alias("content"),
    )
    joined_df = salted_docs_df.drop("content").join(
        salted_groups_df.filter("content IS NULL").drop("content"), ["digest", "salt"]
    )
    collisions_df = salted_groups_df.filter("content IS NOT NULL")
    if not collisions_df.isEmpty():
        joined_df = joined_df.unionByName(
            salted_docs_df.join(collisions_df, ["digest", "salt", "content"]).drop(
                "content"
            )
        )
    is_kept = col("doc_id").eqNullSafe(col("keep_id"))
    return joined_df.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
    )


def deduplicate_documents(
    docs: DataFrame, digest_fn: Digest = sha256, salts: int = NUM_SALTS
) -> DataFrame:
    """Return the full row with the largest ``doc_id`` for each distinct text, keeping only one row on ties."""
    # Shuffle the text only as the grouping key. The candidate struct just records whether it was null.
    candidate = struct("*").withField("text", substring("text", 1, 0))
    winner_agg = max_by("winner", struct("winner.doc_id"))
    deduplicated_df = (
        _aggregate_by_salt(docs, candidate, winner_agg, digest_fn, salts)
        .groupBy("digest", "content")
        .agg(winner_agg.alias("winner"))
    )
    restored_row = col("winner").withField("text", concat("winner.text", "content"))
    return deduplicated_df.select(restored_row.alias("row")).select("row.*")
