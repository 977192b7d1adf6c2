"""Fuzzy-match customers who registered twice under different customer numbers.

Matching uses blocking instead of pairwise comparison. Each match rule groups customers into blocks, and the
members of a block are linked to its lowest id, the ``head``. A fuzzy-matched name joins one block per
spelling variant. The cost stays linear even if a third of all records fall into the same block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    desc,
    explode_outer,
    expr,
    greatest,
    isnotnull,
    levenshtein,
    lit,
    nullif,
    struct,
    when,
    xxhash64,
)

from tillhouse.functions.codes import UNKNOWN
from tillhouse.functions.names import comparable_name, tokenize_name, deletion_variants
from tillhouse.operators.history import first_per_key
from tillhouse.operators.joins import join_lookup, union_by_name
from tillhouse.operators.sizing import (
    materialise_lookup_table,
    repartition_by_row_count,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize

# Estimated number of spelling variants per name. Used only to size partitions.
VARIANTS_PER_NAME = 8


def _select_match_attributes(customers: DataFrame) -> DataFrame:
    """Select the customer attributes used for matching, with unknown values as null."""
    return customers.select(
        "customer_id",
        expr(
            "IF(trim(customer_number) != '', customer_number, 'id ' || customer_id)"
        ).alias("number"),
        concat_ws(" ", "first_name", "last_name").alias("name"),
        tokenize_name(col("first_name")).alias("first_words"),
        tokenize_name(col("last_name")).alias("last_words"),
        comparable_name(col("first_name")).alias("first"),
        comparable_name(col("last_name")).alias("last"),
        "birthdate",
        nullif("country", lit(UNKNOWN)).alias("country"),
    )


def _match_within_blocks(
    candidates: DataFrame,
    blocking_keys: Sequence[str],
    null_columns: Sequence[str] = (),
) -> DataFrame:
    """Match each candidate to an earlier customer, its ``head``, with the same non-null ``blocking_keys``.

    Each of ``null_columns`` must be null in at least one of the two records, so that they cannot conflict.
    ``rivals`` counts the distinct people in the block that such an incomplete record could match.
    """
    customer = struct("customer_id", "number", "name", "first", "last")
    non_null_mask = sum(
        (
            when(isnotnull(name), 1 << bit).otherwise(0)
            for bit, name in enumerate(null_columns)
        ),
        lit(0),
    )
    # For each bitmask of non-null columns, find the earliest customer for whom all of those columns are null.
    heads = array(
        *(
            F.min(when(non_null_mask.bitwiseAND(mask) == 0, customer))
            for mask in range(1 << len(null_columns))
        )
    )
    match_count = (
        greatest(count_distinct(null_columns[0]), lit(1)) if null_columns else lit(1)
    )
    blocks = candidates.groupBy(*blocking_keys).agg(
        heads.alias("heads"),
        match_count.alias("rivals"),
        (F.min("number") < F.max("number")).alias("usable"),
    )
    matches = join_lookup(
        candidates, blocks.filter("usable"), list(blocking_keys), "inner"
    ).withColumn("head", col("heads")[non_null_mask])
    return matches.filter("head.customer_id < customer_id AND head.number != number")


def _explode_name_parts(customers: DataFrame) -> DataFrame:
    """Return one row per non-null name ``part`` (first or last), with that part in ``intact`` for exact matching."""
    stacked_names = expr(
        "stack(2, 'first', first, last, last_words, 'last', last, first, first_words)"
    )
    name_parts = customers.select(
        "*", stacked_names.alias("part", "intact", "other", "other_words")
    )
    return name_parts.dropna(subset="intact").drop("first_words", "last_words")


def _explode_name_variants(sides: DataFrame) -> DataFrame:
    """Return one row per ``variant`` of the ``other`` name: the name itself, a token, or a one-character deletion."""
    variants = array_union(deletion_variants(col("other")), col("other_words"))
    return (
        sides.withColumn("variant", variants)
        .withColumn("variant", explode_outer("variant"))
        .drop("other_words")
    )


def _filter_candidate_blocks(
    df: DataFrame,
    blocking_keys: Sequence[str],
    null_columns: Sequence[str] = (),
    expand: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Apply ``expand`` if given, and keep the blocks with multiple rows and a null in each of ``null_columns``.

    Most customers appear only in singleton blocks. These are pruned using hashes, so full rows are
    shuffled in expanded form only for the remaining candidates.
    """

    def add_block_key(input_df: DataFrame) -> DataFrame:
        return (
            (expand(input_df) if expand else input_df)
            .dropna(subset=list(blocking_keys))
            .withColumn("key", xxhash64(*blocking_keys))
        )

    df = df.withColumn("row", xxhash64(*df.columns))
    is_candidate_block = expr(
        " AND ".join(
            ["count(*) > 1", *(f"bool_or({name} IS NULL)" for name in null_columns)]
        )
    )
    block_members = add_block_key(
        repartition_by_row_count(
            df, df.count() * (VARIANTS_PER_NAME if expand else 1), "row"
        )
    )
    candidate_keys = materialise_lookup_table(
        block_members.groupBy("key")
        .agg(is_candidate_block.alias("usable"))
        .filter("usable")
        .select("key")
    )
    keys_by_row = (
        add_block_key(df)
        .select("row", "key")
        .join(candidate_keys, "key")
        .groupBy("row")
        .agg(collect_set("key").alias("keys"))
    )
    candidates = add_block_key(join_lookup(df, keys_by_row, "row", "inner")).filter(
        "array_contains(keys, key)"
    )
    return materialize(candidates.drop("row", "key", "keys"))


def find_likely_duplicates(customers: DataFrame) -> DataFrame:
    """Find customer dimension rows that likely duplicate an earlier customer with a different number.

    Returns one row per suspected duplicate id, with its strongest match rule in ``evidence``. Names are *similar*
    if either the first or last name is equal, and the other differs by at most one typo or shares a token.

    * ``name_birthdate_country``: similar names, with equal birth date and country.
    * ``name_birthdate``: similar names and an equal birth date, with a country unknown.
    * ``name_birthdate_moved``: equal names and birth date, in different countries.
    * ``one_name_birthdate_country``: one name, the birth date and the country equal, the other name missing.
    * ``name_country``: similar names and an equal country, with a birth date unknown.
    * ``name``: equal names, with a birth date and a country unknown.

    ``score`` is 1 for the strongest rule and lower for weaker ones. If an incomplete record matches several
    people, the score is divided among them, so an ambiguous name lowers confidence but never removes a match.
    """
    match_attributes = materialize(_select_match_attributes(customers))
    name_parts = _explode_name_parts(match_attributes)
    fuzzy_keys = ["part", "intact", "variant"]
    one_name_keys = ["part", "intact"]
    exact_keys = ["first", "last"]
    one_name_blocks, country_blocks, exact_name_blocks = run_concurrently(
        match_attributes.sparkSession,
        lambda: _filter_candidate_blocks(name_parts, [*one_name_keys, "birthdate"]),
        lambda: _filter_candidate_blocks(
            name_parts, [*fuzzy_keys, "country"], ["birthdate"], _explode_name_variants
        ),
        lambda: _filter_candidate_blocks(
            match_attributes, exact_keys, ["birthdate", "country"]
        ),
    )
    birthdate_blocks = _filter_candidate_blocks(
        one_name_blocks, [*fuzzy_keys, "birthdate"], expand=_explode_name_variants
    )
    matches_by_rule = {
        "name_birthdate_country": (
            1.0,
            _match_within_blocks(
                birthdate_blocks, [*fuzzy_keys, "birthdate", "country"]
            ),
        ),
        "name_birthdate": (
            0.95,
            _match_within_blocks(
                birthdate_blocks, [*fuzzy_keys, "birthdate"], ["country"]
            ),
        ),
        "name_birthdate_moved": (
            0.9,
            _match_within_blocks(
                birthdate_blocks.filter("variant = other"), [*exact_keys, "birthdate"]
            ),
        ),
        "one_name_birthdate_country": (
            0.8,
            _match_within_blocks(
                one_name_blocks, [*one_name_keys, "birthdate", "country"], ["other"]
            ),
        ),
        "name_country": (
            0.7,
            _match_within_blocks(
                country_blocks, [*fuzzy_keys, "country"], ["birthdate"]
            ),
        ),
        "name": (
            0.5,
            _match_within_blocks(
                exact_name_blocks, exact_keys, ["birthdate", "country"]
            ),
        ),
    }
    scored_matches = union_by_name(
        matches.withColumns({"evidence": lit(rule), "score": weight / col("rivals")})
        for rule, (weight, matches) in matches_by_rule.items()
    )
    match_order = [
        desc("score"),
        *map(col, ("head.customer_id", "evidence", "birthdate", "country")),
    ]
    return first_per_key(scored_matches, ["customer_id"], match_order).select(
        "customer_id",
        col("head.customer_id").alias("matched_customer_id"),
        "name",
        col("head.name").alias("matched_name"),
        "birthdate",
        "country",
        "evidence",
        "score",
        (levenshtein("first", "head.first") + levenshtein("last", "head.last")).alias(
            "name_distance"
        ),
    )
