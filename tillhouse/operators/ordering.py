"""Row numbers and running totals over groups too large for one task.

A plain ``sum(x) OVER (ORDER BY ...)`` moves all rows to a single task. Here the rows are range-partitioned
by sort order, using the session's shuffle partition count. Each partition is summed independently, then
offset by the total of the preceding partitions. Spark picks range boundaries by sampling, so the
partitions are materialized first to keep them consistent across later stages and task retries.

In this module, ``order_by`` is a list of SQL expressions sorted ascending with nulls first. Negate a
number to sort it descending, and see :func:`nulls_last`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    broadcast,
    col,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    split,
    struct,
    when,
    zeroifnull,
)

from tillhouse.operators.joins import join_lookup
from tillhouse.operators.repeating import COPIES_PER_CHUNK, repeat_rows
from tillhouse.sources.scratch import materialize

# ``monotonically_increasing_id`` stores the row index in this many low bits, with the partition ID above them.
ROW_BITS = 33


def nulls_last(*columns: str) -> list[str]:
    """Return expressions that sort ``columns`` ascending with nulls last, in a window or in a struct."""
    return [expr for column in columns for expr in (f"{column} IS NULL", column)]


def with_running_totals(
    df: DataFrame,
    totals: Mapping[str, str],
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive running total for each entry of ``totals``, which maps output columns to SQL weights.

    ``order_by`` must be unique within a group, and weights must not be null. A weight of 1
    produces row numbers.
    """
    sort_cols = [F.expr(expr) for expr in order_by]
    partitioned_df = materialize(
        df.repartitionByRange(*partition_by, *sort_cols).withColumn(
            "_range", spark_partition_id()
        )
    )
    partitioned_df = partitioned_df.withColumn(
        "_group", struct(lit(0).alias("_all"), *partition_by)
    )
    # Only a partition's first and last groups can span partitions, so offsets need at most two rows per partition.
    group_subtotals = struct("_group", *totals)
    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        partitioned_df.groupBy("_range", "_group")
        .agg(*(F.expr(f"sum({weight})").alias(name) for name, weight in totals.items()))
        .groupBy("_range")
        .agg(
            array_distinct(array(F.min(group_subtotals), F.max(group_subtotals))).alias(
                "ends"
            )
        )
        .select("_range", inline("ends"))
        .select(
            "_range",
            "_group",
            *(
                F.sum(name).over(preceding_window).alias(f"_before_{name}")
                for name in totals
            ),
        )
    )
    running_window = (
        Window.partitionBy("_range", *partition_by)
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = (
        (
            zeroifnull(f"_before_{name}")
            + F.expr(f"sum({weight})").over(running_window)
        ).alias(name)
        for name, weight in totals.items()
    )
    return partitioned_df.join(
        broadcast(offsets_df), ["_range", "_group"], "left"
    ).select(*df.columns, *running_totals)


def _number_in_chunks(
    df: DataFrame, output_col: str, order_by: Sequence[str], partition_by: Sequence[str]
) -> DataFrame:
    cumulative_df = with_running_totals(
        df, {"_through": "copies"}, order_by, partition_by
    )
    repeated_df = repeat_rows(
        cumulative_df, "copies", [*partition_by, "_through"], "_copy"
    )
    return repeated_df.select(
        F.expr("_through - copies + _copy").alias(output_col),
        *df.drop("copies").columns,
    )


def explode_with_row_numbers(
    df: DataFrame, output_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Repeat each row according to its ``copies`` column and prepend a row number as ``output_col``.

    Rows are exploded and numbered directly after the sort, so only one shuffle is needed. If any row has
    too many copies for one task, this falls back to distributing the copies in chunks.
    """
    copy_index = F.expr(f"explode(sequence(1, least(copies, {COPIES_PER_CHUNK})))")
    sorted_df = df.orderBy(*map(F.expr, order_by)).withColumn("_copy", copy_index)
    indexed_df = materialize(
        sorted_df.withColumn("_place", monotonically_increasing_id())
    )
    partition_id = shiftright("_place", ROW_BITS).cast("int")
    partition_stats = (
        indexed_df.groupBy(partition_id).agg(count("*"), F.max("copies")).collect()
    )
    if any(max_copies > COPIES_PER_CHUNK for _, _, max_copies in partition_stats):
        return _number_in_chunks(
            indexed_df.filter("_copy = 1").select(*df.columns), output_col, order_by, []
        )
    partition_sizes = {index: size for index, size, _ in partition_stats}
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    offset = split(lit(",".join(map(str, offsets))), ",").cast("array<bigint>")[
        partition_id
    ]
    return indexed_df.select(
        (offset + col("_place") % 2**ROW_BITS).alias(output_col),
        *df.drop("copies").columns,
    )


def with_row_numbers(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Number the rows of each group from 1 without gaps, like a 64-bit ``row_number``.

    Only exact duplicates may tie in ``order_by``. They are collapsed into one row for the shuffle, then expanded.
    """
    distinct_df = df.groupBy(*df.columns).agg(count("*").alias("copies"))
    return _number_in_chunks(distinct_df, output_col, order_by, partition_by).select(
        *df.columns, output_col
    )


def count_below(
    df: DataFrame, value_col: str, partition_by: Sequence[str]
) -> DataFrame:
    """For each group and distinct non-null ``value_col``, count the rows with a smaller value as ``below``."""
    counts_df = df.groupBy(*partition_by, value_col).agg(count("*").alias("equal"))
    cumulative_df = with_running_totals(
        counts_df, {"through": "equal"}, [value_col], partition_by
    )
    return cumulative_df.select(
        *partition_by, value_col, F.expr("through - equal").alias("below")
    )


def exact_medians(df: DataFrame, value_col: str, key: str) -> DataFrame:
    """Compute the exact ``median`` of ``value_col`` per ``key``, ignoring null keys and values.

    For an even count, the lower middle value is used. Spark's built-in ``median`` is avoided because it
    holds all distinct values of a key in one task's memory.
    """
    counts_df = materialize(
        df.dropna(subset=[key, value_col])
        .groupBy(key, value_col)
        .agg(count("*").alias("equal"))
    )
    group_sizes_df = counts_df.groupBy(key).agg(F.sum("equal").alias("size"))
    return (
        join_lookup(
            with_running_totals(counts_df, {"through": "equal"}, [value_col], [key]),
            group_sizes_df,
            key,
        )
        .filter("2 * through >= size")
        .groupBy(key)
        .agg(F.min(value_col).alias("median"))
    )


def with_quantile_scores(
    df: DataFrame, measures: Mapping[str, Column], bands: int
) -> DataFrame:
    """Add a score from 1 to ``bands`` for each integer measure, based on the fraction of rows with a lower value.

    Only the exact lower bound of each band is collected to the driver, so ``df`` needs no join or sort.
    ``df`` is read three times and should be materialized.
    """
    values_df = df.select(
        *(value.cast("bigint").alias(name) for name, value in measures.items())
    )
    ranked_df = count_below(
        values_df.unpivot([], list(measures), "measure", "value"), "value", ["measure"]
    )
    score = F.expr(f"int(1 + {bands} * below DIV {max(df.count(), 1)})").alias("score")
    lower_bounds = (
        ranked_df.groupBy("measure", score).agg(F.min("value").alias("value")).collect()
    )

    def build_score_column(name: str) -> Column:
        eligible_scores = (
            when(measures[name] >= bound.value, bound.score)
            for bound in lower_bounds
            if bound.measure == name
        )
        return array_max(array(lit(1), *eligible_scores))

    return df.withColumns({name: build_score_column(name) for name in measures})
