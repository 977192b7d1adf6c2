"""Explode counts back into rows, spreading large counts across tasks to avoid skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

COPIES_PER_CHUNK = 4096


def repeat_rows(
    df: DataFrame, count_sql: str, keys: Sequence[str], index_col: str
) -> DataFrame:
    """Repeat each row ``count_sql`` times, numbering the copies from 1 in ``index_col``.

    ``count_sql`` is a SQL expression that must be positive. Copies are generated in chunks, which are
    repartitioned by ``keys`` and chunk offset.
    """
    return (
        df.withColumn(
            "_first", expr(f"explode(sequence(1, {count_sql}, {COPIES_PER_CHUNK}))")
        )
        .repartition(*keys, "_first")
        .withColumn(
            index_col,
            expr(
                f"explode(sequence(_first, least(_first + {COPIES_PER_CHUNK - 1}, {count_sql})))"
            ),
        )
        .drop("_first")
    )
