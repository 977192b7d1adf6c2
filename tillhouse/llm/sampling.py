"""Size-limited training samples that are independent of partitioning.

Ids are sampled without reading any text, then pushed down to the scan as a filter. For a corpus
stored in id order, the cost of a sample therefore does not depend on the corpus size.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    approx_count_distinct,
    desc,
    expr,
    lit,
    octet_length,
    try_divide,
    xxhash64,
)

from tillhouse.llm.corpus import text_or_empty
from tillhouse.operators.history import first_per_key
from tillhouse.sources.scratch import materialize


def sampling_key() -> Column:
    """Return the deterministic pseudorandom sort key used to sample documents."""
    return xxhash64(lit("training sample"), "doc_id")


def is_sample_candidate(sample_size: int, n_distinct_ids: Column) -> Column:
    """Prefilter to roughly the first ``2 * sample_size`` ids in sampling order, so only those need sorting.

    Without this filter, every scan task would send its own top-N rows to a single node.
    """
    return sampling_key() / 2.0**64 + 0.5 <= try_divide(
        lit(2 * sample_size + 100), n_distinct_ids
    )


def is_in_sample(sampled_rows: Iterable[Row]) -> Column:
    """Return a predicate matching rows whose ``doc_id`` appears in ``sampled_rows``."""
    return expr(
        f"doc_id IN ({', '.join(f'{row.doc_id}L' for row in sampled_rows) or 'NULL'})"
    )


def sample_documents(docs: DataFrame, max_documents: int, max_bytes: int) -> DataFrame:
    """Randomly sample whole documents, deduplicated by id, up to ``max_documents`` or ``max_bytes`` of text."""
    size = octet_length(text_or_empty()).alias("size")
    all_ids = docs.select("doc_id").dropna()
    n_distinct_ids = lit(all_ids.agg(approx_count_distinct("doc_id")).first()[0])
    ids = (
        all_ids.filter(is_sample_candidate(max_documents, n_distinct_ids))
        .distinct()
        .orderBy(sampling_key())
        .take(max_documents)
    )
    sample = materialize(
        first_per_key(
            docs.filter(is_in_sample(ids) & (size <= max_bytes)),
            ["doc_id"],
            [desc("text")],
        )
    )
    sizes = sample.select("doc_id", size).orderBy(sampling_key()).take(max_documents)
    running_totals = accumulate(row.size for row in sizes)
    return sample.filter(
        is_in_sample(
            row
            for row, total in zip(sizes, running_totals, strict=True)
            if total <= max_bytes
        )
    )
