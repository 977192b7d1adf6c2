"""Track a feed's accepted uploads that have not yet been merged into a table."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit, unix_micros

from tillhouse.feeds import Feed
from tillhouse.plans.bronze import assign_load_status, inspect_uploads
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources.scratch import materialize
from tillhouse.sources.uploads import Uploads, read_csv_lines


@dataclass(frozen=True)
class UploadBatches:
    """A feed's uploads. ``batches`` maps each ``file_id`` to its content fingerprint, in arrival order.

    Committing the fingerprints together with a table's rows makes loads idempotent.
    """

    uploads: Uploads
    feed: Feed
    batches: dict[int, str]

    def __bool__(self) -> bool:
        return bool(self.batches)

    def without(self, merged_batches: Collection[str]) -> UploadBatches:
        """Return the batches whose fingerprints are not in ``merged_batches``."""
        pending = {
            file_id: fingerprint
            for file_id, fingerprint in self.batches.items()
            if fingerprint not in merged_batches
        }
        return UploadBatches(self.uploads, self.feed, pending)

    @cached_property
    def rows(self) -> DataFrame:
        """The typed rows, with ``file_id``, ``line_no`` and ``arrival`` (the upload's 1-based arrival order).

        They are materialised once so that the join planner knows how small they are relative to the target table.
        """
        df = read_csv_lines(self.uploads.with_ids(self.batches).lines, self.feed)
        file_ids = lit([*self.batches]).cast("array<bigint>")
        return materialize(
            df.withColumn("arrival", array_position(file_ids, col("file_id")))
        )


def get_accepted_batches(
    uploads: Uploads, feed: Feed, warehouse: Warehouse | None = None
) -> UploadBatches:
    """Return a feed's valid, non-duplicate uploads. Pass a warehouse to avoid revalidating earlier ones."""
    uploads = uploads.to_feed(feed)
    inspected_df = (
        inspect_uploads(warehouse, uploads) if warehouse else uploads.inspected_files()
    )
    accepted_df = assign_load_status(inspected_df).filter("rows_loaded > 0")
    accepted_files = accepted_df.select(
        unix_micros("uploaded_at"), "file_id", "fingerprint"
    ).collect()
    return UploadBatches(
        uploads,
        feed,
        {file_id: fingerprint for _, file_id, fingerprint in sorted(accepted_files)},
    )
