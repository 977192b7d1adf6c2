"""Read and write full feed extracts as standard CSV with minimal quoting."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, concat_ws, count, xxhash64

from tillhouse.feeds import Feed
from tillhouse.sources.folders import Folder

# Quotes are escaped by doubling. Without both escape options, the reader drops NUL characters in quoted fields.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "dateFormat": "yyyy-MM-dd",
}
# Multiline CSV is not splittable, so each part file is read by one task. This many order lines is about 16 MB.
ROWS_PER_PART = 250_000


def list_files(folder: Folder) -> DataFrame:
    """List the ``path``, ``length`` and ``modificationTime`` of a folder's non-empty files without opening them."""
    reader = folder.spark.read.format("binaryFile").option(
        "recursiveFileLookup", "true"
    )
    return reader.load(folder.uri).select("path", "length", "modificationTime")


def write_extract(df: DataFrame, source: Folder, feed: Feed) -> None:
    """Write a feed to its path under ``source`` as CSV part files, each with a header."""
    target = source / feed.path
    staging_folder = Folder(source.spark, f"{target.uri}.{uuid4().hex}")
    df.select(*feed.columns).write.options(
        **CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_PART
    ).csv(
        staging_folder.uri,
        lineSep="\r\n",
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    staging_folder.rename(target)


def read_extract(
    source: Folder, feed: Feed, *, quoted_line_breaks: bool = False
) -> DataFrame:
    """Read a feed's CSV file or part files, mapping columns by position and failing on malformed records.

    A file can be split across tasks unless ``quoted_line_breaks`` is set. Large multiline extracts
    should therefore be delivered as part files, like those from :func:`write_extract`.
    """
    reader = source.spark.read.schema(feed.schema).options(**CSV_OPTIONS)
    return reader.csv(
        (source / feed.path).uri, mode="FAILFAST", multiLine=quoted_line_breaks
    )


def get_extract_fingerprint(source: Folder, feed: Feed) -> str:
    """Return a fingerprint of a feed's file paths, sizes and modification times for change detection."""
    file_hash = xxhash64("path", "length", "modificationTime")
    fingerprint = concat_ws("-", count("*"), F.hex(bit_xor(file_hash)))
    return list_files(source / feed.path).agg(fingerprint).first()[0]
