"""Small test corpora. All texts, and the credentials in them, are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABEL_SCHEMA = "doc_id long, quality int, toxic int"

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = """
    a b base_failed block bucket class_id content copies count digest end family fingerprint grade group_size ids
    keep_id kept lang_pred length licenses lot n n_tokens n_words node offset pair passage piece pool quality root row
    row_key rules salt score sentence_ids shard size spans start stratum token token_ids total winner""".split()

# Fragments used to generate edge-case texts.
FRAGMENTS = [
    *" \t\n\r\x0b\x0c\x00\x1c▁'.,!<|>_-01aAzéßΩж中한😀",
    *map(chr, (0x85, 0xA0, 0x301, 0x200B, 0x2028, 0x3000, 0xFEFF, 0x10FFFF)),
    *[
        "  ",
        "\n\n",
        "'s",
        "'ll",
        "the",
        " the",
        "ing",
        "aaaa",
        "====",
        "2024",
        "<s>",
        "</s>",
        "<unk>",
        "<0x41>",
    ],
    *["<|endoftext|>", "<|endoftext", " à ", "è\n"],
]


def prose(seed: int, words: int = 120) -> str:
    """Generate text from random pseudo-words, 12 per line."""
    rng = Random(seed)
    syllables = [
        "ba",
        "ter",
        "on",
        "li",
        "mu",
        "sto",
        "ren",
        "ka",
        "vi",
        "del",
        "or",
        "pe",
    ]
    tokens = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words)
    ]
    return "\n".join(
        " ".join(tokens[start : start + 12]).capitalize() + "."
        for start in range(0, words, 12)
    )


def generate_edge_case_texts(count: int, seed: int = 0) -> list[str]:
    rng = Random(seed)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 25))) for _ in range(count)]


LONG_TEXT = prose(99, 40_000)
LONG_WORD = "ab" * 40_000

# Covers nulls in every column, empty and very long texts, duplicate texts, a duplicate row, and an ID with two texts.
EDGE_CASE_ROWS = [
    (1, prose(1), "en", "web", 1),
    (1, prose(1), "en", "web", 1),
    (2, prose(1), None, None, None),
    (3, None, "en", "web", 0),
    (4, "", "de", "web", 0),
    (5, " \n\t ", "de", "web", 4),
    (6, LONG_TEXT, "en", "book", 1),
    (7, LONG_WORD, "en", "web", 1),
    (8, prose(8), "de", "web", 1),
    (8, prose(9), "de", "web", 1),
    (-(2**63), "😀 12 \x00", "", "", -1),
    (2**63 - 1, 'Ünï <|endoftext|> token = "made-up-value"', "fr", "web", 1),
    (None, prose(10), "en", "web", 1),
    (None, None, None, None, None),
]
EDGE_CASE_TEXTS = [(doc_id, text or "") for doc_id, text, *_ in EDGE_CASE_ROWS]


def create_documents(
    spark: SparkSession, texts: Iterable[str | None], lang: str = "en"
) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return create_df(
        spark,
        [(i, text, lang, "web", len(text or "")) for i, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create a DataFrame of ``EDGE_CASE_ROWS``, adding ``CONFLICTING_COLUMNS`` as unsortable, non-comparable maps."""
    return create_df(spark, EDGE_CASE_ROWS, DOCUMENT_SCHEMA).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, expr("map(1, 2)"))
    )


def read_sample_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(
        zip(
            table["doc_id"].to_pylist(),
            table["text"].fill_null("").to_pylist(),
            strict=True,
        )
    )


def run_reference_query(query: str, data_dir: str | Path) -> list[tuple]:
    """Run a DuckDB query against the ``documents`` table in ``data_dir`` and return the rows."""
    connection = duckdb.connect()
    connection.register("documents", pq.read_table(f"{data_dir}/documents.parquet"))
    return connection.sql(query).fetchall()
