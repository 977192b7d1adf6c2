"""Synthetic random tables with low-cardinality columns, to cover combinations of ties, duplicates and nulls."""

from __future__ import annotations

from datetime import date
from random import Random

from tests.support import Upload, build_landing_tables
from tillhouse.feeds import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    FEEDS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    Feed,
)

TEXTS = [
    "",
    " ",
    "a",
    " a",
    "A\t",
    '"',
    '"\0',
    "\r",
    "\\N",
    "null",
    "#",
    "\uffff",
    "\U0001f600",
]
CODES = ["", "M", "m ", "F", "S", " r", "T", "Female", "male", "n/a"]
DATES = [
    date(1, 1, 2),
    date(1980, 2, 29),
    date(2020, 1, 1),
    date(2021, 3, 1),
    date(2024, 2, 29),
    date(9999, 12, 31),
]
DATE_INTS = [
    0,
    -1,
    5,
    20210301,
    20230101,
    20230228,
    20230230,
    20231231,
    20240101,
    20240229,
    20241005,
    99991231,
]
AMOUNTS = [-3, -1, 0, 1, 1, 2, 2, 5, 10, 100]
CUSTOMER_IDS = [-5, 2**40, *range(30)]
CUSTOMER_NUMBERS = ["", " ", "k1", *(f"K{n}" for n in range(25))]
PRODUCT_NUMBERS = ["", "x1", *(f"X{n}" for n in range(9))]
PRODUCT_KEYS = [
    category + number
    for category in ("AA-BB-", "CC-DD-", "ZZ-ZZ_")
    for number in PRODUCT_NUMBERS[2:]
]

# For each feed, the number of rows to generate and the non-null values to sample for each column.
TABLE_SPECS = {
    CUSTOMERS: (
        120,
        [CUSTOMER_IDS, CUSTOMER_NUMBERS, TEXTS, TEXTS, CODES, CODES, DATES],
    ),
    PRODUCTS: (50, [[1, 2, 3], PRODUCT_KEYS, TEXTS, AMOUNTS, CODES, DATES, DATES]),
    SALES: (
        700,
        [
            [f"O{n}" for n in range(150)],
            PRODUCT_NUMBERS,
            CUSTOMER_IDS,
            *[DATE_INTS] * 3,
            *[AMOUNTS] * 3,
        ],
    ),
    CATEGORIES: (5, [["AA_BB", "CC_DD"], ["n/a", "Shelter", "Luggage"], TEXTS, TEXTS]),
    DEMOGRAPHICS: (
        35,
        [
            [prefix + number for prefix in ("", "NAS") for number in CUSTOMER_NUMBERS],
            DATES,
            CODES,
        ],
    ),
    LOCATIONS: (
        35,
        [
            [f"-{number}" for number in CUSTOMER_NUMBERS],
            ["", "DE", "de", "US ", "n/a", "Norway"],
        ],
    ),
}


def _generate_rows(rng: Random, feed: Feed, fraction: float) -> list[tuple]:
    row_count, column_values = TABLE_SPECS[feed]
    rows = [
        tuple(rng.choice([None, *values]) for values in column_values)
        for _ in range(round(row_count * fraction))
    ]
    return rows + rows[::5]


def _generate_uploads(rng: Random) -> list[Upload]:
    """Generate uploads, including duplicates, malformed files, unknown paths and many tied dates or timestamps."""
    uploads = []
    for file_id in rng.sample(range(100), 45):
        feed = rng.choice(FEEDS)
        rows = _generate_rows(rng, feed, rng.uniform(0, 0.15))
        csv_lines = (
            ",".join("" if cell is None else str(cell) for cell in row) for row in rows
        )
        new_lines = ["header", *(line + rng.choice(["", "\r"]) for line in csv_lines)]
        previous_contents = [
            lines for _, path, _, lines in uploads if path == feed.path
        ]
        lines = rng.choice(
            [*[new_lines] * 7, [*new_lines, "malformed"], [], *previous_contents]
        )
        path = rng.choice([*[feed.path] * 12, "CRM/stray.csv", "elsewhere"])
        uploads.append(
            (
                file_id,
                path,
                f"2025-02-{rng.randint(10, 21)} 0{rng.randint(3, 5)}:00:00",
                lines,
            )
        )
    return uploads


def generate_tables(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)
    tables = {
        feed.table: _generate_rows(rng, feed, 1) for feed in FEEDS
    } | build_landing_tables(_generate_uploads(rng))
    return tables | {"nightly_sales": rng.choices(tables[SALES.table], k=700)}
