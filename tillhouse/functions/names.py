"""Helpers for fuzzy matching of personal names, tolerating whitespace, case, accents and typos."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_except,
    length,
    lit,
    lower,
    nullif,
    overlay,
    regexp_extract_all,
    regexp_replace,
    sequence,
    transform,
    translate,
)

ACCENTED_LATIN_CODE_POINTS = range(0xC0, 0x250)
# Surname particles are treated as stop words because they do not help distinguish people.
PARTICLES = "af al da de del den der di dos du el la ten ter van von zu".split()


def _build_base_letter_map() -> dict[str, str]:
    base_letters = {
        chr(code): unicodedata.normalize("NFD", chr(code))[0]
        for code in ACCENTED_LATIN_CODE_POINTS
    }
    return {
        letter: base
        for letter, base in base_letters.items()
        if letter.islower() and base != letter
    }


def _fold_case_and_accents(name: Column) -> Column:
    base_letters = _build_base_letter_map()
    return translate(
        regexp_replace(lower(name), r"\p{M}", ""),
        "".join(base_letters),
        "".join(base_letters.values()),
    )


def comparable_name(name: Column) -> Column:
    """Normalize a name to lowercase, unaccented letters only. Return null if it has no letters."""
    return nullif(regexp_replace(_fold_case_and_accents(name), r"\P{L}", ""), lit(""))


def tokenize_name(name: Column) -> Column:
    """Split a name such as ``Quill-van Fenn`` into normalized tokens, excluding initials and particles."""
    return array_except(
        regexp_extract_all(_fold_case_and_accents(name), lit(r"\p{L}{2,}"), 0),
        lit(PARTICLES),
    )


def deletion_variants(name: Column) -> Column:
    """Return an array of the name and all its single-character deletions.

    Two names share a variant if they differ by one inserted, deleted, substituted or moved character.
    """
    return transform(
        sequence(lit(1), length(name) + 1), lambda pos: overlay(name, lit(""), pos, 1)
    )
