"""Recognising licences sentence by sentence, with built-in functions only and without a shuffle.

The method is from German, Manabe and Inoue, "A sentence-matching method for automatic license
identification of source code files" (2010): normalise each sentence, replace it by the identifier of
the known sentence that it is, and match the sequence of identifiers against ordered rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    get,
    lit,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from tillhouse.llm.corpus import text_or_empty
from tillhouse.llm.expressions import let
from tillhouse.llm.license_rules import (
    KEYWORD_PATTERN,
    FAMILIES,
    LEGAL_TERMS_PATTERN,
    OTHER_LEGAL,
    PREAMBLE,
    PROSE,
    RULES,
    SENTENCE_PATTERNS,
)

# Notices wrap over lines, so only closing punctuation or a blank line ends a sentence; "v." and "Inc." do not.
SENTENCE_END_PATTERN = r"[.!?](?<!\bv\.|\binc\.|\bltd\.)\s|\n\r?\n"
KNOWN_SENTENCE_PATTERN = rf"\b(?:{'|'.join(SENTENCE_PATTERNS.values())})(?![\w.])"


def _normalise(sentence: Column) -> Column:
    """Drop punctuation, comment marks and line breaks from a lower-case sentence, and unify spelling."""
    words = regexp_replace(
        regexp_replace(sentence, r"(?<!\d)\.|\.(?!\d)", " "), r"[^\p{L}\d.]+", " "
    )
    return replace(trim(words), lit("licenc"), lit("licens"))


def _classify_sentence(sentence: Column) -> Column:
    """The known sentences in a sentence: several where lines or list items lack a full stop.

    Anything else is other legal wording or prose, unless it has no letter, like the number of a list item.
    """

    def identifier(wording: Column) -> Column:
        return coalesce(
            *(
                when(wording.rlike(f"^(?:{known})$"), name)
                for name, known in SENTENCE_PATTERNS.items()
            )
        )

    def named(wordings: Column) -> Column:
        other = when(sentence.rlike(LEGAL_TERMS_PATTERN), OTHER_LEGAL).otherwise(PROSE)
        return when(size(wordings) > 0, transform(wordings, identifier)).otherwise(
            array(other)
        )

    return (
        when(
            _has_keyword(sentence),
            let(
                regexp_extract_all(
                    _normalise(sentence), lit(KNOWN_SENTENCE_PATTERN), 0
                ),
                named,
            ),
        )
        .when(sentence.rlike(r"\p{L}"), lit([PROSE]))
        .otherwise(array())
    )


def _has_keyword(text: Column) -> Column:
    return text.rlike(KEYWORD_PATTERN)


def extract_sentence_ids(text: Column) -> Column:
    """The identifiers of a text's sentences in order, with one for a run of prose. Mere prose has none."""

    def squeezed(names: Column) -> Column:
        once = F.filter(
            names,
            lambda name, at: (name != PROSE) | ~get(names, at - 1).eqNullSafe(PROSE),
        )
        return when(exists(names, lambda name: name != PROSE), once).otherwise(array())

    def identified(lower: Column) -> Column:
        names = flatten(
            transform(split(lower, SENTENCE_END_PATTERN), _classify_sentence)
        )
        return when(_has_keyword(lower), let(names, squeezed)).otherwise(array())

    return let(F.lower(text), identified)


def find_matching_rules(identifiers: Column) -> Column:
    """The rules that a sequence of identifiers satisfies, as structs, in the order of ``RULES``."""

    def state(rest: Column, matched: Column) -> Column:
        return struct(rest.alias("rest"), matched.alias("matched"))

    def try_rule(so_far: Column, rule: Column) -> Column:
        used_up = state(
            regexp_replace(so_far.rest, rule.pattern, "used "),
            array_append(so_far.matched, rule),
        )
        return when(regexp_like(so_far.rest, rule.pattern), used_up).otherwise(so_far)

    rules = array(
        *(
            struct(
                lit(rule.license).alias("license"),
                lit(rule.family).alias("family"),
                lit(rf"(?<!\S){PREAMBLE}{rule.sequence}").alias("pattern"),
            )
            for rule in RULES
        )
    )
    nothing = F.slice(rules, 1, 0)
    start = state(concat(array_join(identifiers, " "), lit(" ")), nothing)
    return when(
        size(identifiers) > 0, aggregate(rules, start, try_rule).matched
    ).otherwise(nothing)


def find_licenses(docs: DataFrame) -> DataFrame:
    """For every row, repeated ones and null ids too: ``doc_id``, ``licenses``, ``family`` and ``sentence_ids``.

    ``licenses`` is sorted, and uses SPDX names where there are any. ``family`` is the most restrictive
    among them; it is ``unknown`` for legal wording that meets no rule, and ``none`` for a text without
    such wording, null and empty ones included. ``sentence_ids`` is the evidence.
    """
    identified = docs.select(
        "doc_id", extract_sentence_ids(text_or_empty()).alias("sentence_ids")
    )
    matched = identified.withColumn("rules", find_matching_rules(col("sentence_ids")))
    strictest = (
        when(array_contains("rules.family", family), family) for family in FAMILIES
    )
    return matched.select(
        "doc_id",
        sort_array(array_distinct("rules.license")).alias("licenses"),
        coalesce(
            *strictest, when(size("sentence_ids") > 0, "unknown"), lit("none")
        ).alias("family"),
        "sentence_ids",
    )
