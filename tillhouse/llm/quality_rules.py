"""Quality rules whose cutoffs come with a guarantee, with built-in functions only.

Two fixed base rules reject texts that are too short or mostly repeats. Five more rules each reject a
text whose signal exceeds a cutoff, and the cutoffs are chosen per stratum on labelled documents, as
in Angelopoulos et al., "Learn then Test" (2021). The signals and the grid of cutoffs are fixed in
advance and nothing is fitted to the labels, so all of them serve as the holdout.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    desc,
    exp,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    isnull,
    least,
    length,
    lit,
    log,
    log1p,
    map_filter,
    map_from_arrays,
    map_from_entries,
    map_keys,
    max_by,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from tillhouse.llm.corpus import text_or_empty
from tillhouse.llm.expressions import let, safe_divide
from tillhouse.operators.joins import join_lookup
from tillhouse.sources.scratch import materialize

WHITESPACE_CHARS = r"\x20\x09-\x0D"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Each rule's signal is the first count as a share of the second. Higher is worse.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "non_letters": ("n_non_letters", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window of three that occurs more than once. Sorting brings equal windows together."""

    def window(at: Column) -> Column:
        return struct(
            concat_ws(" ", words[at], words[at + 1], words[at + 2]).alias("words"),
            at.alias("at"),
        )

    def covered(windows: Column) -> Column:
        twins = F.filter(
            sequence(lit(1), size(windows) - 1),
            lambda n: windows[n].words == windows[n - 1].words,
        )
        places = transform(
            twins,
            lambda n: array(
                *(windows[n - back].at + step for back in (0, 1) for step in (0, 1, 2))
            ),
        )
        return size(array_distinct(flatten(places)))

    windows = sort_array(transform(sequence(lit(0), size(words) - 3), window))
    return when(size(words) > 3, let(windows, covered)).otherwise(0)


def _text_counts(text: Column) -> Column:
    """A struct of all counts that the rules need."""

    def counts(parts: Column) -> Column:
        found = {
            "n_words": size(parts.words),
            "word_chars": length(array_join(parts.words, "")),
            "n_symbols": regexp_count(parts.unusual, lit("[#*$%&|<>]")),
            "n_dup_lines": size(parts.lines) - size(array_distinct(parts.lines)),
            "n_repeat_words": _count_repeated_words(parts.words),
            "n_lines": size(parts.lines),
            "n_capitals": regexp_count(parts.unusual, lit(r"\p{Lu}")),
            "n_non_letters": regexp_count(parts.unusual, lit(r"[^\p{L}\p{M}]")),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in found.items())
        )

    parts = struct(
        regexp_extract_all(text, lit(f"[^{WHITESPACE_CHARS}]+"), 0).alias("words"),
        F.filter(
            split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
        ).alias("lines"),
        regexp_replace(text, f"[a-z{WHITESPACE_CHARS}]+", "").alias("unusual"),
    )
    return let(parts, counts)


def measure(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """For every row its ``doc_id``, ``stratum``, ``row_key``, the counts of its text, and ``base_failed``.

    Words are runs of anything but ASCII white space, and lines count if they hold a word. A null or
    empty text has counts of 0 and so fails. A null stratum is the empty one.
    """
    counted = docs.select(
        "doc_id",
        coalesce(col(stratum).cast("string"), lit("")).alias("stratum"),
        _row_key(stratum).alias("row_key"),
        inline(array(_text_counts(text_or_empty()))),
    )
    repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return counted.withColumn("base_failed", (col("n_words") < MIN_WORDS) | repetitive)


def _row_key(stratum: str) -> Column:
    """Tells rows apart even if their ids are null or repeated."""
    return struct(col("doc_id").alias("id"), xxhash64("text", stratum).alias("content"))


def _signal_percentages() -> Column:
    """Each rule's signal, rounded up to the grid of whole percents from which cutoffs are chosen."""
    signals = (ceil(100 * safe_divide(part, whole)) for part, whole in RULES.values())
    return map_from_arrays(lit(list(RULES)), array(*signals))


def max_allowed_rejections(trials: Column, risk: float, significance: float) -> Column:
    """The largest k with P[Binomial(trials, risk) <= k] <= significance, or -1 if there is none.

    Seeing at most k rejections puts the exact (Clopper-Pearson) upper bound of their rate below ``risk``.
    Each term follows from the one before, in logarithms. Only those near the mean are added, as all the
    others together are too small to change a double, so the work grows with the root of ``trials``.
    """
    mean = trials * risk
    # By Bernstein's inequality, less than exp(-70) of the probability lies this far from the mean.
    reach = 12 * sqrt(mean) + 50
    outcomes = sequence(
        greatest(floor(mean - reach), lit(0)), least(ceil(mean + reach), trials)
    )

    def state(term: Column, tail: Column, largest: Column) -> Column:
        return struct(term.alias("term"), tail.alias("tail"), largest.alias("largest"))

    def add_up(limit: Column) -> Column:
        """The whole sum and the last k at which it is within ``limit``, both relative to the first term."""

        def extend(so_far: Column, k: Column) -> Column:
            term = so_far.term + log((trials - k) / (k + 1) * (risk / (1 - risk)))
            tail = greatest(so_far.tail, term) + log1p(exp(-F.abs(so_far.tail - term)))
            largest = when(so_far.tail <= limit, k).otherwise(so_far.largest)
            return when(k < trials, state(term, tail, largest)).otherwise(so_far)

        return aggregate(
            outcomes, state(lit(0.0), lit(0.0), lit(-1).cast("long")), extend
        )

    return let(add_up(lit(math.inf)).tail + math.log(significance), add_up).largest


@dataclass(frozen=True)
class CalibrationTarget:
    """With this ``confidence``, for all strata at once, the calibrated rules together reject at most
    ``max_false_rejection`` of the good documents that pass the base rules."""

    max_false_rejection: float = 0.1
    confidence: float = 0.95

    def __post_init__(self) -> None:
        if not (0 < self.max_false_rejection < 1 and 0.5 < self.confidence < 1):
            raise ValueError(
                "max_false_rejection must lie between 0 and 1, and confidence between 0.5 and 1"
            )


@dataclass(frozen=True)
class Cutoffs:
    """The outcome of calibration."""

    pools: DataFrame
    """``stratum`` and ``pool`` for the strata that were calibrated alone. All others share the null pool."""
    by_pool: DataFrame
    """``pool`` and its ``cutoffs``: a map from rule to percent, without the rules that stay off."""


def calibrate(
    measured: DataFrame,
    labels: DataFrame,
    guarantee: CalibrationTarget = CalibrationTarget(),
) -> Cutoffs:
    """Choose cutoffs from ``measure``'s rows and ``labels`` with ``doc_id`` and ``quality`` (1 is good).

    The risk of false rejection is split evenly over the rules, and the chance of error over rules and
    strata (Bonferroni). A rule's cutoffs are nested, so testing them from lenient to strict needs no
    further correction. Of the cutoffs that pass, the one with the fewest labelled mistakes is taken, and
    on a tie the more lenient. It lies halfway between the nearest labelled documents on either side.

    Strata with too few good labels to pass any test are pooled, and the guarantee then holds for the
    pool. If that is too small as well, its rules stay off. Labels with a null id or quality are
    ignored, and a document labelled several times counts once, with its best label.
    """
    verdicts = (
        labels.filter("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg((F.max("quality") > 0).alias("good"))
    )
    holdout = join_lookup(
        measured.filter("NOT base_failed").distinct(), verdicts, "doc_id", "inner"
    )
    histogram = materialize(
        holdout.select(
            "stratum", "good", explode(_signal_percentages()).alias("rule", "percent")
        )
        .groupBy("stratum", "rule", "percent")
        .agg(count_if("good").alias("good"), count_if(~col("good")).alias("bad"))
    )
    strata = histogram.groupBy("stratum").agg(
        (F.sum("good") / len(RULES)).alias("good")
    )
    risk = guarantee.max_false_rejection / len(RULES)
    significance = (1 - guarantee.confidence) / (len(RULES) * max(strata.count(), 1))
    can_pass = col("good") * math.log1p(-risk) <= math.log(significance)
    pools = materialize(
        strata.filter(can_pass).select("stratum", col("stratum").alias("pool"))
    )

    per_rule = Window.partitionBy("pool", "rule")
    above = per_rule.orderBy(desc("percent")).rowsBetween(Window.unboundedPreceding, -1)
    candidates = (
        histogram.join(pools, "stratum", "left")
        .groupBy("pool", "rule", "percent")
        .agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
        .withColumn("trials", F.sum("good").over(per_rule))
        .withColumns(
            {"lost": F.sum("good").over(above), "caught": F.sum("bad").over(above)}
        )
        .withColumn(
            "cutoff", floor((col("percent") + F.min("percent").over(above)) / 2)
        )
    )
    # Worked out once per rule, in the row that has none above it.
    tolerated = when(
        isnull("lost"), max_allowed_rejections(col("trials"), risk, significance)
    )
    chosen = (
        candidates.withColumn("tolerated", F.max(tolerated).over(per_rule))
        .filter("caught > lost AND lost <= tolerated")
        .groupBy("pool", "rule")
        .agg(
            max_by("cutoff", struct(col("caught") - col("lost"), "cutoff")).alias(
                "cutoff"
            )
        )
        .groupBy("pool")
        .agg(map_from_entries(collect_list(struct("rule", "cutoff"))).alias("cutoffs"))
    )
    return Cutoffs(pools, materialize(chosen))


def apply_cutoffs(measured: DataFrame, cutoffs: Cutoffs) -> DataFrame:
    """``measure``'s rows with ``failed_rules``, the calibrated rules that they break, and ``kept``."""
    by_pool = cutoffs.by_pool.withColumnRenamed("pool", "cutoffs_for")
    rows = measured.join(cutoffs.pools, "stratum", "left").join(
        by_pool, col("pool").eqNullSafe(col("cutoffs_for")), "left"
    )
    broken = map_filter(
        _signal_percentages(),
        lambda rule, percent: percent > try_element_at("cutoffs", rule),
    )
    rows = rows.select(*measured.columns, map_keys(broken).alias("failed_rules"))
    return rows.withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))


def apply_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    guarantee: CalibrationTarget = CalibrationTarget(),
) -> DataFrame:
    """Measure, calibrate and judge, reading the texts once. One row per input row, repeated ones too."""
    measured = materialize(measure(docs, stratum))
    return apply_cutoffs(measured, calibrate(measured, labels, guarantee))


def drop_rejected(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    guarantee: CalibrationTarget = CalibrationTarget(),
) -> DataFrame:
    """The whole rows of ``docs`` that ``apply_rules`` keeps."""
    rejected = (
        apply_rules(docs, labels, stratum, guarantee)
        .filter("NOT kept")
        .select("row_key")
        .distinct()
    )
    rows = docs.select(_row_key(stratum).alias("row_key"), struct("*").alias("row"))
    return join_lookup(rows, rejected, "row_key", "left_anti").select("row.*")
