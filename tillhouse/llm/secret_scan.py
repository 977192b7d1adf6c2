"""Credential detection and redaction, using only built-in Spark functions and no shuffle.

Three regexes match known secret formats. Any other long token is scored by two character-level Markov
chains, one for random strings and one for ordinary identifiers, and is flagged if it is much more likely under
the first. A span is a struct of ``start``, ``end`` (zero-based code point offsets, end exclusive) and ``kind``.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    exists,
    explode,
    get,
    initcap,
    inline,
    length,
    lit,
    lower,
    position,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.llm.corpus import text_or_empty
from tillhouse.llm.expressions import let, prefix_sums, substrings
from tillhouse.llm.sampling import sample_documents

# Maps each kind to (regex ending with the secret, the secret's capture group, minimum secret length).
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
RANDOM = "random"
KINDS = (*PATTERNS, RANDOM)

TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
ALPHABET = string.ascii_letters + string.digits + "+/_-"
STATES = len(ALPHABET) + 1  # State 0 is the start of a token.
REDACTION_PLACEHOLDER = "[REDACTED]"


def _transitions(token: Column) -> Column:
    """Return a token's state transitions, each encoded as ``previous_state * STATES + next_state``."""
    states = transform(
        split(token, ""), lambda character: position(character, lit(ALPHABET))
    )
    return let(
        states,
        lambda path: transform(
            path, lambda state, i: coalesce(get(path, i - 1), lit(0)) * STATES + state
        ),
    )


@dataclass(frozen=True)
class RandomnessModel:
    """Two first-order Markov chains, stored as the log ratio of their probabilities for each transition."""

    log_ratios: tuple[float, ...]
    min_length: int = 16
    min_log_ratio: float = 12.0

    def log_ratio(self, token: Column) -> Column:
        """Return the log-likelihood ratio (natural log) of ``token`` as a random string versus an identifier."""
        lookup = split(lit(",".join(map(repr, self.log_ratios))), ",").cast(
            "array<double>"
        )
        return aggregate(
            _transitions(token),
            lit(0.0),
            lambda acc, transition: acc + lookup[transition],
        )


def train(samples: DataFrame, smoothing: float = 0.5) -> RandomnessModel:
    """Fit both Markov chains on all ``samples``, which have a ``token`` and an ``is_random`` label.

    Nulls and tokens with characters outside the alphabet are ignored. Unless both labels are present, the
    model flags nothing. At most ``2 * STATES ** 2`` counts are collected to the driver.
    """
    valid_samples = samples.filter(
        col("is_random").isNotNull() & col("token").rlike(rf"\A{TOKEN_CHARACTER}+\z")
    )
    transitions = valid_samples.select(
        "is_random", explode(_transitions(col("token"))).alias("step")
    )
    counts = {
        (label, transition): n
        for label, transition, n in transitions.groupBy("is_random", "step")
        .count()
        .collect()
    }
    if len({label for label, _ in counts}) < 2:
        return RandomnessModel((0.0,) * STATES**2)

    def compute_log_probs(label: bool) -> list[float]:
        smoothed_counts = [
            counts.get((label, transition), 0) + smoothing
            for transition in range(STATES**2)
        ]
        totals = [
            sum(smoothed_counts[state * STATES : (state + 1) * STATES])
            for state in range(STATES)
        ]
        return [
            math.log(count / totals[transition // STATES])
            for transition, count in enumerate(smoothed_counts)
        ]

    pairs = zip(compute_log_probs(True), compute_log_probs(False), strict=True)
    return RandomnessModel(
        tuple(
            round(random_logp - identifier_logp, 4)
            for random_logp, identifier_logp in pairs
        )
    )


def generate_training_tokens(
    docs: DataFrame,
    max_documents: int = 2_000,
    max_bytes: int = 2_000_000,
    max_pairs: int = 5_000,
) -> DataFrame:
    """Generate synthetic labelled data for ``train`` from a bounded sample of adjacent token pairs.

    Negative examples are tokens that match no secret pattern, alone or joined in common identifier styles.
    Positive examples are digests of the pairs, in encodings commonly used for keys.
    """
    clean_text = text_or_empty()
    for pattern, _, _ in PATTERNS.values():
        clean_text = regexp_replace(clean_text, pattern, " ")
    bigrams = regexp_extract_all(
        clean_text, lit(rf"(?<!\S){TOKEN_CHARACTER}++ {TOKEN_CHARACTER}+"), 0
    )
    pairs = sample_documents(
        docs.select("doc_id", "text"), max_documents, max_bytes
    ).select(explode(bigrams).alias("pair"))
    pair, digest = col("pair"), sha2("pair", 256)
    digits = crc32("pair").cast("string")
    base64 = substring(F.base64(unhex(digest)), 1, 40)
    negatives = [
        substring_index(pair, " ", 1),
        translate(initcap(pair), " ", ""),
        translate(pair, " ", "_"),
        translate(pair, " ", "-"),
        translate(pair, " ", "/"),
        translate(upper(pair), " ", "_"),
        concat_ws("_", substring_index(pair, " ", -1), digits),
        concat_ws(
            "-",
            substring_index(pair, " ", -1),
            substring(digits, -4, 4),
            substring(digits, 2, 2),
        ),
    ]
    positives = [
        base64,
        translate(base64, "+/", "-_"),
        lower(base64),
        upper(base64),
        digest,
        upper(digest),
    ]
    labelled = [(token, False) for token in negatives] + [
        (substring(token, 1, 16), True) for token in positives
    ]
    samples = (
        struct(token.alias("token"), lit(label).alias("is_random"))
        for token, label in labelled
    )
    return (
        pairs.distinct()
        .orderBy(xxhash64(pair))
        .limit(max_pairs)
        .select(inline(array(*samples)))
    )


def _find_pattern_spans(
    text: Column,
    kind: str,
    pattern: str,
    group: int,
    predicate: Callable[[Column], Column],
) -> Column:
    """Return spans for the leftmost, non-overlapping matches of ``pattern`` whose secret satisfies ``predicate``.

    Spark does not return match offsets, so they are derived from the cumulative lengths of matches and gaps.
    """

    def build_span(match: Column, end: Column) -> Column:
        secret = regexp_extract(match, pattern, group) if group else match
        fields = {
            "start": end - length(secret),
            "rank": lit(KINDS.index(kind)),
            "end": end,
            "kind": lit(kind),
        }
        fields["match_start"] = end - length(match)
        return when(
            predicate(secret),
            struct(*(value.alias(name) for name, value in fields.items())),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = prefix_sums(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        )
        has_secret = exists(
            matches, lambda match: build_span(match, lit(0)).isNotNull()
        )
        return when(
            has_secret, array_compact(zip_with(matches, ends, build_span))
        ).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def find_secret_spans(
    text: Column, model: RandomnessModel, *, whole_matches: bool = False
) -> Column:
    """Return secret spans sorted by start, then in ``KINDS`` order. Spans of different kinds may overlap.

    A span covers only the secret, or with ``whole_matches`` the full regex match, including any name that
    the secret is assigned to. A model span is dropped if a pattern found exactly the same range.
    """
    span_arrays = [
        _find_pattern_spans(
            text,
            kind,
            pattern,
            group,
            lambda secret, min_length=min_length: length(secret) >= min_length,
        )
        for kind, (pattern, group, min_length) in PATTERNS.items()
    ]
    token_pattern = f"{TOKEN_CHARACTER}{{{model.min_length},}}"
    span_arrays.append(
        _find_pattern_spans(
            text,
            RANDOM,
            token_pattern,
            0,
            lambda token: model.log_ratio(token) >= model.min_log_ratio,
        )
    )

    def deduplicate_spans(spans: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            preceding = array(*(get(spans, i - lag) for lag in range(1, len(KINDS))))
            is_duplicate = exists(
                preceding,
                lambda other: other.start.eqNullSafe(span.start)
                & (other.end == span.end),
            )
            return (span.kind != RANDOM) | ~is_duplicate

        deduped = F.filter(spans, should_keep)
        if whole_matches:
            deduped = sort_array(
                transform(
                    deduped, lambda span: span.withField("start", span.match_start)
                )
            )
        return transform(deduped, lambda span: span.dropFields("rank", "match_start"))

    return let(sort_array(concat(*span_arrays)), deduplicate_spans)


def find_secrets(
    docs: DataFrame, model: RandomnessModel, *, whole_matches: bool = False
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` per row, including duplicates and null ids. Null or empty texts have no spans."""
    return docs.select(
        "doc_id",
        find_secret_spans(text_or_empty(), model, whole_matches=whole_matches).alias(
            "spans"
        ),
    )


def _redact_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace each group of overlapping spans with ``placeholder``. With starts and ends sorted independently,
    the gaps between each end and the next start are exactly the text that no span covers.
    """
    starts = concat(sort_array(spans.start), array(length(text)))
    ends = concat(array(lit(0)), sort_array(spans.end))
    return array_join(substrings(text, ends, starts), placeholder)


def redact_secrets(
    docs: DataFrame, model: RandomnessModel, placeholder: str = REDACTION_PLACEHOLDER
) -> DataFrame:
    """Replace each secret in ``text`` with ``placeholder``. All other data, including null texts, is unchanged."""
    text = col("text")

    def redact(spans: Column) -> Column:
        return when(size(spans) > 0, _redact_spans(text, spans, placeholder)).otherwise(
            text
        )

    return docs.withColumn(
        "text", let(find_secret_spans(text_or_empty(), model), redact)
    )
