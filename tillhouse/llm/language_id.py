"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each text is greedily parsed into the longest phrases found in a language's training text, using a suffix
automaton that consumes one byte at a time. The phrase count, weighted by the bits needed to reference a phrase
in the training text, estimates the cross-entropy. The language with the lowest estimate is predicted.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    create_map,
    explode,
    lit,
    regexp_extract_all,
    xxhash64,
)

from tillhouse.llm.batches import map_texts, to_bytes
from tillhouse.llm.sampling import is_in_sample, is_sample_candidate, sampling_key

UNDETERMINED = "und"
MAX_LANGUAGES = 256
PASSAGE_CHARS = 200
LANE_BYTES = 512

SPACE = ord(" ")
TEXT_SEPARATOR = 0xFF  # Prepended to each text. This byte never occurs in valid UTF-8.
NON_LETTER_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else SPACE for byte in range(256)],
    np.uint8,
)


def normalise(texts: pa.Array) -> np.ndarray:
    """Lowercase each text, prepend ``TEXT_SEPARATOR`` and collapse runs of ASCII non-letters to one space."""
    data, offsets = to_bytes(pc.utf8_lower(texts))
    data = np.insert(NON_LETTER_TO_SPACE[data], offsets[:-1], TEXT_SEPARATOR)
    keep_mask = data != SPACE
    keep_mask[1:] |= data[:-1] != SPACE
    return data[keep_mask]


def _build_suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Return each state's transitions. Paths from state 0 correspond exactly to the substrings of ``text``."""
    transitions = [{}]
    links = [-1]
    lengths = [0]
    last = 0

    def add_state(state_transitions: dict[int, int], link: int, length: int) -> int:
        transitions.append(state_transitions)
        links.append(link)
        lengths.append(length)
        return len(transitions) - 1

    for symbol in text:
        state = last
        last = add_state({}, 0, lengths[last] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = links[state]
        if state < 0:
            continue
        links[last] = target = transitions[state][symbol]
        if lengths[target] > lengths[state] + 1:
            links[last] = links[target] = clone = add_state(
                dict(transitions[target]), links[target], lengths[state] + 1
            )
            while state >= 0 and transitions[state].get(symbol) == target:
                transitions[state][symbol] = clone
                state = links[state]
    return transitions


def build_automaton_edges(text: bytes) -> np.ndarray:
    """Return the suffix automaton as (state, byte, next state) rows, fewer than three per byte of ``text``."""
    edges = [
        (state, *edge)
        for state, transitions in enumerate(_build_suffix_automaton(text))
        for edge in transitions.items()
    ]
    edges = np.array(edges, np.int32).reshape(-1, 3)
    return edges[edges[:, 1] != TEXT_SEPARATOR]


class PhraseCounter:
    """Greedy phrase parser backed by a dense transition table for one suffix automaton.

    A missing transition starts a new phrase and leads to a restart state. Restart states occupy the first rows,
    one per symbol, and behave like the state reached by that symbol alone. Each visit to one counts as a phrase.
    """

    def __init__(self, edges: np.ndarray):
        sources, edge_bytes, targets = edges.T
        alphabet = np.unique(edge_bytes)
        self._width = width = len(alphabet) + 1
        self._symbols = np.zeros(256, np.uint8)
        self._symbols[alphabet] = np.arange(1, width)
        table = np.tile(
            np.arange(width, dtype=np.int32),
            (width + edges[:, ::2].max(initial=0) + 1, 1),
        )
        table[width + sources, self._symbols[edge_bytes]] = width + targets
        table[1:width] = table[table[width, 1:]]
        self._table = (table * width).ravel()

    def phrase_starts(self, lanes: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes that start a phrase. ``lanes`` holds the text in column-major order.

        All lanes are parsed in one vectorised pass, assuming each starts a phrase. Each is then reparsed from the
        previous lane's actual final state until the states converge, which usually takes a few bytes.
        """
        symbols = self._symbols[lanes]
        states = np.empty(lanes.shape, np.int32)
        entry_states = state = np.zeros(lanes.shape[1], np.int32)
        for step, row in enumerate(symbols):
            state = states[step] = self._table.take(state + row)
        while (
            stale_lanes := np.flatnonzero(states[-1, :-1] != entry_states[1:]) + 1
        ).size:
            state = entry_states[stale_lanes] = states[-1, stale_lanes - 1]
            for step, row in enumerate(symbols):
                state = self._table.take(state + row[stale_lanes])
                differs = state != states[step, stale_lanes]
                stale_lanes = stale_lanes[differs]
                state = state[differs]
                if not stale_lanes.size:
                    break
                states[step, stale_lanes] = state
        return states < self._width**2


def count_phrases(texts: pa.Array, counters: list[PhraseCounter]) -> np.ndarray:
    """Return phrase counts with one row per text and one column per language."""
    data = normalise(texts)
    text_offsets = np.flatnonzero(data == TEXT_SEPARATOR)
    lanes = np.pad(data, (0, -len(data) % LANE_BYTES)).reshape(-1, LANE_BYTES).T.copy()
    start_masks = (
        counter.phrase_starts(lanes).T.ravel()[: len(data)] for counter in counters
    )
    return np.stack(
        [
            np.add.reduceat(mask, text_offsets, dtype=np.int64) - 1
            for mask in start_masks
        ],
        axis=1,
    )


@dataclass(frozen=True)
class LanguageModel:
    """Normalised training text, keyed by language."""

    texts: dict[str, bytes]


def train(
    labelled_docs: DataFrame, passages: int = 1_000, max_bytes: int = 1 << 18
) -> LanguageModel:
    """Sample training text from rows with a non-null id and ``lang`` and at least one letter in ``text``.

    The sample is bounded: up to ``passages`` documents per language are sampled and split, then up to that many
    distinct passages are sampled from them. ``max_bytes`` is divided evenly across languages.
    """

    def limit_per_language(df: DataFrame, sort_key: Column) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy("lang").orderBy(sort_key))
        return df.withColumn("n", row_number).filter(col("n") <= passages)

    valid_docs = labelled_docs.select("doc_id", "lang", "text").dropna(
        subset=["doc_id", "lang"]
    )
    doc_counts = (
        valid_docs.groupBy("lang")
        .agg(approx_count_distinct("doc_id"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    count_by_lang = create_map(
        *(lit(value) for row in doc_counts for value in row)
    ).cast("map<string, long>")
    candidates = (
        valid_docs.drop("text")
        .filter(is_sample_candidate(passages, count_by_lang[col("lang")]))
        .distinct()
    )
    sampled_ids = limit_per_language(candidates, sampling_key()).collect()
    passage_col = explode(
        regexp_extract_all("text", lit(f"(?s).{{1,{PASSAGE_CHARS}}}"), 0)
    ).alias("passage")
    passages_df = (
        valid_docs.filter(is_in_sample(sampled_ids))
        .select("lang", passage_col)
        .filter(col("passage").rlike(r"\p{L}"))
        .distinct()
    )
    passages_by_lang = defaultdict(list)
    for lang, _, passage in sorted(
        limit_per_language(passages_df, xxhash64("passage"))
        .select("lang", "n", "passage")
        .collect()
    ):
        passages_by_lang[lang].append(passage)
    bytes_per_lang = max_bytes // max(len(passages_by_lang), 1)
    return LanguageModel(
        {
            lang: normalise(pa.array(texts)).tobytes()[:bytes_per_lang]
            for lang, texts in passages_by_lang.items()
        }
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for every row, including duplicates and null ids.

    Prediction uses only the text and needs no shuffle. The score is the predicted language's probability,
    assuming each additional phrase halves a language's odds. Ties go to the language name that sorts first.
    Texts without letters (including null and empty ones) get ``und`` with score 0, as do all texts if the
    model has no languages.
    """
    languages = sorted(model.texts)
    if not languages:
        return docs.selectExpr(
            "bigint(doc_id) AS doc_id", f"'{UNDETERMINED}' AS lang_pred", "0D AS score"
        )
    # Encoding a phrase takes an offset into the training text plus one byte for its length.
    bits_per_phrase = np.array(
        [math.log2(len(model.texts[lang])) + 8 for lang in languages]
    )
    broadcast_edges = docs.sparkSession.sparkContext.broadcast(
        [build_automaton_edges(model.texts[lang]) for lang in languages]
    )

    def init_task():
        counters = [PhraseCounter(edges) for edges in broadcast_edges.value]

        def predict_batch(texts: pa.Array) -> list[np.ndarray]:
            weighted_counts = count_phrases(texts, counters) * (
                bits_per_phrase / bits_per_phrase.mean()
            )
            score = 1 / np.exp2(
                weighted_counts.min(axis=1, keepdims=True) - weighted_counts
            ).sum(axis=1)
            has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(False)
            return [
                np.where(
                    has_letter,
                    np.array(languages)[weighted_counts.argmin(axis=1)],
                    UNDETERMINED,
                ),
                score * has_letter,
            ]

        return predict_batch

    return map_texts(docs, init_task, "lang_pred string, score double")
