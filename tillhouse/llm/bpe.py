"""Byte-level BPE encoding that encodes each prefix once for all the words that share it.

Removing the last token of a BPE encoding leaves the encoding of the remaining prefix (van Antwerpen and
Neubeck, 2024). An encoding is therefore determined by the last token of each prefix, which can be derived
from shorter prefixes: it is the only token ending at that position that is BPE-compatible with the preceding
token. Distinct words are inserted into a trie, and a depth-first traversal computes each prefix's last token.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.llm.batches import map_texts
from tillhouse.llm.vocabulary import (
    TextDecoder,
    TextEncoder,
    Vocabulary,
    load_vocabulary,
)

TRIE_END = -1
WORD_START = -1
WORDS_PER_TRIE = 5_000
MAX_CACHED_PAIRS = 1 << 18


def _insert(trie: dict, key: bytes, value: object) -> None:
    for byte in key:
        trie = trie.get(byte) or trie.setdefault(byte, {})
    trie[TRIE_END] = value


class TrieEncoder:
    """Encodes words in batches, using a trie to share work across common prefixes."""

    def __init__(self, vocabulary: Vocabulary):
        tokens = vocabulary["tokens"]
        merges = vocabulary["merges"]
        self._sizes = [len(token) for token in tokens]
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        # Map each token that BPE can produce to the merge that creates it: (rank, left token, right token).
        self._origins = {
            token: (-1, token, token)
            for token, size in enumerate(self._sizes)
            if size == 1
        }
        for rank, (left, right, token) in enumerate(merges):
            if (
                left in self._origins
                and right in self._origins
                and self._stay_apart(left, right, rank)
            ):
                self._origins[token] = (rank, left, right)
        self._backwards: dict = {}
        for token in self._origins:
            _insert(self._backwards, tokens[token][::-1], token)
        self._can_follow = lru_cache(MAX_CACHED_PAIRS)(self._stay_apart)

    def _stay_apart(self, left: int, right: int, rank_limit: float = math.inf) -> bool:
        """Return True if no merge ranked below ``rank_limit`` crosses the boundary between two tokens.

        Undoes the merges adjacent to the boundary, latest first. At each step, the pair spanning the boundary
        must come later in merge order than the merge just undone. Equal ranks are applied left to right.
        """
        if left == WORD_START:
            return True
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            (left_rank, _, left_tail), (right_rank, right_head, _) = (
                self._origins[left],
                self._origins[right],
            )
            if left_rank > right_rank:
                left, rank_limit = left_tail, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_head, right_rank + 1
            else:
                return True
        return False

    def _walk(self, trie: dict, max_depth: int) -> Iterator[tuple[bytes, list[int]]]:
        """Yield each word in the trie with its token ids. ``last_tokens[n]`` is the last token of ``path[:n]``."""
        reverse_trie = self._backwards
        can_follow = self._can_follow
        token_lengths = self._sizes
        path = [0] * max_depth
        last_tokens = [WORD_START] * (max_depth + 1)
        stack = [(0, byte, node) for byte, node in trie.items()]
        while stack:
            depth, byte, node = stack.pop()
            if byte == TRIE_END:
                token_ids = []
                while depth:
                    token_ids.append(last_tokens[depth])
                    depth -= token_lengths[last_tokens[depth]]
                yield node, token_ids[::-1]
                continue
            path[depth] = byte
            start, suffix_node = depth, reverse_trie[byte]
            while TRIE_END not in suffix_node or not can_follow(
                last_tokens[start], suffix_node[TRIE_END]
            ):
                start -= 1
                suffix_node = suffix_node[path[start]]
            depth += 1
            last_tokens[depth] = suffix_node[TRIE_END]
            for byte, child in node.items():
                stack.append((depth, byte, child))

    def encode_words(self, words: list[bytes]) -> dict[bytes, list[int]]:
        """Return the token ids of each word. Sorting groups shared prefixes together so each trie can stay small."""
        encoded, sorted_words = {}, sorted(words)
        for start in range(0, len(sorted_words), WORDS_PER_TRIE):
            trie = {}
            batch = sorted_words[start : start + WORDS_PER_TRIE]
            for word in batch:
                _insert(trie, word, word)
            encoded.update(self._walk(trie, max(map(len, batch))))
        return encoded


def build_text_encoder(vocabulary: Vocabulary) -> TextEncoder:
    return TextEncoder(vocabulary, TrieEncoder(vocabulary).encode_words)


def encode(docs: DataFrame, tokenizer_path: str, round_trip: bool = False) -> DataFrame:
    """Tokenize every row into ``doc_id`` and ``ids`` without a shuffle, keeping duplicate rows and null doc ids.

    No special tokens are added, but any that appear in the text are encoded as such. Null or empty text yields
    no token ids. With ``round_trip``, the same pass also returns the text ``decoded`` from the ids.
    """
    vocab_broadcast = docs.sparkSession.sparkContext.broadcast(
        load_vocabulary(tokenizer_path)
    )

    def init_task():
        encoder = build_text_encoder(vocab_broadcast.value)
        decoder = TextDecoder(vocab_broadcast.value)

        def encode_batch(texts: pa.Array) -> list[pa.Array]:
            token_ids = encoder.encode(texts)
            return [token_ids, decoder.decode(token_ids)] if round_trip else [token_ids]

        return encode_batch

    return map_texts(
        docs,
        init_task,
        "ids array<int>, decoded string" if round_trip else "ids array<int>",
    )


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's ``ids``, including special tokens, and return ``doc_id`` and ``text``.

    Null and unknown ids are skipped, a null array decodes to an empty string, and invalid UTF-8 becomes U+FFFD.
    """
    vocab_broadcast = encoded_df.sparkSession.sparkContext.broadcast(
        load_vocabulary(tokenizer_path)
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = TextDecoder(vocab_broadcast.value)
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": decoder.decode(batch["ids"])}
            )

    return encoded_df.select(col("doc_id").cast("long"), "ids").mapInArrow(
        decode_batches, "doc_id long, text string"
    )
