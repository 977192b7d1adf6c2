"""Token counting for SentencePiece BPE models, without materialising the tokens.

A word's symbols are stored in a linked list, and its merge candidates in a heap. The best-ranked pair is
popped and merged until none remain; the token count is the initial symbol count minus the number of merges.
"""

from __future__ import annotations

from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tillhouse.llm.batches import (
    WordCache,
    byte_pairs,
    split_texts,
    map_texts,
    to_bytes,
)

SPACE_MARK = "▁"


class TokenCounter:
    """Counts tokens for a serialised ``model``, using SentencePiece only to load pieces and normalise text."""

    def __init__(self, model: bytes):
        self._model = processor = SentencePieceProcessor(model_proto=model)
        ids = list(range(len(processor)))
        special_flags = zip(
            processor.is_byte(ids),
            processor.is_control(ids),
            processor.is_unknown(ids),
            strict=True,
        )
        self._ranks = {
            piece.replace(SPACE_MARK, " "): -score
            for piece, score, flags in zip(
                processor.id_to_piece(ids),
                processor.get_score(ids),
                special_flags,
                strict=True,
            )
            if not any(flags)
        }
        # Two bytes that are never adjacent in a piece cannot be merged, so texts can be split into words there.
        self._separable = np.tile((np.arange(256) & 0xC0) != 0x80, 256)
        data, offsets = to_bytes(pa.array(list(self._ranks)))
        self._separable[np.delete(byte_pairs(data), offsets[:-1])] = False
        self._counts = WordCache(
            lambda words: pa.array(
                [self.count_word(word.decode()) for word in words], pa.int64()
            )
        )

    def count_word(self, word: str) -> int:
        """Count the tokens in a normalised word. Symbols are indexed by start offset; ``next_pos`` holds their ends."""
        get_rank = self._ranks.get
        size = len(word)
        n_merges = 0
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 2))
        heap = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(word[i : i + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, left, end = heappop(heap)
            right = next_pos[left]
            if next_pos[right] != end:
                continue  # Stale entry: one of the symbols was merged after the pair was queued.
            next_pos[left], next_pos[right], prev_pos[end] = end, size, left
            n_merges += 1
            if left and (rank := get_rank(word[prev_pos[left] : end])) is not None:
                heappush(heap, (rank, prev_pos[left], end))
            if (
                end < size
                and (rank := get_rank(word[left : next_pos[end]])) is not None
            ):
                heappush(heap, (rank, left, next_pos[end]))
        # Byte fallback: an out-of-vocabulary character never merges and counts as one symbol per byte.
        n_symbols = size + sum(
            [len(char.encode()) - 1 for char in word if char not in self._ranks]
        )
        return n_symbols - n_merges

    def count(self, texts: pa.Array) -> np.ndarray:
        normalised = [
            self._model.normalize(text).replace(SPACE_MARK, " ")
            for text in texts.to_pylist()
        ]
        data, offsets = to_bytes(pa.array(normalised, pa.string()))
        words, offsets = split_texts(data, offsets, self._separable[byte_pairs(data)])
        return np.diff(np.append(0, np.cumsum(self._counts(words).to_numpy()))[offsets])

    def check_model(self) -> None:
        """Reject unsupported models, such as unigram, by comparing counts with SentencePiece on a sample of pieces."""
        sample_text = "".join(list(self._ranks)[::7]) + " \U0010ffff"
        if self.count(pa.array([sample_text]))[0] != len(
            self._model.encode(sample_text)
        ):
            raise ValueError(
                "only SentencePiece BPE models with byte fallback can be counted"
            )


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row, including duplicates and null ids, without a shuffle.

    BOS and EOS tokens are excluded, and strings like ``<s>`` are plain text. Both counts are 0 for null or empty text.
    """
    model = Path(model_path).read_bytes()
    TokenCounter(model).check_model()
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def init_task():
        counter = TokenCounter(broadcast_model.value)
        return lambda texts: (pc.binary_length(texts), counter.count(texts))

    return map_texts(docs, init_task, "n_bytes long, n_tokens long")
