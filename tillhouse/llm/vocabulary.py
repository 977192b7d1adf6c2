"""Vocabulary loading, pre-tokenization and decoding for byte-level BPE."""

from __future__ import annotations

import json
import re
import string
from collections.abc import Callable
from pathlib import Path
from typing import TypedDict

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from tillhouse.llm.batches import WordCache, byte_pairs, split_texts, to_blobs, to_bytes

# Matches chunks that are a single word in every Unicode version. All others use the ByteLevel pre-tokenizer.
SINGLE_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ]+")
# Non-ASCII whitespace code points.
UNICODE_SPACES = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)

WordEncoder = Callable[[list[bytes]], dict[bytes, list[int]]]


class Vocabulary(TypedDict):
    tokens: list[bytes]
    """Token bytes, indexed by token id."""
    merges: list[tuple[int, int, int]]
    """Merge rules as (left id, right id, merged id), in priority order."""
    added: dict[bytes, int]
    """Added tokens, such as end-of-text, which are matched before pre-tokenization."""


def _build_char_to_byte_map() -> dict[int, int]:
    """Map code points from 256 up to the unprintable bytes they encode. Printable bytes represent themselves."""
    unprintable = [
        byte
        for byte in range(256)
        if not (33 <= byte <= 126 or 161 <= byte <= 255) or byte == 173
    ]
    return {256 + i: byte for i, byte in enumerate(unprintable)}


def load_vocabulary(tokenizer_path: str) -> Vocabulary:
    """Load a ``tokenizers`` JSON file, rejecting options that would change the token ids."""
    config = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported_options
    ):
        raise ValueError(f"{tokenizer_path} is not a plain byte-level BPE tokenizer")
    token_to_id = model["vocab"]
    char_to_byte = _build_char_to_byte_map()
    added = {token["content"].encode(): token["id"] for token in config["added_tokens"]}
    tokens = {
        token_id: token.translate(char_to_byte).encode("latin-1")
        for token, token_id in token_to_id.items()
    }
    tokens |= {token_id: token for token, token_id in added.items()}
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return Vocabulary(
        tokens=[tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)],
        merges=[
            (token_to_id[left], token_to_id[right], token_to_id[left + right])
            for left, right in pairs
        ],
        added=added,
    )


def _build_byte_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


class TextEncoder:
    """Encodes texts to token ids, encoding each distinct word once with ``encode_words``.

    A vectorised pass first splits texts at guaranteed word boundaries: at ASCII whitespace after non-whitespace,
    and at ASCII punctuation after a letter or digit. Only uncached chunks are then fully pre-tokenized.
    """

    def __init__(self, vocabulary: Vocabulary, encode_words: WordEncoder):
        self._encode_words = encode_words
        self._added = {
            token: [token_id] for token, token_id in vocabulary["added"].items()
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._around_added = re.compile(
            b"(%s)" % (b"|".join(map(re.escape, longest_first)) or b"(?!)")
        )
        self._splitter = ByteLevel(add_prefix_space=False)

        is_space = _build_byte_mask(string.whitespace)
        is_alnum = _build_byte_mask(string.ascii_letters + string.digits)
        self._ends_word = (
            np.outer(~is_space, is_space)
            | np.outer(is_alnum, _build_byte_mask(string.punctuation))
        ).ravel()
        for token in self._added:
            self._ends_word[byte_pairs(np.frombuffer(token, np.uint8))[1:]] = False
        self._ends_wide_space = np.zeros(1 << 16, bool)
        self._ends_wide_space[
            [int.from_bytes(chr(code).encode()[-2:]) for code in UNICODE_SPACES]
        ] = True
        self._chunk_ids = WordCache(self._encode_chunks)

    def _split(self, chunk: bytes) -> list[bytes]:
        words = []
        for part in self._around_added.split(chunk):
            text = part.decode()
            if SINGLE_WORD_PATTERN.fullmatch(text) or part in self._added:
                words.append(part)
            else:
                words += [
                    text[start:end].encode()
                    for _, (start, end) in self._splitter.pre_tokenize_str(text)
                ]
        return words

    def _encode_chunks(self, chunks: list[bytes]) -> pa.Array:
        words, offsets = [], [0]
        for chunk in chunks:
            words += self._split(chunk)
            offsets.append(len(words))
        encoded = self._encode_words(words)
        encoded.update(self._added)
        return _concat_lists(
            pa.array([encoded[word] for word in words], pa.list_(pa.int32())),
            np.array(offsets),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = to_bytes(texts)
        pairs = byte_pairs(data)
        split_mask = self._ends_word[pairs]
        split_positions = np.flatnonzero(split_mask)
        split_mask[
            split_positions[self._ends_wide_space[pairs[split_positions - 1]]]
        ] = False
        chunks, offsets = split_texts(data, offsets, split_mask)
        return _concat_lists(self._chunk_ids(chunks), offsets)


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive ``offsets``."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


class TextDecoder:
    """Decodes token ids to text. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""

    def __init__(self, vocabulary: Vocabulary):
        self._tokens = pa.array([*vocabulary["tokens"], b""], pa.binary())

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._tokens) - 1
        data, byte_offsets = to_bytes(
            self._tokens.take(
                np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
            )
        )
        list_offsets = np.append(
            0, np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
        )
        blobs = to_blobs(data, byte_offsets[list_offsets]).to_pylist()
        return pa.array([blob.decode(errors="replace") for blob in blobs], pa.string())
