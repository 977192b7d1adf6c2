"""Test token counting, encoding and decoding against the reference tokenizer libraries."""

import json
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_edge_case_texts,
    create_edge_case_documents,
)
from tests.support import assert_same_rows, create_df
from tillhouse.llm import bpe
from tillhouse.llm.batches import WordCache
from tillhouse.llm.corpus import BYTE_BPE_FILE, PIECE_BPE_FILE, get_tokenizer_path
from tillhouse.llm.token_counts import TokenCounter, count_tokens
from tillhouse.llm.vocabulary import TextDecoder, load_vocabulary

REPEATED_CHAR_TEXTS = [
    character * length for character in " \n.=a0é▁" for length in (*range(1, 40), 257)
]
UNICODE_TEXTS = [
    f"a{chr(code)} {chr(code)}  {chr(code)}'s"
    for code in (*range(0x3100), *range(0xE000, 0x20000, 23))
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_tokenizer_path(BYTE_BPE_FILE))


@pytest.fixture(scope="module")
def pieces():
    return SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_BPE_FILE))


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(get_tokenizer_path(BYTE_BPE_FILE))


def concat_random_tokens(tokens, num_texts):
    """Generate texts of random tokens without spaces, which have far more competing BPE merges than prose."""
    rng = Random(5)
    return [
        "".join(rng.choices(tokens, k=rng.randint(1, 6))).replace(" ", "")
        for _ in range(num_texts)
    ]


def test_token_counts_match_sentencepiece(pieces):
    texts = [
        *generate_edge_case_texts(3000),
        *REPEATED_CHAR_TEXTS,
        *UNICODE_TEXTS,
        *concat_random_tokens(pieces.id_to_piece(list(range(len(pieces)))), 3000),
    ]
    counter = TokenCounter(Path(get_tokenizer_path(PIECE_BPE_FILE)).read_bytes())
    assert counter.count(pa.array(texts)).tolist() == [
        len(ids) for ids in pieces.encode(texts, num_threads=1)
    ]


def test_encoding_matches_reference_tokenizer_and_round_trips(library, vocabulary):
    tokens = [token.decode(errors="ignore") for token in vocabulary["tokens"]]
    texts = [
        *generate_edge_case_texts(3000),
        *REPEATED_CHAR_TEXTS,
        *UNICODE_TEXTS,
        *concat_random_tokens(tokens, 3000),
    ]
    ids = bpe.build_text_encoder(vocabulary).encode(pa.array(texts))
    assert ids.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert TextDecoder(vocabulary).decode(ids).to_pylist() == texts


def test_shared_prefix_is_encoded_once(vocabulary):
    def count_pair_checks(words):
        encoder = bpe.TrieEncoder(vocabulary)
        encoder.encode_words(words)
        return sum(encoder._can_follow.cache_info()[:2])

    prefix = b"internationalisation" * 20
    assert count_pair_checks(
        [prefix + bytes([letter]) for letter in b"abcdefghij"]
    ) < 1.1 * count_pair_checks([prefix])


def test_full_word_cache_recomputes_uncached_words_correctly():
    computed_words = []

    def compute_lengths(words):
        computed_words.extend(words)
        return pa.array(map(len, words), pa.int64())

    cache = WordCache(compute_lengths, size=2)
    for _ in range(2):
        assert cache(pa.array([b"a", b"bb", b"a", b"ccc"])).to_pylist() == [1, 2, 1, 3]
    assert computed_words == [b"a", b"bb", b"ccc", b"ccc"]


def test_load_vocabulary_rejects_unsupported_tokenizer(tmp_path):
    spec = json.loads(Path(get_tokenizer_path(BYTE_BPE_FILE)).read_text())
    (tmp_path / "other.json").write_text(
        json.dumps(spec | {"normalizer": {"type": "Lowercase"}})
    )
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(str(tmp_path / "other.json"))


@pytest.mark.overlapped
def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, library):
    rng = Random(6)
    id_lists = [
        rng.choices([*range(256), 262, 50256, 99_999], k=rng.randint(0, 8))
        for _ in range(2000)
    ]
    encoded_df = create_df(
        spark,
        [*enumerate(id_lists), (-1, None), (None, [None, -5, 262])],
        "doc_id long, ids array<int>",
    )
    expected = [
        *enumerate(library.decode(ids, skip_special_tokens=False) for ids in id_lists),
        (-1, ""),
        (None, " the"),
    ]
    assert_same_rows(
        bpe.decode(encoded_df, get_tokenizer_path(BYTE_BPE_FILE)), expected
    )


@pytest.mark.overlapped
def test_token_counts_and_round_trip_on_edge_case_documents(spark, pieces):
    docs_df = create_edge_case_documents(spark)
    tokenizer_path = get_tokenizer_path(BYTE_BPE_FILE)
    expected_counts = [
        (doc_id, len(text.encode()), len(pieces.encode(text)))
        for doc_id, text in EDGE_CASE_TEXTS
    ]
    assert_same_rows(
        count_tokens(docs_df, get_tokenizer_path(PIECE_BPE_FILE)), expected_counts
    )
    assert_same_rows(
        bpe.decode(bpe.encode(docs_df, tokenizer_path), tokenizer_path), EDGE_CASE_TEXTS
    )
