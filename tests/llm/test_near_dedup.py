"""Tests for near-duplicate detection against brute-force reference implementations."""

import math
from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import create_documents, prose
from tests.support import assert_same_rows, get_physical_plan
from tillhouse.llm.shingles import map_weighted_sets
from tillhouse.llm.weighted_minhash import WeightedMinHashSampler


def count_shingles(texts):
    counts = {}
    for doc_id, text in texts.items():
        words = text.lower().split()
        counts[doc_id] = Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        )
    return counts


def compute_tfidf_weights(texts):
    counts = count_shingles(texts)
    doc_freq = Counter(shingle for shingles in counts.values() for shingle in shingles)
    return {
        doc_id: {
            shingle: tf * (1 + math.log((1 + len(texts)) / (1 + doc_freq[shingle])))
            for shingle, tf in shingles.items()
        }
        for doc_id, shingles in counts.items()
    }


def is_similar(left, right):
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection >= 0.8 * (
        sum(left.values()) + sum(right.values()) - intersection
    )


def cluster_brute_force(texts):
    weights = compute_tfidf_weights(texts)
    counts = count_shingles(texts)
    inverted_index = defaultdict(list)
    for doc_id, shingles in weights.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    clusters = {doc_id: {doc_id} for doc_id in weights}
    for a, b in {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }:
        if is_similar(weights[a], weights[b]) or is_similar(counts[a], counts[b]):
            merged = clusters[a] | clusters[b]
            clusters |= dict.fromkeys(merged, merged)
    return [
        (doc_id, min(members), doc_id == min(members))
        for doc_id, members in clusters.items()
    ]


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def generate_near_duplicate_trees():
    """Generate trees of edited texts, with parent-child similarity near the threshold and dissimilar branches."""
    rng, texts = Random(1), []
    for seed in range(6):
        variants = [prose(seed, 150)]
        for _ in range(25):
            variants.append(
                apply_random_edits(rng.choice(variants), rng, rng.randint(0, 4))
            )
        texts += variants
    texts += [prose(seed) for seed in range(10, 40)] + [
        "go " * 50,
        "go " * 55,
        "go " * 90,
        "a b",
        "A  b",
        "a b c",
    ]
    return rng.sample(texts, len(texts))


def test_signature_match_rate_approximates_weighted_jaccard_similarity():
    rng = np.random.default_rng(1)
    sampler = WeightedMinHashSampler(4000)
    hashes = rng.integers(0, 2**64, 600, np.uint64)
    weights = rng.uniform(0.2, 20, 600).astype(np.float32)
    for other in (weights, weights * 0.8, weights * 3, rng.permutation(weights)):
        match_rate = np.mean(
            sampler.signature(hashes, weights)
            == sampler.signature(hashes[:50:-1], other[:50:-1])
        )
        other = np.where(np.arange(600) > 50, other, 0)
        assert match_rate == pytest.approx(
            np.minimum(weights, other).sum() / np.maximum(weights, other).sum(),
            abs=0.025,
        )


@pytest.mark.overlapped
def test_document_frequencies_are_computed_across_all_blocks(spark):
    def sum_weights(sets):
        return pa.table(
            {
                "doc_id": sets.ids,
                "total": np.add.reduceat(sets.weights, sets.bounds[:-1], dtype=float),
            }
        )

    texts = generate_near_duplicate_trees()
    actual_df = map_weighted_sets(
        create_documents(spark, texts),
        sum_weights,
        "doc_id long, total double",
        5,
        block_bytes=9000,
    )
    expected = {
        doc_id: sum(weights.values())
        for doc_id, weights in compute_tfidf_weights(dict(enumerate(texts))).items()
    }
    assert dict(actual_df.collect()) == pytest.approx(expected, rel=1e-5)


@pytest.mark.overlapped
def test_skewed_doc_id_is_partially_aggregated_before_shuffle(spark):
    def get_set_sizes(sets):
        return pa.table({"doc_id": sets.ids, "shingles": np.diff(sets.bounds)})

    docs = spark.range(3000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS doc_id", "IF(id = 3, 'z y x w v u', 'a b') AS text"
    )
    actual_df = map_weighted_sets(
        docs, get_set_sizes, "doc_id long, shingles long", 5, block_bytes=20_000
    )
    assert "partial_max(text" in get_physical_plan(actual_df)
    assert_same_rows(
        actual_df, [(0, 2), *((doc_id, 1) for doc_id in range(3000) if doc_id % 3)]
    )


def make_text_variant(num_edits, word):
    """Replace ``num_edits`` words of a fixed text with ``word``. Jaccard similarity is 0.81 for 3 edits, 0.76 for 4."""
    words = prose(1, 150).split()
    words[20 : 20 * num_edits + 1 : 20] = [word] * num_edits
    return " ".join(words)
