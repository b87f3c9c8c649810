"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marginbook.llm.jaccard_join import find_similar_pairs, cluster_near_duplicates
from marginbook.llm.parity_sketch import (
    Threshold,
    build_bit_sketches,
    generate_join_keys,
)
from tests.builders import rows, sorted_rows
from tests.llm.texts import EDGE_CASE_ROWS, documents, sort_rows, generate_text, words


def shingles(text, width):
    tokens = (text or "").encode().lower().split()
    return frozenset(
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    )


def brute_force_similar_pairs(corpus, width, min_pct):
    sets = [shingles(text, width) for _, text in corpus]
    pairs = combinations(range(len(sets)), 2)
    return [
        (a, b)
        for a, b in pairs
        if sets[a] and 100 * len(sets[a] & sets[b]) >= min_pct * len(sets[a] | sets[b])
    ]


def apply_random_edits(rng, original, n_edits):
    edited = list(original)
    for _ in range(n_edits):
        position = rng.randrange(len(edited))
        edited[position : position + rng.randint(0, 1)] = words(
            rng, rng.randint(0, 1), "south"
        )
    return " ".join(edited)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(0)
    texts = []
    for length, n_copies, max_edits in [
        (90, 70, 4),
        (35, 8, 1),
        (131, 12, 5),
        (30_000, 2, 300),
    ]:
        original = words(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, max_edits))
            for _ in range(n_copies)
        ]
    shared_prefix = generate_text(rng, 100)
    window_source = words(rng, 200)
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randint(5, 40))}" for _ in range(25)
    ]
    texts += [" ".join(window_source[start : start + 100]) for start in range(0, 70, 7)]
    # Sharing 17 of 20 shingles is exactly at the 0.85 threshold; 16 of 19 is just below it.
    texts += [
        " ".join(f"{char}{n}" for n in range(size))
        for char, size in zip("aabb", (23, 20, 22, 19), strict=True)
    ]
    texts += ["Short Text", "short\ttext", "Éa", "éa"]
    return [
        *enumerate(rng.sample(texts, len(texts))),
        *EDGE_CASE_ROWS,
        (906, None),
        (907, "no id here"),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_clusters_match_connected_components_when_large_buckets_are_split(
    spark, corpus
):
    components = [{i} for i in range(len(corpus))]
    for a, b in brute_force_similar_pairs(corpus, 4, 85):
        for member in (merged := components[a] | components[b]):
            components[member] = merged
    min_ids = [
        min({corpus[member][0] for member in members} - {None}, default=None)
        for members in components
    ]
    expected = [
        (doc_id, len(shingles(text, 4)), min_ids[i], len(components[i]))
        for i, (doc_id, text) in enumerate(corpus)
    ]
    clusters = cluster_near_duplicates(
        documents(spark, corpus), 4, 0.85, block_shingles=8000
    )
    assert sorted_rows(clusters) == sort_rows(expected)


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, corpus):
    corpus = corpus[: -len(EDGE_CASE_ROWS) - 2]
    edges, members = find_similar_pairs(
        documents(spark, corpus), 5, 0.8, block_shingles=20_000
    )
    set_id_by_doc = dict(rows(members, "doc_id", "set_id"))
    expected = {
        tuple(sorted({set_id_by_doc[a], set_id_by_doc[b]}))
        for a, b in brute_force_similar_pairs(corpus, 5, 80)
    }
    actual = sorted_rows(edges)
    assert [edge[:2] for edge in actual] == sorted(
        pair for pair in expected if len(pair) == 2
    )
    assert all(0.8 <= jaccard < 1 for *_, jaccard in actual)


@settings(max_examples=300, deadline=None)
@given(
    st.integers(1, 600),
    st.sampled_from([0.3, 0.5, 0.8, 0.85, 1.0]),
    st.floats(0, 1),
    st.integers(0, 2**32),
)
def test_sets_at_threshold_pass_join_key_and_sketch_filters(
    n_common, similarity, left_fraction, seed
):
    threshold = Threshold.of(similarity)
    max_difference = threshold.largest_difference(n_common)
    hashes = np.random.default_rng(seed).integers(
        2**64, size=n_common + max_difference, dtype=np.uint64
    )
    n_left_only = round(left_fraction * max_difference)
    sets = [np.sort(hashes[: n_common + n_left_only]), np.sort(hashes[n_left_only:])]
    left_keys, right_keys = (
        list(generate_join_keys(shingle_set, threshold)) for shingle_set in sets
    )
    assert any(
        len(np.intersect1d(a, b)) > max(slack_a, slack_b)
        for slack_a, a in left_keys
        for slack_b, b in right_keys
    )
    assert (
        np.bitwise_count(np.bitwise_xor(*build_bit_sketches(sets))).sum()
        <= max_difference
    )


def test_rejects_zero_similarity_threshold():
    with pytest.raises(ValueError, match="above 0"):
        Threshold.of(0)
