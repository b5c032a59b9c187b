from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from deskmill.llm import jaccard, shingle_sets
from deskmill.llm.components import merge_components, empty_labels
from deskmill.runtime import create_local_df
from tests.llm import brute_force
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text

TOKEN_SETS = st.sets(st.integers(0, 40), min_size=1)


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = generate_text(rng, 1)
    return " ".join(words)


def assert_matches_brute_force(spark, rows, threshold=Fraction(3, 4), width=5):
    expected = brute_force.find_connected_components(rows, threshold, width)
    options = {"threshold": float(threshold), "shingle_words": width}
    actual = jaccard.near_duplicate_groups(
        make_documents_df(spark, rows), **options
    ).collect()
    assert Counter(
        (row.doc_id, row.n_shingles, row.component_id) for row in actual
    ) == Counter((doc[0], *expected[doc]) for doc in rows)
    return {row.doc_id: row for row in actual}


@settings(deadline=None, database=None)
@given(TOKEN_SETS, TOKEN_SETS, st.integers(1, 30))
def test_suffix_filter_has_no_false_negatives(left, right, min_overlap):
    arrays = np.array(sorted(left)), np.array(sorted(right))
    assert jaccard.hamming_lower_bound(*arrays, 3) <= len(left ^ right)
    overlap = len(left & right)
    assert jaccard.overlap_if_at_least(*arrays, min_overlap) == (
        overlap if overlap >= min_overlap else 0
    )


def test_near_duplicates_edit_chains_and_shared_passages(spark, monkeypatch):
    monkeypatch.setattr(shingle_sets, "BATCH_BYTES", 5_000)
    monkeypatch.setattr(shingle_sets, "TEXT_BYTES_PER_SHARD", 200)
    rng = Random(1)
    original = generate_text(rng, 90)
    passage = generate_text(rng, 60)
    chain = [generate_text(rng, 60)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    texts = [
        apply_random_edits(rng, original, rng.randint(0, 4)) for _ in range(60)
    ] + chain
    texts += [f"{passage} {generate_text(rng, rng.randint(1, 25))}" for _ in range(40)]
    texts += ["One Two", "one\ttwo", "one two three", "É", "é", original.upper()]
    rng.shuffle(texts)
    assert_matches_brute_force(
        spark, [*enumerate(texts), *make_edge_case_rows(rng), (None, original)]
    )


@pytest.mark.parametrize("threshold", [Fraction(3, 5), Fraction(3, 4), Fraction(1)])
def test_sets_with_only_high_frequency_tokens(spark, monkeypatch, threshold):
    monkeypatch.setattr(jaccard, "POSTINGS_PER_TASK", 5)
    rng = Random(2)
    vocabulary = [f"w{n}" for n in range(18)]
    rows = [
        (n, " ".join(rng.sample(vocabulary, rng.randint(3, 10)))) for n in range(150)
    ]
    assert_matches_brute_force(spark, rows, threshold, width=1)


def test_similar_pairs_includes_all_edges_between_distinct_sets(spark):
    rng = Random(7)
    original = generate_text(rng, 60)
    texts = [apply_random_edits(rng, original, n % 3) for n in range(40)]
    sets = list(map(brute_force.shingle_set, texts))
    first_ids = [sets.index(shingles) for shingles in sets]
    expected = {
        (first_id, n, 1.0) for n, first_id in enumerate(first_ids) if n != first_id
    }
    for a, b in combinations(sorted(set(first_ids)), 2):
        if (similarity := len(sets[a] & sets[b]) / len(sets[a] | sets[b])) >= 0.75:
            expected.add((a, b, similarity))
    pairs_df = jaccard.similar_pairs(
        make_documents_df(spark, [*enumerate(texts), *make_edge_case_rows(rng)])
    )
    assert sorted(map(tuple, pairs_df.collect())) == sorted(expected)


def test_similarity_threshold_is_inclusive(spark):
    words = generate_text(Random(3), 40).split()
    rows = [(1, words[:8]), (2, words[:7]), (3, words[20:31]), (4, words[20:29])]
    actual = assert_matches_brute_force(
        spark, [(n, " ".join(tokens)) for n, tokens in rows]
    )
    assert [actual[n].component_id for n in (1, 2, 3, 4)] == [1, 1, 3, 4]
    assert [actual[n].is_representative for n in (1, 2, 3, 4)] == [
        True,
        False,
        True,
        True,
    ]


def test_long_texts_are_not_truncated(spark):
    rng = Random(4)
    head = generate_text(rng, 15_000)
    tail = generate_text(rng, 15_000)
    rows = [
        (1, f"{head} {tail}"),
        (2, f"{tail} {head}"),
        (3, f"{head} {generate_text(rng, 15_000)}"),
    ]
    assert_matches_brute_force(spark, rows)


def test_large_component_avoids_quadratic_verification(spark, monkeypatch):
    original_verify, pairs = jaccard._verified, []

    def verify_spy(candidates, *args):
        pairs.extend(tuple(row.pair) for row in candidates.collect())
        return original_verify(candidates, *args)

    monkeypatch.setattr(jaccard, "_verified", verify_spy)
    rng = Random(5)
    original = generate_text(rng, 200)
    rows = [(n, apply_random_edits(rng, original, 2)) for n in range(600)]
    actual = jaccard.near_duplicate_groups(make_documents_df(spark, rows)).collect()
    assert {row.component_id for row in actual} == {0}
    assert len(set(pairs)) == len(pairs) < 3 * len(rows)


def test_merge_components_on_shuffled_path_graph(spark):
    nodes = Random(6).sample(range(1000), 60)
    edges_df = create_local_df(spark, zip(nodes, nodes[1:]), "a long, b long")
    labels = dict(merge_components(empty_labels(spark), edges_df).collect())
    assert labels == dict.fromkeys(set(nodes) - {min(nodes)}, min(nodes))


def test_empty_corpus(spark):
    assert jaccard.near_duplicate_groups(make_documents_df(spark, [])).collect() == []
