from collections import Counter
from random import Random

import pytest

from deskmill.llm.mixing import round_robin_weights, mix_sources
from deskmill.runtime import create_local_df
from tests.llm.corpora import make_documents_df, make_edge_case_rows


def generate_corpus(rng, doc_counts):
    """Generate the given number of documents per (language, source), each 1 to 60 words long."""
    strata = [stratum for stratum, count in doc_counts.items() for _ in range(count)]
    return [
        (n, "w " * rng.randint(1, 60), *stratum) for n, stratum in enumerate(strata)
    ]


def sum_by_key(rows, value_fn, key_fn=lambda row: row.source):
    sums = Counter()
    for row in rows:
        sums[key_fn(row)] += value_fn(row)
    return sums


def test_assigns_weights_round_robin_in_code_point_order(spark):
    docs_df = make_documents_df(
        spark, [(1, "", "en", source) for source in ["b", None, "é", "B", "a", "b"]]
    )
    weights = dict(round_robin_weights(docs_df, (5, 2, 1)).collect())
    assert weights == {"B": 5, "a": 2, "b": 1, "é": 5, None: 2}


def test_redistributes_excess_from_capped_targets(spark):
    doc_counts = {"a": 1, "b": 8, "c": 85, "d": 0, None: 6}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [(n, "w " * 10, "en", source) for n, source in enumerate(sources)]
    docs_df = make_documents_df(spark, [*rows, (500, None, None, "d")])
    mix = mix_sources(docs_df, round_robin_weights(docs_df, (5, 2, 1))).collect()
    expected = {"a": 30, "b": 240, "c": 550, "d": 0, None: 180}
    assert {row.source: row.target for row in mix} == pytest.approx(expected)
    assert sum_by_key(mix, lambda row: row.taken) == Counter(expected)


def test_sampling_meets_targets_and_preserves_language_distribution(spark):
    rng = Random(1)
    doc_counts = {
        ("en", "a"): 90,
        ("de", "a"): 30,
        ("en", "b"): 60,
        ("de", "b"): 140,
        (None, "c"): 40,
    }
    rows = generate_corpus(rng, doc_counts | {("en", "c"): 80})
    docs_df = make_documents_df(spark, rows)
    mix = mix_sources(docs_df, round_robin_weights(docs_df, (5, 2, 1))).collect()
    targets = {row.source: row.target for row in mix}
    assert sum_by_key(mix, lambda row: row.rate * row.size) == pytest.approx(targets)
    assert sum_by_key(mix, lambda row: row.taken) == pytest.approx(targets, abs=3)
    assert all(abs(row.copies - row.rate) < 1 and row.copies <= 3 for row in mix)

    def get_language(row):
        return rows[row.doc_id][2]

    input_sizes = sum_by_key(mix, lambda row: row.size, get_language)
    assert sum_by_key(
        mix, lambda row: row.rate * row.size, get_language
    ) == pytest.approx(input_sizes, rel=0.1)
    repartitioned_mix = mix_sources(
        docs_df.repartition(5), round_robin_weights(docs_df, (5, 2, 1))
    ).collect()
    assert sorted(repartitioned_mix) == sorted(mix)


def test_rates_are_product_of_source_and_language_factors(spark):
    rows = generate_corpus(
        Random(2), {("en", "a"): 60, ("de", "a"): 20, ("en", "b"): 20, ("de", "b"): 60}
    )
    weights_df = create_local_df(
        spark, [("a", 1), ("a", 1), ("b", 1)], "source string, weight long"
    )
    mix = mix_sources(make_documents_df(spark, rows), weights_df, budget=0.5).collect()
    rates = {rows[row.doc_id][2:]: row.rate for row in mix}
    assert rates["de", "a"] > 1.1 * rates["en", "a"]
    assert rates["de", "a"] / rates["en", "a"] == pytest.approx(
        rates["de", "b"] / rates["en", "b"]
    )


def test_edge_case_rows_and_unweighted_source(spark):
    rows = [*make_edge_case_rows(Random(3)), (1, "w " * 50_000, "en", "unweighted")]
    weights_df = create_local_df(
        spark, [(None, 1), ("absent", 4)], "source string, weight long"
    )
    mix = mix_sources(
        make_documents_df(spark, rows), weights_df, balance=None
    ).collect()
    assert len(mix) == len(rows)
    assert all(
        row.copies == (3 if row.size and row.source is None else 0) for row in mix
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_empty_or_blank_corpus(spark, rows):
    docs_df = make_documents_df(spark, rows)
    mix = mix_sources(docs_df, round_robin_weights(docs_df, (1,))).collect()
    assert [(row.target, row.taken) for row in mix] == [(0, 0)] * len(rows)
