import math
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from deskmill.llm.quality import (
    RELAXATION_STEPS,
    binomial_log_cdf,
    calibrate_cutoffs,
    judge_quality,
)
from deskmill.runtime import create_local_df
from tests.llm import brute_force
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def collect_quality_results(spark, rows, labels):
    labels = with_conflicting_columns(
        create_local_df(spark, labels, "doc_id long, quality int")
    )
    return judge_quality(make_documents_df(spark, rows), labels).collect()


def exact_binomial_cdf(k, n, p):
    return sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))


def test_counts_match_brute_force_and_only_base_rule_applies_without_labels(spark):
    rng = Random(1)
    phrase = generate_text(rng, 5)
    fragments = ["a ", "b ", "#\n", "\r\n", "é\t"]
    rows = [(n, "".join(rng.choices(fragments, k=n))) for n in range(90)]
    rows += [
        (100, generate_text(rng, 9)),
        (101, generate_text(rng, 10)),
        (102, "x " * 6),
    ]
    rows += [
        (103 + n, f"{phrase} {generate_text(rng, 39 + n)} {phrase}") for n in (0, 1)
    ]
    rows += [(105, f"{generate_text(rng, 20_000)}\n" * 2), *make_edge_case_rows(rng)]
    actual = collect_quality_results(spark, rows, [])
    assert Counter(
        (row.doc_id, *(row[name] for name in COUNT_COLUMNS)) for row in actual
    ) == Counter(
        (doc_id, *brute_force.compute_base_statistics(text)) for doc_id, text in rows
    )
    base_failed = {row.doc_id: row.base_failed for row in actual}
    assert [base_failed[n] for n in (100, 101, 103, 104, 9000)] == [
        True,
        False,
        True,
        False,
        True,
    ]
    assert all(
        row.kept != row.base_failed and row.guarantee == "none" for row in actual
    )


def test_filter_generalizes_to_unlabeled_documents(spark):
    rng = Random(2)
    # Simulate low-quality text by uppercasing it or inserting symbols.
    corruptions = {0: str.upper, 1: lambda text: text.replace(" ", "### ")}
    rows = [
        (
            n,
            corruptions.get(n % 10, str)(generate_text(rng, 40)),
            "rare" if n % 97 == 0 else None,
        )
        for n in range(900)
    ]
    labels = [(n, int(n % 10 > 1)) for n in range(600)] + [
        (5, 1),
        (601, None),
        (None, 0),
    ]
    actual = {row.doc_id: row for row in collect_quality_results(spark, rows, labels)}
    assert all(row.kept == (n % 10 > 1) for n, row in actual.items())
    assert actual[700].failed_rules == ["capitals"]
    assert (actual[97].guarantee, actual[98].guarantee) == ("corpus", "stratum")


def test_calibration_selects_strictest_passing_step_per_stratum(spark):
    n_above_cutoff = {"clean": 0, "borderline": 9, "one more": 10, "shouting": 200}
    rows = [
        (name, 0.595 if n < k else 0.0)
        for name, k in n_above_cutoff.items()
        for n in range(400)
    ]
    rows += [("small", 0.0)] * 20 + [("hopeless", 1.0)] * 400
    holdout_df = create_local_df(spark, rows, "stratum string, capitals double")
    holdout_df = holdout_df.select("stratum", F.struct("capitals").alias("shares"))
    calibrated = calibrate_cutoffs(holdout_df, {"capitals": 0.2}, 0.05, 0.95).collect()
    assert (
        exact_binomial_cdf(9, 400, 0.05)
        <= 0.05 / 7
        < exact_binomial_cdf(10, 400, 0.05)
        < 0.05
    )
    assert {row.stratum: row.step for row in calibrated} == {
        "clean": 0,
        "borderline": 0,
        "one more": 10,
        "shouting": 10,
        "hopeless": RELAXATION_STEPS,
        None: RELAXATION_STEPS,
    }


def test_binomial_log_cdf_matches_exact_cdf(spark):
    cases_df = create_local_df(
        spark, [(0, 1), (0, 90), (3, 50), (50, 50), (40, 1000)], "k long, n long"
    )
    for k, n, log_p in cases_df.select(
        "*", binomial_log_cdf(F.col("k"), F.col("n"), 0.05)
    ).collect():
        assert math.exp(log_p) == pytest.approx(exact_binomial_cdf(k, n, 0.05))


def test_empty_corpus(spark):
    assert collect_quality_results(spark, [], [(1, 1)]) == []
