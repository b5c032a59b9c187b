"""Test that skew-aware operators that split hot keys match naive reference implementations."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from deskmill.operators import sequences
from deskmill.operators.intervals import join_as_of
from deskmill.operators.skew import KeyGroups, salted_left_join
from tests.builders import make_df, june, collect_sorted_rows, version


@pytest.fixture
def readings():
    rng = random.Random(3)
    keys = ["hot"] * 150 + [None] * 130 + [f"k{n % 20}" for n in range(70)] + ["alone"]
    values = [None, *range(50)]
    return [
        {"key": key, "n": n, "value": rng.choice(values)} for n, key in enumerate(keys)
    ]


@pytest.fixture
def rows(spark, readings):
    return make_df(spark, "key string, n int, value int", readings).repartition(3)


def test_only_keys_above_skew_threshold_are_hot(rows, split_small_keys):
    key_groups = KeyGroups.measure(rows, ["key"])
    assert collect_sorted_rows(
        rows.filter(key_groups.is_hot).select("key").distinct()
    ) == [(None,), ("hot",)]


def test_keys_below_minimum_row_count_are_never_hot(rows):
    assert not KeyGroups.measure(rows, ["key"]).hot


def test_skew_aware_window_functions_match_python_reference(
    rows, readings, split_small_keys
):
    result_df = sequences.with_window_measures(
        rows,
        KeyGroups.measure(rows, ["key"]),
        [F.desc("n")],
        place=sequences.position(),
        size=sequences.group_size(),
        top=sequences.group_max("value"),
        so_far=sequences.max_before("value"),
        before=sequences.previous_row("value"),
        after=sequences.next_row("value"),
    )

    def max_non_null(values):
        return max((value for value in values if value is not None), default=None)

    expected = []
    sorted_readings = sorted(readings, key=lambda row: (str(row["key"]), -row["n"]))
    for _, group_iter in groupby(sorted_readings, lambda row: row["key"]):
        group = list(group_iter)
        values = [row["value"] for row in group]
        padded_structs = [None, *[{"value": value} for value in values], None]
        expected += [
            (
                n,
                i + 1,
                len(group),
                max_non_null(values),
                max_non_null(values[:i]),
                padded_structs[i],
                padded_structs[i + 2],
            )
            for i, n in enumerate(row["n"] for row in group)
        ]
    assert collect_sorted_rows(result_df.drop("key", "value")) == sorted(expected)


def test_large_top_n_is_ranked_correctly_across_slices(spark, split_small_keys):
    top_n_df = sequences.top_n_per_group(spark.range(3000), [], [F.desc("id")], 1500)
    assert collect_sorted_rows(top_n_df, "place", "id") == [
        (n + 1, 2999 - n) for n in range(1500)
    ]


def test_salted_left_join_matches_unsalted_join(spark, rows, split_small_keys):
    label_rows = [{"key": key, "label": key.upper()} for key in ("hot", "k1", "unused")]
    labels_df = make_df(spark, "key string, label string", label_rows)
    joined_df = salted_left_join(rows, labels_df, KeyGroups.measure(rows, ["key"]))
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        rows.join(labels_df, "key", "left")
    )


@pytest.mark.parametrize("short_history", [0, 8, 1000])
def test_point_in_time_join_matches_brute_force_lookup(
    spark, split_small_keys, short_history
):
    rng = random.Random(5)
    ids = ["hot"] * 6 + ["a", "b", "c", "d"]
    versions = [version("a", -30_000), version("hot", 150)]
    for _ in range(70):
        start = rng.randrange(5, 200)
        duration_days = rng.choice([-3, 0, 1, 1, 2, 2, 5, 30, 1 / 86_400_000_000])
        versions.append(version(rng.choice(ids), start, start + duration_days))
    lookup_ids = [*ids, None, "z"]
    timestamps = [None, *[june(half_days / 2) for half_days in range(420)]]
    facts = [
        {
            "n": n,
            "tenant_id": "a",
            "id": rng.choice(lookup_ids),
            "at": rng.choice(timestamps),
        }
        for n in range(900)
    ]

    def get_expected_row_seq(fact):
        valid_versions = [
            (row["effective_date"], row["row_seq"])
            for row in versions
            if row["id"] == fact["id"] and fact["at"]
            if row["effective_date"]
            <= fact["at"]
            < (row["expiration_date"] or june(999))
        ]
        return max(valid_versions)[1] if valid_versions else None

    joined_df = join_as_of(
        make_df(spark, "n int, tenant_id string, id string, at timestamp", facts),
        make_df(spark, "tickets", versions),
        "at",
        ["row_seq"],
        short_history,
    )
    assert collect_sorted_rows(joined_df, "n", "version.row_seq") == [
        (fact["n"], get_expected_row_seq(fact)) for fact in facts
    ]
