from collections import Counter
from random import Random

import pytest

from deskmill.llm import decontamination
from deskmill.runtime import create_local_df
from tests.llm import brute_force
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def assert_matches_brute_force(spark, rows, items):
    benchmark_df = with_conflicting_columns(
        create_local_df(spark, items, "item_id long, text string")
    )
    actual = decontamination.find_contamination(
        make_documents_df(spark, rows), benchmark_df
    ).collect()
    expected = brute_force.find_contamination(rows, items)
    assert Counter(
        repr((row.doc_id, row.n_words, list(map(tuple, row.hit_spans)), row.item_ids))
        for row in actual
    ) == Counter(repr((doc[0], *expected[doc])) for doc in rows)
    return {row.doc_id: row for row in actual}


@pytest.mark.parametrize("sieve_row_bits", [21, 1])
def test_detects_full_partial_and_short_item_matches(
    spark, monkeypatch, sieve_row_bits
):
    monkeypatch.setattr(decontamination, "SIEVE_ROW_BITS", sieve_row_bits)
    rng = Random(1)
    long_item = generate_text(rng, 40)
    prefix = generate_text(rng, 14)
    items = [
        (2, long_item),
        (2, long_item),
        (10, f"{prefix} yes"),
        (9, f"{prefix} no"),
        (None, "école naïve"),
    ]
    items += [
        (4, "Zeta"),
        (5, "x y x y x y"),
        (6, None),
        (7, "?!"),
        (8, "one two three"),
    ]
    words = long_item.split()
    rows = [
        (1, f"{generate_text(rng, 5)} {long_item.upper().replace(' ', ', ')}"),
        (2, " ".join(words[3:15])),
        (3, " ".join(words[3:16])),
        (4, " ".join([*words[:20], "changed", *words[21:]])),
        (5, " ".join([*words[5:13], *words[:9]])),
        (6, f"{prefix} ZETA zeta-zeta one two"),
        (7, "x y x y x y x y x ÉCOLE naïve école naïve one two three"),
    ]
    segment_boundary = decontamination.SEGMENT_WORDS
    rows += [
        (100 + n, f"{generate_text(rng, segment_boundary - n)} {' '.join(words[:13])}")
        for n in range(15)
    ]
    rows.append((200, f"{generate_text(rng, 30_000)} {long_item}"))
    actual = assert_matches_brute_force(spark, rows + make_edge_case_rows(rng), items)
    assert actual[6].item_ids == ["10", "4", "9"]


def test_flags_contamination_at_five_percent_threshold(spark):
    rng = Random(2)
    item = generate_text(rng, 13)
    rows = [
        (1, f"{item} {generate_text(rng, 247)}"),
        (2, f"{item} {generate_text(rng, 248)}"),
        (3, ""),
    ]
    actual = assert_matches_brute_force(spark, rows, [(1, item)])
    assert [(actual[n].n_hit, actual[n].contaminated) for n in (1, 2, 3)] == [
        (13, True),
        (13, False),
        (0, False),
    ]


def test_empty_tables(spark):
    assert_matches_brute_force(spark, [(1, "some words"), (2, None)], [])
    assert_matches_brute_force(spark, [], [(1, "some words")])
