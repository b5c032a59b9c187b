from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from deskmill.llm import repeats, suffixes
from deskmill.llm.arrays import lengths_to_offsets
from tests.llm import brute_force
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text

BYTE_STRING_LISTS = st.lists(
    st.text("ab\0", min_size=12, max_size=60).map(str.encode), min_size=1, max_size=6
)


def to_buffer_and_offsets(chunks):
    return np.frombuffer(b"".join(chunks), np.uint8), lengths_to_offsets(
        [len(chunk) for chunk in chunks]
    )


@pytest.mark.parametrize("group", [4, 1 << 14])
def test_suffix_array_is_sorted_up_to_depth(monkeypatch, group):
    monkeypatch.setattr(suffixes, "GROUP_SUFFIXES", group)
    rng = Random(0)
    data = b"".join(rng.choices([b"a" * 19, b"abab" * 5, b"\0\0\0", b"ba\xff"], k=200))
    suffix_array = suffixes.build_suffix_array(np.frombuffer(data, np.uint8), 50)
    prefixes = [data[offset : offset + 50].ljust(50, b"\0") for offset in suffix_array]
    assert sorted(suffix_array) == list(range(len(data))) and prefixes == sorted(
        prefixes
    )


@settings(deadline=None, database=None)
@given(BYTE_STRING_LISTS)
def test_runs_cover_each_window_once_and_equal_windows_share_anchor(chunks):
    anchors, positions = {}, []
    for chunk_index, start, count, anchor in zip(
        *suffixes.split_into_anchored_runs(*to_buffer_and_offsets(chunks), 12, 9, 0)
    ):
        for offset in range(start, start + count):
            positions.append((chunk_index, offset))
            assert (
                anchors.setdefault(chunks[chunk_index][offset : offset + 12], anchor)
                == anchor
            )
    assert positions == [
        (n, offset)
        for n, chunk in enumerate(chunks)
        for offset in range(len(chunk) - 11)
    ]


def assert_matches_brute_force(spark, rows, width=100, **options):
    expected = brute_force.find_repeated_spans(rows, width)
    results = repeats.remove_duplicate_substrings(
        make_documents_df(spark, rows), min_bytes=width, **options
    ).collect()
    actual = Counter(
        (row.doc_id, tuple(map(tuple, row.removed)), row.kept) for row in results
    )
    assert actual == Counter(
        (doc[0], tuple(expected[doc][0]), expected[doc][1]) for doc in rows
    )
    assert all(row.n_bytes == row.n_removed + len(row.kept) for row in results)
    return {row.doc_id: row for row in results}


@pytest.mark.parametrize("bucket_runs", [2000, 4])
def test_removes_duplicates_within_and_across_documents(spark, bucket_runs):
    rng = Random(1)
    shared_passage = generate_text(rng, 60)
    repeated_text = generate_text(rng, 30)
    rows = [
        (n, f"{generate_text(rng, n)} {shared_passage} {generate_text(rng, 20)}")
        for n in range(30, 0, -1)
    ]
    rows += [
        (40, f"{repeated_text} - {repeated_text}"),
        (41, "a" * 400),
        (42, "ab" * 51),
        (43, "é" * 80),
    ]
    assert_matches_brute_force(
        spark, rows + make_edge_case_rows(rng), bucket_runs=bucket_runs
    )


def test_min_length_is_inclusive_and_matches_do_not_span_documents(spark):
    text = generate_text(Random(2), 60)
    rows = [
        (1, text[:100]),
        (2, text[100:200]),
        (3, text[:99]),
        (4, text[:100]),
        (5, text[50:150]),
    ]
    results_by_id = assert_matches_brute_force(spark, rows)
    assert [results_by_id[n].n_removed for n in range(1, 6)] == [0, 0, 0, 100, 0]


def test_dense_duplicates_in_two_letter_alphabet(spark):
    rng = Random(3)
    rows = [(n, "".join(rng.choices("ab", k=rng.randint(0, 150)))) for n in range(40)]
    assert_matches_brute_force(spark, rows, width=14, anchor_bytes=9, bucket_runs=6)


def test_long_text_is_matched_across_block_boundaries(spark):
    text = generate_text(Random(4), 25_000)
    boundary = repeats.BLOCK_BYTES
    assert_matches_brute_force(
        spark, [(1, text[boundary - 60 : boundary + 60]), (2, text), (3, text[7:])]
    )


def test_split_multibyte_character_yields_valid_text(spark):
    common_prefix = generate_text(Random(5), 30)
    results_by_id = assert_matches_brute_force(
        spark, [(1, common_prefix + "é"), (2, common_prefix + "è!")]
    )
    assert (results_by_id[2].kept, results_by_id[2].text) == (b"\xa8!", "�!")


def test_empty_corpus_returns_no_rows(spark):
    assert (
        repeats.remove_duplicate_substrings(make_documents_df(spark, [])).collect()
        == []
    )
