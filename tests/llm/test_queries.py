"""Test the query entry points on the sample tables against brute-force results and held-out labels."""

import zlib
from hashlib import sha256
from statistics import mean

import pyarrow.parquet as pq
import pytest

from deskmill.llm import queries
from tests.llm import brute_force


@pytest.fixture
def read(sample_dir):
    def read_columns(table_name, *columns):
        table = pq.read_table(f"{sample_dir}/{table_name}.parquet")
        return list(zip(*(table[column].to_pylist() for column in columns)))

    return read_columns


@pytest.fixture
def result(spark, sample_dir):
    return lambda query: {row[0]: row for row in query(spark, sample_dir).collect()}


def test_language_accuracy_on_held_out_documents(read, result):
    actual = result(queries.document_languages)
    labels = read("documents", "doc_id", "lang")
    assert all(
        actual[doc_id].held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, _ in labels
    )
    assert (
        mean(
            actual[doc_id].lang_pred == lang
            for doc_id, lang in labels
            if actual[doc_id].held_out
        )
        > 0.95
    )


def test_formatted_conversations_include_all_turns(read, result):
    actual = result(queries.formatted_conversations)
    assert all(
        text in actual[conv_id].formatted
        for conv_id, text in read("conversations", "conv_id", "text")
    )


def test_contamination_matches_brute_force(read, result):
    actual = result(queries.benchmark_contamination)
    docs = read("documents", "doc_id", "text")
    items = read("benchmark", "item_id", "text")
    for (doc_id, _), (n_words, spans, ids) in brute_force.find_contamination(
        docs, items
    ).items():
        n_hit = sum(end - start for start, end in spans)
        digest = sha256(",".join(ids).encode()).hexdigest()
        assert actual[doc_id][1:] == (
            n_words,
            n_hit,
            len(ids),
            digest,
            0 < n_words <= 20 * n_hit,
        )


def test_quality_counts_match_brute_force(read, result):
    actual = result(queries.quality_verdicts)
    for doc_id, text in read("documents", "doc_id", "text"):
        assert actual[doc_id][1:6] == brute_force.compute_base_statistics(text)


def test_substring_deduplication_matches_brute_force(read, result):
    actual = result(queries.repeated_passages)
    expected = brute_force.find_repeated_spans(read("documents", "doc_id", "text"))
    for (doc_id, text), (spans, kept_bytes) in expected.items():
        n_bytes = len(text.encode())
        assert actual[doc_id][1:] == (
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )


def test_near_duplicate_groups_match_brute_force(read, result):
    actual = result(queries.near_duplicates)
    for (doc_id, _), expected in brute_force.find_connected_components(
        read("documents", "doc_id", "text")
    ).items():
        assert actual[doc_id][1:] == expected


def test_replaces_emails_and_preserves_text_without_pii(read, result):
    actual = result(queries.pseudonymized_documents)
    for doc_id, text in read("documents", "doc_id", "text"):
        assert not any(
            word in actual[doc_id].text for word in text.split() if "@" in word
        )
        assert any(map(str.isdigit, text)) or actual[doc_id].text == text


def test_detects_license_notices(read, result):
    actual = result(queries.document_licenses)
    notices = {
        "Released under the MIT License.": "MIT",
        "All rights reserved.": "Rights-Reserved",
    }
    docs = read("documents", "doc_id", "text")
    lines = [(doc_id, line) for doc_id, text in docs for line in text.split("\n")]
    expected = [(doc_id, notices[line]) for doc_id, line in lines if line in notices]
    assert expected and all(
        license_id in actual[doc_id].licenses for doc_id, license_id in expected
    )
