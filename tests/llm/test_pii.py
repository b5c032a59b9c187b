"""Tests for PII detection and pseudonymization. All names, addresses, numbers and secrets are synthetic."""

import ipaddress
import re
from collections import Counter
from random import Random

import pyarrow.compute as pc
import pytest

from deskmill.llm.entities import (
    PREFILTER_PATTERN,
    find_mentions,
    iban_remainder,
    luhn_remainder,
)
from deskmill.llm.names import GIVEN_NAMES, script_of, infer_surname_gender
from deskmill.llm.pii import assign_surrogates, pseudonymize
from deskmill.llm.surrogates import generate_surrogate, apply_original_format
from deskmill.runtime import create_local_df
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text

KEY = b"made-up key"
EXAMPLES = [
    ("email", "write to {}.", "Jo.Doe+7@mail.example.com"),
    ("email", "<{}>", "иван@пример.рф"),
    ("phone", "call +1 {} now", "(017) 555-0113"),
    ("phone", "{}", "202.555.0147"),
    ("phone", "+44 {}", "20 7946 0958"),
    ("card", "{}!!", "4111 1111 1111 1111"),
    ("card", "no. {}.", "9000426309966101"),
    ("national_id", "{}", "000-12-3456"),
    ("iban", "to {} today", "DE89 3704 0044 0532 0130 00"),
    ("ipv4", "from {}.", "192.0.2.17"),
    ("ipv6", "at {}", "2001:db8::8a2e:7334"),
    ("mac", "device {} joined", "00:00:5E:00:53:AF"),
    ("address", "lives at {}, upstairs", "221B Quill Hollow Lane"),
    ("address", "wohnt in der {}.", "Braskenstraße 12a"),
    ("address", "am {} links", "Ada-Brask-Platz 3"),
    ("address", "au {} à midi", "8, rue de l'Éperlan"),
    ("address", "en {}.", "Calle de la Quilla, 14"),
    ("address", "адрес: {}", "ул. Перьевая, д. 5"),
    ("secret", 'token = "{}"', "04dbebab91ab85687d33eeaaf9ac699e"),
    ("secret", "PASSWORD: {}", "Hunter2Hunter2"),
]


def shape(text):
    return re.sub(r"[^\W_]", "x", text)


def replaced(row):
    return [row.text[start:end] for start, end, _ in row.pii]


@pytest.mark.parametrize(("kind", "context", "written"), EXAMPLES)
def test_detects_entity_and_surrogate_preserves_kind_and_format(kind, context, written):
    text = context.format(written)
    [mention] = find_mentions(text)
    assert (mention.kind, text[mention.start : mention.end]) == (kind, written)
    assert pc.match_substring_regex(text, PREFILTER_PATTERN).as_py()
    surrogate = apply_original_format(
        kind, written, generate_surrogate(KEY, kind, mention.value, 0)
    )
    assert surrogate != written and shape(surrogate) == shape(written)
    assert [match.kind for match in find_mentions(context.format(surrogate))] == [kind]
    assert generate_surrogate(
        b"another key", kind, mention.value, 0
    ) != generate_surrogate(KEY, kind, mention.value, 0)


def test_surrogates_pass_checksum_and_format_validation():
    for attempt in range(20):
        assert (
            luhn_remainder(generate_surrogate(KEY, "card", "4111111111111111", attempt))
            == 0
        )
        assert (
            iban_remainder(
                generate_surrogate(KEY, "iban", "DE89370400440532013000", attempt)
            )
            == 1
        )
        assert ipaddress.ip_address(
            generate_surrogate(KEY, "ipv4", "192.0.2.17", attempt)
        )


def test_no_false_positives_on_ordinary_text():
    numbers = (
        "Version 2.0 of 2024-01-31, 12:30:45, pi 3.1415926535897932, v1.2.3.4.5, a::b."
    )
    words = "Paul went. The secret ingredient is a token of love in New York."
    streets = "Wall Street fell by 3 points. Der Ausweg 2020 was 5 long Road trips."
    assert find_mentions(f"{numbers} {words} {streets}") == []


@pytest.mark.parametrize(
    ("text", "names"),
    [
        ("My name is Zorla Brask. Ask for Brask.", ["Zorla", "Brask", "Brask"]),
        ("Меня зовут Зорла, привет", ["Зорла"]),
        ("Ask Zorla Brask <z.brask@example.com> or Quill Hollow", ["Zorla", "Brask"]),
        ("my name is not important", []),
    ],
)
def test_detects_unlisted_names_from_context(text, names):
    actual = [
        text[start:end]
        for start, end, kind, _ in find_mentions(text)
        if kind != "email"
    ]
    assert actual == names
    assert pc.match_substring_regex(text, PREFILTER_PATTERN).as_py() == bool(names)


def test_name_surrogates_preserve_gender_script_and_coreference(spark):
    rows = [
        (1, "Mrs. Mary Quill met John Brask. QUILL waved, and Mary left."),
        (2, "Dr. Quill wrote to Анна Петрова, Иван Петров and Νίκος Ζαφειρίου."),
    ]
    doc1_names, doc2_names = map(
        replaced, sorted(pseudonymize(make_documents_df(spark, rows), KEY).collect())
    )
    mary, quill, john, brask, quill_upper, mary_again = doc1_names
    assert (quill_upper, mary_again, doc2_names[0]) == (quill.upper(), mary, quill)
    assert len({mary, quill, john, brask, "Mary", "Quill", "John", "Brask"}) == 8
    genders = [GIVEN_NAMES[name] for name in (mary, john, *doc2_names[1::2])]
    assert genders == ["female", "male", "female", "male", "male"]
    assert [script_of(name[0]) for name in doc2_names[1:]] == ["CYRILLIC"] * 4 + [
        "GREEK"
    ] * 2
    assert (
        infer_surname_gender(doc2_names[2]),
        infer_surname_gender(doc2_names[4]),
    ) == ("female", "male")


def test_surrogates_are_consistent_across_formats_and_documents(spark):
    rng = Random(1)
    contact_row = (2, "JO@EXAMPLE.COM, 202-555-0147")
    rows = [
        (1, f"{generate_text(rng, 40_000)} jo@example.com (202) 555-0147"),
        contact_row,
        contact_row,
    ]
    rows += [(None, contact_row[1]), *make_edge_case_rows(rng)]
    docs_df = make_documents_df(spark, rows)
    result_df = pseudonymize(docs_df, KEY)
    actual = result_df.collect()
    assert set(result_df.columns) == set(docs_df.columns) and {
        row.doc for row in actual
    } == {"extra"}
    assert Counter((row.doc_id, row.text) for row in actual if not row.pii) == Counter(
        rows[4:]
    )
    email, phone = next(replaced(row) for row in actual if row.doc_id == 1)
    expected = f"{email.upper()}, {phone[1:4]}-{phone[6:]}"
    assert [row.text for row in actual if row.pii and row.doc_id != 1] == [expected] * 3
    assert email != "jo@example.com" and phone != "(202) 555-0147"


def test_surrogates_avoid_collisions_in_small_value_space(spark):
    values = [f"{letter}@-.io" for letter in "abcdefghijklmnop"]
    rows = [("email", value) for value in values * 2]
    entities_df = create_local_df(spark, rows, "kind string, value string")
    actual = assign_surrogates(entities_df, KEY).collect()
    assert sorted(row.value for row in actual) == values
    assert len({row.surrogate for row in actual} - set(values)) == len(values)


def test_empty_corpus(spark):
    assert pseudonymize(make_documents_df(spark, []), KEY).collect() == []
