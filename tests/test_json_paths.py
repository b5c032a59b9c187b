"""Compare JSON path extraction with a Python reference on synthetic and deliberately malformed records."""

import json
import random

import pytest

from deskmill.functions.json_paths import (
    is_string_at,
    split_path,
    extract_path_value,
    extract_path_values,
)
from tests.builders import make_df, collect_sorted_rows

INVALID_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    '[{"id": 1}]',
    '"text"',
    '{"id": 1',
    '{"id": 1, "owner": {"name": "x"}',
    '{"id": 1} tail',
    '{"id": 1}{"id": 2}',
    '{"id": 1},{"id": 2}',
    '{"id": 1}]}',
    '{"id":7,"name":"x"},null]}',
    '{"id": 1},null]',
    "{'id': 1}",
    '{"id": NaN}',
    '{"id": 1,}',
]
EDGE_CASE_PAYLOADS = [
    "{}",
    ' {"id": 7} ',
    '{"ID": 1, "Id": 2}',
    '{"Id": 2, "ID": 1, "id": null}',
    '{"owner": {"Name": "first", "NAME": "second"}}',
    '{"owner": "{\\"name\\": \\"only text\\"}"}',
    '{"owner": "", "id": 3}',
    '{"ID": 4, "other": {"twice": 1, "twice": 2}}',
    '{"owner": [{"name": "listed"}]}',
    '{"owner": null, "OWNER": {"name": "hidden"}}',
    '{"\\u0049D": "escaped key"}',
    '{"id": 2.0, "it\'s": {"`": "\\u00e9 \\" \\\\"}}',
]


def random_value(rng, depth):
    if depth and rng.random() < 0.6:
        keys = [
            "id",
            "Id",
            "ID",
            "owner",
            "Owner",
            "name",
            "NAME",
            "Name",
            "site",
            "other",
        ]
        return {key: random_value(rng, depth - 1) for key in rng.sample(keys, 4)}
    return rng.choice([None, "", " x ", "é", 42, -1.5, True, [], [1, "a"]])


def reject(constant):
    raise ValueError(constant)


def parse(payload):
    try:
        record = json.loads(payload, parse_constant=reject)
    except (TypeError, ValueError):
        return None
    return record if isinstance(record, dict) else None


def resolve_path(node, path, ignore_case=True):
    for segment in path:
        keys = list(node) if isinstance(node, dict) else []
        matching_keys = [
            key for key in keys if ignore_case and key.lower() == segment.lower()
        ]
        node = (
            node[segment]
            if segment in keys
            else node[matching_keys[0]] if matching_keys else None
        )
    return node


def to_json_text(value):
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


@pytest.fixture(scope="module")
def records(spark):
    rng = random.Random(1)
    payloads = (
        INVALID_PAYLOADS
        + EDGE_CASE_PAYLOADS
        + [json.dumps(random_value(rng, 3)) for _ in range(600)]
    )
    return make_df(
        spark, "payload string", [{"payload": payload} for payload in payloads]
    )


@pytest.mark.parametrize("ignore_case", [True, False])
@pytest.mark.parametrize(
    "paths",
    [
        ["id", "owner__name", "owner.site.id", "it's.`"],
        ["owner", "owner__name"],
        ["id", "ID", "Owner__name", "owner__NAME"],
    ],
)
def test_extracted_values_match_python_reference(records, paths, ignore_case):
    parsed_paths = [split_path(path) for path in paths]
    case_sensitive_indices = [] if ignore_case else range(len(parsed_paths))
    result_df = records.select(
        "payload",
        extract_path_values("payload", [parsed_paths], exact=case_sensitive_indices),
    )
    for payload, actual in result_df.collect():
        record = parse(payload)
        expected = [
            to_json_text(resolve_path(record, path, ignore_case))
            for path in parsed_paths
        ]
        assert actual == (None if record is None else expected), payload


def test_distinguishes_strings_from_other_json_types(records):
    path = ("owner", "name")
    for payload, is_string in records.select(
        "payload", is_string_at("payload", [path])
    ).collect():
        assert bool(is_string) == isinstance(
            resolve_path(parse(payload), path), str
        ), payload


def test_returns_default_for_missing_value(spark):
    df = make_df(spark, "payload string", [{"payload": '{"a": {"b": ""}}'}])
    result_df = df.select(
        extract_path_value("payload", "a.b", "?"),
        extract_path_value("payload", "a.c", "?"),
    )
    assert result_df.first() == ("", "?")


def test_preserves_original_number_formatting(spark):
    literals = [
        "12345678.5",
        "1.50",
        "0.00001",
        "1e3",
        "-2.5E-2",
        "7",
        "12345678901234567890",
    ]
    payloads = [
        f'{{"note": "a \\" 1.0", "n": [-1, 2.0], "ID": {number}}}'
        for number in literals
    ]
    df = make_df(
        spark, "payload string", [{"payload": payload} for payload in payloads]
    )
    assert collect_sorted_rows(
        df.select(extract_path_value("payload", "id"))
    ) == sorted(zip(literals))
