import json

from deskmill.operators.flatten import flatten_columns, flatten_json
from tests.builders import make_df, collect_sorted_rows


def test_flattens_json_to_arbitrary_depth(spark):
    nested = "bottom"
    for _ in range(40):
        nested = {"d": nested}
    list_value = [1, 2.5, {"b": None, "a": "é"}, []]
    record = {
        "deep": nested,
        "Mixed": {"n": 1.5, "digits": "12", "ok": False, "none": None, "hollow": {}},
        "text": '{"not": "entered"}',
        "listed": list_value,
        "nothing": [],
    }
    payloads = [json.dumps(record), "{}", "[1]", '{"cut": ', None]
    df = make_df(
        spark, "payload string", [{"payload": payload} for payload in payloads]
    )
    leaves = {
        path: rest
        for path, *rest in collect_sorted_rows(flatten_json(df, "payload", keep=[]))
    }

    *list_metadata, list_json = leaves.pop("listed")
    assert (
        list_metadata == ["list", None, None, 4] and json.loads(list_json) == list_value
    )
    assert leaves == {
        "deep" + "__d" * 40: ["string", "bottom", None, None, None],
        "Mixed__n": ["number", None, 1.5, None, None],
        "Mixed__digits": ["string", "12", None, None, None],
        "Mixed__ok": ["boolean", "false", None, None, None],
        "Mixed__none": ["null", None, None, None, None],
        "text": ["string", '{"not": "entered"}', None, None, None],
        "nothing": ["null", None, None, None, None],
    }


def test_flattens_structs_to_columns_and_serializes_arrays_as_json(spark):
    schema = "a struct<b: struct<c: int>, tags: array<string>>"
    input_rows = [{"a": {"b": {"c": 1}, "tags": ["x", None]}}, {"a": {"tags": []}}, {}]
    flattened_df = flatten_columns(make_df(spark, schema, input_rows))
    assert flattened_df.columns == ["a__b__c", "a__tags"]
    assert collect_sorted_rows(flattened_df) == [
        (None, None),
        (None, None),
        (1, '["x",null]'),
    ]
