from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from deskmill.field_types import FieldType, infer_type
from deskmill.functions.conversions import SourceValue, convert, normalize_datetime
from deskmill.functions.formats import display_number
from deskmill.functions.hashing import record_hash
from tests.builders import make_df, june


def utc(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


CASES = {
    "timestamp": [
        ("2025-03-09", utc(2025, 3, 9)),
        ("2025-03-09 02:30:00", utc(2025, 3, 9, 2, 30)),
        ("2025-03-09T02:30:00.25Z", utc(2025, 3, 9, 2, 30, 0, 250_000)),
        ("2025-03-09T02:30:00-05:00", utc(2025, 3, 9, 7, 30)),
        ("03/04/2025 23:59:59", utc(2025, 3, 4, 23, 59, 59)),
        *[
            (text, None)
            for text in ("2025-02-30", " 2025-03-09", "2025-03-09\n", "2025-3-9")
        ],
        *[
            (text, None)
            for text in ("2025-03-09T24:00:00", "13/04/2025 00:00:00", "now", "", 5)
        ],
        ("2025-03-09T02:30:00.1234567Z", None),
        ("0000-00-00 00:00:00", None),
    ],
    "date": [
        *[
            (text, date(2020, 3, 4))
            for text in ("2020-3-4", " 03/04/2020 ", "2020/03/4")
        ],
        ("4-3-2020", date(2020, 3, 4)),
        ("13/04/2020", date(2020, 4, 13)),
        ("2020-03-04T23:30:00.5-05:00", date(2020, 3, 4)),
        (1_583_366_399, date(2020, 3, 4)),
        (1_583_366_399_999, date(2020, 3, 4)),
        *[
            (value, None)
            for value in ("1583366399", 0, -1, 999_999_999, 2_147_483_648, "nan")
        ],
        *[
            (text, None)
            for text in ("1899-12-31", "2101-01-01", "31/02/2020", "0000-00-00")
        ],
        ("2020-03-04T25:00:00", None),
    ],
    "double": [
        (" 1.5 ", 1.5),
        ("-.5", -0.5),
        (1e21, 1e21),
        *[
            (value, None)
            for value in ("1,5", "2h", "1d", "NaN", "Infinity", "1e999", "", True)
        ],
    ],
    "bigint": [
        ("3.9", 3),
        ("-3.9", -3),
        (2**53 + 1, 2**53 + 1),
        ("1e30", None),
        ("", None),
    ],
    "tinyint": [("127", 127), ("128", None)],
    "boolean": [
        *[(value, False) for value in (False, 0, 0.0, "", "FALSE", "0", "No", "off")],
        *[(value, True) for value in (True, 2, "yes", "maybe", " no", "0.0")],
        (None, None),
    ],
}


@pytest.mark.parametrize("data_type", CASES)
def test_converts_values_to_target_type(spark, data_type):
    input_rows = [
        {
            "text": None if value is None else str(value),
            "quoted": isinstance(value, str),
        }
        for value, _ in CASES[data_type]
    ]
    source = SourceValue(F.col("text"), lambda: F.col("quoted"))
    df = make_df(spark, "text string, quoted boolean", input_rows).select(
        convert(source, data_type)
    )
    converted = df.toArrow().column(0).to_pylist()
    for (value, expected), actual in zip(CASES[data_type], converted, strict=True):
        assert actual == expected, value


def test_normalize_datetime_rewrites_known_formats_and_is_idempotent(spark):
    cases = {
        "2025-03-09 02:30:00": "2025-03-09T02:30:00Z",
        "03/09/2025 02:30:00": "2025-03-09T02:30:00Z",
        "1969-12-31T23:59:59.5Z": "1969-12-31T23:59:59.500000Z",
        "2025-03-09T02:30:00.000Z": "2025-03-09T02:30:00Z",
        "2025-03-09": "2025-03-09T00:00:00Z",
        "2025-03-09T02:30:00+02:00": "2025-03-09T02:30:00+02:00",
        "2025-03-09T02:30:00.5": "2025-03-09T02:30:00.5",
        "2025-02-30": "2025-02-30",
        "": None,
    }
    df = make_df(spark, "text string", [{"text": text} for text in cases])
    normalized_df = df.withColumn("once", normalize_datetime(F.col("text")))
    for text, first_pass, second_pass in normalized_df.select(
        "*", normalize_datetime(F.col("once"))
    ).collect():
        assert first_pass == second_pass == cases[text]


def test_record_hashes_match_if_and_only_if_values_match(spark):
    distinct_rows = [
        {},
        {"a": ""},
        {"b": ""},
        {"a": "null"},
        {"a": "x", "b": "y"},
        {"a": "xy"},
        {"a": 'x","b":"y'},
        {"at": june(1)},
        {"at": june(1).replace(microsecond=1)},
        {"size": 0.0},
    ]
    schema = "a string, b string, at timestamp, size double"
    df = make_df(spark, schema, [*distinct_rows, {"size": -0.0}])
    hashes = [row[0] for row in df.select(record_hash(df, df.columns)).collect()]
    assert len(set(hashes)) == len(distinct_rows)
    assert hashes[-1] == hashes[-2]

    extended_df = df.withColumn("added", F.lit(None).cast("string"))
    rehashed_rows = extended_df.select(
        record_hash(extended_df, reversed(extended_df.columns))
    ).collect()
    assert [row[0] for row in rehashed_rows] == hashes


def test_formats_numbers_for_display(spark):
    formatted_columns = [
        display_number(F.lit(1204.5)),
        display_number(F.lit(-0.001)),
        display_number(F.lit(3.0), unit="h"),
        display_number(F.lit(12.5), "percentage"),
        display_number(F.lit(-1204.5), "currency"),
    ]
    assert spark.range(1).select(*formatted_columns).first() == (
        "1,204.5",
        "0",
        "3 h",
        "12.5%",
        "-$1,205",
    )


def test_declared_and_inferred_types():
    assert FieldType.parse("Nullable(UInt32)") == ("UInt32", True, None)
    assert FieldType.parse("Bool DEFAULT true") == ("Bool", False, "true")
    assert not FieldType.parse("string").is_known
    names = [
        "revenue_id",
        "lead_flag",
        "due_date",
        "idle_hours",
        "seat_count",
        "amount_due",
        "fax",
    ]
    expected_types = [
        "string",
        "boolean",
        "timestamp",
        "double",
        "bigint",
        "double",
        "string",
    ]
    assert [infer_type(name) for name in names] == expected_types
