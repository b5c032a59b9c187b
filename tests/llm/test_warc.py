import base64
import gzip
import hashlib
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from deskmill.llm import warc
from deskmill.llm.archive import Archive
from deskmill.llm.queries import archived_pages
from deskmill.runtime import create_local_df
from tests.llm.corpora import with_conflicting_columns

FETCH_TIME = "2025-01-02T03:04:05Z"
# Synthetic pages. Page 4 imitates WARC syntax in its URL and in its text.
PAGES = [
    (10, "http://example.org/b", "<p>é</p>"),
    (9, "http://example.org/a", "<p>é</p>"),
    (9, "http://example.org/a", "<p>é</p>"),
    (None, "http://example.org/c", "<p>é</p>"),
    (2, None, None),
    (3, "", ""),
    (
        4,
        "http://example.org/ x\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\0",
    ),
    (5, "http://example.org/long", "long " * 1_000_000),
]


def make_pages_df(spark, rows=PAGES):
    df = create_local_df(spark, rows, "page_id long, url string, html string")
    return with_conflicting_columns(df).repartition(2)


def count_record_contents(records):
    return Counter((row.header, row.payload) for row in records.collect())


def test_files_are_standard_gzip_and_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "_MEMBER_BYTES", 1_000_000)
    records = warc.build_response_records(make_pages_df(spark), FETCH_TIME)
    warc.write_warc(records, str(tmp_path / "out"), records_per_file=3)
    assert count_record_contents(
        warc.read_warc(spark, str(tmp_path / "out"))
    ) == count_record_contents(records)

    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("out/*.warc.gz")
    )
    assert (
        b"\r\nWARC-Target-URI: http://example.org/%20x%0D%0AWARC-Type:%20revisit\r\n"
        in decompressed
    )
    assert (
        "Content-Length: 87\r\n\r\nHTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        "Content-Length: 9\r\n\r\n<p>é</p>\r\n\r\n"
    ).encode() in decompressed
    assert Counter(warc.parse_records(decompressed)) == count_record_contents(records)


def test_archive_deduplicates_payloads_and_restores_external_records(spark, tmp_path):
    header = (
        b"WARC/1.0\r\nwarc-type:  resource\r\nX-Odd: %b\r\ncontent-length: 3\r\n\r\n"
    )
    record_template = header + b"\xff\0\1\r\n\r\n"
    original = (
        record_template % b"\xe9" + record_template % b"b" + record_template % b"b"
    )
    (tmp_path / "in.warc").write_bytes(original)
    Archive.create(
        warc.read_warc(spark, str(tmp_path / "in.warc")), str(tmp_path / "store")
    )
    archive = Archive.open(spark, str(tmp_path / "store"))
    assert archive.payloads.count() == 1
    restored = sorted(archive.records().collect())
    assert (
        b"".join(row.header + row.payload + b"\r\n\r\n" for row in restored) == original
    )
    assert count_record_contents(
        archive.deduplicated_records()
    ) == count_record_contents(archive.records())

    altered_payloads = archive.payloads.withColumn("payload", F.lit(b"x"))
    for payloads in (archive.payloads.limit(0), altered_payloads):
        with pytest.raises(PySparkException, match="lost or altered payload"):
            Archive(archive.headers, payloads).records().collect()


def test_extending_archive_adds_only_new_payloads(spark, tmp_path):
    first_crawl = warc.build_response_records(
        make_pages_df(spark, PAGES[:2]), FETCH_TIME
    )
    second_crawl = warc.build_response_records(
        make_pages_df(spark, PAGES[2:7]), "2025-02-03T04:05:06Z"
    )
    Archive.create(first_crawl, str(tmp_path))
    archive = Archive.extend(second_crawl, str(tmp_path))
    assert archive.payloads.count() == 3
    assert count_record_contents(archive.records()) == count_record_contents(
        first_crawl
    ) + count_record_contents(second_crawl)


def test_payloads_below_min_bytes_do_not_become_revisit_records(spark, tmp_path):
    archive = Archive.create(
        warc.build_response_records(make_pages_df(spark), FETCH_TIME), str(tmp_path)
    )
    records = archive.deduplicated_records(min_bytes=9)
    revisits = records.filter(
        warc.get_header_field(records.header, "WARC-Type") == "revisit"
    ).collect()
    assert {(row.position, row.payload) for row in revisits} == {(10, b""), (None, b"")}


@pytest.mark.parametrize("rows", [PAGES, []])
def test_first_page_per_payload_is_the_response_record(spark, tmp_path, rows):
    make_pages_df(spark, rows).write.parquet(str(tmp_path / "pages.parquet"))

    def build_expected_row(page_id, _, html):
        payload = (html or "").encode()
        original_id = {10: 9, None: 9, 3: 2}.get(page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        return (
            page_id,
            len(payload),
            digest,
            "revisit" if original_id else "response",
            original_id,
        )

    actual = archived_pages(spark, str(tmp_path)).collect()
    assert Counter(map(tuple, actual)) == Counter(
        build_expected_row(*row) for row in rows
    )


# Deliberately corrupt files.
@pytest.mark.parametrize(
    "content", [b"junk", b"WARC/1.1\r\nContent-Length: 9\r\n\r\nab\r\n\r\n"]
)
def test_corrupt_file_error_includes_file_name(spark, tmp_path, content):
    (tmp_path / "damaged.warc").write_bytes(content)
    with pytest.raises(PySparkException, match="damaged.warc is no sound WARC file"):
        warc.read_warc(spark, str(tmp_path)).collect()


def test_corruption_can_be_reported_alongside_valid_records(spark, tmp_path):
    member = gzip.compress(b"WARC/1.1\r\nContent-Length: 2\r\n\r\nab\r\n\r\n")
    # The first two files are deliberately corrupt.
    files = {"a.warc.gz": member + member[:20], "b.warc": b"junk", "c.warc.gz": member}
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    records = sorted(warc.read_warc(spark, str(tmp_path), report_damage=True).collect())
    assert [
        (row.position.number, row.payload, bool(row.damage)) for row in records
    ] == [
        (0, b"ab", False),
        (1, None, True),
        (0, None, True),
        (0, b"ab", False),
    ]
