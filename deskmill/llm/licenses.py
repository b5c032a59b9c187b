"""Detect licenses by matching digests of canonicalized text.

The *canonical form* of a text normalizes away everything without legal meaning: case, whitespace,
punctuation, list numbers, copyright lines and spelling variants. A known text must match in full,
so a license with an added, removed or reworded clause is not mistaken for the original.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator, Mapping, Sequence
from hashlib import sha256
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.llm.arrays import bounded_batches
from deskmill.llm.columns import document_key, text_or_empty
from deskmill.llm.license_digests import LONG_LICENSES, KnownDigest
from deskmill.llm.license_texts import known_texts
from deskmill.llm.scratch import save
from deskmill.runtime import create_local_df

# Maps each spelling variant to its canonical spelling.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authoris": "authoriz",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "https:": "http:",
    "judgement": "judgment",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
}
PREFIX_BYTES = 8
# Every task holds all known digest records in memory, at under 100 bytes each.
MAX_KNOWN_TEXTS = 1_000_000
BATCH_BYTES = 4 << 20

_COPYRIGHT_LINE = re.compile(
    r"\n[^\w\n]{0,16}"
    r"(?:(?:copyright|\(c\))[ :]*(?:\d{4}|[<\[]y)|copyright *\(c\)|(?:copyright *)?©)"
    r".*(?:\n[^\w\n]*all rights reserved[^\w\n]*$)?",
    re.MULTILINE,
)
# The trailing space distinguishes a list number from a version such as 2.0 at the start of a line.
_LIST_NUMBER = re.compile(r"\n[^\w\n]{0,16}(?:\d{1,2}[.)]|[a-z]\))(?= )")
_NON_ASCII_PUNCTUATION = re.compile(r"[^\x00-\x7F\w]")
_ASCII_PUNCTUATION = bytes(
    code for code in range(128) if not chr(code).isalnum() and code != 10
)

_CANDIDATE_TYPE = pa.struct(
    {
        "digest": pa.binary(),
        "first_line": pa.int32(),
        "last_line": pa.int32(),
        "whole": pa.bool_(),
    }
)


def builtin_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in texts from `license_texts` as a DataFrame of `license` and `text`."""
    return create_local_df(spark, known_texts(), "license string, text string")


def read_license_files(spark: SparkSession, path: str) -> DataFrame:
    """Read `license` and `text` from a directory of text files, each named after its license."""
    license_name = F.regexp_replace("_metadata.file_name", r"\.(txt|md)$", "").alias(
        "license"
    )
    return spark.read.text(path, wholetext=True).select(
        license_name, F.col("value").alias("text")
    )


def canonical_lines(text: str) -> list[bytes]:
    """Return the canonical form of `text`, split at the original line boundaries."""
    text = "\n" + unicodedata.normalize("NFKC", text).casefold()
    text = _COPYRIGHT_LINE.sub(lambda match: "\n" * match[0].count("\n"), text)
    text = _LIST_NUMBER.sub("\n", text)
    for variant, standard in EQUIVALENT_SPELLINGS.items():
        text = text.replace(variant, standard)
    if not text.isascii():
        text = _NON_ASCII_PUNCTUATION.sub("", text)
    return text.encode().translate(None, _ASCII_PUNCTUATION).split(b"\n")[1:]


def compute_license_digest(license: str, text: str) -> KnownDigest:
    """Compute the canonical SHA-256, prefix and length that a scan needs to match a text."""
    canonical = b"".join(canonical_lines(text))
    return KnownDigest(
        license, sha256(canonical).digest(), canonical[:PREFIX_BYTES], len(canonical)
    )


def scan_licenses(
    docs: DataFrame,
    licenses_df: DataFrame,
    known_digests: Sequence[KnownDigest] = LONG_LICENSES,
) -> DataFrame:
    """Join documents to `licenses_df` (`license`, `text`) on the SHA-256 of their canonical forms.

    `known_digests` adds precomputed digests of other texts, by default the common long licenses.

    The lookup covers the whole document and every line span with the prefix and length of a known
    text, so it finds license files as well as embedded headers and notices. A document that matches
    in full reports only that license, even if it quotes a sample header.

    Returns one row per distinct document with `doc_id`, `canonical_sha256`, `licenses` (distinct,
    sorted), `matches` with zero-based `first_line` and `last_line`, and `is_license_text`, which is
    true if the entire document is a known text. Null text is treated as empty. Known texts with a
    null name or an empty canonical form are ignored; a text with several names reports all of them.
    """
    digests_df = _known_digests(licenses_df)
    precomputed_df = create_local_df(
        docs.sparkSession, known_digests, digests_df.schema.toDDL()
    )
    digests_df = save(digests_df.union(precomputed_df))
    if digests_df.count() > MAX_KNOWN_TEXTS:
        raise ValueError(f"at most {MAX_KNOWN_TEXTS} texts can be known")
    prefix_rows = digests_df.groupBy("opening").agg(F.collect_set("length")).collect()
    lengths_by_prefix = {bytes(prefix): lengths for prefix, lengths in prefix_rows}

    def hash_candidate_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, "text", BATCH_BYTES):
            spans = [
                list(_find_candidates(text, lengths_by_prefix))
                for text in batch["text"].to_pylist()
            ]
            yield batch.select(["doc"]).append_column(
                "runs", pa.array(spans, pa.list_(_CANDIDATE_TYPE))
            )

    schema = """doc struct<doc_id:long,text_hash:long>,
        runs array<struct<digest:binary,first_line:int,last_line:int,whole:boolean>>"""
    is_known = F.col("license").isNotNull()
    match = F.when(is_known, F.struct("first_line", "last_line", "license"))
    is_license_text = F.max(is_known & F.col("whole"))
    full_text_matches = F.collect_set(F.when(F.col("whole"), match))
    matches = F.when(is_license_text, full_text_matches).otherwise(F.collect_set(match))
    return (
        docs.select(document_key().alias("doc"), text_or_empty().alias("text"))
        .mapInArrow(hash_candidate_spans, schema)
        .select("doc", F.inline("runs"))
        .join(F.broadcast(digests_df.select("digest", "license")), "digest", "left")
        .groupBy("doc")
        .agg(
            F.collect_set(F.when(F.col("whole"), F.col("digest")))[0].alias("digest"),
            F.sort_array(matches).alias("matches"),
            is_license_text.alias("is_license_text"),
        )
        .select(
            "doc.doc_id",
            F.lower(F.hex("digest")).alias("canonical_sha256"),
            F.sort_array(F.array_distinct("matches.license")).alias("licenses"),
            "matches",
            "is_license_text",
        )
    )


def _known_digests(licenses_df: DataFrame) -> DataFrame:
    @F.arrow_udf("binary")
    def canonicalize(texts: pa.Array) -> pa.Array:
        canonical_texts = (
            b"".join(canonical_lines(text)) for text in texts.to_pylist()
        )
        return pa.array(canonical_texts, pa.binary())

    canonical = canonicalize(text_or_empty())
    digests_df = licenses_df.filter(F.col("license").isNotNull()).select(
        "license",
        F.unhex(F.sha2(canonical, 256)).alias("digest"),
        F.substring(canonical, 1, PREFIX_BYTES).alias("opening"),
        F.length(canonical).alias("length"),
    )
    return digests_df.filter(F.col("length") > 0)


def _find_candidates(
    text: str, lengths_by_prefix: Mapping[bytes, Sequence[int]]
) -> Iterator[tuple[bytes, int, int, bool]]:
    """Yield candidates: the whole text and each line span with a known text's prefix and length."""
    lines = canonical_lines(text)
    canonical = b"".join(lines)
    nonempty_indices = [index for index, line in enumerate(lines) if line]
    end_offsets = list(accumulate(len(lines[index]) for index in nonempty_indices))
    line_by_end_offset = dict(zip(end_offsets, nonempty_indices, strict=True))
    yield sha256(canonical).digest(), min(nonempty_indices, default=0), max(
        nonempty_indices, default=0
    ), True
    for first_line, start in zip(nonempty_indices, [0, *end_offsets]):
        for length in lengths_by_prefix.get(
            canonical[start : start + PREFIX_BYTES], ()
        ):
            if (last_line := line_by_end_offset.get(start + length)) is not None:
                yield sha256(
                    canonical[start : start + length]
                ).digest(), first_line, last_line, False
