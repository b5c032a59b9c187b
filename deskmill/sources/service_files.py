"""Read the raw files that services deliver to `<tenant>/raw/<service>/<table>/` under one root.

There are many small files and their schemas may differ. Each is therefore decoded independently
within a task into JSON string records, so a corrupt file does not affect the others.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from datetime import date
from itertools import batched

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.operators.latest import union_all
from deskmill.runtime import create_local_df, materialize
from deskmill.sources.files import FILE_MISSING, FileReadResult
from deskmill.sources.storage import HadoopDirectory, escape_glob, glob_exists

# Maximum number of explicit file paths passed to a single Spark read.
FILES_PER_READ = 10_000

_DECODED_SCHEMA = (
    "file_key string, fetched_at timestamp, payloads array<string>, problem string"
)


def file_key_segment(index: int) -> Column:
    """Return a path segment of `file_key`: 0 is the tenant, 2 the service and 3 the table."""
    return F.get(F.split("file_key", "/"), index)


def read_recent_files(
    spark: SparkSession, root: str, predicate: Column
) -> FileReadResult:
    """Read the files matching a predicate on `file_key` and `fetched_at`, opening no others."""
    pattern = f"{escape_glob(root)}/*/raw/*/*"
    return _to_raw_records(
        _read_and_decode(
            spark, [pattern] if glob_exists(spark, pattern) else [], predicate
        )
    )


def read_files_by_key(root: str, file_keys_df: DataFrame) -> FileReadResult:
    """Read the files with the given `file_key` values, without listing any directory."""
    spark = file_keys_df.sparkSession
    root_dir = HadoopDirectory(file_keys_df.sparkSession, root)
    file_keys_df = materialize(file_keys_df.select("file_key").distinct())
    dfs = [create_local_df(spark, [], _DECODED_SCHEMA)]
    for key_batch in batched(file_keys_df.toLocalIterator(), FILES_PER_READ):
        paths = [
            escape_glob(f"{root}/{key}") for (key,) in key_batch if root_dir.has(key)
        ]
        dfs.append(_read_and_decode(spark, paths, F.lit(True)))
    decoded_df = union_all(dfs)
    missing_df = file_keys_df.join(decoded_df, "file_key", "left_anti").withColumn(
        "problem", F.lit(FILE_MISSING)
    )
    return _to_raw_records(union_all([decoded_df, missing_df]))


def _to_raw_records(decoded_df: DataFrame) -> FileReadResult:
    """Explode decoded files into raw records, with the path's `table_name` instead of `endpoint`."""
    records_df = decoded_df.select(
        "file_key", "fetched_at", F.posexplode("payloads")
    ).select(
        # The sequence number is a per-file hash plus the record's position within the file.
        (F.shiftright(F.xxhash64("file_key", "fetched_at"), 1) + F.col("pos")).alias(
            "record_seq"
        ),
        file_key_segment(0).alias("tenant_id"),
        file_key_segment(2).alias("service"),
        file_key_segment(3).alias("table_name"),
        "file_key",
        "fetched_at",
        F.col("col").alias("payload"),
    )
    failed_df = decoded_df.filter("problem IS NOT NULL")
    return FileReadResult(
        records_df, failed_df.select(F.col("file_key").alias("file"), "problem")
    )


def _read_and_decode(
    spark: SparkSession, paths: list[str], predicate: Column
) -> DataFrame:
    def serialize_value(value: object) -> str:
        return value.isoformat() if isinstance(value, date) else str(value)

    def decode_payloads(file_key: str, content: pa.Buffer) -> list[str]:
        if file_key.lower().endswith(".parquet"):
            records = (
                pq.ParquetFile(pa.BufferReader(content))
                .read(use_threads=False)
                .to_pylist()
            )
        else:
            # Preserve a float's original formatting, which matters if it is mapped to a string.
            document = json.loads(
                content.to_pybytes(), parse_float=parse_float_losslessly
            )
            records = document if isinstance(document, list) else [document]
        return [
            json.dumps(replace_non_finite(record), default=serialize_value)
            for record in records
        ]

    def parse_float_losslessly(literal: str) -> float | str:
        return float(literal) if repr(float(literal)) == literal else literal

    def replace_non_finite(value: object) -> object:
        """Replace NaN and infinity, which JSON lacks, with None. Some writers use NaN for null."""
        if isinstance(value, dict):
            return {key: replace_non_finite(item) for key, item in value.items()}
        if isinstance(value, list):
            return list(map(replace_non_finite, value))
        return None if isinstance(value, float) and not math.isfinite(value) else value

    def decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, (file_key, content) in enumerate(
                zip(batch["file_key"], batch["content"])
            ):
                try:
                    payloads, error_message = (
                        decode_payloads(file_key.as_py(), content.as_buffer()),
                        None,
                    )
                except (ValueError, OSError, pa.ArrowException) as error:
                    payloads, error_message = None, str(error)
                yield (
                    batch.slice(row_index, 1)
                    .drop_columns("content")
                    .append_column(
                        "payloads", pa.array([payloads], pa.list_(pa.string()))
                    )
                    .append_column("problem", pa.array([error_message], pa.string()))
                )

    if not paths:
        return create_local_df(spark, [], _DECODED_SCHEMA)
    encoded_key = F.regexp_extract("_metadata.file_path", r"[^/]+(/[^/]+){4}$", 0)
    files_df = spark.read.load(paths, "binaryFile", recursiveFileLookup=True).select(
        F.url_decode(F.replace(encoded_key, F.lit("+"), F.lit("%2B"))).alias(
            "file_key"
        ),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        "content",
    )
    return materialize(
        files_df.filter(predicate).mapInArrow(decode_files, _DECODED_SCHEMA)
    )
