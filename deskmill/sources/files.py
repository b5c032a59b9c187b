"""Read standalone Parquet and JSON files and report the unreadable ones.

Reads are all-or-nothing per file. Files are validated with DataFrame operations, so the file list
is never collected into Python.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deskmill.functions.basics import quoted
from deskmill.functions.json_paths import parse_records
from deskmill.runtime import create_local_df, materialize
from deskmill.sources.storage import glob_exists

FILE_ERROR_SCHEMA = "file string, problem string"
FILE_MISSING = "absent"
NO_READABLE_RECORDS = "no readable records"
FILE_CORRUPT = "damaged"

# Matches the file's extension or, if it has none, that of its parent directory.
_PARQUET_PATH_PATTERN = r"(?i)\.parquet(/[^./]*)?$"


class FileReadResult(NamedTuple):
    """Rows from the readable files, plus each skipped `file` and its `problem`."""

    rows: DataFrame
    unreadable: DataFrame


def read_files(
    spark: SparkSession, sources: str | Sequence[str], schema: str
) -> FileReadResult:
    """Read files, directories or globs: `.parquet` as Parquet, others as a JSON object or array."""
    columns = StructType.fromDDL(schema)
    paths, missing_df = _split_missing_paths(
        spark, [sources] if isinstance(sources, str) else sources
    )
    df = create_local_df(spark, [], schema)
    unreadable_df = missing_df
    if paths:
        is_parquet = _file_path_column().rlike(_PARQUET_PATH_PATTERN)
        for result in (
            _read_parquet(
                spark, paths, columns, is_parquet, {"recursiveFileLookup": "true"}
            ),
            _read_json(spark, paths, columns, ~is_parquet),
        ):
            df = df.union(result.rows)
            unreadable_df = unreadable_df.union(result.unreadable)
    return FileReadResult(df, unreadable_df)


def read_parquet_files(
    spark: SparkSession, sources: Sequence[str], columns: StructType, **options: str
) -> FileReadResult:
    """Like `read_files`, but read every file as Parquet regardless of its extension."""
    paths, missing_df = _split_missing_paths(spark, sources)
    if not paths:
        return FileReadResult(
            create_local_df(spark, [], columns.toNullable().toDDL()), missing_df
        )
    df, unreadable_df = _read_parquet(spark, paths, columns, F.lit(True), options)
    return FileReadResult(df, unreadable_df.union(missing_df))


def read_parquet_in_place(
    spark: SparkSession, sources: Sequence[str], columns: StructType, **options: str
) -> FileReadResult:
    """Like `read_parquet_files`, but for immutable files: skip the copy if all are readable.

    A file that is corrupted after this check fails the job that reads it.
    """
    paths, missing_df = _split_missing_paths(spark, sources)
    if paths:
        scan = spark.read.load(
            paths, "parquet", columns, **options, **_ignore_bad_files_options(True)
        )
        # Materializing a count of every column forces Spark to decode all values.
        value_counts = F.array(
            *[F.count(quoted(name)) for name in columns.names]
        ).alias("values")
        decoded_counts = scan.groupBy(_file_path_column().alias("_file")).agg(
            F.count("*").alias("decoded"), value_counts
        )
        if not _find_unreadable_files(
            paths, scan, F.lit(True), materialize(decoded_counts)
        ).count():
            df = spark.read.load(
                paths, "parquet", columns, **options, **_ignore_bad_files_options(False)
            )
            return FileReadResult(df.select(*map(quoted, columns.names)), missing_df)
    return read_parquet_files(spark, sources, columns, **options)


def _split_missing_paths(
    spark: SparkSession, sources: Sequence[str]
) -> tuple[list[str], DataFrame]:
    path_exists = {source: glob_exists(spark, source) for source in sources}
    missing = [
        (source, FILE_MISSING) for source, exists in path_exists.items() if not exists
    ]
    return list(filter(path_exists.get, path_exists)), create_local_df(
        spark, missing, FILE_ERROR_SCHEMA
    )


def _file_path_column() -> Column:
    """Return the file path column. Filters on it prune the listing, so other files aren't opened."""
    return F.col("_metadata.file_path")


def _ignore_bad_files_options(ignore: bool) -> dict[str, bool]:
    return {"ignoreCorruptFiles": ignore, "ignoreMissingFiles": ignore}


def _read_parquet(
    spark: SparkSession,
    paths: list[str],
    columns: StructType,
    chosen: Column,
    options: dict,
) -> FileReadResult:
    lenient_reader = spark.read.options(**options, **_ignore_bad_files_options(True))
    scan = lenient_reader.load(paths, "parquet", columns).filter(chosen)
    decoded_df = materialize(
        scan.select(*map(quoted, columns.names), _file_path_column().alias("_file"))
    )
    decoded_counts = decoded_df.select("_file", F.lit(1).alias("decoded"))
    unreadable_df = materialize(
        _find_unreadable_files(paths, scan, chosen, decoded_counts)
    )
    valid_df = decoded_df.join(unreadable_df, "_file", "left_anti").drop("_file")
    return FileReadResult(valid_df, unreadable_df.toDF("file", "problem"))


def _find_unreadable_files(
    paths: list[str], scan: DataFrame, chosen: Column, decoded_counts: DataFrame
) -> DataFrame:
    """Find corrupt or empty files by comparing decoded row counts with the Parquet footer's.

    With `ignoreCorruptFiles`, Spark silently skips the remaining rows of a corrupt file.
    """
    spark = scan.sparkSession
    file_path = _file_path_column().alias("_file")
    listed_files = spark.read.load(
        paths, "binaryFile", recursiveFileLookup=True
    ).filter(chosen)
    row_counts = (
        listed_files.select(
            file_path, F.lit(0).alias("promised"), F.lit(0).alias("decoded")
        )
        .union(scan.select(file_path, F.lit(1), F.lit(0)))
        .union(decoded_counts.select("_file", F.lit(0), "decoded"))
    )
    problem = F.when(F.sum("decoded") != F.sum("promised"), FILE_CORRUPT)
    problem = problem.when(F.sum("promised") == 0, NO_READABLE_RECORDS).alias("problem")
    return row_counts.groupBy("_file").agg(problem).filter("problem IS NOT NULL")


def _read_json(
    spark: SparkSession, paths: list[str], columns: StructType, chosen: Column
) -> FileReadResult:
    text_df = spark.read.text(paths, wholetext=True, recursiveFileLookup=True).filter(
        chosen
    )
    records = parse_records("value", columns).alias("records")
    parsed_df = materialize(text_df.select(_file_path_column().alias("file"), records))
    unreadable_df = parsed_df.filter("records IS NULL").select(
        "file", F.lit(FILE_CORRUPT).alias("problem")
    )
    return FileReadResult(parsed_df.select(F.inline("records")), unreadable_df)
