"""A content-addressed store of WARC records.

`payloads` stores each distinct payload once, keyed by its SHA-256 `address`. `headers` stores each
record's verbatim header, its `position`, and the address and size of its payload. Records are
reconstructed by joining the two tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.llm.scratch import save
from deskmill.llm.warc import get_header_field, build_revisit_header
from deskmill.runtime import scratch_scope


def content_address(payload: Column) -> Column:
    return F.unhex(F.sha2(payload, 256))


def _split_headers_and_payloads(records_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split each record into a `headers` row and a `payloads` row."""
    payload = F.coalesce("payload", F.lit(b""))
    address = content_address(payload).alias("address")
    size = F.length(payload).cast("long").alias("payload_bytes")
    headers_df = records_df.select("position", "header", address, size)
    return headers_df, records_df.select(address, payload.alias("payload"))


def _check_hash_collisions(payloads_df: DataFrame) -> None:
    if payloads_df.groupBy("address").count().filter(F.col("count") > 1).count():
        raise ValueError("different payloads have the same address")


@dataclass(frozen=True)
class Archive:
    """A WARC archive stored as a headers table and a payloads table."""

    headers: DataFrame
    payloads: DataFrame

    @classmethod
    def create(cls, records_df: DataFrame, path: str) -> Archive:
        """Write rows of `position`, `header` and `payload` to a new archive directory.

        Null payloads are treated as empty, and duplicate records are preserved. Payloads are
        deduplicated by exact byte equality, and a hash collision raises an error.
        """
        headers_df, payloads_df = _split_headers_and_payloads(records_df)
        payloads_df = save(payloads_df.distinct(), f"{path}/payloads")
        _check_hash_collisions(payloads_df)
        return cls(save(headers_df, f"{path}/headers"), payloads_df)

    @classmethod
    def extend(cls, records_df: DataFrame, path: str) -> Archive:
        """Append the records of a later crawl, storing only payloads with a new address.

        Only the address column of the existing payloads is read. Headers are written last, so a
        call that fails before that write is safe to retry.
        """
        spark = records_df.sparkSession
        headers_df, payloads_df = _split_headers_and_payloads(records_df)
        existing_addresses_df = cls.open(spark, path).payloads.select("address")
        with scratch_scope(spark):
            new_payloads_df = save(
                payloads_df.distinct().join(
                    existing_addresses_df, "address", "left_anti"
                )
            )
            _check_hash_collisions(new_payloads_df)
            new_payloads_df.write.parquet(
                f"{path}/payloads", "append", compression="zstd"
            )
        headers_df.write.parquet(f"{path}/headers", "append", compression="zstd")
        return cls.open(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Archive:
        return cls(
            *(spark.read.parquet(f"{path}/{name}") for name in ("headers", "payloads"))
        )

    def records(self) -> DataFrame:
        """The records exactly as they were stored. A lost or altered payload fails the read."""
        return self._with_payloads(self.headers)

    def deduplicated_records(self, min_bytes: int = 0) -> DataFrame:
        """Return the records for WARC export, with duplicate responses replaced by revisit records.

        Among responses with identical payloads of at least `min_bytes`, the one with the lowest
        position (nulls last) is the original that the revisits refer to. Other records are unchanged.
        """
        header = F.col("header")
        is_response = get_header_field(header, "WARC-Type").eqNullSafe("response")
        is_dedup_candidate = is_response & (F.col("payload_bytes") >= min_bytes)
        sort_key = F.struct(
            F.col("position").isNull().alias("unplaced"), "position", header
        )
        originals_df = save(
            self.headers.filter(is_dedup_candidate)
            .groupBy("address")
            .agg(F.count("*").alias("count"), F.min(sort_key).alias("original"))
            .filter(F.col("count") > 1)
        )
        headers_df = self.headers.join(originals_df, "address", "left")
        is_revisit = (
            F.col("original").isNotNull()
            & (F.col("original") != sort_key)
            & is_dedup_candidate
        )
        revisits_df = headers_df.filter(is_revisit).select(
            "position",
            build_revisit_header(header, F.col("original.header")).alias("header"),
            F.lit(b"").alias("payload"),
        )
        return self._with_payloads(headers_df.filter(~is_revisit)).union(revisits_df)

    def _with_payloads(self, headers_df: DataFrame) -> DataFrame:
        payload = F.col("payload")
        integrity_error = F.raise_error(
            F.concat(F.lit("lost or altered payload "), F.hex("address"))
        )
        verified_payload = F.when(
            content_address(payload) == F.col("address"), payload
        ).otherwise(integrity_error)
        joined_df = headers_df.join(self.payloads, "address", "left")
        return joined_df.select("position", "header", verified_payload.alias("payload"))
