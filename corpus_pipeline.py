"""Build a training mix from a raw corpus: filter, deduplicate, decontaminate, pseudonymize, mix.

Each stage takes a Spark session, the previous stage's output, and the data directory containing
`labels` and `benchmark`. It returns documents with the input columns preserved. Handling of nulls,
empty texts and duplicate rows is defined by the stage's operator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.llm.columns import document_key
from deskmill.llm.decontamination import find_contamination
from deskmill.llm.jaccard import near_duplicate_groups
from deskmill.llm.mixing import round_robin_weights, mix_sources
from deskmill.llm.pii import pseudonymize
from deskmill.llm.quality import judge_quality
from deskmill.llm.queries import SOURCE_WEIGHTS, read_table, surrogate_key
from deskmill.llm.scratch import keeps_only_result, save


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    quality_df = judge_quality(docs, read_table(spark, sf_dir, "labels"))
    return _exclude_rejected(docs, quality_df.filter(~F.col("kept")))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, taken from the document with the smallest ID."""
    representatives_df = near_duplicate_groups(docs).filter("is_representative")
    return (
        _deduplicate_by_key(docs, document_key())
        .join(representatives_df.select(_key()).distinct(), "key", "left_semi")
        .select("row.*")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that consist of 5% or more benchmark text."""
    contamination_df = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return _exclude_rejected(docs, contamination_df.filter("contaminated"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogates, keeping all rows and updating `n_chars` for modified texts."""
    packed_df = docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("rest")
    )
    other_fields = F.col("rest")
    if "n_chars" in docs.columns:
        n_chars = F.when(F.size("pii") > 0, F.length("text")).otherwise(
            other_fields["n_chars"]
        )
        other_fields = other_fields.withField("n_chars", n_chars)
    pseudonymized_df = pseudonymize(packed_df, surrogate_key(spark)).select(
        "text", other_fields.alias("rest")
    )
    return pseudonymized_df.select("text", "rest.*").select(
        *(f"`{name}`" for name in docs.columns)
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled copy of a document, numbered from 1 in the `copy` column."""
    sampled_df = mix_sources(docs, round_robin_weights(docs, SOURCE_WEIGHTS)).filter(
        F.col("copies") > 0
    )
    source = F.col("source").cast("string")
    copy_counts_df = sampled_df.groupBy(_key("source")).agg(
        F.sum("copies").alias("copies")
    )
    copy_number = F.explode(F.sequence(F.lit(1), "copies")).alias("copy")
    return (
        _deduplicate_by_key(docs, document_key().withField("source", source))
        .join(copy_counts_df, "key")
        .select("row", copy_number)
        .select(F.col("row").withField("copy", F.col("copy")).alias("row"))
        .select("row.*")
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii", replace_personal_data),
    ("source_mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet for the next stage."""

    @keeps_only_result
    def apply_stages(docs: DataFrame) -> DataFrame:
        *upstream_stages, (_, final_stage) = STAGES
        for _, stage in upstream_stages:
            docs = keeps_only_result(stage)(spark, docs, sf_dir)
        return final_stage(spark, docs, sf_dir)

    return apply_stages(read_table(spark, sf_dir, "documents"))


def _key(*extra_columns: str) -> Column:
    """Build the join key that identifies a document in an operator's output."""
    return F.struct("doc_id", "text_hash", *extra_columns).alias("key")


def _exclude_rejected(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    keyed_df = docs.select(document_key().alias("key"), F.struct("*").alias("row"))
    return keyed_df.join(save(rejected_df.select(_key())), "key", "left_anti").select(
        "row.*"
    )


def _deduplicate_by_key(docs: DataFrame, key: Column) -> DataFrame:
    """Keep one row per `key`, nested in a `row` struct to avoid column name collisions."""
    return docs.select(key.alias("key"), F.struct("*").alias("row")).dropDuplicates(
        ["key"]
    )
