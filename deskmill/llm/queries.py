"""Entry points that run each operator on a full table in a data directory and report per row.

The directory contains `documents` (doc_id, text, lang, source), `labels` (doc_id, quality),
`benchmark` (item_id, text), `pages` (page_id, url, html) and `conversations` (conv_id, turn, role,
text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.llm.archive import Archive
from deskmill.llm.chat_layouts import collect_turns
from deskmill.llm.chat_template import DEFAULT_TEMPLATE, ChatTemplate, format_chats
from deskmill.llm.decontamination import find_contamination
from deskmill.llm.jaccard import near_duplicate_groups
from deskmill.llm.language import identify_languages, train_language_model
from deskmill.llm.licenses import builtin_licenses, scan_licenses
from deskmill.llm.mixing import round_robin_weights, mix_sources
from deskmill.llm.pii import pseudonymize
from deskmill.llm.quality import judge_quality
from deskmill.llm.repeats import remove_duplicate_substrings
from deskmill.llm.scratch import keeps_only_result, save
from deskmill.llm.warc import (
    get_header_field,
    build_response_records,
    read_warc,
    sha1_base32,
    write_warc,
)
from deskmill.runtime import scratch_folder

SOURCE_WEIGHTS = (5, 2, 1)
# The pages table has no capture timestamp, so use a fixed one.
CAPTURED_AT = "2025-07-01T00:00:00Z"
# Spark redacts config keys containing "secret" in its logs. The default is public: testing only.
SURROGATE_KEY_SETTING = "spark.deskmill.surrogateSecret"
TRIAL_SURROGATE_KEY = "trial"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def surrogate_key(spark: SparkSession) -> bytes:
    return spark.conf.get(SURROGATE_KEY_SETTING, TRIAL_SURROGATE_KEY).encode()


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with 25% `held_out` from training for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text with a loss mask."""
    turns = collect_turns(read_table(spark, data_dir, "conversations"))
    return format_chats(
        turns.select("conv_id", F.to_json(F.struct("turns")).alias("record"))
    )


def chat_digests(
    chats: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Parse formatted chats and hash their turns and the text covered by their loss masks."""

    def serialize_turn(turn: Column) -> Column:
        return F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))

    formatted = F.col("formatted")
    parsed_chats = chats.withColumns(
        {
            "turns": template.parse(formatted),
            "trained": template.trained_text(formatted, F.col("loss_spans")),
        }
    )
    return parsed_chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", serialize_turn), ""), 256).alias(
            "turns_sha256"
        ),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length(formatted).cast("long").alias("formatted_chars"),
        "layout",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text statistics, quality filter result and failed rules."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return judge_quality(docs, labels).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        "guarantee",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 100+ bytes; report the amount removed and hash the rest."""
    return remove_duplicate_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.75 on five-word shingles."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document, with source weights 5, 2, 1 assigned round-robin."""
    docs = read_table(spark, data_dir, "documents")
    mix = mix_sources(docs, round_robin_weights(docs, SOURCE_WEIGHTS))
    word_count_cols = ["size", "source_size", "target", "taken"]
    return mix.select("doc_id", *word_count_cols, "source", "rate", "copies")


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with surrogates and report the replacement count and kinds."""
    return pseudonymize(
        read_table(spark, data_dir, "documents"), surrogate_key(spark)
    ).select(
        "doc_id",
        "text",
        F.size("pii").cast("long").alias("n_replaced"),
        F.array_join(F.sort_array(F.array_distinct("pii.kind")), ",").alias("kinds"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known licenses and notices that make up all or part of each document."""
    return scan_licenses(
        read_table(spark, data_dir, "documents"), builtin_licenses(spark)
    ).select(
        "doc_id",
        F.array_join("licenses", ",").alias("licenses"),
        F.size("matches").cast("long").alias("n_matches"),
        "is_license_text",
        "canonical_sha256",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, export the archive as WARC files, and report the exported records."""
    return _archive_round_trip(read_table(spark, data_dir, "pages"))


@keeps_only_result
def _archive_round_trip(pages: DataFrame) -> DataFrame:
    spark = pages.sparkSession
    archive = Archive.create(
        build_response_records(pages, CAPTURED_AT), scratch_folder(spark, "archive")
    )
    warc_dir = scratch_folder(spark, "warc")
    write_warc(archive.deduplicated_records(), warc_dir)

    header = F.col("header")
    response_id = F.coalesce(
        get_header_field(header, "WARC-Refers-To"),
        get_header_field(header, "WARC-Record-ID"),
    )
    records = save(
        read_warc(spark, warc_dir).select(
            get_header_field(header, "Page-ID").cast("long").alias("page_id"),
            F.length("payload").cast("long").alias("payload_bytes"),
            sha1_base32(F.col("payload")).alias("payload_digest"),
            get_header_field(header, "WARC-Type").alias("record_type"),
            response_id.alias("id"),
        )
    )
    is_revisit = F.col("record_type") == "revisit"
    responses = records.filter(~is_revisit)
    revisits = records.filter(is_revisit).select("page_id", "record_type", "id")
    referenced_responses = responses.join(
        revisits.select("id").distinct(), "id"
    ).distinct()
    referenced_responses = save(
        referenced_responses.drop("record_type").withColumnRenamed(
            "page_id", "refers_to"
        )
    )
    resolved_revisits = revisits.join(referenced_responses, "id", "left")
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).drop("id")
