"""Replace PII throughout a corpus with consistent, realistic surrogates."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmill.llm.arrays import bounded_batches
from deskmill.llm.columns import document_key
from deskmill.llm.entities import PREFILTER_PATTERN, find_mentions
from deskmill.llm.scratch import keeps_only_result, save
from deskmill.llm.surrogates import generate_surrogate, apply_original_format

MAX_ATTEMPTS = 64
BATCH_BYTES = 4 << 20

_REPLACEMENT_TYPE = pa.struct(
    {"start": pa.int32(), "end": pa.int32(), "kind": pa.string()}
)
_MENTION_TYPE = pa.struct([*_REPLACEMENT_TYPE, ("value", pa.string())])


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace PII in `text` with surrogates and add `pii` with their `start`, `end` and `kind`.

    Covers names; street, email, IP and MAC addresses; phone, card, account and national ID numbers;
    and secrets. Each entity maps to one surrogate across the corpus, formatted to match each
    mention. Surrogates are unique and never collide with an entity value found in the corpus. The
    result is deterministic for a given key and corpus.

    All rows, null texts and other columns are preserved, except that an existing `pii` column is
    replaced. Only texts that match the prefilter go through full detection and are shuffled.
    """
    if not key:
        raise ValueError("surrogates need a key")

    @F.arrow_udf("boolean")
    def matches_prefilter(texts: pa.Array) -> pa.Array:
        return pc.match_substring_regex(texts, PREFILTER_PATTERN).fill_null(False)

    docs = docs.drop("pii")
    candidates_df = docs.filter(matches_prefilter("text"))
    keyed_df = candidates_df.select(
        document_key().alias("doc"), F.struct("*").alias("row")
    )
    apply_edits_udf = F.arrow_udf(
        _apply_edits_batch,
        "text string, pii array<struct<start:int,end:int,kind:string>>",
    )
    edited = apply_edits_udf("row.text", "edits")
    pseudonymized_df = (
        keyed_df.join(_build_edits(candidates_df, key), "doc", "left")
        .select(
            F.col("row").withField("text", edited["text"]).alias("row"),
            edited["pii"].alias("pii"),
        )
        .select("row.*", "pii")
    )
    return (
        docs.filter(~matches_prefilter("text"))
        .withColumn("pii", F.array())
        .union(pseudonymized_df)
    )


@keeps_only_result
def _build_edits(docs: DataFrame, key: bytes) -> DataFrame:
    """Build the `edits` for each `doc` that contains PII. Edits never include original values."""

    def detect_mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, "text", BATCH_BYTES):
            mentions = pa.array(
                map(find_mentions, batch["text"].to_pylist()), pa.list_(_MENTION_TYPE)
            )
            yield batch.drop_columns("text").append_column("mentions", mentions)

    texts_df = docs.select(document_key().alias("doc"), "text")
    schema = """doc struct<doc_id:long,text_hash:long>,
        mentions array<struct<start:int,end:int,kind:string,value:string>>"""
    mentions_df = save(
        texts_df.mapInArrow(detect_mentions, schema).select("doc", F.inline("mentions"))
    )
    edit = F.struct("start", "end", "kind", "surrogate")
    return (
        mentions_df.join(assign_surrogates(mentions_df, key), ["kind", "value"])
        .groupBy("doc")
        .agg(F.sort_array(F.collect_set(edit)).alias("edits"))
    )


def assign_surrogates(entities_df: DataFrame, key: bytes) -> DataFrame:
    """Assign each distinct (`kind`, `value`) a unique `surrogate` that matches no original value.

    Each attempt generates one candidate per unassigned entity. If candidates collide, the entity
    that sorts first is assigned the surrogate. The others are retried, as are entities whose
    candidate is already in use.
    """

    @F.arrow_udf("string")
    def generate_candidates(
        kinds: pa.Array, values: pa.Array, attempts: pa.Array
    ) -> pa.Array:
        rows = zip(
            kinds.to_pylist(), values.to_pylist(), attempts.to_pylist(), strict=True
        )
        return pa.array([generate_surrogate(key, *row) for row in rows], pa.string())

    pending_df = save(entities_df.select("kind", "value").distinct())
    reserved_df = pending_df.select(F.col("value").alias("surrogate"))
    assigned_dfs = []
    for attempt in range(MAX_ATTEMPTS):
        accepted_df = save(
            pending_df.groupBy(
                generate_candidates("kind", "value", F.lit(attempt)).alias("surrogate")
            )
            .agg(F.min(F.struct("kind", "value")).alias("entity"))
            .join(reserved_df, "surrogate", "left_anti")
            .select("entity.*", "surrogate")
        )
        assigned_dfs.append(accepted_df)
        reserved_df = reserved_df.union(accepted_df.select("surrogate"))
        pending_df = save(pending_df.join(accepted_df, ["kind", "value"], "left_anti"))
        if pending_df.isEmpty():
            return reduce(DataFrame.union, assigned_dfs)
    raise ValueError(
        f"the corpus leaves no free surrogates of the kind {pending_df.first().kind}"
    )


def _apply_edits_batch(texts: pa.Array, edits: pa.Array) -> pa.Array:
    pairs = zip(texts, edits, strict=True)
    rows = (
        _apply_edits(text.as_py(), doc_edits.as_py() or []) for text, doc_edits in pairs
    )
    return pa.array(
        rows, pa.struct({"text": pa.string(), "pii": pa.list_(_REPLACEMENT_TYPE)})
    )


def _apply_edits(
    text: str, edits: list[dict]
) -> tuple[str, list[tuple[int, int, str]]]:
    parts, spans, cursor, offset = [], [], 0, 0
    for edit in edits:
        start, end, kind, surrogate = edit.values()
        replacement = apply_original_format(kind, text[start:end], surrogate)
        parts += [text[cursor:start], replacement]
        spans.append((start + offset, start + offset + len(replacement), kind))
        cursor = end
        offset = offset + len(replacement) - (end - start)
    return "".join(parts) + text[cursor:], spans
