"""Exact substring deduplication: remove passages seen earlier in the corpus, using suffix arrays.

A global suffix array would shuffle one row per byte in every iteration. However, only suffixes that
share a full window matter, and those have the same anchor (`suffixes.split_into_anchored_runs`).
The corpus is therefore split into runs of windows that share an anchor. A run with a unique anchor
cannot contain duplicates. The remaining runs are shuffled by anchor, and each task sorts the
suffixes in its partition. Hashes are only used for partitioning; equality is checked on the bytes.

A *piece* is a slice of `bytes` plus its location: `doc` and `place`. The low 32 bits of `place` are
the byte offset, and the high 32 bits disambiguate texts that share an id.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.llm.arrays import bounded_batches, flatten_to_bytes, run_start_mask
from deskmill.llm.columns import (
    total_span_length,
    let,
    merge_spans,
    span,
    text_or_empty,
)
from deskmill.llm.scratch import keeps_only_result, save
from deskmill.llm.suffixes import Q, split_into_anchored_runs, find_repeated_windows

BLOCK_BYTES = 1 << 16
BATCH_BYTES = 1 << 16
_MAX_ID = (1 << 63) - 1
_OFFSET_MASK = (1 << 32) - 1


def remove_duplicate_substrings(
    docs: DataFrame,
    *,
    min_bytes: int = 100,
    anchor_bytes: int = 32,
    bucket_runs: int = 2_000,
) -> DataFrame:
    """Remove every byte covered by a substring of length `min_bytes` that also starts earlier.

    "Earlier" means in a document with a smaller `doc_id`, or at a lower offset in the same one.
    Substrings never span documents, may overlap, and are matched against the original input. Null
    text is treated as empty, null ids sort last, and different texts that share an id are ordered
    deterministically.

    Returns one row per input row with `doc_id`, `n_bytes`, `n_removed`, `removed` (maximal byte
    spans), `kept` (the remaining bytes) and `text` (`kept` decoded, with U+FFFD wherever a
    multi-byte character was split).

    `anchor_bytes` and `bucket_runs` only affect partitioning: an anchor with more than
    `bucket_runs` runs is salted across tasks, and runs left unresolved are compared in later passes.
    """
    if not Q < anchor_bytes <= min_bytes <= BLOCK_BYTES or bucket_runs < 2:
        raise ValueError(
            f"need {Q} < anchor_bytes <= min_bytes <= {BLOCK_BYTES}, bucket_runs >= 2"
        )
    texts = docs.select(
        "doc_id",
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID)).alias("doc"),
        F.shiftleft(F.shiftrightunsigned(F.xxhash64("text"), 33), 32).alias("place"),
        text_or_empty().cast("binary").alias("bytes"),
    )
    spans = _find_duplicate_spans(texts, min_bytes, anchor_bytes, bucket_runs)
    removed = F.coalesce("removed", F.array())
    return (
        texts.join(spans, ["doc", "place"], "left")
        .select(
            "doc_id",
            F.length("bytes").cast("long").alias("n_bytes"),
            total_span_length(removed).alias("n_removed"),
            removed.alias("removed"),
            let(F.col("bytes"), partial(_remove_spans, removed)).alias("kept"),
        )
        .withColumn("text", F.make_valid_utf8(F.col("kept").cast("string")))
    )


def _remove_spans(spans: Column, data: Column) -> Column:
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(data))
    gaps = F.zip_with(
        starts, ends, lambda start, end: F.substring(data, start + 1, end - start)
    )
    return F.array_join(gaps.cast("array<string>"), "").cast("binary")


@keeps_only_result
def _find_duplicate_spans(
    texts: DataFrame, width: int, anchor_bytes: int, bucket_runs: int
) -> DataFrame:
    """Return the `removed` spans for each text that contains duplicates.

    Runs of a skewed anchor that survive deduplication within their task are reprocessed with the
    full window as the anchor. From then on, a skewed anchor has only identical windows, and their
    count shrinks by a factor of `bucket_runs` per iteration.
    """
    pieces = _split_into_blocks(texts, width)
    duplicate_dfs = []
    for iteration in count():
        runs = _find_candidate_runs(
            pieces, width, width if iteration else anchor_bytes, bucket_runs, iteration
        )
        results = save(
            runs.repartition("bucket")
            .sortWithinPartitions("bucket")
            .mapInArrow(
                partial(_detect_repeats, width),
                "doc long, place long, length int, bytes binary",
            )
        )
        duplicate_dfs.append(results.filter(F.col("bytes").isNull()))
        pieces = results.filter(F.col("bytes").isNotNull()).drop("length")
        if pieces.isEmpty():
            break
    start = F.col("place").bitwiseAND(_OFFSET_MASK).cast("int")
    return (
        reduce(DataFrame.union, duplicate_dfs)
        .groupBy("doc", (F.col("place") - start).alias("place"))
        .agg(
            merge_spans(F.collect_list(span(start, start + F.col("length")))).alias(
                "removed"
            )
        )
    )


def _split_into_blocks(texts: DataFrame, width: int) -> DataFrame:
    """Split texts into bounded-size pieces that overlap so each window is in exactly one."""
    starts = F.sequence(F.lit(0), F.length("bytes") - width, F.lit(BLOCK_BYTES))
    return (
        texts.filter(F.length("bytes") >= width)
        .withColumn("start", F.explode(starts))
        .select(
            "doc", *_window_slice_columns(F.col("start"), F.lit(BLOCK_BYTES), width)
        )
    )


def _window_slice_columns(
    first_window: Column, n_windows: Column, width: int
) -> list[Column]:
    """Return the `place` and `bytes` columns for a range of consecutive windows in a piece."""
    data = F.substring("bytes", first_window + 1, n_windows + (width - 1))
    return [(F.col("place") + first_window).alias("place"), data.alias("bytes")]


def _find_candidate_runs(
    pieces: DataFrame, width: int, anchor_bytes: int, bucket_runs: int, seed: int
) -> DataFrame:
    """Return runs with a non-unique anchor, as pieces with a `bucket` and `crowded` (skew) flag."""
    run_locations = _locate_candidate_runs(
        pieces, width, anchor_bytes, bucket_runs, seed
    )
    salt = F.pmod(F.xxhash64("doc", "place", "first"), "shares")
    return (
        pieces.join(run_locations, ["doc", "place"])
        .select("doc", "place", "bytes", F.inline("runs"))
        .select(
            "doc",
            *_window_slice_columns(F.col("first"), F.col("windows"), width),
            F.xxhash64("anchor", salt).alias("bucket"),
            (F.col("shares") > 1).alias("crowded"),
        )
    )


@keeps_only_result
def _locate_candidate_runs(
    pieces: DataFrame, width: int, anchor_bytes: int, bucket_runs: int, seed: int
) -> DataFrame:
    """Locate the candidate `runs` in each piece, with each anchor's salt count (`shares`)."""

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, "bytes", BATCH_BYTES):
            data, offsets = flatten_to_bytes(batch["bytes"])
            rows, first_window, n_windows, anchors = split_into_anchored_runs(
                data, offsets, width, anchor_bytes, seed
            )
            yield pa.record_batch(
                {
                    "anchor": anchors.view(np.int64),
                    "doc": batch["doc"].take(rows),
                    "place": batch["place"].take(rows),
                    "first": first_window.astype(np.int32),
                    "windows": n_windows.astype(np.int32),
                }
            )

    schema = "anchor long, doc long, place long, first int, windows int"
    runs = save(pieces.mapInArrow(find_runs, schema))
    duplicate_anchors = save(runs.groupBy("anchor").count().filter(F.col("count") > 1))
    n_salts = F.ceil(F.col("count") / bucket_runs).alias("shares")
    return (
        runs.join(duplicate_anchors.hint("shuffle_hash"), "anchor")
        .groupBy("doc", "place")
        .agg(
            F.collect_set(F.struct("anchor", "first", "windows", n_salts)).alias("runs")
        )
    )


def _detect_repeats(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate spans (null `bytes`) and unresolved runs of skewed anchors (with `bytes`)."""
    for runs in _align_batches_to_buckets(batches):
        runs = runs.sort_by([("doc", "ascending"), ("place", "ascending")])
        # Duplicate input rows produce the same run twice; deduplicate so it can't match itself.
        runs = runs.filter(
            run_start_mask(runs["doc"].to_numpy())
            | run_start_mask(runs["place"].to_numpy())
        )
        content_ids = runs["bytes"].dictionary_encode().indices.to_numpy()
        is_duplicate = np.ones(runs.num_rows, bool)
        is_duplicate[np.unique(content_ids, return_index=True)[1]] = False
        yield _to_run_batch(runs.filter(is_duplicate), settled=True)

        runs = runs.filter(~is_duplicate)
        yield _to_run_batch(runs.filter(runs["crowded"]), settled=False)

        runs = runs.filter(pc.invert(runs["crowded"]))
        _, bucket_indices, bucket_sizes = np.unique(
            runs["bucket"], return_inverse=True, return_counts=True
        )
        runs = runs.filter(bucket_sizes[bucket_indices] > 1)
        if runs.num_rows:
            yield _find_repeated_spans(runs, width)


def _align_batches_to_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by bucket so that no bucket spans two batches."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        buckets = batch["bucket"].to_numpy()
        last_bucket_start = np.searchsorted(buckets, buckets[-1])
        pending = [batch.slice(last_bucket_start)]
        yield batch.slice(0, last_bucket_start)
    yield from pending


def _to_run_batch(runs: pa.RecordBatch, settled: bool) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "doc": runs["doc"],
            "place": runs["place"],
            "length": pc.binary_length(runs["bytes"]).cast(pa.int32()),
            "bytes": (
                pa.nulls(runs.num_rows, runs["bytes"].type)
                if settled
                else runs["bytes"]
            ),
        }
    )


def _find_repeated_spans(runs: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Return spans of consecutive duplicate windows. `runs` must be in corpus order."""
    data, offsets = flatten_to_bytes(runs["bytes"])
    duplicate_positions = find_repeated_windows(data, offsets, width)
    start_indices = np.flatnonzero(
        run_start_mask(duplicate_positions - np.arange(len(duplicate_positions)))
    )
    starts = duplicate_positions[start_indices]
    rows = np.searchsorted(offsets, starts, side="right") - 1
    return pa.record_batch(
        {
            "doc": runs["doc"].take(rows),
            "place": runs["place"].to_numpy()[rows] + starts - offsets[rows],
            "length": (
                np.diff(start_indices, append=len(duplicate_positions)) + width - 1
            ).astype(np.int32),
            "bytes": pa.nulls(len(rows), runs["bytes"].type),
        }
    )
