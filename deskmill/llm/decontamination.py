"""Detect benchmark contamination with a prefix-filtered set join, using only Spark built-ins.

Each window of a benchmark item is treated as a set of word shingles. A document can contain the
window only if it contains all of those shingles, so it is enough to join on the rarest one (a
prefix of length one). That shingle's offset gives the candidate start position, which is
bounds-checked against the document length and then verified by an exact word comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.llm.columns import (
    total_span_length,
    document_key,
    lower_ascii,
    merge_spans,
    span,
    text_or_empty,
    split_words,
)
from deskmill.llm.scratch import keeps_only_result, save

# Matches anything but ASCII control characters, spaces and punctuation. Assumes A-Z are lowercased.
ALPHANUMERIC_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SEGMENT_WORDS = 256
# Caps the Bloom filter (the "sieve") at 2 ** 21 rows of 64 bits, regardless of benchmark size.
SIEVE_ROW_BITS = 21


@keeps_only_result
def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 13,
    min_hit_percent: int = 5,
    shingle_words: int = 5,
) -> DataFrame:
    """Find the word spans in `docs` that match a window of a `benchmark` item (`item_id`, `text`).

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter.
    Null texts have no words, and a null `item_id` is treated as an empty string. `shingle_words`
    only affects join selectivity.

    Returns one row per input row with `doc_id`, `text_hash`, `n_words`, `n_hit`, `hit_spans` (word
    offsets), `item_ids` (distinct, sorted strings) and `contaminated`, which is true if at least
    one word matches and the matches cover at least `min_hit_percent` percent of the words.
    """
    item_windows = save(_benchmark_windows(benchmark, window_words))
    shingles = save(
        _window_shingles(item_windows.select("window").distinct(), shingle_words)
    )
    postings = save(_candidate_postings(docs, shingles, window_words))
    hits = save(
        _find_exact_matches(postings, save(_rarest_shingles(shingles, postings)))
    )

    word_index = F.col("word")
    hit_positions = F.sequence("start", F.col("start") + F.size("window") - 1)
    spans_by_doc = (
        hits.select("doc", F.explode(hit_positions).alias("word"))
        .groupBy("doc")
        .agg(
            merge_spans(F.collect_set(span(word_index, word_index + 1))).alias(
                "hit_spans"
            )
        )
    )
    items_by_doc = (
        hits.join(item_windows, "window")
        .groupBy("doc")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    word_counts = postings.filter("opens_row").select("doc", "n_words")
    hit_spans = F.coalesce("hit_spans", F.array())
    n_hit = total_span_length(hit_spans)
    return (
        word_counts.join(spans_by_doc, "doc", "left")
        .join(items_by_doc, "doc", "left")
        .select(
            "doc.*",
            F.col("n_words").cast("long"),
            n_hit.alias("n_hit"),
            hit_spans.alias("hit_spans"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
        )
        .withColumn(
            "contaminated",
            (F.col("n_hit") > 0)
            & (100 * F.col("n_hit") >= min_hit_percent * F.col("n_words")),
        )
    )


def _normalized_words() -> Column:
    return split_words(lower_ascii(text_or_empty()), ALPHANUMERIC_WORD_PATTERN).alias(
        "words"
    )


def _benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct (`item_id`, `window`) pairs, where `window` is an array of words."""
    items = benchmark.select(
        text_or_empty("item_id").alias("item_id"), _normalized_words()
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    return (
        items.filter(F.size("words") > 0)
        .withColumn("start", F.explode(starts))
        .select(
            "item_id", F.slice("words", F.col("start"), window_words).alias("window")
        )
        .distinct()
    )


def _window_shingles(windows: DataFrame, shingle_words: int) -> DataFrame:
    """Explode each `window` into one row per `shingle` hash, with its `width` and `offset`."""
    width = F.least(F.size("window"), F.lit(shingle_words))
    return (
        windows.withColumn("width", width)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.size("window") - width)))
        .withColumn(
            "shingle", F.xxhash64(F.slice("window", F.col("offset") + 1, width))
        )
    )


def _candidate_postings(
    docs: DataFrame, shingles: DataFrame, window_words: int
) -> DataFrame:
    """Return the corpus positions that may match a benchmark shingle, with their context words.

    This is the only scan of the texts, and it does not shuffle them: a broadcast, bounded-size
    Bloom filter passes every benchmark shingle with few false positives. The first position of each
    input row is always kept and flagged as `opens_row`, to preserve the row's word count.
    """
    shingle = F.col("shingle")
    position = F.col("position")
    width = F.col("width")
    bucket = F.shiftrightunsigned(shingle, 64 - SIEVE_ROW_BITS).alias("sieve_row")
    bit_mask = F.expr("shiftleft(1L, int(shingle & 63))")
    bloom_filter = shingles.groupBy(bucket).agg(F.bit_or(bit_mask).alias("sieve_bits"))
    widths = sorted(shingles.agg(F.collect_set("width")).first()[0]) or [1]

    def slice_words(start: Column, length: Column | int) -> Column:
        return F.slice("words", start - F.col("origin") + 1, length)

    is_first_posting = (position == 0) & (width == widths[0])
    might_match = F.col("sieve_bits").bitwiseAND(bit_mask) != 0
    context_start = F.greatest(position + width - window_words, F.lit(0))
    return (
        _split_into_segments(docs, window_words)
        .withColumn("position", F.explode(F.sequence("first", "last")))
        .withColumn("width", F.explode(F.lit(widths)))
        .withColumn("shingle", F.xxhash64(slice_words(position, width)))
        .select("*", bucket)
        .join(F.broadcast(bloom_filter), "sieve_row", "left")
        .filter(is_first_posting | might_match & (position + width <= F.col("n_words")))
        .select(
            "doc",
            "n_words",
            "position",
            "shingle",
            is_first_posting.alias("opens_row"),
            context_start.alias("context_start"),
            F.when(
                might_match, slice_words(context_start, 2 * window_words - width)
            ).alias("context"),
        )
    )


def _split_into_segments(docs: DataFrame, margin: int) -> DataFrame:
    """Split long texts into segments so that exploded rows do not carry the full word array.

    A segment covers positions `first` through `last`. Its `words` array starts at position `origin`
    and includes `margin` words of overlap on both sides.
    """
    first = F.col("first")
    last_index = F.greatest(F.size("words") - 1, F.lit(0))
    origin = F.greatest(first - margin, F.lit(0))
    return (
        docs.select(document_key().alias("doc"), _normalized_words())
        .withColumn(
            "first", F.explode(F.sequence(F.lit(0), last_index, F.lit(SEGMENT_WORDS)))
        )
        .select(
            "doc",
            "first",
            F.least(first + SEGMENT_WORDS - 1, last_index).alias("last"),
            F.size("words").alias("n_words"),
            origin.alias("origin"),
            F.slice("words", origin + 1, SEGMENT_WORDS + 2 * margin).alias("words"),
        )
    )


def _rarest_shingles(shingles: DataFrame, postings: DataFrame) -> DataFrame:
    """Return the shingle with the lowest corpus frequency for each window.

    Windows containing a shingle that never occurs in the corpus are dropped.
    """
    frequencies = shingles.join(
        save(postings.groupBy("shingle").count()), "shingle", "left"
    )
    sort_key = F.struct(
        F.coalesce("count", F.lit(0)).alias("count"), "shingle", "offset"
    )
    rarest = frequencies.groupBy("window").agg(F.min(sort_key).alias("rarest"))
    return rarest.filter("rarest.count > 0").select(
        "window", "rarest.shingle", "rarest.offset"
    )


def _find_exact_matches(postings: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return the `doc` and `start` position of every exact occurrence of each `window`."""
    start = F.col("position") - F.col("offset")
    in_bounds = (start >= F.col("context_start")) & (
        start + F.size("window") <= F.col("n_words")
    )
    candidate_words = F.slice(
        "context", start - F.col("context_start") + 1, F.size("window")
    )
    return (
        postings.join(prefixes, "shingle")
        .filter(F.when(in_bounds, candidate_words) == F.col("window"))
        .select("doc", start.alias("start"), "window")
    )
