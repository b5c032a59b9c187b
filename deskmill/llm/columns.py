"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def document_key() -> Column:
    """Return the document join key. Using a struct keeps joins null-safe when the id is null."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(doc_id, F.xxhash64("text").alias("text_hash"))


def split_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass the result to `body`.

    The optimizer may inline a column referenced inside a higher-order array function, which would
    recompute it for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def array_sum(values: Column, data_type: str = "double") -> Column:
    """Return the sum of an array's elements."""
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def prefix_sums(values: Column) -> Column:
    """Return an array's inclusive prefix sums, using recursive doubling to scale to long arrays."""

    def scan_step(sums: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            sums, lambda x, i: F.coalesce(x + F.get(sums, i - stride), x)
        )

    levels = F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))
    return F.aggregate(levels, values, scan_step)


def span(start: Column, end: Column) -> Column:
    """Return a struct for the zero-based, half-open interval [start, end)."""
    return F.struct(start.alias("start"), end.alias("end"))


def merge_spans(spans: Column) -> Column:
    """Sort and merge adjacent or overlapping spans. No span may be strictly nested in another."""

    def merge(sorted_spans: Column) -> Column:
        def has_gap_before(index: Column) -> Column:
            has_gap = (
                F.get(sorted_spans, index - 1)["end"]
                < F.get(sorted_spans, index)["start"]
            )
            return F.coalesce(has_gap, F.lit(True))

        run_starts = F.filter(sorted_spans, lambda _, index: has_gap_before(index))
        run_ends = F.filter(sorted_spans, lambda _, index: has_gap_before(index + 1))
        return F.zip_with(
            run_starts, run_ends, lambda first, last: span(first["start"], last["end"])
        )

    return let(F.sort_array(F.coalesce(spans, F.array())), merge)


def total_span_length(spans: Column) -> Column:
    """Return the total length of an array of non-overlapping spans."""
    return array_sum(F.transform(spans, lambda s: s["end"] - s["start"]), "long")
