"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.runtime import create_local_df

# Column names the operators use internally, added to test inputs to expose name collisions.
CONFLICTING_COLUMN_NAMES = """doc key row rest words size count node place bytes position token rate copies copy
    kept pii edits score window class language text_hash stratum""".split()


def generate_text(
    rng: Random, n_words: int, syllables: str = "ka lo mi ra tu ven sol dar pe ni"
) -> str:
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(2, 3))) for _ in range(n_words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns
    ]
    return df.withColumns({name: F.lit("extra") for name in extra_columns})


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text[, lang[, source]]) rows."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    df = create_local_df(
        spark, padded_rows, "doc_id long, text string, lang string, source string"
    )
    return with_conflicting_columns(df).repartition(3)


def make_edge_case_rows(rng: Random) -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty, blank and non-ASCII text, a duplicate row, and reused and null ids."""
    duplicate_row = (9003, generate_text(rng, 30))
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\r\n\x0b\x0c"),
        duplicate_row,
        duplicate_row,
        (9004, generate_text(rng, 25)),
        (9004, generate_text(rng, 26)),
        (None, generate_text(rng, 27)),
        (-5, "ÉCOLE école naïve 😀 \x00 İstanbul"),
    ]
