"""Mix sources to target weights by entropy balancing, using built-in Spark functions.

Among all mixes that give every source its target word count, entropy balancing picks the one with
the lowest per-word relative entropy to the original corpus. Reweighting sources would also shift
the language distribution, so language shares are added as soft constraints, which are relaxed when
they conflict with the source targets. The solution is an exponential tilt,

    rate = min(max_repeats, exp(source multiplier + language multiplier)),

where the multipliers minimize a convex dual. The dual is solved with Newton's method on word counts
per source and language, and the sampling rates are then rounded to integer copy counts.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskmill.llm.columns import (
    WORD_PATTERN,
    document_key,
    let,
    text_or_empty,
    array_sum,
)
from deskmill.llm.scratch import keeps_only_result, save
from deskmill.operators.sequences import with_window_measures, position
from deskmill.operators.skew import KeyGroups

# Number of top languages that get their own constraint; all others share one.
BALANCED_CLASSES = 24
# A language may deviate from its target share by this fraction per unit of its multiplier.
SOFTNESS = 0.05
MAX_NEWTON_STEPS = 30


def round_robin_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin, in code point order with nulls last."""
    sources_df = save(docs.select("source").distinct().withColumn("list", F.lit(0)))
    order = [F.asc_nulls_last("source")]
    ranked_df = with_window_measures(
        sources_df, KeyGroups.measure(sources_df, ["list"]), order, place=position()
    )
    weight = F.lit([float(w) for w in weight_cycle])[
        ((F.col("place") - 1) % len(weight_cycle)).cast("int")
    ]
    return ranked_df.select("source", weight.alias("weight"))


@keeps_only_result
def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget: float = 1.0,
    max_repeats: int = 3,
    balance: str | None = "lang",
) -> DataFrame:
    """Compute how many copies of each row to sample, given `weights` (`source`, `weight`).

    A total of `budget` times the corpus word count is allocated to sources by weight. Each source
    is capped at `max_repeats` times its own word count, and the excess is redistributed. Null is
    treated as a regular source, sources without a positive weight are not sampled, and multiple
    weights for a source are summed. The distribution of the `balance` column is preserved as far as
    the targets allow.

    Returns one row per input row with `doc_id`, `text_hash`, `source`, `size` (word count), the
    source's `source_size` and `target`, the sampling `rate`, `copies` (the rate rounded up or down)
    and `taken` (words sampled). Rows with no words get zero copies. Duplicate rows are counted and
    rounded separately. The result is independent of partitioning.
    """
    if budget < 0 or max_repeats < 1:
        raise ValueError("need budget >= 0 and max_repeats >= 1")
    doc_sizes_df = save(
        docs.select(
            document_key().alias("doc"),
            _source_key(),
            (F.col(balance) if balance else F.lit(None))
            .cast("string")
            .alias("language"),
            F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
            .cast("long")
            .alias("size"),
        )
    )
    top_languages_df = (
        doc_sizes_df.groupBy("language").agg(F.sum("size").alias("size")).dropna()
    )
    top_languages_df = top_languages_df.orderBy(F.desc("size"), "language").limit(
        BALANCED_CLASSES
    )
    languages = [row.language for row in top_languages_df.collect()]
    language_index = F.array_position(
        F.lit(languages).cast("array<string>"), F.col("language")
    )
    doc_sizes_df = doc_sizes_df.withColumn(
        "class", F.coalesce(language_index, F.lit(0)).cast("int")
    )

    n_classes = len(languages) + 1
    sources_df = save(_source_totals(doc_sizes_df, weights, n_classes))
    sources_df = sources_df.withColumn(
        "target", _capped_target(sources_df, budget, max_repeats)
    )
    multipliers = _solve_dual(sources_df, n_classes, max_repeats)
    sources_df = save(
        sources_df.withColumn("rates", _sampling_rates(multipliers, max_repeats))
    )
    rate = F.when(F.col("size") > 0, F.round(F.get("rates", "class"), 9)).otherwise(0.0)
    doc_rates_df = doc_sizes_df.join(sources_df, "key").select(
        "doc", "key", "size", "n_docs", "source_size", "target", rate.alias("rate")
    )
    return _round_to_copies(doc_rates_df).select(
        "doc.*",
        "key.source",
        "size",
        "source_size",
        "target",
        "rate",
        "copies",
        (F.col("copies") * F.col("size")).alias("taken"),
    )


def _source_key() -> Column:
    """Wrap `source` in a struct to make it a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("key")


def _source_totals(
    doc_sizes_df: DataFrame, weights: DataFrame, n_classes: int
) -> DataFrame:
    """Aggregate to one row per source with its `weight`, size, and `words` per language class."""
    size, doc_class = F.col("size"), F.col("class")
    words_by_class = (
        F.sum(F.when(doc_class == i, size).otherwise(0)) for i in range(n_classes)
    )
    totals_df = doc_sizes_df.groupBy("key").agg(
        F.count("*").alias("n_docs"),
        F.sum(size).alias("source_size"),
        F.array(*words_by_class).alias("words"),
    )
    source_weights_df = weights.groupBy(_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    return totals_df.join(source_weights_df, "key", "left").withColumn(
        "weight", F.greatest("weight", F.lit(0.0))
    )


def _capped_target(sources_df: DataFrame, budget: float, max_repeats: int) -> Column:
    """Compute each source's target word count by water-filling.

    Increases the words per unit of weight until the uncapped sources absorb the remaining budget.
    """
    cap = F.col("source_size").cast("double") * max_repeats
    weight = F.col("weight")
    level, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * level >= cap
        remaining_budget = F.sum("source_size") * budget - F.sum(
            F.when(is_capped, cap).otherwise(0.0)
        )
        next_level_expr = F.try_divide(
            remaining_budget, F.sum(F.when(~is_capped, weight))
        )
        n_capped, next_level = sources_df.agg(
            F.count_if(is_capped), next_level_expr
        ).first()
        if next_level is None or n_capped <= prev_n_capped:
            return F.least(cap, weight * level)
        level, prev_n_capped = next_level, n_capped


def _sampling_rates(multipliers: np.ndarray, max_repeats: int) -> Column:
    """Compute a source's per-class sampling rates, solving for the multiplier that hits its target.

    The sampled word count is concave and piecewise linear in the exponential of that multiplier,
    with one segment per class. Starting from zero, Newton's method therefore converges exactly in
    at most one step per class.
    """
    tilts = F.lit(np.exp(multipliers).tolist())

    def rates_at(scale: Column) -> Column:
        return F.transform(
            tilts, lambda tilt: F.least(scale * tilt, F.lit(float(max_repeats)))
        )

    def newton_step(scale: Column, _: Column) -> Column:
        def class_slope(words: Column, tilt: Column) -> Column:
            return F.when(scale * tilt < max_repeats, words * tilt).otherwise(0.0)

        residual = F.col("target") - array_sum(
            _elementwise_product(F.col("words"), rates_at(scale))
        )
        step = F.try_divide(
            residual, array_sum(F.zip_with("words", tilts, class_slope))
        )
        return scale + F.coalesce(step, F.lit(0.0))

    return F.aggregate(tilts, F.lit(0.0), newton_step, rates_at)


def _elementwise_product(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda x, y: x * y)


def _solve_dual(sources_df: DataFrame, n_classes: int, max_repeats: int) -> np.ndarray:
    """Solve for the language class multipliers with a trust-region Newton method.

    Each source eliminates its own multiplier and contributes to the gradient and to the Hessian's
    Schur complement, so the linear system has one equation per class for any number of sources.
    """
    words = F.col("words").cast("array<double>")
    totals = _sum_arrays(sources_df, F.array_append(words, F.col("target")))
    multipliers = np.zeros(n_classes)
    if not len(totals) or not totals[-1]:
        return multipliers
    class_targets = totals[:-1] / totals[:-1].sum() * totals[-1]
    ridge = SOFTNESS * np.maximum(class_targets, 1)
    trust_radius, prev_grad_norm = 1.0, np.inf
    for _ in range(MAX_NEWTON_STEPS):
        derivatives = let(
            _sampling_rates(multipliers, max_repeats),
            lambda rates: _derivatives(rates, max_repeats),
        )
        sampled_words, *hessian = _sum_arrays(sources_df, derivatives).reshape(
            n_classes + 1, n_classes
        )
        gradient = sampled_words - class_targets + ridge * multipliers
        step = np.linalg.solve(np.array(hessian) + np.diag(ridge), gradient)
        step_norm = np.abs(step).max()
        grad_norm = np.abs(gradient).sum()
        trust_radius /= 2 if grad_norm >= prev_grad_norm else 1
        # Round off floating-point noise from Spark's summation order so reruns are reproducible.
        multipliers = np.round(
            multipliers - step * trust_radius / max(step_norm, trust_radius), 6
        )
        if min(step_norm, trust_radius) < 1e-3:
            break
        prev_grad_norm = grad_norm
    return multipliers


def _derivatives(rates: Column, max_repeats: int) -> Column:
    """Return a source's sampled words per class, followed by its row-major Hessian contribution."""

    def build_hessian(uncapped_words: Column, uncapped_total: Column) -> Column:
        def build_row(words_i: Column, i: Column) -> Column:
            def build_entry(words_j: Column, j: Column) -> Column:
                schur_term = F.coalesce(
                    F.try_divide(words_i * words_j, uncapped_total), F.lit(0.0)
                )
                return F.when(i == j, words_i).otherwise(0.0) - schur_term

            return F.transform(uncapped_words, build_entry)

        return F.flatten(F.transform(uncapped_words, build_row))

    uncapped_rates = F.transform(
        rates, lambda rate: F.when(rate < max_repeats, rate).otherwise(0.0)
    )
    hessian = let(
        _elementwise_product(F.col("words"), uncapped_rates),
        lambda words: let(array_sum(words), lambda total: build_hessian(words, total)),
    )
    return F.concat(_elementwise_product(F.col("words"), rates), hessian)


def _sum_arrays(df: DataFrame, array_col: Column) -> np.ndarray:
    """Sum a fixed-length array column elementwise across all rows."""
    sums_df = df.select(F.posexplode(array_col)).groupBy("pos").agg(F.sum("col"))
    return np.array([value for _, value in sorted(sums_df.collect())])


def _round_to_copies(doc_rates_df: DataFrame) -> DataFrame:
    """Add `copies` by rounding each rate up or down so that each source ends up near its target.

    Documents are ranked in Pareto sampling order and rounded up while the total stays within the
    target, so the probability of rounding up is close to the fractional part of the rate. The one
    document that best fills the remaining gap is also rounded up. Each source is split into about
    sqrt(n_docs) buckets so that no single task has to hold a large source.
    """
    size, base_copies = F.col("size"), F.floor("rate")
    fraction = F.col("rate") - base_copies
    uniform = (F.shiftrightunsigned(F.xxhash64("doc"), 12) + 0.5) / (1 << 52)
    priority = (
        uniform * (1 - fraction) / (uniform * (1 - fraction) + (1 - uniform) * fraction)
    )
    bucketed_df = doc_rates_df.withColumns(
        {
            "priority": priority,
            "extra": F.when(fraction > 0, size).otherwise(0),
            "bucket": F.floor(
                F.when(fraction > 0, priority).otherwise(uniform) * F.sqrt("n_docs")
            ),
        }
    )
    bucket_totals_df = bucketed_df.groupBy("key", "bucket").agg(
        F.sum("extra").alias("extra"), F.sum(base_copies * size).alias("certain")
    )
    source_window = Window.partitionBy("key")
    preceding_extra = F.sum("extra").over(source_window.orderBy("bucket")) - F.col(
        "extra"
    )
    bucket_offset = F.sum("certain").over(source_window) + preceding_extra
    offsets_df = bucket_totals_df.select("key", "bucket", bucket_offset.alias("before"))

    bucket_window = Window.partitionBy("key", "bucket").orderBy("priority", "doc")
    cumulative_extra = F.sum("extra").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    within_target = F.col("before") + cumulative_extra <= F.col("target")
    rounded_df = save(
        bucketed_df.join(save(offsets_df), ["key", "bucket"])
        .withColumn(
            "copies", F.when(within_target, F.ceil("rate")).otherwise(base_copies)
        )
        .withColumn(
            "turn",
            F.struct("bucket", F.row_number().over(bucket_window).alias("place")),
        )
    )

    gap = F.first("target") - F.sum(F.col("copies") * size)
    gaps_df = save(rounded_df.groupBy("key").agg(gap.alias("gap")))
    best_fit_df = save(
        rounded_df.join(gaps_df, "key")
        .filter((F.col("copies") < F.col("rate")) & (size < 2 * F.col("gap")))
        .groupBy("key")
        .agg(
            F.min_by("turn", F.struct(F.abs(F.col("gap") - size), "turn")).alias(
                "filler"
            )
        )
    )
    extra_copy = F.col("turn").eqNullSafe(F.col("filler")).cast("long")
    return rounded_df.join(best_fit_df, "key", "left").withColumn(
        "copies", F.col("copies") + extra_copy
    )
