"""Rule-based quality filtering with a bounded false rejection rate, using built-in Spark functions.

Labeled texts are split into a training set, which selects the rules and their cutoffs, and a
holdout set, which calibrates them per stratum. Calibration relaxes all cutoffs together in fixed
steps and picks the strictest step at which an exact binomial test rules out a false rejection rate
above the limit. The steps are nested and tested in a fixed sequence, so they need no
multiple-testing correction. A Bonferroni correction across strata makes all guarantees hold
simultaneously.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from deskmill.llm.columns import document_key, text_or_empty
from deskmill.llm.scratch import keeps_only_result, save
from deskmill.llm.text_statistics import text_statistics

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Each rule computes a ratio between 0 and 1 and rejects documents above its cutoff.
RULES = {
    "symbols": "n_symbols / word_chars",
    "capitals": "n_capitals / word_chars",
    "non_letters": "n_non_letters / word_chars",
    "duplicate_lines": "n_dup_lines / n_lines",
    "repeated_words": "n_repeat_words / n_words",
    "short_words": "n_words / word_chars",
    "long_words": "1 - n_words / word_chars",
}
CUTOFF_GRID_SIZE = 200
RELAXATION_STEPS = 20
# A candidate cutoff must reject this many bad documents for each good document it rejects.
FALSE_REJECTION_COST = 4


@keeps_only_result
def judge_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Flag the documents to keep, using rules learned from `labels` (`doc_id`, `quality` 0 or 1).

    A document is `base_failed` if it has fewer than 10 words or more than 20% of its words are in
    repeated windows; null text has zero words. Among good documents that pass this base rule, the
    learned rules reject at most `max_false_rejection` per stratum, with the given confidence. Null
    is treated as a regular stratum. Null labels are ignored, duplicate texts count once, and a text
    is good if any of its labels is positive.

    Returns one row per input row with `doc_id`, `text_hash`, the `text_statistics` counts,
    `base_failed`, `failed_rules`, `kept` and `guarantee`. The latter gives the scope of the bound:
    `stratum` for the row's own stratum, `corpus` if the stratum has too few labels to test, or
    `none` if the corpus also has too few, in which case the learned rules reject nothing.
    """
    if not (0 < max_false_rejection < 1 and 0.5 < confidence < 1):
        raise ValueError("need 0 < max_false_rejection < 1 and 0.5 < confidence < 1")
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    base_failed = (n_words < MIN_WORDS) | is_repetitive
    ratios = F.struct(
        *(F.expr(ratio_sql).alias(rule) for rule, ratio_sql in RULES.items())
    )
    counts_df = docs.select(
        document_key().alias("doc"),
        F.struct(F.col(stratum).cast("string").alias("value")).alias("stratum"),
        text_statistics(text_or_empty()).alias("counts"),
    )
    metrics_df = save(counts_df).select("doc.*", "stratum", "counts.*")
    metrics_df = metrics_df.withColumn("base_failed", base_failed)
    metrics_df = metrics_df.withColumn("shares", F.when(~base_failed, ratios))

    examples_df = save(_labelled_examples(metrics_df, labels))
    is_train = F.pmod("text_hash", F.lit(3)) == 0
    cutoffs = propose_cutoffs(examples_df.filter(is_train))
    holdout_df = examples_df.filter(~is_train & F.col("good"))
    calibration_df = save(
        calibrate_cutoffs(holdout_df, cutoffs, max_false_rejection, confidence)
    )
    corpus_row = calibration_df.filter(F.col("stratum").isNull()).first()

    step = F.coalesce(
        "step", F.lit(corpus_row.step if corpus_row else RELAXATION_STEPS)
    )
    violations = (
        F.when(_relaxation_steps_needed(rule, cutoff) > step, rule)
        for rule, cutoff in cutoffs.items()
    )
    failed_rules = F.array_compact(F.array(*violations).cast("array<string>"))
    fallback_guarantee = "corpus" if corpus_row else "none"
    result_columns = {
        "failed_rules": failed_rules,
        "kept": ~F.col("base_failed") & (F.size(failed_rules) == 0),
        "guarantee": F.when(F.col("step").isNotNull(), "stratum").otherwise(
            fallback_guarantee
        ),
    }
    joined_df = metrics_df.join(
        calibration_df.select("stratum", "step"), "stratum", "left"
    )
    return joined_df.withColumns(result_columns).drop("stratum", "shares", "step")


def _labelled_examples(metrics_df: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the deduplicated labeled texts that pass the base rule, each with a `good` flag."""
    valid_labels_df = labels.filter(F.col("quality").isNotNull())
    doc_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.max(F.col("quality").cast("boolean")).alias("good")
    )
    return (
        metrics_df.filter(~F.col("base_failed"))
        .join(doc_labels_df, "doc_id")
        .groupBy("text_hash", "stratum", "shares")
        .agg(F.max("good").alias("good"))
    )


class _CutoffCandidate(NamedTuple):
    rule: str
    cutoff: float
    caught: int
    lost: int

    @property
    def gain(self) -> int:
        return self.caught - FALSE_REJECTION_COST * self.lost

    @property
    def precision(self) -> float:
        return (self.caught + 1) / (self.caught + self.lost + 2)


def propose_cutoffs(examples_df: DataFrame) -> dict[str, float]:
    """Greedily select rules and cutoffs, highest precision first, while the gain exceeds one.

    A rule that adds nothing to those already selected is skipped, since it could only cause false
    rejections. Each iteration collects only a fixed-size histogram to the driver.
    """
    cutoffs: dict[str, float] = {}
    while remaining_rules := [rule for rule in RULES if rule not in cutoffs]:
        ratios_df = examples_df.select("good", "shares.*").unpivot(
            "good", remaining_rules, "rule", "share"
        )
        grouped_by_bin = ratios_df.groupBy(
            "rule", F.ceil(F.col("share") * CUTOFF_GRID_SIZE).alias("cell")
        )
        n_good = F.count_if("good").alias("good")
        n_bad = F.count_if(~F.col("good")).alias("bad")
        histogram = sorted(grouped_by_bin.agg(n_good, n_bad).collect())
        candidates = (
            _best_cutoff([row for row in histogram if row.rule == rule])
            for rule in remaining_rules
        )
        eligible = [
            candidate for candidate in candidates if candidate and candidate.gain > 1
        ]
        if not eligible:
            break
        selected = max(eligible, key=lambda candidate: candidate.precision)
        cutoffs[selected.rule] = selected.cutoff
        examples_df = examples_df.filter(
            F.col("shares")[selected.rule] <= selected.cutoff
        )
    return cutoffs


def _best_cutoff(bins: Sequence[Row]) -> _CutoffCandidate | None:
    """Return the highest-gain cutoff midway between two non-empty bins; ties go to the loosest."""
    candidates, bad_rejected, good_rejected = [], 0, 0
    for upper_bin, lower_bin in pairwise(reversed(bins)):
        bad_rejected = bad_rejected + upper_bin.bad
        good_rejected = good_rejected + upper_bin.good
        cutoff = (lower_bin.cell + upper_bin.cell - 1) / 2 / CUTOFF_GRID_SIZE
        candidates.append(
            _CutoffCandidate(upper_bin.rule, cutoff, bad_rejected, good_rejected)
        )
    return max(candidates, key=lambda candidate: candidate.gain, default=None)


def _relaxation_steps_needed(rule: str, cutoff: float) -> Column:
    """Return how many steps a rule must be relaxed from `cutoff` toward 1 for a row to pass."""
    return (F.col("shares")[rule] - cutoff) / (1 - cutoff) * RELAXATION_STEPS


def calibrate_cutoffs(
    holdout_df: DataFrame,
    cutoffs: Mapping[str, float],
    max_false_rejection: float,
    confidence: float,
) -> DataFrame:
    """Find the strictest `step` per `stratum` that meets the false rejection limit.

    `holdout_df` must contain only good documents. The row with a null `stratum` holds the
    corpus-wide result. Strata too small to pass the test even with no false rejections are omitted.
    """
    steps_needed = F.array_max(
        F.array(
            F.lit(0.0), *(_relaxation_steps_needed(*item) for item in cutoffs.items())
        )
    )
    rejections_by_step = F.array(
        *(F.count_if(F.col("worst") > step) for step in range(RELAXATION_STEPS))
    )
    strata_df = save(
        holdout_df.select("stratum", steps_needed.alias("worst"))
        .rollup("stratum")
        .agg(F.count("*").alias("n_good"), rejections_by_step.alias("rejected"))
    )
    log_alpha = math.log((1 - confidence) / max(strata_df.count(), 1))

    def fails_binomial_test(n_rejected: Column) -> Column:
        log_p = binomial_log_cdf(n_rejected, F.col("n_good"), max_false_rejection)
        return (n_rejected >= max_false_rejection * F.col("n_good")) | (
            log_p > log_alpha
        )

    step = F.size(F.filter("rejected", fails_binomial_test))
    return strata_df.filter(~fails_binomial_test(F.lit(0))).select(
        "stratum", "n_good", step.alias("step")
    )


def binomial_log_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Compute the exact binomial log CDF at `successes` by summing its terms in log space."""

    def make_state(log_term: Column, log_sum: Column) -> Column:
        return F.struct(log_term.alias("term"), log_sum.alias("sum"))

    def add_term(state: Column, k: Column) -> Column:
        log_term = state["term"] + F.log(
            (trials - k + 1) / k * (probability / (1 - probability))
        )
        log_max = F.greatest(log_term, state["sum"])
        abs_diff = F.abs(log_term - state["sum"])
        return make_state(log_term, log_max + F.log1p(F.exp(-abs_diff)))

    log_p_zero = trials * math.log1p(-probability)
    k_values = F.slice(F.sequence(F.lit(0), successes), 2, successes.cast("int"))
    return F.aggregate(
        k_values,
        make_state(log_p_zero, log_p_zero),
        add_term,
        lambda state: state["sum"],
    )
