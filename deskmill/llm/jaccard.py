"""Cluster near-duplicate documents with an exact Jaccard similarity join on word shingles.

Two similar sets must share a token in their *prefixes* (roughly the rarest quarter of each set), so
only prefixes are joined. Length, positional and bitmap filters prune candidate pairs before the
full sets are fetched. The suffix filter prunes further, and each remaining pair is verified once.

A large cluster of near-duplicates has quadratically many edges, but only a few are needed to
connect it. Each set is therefore first compared with a single *hub* set that shares one of its
prefix tokens, and only pairs still in different components are enumerated afterwards. This never
skips an edge that could change the clusters.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import count
from math import ceil, inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.llm.components import merge_components, empty_labels, with_component
from deskmill.llm.scratch import keeps_only_result, save
from deskmill.llm.shingle_sets import build_ordered_shingle_sets

# Hub rounds run until full enumeration costs at most this many pairs per posting, or until a round
# fails to halve that cost.
PAIRS_PER_POSTING = 20
POSTINGS_PER_TASK = 200
SUFFIX_FILTER_DEPTH = 2
BITMAP_WORDS = 4


@keeps_only_result
def near_duplicate_groups(
    docs: DataFrame, *, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Assign each document to a near-duplicate group.

    Returns one row per input row with `doc_id`, `text_hash`, `n_shingles`, `component_id` and
    `is_representative`.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than `shingle_words`
    words forms a single shingle. A null or blank text has no shingles and matches nothing. Two
    documents match if the Jaccard similarity of their shingle sets is at least `threshold`.
    Shingles are compared by 56-bit hash.

    A group's representative is the document with the smallest id (nulls last), and `component_id`
    is that id. Ties between different texts with the same id are broken deterministically.
    """
    min_similarity = _to_fraction(threshold)
    doc_sets = save(build_ordered_shingle_sets(docs, shingle_words, min_similarity))
    linkable_docs = doc_sets.filter(F.col("digest").isNotNull())
    rank = _rank()
    exact_groups, sets = _distinct_sets(linkable_docs)

    exact_groups = save(
        with_component(
            exact_groups, _cluster_sets(sets, min_similarity), "node", "component"
        )
    )
    representatives = save(
        exact_groups.groupBy("component").agg(F.min("first").alias("first"))
    )
    by_digest = save(
        exact_groups.drop("first")
        .join(representatives, "component")
        .select("digest", "first")
    )
    singletons = doc_sets.filter(F.col("digest").isNull()).withColumn("first", rank)
    return singletons.unionByName(linkable_docs.join(by_digest, "digest")).select(
        "doc_id",
        "text_hash",
        F.col("size").alias("n_shingles"),
        F.col("first.doc_id").alias("component_id"),
        (F.col("first") == rank).alias("is_representative"),
    )


@keeps_only_result
def similar_pairs(
    docs: DataFrame, *, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Return all similar pairs as `doc_id`, `other_id` (the larger id) and `similarity`.

    Shingling and id handling follow `near_duplicate_groups`. Documents with identical shingle sets
    are represented by the one with the smallest id; each of the others appears only once, paired
    with that representative at similarity 1. A group of near-duplicates still produces a row for
    each pair of its distinct sets.
    """
    min_similarity = _to_fraction(threshold)
    linkable_docs = save(
        build_ordered_shingle_sets(docs, shingle_words, min_similarity).filter(
            F.col("digest").isNotNull()
        )
    )
    exact_groups, sets = _distinct_sets(linkable_docs)
    exact_pairs = (
        linkable_docs.join(exact_groups, "digest")
        .select(
            F.col("first").alias("one"),
            _rank().alias("other"),
            F.lit(1.0).alias("similarity"),
        )
        .filter(F.col("one") != F.col("other"))
        .distinct()
    )

    node = F.col("posting.node")
    postings = _prefix_postings(sets, min_similarity).withColumns(
        {"node": node, "component": node}
    )
    postings = save(postings.join(save(_cross_component_tokens(postings, 0)), "token"))
    edges = _verified(
        save(
            _deduplicate_pairs(_cross_component_pairs(postings, sets, min_similarity))
        ),
        sets,
        min_similarity,
    )
    for endpoint, alias in (("a", "one"), ("b", "other")):
        edges = edges.join(
            exact_groups.selectExpr(f"node AS {endpoint}", f"first AS {alias}"),
            endpoint,
        )
    return exact_pairs.unionByName(edges.select(*exact_pairs.columns)).select(
        F.least("one", "other")["doc_id"].alias("doc_id"),
        F.greatest("one", "other")["doc_id"].alias("other_id"),
        "similarity",
    )


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("need 0 < threshold <= 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def _rank() -> Column:
    """Return a sort key that orders documents by id (nulls last), then by text hash."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")


def _distinct_sets(linkable_docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate shingle sets by `digest`.

    Returns a DataFrame mapping each `digest` to its representative `node` and `first` document, and
    a DataFrame of the distinct sets.
    """
    by_digest = linkable_docs.groupBy("digest")
    exact_groups = save(
        by_digest.agg(F.min("node").alias("node"), F.min(_rank()).alias("first"))
    )
    sets = linkable_docs.join(exact_groups, "node", "left_semi").select(
        "node", "size", "tokens"
    )
    return exact_groups, save(sets)


def _cluster_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Cluster distinct sets by similarity and return their connected component labels."""
    labels = empty_labels(sets.sparkSession)
    seen_pairs = labels.select(F.array("node", "component").alias("pair"))
    postings = _prefix_postings(sets, threshold)
    prev_cost = inf
    for attempt in count():
        postings = postings.select("token", "posting", "posting.node")
        postings = with_component(postings, labels, "node", "component")
        tokens = save(_cross_component_tokens(postings, attempt))
        remaining_pairs = F.col("outsiders").cast("double") * F.col("postings")
        n_postings, cost = tokens.agg(F.sum("postings"), F.sum(remaining_pairs)).first()
        if not n_postings:
            return labels
        can_match = F.col("posting.reach") >= F.col("smallest")
        postings = save(postings.join(tokens, "token").filter(can_match))
        is_last = attempt > 0 and (
            cost <= PAIRS_PER_POSTING * n_postings or 2 * cost > prev_cost
        )
        if is_last:
            pairs = _cross_component_pairs(postings, sets, threshold)
        else:
            pairs = _hub_pairs(postings, threshold)
        pairs = save(_deduplicate_pairs(pairs).join(seen_pairs, "pair", "left_anti"))
        labels = merge_components(labels, _verified(pairs, sets, threshold))
        if is_last:
            return labels
        seen_pairs = seen_pairs.union(pairs.select("pair"))
        prev_cost = cost


def _prefix_postings(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build an inverted index with one `posting` per `token` in each set's prefix.

    If a token is the first that two sets share, their overlap is bounded by the number of tokens
    remaining in either set from that position. `reach` is the size of the largest other set for
    which this bound still meets the threshold.
    """
    num = threshold.numerator
    denom = threshold.denominator
    min_overlap = F.expr(f"(size * {num} + {denom - 1}) div {denom}")
    prefix = F.slice("tokens", 1, (F.size("tokens") - min_overlap + 1).cast("int"))
    exploded = sets.select(
        "node",
        "size",
        F.size("tokens").alias("shared"),
        F.posexplode(prefix).alias("at", "token"),
    )
    posting = F.struct(
        F.expr("size - shared + at").alias("position"),
        "node",
        "size",
        F.expr(f"(shared - at) * {num + denom}L div {num} - size").alias("reach"),
    )
    return exploded.select("token", posting.alias("posting"))


def _passes_length_and_position_filters(
    left: Column, right: Column, threshold: Fraction
) -> Column:
    """Check whether two postings of the same token pass the length and positional filters."""
    min_size = F.least(left["size"], right["size"])
    max_size = F.greatest(left["size"], right["size"])
    passes_length = min_size * threshold.denominator >= max_size * threshold.numerator
    return (
        passes_length
        & (left["size"] <= right["reach"])
        & (right["size"] <= left["reach"])
    )


def _cross_component_tokens(postings: DataFrame, attempt: int) -> DataFrame:
    """Return statistics for the tokens that have postings in more than one component.

    `leader` is the component with the most postings, and `outsiders` counts the postings in all
    other components. On the first attempt, `hub` is the set with the fewest rarer tokens, which in
    a group of edited copies is the closest to the original. Later attempts take the hub from a
    component chosen by hash.
    """
    by_component = postings.groupBy("token", "component").agg(
        F.count("*").alias("postings"),
        F.min("posting").alias("best"),
        F.min("posting.size").alias("smallest"),
    )
    hub_sort_key = F.xxhash64("component", F.lit(attempt)) if attempt else F.col("best")
    tokens = by_component.groupBy("token").agg(
        F.sum("postings").alias("postings"),
        (F.sum("postings") - F.max("postings")).alias("outsiders"),
        F.max_by("component", "postings").alias("leader"),
        F.min_by("best", hub_sort_key).alias("hub"),
        F.min("smallest").alias("smallest"),
    )
    return tokens.filter(F.col("outsiders") > 0)


def _hub_pairs(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair each set `a` with at most one hub `b`: the most frequent hub among its prefix tokens."""
    posting, hub = F.col("posting"), F.col("hub")
    hub_counts = (
        postings.filter(
            (posting["node"] != hub["node"])
            & _passes_length_and_position_filters(posting, hub, threshold)
        )
        .groupBy(posting["node"].alias("a"), hub["node"].alias("b"))
        .count()
    )
    return hub_counts.groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b"))


def _with_bitmaps(postings: DataFrame, sets: DataFrame) -> DataFrame:
    """Add to each posting its set's `unshared` shingle count and a `bitmap` of the shared tokens.

    Each token toggles one bit, so the Hamming distance between two bitmaps is a lower bound on the
    number of tokens in which their sets differ.
    """
    mask_sql = "IF(shiftright(token, 6) % {} = {}, shiftleft(1L, int(token & 63)), 0L)"
    bitmap_words = (
        F.expr(
            f"aggregate(tokens, 0L, (bits, token) -> bits ^ {mask_sql.format(BITMAP_WORDS, i)})"
        )
        for i in range(BITMAP_WORDS)
    )
    signatures = sets.join(
        postings.select("node").distinct(), "node", "left_semi"
    ).select(
        "node",
        F.expr("size - size(tokens) AS unshared"),
        F.array(*bitmap_words).alias("bitmap"),
    )
    posting = F.struct("posting.*", "unshared", "bitmap")
    joined = postings.join(signatures, "node")
    return joined.withColumn("posting", posting).drop("unshared", "bitmap")


def _passes_bitmap_filter(left: Column, right: Column, threshold: Fraction) -> Column:
    """Check whether two postings pass the bitmap filter."""
    xor_words = (
        left["bitmap"][i].bitwiseXOR(right["bitmap"][i]) for i in range(BITMAP_WORDS)
    )
    min_distance = sum(
        map(F.bit_count, xor_words), left["unshared"] + right["unshared"]
    )
    max_ratio = (1 - threshold) / (1 + threshold)
    return (
        min_distance * max_ratio.denominator
        <= (left["size"] + right["size"]) * max_ratio.numerator
    )


def _cross_component_pairs(
    postings: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return all candidate pairs across components, salting long posting lists to reduce skew."""
    postings = save(_with_bitmaps(postings, sets))
    n_salts = F.ceil(F.col("postings") / POSTINGS_PER_TASK)
    salted_postings = postings.select(
        "token",
        F.pmod(F.xxhash64("node"), n_salts).alias("salt"),
        "posting",
        "component",
    )
    non_leader_postings = postings.filter(F.col("component") != F.col("leader")).select(
        "token",
        F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("salt"),
        F.col("posting").alias("outsider"),
        F.col("component").alias("outside"),
    )
    left, right = F.col("posting"), F.col("outsider")
    return (
        salted_postings.join(non_leader_postings, ["token", "salt"])
        .filter(
            (F.col("component") != F.col("outside"))
            & _passes_length_and_position_filters(left, right, threshold)
        )
        .filter(_passes_bitmap_filter(left, right, threshold))
        .select(left["node"].alias("a"), right["node"].alias("b"))
    )


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    """Return one row per unordered `pair`, keeping an (`a`, `b`) order present in the input."""
    pair_key = F.sort_array(F.array("a", "b")).alias("pair")
    return pairs.groupBy(pair_key).agg(
        F.min("a").alias("a"), F.min_by("b", "a").alias("b")
    )


def _verified(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the candidate pairs that meet the threshold, with their exact Jaccard `similarity`."""
    min_overlap_ratio = threshold / (1 + threshold)

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size_sums = batch["sizes"].to_numpy()
            overlaps = np.zeros(len(size_sums))
            for i, (left, right) in enumerate(
                zip(batch["a_tokens"], batch["b_tokens"])
            ):
                tokens = left.values.to_numpy(), right.values.to_numpy()
                overlaps[i] = overlap_if_at_least(
                    *tokens, ceil(min_overlap_ratio * int(size_sums[i]))
                )
            similarity = pa.array(overlaps / (size_sums - overlaps))
            scored = batch.select(["a", "b"]).append_column("similarity", similarity)
            yield scored.filter(overlaps > 0)

    # Hubs are in `b`. Join that side last, when rows are large enough for the skew to be detected.
    for endpoint in ("a", "b"):
        pairs = pairs.join(
            sets.toDF(endpoint, f"{endpoint}_size", f"{endpoint}_tokens"), endpoint
        )
    size_sum = (F.col("a_size") + F.col("b_size")).alias("sizes")
    pairs_with_tokens = pairs.select("a", "b", "a_tokens", "b_tokens", size_sum)
    return pairs_with_tokens.mapInArrow(
        verify_batches, "a long, b long, similarity double"
    )


def overlap_if_at_least(left: np.ndarray, right: np.ndarray, min_overlap: int) -> int:
    """Return the intersection size of two sorted sets, or 0 if it is below `min_overlap`."""
    max_distance = len(left) + len(right) - 2 * min_overlap
    if hamming_lower_bound(left, right, SUFFIX_FILTER_DEPTH) > max_distance:
        return 0
    overlap = np.count_nonzero(
        left.take(np.searchsorted(left, right), mode="clip") == right
    )
    return overlap if overlap >= min_overlap else 0


def hamming_lower_bound(left: np.ndarray, right: np.ndarray, depth: int) -> int:
    """Return a lower bound on the Hamming distance between two sorted sets (the suffix filter).

    Both sets are split recursively at the median token of `right`. On each side of the split, the
    distance is at least the difference in length.
    """
    if not depth or not len(left) or not len(right):
        return abs(len(left) - len(right))
    mid = len(right) // 2
    split = int(left.searchsorted(right[mid]))
    pivot_found = int(split < len(left) and left[split] == right[mid])
    bound_before = hamming_lower_bound(left[:split], right[:mid], depth - 1)
    bound_after = hamming_lower_bound(
        left[split + pivot_found :], right[mid + 1 :], depth - 1
    )
    return bound_before + bound_after + 1 - pivot_found
