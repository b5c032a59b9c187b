"""Brute-force reference implementations of the exact operators. Documents are (id, text) pairs."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, groupby


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def positions_to_spans(positions):
    runs = groupby(enumerate(sorted(positions)), lambda pair: pair[1] - pair[0])
    runs = ([position for _, position in run] for _, run in runs)
    return [(run[0], run[-1] + 1) for run in runs]


def find_repeated_spans(docs, width=100):
    """Return the removed spans and remaining bytes for each document."""
    seen, result = set(), {}
    for doc in sorted(set(docs), key=lambda doc: (doc[0] is None, doc[0])):
        data, removed_positions = (doc[1] or "").encode(), set()
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                removed_positions.update(range(start, start + width))
            seen.add(data[start : start + width])
        kept_bytes = bytes(
            byte for i, byte in enumerate(data) if i not in removed_positions
        )
        result[doc] = positions_to_spans(removed_positions), kept_bytes
    return result


def shingle_set(text, width=5):
    words = split_words(lower_ascii(text))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def find_connected_components(docs, threshold=Fraction(3, 4), width=5):
    """Return each document's shingle count and the smallest id in its connected component."""
    shingles = {doc: shingle_set(doc[1], width) for doc in docs}
    components = {doc: {doc} for doc in shingles}
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and overlap >= threshold * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    ids = {
        doc: [doc_id for doc_id, _ in members if doc_id is not None]
        for doc, members in components.items()
    }
    return {doc: (len(shingles[doc]), min(ids[doc], default=None)) for doc in shingles}


def find_contamination(docs, items, width=13):
    """Return the word count, hit spans and matching benchmark item ids for each document."""

    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))

    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for i in range(max(len(words) - width + 1, bool(words))):
            ngram_index[words[i : i + width]].add(
                "" if item_id is None else str(item_id)
            )
    lengths, result = set(map(len, ngram_index)), {}
    for doc in docs:
        words = tokenize(doc[1])
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for i in range(len(words) - length + 1):
                if ids := ngram_index.get(words[i : i + length]):
                    hit_positions.update(range(i, i + length))
                    matched_ids |= ids
        result[doc] = len(words), positions_to_spans(hit_positions), sorted(matched_ids)
    return result


def compute_base_statistics(text):
    """Count words, word characters, symbols, duplicate lines and words in repeated 5-grams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )
