"""Per-row text statistics for quality filtering, computed with built-in Spark SQL functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskmill.llm.columns import WORD_PATTERN, let, array_sum, split_words

REPEAT_NGRAM_SIZE = 5


def text_statistics(text: Column) -> Column:
    """Return a struct of counts for a non-null text column.

    - `n_words` and `word_chars`: the number of words and of code points in them;
    - `n_symbols`, `n_capitals` and `n_non_letters`: counts among those code points;
    - `n_lines`: lines that contain a word; `n_dup_lines`: those that duplicate an earlier line;
    - `n_repeat_words`: words covered by a 5-gram that occurs more than once in the text.
    """

    def count_chars(char_class: str) -> Column:
        return F.length(F.regexp_replace(text, f"[^{char_class}]+", ""))

    def build_stats(words: Column, lines: Column) -> Column:
        stats = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": count_chars("#*$%&|<>"),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_non_letters": F.length(F.regexp_replace(text, r"[\p{L}\s\p{M}]+", "")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in stats.items())
        )

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        split_words(text),
        lambda words: let(non_blank_lines, lambda lines: build_stats(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-gram windows.

    Most texts have no repeats, so windows are only sorted when their hashes are not all distinct.
    """
    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_NGRAM_SIZE)

    def get_window(values: Column, start: Column) -> list[Column]:
        return [F.get(values, start + offset) for offset in range(REPEAT_NGRAM_SIZE)]

    def hash_windows(word_hashes: Column) -> Column:
        return F.transform(
            starts, lambda start: F.xxhash64(*get_window(word_hashes, start))
        )

    def count_from_hashes(hashes: Column) -> Column:
        def build_window_struct(window_hash: Column, start: Column) -> Column:
            window_words = F.array(*get_window(words, start))
            return F.struct(
                window_hash.alias("hash"),
                window_words.alias("words"),
                start.alias("start"),
            )

        duplicate_starts = let(
            F.sort_array(F.transform(hashes, build_window_struct)),
            _duplicate_window_starts,
        )
        all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(all_distinct, 0).otherwise(
            let(duplicate_starts, _count_covered_words)
        )

    hashes = let(F.transform(words, lambda word: F.xxhash64(word)), hash_windows)
    return F.when(
        F.size(words) > REPEAT_NGRAM_SIZE, let(hashes, count_from_hashes)
    ).otherwise(0)


def _duplicate_window_starts(windows: Column) -> Column:
    def is_duplicate(window: Column, index: Column) -> Column:
        prev_window = F.get(windows, index - 1)
        next_window = F.get(windows, index + 1)
        return (prev_window["words"] == window["words"]) | (
            next_window["words"] == window["words"]
        )

    return F.sort_array(F.filter(windows, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    def non_overlapping_length(start: Column, index: Column) -> Column:
        return F.least(F.get(starts, index + 1) - start, F.lit(REPEAT_NGRAM_SIZE))

    return array_sum(F.transform(starts, non_overlapping_length), "int")
