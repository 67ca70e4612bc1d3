"""Word, symbol and repetition counts for a text, computed as a single column expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyworks.llm.texts import WHITESPACE_CHARS, let, split_words

# The characters counted as symbols, and the window size in words for detecting repetition.
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8


def compute_text_statistics(text: Column) -> Column:
    """Return a struct of counts over the whole text, all 0 for an empty text.

    - ``n_words`` and ``word_chars``: words, and the code points in them;
    - ``n_symbols``: characters in ``SYMBOLS``;
    - ``n_lines`` and ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line;
    - ``n_repeat_words``: words covered by a repeated window, including its first occurrence;
    - ``n_non_letters``: characters in words that are neither letters nor combining marks;
    - ``n_capitals``: uppercase letters.
    """

    def split_text(full_text: Column) -> Column:
        lines = F.filter(
            F.split(full_text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
        )
        return F.struct(
            full_text.alias("whole"),
            split_words(full_text).alias("words"),
            lines.alias("lines"),
        )

    def compute_counts(parts: Column) -> Column:
        full_text = parts["whole"]
        words = parts["words"]
        lines = parts["lines"]
        fields = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": _count_chars(full_text, SYMBOLS),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                _has_duplicate_window_hash(words), _count_repeated_words(words)
            ).otherwise(0),
            "n_non_letters": _count_chars(
                full_text, rf"^\p{{L}}{WHITESPACE_CHARS}\p{{M}}"
            ),
            "n_capitals": _count_chars(full_text, r"\p{Lu}"),
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in fields.items()]
        )

    return let(let(text, split_text), compute_counts)


def _count_chars(text: Column, char_class: str) -> Column:
    return F.regexp_count(text, F.lit(f"[{char_class}]"))


def _map_windows(items: Column, func: Callable[[Column, Column], Column]) -> Column:
    """Apply ``func(window, start)`` to every sliding window of an array."""
    starts = F.slice(items, 1, F.greatest(F.size(items) - REPEAT_WINDOW + 1, F.lit(0)))
    return F.transform(
        starts, lambda _, index: func(F.slice(items, index + 1, REPEAT_WINDOW), index)
    )


def _has_duplicate_window_hash(words: Column) -> Column:
    """Check whether any two windows share a hash, so most texts can skip the exact count."""
    word_hashes = F.transform(words, lambda word: F.xxhash64(word))
    window_hashes = let(
        word_hashes,
        lambda hashes: _map_windows(hashes, lambda window, _: F.xxhash64(window)),
    )
    return F.size(F.array_distinct(window_hashes)) < F.size(words) - REPEAT_WINDOW + 1


def _count_repeated_words(words: Column) -> Column:
    def build_window_struct(window: Column, start: Column) -> Column:
        return F.struct(F.concat_ws(" ", window).alias("words"), start.alias("start"))

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def has_duplicate(window: Column, index: Column) -> Column:
            prev_words, next_words = (
                F.get(sorted_windows, index + step)["words"] for step in (-1, 1)
            )
            return window["words"].eqNullSafe(prev_words) | window["words"].eqNullSafe(
                next_words
            )

        return F.sort_array(F.filter(sorted_windows, has_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_non_overlapping_words(start: Column, index: Column) -> Column:
            return F.least(F.get(starts, index + 1) - start, F.lit(REPEAT_WINDOW))

        return F.aggregate(
            F.transform(starts, count_non_overlapping_words),
            F.lit(0),
            lambda total, n: total + n,
        )

    return let(
        let(
            F.sort_array(_map_windows(words, build_window_struct)),
            find_duplicate_starts,
        ),
        count_covered_words,
    )
