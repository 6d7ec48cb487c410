"""Document-level text statistics as built-in SQL expressions. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

REPEAT_WINDOW = 5

_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def split_words(text: Column) -> Column:
    return F.array_remove(F.split(text, _WHITESPACE_PATTERN), "")


def n_words(text: Column) -> Column:
    return F.array_size(split_words(text))


def word_chars(text: Column) -> Column:
    """Count non-whitespace code points."""
    return F.length(text) - F.regexp_count(text, F.lit(_WHITESPACE_PATTERN))


def n_symbols(text: Column) -> Column:
    """Count symbols typical of leftover markup and table formatting."""
    return F.regexp_count(text, F.lit("[#*$%&|<>]"))


def n_letters(text: Column) -> Column:
    return F.length(text) - F.regexp_count(text, F.lit(r"[^\p{L}\p{M}]"))


def n_capitals(text: Column) -> Column:
    return F.regexp_count(text, F.lit(r"\p{Lu}"))


def n_lines(text: Column) -> Column:
    """Count non-blank lines."""
    return F.array_size(_non_blank_lines(text))


def n_dup_lines(text: Column) -> Column:
    """Count non-blank lines that duplicate an earlier line."""
    return _let(
        _non_blank_lines(text),
        lambda lines: F.array_size(lines) - F.array_size(F.array_distinct(lines)),
    )


def n_repeat_words(text: Column) -> Column:
    """Count words covered by repeated n-grams of ``REPEAT_WINDOW`` words, including their first occurrences."""

    def build_ngrams(words: Column) -> Column:
        starts = F.when(
            F.size(words) > REPEAT_WINDOW,
            F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1),
        )
        return F.transform(
            starts,
            lambda start: F.array_join(F.slice(words, start, REPEAT_WINDOW), " "),
        )

    def count_repeated_words(ngrams: Column) -> Column:
        indexed_ngrams = F.transform(
            ngrams,
            lambda ngram, start: F.struct(ngram.alias("window"), start.alias("start")),
        )
        n_covered = _let(
            _let(F.sort_array(indexed_ngrams), _repeated_starts), _covered_by
        )
        return F.when(
            F.size(F.array_distinct(ngrams)) < F.size(ngrams), n_covered
        ).otherwise(0)

    return _let(_let(split_words(text), build_ngrams), count_repeated_words)


MEASURES: dict[str, Callable[[Column], Column]] = {
    measure.__name__: measure
    for measure in (
        n_words,
        word_chars,
        n_symbols,
        n_letters,
        n_capitals,
        n_lines,
        n_dup_lines,
        n_repeat_words,
    )
}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once; inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), body)[0]


def _non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))


def _repeated_starts(ordered: Column) -> Column:
    """Return the start positions of duplicate n-grams in ascending order. ``ordered`` must be sorted by n-gram."""

    def is_duplicate(entry: Column, i: Column) -> Column:
        return entry["window"].isin(
            F.get(ordered, i - 1)["window"], F.get(ordered, i + 1)["window"]
        )

    return F.sort_array(F.filter(ordered, is_duplicate)["start"])


def _covered_by(starts: Column) -> Column:
    span_lengths = F.transform(
        starts,
        lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)),
    )
    return F.aggregate(span_lengths, F.lit(0), lambda acc, length: acc + length)
