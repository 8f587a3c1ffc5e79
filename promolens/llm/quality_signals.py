"""Counts that tell prose from junk, computed within each row by built-in functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from promolens.llm.text import WORD, bind

_CHARACTER_KINDS = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": r"\p{Lu}",
    "n_digits": "0123456789",
}
_WINDOW_WORDS = 3


def text_counts(text: Column) -> Column:
    """A struct of counts over a whole text that is not null, in time O(n log n).

    - ``n_words``, and ``word_chars``, the code points in them.
    - ``n_symbols``, ``n_capitals``, ``n_digits``: characters of these kinds.
    - ``n_dup_lines``: lines with a word that equal an earlier line.
    - ``n_repeat_words``: words inside any three-word window that occurs twice or more.
    """
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    rare_characters = regexp_replace(
        text, f"[^{''.join(_CHARACTER_KINDS.values())}]+", ""
    )

    def counts(words: Column, rare: Column) -> Column:
        of_kind = {
            name: regexp_count(rare, lit(f"[{kind}]"))
            for name, kind in _CHARACTER_KINDS.items()
        }
        columns = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": of_kind.pop("n_symbols"),
            "n_dup_lines": bind(lines, _count_duplicates),
            "n_repeat_words": _count_repeated_words(words),
            **of_kind,
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in columns.items()]
        )

    all_words = regexp_extract_all(text, lit(WORD), 0)
    return bind(
        all_words, lambda words: bind(rare_characters, lambda rare: counts(words, rare))
    )


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_repeated_words(words: Column) -> Column:
    """Windows are sorted as numbers, hash above place; only those of equal hash are compared."""

    def window(at: Column) -> list[Column]:
        return [words[at + k] for k in range(_WINDOW_WORDS)]

    places = sequence(lit(0), size(words) - _WINDOW_WORDS)
    codes = transform(places, lambda at: shiftleft(xxhash64(*window(at)), 32) + at)
    suspects = transform(
        bind(sort_array(codes), _duplicate_hash_positions),
        lambda at: struct(concat_ws(" ", *window(at)).alias("text"), at.alias("at")),
    )
    covered = bind(sort_array(suspects), _count_words_in_duplicate_windows)
    return when(size(words) > _WINDOW_WORDS, covered).otherwise(0)


def _duplicate_hash_positions(codes: Column) -> Column:
    ranks = F.filter(
        sequence(lit(1), size(codes) - 1),
        lambda rank: shiftright(codes[rank].bitwiseXOR(codes[rank - 1]), 32) == 0,
    )
    paired = flatten(transform(ranks, lambda rank: F.slice(codes, rank, 2)))
    return array_distinct(transform(paired, lambda code: pmod(code, 2**32).cast("int")))


def _count_words_in_duplicate_windows(ordered: Column) -> Column:
    def has_twin(window: Column, rank: Column) -> Column:
        before = get(ordered, rank - 1)
        after = get(ordered, rank + 1)
        return (window["text"] == before["text"]) | (window["text"] == after["text"])

    places = transform(
        F.filter(ordered, has_twin),
        lambda window: array(*[window["at"] + k for k in range(_WINDOW_WORDS)]),
    )
    return size(array_distinct(flatten(places)))
