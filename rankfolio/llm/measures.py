"""Document-level text metrics used by quality rules, implemented as built-in column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from rankfolio.llm.text import has_word, let, split_lines

_WINDOW_WORDS = 3
_POSITION_BITS = 32


def _filter_duplicated_values(
    values: Column, are_equal: Callable[[Column, Column], Column]
) -> Column:
    """Return the array elements that equal an adjacent element after sorting."""

    def select_duplicates(sorted_values: Column) -> Column:
        repeat_indexes = F.filter(
            F.sequence(F.lit(1), F.size(sorted_values) - 1),
            lambda i: are_equal(sorted_values[i - 1], sorted_values[i]),
        )
        duplicate_indexes = let(
            repeat_indexes,
            lambda indexes: F.array_union(
                indexes, F.transform(indexes, lambda i: i - 1)
            ),
        )
        return F.when(
            F.size(sorted_values) > 1,
            F.transform(duplicate_indexes, lambda i: sorted_values[i]),
        ).otherwise(F.array())

    return let(F.sort_array(values), select_duplicates)


def repeated_word_count(words: Column) -> Column:
    """Count the words covered by trigrams that occur at least twice, including their first occurrence.

    Sorting integers is far cheaper than sorting strings, so trigrams are first sorted by a hash with the position
    packed into its low bits. Only trigrams with matching hashes are then compared exactly.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [
            words[start],
            *(words[start + offset] for offset in range(1, _WINDOW_WORDS)),
        ]

    def build_sort_key(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(start)), _POSITION_BITS).bitwiseOR(
            start
        )

    def build_ngram_struct(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("phrase"), start.alias("start")
        )

    sort_keys = F.transform(
        F.sequence(F.lit(0), F.size(words) - _WINDOW_WORDS), build_sort_key
    )
    candidate_keys = _filter_duplicated_values(
        sort_keys, lambda a, b: F.shiftright(a.bitwiseXOR(b), _POSITION_BITS) == 0
    )
    candidate_starts = F.transform(
        candidate_keys, lambda key: key.bitwiseAND((1 << _POSITION_BITS) - 1)
    )
    repeated_ngrams = _filter_duplicated_values(
        F.transform(candidate_starts, build_ngram_struct),
        lambda a, b: a["phrase"] == b["phrase"],
    )
    covered_positions = F.transform(
        repeated_ngrams["start"],
        lambda start: F.sequence(start, start + _WINDOW_WORDS - 1),
    )
    return F.when(
        F.size(words) > _WINDOW_WORDS,
        F.size(F.array_distinct(F.flatten(covered_positions))),
    ).otherwise(0)


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split_lines(text), lambda line: has_word(line))


def _count_duplicates(values: Column) -> Column:
    return let(values, lambda items: F.size(items) - F.size(F.array_distinct(items)))


TEXT_METRICS: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: F.size(words),
    "word_chars": lambda text, words: F.length(F.concat_ws("", words)),
    "n_symbols": lambda text, words: F.regexp_count(text, F.lit("[#*$%&|<>]")),
    "n_capitals": lambda text, words: F.regexp_count(text, F.lit(r"\p{Lu}")),
    "n_non_letters": lambda text, words: F.regexp_count(
        text, F.lit(r"[^\p{L}\s\p{M}]")
    ),
    "n_lines": lambda text, words: F.size(_non_blank_lines(text)),
    "n_dup_lines": lambda text, words: _count_duplicates(_non_blank_lines(text)),
    "n_repeat_words": lambda text, words: repeated_word_count(words),
}


class TextMetrics(dict):
    """Maps ``TEXT_METRICS`` names to expressions over a non-null text and its words, built lazily on lookup."""

    def __init__(self, text: Column, words: Column) -> None:
        super().__init__()
        self.text = text
        self.words = words

    def __missing__(self, name: str) -> Column:
        return TEXT_METRICS[name](self.text, self.words).cast("bigint")
