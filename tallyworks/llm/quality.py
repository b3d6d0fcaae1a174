"""Threshold-based text quality rules, compiled into a single projection of built-in functions with no shuffle."""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.expressions import (
    bind,
    one_based_range,
    expand_struct,
    split_non_empty,
)


class Rule(NamedTuple):
    """A quality rule that fails a text whose `measure` is outside the inclusive range from `lowest` to `highest`."""

    name: str
    measure: str
    lowest: float | None = None
    highest: float | None = None


# Maps each ratio to its (numerator, denominator) counts.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}

ESSENTIAL_RULES = (
    Rule("too_short", "n_words", lowest=50),
    Rule("repetitive", "repeat_word_share", highest=0.5),
)
RULES = (
    *ESSENTIAL_RULES,
    Rule("odd_word_length", "mean_word_length", lowest=3, highest=10),
    Rule("many_symbols", "symbols_per_word", highest=0.1),
    Rule("shouting", "capital_share", highest=0.2),
    Rule("mostly_numbers", "digit_share", highest=0.3),
    Rule("few_stop_words", "stop_word_share", lowest=0.05),
    Rule("duplicate_lines", "duplicate_line_share", highest=0.5),
    Rule("mostly_bullets", "bullet_line_share", highest=0.9),
    Rule("many_teasers", "ellipsis_line_share", highest=0.3),
    Rule("choppy_lines", "words_per_line", lowest=3),
)

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be by for from have in is it not of on or that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les par pas pour que qui sur un une
    al con del el las lo los no por se su una y
    """.split())

_SPACE = r"[\x20\x09-\x0D]"
_REPEAT_WINDOW = 3


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the `text_counts` columns for `text`, the names of the `failed_rules`, and `kept` (true if none failed).

    A rule's measure is one of those counts or a key of `RATIOS`. A ratio with a zero denominator never fails a rule,
    so a null or empty text, whose counts are all 0, fails only `too_short`. All rows, including duplicates, and all
    columns are preserved, except that new columns replace those of the same name. Empty input gives empty output.
    """

    def apply_rules(counts: Column) -> Column:
        names = F.array(
            *[F.when(_fails_rule(rule, counts), rule.name) for rule in rules]
        ).cast("array<string>")
        failed_rules = F.array_compact(names)
        return counts.withField("failed_rules", failed_rules).withField(
            "kept", F.size(failed_rules) == 0
        )

    return expand_struct(
        docs, bind(text_counts(F.col("text"), stop_words), apply_rules)
    )


def text_counts(text: Column, stop_words: Collection[str] = STOP_WORDS) -> Column:
    """Return a struct of word, character and line counts for the full text, computed in O(n log n).

    Words are split on ASCII whitespace, and blank lines are ignored. `n_dup_lines` counts lines that duplicate an
    earlier line. `n_repeat_words` counts words covered by a repeated trigram, including its first occurrence.
    """
    text = F.coalesce(text, F.lit(""))

    def compute_counts(tokenized: Column) -> Column:
        words = tokenized["words"]
        lines = tokenized["lines"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": _count_ascii(text, "[#*$%&|<>]"),
            "n_capitals": _count_ascii(text, "[A-Z]"),
            "n_digits": _count_ascii(text, "[0-9]"),
            "n_stop_words": F.size(
                F.filter(
                    words, lambda word: word.isin(_expand_word_variants(stop_words))
                )
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": F.size(
                F.filter(
                    lines,
                    lambda line: F.ltrim(line).substr(1, 2).isin("- ", "* ", "• "),
                )
            ),
            "n_ellipsis_lines": F.size(
                F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
            ),
        }
        return F.struct(
            *[count.cast("bigint").alias(name) for name, count in counts.items()]
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return bind(
        F.struct(split_non_empty(text, _SPACE).alias("words"), lines.alias("lines")),
        compute_counts,
    )


def _fails_rule(rule: Rule, counts: Column) -> Column:
    ratio = RATIOS.get(rule.measure)
    value = (
        F.try_divide(counts[ratio[0]], counts[ratio[1]])
        if ratio
        else counts[rule.measure]
    )
    return (value < F.lit(rule.lowest)) | (value > F.lit(rule.highest))


def _count_ascii(text: Column, character_class: str) -> Column:
    return F.octet_length(text) - F.octet_length(
        F.regexp_replace(text, f"{character_class}+", "")
    )


def _expand_word_variants(stop_words: Collection[str]) -> list[str]:
    """Return each word's case and punctuation variants. Looking these up is cheaper than normalizing every token."""
    case_variants = {
        variant
        for word in stop_words
        for variant in (word, word.capitalize(), word.upper())
    }
    return sorted(word + suffix for word in case_variants for suffix in ("", ",", "."))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting n-grams by 64-bit hash makes duplicates adjacent."""

    def hash_ngram(start: Column) -> Column:
        ngram_words = [words[start + (offset - 1)] for offset in range(_REPEAT_WINDOW)]
        return F.struct(F.xxhash64(*ngram_words).alias("hash"), start.alias("first"))

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram["hash"] == F.get(ngrams, i - 1)["hash"]) | (
                ngram["hash"] == F.get(ngrams, i + 1)["hash"]
            )

        return F.sort_array(F.filter(ngrams, is_duplicate)["first"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(_REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda total, count: total + count)

    ngrams = F.sort_array(
        F.transform(one_based_range(F.size(words) - _REPEAT_WINDOW + 1), hash_ngram)
    )
    return bind(bind(ngrams, find_duplicate_starts), count_covered_words)
