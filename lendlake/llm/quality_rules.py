"""Heuristic quality rules: thresholds compiled into a single projection of Spark built-ins."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.llm.frames import with_struct_fields

REPEAT_WINDOW = 8

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_BULLET_LINE_PATTERN = r"^\s*[-*•‣◦▪]"
_ELLIPSIS_LINE_PATTERN = r"(\.\.\.|…)\s*\z"

# The most common function words in English, German, French and Spanish, two lines per language.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on are as with be at this have from
    or by not but an
    der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als
    auch es an
    le la les de des du un une et est en que qui dans pour pas sur au par avec
    ce il ne se à
    el la los las de del y en que un una es por con para no se su al lo
    como más
    """.split())

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_stop_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)


@dataclass(frozen=True)
class Rule:
    """A range check on ``count`` or ``count / per``. A ratio with a zero denominator passes."""

    name: str
    count: str
    per: str | None = None
    at_least: float = 0
    at_most: float = float("inf")

    def __post_init__(self):
        if unknown := {self.count, self.per} - {None, *COUNT_COLUMNS}:
            raise ValueError(f"Rule {self.name} uses the unknown count {unknown.pop()}")

    def broken(self, counts: Column) -> Column:
        value = F.try_divide(
            counts[self.count], counts[self.per] if self.per else F.lit(1)
        )
        return ~value.between(self.at_least, self.at_most)


# Based on Rae et al., "Scaling Language Models" (2021), relaxed for short and non-English texts.
DEFAULT_RULES = (
    Rule("length", "n_words", at_least=20),
    Rule("word_length", "word_chars", "n_words", at_least=2.5, at_most=12),
    Rule("symbols", "n_symbols", "n_words", at_most=0.1),
    Rule("stop_words", "n_stop_words", "n_words", at_least=0.05),
    Rule("repeated_words", "n_repeat_words", "n_words", at_most=0.3),
    Rule("repeated_lines", "n_dup_lines", "n_lines", at_most=0.3),
    Rule("bullet_lines", "n_bullet_lines", "n_lines", at_most=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", "n_lines", at_most=0.3),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
    text: str = "text",
) -> DataFrame:
    """Add the ``COUNT_COLUMNS``, ``failed_rules`` (rule names) and ``kept`` (true if none failed).

    Words are delimited by ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts
    lines that duplicate an earlier line; ``n_repeat_words`` counts the words covered by 8-grams
    that occur more than once in the text, including the first occurrence. Stop words match as
    given or capitalised.

    All counts are zero for null or empty text. Rows are evaluated independently, with no shuffle,
    in ``O(n log n)`` time for ``n`` words. Existing columns with an output name are overwritten.
    """

    def add_failed_rules(counts: Column) -> Column:
        failed_names = F.array(
            *(F.when(rule.broken(counts), rule.name) for rule in rules)
        )
        return counts.withField(
            "failed_rules", F.array_compact(failed_names.cast("array<string>"))
        )

    stop_word_variants = sorted({*stop_words, *map(str.capitalize, stop_words)})
    counts = _compute_counts(F.coalesce(text, F.lit("")), stop_word_variants)
    evaluated = with_struct_fields(
        docs, _evaluate_once(counts, add_failed_rules), [*COUNT_COLUMNS, "failed_rules"]
    )
    return evaluated.withColumn("kept", F.size("failed_rules") == 0)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``.

    Spark would otherwise re-evaluate it for each element inside a higher-order function.
    """
    return F.transform(F.array(value), func)[0]


def _compute_counts(text: Column, stop_words: list[str]) -> Column:
    def build_counts(parsed: Column) -> Column:
        words, lines = parsed["words"], parsed["lines"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_stop_words": F.size(F.filter(words, lambda word: word.isin(stop_words))),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: line.rlike(_BULLET_LINE_PATTERN))
            ),
            "n_ellipsis_lines": F.size(
                F.filter(lines, lambda line: line.rlike(_ELLIPSIS_LINE_PATTERN))
            ),
        }
        return F.struct(
            *(counts[name].cast("long").alias(name) for name in COUNT_COLUMNS)
        )

    words = F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    return _evaluate_once(
        F.struct(words.alias("words"), lines.alias("lines")), build_counts
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Most texts have none, so a cheap hash uniqueness check lets them skip the sort.
    """
    hashes = _sliding_windows(words, F.xxhash64)
    all_unique = _evaluate_once(
        hashes, lambda values: F.size(F.array_distinct(values)) == F.size(values)
    )
    windows = _sliding_windows(
        words, lambda left, right: F.concat(left, F.lit(" "), right)
    )
    indexed = F.transform(
        windows, lambda ngram, pos: F.struct(ngram.alias("run"), pos.alias("at"))
    )
    num_repeated = _evaluate_once(
        _evaluate_once(F.sort_array(indexed), _find_repeated_starts),
        _count_covered_words,
    )
    return F.when(all_unique, 0).otherwise(num_repeated)


def _sliding_windows(
    words: Column, combine: Callable[..., Column], size: int = REPEAT_WINDOW
) -> Column:
    """Build each window of ``size`` words (a power of two) by recursively combining its halves."""

    def combine_halves(halves: Column) -> Column:
        count = F.greatest(F.size(halves) - size // 2, F.lit(0))
        left_halves, right_halves = (
            F.slice(halves, start, count) for start in (1, 1 + size // 2)
        )
        return F.zip_with(
            left_halves, right_halves, lambda left, right: combine(left, right)
        )

    return (
        words
        if size == 1
        else _evaluate_once(_sliding_windows(words, combine, size // 2), combine_halves)
    )


def _find_repeated_starts(ordered: Column) -> Column:
    """Given sorted windows, return the start offsets of the duplicates in ascending order."""

    def has_duplicate(window: Column, index: Column) -> Column:
        return window["run"].isin(
            *(F.get(ordered, index + step)["run"] for step in (-1, 1))
        )

    return F.sort_array(F.filter(ordered, has_duplicate)["at"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at ``starts``, without double-counting overlaps."""
    next_starts = F.slice(starts, 2, F.size(starts))
    lengths = F.zip_with(
        starts,
        next_starts,
        lambda pos, next_pos: F.least(next_pos - pos, F.lit(REPEAT_WINDOW)),
    )
    return F.aggregate(lengths, F.lit(0), lambda acc, length: acc + length)
