"""Rule-based quality filtering of documents in one Spark projection.

A threshold table (``RULES``) bounds ratios of length, symbols, stop words and
lines. ``measure`` computes the counts behind them with built-in functions
only; ``apply_rules`` compiles the table into a projection that holds the names
of the rules each document breaks and a verdict. Nothing is shuffled and no
user function runs, so the work is linear in the text.

Words are runs of characters other than ASCII white space. A null or empty
text has no words and is rejected as too short. Repeated five-word windows are
compared by a 64-bit hash, which keeps long texts small.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
NOT_BLANK = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5

# Frequent function words of English, French, German and Spanish. Texts in other scripts hold none of
# them, so the rule on stop words does not apply there; for more languages in Latin script pass a longer list.
STOP_WORDS = (
    "a an and are as at be but by for from had have he her his in is it not of on or that the they this to "
    "was were which with you "
    "au aux avec ce dans de des du elle en est et il la le les ne ou par pas pour que qui sa se sur un une "
    "als auch auf aus bei das dem den der die ein eine er es für ich im ist mit nicht sich sie und von war wie zu "
    "como con del el ella era las lo los más no para pero por si sin su una y"
).split()

# Most bytes a character of a text in Latin script takes up on average; those of other scripts take two or more.
LATIN_BYTES = 1.5


class Rule(NamedTuple):
    """Bounds on one ratio; a document outside ``[low, high]`` breaks the rule."""

    name: str
    ratio: str
    low: float | None = None
    high: float | None = None


# Every document must pass these two, whatever other rules a caller chooses.
BASE_RULES = (
    Rule("too_short", "n_words", low=10),
    Rule("repeats_itself", "repeated_percent", high=20),
)
RULES = (
    Rule("word_length", "chars_per_word", low=2, high=15),
    Rule("symbols", "symbols_per_word", high=0.1),
    Rule("shouting", "exclamations_per_word", high=0.3),
    Rule("stop_words", "stop_word_share", low=0.02),
    Rule("repeated_lines", "duplicate_lines_per_line", high=0.6),
)


def _count_of(text: Column, pattern: str) -> Column:
    # Splitting takes a fraction of the time that translate() needs.
    return F.size(F.split(text, pattern)) - 1


def measure(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """``id_col`` and the counts of each text that the ratios are made of.

    ``n_dup_lines`` counts lines with a word that equal an earlier line and
    ``n_repeat_words`` the words inside five-word windows that occur at least
    twice in the text, the first occurrence included.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    stop_forms = [*stop_words, *[w.capitalize() for w in stop_words]]
    no_starts = F.array().cast("array<int>")
    parts = docs.select(
        F.col(id_col),
        F.filter(F.split(text, WHITE_SPACE), lambda w: w != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_BLANK)).alias("lines"),
        _count_of(text, SYMBOLS).alias("n_symbols"),
        _count_of(text, "!").alias("n_exclamations"),
        (F.octet_length(text) <= LATIN_BYTES * F.length(text)).alias("latin"),
    )
    counted = parts.select(
        id_col,
        F.size("words").alias("n_words"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        "n_symbols",
        "n_exclamations",
        "latin",
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.size(F.filter("words", lambda w: w.isin(stop_forms))).alias("n_stop_words"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("h"),
    )
    n_starts = F.size("h") - (WINDOW - 1)
    starts = F.when(n_starts > 0, F.sequence(F.lit(0), n_starts - 1)).otherwise(no_starts)
    windows = counted.withColumn(
        "h", F.transform(starts, lambda i: F.xxhash64(*[F.get("h", i + k) for k in range(WINDOW)]))
    )
    # Most texts repeat no window; only the others are sorted to find where.
    repeats = F.size(F.array_distinct("h")) < F.size("h")
    ordered = windows.withColumn(
        "h", F.when(repeats, F.sort_array(F.transform("h", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    )
    at = ordered.withColumn(
        "h",
        F.sort_array(
            F.transform(
                F.filter(
                    "h",
                    lambda x, k: F.coalesce(x["h"] == F.get("h", k - 1)["h"], F.lit(False))
                    | F.coalesce(x["h"] == F.get("h", k + 1)["h"], F.lit(False)),
                ),
                lambda x: x["i"],
            )
        ),
    )
    # A window covers its words up to the next repeated window's start.
    covered = F.aggregate(
        F.transform("h", lambda i, k: F.least(F.lit(WINDOW), F.coalesce(F.get("h", k + 1) - i, F.lit(WINDOW)))),
        F.lit(0),
        lambda total, n: total + n,
    )
    long_counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_exclamations", "n_lines", "n_stop_words"]
    return at.select(
        id_col,
        "latin",
        *[F.col(c).cast("bigint") for c in long_counts],
        F.coalesce(covered, F.lit(0)).cast("bigint").alias("n_repeat_words"),
    )


def _broken(rule: Rule) -> Column:
    per_word = F.greatest(F.col("n_words"), F.lit(1))
    ratios = {
        "n_words": F.col("n_words"),
        "repeated_percent": 100 * F.col("n_repeat_words") / per_word,
        "chars_per_word": F.col("word_chars") / per_word,
        "symbols_per_word": F.col("n_symbols") / per_word,
        "exclamations_per_word": F.col("n_exclamations") / per_word,
        # One is added so that a short sentence without any passes.
        "stop_word_share": F.when(F.col("latin"), (F.col("n_stop_words") + 1) / per_word).otherwise(1),
        "duplicate_lines_per_line": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
    }
    value = ratios[rule.ratio]
    bounds = [value < rule.low] if rule.low is not None else []
    bounds += [value > rule.high] if rule.high is not None else []
    return reduce(lambda a, b: a | b, bounds, F.lit(False))


def apply_rules(counts: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``counts`` with ``base_failed``, ``broken_rules`` and ``kept`` for each document."""
    base_failed = reduce(lambda a, b: a | b, [_broken(r) for r in BASE_RULES])
    broken = F.array_compact(F.array(*[F.when(_broken(r), F.lit(r.name)) for r in (*BASE_RULES, *rules)]))
    return counts.select("*", base_failed.alias("base_failed"), broken.alias("broken_rules")).withColumn(
        "kept", F.size("broken_rules") == 0
    )


def passing(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that break no rule, with their columns unchanged.

    The counts are taken on a copy of the row, so columns of any name may come
    along and no join is needed.
    """
    row = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    verdict = apply_rules(measure(row, "row", "text"))
    # A filter would be pushed below the projections and repeat each of them in its condition.
    return verdict.select(F.inline(F.when(F.col("kept"), F.array("row"))))
