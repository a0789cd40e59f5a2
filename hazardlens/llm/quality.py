"""Document quality rules, applied as a cascade that stops at the first failure.

Every rule is a Spark expression over a text and its words.  ``order_rules``
measures on a sample what each rule costs and how many documents it rejects,
and puts the rules with the most rejections per cost first.  ``judge`` joins
the rules in that order with AND, which Spark evaluates only up to the first
false one, so costly rules run on few documents.  The order changes the run
time, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardlens.session import stored

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "[#*$%&|<>]"
CAPITALS = "[A-Z]"
WINDOW = 3
SAMPLE_ROWS = 2000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The runs of characters other than space, tab, LF, VT, FF and CR."""
    return F.array_remove(F.split(text, f"[{SPACES}]+"), "")


def count_of(text: Column, characters: str) -> Column:
    return F.regexp_count(text, F.lit(characters)).cast("long")


def n_dup_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    return let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long")


def n_repeat_words(words: Column) -> Column:
    """Words inside 3-word windows that occur at least twice in the text, first occurrences included."""
    def hashes(found: Column) -> Column:
        return F.transform(F.slice(found, 1, F.greatest(F.size(found) - (WINDOW - 1), F.lit(0))),
                           lambda word, i: F.xxhash64(word, F.get(found, i + 1), F.get(found, i + 2)))

    def repeated(ordered: Column) -> Column:
        # Sorted by hash, equal windows are neighbours.
        before = F.filter(ordered, lambda window, i: window["hash"] == F.get(ordered, i + 1)["hash"])
        after = F.filter(ordered, lambda window, i: window["hash"] == F.get(ordered, i - 1)["hash"])
        return F.sort_array(F.array_distinct(F.transform(F.concat(before, after), lambda window: window["at"])))

    def covered(starts: Column) -> Column:
        # Each window adds its words up to the next repeated window's start.
        own = F.transform(starts, lambda at, i: F.least(F.coalesce(F.get(starts, i + 1) - at, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(own, F.lit(0), lambda total, n: total + n)

    def count(found: Column) -> Column:
        places = F.sort_array(F.transform(found, lambda value, i: F.struct(value.alias("hash"), i.alias("at"))))
        return (F.when(F.size(F.array_distinct(found)) == F.size(found), 0)
                .otherwise(let(let(places, repeated), covered)))

    return let(let(words, hashes), count).cast("long")


@dataclass(frozen=True)
class Rule:
    """A named test that good documents pass, given the text and its words."""

    name: str
    passes: Callable[[Column, Column], Column]


RULES = (
    Rule("enough_words", lambda text, words: F.size(words) >= 50),
    Rule("few_repeats", lambda text, words: 100 * n_repeat_words(words) <= 50 * F.size(words)),
    Rule("few_symbols", lambda text, words: 100 * count_of(text, SYMBOLS) <= 3 * F.length(text)),
    Rule("few_capitals", lambda text, words: 100 * count_of(text, CAPITALS) <= 20 * F.length(text)),
    Rule("few_repeated_lines", lambda text, words: 100 * n_dup_lines(text) <= 50 * F.size(F.split(text, "\n"))),
)


def _texts(docs: DataFrame, text_col: str) -> DataFrame:
    """Each row of ``docs`` as a struct, with its text (null: empty) and words."""
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(text_col, F.lit("")).alias("text"))
    return rows.withColumn("words", words_of(F.col("text")))


def order_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, *, text_col: str = "text",
                sample_rows: int = SAMPLE_ROWS, seed: int = 0) -> list[Rule]:
    """The rules by rejections per second of run time on a sample of about ``sample_rows`` documents."""
    share = min(1.0, sample_rows / max(1, docs.count()))
    sample = stored(docs.select(text_col).sample(share, seed), "quality-sample")

    def measure(failed: Column) -> tuple[int, float]:
        began = time.monotonic()
        count = _texts(sample, text_col).agg(F.count_if(failed), F.sum(F.size("words"))).first()[0]
        return count, time.monotonic() - began

    measure(F.lit(False))  # the first run also loads and compiles code
    least = measure(F.lit(False))[1]
    gain = {}
    for rule in rules:
        rejected, seconds = measure(~rule.passes(F.col("text"), F.col("words")))
        gain[rule.name] = rejected / max(seconds - least, 0.001)
    return sorted(rules, key=lambda rule: -gain[rule.name])


def verdict(rules: Sequence[Rule], text: Column, words: Column) -> Column:
    """True if the text passes every rule; rules after the first failed one aren't evaluated."""
    def passed(found: Column) -> Column:
        return reduce(Column.__and__, (rule.passes(text, found) for rule in rules))

    return let(words, passed) if rules else F.lit(True)


def good_documents(docs: DataFrame, rules: Sequence[Rule] = RULES, *, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass all rules, unchanged.  A null text counts as empty, and fails."""
    ordered = order_rules(docs, rules, text_col=text_col)
    text = F.coalesce(text_col, F.lit(""))
    return docs.where(verdict(ordered, text, words_of(text)))


def quality_report(docs: DataFrame, rules: Sequence[Rule] = RULES, *, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per document: its measures and whether it is kept.

    ``base_failed`` says that the text has under 50 words, or that over half of
    them lie in repeated 3-word windows; such documents are never kept.  The
    others are kept if they pass the cascade of ``rules``.  Null and empty
    texts have no words and fail.  Repeated rows each get their row.
    """
    measures = (_texts(docs, text_col)
                .select(F.col("row")[id_col].alias(id_col), "text", "words", F.size("words").cast("long").alias("n_words"),
                        F.length(F.array_join("words", "")).cast("long").alias("word_chars"), count_of(F.col("text"), SYMBOLS).alias("n_symbols"),
                        n_dup_lines(F.col("text")).alias("n_dup_lines"),
                        n_repeat_words(F.col("words")).alias("n_repeat_words")))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    # The base measures are known by now, so the cascade skips the rules they decide.
    rest = [rule for rule in order_rules(docs, rules, text_col=text_col) if rule.name not in ("enough_words", "few_repeats")]
    return (measures.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & verdict(rest, F.col("text"), F.col("words")))
            .drop("text", "words"))
