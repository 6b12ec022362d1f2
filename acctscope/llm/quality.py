"""Quality rules for texts, applied as a short-circuit cascade of SQL expressions.

Each rule is a boolean column that is true for a text to reject. On a sample the
cascade measures what a rule costs and how many texts it rejects, and then tries
the rules in order of rejections per cost: a text rejected by an early rule never
reaches the expensive ones. The order changes the time, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctscope.operators.common import materialize

SPACE = " \t\n\x0b\f\r"
SPACES = "[ \\t\\n\\x0B\\f\\r]+"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 8
SAMPLE_ROWS = 2000


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _words(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACES), lambda word: word != "")


def n_words(text: Column) -> Column:
    """Runs of characters other than space and the controls from tab to carriage return."""
    return F.coalesce(F.regexp_count(text, F.lit("[^ \\t\\n\\x0B\\f\\r]+")), F.lit(0)).cast("bigint")


def word_chars(text: Column) -> Column:
    """Code points in words."""
    return F.coalesce(F.length(F.translate(text, SPACE, "")), F.lit(0)).cast("bigint")


def n_symbols(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(SYMBOLS)), F.lit(0)).cast("bigint")


def _lines(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")


def n_dup_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    return _let(_lines(text), lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint")


def n_repeat_words(text: Column) -> Column:
    """Words inside runs of eight words that the text holds twice or more, the first included."""

    def covered(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda run, at: F.struct(run.alias("run"), at.alias("at"))))
        again = lambda rows: F.filter(
            rows,
            lambda row, n: F.coalesce(F.get(rows, n - 1)["run"] == row["run"], F.lit(False))
            | F.coalesce(F.get(rows, n + 1)["run"] == row["run"], F.lit(False)),
        )
        starts = F.sort_array(F.transform(_let(placed, again), lambda row: row["at"]))
        fresh = lambda found: F.transform(found, lambda at, n: F.least(F.lit(WINDOW), F.coalesce(F.get(found, n + 1) - at, F.lit(WINDOW))))
        return F.aggregate(_let(starts, fresh), F.lit(0), lambda total, own: total + own)

    def runs(hashes: Column) -> Column:
        whole = F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - WINDOW + 1, F.lit(0)))
        return F.transform(whole, lambda _, n: F.xxhash64(*[F.get(hashes, n + k) for k in range(WINDOW)]))

    found = _let(F.transform(_words(text), lambda word: F.xxhash64(word)), runs)
    count = _let(found, lambda own: F.when(F.size(F.array_distinct(own)) == F.size(own), 0).otherwise(covered(own)))
    return count.cast("bigint")


MEASURES = {
    "n_words": n_words,
    "word_chars": word_chars,
    "n_symbols": n_symbols,
    "n_dup_lines": n_dup_lines,
    "n_repeat_words": n_repeat_words,
}


def base_rules(measure: Mapping[str, Column]) -> dict[str, Column]:
    """Too few words, or too many of them in repeated runs."""
    return {
        "few_words": measure["n_words"] < 20,
        "repeated_runs": 100 * measure["n_repeat_words"] > 30 * measure["n_words"],
    }


def further_rules(text: Column, measure: Mapping[str, Column]) -> dict[str, Column]:
    """Symbols for prose, shouting, repeated lines, and words too long or short for any language."""
    text = F.coalesce(text, F.lit(""))
    capitals = F.regexp_count(text, F.lit("\\p{Lu}"))
    return {
        "symbols": 100 * measure["n_symbols"] > 30 * measure["n_words"],
        "capitals": 2 * capitals > F.regexp_count(text, F.lit("\\p{L}")),
        "repeated_lines": 2 * measure["n_dup_lines"] > F.size(_lines(text)),
        "word_length": ~measure["word_chars"].between(2 * measure["n_words"], 20 * measure["n_words"]),
    }


def cascade_order(docs: DataFrame, rules: Mapping[str, Column], text: str = "text", sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """The rules' names, most rejections per second on a sample first.

    The sample holds about ``sample_rows`` random rows; it steers the order alone.
    Each rule is timed by itself, less the time of a bare scan.
    """
    sample = materialize(docs.select(text).sample(min(1.0, sample_rows / max(1, docs.count())), seed=5))

    def timed(rule: Column) -> tuple[float, int]:
        began = time.monotonic()
        rejected = sample.agg(F.count_if(rule)).first()[0]
        return time.monotonic() - began, rejected

    timed(F.lit(True))
    scan = timed(F.lit(True))[0]
    rate = {}
    for name, rule in rules.items():
        seconds, rejected = timed(rule)
        rate[name] = rejected / max(seconds - scan, 0.001)
    return sorted(rules, key=lambda name: -rate[name])


def first_rejection(rules: Mapping[str, Column], order: list[str]) -> Column:
    """The first rule in ``order`` that rejects the text, or null; later rules are not evaluated."""
    return F.coalesce(*[F.when(rules[name], F.lit(name)) for name in order])


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows whose text passes every rule, with their columns as they are.

    A null or empty text has too few words and goes.
    """
    measure = {name: make(F.col(text)) for name, make in MEASURES.items()}
    rules = base_rules(measure) | further_rules(F.col(text), measure)
    return docs.where(first_rejection(rules, cascade_order(docs, rules, text)).isNull())


def quality_report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every text's measures and verdict.

    Returns ``key``, the columns of MEASURES, ``base_failed`` (a base rule rejects)
    and ``kept`` (no rule rejects). A null text counts as empty: all measures are
    zero and it fails. Repeated keys give a row each.
    """
    measured = docs.select(key, F.col(text).alias("_text"), *[make(F.col(text)).alias(name) for name, make in MEASURES.items()])
    measure = {name: F.col(name) for name in MEASURES}
    base = base_rules(measure)
    plain = {name: make(F.col(text)) for name, make in MEASURES.items()}
    order = cascade_order(docs, further_rules(F.col(text), plain), text)
    failed = base["few_words"] | base["repeated_runs"]
    passed = first_rejection(further_rules(F.col("_text"), measure), order).isNull()
    return measured.select(key, *MEASURES, failed.alias("base_failed"), F.when(failed, False).otherwise(passed).alias("kept"))
