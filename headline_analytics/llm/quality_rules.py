"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one bit per failed rule, so that policies (versioned sets of rules) are
applied, compared and ablated later with bitwise arithmetic, without reading
texts again.  Everything is built from DataFrame functions.

Null and empty texts have no words: all measurements are 0 and the rule on
short texts fails.  Rows are judged one by one, so repeated rows get equal
results; other columns of the input are not read.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
WINDOW_WORDS = 8


@dataclass(frozen=True)
class Rule:
    """A document fails the rule when ``fails(measurements)`` is true."""

    name: str
    fails: Callable[[Column], Column]


#: The position of a rule is its bit in the ledger; append new rules at the end.
RULES = [
    Rule("too_few_words", lambda m: m["n_words"] < 20),
    Rule("repeated_passages", lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"]),
    Rule("many_symbols", lambda m: 10 * m["n_symbols"] > m["n_words"]),
    Rule("repeated_lines", lambda m: (m["n_dup_lines"] > 2) & (100 * m["n_dup_lines"] > 30 * m["n_lines"])),
    Rule("stuttering", lambda m: 100 * m["n_stutter_words"] > 30 * m["n_words"]),
    Rule("very_short_words", lambda m: m["word_chars"] < 2 * m["n_words"]),
    Rule("very_long_words", lambda m: m["word_chars"] > 25 * m["n_words"]),
]


@dataclass(frozen=True)
class Policy:
    """A versioned choice of rules; a document is kept if it passes all of them."""

    version: str
    rules: tuple[str, ...] = field(default_factory=tuple)

    @property
    def mask(self) -> int:
        names = [rule.name for rule in RULES]
        return sum(1 << names.index(name) for name in set(self.rules))


BASE_POLICY = Policy("base", ("too_few_words", "repeated_passages"))
PROSE_POLICY = Policy("prose-1", tuple(rule.name for rule in RULES))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` over a value that is evaluated once."""
    return F.transform(F.array(value), body)[0]


def _zip_shifted(values: Column, by: int, f: Callable[[Column, Column], Column]) -> Column:
    """``f`` of each element and the one ``by`` places later, where both exist."""
    n = F.greatest(F.size(values) - by, F.lit(0))
    return F.zip_with(F.slice(values, F.lit(1), n), F.slice(values, F.lit(1 + by), n), f)


def _window_hashes(hashes: Column) -> Column:
    """A hash for each run of eight words, built from runs of one, two and four."""
    for by in (1, 2, 4):
        hashes = _let(hashes, partial(_paired_hashes, by))
    return hashes


def _paired_hashes(by: int, hashes: Column) -> Column:
    return _zip_shifted(hashes, by, lambda a, b: F.xxhash64(a, b))


def _covered_words(hashes: Column) -> Column:
    """Words inside windows whose hash occurs at least twice."""

    def repeated(ordered: Column) -> Column:
        # A window is repeated if a neighbour in the order of hashes equals it.
        pairs = _zip_shifted(
            ordered, 1, lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>"))
        )
        return F.sort_array(F.array_distinct(F.flatten(pairs)))

    def covered(starts: Column) -> Column:
        gaps = _zip_shifted(starts, 1, lambda a, b: F.least(b - a, F.lit(WINDOW_WORDS)))
        return F.aggregate(gaps, F.lit(WINDOW_WORDS), lambda total, gap: total + gap)

    ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return _let(_let(ordered, repeated), covered)


def measurements(text: Column) -> Column:
    """A struct of the figures that the rules judge."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, SPACES), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))

    def of_words(w: Column) -> Column:
        hashes = F.transform(w, lambda word: F.xxhash64(word))
        repeats = _let(
            hashes,
            lambda one: F.struct(
                F.size(F.filter(_zip_shifted(one, 1, lambda a, b: a == b), lambda same: same)).alias("stutter"),
                _let(
                    _window_hashes(one),
                    lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), _covered_words(h)).otherwise(F.lit(0)),
                ).alias("windows"),
            ),
        )
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeats.alias("repeats"),
        )

    def of_lines(rows: Column) -> Column:
        return F.struct(
            F.size(rows).cast("long").alias("n_lines"),
            (F.size(rows) - F.size(F.array_distinct(rows))).cast("long").alias("n_dup_lines"),
        )

    return _let(
        F.struct(_let(words, of_words).alias("w"), _let(lines, of_lines).alias("l")),
        lambda m: F.struct(
            m["w"]["n_words"].alias("n_words"),
            m["w"]["word_chars"].alias("word_chars"),
            m["w"]["repeats"]["windows"].cast("long").alias("n_repeat_words"),
            m["w"]["repeats"]["stutter"].cast("long").alias("n_stutter_words"),
            m["l"]["n_lines"].alias("n_lines"),
            m["l"]["n_dup_lines"].alias("n_dup_lines"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        ),
    )


def failure_bits(measured: Column) -> Column:
    """One bit for each failed rule of ``RULES``."""
    bits = F.lit(0).cast("long")
    for bit, rule in enumerate(RULES):
        bits = bits.bitwiseOR(F.when(rule.fails(measured), F.lit(1 << bit).cast("long")).otherwise(F.lit(0).cast("long")))
    return bits


def rule_ledger(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: its id, the measurements and ``failed`` (the failure bits)."""
    measured = documents.select(F.col(id_column), measurements(F.col(text_column)).alias("m"))
    return measured.select(id_column, "m.*", failure_bits(F.col("m")).alias("failed"))


def passes(failed: Column, policy: Policy) -> Column:
    """Whether a document with these failure bits is kept under ``policy``."""
    return failed.bitwiseAND(F.lit(policy.mask).cast("long")) == 0


def ablations(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Per rule of ``policy``: documents that fail it, and those that only it rejects."""
    hit = F.col("failed").bitwiseAND(F.lit(policy.mask).cast("long"))
    counted = ledger.groupBy(hit.alias("hit")).agg(F.count("*").alias("n"))
    rows = [(rule.name, 1 << bit) for bit, rule in enumerate(RULES) if rule.name in policy.rules]
    sums = counted.agg(
        *(F.coalesce(F.sum(F.when(F.col("hit").bitwiseAND(F.lit(bit).cast("long")) != 0, F.col("n"))), F.lit(0)).alias(f"{name}_failed") for name, bit in rows),
        *(F.coalesce(F.sum(F.when(F.col("hit") == bit, F.col("n"))), F.lit(0)).alias(f"{name}_only") for name, bit in rows),
    )
    each = [F.struct(F.lit(name).alias("rule"), F.col(f"{name}_failed").alias("n_failed"), F.col(f"{name}_only").alias("n_only_this")) for name, _ in rows]
    return sums.select(F.inline(F.array(*each)))


def keep_good(documents: DataFrame, policy: Policy = PROSE_POLICY, text_column: str = "text") -> DataFrame:
    """The documents that ``policy`` keeps, with all their columns."""
    return documents.where(passes(failure_bits(measurements(F.col(text_column))), policy))
