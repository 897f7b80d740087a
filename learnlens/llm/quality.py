"""Quality rules for corpus documents, compiled from a threshold table.

``RULES`` states, per measure, the range a good document stays in. The measures
are Spark expressions over the whole text and the table becomes one boolean
expression, so a scan is a single projection without user functions or
shuffles. Documents that fail the base rules (too short, or mostly repeated
three-word windows) are rejected whatever the table says.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Java regular expressions; words end only at space and the ASCII controls \t to \r.
WORD_GAP = r"[\x20\x09-\x0D]+"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
NOT_SYMBOLS = r"[^#*$%&|<>]+"
BULLET_LINE = r"^[\x20\x09-\x0D]*(?:[-*•‣▪●]|\d{1,3}[.)])[\x20\x09-\x0D]"
ELLIPSIS_LINE = r"(?:\.\.\.|…)[\x20\x09-\x0D]*$"

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "it", "for", "was", "with", "be", "on", "are",
    "der", "die", "und", "das", "von", "zu", "mit", "den", "ist", "ein", "eine", "nicht", "auf",
    "de", "la", "le", "et", "les", "des", "un", "une", "du", "que", "est", "dans", "pour", "sur",
    "el", "los", "las", "en", "y", "por", "con", "para", "del", "se", "una", "su",
)


class Rule(NamedTuple):
    """A measure and the range (both ends included) that keeps a document."""
    measure: str
    low: float | None
    high: float | None


RULES = (
    Rule("mean_word_chars", 2.0, 12.0),
    Rule("symbol_ratio", None, 0.1),
    Rule("stop_word_ratio", 0.02, None),
    Rule("duplicate_line_ratio", None, 0.5),
    Rule("bullet_line_ratio", None, 0.9),
    Rule("ellipsis_line_ratio", None, 0.3),
)


def bind(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used and
    wherever the optimizer moves the expression: transform over a one-element array."""
    return F.get(F.transform(F.array(value), use), 0)


def repeated_window_words(words: Column) -> Column:
    """Words covered by three-word windows that occur at least twice in the text.

    Windows are compared by 64-bit hash. Sorting (hash, position) pairs puts
    equal windows side by side; every repeated window then adds the words that
    the previous repeated one does not already cover.
    """
    starts = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.struct(F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("h"),
                              i.alias("i")))

    def repeated(ordered: Column) -> Column:
        def same(a, k):
            return F.coalesce(F.get(ordered, k)["h"] == a["h"], F.lit(False))
        hits = F.filter(ordered, lambda a, k: same(a, k + 1) | same(a, k - 1))
        return F.sort_array(F.transform(hits, lambda a: a["i"]))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda p, k: F.when(k == 0, 3).otherwise(
            F.least(F.lit(3), p - F.get(at, k - 1))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, s: total + s)

    return bind(F.sort_array(starts), lambda ordered: bind(repeated(ordered), covered))


def share(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))


def compile_rules(measures: Column, rules=RULES) -> Column:
    """The rule table as one expression: the names of the measures out of range."""
    checks = []
    for rule in rules:
        bad = F.lit(False)
        if rule.low is not None:
            bad = bad | (measures[rule.measure] < rule.low)
        if rule.high is not None:
            bad = bad | (measures[rule.measure] > rule.high)
        checks.append(F.when(bad, F.lit(rule.measure)))
    return F.array_compact(F.array(*checks)) if checks else F.array().cast("array<string>")


def count_parts(parts: Column) -> Column:
    """Counts over the words and lines of a text."""
    words, lines = parts["words"], parts["lines"]

    def matching(pattern: str) -> Column:
        return F.size(F.filter(lines, lambda x: x.rlike(pattern)))

    return F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        parts["n_symbols"].alias("n_symbols"),
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.coalesce(repeated_window_words(words), F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size(F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS))).alias("n_stop_words"),
        matching(BULLET_LINE).alias("n_bullets"), matching(ELLIPSIS_LINE).alias("n_ellipses"))


def take_ratios(counts: Column) -> Column:
    """The counts a caller gets, the measures of the rules and the base verdict."""
    n, lines = counts["n_words"], counts["n_lines"]
    measures = {"mean_word_chars": share(counts["word_chars"], n),
                "symbol_ratio": share(counts["n_symbols"], n),
                "stop_word_ratio": share(counts["n_stop_words"], n),
                "duplicate_line_ratio": share(counts["n_dup_lines"], lines),
                "bullet_line_ratio": share(counts["n_bullets"], lines),
                "ellipsis_line_ratio": share(counts["n_ellipses"], lines)}
    failed = (n < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n)
    return F.struct(*(counts[c].alias(c) for c in COUNTS),
                    *(m.alias(name) for name, m in measures.items()), failed.alias("base_failed"))


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def judgement(text: Column, rules=RULES) -> Column:
    """Counts, measures, ``base_failed``, ``failed_rules`` and ``kept`` of a text, as a struct."""
    body = F.coalesce(text.cast("string"), F.lit(""))
    parts = F.struct(
        F.array_remove(F.split(body, WORD_GAP), "").alias("words"),
        F.filter(F.split(body, "\n"), lambda x: x.rlike(WORD_CHARACTER)).alias("lines"),
        F.length(F.regexp_replace(body, NOT_SYMBOLS, "")).cast("long").alias("n_symbols"))

    def verdict(measured: Column) -> Column:
        names = [*COUNTS, *dict.fromkeys(r.measure for r in RULES), "base_failed"]
        return bind(compile_rules(measured, rules), lambda failed: F.struct(
            *(measured[n].alias(n) for n in names), failed.alias("failed_rules"),
            (~measured["base_failed"] & (F.size(failed) == 0)).alias("kept")))

    return bind(parts, lambda p: bind(count_parts(p), lambda c: bind(take_ratios(c), verdict)))


def judge_documents(docs: DataFrame, text: str = "text", rules=RULES) -> DataFrame:
    """Each row with the fields of ``judgement`` as columns.

    Every row stays, repeated ones too. A null or empty text has no words, so it
    fails the base rules. Input columns named like an added one are replaced.
    """
    judged = docs.withColumn("_judged", judgement(F.col(text), rules))
    names = judged.schema["_judged"].dataType.names
    return judged.withColumns({n: F.col("_judged")[n] for n in names}).drop("_judged")


def keep_documents(docs: DataFrame, text: str = "text", rules=RULES) -> DataFrame:
    """The rows whose text is kept, with their own columns only."""
    return docs.where(judgement(F.col(text), rules)["kept"])
