"""Heuristic document quality rules, compiled into one projection.

A rule is a line of a threshold table: a metric and the range it must stay
in. All metrics are built-in expressions over the text, so the whole table is
evaluated in a single pass over ``documents`` without a shuffle.

A null text counts as empty: no words, and the base rules reject it. Repeated
rows are judged one by one. Extra columns of the input are dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm.words import SPACES, WORD_PATTERN, bind, words
from stationlake.sources.tables import read_table

SYMBOLS = "#*$%&|<>"

# Frequent function words of English, German, Spanish and French.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for", "with", "was", "are", "as", "on", "be",
    "der", "die", "das", "und", "ist", "ein", "eine", "nicht", "von", "mit", "zu", "den", "im",
    "el", "la", "los", "las", "de", "que", "y", "en", "un", "una", "por", "con", "es", "se",
    "le", "les", "des", "et", "une", "du", "est", "dans", "pour", "qui", "sur", "au", "ne",
)


@dataclass(frozen=True)
class Rule:
    """``metric`` (an SQL expression over the counts) must lie in [low, high]."""

    name: str
    metric: str
    low: float | None = None
    high: float | None = None

    def broken(self) -> Column:
        metric = F.expr(self.metric)
        tests = []
        if self.low is not None:
            tests.append(metric < self.low)
        if self.high is not None:
            tests.append(metric > self.high)
        broken = tests[0] if len(tests) == 1 else tests[0] | tests[1]
        return F.coalesce(broken, F.lit(False))


# Rejected before anything else: too short, or mostly repeated phrases.
BASE_RULES = (
    Rule("too_few_words", "n_words", low=50),
    Rule("repeated_phrases", "100 * n_repeat_words / nullif(n_words, 0)", high=50),
)

# Ratios of whole texts. The bounds leave room for compound-rich languages and for tables.
RATIO_RULES = (
    Rule("word_length", "word_chars / nullif(n_words, 0)", low=2, high=15),
    Rule("symbols", "n_symbols / nullif(n_words, 0)", high=0.1),
    Rule("stop_words", "n_stop_words / nullif(n_words, 0)", low=0.005),
    Rule("repeated_lines", "n_dup_lines / nullif(n_lines, 0)", high=0.5),
)


def _covered(positions: Column, width: int) -> Column:
    """How many places the ``width``-long windows starting at sorted ``positions`` cover."""
    return bind(
        positions,
        lambda p: F.aggregate(
            F.transform(p, lambda at, i: F.least(F.lit(width), F.coalesce(F.get(p, i + 1) - at, F.lit(width)))),
            F.lit(0),
            lambda total, n: total + n,
        ),
    )


def _windows(found: Column, width: int) -> Column:
    """A 64-bit hash of each ``width``-word window."""
    last = F.size(found) - width
    return F.when(
        last >= 0,
        F.transform(
            F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
            lambda i: F.xxhash64(*[F.get(found, i + k) for k in range(width)]),
        ),
    ).otherwise(F.array().cast("array<bigint>"))


def repeated_words(found: Column, width: int = 3) -> Column:
    """Words that lie in a ``width``-word window found twice or more, the first one included.

    Sorting the bare hashes tells whether anything repeats at all; only texts
    where something does pay for sorting hashes with their positions.
    """

    def locate(hashes: Column) -> Column:
        keyed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        positions = bind(
            keyed,
            lambda s: F.sort_array(F.transform(
                F.filter(s, lambda x, i: (F.get(s, i + 1)["h"] == x["h"])
                         | ((i > 0) & (F.get(s, F.greatest(i - 1, F.lit(0)))["h"] == x["h"]))),
                lambda x: x["i"],
            )),
        )
        return _covered(positions, width)

    return bind(
        _windows(found, width),
        lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(locate(h)),
    )


def text_counts(text: Column) -> Column:
    """A struct of all counts that the rules compare."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD_PATTERN))
    from_words = bind(
        words(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            repeated_words(w).cast("long").alias("n_repeat_words"),
            F.size(F.filter(w, lambda x: F.lower(x).isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
        ),
    )
    from_lines = bind(
        lines,
        lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        ),
    )
    return F.struct(
        from_words.alias("w"),
        from_lines.alias("l"),
        F.length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
    )


def judge_quality(
    documents: DataFrame,
    base_rules: tuple[Rule, ...] = BASE_RULES,
    ratio_rules: tuple[Rule, ...] = RATIO_RULES,
) -> DataFrame:
    """One row per document: its counts, ``base_failed``, ``kept`` and ``broken_rules``."""
    counts = documents.select("doc_id", text_counts(F.col("text")).alias("c")).select(
        "doc_id", "c.w.n_words", "c.word_chars", "c.n_symbols", "c.l.n_dup_lines", "c.w.n_repeat_words",
        "c.l.n_lines", "c.w.n_stop_words",
    )
    base_failed = F.lit(False)
    for rule in base_rules:
        base_failed = base_failed | rule.broken()
    broken = F.array_compact(F.array(*[
        F.when(rule.broken(), F.lit(rule.name)) for rule in (*base_rules, *ratio_rules)
    ]))
    return counts.withColumns({"base_failed": base_failed, "broken_rules": broken}).withColumn(
        "kept", F.size("broken_rules") == 0
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict of every row of ``documents``."""
    return judge_quality(read_table(spark, root, "documents"))
