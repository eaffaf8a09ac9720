"""Quality rules kept as a ledger: measure once, decide as often as needed.

``ledger`` evaluates every rule once per document and stores one failure bit
per rule beside the measurements. A policy is a named set of rules; applying
one, or asking what a rule costs, reads only the bits. Everything is built-in
column functions, so no text leaves the JVM and nothing is shuffled until the
ablation sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.text import word_array

# Rule name and when a document with measurements ``m`` fails it. A rule's
# place in this list is its bit, so new rules go to the end.
RULES = (
    ("too_short", lambda m: m["n_words"] < 50),
    ("repeated_windows", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"]),
    ("symbols", lambda m: 10 * m["n_symbols"] > 3 * m["n_words"]),
    ("repeated_lines", lambda m: 10 * m["n_dup_lines"] > 3 * m["n_lines"]),
    ("shouting", lambda m: 2 * m["n_upper"] > m["word_chars"]),
    ("word_length", lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 15 * m["n_words"])),
)

# Rules that each version of the policy enforces.
POLICIES = {
    "base": ("too_short", "repeated_windows"),
    "v1": ("too_short", "repeated_windows", "symbols", "repeated_lines"),
    "v2": ("too_short", "repeated_windows", "symbols", "repeated_lines", "shouting", "word_length"),
}

def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` reads it."""
    return F.transform(F.array(value), use)[0]


def _repeat_words(words: Column) -> Column:
    """Words in 3-word windows that occur twice or more, the first occurrence included."""

    def covered(at: Column) -> Column:
        # Window starts in ascending order: each adds up to 3 words not yet covered by the next one.
        return F.aggregate(
            at,
            F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
            lambda s, p: F.struct((s["n"] + F.least(F.lit(3), p - s["last"])).alias("n"), p.alias("last")),
            lambda s: s["n"],
        )

    def repeated(ordered: Column) -> Column:
        def twin(x: Column, i: Column) -> Column:
            return (F.get(ordered, i - 1)["h"] == x["h"]) | (F.get(ordered, i + 1)["h"] == x["h"])

        return F.array_sort(F.transform(F.filter(ordered, lambda x, i: F.coalesce(twin(x, i), F.lit(False))), lambda x: x["i"]))

    def from_hashes(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            covered(_let(ordered, repeated))
        )

    hashes = F.transform(
        F.slice(words, 1, F.size(words) - 2), lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))
    )
    return F.when(F.size(words) < 4, F.lit(0)).otherwise(_let(hashes, from_hashes))


# Where each measurement stands in what _measure returns.
MEASUREMENTS = {
    "n_words": ("words", "n"),
    "word_chars": ("chars", "n"),
    "n_symbols": ("chars", "symbols"),
    "n_dup_lines": ("lines", "repeated"),
    "n_repeat_words": ("words", "repeated"),
    "n_lines": ("lines", "n"),
    "n_upper": ("chars", "upper"),
}


def _measure(text: Column) -> Column:
    """The counts of a text, grouped by what they are taken from."""

    def of_joined(joined: Column) -> Column:
        def count(pattern: str) -> Column:
            return F.length(joined) - F.length(F.regexp_replace(joined, pattern, ""))

        return F.struct(
            F.length(joined).alias("n"), count(r"[#*$%&|<>]+").alias("symbols"), count(r"\p{Lu}+").alias("upper")
        )

    def of_words(words: Column) -> Column:
        counts = F.struct(F.size(words).alias("n"), _repeat_words(words).alias("repeated"))
        return F.struct(counts.alias("words"), _let(F.array_join(words, ""), of_joined).alias("chars"), of_lines.alias("lines"))

    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    of_lines = _let(
        lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("repeated"))
    )
    return _let(word_array(text), of_words)


def _flat(m: Column) -> Column:
    return F.struct(*(m[a][b].cast("bigint").alias(name) for name, (a, b) in MEASUREMENTS.items()))


def ledger(docs: DataFrame) -> DataFrame:
    """``docs`` (any columns; ``text`` is read) with a struct column ``ledger``.

    It holds the measurements as bigint and ``failed``, one bit per rule of
    ``RULES``; a column of that name is replaced. Null and empty texts have no
    words and lines: all counts are 0 and ``too_short`` fails. Repeated rows
    each get their own ledger. Window equality is judged on 64-bit hashes.
    """

    def judged(m: Column) -> Column:
        bits = F.lit(0).cast("bigint")
        for k, (_, fails) in enumerate(RULES):
            bits = bits.bitwiseOR(F.when(fails(m), F.lit(1 << k)).otherwise(F.lit(0)).cast("bigint"))
        return F.struct(*(m[name].alias(name) for name in MEASUREMENTS), bits.alias("failed"))

    measured = _let(_measure(F.coalesce(F.col("text"), F.lit(""))), _flat)
    return docs.withColumn("ledger", _let(measured, judged))


def mask(policy: str) -> int:
    """The bits of the rules a policy enforces."""
    names = [name for name, _ in RULES]
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def passes(policy: str, failed: str = "ledger.failed") -> Column:
    """Whether a document fails none of the policy's rules."""
    return F.col(failed).bitwiseAND(F.lit(mask(policy))) == 0


def ablation(ledgers: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents failing it, and those failing no other rule of it.

    The second figure is what dropping the rule would bring back. Only the
    stored bits are read; an empty table gives zeros.
    """
    enforced, failed = mask(policy), "ledger.failed"
    names = [(k, name) for k, (name, _) in enumerate(RULES) if name in POLICIES[policy]]
    sums = ledgers.agg(
        *(F.expr(f"count_if({failed} & {1 << k} <> 0)").alias(f"all_{k}") for k, _ in names),
        *(F.expr(f"count_if({failed} & {enforced} = {1 << k})").alias(f"only_{k}") for k, _ in names),
    )
    rows = ", ".join(f"'{name}', all_{k}, only_{k}" for k, name in names)
    return sums.select(F.expr(f"stack({len(names)}, {rows}) AS (rule, n_failed, n_regained)"))
