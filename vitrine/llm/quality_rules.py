"""Quality rules as a ledger of failure bits.

Every rule is evaluated once for each document. The ledger keeps what was
measured and one bit for each rule that failed, so a policy (a versioned set
of rules) is a bit mask: changing it, or asking what each rule alone removes,
reads the small ledger and never the texts again.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.storage import documents
from vitrine.llm.words import Words, map_texts, mix, range_hashes, repeated, window_hashes

#: Words in the windows whose repetition inside a text is measured.
REPEAT_WINDOW = 8

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_capitals",
    "n_exclamations",
)


@dataclass(frozen=True)
class Rule:
    """``fails`` holds for documents that break the rule; ``bit`` never
    changes, so stored ledgers keep their meaning."""

    bit: int
    name: str
    fails: str


RULES = (
    Rule(0, "few_words", "n_words < 20"),
    Rule(1, "repeated_windows", "100 * n_repeat_words > 30 * n_words"),
    Rule(2, "symbols", "10 * n_symbols > n_words"),
    Rule(3, "repeated_lines", "2 * n_dup_lines > n_lines"),
    Rule(4, "capitals", "10 * n_capitals > 3 * word_chars"),
    Rule(5, "exclamations", "10 * n_exclamations > 3 * n_words"),
    Rule(6, "word_length", "word_chars < 2 * n_words or word_chars > 15 * n_words"),
)

#: Policies by version; a stored ledger can be judged by any of them.
POLICIES = {
    "base": ("few_words", "repeated_windows"),
    "2024-1": ("few_words", "repeated_windows", "symbols", "repeated_lines"),
    "2025-1": tuple(rule.name for rule in RULES),
}
CURRENT_POLICY = "2025-1"


def policy_mask(policy: str) -> int:
    """The bits of the rules that ``policy`` applies."""
    return sum(1 << rule.bit for rule in RULES if rule.name in POLICIES[policy])


def _measure(column: pa.Array) -> list[pa.Array]:
    """The measures of each text, in the order of ``MEASURES``."""
    words, n = Words.of(column), len(column)
    texts, data = words.texts, words.texts.data

    at = words.windows(REPEAT_WINDOW)
    text = mix(words.text_of[at].astype(np.uint64))
    _, again = repeated(window_hashes(words.hashes(), REPEAT_WINDOW)[at] + text)
    covered = np.zeros(len(words.start) + REPEAT_WINDOW, np.int32)
    np.add.at(covered, at[again], 1)
    np.add.at(covered, at[again] + REPEAT_WINDOW, -1)
    covered = np.flatnonzero(np.cumsum(covered) > 0)

    begin, end, first = texts.runs(data != ord("\n"))
    filled = np.searchsorted(words.start, begin) < np.searchsorted(words.start, end)
    line_text = np.repeat(np.arange(n), np.diff(first))[filled]
    later, _ = repeated(range_hashes(data, begin, end)[filled] + mix(line_text.astype(np.uint64)))

    characters = (data & 0xC0) != 0x80
    spaces = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    measured = {
        "n_words": words.counts,
        "word_chars": texts.counts(characters & ~spaces),
        "n_symbols": texts.counts(_SYMBOLS[data]),
        "n_lines": np.bincount(line_text, minlength=n),
        "n_dup_lines": np.bincount(line_text[later], minlength=n),
        "n_repeat_words": np.diff(np.searchsorted(covered, words.first)),
        "n_capitals": texts.counts((data >= ord("A")) & (data <= ord("Z"))),
        "n_exclamations": texts.counts(data == ord("!")),
    }
    return [pa.array(measured[name].astype(np.int64)) for name in MEASURES]


def _failed_rules() -> Column:
    """The bits of all rules that a row of measures fails."""
    bits = [F.when(F.expr(rule.fails), F.lit(1 << rule.bit)).otherwise(0) for rule in RULES]
    return sum(bits[1:], bits[0]).cast("long")


def rule_ledger(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): what was measured, and
    ``failed_rules`` with the bit of every rule that failed.

    A null or empty text has no words and fails ``few_words`` only. Rows with
    a null or repeated id are judged like any other; other columns are ignored.
    """

    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch([batch.column("doc_id"), *_measure(batch.column("text"))], ["doc_id", *MEASURES])

    schema = ", ".join(["doc_id long", *(f"{name} long" for name in MEASURES)])
    measured = map_texts(docs.select(F.col("doc_id").cast("long"), "text"), measure, schema)
    return measured.withColumn("failed_rules", _failed_rules())


def passes(policy: str = CURRENT_POLICY) -> Column:
    """Whether a row of the ledger passes ``policy``."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy_mask(policy))) == 0


def accepted_documents(docs: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """The rows of ``docs`` that pass ``policy``, with all their columns, in
    one pass and without a shuffle."""
    # The columns travel as one, so that none can clash with a measure.
    packed = docs.select(F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row"), "text")
    kind = packed.schema["row"].dataType.simpleString()

    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch([batch.column("row"), *_measure(batch.column("text"))], ["row", *MEASURES])

    schema = ", ".join([f"row {kind}", *(f"{name} long" for name in MEASURES)])
    measured = map_texts(packed, measure, schema).withColumn("failed_rules", _failed_rules())
    return measured.where(passes(policy)).select("row.*")


def ablations(ledger: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """Per rule of ``policy``: documents that fail it, documents that fail no
    other rule (leaving the rule out would keep them), and documents kept.

    The ledger is first counted by its failure bits, so at most one row for
    each combination of rules goes on.
    """
    mask = policy_mask(policy)
    patterns = ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask)).alias("bits")).count()
    rules = [r for r in RULES if mask >> r.bit & 1]
    rule = F.explode(F.array(*(F.struct(F.lit(r.name).alias("name"), F.lit(1 << r.bit).alias("bit")) for r in rules)))
    fails = F.col("bits").bitwiseAND(F.col("rule.bit")) != 0
    return (
        patterns.select("bits", "count", rule.alias("rule"))
        .groupBy(F.col("rule.name").alias("rule"))
        .agg(
            F.coalesce(F.sum(F.when(fails, F.col("count"))), F.lit(0)).alias("n_failed"),
            F.coalesce(F.sum(F.when(F.col("bits") == F.col("rule.bit"), F.col("count"))), F.lit(0)).alias("n_only"),
            F.coalesce(F.sum(F.when(F.col("bits") == 0, F.col("count"))), F.lit(0)).alias("n_kept"),
        )
    )


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the rules measured on every document, whether it fails the base
    policy, and whether the current policy keeps it."""
    base_failed = ~passes("base")
    return rule_ledger(documents(spark, source_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & passes()).alias("kept"),
        "failed_rules",
    )
