"""A ledger of quality rules: measure once, decide as often as needed.

Every rule is evaluated once per document. Its outcome is a bit, kept with the measurements behind
it. A policy is a named, versioned set of rules, so applying or comparing policies only needs bit
operations on the ledger and never reads the texts again.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from myceliq.llm.text_blocks import row_blocks

SYMBOLS = b"#*$%&|<>"
MEASUREMENTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_marks"]


def _share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def rules() -> dict[str, Column]:
    """Each rule and when a document fails it. A rule's place is its bit in the ledger, so new ones go to the end."""
    return {
        "few_words": F.col("n_words") < 50,
        "repeated_words": 100 * F.col("n_repeat_words") > 50 * F.col("n_words"),
        "word_length": ~_share("word_chars", "n_words").between(2, 15),
        "symbols": _share("n_symbols", "n_words") > 0.2,
        "repeated_lines": _share("n_dup_lines", "n_lines") > 0.5,
        "upper_case": _share("n_upper", "word_chars") > 0.4,
        "exclamation": _share("n_marks", "n_words") > 0.5,
    }


@dataclass(frozen=True)
class Policy:
    """A versioned choice of rules; a document is kept if it passes all of them."""

    name: str
    version: int
    rules: tuple[str, ...]

    def mask(self) -> int:
        order = list(rules())
        return sum(1 << order.index(rule) for rule in self.rules)


BASE = Policy("base", 1, ("few_words", "repeated_words"))
PROSE = Policy("prose", 1, (*BASE.rules, "word_length", "symbols", "repeated_lines", "upper_case", "exclamation"))


def measure(text: str) -> tuple[int, ...]:
    """The MEASUREMENTS of one text. Words are runs of characters other than ASCII white space."""
    data = text.encode()
    words = data.split()
    lines = Counter(line for line in data.split(b"\n") if line and not line.isspace())
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(distinct := set(windows)) < len(windows):
        del distinct
        seen = Counter(windows)
        covered = 0  # words up to here are counted
        for at, window in enumerate(windows):
            if seen[window] > 1:
                repeated += at + 3 - max(at, covered)
                covered = at + 3
    return (
        len(words),
        len(b"".join(words).decode()),
        len(data) - len(data.translate(None, SYMBOLS)),
        sum(lines.values()) - len(lines),
        repeated,
        sum(lines.values()),
        len(data) - len(data.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")),
        data.count(b"!"),
    )


def ledger(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, MEASUREMENTS, failures) of every row: bit i of ``failures`` is set if rule i fails.

    Whole texts are measured; a null text has no words. Repeated rows are measured one by one.
    """

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in row_blocks(batch, "text"):
                rows = [measure(text or "") for text in block.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([block.column("doc_id"), *(pa.array(c, pa.int64()) for c in zip(*rows))], ["doc_id", *MEASUREMENTS])

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    schema = ", ".join([f"doc_id {rows.schema['doc_id'].dataType.simpleString()}", *(f"{m} long" for m in MEASUREMENTS)])
    bits = [F.when(fails, F.lit(1 << i)).otherwise(F.lit(0)) for i, fails in enumerate(rules().values())]
    return rows.mapInArrow(measured, schema).withColumn("failures", sum(bits[1:], bits[0]).cast("long"))


def fails(policy: Policy) -> Column:
    """Whether a ledger row fails a policy."""
    return F.col("failures").bitwiseAND(F.lit(policy.mask())) != 0


def ablations(entries: DataFrame, policy: Policy) -> DataFrame:
    """(policy, version, rule, failed, failed_alone) per rule: how many documents fail it, and fail nothing else of the policy.

    The second figure is how many more documents the policy would keep without the rule. Ledger rows
    are first counted by their failure bits, of which there are few combinations.
    """
    counts = entries.groupBy(F.col("failures").bitwiseAND(F.lit(policy.mask())).alias("bits")).count()
    order = list(rules())
    each = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(1 << order.index(r)).cast("long").alias("bit")) for r in policy.rules)))
    failed = F.col("bits").bitwiseAND(F.col("bit")) != 0
    sums = counts.select("bits", "count", each.alias("r")).select("bits", "count", "r.rule", "r.bit").groupBy("rule").agg(
        F.sum(F.when(failed, F.col("count")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("count")).otherwise(0)).alias("failed_alone"),
    )
    return sums.select(F.lit(policy.name).alias("policy"), F.lit(policy.version).alias("version"), "rule", "failed", "failed_alone")
