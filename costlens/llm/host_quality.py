"""Host-level quality rules.

Each document is held against simple text rules.  Failures are summed by host,
and a host's failure rate per rule is shrunk towards the corpus rate with an
empirical beta prior: the fewer documents a host has, the less its own rate
counts.  A host whose shrunk rate passes the limit for any rule is rejected,
with all its documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.llm.rows import doc_struct
from costlens.llm.scratch import stored
from costlens.llm.text_counts import with_text_counts


@dataclass(frozen=True)
class HostRules:
    """Limits of the document rules, and of a host's shrunk failure rate."""

    min_words: int = 50
    max_repeat_percent: int = 50      # words in repeated three-word windows
    max_symbol_percent: int = 25      # symbols per character of a word
    max_dup_line_percent: int = 30    # repeated lines, of the lines with a word
    max_host_rate: float = 0.6

    def failures(self) -> dict[str, Column]:
        """Rule name -> whether the document fails it."""
        n = F.col("n_words")
        return {
            "short": n < self.min_words,
            "repetitive": F.col("n_repeat_words") * 100 > n * self.max_repeat_percent,
            "symbols": F.col("n_symbols") * 100 > F.col("word_chars") * self.max_symbol_percent,
            "dup_lines": F.col("n_dup_lines") * 100 > F.col("n_lines") * self.max_dup_line_percent,
        }


def shrunk_rates(hosts: DataFrame, rules: list[str]) -> DataFrame:
    """Add ``rate_<rule>``: the posterior mean failure rate of each host.

    ``hosts`` has a count ``n`` and failures ``k_<rule>``.  The prior's mean is
    the corpus rate m; its weight follows from the variance between hosts that
    sampling does not explain (method of moments).  If there is none, every
    host gets m.
    """
    stats = []
    for r in rules:
        rate = F.col(f"k_{r}") / F.col("n")
        stats += [F.sum(f"k_{r}").alias(f"k_{r}"), F.var_pop(rate).alias(f"v_{r}")]
    total = hosts.agg(F.sum("n").alias("n"), F.avg(1 / F.col("n")).alias("inv"), *stats).first()
    out = hosts
    for r in rules:
        m = (total[f"k_{r}"] or 0) / total["n"] if total["n"] else 0.0
        between = (total[f"v_{r}"] or 0.0) - m * (1 - m) * (total["inv"] or 0.0)
        if between > 0:
            weight = max(m * (1 - m) / between - 1, 0.0)
            shrunk = (F.col(f"k_{r}") + weight * m) / (F.col("n") + weight)
        else:
            shrunk = F.lit(float(m))
        out = out.withColumn(f"rate_{r}", shrunk)
    return out


def host_quality(docs: DataFrame, text: str = "text", host: str = "source",
                 rules: HostRules = HostRules(),
                 returning: Sequence[str] | None = None) -> DataFrame:
    """Judge every document by its own text and by its host.

    Returns ``doc`` (the input row), the text counts, ``base_failed`` (too
    short or repetitive), ``host_rejected`` and ``kept``.  A null text is empty
    and so fails; documents without a host form one host; repeated rows are
    judged alike; no rows give no rows.

    Documents are measured once and stored.  Hosts are reduced in each task
    before the shuffle, so a host with a third of all documents costs no more
    than another.  The host table is read back with a known size: Spark
    broadcasts it if small and otherwise shuffles, splitting large hosts.
    """
    rows = docs.select(doc_struct(docs, returning), F.col(text).alias("text"), F.col(host).alias("host"))
    failures = rules.failures()
    measured = with_text_counts(rows, "text").drop("text")
    measured = stored(measured, "text-counts")
    hosts = measured.groupBy("host").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count(F.when(failed, 1)).alias(f"k_{name}") for name, failed in failures.items()])
    judged = shrunk_rates(stored(hosts, "host-failures"), list(failures))
    worst = F.greatest(*[F.col(f"rate_{name}") for name in failures])
    verdicts = stored(judged.select(
        F.col("host").alias("judged_host"), (worst > rules.max_host_rate).alias("host_rejected"),
        *[f"rate_{name}" for name in failures]), "host-verdicts")
    return (
        measured.join(verdicts, F.col("host").eqNullSafe(F.col("judged_host")), "left")
        .withColumn("base_failed", failures["short"] | failures["repetitive"])
        .withColumn("kept", ~F.col("base_failed") & ~F.col("host_rejected"))
        .drop("judged_host")
    )
