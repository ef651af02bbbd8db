"""Quality rules on documents and on the hosts they come from, in SQL expressions only.

Each document is measured on its whole text. Hard rules decide by themselves.
Softer rules have limits that are set per host, by how often documents of that host
break any rule: stricter at hosts that fail more often than all do, and up to twice as
high at hosts that hardly fail. A host's rate is shrunk towards the overall rate by a
beta prior fitted to all hosts, so a host with few documents is not judged by chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotline.llm.shared import broadcast_if_small, stage, texts

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Softer limits as they hold at a host with the overall failure rate.
MAX_SYMBOL_PERCENT = 30
MAX_DUP_LINE_PERCENT = 30


def measure(docs: DataFrame) -> DataFrame:
    """doc_id, source and the counts that the rules read, one row per document.

    n_repeat_words counts the words inside any three-word window that occurs at
    least twice in the text. Windows are sorted by a hash, so equal ones meet
    and the cost grows with n log n in a text's length. A null text has no words.
    """
    trimmed = F.btrim("text", F.lit(WHITE_SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    # Each step is a column of its own, so that no later step computes an earlier one again.
    return (
        texts(docs, "source")
        .select(
            "doc_id",
            "source",
            F.char_length(F.translate("text", WHITE_SPACE, "")).cast("long").alias("word_chars"),
            (F.char_length("text") - F.char_length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
            words.alias("words"),
            lines.alias("lines"),
        )
        .withColumn("windows", _sorted_windows("words"))
        .withColumn("repeated", _repeated_starts("windows"))
        .select(
            "doc_id",
            "source",
            F.size("words").cast("long").alias("n_words"),
            "word_chars",
            "n_symbols",
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            _covered("repeated").alias("n_repeat_words"),
        )
    )


def _sorted_windows(words: str) -> Column:
    """(hash, position) of each three-word window, equal windows side by side."""
    return F.expr(
        f"""sort_array(transform(
            slice({words}, 3, size({words})),
            (third, i) -> struct(xxhash64({words}[i], {words}[i + 1], third) AS hash, i AS at)))"""
    )


def _repeated_starts(windows: str) -> Column:
    """Positions of the windows that have an equal one, in order."""
    return F.expr(
        f"""sort_array(transform(
            filter({windows}, (w, i) -> coalesce(w.hash = get({windows}, i - 1).hash, false)
                                     OR coalesce(w.hash = get({windows}, i + 1).hash, false)),
            w -> w.at))"""
    )


def _covered(starts: str) -> Column:
    """Words under three-word windows at these positions, overlaps counted once."""
    steps = f"transform({starts}, (at, i) -> least(3, coalesce(get({starts}, i + 1) - at, 3)))"
    return F.expr(f"aggregate({steps}, 0L, (sum, n) -> sum + n)")


def host_rates(documents: DataFrame) -> DataFrame:
    """Per source: documents, failures, the shrunk failure rate and what the softer limits are multiplied by.

    `documents` has source and failed. The beta prior has the overall rate as its
    mean; its weight, in documents, follows from how far the hosts' rates spread.
    """
    hosts = documents.groupBy("source").agg(
        F.count("*").alias("n"), F.sum(F.col("failed").cast("long")).alias("n_failed")
    )
    hosts = stage(hosts, "hosts")
    total = hosts.agg(F.sum("n").alias("n"), F.sum("n_failed").alias("failed")).first()
    mean = (total["failed"] or 0) / max(total["n"] or 0, 1)
    squares = F.sum(F.col("n") * (F.col("n_failed") / F.col("n") - mean) ** 2) / F.sum("n")
    spread = hosts.agg(squares.alias("v")).first()["v"] or 0.0
    # Hosts that hardly differ say little by themselves, so their prior weighs much.
    weight = min(max(mean * (1 - mean) / max(spread, 1e-9) - 1, 1.0), 1e6)
    hosts = hosts.withColumn("rate", (F.col("n_failed") + mean * weight) / (F.col("n") + weight))
    return hosts.withColumn("leniency", 2 * mean / (F.col("rate") + mean) if mean else F.lit(1.0))


def over_soft_limits(leniency: Column) -> Column:
    """Whether a measured document has too many symbols or repeated lines, with both limits times `leniency`."""
    return (100 * F.col("n_symbols") > MAX_SYMBOL_PERCENT * leniency * F.greatest("n_words", F.lit(1))) | (
        100 * F.col("n_dup_lines") > MAX_DUP_LINE_PERCENT * leniency * F.greatest("n_lines", F.lit(1))
    )


def apply_rules(docs: DataFrame) -> DataFrame:
    """Measure every document, judge its host, and say whether it stays.

    Returns per input row doc_id, source, the counts of `measure`, base_failed
    (too short, or mostly repeated), odd (over a softer limit as it holds at an
    average host), host_rate and kept (neither base_failed nor over the softer
    limits of its own host). Documents without a source count as one host; repeated rows count each.
    """
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    odd = over_soft_limits(F.lit(1.0))
    measured = stage(measure(docs).withColumns({"base_failed": base_failed, "odd": odd}), "measured")
    rates = stage(host_rates(measured.select("source", (F.col("base_failed") | F.col("odd")).alias("failed"))), "rates")
    rates = rates.select(F.col("source").alias("host"), F.col("rate").alias("host_rate"), "leniency")
    judged = measured.join(broadcast_if_small(rates), F.col("source").eqNullSafe(F.col("host")), "left").drop("host")
    return judged.withColumn("kept", ~F.col("base_failed") & ~over_soft_limits(F.col("leniency"))).drop("leniency")
