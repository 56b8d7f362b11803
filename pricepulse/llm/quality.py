"""Quality rules for documents, judged alone and by their host."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepulse.session import materialize

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5


@dataclass(frozen=True)
class QualityRules:
    """Limits of the rules.

    A document fails with fewer than ``min_words`` words, or if more than
    ``max_repeat_pct`` percent of them lie in repeated five-word windows.  A
    host is rejected if its shrunken failure rate exceeds ``max_host_failure``.
    """

    min_words: int = 10
    max_repeat_pct: int = 20
    max_host_failure: float = 0.5


def _repeated_words(windows: Column, repeats: Column) -> Column:
    """Words covered by the windows whose hash is among ``repeats``, those that occur twice or more.

    A few repeats are looked up one by one; with many, windows are sorted so
    that equal ones are neighbours.  Both give the same positions.
    """
    few = F.array_compact(F.transform(windows, lambda h, i: F.when(F.array_contains(repeats, h), i)))
    pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    # Neighbouring pairs: where hashes agree, both positions are repeats.
    both = F.zip_with(pairs, F.slice(pairs, 2, F.greatest(F.size(pairs) - 1, F.lit(0))),
                      lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    many = F.sort_array(F.array_distinct(F.flatten(F.array_compact(both))))
    starts = F.when(F.size(repeats) <= 32, few).otherwise(many)
    return F.aggregate(
        starts, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda s, at: F.struct((at + WINDOW).alias("end"), (s["n"] + at + WINDOW - F.greatest(at, s["end"])).alias("n")),
        lambda s: s["n"])


def _occur_again(values: Column) -> Column:
    """The distinct values that occur twice or more in an array of numbers."""
    ordered = F.sort_array(values)
    again = F.zip_with(ordered, F.slice(ordered, 2, F.greatest(F.size(ordered) - 1, F.lit(0))),
                       lambda a, b: F.when(a == b, a))
    return F.array_distinct(F.array_compact(again))


def with_text_measures(docs: DataFrame, carry: list[str], rules: QualityRules = QualityRules()) -> DataFrame:
    """The measures of each text, beside the columns ``carry`` of ``docs`` as the struct ``row``.

    Only JVM expressions are used.  A text whose five-word windows are all
    different, the common case, is settled by one hash set.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    visible = text
    for symbol in SYMBOLS:
        visible = F.replace(visible, F.lit(symbol), F.lit(""))
    words = F.split(F.btrim(text, F.lit(" \t\n\x0b\x0c\r")), SPACES)
    split = docs.select(
        F.struct(*carry).alias("row"), words.alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        (F.char_length(text) - F.char_length(visible)).cast("long").alias("n_symbols"))
    n = F.size("words")
    # Items are read one by one: slice() would copy the whole array for every window.
    windows = F.when(n >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.greatest(n - WINDOW, F.lit(0))),
        lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(WINDOW)))))
    chars = F.char_length(F.array_join("words", ""))
    hashed = split.select("row", "n_symbols", F.when(chars == 0, 0).otherwise(n).cast("long").alias("n_words"),
                          chars.cast("long").alias("word_chars"),
                          (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                          windows.alias("windows"))
    has_repeats = F.size("windows") > F.size(F.array_distinct("windows"))
    found = hashed.withColumn("repeats", F.when(has_repeats, _occur_again(F.col("windows"))))
    repeated = F.when(F.col("repeats").isNull(), 0).otherwise(_repeated_words(F.col("windows"), F.col("repeats")))
    measured = found.withColumn("n_repeat_words", repeated.cast("long"))
    failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_pct * F.col("n_words"))
    return measured.select("row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           failed.alias("base_failed"))


def host_verdicts(measured: DataFrame, host: str, rules: QualityRules) -> DataFrame:
    """One row per host: documents, failures, shrunken failure rate and verdict.

    The hosts' failure rates are taken as draws from a beta distribution fitted
    to them by moments.  Its mean and strength pull the rate of a host with few
    documents towards the common rate, so a handful of bad pages does not
    condemn a host.
    """
    hosts = measured.select(F.col("row")[host].alias("host"), F.col("base_failed").cast("int").alias("failed")) \
        .where(F.col("host").isNotNull()).groupBy("host").agg(
            F.count(F.lit(1)).alias("n"), F.sum("failed").alias("failed"))
    hosts = materialize(hosts, "host-failures")
    mean, strength = _beta_prior(hosts)
    rate = (F.col("failed") + mean * strength) / (F.col("n") + strength)
    judged = hosts.select("host", rate.alias("host_failure_rate"), (rate <= rules.max_host_failure).alias("host_kept"))
    return materialize(judged, "host-verdicts")


def _beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Mean and strength (the sum of both parameters) of the fitted beta distribution."""
    n, failed = F.col("n").cast("double"), F.col("failed").cast("double")
    total, total_failed, count, squares, spread = hosts.agg(
        F.sum(n), F.sum(failed), F.count(n), F.sum(n * n), F.sum(failed * failed / n)).first()
    if not total:
        return 0.0, 0.0
    mean, free = total_failed / total, count - 1
    noise, room = mean * (1 - mean), total - squares / total - free
    # The share of the rates' variance that lies between hosts, not within them.
    between = ((spread - total * mean * mean) / noise - free) / room if noise and room > 0 else 0.0
    return mean, 1 / min(max(between, 1e-6), 0.999) - 1


def _judge(docs: DataFrame, carry: list[str], host: str, rules: QualityRules) -> DataFrame:
    measured = materialize(with_text_measures(docs, carry, rules), "quality-measures")
    hosts = host_verdicts(measured, host, rules)
    kept = ~F.col("base_failed") & F.coalesce(F.col("host_kept"), F.lit(True))
    return measured.join(hosts, F.col("row")[host] == F.col("host"), "left").withColumn("kept", kept)


def judge_documents(docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()) -> DataFrame:
    """Each document's measures, its host's failure rate and the verdict ``kept``.

    A null or empty text has no words and fails.  A document without a host is
    judged alone.  Repeated rows are judged and counted each.  Other columns are
    not read; an empty table gives no rows.
    """
    return _judge(docs, ["doc_id", host], host, rules).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "host_failure_rate")


def keep_good_documents(docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()) -> DataFrame:
    """The rows of ``docs`` that pass, with their own columns."""
    return _judge(docs, docs.columns, host, rules).where("kept").select("row.*")
