"""Document quality rules as a ledger of failure bits, with policies applied afterwards.

Every rule is evaluated once per document. The ledger keeps the measurements
and one failure bit per rule, so that a policy (a set of rules) can be applied,
changed or compared later without reading the texts again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.common import read_corpus_table

#: ASCII white space; words are the runs between it.
WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

#: Rule name to the condition on the measurements under which a document fails. The order gives the bits.
RULES = {
    "few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "duplicate_lines": "2 * n_dup_lines > n_lines",
    "capitals": "10 * n_capitals > 4 * word_chars",
}

#: Versioned policies: the rules that reject a document.
POLICIES = {
    "base": ("few_words", "repeated_windows"),
    "strict-1": tuple(RULES),
}


def _bit(rule: str) -> int:
    return 1 << list(RULES).index(rule)


def policy_mask(policy: str) -> int:
    """The failure bits that reject a document under ``policy``."""
    return sum(_bit(rule) for rule in POLICIES[policy])


def _from(items: str, first: int) -> Column:
    """Array column ``items`` from position ``first`` (counted from 1) on."""
    return F.slice(F.col(items), F.lit(first), F.greatest(F.size(items), F.lit(1)))


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and what the rules measure in each whole text.

    ``n_repeat_words`` counts the words in 3-word windows that occur twice or
    more. The windows of a text are sorted by hash, so that equal ones become
    neighbours; the words under their places are then counted once each. Texts
    without a repeated window skip the sort.
    """
    df = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    df = df.select(
        id_col,
        F.filter(F.split("text", "[\\x20\\x09-\\x0D]+"), lambda w: w != "").alias("words"),
        # What is left of a text is short, so that each kind of character is cheap to count.
        F.regexp_replace("text", f"[^A-Z{SYMBOLS}]+", "").alias("marks"),
        F.filter(F.split("text", "\n"), lambda line: F.translate(line, WHITE_SPACE, "") != "").alias("lines"),
    )
    windows = F.greatest(F.size("words") - 2, F.lit(0))
    window = F.arrays_zip(*[F.slice("words", k, windows).alias(f"w{k}") for k in (1, 2, 3)])
    df = df.select(
        id_col,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("marks", "[A-Z]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace("marks", "[^A-Z]+", "")).cast("long").alias("n_capitals"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform(window, lambda w: F.xxhash64(w)).alias("hashes"),
    )
    measured = [c for c in df.columns if c != "hashes"]
    # A window's place takes the low bits of its hash, so that plain numbers are sorted.
    place_bits = F.ceil(F.log2(F.size("hashes") + 1.0)).cast("int")
    placed = F.sort_array(F.transform("hashes", lambda h, i: F.call_function("shiftleft", h, F.col("bits")).bitwiseOR(i)))
    df = df.withColumn("bits", place_bits).select(
        *measured,
        "bits",
        F.when(F.size(F.array_distinct("hashes")) < F.size("hashes"), placed).otherwise(F.array()).alias("sorted"),
    )
    neighbours = F.arrays_zip(
        F.col("sorted").alias("own"),
        _from("sorted", 2).alias("next"),
        F.concat(F.array(F.lit(None)), F.col("sorted")).alias("last"),
    )
    limit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bits"))
    df = df.select(*measured, "sorted", limit.alias("limit"), neighbours.alias("neighbours"))
    repeated = F.filter(
        "neighbours",
        lambda w: (w["own"].bitwiseXOR(w["next"]).between(0, F.col("limit") - 1))
        | (w["own"].bitwiseXOR(w["last"]).between(0, F.col("limit") - 1)),
    )
    df = df.withColumn("places", F.transform(repeated, lambda w: w["own"].bitwiseAND(F.col("limit") - 1)))
    df = df.select(*measured, F.sort_array("places").alias("places"))
    covered = F.zip_with("places", _from("places", 2), lambda a, b: F.least(F.lit(3), b - a))
    return df.select(
        *measured, F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n).alias("n_repeat_words")
    )


def quality_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The measurements of each document and ``failures``, one bit per rule of ``RULES``.

    A null text counts as empty and fails ``few_words``. Repeated rows are
    judged one by one; an empty table gives no rows.
    """
    bits = [F.when(F.expr(rule), _bit(name)).otherwise(0) for name, rule in RULES.items()]
    return measure(docs, id_col, text_col).withColumn("failures", reduce(lambda a, b: a.bitwiseOR(b), bits))


def apply_policy(ledger: DataFrame, policy: str) -> DataFrame:
    """Add ``kept``: whether a document passes every rule of ``policy``."""
    return ledger.withColumn("kept", F.col("failures").bitwiseAND(policy_mask(policy)) == 0)


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of ``policy``: ``n_failed`` documents, and ``n_only`` that no other rule rejects."""
    combined = ledger.groupBy(F.col("failures").bitwiseAND(policy_mask(policy)).alias("failures")).count()
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(_bit(r)).alias("bit")) for r in POLICIES[policy]]))
    failed = F.col("failures").bitwiseAND(F.col("r.bit")) != 0
    only = F.col("failures") == F.col("r.bit")
    return (
        combined.select("failures", "count", rules.alias("r"))
        .groupBy("r.rule")
        .agg(
            F.sum(F.when(failed, F.col("count")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(only, F.col("count")).otherwise(0)).alias("n_only"),
        )
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measurements, whether it fails the base policy, and whether the strict policy keeps it."""
    ledger = quality_ledger(read_corpus_table(spark, data_dir, "documents"))
    return apply_policy(ledger, "strict-1").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (F.col("failures").bitwiseAND(policy_mask("base")) != 0).alias("base_failed"),
        "kept",
        "failures",
    )
