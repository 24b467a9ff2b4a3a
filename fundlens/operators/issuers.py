"""Which securities and contracts belong to one issuer, and how issuers hang together through their owners."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.functions.text import NA_TOKENS, canonical_ticker
from fundlens.operators.graph import connected_components
from fundlens.operators.groups import materialize
from fundlens.operators.positions import DERIVATIVE_TYPES, STOCK_TYPE


def name_words(name: Column | str) -> Column:
    """The words of a name: runs of letters, marks and digits, in lower case, ``limited`` as ``ltd``."""
    words = F.regexp_extract_all(F.lower(name), F.lit(r"([\p{L}\p{M}\p{Nd}]+)"), F.lit(1))
    return F.transform(words, lambda word: F.when(word == "limited", "ltd").otherwise(word))


def listed_issuers(normalized: DataFrame) -> DataFrame:
    """``issuer, isin, n_isins, n_words`` per name of listed stock, without a final ``ltd``; isin is its most frequent one."""
    lines = normalized.where((F.col("holding_type") == STOCK_TYPE) & F.col("isin").isNotNull() & F.col("name").isNotNull())
    names = lines.groupBy("name", "isin").agg(F.count(F.lit(1)).alias("n")).withColumn("words", name_words("name"))
    more = (F.size("words") > 1) & (F.element_at("words", -1) == "ltd")
    words = F.when(more, F.slice("words", 1, F.size("words") - 1)).otherwise(F.col("words"))
    per_isin = names.where(F.size("words") > 0).groupBy(F.array_join(words, " ").alias("issuer"), "isin").agg(F.sum("n").alias("n"))
    return per_isin.groupBy("issuer").agg(
        F.min(F.struct(-F.col("n"), "isin"))["isin"].alias("isin"),
        F.count(F.lit(1)).alias("n_isins"),
        F.size(F.split("issuer", " ")).alias("n_words"),
    )


def derivative_issuer_links(normalized: DataFrame) -> DataFrame:
    """Each futures or options line with the listed security whose name begins the contract's name.

    The longest such name counts. All beginnings of a contract name are looked
    up by equality, once per distinct name; beginnings longer than any listed
    name can't match and are left out, so a very long text gives few of them.
    """
    issuers = materialize(listed_issuers(normalized))
    longest = issuers.agg(F.max("n_words")).first()[0] or 0
    lines = normalized.where(F.col("holding_type").isin(*DERIVATIVE_TYPES) & F.col("name").isNotNull())
    names = lines.select("name").distinct().withColumn("words", F.slice(name_words("name"), 1, longest))
    beginnings = F.transform("words", lambda _, k: F.array_join(F.slice("words", 1, k + 1), " "))
    found = (
        names.select("name", F.explode(beginnings).alias("issuer"))
        .join(issuers, "issuer")
        .groupBy("name")
        .agg(F.max_by(F.struct("issuer", "isin", "n_isins"), "n_words").alias("found"))
    )
    return lines.join(found, "name", "left").select(
        "line_id", "name", "found.issuer", "found.isin", F.coalesce("found.n_isins", F.lit(0)).alias("n_isins")
    )


def issuer_identity(normalized: DataFrame) -> DataFrame:
    """Listed security ids grouped by issuer: those that shared a ticker at any time, through any number of steps.

    Each ticker links its ids to the smallest of them, so a ticker with very
    many ids gives as many links, not their pairs. Tickers that are null,
    blank or an NA token link nothing.
    """
    ticker = canonical_ticker("ticker")
    lines = normalized.where((F.col("holding_type") == STOCK_TYPE) & F.col("isin").isNotNull())
    pairs = materialize(lines.select("isin", F.when(~ticker.isin(*NA_TOKENS), ticker).alias("ticker")).distinct())
    tickers = pairs.where(F.col("ticker").isNotNull())
    firsts = tickers.groupBy("ticker").agg(F.min("isin").alias("b"))
    parts = connected_components(tickers.join(firsts, "ticker").select(F.col("isin").alias("a"), "b"))
    named = pairs.join(parts, pairs["isin"] == parts["node"], "left").select(
        "isin", "ticker", F.coalesce("component", "isin").alias("issuer_isin")
    )
    named = materialize(named)
    sizes = named.groupBy("issuer_isin").agg(
        F.count_distinct("isin").alias("n_isins"), F.count_distinct("ticker").alias("n_tickers")
    )
    return named.select("isin", "issuer_isin").distinct().join(sizes, "issuer_isin").select("isin", "issuer_isin", "n_isins", "n_tickers")


def common_ownership_rank(equity: DataFrame, d: float = 0.85, precision: float = 1e-8) -> DataFrame:
    """``isin, n_funds, score``: how much trouble elsewhere reaches each security through shared owners.

    ``equity`` are one month's lines with an ISIN and a positive ``value``. A
    shock passes from a security to its owners by their share in it and from
    each owner to all its holdings by their weight; ``score`` solves
    ``score = (1 - d) / n + d * what arrives``. The steps go over the holdings,
    never over pairs of securities. They start from each security's share of
    all value, which the passing alone would leave as it is, and end when no
    score changes by more than the share ``precision``, after some 25 steps
    however the funds hang together.
    """
    fund = ("amc", "fund")
    held = materialize(equity.groupBy(*fund, "isin").agg(F.sum("value").alias("value")))
    securities = held.groupBy("isin").agg(F.sum("value").alias("isin_value"), F.count(F.lit(1)).alias("n_funds"))
    funds = held.groupBy(*fund).agg(F.sum("value").alias("fund_value"))
    links = materialize(
        held.join(securities, "isin").join(funds, [*fund]).select(
            *fund,
            "isin",
            (F.col("value") / F.col("isin_value")).alias("to_fund"),
            (F.col("value") / F.col("fund_value")).alias("to_isin"),
        )
    )
    n, total = securities.agg(F.count(F.lit(1)), F.sum("isin_value")).first()
    scores = materialize(securities.select("isin", "n_funds", (F.col("isin_value") / F.lit(total).cast("double")).alias("score")))

    def step(before: DataFrame, weight: float) -> DataFrame:
        """The next scores, taken ``weight`` times as far from those before the last as passing the shock alone would."""
        sold = links.join(before, "isin").groupBy(*fund).agg(F.sum(F.col("score") * F.col("to_fund")).alias("sold"))
        arriving = links.join(sold, [*fund]).groupBy("isin").agg(F.sum(F.col("sold") * F.col("to_isin")).alias("arriving"))
        passed = F.col("score") + 2 / (2 - d) * ((1 - d) / n + d * F.col("arriving") - F.col("score"))
        return before.join(arriving, "isin").select(
            "isin", "n_funds", F.col("score").alias("previous"), (F.col("previous") + weight * (passed - F.col("previous"))).alias("score")
        )

    # Passing a shock has eigenvalues from 0 to d, so the weights of Chebyshev's method are known beforehand.
    radius, weight = d / (2 - d), 1.0
    scores = scores.withColumn("previous", F.col("score"))
    while n:
        first, weight = weight, 1 / (1 - radius**2 * weight / (2 if weight == 1 else 4))
        scores = materialize(step(step(scores, first), weight))
        weight = 1 / (1 - radius**2 * weight / 4)
        change = scores.agg(F.max(F.abs(F.col("score") / F.col("previous") - 1))).first()[0]
        if change <= precision:
            break
    return scores.select("isin", "n_funds", "score")
