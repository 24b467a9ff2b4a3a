"""Netted exposure by sector and the beta left after hedging, from netted positions.

A position row pairs one stock leg with one derivative leg on the same
issuer, so a leg matched several times appears on several rows. These views
first fold the rows back to one row per leg (a grouped aggregate keyed by the
leg's line id, whose groups are as small as the number of legs it was
matched with), then aggregate the legs per portfolio. Every accepted leg
counts once, matched or not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.operators.groups import share
from fundlens.operators.positions import PORTFOLIO

STOCK = "stock"
DERIVATIVE = "derivative"


def position_legs(positions: DataFrame) -> DataFrame:
    """One row per leg of the netted positions: kind, line id, portfolio, issuer and value.

    Each position row is read once and yields its stock and its derivative
    leg, so the netting plan runs a single time. ``ticker`` and ``sector``
    are the filled stock attributes of the leg's rows; when a derivative
    leg's rows disagree (it was matched to stock legs with different
    attributes) the smallest text is taken.
    """
    def side(kind: str, id_col: str, value_col: str):
        return F.struct(
            F.lit(kind).alias("kind"), F.col(id_col).alias("line_id"), F.col(value_col).alias("value")
        )

    sides = F.array(
        side(STOCK, "stock_line_id", "investment_value_stock"),
        side(DERIVATIVE, "fno_line_id", "investment_value_fno"),
    )
    legs = positions.select(*PORTFOLIO, "name", "ticker_stock", "sector_stock", F.explode(sides).alias("leg"))
    return (
        legs.where(F.col("leg.line_id").isNotNull())
        .groupBy(F.col("leg.kind").alias("kind"), F.col("leg.line_id").alias("line_id"), *PORTFOLIO)
        .agg(
            F.min("name").alias("name"),
            F.min("ticker_stock").alias("ticker"),
            F.min("sector_stock").alias("sector"),
            F.max("leg.value").alias("value"),
        )
    )


def sector_net_exposure(positions: DataFrame) -> DataFrame:
    """Per portfolio and sector: stock value, derivative value and net exposure.

    ``net_exposure_pct`` is (stock + derivative value) / stock value * 100,
    null when the stock value is 0. A null sector is its own group.
    """
    legs = position_legs(positions)
    is_stock = F.col("kind") == STOCK
    agg = legs.groupBy(*PORTFOLIO, "sector").agg(
        F.count(F.when(is_stock, 1)).alias("n_stock_legs"),
        F.count(F.when(~is_stock, 1)).alias("n_derivative_legs"),
        F.coalesce(F.sum(F.when(is_stock, F.col("value"))), F.lit(0.0)).alias("stock_value"),
        F.coalesce(F.sum(F.when(~is_stock, F.col("value"))), F.lit(0.0)).alias("derivative_value"),
    )
    net = F.col("stock_value") + F.col("derivative_value")
    return agg.select(
        *PORTFOLIO,
        "sector",
        "n_stock_legs",
        "n_derivative_legs",
        "stock_value",
        "derivative_value",
        net.alias("net_value"),
        share(net, F.col("stock_value")).alias("net_exposure_pct"),
    )


def leg_tickers(legs: DataFrame) -> DataFrame:
    """Distinct non-empty tickers of ``position_legs``, the set whose listings need resolving."""
    return legs.select("ticker").where(F.col("ticker").isNotNull() & (F.col("ticker") != "")).distinct()


def portfolio_net_beta(legs: DataFrame, resolved: DataFrame, betas: DataFrame) -> DataFrame:
    """Per portfolio: the value-weighted beta of its stock, and of stock plus derivatives.

    Only legs whose ticker has a beta contribute. With ``B`` the stock value
    that has a beta, ``gross_beta`` is sum(stock value * beta) / B and
    ``net_beta`` is sum((stock or derivative) value * beta) / B, so a short
    future on a held stock lowers ``net_beta`` by the hedged share of that
    stock's weight times its beta. ``beta_coverage_pct`` is B over all stock
    value. ``legs`` comes from ``position_legs``; ``resolved`` maps ticker to
    live symbol; ``betas`` holds symbol and beta.
    """
    per_ticker = resolved.join(betas.select("symbol", "beta"), "symbol", "left").select(
        F.col("ticker").alias("_b_ticker"), "beta"
    )
    rated = legs.join(per_ticker, legs["ticker"] == per_ticker["_b_ticker"], "left")
    is_stock = F.col("kind") == STOCK
    has = F.col("beta").isNotNull()
    agg = rated.groupBy(*PORTFOLIO).agg(
        F.coalesce(F.sum(F.when(is_stock, F.col("value"))), F.lit(0.0)).alias("stock_value"),
        F.coalesce(F.sum(F.when(~is_stock, F.col("value"))), F.lit(0.0)).alias("derivative_value"),
        F.sum(F.when(is_stock & has, F.col("value"))).alias("_b"),
        F.sum(F.when(is_stock & has, F.col("value") * F.col("beta"))).alias("_gross"),
        F.sum(F.when(has, F.col("value") * F.col("beta"))).alias("_net"),
    )
    return agg.select(
        *PORTFOLIO,
        "stock_value",
        "derivative_value",
        F.try_divide("_gross", "_b").alias("gross_beta"),
        F.try_divide("_net", "_b").alias("net_beta"),
        share(F.coalesce(F.col("_b"), F.lit(0.0)), F.col("stock_value")).alias("beta_coverage_pct"),
    )


def portfolio_features(weights: DataFrame, net: DataFrame, cap_mix: DataFrame, betas: DataFrame) -> DataFrame:
    """One row per portfolio of the weights table: concentration, net exposure, size mix and beta.

    A class without stock has 0 percent; a portfolio without listed stock, or
    whose stock sums to 0, has no size mix.
    """
    keys = ["amc", "fund", "period"]
    portfolios = weights.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.first("total_investment_value").alias("total_investment_value"),
        F.first("hhi_index").alias("hhi_index"),
    )
    classes = {f"{size}_cap_pct": f"{size.title()} Cap" for size in ("small", "mid", "large")} | {"unknown_cap_pct": "Unknown"}
    share = F.when(F.col("share_pct").isNotNull(), F.lit(0.0))
    mix = cap_mix.groupBy(*keys).agg(
        *[
            F.sum(F.when(F.col("classification") == name, F.col("share_pct")).otherwise(share)).alias(column)
            for column, name in classes.items()
        ]
    )
    return (
        portfolios.join(net.select(*keys, "net_exposure_pct"), keys, "left")
        .join(mix, keys, "left")
        .join(betas, keys, "left")
        .select(
            *keys,
            "n_lines",
            "total_investment_value",
            "hhi_index",
            "net_exposure_pct",
            *classes,
            F.col("portfolio_beta").alias("beta"),
            F.col("coverage_pct").alias("beta_coverage_pct"),
        )
    )
