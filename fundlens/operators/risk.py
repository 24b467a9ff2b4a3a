"""How much a fund's current stock could lose in a day, and how long it would take to sell."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.numbers import parse_number
from fundlens.functions.text import canonical_ticker
from fundlens.operators.beta import DEFAULT_AS_OF, LOOKBACK_MONTHS, daily_returns, window_bars
from fundlens.operators.holdings import HOLDINGS_SQL_PRELUDE, sql_number
from fundlens.operators.market_cap import FALLBACK_SUFFIX, PRIMARY_SUFFIX

FUND = ("amc", "fund")


def portfolio_value_at_risk(
    stocks: DataFrame, resolved: DataFrame, prices: DataFrame, as_of=DEFAULT_AS_OF, months: int = LOOKBACK_MONTHS
) -> DataFrame:
    """One-day 95% loss of each fund's latest listed stock, by replaying past daily returns on it.

    ``stocks`` are monthly lines with a positive ``value``, ``resolved`` the
    live symbol of each ticker. Weights are summed per symbol first; their
    returns are added up per fund and day before days are ranked, so a fund
    sends one row per trading day to its window.
    """
    last_month = F.date_format(F.lit(as_of).cast("date"), "yyyy-MM")
    per_month = stocks.where(F.col("month_year") <= last_month).groupBy(*FUND, "month_year", "ticker").agg(F.sum("value").alias("value"))
    latest = per_month.groupBy(*FUND).agg(F.max("month_year").alias("month_year"))
    symbols = resolved.where(F.col("symbol").isNotNull())
    held = per_month.join(latest, [*FUND, "month_year"]).join(symbols, "ticker")
    held = held.groupBy(*FUND, "month_year", "symbol").agg(F.sum("value").alias("value"))
    weighted = held.withColumn("weight", F.col("value") / F.sum("value").over(Window.partitionBy(*FUND)))
    bars = window_bars(prices, as_of, months).where((F.col("adj_close") > 0) & ~F.isnan("adj_close"))
    days = weighted.join(daily_returns(bars), "symbol").groupBy(*FUND, "month_year", "trade_date").agg(
        F.sum(F.col("weight") * F.col("daily_return")).alias("earned")
    )
    worst_first = Window.partitionBy(*FUND).orderBy("earned")
    ranked = days.select(
        "*", F.row_number().over(worst_first).alias("place"), F.count(F.lit(1)).over(Window.partitionBy(*FUND)).alias("n_days")
    )
    in_tail = F.col("place") <= F.ceil(F.col("n_days") / 20)
    return (
        ranked.where(F.col("n_days") >= 2)
        .groupBy(*FUND, "month_year", "n_days")
        .agg(
            (F.max(F.when(in_tail, F.col("earned"))) * -100).alias("var_pct"),
            (F.avg(F.when(in_tail, F.col("earned"))) * -100).alias("shortfall_pct"),
            (F.stddev_samp("earned") * 100).alias("volatility_pct"),
        )
    )


def daily_volumes(prices: DataFrame) -> DataFrame:
    """``ticker, month_year, volume``: shares traded on a day of the month, on average, on both exchanges together."""
    listed = prices.where(F.col("symbol").endswith(PRIMARY_SUFFIX) | F.col("symbol").endswith(FALLBACK_SUFFIX))
    days = listed.dropDuplicates(["symbol", "trade_date"]).groupBy("symbol", F.date_format("trade_date", "yyyy-MM").alias("month_year"))
    means = days.agg(F.avg(F.greatest("volume", F.lit(0))).alias("volume"))
    ticker = F.substring("symbol", F.lit(1), F.length("symbol") - len(PRIMARY_SUFFIX))
    return means.groupBy(ticker.alias("ticker"), "month_year").agg(F.sum("volume").alias("volume"))


def liquidity_stress_test(stocks: DataFrame, prices: DataFrame, participation: float = 0.1) -> DataFrame:
    """Days each portfolio needs to sell a quarter, half and nine tenths of its listed stock.

    All holdings sell from the first day, each evenly at ``participation`` of
    its volume. Until the next one is sold out, the portfolio sells at a
    constant rate. A target is met in the first such stretch at whose end
    enough is sold; holdings without volume are never sold.
    """
    portfolio = (*FUND, "month_year")
    lines = stocks.withColumn("_quantity", parse_number("quantity")).where(F.col("_quantity") > 0)
    held = lines.groupBy(*portfolio, canonical_ticker("ticker").alias("ticker")).agg(
        F.sum("value").alias("value"), F.sum("_quantity").alias("quantity")
    )
    traded = held.join(daily_volumes(prices).where(F.col("volume") > 0), ["ticker", "month_year"], "left")
    days = F.col("quantity") / (participation * F.col("volume"))
    per_day = traded.groupBy(*portfolio, days.alias("days")).agg(F.sum("value").alias("value"))
    earlier = Window.partitionBy(*portfolio).orderBy("days").rowsBetween(Window.unboundedPreceding, -1)
    not_earlier = Window.partitionBy(*portfolio).orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    stretches = per_day.select(
        *portfolio,
        "days",
        "value",
        F.coalesce(F.sum(F.when(F.col("days").isNotNull(), F.col("value"))).over(earlier), F.lit(0.0)).alias("gone"),
        F.sum(F.col("value") / F.col("days")).over(not_earlier).alias("rate"),
        F.sum("value").over(Window.partitionBy(*portfolio)).alias("total"),
    )

    def day(percent: int):
        wanted = F.col("total") * percent / 100
        # Sums in another order may differ in the last digits.
        enough = F.col("gone") + F.col("days") * F.col("rate") >= wanted * (1 - 1e-12)
        met = F.least((wanted - F.col("gone")) / F.col("rate"), F.col("days"))
        return F.min(F.when(enough, F.struct("days", met.alias("met"))))["met"].alias(f"days_{percent}")

    unsold = F.coalesce(F.sum(F.when(F.col("days").isNull(), F.col("value"))), F.lit(0.0))
    return stretches.groupBy(*portfolio).agg(
        day(25), day(50), day(90), (unsold / F.max("total") * 100).alias("unsellable_pct")
    )


# Reference SQL: replayed one-day losses, given the resolved listings of ticker_listing_resolution as a table.
PORTFOLIO_VALUE_AT_RISK_SQL = HOLDINGS_SQL_PRELUDE + """,
stocks AS (SELECT * FROM monthly WHERE holding_type = 'Equity Listed' AND value > 0 AND month_year <= '2024-12'),
held AS (SELECT s.amc, s.fund, s.month_year, r.symbol, sum(value) AS v FROM stocks s JOIN resolved r ON s.ticker = r.ticker
    WHERE month_year = (SELECT max(month_year) FROM stocks t WHERE t.amc = s.amc AND t.fund = s.fund) AND r.symbol IS NOT NULL GROUP BY ALL),
bars AS (SELECT DISTINCT symbol, trade_date, adj_close FROM price_bars
    WHERE adj_close > 0 AND NOT isnan(adj_close) AND trade_date > DATE '2022-12-31' AND trade_date <= DATE '2024-12-31'),
returns AS (SELECT symbol, trade_date, adj_close / lag(adj_close) OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS r FROM bars),
days AS (SELECT amc, fund, month_year, trade_date, sum(v * r) / any_value(total) AS r
    FROM (SELECT *, sum(v) OVER (PARTITION BY amc, fund) AS total FROM held) JOIN returns USING (symbol) WHERE r IS NOT NULL GROUP BY ALL),
lists AS (SELECT amc, fund, month_year, count(*) AS n_days, list_sort(list(r)) AS r, stddev_samp(r) AS s FROM days GROUP BY ALL)
SELECT amc, fund, month_year, n_days, -100 * r[ceil(n_days / 20)::INT] AS var_pct,
    -100 * list_avg(r[:ceil(n_days / 20)::INT]) AS shortfall_pct, 100 * s AS volatility_pct FROM lists WHERE n_days >= 2"""
