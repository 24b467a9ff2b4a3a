"""Daily returns, listing resolution and betas against an index, from a price table.

A beta is the sample covariance of a symbol's daily returns with the
index's, divided by the index's sample variance over the same paired dates.
Returns are simple returns over each series' previous available price, taken
before pairing, so a missing day is bridged by the last known price.

Per-symbol windows are bounded by the number of trading days in a series. The
index's returns have one row per trading day of the look-back period, a
bound fixed by the calendar, so they are broadcast to the pairing join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

INDEX_SYMBOL = "^NSEI"
DEFAULT_AS_OF = dt.date(2024, 12, 31)
LOOKBACK_MONTHS = 24
LIVE_DAYS = 7


def _as_of(as_of) -> F.Column:
    return F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of)))


def clean_bars(prices: DataFrame) -> DataFrame:
    """One bar per (symbol, trade_date), exact duplicates counted once."""
    return prices.select("symbol", "trade_date", "adj_close").dropDuplicates(["symbol", "trade_date"])


def daily_returns(prices: DataFrame) -> DataFrame:
    """Simple daily return per symbol over the previous bar with a price.

    Bars with a null price are dropped first; a previous price of 0 gives no
    row; each series' first bar has no return.
    """
    bars = clean_bars(prices).where(F.col("adj_close").isNotNull())
    w = Window.partitionBy("symbol").orderBy("trade_date")
    prev = F.lag("adj_close").over(w)
    with_prev = bars.withColumn("_prev", prev)
    return with_prev.where(F.col("_prev").isNotNull() & (F.col("_prev") != 0)).select(
        "symbol", "trade_date", "adj_close", (F.col("adj_close") / F.col("_prev") - 1).alias("daily_return")
    )


def window_bars(prices: DataFrame, as_of=DEFAULT_AS_OF, months: int = LOOKBACK_MONTHS) -> DataFrame:
    """Bars with trade_date after ``as_of`` minus ``months`` calendar months and up to ``as_of``."""
    a = _as_of(as_of)
    return clean_bars(prices).where((F.col("trade_date") > F.add_months(a, -months)) & (F.col("trade_date") <= a))


def live_symbols(prices: DataFrame, as_of=DEFAULT_AS_OF, days: int = LIVE_DAYS) -> DataFrame:
    """Symbols with a priced bar in the ``days`` days up to ``as_of``."""
    a = _as_of(as_of)
    return (
        prices.where(
            F.col("adj_close").isNotNull()
            & (F.col("trade_date") >= F.date_sub(a, days - 1))
            & (F.col("trade_date") <= a)
        )
        .select("symbol")
        .distinct()
    )


def resolve_listings(tickers: DataFrame, prices: DataFrame, as_of=DEFAULT_AS_OF, days: int = LIVE_DAYS) -> DataFrame:
    """Live exchange symbol per ticker: ``.NS`` if live, else ``.BO`` if live, else null."""
    live = live_symbols(prices, as_of, days)
    ns = live.select(F.col("symbol").alias("_ns"))
    bo = live.select(F.col("symbol").alias("_bo"))
    joined = tickers.join(ns, F.concat("ticker", F.lit(".NS")) == F.col("_ns"), "left").join(
        bo, F.concat("ticker", F.lit(".BO")) == F.col("_bo"), "left"
    )
    return joined.select("ticker", F.coalesce("_ns", "_bo").alias("symbol"))


def trailing_price_window(resolved: DataFrame, prices: DataFrame, as_of=DEFAULT_AS_OF,
                          months: int = LOOKBACK_MONTHS, index: str = INDEX_SYMBOL) -> DataFrame:
    """Bars of the resolved symbols and the index over the look-back window."""
    symbols = resolved.where(F.col("symbol").isNotNull()).select("symbol").union(
        resolved.sparkSession.range(1).select(F.lit(index).alias("symbol"))
    ).distinct()
    return window_bars(prices, as_of, months).join(symbols, "symbol", "left_semi")


def _paired(returns: DataFrame, index: str) -> DataFrame:
    idx = F.broadcast(
        returns.where(F.col("symbol") == index).select("trade_date", F.col("daily_return").alias("index_return"))
    )
    return returns.join(idx, "trade_date").select("symbol", "trade_date", "daily_return", "index_return")


def _beta_stats(pairs: DataFrame, keys) -> DataFrame:
    return pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.covar_samp("daily_return", "index_return").alias("covariance"),
        F.var_samp("index_return").alias("index_variance"),
    )


def return_covariances(resolved: DataFrame, prices: DataFrame, as_of=DEFAULT_AS_OF,
                       months: int = LOOKBACK_MONTHS, index: str = INDEX_SYMBOL) -> DataFrame:
    """Covariance with the index and index variance per resolved symbol, over shared return dates."""
    returns = daily_returns(trailing_price_window(resolved, prices, as_of, months, index))
    stats = _beta_stats(_paired(returns, index), ["symbol"])
    symbols = resolved.where(F.col("symbol").isNotNull()).select("symbol").distinct()
    out = symbols.join(stats, "symbol", "left")
    return out.select(
        "symbol",
        F.coalesce("n_pairs", F.lit(0)).cast("long").alias("n_pairs"),
        F.when(F.col("n_pairs") >= 2, F.col("covariance")).alias("covariance"),
        F.when(F.col("n_pairs") >= 2, F.col("index_variance")).alias("index_variance"),
    )


def symbol_betas(prices: DataFrame, as_of=DEFAULT_AS_OF, months: int = LOOKBACK_MONTHS,
                 index: str = INDEX_SYMBOL) -> DataFrame:
    """Beta of every symbol in the price table against the index (the index's own beta is 1)."""
    returns = daily_returns(window_bars(prices, as_of, months))
    stats = _beta_stats(_paired(returns, index), ["symbol"])
    symbols = prices.select("symbol").distinct()
    out = symbols.join(stats, "symbol", "left")
    beta = F.when(F.col("n_pairs") >= 2, F.try_divide(F.col("covariance"), F.col("index_variance")))
    return out.select("symbol", F.coalesce("n_pairs", F.lit(0)).cast("long").alias("n_pairs"), beta.alias("beta"))


def attach_beta(positions: DataFrame, resolved: DataFrame, betas: DataFrame) -> DataFrame:
    """Each position with its ticker's live symbol and that symbol's beta (one beta per ticker)."""
    per_ticker = resolved.join(betas.select("symbol", "beta"), "symbol", "left").select(
        F.col("ticker").alias("_b_ticker"), F.col("symbol"), F.col("beta")
    )
    joined = positions.join(per_ticker, positions["ticker_stock"] == per_ticker["_b_ticker"], "left")
    return joined.select(*positions.columns, "symbol", "beta")


def portfolio_beta(valued: DataFrame, resolved: DataFrame, betas: DataFrame) -> DataFrame:
    """Value-weighted beta of each portfolio's listed stock and the share of value with a beta."""
    equity = valued.where(F.col("holding_type") == "Equity Listed")
    per_ticker = resolved.join(betas.select("symbol", "beta"), "symbol", "left").select(
        F.col("ticker").alias("_b_ticker"), "beta"
    )
    lines = equity.join(per_ticker, equity["ticker"] == per_ticker["_b_ticker"], "left")
    has = F.col("beta").isNotNull()
    agg = lines.groupBy("amc", "fund", "period").agg(
        F.sum(F.when(has, F.col("value") * F.col("beta"))).alias("_vb"),
        F.sum(F.when(has, F.col("value"))).alias("_vwith"),
        F.sum("value").alias("_vall"),
    )
    return agg.select(
        "amc",
        "fund",
        "period",
        F.try_divide("_vb", "_vwith").alias("portfolio_beta"),
        (F.try_divide(F.coalesce("_vwith", F.lit(0.0)), "_vall") * 100.0).alias("coverage_pct"),
    )


def listing_liveness(prices: DataFrame, as_of=DEFAULT_AS_OF, days: int = LIVE_DAYS, index: str = INDEX_SYMBOL) -> DataFrame:
    """Last priced trading day of each exchange symbol up to ``as_of`` and whether it is live."""
    a = _as_of(as_of)
    priced = F.col("adj_close").isNotNull() & (F.col("trade_date") <= a)
    last = prices.where(F.col("symbol") != index).groupBy("symbol").agg(
        F.max(F.when(priced, F.col("trade_date"))).alias("last_trade_date")
    )
    live = (F.col("last_trade_date") >= F.date_sub(a, days - 1)) & (F.col("last_trade_date") <= a)
    return last.select("symbol", "last_trade_date", F.coalesce(live, F.lit(False)).alias("is_live"))


def _weekdays_before(day_number: F.Column) -> F.Column:
    """Number of Monday-Friday days in [1970-01-01, day) for a day number from ``unix_date``."""
    weeks = F.floor(day_number / 7)
    rem = day_number - weeks * 7
    # 1970-01-01 was a Thursday: days 0..6 of a week are Thu Fri Sat Sun Mon Tue Wed.
    partial = F.element_at(F.array(*[F.lit(x) for x in (0, 1, 2, 2, 2, 3, 4)]), (rem + 1).cast("int"))
    return weeks * 5 + partial


def price_bar_quality(prices: DataFrame) -> DataFrame:
    """Per symbol: distinct days, duplicate rows, null and zero prices, and missing weekdays."""
    per_day = prices.groupBy("symbol", "trade_date").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max(F.col("adj_close").isNull().cast("int")).alias("_null"),
        F.max((F.col("adj_close") == 0).cast("int")).alias("_zero"),
    )
    weekday = F.dayofweek("trade_date").between(2, 6).cast("int")
    agg = per_day.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_days"),
        (F.sum("_rows") - F.count(F.lit(1))).alias("n_duplicate_rows"),
        F.coalesce(F.sum("_null"), F.lit(0)).cast("long").alias("n_null_adj"),
        F.coalesce(F.sum("_zero"), F.lit(0)).cast("long").alias("n_zero_adj"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.sum(weekday).alias("_weekday_bars"),
    )
    span = _weekdays_before(F.unix_date("last_date") + 1) - _weekdays_before(F.unix_date("first_date"))
    return agg.select(
        "symbol",
        "n_days",
        F.col("n_duplicate_rows").cast("long").alias("n_duplicate_rows"),
        "n_null_adj",
        "n_zero_adj",
        "first_date",
        "last_date",
        (span - F.col("_weekday_bars")).cast("long").alias("n_missing_weekdays"),
    )


#: Count, both means, and the sums of products and of squared index returns around the means.
_MOMENTS = ("n", "x", "y", "xy", "yy")


def _merged_moments(a: Column, b: Column) -> Column:
    """The moments of two sets of paired returns together."""
    n = a["n"] + b["n"]
    part, dx, dy = b["n"] / n, b["x"] - a["x"], b["y"] - a["y"]
    return F.struct(
        n.alias("n"),
        (a["x"] + dx * part).alias("x"),
        (a["y"] + dy * part).alias("y"),
        (a["xy"] + b["xy"] + dx * dy * a["n"] * part).alias("xy"),
        (a["yy"] + b["yy"] + dy * dy * a["n"] * part).alias("yy"),
    )


def rolling_betas(prices: DataFrame, first_month: str = "2023-07", last_month: str = "2024-12",
                  window_months: int = 12, index: str = INDEX_SYMBOL) -> DataFrame:
    """Month-end betas over a trailing ``window_months`` window for every non-index symbol.

    Returns come from each symbol's whole series. The window of month M holds
    the dates of months M - window_months + 1 .. M. Paired dates are reduced
    to moments per symbol and month; only these go to the month ends whose
    window holds them, where at most ``window_months`` are merged.
    """
    first = F.to_date(F.lit(first_month + "-01"))
    last = F.to_date(F.lit(last_month + "-01"))
    # Only dates inside some window matter once the returns exist.
    in_span = (F.col("trade_date") >= F.add_months(first, 1 - window_months)) & (
        F.col("trade_date") < F.add_months(last, 1)
    )
    pairs = _paired(daily_returns(prices).where(in_span), index).where(F.col("symbol") != index)
    n = F.count(F.lit(1)).cast("double")
    monthly = pairs.groupBy("symbol", F.trunc("trade_date", "month").alias("month")).agg(
        n.alias("n"),
        F.avg("daily_return").alias("x"),
        F.avg("index_return").alias("y"),
        (F.covar_pop("daily_return", "index_return") * n).alias("xy"),
        (F.var_pop("index_return") * n).alias("yy"),
    )
    offsets = F.sequence(F.lit(0), F.lit(window_months - 1))
    spread = monthly.select("*", F.explode(offsets).alias("_k")).withColumn("_m", F.add_months("month", F.col("_k")))
    windows = spread.where((F.col("_m") >= first) & (F.col("_m") <= last)).groupBy("symbol", "_m").agg(
        F.sort_array(F.collect_list(F.struct("month", *_MOMENTS))).alias("_months")
    )
    none = F.struct(*[F.lit(0.0).alias(c) for c in _MOMENTS])
    stats = windows.select("symbol", "_m", F.aggregate("_months", none, _merged_moments).alias("s"))
    beta = F.when(F.col("s.n") >= 2, F.try_divide("s.xy", "s.yy"))
    return stats.select(
        "symbol", F.last_day("_m").alias("month_end"), F.col("s.n").cast("long").alias("n_pairs"), beta.alias("beta")
    )


# Reference SQL: daily returns per symbol.
DAILY_RETURNS_SQL = """
WITH b AS (SELECT DISTINCT symbol, trade_date, adj_close FROM price_bars WHERE adj_close IS NOT NULL),
r AS (SELECT symbol, trade_date, adj_close,
             lag(adj_close) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev FROM b)
SELECT symbol, trade_date, adj_close, adj_close / prev - 1 AS daily_return
FROM r WHERE prev IS NOT NULL AND prev <> 0"""

# Reference SQL: last priced day and liveness per exchange symbol at 2024-12-31.
LISTING_LIVENESS_SQL = """
SELECT symbol, max(CASE WHEN adj_close IS NOT NULL AND trade_date <= DATE '2024-12-31' THEN trade_date END)
         AS last_trade_date,
       coalesce(max(CASE WHEN adj_close IS NOT NULL AND trade_date <= DATE '2024-12-31' THEN trade_date END)
         >= DATE '2024-12-25', false) AS is_live
FROM price_bars WHERE symbol <> '^NSEI' GROUP BY symbol"""

# Reference SQL: price-bar quality counts per symbol.
PRICE_BAR_QUALITY_SQL = """
WITH d AS (SELECT symbol, trade_date, count(*) AS n,
                  max(CASE WHEN adj_close IS NULL THEN 1 ELSE 0 END) AS nul,
                  max(CASE WHEN adj_close = 0 THEN 1 ELSE 0 END) AS zer
           FROM price_bars GROUP BY ALL),
s AS (SELECT symbol, count(*) AS n_days, sum(n) - count(*) AS n_duplicate_rows, sum(nul) AS n_null_adj,
             sum(zer) AS n_zero_adj, min(trade_date) AS first_date, max(trade_date) AS last_date,
             sum(CASE WHEN isodow(trade_date) <= 5 THEN 1 ELSE 0 END) AS wk FROM d GROUP BY symbol)
SELECT symbol, n_days, n_duplicate_rows, n_null_adj, n_zero_adj, first_date, last_date, c - wk AS n_missing_weekdays
FROM s, LATERAL (SELECT count(*) AS c FROM generate_series(s.first_date, s.last_date, INTERVAL 1 DAY) t(x)
                 WHERE isodow(x) <= 5)"""

# Reference SQL: two-year beta of every symbol at 2024-12-31.
SYMBOL_BETAS_SQL = """
WITH b AS (SELECT DISTINCT symbol, trade_date, adj_close FROM price_bars
           WHERE trade_date > DATE '2022-12-31' AND trade_date <= DATE '2024-12-31' AND adj_close IS NOT NULL),
r AS (SELECT symbol, trade_date, adj_close, lag(adj_close) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev FROM b),
rr AS (SELECT symbol, trade_date, adj_close / prev - 1 AS ret FROM r WHERE prev IS NOT NULL AND prev <> 0),
i AS (SELECT trade_date, ret AS iret FROM rr WHERE symbol = '^NSEI'),
st AS (SELECT symbol, count(*) AS n, covar_samp(ret, iret) AS c, var_samp(iret) AS v
       FROM rr JOIN i USING (trade_date) GROUP BY symbol)
SELECT s.symbol, coalesce(n, 0) AS n_pairs, CASE WHEN n >= 2 AND v <> 0 THEN c / v END AS beta
FROM (SELECT DISTINCT symbol FROM price_bars) s LEFT JOIN st USING (symbol)"""

# Reference SQL: month-end trailing twelve-month betas.
ROLLING_BETAS_SQL = """
WITH b AS (SELECT DISTINCT symbol, trade_date, adj_close FROM price_bars WHERE adj_close IS NOT NULL),
r AS (SELECT symbol, trade_date, adj_close, lag(adj_close) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev FROM b),
rr AS (SELECT symbol, trade_date, adj_close / prev - 1 AS ret FROM r WHERE prev IS NOT NULL AND prev <> 0),
i AS (SELECT trade_date, ret AS iret FROM rr WHERE symbol = '^NSEI'),
pairs AS (SELECT rr.symbol, rr.trade_date, ret, iret FROM rr JOIN i USING (trade_date) WHERE rr.symbol <> '^NSEI'),
months AS (SELECT CAST(m AS DATE) AS m FROM generate_series(DATE '2023-07-01', DATE '2024-12-01', INTERVAL 1 MONTH) t(m)),
w AS (SELECT p.symbol, last_day(months.m) AS month_end, ret, iret FROM pairs p JOIN months
      ON p.trade_date > last_day(months.m - INTERVAL 12 MONTH) AND p.trade_date <= last_day(months.m))
SELECT symbol, month_end, count(*) AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_samp(iret) <> 0 THEN covar_samp(ret, iret) / var_samp(iret) END AS beta
FROM w GROUP BY ALL"""
