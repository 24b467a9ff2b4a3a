"""Portfolio weights and Herfindahl-Hirschman concentration.

A portfolio is (amc, fund, period) with the period as exact text. Monthly
concentration instead groups by fund name and parsed calendar month, pooling
managers that use the same fund name; ``monthly_hhi_by_manager`` keeps them
apart. All concentration figures square lines, not securities.

Per-group sums are computed with ``groupBy`` and, where lines need them,
joined back on the group key (see ``fundlens.operators.groups``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.operators.groups import share
from fundlens.operators.holdings import HOLDINGS_SQL_PRELUDE

PORTFOLIO = ("amc", "fund", "period")


def _portfolio_stats(valued: DataFrame, keys=PORTFOLIO) -> DataFrame:
    return valued.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("value").alias("total"),
        F.sum(F.col("value") * F.col("value")).alias("sum_sq"),
    )


def portfolio_totals(valued: DataFrame) -> DataFrame:
    """Signed total value and line count per (amc, fund, period text)."""
    return _portfolio_stats(valued).select(
        *PORTFOLIO, "n_lines", F.col("total").alias("total_investment_value")
    )


def portfolio_hhi_points(valued: DataFrame) -> DataFrame:
    """Sum of squared percent weights per portfolio (0 to 10,000; null on a zero total)."""
    return _portfolio_stats(valued).select(
        *PORTFOLIO, "n_lines", (F.try_divide("sum_sq", F.col("total") * F.col("total")) * 10000.0).alias("hhi_index")
    )


def portfolio_weights(valued: DataFrame) -> DataFrame:
    """Each valued line with its portfolio total, percent weight and the portfolio's HHI points.

    ``hhi_index`` equals the sum of the portfolio's squared weights,
    computed as 10,000 x (sum of squared values) / total squared.
    """
    stats = _portfolio_stats(valued).select(
        *PORTFOLIO,
        F.col("total").alias("total_investment_value"),
        (F.try_divide("sum_sq", F.col("total") * F.col("total")) * 10000.0).alias("hhi_index"),
    )
    return valued.join(stats, list(PORTFOLIO)).select(
        "line_id",
        *PORTFOLIO,
        "name",
        F.col("value").alias("investment_value"),
        "total_investment_value",
        share(F.col("value"), F.col("total_investment_value")).alias("holding_weight"),
        "hhi_index",
    )


def weights_preview(weights: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows of the weights table in file (line_id) order."""
    return weights.orderBy("line_id").limit(n)


def _hhi(keys) -> list:
    return [F.try_divide(F.sum(F.col("value") * F.col("value")), F.pow(F.sum("value"), 2)).alias("hhi")]


def monthly_hhi(monthly: DataFrame, by=("fund",)) -> DataFrame:
    """HHI on a 0-1 scale per ``by`` keys and calendar month: sum(v^2) / sum(v)^2.

    The default groups by fund name alone, pooling same-named funds of
    different managers; pass ``by=("amc", "fund")`` to keep them apart.
    """
    keys = [*by, "month_year"]
    return monthly.groupBy(*keys).agg(*_hhi(keys)).select(*keys, "hhi")


def monthly_fund_totals(monthly: DataFrame) -> DataFrame:
    """Total value, line count and manager count per fund name and month."""
    return monthly.groupBy("fund", "month_year").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("amc").alias("n_managers"),
        F.sum("value").alias("total_investment_value"),
    )


def hhi_change(hhi: DataFrame) -> DataFrame:
    """Monthly HHI beside the same fund's HHI of the calendar month just before."""
    prev = hhi.select(
        "fund",
        F.date_format(F.add_months(F.to_date(F.concat("month_year", F.lit("-01"))), 1), "yyyy-MM").alias("month_year"),
        F.col("hhi").alias("prev_hhi"),
    )
    return hhi.join(prev, ["fund", "month_year"], "left").select(
        "fund", "month_year", "hhi", "prev_hhi", (F.col("hhi") - F.col("prev_hhi")).alias("change")
    )


def hhi_rank_within_month(hhi: DataFrame) -> DataFrame:
    """Competition rank of funds by HHI within each month, most concentrated first.

    The window is partitioned by month over one row per fund, so its size is
    bounded by the number of funds, not by holdings.
    """
    w = Window.partitionBy("month_year").orderBy(F.col("hhi").desc())
    ranked = hhi.where(F.col("hhi").isNotNull())
    return ranked.select(
        "fund",
        "month_year",
        "hhi",
        F.rank().over(w).cast("int").alias("rank"),
        F.count(F.lit(1)).over(Window.partitionBy("month_year")).alias("n_funds"),
    )


def manager_hhi(equity: DataFrame) -> DataFrame:
    """HHI of each manager's whole listed-equity book per month, by security (ISIN).

    Values are first summed per (amc, month, isin), so a security held by
    several funds counts once.
    """
    per_isin = equity.groupBy("amc", "month_year", "isin").agg(F.sum("value").alias("v"))
    return per_isin.groupBy("amc", "month_year").agg(
        F.count(F.lit(1)).alias("n_securities"),
        F.try_divide(F.sum(F.col("v") * F.col("v")), F.pow(F.sum("v"), 2)).alias("hhi"),
    )


def amc_monthly_assets(monthly: DataFrame) -> DataFrame:
    """Each manager's disclosed value per calendar month, with distinct fund and line counts."""
    return monthly.groupBy("amc", "month_year").agg(
        F.count_distinct("fund").alias("n_funds"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("value").alias("total_value"),
    )


def amc_asset_share(assets: DataFrame) -> DataFrame:
    """Each manager's share of the month's disclosed value and its competition rank.

    The month window holds one row per manager.
    """
    month = Window.partitionBy("month_year")
    return assets.select(
        "amc",
        "month_year",
        "total_value",
        share(F.col("total_value"), F.sum("total_value").over(month)).alias("share_pct"),
        F.rank().over(month.orderBy(F.col("total_value").desc())).cast("int").alias("value_rank"),
    )


def sector_weights(valued: DataFrame) -> DataFrame:
    """Percent of each portfolio's total held in each non-null sector.

    One aggregation per (portfolio, sector), lines without a sector as a
    group of their own; the portfolio total is the sum of its groups, taken
    by a window over those few rows per portfolio, so the lines are read once.
    """
    sectors = valued.groupBy(*PORTFOLIO, "sector").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("value").alias("sector_value")
    )
    total = F.sum("sector_value").over(Window.partitionBy(*PORTFOLIO))
    return sectors.withColumn("total", total).where(F.col("sector").isNotNull()).select(
        *PORTFOLIO, "sector", "n_lines", "sector_value", share(F.col("sector_value"), F.col("total")).alias("weight_pct")
    )


def sector_concentration(sectors: DataFrame) -> DataFrame:
    """HHI of a portfolio across its sectors: sum of (sector value / S)^2."""
    return sectors.groupBy(*PORTFOLIO).agg(
        F.count(F.lit(1)).alias("n_sectors"),
        F.try_divide(
            F.sum(F.col("sector_value") * F.col("sector_value")), F.pow(F.sum("sector_value"), 2)
        ).alias("sector_hhi"),
    )


def holding_type_mix(valued: DataFrame) -> DataFrame:
    """Share of each portfolio's total in each of the holding categories present.

    The total is the sum of the portfolio's category rows (a window over a
    handful of rows per portfolio), so the lines are read once.
    """
    types = valued.groupBy(*PORTFOLIO, "holding_type").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("value").alias("type_value")
    )
    return types.withColumn("total", F.sum("type_value").over(Window.partitionBy(*PORTFOLIO))).select(
        *PORTFOLIO, "holding_type", "n_lines", "type_value", share(F.col("type_value"), F.col("total")).alias("share_pct")
    )


def top_holdings(weights: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest lines by weight per portfolio (ties to the smaller line_id).

    A ``row_number() <= k`` filter lets Spark keep only the top ``k`` rows of
    each portfolio inside every task before the shuffle.
    """
    w = Window.partitionBy(*PORTFOLIO).orderBy(F.col("holding_weight").desc(), F.col("line_id").asc())
    ranked = weights.where(F.col("holding_weight").isNotNull()).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        *PORTFOLIO, F.col("rank").cast("int").alias("rank"), "line_id", "name", "holding_weight"
    )


def weight_percentiles(weights: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of line weights per portfolio.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so it
    aggregates partially before the shuffle; with ``accuracy`` 10,000 the
    rank error is at most n / 10,000.
    """
    return (
        weights.where(F.col("holding_weight").isNotNull())
        .groupBy(*PORTFOLIO)
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.percentile_approx("holding_weight", [0.5, 0.9], accuracy).alias("q"),
        )
        .select(*PORTFOLIO, "n_lines", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


# Reference SQL: the weights table.
PORTFOLIO_WEIGHTS_SQL = HOLDINGS_SQL_PRELUDE + """,
stats AS (SELECT amc, fund, period, sum(value) AS total, sum(value * value) AS sq FROM kept GROUP BY ALL)
SELECT line_id, k.amc, k.fund, k.period, name, value AS investment_value, total AS total_investment_value,
       CASE WHEN total <> 0 THEN value / total * 100 END AS holding_weight,
       CASE WHEN total <> 0 THEN sq / (total * total) * 10000 END AS hhi_index
FROM kept k JOIN stats s ON k.amc = s.amc AND k.fund = s.fund AND k.period = s.period"""

# Reference SQL: first five weights rows in file order.
WEIGHTS_PREVIEW_SQL = "SELECT * FROM (" + PORTFOLIO_WEIGHTS_SQL + ") ORDER BY line_id LIMIT 5"

# Reference SQL: totals per portfolio.
PORTFOLIO_TOTALS_SQL = HOLDINGS_SQL_PRELUDE + """
SELECT amc, fund, period, count(*) AS n_lines, sum(value) AS total_investment_value FROM kept GROUP BY ALL"""

# Reference SQL: HHI points per portfolio.
PORTFOLIO_HHI_POINTS_SQL = HOLDINGS_SQL_PRELUDE + """
SELECT amc, fund, period, count(*) AS n_lines,
       CASE WHEN sum(value) <> 0 THEN sum(value * value) / (sum(value) * sum(value)) * 10000 END AS hhi_index
FROM kept GROUP BY ALL"""

# Reference SQL: HHI per fund name and month, managers pooled.
MONTHLY_HHI_SQL = HOLDINGS_SQL_PRELUDE + """
SELECT fund, month_year,
       CASE WHEN sum(value) <> 0 THEN sum(value * value) / (sum(value) * sum(value)) END AS hhi
FROM monthly GROUP BY ALL"""

# Reference SQL: HHI per manager, fund name and month.
MONTHLY_HHI_BY_MANAGER_SQL = HOLDINGS_SQL_PRELUDE + """
SELECT amc, fund, month_year,
       CASE WHEN sum(value) <> 0 THEN sum(value * value) / (sum(value) * sum(value)) END AS hhi
FROM monthly GROUP BY ALL"""

# Reference SQL: fund-month totals.
MONTHLY_FUND_TOTALS_SQL = HOLDINGS_SQL_PRELUDE + """
SELECT fund, month_year, count(*) AS n_lines, count(DISTINCT amc) AS n_managers,
       sum(value) AS total_investment_value FROM monthly GROUP BY ALL"""

# Reference SQL: month-over-month HHI change.
HHI_CHANGE_SQL = "WITH h AS (" + MONTHLY_HHI_SQL + """)
SELECT h.fund, h.month_year, h.hhi, p.hhi AS prev_hhi, h.hhi - p.hhi AS change
FROM h LEFT JOIN h p ON p.fund = h.fund
 AND p.month_year = strftime(CAST(h.month_year || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')"""

# Reference SQL: HHI rank within a month.
HHI_RANK_WITHIN_MONTH_SQL = "WITH h AS (" + MONTHLY_HHI_SQL + """)
SELECT fund, month_year, hhi, CAST(rank() OVER (PARTITION BY month_year ORDER BY hhi DESC) AS INT) AS rank,
       count(*) OVER (PARTITION BY month_year) AS n_funds
FROM h WHERE hhi IS NOT NULL"""

# Reference SQL: manager-level HHI by security.
MANAGER_HHI_SQL = HOLDINGS_SQL_PRELUDE + """,
e AS (SELECT amc, month_year, isin, sum(value) AS v FROM monthly
      WHERE holding_type = 'Equity Listed' AND isin IS NOT NULL GROUP BY ALL)
SELECT amc, month_year, count(*) AS n_securities,
       CASE WHEN sum(v) <> 0 THEN sum(v * v) / (sum(v) * sum(v)) END AS hhi FROM e GROUP BY ALL"""

# Reference SQL: manager assets per month.
AMC_MONTHLY_ASSETS_SQL = HOLDINGS_SQL_PRELUDE + """
SELECT amc, month_year, count(DISTINCT fund) AS n_funds, count(*) AS n_lines, sum(value) AS total_value
FROM monthly GROUP BY ALL"""

# Reference SQL: manager share of monthly assets.
AMC_ASSET_SHARE_SQL = "WITH a AS (" + AMC_MONTHLY_ASSETS_SQL + """)
SELECT amc, month_year, total_value,
       CASE WHEN sum(total_value) OVER (PARTITION BY month_year) <> 0
            THEN total_value / sum(total_value) OVER (PARTITION BY month_year) * 100 END AS share_pct,
       CAST(rank() OVER (PARTITION BY month_year ORDER BY total_value DESC) AS INT) AS value_rank
FROM a"""

# Reference SQL: sector weights per portfolio.
SECTOR_WEIGHTS_SQL = HOLDINGS_SQL_PRELUDE + """,
t AS (SELECT amc, fund, period, sum(value) AS total FROM kept GROUP BY ALL),
s AS (SELECT amc, fund, period, sector, count(*) AS n_lines, sum(value) AS sector_value
      FROM kept WHERE sector IS NOT NULL GROUP BY ALL)
SELECT s.amc, s.fund, s.period, sector, n_lines, sector_value,
       CASE WHEN total <> 0 THEN sector_value / total * 100 END AS weight_pct
FROM s JOIN t ON s.amc = t.amc AND s.fund = t.fund AND s.period = t.period"""

# Reference SQL: sector-level HHI.
SECTOR_CONCENTRATION_SQL = "WITH sw AS (" + SECTOR_WEIGHTS_SQL + """)
SELECT amc, fund, period, count(*) AS n_sectors,
       CASE WHEN sum(sector_value) <> 0
            THEN sum(sector_value * sector_value) / (sum(sector_value) * sum(sector_value)) END AS sector_hhi
FROM sw GROUP BY ALL"""

# Reference SQL: holding-category mix per portfolio.
HOLDING_TYPE_MIX_SQL = HOLDINGS_SQL_PRELUDE + """,
t AS (SELECT amc, fund, period, sum(value) AS total FROM kept GROUP BY ALL),
s AS (SELECT amc, fund, period, holding_type, count(*) AS n_lines, sum(value) AS type_value
      FROM kept GROUP BY ALL)
SELECT s.amc, s.fund, s.period, holding_type, n_lines, type_value,
       CASE WHEN total <> 0 THEN type_value / total * 100 END AS share_pct
FROM s JOIN t ON s.amc = t.amc AND s.fund = t.fund AND s.period = t.period"""

# Reference SQL: ten largest lines per portfolio.
TOP_HOLDINGS_SQL = "WITH w AS (" + PORTFOLIO_WEIGHTS_SQL + """)
SELECT amc, fund, period, CAST(rank AS INT) AS rank, line_id, name, holding_weight FROM (
  SELECT *, row_number() OVER (PARTITION BY amc, fund, period ORDER BY holding_weight DESC, line_id) AS rank
  FROM w WHERE holding_weight IS NOT NULL) WHERE rank <= 10"""
