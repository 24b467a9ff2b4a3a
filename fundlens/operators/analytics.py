"""Cross-portfolio and month-over-month analytics over monthly holdings lines.

A portfolio here is (amc, fund) and its months are the calendar months it
disclosed. Month-over-month comparisons pair each disclosed month with the
portfolio's previous disclosed month; the pairing window holds one row per
portfolio-month, so its size is bounded by the length of the history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.numbers import parse_number
from fundlens.operators.groups import materialize

FUND = ("amc", "fund")


def _month_date(col: str) -> Column:
    return F.to_date(F.concat(F.col(col), F.lit("-01")))


def _ym(d: Column) -> Column:
    return F.date_format(d, "yyyy-MM")


def issuer_crowding(equity: DataFrame) -> DataFrame:
    """Funds, managers, quantity and value holding each listed security per month."""
    return equity.groupBy("isin", "month_year").agg(
        F.count_distinct("amc", "fund").alias("n_funds"),
        F.count_distinct("amc").alias("n_managers"),
        F.sum(parse_number("quantity")).alias("total_quantity"),
        F.sum("value").alias("total_value"),
    )


def issuer_ownership_share(equity: DataFrame) -> DataFrame:
    """Each manager's share of all fund holdings of a listed security per month, by quantity.

    Lines are summed per (month, security, manager) first, which Spark does
    partly before the shuffle; the security's total is then taken over one
    row per manager, so a security held by every fund still adds up in
    small groups. ``share_pct`` is null when the total quantity is 0.
    """
    qty = parse_number("quantity")
    per_manager = equity.where(qty.isNotNull()).groupBy("month_year", "isin", "amc").agg(
        F.count_distinct("fund").alias("n_funds"),
        F.sum(qty).alias("quantity"),
    )
    w = Window.partitionBy("month_year", "isin")
    total = F.sum("quantity").over(w)
    return per_manager.select(
        "month_year",
        "isin",
        "amc",
        "n_funds",
        "quantity",
        total.alias("total_quantity"),
        (F.try_divide(F.col("quantity"), total) * F.lit(100.0)).alias("share_pct"),
    )


def disclosed_months(months: DataFrame) -> DataFrame:
    """(amc, fund, month_year) of each disclosed month with the portfolio's disclosed months before and after it."""
    distinct = months.select(*FUND, "month_year").distinct()
    w = Window.partitionBy(*FUND).orderBy("month_year")
    return distinct.select(
        "*",
        F.lag("month_year").over(w).alias("prev_month_year"),
        F.lead("month_year").over(w).alias("next_month_year"),
    )


def _compare(current: DataFrame, months: DataFrame, key: str, measure: str) -> DataFrame:
    """A per-(portfolio, month, key) measure in each disclosed month (``_cur``) and in the one before it (``_prev``).

    Each row counts for its own month and, as the earlier value, for the next
    disclosed one; one aggregate brings the two together.
    """
    none = F.lit(None).cast(current.schema[measure].dataType)

    def entry(month: str, prev: str, cur: Column, old: Column) -> Column:
        return F.struct(
            F.col(month).alias("month_year"), F.col(prev).alias("prev_month_year"), cur.alias("_cur"), old.alias("_prev")
        )

    own = entry("month_year", "prev_month_year", F.col(measure), none)
    later = entry("next_month_year", "month_year", none, F.col(measure))
    rows = current.join(months, [*FUND, "month_year"]).select(*FUND, key, F.inline(F.array(own, later)))
    return (
        rows.where(F.col("month_year").isNotNull() & F.col("prev_month_year").isNotNull())
        .groupBy(*FUND, "month_year", "prev_month_year", key)
        .agg(F.max("_cur").alias("_cur"), F.max("_prev").alias("_prev"))
    )


def position_changes(monthly: DataFrame) -> DataFrame:
    """Change in each portfolio's quantity of each listed security against its previous disclosed month.

    One aggregation gives both inputs of the comparison: quantities per
    (portfolio, month, listed security), and, through a null-security row for
    every other line, every month the portfolio disclosed. It is written once
    and read by the month pairing and both sides of the comparison, so the
    lines are scanned once.
    """
    qty = parse_number("quantity")
    counted = (F.col("holding_type") == "Equity Listed") & F.col("isin").isNotNull() & qty.isNotNull()
    per = materialize(
        monthly.groupBy(*FUND, "month_year", F.when(counted, F.col("isin")).alias("isin")).agg(
            F.sum(F.when(counted, qty)).alias("q")
        )
    )
    held = per.where(F.col("isin").isNotNull())
    both = _compare(held, disclosed_months(per), "isin", "q")
    change = F.coalesce("_cur", F.lit(0.0)) - F.coalesce("_prev", F.lit(0.0))
    action = (
        F.when(F.col("_prev").isNull(), F.lit("new"))
        .when(F.col("_cur").isNull(), F.lit("exit"))
        .when(change > 0, F.lit("increase"))
        .when(change < 0, F.lit("decrease"))
        .otherwise(F.lit("unchanged"))
    )
    return both.select(
        *FUND,
        "month_year",
        "prev_month_year",
        "isin",
        F.coalesce("_prev", F.lit(0.0)).alias("prev_quantity"),
        F.coalesce("_cur", F.lit(0.0)).alias("quantity"),
        change.alias("change"),
        action.alias("action"),
    )


def equity_weights(monthly: DataFrame) -> DataFrame:
    """Percent weight of each ISIN in each (amc, fund, month) among positive listed-equity values."""
    lines = monthly.where(
        (F.col("holding_type") == "Equity Listed") & F.col("isin").isNotNull() & (F.col("value") > 0)
    )
    per_isin = lines.groupBy(*FUND, "month_year", "isin").agg(F.sum("value").alias("v"))
    totals = per_isin.groupBy(*FUND, "month_year").agg(F.sum("v").alias("_total"))
    return per_isin.join(totals, [*FUND, "month_year"]).select(
        *FUND, "month_year", "isin", (F.col("v") / F.col("_total") * 100.0).alias("w")
    )


def portfolio_turnover(monthly: DataFrame) -> DataFrame:
    """One-way turnover of listed equity between consecutive disclosed months: half of sum |w_M - w_P|.

    The weights are written once; the month pairing and both sides of the
    comparison read them back.
    """
    weights = materialize(equity_weights(monthly))
    both = _compare(weights, disclosed_months(weights), "isin", "w")
    diff = F.abs(F.coalesce("_cur", F.lit(0.0)) - F.coalesce("_prev", F.lit(0.0)))
    return both.groupBy(*FUND, "month_year", "prev_month_year").agg((F.sum(diff) / 2).alias("turnover_pct"))


def _weight(value: str, total: str) -> Column:
    return F.try_divide(F.coalesce(F.col(value), F.lit(0.0)), F.col(total)) * 100.0


def sector_weight_changes(monthly: DataFrame) -> DataFrame:
    """Change in each portfolio's percent weight per sector against its previous disclosed month.

    Values are summed once per (portfolio, month, sector), lines without a
    sector as a group of their own, and written. The month totals, the
    sectors and the month pairing are all read from that table, so the lines
    are scanned once.
    """
    by_sector = materialize(monthly.groupBy(*FUND, "month_year", "sector").agg(F.sum("value").alias("sv")))
    totals = by_sector.groupBy(*FUND, "month_year").agg(F.sum("sv").alias("_total"))
    sectors = by_sector.where(F.col("sector").isNotNull())
    before = F.lag("_total").over(Window.partitionBy(*FUND).orderBy("month_year"))
    totals = totals.select(*FUND, "month_year", F.col("_total").alias("_t_cur"), before.alias("_t_prev"))
    both = _compare(sectors, disclosed_months(by_sector), "sector", "sv").join(totals, [*FUND, "month_year"])
    cur_w = _weight("_cur", "_t_cur")
    prev_w = _weight("_prev", "_t_prev")
    return both.select(
        *FUND,
        "month_year",
        "prev_month_year",
        "sector",
        prev_w.alias("prev_weight_pct"),
        cur_w.alias("weight_pct"),
        (cur_w - prev_w).alias("change"),
    )


def issuer_holder_changes(equity: DataFrame) -> DataFrame:
    """Per listed security and calendar month: holders, new holders and holders that exited.

    Each holding (isin, fund, month) also marks the fund as a holder "last
    month" in the following month; one grouped pass compares the two.
    The calendar runs from the earliest to the latest month of the data.
    """
    held = equity.select("isin", *FUND, _month_date("month_year").alias("m")).distinct()
    last_month = held.agg(F.max("m")).first()[0]
    cur = held.select("isin", *FUND, "m", F.lit(1).alias("cur"), F.lit(0).alias("prev"))
    nxt = held.select("isin", *FUND, F.add_months("m", 1).alias("m"), F.lit(0).alias("cur"), F.lit(1).alias("prev"))
    if last_month is None:
        both = cur
    else:
        both = cur.unionByName(nxt.where(F.col("m") <= F.lit(last_month)))
    per_fund = both.groupBy("isin", *FUND, "m").agg(F.max("cur").alias("c"), F.max("prev").alias("p"))
    return per_fund.groupBy("isin", "m").agg(
        F.sum("c").cast("long").alias("n_holders"),
        F.sum(F.when((F.col("c") == 1) & (F.col("p") == 0), 1).otherwise(0)).cast("long").alias("n_new"),
        F.sum(F.when((F.col("c") == 0) & (F.col("p") == 1), 1).otherwise(0)).cast("long").alias("n_exited"),
    ).select("isin", _ym(F.col("m")).alias("month_year"), "n_holders", "n_new", "n_exited")


def late_disclosures(normalized: DataFrame, max_days: int = 45) -> DataFrame:
    """Portfolio-months whose first line was loaded more than ``max_days`` after the month ended."""
    from fundlens.functions.dates import parse_month

    lines = normalized.where(F.col("amc").isNotNull() & F.col("fund").isNotNull()).withColumn(
        "_m", parse_month("period")
    ).where(F.col("_m").isNotNull())
    first = lines.groupBy(*FUND, "_m").agg(F.min("loaded_at").alias("first_loaded_at"))
    end_micros = F.unix_date(F.add_months("_m", 1)).cast("long") * F.lit(86400 * 1000000)
    days = F.floor((F.unix_micros("first_loaded_at") - end_micros) / F.lit(86400 * 1000000)).cast("int")
    return first.select(*FUND, _ym(F.col("_m")).alias("month_year"), "first_loaded_at", days.alias("days_late")).where(
        F.col("days_late") > max_days
    )


def disclosure_gaps(normalized: DataFrame) -> DataFrame:
    """Calendar months missing between each portfolio's first and last disclosed month."""
    from fundlens.functions.dates import parse_month

    months = (
        normalized.where(F.col("amc").isNotNull() & F.col("fund").isNotNull())
        .select(*FUND, parse_month("period").alias("m"))
        .where(F.col("m").isNotNull())
        .distinct()
    )
    w = Window.partitionBy(*FUND).orderBy("m")
    gaps = months.withColumn("_next", F.lead("m").over(w)).where(F.months_between("_next", "m") > 1)
    missing = gaps.select(
        *FUND,
        F.explode(F.sequence(F.add_months("m", 1), F.add_months("_next", -1), F.expr("INTERVAL 1 MONTH"))).alias("mm"),
    )
    return missing.select(*FUND, _ym(F.col("mm")).alias("missing_month"))


def _sql():
    from fundlens.operators.holdings import HOLDINGS_SQL_PRELUDE, sql_month, sql_number

    return HOLDINGS_SQL_PRELUDE, sql_month, sql_number


_PRELUDE, _SQL_MONTH, _SQL_NUMBER = _sql()

_EQUITY_WEIGHTS_SQL = """,
w0 AS (SELECT amc, fund, month_year, isin, sum(value) AS v FROM monthly
       WHERE holding_type = 'Equity Listed' AND isin IS NOT NULL AND value > 0 GROUP BY ALL),
w AS (SELECT *, v / sum(v) OVER (PARTITION BY amc, fund, month_year) * 100 AS w FROM w0)"""

# Reference SQL: crowding of listed securities per month.
ISSUER_CROWDING_SQL = _PRELUDE + """,
e AS (SELECT *, """ + _SQL_NUMBER("quantity") + """ AS qty FROM monthly
      WHERE holding_type = 'Equity Listed' AND isin IS NOT NULL)
SELECT isin, month_year, count(DISTINCT amc || chr(1) || fund) AS n_funds, count(DISTINCT amc) AS n_managers,
       sum(qty) AS total_quantity, sum(value) AS total_value FROM e GROUP BY ALL"""

# Reference SQL: each manager's share of a listed security's fund holdings per month, by quantity.
ISSUER_OWNERSHIP_SHARE_SQL = _PRELUDE + """,
e AS (SELECT *, """ + _SQL_NUMBER("quantity") + """ AS qty FROM monthly
      WHERE holding_type = 'Equity Listed' AND isin IS NOT NULL),
m AS (SELECT month_year, isin, amc, count(DISTINCT fund) AS n_funds, sum(qty) AS quantity
      FROM e WHERE qty IS NOT NULL GROUP BY ALL)
SELECT month_year, isin, amc, n_funds, quantity,
       sum(quantity) OVER (PARTITION BY month_year, isin) AS total_quantity,
       CASE WHEN sum(quantity) OVER (PARTITION BY month_year, isin) <> 0
            THEN quantity / sum(quantity) OVER (PARTITION BY month_year, isin) * 100 END AS share_pct
FROM m"""

_PAIRS_SQL = """,
pm AS (SELECT amc, fund, month_year, lag(month_year) OVER (PARTITION BY amc, fund ORDER BY month_year) AS prev
       FROM (SELECT DISTINCT amc, fund, month_year FROM {src})),
pairs AS (SELECT * FROM pm WHERE prev IS NOT NULL)"""


def _compare_sql(src: str, key: str, measure: str) -> str:
    return f""",
cur AS (SELECT p.amc, p.fund, p.month_year, p.prev, x.{key}, x.{measure} AS m FROM pairs p
        JOIN {src} x ON x.amc = p.amc AND x.fund = p.fund AND x.month_year = p.month_year),
pre AS (SELECT p.amc, p.fund, p.month_year, p.prev, x.{key}, x.{measure} AS m FROM pairs p
        JOIN {src} x ON x.amc = p.amc AND x.fund = p.fund AND x.month_year = p.prev),
both_ AS (SELECT coalesce(c.amc, r.amc) AS amc, coalesce(c.fund, r.fund) AS fund,
                 coalesce(c.month_year, r.month_year) AS month_year, coalesce(c.prev, r.prev) AS prev_month_year,
                 coalesce(c.{key}, r.{key}) AS {key}, c.m AS cur, r.m AS prv
          FROM cur c FULL JOIN pre r ON c.amc = r.amc AND c.fund = r.fund AND c.month_year = r.month_year
           AND c.{key} = r.{key})"""


# Reference SQL: quantity changes against the previous disclosed month.
POSITION_CHANGES_SQL = _PRELUDE + """,
q AS (SELECT amc, fund, month_year, isin, sum(qty) AS q FROM (SELECT *, """ + _SQL_NUMBER("quantity") + """ AS qty
      FROM monthly WHERE holding_type = 'Equity Listed' AND isin IS NOT NULL) WHERE qty IS NOT NULL GROUP BY ALL)""" + \
    _PAIRS_SQL.format(src="monthly") + _compare_sql("q", "isin", "q") + """
SELECT amc, fund, month_year, prev_month_year, isin, coalesce(prv, 0) AS prev_quantity, coalesce(cur, 0) AS quantity,
       coalesce(cur, 0) - coalesce(prv, 0) AS change,
       CASE WHEN prv IS NULL THEN 'new' WHEN cur IS NULL THEN 'exit'
            WHEN cur - prv > 0 THEN 'increase' WHEN cur - prv < 0 THEN 'decrease' ELSE 'unchanged' END AS action
FROM both_"""

# Reference SQL: one-way turnover between consecutive disclosed months.
PORTFOLIO_TURNOVER_SQL = _PRELUDE + _EQUITY_WEIGHTS_SQL + _PAIRS_SQL.format(src="w") + _compare_sql("w", "isin", "w") + """
SELECT amc, fund, month_year, prev_month_year, sum(abs(coalesce(cur, 0) - coalesce(prv, 0))) / 2 AS turnover_pct
FROM both_ GROUP BY ALL"""

# Reference SQL: sector weight changes against the previous disclosed month.
SECTOR_WEIGHT_CHANGES_SQL = _PRELUDE + """,
t AS (SELECT amc, fund, month_year, sum(value) AS total FROM monthly GROUP BY ALL),
s AS (SELECT amc, fund, month_year, sector, sum(value) AS sv FROM monthly WHERE sector IS NOT NULL GROUP BY ALL)""" + \
    _PAIRS_SQL.format(src="monthly") + _compare_sql("s", "sector", "sv") + """
SELECT b.amc, b.fund, b.month_year, prev_month_year, sector,
       CASE WHEN tp.total <> 0 THEN coalesce(prv, 0) / tp.total * 100 END AS prev_weight_pct,
       CASE WHEN tc.total <> 0 THEN coalesce(cur, 0) / tc.total * 100 END AS weight_pct,
       CASE WHEN tc.total <> 0 THEN coalesce(cur, 0) / tc.total * 100 END
         - CASE WHEN tp.total <> 0 THEN coalesce(prv, 0) / tp.total * 100 END AS change
FROM both_ b JOIN t tc ON tc.amc = b.amc AND tc.fund = b.fund AND tc.month_year = b.month_year
JOIN t tp ON tp.amc = b.amc AND tp.fund = b.fund AND tp.month_year = b.prev_month_year"""

# Reference SQL: holders gained and lost per security and month.
ISSUER_HOLDER_CHANGES_SQL = _PRELUDE + """,
h AS (SELECT DISTINCT isin, amc, fund, CAST(month_year || '-01' AS DATE) AS d FROM monthly
      WHERE holding_type = 'Equity Listed' AND isin IS NOT NULL),
x AS (SELECT isin, amc, fund, d, 1 AS c, 0 AS p FROM h
      UNION ALL SELECT isin, amc, fund, CAST(d + INTERVAL 1 MONTH AS DATE), 0, 1 FROM h),
f AS (SELECT isin, amc, fund, d, max(c) AS c, max(p) AS p FROM x WHERE d <= (SELECT max(d) FROM h) GROUP BY ALL)
SELECT isin, strftime(d, '%Y-%m') AS month_year, sum(c) AS n_holders,
       sum(CASE WHEN c = 1 AND p = 0 THEN 1 ELSE 0 END) AS n_new,
       sum(CASE WHEN c = 0 AND p = 1 THEN 1 ELSE 0 END) AS n_exited
FROM f GROUP BY isin, d"""

# Reference SQL: portfolio-months first loaded more than 45 days after month end.
LATE_DISCLOSURES_SQL = _PRELUDE + """,
l AS (SELECT amc, fund, """ + _SQL_MONTH("period") + """ AS month_year, loaded_at FROM normalized
      WHERE amc IS NOT NULL AND fund IS NOT NULL),
f AS (SELECT amc, fund, month_year, min(loaded_at) AS first_loaded_at FROM l WHERE month_year IS NOT NULL GROUP BY ALL),
d AS (SELECT *, CAST(floor((epoch_us(first_loaded_at)
        - epoch_us(CAST(CAST(month_year || '-01' AS DATE) + INTERVAL 1 MONTH AS TIMESTAMP))) / 86400000000.0) AS INT)
        AS days_late FROM f)
SELECT * FROM d WHERE days_late > 45"""

# Reference SQL: months missing inside each portfolio's disclosure history.
DISCLOSURE_GAPS_SQL = _PRELUDE + """,
m AS (SELECT DISTINCT amc, fund, CAST(month_year || '-01' AS DATE) AS d FROM (
        SELECT amc, fund, """ + _SQL_MONTH("period") + """ AS month_year FROM normalized
        WHERE amc IS NOT NULL AND fund IS NOT NULL) WHERE month_year IS NOT NULL),
r AS (SELECT amc, fund, min(d) AS lo, max(d) AS hi FROM m GROUP BY ALL),
cal AS (SELECT amc, fund, CAST(g AS DATE) AS d FROM r, LATERAL generate_series(lo, hi, INTERVAL 1 MONTH) t(g))
SELECT amc, fund, strftime(d, '%Y-%m') AS missing_month FROM cal
WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.amc = cal.amc AND m.fund = cal.fund AND m.d = cal.d)"""

# Reference SQL (brute force over all co-holding pairs): weight overlap of at least 60.
FUND_OVERLAP_SQL = _PRELUDE + _EQUITY_WEIGHTS_SQL + """
SELECT a.month_year, a.amc AS amc_a, a.fund AS fund_a, b.amc AS amc_b, b.fund AS fund_b, count(*) AS n_shared,
       sum(least(a.w, b.w)) AS overlap_pct
FROM w a JOIN w b ON a.month_year = b.month_year AND a.isin = b.isin
 AND (a.amc < b.amc OR (a.amc = b.amc AND a.fund < b.fund))
GROUP BY ALL HAVING sum(least(a.w, b.w)) >= 60"""

# Reference SQL (brute force): portfolio pairs with Jaccard similarity of at least 0.6.
FUND_SIMILARITY_SQL = _PRELUDE + """,
s AS (SELECT DISTINCT month_year, amc, fund, isin FROM monthly WHERE holding_type = 'Equity Listed' AND isin IS NOT NULL),
n AS (SELECT month_year, amc, fund, count(*) AS n FROM s GROUP BY ALL),
i AS (SELECT a.month_year, a.amc AS amc_a, a.fund AS fund_a, b.amc AS amc_b, b.fund AS fund_b, count(*) AS k
      FROM s a JOIN s b ON a.month_year = b.month_year AND a.isin = b.isin
       AND (a.amc < b.amc OR (a.amc = b.amc AND a.fund < b.fund)) GROUP BY ALL)
SELECT i.month_year, amc_a, fund_a, amc_b, fund_b, k / (na.n + nb.n - k) AS similarity
FROM i JOIN n na ON na.month_year = i.month_year AND na.amc = amc_a AND na.fund = fund_a
JOIN n nb ON nb.month_year = i.month_year AND nb.amc = amc_b AND nb.fund = fund_b
WHERE k / (na.n + nb.n - k) >= 0.6"""

# Reference SQL: the twenty most widely held securities per month (ties to the smaller ISIN).
TOP_ISSUERS_SQL = _PRELUDE + """,
h AS (SELECT DISTINCT month_year, isin, amc, fund FROM monthly WHERE holding_type = 'Equity Listed' AND isin IS NOT NULL),
c AS (SELECT month_year, isin, count(*) AS n FROM h GROUP BY ALL)
SELECT month_year, isin, CAST(n AS DOUBLE) AS est_funds FROM (
  SELECT *, row_number() OVER (PARTITION BY month_year ORDER BY n DESC, isin) AS r FROM c) WHERE r <= 20"""
