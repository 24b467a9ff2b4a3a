"""Stock positions netted against futures and options on the same issuer.

Stock legs are listed-equity lines with a sector, ticker and industry.
Derivative legs are futures and options lines whose contract names are
cleaned down to the issuer's name. Legs whose quantity or value text is not a
number are set aside as rejects. The rows of a full outer join on manager, fund, period
(null equals null) and exact name pairs every stock leg with every derivative
leg of its fund-month; unmatched legs stay as rows of their own.

Positions without a stock leg take ticker, sector and industry from other
positions of the same name: the nearest earlier stock-bearing position in
(amc, fund, period, stock_line_id, fno_line_id) order, else the first one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.numbers import is_junk_number, parse_number, percent_text
from fundlens.functions.text import clean_derivative_name
from fundlens.operators.groups import materialize, share

STOCK_TYPE = "Equity Listed"
DERIVATIVE_TYPES = ("Futures", "Options")
NETTING_TYPES = (STOCK_TYPE, *DERIVATIVE_TYPES)
ATTRIBUTES = ("ticker_stock", "sector_stock", "industry_stock")
PORTFOLIO = ("amc", "fund", "period")

#: Parts into which the stock legs of one name are dealt, so that a widely held issuer doesn't fill one task.
NAME_PARTS = 64

POSITION_COLUMNS = (
    "stock_line_id",
    "fno_line_id",
    "amc",
    "fund",
    "period",
    "name",
    "ticker_stock",
    "sector_stock",
    "industry_stock",
    "quantity_stock",
    "investment_value_stock",
    "quantity_fno",
    "investment_value_fno",
    "net_position",
    "pct_hedged",
)


def strict_numeric_check(normalized: DataFrame) -> DataFrame:
    """Netting input lines whose quantity or value text is not a number.

    One row per line and failing column: ``line_id``, ``column``, ``raw_value``.
    An empty result means a strict parse of the netting input passes.
    """
    lines = normalized.where(F.col("holding_type").isin(*NETTING_TYPES))
    checks = F.array(
        *[
            F.when(is_junk_number(c), F.struct(F.lit(c).alias("column"), F.col(c).alias("raw_value")))
            for c in ("quantity", "investment_value")
        ]
    )
    return (
        lines.select("line_id", F.explode(checks).alias("bad"))
        .where(F.col("bad").isNotNull())
        .select("line_id", "bad.column", "bad.raw_value")
    )


def _accepted(lines: DataFrame) -> DataFrame:
    return lines.where(~(is_junk_number("quantity") | is_junk_number("investment_value")))


def require_numbers(normalized: DataFrame) -> None:
    """Fail if any netting line has a quantity or value that is not a number, whatever else it lacks."""
    first = strict_numeric_check(normalized).first()
    if first is not None:
        raise ValueError(f"non-numeric quantity or value in netting line {first['line_id']}: {first['raw_value']!r}")


def stock_legs(normalized: DataFrame) -> DataFrame:
    """Accepted listed-equity lines having sector, ticker and industry."""
    lines = normalized.where(
        (F.col("holding_type") == STOCK_TYPE)
        & F.col("sector").isNotNull()
        & F.col("ticker").isNotNull()
        & F.col("industry").isNotNull()
    )
    return _accepted(lines).select(
        F.col("line_id").alias("stock_line_id"),
        *PORTFOLIO,
        "name",
        F.col("ticker").alias("ticker_stock"),
        F.col("sector").alias("sector_stock"),
        F.col("industry").alias("industry_stock"),
        parse_number("quantity").alias("quantity_stock"),
        parse_number("investment_value").alias("investment_value_stock"),
    )


def stock_tickers(normalized: DataFrame) -> DataFrame:
    """Distinct non-empty tickers of the accepted stock legs, as column ``ticker``.

    Every ticker a netted position carries is one of these: stock legs keep
    their own ticker and the attribute fill copies tickers only from stock
    legs. So listings and caps can be looked up from the lines directly,
    without running the netting join a second time.
    """
    legs = stock_legs(normalized)
    return legs.select(F.col("ticker_stock").alias("ticker")).where(F.col("ticker") != "").distinct()


def derivative_names_cleaned(normalized: DataFrame) -> DataFrame:
    """Each futures or options line with a name, beside its cleaned issuer name."""
    return normalized.where(F.col("holding_type").isin(*DERIVATIVE_TYPES) & F.col("name").isNotNull()).select(
        "line_id", "name", clean_derivative_name("name").alias("clean_name")
    )


def derivative_legs(normalized: DataFrame) -> DataFrame:
    """Accepted futures and options lines, named by their cleaned issuer name."""
    lines = normalized.where(F.col("holding_type").isin(*DERIVATIVE_TYPES))
    return _accepted(lines).select(
        F.col("line_id").alias("fno_line_id"),
        *PORTFOLIO,
        clean_derivative_name("name").alias("name"),
        "holding_type",
        parse_number("quantity").alias("quantity_fno"),
        parse_number("investment_value").alias("investment_value_fno"),
    )


def rejected_legs(normalized: DataFrame) -> DataFrame:
    """Stock and derivative legs left out of netting because a number failed to parse."""
    junk = is_junk_number("quantity") | is_junk_number("investment_value")
    stock = (
        (F.col("holding_type") == STOCK_TYPE)
        & F.col("sector").isNotNull()
        & F.col("ticker").isNotNull()
        & F.col("industry").isNotNull()
    )
    legs = normalized.where((stock | F.col("holding_type").isin(*DERIVATIVE_TYPES)) & junk)
    return legs.select("line_id", *PORTFOLIO, "name", "holding_type", "quantity", "investment_value")


def written_sides(stocks: DataFrame, derivatives: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides of a netting written once as one Parquet table, partitioned by side, and read back.

    The netting reads each side four times (the match join, the unmatched
    legs of either side, the attribute fill), and those reads cannot share a
    shuffle because each join prunes and filters its inputs differently.
    Writing the sides first means the holdings lines are scanned, normalised
    and their contract names cleaned once; every later read touches only its
    own side's folder and columns. The table goes to a new folder under the
    session's checkpoint directory, which also cuts the lineage, so a lost
    executor recomputes from the written legs rather than from the raw lines.
    """
    from fundlens.session import new_work_dir

    spark = stocks.sparkSession
    path = new_work_dir(spark, "netting_legs") + "/legs"
    both = stocks.withColumn("_side", F.lit("stock")).unionByName(
        derivatives.withColumn("_side", F.lit("derivative")), allowMissingColumns=True
    )
    both.write.partitionBy("_side").parquet(path)
    back = spark.read.schema(both.schema).parquet(path)
    return (
        back.where(F.col("_side") == "stock").select(*stocks.columns),
        back.where(F.col("_side") == "derivative").select(*derivatives.columns),
    )


def _keys_match(left: str, right: str) -> Column:
    cond = F.col(f"{left}.name") == F.col(f"{right}.name")
    for k in PORTFOLIO:
        cond = cond & F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
    return cond


def match_legs(stocks: DataFrame, derivatives: DataFrame) -> DataFrame:
    """Full outer join of stock to derivative legs on portfolio (null-safe) and exact name.

    Built as an inner join plus the unmatched legs of each side (two anti
    joins), which gives the same rows as one full outer join. Spark's
    adaptive execution can split a skewed key of an inner or anti join over
    several tasks but not of a full outer join, so a portfolio and issuer
    with very many legs (re-sent chunks, say) does not land in one task. The
    three joins shuffle the same two inputs on the same keys, so the
    shuffles are shared.
    """
    s, d = stocks.alias("s"), derivatives.alias("d")
    cond = _keys_match("s", "d")

    def row(stock, deriv):
        return [
            stock("stock_line_id"),
            deriv("fno_line_id"),
            *[F.coalesce(stock(k), deriv(k)).alias(k) for k in (*PORTFOLIO, "name")],
            *[stock(a) for a in ATTRIBUTES],
            stock("quantity_stock"),
            stock("investment_value_stock"),
            deriv("quantity_fno"),
            deriv("investment_value_fno"),
            deriv("holding_type").alias("fno_holding_type"),
        ]

    def side(alias: str):
        return lambda c: F.col(f"{alias}.{c}")

    def absent(df: DataFrame):
        return lambda c: F.lit(None).cast(df.schema[c].dataType)

    both = s.join(d, cond, "inner").select(*_named(row(side("s"), side("d"))))
    stock_only = s.join(d, cond, "left_anti").select(*_named(row(side("s"), absent(derivatives))))
    deriv_only = d.join(s, cond, "left_anti").select(*_named(row(absent(stocks), side("d"))))
    return both.unionByName(stock_only).unionByName(deriv_only)


_MATCH_COLUMNS = (
    "stock_line_id",
    "fno_line_id",
    *PORTFOLIO,
    "name",
    *ATTRIBUTES,
    "quantity_stock",
    "investment_value_stock",
    "quantity_fno",
    "investment_value_fno",
    "fno_holding_type",
)


def _named(cols) -> list[Column]:
    return [c.alias(n) for c, n in zip(cols, _MATCH_COLUMNS)]


def _null_safe_join(left: DataFrame, right: DataFrame, keys, how: str) -> DataFrame:
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = term if cond is None else cond & term
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def named_legs(legs: DataFrame, names: DataFrame) -> DataFrame:
    """The legs that bear one of ``names``, looked up in ``NAME_PARTS`` parts of each name."""
    parts = names.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(NAME_PARTS - 1))))
    dealt = legs.withColumn("_part", F.pmod(F.hash(*PORTFOLIO), F.lit(NAME_PARTS)))
    return dealt.join(parts, ["name", "_part"], "left_semi").drop("_part")


def fill_table(stocks: DataFrame, derivatives: DataFrame) -> DataFrame:
    """Ticker, sector and industry for each (name, amc, fund, period) group that lacks a stock leg.

    A stock leg matches every derivative leg of its group, so a group either
    has stock legs on all its rows or on none. Stock-bearing groups donate
    the attributes of their last and first stock leg (by line id). A group
    without takes those of the last donor before it in (amc, fund, period)
    order, nulls last, else of the name's first donor.

    Only names with derivative legs take part. Donors are carried forward in
    two steps, within each manager of a name and then over one row per
    manager, so no task sees every portfolio-month of a widely held issuer.
    """
    keys = ("name", *PORTFOLIO)
    attrs = F.struct(*[F.col(a) for a in ATTRIBUTES])
    wanting = derivatives.where(F.col("name").isNotNull()).select(*keys).distinct()
    donors = (
        named_legs(stocks, wanting.select("name").distinct())
        .groupBy(*keys)
        .agg(
            F.max_by(attrs, F.col("stock_line_id")).alias("last_donor"),
            F.min_by(attrs, F.col("stock_line_id")).alias("first_donor"),
        )
    )
    groups = donors.unionByName(wanting, allowMissingColumns=True).groupBy(*keys).agg(
        F.first("last_donor", ignorenulls=True).alias("last_donor"),
        F.first("first_donor", ignorenulls=True).alias("first_donor"),
    )
    stocked = F.col("last_donor").isNotNull()

    before = Window.unboundedPreceding
    by_manager = Window.partitionBy("name", "amc").orderBy(F.asc_nulls_last("fund"), F.asc_nulls_last("period"))
    own = F.last("last_donor", ignorenulls=True).over(by_manager.rowsBetween(before, 0))
    lacking = groups.withColumn("own", own).where(~stocked).select(*keys, "own")

    place = F.when(stocked, F.struct(F.isnull("fund"), F.col("fund"), F.isnull("period"), F.col("period")))
    managers = groups.groupBy("name", "amc").agg(
        F.max_by("last_donor", place).alias("last_donor"), F.min_by("first_donor", place).alias("first_donor")
    )
    by_name = Window.partitionBy("name").orderBy(F.asc_nulls_last("amc"))
    earlier = F.last("last_donor", ignorenulls=True).over(by_name.rowsBetween(before, -1))
    first = F.first("first_donor", ignorenulls=True).over(by_name.rowsBetween(before, Window.unboundedFollowing))
    others = managers.select("name", "amc", F.coalesce(earlier, first).alias("others"))

    fill = F.coalesce("own", "others")
    return _null_safe_join(lacking, others, ["name", "amc"], "inner").select(
        *keys, *[fill[a].alias(f"_fill_{a}") for a in ATTRIBUTES]
    )


def apply_fill(matched: DataFrame, fills: DataFrame) -> DataFrame:
    """Fill missing attributes of matched rows from ``fill_table``; rows with a null name keep theirs."""
    keys = ["name", *PORTFOLIO]
    filled = _null_safe_join(matched, fills, keys, "left")
    return filled.select(
        *[F.coalesce(F.col(a), F.col(f"_fill_{a}")).alias(a) if a in ATTRIBUTES else F.col(a) for a in matched.columns]
    )


def _fill(stocks: DataFrame, derivatives: DataFrame, matched: DataFrame | None = None) -> DataFrame:
    matched = matched if matched is not None else match_legs(stocks, derivatives)
    return apply_fill(matched, fill_table(stocks, derivatives))


def finish_positions(filled: DataFrame) -> DataFrame:
    """Zero-fill the measures and derive net position and percent hedged."""
    measures = ("quantity_stock", "investment_value_stock", "quantity_fno", "investment_value_fno")
    out = filled.select(
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) if c in measures else F.col(c) for c in filled.columns]
    )
    ratio = F.abs(F.col("quantity_fno") / F.col("quantity_stock")) * F.lit(100.0)
    return out.select(
        *out.columns,
        (F.col("quantity_stock") + F.col("quantity_fno")).alias("net_position"),
        F.when(F.col("quantity_stock") != 0, percent_text(ratio)).alias("pct_hedged"),
    )


def net_positions(normalized: DataFrame, strict: bool = False) -> DataFrame:
    """Each stock leg netted against every derivative leg on its issuer in the same fund-month.

    ``strict=True`` fails the run on any netting line whose quantity or value
    is not a number instead of leaving it out.
    """
    if strict:
        require_numbers(normalized)
    stocks, derivs = written_sides(stock_legs(normalized), derivative_legs(normalized))
    return finish_positions(_fill(stocks, derivs)).select(*POSITION_COLUMNS)


def _summed_legs(stocks: DataFrame, derivatives: DataFrame) -> DataFrame:
    """Both sides summed to one row per (amc, fund, period, name); null names of the two sides stay apart."""
    legs = stocks.unionByName(derivatives, allowMissingColumns=True)
    nameless_side = F.when(F.col("name").isNull(), F.col("stock_line_id").isNotNull())
    measures = ("quantity_stock", "investment_value_stock", "quantity_fno", "investment_value_fno")
    first = F.min_by(F.struct(*[F.col(a) for a in ATTRIBUTES]), F.col("stock_line_id"))
    sums = legs.groupBy(*PORTFOLIO, "name", nameless_side.alias("_side")).agg(
        *[F.sum(c).alias(c) for c in measures],
        F.min("stock_line_id").alias("stock_line_id"),
        F.min("fno_line_id").alias("fno_line_id"),
        first.alias("_first"),
    )
    ids = ("stock_line_id", "fno_line_id")
    return sums.select(*PORTFOLIO, "name", *ids, *measures, *[F.col("_first")[a].alias(a) for a in ATTRIBUTES])


def net_positions_summed_legs(normalized: DataFrame) -> DataFrame:
    """Net stock against derivatives after summing each side per (amc, fund, period, name).

    Each key gives one row, so no stock leg is counted twice. A side's
    ticker, sector and industry come from its smallest line_id; the fill
    follows ``net_positions`` with rows ordered by (amc, fund, period). Both
    sides are summed in one aggregate, which needs no join of the two.
    """
    sums = materialize(_summed_legs(stock_legs(normalized), derivative_legs(normalized)))
    fills = fill_table(sums.where(F.col("stock_line_id").isNotNull()), sums.where(F.col("fno_line_id").isNotNull()))
    cols = [c for c in POSITION_COLUMNS if c not in ("stock_line_id", "fno_line_id")]
    return finish_positions(apply_fill(sums, fills)).select(*cols)


def fund_directory(normalized: DataFrame) -> DataFrame:
    """Each manager's distinct funds with listed stock, in order of first appearance (line_id).

    The list per manager is bounded by the number of funds it runs.
    """
    lines = normalized.where(
        (F.col("holding_type") == STOCK_TYPE)
        & F.col("sector").isNotNull()
        & F.col("ticker").isNotNull()
        & F.col("industry").isNotNull()
        & F.col("amc").isNotNull()
        & F.col("fund").isNotNull()
    )
    firsts = lines.groupBy("amc", "fund").agg(F.min("line_id").alias("first_line"))
    return firsts.groupBy("amc").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("first_line", "fund"))), lambda x: x["fund"]).alias("funds")
    )


def unmatched_derivatives(normalized: DataFrame) -> DataFrame:
    """Accepted derivative legs that share no portfolio and cleaned name with any stock leg."""
    d = derivative_legs(normalized).alias("d")
    s = stock_legs(normalized).select(*PORTFOLIO, "name").distinct().alias("s")
    lonely = d.join(s, _keys_match("d", "s"), "left_anti")
    return lonely.select(
        F.col("fno_line_id").alias("line_id"),
        *PORTFOLIO,
        F.col("name").alias("clean_name"),
        "holding_type",
        F.col("quantity_fno").alias("quantity"),
        F.col("investment_value_fno").alias("investment_value"),
    )


def net_equity_exposure(normalized: DataFrame) -> DataFrame:
    """Per portfolio: stock value, derivative value and net exposure as a percent of stock value.

    Each accepted leg counts once, matched or not.
    """
    s = stock_legs(normalized).select(
        *PORTFOLIO, F.lit(1).alias("is_stock"), F.coalesce("investment_value_stock", F.lit(0.0)).alias("v")
    )
    d = derivative_legs(normalized).select(
        *PORTFOLIO, F.lit(0).alias("is_stock"), F.coalesce("investment_value_fno", F.lit(0.0)).alias("v")
    )
    legs = s.unionByName(d)
    is_stock = F.col("is_stock") == 1
    agg = legs.groupBy(*PORTFOLIO).agg(
        F.sum(F.col("is_stock")).cast("long").alias("n_stock_legs"),
        F.sum(1 - F.col("is_stock")).cast("long").alias("n_derivative_legs"),
        F.coalesce(F.sum(F.when(is_stock, F.col("v"))), F.lit(0.0)).alias("stock_value"),
        F.coalesce(F.sum(F.when(~is_stock, F.col("v"))), F.lit(0.0)).alias("derivative_value"),
    )
    return agg.withColumn(
        "net_exposure_pct", share(F.col("stock_value") + F.col("derivative_value"), F.col("stock_value"))
    )


def hedge_coverage(normalized: DataFrame) -> DataFrame:
    """Share of each portfolio's stock value matched by at least one short derivative leg.

    All stock legs of one portfolio and issuer are hedged or none is, so the
    legs of both sides are summed per issuer and never paired.
    """
    s = stock_legs(normalized).select(
        *PORTFOLIO, "name", F.lit(1).alias("n"), F.coalesce("investment_value_stock", F.lit(0.0)).alias("v"),
        F.lit(0).alias("short"),
    )
    d = derivative_legs(normalized).where(F.col("name").isNotNull() & (F.col("quantity_fno") < 0)).select(
        *PORTFOLIO, "name", F.lit(0).alias("n"), F.lit(0.0).alias("v"), F.lit(1).alias("short")
    )
    issuers = s.unionByName(d).groupBy(*PORTFOLIO, "name").agg(
        F.sum("n").alias("n"), F.sum("v").alias("v"), F.max("short").alias("short")
    )
    hedged = F.col("short") == 1
    return issuers.where(F.col("n") > 0).groupBy(*PORTFOLIO).agg(
        F.sum("n").alias("n_stock_legs"),
        F.sum(F.when(hedged, F.col("n")).otherwise(0)).alias("n_hedged_legs"),
        F.sum("v").alias("stock_value"),
        F.sum(F.when(hedged, F.col("v")).otherwise(0.0)).alias("hedged_value"),
    ).withColumn("hedged_pct", share(F.col("hedged_value"), F.col("stock_value")))


def security_attribute_fill(normalized: DataFrame) -> DataFrame:
    """Positions whose ticker, sector or industry was missing before the fill, before and after."""
    stocks, derivs = written_sides(stock_legs(normalized), derivative_legs(normalized))
    matched = match_legs(stocks, derivs)
    needing = F.col("ticker_stock").isNull() | F.col("sector_stock").isNull() | F.col("industry_stock").isNull()
    marked = matched.withColumn("_needed", needing).withColumn("ticker_before", F.col("ticker_stock"))
    filled = _fill(stocks, derivs, marked)
    return filled.where(F.col("_needed")).select(
        "stock_line_id",
        "fno_line_id",
        "name",
        "ticker_before",
        F.col("ticker_stock").alias("ticker_after"),
        F.col("sector_stock").alias("sector_after"),
        F.col("industry_stock").alias("industry_after"),
    )


def invalid_ticker_report(positions: DataFrame) -> DataFrame:
    """Per name, positions whose ticker is missing or empty after the fill."""
    bad = positions.where(F.col("ticker_stock").isNull() | (F.col("ticker_stock") == ""))
    return bad.groupBy("name").agg(
        F.count(F.lit(1)).alias("n_positions"),
        F.count("stock_line_id").alias("n_with_stock"),
    )


def held_tickers(positions: DataFrame) -> DataFrame:
    """Distinct usable tickers of netted positions, as column ``ticker``."""
    return valid_ticker_positions(positions).select(F.col("ticker_stock").alias("ticker")).distinct()


def valid_ticker_positions(positions: DataFrame) -> DataFrame:
    """Positions with a usable ticker, the input of sizing and beta."""
    return positions.where(F.col("ticker_stock").isNotNull() & (F.col("ticker_stock") != ""))
