"""Jobs over a folder of input tables.

Each job takes ``(spark, data_dir)``, reads what it needs from the Parquet
tables in ``data_dir`` (``fund_docs``, ``holding_lines``, ``cap_quotes``,
``price_bars``) and returns a DataFrame. Most are lazy; jobs that write tables
or run streams do so before they return, in new folders under the session's
``spark.checkpoint.dir``. Jobs that produce a result table take ``out_dir``, a
folder to write it (and what they set aside) to instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.operators import (
    analytics,
    approx,
    beta,
    clusters,
    concentration,
    documents,
    exposure,
    holdings,
    issuers,
    market_cap,
    positions,
    quality,
    returns,
    risk,
    similarity,
)
from fundlens.operators.groups import materialize
from fundlens.session import new_work_dir
from fundlens.sources import fund_json, holdings_csv
from fundlens.sources.tables import (
    read_cap_quotes,
    read_fund_docs,
    read_holding_lines,
    read_price_bars,
)
from fundlens.streaming import streams
from fundlens.streaming.alerts import OverdueAlerts
from fundlens.streaming.upserts import IncrementalWeights, LatestDocumentVersions, SecurityMaster

# ---------------------------------------------------------------- inputs


def normalized_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The holdings export with NA tokens as nulls: the first step of every holdings job."""
    return holdings.normalize_lines(read_holding_lines(spark, data_dir))


def _typed_lines(spark: SparkSession, data_dir: str, types) -> DataFrame:
    """Normalised lines of the given holding types.

    No NA token is a category label, so the type filter can run on the raw
    column, where Parquet can skip row groups, before normalisation.
    """
    raw = read_holding_lines(spark, data_dir).where(F.col("holding_type").isin(*types))
    return holdings.normalize_lines(raw)


def _netting_lines(spark, data_dir):
    return _typed_lines(spark, data_dir, positions.NETTING_TYPES)


def _valued(spark, data_dir):
    return holdings.valued_lines(normalized_lines(spark, data_dir))


def _monthly(spark, data_dir):
    return holdings.monthly_lines(_valued(spark, data_dir))


def _equity(spark, data_dir):
    lines = _typed_lines(spark, data_dir, (positions.STOCK_TYPE,))
    return holdings.equity_lines(holdings.monthly_lines(holdings.valued_lines(lines)))


def _stocks(spark, data_dir, month=None):
    """Monthly lines of listed stock with a positive value, of one month if given."""
    lines = _typed_lines(spark, data_dir, (positions.STOCK_TYPE,))
    stocks = holdings.monthly_lines(holdings.valued_lines(lines)).where(F.col("value") > 0)
    return stocks if month is None else stocks.where(F.col("month_year") == month)


def _written(spark: SparkSession, out_dir: str | None, **tables: DataFrame) -> DataFrame:
    """Write each table as Parquet under its name; return the first, read back.

    Without ``out_dir`` the tables go to a new folder. Existing tables are
    never overwritten.
    """
    out_dir = (out_dir or new_work_dir(spark, "results")).rstrip("/")
    for name, table in tables.items():
        table.write.parquet(f"{out_dir}/{name}")
    name, table = next(iter(tables.items()))
    return spark.read.schema(table.schema).parquet(f"{out_dir}/{name}")


# ---------------------------------------------------------------- documents


def _flattened(spark: SparkSession, data_dir: str) -> DataFrame:
    """All bodies flattened, written once: lines, documents and bad bodies."""
    return materialize(fund_json.flatten_bodies(fund_json.spread_bodies(read_fund_docs(spark, data_dir))))


def flat_holdings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every loaded document flattened to one holdings row per disclosed item.

    Writes the ``holdings`` table and sets bodies that are not valid JSON aside as ``quarantine``.
    """
    rows = _flattened(spark, data_dir)
    return _written(spark, out_dir, holdings=fund_json.holdings_rows(rows), quarantine=fund_json.quarantine_rows(rows))


def flat_holdings_export(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Flatten the documents, write the holdings CSV and a quarantine of unparsable bodies."""
    rows = _flattened(spark, data_dir)
    fund_json.quarantine_rows(rows).write.mode("overwrite").parquet(out_dir + "/quarantine")
    written = holdings_csv.write_holdings_csv(fund_json.holdings_rows(rows), out_dir + "/holdings_csv")
    return {"holdings_csv": out_dir + "/holdings_csv" if written else None, "quarantine": out_dir + "/quarantine"}


def document_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each revision of a document changed per fund and month."""
    return documents.document_restatements(_flattened(spark, data_dir))


def document_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Status of every loaded body with its document and holdings-line counts; bad bodies go to ``quarantine``."""
    docs = read_fund_docs(spark, data_dir)
    status = _written(spark, out_dir, validation=documents.document_validation(fund_json.spread_bodies(docs)))
    bad = status.where(F.col("status") == "bad_json").select("doc_seq")
    _written(spark, out_dir, quarantine=docs.join(bad, "doc_seq", "left_semi"))
    return status


def month_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.month_entries(fund_json.spread_bodies(read_fund_docs(spark, data_dir)))


def fund_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.fund_entries(fund_json.spread_bodies(read_fund_docs(spark, data_dir)))


def unknown_category_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.unknown_category_keys(fund_json.spread_bodies(read_fund_docs(spark, data_dir)))


def document_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.document_resends(read_fund_docs(spark, data_dir))


def latest_document_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest loaded version of each document id, kept by upserts as documents stream in."""
    state = new_work_dir(spark, "latest_document_versions")
    job = LatestDocumentVersions(spark, state)
    _run(job.start(streams.read_stream(spark, data_dir, "fund_docs"), state + "/checkpoint"))
    return job.read()


def flat_holdings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents flattened as a stream; the holdings written so far, read back."""
    state = new_work_dir(spark, "flat_holdings_stream")
    source = streams.read_stream(spark, data_dir, "fund_docs")
    _run(streams.start_flatten(source, state + "/out", state + "/checkpoint"))
    return streams.read_flattened(spark, state + "/out")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# ---------------------------------------------------------------- holdings export


def holding_lines_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalized_lines(spark, data_dir)


def numeric_coercion(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdings.coerce_numbers(normalized_lines(spark, data_dir))


def period_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdings.period_parsing(normalized_lines(spark, data_dir))


def holdings_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the holdings lines as a headed CSV folder and read them back with their line ids."""
    out = new_work_dir(spark, "holdings_csv_export")
    return holdings_csv.export_and_read_back(read_holding_lines(spark, data_dir), out + "/csv")


def monthly_hhi_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly HHI maintained by a streaming aggregation over the loaded lines."""
    state = new_work_dir(spark, "monthly_hhi_stream")
    source = streams.read_stream(spark, data_dir, "holding_lines")
    _run(streams.start_monthly_hhi(source, state, state + "/checkpoint"))
    return streams.read_monthly_hhi(spark, state)


def load_volume_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, files and late lines per load day, maintained as the lines stream in."""
    state = new_work_dir(spark, "load_volume_by_day")
    source = streams.read_stream(spark, data_dir, "holding_lines")
    _run(streams.start_load_volume(source, state, state + "/checkpoint"))
    return streams.read_load_volume(spark, state)


def incremental_portfolio_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weights table kept current by upserts as holdings lines stream in."""
    state = new_work_dir(spark, "incremental_portfolio_weights")
    job = IncrementalWeights(spark, state)
    _run(job.start(streams.read_stream(spark, data_dir, "holding_lines"), state + "/checkpoint"))
    return job.read()


def security_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current attribute row per ISIN, kept by upserts as holdings lines stream in."""
    state = new_work_dir(spark, "security_master")
    job = SecurityMaster(spark, state)
    _run(job.start(streams.read_stream(spark, data_dir, "holding_lines"), state + "/checkpoint"))
    return job.read()


def overdue_disclosure_alerts(spark: SparkSession, data_dir: str, max_days: int = 45) -> DataFrame:
    """Alerts for monthly disclosures that are overdue, kept in a table as holdings lines stream in."""
    state = new_work_dir(spark, "overdue_disclosure_alerts")
    job = OverdueAlerts(spark, state, max_days)
    _run(job.start(streams.read_stream(spark, data_dir, "holding_lines"), state + "/checkpoint"))
    return job.read()


def holding_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.holding_line_quality(read_holding_lines(spark, data_dir))


def duplicate_holding_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_holding_lines(read_holding_lines(spark, data_dir))


def isin_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.isin_name_conflicts(_typed_lines(spark, data_dir, (positions.STOCK_TYPE,)))


def ticker_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.ticker_variants(normalized_lines(spark, data_dir))


def late_disclosures(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.late_disclosures(normalized_lines(spark, data_dir))


def disclosure_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.disclosure_gaps(normalized_lines(spark, data_dir))


# ---------------------------------------------------------------- concentration


def _weights(spark, data_dir):
    return concentration.portfolio_weights(_valued(spark, data_dir))


def portfolio_weights(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each valued line's weight in its portfolio; writes the ``portfolio_weights`` table."""
    return _written(spark, out_dir, portfolio_weights=_weights(spark, data_dir))


def weights_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five rows of the weights table. Only their portfolios are totalled."""
    lines = _valued(spark, data_dir)
    keys = list(concentration.PORTFOLIO)
    shown = concentration.weights_preview(lines).select(*keys).distinct()
    return concentration.weights_preview(concentration.portfolio_weights(lines.join(shown, keys, "left_semi")))


def portfolio_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return concentration.portfolio_totals(_valued(spark, data_dir))


def portfolio_hhi_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return concentration.portfolio_hhi_points(_valued(spark, data_dir))


def _hhi(spark, data_dir):
    return concentration.monthly_hhi(_monthly(spark, data_dir))


def monthly_hhi(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Concentration per fund name and month; writes the ``monthly_hhi`` table."""
    return _written(spark, out_dir, monthly_hhi=_hhi(spark, data_dir))


def monthly_hhi_by_manager(spark: SparkSession, data_dir: str) -> DataFrame:
    return concentration.monthly_hhi(_monthly(spark, data_dir), by=("amc", "fund"))


def monthly_fund_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return concentration.monthly_fund_totals(_monthly(spark, data_dir))


def hhi_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return concentration.hhi_change(_hhi(spark, data_dir))


def hhi_rank_within_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return concentration.hhi_rank_within_month(_hhi(spark, data_dir))


def manager_hhi(spark: SparkSession, data_dir: str) -> DataFrame:
    return concentration.manager_hhi(_equity(spark, data_dir))


def amc_monthly_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    return concentration.amc_monthly_assets(_monthly(spark, data_dir))


def amc_asset_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return concentration.amc_asset_share(amc_monthly_assets(spark, data_dir))


def sector_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return concentration.sector_weights(_valued(spark, data_dir))


def sector_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return concentration.sector_concentration(sector_weights(spark, data_dir))


def holding_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return concentration.holding_type_mix(_valued(spark, data_dir))


def top_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    return concentration.top_holdings(_weights(spark, data_dir))


def approx_weight_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return concentration.weight_percentiles(_weights(spark, data_dir))


# ---------------------------------------------------------------- cross-portfolio


def issuer_crowding(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.issuer_crowding(_equity(spark, data_dir))


def position_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.position_changes(_monthly(spark, data_dir))


def portfolio_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.portfolio_turnover(_equity(spark, data_dir))


def sector_weight_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.sector_weight_changes(_monthly(spark, data_dir))


def issuer_holder_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.issuer_holder_changes(_equity(spark, data_dir))


def issuer_ownership_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.issuer_ownership_share(_equity(spark, data_dir))


def fund_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity.fund_overlap(_equity(spark, data_dir))


def approx_fund_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity.similar_fund_pairs(_equity(spark, data_dir))


def co_holding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity.co_holding_components(_equity(spark, data_dir))


def fund_peer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _typed_lines(spark, data_dir, (positions.STOCK_TYPE,))
    return clusters.fund_peer_clusters(holdings.monthly_lines(holdings.valued_lines(lines)))


def approx_distinct_issuers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_issuers(_equity(spark, data_dir))


def approx_top_issuers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.top_issuers(_equity(spark, data_dir))


def derivative_issuer_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return issuers.derivative_issuer_links(_netting_lines(spark, data_dir))


def issuer_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    return issuers.issuer_identity(_typed_lines(spark, data_dir, (positions.STOCK_TYPE,)))


def common_ownership_rank(spark: SparkSession, data_dir: str, month: str = "2024-12", d: float = 0.85) -> DataFrame:
    return issuers.common_ownership_rank(_stocks(spark, data_dir, month).where(F.col("isin").isNotNull()), d)


# ---------------------------------------------------------------- netting


def _net(spark, data_dir):
    return positions.net_positions(_netting_lines(spark, data_dir))


def net_positions(spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False) -> DataFrame:
    """Stock legs netted against derivative legs; writes ``positions`` and the legs set aside as ``rejects``.

    With ``strict``, a netting line whose quantity or value is not a number stops the job.
    """
    lines = _netting_lines(spark, data_dir)
    return _written(
        spark, out_dir, positions=positions.net_positions(lines, strict), rejects=positions.rejected_legs(lines)
    )


def net_positions_summed_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return positions.net_positions_summed_legs(_netting_lines(spark, data_dir))


def strict_numeric_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return positions.strict_numeric_check(_netting_lines(spark, data_dir))


def rejected_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return positions.rejected_legs(_netting_lines(spark, data_dir))


def fund_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return positions.fund_directory(_typed_lines(spark, data_dir, (positions.STOCK_TYPE,)))


def derivative_names_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return positions.derivative_names_cleaned(_netting_lines(spark, data_dir))


def unmatched_derivatives(spark: SparkSession, data_dir: str) -> DataFrame:
    return positions.unmatched_derivatives(_netting_lines(spark, data_dir))


def net_equity_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return positions.net_equity_exposure(_netting_lines(spark, data_dir))


def hedge_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return positions.hedge_coverage(_netting_lines(spark, data_dir))


def sector_net_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return exposure.sector_net_exposure(_net(spark, data_dir))


def security_attribute_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return positions.security_attribute_fill(_netting_lines(spark, data_dir))


def invalid_ticker_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Names whose positions lack a ticker; positions that have one go to ``valid_positions``, for sizing."""
    pos = materialize(_net(spark, data_dir))
    report, valid = positions.invalid_ticker_report(pos), positions.valid_ticker_positions(pos)
    return _written(spark, out_dir, invalid_tickers=report, valid_positions=valid)


# ---------------------------------------------------------------- market cap


def _held_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    return positions.stock_tickers(_netting_lines(spark, data_dir))


def ticker_market_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    tickers = _held_tickers(spark, data_dir)
    return market_cap.ticker_market_caps(tickers, read_cap_quotes(spark, data_dir))


def positions_with_market_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    pos = materialize(_net(spark, data_dir))
    caps = market_cap.ticker_market_caps(positions.held_tickers(pos), read_cap_quotes(spark, data_dir))
    return market_cap.attach_market_cap(pos, caps).select(
        "stock_line_id", "fno_line_id", "amc", "fund", "period", "name", "ticker_stock",
        "quantity_stock", "quantity_fno", "net_position", "pct_hedged", "market_cap", "classification",
    )


def cap_class_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = holdings.valued_lines(_typed_lines(spark, data_dir, (positions.STOCK_TYPE,)))
    return market_cap.cap_class_mix(lines, ticker_market_caps(spark, data_dir))


def active_share(spark: SparkSession, data_dir: str, month: str = "2024-12") -> DataFrame:
    return market_cap.active_share(_stocks(spark, data_dir, month), read_cap_quotes(spark, data_dir))


# ---------------------------------------------------------------- prices and beta


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return beta.daily_returns(read_price_bars(spark, data_dir))


def ticker_listing_resolution(spark: SparkSession, data_dir: str, as_of=beta.DEFAULT_AS_OF) -> DataFrame:
    tickers = _held_tickers(spark, data_dir)
    return beta.resolve_listings(tickers, read_price_bars(spark, data_dir), as_of)


def trailing_price_window(spark: SparkSession, data_dir: str, as_of=beta.DEFAULT_AS_OF) -> DataFrame:
    resolved = ticker_listing_resolution(spark, data_dir, as_of)
    return beta.trailing_price_window(resolved, read_price_bars(spark, data_dir), as_of)


def return_covariances(spark: SparkSession, data_dir: str, as_of=beta.DEFAULT_AS_OF) -> DataFrame:
    resolved = ticker_listing_resolution(spark, data_dir, as_of)
    return beta.return_covariances(resolved, read_price_bars(spark, data_dir), as_of)


def symbol_betas(spark: SparkSession, data_dir: str, as_of=beta.DEFAULT_AS_OF) -> DataFrame:
    return beta.symbol_betas(read_price_bars(spark, data_dir), as_of)


def positions_with_beta(spark: SparkSession, data_dir: str, as_of=beta.DEFAULT_AS_OF) -> DataFrame:
    pos = materialize(_net(spark, data_dir))
    prices = read_price_bars(spark, data_dir)
    resolved = beta.resolve_listings(positions.held_tickers(pos), prices, as_of)
    return beta.attach_beta(pos, resolved, beta.symbol_betas(prices, as_of)).select(
        "stock_line_id", "fno_line_id", "amc", "fund", "period", "name", "ticker_stock",
        "net_position", "pct_hedged", "symbol", "beta",
    )


def exposure_report(
    spark: SparkSession, data_dir: str, as_of=beta.DEFAULT_AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Netted positions with market cap, size class and beta; writes ``exposure``, ``positions`` and ``rejects``."""
    out_dir = out_dir or new_work_dir(spark, "results")
    pos = net_positions(spark, data_dir, out_dir)
    prices = read_price_bars(spark, data_dir)
    tickers = positions.held_tickers(pos)
    caps = market_cap.ticker_market_caps(tickers, read_cap_quotes(spark, data_dir))
    resolved = beta.resolve_listings(tickers, prices, as_of)
    with_cap = market_cap.attach_market_cap(pos, caps)
    report = beta.attach_beta(with_cap, resolved, beta.symbol_betas(prices, as_of)).select(
        "stock_line_id", "fno_line_id", "amc", "fund", "period", "name", "ticker_stock", "sector_stock",
        "industry_stock", "quantity_stock", "quantity_fno", "net_position", "pct_hedged", "market_cap",
        "classification", "beta",
    )
    return _written(spark, out_dir, exposure=report)


def portfolio_beta(spark: SparkSession, data_dir: str, as_of=beta.DEFAULT_AS_OF) -> DataFrame:
    prices = read_price_bars(spark, data_dir)
    resolved = ticker_listing_resolution(spark, data_dir, as_of)
    lines = holdings.valued_lines(_typed_lines(spark, data_dir, (positions.STOCK_TYPE,)))
    return beta.portfolio_beta(lines, resolved, beta.symbol_betas(prices, as_of))


def portfolio_net_beta(spark: SparkSession, data_dir: str, as_of=beta.DEFAULT_AS_OF) -> DataFrame:
    pos = materialize(_net(spark, data_dir))
    legs = exposure.position_legs(pos)
    prices = read_price_bars(spark, data_dir)
    resolved = beta.resolve_listings(positions.held_tickers(pos), prices, as_of)
    return exposure.portfolio_net_beta(legs, resolved, beta.symbol_betas(prices, as_of))


def listing_liveness(spark: SparkSession, data_dir: str, as_of=beta.DEFAULT_AS_OF) -> DataFrame:
    return beta.listing_liveness(read_price_bars(spark, data_dir), as_of)


def price_bar_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return beta.price_bar_quality(read_price_bars(spark, data_dir))


def rolling_betas(spark: SparkSession, data_dir: str) -> DataFrame:
    return beta.rolling_betas(read_price_bars(spark, data_dir))


# ---------------------------------------------------------------- returns and risk


def disclosed_price_check(spark: SparkSession, data_dir: str, max_factor: float = 5.0) -> DataFrame:
    return returns.disclosed_price_check(_stocks(spark, data_dir), read_price_bars(spark, data_dir), max_factor)


def holdings_based_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.holdings_based_returns(_stocks(spark, data_dir), read_price_bars(spark, data_dir))


def return_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.return_attribution(_stocks(spark, data_dir), read_price_bars(spark, data_dir))


def net_stock_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _stocks(spark, data_dir).where(F.col("isin").isNotNull())
    return returns.net_stock_purchases(lines, read_price_bars(spark, data_dir))


def copycat_backtest(
    spark: SparkSession, data_dir: str, as_of=beta.DEFAULT_AS_OF, out_dir: str | None = None
) -> DataFrame:
    """What copying each fund's published stock would have earned; writes the ``monthly_returns`` behind it."""
    monthly = returns.follower_returns(_stocks(spark, data_dir), read_price_bars(spark, data_dir), as_of)
    return returns.compounded(_written(spark, out_dir, monthly_returns=monthly))


def portfolio_value_at_risk(
    spark: SparkSession, data_dir: str, as_of=beta.DEFAULT_AS_OF, months: int = beta.LOOKBACK_MONTHS
) -> DataFrame:
    resolved = ticker_listing_resolution(spark, data_dir, as_of)
    return risk.portfolio_value_at_risk(_stocks(spark, data_dir), resolved, read_price_bars(spark, data_dir), as_of, months)


def liquidity_stress_test(spark: SparkSession, data_dir: str, participation: float = 0.1) -> DataFrame:
    return risk.liquidity_stress_test(_stocks(spark, data_dir), read_price_bars(spark, data_dir), participation)


# ---------------------------------------------------------------- the whole chain


def portfolio_feature_build(
    spark: SparkSession, data_dir: str, as_of=beta.DEFAULT_AS_OF, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """From raw documents to one row of features per portfolio.

    Bodies are parsed once; of documents loaded in several versions, the last
    counts. Every later step reads a table that an earlier one wrote:
    ``holdings`` (and ``quarantine``), ``portfolio_weights``, ``monthly_hhi``,
    ``positions`` with market cap, class and beta (and ``rejects``),
    ``valid_positions`` and ``portfolio_features``. With ``strict``, a netting
    line whose quantity or value is not a number stops the job.
    """
    out_dir = out_dir or new_work_dir(spark, "results")
    rows = _flattened(spark, data_dir)
    numbered = documents.current_lines(rows).select(
        F.monotonically_increasing_id().alias("line_id"), "source_file", "loaded_at", *fund_json.FLAT_COLUMNS
    )
    lines = _written(spark, out_dir, holdings=numbered, quarantine=fund_json.quarantine_rows(rows))
    valued = holdings.valued_lines(lines)
    weights = _written(spark, out_dir, portfolio_weights=concentration.portfolio_weights(valued))
    _written(spark, out_dir, monthly_hhi=concentration.monthly_hhi(holdings.monthly_lines(valued)))

    prices = read_price_bars(spark, data_dir)
    tickers = materialize(positions.stock_tickers(lines))
    caps = market_cap.ticker_market_caps(tickers, read_cap_quotes(spark, data_dir))
    resolved = materialize(beta.resolve_listings(tickers, prices, as_of))
    betas = materialize(beta.symbol_betas(prices, as_of))
    sized = market_cap.attach_market_cap(positions.net_positions(lines, strict), caps)
    pos = _written(
        spark, out_dir, positions=beta.attach_beta(sized, resolved, betas), rejects=positions.rejected_legs(lines)
    )
    _written(spark, out_dir, valid_positions=positions.valid_ticker_positions(pos))

    return _written(
        spark,
        out_dir,
        portfolio_features=exposure.portfolio_features(
            weights,
            positions.net_equity_exposure(lines),
            market_cap.cap_class_mix(valued, caps),
            beta.portfolio_beta(valued, resolved, betas),
        ),
    )
