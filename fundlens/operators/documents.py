"""Audits and views of the loaded disclosure documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.numbers import parse_number
from fundlens.sources import fund_json
from fundlens.sources.tables import HOLDING_COLUMNS


def _is_object(v):
    return F.try_variant_get(v, "$", "struct<>").isNotNull()


def month_entries(fund_docs: DataFrame) -> DataFrame:
    """Every month entry of every document with its raw and normalised month and fund count."""
    months = fund_json.month_entries(fund_json.documents(fund_json.parse_bodies(fund_docs)))
    n_funds = F.coalesce(F.size(F.filter(F.map_values("data"), _is_object)), F.lit(0))
    return months.select(
        "doc_seq", "doc_index", "month_pos", "year_month", "period", n_funds.cast("int").alias("n_funds")
    )


def fund_entries(fund_docs: DataFrame) -> DataFrame:
    """Every fund of every month entry with its count of recognised categories and items."""
    funds = fund_json.fund_entries(fund_json.month_entries(fund_json.documents(fund_json.parse_bodies(fund_docs))))
    labels = list(fund_json.CATEGORY_LABELS)
    cats = F.filter(F.map_entries("details"), lambda e: e["key"].isin(*labels))
    lists = F.transform(cats, lambda e: F.try_variant_get(e["value"], "$", "array<variant>"))
    non_empty = F.filter(lists, lambda a: F.coalesce(F.size(a), F.lit(0)) > 0)
    objects = F.aggregate(
        non_empty,
        F.lit(0).cast("long"),
        lambda acc, a: acc + F.size(F.filter(a, _is_object)),
    )
    return funds.select(
        "doc_seq",
        "doc_index",
        "month_pos",
        "fund",
        F.size(non_empty).cast("int").alias("n_categories"),
        objects.alias("n_items"),
    )


def unknown_category_keys(fund_docs: DataFrame) -> DataFrame:
    """Keys inside fund objects that are not one of the 17 recognised categories."""
    funds = fund_json.fund_entries(fund_json.month_entries(fund_json.documents(fund_json.parse_bodies(fund_docs))))
    labels = list(fund_json.CATEGORY_LABELS)
    keys = funds.select(F.explode("details").alias("category_key", "v")).where(~F.col("category_key").isin(*labels))
    n_items = F.coalesce(F.size(F.try_variant_get("v", "$", "array<variant>")), F.lit(0))
    return keys.groupBy("category_key").agg(
        F.count(F.lit(1)).alias("n_funds"), F.sum(n_items).cast("long").alias("n_items")
    )


def _sum_over(items, count):
    """The sum of ``count`` over an array column; 0 if it is null."""
    zero = F.lit(0).cast("long")
    return F.coalesce(F.aggregate(items, zero, lambda total, item: total + count(item)), zero)


def _holding_lines(doc):
    """How many holdings rows a document flattens to."""

    def in_category(entry):
        items = F.try_variant_get(entry["value"], "$", "array<variant>")
        known = entry["key"].isin(*fund_json.CATEGORY_LABELS)
        return F.when(known, _sum_over(items, lambda item: _is_object(item).cast("long"))).otherwise(F.lit(0).cast("long"))

    def in_fund(fund):
        return _sum_over(F.map_entries(F.try_variant_get(fund, "$", "map<string,variant>")), in_category)

    def in_month(month):
        return _sum_over(F.map_values(F.try_variant_get(month, "$.data", "map<string,variant>")), in_fund)

    return _sum_over(F.try_variant_get(doc, "$.holdings", "array<variant>"), in_month)


def document_validation(fund_docs: DataFrame) -> DataFrame:
    """Status of every loaded body (``ok``, ``empty`` or ``bad_json``) with its document and line counts.

    Everything is counted inside the body, so nothing is shuffled.
    """
    counted = fund_json.parse_bodies(fund_docs).select(
        "doc_seq",
        F.col("values").isNull().alias("bad"),
        _sum_over("values", lambda v: _is_object(v).cast("long")).cast("int").alias("n_documents"),
        _sum_over("values", _holding_lines).alias("n_lines"),
    )
    status = F.when(F.col("bad"), "bad_json").when(F.col("n_lines") == 0, "empty").otherwise("ok")
    return counted.select("doc_seq", status.alias("status"), "n_documents", "n_lines")


def document_versions(fund_docs: DataFrame) -> DataFrame:
    """One row per document carrying a string ``_id.$oid``, with a digest of its JSON value.

    The digest is taken over the VARIANT's JSON text, whose object keys are
    sorted, so key order does not matter; wrapped numbers stay as written.
    """
    docs = fund_json.documents(fund_json.parse_bodies(fund_docs))
    return docs.where(F.col("oid_is_string")).select(
        F.col("oid"), "doc_seq", "loaded_at", F.sha2(F.to_json("doc"), 256).alias("digest")
    )


def _versions(flattened: DataFrame) -> DataFrame:
    """One row per loaded version of each document id; if one body holds several, its last counts."""
    docs = flattened.where((F.col("kind") == "document") & F.col("oid").isNotNull())
    return docs.groupBy("oid", "loaded_at", "doc_seq").agg(F.max("doc_index").alias("doc_index"))


def current_lines(flattened: DataFrame) -> DataFrame:
    """Lines of ``flatten_bodies``, without those of documents that a later version with the same id replaced.

    Documents without an id all count.
    """
    current = _versions(flattened).groupBy("oid").agg(
        F.max_by(F.struct("doc_seq", "doc_index"), F.struct("loaded_at", "doc_seq")).alias("current")
    )
    lines = flattened.where(F.col("kind") == "line").join(current, "oid", "left")
    return lines.where(
        F.col("oid").isNull() | (F.struct("doc_seq", "doc_index") == F.col("current"))
    ).select(*flattened.columns)


def document_restatements(flattened: DataFrame) -> DataFrame:
    """Lines added and removed, and values before and after, per revision of a document, fund and month.

    ``flattened`` is a written table of ``flatten_bodies``. Each version is
    compared with the one loaded before it. Every line counts +1 in its own
    version's comparison and -1 in the next one's; equal lines then cancel out
    in one aggregation, whatever their order and however often they repeat.
    """
    order = Window.partitionBy("oid").orderBy("loaded_at", "doc_seq")
    versions = _versions(flattened).select(
        F.col("doc_seq").alias("own_seq"),
        F.col("doc_index").alias("own_index"),
        F.col("oid").alias("version_of"),
        F.lag("doc_seq").over(order).alias("before"),
        F.lead("doc_seq").over(order).alias("after"),
    )
    lines = flattened.where((F.col("kind") == "line") & F.col("oid").isNotNull())
    same = (F.col("doc_seq") == F.col("own_seq")) & (F.col("doc_index") == F.col("own_index"))
    sides = F.array(
        F.struct(F.lit(1).alias("sign"), F.col("own_seq").alias("doc_seq"), F.col("before").alias("prev_doc_seq")),
        F.struct(F.lit(-1).alias("sign"), F.col("after").alias("doc_seq"), F.col("own_seq").alias("prev_doc_seq")),
    )
    compared = lines.join(versions, same & (F.col("oid") == F.col("version_of"))).select(
        "oid", F.explode(sides).alias("side"), *HOLDING_COLUMNS
    )
    keys = ["oid", "side.doc_seq", "side.prev_doc_seq"]
    compared = compared.where(F.col("side.doc_seq").isNotNull() & F.col("side.prev_doc_seq").isNotNull())
    per_line = compared.groupBy(*keys, *HOLDING_COLUMNS).agg(
        F.sum("side.sign").alias("more"), F.sum((F.col("side.sign") < 0).cast("long")).alias("n_before"), F.count(F.lit(1)).alias("n")
    )
    value = F.coalesce(parse_number("investment_value"), F.lit(0.0))
    changes = per_line.groupBy("oid", "doc_seq", "prev_doc_seq", "fund", "period").agg(
        F.sum(F.greatest("more", F.lit(0))).alias("n_added"),
        F.sum(F.greatest(-F.col("more"), F.lit(0))).alias("n_removed"),
        F.sum(value * F.col("n_before")).alias("prev_value"),
        F.sum(value * (F.col("n") - F.col("n_before"))).alias("value"),
    )
    return changes.where((F.col("n_added") > 0) | (F.col("n_removed") > 0))
