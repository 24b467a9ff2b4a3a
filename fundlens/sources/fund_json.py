"""Extended-JSON fund disclosure documents, parsed into rows with Spark's VARIANT type.

A body is one document (a JSON object) or an array of them. A document holds
a manager (``fund_name``), an object id (``_id.$oid``) and ``holdings``: a list
of month entries ``{"year_month": "YYYY_MM", "data": {fund: {category: [item]}}}``.
Every level may be misshapen, so each step keeps only the shapes it expects and
skips the rest instead of failing the whole body.

The steps are chained ``explode`` calls inside one stage; nothing is shuffled
and no document passes through Python. Parsing needs
``spark.sql.variant.allowDuplicateKeys=true`` (exports repeat keys and the last
value wins); ``parse_bodies`` sets it on the session.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.functions.text import na_to_null

# The 17 category keys of a fund object, as the export spells them (two are
# misspelt on purpose), with the holding_type label each one gets.
CATEGORY_LABELS = {
    "equity_listed": "Equity Listed",
    "equity_unlisted": "Equity Unlisted",
    "equity_foreign": "Equity Foreign",
    "reits": "REITs",
    "dericatives_futures": "Futures",
    "dericatives_options": "Options",
    "currency_futures": "Currency Futures",
    "debt_listed": "Listed Debt",
    "debt_unlisted": "Unlisted Debt",
    "commercial_paper": "Commercial Paper",
    "certificate_deposit": "CDs",
    "t_bills": "T Bills",
    "mutual_fund_unit": "MF Units",
    "corp_debt_market_devp_fund": "Corp Debt Market Devp Fund",
    "margin": "Margin",
    "repo": "Repo",
    "current_assets": "Current Assets",
}

# Item keys and the holdings column each one fills.
ITEM_FIELDS = (
    ("isin", "ISIN"),
    ("quantity", "QUANTITY"),
    ("investment_value", "MARKET CAP"),
    ("name", "NAME"),
    ("ticker", "TICKER"),
    ("sector", "SECTOR"),
    ("industry", "INDUSTRY"),
)

_DOC_SHAPE = "struct<_id variant, fund_name variant, holdings variant>"
_MONTH_SHAPE = "struct<year_month variant, data variant>"
_ITEM_SHAPE = "struct<" + ", ".join(f"`{key}` variant" for _, key in ITEM_FIELDS) + ">"
_WRAPPER_SHAPE = "struct<`$numberDouble` variant, `$numberLong` variant>"

FLAT_COLUMNS = (
    "doc_seq",
    "doc_id",
    "amc",
    "fund",
    "period",
    "isin",
    "quantity",
    "investment_value",
    "name",
    "ticker",
    "sector",
    "industry",
    "holding_type",
)


def _variant_type(v: Column) -> Column:
    return F.schema_of_variant(v)


#: Stands around numbers that VARIANT can't hold exactly, kept as text; no character, so no text has it.
_DIGITS = "\uffff"


def _is_string(v: Column) -> Column:
    is_text = _variant_type(v) == "STRING"
    return F.coalesce(is_text & ~F.try_variant_get(v, "$", "string").startswith(_DIGITS), F.lit(False))


def _keep_digits(body: Column) -> Column:
    """JSON text with integers of 19 digits and more, and ``-0.0``, as marked strings.

    VARIANT turns such integers into decimals or doubles. Numbers inside
    strings are left alone: once escaped quotes are written as ``\\u0022``, every
    second part between quotes is a string.
    """
    plain = F.replace(F.replace(body, F.lit("\\\\"), F.lit("\\u005c")), F.lit('\\"'), F.lit("\\u0022"))
    before, after = r"(?<![\d.eE+-])", r"(?![\d.eE]|\s*:)"

    def mark(part: Column) -> Column:
        part = F.regexp_replace(part, rf"{before}(-?[1-9]\d{{18,}}){after}", f'"{_DIGITS}$1{_DIGITS}"')
        return F.regexp_replace(part, rf"{before}-0\.0+{after}", f'"{_DIGITS}-0.0{_DIGITS}"')

    parts = F.transform(F.split(plain, '"'), lambda part, k: F.when(k % 2 == 0, mark(part)).otherwise(part))
    return F.when(body.rlike(r"\d{19}|-0\.0"), F.array_join(parts, '"')).otherwise(body)


def _shortest_number(text: Column) -> Column:
    """A number as the shortest digits that give the same double: ``4.0``, ``0.1``, ``1e+20``, ``1.5e-07``.

    Java's own text of a double can have a digit too many, so 15 and 16 digits are tried first.
    """
    number = text.try_cast("double")
    tries = [F.format_string(f"%.{digits}e", number) for digits in (14, 15)]
    exact = F.coalesce(*[F.when(t.try_cast("double") == number, t) for t in tries], F.format_string("%.16e", number))
    exponent = F.regexp_extract(exact, r"e(.*)$", 1).try_cast("int")
    scientific = F.regexp_replace(exact, r"\.?0*e", "e")
    written_out = F.regexp_replace(exact.try_cast("decimal(38,20)").cast("string"), r"(\.\d+?)0+$", "$1")
    return F.when(exponent.between(-4, 15), written_out).otherwise(scientific)


def _as_text(v: Column) -> Column:
    """A JSON scalar as text; integers keep all digits, other numbers are as ``_shortest_number`` gives them.

    VARIANT stores ``4.0`` as the decimal 4, which gets its ``.0`` back.
    Booleans print as ``True``/``False``; objects and arrays as JSON. The type
    is only inspected for the few texts it can change, which keeps the common
    case to a single cast.
    """
    text = F.try_variant_get(v, "$", "string")
    unusual = text.rlike(r"^-?(\d+(\.\d+)?E-?\d+|0\.0000\d*|[\d.]{16,})$")
    # Through a lambda, which keeps the long expression out of the generated code of the common case.
    shortest = F.transform(F.array(text), _shortest_number)[0]
    return (
        F.when(text.rlike("^-?[0-9]{1,15}$") & _variant_type(v).startswith("DECIMAL"), F.concat(text, F.lit(".0")))
        .when(unusual & _variant_type(v).rlike("^(DOUBLE|DECIMAL)"), shortest)
        .when(text.isin("true", "false") & (_variant_type(v) == "BOOLEAN"), F.initcap(text))
        .when(text.contains(_DIGITS), F.regexp_replace(text, f'"?{_DIGITS}"?', ""))
        .otherwise(text)
    )


def unwrap_number(v: Column) -> Column:
    """Text of an item field, unwrapping Extended-JSON numbers.

    ``{"$numberDouble": s}`` gives ``s`` (null when ``s`` is ``NaN``), else
    ``{"$numberLong": s}`` gives ``s``; any other value gives its own text and
    a missing field gives empty text.
    """
    w = F.try_variant_get(v, "$", _WRAPPER_SHAPE)
    dbl, lng = w.getField("$numberDouble"), w.getField("$numberLong")
    text = _as_text(F.coalesce(dbl, lng, v))
    return F.when(v.isNull(), F.lit("")).when(dbl.isNull() | (text != "NaN"), text)


#: No VARIANT value under this size is refused for its size.
LARGE_BODY = 16 * 1024 * 1024
_STRICT_JSON = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}


def _is_array(body: Column) -> Column:
    return F.substring(F.ltrim(body, F.lit(" \t\n\r")), 1, 1) == "["


def body_values(body: Column) -> Column:
    """The elements of a JSON array, or any other JSON value as the only one; null if the text is not valid JSON.

    A JSON reader stops after the first value and would ignore what follows.
    The text is therefore read as one array that ends with a digest of the
    text: only if that comes back last was all of it read. Arrays are cut into
    elements while they are read, so an array can be larger than a VARIANT can
    hold. A single value that is too large for one stops the job: it is
    neither bad JSON nor without content.
    """
    blanks = F.lit(" \t\n\r")
    text = F.rtrim(_keep_digits(body), blanks)
    array = _is_array(body)
    inside = F.when(array, F.when(F.endswith(text, F.lit("]")), F.substring(text, F.lit(1), F.length(text) - 1)))
    seal = F.md5(body)
    sealed = F.concat(inside.otherwise(F.concat(F.lit("["), text)), F.lit(',"'), seal, F.lit('"]'))

    def unsealed(values: Column) -> Column:
        whole = F.try_variant_get(F.try_element_at(values, F.lit(-1)), "$", "string") == seal
        return F.when(whole & (array | (F.size(values) == 2)), F.slice(values, 1, F.size(values) - 1))

    # Through a lambda, so that the body is parsed once for all uses.
    values = F.transform(F.array(F.from_json(sealed, "array<variant>", _STRICT_JSON)), unsealed)[0]
    none = F.array().cast("array<variant>")
    values = F.when(body.rlike(r"^[ \t\n\r]*\[[ \t\n\r]*\][ \t\n\r]*\z"), none).otherwise(values)
    too_large = (F.octet_length(body) > LARGE_BODY) & F.get_json_object(body, "$").isNotNull()
    stop = F.raise_error(F.lit("a JSON document is too large to be read as one value")).cast("array<variant>")
    return F.coalesce(values, F.when(too_large, stop))


def parse_bodies(fund_docs: DataFrame) -> DataFrame:
    """``fund_docs`` with ``values``, the ``body_values`` of the body, after the body."""
    fund_docs.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return fund_docs.select("doc_seq", "source_file", "loaded_at", "body", body_values(F.col("body")).alias("values"))


def read_json_files(spark, path: str, strict: bool = False) -> DataFrame:
    """Raw disclosure files under ``path`` as a ``fund_docs`` table, one row per file.

    Each file holds one JSON document or an array of them and is read whole
    (``wholetext``), so a file is never split across tasks and many files
    spread over many tasks. ``source_file`` is the file's path, ``loaded_at``
    its modification time and ``doc_seq`` a unique id per file. With
    ``strict`` the job fails on the first file that is not a JSON array, as a
    loader that accepts only array exports would; otherwise such files flow
    on and are sorted out by the flatten (objects are read, bad bodies
    quarantined by ``quarantine_rows``).
    """
    raw = spark.read.option("wholetext", "true").text(path)
    docs = raw.select(
        F.monotonically_increasing_id().alias("doc_seq"),
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("loaded_at"),
        F.col("value").alias("body"),
    )
    if not strict:
        return docs
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    is_array = _is_array(F.col("body")) & body_values(F.col("body")).isNotNull()
    checked = F.when(is_array, F.col("body")).otherwise(
        F.raise_error(F.concat(F.lit("not a JSON array of documents: "), F.col("source_file")))
    )
    return docs.withColumn("body", checked)


def documents(parsed: DataFrame, *also: str) -> DataFrame:
    """One row per document: an object body, or each object element of an array body.

    Columns: load metadata, ``doc_index`` (position in an array body, 0 for an
    object body), ``doc`` (VARIANT), ``id_value`` (the ``_id`` VARIANT),
    ``oid`` (text of ``_id.$oid`` when ``_id`` is an object), ``oid_is_string``,
    ``amc`` (``fund_name`` when a string), ``holdings`` (VARIANT) and the columns ``also``.
    """
    docs = parsed.select(
        "doc_seq", "source_file", "loaded_at", *also, F.posexplode("values").alias("doc_index", "doc")
    )
    shaped = docs.select(
        "doc_seq",
        "source_file",
        "loaded_at",
        *also,
        "doc_index",
        "doc",
        F.try_variant_get("doc", "$", _DOC_SHAPE).alias("d"),
    ).where(F.col("d").isNotNull())
    oid = F.try_variant_get(F.col("d._id"), "$", "struct<`$oid` variant>").getField("$oid")
    return shaped.select(
        "doc_seq",
        "source_file",
        "loaded_at",
        *also,
        F.col("doc_index").cast("int").alias("doc_index"),
        "doc",
        F.col("d._id").alias("id_value"),
        F.when(oid.isNotNull(), _as_text(oid)).alias("oid"),
        _is_string(oid).alias("oid_is_string"),
        F.when(_is_string(F.col("d.fund_name")), F.try_variant_get("d.fund_name", "$", "string")).alias("amc"),
        F.col("d.holdings").alias("holdings"),
    )


#: A month entry that flattens to one row.
_ONE_ROW_MONTH = '{"data": {"": {"repo": [{}]}}}'


def month_entries(docs: DataFrame, with_documents: bool = False) -> DataFrame:
    """One row per object element of a document's ``holdings`` list.

    ``with_documents`` adds one entry in front of each list, at position -1,
    which flattens to one row. It stands for the document itself.

    Adds ``month_pos`` (position in the list), ``year_month`` (text when a
    string, else null), ``period`` (``_`` replaced by ``-``) and ``data``
    (``map<string,variant>``, null when ``data`` is not an object).
    """
    months = F.try_variant_get("holdings", "$", "array<variant>")
    if with_documents:
        own = F.array(F.parse_json(F.lit(_ONE_ROW_MONTH)))
        months = F.concat(own, F.coalesce(months, F.array().cast("array<variant>")))
    entries = docs.select("*", F.posexplode(months).alias("month_pos", "entry")).drop("holdings")
    shaped = entries.withColumn("e", F.try_variant_get("entry", "$", _MONTH_SHAPE)).where(
        F.col("e").isNotNull()
    )
    ym = F.col("e.year_month")
    year_month = F.when(_is_string(ym), F.try_variant_get(ym, "$", "string"))
    return shaped.select(
        *[c for c in docs.columns if c != "holdings"],
        (F.col("month_pos") - int(with_documents)).cast("int").alias("month_pos"),
        year_month.alias("year_month"),
        F.translate(year_month, "_", "-").alias("period"),
        F.try_variant_get("e.data", "$", "map<string,variant>").alias("data"),
    )


def fund_entries(months: DataFrame) -> DataFrame:
    """One row per key of a month's ``data`` whose value is an object: ``fund`` and ``details``."""
    funds = months.select("*", F.explode("data").alias("fund", "fund_value")).drop("data")
    return funds.withColumn(
        "details", F.try_variant_get("fund_value", "$", "map<string,variant>")
    ).drop("fund_value").where(F.col("details").isNotNull())


def category_entries(funds: DataFrame) -> DataFrame:
    """One row per key of a fund object: ``category_key``, ``holding_type`` (null when
    the key is not one of the 17) and ``items`` (the value as a list, else null)."""
    labels = F.create_map(*[F.lit(x) for kv in CATEGORY_LABELS.items() for x in kv])
    cats = funds.select("*", F.explode("details").alias("category_key", "category_value")).drop("details")
    return cats.select(
        *[c for c in cats.columns if c != "category_value"],
        F.try_element_at(labels, F.col("category_key")).alias("holding_type"),
        F.try_variant_get("category_value", "$", "array<variant>").alias("items"),
    )


def holding_items(categories: DataFrame) -> DataFrame:
    """One row per object item of a recognised category, with the seven item fields as text."""
    recognised = categories.where(F.col("holding_type").isNotNull())
    items = recognised.select("*", F.explode("items").alias("item")).drop("items")
    shaped = items.withColumn("it", F.try_variant_get("item", "$", _ITEM_SHAPE)).where(
        F.col("it").isNotNull()
    )
    fields = [unwrap_number(F.col("it").getField(key)).alias(col) for col, key in ITEM_FIELDS]
    return shaped.select(*[c for c in categories.columns if c not in ("items",)], *fields).drop("item", "it")


def spread_bodies(fund_docs: DataFrame) -> DataFrame:
    """Spread the bodies over all cores when the scan yields fewer splits than that.

    Parsing is CPU-bound, and a table stored in few row groups would
    otherwise parse on few cores. A large table already has many splits and
    is left as it is, so no shuffle is added at scale.
    """
    cores = fund_docs.sparkSession.sparkContext.defaultParallelism
    if fund_docs.rdd.getNumPartitions() < cores:
        return fund_docs.repartition(cores)
    return fund_docs


def flatten_bodies(fund_docs: DataFrame) -> DataFrame:
    """Everything the jobs need from the bodies, in one pass over them.

    ``kind`` is ``line`` for a disclosed item with its twelve holdings columns,
    ``document`` for one row of each document, which may have no lines, and
    ``bad body`` for a body that is not valid JSON, with that ``body``. All
    rows carry the load metadata and ``doc_index``, the document's place in its
    body; ``oid`` is its ``_id.$oid`` if that is a string. The holdings
    columns go through missing-value normalisation, so empty text and NA
    tokens are null, as after a CSV round trip.
    """
    parsed = parse_bodies(fund_docs)
    bad = F.col("values").isNull()
    parsed = parsed.select(
        "doc_seq",
        "source_file",
        "loaded_at",
        F.when(bad, F.col("body")).alias("body"),
        F.coalesce("values", F.array(F.parse_json(F.lit("{}")))).alias("values"),
    )
    months = month_entries(documents(parsed, "body"), with_documents=True)
    items = holding_items(category_entries(fund_entries(months)))
    kind = F.when(F.col("month_pos") >= 0, "line").when(F.col("body").isNull(), "document").otherwise("bad body")
    return items.select(
        kind.alias("kind"),
        "doc_seq",
        "source_file",
        "loaded_at",
        "body",
        "doc_index",
        F.when(F.col("oid_is_string"), F.col("oid")).alias("oid"),
        na_to_null(F.coalesce(F.col("oid"), F.lit(""))).alias("doc_id"),
        na_to_null(F.coalesce(F.col("amc"), F.lit(""))).alias("amc"),
        na_to_null("fund").alias("fund"),
        na_to_null("period").alias("period"),
        *[na_to_null(col).alias(col) for col, _ in ITEM_FIELDS],
        na_to_null("holding_type").alias("holding_type"),
    )


def holdings_rows(flattened: DataFrame) -> DataFrame:
    """The holdings rows of ``flatten_bodies``. Repeated documents repeat their rows."""
    return flattened.where(F.col("kind") == "line").select(*FLAT_COLUMNS)


def quarantine_rows(flattened: DataFrame) -> DataFrame:
    """The bodies of ``flatten_bodies`` that are not valid JSON, with their load metadata."""
    return flattened.where(F.col("kind") == "bad body").select("doc_seq", "source_file", "loaded_at", "body")


def flatten_documents(fund_docs: DataFrame) -> DataFrame:
    """Flatten every loaded document into one holdings row per disclosed item."""
    return holdings_rows(flatten_bodies(fund_docs))
