"""WARC archives written and read by Spark, with records found by verifying their boundary chain.

Reading splits archives wherever the version line occurs, also inside
payloads. Each such place is a candidate record, whose header tells where its
successor would start. The true records are those reached from the start of
the file: within a block each candidate's chain is followed to the first place
beyond the block, and these jumps are then doubled, so that a file of n blocks
takes log2(n) joins.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import window as W

from fundlens.llm.common import read_corpus_table
from fundlens.operators.groups import materialize
from fundlens.session import new_work_dir

MAGIC = "WARC/1.1\r\n"
HTTP_OK = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
#: Equal payloads shorter than this are stored again instead of being referred to.
LEAST_REVISIT_BYTES = 100


def plan_records(pages: DataFrame, id_col: str, url_col: str, html_col: str) -> DataFrame:
    """``id, url, payload, digest, refers_to`` of each page.

    Among pages with equal payloads of at least ``LEAST_REVISIT_BYTES`` bytes,
    the one with the smallest id keeps its payload and the others refer to it.
    """
    rows = pages.select(
        F.col(id_col).cast("long").alias("id"),
        F.regexp_replace(F.coalesce(F.col(url_col), F.lit("")), r"\s", "").alias("url"),
        F.coalesce(F.col(html_col), F.lit("")).alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    long_rows = rows.where(F.octet_length("payload") >= LEAST_REVISIT_BYTES)
    firsts = long_rows.groupBy("digest").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    # Written first, so that the planner knows its size: the pages are only shuffled if there are many copies.
    firsts = materialize(firsts.where(F.col("n") > 1).drop("n"))
    return rows.join(firsts, "digest", "left").select(
        "id", "url", "payload", "digest", F.when(F.col("id") != F.col("first_id"), F.col("first_id")).alias("refers_to")
    )


def _record_id(page: str) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page).cast("string"), F.lit("")), F.lit(">"))


def record_text(payload: Column) -> Column:
    """A whole record but for the two line ends that close it."""
    revisit = F.col("refers_to").isNotNull()
    block = F.concat(F.lit(HTTP_OK), F.when(revisit, F.lit("")).otherwise(payload))
    return F.concat(
        F.lit(MAGIC + "WARC-Type: "),
        F.when(revisit, F.lit("revisit\r\n")).otherwise(F.lit("response\r\n")),
        F.lit("WARC-Record-ID: "),
        _record_id("id"),
        F.lit("\r\nWARC-Date: 2024-01-01T00:00:00Z\r\nWARC-Target-URI: "),
        F.col("url"),
        F.lit("\r\nWARC-Payload-Digest: sha256:"),
        F.col("digest"),
        F.when(revisit, F.concat(F.lit("\r\nWARC-Refers-To: "), _record_id("refers_to"))).otherwise(F.lit("")),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"),
        F.lit("\r\n\r\n"),
        block,
    )


def write_archives(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    compression: str = "gzip",
) -> None:
    """Write one record per page to WARC files in the new folder ``path``.

    Each task writes one file. Compressed files take a third of the space;
    with ``compression`` "none", many tasks can read parts of one file.

    A null page is written as an empty one, a null url or id as an empty
    header value. Rows that repeat the smallest id of equal payloads all keep
    their payload. An empty table writes an archive without records.
    """
    records = plan_records(pages, id_col, url_col, html_col).select(record_text(F.col("payload")).alias("value"))
    # Every record ends with two line ends, which the text writer adds.
    records.write.option("lineSep", "\r\n\r\n").option("compression", compression).text(path)


def split_candidates(spark: SparkSession, path: str) -> DataFrame:
    """The archives cut behind every version line, in order of ``file, block, row``.

    ``raw`` holds the bytes up to the next version line, ``size`` their number
    with that line, and ``reach`` how far from here, by the header's content
    length, the successor's header starts (null if this is no header).
    """
    lines = spark.read.option("lineSep", MAGIC).text(path)
    header = F.substring_index("value", "\r\n\r\n", 1)
    length = F.regexp_extract(header, r"(?i)\r\nContent-Length: *(\d{1,18})(\r|$)", 1)
    return lines.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
        F.col("value").cast("binary").alias("raw"),
        (F.octet_length("value") + len(MAGIC)).cast("long").alias("size"),
        (F.octet_length(header) + length.try_cast("long") + 8 + len(MAGIC)).alias("reach"),
    )


def _block_exits(rows: pd.DataFrame) -> pd.DataFrame:
    """For each candidate of a block, the first place beyond the block on its chain, or none if the chain breaks."""
    rows = rows.sort_values("at")
    last, exits = rows["at"].iloc[-1], {}
    for at, successor in zip(rows["at"][::-1], rows["successor"][::-1]):
        beyond = pd.notna(successor) and successor > last
        exits[at] = int(successor) if beyond else exits.get(successor)
    return rows.assign(exit=pd.array([exits[at] for at in rows["at"]], dtype="Int64"))[["file", "at", "exit"]]


def _block_records(rows: pd.DataFrame) -> pd.DataFrame:
    """Each candidate of a block with the record it belongs to: its own place if the chain from ``entry`` meets it."""
    rows = rows.sort_values("at")
    expected, owner, owners = rows["entry"].iloc[0], None, []
    for at, successor in zip(rows["at"], rows["successor"]):
        if at == expected:
            owner, expected = at, successor
        owners.append(owner)
    return rows.assign(record=pd.array(owners, dtype="Int64"))[["file", "block", "row", "at", "record"]]


def verified_records(candidates: DataFrame) -> DataFrame:
    """``file, block, row, at, record`` of the written ``candidates``: ``record`` is the true record each belongs to.

    Only records reached from the start of their file count; what follows a
    record with a wrong length is left out.
    """
    order = W.Window.partitionBy("file", "block").orderBy("row")
    blocks = candidates.groupBy("file", "block").agg(F.sum("size").alias("bytes"))
    before = W.Window.partitionBy("file").orderBy("block").rowsBetween(W.Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("base", F.coalesce(F.sum("bytes").over(before), F.lit(0))).drop("bytes")
    start = F.col("base") + F.sum("size").over(order) - F.col("size")
    placed = materialize(
        candidates.select("file", "block", "row", "size", "reach")
        .join(blocks, ["file", "block"])
        .select("file", "block", "row", start.alias("at"), (start + F.col("reach")).alias("successor"))
    )
    jumps = materialize(
        placed.groupBy("file", "block").applyInPandas(_block_exits, "file string, at long, exit long").dropna()
    )
    # A chain can only enter a block where the file starts or where another block's chain ends.
    first = F.lit(len(MAGIC)).cast("long")
    ends = jumps.select("file", F.col("exit").alias("at")).distinct()
    step = materialize(jumps.where(F.col("at") != first).join(ends, ["file", "at"]).unionByName(jumps.where(F.col("at") == first)))
    entries = placed.where(F.col("at") == first).select("file", "at")
    known, found = -1, 0
    while found != known:
        reached = entries.join(step, ["file", "at"]).select("file", F.col("exit").alias("at"))
        entries = materialize(entries.unionByName(reached).distinct())
        onward = step.select("file", F.col("at").alias("exit"), F.col("exit").alias("next"))
        step = materialize(step.join(onward, ["file", "exit"]).select("file", "at", F.col("next").alias("exit")))
        known, found = found, entries.count()
    entries = placed.select("file", "block", "at").join(entries, ["file", "at"])
    entries = entries.groupBy("file", "block").agg(F.min("at").alias("entry"))
    owned = (
        placed.join(entries, ["file", "block"], "left")
        .groupBy("file", "block")
        .applyInPandas(_block_records, "file string, block long, row long, at long, record long")
    )
    owned = materialize(owned)
    # What a block holds before its entry belongs to the last record of the blocks before.
    carried = owned.groupBy("file", "block").agg(F.max("record").alias("latest"))
    carried = carried.select("file", "block", F.max("latest").over(before).alias("carried"))
    return owned.join(carried, ["file", "block"]).select(
        "file", "block", "row", "at", F.coalesce("record", "carried").alias("record")
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of the WARC files in ``path``.

    Returns ``record_id, record_type, target_uri, refers_to, payload (binary),
    payload_bytes, payload_digest (SHA-256 of the payload read), stated_digest
    (that of the header)``. Version lines inside payloads are part of them.
    """
    table = new_work_dir(spark, "tables") + "/candidates"
    # Written once: another scan could split the files elsewhere and number the candidates differently.
    split_candidates(spark, path).write.option("compression", "zstd").parquet(table)
    candidates = spark.read.parquet(table)
    owners = materialize(verified_records(candidates))
    inner = owners.where(F.col("record").isNull() | (F.col("at") != F.col("record")))
    several = materialize(inner.where(F.col("record").isNotNull()).select("file", "record").distinct())
    cut = owners.where(F.col("at") == F.col("record")).join(several, ["file", "record"], "left_semi")
    # Few records have a version line inside, so the planner can mostly leave the others where they are.
    exceptions = materialize(inner.unionByName(cut.select(*inner.columns)))
    place = ["file", "block", "row"]
    raw = candidates.select(*place, "raw")
    whole = raw.join(exceptions, place, "left_anti").select("raw")
    parts = raw.join(exceptions.where(F.col("record").isNotNull()), place)
    joined = parts.groupBy("file", "record").agg(F.sort_array(F.collect_list(F.struct("at", "raw"))).alias("parts"))
    magic = F.lit(MAGIC).cast("binary")
    add = F.aggregate(
        F.slice("parts", F.lit(2), F.size("parts")),
        F.element_at("parts", 1)["raw"],
        lambda text, part: F.concat(text, magic, part["raw"]),
    )
    return parse_records(whole).unionByName(parse_records(joined.select(add.alias("raw"))))


def parse_records(records: DataFrame) -> DataFrame:
    """Header fields and payload of whole records given as ``raw`` bytes behind the version line."""
    text = F.col("raw").cast("string")
    header = F.substring_index(text, "\r\n\r\n", 1)
    http = F.substring_index(F.substring_index(text, "\r\n\r\n", 2), "\r\n\r\n", -1)
    before = F.octet_length(header) + F.octet_length(http) + 8
    length = F.regexp_extract(header, r"(?i)\r\nContent-Length: *(\d+)", 1).cast("int")
    payload = F.substring(F.col("raw"), before + 1, length - F.octet_length(http) - 4)

    def field(name: str) -> Column:
        return F.regexp_extract(header, rf"(?i)(^|\r\n){name}: *([^\r]*)", 2)

    return records.select(
        field("WARC-Record-ID").alias("record_id"),
        field("WARC-Type").alias("record_type"),
        field("WARC-Target-URI").alias("target_uri"),
        F.nullif(field("WARC-Refers-To"), F.lit("")).alias("refers_to"),
        payload.alias("payload"),
        F.octet_length(payload).cast("long").alias("payload_bytes"),
        F.sha2(payload, 256).alias("payload_digest"),
        F.regexp_replace(field("WARC-Payload-Digest"), "^sha256:", "").alias("stated_digest"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives, read them back, and report each page's record and full payload."""
    path = new_work_dir(spark, "archives") + "/warc"
    write_archives(read_corpus_table(spark, data_dir, "pages"), path)

    def page(name: str) -> Column:
        return F.regexp_extract(name, r"(-?\d*)>$", 1).try_cast("long")

    records = read_archives(spark, path).select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
        "stated_digest",
    )
    records = materialize(records)
    stored = records.where(F.col("record_type") == "response").drop("stated_digest")
    revisits = records.where(F.col("record_type") == "revisit").select(
        "page_id", "record_type", "refers_to", F.col("stated_digest").alias("payload_digest")
    )
    full = stored.select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest").distinct()
    return stored.unionByName(revisits.join(full, ["refers_to", "payload_digest"]))
