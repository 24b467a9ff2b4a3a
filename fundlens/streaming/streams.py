"""Structured Streaming jobs over the loaded tables.

Sources are Parquet tables read as streams (new files are new rows);
``max_files_per_trigger`` bounds a micro-batch. Progress lives in a
checkpoint folder, so a stopped job resumes where it left off. Outputs are
written per micro-batch under ``batch=<id>`` and overwritten when Spark
replays a batch after a failure, so every batch lands exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fundlens.functions.dates import parse_month
from fundlens.operators.holdings import monthly_lines, normalize_lines, valued_lines
from fundlens.sources import fund_json
from fundlens.sources.tables import SCHEMAS
from fundlens.streaming.state import VersionedTable

DAY_MICROS = 86400 * 1000000


def _is_dir(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def read_stream(spark: SparkSession, data_dir: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream table ``table`` of ``data_dir`` with its declared schema.

    A table stored as a folder of Parquet files is streamed as that folder;
    a table stored as a single file is streamed from ``data_dir`` with a
    file-name filter, since a file stream watches folders.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder = f"{data_dir.rstrip('/')}/{table}.parquet"
    if _is_dir(spark, folder):
        return reader.parquet(folder)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(data_dir)


def _start(stream: DataFrame, fn, checkpoint: str, available_now: bool, mode: str = "append") -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).foreachBatch(fn).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# ------------------------------------------------------------------ flatten


def start_flatten(stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Flatten streamed ``fund_docs`` rows into ``out_dir/holdings``; bad bodies go to ``out_dir/quarantine``."""

    def batch(df: DataFrame, batch_id: int) -> None:
        rows = fund_json.flatten_bodies(df).persist()
        fund_json.holdings_rows(rows).write.mode("overwrite").parquet(f"{out_dir}/holdings/batch={batch_id}")
        fund_json.quarantine_rows(rows).write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}")
        rows.unpersist()

    return _start(stream, batch, checkpoint, available_now)


def read_flattened(spark: SparkSession, out_dir: str, what: str = "holdings") -> DataFrame:
    """All holdings rows (or quarantined bodies) written by ``start_flatten`` so far."""
    return spark.read.parquet(f"{out_dir}/{what}").drop("batch")


# ------------------------------------------------------------------ keyed results


def _replace(before, new):
    """Upsert merge: changed rows replace the previous row of their key."""
    if before is None:
        return new
    keys = [c for c in new.columns if c.startswith("k_")]
    return before.join(new.select(*keys), keys, "left_anti").unionByName(new)


def _upsert_batch(table: VersionedTable):
    def fn(df: DataFrame, batch_id: int) -> None:
        table.upsert(f"stream {batch_id}", df, _replace)

    return fn


def start_monthly_hhi(stream: DataFrame, state_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep monthly HHI per (fund, month) current as holdings lines stream in.

    A stateful streaming aggregation holds the sums per (fund, month) with no
    watermark, so a line loaded months late still updates its month; each
    micro-batch upserts only the changed rows into the HHI table.
    """
    lines = monthly_lines(valued_lines(normalize_lines(stream)))
    sums = lines.groupBy(F.col("fund").alias("k_fund"), F.col("month_year").alias("k_month_year")).agg(
        F.sum("value").alias("s"), F.sum(F.col("value") * F.col("value")).alias("sq")
    )
    rows = sums.select("k_fund", "k_month_year", F.try_divide(F.col("sq"), F.col("s") * F.col("s")).alias("hhi"))
    table = VersionedTable(stream.sparkSession, state_dir + "/hhi", ("k_fund", "k_month_year"))
    return _start(rows, _upsert_batch(table), checkpoint, available_now, mode="update")


def read_monthly_hhi(spark: SparkSession, state_dir: str) -> DataFrame:
    data = VersionedTable(spark, state_dir + "/hhi", ("k_fund", "k_month_year")).read()
    if data is None:
        data = spark.createDataFrame([], "k_fund string, k_month_year string, hhi double")
    return data.select(F.col("k_fund").alias("fund"), F.col("k_month_year").alias("month_year"), "hhi")


def _is_late(max_days: int):
    month = parse_month("period")
    end = F.unix_date(F.add_months(month, 1)).cast("long") * F.lit(DAY_MICROS)
    days = F.floor((F.unix_micros("loaded_at") - end) / F.lit(DAY_MICROS))
    return F.coalesce(days > max_days, F.lit(False))


def start_load_volume(stream: DataFrame, state_dir: str, checkpoint: str, max_days: int = 45,
                      available_now: bool = True) -> StreamingQuery:
    """Lines, files and late lines per load day (UTC), maintained as holdings lines stream in.

    The streaming aggregation keys on (day, file), so distinct files per day
    come from counting keys rather than from an unbounded set per day.
    """
    lines = normalize_lines(stream)
    day = F.date_from_unix_date(F.floor(F.unix_micros("loaded_at") / F.lit(DAY_MICROS)).cast("int"))
    per_file = lines.groupBy(day.alias("k_load_date"), F.col("source_file").alias("k_source_file")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum(_is_late(max_days).cast("long")).alias("n_late")
    )
    table = VersionedTable(stream.sparkSession, state_dir + "/volume", ("k_load_date", "k_source_file"))
    return _start(per_file, _upsert_batch(table), checkpoint, available_now, mode="update")


def read_load_volume(spark: SparkSession, state_dir: str) -> DataFrame:
    data = VersionedTable(spark, state_dir + "/volume", ("k_load_date", "k_source_file")).read()
    if data is None:
        data = spark.createDataFrame([], "k_load_date date, k_source_file string, n_lines long, n_late long")
    return data.groupBy(F.col("k_load_date").alias("load_date")).agg(
        F.sum("n_lines").cast("long").alias("n_lines"),
        F.count(F.lit(1)).alias("n_files"),
        F.sum("n_late").cast("long").alias("n_late"),
    )


def load_volume_by_day(lines: DataFrame, max_days: int = 45) -> DataFrame:
    """Batch form of the load-volume report, for checking the stream against."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("loaded_at") / F.lit(DAY_MICROS)).cast("int"))
    n = normalize_lines(lines)
    return n.groupBy(day.alias("load_date")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("source_file").alias("n_files"),
        F.sum(_is_late(max_days).cast("long")).alias("n_late"),
    )


