"""A keyed table kept by upserts, safe to re-run and to resume after a failure.

Rows are spread over ``n_buckets`` buckets by a hash of the key. An upsert
rewrites only the buckets it touches, into a new folder, and then appends a
commit record that names the batch and the folder each bucket now lives in.
Readers open just these folders: what a failed run left behind is never seen,
and superseded folders are never scanned.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

COMMIT_SCHEMA = "version long, batch string, folders map<int,string>"


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str, key: Sequence[str], n_buckets: int = 64):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = list(key)
        self.n_buckets = n_buckets

    # ------------------------------------------------------------ commits
    def _commits(self) -> DataFrame | None:
        """All commit records; None before the first one. An unreadable log is an error."""
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(self.path + "/commits")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def last_commit(self) -> Row | None:
        log = self._commits()
        return None if log is None else log.orderBy(F.col("version").desc()).first()

    def has_batch(self, batch: str) -> bool:
        """Whether ``batch`` has been committed."""
        log = self._commits()
        return log is not None and not log.where(F.col("batch") == batch).isEmpty()

    # ------------------------------------------------------------ data
    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(self.n_buckets)).cast("int")

    def read(self) -> DataFrame | None:
        """The table as of the last commit; None while it has no rows."""
        last = self.last_commit()
        return self.spark.read.parquet(*last["folders"].values()) if last and last["folders"] else None

    def upsert(self, batch: str, changed: DataFrame, merge: Callable[[DataFrame | None, DataFrame], DataFrame]) -> None:
        """Merge ``changed`` into the table and commit it as ``batch``; nothing happens if that is committed already.

        ``merge(previous_rows, changed_rows)`` returns the complete new content
        of the touched buckets; ``previous_rows`` is None if they are new.
        """
        if self.has_batch(batch):
            return
        last = self.last_commit()
        folders = dict(last["folders"]) if last else {}
        changed = changed.persist()
        try:
            touched = [r[0] for r in changed.select(self._bucket()).distinct().collect()]  # n_buckets at most
            if touched:
                old = [folders[b] for b in touched if b in folders]
                merged = merge(self.spark.read.parquet(*old) if old else None, changed)
                folder = f"{self.path}/data/{uuid.uuid4().hex}"
                merged.withColumn("bucket", self._bucket()).write.partitionBy("bucket").parquet(folder)
                folders |= {b: f"{folder}/bucket={b}" for b in touched}
        finally:
            changed.unpersist()
        version = (last["version"] if last else 0) + 1
        record = self.spark.createDataFrame([(version, batch, folders)], COMMIT_SCHEMA)
        record.coalesce(1).write.mode("append").parquet(self.path + "/commits")
