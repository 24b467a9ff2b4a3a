"""Keyed tables maintained by upsert as new rows are loaded.

Each job consumes input rows in batches (a Structured Streaming
``foreachBatch``, or any scheduler calling ``apply``), summarises the batch
per key into a mergeable partial state, and merges it into a
``VersionedTable``. Merges are associative and commutative, so any split of
the input into batches, in any order, gives the same table as one run over
everything. Batches are known by name: applying a committed one again is a
no-op, and one that failed before its commit is simply applied again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fundlens.operators import documents
from fundlens.operators.concentration import portfolio_weights
from fundlens.operators.holdings import normalize_lines, valued_lines
from fundlens.sources.tables import FUND_DOCS_SCHEMA, HOLDING_LINES_SCHEMA
from fundlens.streaming.state import VersionedTable


class KeyedUpsert:
    """Base of the upsert jobs: subclasses define the key and the partial state."""

    key: tuple = ()
    input_schema = HOLDING_LINES_SCHEMA
    ts_col = "loaded_at"
    id_col = "line_id"

    def __init__(self, spark: SparkSession, path: str, n_buckets: int = 64):
        self.spark = spark
        self.path = path.rstrip("/")
        self.table = VersionedTable(spark, self.path + "/table", self.key, n_buckets)

    # subclasses -------------------------------------------------------
    def prepare(self, batch: DataFrame) -> DataFrame:
        return batch

    def summarize(self, rows: DataFrame) -> DataFrame:
        raise NotImplementedError

    def combine(self, states: DataFrame) -> DataFrame:
        raise NotImplementedError

    def present(self, state: DataFrame) -> DataFrame:
        raise NotImplementedError

    # batches ------------------------------------------------------------
    def _name_of(self, batch: DataFrame) -> str:
        """A name that equal batches share: how many rows, and a sum of hashes of their ids and load times."""
        digest = F.sum(F.xxhash64(self.ts_col, self.id_col).cast("decimal(38,0)"))
        return "rows {} {}".format(*batch.agg(F.count(F.lit(1)), digest).first())

    def apply(self, batch: DataFrame, name: str | None = None) -> None:
        """Merge the rows of ``batch`` unless a batch of this ``name`` is committed.

        Without a name, a batch is known by its rows. Batches must not overlap:
        a row that comes in two different batches counts twice.
        """
        name = name or self._name_of(batch)
        if not self.table.has_batch(name):
            self._merge(name, self.prepare(batch))

    def _merge(self, name: str, rows: DataFrame) -> None:
        def merge(before, new):
            return self.combine(new if before is None else before.unionByName(new))

        self.table.upsert(name, self.summarize(rows), merge)

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        """Run ``apply`` on every micro-batch of ``stream``; Spark's checkpoint tracks progress."""
        writer = stream.writeStream.foreachBatch(lambda df, batch_id: self.apply(df, f"stream {batch_id}")).option(
            "checkpointLocation", checkpoint
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def read(self) -> DataFrame:
        """The table as of the last commit; without rows before the first."""
        state = self.table.read()
        if state is None:
            state = self.summarize(self.prepare(self.spark.createDataFrame([], self.input_schema)))
        return self.present(state)


class LatestDocumentVersions(KeyedUpsert):
    """Latest loaded version of each document id (``_id.$oid``), with version counts.

    The winner is the version loaded last (ties: larger doc_seq); ``changed``
    says whether the versions differ as JSON values, tracked with the least
    and greatest digest of the documents' canonical JSON.
    """

    key = ("oid",)
    input_schema = FUND_DOCS_SCHEMA
    id_col = "doc_seq"

    def prepare(self, batch):
        return batch

    def summarize(self, rows):
        versions = documents.document_versions(rows)
        return versions.groupBy("oid").agg(
            F.max_by(F.struct("doc_seq", "loaded_at"), F.struct("loaded_at", "doc_seq")).alias("winner"),
            F.count(F.lit(1)).alias("n_versions"),
            F.min("digest").alias("min_digest"),
            F.max("digest").alias("max_digest"),
        )

    def combine(self, states):
        return states.groupBy("oid").agg(
            F.max_by("winner", F.struct("winner.loaded_at", "winner.doc_seq")).alias("winner"),
            F.sum("n_versions").alias("n_versions"),
            F.min("min_digest").alias("min_digest"),
            F.max("max_digest").alias("max_digest"),
        )

    def present(self, state):
        return state.select(
            "oid",
            F.col("winner.doc_seq").alias("doc_seq"),
            F.col("winner.loaded_at").alias("loaded_at"),
            F.col("n_versions").cast("long").alias("n_versions"),
            (F.col("min_digest") != F.col("max_digest")).alias("changed"),
        )


SECURITY_ATTRIBUTES = ("name", "ticker", "sector", "industry")


class SecurityMaster(KeyedUpsert):
    """One current attribute row per ISIN: each attribute from the latest line that has it."""

    key = ("isin",)

    def prepare(self, batch):
        return normalize_lines(batch).where(F.col("isin").isNotNull())

    def summarize(self, rows):
        at = F.struct(F.col("loaded_at").alias("t"), F.col("line_id").alias("i"))
        aggs = []
        for a in SECURITY_ATTRIBUTES:
            when_set = F.when(F.col(a).isNotNull(), at)
            aggs.append(F.max_by(a, when_set).alias(a))
            aggs.append(F.max(when_set).alias(f"{a}_at"))
        return rows.groupBy("isin").agg(
            *aggs,
            F.count(F.lit(1)).alias("n_lines"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )

    def combine(self, states):
        aggs = []
        for a in SECURITY_ATTRIBUTES:
            aggs.append(F.max_by(a, f"{a}_at").alias(a))
            aggs.append(F.max(f"{a}_at").alias(f"{a}_at"))
        return states.groupBy("isin").agg(
            *aggs,
            F.sum("n_lines").alias("n_lines"),
            F.min("first_loaded_at").alias("first_loaded_at"),
            F.max("last_loaded_at").alias("last_loaded_at"),
        )

    def present(self, state):
        return state.select(
            "isin", *SECURITY_ATTRIBUTES, F.col("n_lines").cast("long").alias("n_lines"), "first_loaded_at", "last_loaded_at"
        )


class IncrementalWeights(KeyedUpsert):
    """The portfolio weights table kept current as holdings lines load.

    Valued lines are kept in their own table, bucketed by portfolio. A batch
    appends its lines and recomputes every row of each portfolio it touches
    from all of that portfolio's lines, late months included; the weights of
    untouched portfolios are left as they were. Both tables are bucketed by
    portfolio, so a batch rewrites only the buckets of portfolios it touched.
    """

    key = ("amc", "fund", "period")

    def __init__(self, spark, path, n_buckets: int = 64):
        super().__init__(spark, path, n_buckets)
        self.lines = VersionedTable(spark, self.path + "/lines", self.key, n_buckets)

    def prepare(self, batch):
        return valued_lines(normalize_lines(batch))

    def summarize(self, rows):
        return portfolio_weights(rows.select("line_id", *self.key, "name", "value"))

    def _merge(self, name, rows):
        new_lines = rows.select("line_id", *self.key, "name", "value")
        self.lines.upsert(name, new_lines, lambda before, new: new if before is None else before.unionByName(new))
        lines = self.lines.read()
        if lines is None:
            return
        touched = new_lines.select(*self.key).distinct().persist()

        def of_touched(df, how):
            same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in self.key]
            return df.join(touched.toDF(*[f"_{k}" for k in self.key]), same, how)

        def merge(before, new):
            return new if before is None else of_touched(before, "left_anti").unionByName(new)

        try:
            self.table.upsert(name, portfolio_weights(of_touched(lines, "left_semi")), merge)
        finally:
            touched.unpersist()

    def present(self, state):
        return state.select(
            "line_id", "amc", "fund", "period", "name", "investment_value", "total_investment_value",
            "holding_weight", "hhi_index",
        )
