"""Alerts for monthly disclosures that are overdue.

A fund that disclosed a month owes the next one. The stream's clock is the
latest load time of any row, so a fund that falls silent is noticed as soon as
other rows show that its time is up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fundlens.functions.dates import parse_month, utc_midnight
from fundlens.operators.holdings import normalize_lines
from fundlens.streaming.state import VersionedTable

FUND = ("amc", "fund")
#: The tables hold one row per fund and month, not the lines.
BUCKETS = 8
ALERT_SCHEMA = "amc string, fund string, missing_month string, due_at timestamp, resolved_at timestamp"


def _earliest(before: DataFrame | None, new: DataFrame) -> DataFrame:
    rows = new if before is None else before.select(*new.columns).unionByName(new)
    return rows.groupBy(*FUND, "month").agg(F.min("disclosed_at").alias("disclosed_at"))


def _latest(before: DataFrame | None, new: DataFrame) -> DataFrame:
    rows = new if before is None else before.select(*new.columns).unionByName(new)
    return rows.groupBy("clock").agg(F.max("at").alias("at"))


def _replaced(before: DataFrame | None, new: DataFrame) -> DataFrame:
    if before is None:
        return new
    return before.select(*new.columns).join(new, [*FUND, "missing_month"], "left_anti").unionByName(new)


class OverdueAlerts:
    """Keeps a table of alerts: raised when a disclosure is overdue, updated when it arrives.

    A month counts as disclosed at its first line's load time. The next month
    is due ``max_days`` after its end, or when the month before it was
    disclosed, if that is later. Each table commits a batch under its name, so
    a batch that is run again after a failure changes nothing twice.
    """

    def __init__(self, spark: SparkSession, path: str, max_days: int = 45):
        self.spark = spark
        self.max_days = max_days
        self.months = VersionedTable(spark, path + "/months", FUND, BUCKETS)
        self.clock = VersionedTable(spark, path + "/clock", ("clock",), 1)
        self.alerts = VersionedTable(spark, path + "/alerts", FUND, BUCKETS)

    def overdue(self, months: DataFrame, now) -> DataFrame:
        """The alerts that the disclosed ``months`` give at the moment ``now``."""
        order = Window.partitionBy(*FUND).orderBy("month")
        owed = F.add_months("month", 1)
        next_at = F.when(F.lead("month").over(order) == owed, F.lead("disclosed_at").over(order))
        deadline = utc_midnight(F.date_add(F.add_months("month", 2), self.max_days))
        due = months.select(
            *FUND,
            F.date_format(owed, "yyyy-MM").alias("missing_month"),
            F.greatest(deadline, "disclosed_at").alias("due_at"),
            next_at.alias("resolved_at"),
        )
        late = F.col("resolved_at").isNull() | (F.col("resolved_at") > F.col("due_at"))
        return due.where(late & (F.col("due_at") < F.lit(now)))

    def apply(self, batch: DataFrame, name: str) -> None:
        """Take in a batch of holdings lines and raise or resolve alerts."""
        lines = normalize_lines(batch).select(*FUND, parse_month("period").alias("month"), F.col("loaded_at").alias("disclosed_at"))
        known = lines.where(F.col("amc").isNotNull() & F.col("fund").isNotNull() & F.col("month").isNotNull())
        self.months.upsert(name, known.groupBy(*FUND, "month").agg(F.min("disclosed_at").alias("disclosed_at")), _earliest)
        latest = batch.agg(F.lit("loaded").alias("clock"), F.max("loaded_at").alias("at")).where(F.col("at").isNotNull())
        self.clock.upsert(name, latest, _latest)
        months, clock = self.months.read(), self.clock.read()
        if months is None or clock is None:
            return
        alerts, before = self.overdue(months, clock.first()["at"]), self.alerts.read()
        if before is not None:
            alerts = alerts.exceptAll(before.select(*alerts.columns))
        self.alerts.upsert(name, alerts, _replaced)

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        """Run ``apply`` on every micro-batch of ``stream``; Spark's checkpoint tracks progress."""
        writer = stream.writeStream.foreachBatch(lambda df, batch_id: self.apply(df, f"stream {batch_id}")).option(
            "checkpointLocation", checkpoint
        )
        return (writer.trigger(availableNow=True) if available_now else writer).start()

    def read(self) -> DataFrame:
        """All alerts so far."""
        alerts = self.alerts.read()
        return self.spark.createDataFrame([], ALERT_SCHEMA) if alerts is None else alerts.drop("bucket")
