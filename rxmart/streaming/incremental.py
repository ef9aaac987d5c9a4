"""Incremental refresh from newly arrived feed files (Structured Streaming).

Feed files land in a folder; a streaming query picks up only files it has
not processed (the checkpoint records them) and hands each micro-batch to
``foreachBatch``. Rows are read in their own batch only. What later batches
need of them is kept as sums that add up:

- how often each unit price occurs per code and month, which gives exact medians;
- ASP sums per manufacturer and label;
- the one row that stands for each code and month label in the snapshot, from
  the latest quarter on: the snapshot never goes back to an earlier one.

A batch stores its own sums under its batch id, replacing any earlier attempt
of the same batch, so a replayed batch is harmless. It then rebuilds the
history of the quarters it touches and the latest-quarter snapshot from the
sums of all batches, because a late row in an old quarter can change a previous
ASP, and commits both tables together.

No row is ever dropped for lateness: there is no watermark, and a
restatement loaded months later simply touches its old quarter again. Sums
don't depend on the order of files, so neither do the tables.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxmart.operators.keyed import upsert
from rxmart.operators.ranking import medians_of_counts, value_counts
from rxmart.operators.staging import rows_of_quarter, typed_feed
from rxmart.plans import marts
from rxmart.plans.marts import CODE, HISTORY_COLUMNS, HISTORY_KEYS, SNAPSHOT_COLUMNS, SNAPSHOT_KEYS
from rxmart.plans.refresh import HISTORY_LAYOUT, SNAPSHOT_LAYOUT, utc_now
from rxmart.sources.feed import FEED_SCHEMA
from rxmart.sources.warehouse import Warehouse
from rxmart.sources.workspace import materialize

MONTH = (CODE, "Quarter", "quarter_idx", "period_date", "month_year")
UNIT_PRICES = ("WAC_per_unit", "AWP_per_unit")


class BatchRefresher:
    """The per-batch work of the incremental refresh."""

    def __init__(self, wh: Warehouse, clock: Callable[[], _dt.datetime] = utc_now):
        self.wh = wh
        self.clock = clock

    def _add(self, name: str, sums: DataFrame, batch_id: int) -> DataFrame:
        """Store a batch's sums and return those of all batches."""
        path = f"{self.wh.root}/sums/{name}"
        stored = sums.withColumn("batch_id", F.lit(batch_id).cast("long"))
        (stored.sortWithinPartitions("quarter_idx", CODE).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(path))
        return self.wh.spark.read.schema(stored.schema).parquet(path)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        now = self.clock()
        typed = typed_feed(batch)
        # A batch can't skip columns when it is read again, so what the sums need of it is stored once.
        dated = materialize(typed.select(*marts.HISTORY_INPUT, "month_year"), "typed-batch").where("period_date is not null")
        prices = self._add("prices", value_counts(dated, MONTH, UNIT_PRICES), batch_id)
        labels = self._add("labels", marts.label_sums(dated), batch_id)
        quarters = labels.groupBy("quarter_idx").agg(F.max(F.col("batch_id") == batch_id).alias("touched")).collect()  # a row per quarter
        touched = [r["quarter_idx"] for r in quarters if r["touched"]]
        if not touched:
            return
        of_touched = F.col("quarter_idx").isin(touched)
        rebuilt = marts.history_of_sums(labels.where(of_touched), prices.where(of_touched), now)
        merged = upsert(self.wh.read("history"), rebuilt, HISTORY_KEYS).select(*HISTORY_COLUMNS)
        hpath = self.wh.stage_version("history", merged, **HISTORY_LAYOUT)
        latest = max(r["quarter_idx"] for r in quarters)
        rows = self._add("rows", marts.best_rows(rows_of_quarter(typed, latest)), batch_id)
        targets = marts.month_targets(labels, _dt.date(latest // 4, latest % 4 * 3 + 1, 1))
        of_latest = F.col("quarter_idx") == latest
        counts = prices.where(of_latest).groupBy(*SNAPSHOT_KEYS, "measure", "value").agg(F.sum("n").alias("n"))
        new_rows = marts.snapshot_of_best(marts.best_rows(rows.where(of_latest)), medians_of_counts(counts, SNAPSHOT_KEYS, UNIT_PRICES),
                                          self.wh.read_version(hpath, HISTORY_COLUMNS), targets, now).select(*SNAPSHOT_COLUMNS)
        snap = self.wh.read("snapshot")
        if snap is not None:
            snap = snap.select(*SNAPSHOT_COLUMNS)
        kept = marts.retain_latest_quarter(upsert(snap, new_rows, SNAPSHOT_KEYS))
        spath = self.wh.stage_version("snapshot", kept, **SNAPSHOT_LAYOUT)
        self.wh.commit({"history": hpath, "snapshot": spath})


def incremental_refresh(spark: SparkSession, landing: str, wh: Warehouse, checkpoint: str,
                        files_per_batch: int = 12, clock: Callable[[], _dt.datetime] = utc_now) -> DataFrame:
    """Process every feed file in ``landing`` not yet recorded in ``checkpoint``.

    Runs the stream until the files present at start are processed
    (``availableNow``), at most ``files_per_batch`` files per micro-batch,
    oldest files first. Returns the current history table.
    """
    stream = (spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
              .option("latestFirst", "false").parquet(landing))
    query = (stream.writeStream.foreachBatch(BatchRefresher(wh, clock)).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    history = wh.read("history")
    return history.select(*HISTORY_COLUMNS) if history is not None else None
