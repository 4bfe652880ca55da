"""Per-admission vital-sign summaries kept current as chart-event files arrive.

The same valid-event rules and conditional aggregates as the batch
`vital_summary`, run as a Structured Streaming aggregation. Copies of an event
(same row_id) are dropped against the state of row ids seen so far; with
`late` set, only within a watermark on `storetime`, which bounds that state
when files arrive roughly in store-time order. The complete summary table is
rewritten to `output` after each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from wardflow.operators import events
from wardflow.sources.tables import SCHEMAS


def vital_summary_stream(spark: SparkSession, source_dir: str, late: str | None = None) -> DataFrame:
    """A streaming DataFrame of per-admission vital summaries over Parquet files in `source_dir`."""
    item, v = F.col("itemid"), F.col("valuenum")
    valid = None
    for m in events.VITAL_MEASURES:
        ok = m.value(item, v).isNotNull()
        valid = ok if valid is None else valid | ok
    ev = (spark.readStream.schema(SCHEMAS["chartevents"]).parquet(source_dir)
          .filter(F.col("hadm_id").isNotNull() & events.measure_filter(events.VITAL_MEASURES)
                  & F.col("valuenum").isNotNull() & events.not_error())
          .filter(valid))
    if late:
        ev = (ev.withColumn("_arrival", F.coalesce("storetime", "charttime").cast("timestamp"))
              .withWatermark("_arrival", late).dropDuplicatesWithinWatermark(["row_id"]))
    else:
        ev = ev.dropDuplicates(["row_id"])
    return events.summarise(ev.select("hadm_id", "itemid", "valuenum"), ["hadm_id"], events.VITAL_MEASURES)


def run_vital_summary(spark: SparkSession, source_dir: str, output: str, checkpoint: str,
                      once: bool = True):
    """Keep `output` equal to the summaries of every event file seen so far.

    With `once`, processes the files present now and stops (a scheduled
    incremental run); otherwise keeps running.
    """
    def write(batch: DataFrame, _epoch: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    q = (vital_summary_stream(spark, source_dir).writeStream.outputMode("complete")
         .option("checkpointLocation", checkpoint).foreachBatch(write))
    q = q.trigger(availableNow=True) if once else q
    handle = q.start()
    if once:
        handle.awaitTermination()
    return handle
