"""From a bulk load to a stream without a gap.

The start time is taken before the load. Afterwards change events are followed from
that time on, so a change made during the load is in the load, in the stream, or in
both, but never in neither.

Events arrive late and more than once. The latest status per application is therefore
kept in Spark's own streaming state, by the order of the changes and not of their arrival. Each
micro-batch adds the applications that it touched to a log, and a replayed one adds
the same facts again, which changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.builders import targets as T
from ledgerline.functions import columns as C
from ledgerline.sources.tables import Sources
from ledgerline.streaming.sync import read_changes

KEY = T.TARGET_KEYS["application"]
EVENT = "sn string, latest struct<seq: bigint, status: int>"


def load(src: Sources, work: str, start: int) -> None:
    """Store all applications below ``work``, unless an earlier run did so already.

    The load is registered, with its start time, once it is complete. One that broke
    off is left aside and done again.
    """
    if loaded(src.spark, work) is None:
        path = f"{work}/load-{uuid.uuid4().hex[:12]}"
        T.build_application(src, src.vt_token_cache).rows.select(*KEY, "application_no", "status").write.parquet(path)
        src.spark.createDataFrame([(start, path)], "start long, path string").write.mode("append").parquet(f"{work}/loads")


def loaded(spark: SparkSession, work: str):
    """Start time and path of the first complete load; None before it."""
    try:
        return spark.read.schema("start long, path string").parquet(f"{work}/loads").orderBy("start", "path").first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def follow(spark: SparkSession, changes: str, schema, work: str, max_files_per_trigger: int | None = None) -> None:
    """Follow the change events that lie in ``changes`` now, from the start of the load on.

    Created and updated applications with a number count. Progress is kept below ``work``,
    where a later run goes on.
    """
    events = read_changes(spark, changes, schema, max_files_per_trigger=max_files_per_trigger, clock="ts_ms", start=loaded(spark, work).start)
    counted = events.where(F.col("op").isin("c", "u") & ~C.is_blank("applicationNo"))
    known = F.when(F.col("status").isNotNull(), F.struct("seq", F.col("status").cast("int").alias("status")))
    latest = counted.groupBy(F.trim("applicationNo").alias("sn")).agg(F.max(known).alias("latest"))

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{work}/followed")

    query = (latest.writeStream.outputMode("update").foreachBatch(store)
             .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()


def applications(spark: SparkSession, work: str) -> DataFrame:
    """The loaded applications with the statuses that the stream brought since.

    ``followed`` tells whether an event counted for an application. One whose events
    name no status keeps the loaded status, or gets that of a new application if it had none.
    """
    rows = spark.read.parquet(loaded(spark, work).path)
    try:
        log = spark.read.schema(EVENT).parquet(f"{work}/followed")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        log = spark.createDataFrame([], EVENT)
    latest = log.groupBy("sn").agg(F.max("latest").alias("latest")).withColumn("followed", F.lit(True))
    status = F.coalesce(C.map_application_status(F.col("latest.status")), F.col("status"), C.map_application_status(F.lit(0)))
    j = rows.join(latest, on="sn", how="left")
    return j.select(*KEY, "application_no", F.when(F.col("followed"), status).otherwise(F.col("status")).cast("int").alias("status"),
                    F.coalesce("followed", F.lit(False)).alias("followed"))
