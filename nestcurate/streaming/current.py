"""One current observation per area and time, corrected while documents land.

An object that is put again replaces its earlier body, so the observations of
that body no longer stand, and another document's may take their place. The
job keeps two logs, both partitioned by month: what every put of an object
reported, and all observations. A batch appends to them, looks up in the
months it touches which observations its puts add or withdraw, chooses anew
among the puts that stand, and writes only those results. Nothing is rewritten:
a batch has folders of its own, which a retry writes again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from nestcurate.operators.dedupe import latest_per_key
from nestcurate.streaming.jobs import in_months, key_month, read_stream, run_stream
from nestcurate.weather import schema as W
from nestcurate.weather.curate import curate_with_lineage
from nestcurate.weather.observations import dedupe

OBSERVATION = ["areaName", "localObsTimeStamp"]
_PUT = [T.StructField("raw_key", T.StringType()), T.StructField("landed_at", T.TimestampType()), T.StructField("id", T.LongType())]
_LOG = [T.StructField("month", T.StringType()), T.StructField("batch", T.LongType())]
#: What a put reported; one row without an observation stands for the put itself.
REPORTED = T.StructType([*_PUT, *[W.CURATED[c] for c in OBSERVATION], *_LOG])
OBSERVED = T.StructType([*_PUT[:2], *W.CURATED.fields, *_LOG])
CHANGES = T.StructType([*W.CURATED.fields, *_LOG])


def _month(time: Column) -> Column:
    return F.substring(time.cast("string"), 1, 7).alias("month")


def keep_current(spark: SparkSession, raw_path: str, out_path: str, checkpoint: str,
                 available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Keep the observations under ``out_path`` as a dedupe of all rows landed so far would have them.

    This holds after every batch, whatever the order of the rows and however they are split; replays
    change nothing. A put without observations, malformed ones included, withdraws those of its
    object. ``read_current`` gives the table.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession

        def add(rows: DataFrame, log: str) -> None:
            (rows.hint("rebalance", F.col("month")).write.mode("overwrite").partitionBy("month")
             .parquet(f"{out_path}/{log}/batch={batch_id}"))

        def so_far(log: str, schema: T.StructType) -> DataFrame:
            return session.read.schema(schema).parquet(f"{out_path}/{log}").where(F.col("batch") <= batch_id)

        found = curate_with_lineage(batch, ("raw_key", "landed_at")).where(" AND ".join(f"{c} IS NOT NULL" for c in OBSERVATION))
        add(found.withColumn("month", _month(F.col("localObsTimeStamp"))), "observed")
        new = so_far("observed", OBSERVED).where(F.col("batch") == batch_id)
        puts = latest_per_key(batch, ["raw_key"], ["landed_at", "land_id"], ["raw_key", "landed_at", "land_id"])
        add(new.select("raw_key", "landed_at", "id", *OBSERVATION).distinct().unionByName(
            puts.withColumnRenamed("land_id", "id"), allowMissingColumns=True).withColumn("month", key_month(F.col("raw_key"))), "reported")

        # Observations that this batch adds, and those that its objects reported before.
        reported = so_far("reported", REPORTED)
        given = reported.where(F.col("batch") == batch_id).select("raw_key", "month").distinct()
        touched = reported.where(in_months(given)).join(given.select("raw_key"), "raw_key", "left_semi").where(
            F.col("localObsTimeStamp").isNotNull()).select(*OBSERVATION, _month(F.col("localObsTimeStamp"))).distinct().checkpoint()
        rivals = so_far("observed", OBSERVED).where(in_months(touched)).drop("month", "batch").join(
            touched.select(*OBSERVATION), OBSERVATION, "left_semi").checkpoint()
        # Of their objects only the last put stands.
        objects = rivals.select("raw_key", key_month(F.col("raw_key"))).distinct()
        last = reported.where(in_months(objects)).join(objects.select("raw_key"), "raw_key", "left_semi").groupBy("raw_key").agg(
            F.max(F.struct("landed_at", "id")).alias("put")).select("raw_key", "put.*")
        standing = dedupe(rivals.join(last, ["raw_key", "landed_at", "id"], "left_semi"))
        add(touched.join(standing, OBSERVATION, "left").select(*W.CURATED_COLUMNS, "month"), "current")

    stream = read_stream(spark, raw_path, W.RAW, max_files)
    return run_stream(stream.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint), available_now)


def read_current(spark: SparkSession, out_path: str, where: Column | None = None) -> DataFrame:
    """The current observations; ``where`` may use ``month`` (as ``2024-03``) to read only those partitions."""
    changes = spark.read.schema(CHANGES).parquet(f"{out_path}/current")
    latest = latest_per_key(changes if where is None else changes.where(where), OBSERVATION, ["batch"], W.CURATED_COLUMNS)
    return latest.where(F.col("id").isNotNull())
