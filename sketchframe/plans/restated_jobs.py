"""Count-Min sketches per day, published each evening and restated when late calls come in.

There is one run per UTC date on which calls arrived. A run reads the calls of
its date only and drops those that an earlier run has counted. It adds the rest
to the day sketches they belong to, as last published, and writes new versions
of these sketches. Days that it does not touch are neither read nor written.

All runs write to four tables under one folder: ``calls``, ``cells``, ``days`` and
``commits``. The first three are partitioned by run, attempt and event day. An
attempt counts once ``commits`` names it, so a stopped run starts afresh and a
finished one is never repeated.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sketchframe.functions.hashing import utc_day
from sketchframe.operators.cms import cms_add, empty_cms
from sketchframe.operators.sketch import Sketch
from sketchframe.plans import common
from sketchframe.session import add_row, added_rows, new_run_dir
from sketchframe.sources.logs import logical_calls
from sketchframe.sources.specs import SPEC_VALIDATION_SQL

DAY = ["sketch_name", "event_day"]
COMMIT = "run_day date, attempt string"
TABLES = {
    "calls": "sketch_name string, seq long, item string, increment long",
    "cells": "sketch_name string, depth_ix int, slot long, cnt long",
    "days": "sketch_name string, width long, depth int, total long, hash string, calls_added long, weight_added long,"
            "restated boolean",
}


def published(spark: SparkSession, state: str, table: str, attempts: list[str]) -> DataFrame:
    """What ``attempts`` wrote to one of ``TABLES``, with ``run_day``, ``attempt`` and ``event_day``."""
    schema = f"{TABLES[table]}, run_day date, attempt string, event_day date"
    if not attempts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{state}/{table}").where(F.col("attempt").isin(attempts))


def publish(arrived: DataFrame, dims: DataFrame, state: str, run_day: date, earlier: list[str]) -> str:
    """Count the calls that ``arrived`` on ``run_day`` and publish the day sketches they touch; return the attempt.

    ``earlier`` are the committed attempts of all runs before this one.
    """
    spark = arrived.sparkSession
    attempt = f"try-{uuid.uuid4().hex[:12]}"

    def write(df: DataFrame, table: str) -> DataFrame:
        df.write.partitionBy("event_day").parquet(f"{state}/{table}/run_day={run_day.isoformat()}/attempt={attempt}")
        return published(spark, state, table, [attempt]).drop("run_day", "attempt")

    calls = logical_calls(arrived, ["sketch_name", "seq"], "msg_id").withColumn("event_day", utc_day("event_ts"))
    # Copies of a call share its event time, so only these days can hold what was counted or published before.
    touched = F.col("event_day").isin([r["event_day"] for r in calls.select("event_day").distinct().collect()])
    counted = published(spark, state, "calls", earlier).where(touched).select("sketch_name", "seq")
    calls = calls.join(counted, ["sketch_name", "seq"], "left_anti")
    calls = write(calls.select("sketch_name", "seq", "item", "increment", "event_day"), "calls")

    added = calls.groupBy(*DAY).agg(F.count(F.lit(1)).alias("calls_added"), F.sum("increment").alias("weight_added"))
    last = published(spark, state, "days", earlier).where(touched).join(added, DAY, "left_semi").groupBy(*DAY).agg(
        F.max_by(F.struct("width", "depth", "total", "hash", "run_day"), "run_day").alias("last")).select(*DAY, "last.*")
    cells = published(spark, state, "cells", earlier).where(touched).join(last.select(*DAY, "run_day"), [*DAY, "run_day"])
    new = empty_cms(added.join(last, DAY, "left_anti").join(dims, "sketch_name"), DAY)
    sketch = Sketch("cms", tuple(DAY), last.drop("run_day").unionByName(new.meta), cells.select(*DAY, "depth_ix", "slot", "cnt"))
    sketch, _ = cms_add(sketch, calls, "item", "increment")
    write(sketch.cells, "cells")
    restated = last.select(*DAY, F.lit(True).alias("restated"))
    write(sketch.meta.join(added, DAY).join(restated, DAY, "left").fillna(False, ["restated"]), "days")
    return attempt


def publish_all(arrivals: DataFrame, dims: DataFrame, state: str) -> DataFrame:
    """Run :func:`publish` for each ``run_day`` of ``arrivals`` that has no committed run yet, in order.

    ``arrivals(msg_id, sketch_name, seq, event_ts, item, increment, run_day)``
    are accepted calls, copies included. Returns one row per sketch, event day
    and run that touched it.
    """
    spark = arrivals.sparkSession
    done = dict(added_rows(spark, f"{state}/commits", COMMIT) or [])
    for run_day in sorted(r["run_day"] for r in arrivals.select("run_day").distinct().collect()):
        if run_day not in done:
            todays = arrivals.where(F.col("run_day") == F.lit(run_day)).drop("run_day")
            done[run_day] = publish(todays, dims, state, run_day, [done[d] for d in done if d < run_day])
            add_row(spark, f"{state}/commits", COMMIT, run_day, done[run_day])
    return published(spark, state, "days", list(done.values())).select(
        *DAY, "run_day", "calls_added", "weight_added", F.col("total").alias("day_total"), "restated")


def cms_restated_days(spark: SparkSession, folder: str) -> DataFrame:
    """Per sketch, event day and run: what the run added, the day's total after it, and whether it restated the day."""
    state = new_run_dir(spark, "restated_days")
    rows = common.counter_row_status(spark, folder, "received_ts").where("reason is null and family = 'cms'")
    rows = rows.select("msg_id", "sketch_name", "seq", "event_ts", "item", "increment", utc_day("received_ts").alias("run_day"))
    rows.write.partitionBy("run_day").parquet(f"{state}/arrivals")
    arrivals = spark.read.schema(rows.schema).parquet(f"{state}/arrivals")
    return publish_all(arrivals, common.cms_dims(spark, folder), state)


RESTATED_DAYS_SQL = f"""
WITH spec AS ({SPEC_VALIDATION_SQL}),
calls AS (
  SELECT sketch_name, seq, arg_min(increment, msg_id) AS increment,
         CAST(arg_min(event_ts, msg_id) AT TIME ZONE 'UTC' AS DATE) AS event_day,
         CAST(min(received_ts) AT TIME ZONE 'UTC' AS DATE) AS run_day
  FROM counter_increments
  WHERE item IS NOT NULL AND increment >= 0
    AND sketch_name IN (SELECT sketch_name FROM spec WHERE status = 'ok' AND family = 'cms')
  GROUP BY sketch_name, seq),
runs AS (
  SELECT sketch_name, event_day, run_day, count(*) AS calls_added, CAST(sum(increment) AS BIGINT) AS weight_added
  FROM calls GROUP BY ALL)
SELECT *, CAST(sum(weight_added) OVER days AS BIGINT) AS day_total, row_number() OVER days > 1 AS restated
FROM runs WINDOW days AS (PARTITION BY sketch_name, event_day ORDER BY run_day)
"""
