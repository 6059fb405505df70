"""When each sketch stood: creates, first uses and deletes replayed in time order.

The deletes of a name cut its history into spans. The first command of a span
that can make a sketch starts a lifetime, and the delete that ends the span
removes it. So a lifetime is one aggregate over its span, however many calls
the name has, and no name's history is replayed in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sketchframe.plans import common
from sketchframe.session import materialize, new_run_dir
from sketchframe.sources.logs import bloom_calls, cuckoo_calls, read_table
from sketchframe.sources.specs import SPEC_VALIDATION_SQL, resolve_specs

# Reference SQL (DuckDB dialect) for sketch_lifetimes.
LIFETIMES_SQL = f"""
WITH dels AS (
  SELECT target_name AS name, issued_at FROM key_commands WHERE upper(trim(command)) = 'DEL'
), b AS (
  SELECT * FROM bloom_adds QUALIFY row_number() OVER (PARTITION BY filter_name, seq ORDER BY msg_id) = 1
), c AS (
  SELECT * FROM cuckoo_changes QUALIFY row_number() OVER (PARTITION BY filter_name, seq ORDER BY msg_id) = 1
), makers AS (
  SELECT v.sketch_name AS name, s.created_at AS made_at, 0 AS kind, 0 AS seq, v.family, 'spec' AS made_by,
         CASE WHEN v.family IN ('bloom', 'cuckoo') THEN s.capacity END AS capacity
  FROM ({SPEC_VALIDATION_SQL}) v JOIN sketch_specs s USING (sketch_name) WHERE v.status = 'ok'
  UNION ALL
  SELECT filter_name, event_ts, 1, seq, 'bloom', 'call', NULL FROM b
  WHERE (item IS NOT NULL OR item_bytes IS NOT NULL) AND NOT no_create
  UNION ALL
  SELECT filter_name, event_ts, 2, seq, 'cuckoo', 'call', CASE WHEN capacity_hint > 0 THEN capacity_hint END FROM c
  WHERE item IS NOT NULL AND NOT no_create AND lower(trim(op)) IN ('add', 'insert', 'addnx')
), spans AS (
  SELECT m.*, (SELECT count(*) FROM dels d WHERE d.name = m.name AND d.issued_at < m.made_at) AS span,
         (SELECT min(issued_at) FROM dels d WHERE d.name = m.name AND d.issued_at >= m.made_at) AS removed_at
  FROM makers m
)
SELECT name AS sketch_name, made_at, family, made_by, removed_at, capacity FROM spans
QUALIFY row_number() OVER (PARTITION BY name, span ORDER BY made_at, kind, seq) = 1
"""


def deletes(spark: SparkSession, folder: str) -> DataFrame:
    """``name, times``: when DEL commands were issued on each name, ascending. Commands by hand are few per name."""
    commands = read_table(spark, folder, "key_commands").where(F.upper(F.trim("command")) == "DEL")
    return commands.groupBy(F.col("target_name").alias("name")).agg(F.sort_array(F.collect_list("issued_at")).alias("times"))


def in_spans(rows: DataFrame, times: DataFrame, at: str, after_deletes: bool = False) -> DataFrame:
    """``rows`` with the ``span`` of their name in which the time ``at`` lies.

    A delete of the same instant comes later, or before with ``after_deletes``.
    """
    def earlier(t: Column) -> Column:
        return (t <= F.col(at)) if after_deletes else (t < F.col(at))

    passed = F.coalesce(F.size(F.filter("times", earlier)), F.lit(0))
    return rows.join(times, "name", "left").withColumn("span", F.when(F.col("times").isNull(), 0).otherwise(passed)).drop("times")


def _commands(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Spec rows as create commands, and filter calls that carry an item.

    Both have ``name, at, kind, seq, family, capacity``, where ``at, kind, seq``
    is their place in time.
    """
    turn = F.row_number().over(Window.partitionBy("sketch_name").orderBy("created_at", "family")).cast("long")
    # Validation passes the name on as it is, so it can carry the place in time of its row.
    rows = common.specs(spark, folder).withColumn("sketch_name", F.struct("sketch_name", "created_at", turn.alias("seq")))
    specs = resolve_specs(rows).select(
        F.col("sketch_name.sketch_name").alias("name"), F.col("sketch_name.created_at").alias("at"), F.lit(0).alias("kind"),
        "sketch_name.seq", "family", F.coalesce("bloom_capacity", "cuckoo_capacity").cast("long").alias("capacity"), "status")

    adds = bloom_calls(read_table(spark, folder, "bloom_adds")).where("key is not null").select(
        F.col("filter_name").alias("name"), F.col("event_ts").alias("at"), F.lit(1).alias("kind"), "seq",
        F.lit("bloom").alias("family"), F.lit(None).cast("long").alias("capacity"), "no_create", F.lit("add").alias("op"))
    changes = cuckoo_calls(read_table(spark, folder, "cuckoo_changes")).where("item is not null and nop is not null").select(
        F.col("filter_name").alias("name"), F.col("event_ts").alias("at"), F.lit(2).alias("kind"), "seq",
        F.lit("cuckoo").alias("family"), F.when(F.col("capacity_hint") > 0, F.col("capacity_hint")).alias("capacity"),
        "no_create", F.col("nop").alias("op"))
    return specs, adds.unionByName(changes)


def replay(spark: SparkSession, folder: str, run: str) -> DataFrame:
    """All lifetimes: ``name, span, made, made_by, removed_at``, with the command that made each in ``made``.

    Also written under ``run``: ``failed_creates`` with why each did nothing, and
    ``refused_calls``, the no-create calls and deletes that met no filter of
    their kind.
    """
    times = deletes(spark, folder)
    specs, calls = _commands(spark, folder)
    place = F.struct("at", "kind", "seq", "family", "capacity")
    specs = in_spans(specs, times, "at").withColumn("place", place)
    calls = in_spans(calls, times, "at").withColumn("place", place)
    makes = ~F.col("no_create") & (F.col("op") != "del")
    makers = specs.where("status = 'ok'").select("name", "span", "place").unionByName(calls.where(makes).select("name", "span", "place"))
    lives = makers.groupBy("name", "span").agg(F.min("place").alias("made")).join(times, "name", "left")
    lives = materialize(lives.select(
        "name", "span", "made", F.when(F.col("made.kind") == 0, "spec").otherwise("call").alias("made_by"),
        F.get("times", F.col("span")).alias("removed_at")), f"{run}/lifetimes")

    failed = specs.join(lives, ["name", "span"], "left").where("status != 'ok' or place != made")
    failed.select(F.col("name").alias("sketch_name"), "family", F.col("at").alias("created_at"),
                  F.when(F.col("status") == "ok", "name_taken").otherwise(F.col("status")).alias("reason")).write.parquet(
        f"{run}/failed_creates")
    refused = calls.where(~makes).join(lives, ["name", "span"], "left").where(
        F.col("made").isNull() | (F.col("place") < F.col("made")) | (F.col("family") != F.col("made.family")))
    refused.select(F.col("name").alias("sketch_name"), "family", "seq", "op", F.lit("no_filter").alias("reason")).write.parquet(
        f"{run}/refused_calls")
    return lives


def sketch_lifetimes(spark: SparkSession, folder: str) -> DataFrame:
    """One row per lifetime: what made the sketch, with which capacity, and when it was removed, if it was."""
    return replay(spark, folder, new_run_dir(spark, "lifetimes")).select(
        F.col("name").alias("sketch_name"), F.col("made.at").alias("made_at"), F.col("made.family").alias("family"), "made_by",
        "removed_at", F.col("made.capacity").alias("capacity"))
