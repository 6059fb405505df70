"""Where jobs keep their state, and how they cut lineage.

Sketch state, replies and quarantine tables are written as Parquet under the
shared folder that the cluster names in ``spark.checkpoint.dir``. Each job run
takes a fresh sub-folder, so reruns never overwrite or delete earlier output.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_OWN_DIR_KEY = "sketchframe.local.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    The setting is read from the session. Only a local session without one
    gets its own folder (as tests do); a cluster session must name it.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        root = spark.conf.get(_OWN_DIR_KEY, None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        spark.conf.set(_OWN_DIR_KEY, root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/sketchframe/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back, cutting the lineage.

    A written table survives executor loss, unlike a local checkpoint.
    """
    df.write.mode("errorifexists").parquet(path)
    # With the schema given, Spark need not open the files to find it.
    return df.sparkSession.read.schema(df.schema).parquet(path)


def one_row(spark: SparkSession, schema: str, *values: object) -> DataFrame:
    """A single row of constants in one partition, which needs no Python worker."""
    columns = [F.lit(v).cast(f.dataType).alias(f.name) for f, v in zip(StructType.fromDDL(schema), values, strict=True)]
    return spark.range(0, 1, 1, 1).select(*columns)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that holds it."""
    try:
        spark.read.format("binaryFile").load(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def add_row(spark: SparkSession, path: str, schema: str, *row: object) -> None:
    """Add one row to the notes under ``path``, in a folder of its own.

    The row appears only when its file is whole. What a stop in the middle of
    writing leaves behind holds no row and never meets a later one.
    """
    one_row(spark, schema, *row).write.parquet(f"{path}/row-{uuid.uuid4().hex[:12]}")


def added_rows(spark: SparkSession, path: str, schema: str) -> list[tuple] | None:
    """The rows of :func:`add_row` in ascending order, or None if ``path`` does not exist."""
    if not path_exists(spark, path):
        return None
    return sorted(map(tuple, spark.read.schema(schema).option("recursiveFileLookup", True).parquet(path).collect()))


def commit_attempt(spark: SparkSession, folder: str, attempt: str) -> None:
    """Make ``attempt`` the one that counts in ``folder``; call it once everything else is written."""
    add_row(spark, f"{folder}/_DONE", "attempt string", attempt)


def committed_attempt(spark: SparkSession, folder: str) -> str | None:
    """The attempt that counts in ``folder``, or None."""
    rows = added_rows(spark, f"{folder}/_DONE", "attempt string")
    return rows[0][0] if rows else None
