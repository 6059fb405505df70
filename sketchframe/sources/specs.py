"""Sketch specs: validation, family normalization and resolved parameters.

A spec declares a sketch before its first call. Families arrive in any case
and with stray blanks; fields of other families are null; some values are
invalid. ``resolve_specs`` returns one row per spec with the status and the
parameters a sketch is created with, so every job reads the same decision.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FAMILIES = ("bloom", "cuckoo", "cms", "topk", "tdigest")

# Defaults used when a spec leaves a field null, or when a sketch is created
# by its first call without a spec.
BLOOM_DEFAULT_CAPACITY = 100
BLOOM_DEFAULT_ERROR_RATE = 0.01
BLOOM_DEFAULT_EXPANSION = 2
CUCKOO_DEFAULT_CAPACITY = 1024
CUCKOO_DEFAULT_BUCKET_SIZE = 2
CUCKOO_DEFAULT_MAX_ITERATIONS = 20
CUCKOO_DEFAULT_EXPANSION = 1
TOPK_DEFAULT_WIDTH = 2000
TOPK_DEFAULT_DEPTH = 7
TOPK_DEFAULT_DECAY = 0.925
TDIGEST_DEFAULT_COMPRESSION = 100


def normalized_family(col: str | Column = "family") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def _open_unit(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (c > 0) & (c < 1)


def cms_dims_from_error(error: Column, probability: Column) -> tuple[Column, Column]:
    """Count-Min dimensions for an error share and failure probability."""
    width = F.ceil(F.lit(2.0) / error).cast("long")
    depth = F.ceil(F.log2(F.lit(1.0) / probability)).cast("int")
    return width, depth


def resolve_specs(specs: DataFrame) -> DataFrame:
    """One row per spec: name, normalized family, status, p1, p2 and resolved fields.

    ``status`` is ``ok`` or the first rejection reason. Resolved parameter
    columns are null unless the spec is valid for their family.
    """
    fam = normalized_family("family")
    cap = F.col("capacity")
    err = F.col("error_rate")
    dims_given = (F.col("cms_width") > 0) & (F.col("cms_depth") > 0)
    prob_given = _open_unit(F.col("cms_error")) & _open_unit(F.col("cms_probability"))
    status = (
        F.when(~fam.isin(*FAMILIES) | fam.isNull(), F.lit("bad_family"))
        .when((fam == "bloom") & (cap.isNull() | (cap <= 0)), F.lit("bad_capacity"))
        .when((fam == "bloom") & ~_open_unit(err), F.lit("bad_error_rate"))
        .when((fam == "cuckoo") & (cap.isNull() | (cap <= 0)), F.lit("bad_capacity"))
        .when((fam == "cms") & ~(F.coalesce(dims_given, F.lit(False)) | F.coalesce(prob_given, F.lit(False))),
              F.lit("bad_dimensions"))
        .when((fam == "topk") & (F.col("topk_k").isNull() | (F.col("topk_k") <= 0)), F.lit("bad_k"))
        .when((fam == "tdigest") & (F.col("compression") <= 0), F.lit("bad_compression"))
        .otherwise(F.lit("ok"))
    )
    ew, ed = cms_dims_from_error(F.col("cms_error"), F.col("cms_probability"))
    out = specs.select(
        "sketch_name",
        fam.alias("family"),
        status.alias("status"),
        "capacity",
        "error_rate",
        F.when(F.col("expansion").isNull() | (F.col("expansion") <= 0), None)
        .otherwise(F.col("expansion")).alias("_expansion"),
        F.coalesce(F.col("non_scaling"), F.lit(False)).alias("non_scaling"),
        "bucket_size",
        "max_iterations",
        F.when(F.coalesce(dims_given, F.lit(False)), F.col("cms_width").cast("long")).otherwise(ew).alias("_cms_width"),
        F.when(F.coalesce(dims_given, F.lit(False)), F.col("cms_depth").cast("int")).otherwise(ed).alias("_cms_depth"),
        "topk_k",
        F.coalesce(F.col("topk_width"), F.lit(TOPK_DEFAULT_WIDTH)).cast("long").alias("_topk_width"),
        F.coalesce(F.col("topk_depth"), F.lit(TOPK_DEFAULT_DEPTH)).cast("int").alias("_topk_depth"),
        F.coalesce(F.col("topk_decay"), F.lit(TOPK_DEFAULT_DECAY)).cast("double").alias("_topk_decay"),
        F.coalesce(F.col("compression"), F.lit(TDIGEST_DEFAULT_COMPRESSION)).cast("int").alias("_compression"),
    )
    ok = F.col("status") == "ok"

    def only(f: str, c: Column) -> Column:
        return F.when(ok & (F.col("family") == f), c)

    p1 = (
        F.when(F.col("family").isin("bloom", "cuckoo"), F.col("capacity").cast("double"))
        .when(F.col("family") == "cms", F.col("_cms_width").cast("double"))
        .when(F.col("family") == "topk", F.col("topk_k").cast("double"))
        .when(F.col("family") == "tdigest", F.col("_compression").cast("double"))
    )
    p2 = (
        F.when(F.col("family") == "bloom", F.col("error_rate"))
        .when(F.col("family") == "cuckoo",
              F.coalesce(F.col("bucket_size"), F.lit(CUCKOO_DEFAULT_BUCKET_SIZE)).cast("double"))
        .when(F.col("family") == "cms", F.col("_cms_depth").cast("double"))
        .when(F.col("family") == "topk", (F.col("_topk_width") * F.col("_topk_depth")).cast("double"))
    )
    return out.select(
        "sketch_name",
        "family",
        "status",
        F.when(ok, p1).alias("p1"),
        F.when(ok, p2).alias("p2"),
        only("bloom", F.col("capacity")).alias("bloom_capacity"),
        only("bloom", F.col("error_rate")).alias("bloom_error_rate"),
        only("bloom", F.coalesce(F.col("_expansion"), F.lit(BLOOM_DEFAULT_EXPANSION)).cast("int")).alias("bloom_expansion"),
        only("bloom", F.col("non_scaling")).alias("bloom_non_scaling"),
        only("cuckoo", F.col("capacity")).alias("cuckoo_capacity"),
        only("cuckoo", F.coalesce(F.col("bucket_size"), F.lit(CUCKOO_DEFAULT_BUCKET_SIZE)).cast("int")).alias("cuckoo_bucket_size"),
        only("cuckoo", F.coalesce(F.col("max_iterations"), F.lit(CUCKOO_DEFAULT_MAX_ITERATIONS)).cast("int")).alias("cuckoo_max_iterations"),
        only("cuckoo", F.coalesce(F.col("_expansion"), F.lit(CUCKOO_DEFAULT_EXPANSION)).cast("int")).alias("cuckoo_expansion"),
        only("cms", F.col("_cms_width")).alias("cms_width"),
        only("cms", F.col("_cms_depth")).alias("cms_depth"),
        only("topk", F.col("topk_k").cast("int")).alias("topk_k"),
        only("topk", F.col("_topk_width")).alias("topk_width"),
        only("topk", F.col("_topk_depth")).alias("topk_depth"),
        only("topk", F.col("_topk_decay")).alias("topk_decay"),
        only("tdigest", F.col("_compression")).alias("tdigest_compression"),
    )


def valid_specs(specs: DataFrame, family: str) -> DataFrame:
    """Valid specs of one family, with that family's resolved columns."""
    r = resolve_specs(specs)
    cols = [c for c in r.columns if c.startswith(family + "_")]
    return r.filter((F.col("status") == "ok") & (F.col("family") == family)).select("sketch_name", *cols)


# Reference SQL (DuckDB dialect) for the spec decision above: one row per spec
# with its normalized family, status and resolved main parameters. Other
# reference queries embed it to name the valid sketches of a family.
SPEC_VALIDATION_SQL = """
WITH s AS (
  SELECT *, lower(trim(family)) AS fam,
         coalesce(cms_width > 0 AND cms_depth > 0, false) AS dims_given,
         coalesce(cms_error > 0 AND cms_error < 1 AND cms_probability > 0 AND cms_probability < 1, false) AS prob_given
  FROM sketch_specs
), r AS (
  SELECT sketch_name, fam AS family,
    CASE
      WHEN fam IS NULL OR fam NOT IN ('bloom', 'cuckoo', 'cms', 'topk', 'tdigest') THEN 'bad_family'
      WHEN fam = 'bloom' AND (capacity IS NULL OR capacity <= 0) THEN 'bad_capacity'
      WHEN fam = 'bloom' AND NOT coalesce(error_rate > 0 AND error_rate < 1, false) THEN 'bad_error_rate'
      WHEN fam = 'cuckoo' AND (capacity IS NULL OR capacity <= 0) THEN 'bad_capacity'
      WHEN fam = 'cms' AND NOT (dims_given OR prob_given) THEN 'bad_dimensions'
      WHEN fam = 'topk' AND (topk_k IS NULL OR topk_k <= 0) THEN 'bad_k'
      WHEN fam = 'tdigest' AND compression <= 0 THEN 'bad_compression'
      ELSE 'ok'
    END AS status,
    CASE fam
      WHEN 'bloom' THEN capacity::DOUBLE
      WHEN 'cuckoo' THEN capacity::DOUBLE
      WHEN 'cms' THEN (CASE WHEN dims_given THEN cms_width ELSE ceil(2.0 / cms_error) END)::DOUBLE
      WHEN 'topk' THEN topk_k::DOUBLE
      WHEN 'tdigest' THEN coalesce(compression, 100)::DOUBLE
    END AS p1,
    CASE fam
      WHEN 'bloom' THEN error_rate
      WHEN 'cuckoo' THEN coalesce(bucket_size, 2)::DOUBLE
      WHEN 'cms' THEN (CASE WHEN dims_given THEN cms_depth ELSE ceil(log2(1.0 / cms_probability)) END)::DOUBLE
      WHEN 'topk' THEN (coalesce(topk_width, 2000) * coalesce(topk_depth, 7))::DOUBLE
    END AS p2,
    CASE WHEN dims_given THEN cms_width::BIGINT ELSE ceil(2.0 / cms_error)::BIGINT END AS cms_w,
    CASE WHEN dims_given THEN cms_depth::INTEGER ELSE ceil(log2(1.0 / cms_probability))::INTEGER END AS cms_d
  FROM s
)
SELECT sketch_name, family, status,
       CASE WHEN status = 'ok' THEN p1 END AS p1,
       CASE WHEN status = 'ok' THEN p2 END AS p2,
       CASE WHEN status = 'ok' AND family = 'cms' THEN cms_w END AS cms_width,
       CASE WHEN status = 'ok' AND family = 'cms' THEN cms_d END AS cms_depth
FROM r
"""
