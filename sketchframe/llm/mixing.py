"""Mixing sources to target weights.

A source's natural weight is its share ``p`` of all tokens. Temperature mixing
uses ``p ** exponent`` instead, scaled to sum to one: 1 keeps the natural mix,
0 makes all sources equal. The exponent is found by narrowing a bracket: it is
lowered until the mix reaches the wanted entropy, but never so far that a
source would have to be repeated more often than allowed.

The weights are then realised with whole documents. The documents of a source
are dealt into blocks, and each pass over the source visits its blocks in
another order. Whole passes come first; the last pass stops at the block where
the source's token budget is met. Without a given budget, the smallest one is
taken that uses every document at least once, so nothing is lost and scarce
sources are repeated.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sketchframe.llm.frames import Steps, as_row, text_of

BLOCK_TOKENS = 1 << 16
MOST_BLOCKS = 1 << 16  # per source; blocks grow beyond that, so ordering them stays a small task
_TRIES = 32  # exponents tried per pass over the table of sources
_ROUNDS = 5


@dataclass(frozen=True)
class Target:
    """What a mix aims at.

    ``entropy`` is a share of the largest possible one (all sources equal),
    ``repeats`` the most passes over any source, ``budget`` the number of tokens
    to emit (``None``: the fewest that use every document). A budget that would
    take more passes than allowed is not used up.
    """

    entropy: float = 0.98
    repeats: float = 2.0
    budget: int | None = None


def word_count(text_col: str) -> Column:
    """Words plus one for the end of the text, so that no document is free."""
    return F.regexp_count(text_of(text_col), F.lit(r"[^\x20\x09-\x0D]+")) + F.lit(1)


def _measure(sources: DataFrame, exponents: list[float], total: int, target: Target) -> list[tuple[float, float]]:
    """(entropy share, most passes over a source) for each exponent, in one job."""
    share = F.col("tokens") / F.lit(float(total))
    columns = [F.count(F.lit(1)).alias("n")]
    for i, e in enumerate(exponents):
        flat, passes = F.pow(share, F.lit(e)), F.pow(share, F.lit(e - 1))
        columns += [F.sum(flat).alias(f"z{i}"), F.sum(flat * F.log(flat)).alias(f"s{i}"),
                    F.max(passes).alias(f"hi{i}"), F.min(passes).alias(f"lo{i}")]
    r = sources.agg(*columns).first()
    out = []
    for i in range(len(exponents)):
        z = r[f"z{i}"]
        entropy = float(log(z) - r[f"s{i}"] / z) / log(r["n"]) if r["n"] > 1 else 1.0
        scale = 1 / r[f"lo{i}"] if target.budget is None else target.budget / total / z
        out.append((entropy, r[f"hi{i}"] * scale))
    return out


def find_exponent(sources: DataFrame, total: int, target: Target) -> float:
    """The largest exponent that reaches the entropy, raised if a source would repeat too often."""

    def narrow(low_side) -> float:
        lo, hi = 0.0, 1.0
        for _ in range(_ROUNDS):
            tries = [lo + (hi - lo) * i / _TRIES for i in range(_TRIES + 1)]
            held = [low_side(*m) for m in _measure(sources, tries, total, target)]
            at = max((i for i, h in enumerate(held) if h), default=0)
            lo, hi = tries[at], tries[min(at + 1, _TRIES)]
        return lo

    by_entropy = narrow(lambda entropy, passes: entropy >= target.entropy)
    by_repeats = narrow(lambda entropy, passes: passes > target.repeats)
    return max(by_entropy, by_repeats)


def deal_key(id_col: str, text_col: str) -> Column:
    """What decides the block of a document; its text tells rows without an id apart."""
    return F.xxhash64(F.col(id_col), text_of(text_col))


def plan_mix(docs: DataFrame, target: Target, id_col: str, source_col: str, text_col: str, block_tokens: int,
             seed: int, steps: Steps) -> tuple[DataFrame, Column]:
    """``(source, block, pass_no, turn, place, stop, weight, exponent)`` and the column that deals a document to its block.

    There is one row for each pass in which a block is used. ``place`` in
    [0, 1) orders the mixed output so that every stretch of it holds the
    sources in their target weights. A pass visits the blocks in the order of
    ``turn``; those from ``stop`` on are left out (null: none).
    """
    sizes = docs.select(F.col(source_col).alias("source"), deal_key(id_col, text_col).alias("key"),
                        word_count(text_col).cast("long").alias("tokens"))
    hashed = F.xxhash64(F.lit(seed), F.col("key"))
    fine = steps.write(
        sizes.groupBy("source", F.pmod(hashed, F.lit(MOST_BLOCKS)).alias("slot")).agg(F.sum("tokens").alias("tokens")),
        "slots")
    total = fine.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0]
    blocks = min(MOST_BLOCKS, max(1, -(-total // block_tokens)))
    sources = steps.write(fine.groupBy("source").agg(F.sum("tokens").alias("tokens")), "sources")
    exponent = find_exponent(sources, total, target) if total else 1.0

    share = F.col("tokens") / F.lit(float(max(total, 1)))
    r = sources.agg(F.sum(F.pow(share, F.lit(exponent))), F.max(F.pow(share, F.lit(1 - exponent)))).first()
    scale = r[0] or 1.0
    budget = target.budget if target.budget is not None else total * (r[1] or 1.0) * scale
    weights = sources.withColumn("weight", F.pow(share, F.lit(exponent)) / scale).select(
        F.col("source").alias("of"), "weight", F.col("tokens").alias("have"),
        F.least(F.col("weight") * F.lit(float(budget)), F.col("tokens") * F.lit(float(target.repeats))).alias("quota"))

    block = F.pmod(F.pmod(hashed, F.lit(MOST_BLOCKS)), F.lit(blocks)).cast("int")
    dealt = fine.groupBy("source", F.pmod("slot", F.lit(blocks)).cast("int").alias("block")).agg(
        F.sum("tokens").alias("tokens"))
    # A rounding error must not start another pass.
    whole = F.ceil(F.col("quota") / F.col("have") - 1e-6).cast("int")
    visits = dealt.join(weights, F.col("source").eqNullSafe(F.col("of"))).where(whole > 0).select(
        "source", "block", "tokens", "weight", "have", "quota",
        F.explode(F.sequence(F.lit(0), whole - 1)).alias("pass_no"))
    turn = F.xxhash64(F.lit(seed), "pass_no", "block")
    visits = visits.withColumn("turn", turn)
    one_pass = Window.partitionBy("source", "pass_no")
    earlier = one_pass.orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("pass_no") * F.col("have") + F.coalesce(F.sum("tokens").over(earlier), F.lit(0))
    visits = visits.withColumn("before", before)
    over = F.col("before") + F.col("tokens") / 2 > F.col("quota") * (1 + 1e-6)
    visits = visits.withColumn("stop", F.min(F.when(over, F.col("turn"))).over(one_pass))
    plan = visits.where("stop is null or turn < stop").select(
        "source", "block", "pass_no", "turn", (F.col("before") / F.col("quota")).alias("place"), "stop", "weight",
        F.lit(exponent).alias("exponent"))
    return plan, block


def mix_sources(
    docs: DataFrame,
    target: Target = Target(),
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    block_tokens: int = BLOCK_TOKENS,
    seed: int = 0,
    with_rows: bool = False,
) -> DataFrame:
    """One row per use of a document: ``doc_id, source, n_tokens, pass_no, place, weight, exponent``.

    Sorting by ``place`` gives the mixed order. A budget is met to within half
    a block per source. With ``with_rows`` the result is the rows of ``docs``
    themselves, with their own columns only, once per use.

    Rows without a source form a source of their own. A null or empty text
    counts one token. Rows that repeat an id are mixed like any other. One
    source alone, or none, is emitted as it is; an empty table stays empty.
    """
    steps = Steps(docs, "mix-sources")
    plan, block = plan_mix(docs, target, id_col, source_col, text_col, block_tokens, seed, steps)
    plan = steps.write(plan, "plan")
    keys = {"key": deal_key(id_col, text_col), "source": F.col(source_col)}
    if with_rows:
        # One row per source tells how far each pass goes, so whole documents need not be joined with blocks.
        stops = plan.groupBy("source", "pass_no").agg(F.min("stop").alias("stop")).groupBy(F.col("source").alias("of")).agg(
            F.collect_list(F.struct("pass_no", "stop")).alias("passes"))
        stops = steps.write(stops, "stops")
        rows = as_row(docs, **keys).join(stops, F.col("source").eqNullSafe(F.col("of"))).withColumn("block", block)
        uses = F.filter("passes", lambda p: p["stop"].isNull() | (F.xxhash64(F.lit(seed), p["pass_no"], "block") < p["stop"]))
        return rows.select("row", F.explode(uses)).select("row.*")
    rows = docs.select(*[c.alias(n) for n, c in keys.items()], F.col(id_col).alias("doc_id"),
                       word_count(text_col).cast("long").alias("n_tokens"))
    plan = plan.withColumnsRenamed({"source": "of", "block": "at"})
    used = rows.join(plan, F.col("source").eqNullSafe(F.col("of")) & (block == F.col("at")))
    return used.select("doc_id", "source", "n_tokens", "pass_no", "place", "weight", "exponent")
