"""Near duplicates by a chosen-path set similarity join.

A document is the set of its word shingles, described by a row of minwise
values: for each of several hash functions, the smallest value over the set.
Two sets agree in a given minwise value with a chance equal to their Jaccard
similarity.

Each of several independent trees branches the documents. A node picks one or
two minwise functions at random and sends each document on by its values, so
that two documents at the wanted similarity meet in one child on average. Nodes
with few documents are compared exhaustively; larger ones branch again. Several
trees make it very unlikely that a similar pair never meets.

The first tree comes first and joins most of what belongs together. The others
then only look at nodes whose documents are not all connected yet.

Members that stay together down to the last level are nearly identical. Such a
node is dealt to blocks that all hold the members with most links, which joins
the copies of an original that resemble it more than each other. At last,
blocks with members that are still apart are compared with all others.

Documents with equal sets take part once. The minwise values only propose
groups; every link is confirmed on the full shingle sets. Within a node,
documents that are already connected are not compared again, so a group of a
million near copies yields about a million links instead of all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from sketchframe.llm.components import connected_components
from sketchframe.llm.frames import Steps, as_row, map_arrow, narrowed

WORDS = 5
PERCENT = 80
TREES = 10
LEAF = 400  # documents of a node that are compared exhaustively
DEPTH = 7  # after so many equal minwise values, what is left in a large node is nearly identical
EARLY = 2  # first nodes of each document that are compared before all others
HUBS = 16  # members with many links that are compared with all others of a large node
HASHES = 128
_CLOSE = 0.65  # share of equal minwise values worth a full comparison: over four deviations below 0.8

_U = np.uint64
_ODD = np.random.default_rng(7).integers(0, 1 << 63, 64 + HASHES, dtype=_U) * _U(2) + _U(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers, one to one."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def shingle_set(text: str | None, words: int = WORDS) -> np.ndarray:
    """The sorted distinct 64-bit hashes of all runs of ``words`` words.

    A-Z count as a-z. Only space and the characters 9 to 13 separate words. A
    text with fewer words is one shingle; a text without words has none.
    """
    parts = (text or "").encode().lower().split()
    if not parts:
        return np.zeros(0, _U)
    h = np.fromiter(map(xxh3_64_intdigest, parts), _U, len(parts))
    span = min(words, len(parts))
    n = len(parts) - span + 1
    total = np.full(n, span, _U)
    for i in range(span):
        total = mix(total + h[i:i + n]) * _ODD[0]
    return np.unique(total)


def minwise(shingles: np.ndarray) -> np.ndarray:
    out = np.full(HASHES, (1 << 32) - 1, _U)
    for i in range(0, len(shingles), 4096):
        out = np.minimum(out, ((_ODD[64:, None] * shingles[None, i:i + 4096]) >> _U(32)).min(axis=1))
    return out.astype(np.uint32)


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    small, large = sorted((len(a), len(b)))
    if 100 * small < percent * large:
        return False
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def _describe(batches: Iterator[pa.RecordBatch], words: int, trees: int) -> Iterator[pa.RecordBatch]:
    """The set behind each ``(doc_id, key, text)`` and the first nodes that it goes to in all trees."""
    for batch in batches:
        sets = [shingle_set(t, words) for t in batch.column(2).to_pylist()]
        full = [i for i, s in enumerate(sets) if len(s)]
        values = np.array([minwise(sets[i]) for i in full], np.uint32).reshape(-1, HASHES)
        nodes: list = [None] * len(sets)
        ways = [_children(np.full(len(full), mix(_U([tree + 1]))[0]), values) for tree in range(trees)]
        rows, children = (np.concatenate(w) for w in zip(*ways))
        order = np.argsort(rows, kind="stable")
        for i, own in zip(full, np.split(children[order].view(np.int64), np.cumsum(np.bincount(rows, minlength=len(full)))[:-1])):
            nodes[i] = own
        about = dict(zip(full, values))
        yield pa.RecordBatch.from_arrays([
            batch.column(0), batch.column(1), pa.array([len(s) for s in sets], pa.int64()),
            pa.array([xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
            pa.array([about[i].tobytes() if i in about else None for i in range(len(sets))], pa.binary()),
            pa.array([about[i].astype(np.uint8).tobytes() if i in about else None for i in range(len(sets))], pa.binary()),
            pa.array(nodes, pa.list_(pa.int64())),
        ], ["doc_id", "key", "n_shingles", "set_id", "minwise", "short", "nodes"])


def _children(nodes: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which rows go on, and to which child: one way for every node and a second for a quarter of them."""
    rows, children = [], []
    for way in (1, 2):
        dice = mix(nodes + _ODD[way])
        on = np.arange(len(nodes)) if way == 1 else np.flatnonzero((dice >> _U(40)) % _U(4) == 0)
        at = (dice[on] % _U(HASHES)).astype(np.int64)
        rows.append(on)
        children.append(mix(mix(nodes[on] + _ODD[10 + way]) + values[on, at].astype(_U) * _ODD[3] + at.astype(_U)))
    return np.concatenate(rows), np.concatenate(children)


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), HASHES)


def _branch(batches: Iterator[pa.RecordBatch], first: int, last: int) -> Iterator[pa.RecordBatch]:
    """All nodes of levels ``first`` to ``last`` that each ``(node, set_id, label, minwise)`` goes to below ``node``."""
    for batch in batches:
        if not batch.num_rows:
            continue
        values = _matrix(batch.column("minwise"), np.uint32)
        nodes, rows = batch.column("node").to_numpy().view(_U), np.arange(batch.num_rows)
        for level in range(first, last + 1):
            on, children = _children(nodes, values[rows])
            own = pa.array(rows[on])
            yield pa.RecordBatch.from_arrays([
                pa.array(children.view(np.int64)), pa.array(nodes[on].view(np.int64)), pa.array(np.full(len(on), level, np.int32)),
                batch.column("set_id").take(own), batch.column("label").take(own)], ["node", "parent", "level", "set_id", "label"])
            nodes, rows = children, rows[on]


def whole_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Re-cut a stream that is sorted by its first column, so that equal values stay together."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        held = pa.concat_tables([held, table]) if held is not None else table
        keys = held.column(0).to_numpy()
        other = np.flatnonzero(keys != keys[-1])
        if len(other):
            yield held.slice(0, other[-1] + 1).combine_chunks()
            held = held.slice(other[-1] + 1)
    if held is not None:
        yield held.combine_chunks()


def runs(keys: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(keys)) + 1
    return list(zip([0, *edges.tolist()], [*edges.tolist(), len(keys)]))


def _parts(near: np.ndarray) -> np.ndarray:
    """The smallest member reachable from each row of a symmetric relation."""
    least = np.arange(len(near))
    while True:
        new = np.where(near, least[None, :], len(near)).min(axis=1)
        new = new[new]
        if (new == least).all():
            return least
        least = new


def _propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each node ``(node, set_id, label, of, key, short)`` into groups whose members may be connected.

    Members with the same ``label`` are connected already.
    """
    for table in whole_runs(batches):
        ids, short = table.column("set_id").to_pylist(), _matrix(table.column("short").combine_chunks(), np.uint8)
        labels = table.column("label").combine_chunks().dictionary_encode().indices.to_numpy()
        groups, members = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for lo, hi in runs(table.column("node").to_numpy()):
            label = labels[lo:hi]
            if (label == label[0]).all():
                continue
            near = np.stack([(row == short[lo:hi]).mean(axis=1) >= _CLOSE for row in short[lo:hi]])
            near &= (label[:, None] != label[None, :]) | np.eye(hi - lo, dtype=bool)
            part = _parts(near)
            for p in np.flatnonzero(np.bincount(part) > 1):
                own = lo + np.flatnonzero(part == p)
                members.append(own)
                # Nodes of several trees often propose the same group, which then has the same name.
                name = xxh3_64_intdigest(b"".join(sorted(ids[i] for i in own)))
                groups.append(np.full(len(own), name, _U).view(np.int64))
        members = pa.array(np.concatenate(members))
        chosen = table.select(["set_id", "label", "of", "key"]).take(members)
        yield from chosen.add_column(0, "group", pa.array(np.concatenate(groups))).to_batches()


def confirm(labels: list, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect what belongs together; members with one label are connected already."""
    joined: dict = {}
    for i, label in enumerate(labels):
        joined.setdefault(label, []).append(i)
    links, done = [], []
    for new in joined.values():
        apart = []
        for old in done:
            link = next(((i, j) for i in new for j in old if similar(sets[i], sets[j], percent)), None)
            if link:
                links.append(link)
                new = old + new
            else:
                apart.append(old)
        done = [*apart, new]
    return links


def _confirm(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Links between the labels of each group ``(group, set_id, label, text)``, checked on the full sets."""
    for table in whole_runs(batches):
        ids, labels, texts = (table.column(c) for c in ("set_id", "label", "text"))
        found = []
        for lo, hi in runs(table.column("group").to_numpy()):
            sets = {i: shingle_set(texts[i].as_py(), words) for i in range(lo, hi)}
            # Another row may have the same id and a different text.
            own = [i for i, s in sets.items() if xxh3_128_digest(s.tobytes()) == ids[i].as_py()]
            names = [labels[i].as_py() for i in own]
            found += [(names[i], names[j]) for i, j in confirm(names, [sets[i] for i in own], percent)]
        yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.binary()) for k in (0, 1)], ["a", "b"])


def _spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row of ``(groups, set_id, label, text)`` for each of its groups; rows that repeat a set are left out."""
    seen = set()
    for batch in batches:
        ids = batch.column("set_id").to_pylist()
        new = [i for i, name in enumerate(ids) if name not in seen and not seen.add(name)]
        for at in range(0, len(new), 200):
            part = batch.take(pa.array(new[at:at + 200], pa.int64()))
            groups = part.column("groups")
            own = pa.array(np.repeat(np.arange(part.num_rows), groups.value_lengths().to_numpy()))
            yield pa.RecordBatch.from_arrays(
                [groups.flatten(), *[part.column(c).take(own) for c in ("set_id", "label", "text")]], ["group", "set_id", "label", "text"])


def _blocks(rows: DataFrame, leaf: int) -> DataFrame:
    """Cut large nodes into blocks that all hold the same first member."""
    blocks = F.ceil(F.col("size") / leaf)
    first = rows.groupBy("node", blocks.alias("blocks")).agg(F.min("set_id").alias("set_id"))
    return _dealt(rows, first, blocks)


def _dealt(rows: DataFrame, shared: DataFrame, blocks: Column) -> DataFrame:
    """Deal the members of each node to its blocks, and ``shared(node, blocks, set_id)`` to all of them."""
    everywhere = shared.select("node", "set_id", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    dealt = rows.select("node", "set_id", F.pmod(F.xxhash64("node", "set_id"), blocks).alias("block"))
    return dealt.unionByName(everywhere).select(F.xxhash64("node", "block").alias("node"), "set_id")


def _around_hubs(rows: DataFrame, links: DataFrame, leaf: int) -> DataFrame:
    """Blocks of the nodes ``(node, set_id, size)`` that all hold the members with most links."""
    degrees = links.select(F.explode(F.array("a", "b")).alias("hub")).groupBy("hub").agg(F.count(F.lit(1)).alias("degree"))
    blocks = F.ceil(F.col("size") / leaf)
    hubs = narrowed(rows, "set_id", degrees).join(degrees, F.col("set_id") == F.col("hub")).groupBy(
        "node", blocks.alias("blocks"), F.pmod(F.xxhash64("node", "set_id"), F.lit(HUBS))).agg(
        F.max_by("set_id", F.struct("degree", "set_id")).alias("set_id"))
    return _dealt(rows, hubs, blocks)


def _across(rows: DataFrame, steps: Steps, leaf: int) -> DataFrame:
    """Pairs of blocks in which all members of a node ``(node, set_id, label)`` meet that are still apart.

    Nodes of several trees with the same largest component are taken together,
    so that their members meet once. Blocks within that component are not paired.
    """
    parts = rows.groupBy("node", "label").agg(F.count(F.lit(1)).alias("n"))
    main = parts.groupBy("node").agg(F.max_by("label", F.struct("n", "label")).alias("main"), F.count(F.lit(1)).alias("parts"))
    rows = steps.write(
        rows.join(main.where("parts > 1"), "node").select("main", "set_id", "label").distinct(), "apart")
    half = max(leaf // 2, 1)
    inside = F.col("label") == F.col("main")
    sizes = rows.groupBy("main").agg(
        F.ceil(F.count_if(~inside) / half).alias("others"), F.ceil(F.count_if(inside) / half).alias("own"))
    rows = rows.join(sizes, "main")
    deal = F.xxhash64("main", "set_id")
    block = F.when(inside, F.col("others") + F.pmod(deal, "own")).otherwise(F.pmod(deal, "others"))
    last = F.when(inside, F.col("others")).otherwise(F.col("others") + F.col("own")) - 1
    met = rows.select("main", "set_id", "label", block.alias("block"), F.explode(F.sequence(F.lit(0), last)).alias("other"))
    return met.where("block != other or others = 1").select(
        F.xxhash64("main", F.least("block", "other"), F.greatest("block", "other")).alias("node"), "set_id", "label")


class _Search:
    """The documents of one search, and what is connected so far."""

    def __init__(self, docs: DataFrame, sets: DataFrame, steps: Steps, words: int, percent: int) -> None:
        self.docs, self.sets, self.steps = docs, sets, steps
        self.confirm = partial(_confirm, words=words, percent=percent)
        self.classes = steps.write(
            sets.where("set_id is not null").select("set_id", F.col("doc_id").alias("of"), "key", "short", "nodes")
            .dropDuplicates(["set_id"]), "classes")
        self.roots = self.links = None

    def labelled(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the component of each set as ``label``; an unconnected set is its own."""
        return rows.join(self.roots, F.col("set_id") == F.col("v"), "left").withColumn(
            "label", F.coalesce("root", "set_id")).drop("v", "root")

    def connect(self, nodes: DataFrame, name: str) -> None:
        """Compare the sets within each node ``(node, set_id, label)`` that are not connected yet."""
        about = self.classes.select("set_id", "of", "key", "short")
        members = nodes.select("node", "set_id", "label").join(narrowed(about, "set_id", nodes.select("set_id")), "set_id")
        schema = T.StructType([*T.StructType.fromDDL("group long, set_id binary, label binary").fields, *about.schema.fields[1:3]])
        proposed = map_arrow(members.select("node", "set_id", "label", "of", "key", "short")
                             .repartition("node").sortWithinPartitions("node"), _propose, schema)
        wanted = self.steps.write(
            proposed.groupBy("set_id").agg(F.first("label").alias("label"), F.first("of").alias("of"),
                                           F.first("key").alias("own"), F.collect_set("group").alias("groups")), f"{name}-wanted")
        # The hash of the text tells rows apart that have the same id or none.
        same = (F.col("key") == F.col("own")) & F.col("doc_id").eqNullSafe(F.col("of"))
        found = narrowed(self.docs, "key", wanted.select("own")).join(wanted, same).select("groups", "set_id", "label", "text")
        found = map_arrow(found, _spread, "group long, set_id binary, label binary, text string")
        found = map_arrow(found.repartition("group").sortWithinPartitions("group"), self.confirm, "a binary, b binary")
        new = self.steps.write(found, f"{name}-links")
        self.links = new if self.links is None else self.links.union(new)
        self.roots = connected_components(new if self.roots is None else new.union(self.roots), self.steps, name)

    def below(self, large: DataFrame, leaf: int, first: int, last: int) -> tuple[DataFrame, DataFrame]:
        """The nodes at levels ``first`` to ``last`` below large ones ``(node, set_id, label)`` that are small, and the large last ones."""
        needed = large.select("set_id").distinct()
        values = narrowed(self.sets.select("set_id", "minwise"), "set_id", needed).join(needed, "set_id", "left_semi").dropDuplicates(["set_id"])
        rows = self.steps.write(
            map_arrow(large.select("node", "set_id", "label").join(values, "set_id"), partial(_branch, first=first, last=last),
                      "node long, parent long, level int, set_id binary, label binary"), f"below-{last}")
        sizes = self.steps.write(
            rows.groupBy("node").agg(F.count(F.lit(1)).alias("size"), F.first("parent").alias("parent"), F.first("level").alias("level"),
                                     F.min("label").alias("lo"), F.max("label").alias("hi")).where("lo != hi").drop("lo", "hi"), f"below-{last}-sizes")
        above = sizes.where(F.col("size") > leaf)
        small = sizes.where(F.col("size") <= leaf)
        small = small.where(F.col("level") == first).unionByName(
            small.where(F.col("level") > first).join(above.select(F.col("node").alias("parent")), "parent", "left_semi"))
        ends = small.unionByName(above.where(F.col("level") == last)).select(F.col("node").alias("n"), "size")
        met = self.steps.write(
            narrowed(rows, "node", ends).join(ends, F.col("node") == F.col("n")).select("node", "set_id", "label", "size"), f"below-{last}-nodes")
        return met.where(F.col("size") <= leaf), met.where(F.col("size") > leaf)


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = WORDS,
    percent: int = PERCENT,
    trees: int = TREES,
    leaf: int = LEAF,
    depth: int = DEPTH,
) -> DataFrame:
    """One row per input row: ``doc_id, n_shingles, component_id, kept``.

    Rows are linked when their sets share at least ``percent`` in a hundred of
    their union. ``component_id`` is the smallest id that can be reached over
    links and that row is ``kept``.

    A null or empty text, or one without words, has no shingles and is linked
    with nothing. Rows that repeat an id and a text are one document; where
    they repeat only the id, each row has its own component. A null id ranks
    last. An empty table gives an empty result. Other columns are ignored.
    """
    steps = Steps(docs, "near-duplicates")
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text")).withColumn("key", F.xxhash64("text"))
    described = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL(
        "key long, n_shingles long, set_id binary, minwise binary, short binary, nodes array<long>").fields])
    sets = steps.write(
        map_arrow(docs.select("doc_id", "key", "text"), partial(_describe, words=words, trees=trees), described), "sets")
    search = _Search(docs, sets, steps, words, percent)

    first = search.classes.select("set_id", F.posexplode("nodes").alias("place", "node"))
    sizes = steps.write(
        first.groupBy("node").agg(F.count(F.lit(1)).alias("size")).where("size > 1").select(F.col("node").alias("n"), "size"), "sizes")
    first = steps.write(narrowed(first, "node", sizes).join(sizes, F.col("node") == F.col("n")).drop("n"), "nodes")
    early, large = F.col("place") < EARLY, F.col("size") > leaf
    blocks = _blocks(first.where(early & large), leaf)
    search.connect(first.where(early & ~large).select("node", "set_id").unionByName(blocks).withColumn("label", F.col("set_id")), "early")

    rest = search.labelled(first.where(~early | large))
    apart = rest.groupBy("node").agg(F.min("label").alias("lo"), F.max("label").alias("hi")).where("lo != hi").select("node")
    rest = steps.write(rest.join(apart, "node"), "rest")
    nodes, rest, level = rest.where(~large).select("node", "set_id", "label"), rest.where(large), 1
    # Most large nodes fall apart within a level or two; the few others go down the rest of the way.
    while level < depth and not rest.isEmpty():
        last = min(level + 2, depth) if level == 1 else depth
        small, rest = search.below(rest, leaf, level + 1, last)
        nodes, level = nodes.unionByName(small.select("node", "set_id", "label")), last
    alike = not rest.isEmpty()
    if alike:
        nodes = nodes.unionByName(search.labelled(_around_hubs(rest, search.links, leaf)).select("node", "set_id", "label"))
    search.connect(nodes, "late")
    if alike:
        search.connect(_across(search.labelled(rest.drop("label")), steps, leaf), "across")

    rows = sets.join(search.roots, F.col("set_id") == F.col("v"), "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "set_id").alias("root"))
    rows = steps.write(rows, "rows")
    least = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id"))
    least = steps.write(
        rows.where("root is not null").groupBy("root").agg(least.alias("least"), F.count(F.lit(1)).alias("n"))
        .where("n > 1").select(F.col("root").alias("r"), F.col("least.doc_id").alias("component_id")), "least")
    out = rows.join(least, F.col("root") == F.col("r"), "left").withColumn(
        "component_id", F.when(F.col("r").isNull(), F.col("doc_id")).otherwise(F.col("component_id")))
    return out.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options: int) -> DataFrame:
    """The rows of ``docs`` that :func:`near_duplicates` keeps, with all their columns."""
    steps = Steps(docs, "drop-near-duplicates")
    found = steps.write(near_duplicates(docs, id_col, text_col, **options), "found")
    kept = found.where("kept").select("doc_id").distinct()
    return as_row(docs, id=F.col(id_col)).join(kept, F.col("id").eqNullSafe(F.col("doc_id")), "left_semi").select("row.*")
