"""Near-duplicate groups by a chosen-path set-similarity join.

Every document is the set of its word shingles.  Trees branch the documents by
the minimum of their set under hash functions that each node chooses, so that
similar sets are likely to stay together.  Nodes that have become small are
compared exhaustively on the full sets; independent trees are repeated until
links at the threshold are found almost surely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelab.llm.frames import named
from tablelab.session import scratch_path

FUNCTIONS = 64  # hash functions that nodes choose from
MIX = np.uint64(0x9E3779B97F4A7C15)
FACTORS = np.random.default_rng(1).integers(0, 1 << 63, FUNCTIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
CACHED = 500_000  # words remembered per task


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = hashed = xxhash.xxh64_intdigest(word)
        return hashed


class Shingles:
    """The set of a text's word shingles as sorted 64-bit hashes.

    Words are what lies between ASCII white space, with A to Z lower-cased.  A
    text of fewer words than a shingle has one shingle of all its words.
    """

    def __init__(self, words: int = 5):
        self.words, self.hashes = words, _WordHashes()

    def __call__(self, text: str | None) -> np.ndarray:
        if len(self.hashes) > CACHED:
            self.hashes.clear()
        words = (text or "").encode().lower().split()
        if not words:
            return np.zeros(0, np.uint64)
        width = min(self.words, len(words))
        h = np.fromiter(map(self.hashes.__getitem__, words), np.uint64, len(words))
        mixed = np.full(len(words) - width + 1, width, np.uint64)
        for i in range(width):
            mixed = (mixed ^ (mixed >> np.uint64(31))) * MIX + h[i:i + len(mixed)]
        mixed = (mixed ^ (mixed >> np.uint64(32))) * MIX
        return np.unique(mixed ^ (mixed >> np.uint64(29)))


def signature(shingles: np.ndarray) -> np.ndarray:
    """Upper bits of the least value of the set under each hash function."""
    least = [(shingles * f).min() for f in FACTORS] if len(shingles) else np.zeros(FUNCTIONS, np.uint64)
    return (np.array(least, np.uint64) >> np.uint64(16)).astype(np.int64)


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first member of its group, where groups are joined by pairs that are similar enough.

    Counts one set's intersections with all others at once, from an index of
    the shingles.
    """
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    group = np.full(len(sets), -1)
    values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    for start in range(len(sets)):
        queue = [start] if group[start] < 0 else []
        group[start] = start if queue else group[start]
        while queue:
            this = queue.pop()
            left, right = np.searchsorted(values, sets[this]), np.searchsorted(values, sets[this], "right")
            spans = right - left
            at = np.repeat(left - np.concatenate([[0], np.cumsum(spans)[:-1]]), spans) + np.arange(spans.sum())
            common = np.bincount(owner[at], minlength=len(sets))
            near = (common * 100 >= percent * (sizes + sizes[this] - common)) & (group < 0)
            group[near] = start
            queue += np.flatnonzero(near).tolist()
    return group


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                          percent: int = 75, trees: int = 16, node_size: int = 1_500,
                          levels: int = 8) -> DataFrame:
    """Per row: the id, ``n_shingles``, ``component_id`` and ``kept``.

    Two texts are linked when they share at least ``percent`` percent of
    their joint shingles.  ``component_id`` is the smallest id that a row's text reaches over
    links, and ``kept`` marks the row of that id.  Null, empty and blank texts
    have no shingles and are linked with nothing.  Rows that repeat an id are
    compared one by one; rows without an id get their own null component and
    are kept.

    A pair at the threshold is missed by one tree with a chance of 1/4 and by
    all 16 with one of 1 in 4 billion, as long as its nodes need no further
    branching.  Nodes of more than ``node_size`` sets branch again, up to ``levels``
    times.  In what is then still as large, all texts that aren't yet in one
    group are compared, which takes time with the square of their number.
    """
    spark = docs.sparkSession
    key = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(named(id_col).alias("doc"), named(text_col).alias("text"))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles(words)
        for batch in batches:
            sets = [shingles(t.as_py()) for t in batch.column(1)]
            digests = [xxhash.xxh3_128_digest(s.tobytes()) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, sets), pa.int64()), pa.array(digests, pa.binary()),
                 pa.array([signature(s).tolist() for s in sets], pa.list_(pa.int64()))],
                ["doc", "n_shingles", "digest", "mins"])

    path = scratch_path(spark, "shingle-sets")
    rows.mapInArrow(described, f"doc {key}, n_shingles long, digest binary, mins array<long>").write.parquet(path)
    described_rows = spark.read.parquet(path)

    # Equal sets are one member, named by its smallest id.
    path = scratch_path(spark, "distinct-sets")
    described_rows.where("n_shingles > 0 and doc is not null").groupBy("digest").agg(
        F.min(F.struct("doc", "mins")).alias("least")).select("digest", "least.*").write.parquet(path)
    distinct = spark.read.parquet(path)

    members, large = _small_nodes(distinct.select("doc", "mins"), trees, percent, node_size, levels)

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles(words)
        for batch in batches:
            sets = pa.array([shingles(t.as_py()).tobytes() for t in batch.column(1)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), sets, batch.column(2)], ["doc", "shingles", "nodes"])

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for node in _runs(batches, "node"):
            ids = node["doc"].to_numpy()
            first = linked([np.frombuffer(s, np.uint64) for s in node["shingles"]], percent)
            at = np.flatnonzero(first != np.arange(len(first)))
            yield pd.DataFrame({"a": ids[at], "b": ids[first[at]]})

    def links_within(members: DataFrame) -> DataFrame:
        nodes = members.groupBy("doc").agg(F.collect_list("node").alias("nodes"))
        return (rows.join(nodes, "doc").select("doc", "text", "nodes")
                .mapInArrow(with_sets, f"doc {key}, shingles binary, nodes array<long>")
                .select("doc", "shingles", F.explode("nodes").alias("node"))
                .repartition("node").sortWithinPartitions("node", "doc")
                .mapInPandas(links, f"a {key}, b {key}").distinct())

    components = connected_components(links_within(members))
    if large is not None:
        # Members of one component stay linked by the component's smallest member.
        further = links_within(_across_components(large, components, node_size))
        components = connected_components(components.toDF("a", "b").unionByName(further))
    named_sets = distinct.join(components, F.col("doc") == F.col("member"), "left").select(
        "digest", F.coalesce("component", "doc").alias("component"))
    return described_rows.drop("mins").join(named_sets, "digest", "left").select(
        F.col("doc").alias(id_col), "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc")).alias("component_id")).withColumn(
        "kept", F.coalesce(named(id_col) == F.col("component_id"), F.lit(True)))


def _small_nodes(sets: DataFrame, trees: int, percent: int, node_size: int,
                 levels: int) -> tuple[DataFrame, DataFrame | None]:
    """(node, doc) of all tree nodes that are worth comparing, each set of members once.

    Nodes that stay large are cut into blocks that share a member, and also returned whole.
    """
    mins, node = F.col("mins"), F.col("node")
    first = F.array(*[F.xxhash64(F.lit(t), mins[t]) for t in range(trees)])
    level, small = sets.select("doc", F.explode(first).alias("node")), None
    for depth in range(1, levels + 1):
        path = scratch_path(sets.sparkSession, "tree-nodes")
        sizes = level.groupBy("node").agg(F.count("*").alias("size"), F.sum(F.xxhash64("doc").cast("decimal(20)"))
                                          .alias("members")).where("size > 1")
        # Trees often find the same group; one node of equal members is enough.
        once = sizes.groupBy("size", "members").agg(F.min("node").alias("node"))
        level.join(once, "node").select("node", "doc", "size").write.parquet(path)
        level = sets.sparkSession.read.parquet(path)
        part = level.where(F.col("size") <= node_size).select("node", "doc")
        small = part if small is None else small.unionByName(part)
        large = level.where(F.col("size") > node_size).select("node", "doc")
        if large.isEmpty():
            return small, None
        if depth < levels:
            # A node has one child, or two so often that pairs at the threshold neither die out nor multiply.
            second = F.pmod(F.xxhash64(F.lit("two"), node), F.lit(percent)) < 100 - percent
            children = F.when(second, F.array(_child(mins, node, 0), _child(mins, node, 1))).otherwise(
                F.array(_child(mins, node, 0)))
            level = large.join(sets, "doc").select("doc", F.explode(children).alias("node"))
    pivot = large.groupBy("node").agg(F.min("doc").alias("pivot"), F.count("*").alias("size"))
    block = F.xxhash64("node", F.pmod(F.xxhash64("node", "doc"), F.ceil(F.col("size") / node_size)))
    blocks = large.join(pivot, "node").select(block.alias("node"), "doc", "pivot")
    return small.unionByName(blocks.select("node", "doc")).unionByName(
        blocks.select("node", F.col("pivot").alias("doc"))).distinct(), large


def _across_components(large: DataFrame, components: DataFrame, node_size: int) -> DataFrame:
    """(node, doc) of small nodes in which all members of a large node meet that aren't in one component.

    Two blocks of members make a small node.  Blocks of the node's largest
    component meet only those of the other members.
    """
    part = large.join(components, F.col("doc") == F.col("member"), "left").select(
        "node", "doc", F.coalesce("component", "doc").alias("component"))
    sizes = part.groupBy("node", "component").agg(F.count("*").alias("n")).groupBy("node").agg(
        F.max(F.struct("n", "component")).alias("most"), F.sum("n").alias("size"))
    half = max(node_size // 2, 1)
    main = F.ceil(F.col("most.n") / half)
    others = F.ceil((F.col("size") - F.col("most.n")) / half)
    counts = sizes.where(F.col("size") > F.col("most.n")).select(
        "node", F.col("most.component").alias("largest"), main.alias("main"), others.alias("others"))
    within, place = F.col("component") == F.col("largest"), F.xxhash64("node", "doc")
    block = F.when(within, F.col("others") + F.pmod(place, "main")).otherwise(F.pmod(place, "others"))
    met = F.when(within, F.col("others")).otherwise(F.col("others") + F.col("main"))
    pairs = part.join(counts, "node").select(
        "node", "doc", block.alias("block"), F.explode(F.sequence(F.lit(0).cast("long"), met - 1)).alias("other"))
    return pairs.select(F.xxhash64("node", F.least("block", "other"), F.greatest("block", "other")).alias("node"), "doc")


def _child(mins: Column, node: Column, number: int) -> Column:
    function = F.pmod(F.xxhash64(F.lit(number), node), F.lit(FUNCTIONS)).cast("int")
    return F.xxhash64(node, function, F.get(mins, function))


def _runs(batches: Iterator[pd.DataFrame], column: str) -> Iterator[pd.DataFrame]:
    """Rows of equal value of a sorted column, across batches."""
    rest = None
    for batch in batches:
        batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        cuts = np.flatnonzero(np.diff(batch[column].to_numpy())) + 1
        bounds = [0, *cuts.tolist()]
        for a, b in zip(bounds, bounds[1:]):
            yield batch.iloc[a:b]
        rest = batch.iloc[bounds[-1]:]
    if rest is not None and len(rest):
        yield rest


def connected_components(links: DataFrame) -> DataFrame:
    """(member, component) for links (a, b); the component is its smallest member.

    Alternates two steps that hang neighbours on the smallest one around, until
    every member hangs on the smallest of its component.  A member with
    many links is no larger task, as nothing gathers its links.
    """
    spark = links.sparkSession
    edges = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high <> low")
    before = None
    while True:
        path = scratch_path(spark, "links")
        edges.distinct().write.parquet(path)
        edges = spark.read.parquet(path)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20)"))).first()
        if now == before:
            return edges.select(F.col("high").alias("member"), F.col("low").alias("component")).unionByName(
                edges.select("low", "low").distinct().toDF("member", "component"))
        before = now
        # Larger neighbours of a member move to the smallest neighbour of it.
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.min("low").alias("low")).select(
            F.col("high").alias("at"), F.least("high", "low").alias("least"))
        edges = both.join(least, both["high"] == least["at"]).where("low > high").select(
            F.col("low").alias("high"), F.col("least").alias("low")).distinct()
        # Smaller neighbours, and the member itself, do likewise.
        least = edges.groupBy("high").agg(F.min("low").alias("least"))
        moved = edges.join(least, "high")
        edges = moved.select("high", F.col("least").alias("low")).unionByName(
            moved.select(F.col("low").alias("high"), F.col("least").alias("low"))).where("high <> low")
