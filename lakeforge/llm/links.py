"""From colliding buckets to groups of similar texts, without ever listing all pairs of a group.

Items that share a bucket are only candidates. Each is first compared with the item that is smallest in most of its
buckets; that joins the bulk of every group, and says which items are at least of one family. What is still apart
within a family, or of different families within a bucket, is compared next, inside tasks that return one link per
member at most. So a group of n copies costs about n comparisons, no table grows with the square of a group's size, and
no link between candidates is lost.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm import arrays
from lakeforge.llm.tables import Versions, broadcast_if_small, saved

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Texts per block when the members of a group are compared with each other.
BLOCK = 256
#: Pairs this many percent below the wanted similarity still count as the same family.
FAMILY = 30
#: Bucket entries that a task gathers before it sends them on.
PACKED = 1_000_000

Sets = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def connected_components(edges: DataFrame, job: str = "components") -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of the edges ``a``, ``b``.

    Alternates between linking larger and smaller neighbours to the smallest one in reach until every edge points
    to its component's smallest node. A hub with many neighbours is only ever a partial minimum and a join that
    Spark can split. Nulls and self-links are dropped.
    """
    versions = Versions(job)
    edges = versions.save(
        edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        roots = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("root"))
        larger = both.join(roots, "u").where("v > u").select(F.col("v").alias("u"), F.col("root").alias("v"))
        larger = larger.where("u <> v").distinct()
        roots = larger.groupBy("u").agg(F.min("v").alias("root"))
        smaller = larger.join(roots, "u").where("v <> root").select(F.col("v").alias("u"), F.col("root").alias("v"))
        after = versions.save(smaller.unionByName(roots.select("u", F.col("root").alias("v"))).distinct())
        # Finished when no node is both a child and a parent and every child has one parent.
        chained = after.join(after.select(F.col("u").alias("v")), "v", "left_semi").limit(1).count()
        if not chained and after.count() == after.select("u").distinct().count():
            roots = after.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            return after.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
        edges = after


def _grouped(order: np.ndarray, parts: np.ndarray, columns: dict[str, np.ndarray], sure: bool) -> pa.RecordBatch:
    """Entries packed by part: one row per part, with the values of each column one after the other."""
    starts = np.flatnonzero(np.diff(parts[order], prepend=-1))
    ends = pa.py_buffer((np.append(starts, len(order)) * 8).astype(np.int32))
    packed = [pa.Array.from_buffers(pa.binary(), len(starts), [None, ends, pa.py_buffer(values[order].tobytes())])
              for values in columns.values()]
    return pa.RecordBatch.from_arrays(
        [pa.array(parts[order][starts], pa.int32()), pa.array(np.full(len(starts), sure)), *packed],
        names=["part", "sure", *columns])


def _together(keys: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Different entries in order of bucket and node, which of them come first in their bucket, and which have company."""
    order = np.lexsort((nodes, keys))
    keys, nodes = keys[order], nodes[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])
    keys, nodes = keys[new], nodes[new]
    first = np.ones(len(keys), bool)
    first[1:] = keys[1:] != keys[:-1]
    return keys, nodes, first, ~first | ~np.append(first[1:], True)


def shared_buckets(docs: DataFrame, signed: Callable[[pa.RecordBatch], Iterator[tuple[np.ndarray, np.ndarray]]],
                   job: str) -> DataFrame:
    """``bucket`` and ``node`` of all items that share a bucket with another one; ``signed`` gives the buckets and nodes
    of a batch of ``docs``.

    Most buckets hold one item, so entries travel as packed arrays, 16 bytes each, and are never stored. Of a bucket that
    occurs often in one task's rows only the first item is sent to where the bucket is looked up; the others are known
    to share it and are spread evenly, so a bucket with a third of all items doesn't gather in one task.
    """
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def pack(entries: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        keys, nodes, first, company = _together(*(np.concatenate(side) for side in zip(*entries)))
        for chosen, sure in ((first, False), (company, True)):
            if chosen.any():
                own = {"keys": keys[chosen], "nodes": nodes[chosen]}
                part = arrays.mix((own["nodes"] if sure else own["keys"]).view(np.uint64)) % np.uint64(parts)
                part = part.astype(np.int32)
                yield _grouped(np.argsort(part, kind="stable"), part, own, sure)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries, held = [], 0
        for batch in batches:
            for keys, nodes in signed(batch):
                entries.append((keys, nodes))
                held += len(keys)
                if held >= PACKED:
                    yield from pack(entries)
                    entries, held = [], 0
        if held:
            yield from pack(entries)

    def look_up(table: pa.Table) -> pa.Table:
        sides = []
        for sure in (False, True):
            own = table.filter(pa.array(table.column("sure").to_numpy() == sure))
            sides.append([np.frombuffer(b"".join(own.column(c).to_pylist()), np.int64) for c in ("keys", "nodes")])
        keys, nodes, _, company = _together(*sides[0])
        return pa.table({"bucket": np.concatenate([keys[company], sides[1][0]]),
                         "node": np.concatenate([nodes[company], sides[1][1]])})

    packed = docs.mapInArrow(run, "part int, sure boolean, keys binary, nodes binary")
    return saved(packed.groupBy("part").applyInArrow(look_up, "bucket long, node long").distinct(), job)


def _compared(pairs: DataFrame, texts: DataFrame, sets: Sets, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) of one family, and whether they are ``close``: similar by at least ``percent``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in arrays.chunks(batch.column("left")):
                part = batch.slice(start, stop - start)
                both, union = arrays.overlaps(sets(part.column("left")), sets(part.column("right")))
                found = part.select(["a", "b"]).add_column(2, "close", pa.array(100 * both >= percent * union))
                yield found.filter(pa.array((union > 0) & (100 * both >= (percent - FAMILY) * union)))

    left = texts.select(F.col("node").alias("a"), F.col("text").alias("left"))
    right = texts.select(F.col("node").alias("b"), F.col("text").alias("right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(
        run, "a long, b long, close boolean")


def _linked_in_blocks(members: DataFrame, sets: Sets, percent: int) -> DataFrame:
    """Links (``a``, ``b``) between members of large groups that are in different components; ``members`` has ``group``,
    ``node``, ``text``, ``component``, the group's largest component ``main``, its size ``n`` and how many are
    ``outside`` main. Each task compares one block of members outside the largest component with one block of all
    members, and returns as many links as connect what is similar."""
    blocks = {name: F.ceil(F.col(n) / BLOCK).cast("int") for name, n in (("columns", "n"), ("rows", "outside"))}
    full = members.withColumns(blocks)

    def dealt(own: str, other: str) -> list:  # columns under new names' ids, as both sides come from one table
        return [*(F.col(c).alias(c) for c in ("group", "node", "text")),
                F.pmod(F.xxhash64("node"), F.col(own)).cast("int").alias(own[:-1]),
                F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other[:-1])]

    keys = ["group", "row", "column"]
    apart = full.where("component <> main").select(*dealt("rows", "columns"))
    every = full.select(*dealt("columns", "rows"))

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        a, b = (side.column("node").to_numpy() for side in (left, right))
        close = arrays.similar_pairs(*(sets(pa.concat_arrays(side.column("text").chunks)) if len(side) else
                                       (np.zeros(0, np.uint64), np.zeros(1, np.int64)) for side in (left, right)), percent)
        nodes, least = arrays.reachable(close, a.astype(np.int64), b.astype(np.int64))
        return pa.table({"a": nodes, "b": least})

    return apart.groupBy(*keys).cogroup(every.groupBy(*keys)).applyInArrow(run, "a long, b long")


def _linked_in_batches(members: DataFrame, batches: int, sets: Sets, percent: int) -> DataFrame:
    """As ``_linked_in_blocks``, for groups of up to ``BLOCK`` members: each task compares many whole groups at once."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("group").combine_chunks()
        group, node, component, main = (table.column(c).to_numpy() for c in ("group", "node", "component", "main"))
        starts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        sizes = np.diff(starts, append=len(group))
        begin, size = np.repeat(starts, sizes), np.repeat(sizes, sizes)
        apart = np.flatnonzero(component != main)
        left = np.repeat(apart, size[apart])
        ends = np.cumsum(size[apart])
        right = np.arange(len(left)) - np.repeat(ends - size[apart] - begin[apart], size[apart])
        wanted = (component[left] != component[right]) & ((component[right] == main[right]) | (right < left))
        left, right = left[wanted], right[wanted]
        close = arrays.close_pairs(sets(pa.concat_arrays(table.column("text").chunks)), left, right, percent)
        return pa.table(dict(zip("ab", arrays.least_linked(node[left[close]], node[right[close]]))))

    batch = F.pmod(F.xxhash64("group"), F.lit(batches)).alias("batch")
    return members.select(batch, "group", "node", "component", "main", "text").groupBy("batch").applyInArrow(
        run, "a long, b long")


def link_candidates(keyed: DataFrame, texts: Callable[[DataFrame], DataFrame], sets: Sets, percent: int, job: str,
                    likely: Callable[[DataFrame], DataFrame] = lambda pairs: pairs) -> DataFrame:
    """``link_members`` for all items in ``keyed`` (``bucket``, ``node``), most of which may be alone in their buckets."""
    buckets = keyed.groupBy("bucket").agg(F.min("node").alias("lead"), F.max("node").alias("top")).where("lead < top")
    buckets = saved(buckets.select("bucket"), job)
    members = saved(keyed.join(broadcast_if_small(buckets, 8), "bucket").distinct(), job)
    return link_members(members, texts, sets, percent, job, likely)


def link_members(members: DataFrame, texts: Callable[[DataFrame], DataFrame], sets: Sets, percent: int, job: str,
                 likely: Callable[[DataFrame], DataFrame] = lambda pairs: pairs) -> DataFrame:
    """Components (``node``, ``component``) of items that share a bucket in ``members`` (different pairs of ``bucket`` and
    ``node``) and whose sets have a Jaccard similarity of at least ``percent`` / 100; items linked with nothing are left
    out.

    ``texts`` gives ``node`` and ``text`` for a table of nodes, ``sets`` turns texts into set elements and offsets,
    and ``likely`` may drop pairs (``a``, ``b``) that cannot be similar before their texts are compared.
    """
    pool = saved(texts(members.select("node")), job)
    buckets = members.groupBy("bucket").agg(F.min("node").alias("lead"), F.count("*").alias("n"))
    members = saved(members.join(buckets.where("n > 1"), "bucket"), job)

    votes = saved(members.where("node > lead").groupBy("node", "lead").agg(
        F.count("*").alias("votes"), F.min(F.when(F.col("n") == 2, F.col("bucket"))).alias("pair")), job)
    stars = saved(votes.groupBy(F.col("node").alias("a")).agg(
        F.min_by("lead", F.struct(-F.col("votes"), "lead")).alias("b")), job)
    first = saved(_compared(saved(likely(stars), job), pool, sets, percent), job)

    families = connected_components(first, job).withColumnRenamed("component", "family")
    tight = connected_components(first.where("close"), job)
    groups = families.join(tight, "node", "left").select(
        F.col("family").alias("group"), "node", F.coalesce("component", "node").alias("component"))
    # Buckets of two are settled if these two have just been compared; the others are looked at once for each pair.
    pairs = votes.where("pair IS NOT NULL").join(stars, (F.col("node") == F.col("a")) & (F.col("lead") == F.col("b")), "left_anti")
    unsettled = members.where("n > 2").select("bucket", "node").unionByName(
        pairs.select(F.col("pair").alias("bucket"), F.explode(F.array("node", "lead")).alias("node")))
    groups = groups.unionByName(unsettled.join(families, "node", "left").select(
        F.col("bucket").alias("group"), "node", F.coalesce("family", "node").alias("component")))
    sizes = groups.groupBy("group", "component").agg(F.count("*").alias("n")).groupBy("group").agg(
        F.max_by("component", F.struct("n", "component")).alias("main"), F.sum("n").alias("n"),
        (F.sum("n") - F.max("n")).alias("outside")).where("outside > 0")
    groups = saved(groups.join(sizes, "group"), job)

    compared = groups.join(pool, "node")
    batches = groups.count() // (16 * BLOCK) + 1
    more = _linked_in_batches(compared.where(F.col("n") <= BLOCK), batches, sets, percent).unionByName(
        _linked_in_blocks(compared.where(F.col("n") > BLOCK), sets, percent))
    return connected_components(first.where("close").select("a", "b").unionByName(more), job)


def texts_of(nodes: DataFrame, texts: DataFrame, job: str) -> DataFrame:
    """One row of ``texts`` (``node``, ``text``) for each of ``nodes``."""
    wanted = saved(nodes.distinct(), job)
    return texts.join(broadcast_if_small(wanted, 16), "node", "left_semi").dropDuplicates(["node"])
