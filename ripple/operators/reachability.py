"""Reachability in directed graphs: linked groups, the largest strongly connected set, and what lies around it.

Node ids are unique longs, and links ``(src, dst)`` are distinct and without loops.
Values travel along links until nothing changes, and only nodes that have changed send.
Two steps keep long paths from taking a round for every link:

* pages that link to one another are joined first, so chains of "next" and "previous"
  links become one node;
* a node with a single link in, or out, gets shortcuts over 2, 4, 8, ... links, so a
  value crosses a plain chain in a number of rounds that grows with its logarithm.

Every round is written to the shared folder, so a lost executor costs one round.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripple.operators.graph import HOT_SOURCE_EDGES, keyed_ranks, link_table
from ripple.session import run_folder


class Steps:
    """Tables that one run writes to the shared folder and reads again."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.folder, self.written = spark, run_folder(spark, job), 0

    def save(self, table: DataFrame) -> DataFrame:
        path, self.written = f"{self.folder}/{self.written}", self.written + 1
        table.write.parquet(path)
        return self.spark.read.schema(table.schema).parquet(path)


def turned(links: DataFrame) -> DataFrame:
    return links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def linked_groups(pairs: DataFrame, steps: Steps) -> DataFrame:
    """``(id, root)``: the smallest id linked to each node of the undirected ``pairs(src, dst)``, for nodes other than it.

    Each round hangs a node's neighbours on the smallest of them, the larger ones first
    and then the smaller ones, until only stars are left.
    """
    links = pairs.select(F.greatest("src", "dst").alias("id"), F.least("src", "dst").alias("root"))
    before = None
    while True:
        both = links.union(links.select(F.col("root").alias("id"), F.col("id").alias("root")))
        least = both.groupBy("id").agg(F.least("id", F.min("root")).alias("least"))
        larger = both.where(F.col("root") > F.col("id")).join(least, "id").select(F.col("root").alias("id"), F.col("least").alias("root"))
        larger = steps.save(larger.distinct())
        least = larger.groupBy("id").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "id").where(F.col("root") != F.col("least")).select(F.col("root").alias("id"), F.col("least").alias("root"))
        links = steps.save(smaller.union(least).distinct())
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("id", "root"))).first()
        if now == before:
            return links
        before = now


def chain_shortcuts(links: DataFrame, steps: Steps) -> DataFrame:
    """Links over 2, 4, 8, ... steps that end at nodes with a single link in, as do all nodes passed."""
    single = steps.save(links.groupBy("dst").agg(F.min("src").alias("src"), F.count(F.lit(1)).alias("n")).where("n = 1").select("src", "dst"))
    most, reach, hops, found = single.count(), 1, single, single.limit(0)
    while reach < most:
        before = hops.select(F.col("src").alias("_src"), F.col("dst").alias("src"))
        hops = steps.save(hops.join(before, "src").select(F.col("_src").alias("src"), "dst"))
        if hops.isEmpty():
            break
        found, reach = found.union(hops.where(F.col("src") != F.col("dst"))), reach * 2
    return found


def least_upstream(links: DataFrame, values: DataFrame, steps: Steps, hot_source_edges: int = HOT_SOURCE_EDGES) -> DataFrame:
    """``(id, value)``: the least value among each node of ``values(id, value)`` and the nodes it can be reached from.

    A null value sends nothing and stays where no other arrives. The links are laid out
    once, as for PageRank: a node with more than ``hot_source_edges`` is split.
    """
    parts = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links, hot = link_table(links, parts, hot_source_edges)
    links = links.select("src", "salt", "dst").persist(StorageLevel.MEMORY_AND_DISK)
    state = values.select("id", "value", F.col("value").isNotNull().alias("changed"))
    try:
        while True:
            sent = keyed_ranks(state.where("changed").select(F.col("id").alias("node"), F.col("value").alias("rank")), hot, parts)
            sent = sent.withColumnRenamed("node", "src")
            got = links.join(sent, ["src"] if hot is None else ["src", "salt"]).groupBy(F.col("dst").alias("id")).agg(F.min("rank").alias("got"))
            less = F.col("got").isNotNull() & (F.col("value").isNull() | (F.col("got") < F.col("value")))
            state = steps.save(state.join(got, "id", "left").select("id", F.least("value", "got").alias("value"), less.alias("changed")))
            if state.where("changed").isEmpty():
                return state.select("id", "value")
    finally:
        links.unpersist()


def largest_strong_set(nodes: DataFrame, links: DataFrame, steps: Steps) -> DataFrame:
    """``id`` of the nodes in the heaviest set whose members all reach one another.

    ``nodes(id, size, first)`` gives each node's weight and label; among equally heavy
    sets the one with the smallest label wins. Every node takes the least rank that
    reaches it, where ranks are drawn anew each round. Nodes that share a rank and also
    reach its owner are one set; no other set crosses ranks. The node with most links
    ranks first, so the core of a web-like graph is found at once, and the search ends
    when no group left could outweigh the best set.
    """
    best = nodes.orderBy(F.desc("size"), "first").select("id", "size", "first").first()
    if best is None:
        return nodes.select("id")
    members = nodes.where(F.col("id") == best["id"]).select("id")
    degrees = links.select(F.explode(F.array("src", "dst")).alias("id")).groupBy("id").count()
    busiest = degrees.orderBy(F.desc("count"), "id").first()
    turn = 0
    while True:
        ends = links.select(F.col("dst").alias("id")).intersect(links.select(F.col("src").alias("id")))
        live = steps.save(nodes.join(ends, "id"))
        if turn == 0:
            heaviest = live.agg(F.sum("size")).first()[0]
        else:
            heaviest = live.join(colours, "id").groupBy("value").agg(F.sum("size").alias("size")).agg(F.max("size")).first()[0]
        if heaviest is None or heaviest < best["size"]:
            return members
        links = steps.save(links.join(live.select(F.col("id").alias("src")), "src", "left_semi").join(live.select(F.col("id").alias("dst")), "dst", "left_semi"))
        # The hash of one long is one-to-one, so no two nodes share a rank.
        rank = F.xxhash64(F.lit(turn), "id")
        if turn == 0:
            rank = F.when(F.col("id") == busiest["id"], F.lit(-(1 << 63))).otherwise(rank)
        colours = least_upstream(links, live.select("id", rank.alias("value")), steps)
        of_src, of_dst = (colours.select(F.col("id").alias(end), F.col("value").alias("_" + end)) for end in ("src", "dst"))
        links = steps.save(links.join(of_src, "src").join(of_dst, "dst").where("_src = _dst").select("src", "dst"))
        owners = colours.select("id", F.when(F.col("value") == rank, 1).alias("value"))
        strong = least_upstream(turned(links), owners, steps).where("value = 1").select("id")
        sets = strong.join(colours, "id").join(live, "id")
        top = (sets.groupBy("value").agg(F.sum("size").alias("size"), F.min("first").alias("first"))
               .orderBy(F.desc("size"), "first").first())
        if (-top["size"], top["first"]) < (-best["size"], best["first"]):
            best, members = top, sets.where(F.col("value") == top["value"]).select("id")
        gone = strong.select(F.col("id").alias("src"))
        links = steps.save(links.join(gone, "src", "left_anti").join(gone.withColumnRenamed("src", "dst"), "dst", "left_anti"))
        turn += 1


def bow_tie(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``(id, part)``: ``core`` for the largest set of nodes that all reach one another, ``in`` for others that
    reach it, ``out`` for others that it reaches, else ``other``.

    ``nodes(id, label)``; among equally large sets, the one with the smallest label is
    the core. An empty graph gives no rows; a graph without cycles has a core of one node.
    """
    steps = Steps(nodes.sparkSession, "reachability")
    mutual = links.groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).count().where("count = 2")
    groups = linked_groups(mutual.select(F.col("a").alias("src"), F.col("b").alias("dst")), steps)
    member = steps.save(nodes.join(groups, "id", "left").select("id", F.coalesce("root", "id").alias("root"), "label"))
    merged = steps.save(member.groupBy(F.col("root").alias("id")).agg(F.count(F.lit(1)).alias("size"), F.min("label").alias("first")))
    for end in ("src", "dst"):
        links = links.join(groups.withColumnRenamed("id", end), end, "left").withColumn(end, F.coalesce("root", end)).drop("root")
    links = steps.save(links.where("src != dst").select("src", "dst").distinct())
    back = turned(chain_shortcuts(turned(links), steps))
    links = steps.save(links.union(chain_shortcuts(links, steps)).union(back).distinct())

    core = steps.save(largest_strong_set(merged, links, steps))
    start = merged.select("id").join(core.withColumn("value", F.lit(1)), "id", "left")
    reached = least_upstream(links, start, steps).withColumnRenamed("value", "reached")
    reaching = least_upstream(turned(links), start, steps).withColumnRenamed("value", "reaching")
    part = (F.when(F.col("reached").isNotNull() & F.col("reaching").isNotNull(), "core")
            .when(F.col("reaching").isNotNull(), "in").when(F.col("reached").isNotNull(), "out").otherwise("other"))
    parts = reached.join(reaching, "id").select(F.col("id").alias("root"), part.alias("part"))
    return member.join(parts, "root").select("id", "part")
