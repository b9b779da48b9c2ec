"""Connected components and group linking for near-duplicate detection, as DataFrame joins."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ripple.llm.storage import Workspace


def _is_settled(links: DataFrame) -> bool:
    """Whether every node has one parent that has none itself."""
    ends = links.select(F.explode(F.array(F.struct(F.col("node").alias("id"), F.lit(1).alias("child")), F.struct(F.col("parent").alias("id"), F.lit(0).alias("child")))).alias("end"))
    roles = ends.groupBy("end.id").agg(F.sum("end.child").alias("parents"), F.min("end.child").alias("lowest"))
    return roles.where((F.col("parents") > 1) | ((F.col("parents") == 1) & (F.col("lowest") == 0))).isEmpty()


def connected_components(edges: DataFrame, work: Workspace, name: str) -> DataFrame:
    """``(node, parent)`` for every node of ``edges(a, b)`` but the smallest of each component, its parent.

    Alternates two steps until every node hangs on such a parent: every node hands its
    larger neighbours, then its smaller ones, to the smallest node it knows. Links never
    leave the cluster. The minima are saved before they are joined back, so that
    adaptive execution can split the links of a node with very many neighbours.
    """
    a, b = F.col("a"), F.col("b")
    links = work.save(
        edges.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("parent")).distinct(),
        f"{name}-0")
    step = 0
    while not _is_settled(links):
        step += 1
        both = links.union(links.select("parent", "node"))
        least = work.save(both.groupBy("node").agg(F.min(F.least("node", "parent")).alias("least")), f"{name}-{step}-least")
        links = work.save(
            both.where(F.col("parent") > F.col("node")).join(least, "node")
            .select(F.col("parent").alias("node"), F.col("least").alias("parent")).distinct(), f"{name}-{step}-large")
        least = work.save(links.groupBy("node").agg(F.min("parent").alias("least")), f"{name}-{step}-parents")
        lower = links.join(least, "node").where(F.col("parent") != F.col("least")).select(F.col("parent").alias("node"), F.col("least").alias("parent"))
        links = work.save(least.select("node", F.col("least").alias("parent")).union(lower).distinct(), f"{name}-{step}")
    return links


def link_groups(
    members: DataFrame,
    work: Workspace,
    close: Callable[[DataFrame, DataFrame], Column] | None = None,
    describe: Callable[[DataFrame], DataFrame] = lambda frame: frame,
    verify: Callable[[DataFrame], DataFrame] = lambda pairs: pairs,
    pivots: int = 8,
) -> DataFrame:
    """Components of ``members(key, id)`` under links between members of one key: ``(node, parent)``.

    ``describe`` adds columns to members, ``close`` compares them inside the join,
    and ``verify`` keeps the linked ones of the distinct pairs ``(a, b)`` that remain,
    with all their columns.

    Each key's members are first compared with its smallest member only. Groups
    that this joins into one component are done, however large. In the others, about
    ``pivots`` of the members outside that component, or all if they are no more, are
    compared with every member of another component. Where members outside were left
    over, this goes on with eight times as many. So no link within a key is lost, and a
    group of thousands of near copies, which a few pivots join, never turns into all its
    pairs. Every turn links the components found so far.
    """
    def compared(left: DataFrame, right: DataFrame, also: Column, ends: tuple[str, str] = ("id", "id")) -> DataFrame:
        match = (left["key"] == right["key"]) & also
        pairs = left.join(right, match if close is None else match & close(left, right))
        a, b = left["id"], right["id"]
        swap = lambda x, y: F.when(a < b, x).otherwise(y)
        x, y = left[ends[0]], right[ends[1]]
        linked = verify(pairs.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"), swap(x, y).alias("of_a"), swap(y, x).alias("of_b")).distinct())
        return linked.select(F.col("of_a").alias("a"), F.col("of_b").alias("b"))

    # Almost every member has a key of its own, so they are shuffled once and most end there.
    of_key = Window.partitionBy("key")
    ends = members.where(F.col("key").isNotNull()).withColumns({"first": F.min("id").over(of_key), "last": F.max("id").over(of_key)})
    shared = work.save(describe(ends.where(F.col("first") != F.col("last")).drop("last")), "members")
    head = shared.where(F.col("id") == F.col("first"))
    rest = shared.where(F.col("id") != F.col("first")).select(*(F.col(c).alias(c) for c in shared.columns))
    found = connected_components(compared(head, rest, F.lit(True)), work, "linked-1")
    members_left, turn = shared, 0
    while True:
        turn += 1
        placed = work.save(
            members_left.join(found.withColumnRenamed("node", "id"), "id", "left")
            .withColumn("component", F.coalesce("parent", "id")).drop("parent"), f"placed-{turn}")
        is_first = F.col("id") == F.col("first")
        main = placed.groupBy("key").agg(F.max(F.when(is_first, F.col("component"))).alias("main"), F.count("*").alias("n"))
        apart = work.save(placed.join(main, "key").where(F.col("component") != F.col("main")).drop("main"), f"apart-{turn}")
        outside = apart.agg(F.sum("n")).first()[0]
        if not outside:
            return found
        open_keys = work.save(apart.groupBy("key").agg(F.count("*").alias("outside")), f"open-{turn}")
        others = placed.join(open_keys.select("key"), "key", "left_semi")
        crowded = open_keys.where(F.col("outside") > pivots).select("key")
        last = outside <= shared.count() or crowded.isEmpty()
        if not last:
            apart = apart.join(open_keys, "key").where(F.pmod(F.xxhash64("id"), "outside") < pivots)
        more = compared(apart, others, apart["component"] != others["component"], ("component", "component"))
        joined = connected_components(more, work, f"linked-{turn + 1}")
        moved = joined.select(F.col("node").alias("parent"), F.col("parent").alias("new"))
        found = work.save(
            found.join(moved, "parent", "left").select("node", F.coalesce("new", "parent").alias("parent")).union(joined), f"found-{turn}")
        if last:
            return found
        members_left, pivots = shared.join(crowded, "key", "left_semi"), 8 * pivots


def unsigned_hex(value: Column) -> Column:
    """A 64-bit value as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))
