"""The bow tie of small graphs, against a search from every node."""

import random

import pytest

from ripple.operators.reachability import Steps, least_upstream


def expected_parts(links):
    after = {}
    for a, b in links:
        after.setdefault(a, set()).add(b)
        after.setdefault(b, set())
    reach = {}
    for start in after:
        seen, todo = {start}, [start]
        while todo:
            new = after[todo.pop()] - seen
            seen |= new
            todo += new
        reach[start] = seen
    sets = {frozenset(b for b in reach[a] if a in reach[b]) for a in after}
    core = min(sets, key=lambda s: (-len(s), min(s)), default=frozenset())
    some = next(iter(core), None)
    return {n: "core" if n in core else "in" if some in reach[n] else "out" if n in reach[some] else "other" for n in after}


def path(nodes):
    return list(zip(nodes, nodes[1:]))


def ring(nodes):
    return path(nodes + nodes[:1])


def named(letter, n):
    return [f"{letter}{i}" for i in range(n)]


def scattered(seed, nodes, links):
    pick = random.Random(seed)
    return [(str(pick.randrange(nodes)), str(pick.randrange(nodes))) for _ in range(links)]


GRAPHS = {
    "sparse": scattered(1, 60, 70),
    "equal rings, the smallest page wins": ring(["b", "z", "y"]) + ring(["c", "a", "x"]) + ring(["d", "e"]) + [("y", "c")],
    "long chains around a small ring": path(named("i", 150) + ["r0"]) + ring(named("r", 4)) + path(["r2"] + named("o", 150)),
    "one long ring": ring(named("r", 130)) + [("r5", "o"), ("i", "r9"), ("i", "t")],
    "pages with next and previous links": path(named("p", 120)) + path(named("p", 120)[::-1]) + ring(named("r", 50)),
    "no cycle": path(["c", "b", "a", "d"]) + [("a", "a")],
}


def test_least_value_upstream_with_split_hubs(spark):
    """Node 0 links to 50 others, the last of which leads on; nothing reaches node 60."""
    links = spark.createDataFrame([(0, i) for i in range(1, 51)] + [(50, 51), (60, 51)], "src long, dst long")
    values = spark.createDataFrame([(i, {0: 5, 7: 3, 20: 9}.get(i)) for i in range(52)] + [(60, None)], "id long, value long")
    for most in (4, 1_000_000):
        found = {r.id: r.value for r in least_upstream(links, values, Steps(spark, "test"), most).collect()}
        assert found == {i: 5 for i in range(52)} | {7: 3, 60: None}
