"""Groups of near copies whose members are not all close to the smallest one."""

from pyspark.sql import functions as F

from ripple.llm.components import link_groups
from ripple.llm.storage import Workspace


def test_a_large_loose_group_is_joined_without_all_its_pairs(spark):
    """Each of 2000 numbers is close to 200 others at most, so the group has about 195,000 linked pairs."""
    compared = []

    def count(pairs):
        compared.append(pairs.count())
        return pairs

    found = link_groups(
        spark.range(2000).withColumn("key", F.lit(1)), Workspace(spark, "test"),
        close=lambda a, b: F.abs(a["id"] - b["id"]) <= 100, verify=count)
    assert {r.node: r.parent for r in found.collect()} == {i: 0 for i in range(1, 2000)}
    assert sum(compared) < 20_000, compared
