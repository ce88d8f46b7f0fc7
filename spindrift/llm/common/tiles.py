"""Comparing the members of a group with each other, however large the group.

A group is dealt into parts of bounded load. A tile is a pair of parts, or one part with itself,
and is all that a task ever holds.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from spindrift.storage.scratch import Workspace


def assign_partitions(
    work: Workspace, members: DataFrame, load: Column, searching: Column | bool = True
) -> DataFrame:
    """Give each member (group, node) its part, and the number of parts that it has to meet.

    load is the share of a part that a member fills. Members that are not searching are found by
    the others, but never meet each other. Groups with nothing to compare are left out.
    """
    members = members.withColumns(
        {"load": F.least(load, F.lit(1)), "searching": F.lit(searching)}
    )
    sizes = members.groupBy("group").agg(
        F.count("*").alias("members"),
        F.expr("ceil(sum(if(searching, load, 0))) AS searching_parts"),
        F.expr("ceil(sum(if(searching, 0, load))) AS other_parts"),
    )
    sizes = work.stage(
        sizes.filter("members > 1 AND searching_parts > 0").drop("members")
    )
    draw = F.xxhash64("node", "group")
    first = F.col("searching_parts")
    others = F.col("other_parts")
    searching = F.col("searching")
    placed = {
        "part": F.when(searching, F.pmod(draw, first)).otherwise(
            first + F.pmod(draw, others)
        ),
        "parts_to_meet": F.when(searching, first + others).otherwise(first),
    }
    dealt = members.join(sizes, "group").withColumns(placed)
    return dealt.drop("load", "searching", "searching_parts", "other_parts")


def group_by_tile(dealt: DataFrame) -> GroupedData:
    """The members by tile: by group, low_part and high_part."""
    met = dealt.withColumn(
        "met", F.explode(F.sequence(F.lit(0), F.col("parts_to_meet") - 1))
    )
    pair = {"low_part": F.least("part", "met"), "high_part": F.greatest("part", "met")}
    # Rows that are partitioned by group would count as grouped by tile, and stay in one task.
    spread = (
        met.withColumns(pair).drop("met", "parts_to_meet").repartition("group", *pair)
    )
    return spread.groupBy("group", *pair)


def explode_memberships(nodes: DataFrame) -> DataFrame:
    """One row for each of a node's groups, with its earlier_groups: those of a smaller number.

    Two nodes may share several groups. They are compared only in the first, which is the one
    where their earlier groups have nothing in common, so that no link is counted twice.
    """
    members = nodes.withColumn("group", F.explode("groups"))
    earlier = F.filter("groups", lambda other: other < F.col("group"))
    return members.withColumn("earlier_groups", earlier).drop("groups")
