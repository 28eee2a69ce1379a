"""Group members with overlapping item sets without materializing the linked pairs.

Members are numbered so that identical sets are adjacent, then split into blocks of 64. Each item has a
bitmap of its members per block, so a few bitwise operations compare one set with an entire block. Identical
sets are deduplicated, and a set is compared only with blocks that contain one of its rarer items. The worst
case, n distinct sets drawn from the same few items, costs n * n / 64 words per item, partitioned by item and block.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    bit_count,
    bit_or,
    col,
    collect_list,
    count,
    explode,
    getbit,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    zeroifnull,
)

from tracewright.functions.bits import WORD_BITS, highest_set_bit, bit_mask
from tracewright.functions.time import period_index
from tracewright.operators.frames import make_struct, union_by_name
from tracewright.operators.graphs import connected_components
from tracewright.operators.groups import groups_of, measure_join_groups
from tracewright.sources.scratch import materialize


def overlap_groups(memberships: DataFrame, min_common: int) -> DataFrame:
    """Group members that share at least `min_common` items, given (member, item) rows.

    Returns (member, group_id, group_size, n_links) for each member with at least one link. Each group
    is a connected component, identified by its smallest member. A member's distinct items are
    collected into one array, so they must come from a bounded domain, such as minutes.
    """
    if min_common < 1:
        raise ValueError("members must have at least one item in common")
    members = materialize(
        _build_item_sets(memberships).filter(size("items") >= min_common)
    )
    members = materialize(
        members.orderBy("items", "member").withColumn(
            "number", monotonically_increasing_id()
        )
    )
    item_sets = materialize(
        members.groupBy("items").agg(F.min("number").alias("first"))
    )
    overlaps = materialize(_build_overlap_bitmaps(item_sets, members, min_common))

    # Every set matches its own members, so subtract 1 to exclude the self-link.
    degrees = overlaps.groupBy("first").agg(
        (F.sum(bit_count("linked")) - 1).alias("n_links")
    )
    components = connected_components(_spanning_edges(overlaps)).toDF(
        "first", "component"
    )
    linked_sets = item_sets.join(degrees.filter(col("n_links") > 0), "first").join(
        components, "first"
    )
    assignments = materialize(
        groups_of(members, "items")
        .lookup(members, linked_sets)
        .select("member", "component", "n_links")
    )
    groups = assignments.groupBy("component").agg(
        F.min("member").alias("group_id"), count("*").alias("group_size")
    )
    return (
        groups_of(assignments, "component")
        .lookup(assignments, groups)
        .select("member", "group_id", "group_size", "n_links")
    )


def _build_item_sets(memberships: DataFrame) -> DataFrame:
    """Return (member, items) with only the items shared with another member, most frequent first."""
    item_groups = groups_of(memberships, "item")
    deduplicated = item_groups.gather(memberships).distinct()
    shared_items = deduplicated.groupBy("item").count().filter(col("count") > 1)
    ranked_items = sort_array(
        collect_list(make_struct(rank=-col("count"), item=col("item")))
    )
    return (
        item_groups.lookup(deduplicated, shared_items)
        .groupBy("member")
        .agg(ranked_items["item"].alias("items"))
    )


def _build_overlap_bitmaps(
    item_sets: DataFrame, members: DataFrame, min_common: int
) -> DataFrame:
    """Return (first, block, linked), with a bitmap of the block's members that share enough items with the set.

    Uses prefix filtering: a set's `min_common` - 1 most frequent items cannot form a link on their own,
    so candidate blocks are found through its other items and only then checked for the frequent ones.
    """
    member_index = col("number")
    bitmaps = materialize(
        members.select(member_index, explode("items").alias("item"))
        .groupBy("item", period_index(member_index, WORD_BITS).alias("block"))
        .agg(bit_or(bit_mask(member_index)).alias("bits"))
    )
    rare_item = explode(F.slice("items", lit(min_common), size("items"))).alias("item")
    probes = item_sets.select(
        "first", F.slice("items", 1, min_common - 1).alias("popular"), rare_item
    )
    candidates = measure_join_groups(probes, bitmaps, "item").lookup(probes, bitmaps)
    candidates = candidates.groupBy("first", "block", "popular").agg(
        collect_list("bits").alias("bitmaps")
    )
    for i in range(min_common - 1):
        candidates = candidates.withColumn("item", col("popular")[i]).join(
            bitmaps, ["item", "block"], "left"
        )
        candidates = candidates.withColumn(
            "bitmaps", array_append("bitmaps", zeroifnull("bits"))
        ).drop("bits")
    return candidates.select(
        "first", "block", _bits_set_in_at_least(min_common).alias("linked")
    ).filter(col("linked") != 0)


def _bits_set_in_at_least(min_count: int) -> Column:
    """Return the bits set in at least `min_count` bitmaps. Accumulator word i holds the bits seen more than i times."""

    def merge_bitmap(acc: Column, bits: Column) -> Column:
        carries = [bits, *(acc[i].bitwiseAND(bits) for i in range(min_count - 1))]
        return array(*(acc[i].bitwiseOR(carries[i]) for i in range(min_count)))

    return aggregate(
        "bitmaps", array_repeat(lit(0).cast("long"), min_count), merge_bitmap
    )[min_count - 1]


def _spanning_edges(overlaps: DataFrame) -> DataFrame:
    """Build edges from each set to one hub member per bitmap, and from each hub to all members of its bitmaps."""
    block_start = col("block") * WORD_BITS
    hubs = overlaps.withColumn("hub", block_start + highest_set_bit("linked"))
    spokes = hubs.groupBy("block", "hub").agg(bit_or("linked").alias("linked"))
    spokes = spokes.withColumn("bit", explode(sequence(lit(0), lit(WORD_BITS - 1))))
    spokes = spokes.filter(getbit("linked", "bit") == 1).select(
        (block_start + col("bit")).alias("first"), "hub"
    )
    return union_by_name(hubs.select("first", "hub"), spokes).toDF("a", "b")
