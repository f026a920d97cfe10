"""Links between similar sets, and their connected components.

Sets that agree on a band of their sketch share a bucket, and every member is compared with the
bucket's lead. That joins most near copies into components. Two members can only be linked beyond
that if one of them is not linked to the lead. What both have in common then lies outside the lead's
set, or both are smaller than it: their sizes and what they share with the lead bound what they can
share with each other. So members are paired by the items that the lead lacks, and by size where no
such item is needed. Items that a single member has are left out first. Thousands of copies of one text thus cost about one comparison each, and no
link within a bucket is missed.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from gemfin.llm.bitfilter import build_filter, build_repeat_filter, passes
from gemfin.llm.textcodes import mixed
from gemfin.session import ensure_checkpoint_dir

#: So many items before a common one are looked at to tell whether two sets have met already.
LOOK_BACK = 8
FILE_EDGES = 50_000


def minima(hashes: np.ndarray, sizes: np.ndarray, n: int) -> np.ndarray:
    """``n`` independent minimum hashes of each set; ``hashes`` holds the sets one after another."""
    out = np.full((len(sizes), n), np.iinfo(np.uint64).max)
    filled = np.flatnonzero(sizes)
    if len(filled):
        begins = (np.cumsum(sizes) - sizes)[filled]
        factors = mixed(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
        for k, factor in enumerate(factors):
            out[filled, k] = np.minimum.reduceat(hashes * factor, begins)
    return out


def bands(values: np.ndarray, rows: int) -> np.ndarray:
    """A hash for every ``rows`` consecutive columns, different from band to band."""
    n = values.shape[1] // rows
    out = np.arange(n, dtype=np.uint64) * np.ones((len(values), 1), np.uint64)
    for k in range(rows):
        out = mixed(out * np.uint64(0xFF51AFD7ED558CCD) + values[:, k : n * rows : rows].astype(np.uint64))
    return out.view(np.int64)


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id that can be reached, for every id in ``links`` (a, b).

    Neighbours are attached to their smallest common neighbour, alternately for larger and smaller
    ones, until nothing changes. Each step is checkpointed.
    """
    ensure_checkpoint_dir(links.sparkSession)
    # From here on a row says that ``a`` hangs below the smaller ``b``.
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    mark = None
    while mark != (mark := tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())) and mark[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy(F.col("a").alias("centre")).agg(F.least(F.min("b"), F.col("centre")).alias("least"))
        larger = both.join(least, F.col("a") == F.col("centre")).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.distinct()
        lowest = larger.groupBy(F.col("a").alias("centre")).agg(F.min("b").alias("least"))
        smaller = larger.join(lowest, F.col("a") == F.col("centre")).where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        # Edges never grow in number, and few of them need few files.
        edges = smaller.union(lowest.select("centre", "least")).distinct().coalesce(1 + mark[0] // FILE_EDGES).checkpoint()
    roots = edges.select("b").distinct()
    return edges.union(roots.select("b", "b")).toDF("id", "component")


def bucket_members(sketches: DataFrame) -> DataFrame:
    """``bucket`` and ``id`` of all members of shared buckets, from the ``id`` and ``bands`` of each set.

    Most buckets have one member. They are left out before any members are gathered.
    """
    each = sketches.select("id", F.explode("bands").alias("bucket"))
    shared = each.groupBy("bucket").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("bucket").checkpoint()
    wanted = build_filter(shared, "bucket")

    @F.pandas_udf("array<long>")
    def in_company(bands: pd.Series) -> pd.Series:
        return pd.Series([b[passes(wanted, b.view(np.uint64))] for b in bands], dtype=object)

    return sketches.select("id", F.explode(in_company("bands")).alias("bucket")).distinct().join(shared, "bucket").checkpoint()


def star_pairs(members: DataFrame) -> DataFrame:
    """Pairs (a, b) of a bucket's lead and each other member.

    The lead is the member with the most company over all its buckets: among edited copies that is
    the text they all stem from, which is more similar to each than they are to one another.
    """
    company = members.join(members.groupBy("bucket").agg(F.count("*").alias("n")), "bucket").groupBy("id").agg(F.sum("n").alias("company"))
    leads = members.join(company, "id").groupBy("bucket").agg(F.max(F.struct("company", "id")).id.alias("lead"))
    return members.join(leads, "bucket").where("id <> lead").select(F.col("lead").alias("a"), F.col("id").alias("b")).distinct()


def compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) with both sizes, the number of common items and the items of b that a lacks."""
    both = pairs.join(sets.toDF("a", "items_a"), "a").join(sets.toDF("b", "items_b"), "b")
    both = both.withColumn("outside", F.array_except("items_b", "items_a"))
    return both.select(
        "a", "b", F.size("items_a").alias("size_a"), F.size("items_b").alias("size_b"), (F.size("items_b") - F.size("outside")).alias("common"), "outside"
    ).checkpoint()


def missed_pairs(tested: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that may be linked though no comparison with a common lead has joined them.

    ``tested`` comes from ``compared``, with the leads as a; ``groups`` maps ids to components so far.
    """
    enough = F.lit(percent / (100 + percent) - 1e-12)  # of both sizes together, to be common to two linked sets
    group = groups.select("id", "component")
    near = (
        tested.join(group.toDF("b", "own"), "b", "left")
        .join(group.toDF("a", "leads"), "a", "left")
        .select(
            F.col("a").alias("lead"), F.col("b").alias("id"), F.col("size_b").alias("size"), "common", "outside",
            F.coalesce("own", "b").alias("component"), (F.coalesce("own", "b") != F.coalesce("leads", "a")).alias("apart"),
        )
    )
    leads = near.groupBy("lead").agg(F.count("*").alias("n"), F.max("apart").alias("any"), F.min("size").alias("smallest"))
    near = near.join(leads.where("n > 1 and any").select("lead", "smallest"), "lead").checkpoint()

    bare = near.drop("outside", "smallest")
    # Two linked sets have ``enough`` of both sizes in common, and at most ``common`` of it lies in the lead.
    partner = F.greatest(F.col("size") * percent / 100, F.col("smallest"))
    needed = F.greatest(F.ceil(enough * (F.col("size") + partner) - F.col("common")), F.lit(1))

    @F.pandas_udf("array<long>")
    def with_lead(lead: pd.Series, items: pd.Series) -> pd.Series:
        """Items as they differ from lead to lead, in one order for all sets."""
        return pd.Series([np.sort(mixed(i.view(np.uint64) ^ mixed(np.array([x]).view(np.uint64)))).view(np.int64) for x, i in zip(lead, items)], dtype=object)

    keyed = near.select(*bare.columns, needed.alias("needed"), with_lead("lead", "outside").alias("items")).checkpoint()
    repeated = build_repeat_filter(keyed, "items")

    @F.pandas_udf("struct<items:array<long>, n:long>")
    def first_shared(items: pd.Series, needed: pd.Series) -> pd.DataFrame:
        """Of the ``n`` items that others have too, so many that a pair with ``needed`` common ones meets within them."""
        shared = [i[passes(repeated, i.view(np.uint64))] for i in items]
        return pd.DataFrame({"items": [i[: max(len(i) - k + 1, 0)] for i, k in zip(shared, needed)], "n": [len(i) for i in shared]})

    placed = keyed.withColumn("shared", first_shared("items", "needed")).select(*bare.columns, "shared", F.posexplode("shared.items").alias("place", "item"))
    items = placed.select(
        *bare.columns, "item", (F.col("shared.n") - F.col("place")).alias("left"),
        F.slice("shared.items", F.greatest(F.col("place") - LOOK_BACK + 1, F.lit(1)), F.least(F.col("place"), F.lit(LOOK_BACK))).alias("passed"),
    ).checkpoint()
    across = items.groupBy("lead", "item").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    meeting = items.join(across.select("lead", "item"), ["lead", "item"])
    x, y = meeting.where("apart").alias("x"), meeting.alias("y")
    # A pair meets at its first common item, so all that they share is still left there, and none has been passed.
    both = F.ceil(enough * (F.col("x.size") + F.col("y.size")) - F.least("x.common", "y.common"))
    by_item = x.join(
        y,
        (F.col("x.lead") == F.col("y.lead")) & (F.col("x.item") == F.col("y.item"))
        & (F.col("x.component") != F.col("y.component")) & (~F.col("y.apart") | (F.col("x.id") < F.col("y.id")))
        & (F.least("x.size", "y.size") * 100 >= F.greatest("x.size", "y.size") * percent)
        & (F.least("x.left", "y.left") >= both) & ~F.arrays_overlap("x.passed", "y.passed"),
    ).select("x.id", F.col("y.id").alias("other_id"))

    # Without a shared item the other set has between percent / 100 of this size and what ``common`` allows.
    def step(size):
        return F.floor(F.log(size) / F.log(F.lit(1.05))).cast("int")

    most = F.col("common") / enough - F.col("size")
    possible = bare.where(F.col("apart") & (most >= F.col("size") * percent / 100))
    wanted = possible.withColumn("step", F.explode(F.sequence(step(F.col("size") * percent / 100), step(most))))
    placed = bare.select("lead", step(F.col("size")).alias("step"), *(F.col(c).alias(f"other_{c}") for c in ("id", "size", "common", "component")))
    by_size = wanted.join(placed, ["lead", "step"]).where(
        (F.col("component") != F.col("other_component")) & (F.least("common", "other_common") >= enough * (F.col("size") + F.col("other_size")))
    )
    pairs = by_item.union(by_size.select("id", "other_id"))
    return pairs.select(F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b")).distinct()


def linked_components(
    sketches: DataFrame, sets_of: Callable[[DataFrame], DataFrame], percent: int, likely: Callable[[DataFrame], DataFrame] = lambda pairs: pairs
) -> DataFrame:
    """Components of all sets that share a bucket and at least ``percent`` percent of their union, as ``id`` and ``component``.

    ``sketches`` holds the ``id`` and ``bands`` of each set, once or repeatedly, and is read twice. ``sets_of`` gives the
    full sets (id, items) of some ids, and ``likely`` may drop pairs (a, b) that cannot be similar.
    """
    ensure_checkpoint_dir(sketches.sparkSession)
    members = bucket_members(sketches)
    # Only members of shared buckets are ever compared. Their sets are made once, for all comparisons.
    sets = sets_of(members.select("id").distinct()).checkpoint()
    linked = 100 * F.col("common") >= percent * (F.col("size_a") + F.col("size_b") - F.col("common"))
    tested = compared(star_pairs(members), sets)
    first = components(tested.where(linked).select("a", "b"))
    more = compared(likely(missed_pairs(tested, first, percent)), sets).where(linked)
    return components(first.select(F.col("component").alias("a"), F.col("id").alias("b")).union(more.select("a", "b")))
