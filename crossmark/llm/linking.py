"""Groups of linked items from an inverted index, without forming all pairs of a group.

The index has one list per key. Items that share a key may be linked, and a
check decides. Within a group of near copies all pairs would be links, so lists
are worked off in two steps:

1. Each item is checked against the head of its lists only. This links a group
   of near copies by one pair per item.
2. An item now has the answers of its head: the members of the head's group need
   no check any more. Left are pairs of one list whose groups still differ. A
   list is cut into blocks by size, and an item's size and position say which
   blocks can hold a partner; the others are skipped.

Every link between two items is thus either checked or already implied, and the
groups are exactly the connected components of all links.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crossmark.llm.storage import Workspace

_BLOCK_STEP = np.log(1.25)
_FILTER_BITS = 25


def connected_components(work: Workspace, links: DataFrame) -> DataFrame:
    """``id, component`` for every item of the links ``(a, b)``; the component is its smallest id.

    Edges are turned towards the smallest neighbour until every item points
    straight at its component's smallest id, which takes a number of rounds that
    grows with the logarithm of the longest chain.
    """

    def summary(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    edges = work.store(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    before = summary(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        turned = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        turned = work.store(turned)
        low = turned.groupBy("u").agg(F.min("v").alias("low"))
        ends = F.explode(F.array(F.struct(F.col("u"), F.col("low").alias("v")), F.struct(F.col("v").alias("u"), F.col("low").alias("v"))))
        pulled = turned.join(low, "u").select(ends.alias("e")).select("e.u", "e.v").where("u <> v").distinct()
        pulled = work.store(pulled)
        work.drop(edges, turned)
        edges, last, before = pulled, before, summary(pulled)
        if last == before:
            break
    roots = edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(roots)


def _block(size: Column) -> Column:
    return F.floor(F.log(F.greatest(size, F.lit(1.0))) / F.lit(float(_BLOCK_STEP))).cast("int")


def _can_reach(percent: int, a: str, b: str) -> Column:
    """Whether what follows the shared key in both sets can still make up ``percent`` similarity."""
    rest = F.least(F.col(f"{a}.size") - F.col(f"{a}.pos"), F.col(f"{b}.size") - F.col(f"{b}.pos"))
    return rest * (100 + percent) >= percent * (F.col(f"{a}.size") + F.col(f"{b}.size"))


def linked_groups(
    work: Workspace,
    index: DataFrame,
    percent: int,
    check: Callable[[DataFrame], DataFrame],
    may_link: Callable[[Column, Column], Column] | None = None,
    shares: int = 1,
) -> DataFrame:
    """``id, component`` for every item that has a link.

    ``index`` has ``key, id, size, pos``: the item's size, and how much of it lies
    before the key. Two items can be linked only if they share a key from which on
    ``percent`` similarity can be reached. ``check`` takes candidate pairs
    ``(a, b)`` and returns those that are links. ``may_link`` is a cheap test of two
    values of an additional column ``sketch``; pairs that fail it never reach ``check``.
    The lists are made and worked off in ``shares``, one after another: only one share is
    shuffled at a time. ``index`` is read once per share.
    """
    ordered = Window.partitionBy("key").orderBy("pos", "id")
    item = F.struct("id", "size", "pos", *(["sketch"] if may_link else []))

    def possible(one: str, other: str) -> Column:
        reach = _can_reach(percent, one, other)
        return reach & may_link(F.col(f"{one}.sketch"), F.col(f"{other}.sketch")) if may_link else reach

    is_head = F.col("head.id") == F.col("item.id")
    # a list of two has one pair, so it is done with once that pair has been checked
    done = F.when(is_head, F.col("second").isNull()).otherwise((F.col("before") == F.col("head.id")) & F.col("after").isNull())

    def listed(share: DataFrame) -> DataFrame:
        return work.store(
            share.withColumns(
                {
                    "head": F.first(item).over(ordered.rowsBetween(Window.unboundedPreceding, 0)),
                    "before": F.lag("id").over(ordered),
                    "after": F.lead("id").over(ordered),
                    "second": F.lead("id", 2).over(ordered),
                    "item": item,
                }
            )
            .where(F.col("before").isNull() | (F.col("before") != F.col("id")))  # copies of a set fill one place
            .where(~is_head | (F.col("after") != F.col("id")))
            .select("key", "item", F.col("head.id").alias("head_id"), (~is_head & possible("item", "head")).alias("try"), done.alias("done"))
            .where("try OR NOT done")
        )

    share_of_key = F.pmod(F.xxhash64("key"), F.lit(shares))
    lists = [listed(index.where(share_of_key == i) if shares > 1 else index) for i in range(shares)]
    to_head = reduce(DataFrame.unionByName, lists).where("try")
    tried = to_head.select(F.least("item.id", "head_id").alias("a"), F.greatest("item.id", "head_id").alias("b")).distinct()
    links = work.store(check(tried))
    groups = connected_components(work, links)

    of_item = groups.select(F.col("id").alias("item_id"), F.col("component").alias("item_group"))
    of_head = groups.select(F.col("id").alias("head_id"), F.col("component").alias("head_group"))

    def pairs_apart(share: DataFrame) -> DataFrame:
        """Possible pairs of one list whose groups differ."""
        grouped = (
            share.where("NOT done")
            .join(of_item, F.col("item.id") == F.col("item_id"), "left")
            .join(of_head, "head_id", "left")
            .select(
                "key",
                "item",
                "head_id",
                F.coalesce("item_group", "item.id").alias("group"),
                F.coalesce("head_group", "head_id").alias("head_group"),
            )
        )
        grouped = work.store(grouped)
        work.drop(share)
        apart = grouped.where("group <> head_group")
        size, pos = F.col("item.size").cast("double"), F.col("item.pos")
        least = size * (percent / 100 - 1e-9)
        most = (size - pos) * ((100 + percent) / percent + 1e-9) - size
        asking = apart.select(
            "key", F.col("item").alias("one"), F.col("group").alias("one_group"), "head_id",
            F.explode(F.when(most >= least, F.sequence(_block(least), F.greatest(_block(most), _block(least))))).alias("block"),
        )
        blocks = grouped.select(
            "key", F.col("item").alias("other"), F.col("group").alias("other_group"),
            (F.col("group") != F.col("head_group")).alias("other_asks"), _block(F.col("item.size")).alias("block"),
        )
        pairs = work.store(
            asking.join(blocks, ["key", "block"])
            .where(F.col("one_group") != F.col("other_group"))
            .where(~F.col("other_asks") | (F.col("one.id") < F.col("other.id")))  # two that ask meet twice
            .where(F.col("other.id") != F.col("head_id"))
            .where(possible("one", "other"))
            .select(F.least("one.id", "other.id").alias("a"), F.greatest("one.id", "other.id").alias("b"))
            .distinct()
        )
        work.drop(grouped)
        return pairs

    pairs = [pairs_apart(share) for share in lists]
    more = work.store(check(reduce(DataFrame.unionByName, pairs).distinct()))
    work.drop(*pairs)
    if more.isEmpty():
        return groups
    return connected_components(work, links.unionByName(more))


class IdFilter:
    """A bitmap of fixed size (4 MB) over evenly spread values: none is missed, a few others pass.

    It lets a scan leave out most rows that a later join would drop. With very
    many ids more others pass, and the join alone decides.
    """

    def __init__(self, spread: DataFrame):
        """``spread``: one column of 64-bit values that are spread evenly, such as hashes."""
        value = spread.columns[0]
        words = spread.groupBy(F.expr(f"cast(shiftright({value} & {(1 << _FILTER_BITS) - 1}L, 6) as int)").alias("word")).agg(
            F.expr(f"bit_or(shiftleft(1L, cast({value} & 63L as int)))").alias("bits")
        )
        found = words.toArrow()
        self.words = np.zeros(1 << (_FILTER_BITS - 6), np.uint64)
        self.words[found.column("word").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)

    def passes(self, values: np.ndarray) -> np.ndarray:
        values = values.view(np.uint64)
        word = (values & np.uint64((1 << _FILTER_BITS) - 1)) >> np.uint64(6)
        return (self.words[word.astype(np.int64)] >> (values & np.uint64(63))) & np.uint64(1) == 1


def with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` with the texts ``(id, text)`` of both as ``text_a`` and ``text_b``."""
    for side in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("id").alias(side), F.col("text").alias(f"text_{side}")), side)
    return pairs
