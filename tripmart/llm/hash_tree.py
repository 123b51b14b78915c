"""Place rows in shards by weighted hash draws down a tree of regions, racks and shards.

At each node every child draws a hash of the row's key and the child's name,
divided by the child's weight; the smallest draw wins.  A child's draw does not
depend on its siblings, so a change of weights moves rows only into or out of
the subtrees whose weights changed.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.common import read_table, running_total, stored

ROWS_PER_BLOCK = 200_000


class Shard(NamedTuple):
    region: str
    rack: str
    shard: int
    weight: float = 1.0


def grown_tree(shards: int, start: int = 8) -> list[Shard]:
    """A tree of ``shards`` equal shards: ``start`` in pairs, then each in a new region.

    The first ``start`` shards stand two to a rack and two racks to a region.
    A later shard opens a region of its own, so no older subtree changes its
    weight and rows move only into the new shard.
    """
    first = [Shard(f"region{i // 4}", f"rack{i // 2}", i) for i in range(min(shards, start))]
    return first + [Shard(f"region+{i}", f"rack+{i}", i) for i in range(start, shards)]


def _draw(key: Column, children: dict[str, float], seed: int) -> Column:
    """Name of the child with the smallest weighted draw for ``key``."""
    draws = []
    for name, weight in sorted(children.items()):
        # 53 hash bits as a number strictly between 0 and 1.
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(name), F.lit(seed)), 11)
        uniform = (bits.cast("double") + 0.5) / float(1 << 53)
        draws.append(F.struct((-F.log(uniform) / weight).alias("draw"), F.lit(name).alias("name")))
    return F.array_min(F.array(*draws))["name"] if len(draws) > 1 else draws[0]["name"]


def _totals(tree: Sequence[Shard], level: str) -> dict[str, float]:
    totals: dict[str, float] = {}
    for leaf in tree:
        name = str(getattr(leaf, level))
        totals[name] = totals.get(name, 0.0) + leaf.weight
    return totals


def place(key: Column, tree: Sequence[Shard], seed: int = 0) -> Column:
    """Shard number of ``key`` in ``tree``; a NULL key is a key like any other.

    Shards of weight 0 get no rows.  Rack names must be unique in the tree.
    """
    tree = [leaf for leaf in tree if leaf.weight > 0]
    if not tree:
        raise ValueError("the tree has no shard with a weight")

    def descend(leaves: Sequence[Shard], levels: Sequence[str]) -> Column:
        level, below = levels[0], levels[1:]
        totals = _totals(leaves, level)
        chosen = _draw(key, totals, seed)
        if not below:
            return chosen
        inside = {name: [x for x in leaves if str(getattr(x, level)) == name] for name in totals}
        if len(inside) == 1:
            return descend(leaves, below)
        column = None
        for name, part in sorted(inside.items()):
            to = descend(part, below)
            column = F.when(chosen == name, to) if column is None else column.when(chosen == name, to)
        return column

    return descend(tree, ("region", "rack", "shard")).cast("int")


def number_in_shards(rows: DataFrame, order: Sequence[str], row_count: int) -> DataFrame:
    """Add ``slot``, a gapless number from 0 within each ``shard``.

    Slots follow a hash of the order columns, in blocks of about 200,000 rows
    that are numbered side by side.
    """
    blocks = max(8, row_count // ROWS_PER_BLOCK)
    dealt = rows.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)).cast("int"))
    return running_total(dealt, F.lit(1), ["shard"], ["_block"], order, "slot").drop("_block")


def sharded_documents(spark: SparkSession, base_dir: str, shards: int = 8) -> DataFrame:
    """Every document's shard by its id, its slot there, and its shard after adding one more.

    A document's size is its text's UTF-8 bytes plus 1; a NULL text counts as
    empty.
    """
    docs = read_table(spark, base_dir, "documents")
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = stored(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.lit("key").alias("law"),
            place(F.col("doc_id"), grown_tree(shards)).alias("shard"),
            place(F.col("doc_id"), grown_tree(shards + 1)).alias("grown_shard"),
        ),
        "shards",
    )
    numbered = number_in_shards(placed, ["doc_id", "text_crc32", "size"], placed.count())
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
