"""Deal documents to shards over a weighted tree of regions, racks and shards.

A document draws a number for every shard from a hash of its doc_id and the shard's number, scaled by
the shard's weight. A rack's draw is the smallest of its shards', a region's the smallest of its
racks'; so each of them draws as its total weight demands. From the top down, the document goes to the
child with the smallest draw. As a shard's draw never changes with its neighbours, a change of weight
moves documents only into or out of that shard, and a new shard takes documents only into itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARDS = 40
#: A rack holds 5 shards and a region 2 racks.
RACK, REGION = 5, 10
#: Rows of one shard that are numbered by one task, about.
BLOCK = 1_000_000

Tree = dict[str, dict[str, dict[int, float]]]


def layout(shards: int) -> Tree:
    """Equal shards, filling one rack and one region after the other."""
    tree: Tree = {}
    for shard in range(shards):
        tree.setdefault(f"region {shard // REGION}", {}).setdefault(f"rack {shard // RACK}", {})[shard] = 1.0
    return tree


def shard_of(doc_id: Column, tree: Tree) -> Column:
    """The shard of a document. A missing doc_id is a value like any other."""

    def draw(shard: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(doc_id, shard.number), 11).cast("double") + 0.5) / float(1 << 53)
        return F.struct((-F.log(uniform) / shard.weight).alias("drawn"), shard.number.alias("shard"))

    def smallest(node: dict) -> Column:
        """The draw of a rack or region, with the shard that made it."""
        if all(isinstance(below, dict) for below in node.values()):
            return F.array_min(F.array(*(smallest(below) for below in node.values())))
        shards = (F.struct(F.lit(number).alias("number"), F.lit(float(weight)).alias("weight")) for number, weight in node.items())
        return F.array_min(F.transform(F.array(*shards), draw))

    return smallest(tree)["shard"]


def assign_shards(docs: DataFrame, tree: Tree) -> DataFrame:
    """Documents with their shard and slot, the row's gapless number from 0 in its shard.

    Rows of a shard are numbered in blocks of bounded size, so no task holds a whole shard. Null
    texts, repeated rows and missing doc_ids are dealt like all others. Existing columns shard and
    slot are replaced, all others kept under any name.
    """
    blocks = docs.count() // (BLOCK * sum(len(s) for racks in tree.values() for s in racks.values())) + 1
    spread = F.pmod(F.xxhash64(F.lit("block"), "doc_id"), F.lit(blocks))
    longest = max(map(len, docs.columns))
    block, row, first = (name.rjust(longest + 6, "_") for name in ("block", "row", "first"))  # longer than any column's name
    dealt = docs.drop("shard", "slot").select("*", shard_of(F.col("doc_id"), tree).alias("shard"), spread.alias(block))
    sizes = dealt.groupBy("shard", block).count()
    before = F.sum("count").over(Window.partitionBy("shard").orderBy(block)) - F.col("count")
    firsts = sizes.select("shard", block, before.alias(first))
    numbered = dealt.withColumn(row, F.row_number().over(Window.partitionBy("shard", block).orderBy("doc_id")) - 1)
    return numbered.join(firsts, ["shard", block]).withColumn("slot", F.col(first) + F.col(row)).drop(block, first, row)
