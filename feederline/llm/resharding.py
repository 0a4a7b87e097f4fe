"""Resharding with the fewest moved bytes.

Old shards supply their bytes, new shards have capacities, and a minimum-cost flow between them says
how many bytes each old shard keeps and sends where. The flow runs over shard totals only. Inside an
old shard the documents have a fixed hashed order; the flow cuts that order into consecutive ranges,
one for each new shard, so every document finds its shard from its own position. Shards that lose or
gain documents are then written anew; the others are left as they are.

Positions are added up in two steps, inside hashed blocks and over the blocks' totals, so no task
holds a whole shard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feederline.llm.stored import stored
from feederline.sources.storage import new_run_folder

BLOCKS = 64
BLOCK_BYTES = 64 << 20


def cheapest_flow(supply: Sequence[int], capacity: Sequence[int], cost) -> dict[tuple[int, int], int]:
    """Amounts (i, j) -> n that carry all supply within the capacities at the least total cost.

    Each round sends as much as it can along the cheapest path, which may take back earlier amounts.
    ``cost(i, j)`` is the price of one unit.
    """
    flow: dict[tuple[int, int], int] = {}
    left, room = list(supply), list(capacity)
    if sum(left) > sum(room):
        raise ValueError("the new shards cannot hold all documents")
    while any(left):
        best = {("old", i): 0 for i, n in enumerate(left) if n}
        came: dict = {}
        changed = True
        while changed:
            changed = False
            for i in range(len(left)):
                for j in range(len(room)):
                    steps = [(("old", i), ("new", j), cost(i, j))]
                    if flow.get((i, j)):
                        steps.append((("new", j), ("old", i), -cost(i, j)))
                    for a, b, price in steps:
                        if a in best and best[a] + price < best.get(b, float("inf")):
                            best[b], came[b], changed = best[a] + price, a, True
        end = min((("new", j) for j, n in enumerate(room) if n and ("new", j) in best), key=best.__getitem__)
        path = [end]
        while path[-1] in came:
            path.append(came[path[-1]])
        path.reverse()
        steps = list(zip(path, path[1:]))
        back = [flow[b[1], a[1]] for a, b in steps if a[0] == "new"]
        amount = min([left[path[0][1]], room[end[1]], *back])
        for a, b in steps:
            edge = (a[1], b[1]) if a[0] == "old" else (b[1], a[1])
            flow[edge] = flow.get(edge, 0) + (amount if a[0] == "old" else -amount)
        left[path[0][1]] -= amount
        room[end[1]] -= amount
    return {edge: n for edge, n in flow.items() if n}


def document_size(text_column: str = "text") -> Column:
    """UTF-8 bytes of the text and 8 bytes for the id; a null text has none."""
    return (F.coalesce(F.octet_length(text_column), F.lit(0)) + 8).cast("long")


def hashed_shard(shards: int, id_column: str = "doc_id") -> Column:
    """The layout of a table written in ``shards`` parts by a hash of the id."""
    return F.pmod(F.xxhash64(id_column), F.lit(shards)).cast("int")


def place(docs: DataFrame, old_shard: Column, old_shards: int, shares: Sequence[float], id_column: str = "doc_id",
          text_column: str = "text") -> DataFrame:
    """All columns of ``docs`` with ``old_shard``, ``shard`` and ``slot``, so that the fewest bytes move.

    New shard j gets the part ``shares[j] / sum(shares)`` of all bytes, up to the size of a document at
    each cut. ``slot`` numbers a shard's documents from 0 without gaps. A null text has size 8 and a
    null id is hashed like a value. Equal rows are interchangeable and may go to different shards. Input
    columns named like the added ones are replaced; an empty table gives an empty result.
    """
    added = ("old_shard", "shard", "slot")
    kept = [c for c in docs.columns if c not in added]
    order = F.xxhash64(id_column, text_column)
    placed = docs.select(*kept, old_shard.cast("int").alias("_from"), document_size(text_column).alias("_size"),
                         order.alias("_order"))
    total = placed.groupBy("_from").agg(F.sum("_size").alias("bytes")).collect()
    supply = [0] * old_shards
    for row in total:
        supply[row["_from"]] = row["bytes"]
    blocks = max(BLOCKS, -(-max(supply) // BLOCK_BYTES))
    placed = placed.withColumn("_block", F.pmod(F.xxhash64("_order"), F.lit(blocks)))
    small = stored(placed.select("_from", "_block", "_size", "_order"), "reshard")

    ends = [round(sum(supply) * sum(shares[:j]) / sum(shares)) for j in range(len(shares) + 1)]
    flow = cheapest_flow(supply, [b - a for a, b in zip(ends, ends[1:])], lambda i, j: int(i != j))
    cuts, at = [], [0] * old_shards
    for (i, j), n in sorted(flow.items(), key=lambda x: (x[0][0], x[0][0] != x[0][1], x[0][1])):
        cuts.append((i, j, at[i], at[i] + n))
        at[i] += n
    session = docs.sparkSession
    # at most one row for each pair of an old and a new shard
    cuts = F.broadcast(session.createDataFrame(cuts, "_from int, shard int, _begin long, _end long"))

    by_shard = Window.partitionBy("_from").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = small.groupBy("_from", "_block").agg(F.sum("_size").alias("_bytes")).select(
        "_from", "_block", F.coalesce(F.sum("_bytes").over(by_shard), F.lit(0)).alias("_start"))
    in_block = Window.partitionBy("_from", "_block").orderBy("_order").rowsBetween(Window.unboundedPreceding, 0)

    def assigned(rows: DataFrame) -> DataFrame:
        # a document lies in the range that holds its middle byte
        middle = F.col("_start") + F.sum("_size").over(in_block) - F.expr("_size div 2") - 1
        found = rows.join(starts, ["_from", "_block"]).withColumn("_middle", middle)
        return found.join(cuts, "_from").where("_begin <= _middle and _middle < _end")

    counts = assigned(small).groupBy("_from", "_block", "shard").agg(F.count("*").alias("_rows"))
    before = Window.partitionBy("shard").orderBy("_from", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored(counts.withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0))), "reshard").groupBy(
        "_from", "_block").agg(F.map_from_entries(F.collect_list(F.struct("shard", "_offset"))).alias("_offsets"))
    number = F.row_number().over(Window.partitionBy("_from", "_block", "shard").orderBy("_order")) - 1
    return assigned(placed).withColumn("_number", number).join(offsets, ["_from", "_block"]).select(
        *kept, F.col("_from").alias("old_shard"), "shard",
        (F.col("_offsets")[F.col("shard")] + F.col("_number")).cast("long").alias("slot"))


def write_affected(placed: DataFrame, path: str) -> DataFrame:
    """Write the shards whose documents changed under ``path``, one folder each, and return their numbers.

    Shards that neither lose nor gain a document keep their files.
    """
    moved = placed.where("old_shard <> shard")
    changed = moved.select(F.explode(F.array("old_shard", "shard")).alias("shard")).distinct()
    changed = stored(changed, "changed-shards")
    # at most one row for each shard
    rows = placed.join(F.broadcast(changed), "shard", "left_semi")
    rows.write.partitionBy("shard").parquet(path)
    return changed


def reshard(docs: DataFrame, old_shard: Column, old_shards: int, shares: Sequence[float], id_column: str = "doc_id",
            text_column: str = "text") -> DataFrame:
    """Move documents as ``place`` says: rewrite the affected shards, and return all documents from where they lie.

    The new shard files are in a folder of their own under the cluster's shared work folder. Documents of
    shards that nothing left or joined are read from ``docs``.
    """
    placed = place(docs, old_shard, old_shards, shares, id_column, text_column)
    path = new_run_folder(docs.sparkSession, "shards")
    changed = {row["shard"] for row in write_affected(placed, path).collect()}
    written = docs.sparkSession.read.schema(placed.schema).parquet(path).select(*placed.columns)
    untouched = sorted(set(range(min(old_shards, len(shares)))) - changed)
    return written.unionByName(placed.where(F.col("old_shard").isin(untouched))) if untouched else written
