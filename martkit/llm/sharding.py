"""Assign rows to shards on a consistent-hash ring with bounded loads.

Every shard owns several virtual nodes on a hash ring; a row belongs to the
first node clockwise of its key's hash. Each shard has a fixed capacity, and
rows that find it full continue clockwise to the next shard with room. The
capacities add up to the number of rows, so shard counts differ by at most
one, while most rows stay where plain consistent hashing puts them.

The ring is divided into a fixed number of equal cells. Only the row count of
each cell passes through the driver; rows are ranked within their cell.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ring_owners(shards: int, virtual_nodes: int, cell_bits: int) -> list[int]:
    """The shard that owns each cell: that of the first virtual node at or after it."""
    nodes: dict[int, int] = {}
    for shard in range(shards):
        for k in range(virtual_nodes):
            digest = hashlib.blake2b(f"{shard}/{k}".encode(), digest_size=8).digest()
            nodes.setdefault(int.from_bytes(digest, "big") >> (64 - cell_bits), shard)
    cells = sorted(nodes)
    return [nodes[cells[bisect_left(cells, c) % len(cells)]] for c in range(1 << cell_bits)]


def settle_overflow(counts: list[int], owners: list[int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Share the rows of each cell out to shards with room.

    Returns (cell, first rank, end rank, shard, first slot): the rows of these
    ranks in the cell fill the shard from that slot on. Owners are served
    first; what they can't take continues clockwise.
    """
    total = sum(counts)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used = [0] * shards
    runs, waiting = [], []

    def place(cell: int, rank: int, shard: int) -> int:
        n = min(counts[cell] - rank, room[shard] - used[shard])
        if n:
            runs.append((cell, rank, rank + n, shard, used[shard]))
            used[shard] += n
        return rank + n

    for cell, owner in enumerate(owners):
        rank = place(cell, 0, owner)
        if rank < counts[cell]:
            waiting.append((cell, rank))
    own = [[c for c, owner in enumerate(owners) if owner == s] for s in range(shards)]
    for cell, rank in waiting:
        while rank < counts[cell]:
            # The nearest cell clockwise among those of shards with room.
            open_cells = [own[s][bisect_left(own[s], cell) % len(own[s])] for s in range(shards) if own[s] and used[s] < room[s]]
            nearest = min(open_cells, key=lambda c: (c - cell) % len(owners))
            rank = place(cell, rank, owners[nearest])
    return runs


def assign_shards(df: DataFrame, key: str, shards: int, virtual_nodes: int = 64) -> DataFrame:
    """``df`` with ``shard`` (from 0) and ``slot`` (gapless from 0 within the shard).

    Existing columns of those names are replaced. ``key`` should be a row id;
    rows whose key is NULL are spread by their other columns, and repeated
    rows take slots of their own. An empty table stays empty.
    """
    cell_bits = (8 * shards * virtual_nodes).bit_length()
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in ("shard", "slot")]
    spread = F.xxhash64(*[c.cast("string") for c in kept])
    name = F.col(f"`{key}`").cast("string")
    position = F.when(name.isNull(), spread).otherwise(F.xxhash64(name))
    row = df.select(F.struct(*kept).alias("row"), position.alias("position"), spread.alias("spread"))
    row = row.withColumn("cell", F.shiftrightunsigned("position", 64 - cell_bits).cast("int"))
    counts = [0] * (1 << cell_bits)
    for found in row.groupBy("cell").count().collect():  # one row per cell, a fixed number
        counts[found["cell"]] = found["count"]
    runs = df.sparkSession.createDataFrame(
        settle_overflow(counts, ring_owners(shards, virtual_nodes, cell_bits), shards),
        "cell int, from_rank long, to_rank long, shard int, first_slot long",
    )
    order = Window.partitionBy("cell").orderBy("position", "spread")
    ranked = row.withColumn("rank", F.row_number().over(order) - F.lit(1))
    # At most one run per cell and one more per shard, so small for any input.
    placed = ranked.join(F.broadcast(runs), "cell").where("rank >= from_rank and rank < to_rank")
    return placed.select("row.*", "shard", (F.col("first_slot") + F.col("rank") - F.col("from_rank")).alias("slot"))
