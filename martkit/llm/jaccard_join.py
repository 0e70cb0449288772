"""Link texts whose sets of five-word shingles have a high Jaccard similarity.

Each set is drawn as a parity sketch: every shingle flips one bit of a long bit
row, so two sketches differ in at most as many bits as the sets differ in
shingles. Similar sets differ in few shingles. A sketch is cut into more pieces
than that, hence two similar sets must agree on a whole piece, and joining on
pieces finds every similar pair. The number of pieces depends on the set size,
so sketches are compared within bands of sizes; a set takes part in its own band
and in the next.

Similar sets agree on several pieces, so each set can do without a few. It leaves
out those that most other sets share, which mostly come from a common passage. As
all sets rank pieces alike, two similar ones still keep a piece in common.

Sets that agree on a piece form groups. A group is verified exactly in blocks of
bounded size: each set travels to a few tasks once instead of once per pair, and
only the resulting components leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.components import connected_components, local_roots, sorted_groups
from martkit.llm.storage import light, stored
from martkit.llm.text_hashing import Block, byte_classes, hash_runs, hash_words, mix, text_blocks

SHINGLE = 5
IN_WORD = byte_classes(b"\t\n\v\f\r ")
TILE = 1000


def _size_bands(similarity: float) -> np.ndarray:
    """First set size of each band; similar sets lie in one band or in neighbouring ones."""
    edges = [1]
    while edges[-1] < 1 << 40:
        edges.append(max(edges[-1] + 1, int(np.ceil(edges[-1] / similarity))))
    return np.array(edges)


def shingle_sets(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of each row, sorted within the row, and where each row begins."""
    words = hash_words(block, IN_WORD)
    n = np.diff(words.bounds)
    runs = hash_runs(words.hashes, SHINGLE)
    row = words.rows[: len(runs)]
    whole = row == words.rows[SHINGLE - 1 :] if len(runs) else np.zeros(0, bool)
    hashes, rows = [runs[whole]], [row[whole]]
    for length in range(1, SHINGLE):  # shorter texts are one shingle
        short = np.flatnonzero(n == length)
        hashes.append(hash_runs(words.hashes, length)[words.bounds[short]] if len(short) else runs[:0])
        rows.append(short)
    hashes, rows = np.concatenate(hashes), np.concatenate(rows)
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    fresh = np.ones(len(rows), bool)
    fresh[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[fresh], np.searchsorted(rows[fresh], np.arange(len(n) + 1))


def _fold(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.bitwise_xor.reduceat(values, starts) if len(starts) else values[:0]


def _nodes(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Size and fingerprint of each row's set; equal sets have equal fingerprints, empty ones 0."""
    size = np.diff(bounds)
    node = np.zeros(len(size), np.uint64)
    node[size > 0] = mix(_fold(mix(hashes), bounds[:-1][size > 0]) + size[size > 0].astype(np.uint64))
    return size, node


def sketch_pieces(hashes: np.ndarray, bounds: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join keys of the sketch pieces of each set, the set's row, and which of them the set can do without.

    A set agrees with any similar one on a number of pieces, and can do without
    one fewer. Pieces with one shingle or none say little, so they go first, and
    among pieces of one kind those that most sets share. The last result holds
    how many pieces of this kind may still go, times 8, plus 2 times the kind,
    plus 1 for pieces of the next size band.
    """
    edges = _size_bands(similarity)
    size = np.diff(bounds)
    row = np.repeat(np.arange(len(size)), size)
    own = np.searchsorted(edges, size, "right") - 1
    keys, rows, spares = [], [], []
    for side, band in enumerate((own, own + 1)):
        largest = edges[band + 1] - 1
        # Shingles in which two sets of this similarity, none above this size, can differ.
        differ = np.floor(2 * largest * (1 - similarity) / (1 + similarity) + 1e-9).astype(np.int64)
        pieces = differ + 1 + np.ceil(0.17 * differ).astype(np.int64)
        used = (size > 0) & (differ > 0)
        here = np.flatnonzero(used[row])
        at = ((hashes[here] >> np.uint64(32)) * pieces[row[here]].astype(np.uint64)) >> np.uint64(32)
        place = row[here]
        first = np.ones(len(here), bool)
        first[1:] = (place[1:] != place[:-1]) | (at[1:] != at[:-1])
        starts = np.flatnonzero(first)
        # The bits set in a piece, as one number: the parity of each bit decides whether its value is in the sum.
        bits, at, place = _fold(mix(hashes[here]), starts), at[starts], place[starts]
        several = np.diff(np.append(starts, len(here))) > 1
        empty = pieces - np.bincount(place, minlength=len(size))
        thin = empty + np.bincount(place[~several], minlength=len(size))
        most = np.minimum((size + largest) * (1 - similarity) / (1 + similarity), size * (1 - similarity) / similarity)
        spare = pieces - np.floor(most + 1e-9).astype(np.int64) - 1
        left = np.where(several, np.where(thin <= spare, spare - thin, 0)[place], np.where(empty <= spare, spare - empty, 0)[place])
        sent = several | (thin > spare)[place]
        keys.append(mix(bits ^ mix(at + (band[place].astype(np.uint64) << np.uint64(40))))[sent])
        rows.append(place[sent])
        spares.append((8 * left + 2 * several + side)[sent])
        for r in np.flatnonzero(used & (empty > spare)):
            free = np.setdiff1d(np.arange(pieces[r]), at[place == r].astype(np.int64)).astype(np.uint64)
            keys.append(mix(mix(free + (np.uint64(band[r]) << np.uint64(40)))))
            rows.append(np.full(len(free), r))
            spares.append(np.full(len(free), 8 * spare[r] + 4 + side))
    return np.concatenate(keys), np.concatenate(rows), np.concatenate(spares)


def _memberships(df: DataFrame) -> DataFrame:
    """(id, size, node) of each text of (id, text)."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch):
                size, node = _nodes(*shingle_sets(block))
                ids = batch.column("id").slice(block.first, len(size))
                yield pa.RecordBatch.from_arrays([ids, pa.array(size), pa.array(node.view(np.int64))], ["id", "size", "node"])

    return df.mapInArrow(measure, "id long, size long, node long")


def _sorted_table(batches: Iterator[pa.RecordBatch], *columns: str) -> list[np.ndarray]:
    """The partition's integer columns, sorted by the first two, without rows that repeat those."""
    held = [[batch.column(c).to_numpy() for c in columns] for batch in batches]
    table = [np.concatenate(parts) for parts in zip(*held, strict=True)] if held else [np.zeros(0, np.int64) for _ in columns]
    order = np.lexsort((table[1], table[0]))
    table = [column[order] for column in table]
    fresh = np.ones(len(order), bool)
    fresh[1:] = (table[0][1:] != table[0][:-1]) | (table[1][1:] != table[1][:-1])
    return [column[fresh] for column in table]


def _group_starts(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal keys begins, and the number of each row's run."""
    first = np.ones(len(keys), bool)
    first[1:] = keys[1:] != keys[:-1]
    return np.flatnonzero(first), np.cumsum(first) - 1


def _candidate_links(df: DataFrame, similarity: float) -> DataFrame:
    """(a, b): sets that agree on a sketch piece that both keep, linked to the smallest of those that do."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch):
                hashes, bounds = shingle_sets(block)
                _, node = _nodes(hashes, bounds)
                keys, row, spare = sketch_pieces(hashes, bounds, similarity)
                _, first = np.unique(node, return_index=True)  # equal sets speak once
                once = np.isin(row, first)
                columns = [keys[once].view(np.int64), node[row[once]].view(np.int64), spare[once].astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["piece", "node", "spare"])

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece, node, spare = _sorted_table(batches, "piece", "node", "spare")
        starts, group = _group_starts(piece)
        sets = np.diff(np.append(starts, len(piece)))[group]
        many = sets > 1
        yield pa.RecordBatch.from_arrays([pa.array(c[many]) for c in (piece, node, spare, sets)], ["piece", "node", "spare", "sets"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece, node = _sorted_table(batches, "piece", "node")
        starts, group = _group_starts(piece)
        low = node[starts][group]
        links = np.unique(np.stack([low, node], 1)[low != node], axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])

    met = df.mapInArrow(pieces, "piece long, node long, spare int").repartition("piece").mapInArrow(shared, "piece long, node long, spare int, sets long")
    most_shared = Window.partitionBy("node", F.col("spare") % 8).orderBy(F.desc("sets"), "piece")
    kept = met.withColumn("place", F.row_number().over(most_shared)).where("place > floor(spare / 8)")
    return kept.select("piece", "node").repartition("piece").mapInArrow(link, "a long, b long")


def _similar_in_tile(sets: list[np.ndarray], similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of sets with at least this similarity."""
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    number = np.cumsum(times > 1) - 1
    owner, column, width = owner[shared], number[column[shared]], int((times > 1).sum())
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for begin in range(0, width, 8192):  # exact: counts stay far below 2**24
        low, high = np.searchsorted(column, (begin, begin + 8192))
        held = np.zeros((len(sets), min(8192, width - begin)), np.float32)
        held[owner[low:high], column[low:high] - begin] = 1
        common += held @ held.T
    scale = 10_000
    union = size[:, None] + size[None, :] - common.astype(np.int64)
    a, b = np.nonzero(np.triu(scale * common.astype(np.int64) >= round(scale * similarity) * union, 1))
    return a, b


def _verified_links(df: DataFrame, members: DataFrame, groups: DataFrame, similarity: float) -> DataFrame:
    """(a, b): links that join exactly the sets of each group that similar pairs connect."""
    chosen = members.join(groups, "node").groupBy("node", "root").agg(F.min("id").alias("id"), F.first("size").alias("size"))
    edges = _size_bands(similarity).tolist()
    chosen = chosen.withColumn("band", F.size(F.filter(F.array(*[F.lit(e) for e in edges]), lambda e: e <= F.col("size"))))
    chosen = chosen.withColumn("band", F.explode(F.array("band", F.col("band") + 1))).drop("size")
    # Groups beyond a tile are compared tile by tile.
    tiles = chosen.groupBy("root", "band").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles")).where("tiles > 0")
    spread = chosen.join(tiles, ["root", "band"]).withColumn("tile", F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int"))
    spread = spread.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    spread = spread.where("tiles = 1 or tile <> other")
    job = F.xxhash64("root", "band", F.least("tile", "other"), F.greatest("tile", "other"))
    jobs = stored(spread.select("id", "node", job.alias("job")), "jobs")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch):
                hashes, bounds = shingle_sets(block)
                packed = pa.array([hashes[a:b].tobytes() for a, b in zip(bounds, bounds[1:], strict=False)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(block.first, len(packed)), packed], ["id", "shingles"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "job"):
            node = group["node"].to_numpy()
            if len(node) > 1:
                a, b = _similar_in_tile([np.frombuffer(s, np.uint64) for s in group["shingles"].to_pylist()], similarity)
                low = local_roots(len(node), a, b)
                yield pa.RecordBatch.from_arrays([pa.array(node[low]), pa.array(node)], ["a", "b"])

    texts = df.join(light(stored(jobs.select("id").distinct(), "compared")), "id", "left_semi").select("id", "text").mapInArrow(sets, "id long, shingles binary")
    return texts.join(jobs, "id").select("job", "node", "shingles").repartition("job").sortWithinPartitions("job").mapInArrow(verify, "a long, b long")


def near_duplicates(df: DataFrame, key: str, text: str = "text", similarity: float = 0.8) -> DataFrame:
    """(``key``, n_shingles, component_id) of every document.

    Two documents are linked when their shingle sets have at least this
    Jaccard similarity; ``component_id`` is the smallest id reachable over
    links. Texts are split at white space with A-Z read as a-z; one of fewer
    than five words is a single shingle. NULL, empty and blank texts have no
    shingles and stay alone. ``key`` is a unique integer id; rows without one
    are left out.
    """
    docs = df.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text")).where("id is not null")
    members = stored(_memberships(docs), "members")
    groups = connected_components(_candidate_links(docs, similarity))
    links = _verified_links(docs, members.where("size > 0"), stored(groups, "groups"), similarity)
    roots = connected_components(links)
    placed = members.join(roots, "node", "left").withColumn("class", F.when(F.col("size") > 0, F.coalesce("root", "node")))
    lowest = placed.where("size > 0").groupBy("class").agg(F.min("id").alias("low"))
    return placed.join(lowest, "class", "left").select(F.col("id").alias(key), F.col("size").alias("n_shingles"), F.coalesce("low", "id").alias("component_id"))
