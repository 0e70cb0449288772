"""Remove long byte strings that already stand earlier in the corpus.

This is a suffix sort cut off at the length of interest. Positions start in
buckets of equal 8-byte strings. A bucket is refined by the buckets of later
offsets: the pair of bucket numbers at offsets 0 and 8 tells strings of 16
bytes apart, and these new numbers serve again for 32, 64 and at last the full
length.

Sorting every position of a large corpus would move many times its size, so
neighbouring positions travel together. All strings whose smallest 16-byte
bucket is the same form a run; equal strings fall into runs of the same bucket,
wherever they stand. Runs that are equal as a whole are settled at once. Only
where different runs of a bucket agree on a stretch before or after its gram, so
that they may share some string, are their positions compared one by one.

A passage that many documents share in differing surroundings brings as many
different runs under one gram. The runs of such crowded grams meet in two steps:
within shares of the documents first, then the earliest strings of each share,
dealt by their own bucket. What counts as crowded follows the number of all runs,
so this work grows with the corpus and not faster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from martkit.llm.storage import light, stored
from martkit.llm.text_hashing import Block, hash_ranges, mix, text_blocks

GRAM = 16
BLOCK_BYTES = 1 << 20
SHARES = 61  # of the documents, among which equal strings meet first
SAMPLE = 0.05  # of the documents, to find crowded grams
CROWDED_PART = 20_000  # a gram is crowded with one in so many of all runs,
CROWD = 10, 2_500  # but never with fewer runs in the sample than the first, and always with the second
MAX_CROWDED = 50_000  # a gram beyond these has under 1 / 50,000 of all runs
SINGLE, LOOPS, CROWDED, REPEATED = 0, 1, 2, 3  # what a run's row says


class Buckets(NamedTuple):
    """Per start of a string of full length: its bucket, its smallest gram bucket, and where that gram stands.

    Also whether that gram stands in the string more than once, and the buckets of all strings of 32 bytes.
    """

    full: np.ndarray
    least: np.ndarray
    at: np.ndarray
    twice: np.ndarray
    double: np.ndarray


def _refine(buckets: np.ndarray, offset: int) -> np.ndarray:
    """Buckets of longer strings, from those at each position and at a later offset."""
    return mix(buckets[:-offset] * np.uint64(0x9E3779B97F4A7C15) + buckets[offset:])


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of ``width`` consecutive values from each position on."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def string_buckets(data: np.ndarray, length: int) -> Buckets | None:
    """Bucket numbers of all strings of ``length`` bytes (64 to 128) in a block; None if it is shorter."""
    if len(data) < length:
        return None
    buckets = data.astype(np.uint64)
    for size in (1, 2, 4):
        buckets = buckets[:-size] | (buckets[size:] << np.uint64(8 * size))
    grams = _refine(buckets, 8)
    double = _refine(grams, 16)
    full = _refine(double, 32)
    full = _refine(full, length - 64) if length > 64 else full
    # The low bits hold the position, counted up and down, so that the minima tell the places of equal grams apart.
    low = np.uint64(127)
    place = np.arange(len(grams), dtype=np.uint64)
    least = _least((grams & ~low) | (place & low), length - GRAM + 1)
    other = _least((grams & ~low) | (~place & low), length - GRAM + 1)
    here = np.arange(len(least), dtype=np.uint64)
    at = (here + ((least - here) & low)).astype(np.int64)
    return Buckets(full, least >> np.uint64(7), at, (least & low) != (~other & low), double)


def _starts(block: Block, n: int, length: int) -> np.ndarray:
    """Whether a string of full length that starts here ends within its text."""
    inside = np.zeros(n + 1, np.int32)
    begin, end = block.starts[:-1], block.starts[1:] - length + 1
    long_enough = end > begin
    np.add.at(inside, begin[long_enough], 1)
    np.add.at(inside, end[long_enough], -1)
    return np.cumsum(inside[:-1]) > 0


def _runs(block: Block, length: int) -> dict[str, np.ndarray]:
    """The runs of a block: bucket, fingerprint, row, start in the text, number of strings, and if it may repeat itself."""
    found = string_buckets(block.data, length)
    none = np.zeros(0, np.int64)
    if found is None:
        return {"gram": none.view(np.uint64), "name": none.view(np.uint64), "row": none, "start": none, "count": none, "loops": none > 0, "before": none.view(np.uint64), "after": none.view(np.uint64)}
    full, least, double = found.full, found.least, found.double
    valid = _starts(block, len(full), length)
    cut = np.ones(len(full) + 1, bool)
    cut[1:-1] = (least[1:] != least[:-1]) | (valid[1:] != valid[:-1])
    texts = block.starts[(block.starts > 0) & (block.starts < len(full))]
    cut[texts] = True
    edges = np.flatnonzero(cut)
    first, last = edges[:-1], edges[1:] - 1
    keep = valid[first]
    first, last = first[keep], last[keep]
    # With its gram at more than one place, a run may repeat itself, and equal strings may have different surroundings.
    twice = np.concatenate([[0], np.cumsum(found.twice, dtype=np.int32)])
    loops = (twice[last + 1] > twice[first]) | (found.at[first] != found.at[last])
    count = last - first + 1
    row = np.searchsorted(block.starts, first, "right") - 1
    name = mix(hash_ranges(full, first, last + 1) + count.astype(np.uint64))
    # A string reaches at least this far to one side of its gram, so runs that share one agree there.
    side = min(32, (length - GRAM + 1) // 2)
    gram_at = found.at[first]
    before = double[np.maximum(gram_at - side, 0)] * np.uint64(3) + double[np.maximum(gram_at - GRAM, 0)]
    after = double[np.minimum(gram_at, len(double) - 1)] * np.uint64(3) + double[np.minimum(gram_at + side - GRAM, len(double) - 1)]
    return {"gram": least[first], "name": name, "row": row, "start": first - block.starts[row], "count": count, "loops": loops, "before": mix(before), "after": mix(after)}


def _settle(gram: np.ndarray, name: np.ndarray, doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the runs by bucket and name, and which of them repeat an earlier equal run."""
    order = np.lexsort((start, doc, name, gram))
    gram, name = gram[order], name[order]
    again = np.zeros(len(gram), bool)
    again[1:] = (gram[1:] == gram[:-1]) & (name[1:] == name[:-1])
    return order, again


def _common(values: np.ndarray) -> np.ndarray:
    """Which values occur more than once."""
    _, at, times = np.unique(values, return_inverse=True, return_counts=True)
    return times[at] > 1


_RUN = "key long, name long, sides long, doc long, start long, count long, says int"


def _spread(doc: np.ndarray) -> np.ndarray:
    """Keys that deal settled rows out by document, so that each document's are packed together."""
    return mix(doc.view(np.uint64))


def _find_runs(batches: Iterator[pa.RecordBatch], length: int, crowded: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Runs of all texts. Of equal runs in a block, only the first moves on as one to compare."""
    for batch in batches:
        ids = batch.column("id").to_numpy()
        for block in text_blocks(batch, limit=BLOCK_BYTES):
            runs = _runs(block, length)
            runs["doc"] = ids[block.first + runs["row"]]
            order, again = _settle(runs["gram"], runs["name"], runs["doc"], runs["start"])
            runs = {k: v[order] for k, v in runs.items()}
            says = np.where(runs["loops"], LOOPS, SINGLE).astype(np.int32)
            says[np.isin(runs["gram"], crowded)] = CROWDED
            says[again] = REPEATED
            key = np.where(says >= CROWDED, _spread(runs["doc"]), runs["gram"])
            sides = (runs["before"] >> np.uint64(32) << np.uint64(32)) | (runs["after"] >> np.uint64(32))
            sides[again] = runs["name"][again] = 0
            columns = [key.view(np.int64), runs["name"].view(np.int64), sides.view(np.int64), runs["doc"], runs["start"], runs["count"], says]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "name", "sides", "doc", "start", "count", "says"])


def _packed(doc: np.ndarray, start: np.ndarray, count: np.ndarray, sure: np.ndarray) -> pa.RecordBatch:
    """One row per document and certainty, with its (start, count) pairs as bytes."""
    order = np.lexsort((start, sure, doc))
    doc, sure = doc[order], sure[order]
    pairs = np.stack([start[order], count[order]], 1).astype(np.int64)
    cuts = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (sure[1:] != sure[:-1])])) if len(doc) else np.zeros(0, np.int64)
    packed = [pairs[a:b].tobytes() for a, b in zip(cuts, [*cuts[1:], len(doc)], strict=False)]
    return pa.RecordBatch.from_arrays([pa.array(doc[cuts]), pa.array(sure[cuts]), pa.array(packed, pa.binary())], ["doc", "sure", "spans"])


def _gathered(batches: Iterator[pa.RecordBatch], names: list[str]) -> list[np.ndarray]:
    """Whole columns of a shuffle partition."""
    held = list(batches)
    return [np.concatenate([np.zeros(0, np.int64), *(b.column(name).to_numpy(zero_copy_only=False) for b in held)]) for name in names]


def _meet_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs that repeat an earlier one, and runs of which single strings may."""
    gram, name, sides, doc, start, count, says = _gathered(batches, ["key", "name", "sides", "doc", "start", "count", "says"])
    open_runs = np.flatnonzero(says < CROWDED)
    order, again = _settle(gram[open_runs], name[open_runs], doc[open_runs], start[open_runs])
    later, first = open_runs[order][again], open_runs[order][~again]
    bucket = mix(gram[first].view(np.uint64))
    side = sides[first].view(np.uint64)
    looping = np.unique(gram[first][says[first] == LOOPS])
    unsure = first[np.isin(gram[first], looping) | _common(bucket + (side >> np.uint64(32))) | _common(bucket + (side << np.uint64(32)))]
    unsure = np.concatenate([unsure, np.flatnonzero(says == CROWDED)])
    rows = np.concatenate([np.flatnonzero(says == REPEATED), later, unsure])
    yield _packed(doc[rows], start[rows], count[rows], np.arange(len(rows)) < len(rows) - len(unsure))


def _spans(packed: list[bytes] | None) -> np.ndarray:
    return np.frombuffer(b"".join(packed or []), np.int64).reshape(-1, 2)


_STRING = "key long, gram long, doc long, start long, count long, again boolean, text binary"


def _string_rows(key: np.ndarray, gram: np.ndarray, doc: np.ndarray, start: np.ndarray, again: np.ndarray) -> pa.RecordBatch:
    """Strings still to be compared, and those that repeat an earlier one: at consecutive places these share a row."""
    order = np.lexsort((start, doc, again))
    key, gram, doc, start, again = (x[order] for x in (key, gram, doc, start, again))
    heads = np.ones(len(key), bool)
    heads[1:] = ~(again[1:] & again[:-1]) | (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1)
    first = np.flatnonzero(heads)
    count = np.diff(np.append(first, len(key)))
    key, gram, doc, start, again = (x[first] for x in (key, gram, doc, start, again))
    return _rows(np.where(again, _spread(doc).view(np.int64), key), np.where(again, 0, gram), doc, start, count, again, pa.nulls(len(key), pa.binary()))


def _rows(*columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns[:-1]] + [columns[-1]], ["key", "gram", "doc", "start", "count", "again", "text"])


def _cut_runs(batches: Iterator[pa.RecordBatch], length: int, crowded: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The text of runs that may share some strings with others, under their bucket; crowded ones by shares of the documents."""
    for batch in batches:
        ids, spans = batch.column("id").to_numpy(), batch.column("spans").to_pylist()
        for block in text_blocks(batch, limit=BLOCK_BYTES):
            found = string_buckets(block.data, length)
            if found is None:
                continue
            wanted = [_spans(s) for s in spans[block.first : block.last]]
            row = np.repeat(np.arange(len(wanted)), [len(s) for s in wanted])
            start, count = np.concatenate(wanted).T
            begin, doc = start + block.starts[row], ids[block.first + row]
            data = block.data.tobytes()
            texts = [data[a:b] for a, b in zip(begin.tolist(), (begin + count + length - 1).tolist(), strict=True)]
            gram = found.least[begin]
            key = np.where(np.isin(gram, crowded), mix(gram + (doc % SHARES + 1).astype(np.uint64)), gram)
            yield _rows(key.view(np.int64), gram.view(np.int64), doc, start, count, np.zeros(len(doc), bool), pa.array(texts, pa.binary()))


def _settled(full: np.ndarray, gram: np.ndarray, doc: np.ndarray, start: np.ndarray, whole: np.ndarray) -> pa.RecordBatch:
    """Rows of these strings after a comparison among them. Those in ``whole`` have met all their equals."""
    order, again = _settle(gram, full, doc, start)
    keep = again | ~whole[order]
    order, again = order[keep], again[keep]
    return _string_rows(full[order].view(np.int64), gram[order].view(np.int64), doc[order], start[order], again)


def _meet_strings(batches: Iterator[pa.RecordBatch], length: int, crowded: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Strings that start earlier as well, and the first of those that may have more equals elsewhere."""
    none = np.zeros(0, np.int64)
    held = [(none.view(np.uint64), none.view(np.uint64), none, none, none > 0)]
    for batch in batches:
        known = batch.filter(batch.column("again"))
        if len(known):
            yield known
        single = batch.filter(pc.and_(pc.invert(batch.column("again")), pc.is_null(batch.column("text"))))
        full, gram, doc, start = (single.column(c).to_numpy() for c in ("key", "gram", "doc", "start"))
        held.append((full.view(np.uint64), gram.view(np.uint64), doc, start, np.zeros(len(single), bool)))
        runs = batch.filter(pc.is_valid(batch.column("text")))
        doc, start = runs.column("doc").to_numpy(), runs.column("start").to_numpy()
        for block in text_blocks(runs, limit=BLOCK_BYTES):
            found = string_buckets(block.data, length)
            at = np.flatnonzero(_starts(block, len(found.full), length))
            row = np.searchsorted(block.starts, at, "right") - 1
            held.append((found.full[at], found.least[at], doc[block.first + row], start[block.first + row] + at - block.starts[row], ~np.isin(found.least[at], crowded)))
    yield _settled(*(np.concatenate(x) for x in zip(*held, strict=True)))


def _pack_strings(batches: Iterator[pa.RecordBatch], length: int, crowded: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The strings that start earlier as well, by document."""
    for batch in _meet_strings(batches, length, crowded):
        found = batch.filter(batch.column("again"))
        doc, start, count = (found.column(c).to_numpy() for c in ("doc", "start", "count"))
        yield _packed(doc, start, count, np.ones(len(doc), bool))


def _remove(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, counts = [], []
        for text, packed in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
            data = (text or "").encode()
            pairs = _spans(packed)
            edges = np.zeros(len(data) + 1, np.int64)
            np.add.at(edges, pairs[:, 0], 1)
            np.add.at(edges, pairs[:, 0] + pairs[:, 1] + length - 1, -1)
            gone = np.cumsum(edges)[:-1] > 0
            kept.append(np.frombuffer(data, np.uint8)[~gone].tobytes() if len(pairs) else data)
            counts.append((len(data), int(gone.sum()), int((gone & ~np.concatenate([[False], gone[:-1]])).sum()) if len(data) else 0))
        numbers = np.array(counts, np.int64).reshape(-1, 3)
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), *(pa.array(numbers[:, k]) for k in range(3)), pa.array([hashlib.sha256(k).hexdigest() for k in kept]), pa.array([k.decode(errors="ignore") for k in kept])],
            ["row", "n_bytes", "n_removed", "n_spans", "kept_sha256", "text"],
        )


def crowded_grams(docs: DataFrame, length: int) -> np.ndarray:
    """Grams under which a sample of the documents has many different runs."""
    none, sampled = np.zeros(0, np.uint64), Observation()
    runs = docs.sample(SAMPLE, seed=1).mapInArrow(lambda b: _find_runs(b, length, none), _RUN).observe(sampled, F.count("*").alias("runs"))
    found = runs.where(F.col("says") < CROWDED).groupBy("key").count().where(F.col("count") >= CROWD[0]).orderBy(F.desc("count"), "key").limit(MAX_CROWDED).collect()
    if not found:
        return none
    least = min(sampled.get["runs"] / CROWDED_PART, CROWD[1])
    return np.array([r["key"] for r in found if r["count"] >= least], np.int64).view(np.uint64)


def deal_runs(docs: DataFrame, length: int, crowded: np.ndarray) -> DataFrame:
    """The runs of (id, text) with the ``key`` under which they meet."""
    return docs.mapInArrow(lambda b: _find_runs(b, length, crowded), _RUN)


def deal_strings(runs: DataFrame, length: int, crowded: np.ndarray) -> DataFrame:
    """What is to be compared string by string of (id, text, spans), with the ``key`` under which it meets."""
    return runs.mapInArrow(lambda b: _cut_runs(b, length, crowded), _STRING)


def remove_repeats(df: DataFrame, key: str, text: str = "text", length: int = 100) -> DataFrame:
    """``df`` without every byte that a string standing earlier in the corpus covers.

    A string of ``length`` UTF-8 bytes (64 to 128) is removed where it also
    starts in a document with a smaller ``key``, or earlier in the same one;
    overlaps count and strings never cross documents. Returns the other
    columns with n_bytes, n_removed, n_spans (removed runs), kept_sha256 (of the
    remaining bytes) and the remaining ``text``, without characters that lost
    a part. ``key`` is a unique integer id; rows without one stay whole. NULL
    counts as empty. Columns with the names of results are replaced.
    """
    results = ["n_bytes", "n_removed", "n_spans", "kept_sha256"]
    kept = [c for c in df.columns if c not in (text, *results)]
    docs = df.select(F.struct(*[f"`{c}`" for c in kept]).alias("row"), F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"))
    named = docs.where("id is not null").select("id", "text")
    crowded = crowded_grams(named, length)
    runs = deal_runs(named, length, crowded).repartition("key")
    runs = stored(runs.mapInArrow(_meet_runs, "doc long, sure boolean, spans binary"), "runs")
    unsure = runs.where("not sure").groupBy(F.col("doc").alias("id")).agg(F.collect_list("spans").alias("spans"))
    asked = named.join(light(unsure.select("id")), "id", "left_semi")  # so that only these texts move
    strings = deal_strings(asked.join(unsure, "id"), length, crowded)
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # a run's text stands for many strings, so few bytes are much work
    strings = strings.repartition(tasks, "key").mapInArrow(lambda b: _meet_strings(b, length, crowded), _STRING)
    strings = strings.repartition("key").mapInArrow(lambda b: _pack_strings(b, length, crowded), "doc long, sure boolean, spans binary")
    spans = runs.where("sure").unionByName(strings).groupBy(F.col("doc").alias("id")).agg(F.collect_list("spans").alias("spans"))
    joined = docs.join(spans, "id", "left").select("row", "text", "spans")
    types = [joined.schema["row"], *(StructField(c, LongType()) for c in results[:3]), StructField("kept_sha256", StringType()), StructField("text", StringType())]
    done = joined.mapInArrow(lambda b: _remove(b, length), StructType(types))
    return done.select("row.*", *results, F.col("text").alias(text))
