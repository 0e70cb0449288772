"""Write texts as raw token ids, with an index for access by document key.

A shard file is a run of unsigned little-endian numbers, of 16 bits if the
vocabulary allows and else of 32. First come the ids of each document in key
order, each followed by the end id. Then comes the index: a minimal perfect hash over the keys gives each its own slot, which holds
a fingerprint of the key and where its ids begin and end. Finding a document
thus takes a few steps whatever the size of the shard::

    shard = Shard(np.memmap(path, np.uint8, "r"))
    ids = shard.ids(doc_id)

Spark's text writer stores the files, so they can go to any file system that
Spark knows, and only tasks that succeed leave any. Its line separator is the end
id.
"""

from __future__ import annotations

import math
import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.llm.storage import stored
from martkit.llm.text_hashing import mix

SHARD_BYTES = 24 << 20  # of text
CHUNK_BYTES = 1 << 22  # of text, split at once; more finds more words that recur
KNOWN_WORDS = 3 << 18  # kept in a task's memory
MARK = "\x01"  # stands between words that are encoded together
JOINED_WORDS = 128


class KeyIndex:
    """Minimal perfect hash: a slot from 0 to n - 1 for each of n different keys.

    On each level every key points at a bit. Keys that are alone at theirs are
    settled there, the others go to the next level. A key's slot is the number
    of set bits before its own.
    """

    def __init__(self, sizes: np.ndarray, bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self.slots = np.cumsum(bits, dtype=np.int64) - 1

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(mix(keys.astype(np.int64).view(np.uint64)) + np.uint64(level)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> KeyIndex:
        levels: list[np.ndarray] = []
        while len(keys):
            places = cls._places(keys, len(levels), 2 * len(keys))
            levels.append(np.bincount(places, minlength=2 * len(keys)) == 1)
            keys = keys[~levels[-1][places]]
        return cls(np.array([len(b) for b in levels], np.int64), np.concatenate([np.zeros(0, bool), *levels]))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Each key's slot. Keys that were not indexed get any slot, or -1."""
        slots, begin = np.full(len(keys), -1, np.int64), 0
        for level, size in enumerate(self.sizes.tolist()):
            places = begin + self._places(keys, level, size)
            slots = np.where((slots < 0) & self.bits[places], self.slots[places], slots)
            begin += size
        return slots


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys.astype(np.int64).view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)).astype(np.uint32)


def _footer(keys: np.ndarray, ends: np.ndarray, width: int) -> bytes:
    """The index over documents given by key and the end of their ids. It closes with its own length and the ids' width."""
    index = KeyIndex.build(keys)
    slots = index.find(keys)
    prints, places = np.zeros(len(keys), np.uint32), np.zeros((len(keys), 2), np.int64)
    prints[slots] = _fingerprints(keys)
    places[slots] = np.stack([np.append(0, ends[:-1]), ends], 1)
    head = np.array([len(keys), len(index.sizes), *index.sizes], np.int64)
    parts = [head.tobytes(), keys.astype(np.int64).tobytes(), places.tobytes(), prints.tobytes(), np.packbits(index.bits).tobytes()]
    body = b"".join(parts)
    body += bytes(-len(body) % 4)
    return body + np.array([len(body) + 16, width], np.int64).tobytes()


class Shard:
    """A shard file's bytes, with access by key."""

    def __init__(self, data: np.ndarray):
        # The end id follows the index as well. Its bytes are known once the width is, which is 2 or 4.
        for self.width in (2, 4):
            size, width = np.frombuffer(data[-16 - self.width : -self.width].tobytes(), np.int64)
            if width == self.width:
                break
        foot = data[-self.width - size : -self.width - 16].tobytes()
        n, levels = np.frombuffer(foot, np.int64, 2)
        sizes = np.frombuffer(foot, np.int64, levels, 16)
        at = 16 + 8 * levels
        self.keys = np.frombuffer(foot, np.int64, n, at)
        self.places = np.frombuffer(foot, np.int64, 2 * n, at + 8 * n).reshape(n, 2)
        self.prints = np.frombuffer(foot, np.uint32, n, at + 24 * n)
        bits = np.unpackbits(np.frombuffer(foot, np.uint8, offset=at + 28 * n), count=int(sizes.sum())).astype(bool)
        self.index = KeyIndex(sizes, bits)
        self.payload = data[: len(data) - self.width - size]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Where each key's ids begin and end in the payload; (0, 0) for a key that the shard lacks.

        One in four billion foreign keys passes for a stored one.
        """
        slots = self.index.find(keys)
        found = (slots >= 0) & (self.prints[slots] == _fingerprints(keys)) if len(self.prints) else np.zeros(len(keys), bool)
        return np.where(found[:, None], self.places[slots] if len(self.places) else 0, 0)

    def ids(self, key: int) -> np.ndarray:
        """A document's ids with the end id; empty if the shard lacks the key."""
        begin, end = self.find(np.array([key]))[0]
        return self.ids_between(begin, end)

    def ids_between(self, begin: int, end: int) -> np.ndarray:
        return np.frombuffer(self.payload[self.width * begin : self.width * end].tobytes(), f"<u{self.width}")


class _Encoder:
    """Texts to the bytes of their ids."""

    def __init__(self, tokenizer: str, separators: str, width: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer, self.separators, self.width = Tokenizer.from_str(tokenizer), separators, width
        self.known: dict[str, bytes] = {}
        self.frequent: set[str] = set()
        mark = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        self.mark = mark[0] if len(mark) == 1 else None

    def _encode(self, texts: list[str]) -> list[bytes]:
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        data = np.fromiter(chain.from_iterable(ids), f"<u{self.width}").tobytes()
        ends = [0, *accumulate(self.width * len(i) for i in ids)]
        return [data[a:b] for a, b in pairwise(ends)]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """As :meth:`_encode`, but many words make up one text, which spares most of the work around each."""
        if self.mark is None:
            return self._encode(words)
        between, found = self.separators[0] + MARK + self.separators[0], []
        groups = [words[i : i + JOINED_WORDS] for i in range(0, len(words), JOINED_WORDS)]
        encoded = self.tokenizer.encode_batch_fast([between.join(g) for g in groups], add_special_tokens=False)
        for group, one in zip(groups, encoded, strict=True):
            ids = np.array(one.ids, f"<u{self.width}")
            marks = np.flatnonzero(ids == self.mark)
            if len(marks) != len(group) - 1:  # some word holds the mark itself
                found += self._encode(group)
                continue
            data, cuts = ids.tobytes(), (self.width * marks).tolist()
            found += [data[a:b] for a, b in zip([0, *(c + self.width for c in cuts)], [*cuts, len(data)], strict=True)]
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.separators:
            return self._encode(texts)
        first, *others = self.separators
        column = pa.array(texts, pa.string())
        for other in others:
            column = pc.replace_substring(column, other, first)
        pieces = pc.split_pattern(column, first)
        flat = pieces.flatten().dictionary_encode()
        words = flat.dictionary.to_numpy(zero_copy_only=False).tolist()  # each word once
        ids = list(map(self.known.get, words))
        new = [i for i, found in enumerate(ids) if found is None]
        self.frequent.update(word for word, found in zip(words, ids, strict=True) if found is not None)
        if len(self.known) + len(new) > KNOWN_WORDS:  # keep the words that came again since the last time
            self.known = {w: self.known[w] for w in self.frequent}
            self.frequent = set()
        for i, found in zip(new, self._encode_words([words[i] for i in new]), strict=True):
            ids[i] = self.known[words[i]] = found
        encoded = pa.array(ids, pa.binary()).take(flat.indices)
        return pc.binary_join(pa.ListArray.from_arrays(pieces.offsets, encoded), b"").to_pylist()


@lru_cache(1)
def _encoder(tokenizer: str, separators: str, width: int) -> _Encoder:
    """The encoder with its known words, kept for the next task of the same Python worker."""
    return _Encoder(tokenizer, separators, width)


def id_width(tokenizer: str) -> int:
    """Bytes per id that the vocabulary needs."""
    from tokenizers import Tokenizer

    return 2 if Tokenizer.from_str(tokenizer).get_vocab_size() <= 1 << 16 else 4


def _chunks(column: pa.Array) -> Iterator[list[str]]:
    """Consecutive texts of a bounded total length, or a single longer one; NULL counts as empty."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
    row, done = 0, 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(ends, done + CHUNK_BYTES, "right")))
        yield [text or "" for text in column[row:end].to_pylist()]
        row, done = end, ends[end - 1]


def write_tokens(df: DataFrame, folder: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text", separators: str = "") -> None:
    """Store the ids of all texts below ``folder``, which must not exist, in ascending key order over all files.

    ``tokenizer`` is the content of a tokenizer's JSON file. If it drops certain
    characters and never joins text across them, name them as ``separators``:
    pieces between them that recur are then encoded once. NULL counts as an empty
    text, which is stored as the end id alone. Rows without a key are left out; of
    rows that share a key, the one with the least text is stored. An empty table
    gives files without documents.
    """
    width = id_width(tokenizer)
    end = np.array([end_id], f"<u{width}").tobytes()
    if max(end) > 127:
        raise ValueError("each byte of the end id must be below 128")
    docs = df.select(F.col(f"`{key}`").cast("long").alias("key"), F.col(f"`{text}`").alias("text")).where("key is not null")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shared = df.sparkSession.sparkContext.broadcast(tokenizer)  # one vocabulary, some MB

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, keys, ends, last = _encoder(shared.value, separators, width), [], [], None
        for batch in batches:
            own = batch.column("key").to_numpy()
            fresh = np.append(own[:1] != last, own[1:] != own[:-1])
            last = own[-1] if len(own) else last
            keys.append(own[fresh])
            for texts in _chunks(batch.column("text").filter(pa.array(fresh))):
                ids = encoder.encode(texts)
                ends += [len(i) // width + 1 for i in ids]
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary())], ["ids"])
        if ends:
            yield pa.RecordBatch.from_arrays([pa.array([_footer(np.concatenate(keys), np.cumsum(ends), width)], pa.binary())], ["ids"])

    ordered = docs.repartitionByRange(math.ceil((size + 1) / SHARD_BYTES), "key").sortWithinPartitions("key", "text")
    ordered.mapInArrow(encode, "ids binary").select(F.col("ids").cast("string")).write.option("lineSep", end.decode()).text(folder)


def _read(spark: SparkSession, folder: str, found: Callable[[np.ndarray], tuple], columns: str) -> DataFrame:
    """(key, shard, start) of every stored document with what ``found`` makes of its ids.

    Files are read whole and one at a time, which Spark's data source for binary
    files can't promise: it hands several files to a task at once.
    """

    def read(files: Iterator[tuple[str, bytes]]) -> Iterator[tuple]:
        for path, content in files:
            if content:
                shard = Shard(np.frombuffer(content, np.uint8))
                places = shard.find(shard.keys)
                for key, (begin, end) in zip(shard.keys.tolist(), places.tolist(), strict=True):
                    yield (key, path, begin, *found(shard.ids_between(begin, end).astype("<u4")))

    files = spark.sparkContext.binaryFiles(folder, minPartitions=1 << 20)  # as many partitions as there are files
    return spark.createDataFrame(files.mapPartitions(read), f"key long, shard string, start long, {columns}", verifySchema=False)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """(key, shard, start, ids) of every stored document.

    ``start`` is the number of ids before the document in its shard, and ``ids``
    holds its ids with the end id as 32-bit little-endian numbers.
    """
    return _read(spark, folder, lambda ids: (bytearray(ids.tobytes()),), "ids binary")


def token_positions(spark: SparkSession, folder: str) -> DataFrame:
    """(key, start, n_tokens, ids_crc32) of every stored document.

    ``start`` counts the ids of all documents before, over all shards.
    """
    measured = _read(spark, folder, lambda ids: (len(ids), zlib.crc32(ids)), "n_tokens long, ids_crc32 long")
    measured = stored(measured, "positions")
    shards = measured.groupBy("shard").agg(F.min("key").alias("first"), F.sum("n_tokens").alias("n"))
    before = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))  # one row per file
    return measured.join(shards, "shard").select("key", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
