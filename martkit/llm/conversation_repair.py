"""Repair the turn structure of damaged conversations at the least cost.

A sound conversation is an optional system turn followed by pairs of a user and
an assistant turn, or it is empty. Each turn is kept, given another role or
deleted, and empty turns may be inserted. The cheapest edits come from a
weighted CYK parse. The symbols of its grammar are pairs of places in the
pattern: "leads from here to there". A cell holds, for a span of turns and such
a symbol, the least (cost, edits). Two neighbouring spans give the cell of their
union, so cells are combined bottom-up by span length. Insertions are closed
into every cell. As the symbols name both ends, each way to cut a span gives the
same cell, and one cut per span is enough.

Only two characters per turn reach the task that parses a conversation. Texts
are sorted and joined in blocks of turn numbers, so that a conversation of any
length is spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.storage import stored

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1  # costs
BLOCK_TURNS = 256
BLANKS = r"[\x20\x09-\x0D]"

# Places in the pattern: 0 at the start, 1 after the system turn, 2 after a user turn, 3 after an assistant turn.
START, PLACES, ENDS = 0, range(4), (0, 3)
STEPS = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}

Cell = dict[tuple[int, int], tuple[int, str]]


def _best(found: list[tuple[tuple[int, int], tuple[int, str]]]) -> Cell:
    cell: Cell = {}
    for ends, way in found:
        if ends not in cell or way < cell[ends]:
            cell[ends] = way
    return cell


def _joined(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans. Ways of equal cost are never prefixes of each other, so the least text stays least."""
    return _best([((p, r), (a[0] + b[0], a[1] + b[1])) for (p, q), a in left.items() for (s, r), b in right.items() if q == s])


def _insertions() -> Cell:
    none: Cell = {(p, p): (0, "") for p in PLACES}
    one = _best([((p, q), (INSERT, "I")) for role in "ua" for p, q in STEPS[role].items()])
    return _best([*none.items(), *one.items(), *_joined(one, one).items()])


INSERTIONS = _insertions()


@lru_cache(1 << 12)
def _turn_cell(role: str, fault: str) -> Cell:
    """Edits of one turn, given its role's first letter and its fault, with insertions after it."""
    ways = [((p, p), (DELETE, "D")) for p in PLACES]
    if fault not in "BD":
        extra = TRUNCATED if fault == "T" else 0
        ways += [((p, q), (KEEP + extra, "K")) for p, q in STEPS.get(role, {}).items()]
        ways += [((p, q), (REROLE + extra, "R")) for new in "ua" for p, q in STEPS[new].items()]
    return _joined(_best(ways), INSERTIONS)


@lru_cache(1 << 12)
def _short_span_cell(turns: str) -> Cell:
    """The cell of up to eight turns. Many conversations share such spans, so their cells are kept."""
    half = len(turns) // 4 * 2
    return _joined(_short_span_cell(turns[:half]), _short_span_cell(turns[half:])) if half else _turn_cell(*turns)


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Least cost and edits (K, R, D, I) of a conversation.

    ``turns`` has two characters per turn: the first letter of its role, and
    ``B`` (blank), ``D`` (duplicate), ``T`` (truncated) or ``-``.
    """
    cells = [_short_span_cell(turns[i : i + 16]) for i in range(0, len(turns), 16)]
    while len(cells) > 1:
        cells = [_joined(*cells[i : i + 2]) if i + 1 < len(cells) else cells[i] for i in range(0, len(cells), 2)]
    whole = _joined(INSERTIONS, cells[0]) if cells else INSERTIONS
    return min(whole[START, end] for end in ENDS if (START, end) in whole)


def turn_outcomes(turns: str, edits: str) -> list[str]:
    """What stands in place of each turn after the edits.

    ``k`` is the turn itself, ``U`` and ``A`` the turn as user or assistant,
    ``u`` and ``a`` an inserted turn. Turns inserted before the first one are
    listed with it.
    """
    outcomes, waiting, place = [], "", START
    for edit in edits:
        if edit in "IR":
            role = "a" if place == 2 else "u"
        elif edit == "K":
            role = turns[2 * (len(outcomes))]
        if edit == "I" and outcomes:
            outcomes[-1] += role
        elif edit == "I":
            waiting += role
        else:
            outcomes.append(waiting + {"K": "k", "R": role.upper() if edit == "R" else "", "D": ""}[edit])
            waiting = ""
        if edit != "D":
            place = STEPS[role][place]
    return outcomes


def _faults(df: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Turns numbered within blocks, each with its role's first letter and its first fault."""
    rows = df.select(
        F.col(f"`{conversation}`").alias("conversation"),
        F.col(f"`{turn}`").cast("long").alias("turn"),
        F.coalesce(F.col(f"`{role}`"), F.lit(" ")).alias("role"),
        F.coalesce(F.col(f"`{text}`"), F.lit(" ")).alias("text"),
    ).where("conversation is not null")
    rows = rows.withColumn("print", F.md5("text")).withColumn("block", F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(-(1 << 56))))
    same = ["conversation", "role", "print"]
    seen = rows.groupBy(*same).agg(F.min(F.struct("block", "turn")).alias("first"))
    order = Window.partitionBy("conversation", "block").orderBy("turn", "role", "text")
    key = F.struct("turn", "role", "print")
    letters = F.regexp_replace("text", BLANKS, "")
    fault = (
        F.when(letters == "", "B")
        .when((F.struct("block", "turn") > F.col("first")) | (F.lag(key).over(order).eqNullSafe(key)), "D")
        .when(~F.substring(letters, -1, 1).isin(".", "!", "?"), "T")
        .otherwise("-")
    )
    letter = F.substring("role", 1, 1)
    return rows.join(seen, same).select(
        "conversation",
        "block",
        F.row_number().over(order).alias("place"),
        F.dense_rank().over(order.orderBy("turn")).alias("turn_number"),
        "turn",
        "role",
        "text",
        F.concat(F.when(letter.isin("s", "u", "a"), letter).otherwise("-"), fault).alias("symbol"),
    )


PARSED = """conversation {key}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string,
blocks array<struct<block: long, outcomes: array<string>>>"""


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for blocks in batch.column("blocks").to_pylist():
            turns = "".join(b["turns"] for b in blocks)
            roles, faults = turns[::2], turns[1::2]
            cost, edits = cheapest_edits(turns)
            outcomes, begin, pieces = turn_outcomes(turns, edits), 0, []
            for b in blocks:
                end = begin + len(b["turns"]) // 2
                pieces.append({"block": b["block"], "outcomes": outcomes[begin:end]})
                begin = end
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:], strict=False))
            found.append((faults.count("B"), faults.count("D"), faults.count("T"), illegal, cost, edits, pieces))
        columns = list(zip(*found, strict=True)) or [[]] * 7
        numbers = [pa.array(c, pa.int64()) for c in columns[:5]]
        pieces = pa.array(columns[6], pa.list_(pa.struct([("block", pa.int64()), ("outcomes", pa.list_(pa.string()))])))
        names = ["conversation", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "blocks"]
        yield pa.RecordBatch.from_arrays([batch.column("conversation"), batch.column("gaps"), *numbers, pa.array(columns[5], pa.string()), pieces], names)


def repair(df: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """A report per conversation, and all turns after the repair.

    The report has the conversation, ``gaps`` in its turn numbers, counts of
    ``blank``, ``duplicate`` and ``truncated`` turns (each counts for its first
    fault) and of ``illegal`` neighbours, the ``cost`` of the repair and its
    edits' first letters as ``audit``; among the cheapest ones, the least text.
    The turns have the conversation, ``place`` (their sort key), role and text.

    Turns are taken by turn number, NULL first, ties by role and text. A NULL
    role or text counts as one space. Roles are told apart by their first letter;
    other letters than s, u and a are never kept. Rows without a conversation are
    left out; an empty table gives empty results.
    """
    rows = stored(_faults(df, conversation, turn, role, text), "turns")
    key = rows.schema["conversation"].dataType.simpleString()
    blocks = rows.groupBy("conversation", "block").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "symbol"))), lambda t: t.symbol), "").alias("turns"),
        F.min("turn").alias("low"),
        F.max("turn").alias("high"),
        F.max(F.when(F.col("turn").isNotNull(), F.col("turn_number"))).cast("long").alias("numbers"),
    )
    whole = blocks.groupBy("conversation").agg(
        F.array_sort(F.collect_list(F.struct("block", "turns"))).alias("blocks"),
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("numbers"), F.lit(0)).cast("long").alias("gaps"),
    )
    parsed = stored(whole.select("conversation", "gaps", "blocks").mapInArrow(_parse, PARSED.format(key=key)), "repairs")
    pieces = parsed.select("conversation", F.explode("blocks").alias("b")).select("conversation", "b.block", F.posexplode("b.outcomes").alias("at", "outcome"))
    pieces = pieces.where("outcome <> ''").select("conversation", "block", (F.col("at") + 1).alias("place"), "outcome")
    turns = rows.join(pieces, ["conversation", "block", "place"]).select("*", F.posexplode(F.split("outcome", "")).alias("part", "kind"))
    new_role = F.when(F.lower("kind") == "u", "user").when(F.lower("kind") == "a", "assistant").otherwise(F.col("role"))
    new_text = F.when(F.col("kind").isin("u", "a"), "").otherwise(F.col("text"))
    turns = turns.select(F.col("conversation").alias(conversation), F.struct("block", "place", "part").alias("place"), new_role.alias("role"), new_text.alias("text"))
    return parsed.drop("blocks").withColumnRenamed("conversation", conversation), turns


def digests(lines: DataFrame, key: str, order: str, line: Column) -> DataFrame:
    """(``key``, sha256) over each key's lines in order, joined by newlines.

    Lines are hashed one by one as they come sorted, so no key is ever held whole.
    """
    kind = lines.schema[key].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            keys, hashes = [], []
            for own, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if state and own == current:
                    state.update(b"\n")
                else:
                    if state:
                        keys.append(current)
                        hashes.append(state.hexdigest())
                    current, state = own, hashlib.sha256()
                state.update(text.encode())
            yield pa.RecordBatch.from_arrays([pa.array(keys, batch.schema.field(0).type), pa.array(hashes, pa.string())], ["key", "sha256"])
            last = batch.schema.field(0).type
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([current], last), pa.array([state.hexdigest()])], ["key", "sha256"])

    rows = lines.select(F.col(key).alias("key"), F.col(order).alias("order"), line.alias("line"))
    rows = rows.repartition("key").sortWithinPartitions("key", "order").select("key", "line")
    return rows.mapInArrow(digest, f"key {kind}, sha256 string").withColumnRenamed("key", key)
