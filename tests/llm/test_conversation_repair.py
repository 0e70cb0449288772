"""The repair of conversations against all possible edits, on short made-up conversations."""

from __future__ import annotations

import hashlib
import itertools
import re

import pytest
from pyspark.sql import functions as F

from martkit.llm.conversation_repair import BLOCK_TURNS, cheapest_edits, digests, repair, turn_outcomes

SOUND = re.compile("(s?(ua)+)?")
NAMES = {"u": "user", "a": "assistant"}


def _all_repairs(turns):
    """The cheapest (cost, edits, roles) over every choice of edits with up to two insertions in each gap."""
    gaps = ["", "u", "a", "ua", "au"]
    choices = []
    for role, fault in turns:
        ways = [(3, "D", "")]
        if fault not in "BD":
            ways += [(cost + (fault == "T"), edit, new) for cost, edit, new in [(0, "K", role), (2, "R", "u"), (2, "R", "a")]]
        choices.append(ways)
    found = []
    for ways in itertools.product(*choices):
        for added in itertools.product(gaps, repeat=len(turns) + 1):
            roles = added[0] + "".join(w[2] + g for w, g in zip(ways, added[1:], strict=True))
            if SOUND.fullmatch(roles):
                edits = "I" * len(added[0]) + "".join(w[1] + "I" * len(g) for w, g in zip(ways, added[1:], strict=True))
                found.append((sum(w[0] for w in ways) + 2 * sum(map(len, added)), edits, roles))
    return min(found)


@pytest.mark.parametrize("length", range(4))
def test_cheapest_edits_equal_exhaustive_search(length):
    kinds = [("u", "-"), ("a", "T"), ("s", "-"), ("u", "D"), ("-", "-"), ("a", "-")][: 6 if length < 3 else 3]
    for turns in itertools.product(kinds, repeat=length):
        text = "".join(map("".join, turns))
        cost, edits, roles = _all_repairs(turns)
        assert cheapest_edits(text) == (cost, edits)
        if turns:
            letters = [{"k": turns[i][0]}.get(c, c.lower()) for i, outcome in enumerate(turn_outcomes(text, edits)) for c in outcome]
            assert "".join(letters) == roles


# Made-up turns: a sound conversation, one with every fault, one without turn numbers, NULLs, and a long one that spans blocks.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello."),
    (2, 1, "user", "Hi."), (2, 1, "user", "Hi."), (2, 2, "assistant", " \t"), (2, 5, "assistant", "Yes and"), (2, 6, "user", "Hi."),
    (3, None, "user", "First."), (3, None, "assistant", "Second."),
    (4, 0, None, "Who?"), (4, 1, "assistant", None), (None, 0, "user", "Lost."),
    *[(5, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(2 * BLOCK_TURNS + 6) if i != 301],
]  # fmt: off


@pytest.fixture(scope="module")
def repaired(spark):
    columns = "conv_id long, turn long, role string, text string, place string, block int"
    rows = spark.createDataFrame([(*t, "p", 1) for t in TURNS], columns).repartition(5)
    report, turns = repair(rows)
    texts = {}
    for r in turns.orderBy("conv_id", "place").collect():
        texts.setdefault(r.conv_id, []).append((r.role, r.text))
    return {r.conv_id: r for r in report.collect()}, texts, turns


def test_report_and_repaired_turns(repaired):
    report, texts, _ = repaired
    assert set(report) == {1, 2, 3, 4, 5}
    assert tuple(report[1])[1:] == (0, 0, 0, 0, 0, 0, "KKK")
    # Turns: Hi / Hi again / blank / "Yes and" / Hi again, with numbers 3 and 4 missing.
    assert tuple(report[2])[1:] == (2, 1, 2, 1, 2, 10, "KDDKD")
    assert texts[2] == [("user", "Hi."), ("assistant", "Yes and")]
    # Without turn numbers the assistant comes first, by role; two insertions and two changed roles cost the same.
    assert tuple(report[3])[1:] == (0, 0, 0, 0, 0, 4, "IKKI")
    assert report[4].blank == 1 and report[4].audit == "DD"
    assert 4 not in texts
    long = report[5]
    assert (long.gaps, long.illegal, long.cost) == (1, 1, 2)
    assert len(texts[5]) == 2 * BLOCK_TURNS + 6
    assert texts[5][301] == ("assistant", "")
    assert [t for i, (_, t) in enumerate(texts[5]) if i != 301] == [t[3] for t in TURNS if t[0] == 5]


def test_digests_join_lines_in_order(repaired):
    _, texts, turns = repaired
    found = {r.conv_id: r.sha256 for r in digests(turns, "conv_id", "place", F.concat_ws(":", "role", "text")).collect()}
    assert found == {k: hashlib.sha256("\n".join(f"{r}:{t}" for r, t in v).encode()).hexdigest() for k, v in texts.items()}


def test_empty_table(spark):
    report, turns = repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert report.count() == turns.count() == digests(turns, "conv_id", "place", F.col("text")).count() == 0
