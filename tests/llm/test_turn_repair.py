import heapq
import random
import re

import pytest

from gridmart.llm import turn_repair

SOUND = re.compile(r"(s?(ua)+)?\Z")


def plain_repair(turns):
    """Cheapest edits by trying all edit sequences in order of cost, then letters.

    ``turns`` are (initial, must go, truncated)."""
    heap = [(0, "", 0, "")]
    while True:
        cost, audit, at, roles = heapq.heappop(heap)
        if at == len(turns) and SOUND.match(roles):
            return cost, audit
        if audit[-3:] != "III":
            for r in "ua":
                heapq.heappush(heap, (cost + 2, audit + "I", at, roles + r))
        if at < len(turns):
            initial, must_go, truncated = turns[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, roles))
            if not must_go:
                heapq.heappush(heap, (cost + truncated, audit + "K", at + 1, roles + initial))
                for r in "ua":
                    heapq.heappush(heap, (cost + 2 + truncated, audit + "R", at + 1, roles + r))


def code(initial, must_go, truncated):
    return "x" if must_go else initial.upper() if truncated else initial


def test_cheapest_repair_matches_all_sequences():
    draw = random.Random(5)
    for _ in range(150):
        turns = [(draw.choice("suuaao"), draw.random() < 0.2, int(draw.random() < 0.3))
                 for _ in range(draw.randint(0, 4))]
        codes = "".join(code(*t) for t in turns)
        assert turn_repair.cheapest_repair(codes) == plain_repair(turns), codes


def test_pieces_give_the_same_repair(monkeypatch):
    draw = random.Random(6)
    conversations = ["".join(draw.choices("suaxoUA", k=draw.randint(5, 40))) for _ in range(60)]
    whole = [turn_repair.cheapest_repair(c) for c in conversations]
    monkeypatch.setattr(turn_repair, "PIECE", 4)
    assert [turn_repair.cheapest_repair(c) for c in conversations] == whole


def test_long_conversation_is_repaired():
    cost, audit = turn_repair.cheapest_repair("s" + "uaaU" * 5000)
    assert len(audit.replace("I", "")) == 20001 and cost > 0


def repaired(spark, rows):
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost string")
    found = turn_repair.ordered_turns(table).select("conv_id", turn_repair.repair("turns").alias("r"))
    return {r.conv_id: r.r for r in found.collect()}


def test_faults_and_repaired_turns(spark):
    # Conversations made up for the test.
    found = repaired(spark, [
        (1, 0, "user", "Hi.", "x"), (1, 1, "assistant", "Hello!", "x"),
        (2, 5, "assistant", "Yes. \n", None), (2, 2, "user", "Why", None), (2, 2, "user", "Why", None),
        (3, None, None, None, None),
        (4, None, None, "Words.", None), (4, 1, "assistant", " \t", None),
        (5, 1, "system", "Be kind.", None), (5, 1, "tool", "ok.", None),
        (None, 1, "user", "No number.", None),
    ])
    assert found[1].asDict(True) == {
        "gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "cost": 0, "audit": "KK",
        "repaired": [{"role": "user", "text": "Hi."}, {"role": "assistant", "text": "Hello!"}]}
    assert (found[2].gaps, found[2].truncated, found[2].duplicate, found[2].illegal) == (2, 1, 1, 1)
    assert (found[2].cost, found[2].audit) == (4, "KDK")
    assert found[3].asDict() == {"gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "cost": 0,
                                 "audit": "", "repaired": []}
    assert (found[4].blank, found[4].cost, found[4].audit) == (1, 6, "DD")
    assert (found[5].illegal, found[5].cost, found[5].audit) == (1, 4, "KIR")
    assert [tuple(t) for t in found[None].repaired] == [("user", "No number."), ("assistant", "")]


def test_empty_table(spark):
    assert repaired(spark, []) == {}


@pytest.mark.parametrize("audit, roles", [("KIK", "uau"), ("IKRD", "uau")])
def test_new_roles_follow_from_their_place(audit, roles):
    turns = [("user", "a"), ("user", "b")] if audit == "KIK" else [("assistant", "a"), ("tool", "b"), ("user", "c")]
    assert "".join(r[0] for r, _ in turn_repair.apply_edits(turns, audit)) == roles
