"""Conversation repair against a search over all edits, on made-up conversations with faults."""

import heapq
import random

import pytest

from haze.llm.repair import cheapest_edits, repair_conversations


def search(rows):
    """Cheapest edits by trying them in order of cost and text; rows are role initial and fault."""
    done, heap = set(), [(0, "", 0, 0)]
    while True:
        cost, edits, at, state = heapq.heappop(heap)
        if (at, state) in done:
            continue
        done.add((at, state))
        if at == len(rows) and state in (0, 3):
            return cost, edits
        turn = 3 if state == 2 else 2
        heapq.heappush(heap, (cost + 2, edits + "I", at, turn))
        if at < len(rows):
            role, fault = rows[at]
            heapq.heappush(heap, (cost + 3, edits + "D", at + 1, state))
            if fault not in "bd":
                cost += fault == "t"
                heapq.heappush(heap, (cost + 2, edits + "R", at + 1, turn))
                fits = {("s", 0): 1, ("u", 0): 2, ("u", 1): 2, ("u", 3): 2, ("a", 2): 3}.get((role, state))
                if fits:
                    heapq.heappush(heap, (cost, edits + "K", at + 1, fits))


def test_edits_match_a_full_search():
    rng = random.Random(3)
    some = ["".join(rng.choice("suuaaa-") + rng.choice("----tbd") for _ in range(rng.randint(0, 14))) for _ in range(3000)]
    some += ["a-" * 300, "u-a-" * 200, "s-" * 50, "-b" * 40, ("u-a-a-utsb" * 60)]
    found = cheapest_edits(sorted(set(some)))
    for conversation in set(some):
        assert found[conversation] == search([conversation[i:i + 2] for i in range(0, len(conversation), 2)])


def test_repaired_turns(spark):
    said = [(1, 1, "system", "Be brief."), (1, 2, "user", "Why?"), (1, 2, "user", "Why?"), (1, 5, "assistant", "Because"),
            (2, None, "assistant", "Hello."), (2, 4, None, "And you?"), (3, 1, "user", None), (4, 9, "user", " \n")]
    rows = [(*r, "extra") for r in said]
    found = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(
        rows, "conv_id long, turn int, role string, text string, cost string")).collect()}
    told = {k: [tuple(t) for t in r.repaired] for k, r in found.items()}
    assert told[1] == [("system", "Be brief."), ("user", "Why?"), ("assistant", "Because")]
    assert tuple(found[1])[1:8] == (2, 0, 1, 1, 1, 4, "KKDK")
    assert told[2] == [("user", "Hello."), ("assistant", "And you?")] and found[2].gaps == 0
    assert told[3] == told[4] == [] and found[4].audit == "D" and found[4].blank == 1


def test_long_conversation_and_empty_table(spark):
    rows = [(7, i, "user" if i % 2 else "assistant", f"Line {i}.") for i in range(1, 20001) if i % 5000]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = repair_conversations(turns).first()
    assert found.gaps == 3 and len(found.audit) >= len(rows) and found.cost == 3 * 2 + 2
    roles = [t.role for t in found.repaired]
    assert roles == ["user", "assistant"] * (len(roles) // 2)
    assert repair_conversations(turns.limit(0)).count() == 0


@pytest.mark.parametrize("rows", [[], ["u-"], ["a-"]])
def test_smallest_conversations(rows):
    assert cheapest_edits(["".join(rows)])["".join(rows)] == search(rows)
