"""Repairs of conversations, against a search that tries every edit. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from clicktrail.llm import conversation_repair

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def faults_of(rows):
    """First fault of each row, in order."""
    found, seen = [], set()
    for _, role, text in rows:
        body = text.strip(" \t\n\x0b\x0c\r")
        found.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None)
        seen.add((role, text))
    return found


def plain_repair(rows):
    """(cost, letters, repaired turns) of the best of all edits, without dropping any history early."""
    histories = {"": [(0, "", ())]}
    for (_, role, text), fault in zip(rows, faults_of(rows), strict=True):
        after = []
        for cost, letters, turns in (h for hs in inserted(histories).values() for h in hs):
            after.append((cost + 3, letters + "D", turns))
            if fault not in ("blank", "duplicate"):
                more = cost + (fault == "truncated")
                after.append((more, letters + "K", (*turns, (role, text))))
                after += [(more + 2, letters + "R", (*turns, (r, text))) for r in ("user", "assistant")]
        histories = {"": [h for h in after if re.fullmatch("(s?(ua)*u?)?", initials(h[2]))]}
    return min(h for h in inserted(histories)[""] if re.fullmatch("(s?(ua)+)?", initials(h[2])))


def initials(turns):
    return "".join(role[:1] for role, _ in turns)


def inserted(histories):
    found = list(histories[""])
    for cost, letters, turns in list(found):
        for roles in (("user",), ("assistant",), ("user", "assistant"), ("assistant", "user")):
            more = (cost + 2 * len(roles), letters + "I" * len(roles), (*turns, *((r, "") for r in roles)))
            if re.fullmatch("(s?(ua)*u?)?", initials(more[2])):
                found.append(more)
    return {"": found}


def made_up_conversations():
    draw = random.Random(8)
    for conversation in range(250):
        turns = sorted(draw.sample(range(9), draw.randrange(0, 5)))
        yield conversation, [
            (turn, draw.choice(("user", "assistant", "user", "assistant", "system", "tool", " ")),
             draw.choice(("Yes.", "No!", "Why? ", "and then", "", " \n", f"Line {turn}.", f"Line {turn}.")))
            for turn in turns
        ]


def test_repairs_are_the_cheapest_and_first(spark):
    conversations = dict(made_up_conversations())
    rows = [(c, *row) for c, turns in conversations.items() for row in turns]
    df = spark.createDataFrame(random.Random(1).sample(rows, len(rows)), SCHEMA)
    found = {r["conv_id"]: r for r in conversation_repair.summarize_repairs(df).collect()}
    assert set(found) == {c for c, turns in conversations.items() if turns}
    for conversation, row in found.items():
        turns = conversations[conversation]
        cost, letters, repaired = plain_repair(turns)
        faults, numbers = faults_of(turns), [t for t, _, _ in turns]
        assert (row["cost"], row["audit"]) == (cost, letters), turns
        assert row["repaired_sha256"] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest()
        assert (row["blank"], row["duplicate"], row["truncated"]) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        assert row["gaps"] == max(numbers) - min(numbers) + 1 - len(set(numbers))
        pairs = [a[1][:1] + b[1][:1] for a, b in zip(turns, turns[1:], strict=False)]
        assert row["illegal"] == sum(p not in ("su", "ua", "au") for p in pairs)


def test_edits_leave_memory_once_they_are_final():
    repair, held, given = conversation_repair.Repair(), 0, 0
    for number in range(20_000):
        role = "assistant" if number % 2 else "user"
        turn = conversation_repair.Turn(number, role, f"Line {number}.", None, False, 0)
        given += len(list(repair.add(turn)))
        held = max(held, number + 1 - given)
    assert held < 10 and given + len(list(repair.finish())) == 20_000


def test_long_ties_stay_open_and_are_settled_on_whole_histories():
    # Every turn must be given a role, so which one is too many stays open to the end.
    repair = conversation_repair.Repair()
    steps = [s for n in range(30_001) for s in repair.add(conversation_repair.Turn(n, "tool", f"{n}.", None, False, 0))]
    letters = "".join(s.edits for s in (*steps, *repair.finish()))
    assert not steps and letters == "D" + "R" * 30_000


def test_edits_of_odd_rows(spark):
    rows = [
        (1, None, "user", "First."), (1, 0, "user", "Hi."), (1, 0, "user", "Hi."), (1, 5, None, None), (1, 6, "assistant", "word " * 200_000 + "."),
        (2, 1, "assistant", "So"), (None, 1, "user", "Lost."), (None, 2, "assistant", "Found."),
    ]
    df = spark.createDataFrame([(*r, "x", "y") for r in rows], f"{SCHEMA}, place string, edit string")
    found = conversation_repair.repair_conversations(df).orderBy("conv_id", "place").collect()
    assert [(r["conv_id"], r["edit"], r["role"], r["fault"]) for r in found] == [
        (None, "K", "user", None), (None, "K", "assistant", None),
        (1, "K", "user", None), (1, "I", "assistant", None), (1, "K", "user", None),
        (1, "D", "user", "duplicate"), (1, "D", " ", "blank"), (1, "K", "assistant", None),
        (2, "D", "assistant", "truncated"),
    ]
    assert sum(r["missing_turns"] for r in found) == 4
    empty = spark.createDataFrame([], SCHEMA)
    assert conversation_repair.repair_conversations(empty).count() == conversation_repair.summarize_repairs(empty).count() == 0
