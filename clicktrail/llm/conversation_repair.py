"""Repairing the structure of conversations with the cheapest edits."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import chain, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROLES = {"u": "user", "a": "assistant"}
LEGAL_PAIRS = {"su", "ua", "au"}
# What the last turn can be followed by; "" is the beginning.
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
# What it costs at most to go on from the first of two last turns as one would from the second.
BRIDGES = {
    ("", "s"): 0, ("", "u"): 2, ("", "a"): 0, ("s", ""): 4, ("s", "u"): 2, ("s", "a"): 4,
    ("u", ""): 5, ("u", "s"): 2, ("u", "a"): 2, ("a", ""): 3, ("a", "s"): 0, ("a", "u"): 2,
}
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

EDIT_FIELDS = [
    ("place", pa.int64()), ("edit", pa.string()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()),
    ("fault", pa.string()), ("illegal", pa.bool_()), ("missing_turns", pa.int64()), ("cost", pa.int64()),
]
EDITS = "place bigint, edit string, turn bigint, role string, text string, fault string, illegal boolean, missing_turns bigint, cost bigint"
SUMMARY_FIELDS = [
    *((c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
    ("audit", pa.string()), ("repaired_sha256", pa.string()),
]
SUMMARY = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, repaired_sha256 string"
ROWS_AT_ONCE = 2000


class Turn(NamedTuple):
    """One turn as it came in, with what is wrong with it."""

    turn: int | None
    role: str
    text: str
    fault: str | None
    illegal: bool
    missing_turns: int


class Step:
    """A node of the backpointer tree: the edits at one turn, after those of its parent."""

    __slots__ = ("children", "cost", "edits", "end", "parent", "turn")

    def __init__(self, parent: Step | None, turn: Turn | None, edits: str, end: str, cost: int) -> None:
        self.parent, self.turn, self.edits, self.end, self.cost = parent, turn, edits, end, cost
        self.children: list[Step] = []
        if parent is not None:
            parent.children.append(self)


def insertions() -> dict[str, list[tuple[str, str]]]:
    """From each last turn: the ways to go on by inserted turns, as (edits, last turn)."""
    ways = {}
    for start in FOLLOWERS:
        ways[start], end = [("", start)], start
        for count in (1, 2):
            end = "a" if end == "u" else "u"
            ways[start].append((INSERT * count, end))
    return ways


INSERTIONS = insertions()


def transitions(initial: str, deleted: bool, truncated: bool) -> list[tuple[str, str, str, int]]:
    """(from, edits, to, cost) of everything that can be done at a turn with this role initial."""
    found = [(start, DELETE, start, COSTS[DELETE]) for start in FOLLOWERS]
    if deleted:
        return found
    for start, ways in INSERTIONS.items():
        for edits, last in ways:
            for end in FOLLOWERS[last]:
                edit = KEEP if end == initial else REROLE
                if edit == KEEP or end in ROLES:
                    found.append((start, edits + edit, end, len(edits) * COSTS[INSERT] + COSTS[edit] + truncated))
    return found


class Repair:
    """Viterbi search for the cheapest edits that make the roles ``(s?(ua)+)?``.

    One survivor is kept per possible last turn: the cheapest history that ends
    in it and, among equally cheap ones, the one whose edit letters come first.
    Histories form a tree in which each node knows how many lead on from it.
    Branches without survivors are cut off, and once all survivors share an ancestor, the
    edits up to it are final and leave memory. No two survivors' letters are
    prefixes of one another, so what they are followed by cannot change their
    order: it is carried along as a rank, which compares whole unresolved
    histories without walking them.
    """

    def __init__(self) -> None:
        self.root = Step(None, None, "", "", 0)
        self.survivors = {"": self.root}
        self.known: dict[tuple[str, bool, bool], list[tuple[str, str, str, int]]] = {}

    def add(self, turn: Turn) -> Iterator[Step]:
        kind = (turn.role[:1], turn.fault in (BLANK, DUPLICATE), turn.fault == TRUNCATED)
        if kind not in self.known:
            self.known[kind] = transitions(*kind)
        # Survivors are in the order of their letters.
        rank = {end: place for place, end in enumerate(self.survivors)}
        best: dict[str, tuple[int, int, str, str]] = {}
        for start, edits, end, cost in self.known[kind]:
            if start in rank:
                way = (self.survivors[start].cost + cost, rank[start], edits, start)
                if end not in best or way < best[end]:
                    best[end] = way
        # A history that another one undercuts whatever comes next is given up, so that the rest can settle.
        hopeless = {b for (a, b), more in BRIDGES.items() if a in best and b in best and best[a][0] + more < best[b][0]}
        ordered = sorted((item for item in best.items() if item[0] not in hopeless), key=lambda item: item[1][1:])
        survivors = {end: Step(self.survivors[start], turn, edits, end, cost) for end, (cost, _, edits, start) in ordered}
        for old in self.survivors.values():
            self._release(old)
        self.survivors = survivors
        yield from self._settled()

    def _release(self, step: Step) -> None:
        """Cut off a branch that has no survivor."""
        while not step.children and step is not self.root:
            step.parent.children.remove(step)
            step = step.parent

    def _settled(self) -> Iterator[Step]:
        """The steps that all survivors have in common and that were not given out yet."""
        while len(self.root.children) == 1:
            self.root = self.root.children[0]
            self.root.parent = None
            yield self.root

    def finish(self) -> Iterator[Step]:
        """The remaining steps of the best history, with the turns inserted at the end as a last one."""
        ways = [
            (step.cost + len(edits) * COSTS[INSERT], rank, edits, step)
            for rank, step in enumerate(self.survivors.values()) for edits, end in INSERTIONS[step.end] if end in ENDS
        ]
        cost, _, edits, step = min(ways, key=lambda way: way[:3])
        path = [Step(None, None, edits, "", cost)] if edits else []
        while step is not self.root:
            path.append(step)
            step = step.parent
        yield from reversed(path)


def edit_rows(step: Step, last: str) -> Iterator[dict]:
    """What a step does, as one row per edit; ``last`` is the initial of the turn before."""
    for edit in step.edits:
        if edit == INSERT:
            last = "a" if last == "u" else "u"
            yield {"edit": edit, "role": ROLES[last], "text": "", "illegal": False, "missing_turns": 0, "cost": COSTS[edit]}
        else:
            turn = step.turn
            unfinished = edit != DELETE and turn.fault == TRUNCATED
            role = ROLES[step.end] if edit == REROLE else turn.role
            yield turn._asdict() | {"edit": edit, "role": role, "cost": COSTS[edit] + unfinished}


def repaired(turns: Iterator[dict]) -> Iterator[dict]:
    """The edits of a series of conversations, each of them a row."""
    repair, conversation, place, last, before, number = None, None, 0, "", None, None

    def rows(steps: Iterator[Step]) -> Iterator[dict]:
        nonlocal place, last
        for step in steps:
            for row in edit_rows(step, last):
                place += 1
                yield {"conversation": conversation, "place": place} | row
            last = step.end

    for row in turns:
        if repair is None or row["conversation"] != conversation:
            if repair is not None:
                yield from rows(repair.finish())
            repair, conversation, place, last, before, number = Repair(), row["conversation"], 0, "", None, None
        initial, turn = row["role"][:1], row["turn"]
        missing = max(turn - number - 1, 0) if turn is not None and number is not None else 0
        illegal = before is not None and before + initial not in LEGAL_PAIRS
        before, number = initial, number if turn is None else turn
        yield from rows(repair.add(Turn(turn, row["role"], row["text"], row["fault"], illegal, missing)))
    if repair is not None:
        yield from rows(repair.finish())


def summarized(edits: Iterator[dict]) -> Iterator[dict]:
    """One row per conversation of a series of edits."""
    summary, audit, digest = None, [], None

    def finished() -> dict:
        return summary | {"audit": "".join(audit), "repaired_sha256": digest.hexdigest()}

    for row in edits:
        if summary is None or row["conversation"] != summary["conversation"]:
            if summary is not None:
                yield finished()
            summary = {"conversation": row["conversation"]} | dict.fromkeys((n for n, t in SUMMARY_FIELDS if t == pa.int64()), 0)
            audit, digest, separator = [], hashlib.sha256(), ""
        audit.append(row["edit"])
        if row["edit"] != DELETE:
            digest.update(f"{separator}{row['role']}:{row['text']}".encode())
            separator = "\n"
        if row.get("fault"):
            summary[row["fault"]] += 1
        summary["gaps"] += row["missing_turns"]
        summary["illegal"] += row["illegal"]
        summary["cost"] += row["cost"]
    if summary is not None:
        yield finished()


def _in_batches(made: Callable[[Iterator[dict]], Iterator[dict]], fields: list) -> Callable:
    """Run ``made`` over the rows of a partition, a few rows at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([("conversation", first.schema.field("conversation").type), *fields])
        turns = (row for batch in chain([first], batches) for part in range(0, len(batch), ROWS_AT_ONCE) for row in batch.slice(part, ROWS_AT_ONCE).to_pylist())
        out = made(turns)
        while rows := list(islice(out, ROWS_AT_ONCE)):
            yield pa.RecordBatch.from_pylist(rows, schema)

    return run


def _in_order(df: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """The turns of each conversation one after another in one partition, with the first fault of each.

    One shuffle: the search for earlier copies works inside the same partitions.
    """
    named = df.select(
        F.col(conversation).alias("conversation"), F.col(turn).cast("long").alias("turn"),
        F.coalesce(F.col(role), F.lit(" ")).alias("role"), F.coalesce(F.col(text), F.lit(" ")).alias("text"),
    ).repartition("conversation")
    earlier = Window.partitionBy("conversation", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    body = F.rtrim("text", F.lit(" \t\n\x0b\x0c\r"))
    fault = (
        F.when(body == "", BLANK)
        .when(F.row_number().over(earlier) > 1, DUPLICATE)
        .when(~F.substring(body, -1, 1).isin(".", "!", "?"), TRUNCATED)
    )
    return named.withColumn("fault", fault).sortWithinPartitions("conversation", F.col("turn").asc_nulls_first(), "role", "text")


def repair_conversations(
    df: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per edit that gives every conversation a sound structure at the least cost.

    A sound conversation is empty or has an optional system turn followed by
    pairs of a user and an assistant turn; roles are told by their initials. A
    turn is kept (``K``, free), given the role that fits (``R``, 2) or deleted
    (``D``, 3), and an empty user or assistant turn can be inserted (``I``, 2).
    Blank turns and repetitions of an earlier role and text must go; a turn that
    ends in the middle of a sentence costs 1 more if it stays. Of equally cheap
    repairs, the one whose letters come first is taken.

    ``place`` numbers the edits of a conversation; those other than ``D``, in
    this order, are the repaired conversation. ``fault`` is what was wrong with
    the turn (``blank``, ``duplicate`` or ``truncated``, the first that holds),
    ``illegal`` whether it could not follow the turn before it, and
    ``missing_turns`` how many turn numbers are missing before it.

    Conversations are read as a sorted stream: edits leave memory as soon as no
    later turn can change them. Null roles and texts count as one space, null
    turns come first, equal turns are ordered by role and text, and a null
    conversation is one of its own. Other columns are not returned.
    """
    turns = _in_order(df, conversation, turn, role, text)
    kind = turns.schema["conversation"].dataType.simpleString()
    edits = turns.mapInArrow(_in_batches(repaired, EDIT_FIELDS), f"conversation {kind}, {EDITS}")
    return edits.withColumnRenamed("conversation", conversation)


def summarize_repairs(
    df: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per conversation: what ``repair_conversations`` found and did.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate``,
    ``truncated`` and ``illegal`` count turns; ``cost`` is that of all edits and
    ``audit`` their letters; ``repaired_sha256`` is the hash of the repaired
    turns as lines ``role:text``.
    """
    turns = _in_order(df, conversation, turn, role, text)
    kind = turns.schema["conversation"].dataType.simpleString()
    made = _in_batches(lambda rows: summarized(repaired(rows)), SUMMARY_FIELDS)
    return turns.mapInArrow(made, f"conversation {kind}, {SUMMARY}").withColumnRenamed("conversation", conversation)
