"""Finding credentials: known forms by pattern, further ones by a learned grammar of their format."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.session import materialize

# The known forms, in the order in which spans that start together are listed: pattern, group to measure, least length.
KNOWN = {
    "assign": (
        re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
        2, 6,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
LEARNED = "format"
ORDER = {kind: place for place, kind in enumerate((*KNOWN, LEARNED))}
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]+")
SIGNS = "+/_=-"

# Strings per class from which the grammars are inferred, and how far each of them is read.
TRAINING_STRINGS = 400
EXAMPLE_LENGTH = 200
# Formats whose verdict a task remembers, to bound its memory.
REMEMBERED = 200_000
END = ""


def known_spans(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of the known forms: leftmost matches of each kind that are long enough."""
    found = [
        (match.start(), ORDER[kind], match.end())
        for kind, (pattern, group, least) in KNOWN.items()
        for match in pattern.finditer(text)
        if match.end(group) - match.start(group) >= least
    ]
    return [(start, list(ORDER)[kind], end) for start, kind, end in sorted(found)]


def letter_classes() -> dict[int, str]:
    """Letters and digits by class, so that a grammar holds formats and not values."""
    table = {}
    for chars, name in (("0123456789", "0"), ("abcdef", "a"), ("ghijklmnopqrstuvwxyz", "g"), ("ABCDEF", "A"), ("GHIJKLMNOPQRSTUVWXYZ", "G")):
        table |= dict.fromkeys(map(ord, chars), name)
    return table


CLASSES = letter_classes()


class Grammar:
    """A probabilistic automaton inferred from strings by merging prefix-tree states.

    Every prefix of the training strings is a state with the counts of what
    followed it. In breadth-first order each state is merged into the first
    kept state whose end and next-symbol frequencies, and those of all states
    reached from both, agree within a Hoeffding bound; otherwise it is kept
    (Carrasco and Oncina's ALERGIA, 1994). Strings longer than ``length`` are
    read as beginnings that far.
    """

    def __init__(self, strings: Iterable[str], length: int = EXAMPLE_LENGTH, confidence: float = 0.05) -> None:
        self.bound = math.sqrt(0.5 * math.log(2 / confidence))
        self.counts: list[Counter[str]] = [Counter()]
        self.next: list[dict[str, int]] = [{}]
        for string in sorted(strings):
            state = 0
            for symbol in string[:length].translate(CLASSES):
                self.counts[state][symbol] += 1
                if symbol not in self.next[state]:
                    self.next[state][symbol] = len(self.next)
                    self.counts.append(Counter())
                    self.next.append({})
                state = self.next[state][symbol]
            if len(string) <= length:
                self.counts[state][END] += 1
        self._merge_states()
        self.costs = [
            {s: math.log((n + 0.1) / (sum(c.values()) + 1)) for s, n in c.items()} for c in self.counts
        ]

    def _agree(self, a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            all_a, all_b = sum(self.counts[a].values()), sum(self.counts[b].values())
            if not all_a or not all_b:
                continue
            allowed = self.bound * (all_a**-0.5 + all_b**-0.5)
            for symbol in self.counts[a].keys() | self.counts[b].keys():
                if abs(self.counts[a][symbol] / all_a - self.counts[b][symbol] / all_b) > allowed:
                    return False
            pairs += [(self.next[a][s], self.next[b][s]) for s in self.next[b] if s in self.next[a]]
        return True

    def _fold(self, into: int, tree: int) -> None:
        """Add a subtree's counts to a kept state and, along its symbols, to those that follow."""
        pairs = [(into, tree)]
        while pairs:
            into, tree = pairs.pop()
            self.counts[into].update(self.counts[tree])
            for symbol, below in self.next[tree].items():
                if symbol in self.next[into]:
                    pairs.append((self.next[into][symbol], below))
                else:
                    self.next[into][symbol] = below

    def _merge_states(self) -> None:
        kept = [0]
        while True:
            known = set(kept)
            edge = next(((s, symbol) for s in kept for symbol in sorted(self.next[s]) if self.next[s][symbol] not in known), None)
            if edge is None:
                return
            state = self.next[edge[0]][edge[1]]
            same = next((other for other in kept if self._agree(other, state)), None)
            if same is None:
                kept.append(state)
            else:
                self.next[edge[0]][edge[1]] = same
                self._fold(same, state)

    def likelihood(self, symbols: str) -> float:
        """Mean log-likelihood per symbol class; what the grammar has never seen costs as much as 1 in 10,000."""
        state, total, unseen = 0, 0.0, math.log(1e-4)
        for symbol in symbols:
            total += self.costs[state].get(symbol, unseen)
            state = self.next[state].get(symbol, 0)
        return (total + self.costs[state].get(END, unseen)) / (len(symbols) + 1)


def candidates(text: str, known: list[tuple[int, str, int]], least: int) -> Iterator[tuple[int, int]]:
    """Runs of credential characters, without the parts that known spans take.

    What is left on either side of a known span is a run of its own, without the
    signs that separate it from the span.
    """
    taken = sorted((start, end) for start, _, end in known)
    for match in CANDIDATE.finditer(text):
        start, end = match.span()
        if end - start < least:
            continue
        for low, high in taken:
            if low < end and start < high:
                before = start + len(text[start:low].rstrip(SIGNS))
                if before - start >= least:
                    yield start, before
                start = max(start, high)
                start = end - len(text[start:end].lstrip(SIGNS))
        if end - start >= least:
            yield start, end


class Verdicts(dict):
    """Whether a format, a string of symbol classes, is that of a credential; remembered per format."""

    def __init__(self, kinds: list[tuple[Grammar, int]], ordinary: Grammar, margin: float) -> None:
        super().__init__()
        self.kinds, self.ordinary, self.margin = kinds, ordinary, margin

    def __missing__(self, symbols: str) -> bool:
        if len(self) >= REMEMBERED:
            self.clear()
        best = max((g.likelihood(symbols) for g, least in self.kinds if len(symbols) >= least), default=-math.inf)
        self[symbols] = found = best > self.ordinary.likelihood(symbols) + self.margin
        return found


SPAN = "struct<start:int,kind:string,end:int>"
FOUND = f"struct<known:array<{SPAN}>,learned:array<{SPAN}>>"
SPAN_TYPE = pa.struct([("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32())])
FOUND_TYPE = pa.struct([("known", pa.list_(SPAN_TYPE)), ("learned", pa.list_(SPAN_TYPE))])


class Smallest(dict):
    """The strings with the smallest hashes, ``size`` of them, however many are added."""

    def __init__(self, size: int) -> None:
        super().__init__()
        self.size, self.bound = size, 1 << 64

    def add(self, string: str) -> None:
        place = xxhash.xxh3_64_intdigest(string)
        if place < self.bound:
            self[string] = place
            if len(self) >= 2 * self.size:
                self.cut()

    def cut(self) -> None:
        kept = sorted(self.items(), key=lambda item: (item[1], item[0]))[: self.size]
        self.clear()
        self.update(kept)
        if len(kept) == self.size:
            self.bound = kept[-1][1]


def training_strings(texts: DataFrame, strings: int) -> dict[str, list[str]]:
    """At most ``strings`` distinct values per known kind and, as ``format``, of all other runs that are as long.

    Every text is read; the strings with the smallest hashes are taken, so each
    task sends no more than it may take itself.
    """

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {kind: Smallest(strings) for kind in ORDER}
        shortest = min(least for _, _, least in KNOWN.values())
        for batch in batches:
            for body in batch.column(0):
                text = body.as_py() or ""
                known = known_spans(text)
                for start, kind, end in known:
                    pattern, group, _ = KNOWN[kind]
                    found[kind].add(pattern.match(text, start, end)[group])
                for start, end in candidates(text, known, shortest):
                    found[LEARNED].add(text[start:end])
        for smallest in found.values():
            smallest.cut()
        rows = [(kind, value) for kind, values in found.items() for value in values]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.string()) for i in range(2)], ["kind", "value"])

    values = texts.mapInArrow(sampled, "kind string, value string").distinct()
    rows = materialize(values, "training_strings")
    # A top-k per class, so no class is gathered.
    picked = [rows.where(F.col("kind") == kind).orderBy(F.xxhash64("value"), "value").limit(strings) for kind in ORDER]
    taken = reduce(DataFrame.union, picked).collect()
    return {kind: [row["value"] for row in taken if row["kind"] == kind] for kind in ORDER}


def find_secrets(
    df: DataFrame, key: str = "doc_id", text: str = "text", strings: int = TRAINING_STRINGS, length: int = EXAMPLE_LENGTH,
    margin: float = 0.5,
) -> DataFrame:
    """Per row, its key and the spans of its credentials, as ``known`` and ``learned``.

    ``known`` holds the matches of the three known forms: a value assigned to a
    credential's name, an access key id, and a long run of lower-case hex. The
    values found label the training strings (at most ``strings`` per kind, read
    up to ``length`` characters) of one grammar per kind; one more is inferred
    from the other runs of credential characters. Every run outside the known
    spans, or the part of it that they leave, is scored: if a kind's grammar
    explains it better than the grammar of ordinary runs, by ``margin`` per
    symbol, it is a ``learned`` span. A kind judges runs that are at least as
    long as its shortest training string.

    Spans are arrays of (start, kind, end) in code points, end exclusive, in
    order of start and kind. Texts are read twice and never shuffled. Null and
    empty texts have no spans, repeated rows are kept, and where no labelled
    string exists nothing is learned.
    """
    strings_of = training_strings(df.select(F.col(text)), strings)
    ordinary = Grammar(strings_of.pop(LEARNED), length)
    kinds = [(Grammar(found, length), min(map(len, found))) for found in strings_of.values() if found]
    verdicts = df.sparkSession.sparkContext.broadcast((kinds, ordinary, margin))
    shortest = min((least for _, least in kinds), default=None)

    @F.arrow_udf(FOUND)
    def scanned(texts: pa.Array) -> pa.Array:
        secret, out = Verdicts(*verdicts.value), []
        for body in texts:
            body = body.as_py() or ""
            known = known_spans(body)
            runs = candidates(body, known, shortest) if shortest else ()
            learned = [(start, LEARNED, end) for start, end in runs if secret[body[start:end].translate(CLASSES)]]
            out.append({
                name: [{"start": start, "kind": kind, "end": end} for start, kind, end in spans]
                for name, spans in (("known", known), ("learned", learned))
            })
        return pa.array(out, FOUND_TYPE)

    return df.select(F.col(key), scanned.asNondeterministic()(F.col(text)).alias("_found")).select(key, "_found.*")
