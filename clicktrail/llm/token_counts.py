"""Counting word pieces in linear time, without building the pieces."""

from __future__ import annotations

import json
from collections.abc import Iterable

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Added to the last byte of a word, and of the pieces that close one: those match only there, and no others do.
LAST = 256
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# Words remembered per task, to bound its memory.
REMEMBERED = 200_000


def with_last_marked(word: bytes) -> tuple[int, ...]:
    return (*word[:-1], word[-1] + LAST)


class PieceCounter(dict):
    """Number of longest-match-first pieces of a word, remembered per word.

    The vocabulary is a trie over bytes, the last byte of a word being marked. When no edge fits the next byte, the
    pieces matched so far are settled: a state's failure link leads to the
    state of what remains unmatched, and the number of pieces popped on the way
    is stored with the link. Each byte is read once, so a word takes time
    linear in its length however long the vocabulary's pieces are (Song et al.,
    "Fast WordPiece Tokenization", 2021). A word that the vocabulary cannot
    spell counts as one unknown piece.
    """

    def __init__(self, pieces: Iterable[tuple[int, ...]]) -> None:
        super().__init__()
        self.edges: list[dict[int, int]] = [{}]
        ends = set()
        for piece in pieces:
            state = 0
            for byte in piece:
                after = self.edges[state].get(byte)
                if after is None:
                    after = self.edges[state][byte] = len(self.edges)
                    self.edges.append({})
                state = after
            if state:
                ends.add(state)
        self._link(ends)

    def _link(self, ends: set[int]) -> None:
        self.fail = [-1] * len(self.edges)
        self.popped = [0] * len(self.edges)
        level = [0]
        while level:
            below = []
            for parent in level:
                for byte, state in self.edges[parent].items():
                    below.append(state)
                    if state in ends:
                        self.fail[state], self.popped[state] = 0, 1
                        continue
                    rest, popped = self.fail[parent], self.popped[parent]
                    while rest >= 0 and byte not in self.edges[rest]:
                        popped += self.popped[rest]
                        rest = self.fail[rest]
                    if rest >= 0:
                        self.fail[state], self.popped[state] = self.edges[rest][byte], popped
            level = below

    def __missing__(self, word: str) -> int:
        edges, state, count = self.edges, 0, 0
        for byte in with_last_marked(word.encode()):
            while byte not in edges[state]:
                count += self.popped[state]
                state = self.fail[state]
                if state < 0:
                    return self._remember(word, 1)
            state = edges[state][byte]
        while state > 0:
            count += self.popped[state]
            state = self.fail[state]
        return self._remember(word, count if state == 0 else 1)

    def _remember(self, word: str, count: int) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = count
        return count

    def __reduce__(self):
        return _restored, (self.edges, self.fail, self.popped)


def _restored(edges: list[dict[int, int]], fail: list[int], popped: list[int]) -> PieceCounter:
    counter = PieceCounter(())
    counter.edges, counter.fail, counter.popped = edges, fail, popped
    return counter


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in byte-level vocabularies: printable ones as they are, the rest from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


def read_pieces(path: str) -> list[tuple[int, ...]]:
    """The pieces of a byte-level vocabulary file (JSON) whose pieces mark the ends of words."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    suffix, letters = model["end_of_word_suffix"], _byte_letters()
    if not suffix:
        raise ValueError(f"{path} has no suffix for the ends of words")
    pieces = []
    for piece in model["vocab"]:
        body = piece.removesuffix(suffix)
        if body and all(letter in letters for letter in body):
            text = bytes(letters[c] for c in body)
            pieces.append(tuple(text) if body == piece else with_last_marked(text))
    return pieces


def count_tokens(df: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Add ``n_pretokens`` (words, digits and runs of signs) and ``n_tokens`` (their pieces).

    Texts are lower-cased; every word is cut greedily into the longest pieces of
    the vocabulary file, which the driver reads and sends to the executors (a
    few MB). Null and empty texts have 0 of both. Columns of these names are replaced.
    """
    counter = df.sparkSession.sparkContext.broadcast(PieceCounter(read_pieces(vocabulary)))

    @F.arrow_udf("struct<n_pretokens:bigint,n_tokens:bigint>")
    def counted(texts: pa.Array) -> pa.Array:
        pieces_of, words, tokens = counter.value.__getitem__, [], []
        for body in texts:
            found = WORDS.findall((body.as_py() or "").lower())
            words.append(len(found))
            tokens.append(sum(map(pieces_of, found)))
        return pa.StructArray.from_arrays([pa.array(words, pa.int64()), pa.array(tokens, pa.int64())], ["n_pretokens", "n_tokens"])

    names = [c for c in df.columns if c not in ("n_pretokens", "n_tokens")]
    rows = df.select(F.struct(*(F.col(f"`{c}`") for c in names)).alias("row"), counted(F.col(text)).alias("counted"))
    return rows.select("row.*", "counted.*")
