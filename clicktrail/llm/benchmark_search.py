"""Finding passages of test sets in documents, with a Wu-Manber search over words."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cached_property, reduce

import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.running_totals import with_running_total
from clicktrail.session import materialize

WINDOW_WORDS = 13
# Windows of test text searched for at once: bounds what is sent to every executor.
WINDOWS_AT_ONCE = 200_000
# Longer items are cut into pieces of so many windows.
PIECE_WINDOWS = 1000
BLOCK = 3

# A word is a run of ASCII letters and digits and of bytes outside ASCII; A-Z count as a-z.
_WORD_BYTES = bytes(
    b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 0x20
    for b in range(256)
)

SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
FOUND = "struct<n_words:bigint,spans:array<struct<start:bigint,end:bigint>>,items:array<string>>"


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_WORD_BYTES).split()


class WindowSearch:
    """Wu-Manber tables for windows that all have ``length`` words.

    The last ``BLOCK`` words under the window being tried say how far it can
    move: a block that occurs in no test window lets it skip to just past the
    block's start. A shift of 0 means that some test window ends in this block;
    the windows in that bucket are then compared word for word.
    """

    def __init__(self, length: int) -> None:
        self.length = length
        self.block = min(BLOCK, length)
        self.skip = length - self.block + 1
        self.shifts: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[tuple[bytes, ...], set[str]]] = defaultdict(dict)

    def add(self, window: tuple[bytes, ...], item: str) -> None:
        for end in range(self.block, self.length + 1):
            block = window[end - self.block : end]
            self.shifts[block] = min(self.shifts.get(block, self.skip), self.length - end)
        self.buckets[window[-self.block :]].setdefault(window, set()).add(item)

    def find(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """(start, items) of every occurrence."""
        shifts, buckets, block, length, skip = self.shifts, self.buckets, self.block, self.length, self.skip
        end, last = length, len(words)
        while end <= last:
            tail = tuple(words[end - block : end])
            shift = shifts.get(tail, skip)
            if shift:
                end += shift
                continue
            items = buckets[tail].get(tuple(words[end - length : end]))
            if items:
                yield end - length, items
            end += 1


def build_search(items: Iterable[tuple[str, list[bytes]]]) -> list[WindowSearch]:
    """One search per window length: the full length, and that of each shorter item."""
    searches: dict[int, WindowSearch] = {}
    for item, words in items:
        length = min(WINDOW_WORDS, len(words))
        if length:
            search = searches.setdefault(length, WindowSearch(length))
            for start in range(len(words) - length + 1):
                search.add(tuple(words[start : start + length]), item)
    return list(searches.values())


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def cut_items(texts: pa.Array) -> pa.Array:
    """The words of each text in pieces, which overlap so that every window lies whole in one of them."""
    out = []
    for body in texts.cast(pa.binary()):
        words = words_of(body.as_py())
        starts = range(0, max(len(words) - WINDOW_WORDS + 1, 1), PIECE_WINDOWS) if words else ()
        out.append([b" ".join(words[start : start + PIECE_WINDOWS + WINDOW_WORDS - 1]) for start in starts])
    return pa.array(out, pa.list_(pa.binary()))


def item_blocks(benchmark: DataFrame, item: str, text: str) -> DataFrame:
    """``item, piece, block``: the test items, dealt to blocks of at most ``WINDOWS_AT_ONCE`` words and one piece."""
    pieces = benchmark.select(
        F.coalesce(F.col(item).cast("string"), F.lit("None")).alias("item"),
        F.explode(F.arrow_udf(cut_items, "array<binary>")(F.col(text))).alias("piece"),
    )
    words = F.size(F.split(F.col("piece").cast("string"), " "))
    placed = with_running_total(pieces, F.lit(0), "piece", words, "before")
    return placed.select("item", "piece", F.floor(F.col("before") / WINDOWS_AT_ONCE).cast("int").alias("block"))


class ItemBlock:
    """One block of test items. Its search tables are built where they are used, once per worker process."""

    def __init__(self, items: list[tuple[str, bytes]]) -> None:
        self.items = items

    @cached_property
    def searches(self) -> list[WindowSearch]:
        return build_search((item, piece.split()) for item, piece in self.items)


def _search_for(block: Broadcast, text: str) -> Column:
    """The number of words, the hit spans and the items of each text."""

    @F.arrow_udf(FOUND)
    def search(texts: pa.Array) -> pa.Array:
        counts, spans, names = [], [], []
        for body in texts.cast(pa.binary()):
            words = words_of(body.as_py())
            hits: list[tuple[int, int]] = []
            items: set[str] = set()
            for table in block.value.searches:
                for start, those in table.find(words):
                    hits.append((start, start + table.length))
                    items |= those
            counts.append(len(words))
            spans.append([{"start": start, "end": end} for start, end in merged(hits)])
            names.append(sorted(items))
        columns = [pa.array(counts, pa.int64()), pa.array(spans, pa.list_(SPAN_TYPE)), pa.array(names, pa.list_(pa.string()))]
        return pa.StructArray.from_arrays(columns, ["n_words", "spans", "items"])

    # Not to be evaluated again for a filter on its result.
    return search.asNondeterministic()(F.col(text))


def covered(spans: Column) -> Column:
    """How many words lie in any of the spans."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("reach"))
    return F.aggregate(F.array_sort(spans), start, lambda done, span: F.struct(
        (done["n"] + F.greatest(span["end"] - F.greatest(span["start"], done["reach"]), F.lit(0))).alias("n"),
        F.greatest(done["reach"], span["end"]).alias("reach"),
    ))["n"]


def _free_name(df: DataFrame, name: str) -> str:
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Add what each document shares with the test items.

    A window is 13 consecutive words of an item, or all words of a shorter one.
    Adds ``n_words``; ``n_hit``, the words inside any occurrence of a window;
    ``items``, the sorted ids (as text) of the items with an occurring window;
    and ``contaminated``: at least a twentieth of the words are hit.

    The test items are dealt to blocks of about 200,000 windows, and executors
    hold one block at a time. With a single block, documents are read once and
    never shuffled. A larger test set takes one more pass over the texts per
    block; the documents are then stored once, each pass writes only what it
    finds, and one join brings the finds together.

    Null and empty texts have no words and are clean, repeated items count
    once, a null item id is the text ``None``, and an empty test set finds
    nothing. Existing columns of the added names are replaced.
    """
    spark = docs.sparkSession
    blocks = materialize(item_blocks(benchmark, item, item_text), "benchmark_blocks")

    def sent(number: int) -> Broadcast:
        rows = blocks.where(F.col("block") == number).select("item", "piece").collect()
        return spark.sparkContext.broadcast(ItemBlock([(r["item"], bytes(r["piece"])) for r in rows]))

    last = blocks.agg(F.max("block")).first()[0] or 0
    first, own = sent(0), _free_name(docs, "_found")
    found = docs.withColumn(own, _search_for(first, text))
    spans, items = F.col(own)["spans"], F.col(own)["items"]
    if last:
        row, more = _free_name(docs, "_row"), _free_name(docs, "_more")
        stored = materialize(found.withColumn(row, F.monotonically_increasing_id()), "first_block")
        first.unpersist()
        passes = []
        for number in range(1, last + 1):
            block = sent(number)
            hits = stored.select(row, _search_for(block, text).alias(more)).where(F.size(F.col(more)["spans"]) > 0)
            passes.append(materialize(hits, "further_block"))
            block.unpersist()
        gathered = reduce(DataFrame.unionByName, passes).groupBy(row).agg(F.collect_list(more).alias(more))
        found = stored.join(gathered, row, "left").drop(row)
        spans, items = (
            F.concat(column, F.coalesce(F.flatten(F.col(more)[name]), F.array()))
            for column, name in ((spans, "spans"), (items, "items"))
        )
        items = F.array_sort(F.array_distinct(items))
    added = {"n_words": F.col(own)["n_words"], "n_hit": covered(spans), "items": items}
    scratch = (own, more) if last else (own,)
    return (
        found.withColumns(added)
        .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))
        .drop(*scratch)
    )
