"""Finding license notices in documents: an exact set-similarity join of text blocks with templates."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.benchmark_search import words_of
from clicktrail.llm.license_notices import NOTICES, PHRASES
from clicktrail.session import materialize

CONTAINED = 0.8
SHORTEST_BLOCK = 8

SCANNED = (
    "struct<n_words:bigint,phrases:array<struct<start:bigint,label:string>>,"
    "blocks:array<struct<scale:int,start:bigint,words:array<int>>>>"
)
SCANNED_TYPE = pa.struct([
    ("n_words", pa.int64()),
    ("phrases", pa.list_(pa.struct([("start", pa.int64()), ("label", pa.string())]))),
    ("blocks", pa.list_(pa.struct([("scale", pa.int32()), ("start", pa.int64()), ("words", pa.list_(pa.int32()))]))),
])
MATCHES = "array<struct<start:bigint,label:string,share:double>>"


class Template(NamedTuple):
    """A notice as the sorted numbers of its different words, rarest first, and how many of them a block must hold."""

    label: str
    scale: int
    words: list[int]
    least: int

    def prefix(self) -> list[int]:
        """A block that holds none of these words lacks too many."""
        return self.words[: len(self.words) - self.least + 1]


def word_frequencies(docs: DataFrame, text: str, words: set[bytes]) -> dict[bytes, int]:
    """How often each of the given words occurs in all texts; one row per word reaches the driver."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for body in batch.column(0):
                counts.update(filter(words.__contains__, words_of(body.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    found = docs.select(F.col(text).cast("binary")).mapInArrow(counted, "word binary, n bigint")
    return {bytes(r["word"]): r["n"] for r in found.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def made_templates(notices: Sequence[tuple[str, str]], numbers: dict[bytes, int], contained: float) -> list[Template]:
    made = []
    for label, notice in notices:
        words = words_of(notice.encode())
        scale = max(SHORTEST_BLOCK, 1 << (len(words) - 1).bit_length())
        own = sorted({numbers[w] for w in words})
        made.append(Template(label, scale, own, math.ceil(contained * len(own))))
    return made


def phrase_places(words: list[bytes], phrases: list[tuple[str, list[bytes]]]) -> list[tuple[int, str]]:
    """(start, label) of every place where a phrase's words stand one after another."""
    found = []
    for label, phrase in phrases:
        end = len(phrase) - 1
        try:
            while True:
                end = words.index(phrase[-1], end) + 1
                if words[end - len(phrase) : end] == phrase:
                    found.append((end - len(phrase), label))
        except ValueError:
            pass
    return sorted(found)


def candidate_blocks(words: list[bytes], numbers: dict[bytes, int], templates: list[Template]) -> Iterator[tuple[int, int, list[int]]]:
    """(scale, start, template words) of the blocks that hold a word of some template's prefix and enough words."""
    least, rare = {}, defaultdict(set)
    for template in templates:
        least[template.scale] = min(least.get(template.scale, template.least), template.least)
        rare[template.scale].update(template.prefix())
    own = [(place, numbers[w]) for place, w in enumerate(words) if w in numbers]
    for scale, prefixes in rare.items():
        starts = {place // scale for place, number in own if number in prefixes}
        if not starts:
            continue
        blocks = defaultdict(set)
        for place, number in own:
            blocks[place // scale].add(number)
        for start in sorted(starts | {s - 1 for s in starts if s}):
            block = blocks[start] | blocks[start + 1]
            if len(block) >= least[scale]:
                yield scale, start * scale, sorted(block)


def find_licenses(
    df: DataFrame, key: str = "doc_id", text: str = "text", notices: Sequence[tuple[str, str]] = NOTICES,
    phrases: Sequence[tuple[str, str]] = PHRASES, contained: float = CONTAINED,
) -> DataFrame:
    """Per row: its key, ``n_words``, and the licenses named in it, as ``phrases`` and ``notices``.

    ``phrases`` lists (start, label) of every place where the words of a given
    phrase stand one after another. ``notices`` lists (start, label, share) of
    every text block that holds at least the share ``contained`` of the
    different words of a notice. Blocks are twice as long as the notice, rounded
    up to a power of two, and start every such power, so a notice always lies
    whole in one of them. Starts are in words, numbered from 0; case and
    punctuation do not count.

    The words of the notices are numbered by their frequency in all texts,
    rarest first. A block can only reach the share if it holds one of a notice's
    rarest words (its prefix), has enough words, and has enough of them left
    after the first common one; the blocks that pass are joined with the
    notices on these words and compared in full.

    Null and empty texts have no words, repeated rows are kept, and an empty
    table gives an empty result. Other columns are not returned.
    """
    named = [(label, words_of(phrase.encode())) for label, phrase in phrases]
    vocabulary = {w for _, notice in notices for w in words_of(notice.encode())}
    frequency = word_frequencies(df, text, vocabulary)
    numbers = {w: number for number, w in enumerate(sorted(vocabulary, key=lambda w: (frequency.get(w, 0), w)))}
    templates = made_templates(notices, numbers, contained)

    @F.arrow_udf(SCANNED)
    def scanned(texts: pa.Array) -> pa.Array:
        out = []
        for body in texts.cast(pa.binary()):
            words = words_of(body.as_py())
            out.append({
                "n_words": len(words),
                "phrases": [{"start": start, "label": label} for start, label in phrase_places(words, named)],
                "blocks": [{"scale": c, "start": s, "words": w} for c, s, w in candidate_blocks(words, numbers, templates)],
            })
        return pa.array(out, SCANNED_TYPE)

    rows = df.select(F.monotonically_increasing_id().alias("id"), F.col(key).alias("key"), scanned(F.col(text)).alias("found"))
    found = materialize(rows.select("id", "key", "found.*"), "licenses")
    matched = matching_blocks(found.select("id", F.inline("blocks")), templates).groupBy("id").agg(
        F.array_sort(F.collect_set(F.struct("start", "label", "share"))).alias("notices")
    )
    return found.join(matched, "id", "left").select(
        F.col("key").alias(key), "n_words", "phrases", F.coalesce("notices", F.array().cast(MATCHES)).alias("notices")
    )


def matching_blocks(blocks: DataFrame, templates: list[Template]) -> DataFrame:
    """The join: (``id``, ``start``, ``label``, ``share``) of all blocks and templates that have enough words in common."""
    index = blocks.sparkSession.createDataFrame(
        [(t.scale, word, place, t.label, t.words, t.least) for t in templates for place, word in enumerate(t.prefix())],
        "scale int, word int, template_place int, label string, template array<int>, least int",
    )
    # The templates are arguments of the caller, held by the driver already.
    met = blocks.select("id", "scale", "start", "words", F.posexplode("words").alias("place", "word")).join(F.broadcast(index), ["scale", "word"])
    left = F.least(F.size("words") - F.col("place"), F.size("template") - F.col("template_place"))
    common = F.size(F.array_intersect("words", "template"))
    return met.where(left >= F.col("least")).select(
        "id", "start", "label", "least", common.alias("common"), (common / F.size("template")).alias("share")
    ).where("common >= least").select("id", "start", "label", "share")


def license_digests(found: DataFrame, key: str) -> DataFrame:
    """Per row of ``find_licenses``: counts and places of the phrases, all labels, and a score from 0 to 1.

    The score is the largest share of a notice found in one block, and 1 where a phrase occurs.
    """
    named = F.size("phrases") > 0

    def labels(names: Column) -> Column:
        return F.concat_ws(",", F.array_sort(F.array_distinct(names)))

    return found.select(
        key, "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"), F.array_max("phrases.start").alias("last_word"),
        labels(F.col("phrases.label")).alias("base_labels"),
        labels(F.concat("phrases.label", "notices.label")).alias("labels"),
        F.when(named, 1.0).otherwise(F.coalesce(F.array_max("notices.share"), F.lit(0.0))).alias("score"),
    )
