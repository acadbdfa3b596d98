"""Fingerprints of documents from the phrases that a Lempel-Ziv compressor would learn from them."""

from __future__ import annotations

from collections.abc import Sequence
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Smallest phrase hashes kept per document.
KEPT = 128
# Texts handled at once inside a task.
SLICE = 256
BYTES = [bytes([value]) for value in range(256)]


def phrases(text: bytes) -> set[int]:
    """Checksums of the phrases of an LZ78 parse: each is the shortest run of bytes not seen before.

    A phrase is known by its running checksum, which the next byte extends.
    """
    seen: set[int] = set()
    phrase = 0
    for byte in map(BYTES.__getitem__, text):
        phrase = crc32(byte, phrase)
        if phrase not in seen:
            seen.add(phrase)
            phrase = 0
    return seen


def fingerprint(text: str | None) -> str:
    """The smallest hashes of the text's phrases, in order, 8 hex digits each; empty for an empty text."""
    found = phrases((text or "").encode())
    # An odd factor maps different checksums to different hashes.
    hashes = np.fromiter(found, np.uint32, len(found)) * np.uint32(0x9E3779B1)
    if len(hashes) > KEPT:
        hashes = np.partition(hashes, KEPT)[:KEPT]
    return np.sort(hashes).astype(">u4").tobytes().hex()


def likeness(a: str, b: str) -> float:
    """Estimated share of common phrases: among all hashes up to the bound below which both sets are fully known."""
    first, second = (np.frombuffer(bytes.fromhex(x), ">u4") for x in (a, b))
    if not len(first) or not len(second):
        return float(len(first) == len(second))
    # A fingerprint with fewer hashes than it may keep has all of them.
    bound = min((x[-1] for x in (first, second) if len(x) == KEPT), default=np.uint32(0xFFFFFFFF))
    first, second = first[first <= bound], second[second <= bound]
    common = len(np.intersect1d(first, second, assume_unique=True))
    return common / (len(first) + len(second) - common)


def with_fingerprints(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add the fingerprint of each text column named by a key of ``columns``, under its value.

    A text that stands in several columns or rows close together is parsed
    once. Equal texts have equal fingerprints; null and empty texts have the
    empty one. Existing columns of the new names are replaced.
    """
    names = list(columns.values())

    @F.arrow_udf("struct<" + ",".join(f"f{i}:string" for i in range(len(names))) + ">")
    def fingerprints(texts: pa.Array) -> pa.Array:
        out: list[list[str]] = [[] for _ in names]
        known: dict[str | None, str] = {}
        for start in range(0, len(texts), SLICE):
            part = texts.slice(start, SLICE)
            bodies = [column.to_pylist() for column in part.flatten()]
            now: dict[str | None, str] = {}
            for found, body in zip(out, bodies, strict=True):
                for text in body:
                    if text not in now:
                        now[text] = known[text] if text in known else fingerprint(text)
                    found.append(now[text])
            known = now
        return pa.StructArray.from_arrays([pa.array(x, pa.string()) for x in out], [f"f{i}" for i in range(len(names))])

    made = df.withColumn("_made", fingerprints(F.struct(*(F.col(c).alias(f"t{i}") for i, c in enumerate(columns)))))
    return made.withColumns({name: F.col(f"_made.f{i}") for i, name in enumerate(names)}).drop("_made")


def likeness_of(pairs: Sequence[tuple[str, str]]) -> list[Column]:
    """For each pair of fingerprint columns, a column with their likeness from 0 to 1 (two empty texts: 1)."""

    @F.arrow_udf("double")
    def compared(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([likeness(x.as_py() or "", y.as_py() or "") for x, y in zip(a, b, strict=True)], pa.float64())

    return [compared(F.col(a), F.col(b)) for a, b in pairs]
