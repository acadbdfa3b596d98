"""License notices, against a plain comparison of every block with every template."""

from __future__ import annotations

import math
import random

from documents import no_documents, odd_documents, prose

from clicktrail.llm import license_scan
from clicktrail.llm.benchmark_search import words_of
from clicktrail.llm.license_notices import NOTICES, PHRASES


def plain_notices(words):
    found = set()
    for label, notice in NOTICES:
        own = words_of(notice.encode())
        scale = max(8, 2 ** math.ceil(math.log2(len(own))))
        for start in range(0, max(len(words), 1), scale):
            common = len(set(own) & set(words[start : start + 2 * scale]))
            if common >= 0.8 * len(set(own)):
                found.add((start, label, common / len(set(own))))
    return sorted(found)


def plain_phrases(words):
    return sorted((i, label) for label, phrase in PHRASES for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.encode().split())


def made_up_texts():
    """Prose around notices that lost or gained some words."""
    draw = random.Random(2)
    common = "the of to and in this is or any with under by software license public version work".split()
    for _ in range(300):
        notice = draw.choice(NOTICES)[1].split()
        kept = [w for w in notice if draw.random() > draw.choice((0, 0.1, 0.25))]
        for _ in range(draw.choice((0, 0, 3))):
            kept.insert(draw.randrange(len(kept) + 1), draw.choice(common))
        yield " ".join([prose(draw.randrange(99), draw.randrange(1, 60)), *draw.choices(common, k=draw.randrange(20)), *kept, prose(7, 5)])
    yield "MIT  License mit-license Apache\nLicense; the General Public License. license mit"
    yield "general public public license mit mit license"


def test_notices_match_a_plain_comparison(spark):
    texts = [*made_up_texts(), None, "", "é"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = license_scan.find_licenses(df).collect()
    assert len(rows) == len(texts) and sum(bool(r["notices"]) for r in rows) > 100
    for row in rows:
        words = words_of((texts[row["doc_id"]] or "").encode())
        assert row["n_words"] == len(words)
        assert [tuple(p) for p in row["phrases"]] == plain_phrases(words)
        assert [tuple(n) for n in row["notices"]] == plain_notices(words)


def test_digests_of_licenses(spark):
    rows = [(1, "So: Released under the MIT License. Apache License!"), (2, "licensed under CC BY-NC 4.0"), (3, "no notice"), (4, None)]
    found = license_scan.license_digests(license_scan.find_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")), "doc_id")
    assert {tuple(r) for r in found.collect()} == {
        (1, 8, 2, 4, 6, "apache,mit", "apache,mit", 1.0),
        (2, 7, 0, None, None, "", "cc", 1.0),
        (3, 2, 0, None, None, "", "", 0.0),
        (4, 0, 0, None, None, "", "", 0.0),
    }


def test_odd_rows_have_no_licenses(spark):
    found = license_scan.find_licenses(odd_documents(spark)).collect()
    assert len(found) == 10 and not any(r["notices"] or r["phrases"] for r in found)
    assert license_scan.find_licenses(no_documents(spark)).count() == 0
