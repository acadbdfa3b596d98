"""Runs of repeated words, against a version that compares every word with every period."""

from __future__ import annotations

import hashlib
import random

from documents import no_documents, odd_documents, prose

from clicktrail.llm import word_runs


def plain_runs(words):
    n, found = len(words), {}
    for period in range(1, n // 3 + 1):
        start = 0
        while start < n - period:
            end = start
            while end < n - period and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(24, 3 * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def plain_collapsed(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_texts():
    draw = random.Random(4)
    for size in range(600):
        words = []
        while len(words) < size % 150 * (1 + size % 4):
            block = draw.choices("abcdefgh"[: draw.choice((1, 2, 3, 8))], k=draw.choice((1, 2, 3, 7, 8, 9, 12, 16, 17, 30, 33, 65)))
            words += (block * draw.randrange(1, 30))[: draw.randrange(1, 200)]
        yield draw.choice((" ", "\n", " \t")).join(words)
    # Square-free text has no runs at any period, and texts of one word have one.
    yield " ".join("abc"[(bin(i).count("1") - bin(i + 1).count("1")) % 3] for i in range(900))
    yield "same " * 3000
    yield (prose(5, 700) + " ") * 4 + prose(6, 100)


def test_runs_match_a_plain_search(spark):
    texts = [*made_up_texts(), None, "", " \n ", "é è " * 30]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(6)
    rows = {r["doc_id"]: r for r in word_runs.collapse_runs(df).collect()}
    assert len(rows) == len(texts)
    for place, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = plain_runs(words)
        assert [tuple(r) for r in rows[place]["runs"]] == runs, place
        assert rows[place]["collapsed"] == plain_collapsed(words, runs)


def test_digests_of_runs(spark):
    text = "x " + "a b " * 20 + "c d e f g h i j " * 5 + "y"
    df = spark.createDataFrame([(1, text), (2, "nothing here"), (3, None)], "doc_id bigint, text string")
    rows = {r[0]: tuple(r)[1:] for r in word_runs.run_digests(word_runs.collapse_runs(df), "doc_id").collect()}

    def sha(value):
        return hashlib.sha256(value.encode()).hexdigest()

    assert rows[1] == (2, 1, 40, 2, 20000, sha("1,40,2\n41,40,8\n"), sha("x a b c d e f g h i j y"))
    assert rows[2] == (0, None, None, None, None, sha(""), sha("nothing here"))
    assert rows[3] == (0, None, None, None, None, sha(""), sha(""))


def test_odd_rows_keep_their_columns(spark):
    odd = odd_documents(spark).withColumnsRenamed({"slot": "runs", "score": "id"})
    found = word_runs.collapse_runs(odd)
    assert found.columns == ["doc_id", "text", "source", "id", "row", "runs", "collapsed"]
    assert found.where("row = 'z'").count() == 7 and found.where("size(runs) > 0").count() == 0
    assert word_runs.collapse_runs(no_documents(spark)).count() == 0
