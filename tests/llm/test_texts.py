"""Operators that judge each text by itself."""

from __future__ import annotations

import json
import random
import re
from zlib import crc32

import pytest
from documents import no_documents, odd_documents, prose
from pyspark.sql import functions as F

from clicktrail.llm import benchmark_search, phrase_fingerprints, quality, queries, secret_scan, token_counts, toxicity


def plain_overlap(text, items):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hit, found = set(), set()
    for item, body in items:
        own = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), body or ""))
        size = min(13, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if size else set()
        for start in range(len(words) - size + 1):
            if tuple(words[start : start + size]) in windows:
                hit.update(range(start, start + size))
                found.add(str(item))
    return len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)


@pytest.mark.parametrize("windows_at_once", [200_000, 20])
def test_benchmark_passages_match_a_plain_search(spark, monkeypatch, windows_at_once):
    monkeypatch.setattr(benchmark_search, "WINDOWS_AT_ONCE", windows_at_once)
    draw = random.Random(5)
    items = [(1, prose(10, 40)), (2, prose(11, 13)), (3, "Amber, birch"), (4, prose(12, 9)), (5, None), (6, ""), (10, prose(10, 40)), (7, "Größe é"), (8, prose(13, 2500))]
    texts = [None, "", "größe É", "größe é"]
    # Passages around the places where the long item is cut.
    texts += [" ".join(items[-1][1].split()[start : start + 14]) for start in (985, 999, 1000, 1012, 1999, 2486)]
    for seed in range(60):
        body = prose(100 + seed, draw.randrange(1, 120)).split()
        passage = (items[draw.choice((0, 1, 3))][1] or "").upper().split()
        start = draw.randrange(len(passage))
        at = draw.randrange(len(body))
        texts.append(" ".join(body[:at] + passage[start : start + draw.randrange(5, 30)] + body[at:]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = benchmark_search.find_benchmark_passages(docs.withColumns({"_found": F.lit(1), "_more": F.lit(2)}), benchmark)
    assert found.columns == ["doc_id", "text", "_found", "_more", "n_words", "n_hit", "items", "contaminated"]
    rows = found.collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"], r["contaminated"]) for r in rows} == {
        i: plain_overlap(text, items) for i, text in enumerate(texts)
    }


def test_empty_benchmark_finds_nothing(spark):
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert benchmark_search.find_benchmark_passages(odd_documents(spark), none).where("n_hit > 0 OR contaminated").count() == 0


def greedy(word, inner, closing):
    """Longest piece first; one that closes words can only end the word, and no other one can."""
    rest, count = word.encode(), 0
    while rest:
        size = next((n for n in range(len(rest), 0, -1) if rest[:n] in (closing if n == len(rest) else inner)), 0)
        if not size:
            return 1
        rest, count = rest[size:], count + 1
    return count


def test_piece_counts_equal_greedy_matching():
    draw = random.Random(3)
    for _ in range(40):
        inner, closing = ({"".join(draw.choices("abcé", k=draw.randrange(1, 6))).encode() for _ in range(8)} for _ in range(2))
        if draw.random() < 0.7:
            for pieces in (inner, closing):
                pieces |= {bytes([b]) for b in "abcé".encode()}
        counter = token_counts.PieceCounter([*map(tuple, inner), *map(token_counts.with_last_marked, closing)])
        for _ in range(200):
            word = "".join(draw.choices("abcéd", weights=(5, 5, 5, 2, 0.1), k=draw.randrange(1, 15)))
            assert counter[word] == greedy(word, inner, closing), (word, inner, closing)


def test_token_counts_from_a_vocabulary_file(spark, tmp_path):
    letters = {v: k for k, v in token_counts._byte_letters().items()}
    vocab = [letters[b] + end for b in range(256) for end in ("", "</w>")] + ["am", "amber</w>", "bir", "ch</w>"]
    path = tmp_path / "vocabulary.json"
    path.write_text(json.dumps({"model": {"end_of_word_suffix": "</w>", "vocab": {p: i for i, p in enumerate(vocab)}}}))
    df = spark.createDataFrame([("Amber birch, 12",), ("é",), ("",), (None,)], "text string")
    rows = token_counts.count_tokens(df, str(path)).select("n_pretokens", "n_tokens").collect()
    assert [tuple(r) for r in rows] == [(5, 1 + 2 + 1 + 2), (1, 2), (0, 0), (0, 0)]
    assert token_counts.count_tokens(odd_documents(spark), str(path)).count() == 10


def test_secrets_known_and_learned(spark):
    draw = random.Random(9)

    def made_up(size, alphabet="0123456789abcdef"):
        return "".join(draw.choices(alphabet, k=size))

    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
    ids, keys = "ABCDEFGHIJKLMNOP0123456789", letters + "0123456789"
    # Made-up credentials, in texts made up for the test.
    rows = [(i, f"{prose(i, 20)} password={made_up(40, keys)} and {made_up(40)}, AKIA{made_up(16, ids)}") for i in range(60)]
    rows[:5] = [(i, f"{text}/{made_up(40, keys)}") for i, text in rows[:5]]
    rows += [(i, f"{prose(i, 9)} item-number-{i}-of-the-{prose(i, 1).strip('.')}-collection") for i in range(100, 160)]
    rows += [(i, " ".join(made_up(draw.randrange(6, 12), letters[26:]) for _ in range(20))) for i in range(300, 330)]
    rows += [
        (200, "secret: token = long-enough-value"), (201, "TOKEN = 'abc'"), (202, "é api-key=abcdef"),
        (203, f"see {made_up(40, keys)} here"), (204, None), (205, ""), (206, f"see {made_up(40, letters)} here"),
    ]
    found = {r["doc_id"]: r for r in secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert len(found) == len(rows)
    for i in range(60):
        assert [s["kind"] for s in found[i]["known"]] == ["assign", "hex", "access"]
        # The key beside a known id is scored on its own.
        assert [(s["start"], s["end"]) for s in found[i]["learned"]] == [(len(rows[i][1]) - 40, len(rows[i][1]))] * (i < 5)
    assert all(not found[i]["known"] and not found[i]["learned"] for i in range(100, 160))
    # The first match takes the words it covers, also when its value is too short to count.
    assert not any(found[i]["known"] for i in (200, 201, 202, 204, 205))
    # With digits or without.
    assert all([(s["start"], s["end"]) for s in found[i]["learned"]] == [(4, 44)] for i in (203, 206))


def test_what_known_spans_leave_of_a_run_is_a_candidate():
    text = "aaaaaa" + "K" * 5 + "bbb" + "K" * 5 + "/cccccc dd eeeeeee"
    known = [(6, "x", 11), (8, "y", 10), (14, "x", 19)]
    assert [text[a:b] for a, b in secret_scan.candidates(text, known, 6)] == ["aaaaaa", "cccccc", "eeeeeee"]
    assert [text[a:b] for a, b in secret_scan.candidates(text, known, 3)] == ["aaaaaa", "bbb", "cccccc", "eeeeeee"]


def test_secrets_of_odd_rows(spark):
    assert secret_scan.find_secrets(odd_documents(spark)).where("size(known) + size(learned) > 0").count() == 0
    assert secret_scan.find_secrets(no_documents(spark)).count() == 0


def test_fingerprints_tell_edited_from_other_texts(spark):
    rows = [(i, prose(i, 300), prose(i, 200) + " " + prose(i + 500, 100), prose(i + 900, 300)) for i in range(30)]
    rows += [(99, None, "", None)]
    made = phrase_fingerprints.with_fingerprints(
        spark.createDataFrame(rows, "doc_id bigint, a string, b string, c string"), {"a": "fa", "b": "fb", "c": "fc"}
    )
    edited, other = phrase_fingerprints.likeness_of([("fa", "fb"), ("fa", "fc")])
    for row in made.select("doc_id", "fa", "fb", edited.alias("edited"), other.alias("other")).collect():
        if row["doc_id"] == 99:
            assert (row["fa"], row["fb"], row["edited"]) == ("", "", 1.0)
        else:
            assert row["edited"] > 0.35 and row["edited"] > row["other"] + 0.15
    assert phrase_fingerprints.likeness("", phrase_fingerprints.fingerprint("a")) == 0.0
    few = [phrase_fingerprints.phrases(t.encode()) for t in ("a b a b c", "a b a b d")]
    # "a", " ", "b", " a" and " b" are in both, " c" and " d" in one.
    assert len(few[0] & few[1]) == 5 and len(few[0]) == len(few[1]) == 6


def test_phrases_grow_by_single_bytes():
    for text in (prose(1, 400).encode(), ("één" * 50).encode(), bytes(range(256)) * 3, b"a" * 500, b""):
        seen, start = set(), 0
        for end in range(1, len(text) + 1):
            if text[start:end] not in seen:
                seen.add(text[start:end])
                start = end
        assert phrase_fingerprints.phrases(text) == set(map(crc32, seen))


def test_one_inserted_character_keeps_texts_without_blanks_alike():
    for seed in range(10):
        # Made-up strings of Chinese characters, some far more common than others.
        draw = random.Random(seed)
        text, other = ("".join(chr(0x4E00 + int(draw.paretovariate(0.6)) % 3000) for _ in range(600)) for _ in range(2))
        whole, edited, unrelated = map(phrase_fingerprints.fingerprint, (text, text[:200] + "x" + text[200:], other))
        assert phrase_fingerprints.likeness(whole, edited) > max(0.6, phrase_fingerprints.likeness(whole, unrelated) + 0.2)


def accuracy(rows, labels):
    known = [(labels[r["doc_id"]], r["predicted"]) for r in rows if r["held_out"] and labels.get(r["doc_id"]) is not None]
    return [sum(p == want for label, p in known if label == want) / max(sum(label == want for label, _ in known), 1) for want in (0, 1)]


@pytest.mark.parametrize("query, label", [(queries.document_toxicity, "toxic"), (queries.document_quality, "quality")])
def test_classifiers_on_held_out_documents(spark, data_root, query, label):
    data_dir = f"{data_root}/sf0.1"
    labels = {r["doc_id"]: r[label] for r in spark.read.parquet(f"{data_dir}/labels.parquet").collect()}
    rows = query(spark, data_dir).collect()
    assert len(rows) == len({r["doc_id"] for r in rows}) == spark.read.parquet(f"{data_dir}/documents.parquet").count()
    assert all(0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.3) for r in rows)
    assert min(accuracy(rows, labels)) > 0.85


@pytest.mark.parametrize("module, score", [(toxicity, toxicity.score_toxicity), (quality, quality.score_quality)])
def test_classifiers_on_odd_rows(spark, module, score):
    labelled = odd_documents(spark).select(F.col("doc_id").alias("key"), "text", (F.col("doc_id") % 2).cast("int").alias("label"))
    labelled = labelled.withColumn("statistics", quality.statistics_of(F.col("text")))
    for examples in (labelled, labelled.limit(0), labelled.where("label = 1")):
        rows = score(odd_documents(spark), module.train(examples)).collect()
        assert len(rows) == 10 and all(0 <= r["score"] <= 1 for r in rows)
