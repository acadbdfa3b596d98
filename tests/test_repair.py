"""Restoring broken converted lines, against a plain reading of each file from top to bottom."""

from __future__ import annotations

import random
import re

import pytest

from clicktrail.plans import repair

TIME = "Fri Mar 01 07:02:48 UTC 2013"


def is_time(text):
    return re.fullmatch(r"[A-Z][a-z]{2} [A-Z][a-z]{2} \d{2} \d{2}:\d{2}:\d{2} [A-Za-z]+ \d{4}", text)


def plain_repair(rows):
    found, opened = [], {}
    for line_id, file, line in sorted(rows, key=lambda r: (r[1], r[0])):
        fields = line.split("\t")
        pieces = [(line_id, line)]
        if len(fields) == 1:
            opened.setdefault(file, []).append(pieces[0])
            continue
        if len(fields) == 10 and is_time(fields[2]):
            before = opened.get(file, [])
            if before and 2 <= len(before[0][1].split("\t")) < 10:
                pieces = [*before, *pieces]
                fields = " ".join(text for _, text in pieces).split("\t")
        opened[file] = [(line_id, line)]
        if len(fields) == 11 and len(pieces) == 1:
            found.append((line_id, file, line, 1))
        elif len(fields) > 10 and (len(pieces) > 1 or is_time(fields[-8])):
            whole = [fields[0], " ".join(fields[1:-9]), *fields[-9:]]
            found.append((pieces[0][0], file, "\t".join(whole), len(pieces)))
    return sorted(found)


def made_up_lines(seed, files, lines):
    """Converted events made up for the test, some cut by tabs and line breaks, between stray lines."""
    draw, found = random.Random(seed), []
    line_id = 0
    for file in range(files):
        for _ in range(lines):
            value = "".join(draw.choice(("word", " ", "\t", "\n", "\n", '"')) for _ in range(draw.choice((0, 1, 3, 6))))
            time = draw.choice((TIME, TIME, TIME, "Sat Mar 02 01:00:00 PST 2013", "null"))
            event = "\t".join(["key", value, "user", time, "page", "web", "s", "en", "", "ip", draw.choice(("agent", ""))])
            stray = draw.choice(([], [], [""], ["a"], ["a\tb\tc"], ["\t".join("0123456789")], ["\t".join("x" * 14)]))
            for line in (*event.split("\n"), *stray):
                line_id += draw.randrange(1, 5)
                found.append((line_id, f"file{file}", line))
    return found


@pytest.mark.parametrize("files, lines", [(6, 60), (1, 1500)])
def test_broken_events_are_restored(spark, files, lines):
    rows = made_up_lines(3, files, lines)
    df = spark.createDataFrame(random.Random(1).sample(rows, len(rows)), "line_id bigint, source_file string, line string")
    df = df.repartition(7)
    found = sorted(tuple(r) for r in repair.repair_converted_lines(df).collect())
    want = plain_repair(rows)
    assert found == want and max(pieces for *_, pieces in want) > 3


def test_one_file_is_spread_over_many_parts(spark):
    """A tail right at the beginning of a stored part finds its head in an earlier one."""
    head, tail = "key\tvalue", "rest\tuser\t" + "\t".join([TIME, *"pcslfia"])
    rows = [(1, "f", head), *((i, "f", "inside") for i in range(2, 4000)), (4000, "f", tail)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.createDataFrame(rows, "line_id bigint, source_file string, line string")
        found = repair.repair_converted_lines(df).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [(r["line_id"], r["pieces"], len(r["line"].split("\t"))) for r in found] == [(1, 4000, 11)]
