"""Line judging, header weights and date text against plain-Python versions of the rules."""

from __future__ import annotations

import collections
import datetime as dt
import json
import re
from decimal import Decimal

import duckdb
import pytest

from clicktrail import jobs

WHITE_SPACE = " \t\n\r\f\v"
MAX_SECOND = 253402300799


def good_time(text) -> bool:
    if text is None:
        return False
    text = text.strip(WHITE_SPACE)
    return bool(re.fullmatch(r"[0-9]+", text)) and int(text) <= MAX_SECOND


def reject(constant):
    raise ValueError(constant)


def outcome(line) -> str:
    if line is None or line.strip(WHITE_SPACE) == "":
        return "blank"
    try:
        value = json.loads(line, parse_constant=reject)
    except ValueError:
        return "not_json"
    if not isinstance(value, dict):
        return "not_object"
    ts = value.get("timestamp")
    if ts is None:
        return "bad_timestamp"
    return "good" if good_time(ts if isinstance(ts, str) else json.dumps(ts)) else "bad_timestamp"


def entries(header):
    if header is None:
        return []
    found = []
    for entry in re.sub(r"\s", "", header).lower().split(","):
        lang = re.match(r"([a-z]{1,8})(?:[-;]|$)", entry)
        q = entry.split(";q=", 1)[1].split(";", 1)[0] if ";q=" in entry else "1"
        if lang and re.fullmatch(r"[0-9]+(\.[0-9]*)?|\.[0-9]+", q) and 0 <= Decimal(q) <= 1:
            found.append((lang.group(1), Decimal(q)))
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quarantine_reasons(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    rows = duckdb.sql(f"SELECT line_id, line FROM '{data_dir}/export_lines.parquet'").fetchall()
    want = {line_id: r for line_id, line in rows if (r := outcome(line)) not in ("blank", "good")}
    got = {r.line_id: r.reason for r in jobs.quarantine_bad_json_lines(spark, data_dir).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_language_scores(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    pairs = set(duckdb.sql(f"SELECT username, language FROM '{data_dir}/click_log.parquet'").fetchall())
    scores = collections.defaultdict(Decimal)
    for _, header in pairs:
        for lang, q in entries(header):
            scores[lang] += q
    got = {r.lang: r.score for r in jobs.language_scores(spark, data_dir).collect()}
    assert got == {lang: float(total) for lang, total in scores.items()}


ZONES = {"UTC": 0, "GMT": 0, "PST": -8, "PDT": -7}


def parse_date_text(text):
    layout = r"(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun) (\w{3}) (\d{2}) (\d{2}):(\d{2}):(\d{2}) ([A-Z]{3}) (\d{4})"
    match = re.fullmatch(layout, text or "")
    if not match or match.group(6) not in ZONES:
        return None
    mon, day, hour, minute, sec, zone, year = match.groups()
    try:
        wall = dt.datetime.strptime(f"{year} {mon} {day} {hour}:{minute}:{sec}", "%Y %b %d %H:%M:%S")
    except ValueError:
        return None
    return wall - dt.timedelta(hours=ZONES[zone])


def test_date_text_of_converted_lines(spark, data_root):
    data_dir = f"{data_root}/odd"
    lines = [r[0] for r in duckdb.sql(f"SELECT line FROM '{data_dir}/converted_lines.parquet'").fetchall()]
    want = collections.Counter(parse_date_text(line.split("\t")[3]) for line in lines if len(line.split("\t")) == 11)
    got = collections.Counter(r["timestamp"] for r in jobs.read_clickstream_tsv(spark, data_dir).collect())
    assert got == want
