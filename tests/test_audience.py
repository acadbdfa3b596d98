"""Viewers per minute of a video, with every kind of payload."""

from __future__ import annotations

import json
from collections import defaultdict

from clicktrail.operators.audience import video_audience_curve
from clicktrail.schema import VIDEO_EVENT_KEY

# Payloads made up for the test, and the minute each one stands for.
PAYLOADS = {
    '{"type":"play","pos":0}': 0, '{"pos": 59.9}': 0, '{"pos":60}': 1, '{"pos":1.2e2}': 2, ' {"pos":600,"x":{"pos":1}} ': 10,
    '{"pos":-1}': None, '{"pos":"60"}': None, '{"pos":null}': None, '{"pos":true}': None, '{"pos":[60]}': None, '{"x":{"pos":60}}': None,
    '[{"pos":60}]': None, '{"pos":60': None, '{"pos":60} x': None, "{}": None, "": None, "60": None, None: None, '{"POS":60}': None,
}


def test_minutes_of_all_payloads(spark):
    viewers = (None, "", "ann", "Ann", "ann")
    rows = [
        (key, value, user, page)
        for key in (VIDEO_EVENT_KEY, "pageview", None) for value in PAYLOADS for i, user in enumerate(viewers) for page in ("/lecture/1", None)[: 1 + i % 2]
    ]
    want = defaultdict(set)
    for key, value, user, page in rows:
        if key == VIDEO_EVENT_KEY and PAYLOADS[value] is not None:
            want[page, PAYLOADS[value]].add(user)
    found = video_audience_curve(spark.createDataFrame(rows, "key string, value string, username string, page_url string")).collect()
    assert {(r["page_url"], r["minute"]): r["viewer_count"] for r in found} == {k: len(v) for k, v in want.items()}
    assert len(found) == len(want) and json.loads('{"pos":1.2e2}')["pos"] == 120
