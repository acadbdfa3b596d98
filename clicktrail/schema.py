"""Schemas of the click event in its three forms.

A click event has eleven text fields in a fixed order. The order matters: the
tab-separated form carries no header and is read back by position.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven fields of a click event, in the order of the tab-separated form.
FIELDS = (
    "key",
    "value",
    "username",
    "timestamp",
    "page_url",
    "client",
    "session",
    "language",
    "from",
    "user_ip",
    "user_agent",
)

# Event type of a video player action.
VIDEO_EVENT_KEY = "user.video.lecture.action"

# Largest accepted epoch second: 9999-12-31 23:59:59 UTC.
MAX_EPOCH_SECOND = 253402300799

# ``raw``: every field as text, as exported.
RAW = T.StructType([T.StructField(name, T.StringType(), True) for name in FIELDS])

# ``clicks``: the same fields with the event time typed.
CLICKS = T.StructType(
    [
        T.StructField(name, T.TimestampType() if name == "timestamp" else T.StringType(), True)
        for name in FIELDS
    ]
)

# Columns an export line carries besides its text.
EXPORT_LINE_COLUMNS = ("line_id", "source_file", "received_at")

# The typed clicks table: export line identity, then the typed event.
CLICKS_TABLE = T.StructType(
    [
        T.StructField("line_id", T.LongType(), True),
        T.StructField("source_file", T.StringType(), True),
        T.StructField("received_at", T.TimestampType(), True),
    ]
    + list(CLICKS.fields)
)
