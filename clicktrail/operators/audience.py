"""Where in a video its viewers are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.json_lines import number_field
from clicktrail.operators.transforms import video_events
from clicktrail.schema import VIDEO_EVENT_KEY


def video_audience_curve(clicks: DataFrame) -> DataFrame:
    """``page_url, minute, viewer_count``: distinct viewers with an action in each minute of each video.

    The place in the video is the number ``pos`` (seconds) of the event's
    payload; events whose payload is not a JSON object with such a number of 0 or
    more are left out. A null page is one video and the null user one viewer.

    Distinct (video, minute, viewer) triples are reduced in each task before
    they are shuffled, so replays and the busiest viewers add little, and the
    most watched minute is spread over its viewers.
    """
    placed = video_events(clicks).select("page_url", "username", F.inline(F.array(F.struct(number_field(F.col("value"), "pos").alias("pos")))))
    seen = placed.where("pos >= 0").select("page_url", F.floor(F.col("pos") / 60).alias("minute"), "username").distinct()
    return seen.groupBy("page_url", "minute").agg(F.count(F.lit(1)).alias("viewer_count"))


# Reference SQL (DuckDB) over the click_log table.
VIDEO_AUDIENCE_CURVE_SQL = f"""
SELECT page_url, minute, count(*) AS viewer_count
FROM (
  SELECT DISTINCT page_url, username, CAST(floor(CAST(pos AS DOUBLE) / 60) AS BIGINT) AS minute
  FROM (
    SELECT page_url, username, json_extract(object, '$.pos') AS pos
    FROM (SELECT *, CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT' THEN value END END AS object
          FROM click_log WHERE key = '{VIDEO_EVENT_KEY}')
  )
  WHERE json_type(pos) IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') AND CAST(pos AS DOUBLE) >= 0
)
GROUP BY page_url, minute
"""
