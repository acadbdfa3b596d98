"""Naming clicks without a user by the session they belong to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def name_anonymous_clicks(clicks: DataFrame) -> DataFrame:
    """Every click, with the user of its session where it had none, and ``named``: whether it was given one.

    A session names its clicks if all of its clicks that have a user have the
    same one; sessions that are null or empty, or have several users, name none.
    Names and sessions are compared exactly. Repeated rows are kept.

    Only clicks without a user are joined with the sessions; the others stay
    where they are. Sessions are reduced to their first and last name in each
    task before they are shuffled.
    """
    known, unknown = F.col("username").isNotNull(), F.col("username").isNull()
    usable = F.coalesce(F.col("session") != "", F.lit(False))
    names = clicks.where(known & usable).groupBy("session").agg(F.min("username").alias("_first"), F.max("username").alias("_last"))
    owners = names.where("_first = _last").select("session", F.col("_first").alias("_owner"))
    joined = clicks.where(unknown & usable).join(owners, "session", "left")
    named = joined.select(
        *(F.col("_owner").alias(c) if c == "username" else F.col(f"`{c}`") for c in clicks.columns), F.col("_owner").isNotNull().alias("named")
    )
    return clicks.where(known | ~usable).withColumn("named", F.lit(False)).unionByName(named)


# Reference SQL (DuckDB) over the click_log table.
NAME_ANONYMOUS_CLICKS_SQL = """
SELECT c.* REPLACE (coalesce(c.username, o.owner) AS username), c.username IS NULL AND o.owner IS NOT NULL AS named
FROM click_log c LEFT JOIN (
  SELECT session, min(username) AS owner FROM click_log
  WHERE username IS NOT NULL AND session <> '' GROUP BY session HAVING count(DISTINCT username) = 1
) o ON c.username IS NULL AND c.session = o.session
"""
