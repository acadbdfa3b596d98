"""What to do with a bad input row: drop it, or stop the job naming it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ON_BAD_MODES = ("fail", "drop")


def check_on_bad(on_bad: str) -> None:
    if on_bad not in ON_BAD_MODES:
        raise ValueError(f"on_bad must be one of {ON_BAD_MODES}, got {on_bad!r}")


def enforce(df: DataFrame, ok: Column, on_bad: str, message: Column) -> DataFrame:
    """Keep rows where ``ok`` holds; other rows are dropped or raise ``message``.

    The check is a filter, so it runs on every row that reaches it even when
    no later step reads the column being checked.
    """
    check_on_bad(on_bad)
    ok = F.coalesce(ok, F.lit(False))
    if on_bad == "drop":
        return df.where(ok)
    return df.where(F.when(ok, F.lit(True)).otherwise(F.raise_error(message)))
