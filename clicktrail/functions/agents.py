"""Rendering engine named by a User-Agent header."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Substrings looked for in the User-Agent header, case-sensitively and in this
# order, with the engine each one names. The first match wins.
ENGINE_MARKERS = (
    ("AppleWebKit/", "WebKit"),
    ("Opera/", "Presto"),
    ("Trident/", "Trident"),
    ("Gecko/", "Gecko"),
    ("Chrome/", "Blink"),
)

# Label of an agent that names none of the engines, or of a missing agent.
NO_ENGINE = "None"


def browser_engine(agent: Column) -> Column:
    """Engine label of ``agent``; never null.

    Real Chrome agents carry ``AppleWebKit/`` and so count as WebKit; the
    ordered test keeps that well defined.
    """
    marker, engine = ENGINE_MARKERS[0]
    label = F.when(agent.contains(marker), F.lit(engine))
    for marker, engine in ENGINE_MARKERS[1:]:
        label = label.when(agent.contains(marker), F.lit(engine))
    return label.otherwise(F.lit(NO_ENGINE))


def browser_engine_sql(agent: str) -> str:
    """The same label as :func:`browser_engine`, as a SQL expression over ``agent``."""
    cases = " ".join(f"WHEN contains({agent}, '{marker}') THEN '{engine}'" for marker, engine in ENGINE_MARKERS)
    return f"CASE {cases} ELSE '{NO_ENGINE}' END"
