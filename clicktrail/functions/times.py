"""Event time conversions between epoch-second text, timestamps and date text.

Every function here gives the same answer whatever the session time zone is:
epoch seconds are turned into wall-clock UTC explicitly rather than through
the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicktrail.schema import MAX_EPOCH_SECOND

# White space trimmed from an epoch-second text before it is judged.
_WHITE_SPACE = " \t\n\r\f\u000b"

# Format of the date text, e.g. ``Fri Mar 01 07:02:48 UTC 2013``.
DATE_TEXT_PATTERN = "EEE MMM dd HH:mm:ss 'UTC' yyyy"

# Month abbreviations in calendar order, as they appear in date text.
MONTHS = "JanFebMarAprMayJunJulAugSepOctNovDec"

# Zone abbreviations accepted in date text, with their offsets from UTC.
ZONE_OFFSETS = (("UTC", "+00:00"), ("GMT", "+00:00"), ("PST", "-08:00"), ("PDT", "-07:00"))

_DATE_TEXT = (
    r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) ([A-Z][a-z]{2}) ([0-9]{2}) "
    r"([0-9]{2}):([0-9]{2}):([0-9]{2}) ([A-Z]{3}) ([0-9]{4})$"
)

# 1-based start and length of each part of a date text that matches the layout.
_DATE_PARTS = {"mon": (5, 3), "d": (9, 2), "h": (12, 2), "mi": (15, 2), "s": (18, 2), "zone": (21, 3), "y": (25, 4)}


def epoch_seconds(text: Column) -> Column:
    """Whole epoch seconds in ``text``, or null unless it is a good time.

    A good time is, after trimming white space, a whole number of seconds from
    0 to 9999-12-31 23:59:59 UTC. Fractions, signs, milliseconds (which land
    far past year 9999) and other text are not good.
    """
    trimmed = F.btrim(text, F.lit(_WHITE_SPACE))
    seconds = F.when(trimmed.rlike(r"^[0-9]+$"), trimmed.try_cast("decimal(38,0)"))
    return F.when(seconds <= MAX_EPOCH_SECOND, seconds.cast("long"))


def seconds_to_timestamp(seconds: Column) -> Column:
    """UTC instant of whole epoch seconds."""
    return F.timestamp_seconds(seconds)


def seconds_to_date_text(seconds: Column) -> Column:
    """Date text in UTC, such as ``Fri Mar 01 07:02:48 UTC 2013``."""
    wall_clock = F.timestamp_add("SECOND", seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.date_format(wall_clock, DATE_TEXT_PATTERN)


def timestamp_to_date_text(ts: Column) -> Column:
    """Date text in UTC of a timestamp."""
    return seconds_to_date_text(F.unix_seconds(ts))


def parse_date_text(text: Column) -> Column:
    """Timestamp of a date text, or null when it does not parse.

    UTC and GMT are taken as +0, PST as -8 hours and PDT as -7 hours; other
    zone names, impossible dates and other layouts give null. One regular
    expression checks the layout; the parts are then read by position.
    """

    def part(name: str) -> Column:
        start, length = _DATE_PARTS[name]
        return F.substring(text, start, length)

    def number(name: str) -> Column:
        return part(name).try_cast("int")

    month_at = F.instr(F.lit(MONTHS), part("mon"))
    month = F.when((month_at > 0) & (month_at % 3 == 1), ((month_at + 2) / 3).cast("int"))
    zone = part("zone")
    offset = None
    for name, value in ZONE_OFFSETS:
        offset = F.when(zone == name, F.lit(value)) if offset is None else offset.when(zone == name, F.lit(value))
    stamp = F.try_make_timestamp(number("y"), month, number("d"), number("h"), number("mi"), number("s"), offset)
    return F.when(text.rlike(_DATE_TEXT), F.when(number("s") < 60, stamp))


def _sql_white_space() -> str:
    return " || ".join(f"chr({ord(c)})" for c in _WHITE_SPACE)


def epoch_seconds_sql(text: str) -> str:
    """SQL for :func:`epoch_seconds`: whole seconds in range, else NULL."""
    trimmed = f"trim({text}, {_sql_white_space()})"
    return (
        f"CASE WHEN regexp_full_match({trimmed}, '[0-9]+') "
        f"AND TRY_CAST({trimmed} AS DECIMAL(38,0)) <= {MAX_EPOCH_SECOND} "
        f"THEN CAST({trimmed} AS BIGINT) END"
    )


def seconds_to_timestamp_sql(seconds: str) -> str:
    """SQL timestamp (UTC wall clock) of whole epoch seconds."""
    return f"make_timestamp(CAST({seconds} AS BIGINT) * 1000000)"


def seconds_to_date_text_sql(seconds: str) -> str:
    """SQL for :func:`seconds_to_date_text`."""
    return f"strftime({seconds_to_timestamp_sql(seconds)}, '%a %b %d %H:%M:%S UTC %Y')"


def parse_date_text_sql(text: str) -> str:
    """SQL for :func:`parse_date_text`: a UTC timestamp, or NULL."""
    names = "['weekday', 'mon', 'd', 'h', 'mi', 's', 'zone', 'y']"
    parts = f"regexp_extract({text}, '{_DATE_TEXT}', {names})"

    def part(name: str) -> str:
        return f"({parts}).{name}"

    offsets = " ".join(f"WHEN '{name}' THEN INTERVAL '{value[:3]}' HOUR" for name, value in ZONE_OFFSETS)
    month_at = f"instr('{MONTHS}', {part('mon')})"
    wall = (
        f"try_strptime({part('y')} || '-' || lpad(CAST(({month_at} + 2) // 3 AS VARCHAR), 2, '0') || '-' "
        f"|| lpad({part('d')}, 2, '0') || ' ' || {part('h')} || ':' || {part('mi')} || ':' || {part('s')}, "
        f"'%Y-%m-%d %H:%M:%S')"
    )
    return (
        f"CASE WHEN regexp_full_match({text}, '{_DATE_TEXT[1:-1]}') AND TRY_CAST({part('s')} AS INTEGER) < 60 "
        f"AND {month_at} % 3 = 1 "
        f"THEN {wall} - (CASE {part('zone')} {offsets} END) END"
    )
