"""Parsing of HTTP Accept-Language headers into weighted languages.

A header such as ``en-US,en;q=0.8`` lists languages with optional weights.
The rule used everywhere in this package:

1. delete all white space, lower-case the header and split it on commas;
2. an entry's language is its leading 1 to 8 ASCII letters when followed by
   ``-``, ``;`` or the end of the entry, otherwise the entry is dropped;
3. its weight is the text after the first ``;q=`` up to the next ``;`` or the
   end, or 1 without ``;q=``; the entry is dropped unless that text is a plain
   decimal number from 0 to 1;
4. entries are not deduplicated, and a null header gives no entries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weights are summed as exact decimals and only turned into doubles at the end,
# so the result does not depend on the order of the additions.
WEIGHT_TYPE = "decimal(38,18)"

_LANG_PATTERN = r"^([a-z]{1,8})(?:[-;]|$)"
_WEIGHT_PATTERN = r";q=([^;]*)"
_PLAIN_DECIMAL = r"^([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Judged on the text: a decimal of limited scale would round 1.0000000000000000001 to 1.
_ABOVE_ONE = r"^0*([2-9]|1[0-9]|1\.0*[1-9])"


def normalized_header(header: Column) -> Column:
    """The header without white space, in lower case."""
    return F.lower(F.regexp_replace(header, r"\s+", ""))


def header_entries(header: Column) -> Column:
    """Array of the comma-separated entries of a normalized header."""
    return F.split(normalized_header(header), ",", -1)


def entry_language(entry: Column) -> Column:
    """Language of one entry, or the empty string when the entry has none."""
    return F.regexp_extract(entry, _LANG_PATTERN, 1)


def entry_weight_text(entry: Column) -> Column:
    """Text of an entry's weight: what follows the first ``;q=``, or ``1`` without one."""
    return F.when(entry.contains(";q="), F.regexp_extract(entry, _WEIGHT_PATTERN, 1)).otherwise(F.lit("1"))


def weight_value(text: Column) -> Column:
    """Exact decimal of a weight text, or null unless it is a plain decimal number of at most 1.
    """
    return F.when(text.rlike(_PLAIN_DECIMAL) & ~text.rlike(_ABOVE_ONE), text.try_cast(WEIGHT_TYPE))


def parsed_entries(header: Column) -> Column:
    """Array of ``struct(entry_no, lang, q)`` for the surviving entries of a header.

    Each step is a separate pass over the array, so every regular expression
    runs once per entry; a null header gives a null array.
    """
    raw = F.transform(
        header_entries(header),
        lambda entry, i: F.struct(
            (i + 1).alias("entry_no"), entry_language(entry).alias("lang"), entry_weight_text(entry).alias("q_text")
        ),
    )
    typed = F.transform(
        raw,
        lambda e: F.struct(
            e["entry_no"].alias("entry_no"), e["lang"].alias("lang"), weight_value(e["q_text"]).alias("q")
        ),
    )
    return F.filter(typed, lambda e: (e["lang"] != "") & e["q"].between(0, 1))


def preferences_sql(source: str, columns: str) -> str:
    """SQL giving ``columns, entry_no, lang, q`` (exact decimal) for each surviving entry.

    ``source`` is a table or subquery with a ``language`` column; ``columns`` is
    the comma-separated list of its columns to carry along.
    """
    return f"""
    SELECT {columns}, entry_no, lang, q FROM (
      SELECT {columns}, entry_no, lang,
             CASE WHEN regexp_full_match(q_text, '{_PLAIN_DECIMAL[1:-1]}')
                  THEN TRY_CAST(q_text AS {WEIGHT_TYPE.upper()}) END AS q
      FROM (
        SELECT {columns}, entry_no,
               regexp_extract(entry, '{_LANG_PATTERN}', 1) AS lang,
               CASE WHEN contains(entry, ';q=') THEN regexp_extract(entry, '{_WEIGHT_PATTERN}', 1)
                    ELSE '1' END AS q_text
        FROM (
          SELECT {columns}, unnest(range(1, len(entries) + 1)) AS entry_no, unnest(entries) AS entry
          FROM (
            SELECT {columns},
                   string_split(lower(regexp_replace(language, '\\s+', '', 'g')), ',') AS entries
            FROM {source} WHERE language IS NOT NULL
          )
        )
      )
    ) WHERE lang <> '' AND q BETWEEN 0 AND 1
    """
