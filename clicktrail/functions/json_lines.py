"""Judging and reading one JSON Lines export line.

Each non-blank line must be exactly one JSON object. A line is parsed once
with ``from_json`` under the fixed eleven-field text schema (inside a wrapper
that also catches text after the object), with the lenient parser options
turned off:

* a JSON string field is taken as is;
* any other non-null JSON value is taken as its JSON text, exactly as written;
* null or absent fields are null; other names are ignored.

Lines that do not read as an object are few; only for those a second parse,
with the value read as text, tells text that is not JSON at all from JSON that
is not an object. The parser also respells fractions and nested values (1.50
becomes 1.5), so lines that hold any are parsed again with those values quoted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktrail.functions.times import epoch_seconds, epoch_seconds_sql
from clicktrail.schema import FIELDS, RAW

# Outcomes of judging a line. Blank lines are neither good nor bad.
BLANK = "blank"
GOOD = "good"
NOT_JSON = "not_json"
NOT_OBJECT = "not_object"
BAD_TIMESTAMP = "bad_timestamp"
REJECTION_REASONS = (NOT_JSON, NOT_OBJECT, BAD_TIMESTAMP)

# Each line is parsed inside a wrapper array, [<line>, {"<END_KEY>": 0}]. The
# line is exactly one JSON value only if the array has two elements and the
# second is the end marker: text after the value either breaks the parse, adds
# elements, or closes the array before the marker.
END_KEY = "clicktrail_end_of_line"
_END_MARKER = '{"' + END_KEY + '":0}'

# Element schema: the eleven text fields, plus the end marker's one field.
WRAPPED = T.ArrayType(T.StructType(list(RAW.fields) + [T.StructField(END_KEY, T.IntegerType(), True)]))

# The same wrapper with every element read as JSON text, whatever its kind.
ANY_VALUE = T.ArrayType(T.StringType())

# A field whose value is neither a string, null, a boolean nor a plain whole
# number. The parser respells some of these and lets some broken ones pass. In a
# string, the quote before the colon would follow a backslash.
UNUSUAL = r'[^\\]"\s*+:\s*+(?!["\s]|(?:null|true|false|0|-?[1-9][0-9]*+)\s*+[,}])'

# Pieces of a JSON line: strings with what separates them, single brackets,
# white space and separators, and numbers or words.
_PIECES = r'(?:"(?:[^"\\]++|\\.)*+"[\s,:]*+)++|[\[\]{}]|[\s,:]++|[^\s,:"\[\]{}]++'

# Parser options: accept only standard JSON.
PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
}


def is_blank(line: Column) -> Column:
    """True for an empty line or one of white space only (null counts as blank).

    Only a line that starts with white space is scanned; others are decided by
    their first character.
    """
    first = F.substring(line, 1, 1)
    maybe_blank = (first == "") | first.rlike(r"^\s$")
    return F.coalesce(F.when(maybe_blank, line.rlike(r"^\s*$")).otherwise(F.lit(False)), F.lit(True))


def _wrapped(line: Column) -> Column:
    return F.concat(F.lit("["), line, F.lit("," + _END_MARKER + "]"))


def _complete(parsed: Column) -> Column:
    """True when the wrapper read back as exactly [value, end marker]."""
    return F.coalesce(F.size(parsed) == 2, F.lit(False))


def parse_record(line: Column) -> Column:
    """The line parsed inside the wrapper array (see ``END_KEY``)."""
    return F.from_json(_wrapped(line), WRAPPED, PARSE_OPTIONS)


def _with_quoted_values(line: Column) -> Column:
    """A valid object line in which every number, boolean, array and object it holds is a string of its text."""

    def add(state: Column, piece: Column) -> Column:
        depth = state["depth"]
        after = depth + piece.isin("{", "[").cast("int") - piece.isin("}", "]").cast("int")
        escaped = F.replace(F.regexp_replace(piece, r'(["\\])', r"\\$1"), F.lit("\t"), F.lit(r"\t"))
        nested = F.concat(F.when(depth == 1, '"').otherwise(""), escaped, F.when(after == 1, '"').otherwise(""))
        text = (
            F.when(F.greatest(depth, after) > 1, nested)
            .when(piece.rlike("^[-0-9tf]"), F.concat(F.lit('"'), piece, F.lit('"')))
            .otherwise(piece)
        )
        return F.struct(after.alias("depth"), F.concat(state["text"], text).alias("text"))

    start = F.struct(F.lit(0).alias("depth"), F.lit("").alias("text"))
    return F.aggregate(F.regexp_extract_all(line, F.lit(_PIECES), F.lit(0)), start, add, lambda state: state["text"])


def as_written(line: Column, parsed: Column) -> Column:
    """The wrapped parse with every value spelt as in the line; null when a value turns out broken."""
    exact = F.when(is_valid_json(line), parse_record(_with_quoted_values(line)))
    return F.when(is_object(line, parsed) & line.rlike(UNUSUAL), exact).otherwise(parsed)


def record_of(parsed: Column) -> Column:
    """The line's own object from a wrapped parse."""
    return F.get(parsed, 0)


def is_valid_json(line: Column) -> Column:
    """True when the whole line is one JSON value of any kind."""
    parsed = F.from_json(_wrapped(line), ANY_VALUE, PARSE_OPTIONS)
    # Everything after the first element must be exactly the end marker.
    rest = F.slice(parsed, 2, 2)
    return F.coalesce(rest == F.array(F.lit(_END_MARKER)), F.lit(False))


def is_object(line: Column, parsed: Column) -> Column:
    """True when the line is exactly one JSON object (given its wrapped parse)."""
    ends = F.coalesce(F.get(parsed, 1).getField(END_KEY) == 0, F.lit(False))
    return _complete(parsed) & ends & record_of(parsed).isNotNull()


def judge(line: Column, parsed: Column, check_time: bool = True) -> Column:
    """Outcome of a line given its wrapped parse: one of the module constants.

    Without ``check_time`` an object line is good whatever its timestamp.
    """
    obj = is_object(line, parsed)
    outcome = F.when(is_blank(line), F.lit(BLANK))
    if check_time:
        timestamp = record_of(parsed).getField("timestamp")
        outcome = outcome.when(obj & epoch_seconds(timestamp).isNull(), F.lit(BAD_TIMESTAMP))
    return (
        outcome.when(obj, F.lit(GOOD))
        .when(is_valid_json(line), F.lit(NOT_OBJECT))
        .otherwise(F.lit(NOT_JSON))
    )


def raw_fields(parsed: Column) -> list[Column]:
    """The eleven fields of a wrapped parse as named text columns."""
    record = record_of(parsed)
    return [record.getField(name).alias(name) for name in FIELDS]


def number_field(text: Column, name: str) -> Column:
    """The top-level number ``name`` of a text that is one JSON object; null for other texts and other values."""
    fields = T.StructType([T.StructField(name, T.DoubleType(), True), T.StructField(END_KEY, T.IntegerType(), True)])
    parsed = F.from_json(_wrapped(text), T.ArrayType(fields), PARSE_OPTIONS)
    return F.when(_complete(parsed) & (F.get(parsed, 1).getField(END_KEY) == 0), F.get(parsed, 0).getField(name))


def _quoted(name: str) -> str:
    return '"' + name + '"'


def judged_export_sql(source: str) -> str:
    """SQL giving every column of ``source`` plus ``outcome``, the eleven fields as text and ``seconds``."""
    fields = ", ".join("json_extract_string(object_line, '$.%s') AS %s" % (_quoted(n), _quoted(n)) for n in FIELDS)
    seconds = epoch_seconds_sql('"timestamp"')
    return f"""
    SELECT *, CASE
        WHEN line IS NULL OR regexp_full_match(line, '\\s*') THEN '{BLANK}'
        WHEN NOT is_json THEN '{NOT_JSON}'
        WHEN object_line IS NULL THEN '{NOT_OBJECT}'
        WHEN seconds IS NULL THEN '{BAD_TIMESTAMP}'
        ELSE '{GOOD}' END AS outcome
    FROM (
      SELECT *, {seconds} AS seconds FROM (
        SELECT *, {fields} FROM (
          SELECT *, CASE WHEN is_json AND json_type(CASE WHEN is_json THEN line END) = 'OBJECT'
                         THEN line END AS object_line
          FROM (SELECT *, coalesce(json_valid(line), false) AS is_json FROM {source})
        )
      )
    )
    """
