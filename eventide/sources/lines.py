"""Parsing of raw text lines: words, delimited fields, CSV with custom quoting, JSON.

Lines are parsed with built-in expressions, never a per-row Python function. A
line that does not fit is not an error: parsers return a validity flag so that
jobs can keep good rows and route the rest to a quarantine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_SPACE = "[ \\t\\n\\x0B\\f\\r]+"
# An integer field: optional minus sign and digits, no blanks.
INTEGER = r"\A-?[0-9]+\z"


def words(line: Column) -> Column:
    """Maximal runs of non-ASCII-white-space characters; empty strings are never words."""
    return F.filter(F.split(line, ASCII_SPACE, -1), lambda w: w != "")


def is_integer(text: Column, type_name: str = "long") -> Column:
    return text.rlike(INTEGER) & text.try_cast(type_name).isNotNull()


def delimited(df: DataFrame, line: str, names: Sequence[str], types: dict[str, str], sep: str = ",",
              valid: str = "_valid") -> DataFrame:
    """Split ``line`` on ``sep`` into ``names`` (all fields kept, like a CSV row).

    ``types`` maps integer fields to their Spark type; ``valid`` is true when the
    line has exactly ``len(names)`` fields and every typed field is an integer.
    """
    parts = F.split(F.col(line), sep, -1)
    ok = F.size(parts) == len(names)
    cols = []
    for i, n in enumerate(names):
        text = F.element_at(parts, i + 1)
        if n in types:
            ok = ok & is_integer(text, types[n])
            cols.append(text.try_cast(types[n]).alias(n))
        else:
            cols.append(text.alias(n))
    return df.select("*", *cols, F.coalesce(ok, F.lit(False)).alias(valid))


def quoted_csv(df: DataFrame, line: str, names: Sequence[str], types: dict[str, str], quote: str = "|",
               null_value: str = "\\N", comment: str = "#", valid: str = "_valid") -> DataFrame:
    """Parse CSV lines with a custom quote character, comment lines and a null literal.

    Field values come from ``from_csv``; an empty field is empty text, only the null literal is null. The field count is taken after removing
    quoted sections, so a quoted comma does not split a field. Comment lines and
    rows of the wrong width or with non-integer typed fields are invalid.
    """
    q = "\\" + quote
    unquoted = F.regexp_replace(F.col(line), f"{q}[^{q}]*{q}", "Q")
    width_ok = F.size(F.split(unquoted, ",", -1)) == len(names)
    schema = ", ".join(f"{n} string" for n in names)
    parsed = F.from_csv(F.col(line), schema, {"quote": quote, "escape": "\u0000", "mode": "PERMISSIVE"})
    ok = ~F.col(line).startswith(comment) & width_ok
    cols = []
    for n in names:
        text = F.nullif(F.coalesce(parsed[n], F.lit("")), F.lit(null_value))
        if n in types:
            ok = ok & (text.isNull() | is_integer(text, types[n]))
            cols.append(text.try_cast(types[n]).alias(n))
        else:
            cols.append(text.alias(n))
    return df.select("*", *cols, F.coalesce(ok, F.lit(False)).alias(valid))
