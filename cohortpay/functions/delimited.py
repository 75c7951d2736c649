"""Column expressions for parsing lines of a semicolon-delimited file.

Spark's CSV reader maps fields by position, with one schema for all files. Each delivery has its
own header, so lines are split here and the fields are mapped to columns by name afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that are parsed as null.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "nan", "null", "NULL")

BYTE_ORDER_MARK = "\ufeff"
# A double-quoted field. An escaped (doubled) quote closes one quoted segment and opens the next.
QUOTED_FIELD_PATTERN = r'(?:"[^"]*")++'


def strip_line(line: Column) -> Column:
    """Strip leading byte-order marks and trailing carriage returns."""
    without_bom = F.when(
        line.startswith(BYTE_ORDER_MARK), F.ltrim(line, F.lit(BYTE_ORDER_MARK))
    ).otherwise(line)
    return F.when(line.endswith("\r"), F.rtrim(without_bom, F.lit("\r"))).otherwise(
        without_bom
    )


def has_unclosed_quote(line: Column) -> Column:
    """Return true if the line contains an odd number of double quotes."""
    quote_count = F.octet_length(line) - F.octet_length(
        F.replace(line, F.lit('"'), F.lit(""))
    )
    return quote_count.bitwiseAND(1) == 1


def split_fields(line: Column) -> Column:
    """Split a line into fields, keeping their quotes. Semicolons inside quoted fields are not delimiters."""
    quote_aware = F.regexp_extract_all(
        F.concat(line, F.lit(";")), F.lit(f"({QUOTED_FIELD_PATTERN}|[^;]*);"), 1
    )
    return F.when(line.contains('"'), quote_aware).otherwise(F.split(line, ";"))


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes. Other fields are returned unchanged."""
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(
        field.startswith('"') & field.rlike(rf"\A{QUOTED_FIELD_PATTERN}\z"), unescaped
    ).otherwise(field)


def field_value(field: Column) -> Column:
    """Return the unquoted field, or null if it is a quoted or unquoted null token."""
    null_tokens = [*NULL_TOKENS, *(f'"{token}"' for token in NULL_TOKENS)]
    return F.when(~field.isin(null_tokens), unquote(field))
