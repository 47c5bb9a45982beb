"""Strict CSV field splitting.

Spark's CSV parser silently repairs stray quotes. Malformed export lines must be detected and
quarantined instead, so lines are split here with built-in string functions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_VALID_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if it has a stray or unclosed quote."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    unquoted = F.when(
        line.rlike(_VALID_LINE_PATTERN), F.transform(raw_fields, _unquote)
    )
    return F.when(line.contains('"'), unquoted).otherwise(F.split(line, ","))


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).otherwise(field)
