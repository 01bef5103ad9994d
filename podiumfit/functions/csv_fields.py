"""Strict validation and parsing of individual CSV lines.

Spark's CSV reader repairs unescaped quotes and pads short lines. Malformed input files must be rejected instead,
so a field must either contain no double quotes, or be enclosed in double quotes with inner ones escaped by doubling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract_all, replace, when

# Possessive quantifiers keep matching linear and avoid a JVM stack overflow on long fields.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_PLAIN_TEXT = r'[^",]*+'
_FIELD = rf'(?>"{_QUOTED_TEXT}"|{_PLAIN_TEXT})'
_NEXT_FIELD = rf'\G"?+((?<="){_QUOTED_TEXT}|{_PLAIN_TEXT})"?+,'


def is_header(line: Column, column_names: Sequence[str]) -> Column:
    """Check whether the line lists exactly ``column_names``, ignoring case and a leading byte-order mark."""
    return line.rlike(rf"(?i)\A\x{{FEFF}}?\Q{','.join(column_names)}\E\z")


def is_well_formed(line: Column, n_fields: int | None = None) -> Column:
    """Check whether every field is properly quoted and the field count matches ``n_fields``, if given."""
    quantifier = "*+" if n_fields is None else f"{{{n_fields - 1}}}+"
    return line.rlike(rf"\A{_FIELD}(?:,{_FIELD}){quantifier}\z")


def split_fields(line: Column) -> Column:
    """Split a well-formed line into fields and strip their enclosing quotes; see :func:`field_value`."""
    return regexp_extract_all(concat(line, lit(",")), lit(_NEXT_FIELD), 1)


def field_value(field: Column) -> Column:
    """Unescape doubled quotes in a split field, returning null if the field is empty."""
    return when(field != "", replace(field, lit('""'), lit('"')))
