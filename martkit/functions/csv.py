"""RFC 4180 field splitting for delivered lines held in a string column.

The expressions run inside Spark, so a file of any size is split in
parallel, one line per row.  Lines never hold a line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field after its leading comma: a quoted field with doubled quotes
# inside, or any run of characters without a comma.  The line gets one extra
# comma in front, so every match consumes a comma and an empty field at
# the start of the line is not skipped.  Possessive repeats keep long quoted
# fields from exhausting the stack.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*)'


def strip_line_end(line: Column) -> Column:
    """Drop one trailing carriage return, which belongs to the line end."""
    return F.regexp_replace(line, r"\r\z", "")


def raw_fields(line: Column) -> Column:
    """The fields of a line as delivered, quotes still in place."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)


def unquote(field: Column) -> Column:
    """Remove enclosing quotes and undouble inner ones; an empty field is NULL."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    body = F.substring(field, F.lit(2), F.length(field) - 2)
    value = F.when(quoted, F.regexp_replace(body, '""', '"')).otherwise(field)
    return F.when(F.length(value) > 0, value)


def csv_fields(line: Column) -> Column:
    """Split a line into its unquoted fields (array of strings, NULL for empty)."""
    return F.transform(raw_fields(strip_line_end(line)), unquote)
