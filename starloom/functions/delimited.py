"""CSV line parsing. Unlike Spark's CSV reader, this has no limit on the number of fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

# Match a field and its trailing comma. Quotes that enclose the whole field aren't captured.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"(?={_QUOTED_CONTENT}",))?+((?<="){_QUOTED_CONTENT}|[^,]*+)"?,'


def is_blank(line: Column) -> Column:
    """Check if the line is empty or only spaces. Tabs and other control characters aren't blank."""
    return ltrim(line) == ""


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, stripping enclosing quotes and unescaping doubled quotes.

    Each line uses the cheapest applicable path: plain split, regex, or regex with unescaping.
    """
    fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD))
    unescaped = transform(fields, lambda field: replace(field, lit('""'), lit('"')))
    return (
        when(~line.contains('"'), split(line, ","))
        .when(~line.contains('""'), fields)
        .otherwise(unescaped)
    )


def header_names(line: Column) -> Column:
    """Parse a header line into lowercase column names, stripping any byte order mark."""
    return split_fields(lower(regexp_replace(line, "\\A\ufeff", "")))
