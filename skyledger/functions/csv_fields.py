"""Split CSV lines under strict RFC 4180 quoting.

Spark's CSV reader silently repairs malformed quotes, so it is unsuitable when every line must be
accounted for. The patterns use possessive quantifiers, so they run in linear time without stack
growth on lines of any length. Lines with no quotes bypass them entirely.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.literals import quoted, text

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?>"{_QUOTED_CONTENT}"|[^",]*+)'
_VALID_CSV_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_FIELD_AFTER_COMMA = rf',"?+((?<="){_QUOTED_CONTENT}|[^,]*+)'


def split_fields(column: str) -> Column:
    """Split a line into fields and strip their enclosing quotes. Return null if the quoting is malformed.

    Embedded quotes remain doubled; use :func:`unescape_sql` to unescape a field.
    """
    line = quoted(column)
    return F.expr(
        f"""CASE WHEN NOT contains({line}, '"') THEN split({line}, ',')
                 WHEN {line} RLIKE {text(_VALID_CSV_LINE)}
                 THEN regexp_extract_all(',' || {line}, {text(_FIELD_AFTER_COMMA)}, 1) END"""
    )


def has_field_count(column: str, count: int) -> Column:
    """Check that a line has valid quoting and exactly ``count`` fields, without splitting it."""
    line = quoted(column)
    line_pattern = rf"\A{_FIELD}(?:,{_FIELD}){{{count - 1}}}+\z"
    comma_count = f"octet_length({line}) - octet_length(replace({line}, ','))"
    return F.expr(
        f"""IF(contains({line}, '"'), {line} RLIKE {text(line_pattern)}, {comma_count} = {count - 1})"""
    )


def unescape_sql(field: str) -> str:
    """Return SQL that unescapes doubled quotes in a field from :func:`split_fields`."""
    return f"""replace({field}, '""', '"')"""
