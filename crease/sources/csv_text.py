"""CSV text handling as Spark expressions.

Raw files arrive as bytes in a table column, so the CSV reader cannot be
pointed at them; these expressions split and unquote lines in the JVM.
A field is either quoted (``"..."``, a doubled quote standing for one quote,
commas inside being text) or runs to the next comma.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field per match: a comma, then a quoted or a bare field. Possessive, so a field of any
# length is matched without backtracking. A comma put before the line starts its first field.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'

# Field texts that mean "no value" (pandas' default missing-value tokens used by the files).
NULL_TOKENS = ("", "NA", "N/A", "null", "NaN", "nan")


def csv_fields(line: Column) -> Column:
    """ARRAY<STRING> of the line's fields, quotes removed and doubled quotes made one."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)

    def unquote(x: Column) -> Column:
        quoted = x.startswith('"') & x.endswith('"') & (F.length(x) >= 2)
        inner = F.replace(F.substring(x, F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"'))
        return F.when(quoted, inner).otherwise(x)

    return F.transform(raw, unquote)


def null_if_token(v: Column, tokens=NULL_TOKENS) -> Column:
    return F.when(v.isin(*tokens), F.lit(None).cast("string")).otherwise(v)


def split_lines(text: Column) -> Column:
    """Lines of a text, LF or CRLF endings; a final empty piece after the last break is kept."""
    return F.split(text, "\r?\n")


def field_by_name(header: Column, fields: Column, name: str | list[str]) -> Column:
    """The field under a header name (first of several names found), null if absent."""
    names = [name] if isinstance(name, str) else name
    pos = F.lit(0)
    for n in reversed(names):
        p = F.array_position(header, F.lit(n))
        pos = F.when(p > 0, p).otherwise(pos)
    return F.get(fields, (pos - 1).cast("int"))
