"""CSV text held in a column: records and fields, split in the JVM.

Snapshot files arrive as whole-file text.  Records end at an unquoted line
break and fields at an unquoted comma; a field that starts with ``"`` is
quoted up to the closing quote, with ``""`` standing for a quote inside it.
Both splits are single regular-expression passes with possessive
quantifiers (linear, no backtracking) inside each file's row, so parsing
needs neither Python nor a shuffle.  Quotes inside an unquoted field are
kept as text; a field with broken quoting is kept as it stands.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A quoted field: "..." with "" inside, followed by a field or record end.
_QUOTED = r'"(?:[^"]|"")*+"'
# One record: fields separated by commas, ended by a line break (\n, \r\n or \r) or the end of the text.
RECORD_PATTERN = (
    rf'((?:{_QUOTED}(?=,|\r|\n|$)|[^,\r\n]*+)(?:,(?:{_QUOTED}(?=,|\r|\n|$)|[^,\r\n]*+))*+)(?:\r\n|\n|\r|$)'
)
# One field of a record: at the start or after a comma.
FIELD_PATTERN = rf'(?<=^|,)({_QUOTED}(?=,|$)|[^,]*+)'


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(field)


def csv_records(text: Column | str) -> Column:
    """Column of CSV text -> its records as arrays of fields.

    An empty text has no records, a final line break adds none, and an
    empty line is a record of one empty field.  NULL text gives NULL.
    """
    t = F.col(text) if isinstance(text, str) else text
    found = F.regexp_extract_all(t, F.lit(RECORD_PATTERN), 1)
    # the last match is the empty one at the very end of the text
    records = F.slice(found, 1, F.greatest(F.size(found) - 1, F.lit(0)))
    return F.when(
        t.isNotNull(),
        F.transform(records, lambda r: F.transform(F.regexp_extract_all(r, F.lit(FIELD_PATTERN), 1), _unquote)),
    )


def csv_shape(records: Column) -> dict[str, Column]:
    """Header width, data record count and records whose width differs from the header.

    ``records`` should be a column holding :func:`csv_records`' result: the
    expressions below refer to it several times.  No lambda refers to a
    value outside its element, so the work stays linear in the records.
    """
    header = F.coalesce(F.size(F.get(records, 0)), F.lit(0))
    widths = F.transform(F.slice(records, 2, F.greatest(F.size(records) - 1, F.lit(0))), lambda r: F.size(r))
    return {
        "header_columns": header.cast("int"),
        "data_rows": F.greatest(F.size(records) - 1, F.lit(0)).cast("bigint"),
        "bad_rows": F.size(F.array_remove(widths, header)).cast("bigint"),
    }
