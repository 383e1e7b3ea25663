"""Type inference and coercion for CSV extracts (five target types).

Types are chosen per column from all of its non-empty values with one pass
of higher-order functions over the file's records, so inference stays in
the JVM; a single failing value keeps a column out of a type.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Column names that may hold dates.
DATE_COLUMNS = ("date", "report_date")
BIGINT = r"^-?(0|[1-9][0-9]*)$"
DOUBLE = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
BOOLEAN = r"(?i)^(true|false)$"
DASHED_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
COMPACT_DAY = r"^[0-9]{8}$"


def parse_day(v: Column) -> Column:
    """A real date written ``yyyy-MM-dd`` or ``yyyyMMdd``; NULL otherwise."""
    return F.coalesce(
        F.when(v.rlike(DASHED_DAY), F.try_to_date(v, "yyyy-MM-dd")),
        F.when(v.rlike(COMPACT_DAY), F.try_to_date(v, "yyyyMMdd")),
    )


def type_checks(value: Column) -> dict[str, Column]:
    """Aggregates over a column's fields: the number of non-empty ones, and for each type whether all of them fit it."""
    empty = value == ""
    return {
        "non_null": F.count_if(~empty),
        "date": F.bool_and(empty | parse_day(value).isNotNull()),
        "bigint": F.bool_and(empty | (value.rlike(BIGINT) & value.try_cast("bigint").isNotNull())),
        "double": F.bool_and(empty | value.rlike(DOUBLE)),
        "boolean": F.bool_and(empty | value.rlike(BOOLEAN)),
    }


def fitting_type(checks: Column, may_be_date: Column) -> Column:
    """Spark type name for a column of fields from a struct of its :func:`type_checks`."""
    return (
        F.when(F.coalesce(checks["non_null"], F.lit(0)) == 0, F.lit("string"))
        .when(may_be_date & checks["date"], F.lit("date"))
        .when(checks["bigint"], F.lit("bigint"))
        .when(checks["double"], F.lit("double"))
        .when(checks["boolean"], F.lit("boolean"))
        .otherwise(F.lit("string"))
    )


def coerce(value: Column, spark_type: str) -> Column:
    """Text -> typed value; the empty field and NaN become NULL."""
    v = F.when(value != "", value)
    if spark_type == "date":
        return parse_day(v)
    if spark_type == "bigint":
        return v.try_cast("bigint")
    if spark_type == "double":
        d = v.try_cast("double")
        return F.when(~F.isnan(d), d)
    if spark_type == "boolean":
        return F.lower(v) == "true"
    return v


def infer_types(df: DataFrame, date_columns: Sequence[str] = DATE_COLUMNS) -> dict[str, str]:
    """Type per text column from one aggregation over all rows.

    For every column and candidate type a ``bool_and`` says whether all of
    its non-empty values fit; the driver receives one row of booleans.
    """
    aggs = []
    for c in df.columns:
        v = F.col(f"`{c}`")
        nonempty = v.isNotNull() & (v != "")
        aggs += [
            F.count_if(nonempty).alias(f"{c}__n"),
            F.bool_and(~nonempty | parse_day(v).isNotNull()).alias(f"{c}__date"),
            F.bool_and(~nonempty | (v.rlike(BIGINT) & v.try_cast("bigint").isNotNull())).alias(f"{c}__bigint"),
            F.bool_and(~nonempty | v.rlike(DOUBLE)).alias(f"{c}__double"),
            F.bool_and(~nonempty | v.rlike(BOOLEAN)).alias(f"{c}__boolean"),
        ]
    if not aggs:
        return {}
    row = df.agg(*aggs).first().asDict()
    out = {}
    for c in df.columns:
        if not row[f"{c}__n"]:
            out[c] = "string"
        elif c in date_columns and row[f"{c}__date"]:
            out[c] = "date"
        else:
            out[c] = next((t for t in ("bigint", "double", "boolean") if row[f"{c}__{t}"]), "string")
    return out


def normalize_types(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """One ``select`` casting each text column to its chosen type (NaN -> NULL)."""
    return df.select(*[coerce(F.col(f"`{c}`"), types.get(c, "string")).alias(c) for c in df.columns])


def date_columns_for(rules: dict[str, dict[str, list[str]]], project: str, file_name: str) -> list[str]:
    """Columns a rule makes dates for this project and file (pattern is a substring)."""
    return [c for c, projects in rules.items() if any(p in file_name for p in projects.get(project, []))]


def coerce_dates(df: DataFrame, rules: dict[str, dict[str, list[str]]], project: str, file_name: str) -> DataFrame:
    """Turn ruled columns into dates when every non-empty value parses; else leave them.

    ``yyyy-MM-dd`` text and ``yyyyMMdd`` integers both count.  One
    aggregation decides for all ruled columns at once.
    """
    cols = [c for c in date_columns_for(rules, project, file_name) if c in df.columns]
    if not cols:
        return df
    checks = [
        F.count_if(F.col(f"`{c}`").isNotNull() & parse_day(F.col(f"`{c}`").cast("string")).isNull()).alias(c)
        for c in cols
    ]
    bad = df.agg(*checks).first().asDict()
    ok = {c for c in cols if bad[c] == 0}
    return df.select(
        *[parse_day(F.col(f"`{c}`").cast("string")).alias(c) if c in ok else F.col(f"`{c}`") for c in df.columns]
    )
