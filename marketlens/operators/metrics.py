"""Market metrics: segment filters, sums, shares, ranks, growth and unpivots.

Every operator is a ``DataFrame -> DataFrame`` function meant for
``df.transform``.  Aggregations run as partial (map-side) plus final hash
aggregates, so a company holding a large part of the rows contributes one
partial row per task, not its rows, to the shuffle; windows then run on the
aggregated rows only.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

INF = float("inf")


def _cols(names: Iterable[str | Column]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def filter_segment(df: DataFrame, **allowed: str | Sequence[str]) -> DataFrame:
    """AND of exact matches: ``column=value`` or ``column=[values]``.

    Matching is case- and space-sensitive and NULL never matches, as in SQL.
    Literal lists become an ``In`` predicate that is pushed to the scan.
    """
    cond = F.lit(True)
    for name, values in allowed.items():
        if isinstance(values, str):
            cond = cond & (F.col(name) == F.lit(values))
        else:
            cond = cond & F.col(name).isin(list(values))
    return df.where(cond)


def filter_members(df: DataFrame, column: str, members: DataFrame, member_column: str | None = None) -> DataFrame:
    """Keep rows whose ``column`` is one of ``members``' values (exact text).

    ``members`` is a dimension table (a company list); the semi join lets
    the planner broadcast it when it is small and shuffle it otherwise.
    """
    key = member_column or column
    m = members.select(F.col(key).alias("__member")).where(F.col("__member").isNotNull()).distinct()
    return df.join(m, F.col(column) == F.col("__member"), "left_semi")


def label_codes(df: DataFrame, column: str, mapping: Mapping[str, str], alias: str | None = None) -> DataFrame:
    """Code -> label; codes outside ``mapping`` give NULL (a CASE without ELSE)."""
    expr = None
    for code, label in mapping.items():
        expr = (F.when(F.col(column) == code, label) if expr is None else expr.when(F.col(column) == code, label))
    return df.withColumn(alias or column, expr)


def sum_by(df: DataFrame, keys: Sequence[str], value: str, alias: str | None = None) -> DataFrame:
    """Grouped sum (grand sum when ``keys`` is empty); SQL NULL rules."""
    agg = F.sum(value).alias(alias or value)
    return df.groupBy(*keys).agg(agg) if keys else df.agg(agg)


def monthly_rollup(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Sum measures per key; an all-NULL group gives 0, as pandas does."""
    return df.groupBy(*keys).agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in measures])


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], columns: Sequence[str]) -> DataFrame:
    """One row per key: the one with the greatest ``order`` tuple wins."""
    ordering = F.struct(*_cols(order))
    picked = F.max_by(F.struct(*[F.col(c) for c in columns]), ordering).alias("__last")
    return df.groupBy(*keys).agg(picked).select(*keys, "__last.*")


def share_of_total(
    df: DataFrame, value: str, by: Sequence[str], alias: str = "percentage", scale: float = 100.0, digits: int | None = 0
) -> DataFrame:
    """``value / total(value over by) * scale``, rounded half away from zero.

    NULL when the value or the total is NULL or the total is 0.  The total
    is a window sum over already aggregated rows: one pass, no join.
    """
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    total = F.sum(value).over(w)
    ratio = F.when(total != 0, F.col(value) / total * F.lit(scale))
    if digits is not None:
        ratio = F.round(ratio, digits)
    return df.withColumn(alias, ratio.cast("double"))


def rank_within(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    tie: Sequence[str] = ("company",),
    alias: str = "rank",
    focus: Mapping[str, str] | None = None,
) -> DataFrame:
    """1-based position by ``value`` descending (NULL last), ties by ``tie``.

    Positions run 1..n without gaps.  A ``focus`` row filter is applied
    after ranking, so selecting one company never changes its rank.
    """
    w = Window.partitionBy(*by).orderBy(F.col(value).desc_nulls_last(), *[F.col(t).asc() for t in tie])
    out = df.withColumn(alias, F.row_number().over(w))
    if focus:
        out = filter_segment(out, **focus)
    return out


def period_growth(
    df: DataFrame, value: str, by: Sequence[str], order: str, alias: str = "growth"
) -> DataFrame:
    """Growth from the previous observed row: ``value / previous - 1``.

    The first row of each group is 0; a previous 0 gives +Infinity when the
    value is positive and 0 otherwise.  Missing periods are not filled, so
    growth compares with the last period that has a row.
    """
    w = Window.partitionBy(*by).orderBy(order)
    prev = F.lag(F.col(value).cast("double")).over(w)
    cur = F.col(value).cast("double")
    growth = (
        F.when(F.row_number().over(w) == 1, F.lit(0.0))
        .when(prev == 0, F.when(cur > 0, F.lit(INF)).otherwise(F.lit(0.0)))
        .otherwise(F.try_divide(cur, prev) - 1)
    )
    return df.withColumn(alias, growth)


def previous_value(df: DataFrame, value: str, by: Sequence[str], order: str, alias: str) -> DataFrame:
    """The value of the latest earlier row of the same group (NULL if none)."""
    w = Window.partitionBy(*by).orderBy(order)
    return df.withColumn(alias, F.lag(value).over(w))


def unpivot_counts(df: DataFrame, ids: Sequence[str], values: Sequence[str], name: str, value: str) -> DataFrame:
    """Columns -> rows in one scan; NULL values and duplicates are kept."""
    return df.unpivot(list(ids), list(values), name, value)


def order_report(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Final ordering just before a sink."""
    return df.orderBy(*_cols(keys))
