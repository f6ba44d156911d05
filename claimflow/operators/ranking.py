"""Per-group ranking, top-k and ordered nesting.

Every ranking runs after an aggregation has reduced the rows to one per
(group, candidate), so a window partition holds candidates, not claims: a
drug with a tenth of all claims still ranks a few dozen chains. Filters on
the rank are written as ``rank <= k`` so the planner inserts a partial
``WindowGroupLimit`` before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bottom_k_with_ties(
    df: DataFrame,
    group_cols: Sequence[str],
    score: str,
    k: int,
    position: str = "position",
) -> DataFrame:
    """Rows whose ``rank()`` by ascending ``score`` within the group is at most k.

    Equal scores share a rank and leave a gap after them (1, 2, 2 or
    1, 1, 3), so a group may return more than k rows.
    """
    w = Window.partitionBy(*group_cols).orderBy(F.col(score).asc())
    return df.withColumn(position, F.rank().over(w)).where(F.col(position) <= k)


def top_k_frequent(
    df: DataFrame,
    group_cols: Sequence[str],
    value: str,
    k: int,
    count_col: str = "cnt",
    position: str = "position",
) -> DataFrame:
    """Exact k most frequent non-null values of ``value`` per group.

    Rows are counted per (group, value), then numbered by count descending
    with the smaller value first on ties, so exactly min(k, distinct) values
    survive. A group whose values are all null keeps one row with a null
    value, so it still appears downstream.
    """
    counts = df.groupBy(*group_cols, value).agg(F.count(F.lit(1)).alias(count_col))
    return top_k_counted(counts, group_cols, value, k, count_col, position)


def top_k_counted(
    counts: DataFrame,
    group_cols: Sequence[str],
    value: str,
    k: int,
    count_col: str = "cnt",
    position: str = "position",
) -> DataFrame:
    """:func:`top_k_frequent` over rows already counted per (group, value)."""
    w = Window.partitionBy(*group_cols).orderBy(
        F.col(value).isNull().asc(), F.col(count_col).desc(), F.col(value).asc()
    )
    return counts.withColumn(position, F.row_number().over(w)).where(F.col(position) <= k)


def collect_sorted(
    df: DataFrame,
    group_cols: Sequence[str],
    sort_fields: Sequence[str],
    out_fields: Sequence[tuple[str, str]],
    alias: str,
    keep: Column | None = None,
) -> DataFrame:
    """Nest each group's rows into one array ordered by ``sort_fields``.

    Rows are collected as structs led by the sort fields, sorted, then
    reshaped to ``out_fields`` — (source column, output name) pairs. Rows
    where ``keep`` is false are left out of the array but still give their
    group a row.
    """
    inner = F.struct(*[F.col(c).alias(f"_s{i}") for i, c in enumerate(sort_fields)],
                     *[F.col(c).alias(f"_o{i}") for i, (c, _) in enumerate(out_fields)])
    element = inner if keep is None else F.when(keep, inner)
    collected = df.groupBy(*group_cols).agg(F.sort_array(F.collect_list(element)).alias("_items"))

    def reshape(x: Column) -> Column:
        return F.struct(*[x[f"_o{i}"].alias(name) for i, (_, name) in enumerate(out_fields)])

    if len(out_fields) == 1:
        nested = F.transform("_items", lambda x: x["_o0"])
    else:
        nested = F.transform("_items", reshape)
    return collected.select(*group_cols, nested.alias(alias))
