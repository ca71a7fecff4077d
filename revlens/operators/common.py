"""Small helpers shared by operators: null-safe joins on group keys and top-k per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def join_by(left: DataFrame, right: DataFrame, by: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``by`` where a null key matches a null key (a null app is one group).

    With no ``by`` both sides are whole-table results of one row each; they
    are joined on a constant group key.
    """
    if not by:
        whole = "_whole_table"
        return left.withColumn(whole, F.lit(0)).join(right.withColumn(whole, F.lit(0)), whole, how).drop(whole)
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in by], *[c for c in right.columns if c not in by])
    cond = [left[c].eqNullSafe(r[f"_r_{c}"]) for c in by]
    return left.join(r, cond, how).drop(*[f"_r_{c}" for c in by])


def top_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int, position: str = "position"
) -> DataFrame:
    """The first ``k`` rows of each ``by`` group in ``order``, numbered 1..k.

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so a hot group ships at most ``k`` rows per input partition.
    """
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    return df.withColumn(position, F.row_number().over(w)).where(F.col(position) <= k)
