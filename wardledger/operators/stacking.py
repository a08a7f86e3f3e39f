"""Unions of DataFrames with compatible schemas."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame


def union_by_name(dfs: Iterable[DataFrame], *, any_columns: bool = False) -> DataFrame:
    """Union one or more DataFrames, matching columns by name.

    With ``any_columns``, columns that are missing from some DataFrames are filled with nulls.
    """
    return reduce(lambda acc, df: acc.unionByName(df, any_columns), dfs)
