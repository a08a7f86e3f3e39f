"""Detection of duplicate rows with different ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from wardledger.operators.joins import lookup_join
from wardledger.sources.workspace import materialize


def find_duplicates(df: DataFrame, columns: Sequence[str], *, row_id: str) -> DataFrame:
    """Find rows that match a row with a smaller id on all ``columns``, using null-safe equality.

    Returns the id, ``original_<id>``, the columns and ``group_size``, which includes the original.
    """
    original_id_col = f"original_{row_id}"
    keyed = df.select(row_id, struct(*columns).alias("entry"))
    duplicate_groups = (
        df.groupBy(*columns)
        .agg(F.min(row_id).alias(original_id_col), count("*").alias("group_size"))
        .filter("group_size > 1")
        .select(struct(*columns).alias("entry"), original_id_col, "group_size")
    )
    return (
        lookup_join(
            keyed, materialize(duplicate_groups), "entry", row_id=row_id, how="inner"
        )
        .filter(col(row_id) != col(original_id_col))
        .select(row_id, original_id_col, "entry.*", "group_size")
    )
