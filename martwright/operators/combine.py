"""Union per-table results into a single DataFrame."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(
    dfs_by_name: Mapping[str, DataFrame], label_column: str = "table_name"
) -> DataFrame:
    """Like `union_all`, but prepend `label_column` with the name of each row's source DataFrame."""
    return union_all(
        df.select(lit(name).alias(label_column), "*")
        for name, df in dfs_by_name.items()
    )
