"""Small DataFrames built on the driver, such as job reports, state rows and settings."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl_schema: str
) -> DataFrame:
    """Create a small DataFrame from `rows` and a DDL schema string.

    Converting via Arrow produces a local relation, whereas a plain list would start a Python worker per core.
    """
    schema = StructType.fromDDL(ddl_schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
