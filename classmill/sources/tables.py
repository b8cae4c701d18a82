"""Read Parquet tables and create small DataFrames from Python values."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Load the table ``name``, stored as a single Parquet file or a directory of Parquet files."""
    return spark.read.parquet(table_path(base_dir, name))


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir}/{name}.parquet"


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence | dict], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as model metrics. Uses Arrow to avoid starting a Python worker.

    Each row is either a sequence with one value per column, or a dict from which the schema's columns are selected.
    """
    spark_schema = StructType.fromDDL(schema)
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(spark_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
