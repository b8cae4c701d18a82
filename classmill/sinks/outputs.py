"""Write tables, rejected rows and reports to a job's output folder."""

import json
import logging
import math
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from classmill.storage import list_names, write_text

logger = logging.getLogger(__name__)

_created_paths: set[str] = set()


def _to_json_safe(value: Any) -> Any:
    if isinstance(value, dict):
        return {key: _to_json_safe(item) for key, item in value.items()}
    if isinstance(value, (list, tuple)):
        return [_to_json_safe(item) for item in value]
    return (
        str(value) if isinstance(value, float) and not math.isfinite(value) else value
    )


def to_strict_json(report: dict | list) -> str:
    """Serialize to strict JSON, encoding dates, decimals, NaN and infinities as strings."""
    return json.dumps(_to_json_safe(report), indent=2, ensure_ascii=False, default=str)


def write_report(spark: SparkSession, folder: str, report: dict) -> None:
    """Write ``report.json`` to a job's output folder and log its scalar values."""
    write_text(spark, f"{folder}/report.json", to_strict_json(report))
    scalars = {
        name: value
        for name, value in report.items()
        if not isinstance(value, (dict, list))
    }
    logger.info("Wrote %s/report.json: %s", folder, scalars)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and read it back to avoid recomputation downstream."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_managed_folder(
    spark: SparkSession, writer: DataFrameWriter, output: str, name: str
) -> str:
    """Save to the folder ``name`` in ``output`` and return its path.

    Overwrite an existing folder only if this process created it; otherwise raise ``FileExistsError``.
    """
    folder = f"{output.rstrip('/')}/{name}"
    is_managed = folder in _created_paths
    if not is_managed and list_names(spark, output, name):
        raise FileExistsError(
            f"{folder} was not made by this run; choose another output folder"
        )
    writer.save(folder, mode="overwrite" if is_managed else "error")
    _created_paths.add(folder)
    return folder


def write_rejected(rejected_df: DataFrame, folder: str) -> None:
    """Write rejected records to the ``rejected`` table in a job's output folder."""
    write_managed_folder(
        rejected_df.sparkSession,
        rejected_df.write.format("parquet"),
        folder,
        "rejected",
    )
