"""Union CSV files by column name, regardless of the column order in each file."""

import csv
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import compress

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from classmill.functions.names import deduplicate_names
from classmill.functions.sql import quoted
from classmill.sources.headers import IGNORED_COLUMNS_PREFIX, MISSING_COLUMNS_PREFIX
from classmill.sources.row_numbers import ORIGIN, literal_path, origin
from classmill.sources.tables import create_local_df
from classmill.sources.uploads import Scan

# Types that Spark infers from CSV, in the order they are tried when file schemas conflict.
_TYPE_PRECEDENCE = (
    "int",
    "bigint",
    "decimal",
    "double",
    "timestamp_ntz",
    "timestamp",
    "date",
    "boolean",
    "string",
)

Header = tuple[str, ...]


def csv_reader(spark: SparkSession, **options: str | bool) -> DataFrameReader:
    return spark.read.options(header=True, escape='"').options(**options)


def _group_files_by_header(
    spark: SparkSession, path: str, **options: str | bool
) -> dict[Header, list[str]]:
    """Group file paths by sanitized header. Collecting them is safe, as Spark also keeps the file list in memory."""
    lines_df = (
        spark.read.options(**options)
        .text(path)
        .filter("trim(value) != '' AND _metadata.file_block_start = 0")
    )
    numbered_df = lines_df.selectExpr(
        "_metadata.file_path", "value", "monotonically_increasing_id() AS number"
    )
    separator = options.get("sep", options.get("delimiter", ","))
    files_by_header = defaultdict(list)
    for file, line in sorted(
        numbered_df.groupBy("file_path").agg(F.min_by("value", "number")).collect()
    ):
        fields = next(csv.reader([line], delimiter=separator))
        files_by_header[
            tuple(
                deduplicate_names([name or f"_c{i}" for i, name in enumerate(fields)])
            )
        ].append(file)
    return files_by_header


def _resolve_common_types(
    raw_df: DataFrame, schemas: Sequence[Mapping[str, str]], names: Sequence[str]
) -> dict[str, str]:
    """Choose the first inferred type, in precedence order, that fits each column's values across all files."""

    def get_precedence(data_type: str) -> int:
        return _TYPE_PRECEDENCE.index(data_type.partition("(")[0])

    candidates = {
        name: sorted({schema[name] for schema in schemas}, key=get_precedence)
        for name in names
    }
    conflicts = [
        (name, data_type)
        for name, types in candidates.items()
        if len(types) > 1
        for data_type in types
    ]
    cast_checks = [
        f"count(try_cast({quoted(name)} AS {data_type})) < count({quoted(name)})"
        for name, data_type in conflicts
    ]
    failed_casts = (
        set(compress(conflicts, raw_df.selectExpr(*cast_checks).first()))
        if cast_checks
        else ()
    )
    return {
        name: next((t for t in types if (name, t) not in failed_casts), "string")
        for name, types in candidates.items()
    }


def scan_csv_files(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str] | None,
    **options: str | bool,
) -> Scan:
    """Read the files that contain all ``columns`` (sanitized name to SQL type), adding each row's ``ORIGIN``.

    Values that fail to cast become null, and strings are preserved as is. If ``columns`` is not provided, the most
    common set of columns is used, types are inferred from all rows, and files with extra columns are read but also
    listed as rejected, with the ignored column names. Files with missing columns are rejected.
    """
    files_by_header = _group_files_by_header(spark, path, **options)
    file_counts = Counter(
        frozenset(header) for header, paths in files_by_header.items() for _ in paths
    )
    names = list(
        columns
        or max(
            files_by_header,
            key=lambda header: file_counts[frozenset(header)],
            default=(),
        )
    )
    dfs, inferred_schemas, rejected = [], [], []
    for header, paths in files_by_header.items():
        missing = [n for n in names if n not in header]
        extra = [n for n in header if n not in names]
        if missing or (extra and not columns):
            reason = (
                MISSING_COLUMNS_PREFIX if missing else IGNORED_COLUMNS_PREFIX
            ) + ", ".join(missing or extra)
            rejected += [(file, reason) for file in paths]
        if missing:
            continue
        paths, string_schema = list(map(literal_path, paths)), ", ".join(
            f"{quoted(name)} string" for name in header
        )
        dfs.append(
            csv_reader(spark, **options)
            .csv(paths, string_schema)
            .select(*map(quoted, names), origin())
        )
        if not columns:
            inferred_schemas.append(
                dict(
                    csv_reader(spark, **options)
                    .csv(paths, inferSchema=True)
                    .toDF(*header)
                    .dtypes
                )
            )
    if not dfs:
        raise ValueError(
            f"No CSV file under {path} has the columns {names}"
            if names
            else f"{path} has no CSV header"
        )
    raw_df = reduce(DataFrame.union, dfs)
    types = columns or _resolve_common_types(raw_df, inferred_schemas, names)
    typed_df = raw_df.selectExpr(
        *[f"try_cast({quoted(n)} AS {types[n]}) AS {quoted(n)}" for n in names], ORIGIN
    )
    return Scan(
        typed_df, create_local_df(spark, rejected, "file_name string, reason string")
    )
