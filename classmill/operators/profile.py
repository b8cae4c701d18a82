"""Profile a table before training or scoring."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classmill.functions.sql import literal, partition_by, quoted
from classmill.functions.values import UNKNOWN, category
from classmill.operators.partitioning import coalesce_for_aggregation
from classmill.operators.vocabulary import unpivot_categories
from classmill.sources.tables import create_local_df

PREVIEW_ROWS = 30
DOMAIN_SIZE = 200

# HyperLogLog sketches with 2^14 registers have a standard error below 1%.
SKETCH_BITS = 14


def preview(
    df: DataFrame, keys: Sequence[str], n_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``n_rows`` rows, ordered by key so that the preview is deterministic."""
    return df.orderBy(*map(quoted, keys)).limit(n_rows)


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order_by: Sequence[str], n_rows: int
) -> DataFrame:
    """Return the first ``n_rows`` rows of each group, with the row number in ``place``.

    For limits up to 1,000, Spark also applies the limit before the shuffle, so large groups do not cause skew.
    """
    rank_expr = f"row_number() OVER ({partition_by(group)} ORDER BY {', '.join(map(quoted, order_by))})"
    return df.withColumn("place", F.expr(rank_expr)).filter(f"place <= {n_rows}")


def _smallest_values_per_partition(
    df: DataFrame, features: Sequence[str], size: int
) -> DataFrame:
    """Keep each feature's ``size`` smallest distinct values per partition to reduce shuffle volume."""

    def keep_smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        smallest: dict[str, pa.Array] = {}
        for batch in batches:
            for name, column in zip(features, batch.columns, strict=True):
                values = pc.unique(
                    pa.chunked_array([smallest.get(name, column[:0]), column])
                )
                smallest[name] = values.take(pc.bottom_k_unstable(values, size))
        for name, values in smallest.items():
            yield pa.record_batch(
                {"feature": pa.repeat(name, len(values)), "category": values}
            )

    categories_df = df.selectExpr(
        *[
            f"{category(quoted(name))} AS c{index}"
            for index, name in enumerate(features)
        ]
    )
    return categories_df.mapInArrow(keep_smallest, "feature string, category string")


def category_domain(
    df: DataFrame, features: Sequence[str], size: int = DOMAIN_SIZE
) -> DataFrame:
    """Return form options: each feature's first ``size`` values in code point order, or ``Unknown`` if empty."""
    if df.isEmpty():
        fallback = [(name, UNKNOWN) for name in features]
        values = create_local_df(
            df.sparkSession, fallback, "feature string, category string"
        )
    else:
        values = _smallest_values_per_partition(df, features, size).distinct()
    return top_n_per_group(values, ["feature"], ["category"], size).select(
        "feature", "place", "category"
    )


def category_cardinality(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each feature's exact null count ``n_null`` and estimated cardinality (one-hot width) ``n_levels``."""

    def build_stats_expr(name: str) -> str:
        # Hash the values first because the sketch ignores empty strings.
        sketch = f"hll_sketch_agg(xxhash64({category(quoted(name))}), {SKETCH_BITS})"
        return f"""struct({literal(name)} AS feature, count_if({quoted(name)} IS NULL) AS n_null,
                          hll_sketch_estimate({sketch}) AS n_levels)"""

    stats_df = coalesce_for_aggregation(df).selectExpr(
        f"array({', '.join(map(build_stats_expr, features))}) AS figures"
    )
    return stats_df.selectExpr("inline(figures)")


def find_unseen_categories(
    train_df: DataFrame, scoring_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Count ``n_records`` per category in ``scoring_df`` that is absent from ``train_df`` and encodes as all zeros."""
    return (
        unpivot_categories(scoring_df, features)
        .withColumn("is_new", F.lit(True))
        .union(
            unpivot_categories(train_df, features).withColumn("is_new", F.lit(False))
        )
        .groupBy("feature", "category")
        .agg(F.expr("count(*) AS n_records"), F.expr("every(is_new) AS unseen"))
        .filter("unseen")
        .drop("unseen")
    )
