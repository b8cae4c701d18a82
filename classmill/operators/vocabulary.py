"""Categorical feature vocabularies, indexed from 0 by descending frequency with ties broken by code point."""

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classmill.functions.sql import array_of, array_literal, literal, quoted
from classmill.functions.values import category
from classmill.operators.partitioning import (
    Lookup,
    lookup_size_aggregates,
    with_running_totals,
)
from classmill.sources.tables import create_local_df
from classmill.storage import materialize

# Vocabularies up to this size are inlined as array literals; larger ones are joined.
MAX_LISTED = 1000


def unpivot_categories(
    rows: DataFrame, features: Sequence[str], *kept: str
) -> DataFrame:
    """Unpivot ``features`` into ``feature`` and ``category`` columns, passing through the ``kept`` columns."""
    values = array_of((category(quoted(name)) for name in features), "string")
    exploded_df = rows.selectExpr(*kept, f"posexplode({values}) AS (slot, category)")
    return exploded_df.selectExpr(
        *kept, f"{array_literal(features, 'string')}[slot] AS feature", "category"
    )


def category_counts(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count ``n_rows`` per ``feature`` and ``category`` for all features in one pass."""
    return (
        unpivot_categories(rows, features)
        .groupBy("feature", "category")
        .agg(F.expr("count(*) AS n_rows"))
    )


def with_category_index(counts: DataFrame) -> DataFrame:
    """Add ``category_index`` to :func:`category_counts` output without ranking a whole feature in one task."""
    ranked = with_running_totals(
        counts.withColumn("one", F.lit(1)),
        ["feature"],
        [F.desc("n_rows"), "category"],
        ["one"],
    )
    return ranked.selectExpr(
        "feature", "category", "n_rows", "int(one_through - 1) AS category_index"
    )


@dataclass(frozen=True)
class Vocabulary:
    """Category-to-index mappings for a set of features.

    ``sizes`` holds each feature's cardinality. Small vocabularies are held in ``listed`` in index order.
    Large ones stay in ``table``, and ``joined`` holds the byte size and source row count of each.
    """

    sizes: dict[str, int]
    listed: dict[str, list[str]]
    joined: dict[str, Sequence[int]] = field(default_factory=dict)
    table: DataFrame | None = None

    @classmethod
    def fit(cls, rows: DataFrame, features: Sequence[str]) -> "Vocabulary":
        return cls.from_counts(materialize(category_counts(rows, features)), features)

    @classmethod
    def from_counts(cls, counts: DataFrame, features: Sequence[str]) -> "Vocabulary":
        """Build a vocabulary from materialized :func:`category_counts` output."""
        count_rows = counts.limit(MAX_LISTED + 1).collect() if features else []
        if len(count_rows) <= MAX_LISTED:
            listed = _collect_ordered_categories(count_rows, features)
            return cls({name: len(values) for name, values in listed.items()}, listed)
        table = materialize(with_category_index(counts))
        stats_df = table.groupBy("feature").agg(
            F.expr("count(*) AS size"), *lookup_size_aggregates("n_rows")
        )
        stats = {row.feature: row for row in stats_df.collect()}
        low_cardinality = [name for name in features if stats[name].size <= MAX_LISTED]
        listed = _collect_ordered_categories(
            table.filter(F.col("feature").isin(low_cardinality)).collect(),
            low_cardinality,
        )
        joined = {
            name: (row.n_bytes, row.total_weight)
            for name, row in stats.items()
            if name not in listed
        }
        return cls({name: stats[name].size for name in features}, listed, joined, table)

    def look_up(self, rows: DataFrame) -> tuple[DataFrame, list[str]]:
        """Return the rows joined to any large vocabularies, and an index expression per feature (null if unseen)."""
        df, index_exprs = rows, []
        for i, name in enumerate(self.sizes):
            value = category(quoted(name))
            if name in self.listed:
                index_exprs.append(
                    f"int(nullif(array_position({array_literal(self.listed[name], 'string')}, {value}), 0)) - 1"
                )
                continue
            index_exprs.append(f"_level_{i}")
            entries = self.table.filter(f"feature = {literal(name)}").selectExpr(
                "category AS _category",
                f"category_index AS {index_exprs[-1]}",
                "n_rows AS _weight",
            )
            lookup = Lookup(entries, ["_category"], "_weight", *self.joined[name])
            # Key frequencies cannot be computed up front for a stream, only for each micro-batch.
            probe_keys = (
                None if rows.isStreaming else rows.selectExpr(f"{value} AS _category")
            )
            df = lookup.join(
                df.withColumn("_category", F.expr(value)), probe_keys
            ).drop("_category", "_weight")
        return df, index_exprs

    def entries(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``feature`` and ``category``, with its ``category_index``."""
        if self.table is not None:
            return self.table.filter(F.col("feature").isin(list(self.sizes))).drop(
                "n_rows"
            )
        rows = [
            (name, value, index)
            for name in self.sizes
            for index, value in enumerate(self.listed[name])
        ]
        return create_local_df(
            spark, rows, "feature string, category string, category_index int"
        )

    def without(self, feature: str) -> "Vocabulary":
        return replace(
            self,
            sizes={name: size for name, size in self.sizes.items() if name != feature},
        )

    def save(self, folder: str) -> dict:
        """Write the large vocabularies under ``folder`` and return the remaining state for :meth:`restore`."""
        if self.joined:
            self.table.write.parquet(f"{folder}/vocabulary")
        return {"sizes": self.sizes, "listed": self.listed, "joined": self.joined}

    @classmethod
    def restore(cls, spark: SparkSession, folder: str, state: dict) -> "Vocabulary":
        return cls(
            **state,
            table=(
                spark.read.parquet(f"{folder}/vocabulary") if state["joined"] else None
            ),
        )


def _collect_ordered_categories(
    counts: list, features: Sequence[str]
) -> dict[str, list[str]]:
    categories = {name: [] for name in features}
    for row in sorted(counts, key=lambda row: (-row.n_rows, row.category)):
        categories[row.feature].append(row.category)
    return categories


def hot_slots(
    rows: DataFrame, keys: Sequence[str], vocabulary: Vocabulary
) -> DataFrame:
    """Return the one-hot ``width`` and active index ``hot_slot`` per row and ``feature``; null means all zeros."""
    rows, index_exprs = vocabulary.look_up(rows)
    vectors = [
        f"struct({literal(name)} AS feature, {width} AS width, {index_expr} AS hot_slot)"
        for (name, width), index_expr in zip(
            vocabulary.sizes.items(), index_exprs, strict=True
        )
    ]
    return rows.selectExpr(*map(quoted, keys), f"inline(array({', '.join(vectors)}))")
