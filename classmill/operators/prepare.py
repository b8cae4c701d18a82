"""Prepare a raw table for training: select columns, infer feature roles, cast types and impute missing values."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    NullType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from classmill.functions.names import deduplicate_names
from classmill.functions.sql import array_of, array_literal, literal, quoted
from classmill.functions.values import category, fill_missing, finite_or_null
from classmill.operators.medians import compute_median_fill_values

DEFAULT_FEATURE_COUNT = 8

_CATEGORICAL_TYPES = (
    StringType,
    BooleanType,
    DateType,
    TimestampType,
    TimestampNTZType,
    NullType,
)


@dataclass(frozen=True)
class Roles:
    """Numeric and categorical feature names, each in selection order."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...]

    @property
    def features(self) -> tuple[str, ...]:
        return self.numeric + self.categorical

    def describe(self) -> dict[str, list[str]]:
        return {
            "numeric_features": list(self.numeric),
            "categorical_features": list(self.categorical),
        }


@dataclass(frozen=True)
class Task:
    """Column configuration for a classification task.

    ``keys`` identify a row. ``features`` defaults to the first eight columns other than the keys and target.
    ``as_categories`` lists numeric columns to treat as categorical. Setting ``positive`` makes the task
    binary: predict whether the target equals that value.
    """

    keys: Sequence[str]
    target: str
    features: Sequence[str] | None = None
    as_categories: Collection[str] = ()
    positive: str | int | float | bool | None = None

    def check(self, columns: Sequence[str]) -> None:
        """Fail fast if columns are missing or the feature list is empty, has duplicates or includes the target."""
        features = self._choice(columns)
        require_columns(columns, [*self.keys, self.target, *features])
        if not features:
            raise ValueError("Choose at least one feature column")
        if len({self.target, *features}) <= len(features):
            raise ValueError("A feature may neither be the target nor be chosen twice")

    def chosen_features(self, columns: Sequence[str]) -> list[str]:
        """Validate the task against ``columns`` and return the selected feature names."""
        self.check(columns)
        return self._choice(columns)

    def _choice(self, columns: Sequence[str]) -> list[str]:
        if self.features is not None:
            return list(self.features)
        return [
            name for name in columns if name != self.target and name not in self.keys
        ][:DEFAULT_FEATURE_COUNT]

    def roles(self, df: DataFrame) -> Roles:
        return infer_feature_roles(
            df.schema, self.chosen_features(df.columns), self.as_categories
        )


@dataclass(frozen=True)
class PreparedTable:
    """Cleaned rows with their sanitized target and feature names and numeric fill values."""

    rows: DataFrame
    target: str
    roles: Roles
    fills: dict[str, float]


def require_columns(columns: Collection[str], required: Sequence[str]) -> None:
    missing = [name for name in required if name not in columns]
    if missing:
        raise ValueError(f"The table lacks the columns {missing}")


def select_columns(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Select each required column once. Raise ValueError if any is missing."""
    require_columns(df.columns, required)
    return df.selectExpr(*map(quoted, dict.fromkeys(required)))


def infer_feature_roles(
    schema: StructType, features: Sequence[str], as_categories: Collection[str] = ()
) -> Roles:
    """Classify features as numeric or categorical (string, boolean, date, timestamp, null). Reject other types."""
    types = {name: schema[name].dataType for name in features}
    unsupported = [
        name
        for name, dtype in types.items()
        if not isinstance(dtype, (NumericType, *_CATEGORICAL_TYPES))
    ]
    if unsupported:
        raise ValueError(
            f"The columns {unsupported} hold neither numbers nor categories"
        )
    numeric = tuple(
        name
        for name in features
        if isinstance(types[name], NumericType) and name not in as_categories
    )
    return Roles(numeric, tuple(name for name in features if name not in numeric))


def select_features(df: DataFrame, task: Task) -> DataFrame:
    """Select the task's key, target and feature columns."""
    return select_columns(
        df, [*task.keys, task.target, *task.chosen_features(df.columns)]
    )


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Sanitize and deduplicate all column names."""
    return df.toDF(*deduplicate_names(df.columns))


def has_target(df: DataFrame, target: str) -> str:
    """Return a SQL predicate that is true when the target is neither null nor NaN."""
    is_float = isinstance(df.schema[target].dataType, (FloatType, DoubleType))
    return f"({quoted(target)} IS NOT NULL" + (
        f" AND NOT isnan({quoted(target)}))" if is_float else ")"
    )


def drop_missing_target(df: DataFrame, target: str) -> DataFrame:
    """Drop rows whose target is null or NaN. An empty string is a valid label."""
    return df.filter(has_target(df, target))


def _replace_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    return df.selectExpr(
        *[
            f"{expressions.get(name, quoted(name))} AS {quoted(name)}"
            for name in df.columns
        ]
    )


def cast_features(df: DataFrame, roles: Roles) -> DataFrame:
    """Cast numeric features to double and categorical features to string, preserving missing values."""
    numeric_casts = {
        name: f"try_cast({quoted(name)} AS double)" for name in roles.numeric
    }
    return _replace_columns(
        df,
        numeric_casts | {name: f"string({quoted(name)})" for name in roles.categorical},
    )


def impute_numeric(df: DataFrame, fills: Mapping[str, float]) -> DataFrame:
    """Cast the columns in ``fills`` to double and replace null, NaN and infinities with their fill values."""
    return _replace_columns(
        df,
        {
            name: fill_missing(quoted(name), literal(fill))
            for name, fill in fills.items()
        },
    )


def impute_categorical(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the columns to string and replace nulls with ``Unknown``. Empty strings are preserved."""
    return _replace_columns(df, {name: category(quoted(name)) for name in columns})


def find_imputed_cells(
    df: DataFrame, keys: Sequence[str], fills: Mapping[str, float]
) -> DataFrame:
    """Return the keys, ``feature`` and ``fill_value`` of each cell that :func:`impute_numeric` would impute."""
    keys = [quoted(key) for key in keys]
    values_expr = array_of(
        (f"try_cast({quoted(name)} AS double)" for name in fills), "double"
    )
    return (
        df.selectExpr(*keys, f"posexplode({values_expr}) AS (slot, number)")
        .filter(f"{finite_or_null('number')} IS NULL")
        .selectExpr(
            *keys,
            f"{array_literal(fills, 'string')}[slot] AS feature",
            f"{array_literal(fills.values(), 'double')}[slot] AS fill_value",
        )
    )


def prepare_table(df: DataFrame, task: Task) -> PreparedTable:
    """Sanitize the task's column names, drop unlabelled rows and impute features. Medians use labelled rows only."""
    selected_df = select_features(df, task)
    rows = sanitize_columns(selected_df)
    renames = dict(zip(selected_df.columns, rows.columns, strict=True))
    raw_roles = task.roles(df)
    roles = Roles(
        tuple(renames[c] for c in raw_roles.numeric),
        tuple(renames[c] for c in raw_roles.categorical),
    )
    rows = drop_missing_target(rows, renames[task.target])
    fills = compute_median_fill_values(rows, roles.numeric)
    return PreparedTable(
        impute_categorical(impute_numeric(rows, fills), roles.categorical),
        renames[task.target],
        roles,
        fills,
    )
