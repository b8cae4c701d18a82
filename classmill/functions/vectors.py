"""SQL expressions over feature points and class probability arrays.

Every model reads its features from one struct column, ``point``, in one of two layouts:

* mixed: ``numbers`` (doubles) and ``levels`` (one entry per categorical feature, null if unseen);
* sparse: ``indices`` (ascending, zero-based) and their ``values``.

A mixed point stores each category as a single level instead of a one-hot vector, so its size does not
depend on the vocabulary size.
"""

from collections.abc import Iterable, Sequence

from classmill.functions.sql import array_of, quoted
from classmill.functions.values import category, fill_missing, is_finite


def mixed_point(numbers: str, levels: str | None = None) -> str:
    """Build a mixed point from numeric values and optional categorical levels."""
    return (
        f"named_struct('numbers', {numbers}, 'levels', {levels or array_of([], 'int')})"
    )


def imputed_numeric_array(columns: Iterable[str], fills: Iterable[str]) -> str:
    """Build a double array from the columns, imputing missing values with each column's fill expression."""
    return array_of(
        (
            fill_missing(quoted(name), fill)
            for name, fill in zip(columns, fills, strict=True)
        ),
        "double",
    )


def text_point(
    numeric_cols: Sequence[str], fills: Iterable[str], categorical_cols: Sequence[str]
) -> str:
    """Build a mixed point that uses the raw category strings as levels.

    This is sufficient for distances: under any vocabulary, two one-hot vectors differ if and only if the strings do.
    """
    levels = array_of((category(quoted(name)) for name in categorical_cols), "string")
    return mixed_point(imputed_numeric_array(numeric_cols, fills), levels)


def sparse_point(indices: str, values: str) -> str:
    """Build a sparse point with ``values`` at ``indices`` and implicit zeros elsewhere."""
    return f"named_struct('indices', {indices}, 'values', {values})"


def one_hot(level: str, size: int) -> str:
    """One-hot encode ``level`` as ``size`` doubles by slicing a constant array. A null level gives all zeros."""
    template = f"concat(array_repeat(0D, {size}), array(1D), array_repeat(0D, {size}))"
    return f"slice({template}, coalesce({size + 1} - {level}, 1), {size})"


def sparse_to_dense(indices: str, values: str, size: int) -> str:
    """Convert a sparse vector to a dense array of ``size`` doubles by zero-filling the gaps between indices."""
    gap = f"slot - coalesce(get({indices}, entry - 1), -1) - 1"
    prefix = f"flatten(transform({indices}, (slot, entry) -> concat(array_repeat(0D, {gap}), array({values}[entry]))))"
    return f"concat({prefix}, array_repeat(0D, {size} - coalesce(array_max({indices}), -1) - 1))"


def is_complete(vector: str, size: int) -> str:
    """Check whether an array consists of exactly ``size`` finite numbers. The result is never null."""
    return f"coalesce(size({vector}) = {size} AND forall({vector}, number -> {is_finite('number')}), false)"


def vote_shares(labels: str, classes: str) -> str:
    """Compute each class's fraction of the votes in ``labels``."""
    other_votes = f"array_size(array_remove({labels}, class))"
    return f"transform({classes}, class -> (array_size({labels}) - {other_votes}) / array_size({labels}))"


def majority_vote(labels: str) -> str:
    """Select the most frequent label in an array, breaking ties by smallest label."""
    sort_key = f"struct(size(array_remove({labels}, label)) AS against, label AS label)"
    return f"array_min(transform({labels}, label -> {sort_key})).label"


def argmax_class(probabilities: str, classes: str) -> str:
    """Select the class with the highest probability, taking the first on ties."""
    return f"get({classes}, int(array_position({probabilities}, array_max({probabilities}))) - 1)"
