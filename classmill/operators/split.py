"""Split rows into training and test sets."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classmill.functions.sql import quoted
from classmill.sinks.outputs import write_table


@dataclass(frozen=True)
class Split:
    """An unstratified train/test split that assigns about ``ratio`` of the rows to the training set."""

    ratio: float = 0.7
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 < self.ratio <= 1:
            raise ValueError("The share of training rows must be above 0 and at most 1")

    def draw(self, keys: Sequence[str]) -> str:
        """Return a SQL expression that maps a row to [0, 1) using the first 32 bits of the MD5 of ``seed:key:...``.

        The value depends only on the seed and key, so it is stable across repartitioning, reordering,
        appends and recomputation.
        """
        return f"(bigint(conv({self._digits(keys)}, 16, 10)) / {2**32}D)"

    def trains(self, keys: Sequence[str]) -> str:
        """Return a SQL predicate for :meth:`draw` < ``ratio``. Comparing hex digits avoids a numeric conversion."""
        return f"({self._digits(keys)} <= '{math.ceil(self.ratio * 2**32) - 1:08x}')"

    def _digits(self, keys: Sequence[str]) -> str:
        if not keys:
            raise ValueError("A split by key needs at least one key column")
        keys_sql = ", ".join(f"string({quoted(key)})" for key in keys)
        return f"substr(md5(concat_ws(':', '{self.seed}', {keys_sql})), 1, 8)"


def split_by_key(
    df: DataFrame, keys: Sequence[str], split: Split = Split()
) -> DataFrame:
    """Add a ``side`` column set to ``train`` or ``test`` according to :meth:`Split.trains`."""
    return df.withColumn("side", F.expr(f"if({split.trains(keys)}, 'train', 'test')"))


def split_at_random(df: DataFrame, path: str, split: Split = Split()) -> DataFrame:
    """Assign a random ``side`` to keyless rows and write both sets to ``path``. Duplicates are assigned independently.

    Returns the written table, so a later action or executor loss cannot recompute the split and put a
    row in both sets.
    """
    split_col = F.expr(f"if(rand({split.seed}) < {split.ratio}D, 'train', 'test')")
    return write_table(df.withColumn("side", split_col), path, ["side"])
