"""Tests comparing regressions trained in shared data passes with separate MLlib fits."""

import numpy as np
import pytest

from classmill.operators.examples import build_table_examples
from classmill.operators.prepare import Task
from classmill.plans import sweeps

TASK = Task(["id"], "t")

SWEEPS = {
    "penalties": lambda df, **kwargs: sweeps.sweep_penalties(
        build_table_examples(df, TASK), [0.02], [0.0, 0.5, 1.0], **kwargs
    ),
    "train percent": lambda df, **kwargs: sweeps.sweep_train_percent(
        df, TASK, [20, 80], **kwargs
    ),
    "dropped features": lambda df, **kwargs: sweeps.run_feature_ablation(
        build_table_examples(df, TASK), **kwargs
    ).drop("dropped"),
}


@pytest.mark.parametrize("sweep", SWEEPS)
def test_shared_passes_match_separate_fits(spark, sweep):
    df = spark.range(2000).selectExpr(
        "id",
        "if(id % 13 = 0, NULL, 1e9 + id % 50) AS far_from_zero",
        "0.1D AS constant",
        "CASE WHEN id % 400 = 0 THEN string(id) WHEN id % 11 > 0 THEN string(id % 3) END AS with_rare_values",
        "id % 50 + 9 * (id % 3) + pmod(hash(id), 60) > 65 AS t",
    )
    shared_results = np.array(SWEEPS[sweep](df).collect())
    assert shared_results == pytest.approx(
        np.array(SWEEPS[sweep](df, separately=True).collect()), abs=0.002
    )


def test_wide_table_uses_shared_pass_solver(spark, monkeypatch):
    monkeypatch.delattr(sweeps, "fit_classifier")
    df = spark.range(3000).selectExpr(
        "id", "string(id % 300) AS code", "id % 300 < 100 AS t"
    )
    assert (
        sweeps.sweep_penalties(build_table_examples(df, TASK), [0.01], [0.0])
        .first()
        .accuracy
        > 0.99
    )
