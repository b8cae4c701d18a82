"""End-to-end tests of job outputs through the Python API and the CLI. All input files are synthetic."""

import json
from dataclasses import replace

import pytest

from classmill.cli import main
from classmill.neighbors.search import Limits
from classmill.operators.prepare import Task
from classmill.plans import saved_settings
from classmill.plans.classification import classify_table, validate_vectors
from classmill.plans.per_group import classify_each_group
from classmill.plans.scoring import fill_missing_labels
from classmill.settings import KNN, TREE, Settings
from classmill.sources.tables import create_local_df
from tests.brute_force import lower_median
from tests.support import (
    read_exported_records,
    read_report,
    collect_sorted_rows,
    build_workbook,
)

HEADER = ["the kind", "unit price", "label", "a.b"]
RECORDS = [
    ["cheap" if n % 3 else "dear", n % 7 + (0 if n % 3 else 50), "x", n % 2]
    for n in range(60)
]
CSV_TEXT = "\n".join(",".join(map(str, row)) for row in [HEADER, *RECORDS])


def test_invalid_vectors_are_rejected_with_reason(spark):
    rows = [
        (1, 0, [1, 2]),
        (2, None, [1, 2]),
        (3, 0, None),
        (4, 0, [1]),
        (5, 0, [1, None]),
        (6, 0, [1, float("nan")]),
    ]
    scan = validate_vectors(
        create_local_df(spark, rows, "id int, label int, features array<float>"), 2
    )
    assert [row.id for row in scan.rows.collect()] == [1]
    assert [row.reason for row in scan.rejected.collect()] == [
        "no label",
        *["not 2 finite features"] * 4,
    ]


def test_mllib_vectors_are_valid_features(spark, tmp_path):
    (tmp_path / "lines.txt").write_text("0 1:1 3:2\n1 2:0.5")
    scan = validate_vectors(spark.read.format("libsvm").load(str(tmp_path)), 3)
    assert collect_sorted_rows(scan.rows) == [(0, (1, 0, 2)), (1, (0, 0.5, 0))]


def test_fill_missing_labels_preserves_existing_labels(spark, tmp_path):
    df = spark.range(60).selectExpr(
        "id", "id % 2 AS x", "if(id < 4, NULL, id % 2 = 0) AS even"
    )
    filled_df = fill_missing_labels(
        df, Task(["id"], "even"), str(tmp_path), Settings(TREE)
    )
    assert collect_sorted_rows(filled_df.select(*df.columns)) == collect_sorted_rows(df)
    predictions_df = filled_df.filter("predicted IS NOT NULL").select(
        "id", "predicted", "confidence"
    )
    assert collect_sorted_rows(predictions_df) == [
        (0, "true", 1),
        (1, "false", 1),
        (2, "true", 1),
        (3, "false", 1),
    ]
    assert read_report(tmp_path)["accuracy"] == 1


def test_per_group_classification_matches_standalone_run(spark, tmp_path):
    df = spark.range(400).selectExpr(
        "CASE WHEN id < 3 THEN 'tiny' WHEN id < 100 THEN 'other' ELSE 'large' END AS file",
        "id",
        "if(id % 5 = 0, NULL, id * id % 17 + if(id < 100, 90, 0)) AS x",
        "nullif(string(id % 4), '0') AS c",
        "string(id * id % 23 % 3) AS t",
    )
    task = Task(["file", "id"], "t")
    settings = Settings(KNN, neighbors=4)
    summary_df = classify_each_group(
        df, "file", task, f"{tmp_path}/each", settings, Limits(min_cell_rows=100)
    )
    standalone = classify_table(
        df.filter("file = 'large'"), task, f"{tmp_path}/alone", settings
    )
    metrics_by_file = {row.file: row[1:] for row in summary_df.collect()}
    assert metrics_by_file["large"] == pytest.approx(
        [standalone.report[name] for name in ("n_train", "rows_tested", "accuracy")]
    )
    assert sum(metrics_by_file["tiny"][:2]) == 3 and metrics_by_file["tiny"][2] is None
    predictions_df = spark.read.parquet(f"{tmp_path}/each/predictions").filter(
        "file = 'large'"
    )
    assert collect_sorted_rows(predictions_df) == collect_sorted_rows(
        standalone.predictions.select(*predictions_df.columns)
    )


def settings_table(spark, *overrides: dict):
    column_types = {
        "setting_id": "bigint",
        "model_name": "string",
        "feature_names": "array<string>",
    }
    column_types |= {
        name: "double" if isinstance(low, float) else "int"
        for name, (low, _) in saved_settings.SETTING_BOUNDS.items()
    }
    rows = [
        [{"setting_id": i, **override}.get(name) for name in column_types]
        for i, override in enumerate(overrides)
    ]
    return create_local_df(spark, rows, ", ".join(map(" ".join, column_types.items())))


def test_validate_settings_reports_every_invalid_field(spark):
    valid = [
        {},
        {"train_ratio": 0.5, "max_iter": 300, "neighbors": 25},
        {"train_ratio": 0.9, "feature_names": ["y"]},
    ]
    invalid = [
        {"model_name": "knn"},
        *({"feature_names": names} for names in ([], ["x", None], ["x", "x"])),
    ]
    invalid += [
        {"train_ratio": float("nan")},
        {"reg_param": float("inf")},
        {"split_salt": 0, "max_depth": 21},
    ]
    validated_rows = saved_settings.validate_settings(
        settings_table(spark, *valid, *invalid), ["x", "y"]
    ).collect()
    reported_fields = [
        row.reason and [rule.split()[0] for rule in row.reason.split("; ")]
        for row in validated_rows
    ]
    assert reported_fields == [*[None] * len(valid), *map(list, invalid)]


def test_saved_settings_resume_without_repeating_runs(spark, tmp_path, monkeypatch):
    df = spark.range(60).selectExpr("id", "id % 2 AS x", "string(id % 2) AS t")
    task = Task(["id"], "t")
    original_fit = saved_settings.fit_classifier
    fitted_depths = []
    failing_depths = {3}

    def fit_spy(examples, settings):
        if settings.max_depth in failing_depths:
            raise RuntimeError("made-up stop")
        fitted_depths.append(settings.max_depth)
        return original_fit(examples, settings)

    def run_with_depths(*depths: int):
        settings_df = settings_table(
            spark, *({"model_name": TREE, "max_depth": depth} for depth in depths)
        )
        results_df = saved_settings.run_saved_settings(
            settings_df, df, task, str(tmp_path)
        )
        return collect_sorted_rows(results_df.select("setting_id", "status"))

    monkeypatch.setattr(saved_settings, "fit_classifier", fit_spy)
    with pytest.raises(RuntimeError, match="made-up stop"):
        run_with_depths(2, 3, 40)
    failing_depths.clear()
    assert run_with_depths(2, 3, 40) == [(0, "done"), (1, "done"), (2, "rejected")]
    assert run_with_depths(2, 3, 4) == [(0, "done"), (1, "done"), (2, "done")]
    assert fitted_depths == [2, 3, 4]
    exported_records = read_exported_records(tmp_path / "exports" / "setting-1")
    assert list(exported_records[0]) == ["id", "Actual", "Predicted", "Probability"]


@pytest.fixture
def command(spark, capsys):
    def run_cli(*args):
        main(list(map(str, args)))
        return json.loads(capsys.readouterr().out)

    return run_cli


def test_cli_classifies_csv_and_reuses_saved_model(command, tmp_path):
    (tmp_path / "prices.CSV").write_text(CSV_TEXT)
    report = command(
        "classify", tmp_path / "prices.CSV", tmp_path / "out", "--reg-param", 0.1
    )
    assert (report["target"], report["n_columns"], report["accuracy"]) == (
        "the_kind",
        4,
        1,
    )
    assert len(report["first_predictions"]) == report["rows_tested"]
    median_price = lower_median(record[1] for record in RECORDS)
    assert command("form", tmp_path / "out/model") == {
        "unit_price": median_price,
        "a.b": 0,
        "label": ["x"],
    }
    predictions = command(
        "predict",
        tmp_path / "out/model",
        '{"unit price": 55, "a.b": 1}',
        '{"unit_price": "2"}',
    )
    assert [prediction["predicted"] for prediction in predictions] == ["dear", "cheap"]
    export_path = command(
        "score", tmp_path / "out/model", tmp_path / "prices.CSV", tmp_path / "scored"
    )["predictions"]
    assert len(read_exported_records(export_path)) == 60


def test_cli_scores_new_files_using_training_column_types(command, tmp_path):
    (tmp_path / "zones.csv").write_text(
        "t,zone,paid\n" + "yes,007,true\nno,A1,true\nno,B2,true\nno,007,false\n" * 20
    )
    command("classify", tmp_path / "zones.csv", tmp_path / "out", "--model", "tree")
    for csv_text in ("zone,paid\n007,TRUE", "paid,zone\nTrue,007\nunsure,A1"):
        (tmp_path / "new.csv").write_text(csv_text)
        export_path = command(
            "score", tmp_path / "out/model", tmp_path / "new.csv", tmp_path / "scored"
        )["predictions"]
        assert [
            record["Predicted"]
            for record in read_exported_records(export_path)
            if record["_row_id"] == "0"
        ] == ["yes"]


def test_cli_lists_all_sheet_names(command, tmp_path):
    (tmp_path / "a.xlsx").write_bytes(
        build_workbook({f"sheet {i}": [] for i in range(250)})
    )
    assert len(command("sheets", tmp_path)) == 250


def test_cli_unions_workbooks_in_directory(command, tmp_path):
    for name in ("a.xlsx", "b.xlsx"):
        (tmp_path / name).write_bytes(
            build_workbook({f"about {name}": [["x"]], "data": [HEADER, *RECORDS]})
        )
    assert command("sheets", tmp_path)[0] == {"sheet_name": "data", "count": 2}
    args = (
        "--sheet",
        "data",
        "--target",
        "the kind",
        "--features",
        "unit price",
        "--model",
        "knn",
    )
    report = command("classify", tmp_path / "*.xlsx", tmp_path / "out", *args)
    assert (report["file_format"], report["n_rows"], report["accuracy"]) == (
        "EXCEL",
        120,
        1,
    )


def test_cli_maps_signed_libsvm_labels_to_binary_classes(command, tmp_path):
    (tmp_path / "lines.data").write_text(
        "\n".join(["-1 1:1", "+1 900:2"] * 20 + ["broken"])
    )
    assert command("inspect", tmp_path / "lines.data")["n_rows"] == 40
    report = command(
        "classify",
        tmp_path / "lines.data",
        tmp_path / "out",
        "--labels",
        "sign",
        "--model",
        "tree",
    )
    assert (report["classes"], report["width"], report["auc"]) == (
        [False, True],
        900,
        1,
    )


@pytest.mark.parametrize(
    ("action", "name", "message"),
    [
        ("inspect", "a.json", "Unsupported file type"),
        ("inspect", "a.csv", "not exist"),
        ("form", "a", "no file"),
    ],
)
def test_cli_exits_with_error_message_on_invalid_input(
    command, capsys, tmp_path, action, name, message
):
    with pytest.raises(SystemExit):
        command(action, tmp_path / name)
    assert message in capsys.readouterr().err
