"""Classify tabular files with Spark. Every command prints its findings as JSON."""

import argparse
import json
from collections.abc import Sequence
from dataclasses import fields

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from classmill.functions.names import clean_name
from classmill.models.classifier import Classifier
from classmill.models.training import load_classifier
from classmill.operators.encoding import TableEncoder
from classmill.operators.prepare import Task
from classmill.operators.profile import DOMAIN_SIZE, top_n_per_group, preview
from classmill.operators.run_log import PREDICTION_PREVIEW_ROWS
from classmill.plans.file_jobs import (
    LABEL_RULES,
    classify_dataset,
    classify_libsvm,
    describe_dataset,
)
from classmill.session import build_session
from classmill.settings import KNN, REGRESSION, TREE, Settings
from classmill.sinks.csv_export import export_predictions
from classmill.sinks.outputs import to_strict_json, write_rejected
from classmill.sources.excel import list_sheets
from classmill.sources.files import FORMATS, Dataset, read_dataset
from classmill.sources.records import make_records
from classmill.sources.uploads import LIBSVM, read_uploads

MODELS = {"regression": REGRESSION, "tree": TREE, "knn": KNN}

_PARAMETERS = [field for field in fields(Settings) if field.name != "model"]


def _load_dataset(
    spark: SparkSession, args: argparse.Namespace, types: dict[str, str] | None = None
) -> Dataset:
    return read_dataset(
        spark,
        args.input,
        args.format,
        args.sheet,
        args.key,
        types,
        multiLine=args.multi_line,
    )


def sheets(spark: SparkSession, args: argparse.Namespace) -> list:
    """List all sheet names of some workbooks, commonest first, with the number of workbooks that have each."""
    names = (
        list_sheets(read_uploads(spark, args.input)).rows.groupBy("sheet_name").count()
    )
    return [
        row.asDict()
        for row in names.orderBy(
            ["count", "sheet_name"], ascending=[False, True]
        ).collect()
    ]


def inspect(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Show the format, size, column types and first rows of a data set."""
    dataset = _load_dataset(spark, args)
    types = dict(dataset.rows.dtypes)
    return {
        "types": {name: types[name] for name in dataset.own_columns},
        **describe_dataset(dataset),
    }


def classify(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Train and test a model. The output folder gets the report, the test predictions and the model."""
    settings = Settings(
        MODELS[args.model],
        **{field.name: getattr(args, field.name) for field in _PARAMETERS},
    )
    dataset = _load_dataset(spark, args)
    if dataset.file_format == LIBSVM:
        run = classify_libsvm(dataset, args.output, settings, args.labels)
    else:
        target = args.target or next(
            name for name in dataset.rows.columns if name not in dataset.keys
        )
        run = classify_dataset(
            dataset,
            Task(dataset.keys, target, args.features, args.codes),
            args.output,
            settings,
        )
    run.classifier.save(spark, f"{args.output}/model")
    first = preview(run.predictions, dataset.keys, PREDICTION_PREVIEW_ROWS)
    return run.report | {"first_predictions": [row.asDict() for row in first.collect()]}


def score(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Score a data set with a saved model, typed as its training data was, and export the predictions as CSV."""
    classifier = load_classifier(spark, args.model)
    dataset = _load_dataset(
        spark,
        args,
        (
            classifier.encoder.types
            if isinstance(classifier.encoder, TableEncoder)
            else None
        ),
    )
    predictions = classifier.score(dataset.rows, dataset.keys)
    if dataset.rejected is not None:
        write_rejected(dataset.rejected, args.output)
    return {"predictions": export_predictions(predictions, args.output)}


def _load_table_classifier(spark: SparkSession, folder: str) -> Classifier:
    classifier = load_classifier(spark, folder)
    if not isinstance(classifier.encoder, TableEncoder):
        raise ValueError(
            "This model was trained on vectors; score a LIBSVM file with it"
        )
    return classifier


def form(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Show what a record for a saved model holds: each number's fill value, and each category's first choices."""
    encoder = _load_table_classifier(spark, args.model).encoder
    choices = {name: [] for name in encoder.roles.categorical}
    first = top_n_per_group(
        encoder.vocabulary.entries(spark), ["feature"], ["category"], DOMAIN_SIZE
    )
    for row in sorted(first.collect()):
        choices[row.feature].append(row.category)
    return encoder.fills | choices


def predict(spark: SparkSession, args: argparse.Namespace) -> list:
    """Score a few records, each given as a JSON object of feature values, with a saved model."""
    classifier = _load_table_classifier(spark, args.model)
    values = [
        {clean_name(name): value for name, value in record.items()}
        for record in args.records
    ]
    scored = classifier.score(
        make_records(spark, values, classifier.encoder.roles), ["record_no"]
    )
    return [
        {
            "predicted": row.predicted,
            "probability": dict(
                zip(classifier.classes.values, row.probability, strict=True)
            ),
        }
        for row in sorted(scored.collect())
    ]


def _json_object(text: str) -> dict:
    record = json.loads(text)
    if not isinstance(record, dict):
        raise argparse.ArgumentTypeError(f"{text!r} is not a JSON object")
    return record


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="classmill", description=__doc__)
    commands = parser.add_subparsers(required=True)
    places = {
        "input": "a file, folder or glob",
        "output": "a new folder",
        "model": "the folder of a saved model",
    }

    def command(
        action, *arguments: str, reads_rows: bool = False
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__
        )
        added.set_defaults(action=action)
        for name in arguments:
            added.add_argument(name, help=places[name])
        if reads_rows:
            added.add_argument(
                "--format",
                type=str.upper,
                choices=FORMATS,
                help="default: by the input's suffix",
            )
            added.add_argument(
                "--sheet", help="the sheet of each workbook; default: the first"
            )
            added.add_argument(
                "--key",
                nargs="+",
                type=clean_name,
                default=(),
                help="columns that identify a row",
            )
            added.add_argument(
                "--multi-line",
                action="store_true",
                help="quoted CSV fields hold line breaks",
            )
        return added

    command(sheets, "input")
    command(inspect, "input", reads_rows=True)
    training = command(classify, "input", "output", reads_rows=True)
    training.add_argument("--target", type=clean_name, help="default: the first column")
    training.add_argument(
        "--features",
        nargs="+",
        type=clean_name,
        help="default: the first eight other columns",
    )
    training.add_argument(
        "--codes",
        nargs="+",
        type=clean_name,
        default=(),
        help="numbers to take as categories",
    )
    training.add_argument(
        "--labels",
        choices=LABEL_RULES,
        default="value",
        help="what a LIBSVM label's class is",
    )
    training.add_argument("--model", choices=MODELS, default="regression")
    for field in _PARAMETERS:
        option = f"--{field.name.replace('_', '-')}"
        training.add_argument(
            option, type=field.type, default=field.default, help="default: %(default)s"
        )
    command(score, "model", "input", "output", reads_rows=True)
    command(form, "model")
    command(predict, "model").add_argument("records", nargs="+", type=_json_object)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(arguments)
    try:
        print(to_strict_json(args.action(build_session(), args)))
    except (ValueError, FileExistsError, FileNotFoundError, AnalysisException) as error:
        parser.exit(2, f"{parser.prog}: error: {error}\n")
