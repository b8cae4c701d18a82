"""Train and save a classifier, score new records, and predict missing labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from classmill.concurrency import run_concurrently
from classmill.functions.sql import quoted
from classmill.models.classifier import Classifier
from classmill.models.training import build_examples, fit_classifier
from classmill.operators.partitioning import repartition_if_small
from classmill.operators.prepare import Task, has_target, select_columns
from classmill.plans.classification import summarize_predictions
from classmill.settings import Settings
from classmill.sinks.csv_export import export_predictions
from classmill.sinks.outputs import write_rejected, write_report, write_table
from classmill.sources.csv_uploads import scan_csv
from classmill.sources.libsvm import IS_VALID, parse_vectors
from classmill.sources.records import scan_records
from classmill.sources.uploads import ROW_KEYS
from classmill.storage import materialize


def train_and_save(
    table: DataFrame, task: Task, folder: str, settings: Settings = Settings()
) -> None:
    """Fit a classifier on a table's training rows and save it with its fill values and vocabularies."""
    examples = build_examples(table, task, settings)
    fit_classifier(examples, settings).save(table.sparkSession, folder)


def deduplicate_records(
    records: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Select the key and feature columns and drop duplicate rows."""
    return select_columns(records, [*keys, *features]).distinct()


def score_table(
    classifier: Classifier, records: DataFrame, keys: Sequence[str], output: str
) -> DataFrame:
    """Deduplicate and score the records, and write the result to the ``scores`` table."""
    deduplicated_df = deduplicate_records(records, keys, classifier.encoder.columns)
    return write_table(classifier.score(deduplicated_df, keys), f"{output}/scores")


def score_entries(
    classifier: Classifier, entries: DataFrame, keys: Sequence[str], output: str
) -> DataFrame:
    """Score manually entered JSON payloads, as in :func:`score_table`. Malformed entries are quarantined."""
    scan = scan_records(entries, keys, classifier.encoder.roles)
    scores_df, _ = run_concurrently(
        entries.sparkSession,
        lambda: write_table(classifier.score(scan.rows, keys), f"{output}/scores"),
        lambda: write_rejected(scan.rejected, output),
    )
    return scores_df


def score_lines(
    classifier: Classifier, lines: DataFrame, key_col: str, text_col: str, output: str
) -> DataFrame:
    """Score LIBSVM lines, as in :func:`score_table`, ignoring their labels. Invalid lines are quarantined.

    Feature indices unseen in training do not affect a regression's score and are counted in ``n_unseen``.
    """
    parsed_df = materialize(
        parse_vectors(
            repartition_if_small(select_columns(lines, [key_col, text_col])), text_col
        )
    )
    valid_df = parsed_df.filter(IS_VALID).withColumn(
        "n_unseen", classifier.encoder.n_unseen()
    )
    deduplicated_df = classifier.score(valid_df, [key_col, "n_unseen"]).dropDuplicates(
        [key_col]
    )
    reason_expr = f"if({quoted(text_col)} IS NULL, 'no line', status) AS reason"
    scores_df, _ = run_concurrently(
        lines.sparkSession,
        lambda: write_table(deduplicated_df, f"{output}/scores"),
        lambda: write_rejected(
            parsed_df.filter(f"NOT {IS_VALID}").selectExpr(
                quoted(key_col), quoted(text_col), reason_expr
            ),
            output,
        ),
    )
    return scores_df


def score_csv_uploads(
    classifier: Classifier, uploads: DataFrame, output: str
) -> DataFrame:
    """Score and export every row of the CSV uploads that have all feature columns, cast to their training types.

    ``n_filled`` counts a row's missing feature values. All other CSV files are quarantined.
    """
    scan = scan_csv(uploads, classifier.encoder.types)
    df = scan.rows.selectExpr("*", f"{classifier.encoder.n_missing()} AS n_filled")
    scores_df = materialize(classifier.score(df, [*ROW_KEYS, "n_filled"]))
    run_concurrently(
        uploads.sparkSession,
        lambda: export_predictions(scores_df, output),
        lambda: write_rejected(scan.rejected, output),
    )
    return scores_df


def fill_missing_labels(
    table: DataFrame, task: Task, output: str, settings: Settings = Settings()
) -> DataFrame:
    """Write all rows to the ``completed`` table, adding ``predicted`` and ``confidence`` for unlabelled rows.

    Existing labels are preserved. Also writes a report of the model's test metrics.
    """
    spark = table.sparkSession
    examples = build_examples(table, task, settings)
    classifier = fit_classifier(examples, settings)
    is_labelled = has_target(table, task.target)
    predictions = classifier.score(table.filter(f"NOT {is_labelled}"), table.columns)
    predictions = predictions.selectExpr(
        *map(quoted, table.columns), "predicted", "array_max(probability) AS confidence"
    )
    combined_df = table.filter(is_labelled).unionByName(
        predictions, allowMissingColumns=True
    )
    completed_df, metrics = run_concurrently(
        spark,
        lambda: write_table(combined_df, f"{output}/completed"),
        lambda: summarize_predictions(
            materialize(classifier.test(examples)), examples.classes
        ),
    )
    write_report(spark, output, metrics)
    return completed_df
