"""End-to-end jobs, from raw input to predictions. Each also writes its report and exports to its output folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classmill.concurrency import run_concurrently
from classmill.models.training import fit_classifier, load_classifier
from classmill.operators.prepare import Task
from classmill.plans import classification, file_jobs, saved_settings, scoring
from classmill.plans.per_group import classify_each_group
from classmill.queries.datasets import (
    HANDLING_TASK,
    LATE_TASK,
    LATE_PREDICTION_EXPRS,
    OUTCOME_TASK,
    RENEWAL_COLUMNS,
    RENEWAL_SHEET,
    RENEWAL_TASK,
    SENSOR_VECTOR_SIZE,
    SUPPORT_TIER_TASK,
    VARIETY_TASK,
    load_libsvm_lines,
)
from classmill.settings import KNN, REGRESSION, TREE, Settings
from classmill.sinks.commits import CommitLog
from classmill.sinks.outputs import write_rejected
from classmill.sources.csv_uploads import scan_csv
from classmill.sources.excel import scan_excel
from classmill.sources.files import Dataset
from classmill.sources.tables import load_table
from classmill.sources.uploads import LIBSVM
from classmill.storage import materialize, output_folder


def _job_folder(spark: SparkSession, *name_parts: str) -> str:
    return output_folder(spark, "-".join(name_parts).lower().replace(" ", "-"))


def _run_csv_job(spark: SparkSession, folder: str, model: str) -> DataFrame:
    uploads = load_table(spark, folder, "uploads")
    output = _job_folder(spark, "csv", model)
    return file_jobs.classify_csv_uploads(
        uploads, RENEWAL_COLUMNS, RENEWAL_TASK, output, Settings(model)
    ).predictions


def _run_excel_job(spark: SparkSession, folder: str, model: str) -> DataFrame:
    uploads = load_table(spark, folder, "uploads")
    output = _job_folder(spark, "xlsx", model)
    settings = Settings(model)
    run = file_jobs.classify_excel_uploads(
        uploads, RENEWAL_SHEET, RENEWAL_COLUMNS, SUPPORT_TIER_TASK, output, settings
    )
    return run.predictions


def _run_libsvm_job(spark: SparkSession, folder: str, model: str) -> DataFrame:
    uploads = load_table(spark, folder, "uploads")
    output = _job_folder(spark, "libsvm", model)
    return file_jobs.classify_libsvm_uploads(
        uploads, output, Settings(model)
    ).predictions


def ensure_saved_model(df: DataFrame, task: Task, model: str, output: str) -> str:
    """Train a model with default settings and return its path under ``output``. A resumed job reuses the saved model."""
    commit_log = CommitLog(df.sparkSession, output, "model")
    return commit_log.once(
        lambda model_path: scoring.train_and_save(df, task, model_path, Settings(model))
    )


def csv_logreg_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predict renewal for the test customers in the CSV uploads using logistic regression."""
    return _run_csv_job(spark, folder, REGRESSION)


def csv_tree_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predict renewal for the test customers in the CSV uploads using a decision tree."""
    return _run_csv_job(spark, folder, TREE)


def csv_knn_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predict renewal for the test customers in the CSV uploads using KNN (k=5)."""
    return _run_csv_job(spark, folder, KNN).drop("probability")


def excel_logreg_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the support tier of the test customers in the Excel uploads using softmax regression."""
    return _run_excel_job(spark, folder, REGRESSION)


def excel_tree_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the support tier of the test customers in the Excel uploads using a decision tree."""
    return _run_excel_job(spark, folder, TREE)


def excel_knn_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the support tier of the test customers in the Excel uploads using KNN (k=5)."""
    return _run_excel_job(spark, folder, KNN).drop("probability")


def libsvm_logreg_job(spark: SparkSession, folder: str) -> DataFrame:
    """Classify the test split of the LIBSVM uploads using logistic regression."""
    return _run_libsvm_job(spark, folder, REGRESSION)


def libsvm_tree_job(spark: SparkSession, folder: str) -> DataFrame:
    """Classify the test split of the LIBSVM uploads using a decision tree."""
    return _run_libsvm_job(spark, folder, TREE)


def libsvm_knn_job(spark: SparkSession, folder: str) -> DataFrame:
    """Classify the test split of the LIBSVM uploads using KNN (k=5)."""
    return _run_libsvm_job(spark, folder, KNN).drop("probability")


def libsvm_any_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    """Compare ridge logistic regression and a decision tree on the large LIBSVM file's raw labels (e.g. -1 and +1)."""
    scan = load_libsvm_lines(spark, folder)
    dataset = Dataset(scan.rows, ("line_id",), LIBSVM, scan.rejected)
    return file_jobs.compare_on_libsvm(
        dataset, output_folder(spark, "libsvm-any-labels"), Settings(reg_param=0.01)
    )


def classify_table(spark: SparkSession, folder: str) -> DataFrame:
    """Predict shipment outcomes with the default pipeline and return the confusion matrix."""
    shipments = load_table(spark, folder, "shipments")
    return classification.classify_table(
        shipments, OUTCOME_TASK, output_folder(spark, "table-job")
    ).confusion_matrix()


def classify_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Classify the test sensor vectors with each of the three models."""
    vectors = load_table(spark, folder, "sensor_vectors")
    output = output_folder(spark, "vector-job")
    return classification.classify_vectors(
        vectors, ["vec_id"], SENSOR_VECTOR_SIZE, output
    ).drop("probability")


def classify_each_upload(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate KNN renewal predictions, treating each CSV upload as a separate dataset."""
    scan = scan_csv(load_table(spark, folder, "uploads"), RENEWAL_COLUMNS)
    output = output_folder(spark, "each-upload")
    results, _ = run_concurrently(
        spark,
        lambda: classify_each_group(scan.rows, "upload_id", RENEWAL_TASK, output),
        lambda: write_rejected(scan.rejected, output),
    )
    return results


def run_saved_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Run each saved configuration on the grain samples and return its result or rejection status."""
    run_settings = load_table(spark, folder, "run_settings")
    grain_samples = load_table(spark, folder, "grain_samples")
    results = saved_settings.run_saved_settings(
        run_settings,
        grain_samples,
        VARIETY_TASK,
        output_folder(spark, "saved-settings"),
    )
    return results.drop("reason", "export")


def _score_requests(
    spark: SparkSession, folder: str, task: Task, model: str
) -> DataFrame:
    output = _job_folder(spark, "scores", model)
    classifier = load_classifier(
        spark,
        ensure_saved_model(load_table(spark, folder, "shipments"), task, model, output),
    )
    return scoring.score_table(
        classifier, load_table(spark, folder, "score_requests"), ["request_id"], output
    )


def score_records(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each requested shipment is late using a saved logistic regression model."""
    return _score_requests(spark, folder, LATE_TASK, REGRESSION).selectExpr(
        "request_id", *LATE_PREDICTION_EXPRS
    )


def tree_score_records(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the handling class of each requested shipment using a saved decision tree."""
    return _score_requests(spark, folder, HANDLING_TASK, TREE)


def knn_score_records(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the variety of each manually entered grain record using a saved KNN model."""
    output = _job_folder(spark, "scores", KNN)
    classifier = load_classifier(
        spark,
        ensure_saved_model(
            load_table(spark, folder, "grain_samples"), VARIETY_TASK, KNN, output
        ),
    )
    scores = scoring.score_entries(
        classifier, load_table(spark, folder, "manual_entries"), ["entry_id"], output
    )
    return scores.withColumn(
        "probability", F.expr(classifier.classes.for_trained("probability"))
    )


def libsvm_score_records(spark: SparkSession, folder: str) -> DataFrame:
    """Score valid LIBSVM requests with a saved logistic regression trained on the uploads, reporting unseen indices."""
    output = output_folder(spark, "libsvm-scores")
    examples = file_jobs.libsvm_examples(
        file_jobs.libsvm_uploads(load_table(spark, folder, "uploads"))
    )
    fit_classifier(examples).save(spark, f"{output}/model")
    classifier = load_classifier(spark, f"{output}/model")
    requests = load_table(spark, folder, "libsvm_requests")
    return scoring.score_lines(classifier, requests, "request_id", "line_text", output)


def csv_score_records(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each CSV row's support tier with a saved model trained on the workbooks, reporting imputed features."""
    uploads = load_table(spark, folder, "uploads")
    output = output_folder(spark, "csv-scores")
    excel_rows = materialize(scan_excel(uploads, RENEWAL_SHEET, RENEWAL_COLUMNS).rows)
    classifier = load_classifier(
        spark, ensure_saved_model(excel_rows, SUPPORT_TIER_TASK, REGRESSION, output)
    )
    return scoring.score_csv_uploads(classifier, uploads, output)


def score_unlabelled_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the handling class of unlabelled shipments and write the completed table."""
    shipments = load_table(spark, folder, "shipments")
    completed = scoring.fill_missing_labels(
        shipments, HANDLING_TASK, output_folder(spark, "completed")
    )
    return completed.filter("handling IS NULL").select(
        "row_id", "predicted", "confidence"
    )
