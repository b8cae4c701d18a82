"""Score streaming records with a saved classifier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from classmill.concurrency import run_concurrently
from classmill.functions.sql import quoted, struct_of
from classmill.models.classifier import Classifier
from classmill.models.training import load_classifier
from classmill.operators.prepare import require_columns, select_columns
from classmill.sinks.stored_table import StoredTable
from classmill.sources.records import scan_records
from classmill.storage import list_names, read_text, write_text
from classmill.streaming.batches import start_foreach_batch, deduplicate_stream

_MODEL_PIN_FILE = "model-folder.txt"


def _load_pinned_classifier(
    spark: SparkSession, model_path: str, output: str
) -> Classifier:
    """Load a classifier and pin its path. Raise ``ValueError`` if the job resumes with a different path."""
    is_resuming = bool(list_names(spark, output, _MODEL_PIN_FILE))
    if (
        is_resuming
        and (pinned_path := read_text(spark, f"{output}/{_MODEL_PIN_FILE}"))
        != model_path
    ):
        raise ValueError(
            f"The scores under {output} come from the model in {pinned_path}"
        )
    classifier = load_classifier(spark, model_path)
    if not is_resuming:
        write_text(spark, f"{output}/{_MODEL_PIN_FILE}", model_path)
    return classifier


def score_stream(
    requests: DataFrame,
    key_col: str,
    model_path: str,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append one prediction per ``key_col`` value to the ``scores`` table, even for late or duplicate requests."""
    classifier = _load_pinned_classifier(requests.sparkSession, model_path, output)
    requests = select_columns(requests, [key_col, *classifier.encoder.columns])
    scores_table = StoredTable(requests.sparkSession, f"{output}/scores")

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        scores_table.add(batch_id, classifier.score(batch_df, [key_col]))

    return start_foreach_batch(
        deduplicate_stream(requests, key_col), append_batch, output, interval
    )


def score_entry_stream(
    entries: DataFrame,
    key_col: str,
    model_path: str,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append predictions for manually entered JSON payloads to ``scores``, and malformed entries to ``rejected``."""
    spark = entries.sparkSession
    classifier = _load_pinned_classifier(spark, model_path, output)
    scores_table = StoredTable(spark, f"{output}/scores")
    rejected_table = StoredTable(spark, f"{output}/rejected")

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        scan = scan_records(batch_df, [key_col], classifier.encoder.roles)
        run_concurrently(
            spark,
            lambda: scores_table.add(batch_id, classifier.score(scan.rows, [key_col])),
            lambda: rejected_table.add(batch_id, scan.rejected),
        )

    return start_foreach_batch(entries, append_batch, output, interval)


def read_scores(spark: SparkSession, output: str) -> DataFrame:
    """Return all predictions written so far by :func:`score_stream` or :func:`score_entry_stream`."""
    return StoredTable(spark, f"{output}/scores").read()


def _aggregate_latest_requests(rows: DataFrame) -> DataFrame:
    return rows.groupBy("subject").agg(
        F.expr("max(request) AS request"), F.expr("sum(n_requests) AS n_requests")
    )


def _latest_table(spark: SparkSession, output: str) -> StoredTable:
    return StoredTable(spark, f"{output}/latest", _aggregate_latest_requests)


def upsert_latest_predictions(
    requests: DataFrame,
    key_col: str,
    subject_col: str,
    sent_at_col: str,
    model_path: str,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the prediction for each subject's latest request into the ``latest`` table.

    Requests are ordered by ``sent_at_col``, with nulls treated as oldest and ties broken by the larger key,
    so a late request never overwrites a newer one. Requests with a null ``subject_col`` go to ``rejected``.
    """
    spark = requests.sparkSession
    classifier = _load_pinned_classifier(spark, model_path, output)
    require_columns(
        requests.columns,
        [key_col, subject_col, sent_at_col, *classifier.encoder.columns],
    )
    latest_table = _latest_table(spark, output)
    rejected_table = StoredTable(spark, f"{output}/rejected")
    has_subject = f"{quoted(subject_col)} IS NOT NULL"

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = classifier.score(
            batch_df.filter(has_subject), [subject_col, sent_at_col, key_col]
        ).selectExpr(
            f"{struct_of([subject_col])} AS subject",
            f"{struct_of([sent_at_col, key_col, 'predicted', 'probability'])} AS request",
            "1L AS n_requests",
        )
        latest_table.add(batch_id, _aggregate_latest_requests(scored_df))
        rejected_table.add(
            batch_id,
            batch_df.filter(f"NOT {has_subject}").withColumn(
                "reason", F.lit(f"no {subject_col}")
            ),
        )

    return start_foreach_batch(
        deduplicate_stream(requests, key_col),
        upsert_batch,
        output,
        interval,
        reused=True,
    )


def read_latest_predictions(spark: SparkSession, output: str) -> DataFrame:
    """Return each subject's latest request, its prediction and the running ``n_requests`` count."""
    return (
        _latest_table(spark, output)
        .read()
        .select("subject.*", "request.*", "n_requests")
    )
