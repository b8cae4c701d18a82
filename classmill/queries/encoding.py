"""Build category vocabularies and encode rows as feature vectors."""

from pyspark.sql import DataFrame, SparkSession

from classmill.operators.encoding import Encoder
from classmill.operators.examples import fit_table_encoder
from classmill.operators.prepare import drop_missing_target
from classmill.operators.split import split_by_key
from classmill.operators.vocabulary import (
    Vocabulary,
    category_counts,
    hot_slots,
    with_category_index,
)
from classmill.plans.scoring import deduplicate_records
from classmill.queries.datasets import OUTCOME_TASK, SHIPMENT_ROLES, load_board_examples
from classmill.sinks.outputs import write_table
from classmill.sources.tables import load_table
from classmill.storage import work_folder

INDEXED_FEATURES = (*SHIPMENT_ROLES.categorical, "lane", "shipper_id")
ONE_HOT_FEATURES = ("hub", "lane", "shipper_id")


def _load_shipment_split(
    split_name: str, spark: SparkSession, folder: str
) -> DataFrame:
    labelled = drop_missing_target(
        load_table(spark, folder, "shipments"), OUTCOME_TASK.target
    )
    return split_by_key(labelled, OUTCOME_TASK.keys).filter(f"side = '{split_name}'")


def index_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Index the training categories of six shipment features, with cardinalities from three to one per shipper."""
    return with_category_index(
        category_counts(_load_shipment_split("train", spark, folder), INDEXED_FEATURES)
    )


def one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot encode the hub, lane and shipper of the test shipments using the training vocabularies."""
    vocabulary = Vocabulary.fit(
        _load_shipment_split("train", spark, folder), ONE_HOT_FEATURES
    )
    return hot_slots(
        _load_shipment_split("test", spark, folder), OUTCOME_TASK.keys, vocabulary
    )


def assemble_vector(spark: SparkSession, folder: str) -> DataFrame:
    """Assemble the 100 columns of each labelled board test into a feature vector and write its layout to a table."""
    examples = load_board_examples(spark, folder)
    encoder = examples.encoder
    write_table(encoder.slots(spark), work_folder(spark, "slots"))
    encoded = encoder.encode(
        split_by_key(examples.source, examples.keys),
        "test_id",
        "side",
        "failed AS label",
    )
    return encoded.selectExpr(
        "test_id", "side", "label", f"{encoder.inputs()} AS features"
    )


def feature_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Map each slot of the shipment feature vector to its numeric feature or category value."""
    return fit_table_encoder(
        load_table(spark, folder, "shipments"), OUTCOME_TASK
    ).slots(spark)


def encode_new_records(spark: SparkSession, folder: str) -> DataFrame:
    """Fit an encoder on shipments, save and reload it, then encode each score request."""
    encoder_path = work_folder(spark, "encoder")
    fit_table_encoder(load_table(spark, folder, "shipments"), OUTCOME_TASK).save(
        spark, encoder_path
    )
    encoder = Encoder.load(spark, encoder_path)
    requests = deduplicate_records(
        load_table(spark, folder, "score_requests"), ["request_id"], encoder.columns
    )
    return encoder.encode(requests, "request_id").selectExpr(
        "request_id", f"{encoder.inputs()} AS features"
    )
