"""Process raw documents into balanced training shards.

Each stage takes a Spark session, the previous stage's output and the directory of the corpus tables (see
:mod:`classmill.llm.queries`). All but the last return exactly their input columns. Handling of nulls,
duplicate rows and empty tables follows each stage's underlying operator.
"""

from pyspark.sql import DataFrame, SparkSession

from classmill.llm.decontamination import drop_contaminated
from classmill.llm.mixing import resample_documents
from classmill.llm.queries import N_SHARDS, language_mixture, toxicity_model
from classmill.llm.sharding import assign_shards
from classmill.llm.simhash import drop_near_duplicates
from classmill.llm.toxicity import drop_toxic
from classmill.sources.tables import load_table
from classmill.storage import work_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model fit on the corpus labels. Null and empty texts score as its intercept."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per SimHash group. Duplicate rows collapse to one row, as do all null or blank texts."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word n-gram with the benchmark. Texts without words are kept."""
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to four times, targeting the language weights at the same total token count."""
    return resample_documents(docs, language_mixture(spark, docs, sf_dir))


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot``. Every row gets its own slot, including duplicate and empty rows."""
    return assign_shards(docs, N_SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_languages),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each result is written as Parquet to shared storage and read back."""
    docs = load_table(spark, sf_dir, "documents")
    work_dir = work_folder(spark, "corpus")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{work_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{work_dir}/{name}")
    return docs
