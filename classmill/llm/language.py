"""Document-level language identification using naive Bayes over hashed character n-grams."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classmill.llm.features import character_grams
from classmill.llm.naive_bayes import HASH_BITS, NaiveBayes, fit_naive_bayes
from classmill.llm.rows import (
    limit_arrow_batch_size,
    text_bytes,
    text_or_empty,
    unique_column_name,
)
from classmill.operators.partitioning import repartition_if_small

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4


def fit_language_model(
    examples: DataFrame,
    max_ngram_length: int = MAX_NGRAM_LENGTH,
    slot_bits: int = HASH_BITS,
) -> NaiveBayes:
    """Fit a language classifier on all rows with non-null ``text`` and ``lang``."""
    return fit_naive_bayes(
        examples, "lang", partial(character_grams, longest=max_ngram_length), slot_bits
    )


def save_language_model(spark: SparkSession, model: NaiveBayes, path: str) -> None:
    """Write a model from :func:`fit_language_model` to a new directory as Parquet, with one row per language."""
    model.as_table(spark).withColumn(
        "longest_gram", F.lit(model.features.keywords["longest"])
    ).write.parquet(path)


def load_language_model(spark: SparkSession, path: str) -> NaiveBayes:
    """Load a model written by :func:`save_language_model`."""
    model_df = spark.read.parquet(path)
    max_ngram_length = (
        model_df.agg(F.max("longest_gram")).first()[0] or MAX_NGRAM_LENGTH
    )
    return NaiveBayes.from_table(
        model_df, partial(character_grams, longest=max_ngram_length)
    )


def identify_languages(docs: DataFrame, model: NaiveBayes) -> DataFrame:
    """Add ``lang_pred``, the predicted language of ``text``, and ``lang_score``, its posterior probability.

    Text that is null or has no letters gets ``und`` with score 0, as does all text if the model has no classes. Ties
    go to the first language in code point order. Predictions depend only on the text, so duplicate rows get the same
    result. All rows and other columns are preserved, existing columns with the two output names are overwritten,
    and empty input gives an empty result.
    """
    if not model.classes:
        return docs.withColumns(
            {"lang_pred": F.lit(UNDETERMINED), "lang_score": F.lit(0.0)}
        )

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict_language(texts: pa.Array) -> pa.Array:
        posteriors = model.posteriors(model.evidence(texts)[0])
        labels = pa.array(model.classes).take(np.argmax(posteriors, axis=1))
        return pa.StructArray.from_arrays(
            [labels, posteriors.max(axis=1)], ["lang", "score"]
        )

    prediction_col = unique_column_name(docs, "best")
    has_letter = text_or_empty().rlike(r"\p{L}")
    return (
        repartition_if_small(limit_arrow_batch_size(docs))
        .withColumn(prediction_col, predict_language(text_bytes()))
        .withColumn(
            "lang_pred",
            F.when(has_letter, F.col(prediction_col)["lang"]).otherwise(UNDETERMINED),
        )
        .withColumn(
            "lang_score",
            F.when(has_letter, F.col(prediction_col)["score"]).otherwise(0.0),
        )
        .drop(prediction_col)
    )
