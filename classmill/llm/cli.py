"""Prepare a text corpus step by step. Every command reads Parquet, writes a new folder and prints figures as JSON."""

import argparse
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from classmill.llm import (
    chat,
    decontamination,
    language,
    mixing,
    nearest,
    repeats,
    sharding,
    simhash,
    toxicity,
)
from classmill.llm.token_counts import UnigramVocabulary, count_tokens
from classmill.session import build_session
from classmill.sinks.outputs import to_strict_json, write_table
from classmill.storage import require_empty_folder

PATHS = {
    "documents": "a table with doc_id and text",
    "examples": "a table with text and a label",
    "benchmark": "a table with item_id and text",
    "conversations": "a table with conv_id, turn, role and text",
    "vectors": "a table with vec_id and embedding",
    "queries": "a table like the vectors",
    "model": "the folder of a trained model",
    "tokenizer": "a SentencePiece model file",
    "output": "a new folder",
}


def _write_and_summarize(rows: DataFrame, folder: str, **figures: str) -> dict:
    """Write a result, and take its number of rows and the named SQL aggregates from the stored table."""
    aggregates = (f"{aggregate} AS {name}" for name, aggregate in figures.items())
    return (
        write_table(rows, folder)
        .selectExpr("count(*) AS n_rows", *aggregates)
        .first()
        .asDict()
    )


def train_toxicity(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Train a toxicity model on examples whose column toxic is 0 or 1."""
    model = toxicity.fit_toxicity(spark.read.parquet(args.examples))
    model.save(spark, args.output)
    return {"n_weights": len(model.weights)}


def drop_toxic(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Keep the documents that a toxicity model scores below the threshold."""
    model = toxicity.ToxicityModel.load(spark, args.model)
    return _write_and_summarize(
        toxicity.drop_toxic(spark.read.parquet(args.documents), model, args.threshold),
        args.output,
    )


def train_languages(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Train a language identifier on examples with the column lang."""
    model = language.fit_language_model(
        spark.read.parquet(args.examples), args.longest_gram
    )
    language.save_language_model(spark, model, args.output)
    return {"languages": model.classes}


def tag_languages(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Add each document's likeliest language and its probability."""
    tagged = language.identify_languages(
        spark.read.parquet(args.documents),
        language.load_language_model(spark, args.model),
    )
    return _write_and_summarize(
        tagged,
        args.output,
        n_undetermined=f"count_if(lang_pred = '{language.UNDETERMINED}')",
    )


def drop_near_duplicates(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Keep the smallest id of each group of documents with close SimHash fingerprints."""
    kept = simhash.drop_near_duplicates(
        spark.read.parquet(args.documents), args.shingle_words, args.max_distance
    )
    return _write_and_summarize(kept, args.output)


def cut_repeats(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Cut the passages that occurred before, and write doc_id, the remaining text and the removed byte spans."""
    cut = repeats.remove_repeats(
        spark.read.parquet(args.documents), args.window, whole_characters=True
    )
    cleaned = cut.selectExpr("doc_id", "string(kept) AS text", "spans")
    return _write_and_summarize(
        cleaned, args.output, n_shortened="count_if(size(spans) > 0)"
    )


def decontaminate(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Drop the documents that share a window of words with a benchmark."""
    clean = (
        decontamination.cut_contaminated_spans
        if args.cut_spans
        else decontamination.drop_contaminated
    )
    docs, benchmark = map(spark.read.parquet, (args.documents, args.benchmark))
    return _write_and_summarize(clean(docs, benchmark, args.window), args.output)


def tokens(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Add each document's number of unigram pieces."""
    counted = count_tokens(
        spark.read.parquet(args.documents),
        UnigramVocabulary.from_sentencepiece(args.tokenizer),
    )
    return _write_and_summarize(
        counted, args.output, n_tokens="coalesce(sum(n_tokens), 0)"
    )


def mix(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Resample documents to the weights of domains that are learned from the examples."""
    docs, examples = map(spark.read.parquet, (args.documents, args.examples))
    classifier = mixing.fit_domain_classifier(examples, args.by)
    if unknown := sorted(dict(args.weights).keys() - classifier.classes):
        raise ValueError(f"No example has the {args.by} {', '.join(unknown)}")
    mixture = mixing.fit_mixture(
        docs, classifier, dict(args.weights), args.total_tokens, args.max_rate
    )
    totals = zip(classifier.classes, mixture.targets, mixture.expected, strict=True)
    domains = {
        name: {"target": round(target), "expected": round(expected)}
        for name, target, expected in totals
    }
    return _write_and_summarize(
        mixing.resample_documents(docs, mixture, args.seed), args.output
    ) | {"tokens": domains}


def shard(spark: SparkSession, args: argparse.Namespace) -> list:
    """Write documents into shards of nearly equal bytes, a folder each."""
    sharded = sharding.assign_shards(
        spark.read.parquet(args.documents), args.shards, sharding.content_key(args.seed)
    )
    return [
        row.asDict()
        for row in sorted(sharding.write_shards(sharded, args.output).collect())
    ]


def format_chats(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Write conversations as marked text with its loss mask, and count the turns that are out of order."""
    formatted = chat.format_chats(spark.read.parquet(args.conversations))
    return _write_and_summarize(
        formatted, args.output, n_out_of_order="coalesce(sum(size(out_of_order)), 0)"
    )


def neighbors(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Find each query's nearest vectors of another id."""
    vectors, queries = map(spark.read.parquet, (args.vectors, args.queries))
    return _write_and_summarize(
        nearest.nearest_neighbors(vectors, queries, args.k, args.recall), args.output
    )


def _weight(text: str) -> tuple[str, float]:
    domain, weight = text.rsplit("=", 1)
    return domain, float(weight)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="classmill.llm", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(action, *inputs: str, **defaults) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__.replace("_", "-"),
            help=action.__doc__,
            description=action.__doc__,
        )
        added.set_defaults(action=action)
        for name in (*inputs, "output"):
            added.add_argument(name, help=PATHS[name])
        for name, default in defaults.items():
            option = f"--{name.replace('_', '-')}"
            added.add_argument(
                option, type=type(default), default=default, help="default: %(default)s"
            )
        return added

    command(train_toxicity, "examples")
    command(drop_toxic, "model", "documents", threshold=toxicity.THRESHOLD)
    command(train_languages, "examples", longest_gram=language.MAX_NGRAM_LENGTH)
    command(tag_languages, "model", "documents")
    command(
        drop_near_duplicates,
        "documents",
        shingle_words=simhash.SHINGLE_WORDS,
        max_distance=simhash.MAX_DISTANCE,
    )
    command(cut_repeats, "documents", window=repeats.WINDOW_BYTES)
    cleaning = command(
        decontaminate, "benchmark", "documents", window=decontamination.WINDOW_WORDS
    )
    cleaning.add_argument(
        "--cut-spans",
        action="store_true",
        help="keep the documents and cut only the shared words",
    )
    command(tokens, "tokenizer", "documents")
    resampling = command(
        mix, "examples", "documents", by="source", max_rate=mixing.MAX_RATE, seed=0
    )
    resampling.add_argument(
        "--weights", nargs="+", type=_weight, required=True, metavar="DOMAIN=WEIGHT"
    )
    resampling.add_argument(
        "--total-tokens",
        type=float,
        help="default: as many words as the documents have",
    )
    command(shard, "documents", seed=0).add_argument(
        "--shards", type=int, required=True
    )
    command(format_chats, "conversations")
    command(neighbors, "vectors", "queries", k=10, recall=nearest.TARGET_RECALL)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(arguments)
    try:
        spark = build_session()
        require_empty_folder(spark, args.output)
        print(to_strict_json(args.action(spark, args)))
    except (ValueError, FileExistsError, FileNotFoundError, AnalysisException) as error:
        parser.exit(2, f"{parser.prog}: error: {error}\n")
