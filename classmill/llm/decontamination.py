"""Find benchmark passages in training documents, and remove the passages or the documents.

The benchmark's word windows (n-grams) are broadcast as a hash table. Each document window is hashed and looked up
map-side, and matches are verified against the actual words to rule out hash collisions. Only matches and one small
row per document are shuffled. All logic uses native Spark expressions, so no rows are processed in Python.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Null text has no words.
A benchmark item shorter than the window size yields one window, and an item without words yields none. An item with
a null ID still matches, but is not listed. Duplicate items have no effect, and an empty benchmark matches nothing.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classmill.functions.sql import array_literal
from classmill.llm.rows import (
    document_key,
    materialize_join_side,
    bloom_prefilter,
    text_or_empty,
    unique_column_name,
)
from classmill.operators import partitioning
from classmill.storage import materialize

WINDOW_WORDS = 10
# Non-alphanumeric ASCII characters, for use inside a regex character class.
SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
# Scan documents in overlapping chunks of this many windows, so exploded rows do not each carry the full word array.
WINDOWS_PER_CHUNK = 256
# Always keep a document's first window, so documents without matches still appear in the report.
_IS_FIRST_WINDOW = "piece + coalesce(at, 0) = 0"


def _split_words() -> Column:
    """Tokenize ``text``, using a generator so Spark does not inline the split into every expression that uses it."""
    lowercased = F.translate(text_or_empty(), ascii_uppercase, ascii_lowercase)
    return F.explode(
        F.array(F.array_remove(F.split(lowercased, f"[{SEPARATORS}]+"), ""))
    ).alias("words")


def _window_hash(window: int) -> str:
    """Return SQL that hashes ``length`` words from index ``at`` of ``words`` without building an array or string."""
    return f"xxhash64({', '.join(f'if(length > {i}, words[at + {i}], NULL)' for i in range(window))})"


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Return the distinct windows of a table with ``item_id`` and ``text`` columns.

    Each row has the window's ``hash``, its words (``wanted``) and the IDs of the ``items`` that contain it.
    """
    return (
        benchmark.select("item_id", _split_words())
        .filter("size(words) > 0")
        .selectExpr(
            "item_id",
            f"""explode(transform(
                sequence(1, greatest(size(words) - {window - 1}, 1)), start -> slice(words, start, {window})
            )) AS words""",
        )
        .groupBy("words")
        .agg(F.collect_set("item_id").alias("items"))
        .withColumns({"at": F.lit(0), "length": F.size("words")})
        .selectExpr(f"{_window_hash(window)} AS hash", "words AS wanted", "items")
    )


def _document_windows(docs: DataFrame, lengths: list[int], window: int) -> DataFrame:
    """Return one row per window of each length, or a row with a null ``at`` if a chunk is shorter than that length."""
    chunk_starts = f"sequence(0, greatest(size(words) - 1, 0), {WINDOWS_PER_CHUNK})"
    window_starts = f"if(size(words) >= length, sequence(0, least(size(words) - length, {WINDOWS_PER_CHUNK - 1})), NULL)"
    return (
        partitioning.repartition_if_small(docs.select("doc_id", "text"))
        .withColumn("document", document_key())
        .select("document", _split_words())
        .withColumn("n_words", F.size("words").cast("long"))
        .selectExpr("*", f"explode({chunk_starts}) AS piece")
        .withColumn(
            "words",
            F.slice("words", F.col("piece") + 1, WINDOWS_PER_CHUNK + window - 1),
        )
        .selectExpr("*", f"explode({array_literal(lengths, 'int')}) AS length")
        .selectExpr("*", f"explode_outer({window_starts}) AS at")
        .selectExpr(
            "*", f"if(at IS NULL, xxhash64(document), {_window_hash(window)}) AS hash"
        )
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Report each document's ``n_words``, sorted zero-based match positions (``hit_words``) and matching ``items``.

    ``document`` is the row's :func:`~classmill.llm.rows.document_key`. Rows are deduplicated by ID and text, null IDs
    are treated like any other, and other columns are ignored. If the benchmark is too large to broadcast, windows
    are prefiltered with a broadcast Bloom filter of its hashes and then verified by a shuffle join.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    lookup_df = materialize(benchmark_windows(benchmark, window))
    n_bytes, _, lengths = lookup_df.agg(
        *partitioning.lookup_size_aggregates("1"), F.collect_set(F.size("wanted"))
    ).first()
    windows_df = _document_windows(docs, sorted(lengths) or [window], window)
    words_expr = "slice(words, at + 1, length)"
    if n_bytes <= partitioning.BROADCAST_BYTES:
        joined_df = windows_df.join(F.broadcast(lookup_df), "hash", "left")
    else:
        windows_df = bloom_prefilter(
            windows_df, lookup_df, "hash", _IS_FIRST_WINDOW
        ).withColumn("words", F.expr(words_expr))
        words_expr = "words"
        joined_df = windows_df.join(lookup_df.hint("merge"), "hash", "left")
    is_match = f"(wanted IS NOT NULL AND wanted = {words_expr})"
    hit_exprs = {
        "hit_words": "sequence(piece + at, piece + at + length - 1)",
        "items": "items",
    }
    return (
        joined_df.filter(f"{_IS_FIRST_WINDOW} OR {is_match}")
        .withColumns(
            {
                name: F.expr(f"if({is_match}, {expr}, NULL)")
                for name, expr in hit_exprs.items()
            }
        )
        .groupBy("document", "n_words")
        .agg(
            *[
                F.sort_array(F.array_distinct(F.flatten(F.collect_set(name)))).alias(
                    name
                )
                for name in hit_exprs
            ]
        )
        .select("document", "document.doc_id", "n_words", *hit_exprs)
    )


def _with_hits(
    docs: DataFrame, benchmark: DataFrame, window: int
) -> tuple[DataFrame, str]:
    """Add a column of matched word positions (null for clean documents) and return the DataFrame and column name."""
    join_key = unique_column_name(docs, "document")
    hits_col = unique_column_name(docs, "hit_words")
    report_df = find_contamination(docs, benchmark, window).filter(
        "size(hit_words) > 0"
    )
    contaminated_df = materialize_join_side(
        report_df.select("document", "hit_words").toDF(join_key, hits_col)
    )
    return (
        docs.withColumn(join_key, document_key())
        .join(contaminated_df, join_key, "left")
        .drop(join_key),
        hits_col,
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows that contain no benchmark window, preserving duplicates and all columns."""
    flagged_df, hits_col = _with_hits(docs, benchmark, window)
    return flagged_df.filter(F.col(hits_col).isNull()).drop(hits_col)


def cut_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove matched words and their trailing separators from ``text``, preserving all rows and columns."""
    flagged_df, hits_col = _with_hits(docs, benchmark, window)
    # Prepend a space so that part 0 holds the leading separators and part i + 1 holds word i.
    text_parts = F.split(
        F.concat(F.lit(" "), "text"), f"(?<=[{SEPARATORS}])(?=[^{SEPARATORS}])"
    )

    def remove_hits(parts: Column) -> Column:
        clean_indices = F.array_except(
            F.sequence(F.lit(-1), F.size(parts) - 2), F.col(hits_col)
        )
        return F.substr(
            F.array_join(F.transform(clean_indices, lambda i: parts[i + 1]), ""),
            F.lit(2),
        )

    cleaned_text = F.when(F.col(hits_col).isNull(), F.col("text")).otherwise(
        F.transform(F.array(text_parts), remove_hits)[0]
    )
    return flagged_df.withColumn("text", cleaned_text).drop(hits_col)
