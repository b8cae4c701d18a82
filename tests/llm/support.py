"""Synthetic documents and helpers for testing the corpus operators."""

import random

from classmill.sources.tables import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string"
# Names that the operators use for temporary columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "document",
    "key",
    "part",
    "block",
    "words",
    "hit_words",
    "fingerprint",
    "toxicity",
    "draw",
    "best",
    "a.b",
)


def generate_text(seed: int, n_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 6))) for _ in range(n_words)
    )


def documents(spark, rows, schema: str = DOCUMENT_SCHEMA):
    """Create a multi-partition DataFrame with extra columns that collide with temporary column names."""
    df = create_local_df(spark, rows, schema)
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS)
    ).repartition(3)


def make_edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """Return rows covering null, empty, blank and very long texts, a duplicate row, a duplicate id and null ids."""
    texts = [
        None,
        "",
        " \t\n",
        "?!",
        "Ünï 文字 🙂\x00",
        generate_text(-1, 40_000),
        generate_text(-2, 60),
    ]
    rows = list(enumerate(texts, first_id))
    return [
        *rows,
        rows[-1],
        (rows[-1][0], generate_text(-3, 60)),
        (None, generate_text(-4, 60)),
        (None, None),
    ]


def collect_sorted_rows(df, *columns) -> list[tuple]:
    """Collect the selected columns as tuples in a deterministic order."""
    return sort_rows(map(tuple, df.select(*columns or "*").collect()))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)


def preserves_other_columns(df, exclude=()) -> bool:
    columns = [f"`{name}`" for name in CONFLICTING_COLUMNS if name not in exclude]
    return set(collect_sorted_rows(df, *columns)) == {("mine",) * len(columns)}


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
