"""Small synthetic corpora and helpers for the tests."""

import random
from collections.abc import Callable, Iterable, Mapping
from itertools import combinations

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

_SYLLABLES = "ka lo mi ren tu sha vor eli né ün do pra".split()


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def documents(
    spark: SparkSession, texts: Iterable[str | None] | Mapping[int, str | None]
) -> DataFrame:
    rows = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    return create_df(spark, "doc_id bigint, text string", rows)


LONG_TEXT = "\n".join(prose(seed, 400) for seed in range(100))

# Covers null, empty, blank, very long and whitespace-free texts, plus a duplicate row, a duplicate ID and a null ID.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, LONG_TEXT),
    (5, "said twice by one row"),
    (5, "said twice by one row"),
    (6, "one of two texts under an id"),
    (6, "another 😀 with that id"),
    (None, "a text without any id"),
    (7, "z" * 5_000),
]

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = "document found lines blanks counts place id size digest judged Segmentations".split()


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    docs = create_df(spark, "doc_id bigint, text string", EDGE_CASE_ROWS)
    return docs.selectExpr(
        "*",
        *[f"'mine' AS {name}" for name in CONFLICTING_COLUMNS],
        "map(1, 2) AS `a.b`",
    )


def assert_extra_columns_preserved(result: DataFrame) -> None:
    assert "a.b" in result.columns
    assert [
        set(row) for row in result.select(*CONFLICTING_COLUMNS).distinct().collect()
    ] == [{"mine"}]


def brute_force_components(items: Mapping, is_match: Callable) -> dict:
    """Map each key to the smallest key in its connected component by comparing all pairs of values."""
    components = {key: key for key in items}
    for a, b in combinations(items, 2):
        if components[a] != components[b] and is_match(items[a], items[b]):
            low, high = sorted((components[a], components[b]))
            components = {
                key: low if root == high else root for key, root in components.items()
            }
    return components


def run_corpus_sql(table_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "conversations", "pages"):
            connection.read_parquet(f"{table_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()
