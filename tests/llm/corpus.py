"""Small test corpora. All texts, including the corrupted ones, are synthetic."""

import random
from functools import cache
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flowcast.llm.statements import load_sql
from tests import brute_force
from tests.comparison import assert_same_rows

SCHEMAS = {
    "documents": "doc_id long, text string, lang string",
    "labels": "doc_id long, quality int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
    "conversations": "conv_id long, turn long, role string, text string",
}

# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": ["ka", "mi", "to", "ru", "ne", "sa", "ho", "yu"],
    "wb": ["wor", "blen", "sch", "eig", "dra", "pf", "ück", "ving"],
    "zh": ["жа", "ло", "ви", "ст", "ен", "ку", "др", "ой"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "1234 !?",
    "a",
    "\0",
    "é İİ ß 临界 🚧",
    "a b\u3000c\x85d",
    "\r\n\r\n",
    "<|endoftext|>",
]

# Names that the operators use for output or intermediate columns.
_CONFLICTING_COLUMNS = "id key Key_ label score predicted rejected lang_pred host path rule verdict words token_ids node part"


def generate_text(rng: random.Random, num_words: int, language: str = "ka") -> str:
    """Generate random words in a synthetic language."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


@cache
def very_long_text() -> str:
    """Return a text longer than the chunks that tasks process."""
    return generate_text(random.Random(0), 250_000)


def table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    """Create a test DataFrame, padding rows with nulls and adding extra columns to expose name collisions."""
    num_columns = SCHEMAS[name].count(",") + 1
    padded_df = spark.createDataFrame(
        [(*row, *[None] * (num_columns - len(row))) for row in rows], SCHEMAS[name]
    )
    return padded_df.coalesce(3).withColumns(
        {column: lit("extra") for column in _CONFLICTING_COLUMNS.split()}
    )


def write_data_dir(spark: SparkSession, data_dir: Path, **rows: list[tuple]) -> str:
    """Write a data directory; omitted tables are empty."""
    for name in SCHEMAS:
        table(spark, name, rows.get(name, [])).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def stored(data_dir: str, name: str) -> list[dict]:
    """Read the rows of a table from a data directory."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def assert_matches_sql(actual: DataFrame, job: str, data_dir: str) -> None:
    """Assert that a job's result has the same columns and rows as its reference SQL query."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        expected = connection.sql(load_sql(job)).to_arrow_table()
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)


def min_id_by_component(ids: list[int], edges: list[tuple[int, int]]) -> dict[int, int]:
    """Map each id to the minimum id in its connected component."""
    components = brute_force.find_components([*edges, *zip(ids, ids)])
    return {
        node: min_id
        for component in components
        for min_id in [min(component)]
        for node in component
    }
