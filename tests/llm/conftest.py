from collections.abc import Callable, Sequence

import duckdb
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderflow.llm.queries import get_tokenizer_path
from orderflow.statements import build_statement

# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_NAMES = (
    "row",
    "row_key",
    "_word",
    "_bits",
    "_salt",
    "key",
    "digest",
    "count",
    "kept",
    "found",
    "host",
    "label",
    "rate",
    "n_copies",
    "copies",
    "n_tokens",
    "length",
    "place",
    "score",
    "team",
    "node",
    "a.b c",
)


@pytest.fixture(scope="session")
def corpus(spark) -> Callable[..., DataFrame]:
    """Return a function that builds a documents DataFrame with a few partitions and extra ``CLASHING_NAMES`` columns."""

    def build_corpus(
        rows: Sequence[tuple], schema: str = "doc_id long, text string"
    ) -> DataFrame:
        df = spark.createDataFrame(list(rows), schema).coalesce(3)
        return df.select(
            "*", *(F.lit("other").alias(name) for name in CLASHING_NAMES)
        ).checkpoint()

    return build_corpus


@pytest.fixture(scope="session")
def stated(sample_dir) -> Callable[[str], list[tuple]]:
    """Return a function that runs the named SQL statement on the sample documents in DuckDB and fetches its rows."""
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    return lambda name: connection.execute(build_statement(name)).fetchall()


@pytest.fixture(scope="session")
def sample(spark, sample_dir) -> list:
    return spark.read.parquet(f"{sample_dir}/documents.parquet").collect()


@pytest.fixture(scope="session")
def encode() -> Callable[[str | None], list[int]]:
    """Return a function that encodes a whole text to token IDs by calling the tokenizer directly."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
