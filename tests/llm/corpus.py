"""Small synthetic corpora for the tests."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from factorloom.sources.storage import create_small_df

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "key row digest node size copies spans start kept n_words target weight shard host payload "
    "row_hash original rank words blocks n _range _key"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int) -> str:
    """Generate random text in which every fourth word is a stop word."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("bdklmnoprstuv", k=rng.randint(5, 8)))
        for _ in range(n_words)
    ]
    words[3::4] = rng.choices(["the", "of", "and", "in"], k=len(words[3::4]))
    return " ".join(words)


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in COLLIDING_COLUMNS})


def make_documents_df(
    spark, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Build a DataFrame with extra columns whose names collide with the operators' own."""
    return with_colliding_columns(create_small_df(spark, rows, schema))


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, blanks, duplicate rows and ids, unusual whitespace and long text."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (None, generate_text(1, 60)),
        (None, None),
        (4, generate_text(2, 70)),
        (4, generate_text(2, 70)),
        (4, generate_text(3, 50)),
        (-(2**62), "é\u00a0ü \U0001f600\u2003x\x00y\x1c z\n\n" + generate_text(4, 40)),
        (5, generate_text(5, 40_000)),
    ]
