"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.builders import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "an ber ci do el fa gu hin is ko lu mer no pa ri sen ta ul ve wo".split()
SHORT_WORDS = "a an and in is of the to".split()


def generate_prose(seed: object, words: int = 120) -> str:
    """Generate deterministic synthetic sentences, three per line."""
    rng, parts = random.Random(str(seed)), []
    for position in range(1, words + 1):
        long_word = "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(SHORT_WORDS) if rng.random() < 0.3 else long_word
        separator = " " if position % 10 else ". " if position % 30 else ".\n"
        parts.append((word.capitalize() if position % 10 == 1 else word) + separator)
    return "".join(parts).strip()


def documents(texts: Iterable[str | None], num_sources: int = 1) -> DataFrame:
    rows = (
        (n, text, "en", f"s{n % num_sources}", text and len(text) or 0)
        for n, text in enumerate(texts)
    )
    return create_df(DOCUMENTS_SCHEMA, rows)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's internal names, each set to its own name."""
    return df.withColumns({name: F.lit(name) for name in names})


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_workers(df: DataFrame) -> bool:
    return any(
        name in physical_plan(df) for name in ("Python", "Pandas", "Arrow", "RDD")
    )
