"""Builders for small test corpora. All texts here are synthetic."""

import random
import re
import string
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattide.llm.batches import arrow_schema
from chattide.llm.tables import SCHEMAS

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "\t\n\x0b\x0c\r ",
        "one",
        "Two words",
        " lead and trail\n",
        "A a É é ǅ İ",
    ),
    *(
        "no\xa0break\u2003space\x1cand\x85more",
        "😂 é́ ノノノ 漢字 \ufeff",
        "nul\x00byte \x00",
    ),
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "block size count gram word keep rank score copies spans stratum row t".split()
)

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    """Split `text` on ASCII whitespace, lowercasing only ASCII letters."""
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def generate_random_text(rng: random.Random, num_words: int) -> str:
    syllables = "the an er in on re st ou ly ble".split()
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Build a corpus table with extra columns to test name collisions. Missing values are null."""
    df = spark.createDataFrame(pa.Table.from_pylist(rows, arrow_schema(SCHEMAS[name])))
    return df.repartition(3).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra"))
    )


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a documents table from `texts`, with sequential IDs starting at 0."""
    return table(
        spark, "documents", [{"doc_id": n, "text": t} for n, t in enumerate(texts)]
    )


def collect_sorted_rows(result: DataFrame, key: str = "doc_id") -> list[dict]:
    """Collect rows as dicts sorted by `key`, with nulls last."""
    return sorted(
        result.toArrow().to_pylist(), key=lambda row: (row[key] is None, row[key])
    )


def read_parquet_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def write_corpus(folder: Path, **tables: list[dict]) -> str:
    """Write all corpus tables to `folder` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(tables.get(name, []), arrow_schema(schema))
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)
