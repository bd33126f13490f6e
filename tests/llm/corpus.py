"""Small synthetic corpora for the tests."""

import random
import re
import string
from collections import Counter
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rainledger.sources.dataset import table_path
from tests.support import make_df, collect_tuples

Doc = tuple[int | None, str | None]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ka ro mi tu le sa no vi da pe zu fo é ßa".split()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def generate_prose(seed: int, num_words: int) -> str:
    """Generate sentences of random pseudo-words, deterministically for a given seed."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(
        word.capitalize() if i % 9 == 0 else word + "." * (i % 9 == 8)
        for i, word in enumerate(tokens)
    )


def edge_case_docs() -> list[Doc]:
    """Return documents covering nulls, empty and very long texts, unusual characters, and duplicate IDs and rows."""
    shared_text = generate_prose(1, 40)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\v\f "),
        (4, "one"),
        (5, shared_text),
        (5, shared_text),
        (5, f"{generate_prose(2, 30)}\n{shared_text}"),
        (None, shared_text),
        (None, None),
        (None, generate_prose(3, 25)),
        (-(2**63), generate_prose(4, 30)),
        (2**63 - 1, f"{shared_text.upper()}\r\n{generate_prose(4, 30)}\n\n"),
        (6, f"İ K \x00 \x1c   😀😀 {shared_text}\n  {shared_text}\t"),
        (7, generate_prose(5, 30_000)),
        (8, "x" * 100_000),
        (9, "echo " * 3_000),
        (10, "echo " * 20),
    ]


def create_docs_df(spark: SparkSession, docs: Iterable[Doc]) -> DataFrame:
    return make_df(spark, docs, "doc_id long, text string").repartition(3)


def read_table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return collect_tuples(
        pq.read_table(table_path(data_dir, table), columns=list(columns))
    )


def as_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count the occurrences of each row, for order-independent comparison."""
    return Counter(
        map(repr, collect_tuples(rows) if isinstance(rows, DataFrame) else rows)
    )
