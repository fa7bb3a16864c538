"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.comparison import get_physical_plan

DOCUMENTS_DDL = "doc_id long, text string, lang string, source string, n_chars long"
TEXTS_DDL = "doc_id long, text string"
LABELS_DDL = "doc_id long, toxic int"

# Names that the operators use for their intermediate and output columns.
COLLIDING_COLUMNS = (
    "row key count score size draw rate target copies home guest range position own next values "
    "gaps features scores ends path identity fingerprint root copy threshold rejected block shard "
    "_salt _lookup_source _slice a.b"
).split()

INSULTS = ("dunderhead", "nincompoop", "blockhead", "numbskull")
_SYLLABLES = "ba be di do fu ga ki lo mu ne po ra si tu vé zü".split()


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(words)
    )


def insulting(seed: int, words: int) -> str:
    rng = random.Random(seed)
    tokens = prose(seed, words).split()
    for insult in rng.sample(INSULTS, 2):
        tokens.insert(rng.randrange(len(tokens)), insult + rng.choice(["", "!", ","]))
    return " ".join(tokens)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    "non breaking spaces \x1c\x85 stay\x00inside",
    "ÄÖÜ straße 漢字かな 👩‍👩‍👧 é",
    "again " * 50,
    "x" * 70_000,
    prose(1, 70_000),
]
# The edge-case texts, plus a duplicate row, a duplicate id and a null id.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (3, "one"),
    (3, prose(2, 30)),
    (None, prose(3, 30)),
]


def table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def frame(
    spark: SparkSession, rows: Iterable[tuple], schema: str = TEXTS_DDL
) -> DataFrame:
    return spark.createDataFrame(table(rows, schema)).coalesce(2)


def make_documents(rows: Iterable[tuple]) -> list[tuple]:
    """Add lang, source and n_chars to (id, text) rows. Some languages and sources are null."""
    return [
        (
            doc_id,
            text,
            ("en", "de", None)[i % 3],
            ("b", "a", "c", None)[i % 4],
            len(text or ""),
        )
        for i, (doc_id, text) in enumerate(rows)
    ]


def write_tables(folder: Path, **tables: pa.Table) -> str:
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def add_colliding_columns(df: DataFrame) -> DataFrame:
    new_columns = (name for name in COLLIDING_COLUMNS if name not in df.columns)
    return df.select("*", *(lit(f"my {name}").alias(name) for name in new_columns))


def assert_colliding_columns_preserved(rows: Iterable, *replaced: str) -> None:
    for row in rows:
        assert all(
            row[name] == f"my {name}"
            for name in COLLIDING_COLUMNS
            if name not in replaced
        )


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def assert_native_plan(df: DataFrame) -> None:
    assert not re.search("Python|Arrow|Pandas|Cartesian|UDF", get_physical_plan(df))


def get_sample_folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
