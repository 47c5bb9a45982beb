"""Synthetic test documents, including edge cases that every operator must handle."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "xx": "ta ne ri mo su ka lo pe an it".split(),
    "yy": "sch ung ei ber öt lich zu au ßen wo".split(),
    "zz": "ой ка ни ст ра ле ву жи до мя".split(),
}
# Names that the operators use for intermediate or output columns.
COLLIDING_NAMES = """
    key node group payload hub holder variant anchor piece start score rule verdict host path data
    size base step position hash version others kept component_id leaking found secrets token_ids
    content_key file offset length pii_kinds fingerprint n_rows item_id domain
""".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "x",
    "12 345 -- !!",
    "é́ 梦 😀\0 ▁",
    "ab" * 3_000,
]


def generate_words(count: int, seed: int, lang: str = "xx") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def generate_text(count: int, seed: int, lang: str = "xx") -> str:
    return " ".join(generate_words(count, seed, lang))


def table(spark: SparkSession, rows: list[tuple], **types: str) -> DataFrame:
    """Create a three-partition DataFrame with extra columns to test for name collisions."""
    schema = pa.schema(
        {name: pa.type_for_alias(dtype) for name, dtype in types.items()}
    )
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(types, r)) for r in rows], schema)
    )
    colliding_cols = {
        name: F.lit("clash") for name in COLLIDING_NAMES if name not in types
    }
    return df.repartition(3).withColumns(colliding_cols)


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, rows, doc_id="int64", text="string")


def with_edge_case_rows(texts: list[str]) -> list[tuple]:
    """Number the texts from 0 and append the edge cases, a duplicate row and a null-id row."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (None, generate_text(30, -99))]


def to_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, sorted deterministically by value."""
    return sort_rows([tuple(row.values()) for row in df.toArrow().to_pylist()])


def sort_rows(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)
