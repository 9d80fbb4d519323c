"""Small test corpora. All texts, names, addresses and card numbers are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import frame

# Syllables for synthetic languages. Languages in the same family differ only in the last syllables listed.
SYLLABLES = {
    "en": "th er in st an sh ing wh",
    "de": "th er in st an sh ung ß",
    "es": "la que de mi ra co ción ñ",
    "fr": "la que de mi ra co eaux è",
}
# Names the operators use for intermediate columns.
COLLIDING_COLUMNS = (
    "key fact fact_key computed words start end id set size spans letters place item_id toxic label weight kind "
    "stays contaminated name payload vector entry rank"
).split()


def generate_text(n_words: int, seed: int, language: str = "en") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n "),
    (4, "Word"),
    (5, generate_text(40, 5)),
    (5, generate_text(40, 5)),
    (5, generate_text(40, 6)),
    (6, generate_text(40, 5)),
    (None, generate_text(40, 5)),
    (None, generate_text(30, 7)),
    (None, None),
    (
        7,
        "ÉCOLE İstanbul ΣΟΦΟΣ 日本語 😀\x00\x1c don't <|endoftext|> 12345 write to a.b@mail.example",
    ),
    (8, generate_text(60_000, 8)),
    (9, "x" * 50_000),
    (-10, "12 " * 20_000),
]


def make_documents(spark: SparkSession, rows) -> DataFrame:
    """Build a multi-partition DataFrame from rows of ID, text and optional language."""
    return frame(spark, "doc_id long, text string, lang string", rows).repartition(3)


def with_colliding_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in (*COLLIDING_COLUMNS, *extra_columns)}
    )


def assert_colliding_columns_preserved(rows: list) -> None:
    assert {row[name] for row in rows for name in COLLIDING_COLUMNS} == {"mine"}
