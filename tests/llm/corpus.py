"""Helpers for building test documents. All text is generated from random syllables."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit
from pyspark.sql.types import StructType

from tests.rows import table

SYLLABLES = {
    "north": "th wh ing st er ble nd sh".split(),
    "south": "ción ña os ue rr ado ja mi".split(),
    "east": "ка ли во ст ни ро жу ще".split(),
}


def random_text(rng: random.Random, num_words: int, language: str = "north") -> str:
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    return table(spark, (dict(zip(schema.names, row)) for row in rows), schema)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame with the documents schema from (doc_id, text) or (doc_id, text, lang)."""
    df = make_df(spark, rows, "doc_id long, text string, lang string, source string")
    return df.withColumn("n_chars", length("text").cast("long"))


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns whose names could collide with an operator's internal columns."""
    return df.withColumns({name: lit("extra") for name in column_names.split()})
