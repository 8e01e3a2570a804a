"""Helpers for generating synthetic text and small test DataFrames."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwright.sources.schemas import small_frame

SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiou"]
FILLERS = ["the", "of", "and", "to", "in", "is"]

# Names that the operators use for intermediate columns.
INTERNAL_COLUMN_NAMES = "key row hash node bytes chunk lines cuts tokens words first count content best block ids".split()


def words(seed: object, count: int) -> list[str]:
    rng = random.Random(str(seed))
    return [
        (
            rng.choice(FILLERS)
            if i % 4 == 1
            else "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        )
        for i in range(count)
    ]


def make_sentence(seed: object, num_words: int = 12) -> str:
    return " ".join(words(seed, num_words)).capitalize() + "."


def make_lines(seed: object, count: int) -> list[str]:
    return [make_sentence((seed, i)) for i in range(count)]


def prose(seed: object, sentences: int = 10) -> str:
    return " ".join(make_lines(seed, sentences))


def make_documents(
    spark: SparkSession, rows: Iterable[Sequence], id_column: str = "doc_id"
) -> DataFrame:
    """Create a DataFrame of IDs and texts, plus columns that collide with the operators' internal column names."""
    return with_clashing_columns(
        small_frame(spark, rows, {id_column: "bigint", "text": "string"})
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(name) for name in [*INTERNAL_COLUMN_NAMES, "odd.name"]}
    )


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, but fail each task's first attempt after it has emitted all of its rows."""

    def fail_after_last_batch(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return df.mapInArrow(fail_after_last_batch, df.schema)


def uses_python_execution(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Arrow|Pandas", df._jdf.queryExecution().executedPlan().toString()
        )
    )
