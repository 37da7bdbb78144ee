"""Test data for the corpus operators. All words, languages and insults are synthetic."""

from collections.abc import Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ne", "ru", "sa", "ti", "vo", "ber", "dan", "fel", "gor"],
    "bb": ["schu", "pfä", "tzö", "ung", "keit", "ach", "ei", "wür", "zwi", "ßen"],
    "cc": ["жи", "ша", "ро", "ны", "ско", "ли", "вет", "да", "мур", "ю"],
}
# Names that collide with the operators' output or intermediate columns.
CLASHING_COLUMNS = (
    "score",
    "key",
    "label",
    "words",
    "statistics",
    "matches",
    "spans",
    "kept",
    "fingerprint",
    "length",
    "rule",
)
# Names that differ from operator columns only in case, or that Spark would parse as nested struct fields.
EDGE_CASE_COLUMNS = ("Bucket", "ID", "key.id", "text.`of`")


def generate_text(rng: Random, num_words: int, language: str = "aa") -> str:
    """Generate sentences of random synthetic words."""
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    sentences = (
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    )
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def create_documents_df(
    spark: SparkSession, rows: Sequence[tuple[int | None, str | None]]
) -> DataFrame:
    return create_df(spark, rows, "doc_id long, text string").coalesce(3)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty, blank, non-alphabetic and very long texts, null and duplicate IDs, and an exact duplicate."""
    rng = Random(1)
    duplicate_row = (7, generate_text(rng, 60))
    duplicate_id_rows = [
        (8, generate_text(rng, 50)),
        (8, generate_text(rng, 50)),
        (None, generate_text(rng, 50)),
        (None, None),
    ]
    return [
        *enumerate([None, "", " \n\t", "12 + 34", "é", generate_text(rng, 30_000)], 1),
        duplicate_row,
        duplicate_row,
        *duplicate_id_rows,
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(f"own {name}") for name in (*CLASHING_COLUMNS, *EDGE_CASE_COLUMNS)}
    )
