"""Small synthetic corpora for tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCS_SCHEMA = "doc_id long, text string"
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "score ids size row row_key node words slot trains spans matches kept count".split()
)


def generate_words(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    """Generate random words; short ones repeat, as they do in natural language."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(1, 8))) for _ in range(num_words)
    ]


def text(seed: int, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    return " ".join(generate_words(seed, num_words, alphabet))


EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c "),
    (903, "12 345 … !!!"),
    (904, "İstanbul ΟΔΟΣ Straße é 日本語のテキスト 🙂\x00\xa0end"),
    (905, text(905, 60_000)),
    (906, "x" * 100_000),
    (907, "a row that comes twice"),
    (907, "a row that comes twice"),
    (None, "a row without any id"),
    (-(2**63), "the smallest id"),
]


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = DOCS_SCHEMA
) -> DataFrame:
    """Build a DataFrame of up to three partitions, with extra columns to expose name collisions."""
    conflicting_columns = {
        name: lit(f"own {name}") for name in CONFLICTING_COLUMN_NAMES
    }
    return make_df(spark, rows, schema).withColumns(conflicting_columns).coalesce(3)
