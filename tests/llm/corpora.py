"""Small synthetic corpora for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = """key row doc version start more marks hit carried fingerprint component_id n_words
score guess ids tie words template at width features item_id repeat_no odd.name""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "a",
    "12345 !!!",
    "  Two  spaces,\ttabs\n\n\nand lines \r\n",
    "no\xa0break\u2003 em \u3000 wide\x85 next\x1c sep",
    "Ünïcödé ÀÉÎ ß İstanbul 日本語のテキスト русский 🙂👩\u200d👩\u200d👧 \x00 \ufffd",
    "it's we'll I'M <|endoftext|> <s> </s> <unk> <0x41> ▁marked ▁▁",
    " " * 70 + "indented" + " " * 33,
    "x" * 3000,
    "same " * 400,
]


def generate_prose(
    seed: int, num_words: int, letters: str = "abcdefghilmnoprstu"
) -> str:
    """Generate reproducible text made of random words."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def documents(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a ``doc_id, text`` DataFrame with extra columns to expose name collisions."""
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(
        num_partitions
    )
    return docs.select("*", *[lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """Return rows for the edge-case texts, plus a very long text, a duplicate and a null ID."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_prose(-1, 30_000)], first_id))
    return [*rows, rows[6], (None, generate_prose(-2, 70))]


def in_order(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def assert_columns_preserved(result: DataFrame, docs: DataFrame) -> list[tuple]:
    """Assert that a filter preserved the extra columns and return its sorted ``doc_id, text``."""
    rows = result.collect()
    assert result.dtypes == docs.dtypes
    assert all(
        list(row[-len(CONFLICTING_COLUMNS) :]) == CONFLICTING_COLUMNS for row in rows
    )
    return in_order(row[:2] for row in rows)
