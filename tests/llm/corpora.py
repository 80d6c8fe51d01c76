"""Small test corpora. All texts, names and numbers are synthetic."""

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
SYLLABLES = {
    "en": "th er on an ing ed tion the wh ly sh ou".split(),
    "de": "sch ein ung keit ber ü ach ver tz ge ä ich".split(),
    "es": "ción ñ os rr ll ado que as í ez ja co".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "12 34 !?",
    "İß\U0001f600 　 a\x00b",
    "a" * 3000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row row_key code size shard score lang_pred offset count x group copies host".split()


def prose(seed: object, num_words: int, lang: str = "en") -> str:
    """Generate random words of two to four syllables, averaging twenty words per line."""
    rng = random.Random(str(seed))
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )
    return "".join(word + rng.choice(" " * 19 + "\n") for word in words).strip()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with collision-prone names, which operators must tolerate and preserve."""
    return df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, "odd.name"], lit("extra"))
    )


def make_documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build a documents DataFrame from tuples of id, text and, optionally, language and source."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return with_conflicting_columns(spark.createDataFrame(table).coalesce(2))


def sort_rows(rows: Sequence[tuple]) -> list[tuple]:
    """Sort tuples in the same order as ``collect_sorted_rows`` (nulls first)."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
