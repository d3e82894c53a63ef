"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from caredesk.session import create_local_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "size",
    "row",
    "key",
    "range",
    "count",
    "copies",
    "row_hash",
    "record",
    "a",
    "slot",
)


def make_docs_df(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Build a `(doc_id, text, ...)` DataFrame with extra columns to expose name collisions."""
    docs = create_local_df(spark, rows, f"doc_id bigint, text string {extra_schema}")
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def mutate_words(
    rng: random.Random, words: Sequence[str], num_changes: int
) -> list[str]:
    mutated = list(words)
    for index in rng.sample(range(len(words)), num_changes):
        mutated[index] = f"x{rng.randrange(10**9)}"
    return mutated


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Nulls, blanks, odd white space, a very long text and word, and repeated rows and ids."""
    long_text = " ".join(random_words(random.Random(99), 150_000))
    return [
        (-9, None),
        (-8, ""),
        (-7, " \t\r\n\x0b\x0c"),
        (-6, "Ünï cödé 😀 \x00 \x1c  zero"),
        (-5, long_text),
        (-4, "y" * 300_000),
        (-3, "told twice over"),
        (-3, "told twice over"),
        (-2, "one id"),
        (-2, "one id with a second and much longer text"),
        (None, "a text without an id"),
        (2**62, "the largest id"),
    ]


def texts_by_id(rows: Iterable[Sequence]) -> dict[int, str]:
    """Map each non-null ID to its text that sorts last, also its longest in `edge_case_rows`."""
    id_text_pairs = sorted((row[0], row[1] or "") for row in rows if row[0] is not None)
    return dict(id_text_pairs)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_native_plan(df: DataFrame) -> None:
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_executed_plan(df)
    )
