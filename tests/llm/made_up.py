"""Synthetic documents for tests."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row digest winner place kept identity fingerprint component score size rate copies draw "
    "number target ids tree key count Group_Size _share _shares text_hash origin license a.b"
).split()


def prose(seed: int, num_words: int) -> str:
    """Generate sentences of random pseudo-words with occasional line breaks."""
    rng = random.Random(seed)
    syllables = "ka lo mi ter an sul ve dor is pa ne rum".split()
    separators = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 4, 1], k=num_words)
    return "".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) + sep for sep in separators
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    " it's  we'll\n\n 12 345 \n x ",
    "İstanbul ΟΔΟΣ Straße ǅ e\u0301 \u0301 ﬁ",
    "a\u00a0 b \u00a0c \u2003 d\u0085 \x1c e\u200b f \u3000",
    "日本語の文章です。二つ目の文！ 😀👍🏽 \x00 \ufffd",
    "x  <|endoftext|> <|startoftext|>y <|ENDOFTEXT|> <",
    "a" * 3001,
    "xyzzy" * 400 + " " + "!?" * 300,
]

# (doc_id, text, source): all edge-case texts, a long text, duplicate texts, duplicate and null IDs.
EDGE_CASE_ROWS = [
    *((n, text, [None, "a", "b"][n % 3]) for n, text in enumerate(EDGE_CASE_TEXTS)),
    (-7, prose(1, 200_000), "a"),
    (2**62, prose(2, 80), "b"),
    (40, prose(2, 80), "a"),
    (41, prose(3, 50), None),
    (41, prose(3, 50), None),
    (41, prose(4, 60), "b"),
    (None, prose(5, 70), "a"),
    (None, prose(2, 80), "a"),
    (None, None, None),
]


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a three-partition DataFrame of (doc_id, text[, source]) plus conflicting columns."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_cols = (lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMNS)
    return spark.createDataFrame(table).coalesce(3).select("*", *extra_cols)


def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
