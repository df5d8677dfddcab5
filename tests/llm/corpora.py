"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kerbline.llm.support.pretokens import tokenizer_file

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"

_SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "sha", "é", "ßo", "vin", "da", "or", "ñi"]

Document = tuple[int | None, str | None]


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words of one to three syllables. Shorter words repeat more often."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def mutate_words(text: str, seed: int, n_changes: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_changes):
        words[index] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "One  TWO\tthree\r\nÉ é",
    "no\u00a0break\u00a0  wide\u3000 \u2003  spaces\u0085 \n\n x \x1c y\x00z",
    "it's 1,234.5... isn't it? e\u0301 \u0301 ΟΔΟΣ. İ 😀😀 漢字かな",
    "a  <|endoftext|> b<|endoftext|>.<|startoftext|>  <|ENDOFTEXT|>",
    "a" * 3000,
    "ab " * 700,
]

# The edge-case texts, followed by a duplicate row, a duplicate ID, null IDs, and the min and max int64 IDs.
EDGE_CASE_DOCUMENTS: list[Document] = [
    *enumerate(EDGE_CASE_TEXTS, 1000),
    *[(1100, generate_text(1100, 90))] * 2,
    (1101, generate_text(1101, 70)),
    (1101, generate_text(1102, 60)),
    (None, generate_text(1103, 80)),
    (None, None),
    (-(1 << 63), generate_text(1104, 55)),
    ((1 << 63) - 1, generate_text(1105, 55)),
]

# Exceeds the slice, section and frame sizes that tasks process.
VERY_LONG_DOCUMENT: Document = (2000, generate_text(2000, 220_000))


def table(
    spark: SparkSession,
    rows: Iterable[Document],
    extra_columns: Iterable[str] = (),
    parts: int = 3,
) -> DataFrame:
    """Create a partitioned documents DataFrame. Each extra column holds its own name, to test name collisions."""
    docs = spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(parts)
    return docs.withColumns({name: F.lit(name) for name in extra_columns})


def split_into_words(text: str | None, lower: bool = False) -> list[bytes]:
    encoded = (text or "").encode()
    return re.findall(rb"[^\x20\x09-\x0D]+", encoded.lower() if lower else encoded)


@cache
def ids_of(tokenizer_name: str, text: str | None) -> list[int]:
    return library(tokenizer_name).encode(text or "", add_special_tokens=False).ids


@cache
def library(tokenizer_name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(tokenizer_name))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
