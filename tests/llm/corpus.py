"""Small test corpora. All words, addresses and numbers in them are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rodante.operators.sizing import create_local_dataframe

SYLLABLES = "ba be bo da di du ka ké ko la li lu ma mi mö na ne ñu pa po ra re ri sa so ta te tu va vi".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t\x0b\r",
    "one",
    "Two WORDS",
    "ÉCOLE École école İstanbul ΣΟΦΟΣ",
    "é ́x",
    "\x00 \x1c \x85",
    "a b   c \n d　",
    "日本語のテキスト。 句読点、",
    "👩‍👩‍👧 🎉🎉",
    "it's we'RE 'd ''ll  '",
    "12,345.67 ½ ٣",
    "x<|endoftext|>y <|startoftext|> <|endoftext|> \n",
    "a" * 301,
    "trailing  \n\n",
    "  leading",
    "﻿�",
]

# Names that the operators use for output or intermediate columns.
CLASHING_NAMES = (
    "score",
    "label",
    "fingerprint",
    "group",
    "digest",
    "row",
    "copies",
    "mask",
    "shard",
    "block",
    "seed",
    "position",
    "start",
    "end",
    "item_id",
    "spans",
    "token_ids",
    "n_tokens",
    "license",
    "rank",
    "query_id",
    "buckets",
    "_label",
)


def prose(chance: random.Random, words: int) -> str:
    return " ".join(
        "".join(chance.choices(SYLLABLES, k=chance.randint(1, 3))) for _ in range(words)
    )


def mutate_text(chance: random.Random, text: str, interval: int) -> str:
    """Return the text with one in every `interval` words replaced, dropped or followed by a new word."""
    words = text.split()
    for index in range(interval // 2, len(words), interval):
        words[index] = chance.choice(["changed", "", f"{words[index]} added"])
    return " ".join(filter(None, words))


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return with_clashing_columns(
        create_local_dataframe(spark, list(rows), "doc_id long, text string")
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in CLASHING_NAMES if name not in df.columns}
    )


def make_edge_case_rows(
    long_text_words: int = 30_000,
) -> list[tuple[int | None, str | None]]:
    """Return the edge-case texts plus a very long text, a duplicate row, a duplicate ID and rows with null IDs."""
    long_text = prose(random.Random(0), long_text_words)
    duplicates = [(901, "twice"), (901, "twice"), (901, "same id")]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (900, long_text),
        *duplicates,
        (None, "no id"),
        (None, None),
    ]
