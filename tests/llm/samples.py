"""Small synthetic corpora and helpers for checking operator output."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string"

# Synthetic edge cases: empty, blank, irregularly spaced, repetitive, multi-byte and very long texts.
ODD_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r ",
    "one",
    "  two   words ",
    "▁marker▁▁ inside ▁",
    "nul\x00byte ﻿ no break line separator \x1c\x85",
    "é ́ İSTANBUL ΟΔΟΣ <s> </s> <|endoftext|> it's ###",
    "日本語のテキスト" * 40,
    "😀 🙂\r\n" * 30,
    "a" * 700,
    "la " * 300,
    "x" * 3000 + " " + " ".join(f"w{number}" for number in range(9000)),
]


def split_words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def random_text(rng: random.Random, n_words: int) -> str:
    syllables = "an ba ce di én fo gu ha ji ko lü me ña or pi qua re si tu ve".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_texts_with_duplicates(seed: int, count: int = 60) -> dict[int, str]:
    """Generate texts with exact duplicates, near duplicates and shared passages, keyed by unordered IDs."""
    rng = random.Random(seed)
    passages = [random_text(rng, n_words) for n_words in (8, 15, 19, 20, 21, 30, 60)]
    texts = []
    for _ in range(count):
        draw = rng.random()
        if texts and draw < 0.15:
            texts.append(rng.choice(texts))
        elif texts and draw < 0.4:
            words = rng.choice(texts).split(" ")
            for _ in range(3):
                words[rng.randrange(len(words))] = random_text(rng, 1)
            texts.append(" ".join(words))
        else:
            parts = [
                rng.choice([random_text(rng, rng.randint(1, 40)), rng.choice(passages)])
                for _ in range(4)
            ]
            texts.append(rng.choice([" ", "\n", "  "]).join(parts))
    return dict(zip(rng.sample(range(-50, 10**12), count), texts))


def make_texts_with_edge_cases(seed: int = 1) -> dict[int, str | None]:
    """Generate texts with duplicates, plus two copies of each edge case in ``ODD_TEXTS``."""
    return make_texts_with_duplicates(seed) | dict(enumerate(ODD_TEXTS * 2, start=-100))


def load_texts(data_dir: str) -> dict[int, str | None]:
    table = pq.read_table(
        Path(data_dir, "documents.parquet"), columns=["doc_id", "text"]
    )
    return dict(zip(*table.to_pydict().values()))


def create_docs_df(spark: SparkSession, texts: dict[int, str | None]) -> DataFrame:
    return spark.createDataFrame(list(texts.items()), SCHEMA).repartition(3)


def collect_by_doc_id(df: DataFrame) -> dict[int, dict]:
    rows = df.toArrow().to_pylist()
    assert len({row["doc_id"] for row in rows}) == len(rows)
    return {row["doc_id"]: row for row in rows}


def plan_uses_python(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))
