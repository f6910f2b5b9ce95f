"""Small documents, made up for these tests, with the odd rows every operator must take."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, shard string, fingerprint string, epoch string"
SYLLABLES = ["ka", "lo", "mi", "ren", "tos", "ul", "ve", "san", "dor", "pi", "qua", "ner"]


def sentence(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 3))) for _ in range(words))


def rows() -> list[tuple]:
    base = sentence(1, 80)
    changed = base.split()
    changed[40] = "changed"
    shared = "A line that several of the documents share"
    texts = [
        base, base, " ".join(changed), base.upper(), None, "", " \t\n ", "one", "one two three",
        f"{shared}\n{sentence(2, 30)}\nshort", f"{sentence(3, 30)}\n  {shared.upper()}\t\nshort\n", f"{shared}\n{shared}\n{sentence(4, 25)}",
        "word " * 60, sentence(5, 30_000), "tab\tand space  two \n\n<|endoftext|> it's 12,5 % naïve\r\n😀 end ",
        *(sentence(100 + i, 30 + i) for i in range(25)),
    ]
    found = [(i, text, [None, "en", "de"][i % 3], [None, "web", "web", "web", "books"][i % 5], 0, "taken", "taken", "taken") for i, text in enumerate(texts)]
    return [*found, found[0], (None, base, None, None, None, None, None, None)]


@pytest.fixture(scope="session")
def docs(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
