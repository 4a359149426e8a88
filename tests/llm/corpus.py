"""Synthetic texts and DataFrame helpers for the corpus tests."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\x0b\x0c\r",
    "one",
    "  two   words \n",
    "same same same same same",
    "line\nline\n \n \nline\r\nline",
    "naïve 😀 текст 文字 é nbsp \x00\x1c\x85",
    "It's they'll 'tis  'd ''s 12ab ½ ٣",
]

_SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing tion ly wh".split(),
    "de": "en er ch ei sch ung keit ö ü ä ß ver be ge tz".split(),
    "ru": "ст но то на ен ов ни ра во ко ый ая щи".split(),
}
_FUNCTION_WORDS = {
    "en": "the of and to a in is that it for was on".split(),
    "de": "der die und in den von zu das mit sich des auf".split(),
    "ru": "и в не на я что он с как а то по".split(),
}


def prose(seed: int, words: int = 200, lang: str = "en") -> str:
    """Generate sentences of pseudo-words mixed with the language's common function words."""
    rng, parts = random.Random(f"{lang}{seed}"), []
    for i in range(words):
        word = "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(2, 4)))
        if rng.random() < 0.35:
            (word,) = rng.choices(_FUNCTION_WORDS[lang], [1 / n for n in range(1, 13)])
        parts.append(word.capitalize() if i % 12 == 0 else word + "." * (i % 12 == 11))
    return " ".join(parts)


def table(spark, rows, schema: str) -> DataFrame:
    """Create a three-partition DataFrame so Spark runs tasks instead of constant-folding it."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    data = pa.Table.from_pylist(records, to_arrow_schema(struct))
    return spark.createDataFrame(data, struct).repartition(3)


def documents(spark, texts) -> DataFrame:
    """Create a DataFrame of texts, using each text's index as its ``doc_id``."""
    return table(spark, enumerate(texts), "doc_id long, text string")


def in_order(df: DataFrame, column: str, sort_key: str = "doc_id") -> list:
    return df.select(sort_key, column).toArrow().sort_by(sort_key)[column].to_pylist()


def as_tuples(spans: list[dict]) -> list[tuple]:
    return [(span["kind"], span["start"], span["end"]) for span in spans]
