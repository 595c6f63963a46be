"""Synthetic documents and reference implementations for the corpus operators."""

import random
import re
from collections.abc import Iterable
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tastemap.llm.tokens import get_tokenizer_path

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "Two  words",
    "naïve 東京 🙂 a b \x00 c",
    "y" * 5000,
]


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        3
    )


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, "doc_id long, text string", rows)


def random_words(num_words: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("bdfgklmnaeiou", k=rng.randint(2, 9)))
        for _ in range(num_words)
    ]


def random_text(num_words: int, seed: int) -> str:
    """Generate `num_words` random words, grouped into sentences of eight."""
    words = random_words(num_words, seed)
    return " ".join(
        f"{' '.join(words[start : start + 8]).capitalize()}."
        for start in range(0, num_words, 8)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def connected_component_ids(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in node_ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def token_ids(tokenizer_name: str, text: str | None) -> list[int]:
    return [
        *_tokenizer(tokenizer_name).encode(text or "", add_special_tokens=False).ids,
        2,
    ]


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))
