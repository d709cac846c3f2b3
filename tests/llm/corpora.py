"""Small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lapsewatch.llm.words import WORD_PATTERN
from lapsewatch.sources.literals import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  WORDS\n",
    "\tÉté ÉTÉ été Привет 🙂 日本語",
    "no\xa0break here \x1c \x85 nor\x00here at all",
    "echo " * 400,
    "x" * 30_000,
]


def words_of(text: str | None, lower: bool = False) -> list[str]:
    text = text or ""
    return re.findall(WORD_PATTERN, text.encode().lower().decode() if lower else text)


def generate_text(seed: int, n_words: int, vocabulary: int = 2000) -> str:
    """Generate text from short synthetic words with a Zipf-like frequency distribution."""
    syllables = [
        "ba",
        "ke",
        "li",
        "mo",
        "nu",
        "ra",
        "se",
        "ti",
        "vo",
        "an",
        "er",
        "ol",
        "is",
    ]
    rng = random.Random(seed)
    word_ids = (int(vocabulary ** rng.random()) for _ in range(n_words))
    return " ".join(
        "".join(syllables[n // 13**i % 13] for i in range(len(str(n))))
        for n in word_ids
    )


def mutate_text(text: str, seed: int, n_changes: int) -> str:
    words, rng = text.split(" "), random.Random(seed)
    for _ in range(n_changes):
        words[rng.randrange(len(words))] = f"changed{rng.randrange(10**6)}"
    return " ".join(words)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a three-partition DataFrame of documents with sequential IDs starting at 0."""
    return table(spark, [(doc_id, text, "site") for doc_id, text in enumerate(texts)])


def table(
    spark: SparkSession, rows: Sequence[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    return create_local_df(spark, rows, schema).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in names})


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, propagating labels until convergence."""
    labels, edges = {node: node for node in nodes}, list(edges)
    while any(labels[left] != labels[right] for left, right in edges):
        for left, right in edges:
            labels[left] = labels[right] = min(labels[left], labels[right])
    return labels
