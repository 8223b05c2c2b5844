"""Helpers for building small corpus tables. All texts and vectors here are synthetic."""

import random
from collections.abc import Hashable, Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from tillhouse.llm.tables import read_corpus

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "123 ... !!!",
    "a",
    "É İ ß ǅ",
    "😀\x00  ",
    "漢字 だけ",
    "x\x1cy\x85z",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "found",
    "score",
    "predicted",
    "node",
    "tokens",
    "epoch",
    "domain",
    "group",
    "slot",
    "a.b",
)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` rows with optional ``lang`` and ``source`` values."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    return (
        spark.createDataFrame(padded_rows, DOCUMENTS_SCHEMA)
        .withColumn("n_chars", length("text").cast("long"))
        .coalesce(2)
    )


def embeddings(
    spark: SparkSession, rows: Iterable[Sequence], element_type: str = "double"
) -> DataFrame:
    records = [
        (vec_id, vector.tolist() if hasattr(vector, "tolist") else vector)
        for vec_id, vector in rows
    ]
    return spark.createDataFrame(
        records, f"vec_id long, embedding array<{element_type}>"
    ).coalesce(2)


def load_vectors(spark: SparkSession, data_dir: str) -> np.ndarray:
    return np.array(
        [
            row.embedding
            for row in read_corpus(spark, data_dir, "embeddings")
            .sort("vec_id")
            .collect()
        ]
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def generate_text(
    rng: random.Random,
    num_words: int,
    syllables: Sequence[str] = ("ka", "lo", "mi", "ren", "sut", "vo"),
) -> str:
    """Generate sentences of random pseudowords."""
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(word + rng.choice([""] * 12 + [",", ".", ".\n"]) for word in words)


def reference_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using depth-first search."""
    adjacency = {node: [] for node in nodes}
    for a, b in edges:
        adjacency[a].append(b)
        adjacency[b].append(a)
    component_ids = {}
    for start in sorted(adjacency):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += adjacency[node]
    return component_ids


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
