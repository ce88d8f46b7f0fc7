"""Helpers for building small test corpora. All text is generated from random syllables."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindrift.operators.frames import create_literal_df

_SYLLABLES = "ka lo mi ren tus vé bor zi ña pel dro üs the an ing or".split()

# Column names the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    "version",
    "start",
    "end",
    "spans",
    "group",
    "node",
    "count",
    "digest",
    "route",
    "bytes",
    "part",
    "shard",
    "source_key",
    "doc_key",
    "document",
    "row",
    "own",
    "found",
    "quality",
    "a.b",
)


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with `n_edits` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = random_text(rng, 1)
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_literal_df(spark, list(rows), "doc_id long, text string")


def make_embeddings_df(
    spark: SparkSession, rows: Iterable[Sequence], element_type: str = "double"
) -> DataFrame:
    return create_literal_df(
        spark, list(rows), f"vec_id long, embedding array<{element_type}>"
    )


def with_clashing_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*",
        *(F.lit("mine").alias(name) for name in (*CLASHING_COLUMNS, *extra_columns)),
    )


def assert_clashing_columns_kept(df: DataFrame) -> None:
    values = df.select(*(f"`{name}`" for name in CLASHING_COLUMNS)).collect()
    assert set(map(tuple, values)) == {("mine",) * len(CLASHING_COLUMNS)}


def compute_components_and_degrees(
    ids: Iterable[int], links: Sequence[tuple]
) -> dict[int, tuple[int, int]]:
    """Map each node ID to (smallest ID in its connected component, node degree)."""
    components = {node: {node} for node in ids}
    for a, b in links:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    degrees = Counter(node for link in links for node in link)
    return {
        node: (min(component), degrees[node]) for node, component in components.items()
    }
