"""Temperature sampling: fill a token budget from multiple sources using smoothed weights.

A source's weight is its fraction of all tokens, raised to an exponent and normalized. An exponent
of 1 preserves the corpus distribution, and 0 weights all sources equally.

Each source is hash-partitioned into blocks, which are read in a new permutation every epoch until
the source's quota is exhausted. Permutations are defined by hash order, so only the last epoch's
cutoff has to be computed. Documents are then filtered against it, which avoids sorting the texts.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spindrift.operators.joins import join_lookup
from spindrift.storage.scratch import Workspace

SAMPLE_COLUMNS = ("n_tokens", "weight", "epoch", "block", "position")

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_BISECTION_ITERATIONS = 60
# The cutoff search starts with 2**10 hash-range sections to keep window partitions small.
_SECTION_BITS = 10


@dataclass(frozen=True)
class Mixture:
    """The result of mix_sources.

    sources has one row per source: source, source_tokens, weight, repetition and quota.
    documents has one row per sample: the document's columns, then n_tokens, the source's weight,
    epoch, block and position. Sorting by position keeps blocks contiguous and distributes each
    source evenly across the output.
    """

    exponent: float
    entropy: float
    sources: DataFrame
    documents: DataFrame


@dataclass(frozen=True)
class SourceSizeHistogram:
    """The number of sources for each distinct token count.

    A corpus of n tokens has fewer than sqrt(2n) distinct sizes, regardless of the source count.
    """

    tokens: np.ndarray
    sources: np.ndarray

    def total(self, exponent: float = 1.0) -> float:
        return float(self.sources @ self.tokens**exponent)

    def entropy(self, exponent: float) -> float:
        """Return the entropy of the weights, normalized by that of a uniform distribution."""
        if len(self.tokens) < 2:
            return 1.0
        weights = self.tokens**exponent / self.total(exponent)
        return float(
            -self.sources @ (weights * np.log(weights)) / np.log(self.sources.sum())
        )

    def repetition(self, exponent: float, budget: float) -> float:
        """Return the highest repetition factor, which is that of the smallest source."""
        return float(
            budget * self.tokens.min() ** (exponent - 1) / self.total(exponent)
        )

    def exponent(
        self, budget: float, target_entropy: float, max_repetition: float | None
    ) -> float:
        """Find the largest exponent meeting target_entropy; raise it if max_repetition requires."""
        entropy_exponent = _bisect(
            lambda value: self.entropy(value) >= target_entropy, 0.0, 1.0
        )
        if max_repetition is None or not len(self.tokens):
            return entropy_exponent
        if budget > max_repetition * self.total():
            raise ValueError(
                f"the budget needs more than {max_repetition} times the whole corpus"
            )
        return _bisect(
            lambda value: self.repetition(value, budget) <= max_repetition,
            1.0,
            entropy_exponent,
        )


def _bisect(
    predicate: Callable[[float], bool], feasible: float, target: float
) -> float:
    """Binary search for the value closest to target that satisfies a monotonic predicate."""
    if predicate(target):
        return target
    for _ in range(_BISECTION_ITERATIONS):
        midpoint = (feasible + target) / 2
        feasible, target = (
            (midpoint, target) if predicate(midpoint) else (feasible, midpoint)
        )
    return feasible


def mix_sources(
    documents: DataFrame,
    target_entropy: float = 1.0,
    max_repetition: float | None = 4.0,
    token_budget: int | None = None,
    token_count: Column | None = None,
    block_tokens: int = 65_536,
    seed: int = 42,
) -> Mixture:
    """Sample documents (doc_id, source, text) so per-source token counts follow smoothed weights.

    Weights are smoothed until their normalized entropy reaches target_entropy, subject to no source
    being read more than max_repetition times. token_budget defaults to the corpus size. Documents
    are never split, so each source falls short of its quota by less than one document and never
    exceeds it. token_count is an expression for the number of tokens in a document and defaults to
    the word count.

    A null source is treated as its own source. Documents without tokens, such as null and empty
    texts, are never sampled. A null doc_id is allowed. Duplicate rows are counted individually and
    sampled together. Existing columns named in SAMPLE_COLUMNS are overwritten; all others are
    preserved. Empty input produces an empty result. Sampling is deterministic for a given seed,
    regardless of partitioning.
    """
    if not 0 <= target_entropy <= 1 or block_tokens < 1 or (token_budget or 0) < 0:
        raise ValueError(
            "target_entropy is 0 to 1, and block_tokens and token_budget are positive"
        )
    token_count = (
        F.regexp_count("text", F.lit(_WORD_PATTERN))
        if token_count is None
        else token_count
    )
    keyed_docs = documents.select(
        F.struct("*").dropFields(*SAMPLE_COLUMNS).alias("document"),
        F.to_json(F.array("source")).alias("source_key"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("doc_key"),
        F.explode(F.array(token_count.cast("long"))).alias("n_tokens"),
    ).filter("n_tokens > 0")

    with Workspace(documents.sparkSession) as workspace:
        doc_sizes = workspace.stage(
            keyed_docs.select("document.source", "source_key", "doc_key", "n_tokens")
        )
        source_totals = workspace.stage(
            doc_sizes.groupBy("source", "source_key").agg(
                F.sum("n_tokens").alias("source_tokens")
            )
        )
        size_counts = (
            source_totals.groupBy("source_tokens")
            .count()
            .toArrow()
            .sort_by("source_tokens")
        )
        histogram = SourceSizeHistogram(
            *(np.asarray(column, float) for column in size_counts.columns)
        )
        budget = histogram.total() if token_budget is None else float(token_budget)
        exponent = histogram.exponent(budget, target_entropy, max_repetition)
        quotas = _with_quotas(
            source_totals, exponent, histogram.total(exponent), budget, block_tokens
        )
        plan = workspace.result(
            quotas.join(
                _find_quota_cutoffs(doc_sizes.drop("source"), quotas), "source_key"
            )
        )

    sources = plan.select("source", "source_tokens", "weight", "repetition", "quota")
    return Mixture(
        exponent, histogram.entropy(exponent), sources, _draws(keyed_docs, plan)
    )


def _with_quotas(
    source_totals: DataFrame,
    exponent: float,
    normalizer: float,
    budget: float,
    block_tokens: int,
) -> DataFrame:
    source_tokens = F.col("source_tokens")
    return (
        source_totals.withColumn("weight", F.pow(source_tokens, exponent) / normalizer)
        .withColumn(
            "repetition", budget * F.pow(source_tokens, exponent - 1) / normalizer
        )
        .withColumn("quota", F.floor(F.col("repetition") * source_tokens))
        .withColumn("last_epoch", F.expr("quota div source_tokens"))
        .withColumn("blocks", F.ceil(source_tokens / block_tokens))
    )


def _block_id() -> Column:
    return F.pmod("doc_key", "blocks")


def _epoch_sort_key(epoch_col: str) -> Column:
    """Return a document's sort key within an epoch: [section, block hash, document hash]."""
    block_key = F.xxhash64("source_key", epoch_col, _block_id())
    section = F.shiftright(block_key, 64 - _SECTION_BITS)
    return F.array(section, block_key, F.xxhash64(epoch_col, "doc_key"))


def _find_quota_cutoffs(doc_sizes: DataFrame, quotas: DataFrame) -> DataFrame:
    """Return, per source, the sort key of the first document in the last epoch to exceed the quota.

    The cutoff is refined in three passes: by section, then by block, then by document.
    """
    layout = quotas.select("source_key", "blocks", "last_epoch")
    with_sort_keys = join_lookup(
        doc_sizes, layout, ["source_key"], "doc_key"
    ).withColumn("turn", _epoch_sort_key("last_epoch"))
    cutoffs = quotas.selectExpr(
        "source_key",
        "cast(array() AS array<long>) AS stop",
        "quota % source_tokens AS room",
    )
    cumulative_tokens = F.sum("n_tokens").over(
        Window.partitionBy("source_key").orderBy("stop")
    )
    for prefix_length in range(3):
        cutoffs = (
            join_lookup(with_sort_keys, cutoffs, ["source_key"], "doc_key")
            .filter(F.slice("turn", 1, prefix_length) == F.col("stop"))
            .groupBy(
                "source_key",
                "room",
                F.slice("turn", 1, prefix_length + 1).alias("stop"),
            )
            .agg(F.sum("n_tokens").alias("n_tokens"))
            .withColumn("room", F.col("room") - cumulative_tokens + F.col("n_tokens"))
            .filter("room >= 0 AND room < n_tokens")
            .drop("n_tokens")
        )
    return cutoffs.drop("room")


def _draws(keyed_docs: DataFrame, plan: DataFrame) -> DataFrame:
    epoch_fraction = _epoch_sort_key("epoch")[1] / 2.0**64 + 0.5
    return (
        join_lookup(keyed_docs, plan, ["source_key"], "doc_key")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), "last_epoch")))
        .filter(
            (F.col("epoch") < F.col("last_epoch"))
            | (_epoch_sort_key("epoch") < F.col("stop"))
        )
        .withColumn("block", _block_id())
        .withColumn("position", (F.col("epoch") + epoch_fraction) / F.col("repetition"))
        .select("document.*", *SAMPLE_COLUMNS)
    )
