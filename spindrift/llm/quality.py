"""Compression-based text quality classifier using two Zstandard dictionaries.

One dictionary is trained on good text and one on bad text. The difference in compressed size,
normalized by text length, is converted to a probability with Platt scaling.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindrift.llm.common.columns import with_arrow_columns
from spindrift.operators.frames import create_literal_df
from spindrift.storage.scratch import staging

# Compress passages independently; otherwise a long text would act as its own dictionary.
PASSAGE_BYTES = 512
# Short texts carry little signal, so shrink them toward the prior. This length gets half weight.
HALF_WEIGHT_BYTES = 200
COMPRESSION_LEVEL = 6
CALIBRATION_FOLDS = 4


@dataclass(frozen=True)
class Dictionaries:
    """A Zstandard dictionary for each label."""

    good: bytes
    bad: bytes

    @classmethod
    def train(cls, texts: np.ndarray, is_good: np.ndarray, size: int) -> "Dictionaries":
        return cls(
            _train_dictionary(texts[is_good], size),
            _train_dictionary(texts[~is_good], size),
        )

    def savings(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the bytes saved per text by using the good dictionary instead of the bad one."""
        return _compressed_sizes(texts, self.bad) - _compressed_sizes(texts, self.good)


@dataclass(frozen=True)
class QualityModel:
    """Two size-limited dictionaries and calibration parameters for their compression savings."""

    dictionaries: Dictionaries
    base_log_odds: float
    slope: float = 0.0
    intercept: float = 0.0

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        lengths = _byte_lengths(texts)
        features = _build_design_matrix(self.dictionaries.savings(texts), lengths)
        log_odds = self.base_log_odds + (features * [self.slope, self.intercept]).sum(
            axis=1
        )
        return np.where(lengths > 0, _sigmoid(log_odds), 0.0)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    max_sample_bytes: int = 16 * 1024 * 1024,
    dictionary_bytes: int = 512 * 1024,
    seed: int = 42,
) -> QualityModel:
    """Fit on a random sample of the documents (doc_id, text) that have labels (doc_id, quality).

    The sample is collected to the driver and capped by max_examples and max_sample_bytes.
    Calibration is out-of-fold: each example is scored with dictionaries trained without it.

    Labels other than 0 and 1, null ids, and null or empty texts are ignored. Examples are
    deduplicated by doc_id, keeping the lowest label, and then by (text, label), since a large group
    of duplicates would dominate the sample and leak across calibration folds.
    If either class is missing, the model predicts the smoothed fraction of good examples, which is
    0.5 for an empty sample.
    """
    texts, is_good = _collect_training_sample(
        documents, labels, max_examples, max_sample_bytes, seed
    )
    base_log_odds = float(np.log((is_good.sum() + 1) / ((~is_good).sum() + 1)))
    if is_good.all() or not is_good.any():
        return QualityModel(Dictionaries(b"", b""), base_log_odds)

    fold_ids = (
        np.where(is_good, np.cumsum(is_good), np.cumsum(~is_good)) % CALIBRATION_FOLDS
    )
    savings = np.zeros(len(texts))
    for held_out in (fold_ids == fold_id for fold_id in np.unique(fold_ids)):
        fold_dictionaries = Dictionaries.train(
            texts[~held_out], is_good[~held_out], dictionary_bytes
        )
        savings[held_out] = fold_dictionaries.savings(texts[held_out])
    coefs = _fit_platt_scaling(
        _build_design_matrix(savings, _byte_lengths(texts)), is_good, base_log_odds
    )
    return QualityModel(
        Dictionaries.train(texts, is_good, dictionary_bytes), base_log_odds, *coefs
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add a score column: the probability that the full text is good, or 0 if it is null or empty.

    The score depends only on the text, so identical texts get the same score. Duplicate rows are
    preserved. An existing score column is overwritten and all other columns are kept. Empty input
    produces empty output. No shuffle is required.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> list:
        return [
            broadcast_model.value.scores([text or b"" for text in texts.to_pylist()])
        ]

    return with_arrow_columns(
        documents, score_batch, "score double", F.col("text").cast("binary")
    )


def _collect_training_sample(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int,
    max_bytes: int,
    seed: int,
) -> tuple[np.ndarray, np.ndarray]:
    sampled_labels = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .sort(F.xxhash64(F.lit(seed), "doc_id"))
        .limit(max_examples)
    )
    examples = (
        documents.select("doc_id", F.col("text").cast("binary").alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .filter(F.length("text") > 0)
        .groupBy(F.xxhash64(F.lit(seed), "doc_id").alias("draw"), "quality")
        .agg(F.min("text").alias("text"))
        .groupBy("text", "quality")
        .agg(F.min("draw").alias("draw"))
    )
    with staging(examples) as examples:
        selected_keys, remaining_bytes = [], max_bytes
        for sample_key, length in sorted(
            examples.select("draw", F.length("text")).collect()
        ):
            if length <= remaining_bytes:
                selected_keys.append([sample_key])
                remaining_bytes -= length
        selected_keys_df = F.broadcast(
            create_literal_df(documents.sparkSession, selected_keys, "draw long")
        )
        sample = examples.join(selected_keys_df, "draw").toArrow().sort_by("draw")
    return (
        np.array(sample["text"].to_pylist(), object),
        np.asarray(sample["quality"]) == 1,
    )


def _split_passages(text: bytes) -> Iterator[bytes]:
    return (
        text[offset : offset + PASSAGE_BYTES]
        for offset in range(0, len(text), PASSAGE_BYTES)
    )


def _train_dictionary(texts: Sequence[bytes], size: int) -> bytes:
    passages = [passage for text in texts for passage in _split_passages(text)]
    try:
        dictionary = zstandard.train_dictionary(
            size, passages, k=200, d=8, level=COMPRESSION_LEVEL
        )
    except zstandard.ZstdError:
        # Not enough training data, so fall back to the raw text as the dictionary.
        return b"".join(passages)[:size]
    return dictionary.as_bytes()


def _compressed_sizes(texts: Sequence[bytes], dictionary: bytes) -> np.ndarray:
    compress = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_content_size=False,
        write_dict_id=False,
    ).compress
    return np.array(
        [sum(map(len, map(compress, _split_passages(text)))) for text in texts],
        np.int64,
    )


def _byte_lengths(texts: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(len, texts), np.int64, len(texts))


def _build_design_matrix(savings: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return rows of (savings per byte, 1), scaled to down-weight short texts."""
    return np.column_stack([savings, lengths]) / (lengths + HALF_WEIGHT_BYTES)[:, None]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _fit_platt_scaling(
    features: np.ndarray, is_good: np.ndarray, base_log_odds: float
) -> tuple[float, float]:
    """Fit the logistic slope and intercept using Newton's method with step halving.

    Targets are smoothed away from 0 and 1 so the slope stays finite for separable classes.
    """
    num_good = is_good.sum()
    num_bad = (~is_good).sum()
    targets = np.where(is_good, (num_good + 1) / (num_good + 2), 1 / (num_bad + 2))

    def log_loss(coefs: np.ndarray) -> float:
        log_odds = base_log_odds + features @ coefs
        return np.sum(np.logaddexp(0, log_odds) - targets * log_odds)

    coefs = np.zeros(2)
    for _ in range(100):
        probs = _sigmoid(base_log_odds + features @ coefs)
        hessian = (features.T * probs * (1 - probs)) @ features
        step = np.linalg.lstsq(hessian, features.T @ (targets - probs), rcond=1e-12)[0]
        while log_loss(coefs + step) > log_loss(coefs):
            step /= 2
        coefs += step
        if np.abs(step).max() < 1e-9:
            break
    return float(coefs[0]), float(coefs[1])
