"""Language identification using kernel ridge regression on character n-grams.

The kernel counts the n-grams, up to a maximum length, that two texts share, normalised so that a
text's self-similarity is 1. A one-vs-rest regression is fitted for each language on the kernel
values against a few hundred landmark texts (the Nystrom method). Because the kernel is an inner
product, the landmarks and their coefficients reduce to one weight matrix, so scoring a batch of
texts takes a single matrix multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farewatch.llm.texts import map_texts
from farewatch.session import materialize

UNDETERMINED = "und"
ROWS_PER_LANGUAGE = 2_000
LANDMARKS = 512
RIDGE_PENALTY = 0.05
_TEXT_BATCH_SIZE = 64
_NUM_TRAINING_TASKS = 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NgramHasher:
    """Hashes character n-grams of length 1 to ``longest`` into ``2 ** bits`` binary features.

    Text is lowercased, and non-letter characters are treated as spaces.
    """

    longest: int = 4
    bits: int = 15

    def presence(self, texts: list[str]) -> np.ndarray:
        """Return one boolean feature vector per text, all false if the text has no letters."""
        features = np.zeros((len(texts), 1 << self.bits), bool)
        for vector, text in zip(features, texts, strict=True):
            code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
            is_letter = np.strings.isalpha(code_points.view("<U1"))
            if is_letter.any():
                code_points = np.where(is_letter, code_points, np.uint32(ord(" ")))
                hashes = np.ones_like(code_points)
                for offset in range(min(self.longest, len(code_points))):
                    hashes = (
                        hashes[: len(code_points) - offset] + code_points[offset:]
                    ) * _HASH_MULTIPLIER
                    vector[hashes >> (32 - self.bits)] = True
        return features


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier with one weight per n-gram feature and language."""

    spectrum: NgramHasher
    languages: list[str]
    weights: np.ndarray

    def predict(self, text: Column) -> Column:
        """Return a struct of the top-scoring ``lang`` and its ``score``, clipped to [0, 1].

        The result is ``und`` with a score of 0 if the text is null or has no letters, or if the
        model has no languages. Ties resolve to the first language in code point order. Texts of
        many megabytes contain most n-grams of every language, so they score lower. No shuffle is
        required, and empty input produces empty output.
        """
        return map_texts(
            lambda: self._predictions, "struct<lang: string, score: double>", text
        )

    def _predictions(self, texts: list[str]) -> list[tuple[str, float]]:
        predictions = []
        for start in range(0, len(texts), _TEXT_BATCH_SIZE):
            features = self.spectrum.presence(texts[start : start + _TEXT_BATCH_SIZE])
            ngram_counts = np.count_nonzero(features, axis=1)
            for raw_scores, ngram_count in zip(
                features.astype(float) @ self.weights, ngram_counts, strict=True
            ):
                if ngram_count and self.languages:
                    score = round(
                        float(np.clip(raw_scores.max() / np.sqrt(ngram_count), 0, 1)), 9
                    )
                    predictions.append((self.languages[raw_scores.argmax()], score))
                else:
                    predictions.append((UNDETERMINED, 0.0))
        return predictions


def train_language_model(
    examples_df: DataFrame,
    hasher: NgramHasher = NgramHasher(),
    rows_per_language: int = ROWS_PER_LANGUAGE,
    num_landmarks: int = LANDMARKS,
    ridge_penalty: float = RIDGE_PENALTY,
) -> LanguageModel:
    """Train a model on up to ``rows_per_language`` distinct ``text`` values per ``lang``.

    Rows are sampled by text hash, ignoring those with a null language or no letters. Landmarks are
    split evenly across languages, with at least one each. The normal equations are accumulated per
    partition, so only the partial sums and the landmark features are collected to the driver.
    """
    sample_df, languages = _sample_examples(examples_df, hasher, rows_per_language)
    if not languages:
        return LanguageModel(hasher, [], np.zeros((1 << hasher.bits, 0)))
    landmarks_df = sample_df.orderBy("rank", "lang").limit(
        max(num_landmarks, len(languages))
    )
    landmarks = [row.flags for row in landmarks_df.select("flags").collect()]

    def accumulate_normal_equations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        basis = _l2_normalize_rows(landmarks)
        sums = np.zeros((len(landmarks), len(landmarks) + len(languages)))
        for batch in batches:
            for start in range(0, len(batch), _TEXT_BATCH_SIZE):
                rows = batch.slice(start, _TEXT_BATCH_SIZE).to_pydict()
                kernel = (_l2_normalize_rows(rows["flags"]) @ basis.T).astype(float)
                one_hot_labels = np.array(rows["lang"], object)[:, None] == np.array(
                    languages, object
                )
                sums += kernel.T @ np.hstack([kernel, one_hot_labels])
        yield pa.record_batch([pa.array([sums.tobytes()])], ["sums"])

    training_df = sample_df.repartition(_NUM_TRAINING_TASKS).select("lang", "flags")
    partial_sums = training_df.mapInArrow(
        accumulate_normal_equations, "sums binary"
    ).collect()
    sums = sum(np.frombuffer(row.sums) for row in partial_sums).reshape(
        len(landmarks), -1
    )
    basis = _l2_normalize_rows(landmarks)
    regularized_gram = sums[:, : len(landmarks)] + ridge_penalty * (basis @ basis.T)
    coefficients = np.linalg.lstsq(
        regularized_gram, sums[:, len(landmarks) :], rcond=1e-10
    )[0]
    weights = basis.T @ coefficients.astype(np.float32)
    return LanguageModel(hasher, languages, weights.astype(float))


def _sample_examples(
    examples_df: DataFrame, hasher: NgramHasher, rows_per_language: int
) -> tuple[DataFrame, list[str]]:
    """Return the materialised sample (``lang``, ``rank``, packed ``flags``) and its languages."""
    valid_df = examples_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    ).select(F.col("lang").cast("string"), "text", F.xxhash64("text").alias("lot"))
    distinct_counts_df = valid_df.groupBy("lang").agg(
        F.approx_count_distinct("lot").alias("texts")
    )
    sizes_df = materialize(distinct_counts_df, "language-sizes")
    # Pre-filter during the scan, oversampling slightly, to avoid shuffling all of a language's rows.
    is_candidate = (
        F.pmod("lot", F.col("texts")) < rows_per_language + rows_per_language // 4 + 16
    )
    candidates_df = valid_df.join(sizes_df, "lang").filter(is_candidate)

    def pack_features(texts: list[str]) -> list[bytes]:
        return [np.packbits(hasher.presence([text])).tobytes() for text in texts]

    packed_features = map_texts(lambda: pack_features, "binary", F.col("text"))
    ranked_df = (
        candidates_df.dropDuplicates(["lang", "lot"])
        .select("lang", "lot", packed_features.alias("flags"))
        .withColumn(
            "rank", F.row_number().over(Window.partitionBy("lang").orderBy("lot"))
        )
    )
    sample_df = materialize(
        ranked_df.filter(F.col("rank") <= rows_per_language).drop("lot"),
        "language-sample",
    )
    return sample_df, sorted(row.lang for row in sizes_df.collect())


def _l2_normalize_rows(packed_features: list[bytes]) -> np.ndarray:
    """Unpack and L2-normalise feature vectors so that their inner products equal the kernel."""
    bits = np.unpackbits(np.frombuffer(b"".join(packed_features), np.uint8))
    features = bits.reshape(len(packed_features), -1).astype(np.float32)
    features /= np.sqrt(np.maximum(1, features.sum(axis=1, keepdims=True)))
    return features
