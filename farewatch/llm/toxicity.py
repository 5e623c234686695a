"""Toxicity scoring for deobfuscated text.

The classifier first learns *markers*: words and shared stems that are significantly
overrepresented in toxic texts. It then fits a logistic regression on the same labels, using a
text's strongest markers and its marker density as features, so that one harmless word matching a
toxic stem does not flag a long text. Feature weights are non-negative, so an additional marker
never lowers the score.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable
from dataclasses import dataclass

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farewatch.llm.deobfuscation import Decoder, deobfuscate_text, train_char_model
from farewatch.llm.texts import map_texts
from farewatch.session import materialize, materialize_with_metrics

THRESHOLD = 0.7
MAX_LABELLED_ROWS = 20_000
_SHORTEST_STEM, _LONGEST_STEM = 4, 12
# Prior odds: one in this many words is assumed to be a marker.
_WORDS_PER_MARKER = 2_000
_MIN_MARKER_STRENGTH = 0.1
_DENSITY_UNIT_CHARS = 1_000
_RIDGE, _NEWTON_STEPS = 0.1, 50


@dataclass(frozen=True)
class ToxicityModel:
    """A character model (``letters``), marker strengths and logistic regression ``weights``.

    A marker with a trailing space matches a whole word; any other matches a word prefix.
    """

    letters: np.ndarray
    markers: dict[str, float]
    weights: tuple[float, ...]

    def score(self, text: Column) -> Column:
        """Score the full text from 0 to 1, where higher is more likely toxic. Needs no shuffle.

        Null or empty text gets the same score as any text without markers.
        """
        return map_texts(self.scorer, "double", text)

    def scorer(self) -> Callable[[list[str]], list[float]]:
        """Return a function that scores a batch of texts in the current process."""
        decoder = Decoder(self.letters)
        finder = MarkerFinder(self.markers)

        def score_batch(texts: list[str]) -> list[float]:
            features = np.array(
                [finder.features(decoder.restore(text)) for text in texts]
            )
            return _logistic((features * self.weights).sum(axis=1)).tolist()

        return score_batch


class MarkerFinder:
    """Matches markers at the start of words in deobfuscated text."""

    def __init__(self, markers: dict[str, float]):
        self._automaton = ahocorasick.Automaton()
        for term in {marker.rstrip() for marker in markers}:
            stem_strength = markers.get(term, 0.0)
            word_strength = markers.get(f"{term} ", 0.0)
            self._automaton.add_word(
                term, (len(term), stem_strength, max(stem_strength, word_strength))
            )
        self._automaton.make_automaton()

    def features(self, text: str) -> list[float]:
        """Return the intercept term, the top two word strengths and the log marker density."""
        padded, strength_by_word = f" {text} ", {}
        for end_idx, (length, *strengths) in (
            self._automaton.iter(padded) if self._automaton else ()
        ):
            if not padded[boundary_idx := end_idx - length].isalpha():
                strength = strengths[not padded[end_idx + 1].isalpha()]
                strength_by_word[boundary_idx] = max(
                    strength, strength_by_word.get(boundary_idx, 0.0)
                )
        density = _DENSITY_UNIT_CHARS * sum(strength_by_word.values()) / len(padded)
        return [
            1.0,
            *heapq.nlargest(2, [0.0, 0.0, *strength_by_word.values()]),
            math.log1p(density),
        ]


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, labelled_rows: int = MAX_LABELLED_ROWS
) -> ToxicityModel:
    """Train the character model on all ``docs`` and learn markers from the labelled ones.

    ``labels`` has the columns ``doc_id`` and ``toxic`` (0 or 1). Up to ``labelled_rows`` labelled
    documents are sampled by id hash, and any of their words or stems may become a marker. Other
    label values, null ids and unmatched ids are ignored. Duplicate rows count once, and a document
    with conflicting labels is treated as toxic. If either class is missing, as in an empty table,
    the model has no markers and scores every text close to 0.
    """
    char_model = train_char_model(docs)
    sampled_labels = (
        labels.filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("is_toxic"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(labelled_rows)
    )
    examples = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    deobfuscated = deobfuscate_text(F.col("text"), char_model).alias("text")
    sample_key = F.xxhash64("doc_id", "text").alias("lot")
    examples = materialize(
        examples.select(sample_key, "is_toxic", deobfuscated), "toxicity-examples"
    )
    word_counts, metrics = materialize_with_metrics(
        _count_word_contexts(examples),
        "word-uses",
        toxic=F.sum("toxic"),
        clean=F.sum("clean"),
    )
    if not (metrics["toxic"] and metrics["clean"]):
        return ToxicityModel(char_model, {}, (-10.0, 0.0, 0.0, 0.0))
    strength = _marker_strength(
        metrics["toxic"] / (metrics["toxic"] + metrics["clean"])
    ).alias("strength")
    markers_df = (
        _find_marker_candidates(word_counts)
        .select("marker", strength)
        .filter(f"strength >= {_MIN_MARKER_STRENGTH}")
    )
    markers = dict(markers_df.collect())
    return ToxicityModel(
        char_model, markers, _fit_weights(examples, markers, labelled_rows)
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows scoring below ``threshold``, unchanged. Null and empty texts are kept."""
    is_empty = F.coalesce("text", F.lit("")) == ""
    return docs.filter(is_empty | (model.score(F.col("text")) < threshold))


def _count_word_contexts(examples: DataFrame) -> DataFrame:
    """Count each word's distinct preceding words, separately for toxic and clean texts.

    Counting contexts instead of occurrences prevents duplicates of one toxic text from turning
    its ordinary words into markers.
    """
    tokenized = examples.select(
        "is_toxic",
        F.when(F.col("is_toxic"), F.xxhash64("text")).alias("toxic_text"),
        F.regexp_extract_all("text", F.lit(r"\p{L}+"), 0).alias("word"),
    )
    shifted = tokenized.withColumn("previous", F.array_prepend("word", ""))
    bigrams = shifted.select(
        "is_toxic", "toxic_text", F.inline(F.arrays_zip("word", "previous"))
    )
    contexts = bigrams.groupBy("word", "is_toxic", F.hash("previous")).agg(
        F.min("toxic_text").alias("toxic_text")
    )
    return contexts.groupBy("word").agg(
        F.count_if("is_toxic").alias("toxic"),
        F.count_if(~F.col("is_toxic")).alias("clean"),
        F.min("toxic_text").alias("first_text"),
        F.max("toxic_text").alias("last_text"),
    )


def _find_marker_candidates(word_counts: DataFrame) -> DataFrame:
    """Return the words and stems that occur in multiple toxic texts.

    A stem qualifies only if it is followed by more than one distinct character in toxic texts.
    """
    terminated_word = F.concat("word", F.lit(" "))
    stem_lengths = F.filter(
        F.sequence(F.lit(_SHORTEST_STEM), F.lit(_LONGEST_STEM)),
        lambda n: n <= F.length("word"),
    )
    prefixes = word_counts.withColumn(
        "length", F.explode(F.array_append(stem_lengths, F.length(terminated_word)))
    )
    next_char = F.when(
        F.col("toxic") > 0,
        F.ascii(F.substring(terminated_word, F.col("length") + 1, 1)),
    )
    totals = prefixes.groupBy(
        F.left(terminated_word, F.col("length")).alias("marker")
    ).agg(
        F.sum("toxic").alias("toxic"),
        F.sum("clean").alias("clean"),
        (F.min(next_char) != F.max(next_char)).alias("branches"),
        (F.min("first_text") != F.max("last_text")).alias("shared"),
    )
    return totals.filter(
        F.col("shared") & (F.col("branches") | F.col("marker").endswith(" "))
    )


def _marker_strength(base_rate: float) -> Column:
    """Return a candidate's excess toxic rate, weighted by the posterior that it is a marker."""
    toxic, clean = F.col("toxic"), F.col("clean")
    toxic_rate = (toxic + base_rate) / (toxic + clean + 1)
    log_likelihood_ratio = toxic * F.ln(toxic_rate / base_rate) + clean * F.ln(
        (1 - toxic_rate) / (1 - base_rate)
    )
    posterior = 1 / (1 + _WORDS_PER_MARKER * F.exp(-log_likelihood_ratio))
    excess_rate = (toxic_rate - base_rate) / (1 - base_rate)
    return F.when(excess_rate >= 0.5, posterior * excess_rate)


def _fit_weights(
    examples: DataFrame, markers: dict[str, float], max_rows: int
) -> tuple[float, ...]:
    """Fit an L2-regularized logistic regression on four features of up to ``max_rows`` texts.

    Features with a negative weight are dropped one at a time, refitting after each.
    """

    def make_featurizer() -> Callable:
        finder = MarkerFinder(markers)
        return lambda texts: list(map(finder.features, texts))

    features = map_texts(make_featurizer, "array<double>", F.col("text")).alias(
        "features"
    )
    training = (
        examples.select(features, "is_toxic", "lot")
        .distinct()
        .orderBy("lot")
        .limit(max_rows)
    )
    feature_matrix, is_toxic, _ = (
        np.array(column) for column in zip(*training.collect(), strict=True)
    )
    weights = np.zeros(feature_matrix.shape[1])
    active_set = list(range(feature_matrix.shape[1]))
    while (
        coefficients := _fit_logistic_newton(feature_matrix[:, active_set], is_toxic)
    )[1:].min(initial=0) < 0:
        del active_set[1 + coefficients[1:].argmin()]
    weights[active_set] = coefficients
    return tuple(weights.tolist())


def _fit_logistic_newton(features: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = _logistic(features @ weights)
        gradient = features.T @ (is_toxic - probs) - _RIDGE * weights
        hessian = (features.T * probs * (1 - probs)) @ features + _RIDGE * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        weights += step / max(1.0, np.abs(step).max())
    return weights


def _logistic(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
