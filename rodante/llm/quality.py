"""A text quality classifier: a support vector machine with naive Bayes features (NBSVM).

Based on Wang and Manning, "Baselines and bigrams" (ACL 2012). Each n-gram indicator is scaled by its
log-count ratio between the classes, and a linear hinge-loss model is fitted to the result by dual
coordinate descent (Hsieh et al., ICML 2008).

Low-quality text differs in structure as well as vocabulary, so n-grams are extracted from three
sequences: words, word shapes (`Aa`, `A!!`, `0.0`), and the distance to each word's previous
occurrence. Additional indicators flag very short texts and low lexical diversity. Each of these four
feature blocks is L2-normalized so that the word features of a long text do not dominate the others.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from rodante.llm.arrays import (
    binary_array,
    flatten_bytes,
    ngram_hashes,
    ngram_starts,
    list_array,
    sizes_to_offsets,
    segment_ids,
    run_offsets,
)
from rodante.llm.labelled import sigmoid, draw_training_sample
from rodante.llm.tasks import make_batch_udf, whole_text
from rodante.llm.words import Words, hash_strings

# A feature id is its block (text statistics, words, shapes or repeat distances) followed by a hash.
_BLOCKS, _HASH_BITS = 4, 20
_FEATURE_BITS = 2 + _HASH_BITS
_FEATURES = 1 << _FEATURE_BITS
_MAX_REPEAT_DISTANCE = 8
_MAX_EPOCHS = 40
_LENGTH_THRESHOLDS = 2 ** np.arange(0.5, 7, 0.5)
_DIVERSITY_THRESHOLDS = 2 ** -np.arange(1.5, 6, 0.5)
# A text on the SVM margin scores 0.05 or 0.95.
_MARGIN_LOG_ODDS = 3.0

_SHAPE_OF_BYTE = np.arange(256, dtype=np.uint8)
_SHAPE_OF_BYTE[ord("A") : ord("Z") + 1] = ord("A")
_SHAPE_OF_BYTE[ord("a") : ord("z") + 1] = _SHAPE_OF_BYTE[0x80:] = ord("a")
_SHAPE_OF_BYTE[ord("0") : ord("9") + 1] = ord("0")


def _hash_word_shapes(words: Words) -> np.ndarray:
    vocabulary, word_ids = words.distinct
    data, offsets = flatten_bytes(vocabulary)
    char_classes = _SHAPE_OF_BYTE[data]
    keep_mask = ~np.isin(char_classes, list(b"Aa0"))
    keep_mask[run_offsets(char_classes)[:-1]] = keep_mask[offsets[:-1]] = True
    shapes = binary_array(
        char_classes[keep_mask], sizes_to_offsets(keep_mask)[offsets]
    ).dictionary_encode()
    return hash_strings(shapes.dictionary)[shapes.indices.to_numpy()[word_ids]]


def _repeat_distances(text_word_keys: np.ndarray) -> np.ndarray:
    """Return the distance to each word's previous occurrence, or 0 if none is within `_MAX_REPEAT_DISTANCE` words."""
    distances = np.zeros(len(text_word_keys), np.uint64)
    for distance in range(_MAX_REPEAT_DISTANCE, 0, -1):
        distances[distance:][
            text_word_keys[distance:] == text_word_keys[:-distance]
        ] = distance
    return distances


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_offsets(values)[:-1]]


def indicators(texts: pa.Array) -> pa.Array:
    """Return the ids of the hashed features present in each text, in ascending order."""
    words = Words.between_spaces(texts)
    text_word_keys = segment_ids(words.counts) << 32 | words.distinct[1]
    ngram_keys = []
    sequences = (
        (words.hashes, (1, 2)),
        (_hash_word_shapes(words), (1, 2, 3)),
        (_repeat_distances(text_word_keys), (6,)),
    )
    for block, (sequence, ngram_sizes) in enumerate(sequences, start=1):
        for size in ngram_sizes:
            starts, counts = ngram_starts(words.first, size)
            hashes = ngram_hashes(sequence, size)[starts].view(np.int64) & (
                (1 << _HASH_BITS) - 1
            )
            ngram_keys.append(
                segment_ids(counts) << _FEATURE_BITS | block << _HASH_BITS | hashes
            )

    lengths = words.counts[:, None]
    distinct_counts = np.bincount(
        _sorted_distinct(text_word_keys) >> 32, minlength=len(texts)
    )[:, None]
    text_ids, feature_ids = np.nonzero(
        np.hstack(
            [
                lengths < _LENGTH_THRESHOLDS,
                distinct_counts < _DIVERSITY_THRESHOLDS * lengths,
            ]
        )
    )
    text_feature_keys = _sorted_distinct(
        np.concatenate([*ngram_keys, text_ids << _FEATURE_BITS | feature_ids])
    )
    offsets = np.searchsorted(
        text_feature_keys, np.arange(len(texts) + 1) << _FEATURE_BITS
    )
    return list_array((text_feature_keys & (_FEATURES - 1)).astype(np.int32), offsets)


def log_count_ratios(
    rows: list[np.ndarray], labels: np.ndarray, min_documents: int
) -> np.ndarray:
    """Return the smoothed log ratio of each feature's relative frequency in class 1 to class 0. Rare features get 0."""
    counts = np.zeros((2, _FEATURES), np.int32)
    for features, label in zip(rows, labels):
        counts[label, features] += 1
    is_frequent = counts.sum(axis=0) >= min_documents
    smoothed = counts[:, is_frequent] + 1.0
    frequencies = smoothed / smoothed.sum(axis=1, keepdims=True)
    ratios = np.zeros(_FEATURES, np.float32)
    ratios[is_frequent] = np.log(frequencies[1] / frequencies[0])
    return ratios


def scale_features(
    features: np.ndarray, ratios: np.ndarray, text_ids: np.ndarray | int = 0
) -> np.ndarray:
    """Return feature values for one or more texts: their log-count ratios, L2-normalized per text and block."""
    values = ratios[features]
    block_ids = text_ids * _BLOCKS + (features >> _HASH_BITS)
    norms = np.sqrt(np.bincount(block_ids, values**2))
    return (values / np.where(norms > 0, norms, 1)[block_ids]).astype(np.float32)


def fit_linear_svm(
    rows: list[tuple[np.ndarray, np.ndarray]],
    signs: np.ndarray,
    num_features: int,
    cost: float,
    tolerance: float = 0.05,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimize `|w|^2 / 2 + cost * hinge loss` on sparse rows of feature ids and values.

    Each step solves the dual exactly for one row's multiplier. The bias is the weight of a constant feature of 1.
    """
    weights = np.zeros(num_features)
    bias = 0.0
    multipliers = np.zeros(len(rows))
    hessian_diagonal = [float(values @ values) + 1 for _, values in rows]
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_gradient = 0.0
        for row in rng.permutation(len(rows)):
            (features, values), sign, old_multiplier = (
                rows[row],
                signs[row],
                multipliers[row],
            )
            gradient = sign * (weights[features] @ values + bias) - 1
            multipliers[row] = min(
                max(old_multiplier - gradient / hessian_diagonal[row], 0), cost
            )
            if step := (multipliers[row] - old_multiplier) * sign:
                weights[features] += step * values
                bias += step
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient < tolerance:
            break
    return weights, float(bias)


@dataclass(frozen=True)
class QualityModel:
    """A fitted NBSVM model, with a log-count ratio and a weight for every feature."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = 12_000,
        max_bytes: int = 48 << 20,
        cost: float = 4.0,
        min_documents: int = 3,
    ) -> "QualityModel":
        """Train on at most `max_rows` documents and `max_bytes` from `draw_training_sample`; label 1 is high quality.

        With no labelled documents, every text scores 0.5. With only one class, every text is assigned that class.
        """
        features_udf = make_batch_udf(
            docs.sparkSession, indicators, pa.list_(pa.int32())
        )
        sample = draw_training_sample(docs, labels, max_rows, max_bytes)
        table = sample.select(
            "doc_id", "label", features_udf(col("text")).alias("features")
        ).toArrow()
        order = np.argsort(table["doc_id"].to_numpy())
        rows = [table["features"][row].values.to_numpy() for row in order]
        classes = table["label"].to_numpy()[order]

        ratios = log_count_ratios(rows, classes, min_documents) * (
            len(set(classes)) == 2
        )
        examples = [
            (active_ids, scale_features(active_ids, ratios))
            for active_ids in (ids[ratios[ids] != 0] for ids in rows)
        ]
        weights, bias = fit_linear_svm(examples, 2.0 * classes - 1, _FEATURES, cost)
        return cls(ratios, weights.astype(np.float32), bias)

    def scores(self, texts: pa.Array) -> pa.Array:
        feature_lists = indicators(texts)
        text_ids = segment_ids(np.diff(feature_lists.offsets))
        features = feature_lists.values.to_numpy()
        margins = np.bincount(
            text_ids,
            scale_features(features, self.ratios, text_ids) * self.weights[features],
            len(texts),
        )
        return pa.array(sigmoid(_MARGIN_LOG_ODDS * (margins + self.bias)))

    def score(self, spark: SparkSession, column: str = "text") -> Column:
        """Score each full text from 0 to 1, where 0.5 or more is high quality. A null text is treated as empty.

        The score depends only on the text, so it is unaffected by nulls, duplicate rows and other columns.
        """
        return make_batch_udf(spark, self.scores, pa.float64())(whole_text(column))
