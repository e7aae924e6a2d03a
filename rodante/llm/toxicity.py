"""A toxicity classifier: a bidirectional GRU with attention, run over all overlapping windows of a text.

A word's input is the sum of its own embedding and those of its character n-grams, so unseen
inflections and misspellings of a known insult are still detected. A text's score is its maximum
window score. Labels are document-level, so training follows the same rule: it scores all windows
of the sample, trains on each document's highest-scoring window, and repeats.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.random import Generator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from rodante.llm import gru
from rodante.llm.arrays import (
    HashIndex,
    flatten_bytes,
    ngram_hashes,
    ngram_starts,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
)
from rodante.llm.labelled import sigmoid, draw_training_sample
from rodante.llm.tasks import make_batch_udf, iter_slices, whole_text
from rodante.llm.words import Words, hash_strings

WINDOW_WORDS = 64
STRIDE_WORDS = 48
_NGRAM_BYTES = range(3, 8)
_EMBEDDING_SIZE = 16
_HIDDEN_SIZE = 16
_DISCRIMINATIVE_FEATURES = 4096
_COMMON_WORDS = 256
# Feature selection thresholds: log-likelihood ratio against chance, and log ratio of toxic to clean frequency.
_MIN_EVIDENCE = 12.0
_MIN_TOXIC_ASSOCIATION = 2.0
_LEARNING_RATE = 0.01
# A lower embedding learning rate and input noise keep the network from overfitting.
_EMBEDDING_LR_SCALE = 0.1
_INPUT_NOISE = 0.1
_LABEL_NOISE = 0.05
_MAX_WINDOWS_PER_PASS = 256
_BATCH_WINDOWS = 24


@dataclass(frozen=True)
class _Windows:
    """Texts dictionary-encoded as indices into `spellings` and split into windows, at least one per text."""

    spellings: pa.Array
    words: np.ndarray
    first_word: np.ndarray
    first_window: np.ndarray
    starts: np.ndarray
    text_ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Windows":
        word_arrays = [pa.array([], pa.large_binary())]
        word_counts = [np.empty(0, int)]
        for words in (Words.normalized(texts[chunk]) for chunk in iter_slices(texts)):
            word_arrays.append(words.spellings)
            word_counts.append(words.counts)
        encoded = pa.concat_arrays(word_arrays).dictionary_encode()
        offsets = sizes_to_offsets(np.concatenate(word_counts))
        n_windows = 1 + np.maximum(
            -((WINDOW_WORDS - np.diff(offsets)) // STRIDE_WORDS), 0
        )
        text_ids = segment_ids(n_windows)
        starts = offsets[text_ids] + STRIDE_WORDS * concat_ranges(0, n_windows)
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            offsets,
            sizes_to_offsets(n_windows),
            starts,
            offsets[text_ids + 1],
        )

    def grid(
        self, windows: np.ndarray | slice, lengths: np.ndarray | int = WINDOW_WORDS
    ) -> tuple[np.ndarray, ...]:
        """Return the word ids of the given windows and a (step, window) mask of the non-padding positions."""
        positions = self.starts[windows] + np.arange(WINDOW_WORDS)[:, None]
        mask = positions < np.minimum(
            self.text_ends[windows], self.starts[windows] + lengths
        )
        return self.words[positions[mask]], mask

    def logits(self, network: gru.Parameters, vectors: np.ndarray) -> np.ndarray:
        """Compute the logit of every window, given a vector for each distinct word."""
        logits = np.empty(len(self.starts))
        for start in range(0, len(logits), _MAX_WINDOWS_PER_PASS):
            batch = slice(start, start + _MAX_WINDOWS_PER_PASS)
            word_ids, mask = self.grid(batch)
            logits[batch] = gru.forward(
                network, _to_padded_batch(vectors.take(word_ids, axis=0), mask), mask
            ).logits
        return logits


def _to_padded_batch(vectors: np.ndarray, mask: np.ndarray) -> np.ndarray:
    padded = np.zeros((*mask.shape, vectors.shape[1]), np.float32)
    padded[mask] = vectors
    return padded.mT


def _extract_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of word ids and feature hashes: whole words first, then their n-grams."""
    space = pa.scalar(b" ", pa.large_binary())
    empty = pa.scalar(b"", pa.large_binary())
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(space, words, space, empty)
    )
    word_ids = [np.arange(len(words))]
    hashes = [hash_strings(words)]
    for size in _NGRAM_BYTES:
        starts, counts = ngram_starts(offsets, size)
        word_ids.append(segment_ids(counts))
        hashes.append(ngram_hashes(data, size)[starts])
    return np.concatenate(word_ids), np.concatenate(hashes)


def _sum_rows_by_group(
    rows: np.ndarray, groups: np.ndarray, group_count: int
) -> np.ndarray:
    return np.stack(
        [np.bincount(groups, column, group_count) for column in rows.T], axis=1
    ).astype(np.float32)


class _EmbeddingInputs:
    """A mapping from each word to the embedding table rows of its features."""

    def __init__(self, vocabulary: HashIndex, words: pa.Array):
        word_id_chunks = [np.empty(0, int)]
        row_chunks = [np.empty(0, int)]
        for chunk in iter_slices(words):
            word_ids, hashes = _extract_features(words[chunk])
            feature_indices, rows = vocabulary.matches(hashes)
            word_id_chunks.append(chunk.start + word_ids[feature_indices])
            row_chunks.append(rows)
        word_ids = np.concatenate(word_id_chunks)
        self._rows = np.concatenate(row_chunks)[np.argsort(word_ids, kind="stable")]
        self._counts = np.bincount(word_ids, minlength=len(words))
        self._offsets = sizes_to_offsets(self._counts)

    def _parts(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (
            segment_ids(self._counts[word_ids]),
            self._rows[concat_ranges(self._offsets[word_ids], self._counts[word_ids])],
        )

    def vectors(
        self, embeddings: np.ndarray, word_ids: np.ndarray | None = None
    ) -> np.ndarray:
        word_ids = np.arange(len(self._counts)) if word_ids is None else word_ids
        segments, rows = self._parts(word_ids)
        return np.tanh(_sum_rows_by_group(embeddings[rows], segments, len(word_ids)))

    def gradient(
        self, embeddings: np.ndarray, word_ids: np.ndarray, sum_grads: np.ndarray
    ) -> np.ndarray:
        segments, rows = self._parts(word_ids)
        return _sum_rows_by_group(sum_grads[segments], rows, len(embeddings))


def _deduplicate_by_minhash(sample: _Windows, labels: np.ndarray) -> np.ndarray:
    """Return the indices of texts with words, one per label and MinHash, so duplicates don't inflate feature counts."""
    shingles = ngram_hashes(sample.words.astype(np.uint64), 4)
    representatives = {}
    for text_id in np.flatnonzero(np.diff(sample.first_word)):
        start, end = sample.first_word[text_id : text_id + 2]
        signature = (
            shingles[start : end - 3].min()
            if end - start > 3
            else sample.words[start:end].tobytes()
        )
        representatives.setdefault((labels[text_id], signature), text_id)
    return np.array(list(representatives.values()), int)


def _select_vocabulary(
    sample: _Windows, clean: np.ndarray, toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes and log ratios for the most significant toxic features and the most frequent words (log ratio 0)."""
    doc_freqs = np.zeros((2, len(sample.spellings)))
    for label, text_ids in enumerate((clean, toxic)):
        for text_id in text_ids:
            doc_freqs[
                label,
                sample.words[
                    sample.first_word[text_id] : sample.first_word[text_id + 1]
                ],
            ] += 1

    toxic_words = sample.spellings.filter(doc_freqs[1] > 0)
    keys = np.unique(
        np.concatenate(
            [
                np.unique(_extract_features(toxic_words[chunk])[1])
                for chunk in iter_slices(toxic_words)
            ]
        )
    )
    index = HashIndex(keys)
    counts = np.zeros((2, len(keys)))
    for chunk in iter_slices(sample.spellings):
        word_ids, hashes = _extract_features(sample.spellings[chunk])
        feature_indices, key_indices = index.matches(hashes)
        for label in range(2):
            counts[label] += np.bincount(
                key_indices,
                doc_freqs[label, chunk][word_ids[feature_indices]],
                len(keys),
            )

    priors = doc_freqs.sum(axis=1, keepdims=True) / doc_freqs.sum()
    log_ratios = np.log((counts[1] / priors[1] + 1) / (counts[0] / priors[0] + 1))
    evidence = (
        counts * np.log(np.maximum(counts, 1) / (priors * counts.sum(axis=0)))
    ).sum(axis=0)
    selected = np.flatnonzero(
        (evidence >= _MIN_EVIDENCE) & (log_ratios >= _MIN_TOXIC_ASSOCIATION)
    )
    selected = selected[
        np.argsort(-evidence[selected], kind="stable")[:_DISCRIMINATIVE_FEATURES]
    ]
    most_frequent = np.argsort(-doc_freqs.sum(axis=0), kind="stable")[:_COMMON_WORDS]
    common_hashes = np.setdiff1d(
        hash_strings(sample.spellings.take(most_frequent)), keys[selected]
    )
    return np.append(keys[selected], common_hashes), np.append(
        log_ratios[selected], np.zeros(len(common_hashes))
    )


def _loss_gradients(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Compute the gradient of the mean log loss under label noise, which down-weights likely mislabelled examples."""
    errors = sigmoid(logits) - targets
    target_probs = 1 - np.abs(errors)
    return errors * target_probs / (target_probs + _LABEL_NOISE) / len(targets)


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: HashIndex
    embeddings: np.ndarray
    network: gru.Parameters

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        rows_per_label: int = 3000,
        bytes_per_label: int = 8 << 20,
    ) -> "ToxicityModel":
        """Train on one `draw_training_sample` result per label, within the row and byte limits. Label 1 is toxic."""
        clean, toxic = (
            draw_training_sample(
                docs,
                labels.where(col("label") == label),
                rows_per_label,
                bytes_per_label,
            )
            for label in (0, 1)
        )
        table = (
            clean.union(toxic)
            .toArrow()
            .sort_by([("doc_id", "ascending"), ("label", "ascending")])
        )
        return cls.train(table["text"].combine_chunks(), table["label"].to_numpy())

    @classmethod
    def train(
        cls, texts: pa.Array, labels: np.ndarray, epochs: int = 4, steps: int = 60
    ) -> "ToxicityModel":
        """Train in memory. With no toxic examples, always predict clean; with only toxic ones, always predict toxic."""
        rng = np.random.default_rng(0)
        sample = _Windows.of(texts)
        network = gru.initial_parameters(_EMBEDDING_SIZE, _HIDDEN_SIZE, rng)
        deduplicated = _deduplicate_by_minhash(sample, labels)
        clean = deduplicated[labels[deduplicated] == 0]
        toxic = deduplicated[labels[deduplicated] == 1]
        if not (len(clean) and len(toxic)):
            network["output"][:], network["output_bias"][:] = 0, 3 if len(toxic) else -3
            return cls(
                HashIndex(np.empty(0, np.uint64)),
                np.empty((0, _EMBEDDING_SIZE), np.float32),
                network,
            )

        keys, log_ratios = _select_vocabulary(sample, clean, toxic)
        # Initialize the embeddings from the log ratios so that a few dozen toxic examples are enough.
        embeddings = (
            0.01 * rng.standard_normal((len(keys), _EMBEDDING_SIZE))
            + 0.03 * log_ratios[:, None]
        )
        model = cls(HashIndex(keys), embeddings.astype(np.float32), network)
        model._descend(sample, clean, toxic, epochs, steps, rng)
        return model

    def _descend(
        self,
        sample: _Windows,
        clean: np.ndarray,
        toxic: np.ndarray,
        epochs: int,
        steps: int,
        rng: Generator,
    ) -> None:
        inputs = _EmbeddingInputs(self.vocabulary, sample.spellings)
        window_counts = np.diff(sample.first_window)
        network_optimizer = gru.Adam(self.network)
        embedding_optimizer = gru.Adam({"embeddings": self.embeddings})
        # A batch has toxic, clean and truncated clean windows. The last keep short texts from being scored as toxic.
        targets = np.repeat(np.float32([1, 0, 0]), _BATCH_WINDOWS)
        lengths = np.append(
            [WINDOW_WORDS] * 2 * _BATCH_WINDOWS,
            np.geomspace(1, WINDOW_WORDS, _BATCH_WINDOWS),
        )
        for epoch in range(epochs):
            # An untrained network cannot rank windows, so the first epoch picks them at random.
            logits = rng.random(len(sample.starts))
            if epoch:
                logits = sample.logits(self.network, inputs.vectors(self.embeddings))
            top_windows = np.lexsort((-logits, segment_ids(window_counts)))[
                sample.first_window[:-1]
            ]
            pools = (
                top_windows[toxic],
                top_windows[clean],
                concat_ranges(sample.first_window[clean], window_counts[clean]),
            )
            for _ in range(steps):
                windows = np.concatenate(
                    [rng.choice(pool, _BATCH_WINDOWS) for pool in pools]
                )
                word_ids, mask = sample.grid(windows, lengths)
                vectors = inputs.vectors(self.embeddings, word_ids)
                noisy_vectors = vectors + _INPUT_NOISE * rng.standard_normal(
                    vectors.shape, np.float32
                )
                trace = gru.forward(
                    self.network,
                    _to_padded_batch(noisy_vectors, mask),
                    mask,
                    for_training=True,
                )
                network_grads, input_grads = gru.backward(
                    self.network, trace, _loss_gradients(trace.logits, targets)
                )
                embedding_grads = inputs.gradient(
                    self.embeddings, word_ids, input_grads.mT[mask] * (1 - vectors**2)
                )
                learning_rate = _LEARNING_RATE * (1 - epoch / epochs)
                network_optimizer.step(network_grads, learning_rate)
                embedding_optimizer.step(
                    {"embeddings": embedding_grads}, _EMBEDDING_LR_SCALE * learning_rate
                )

    def scores(self, texts: pa.Array) -> pa.Array:
        windows = _Windows.of(texts)
        logits = windows.logits(
            self.network,
            _EmbeddingInputs(self.vocabulary, windows.spellings).vectors(
                self.embeddings
            ),
        )
        max_logits = np.maximum.reduceat(logits, windows.first_window[:-1])
        return pa.array(
            np.where(np.diff(windows.first_word) > 0, sigmoid(max_logits), 0.0)
        )

    def score(self, spark: SparkSession, column: str = "text") -> Column:
        """Score each full text from 0 to 1; 0.5 or more is toxic. Null texts and texts without words score 0.

        A score depends only on its own text, so it is unaffected by null rows, duplicates or other columns.
        """
        return make_batch_udf(spark, self.scores, pa.float64())(whole_text(column))
