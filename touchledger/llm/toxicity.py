"""Toxicity scoring using a bidirectional GRU with attention pooling over word and character inputs.

Each word's embedding is concatenated with the summed embeddings of its character 4-grams and prefixes, so unseen
spellings of a known stem are recognised. All overlapping windows of a text are scored, and the evidence from the top
four is summed into its log odds. One clearly toxic passage anywhere in the text is therefore enough to flag it, while
an ambiguous word has to recur. Labels are per document, so training backpropagates through those top windows.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.frames import create_local_df
from touchledger.llm import gru
from touchledger.llm.batches import (
    chunk_by_size,
    map_texts,
    sizes_to_offsets,
    sliding_windows,
    concat_ranges,
    window_values,
)
from touchledger.llm.corpus import binary_labels, text_or_empty, unique_column_name
from touchledger.llm.training import Adam, Weights, sigmoid
from touchledger.llm.words import Words, hash_ngrams
from touchledger.scratch import materialize

WINDOW_WORDS = 32
STRIDE_WORDS = 24
MAX_VOCABULARY = 1 << 17

_GRAM_CHARACTERS = 4
_STEM_CHARACTERS = 8
_EMBEDDING = 8
_UNITS = 8
_MIN_DOCUMENTS = 3
_WORST_WINDOWS = 4
_LOG_ODDS_WITHOUT_EVIDENCE = -6
_SKETCH_SIZE = 16
_WINDOWS_AT_ONCE = 1024
_CHARACTERS_AT_ONCE = 1 << 19
_DOCUMENTS_PER_CLASS = 12
_RATE = 0.03
_EMBEDDING_RATE = 0.3
_INPUT_NOISE = 0.1
# Fraction of toxic examples trained on their top window only, so that a single clear insult is enough to flag a text.
_LONE_WINDOW_SHARE = 0.04
# Added to a clean example's score to form its sampling weight, so that easy negatives are still sampled.
_LEAST_WEIGHT = 0.02


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts encoded as token ids, with the hash and character n-grams of each distinct word."""

    numbers: np.ndarray
    offsets: np.ndarray
    words: np.ndarray
    grams: np.ndarray
    gram_offsets: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> TokenizedTexts:
        words = Words.of(texts)
        token_ids, unique_hashes = pd.factorize(words.hashes)
        word_indices = np.empty(len(unique_hashes), np.int64)
        word_indices[token_ids] = np.arange(len(token_ids))
        lengths = words.lengths[word_indices]
        # Zero-pad each word to mark its boundaries and to ensure that short words yield at least one n-gram.
        ngram_counts = np.maximum(lengths + 3 - _GRAM_CHARACTERS, 1)
        padded_offsets = sizes_to_offsets(ngram_counts + _GRAM_CHARACTERS - 1)
        padded_chars = np.zeros(padded_offsets[-1], np.uint64)
        padded_chars[concat_ranges(padded_offsets[:-1] + 1, lengths)] = words.points[
            concat_ranges(words.starts[word_indices], lengths)
        ]
        ngrams = hash_ngrams(padded_chars, _GRAM_CHARACTERS)[
            concat_ranges(padded_offsets[:-1], ngram_counts)
        ]
        return cls(
            token_ids,
            words.offsets,
            unique_hashes,
            *_add_prefix_ngrams(ngrams, ngram_counts),
        )


def _add_prefix_ngrams(
    ngrams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Append hashes of longer prefixes to each word's 4-grams, and return the features and per-word offsets.

    Every 4-gram of a stem may be common in benign words even when the full stem is not.
    """
    starts = sizes_to_offsets(counts)[:-1]
    prefix_counts = np.clip(counts - 2, 0, _STEM_CHARACTERS - _GRAM_CHARACTERS + 1)
    offsets = sizes_to_offsets(counts + prefix_counts)
    cumulative_sums = np.cumsum(ngrams)
    base_sums = np.repeat(cumulative_sums[starts] - ngrams[starts], prefix_counts)
    features = np.empty(offsets[-1], np.uint64)
    features[concat_ranges(offsets[:-1], counts)] = ngrams
    features[concat_ranges(offsets[:-1] + counts, prefix_counts)] = (
        cumulative_sums[concat_ranges(starts + 1, prefix_counts)] - base_sums
    )
    return features, offsets


class Windows(NamedTuple):
    """Sliding windows over words. Adjacent windows both use their overlap as context, and each attends to half of it.

    The attended ranges, ``cores``, cover every word exactly once, so words in an overlap are not double-counted.
    """

    owners: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    cores: np.ndarray

    @classmethod
    def over(cls, offsets: np.ndarray) -> Windows:
        doc_indices, starts, lengths = sliding_windows(
            offsets, WINDOW_WORDS, STRIDE_WORDS
        )
        overlaps = (starts + lengths)[:-1] - starts[1:]
        attention_ranges = np.stack([np.zeros_like(lengths), lengths])
        attention_ranges[0, 1:] += overlaps // 2
        attention_ranges[1, :-1] -= overlaps - overlaps // 2
        return cls(doc_indices, starts, lengths, attention_ranges)

    def take(self, indices: np.ndarray | slice) -> Windows:
        return Windows(*(values[..., indices] for values in self))

    def rows(self, tokens: TokenizedTexts) -> np.ndarray:
        """Return token ids indexed by position and window, with -1 for padding."""
        token_ids = window_values(
            tokens.numbers, self.starts, self.lengths, WINDOW_WORDS
        )
        return np.where(np.arange(WINDOW_WORDS)[:, None] < self.lengths, token_ids, -1)


@dataclass(frozen=True)
class Embedding:
    """An embedding table keyed by feature hash. Out-of-vocabulary hashes map to the last row, which stays zero."""

    known: pd.Index
    vectors: np.ndarray

    @classmethod
    def initial(
        cls, hashes: list[np.ndarray], labels: np.ndarray, rng: np.random.Generator
    ) -> Embedding:
        """Initialise vectors for the hashes with the highest document frequency, given each document's unique hashes.

        The first component starts as the hash's toxicity evidence score. Without this initialisation, a network
        trained on few examples would overfit to their benign words before finding the rare toxic ones.
        """
        feature_ids, unique_hashes = pd.factorize(np.concatenate(hashes))
        doc_freq = np.bincount(feature_ids)
        vocab_ids = np.argsort(-doc_freq, kind="stable")[
            : min(MAX_VOCABULARY, np.count_nonzero(doc_freq >= _MIN_DOCUMENTS))
        ]
        vectors = np.zeros((len(vocab_ids) + 1, _EMBEDDING), np.float32)
        vectors[:-1] = rng.normal(0, 0.01, (len(vocab_ids), _EMBEDDING))
        doc_indices = np.repeat(
            np.arange(len(hashes), dtype=np.int32),
            [len(doc_hashes) for doc_hashes in hashes],
        )
        is_toxic = (labels == 1)[doc_indices]
        vectors[:-1, 0] = _compute_evidence_scores(
            doc_freq, feature_ids[is_toxic], doc_indices[is_toxic], len(vocab_ids)
        )[vocab_ids]
        return cls(pd.Index(unique_hashes[vocab_ids]), vectors)

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        return self.vectors.take(self.known.get_indexer(hashes), axis=0)

    def descend(self, hashes: np.ndarray, steps: np.ndarray) -> None:
        rows = self.known.get_indexer(hashes)
        np.subtract.at(self.vectors, rows[rows >= 0], steps[rows >= 0])


def _compute_evidence_scores(
    doc_freq: np.ndarray,
    feature_ids: np.ndarray,
    doc_indices: np.ndarray,
    vocab_size: int,
) -> np.ndarray:
    """Score each feature's toxicity from 0 to 2, given document frequencies and (feature, toxic document) pairs."""
    toxic_doc_freq = np.bincount(feature_ids, minlength=len(doc_freq))
    toxic_rate = np.clip(toxic_doc_freq / doc_freq, 1e-6, 1 - 1e-6)
    base_rate = (len(feature_ids) + 1) / (doc_freq.sum() + 2)
    llr = doc_freq * (
        toxic_rate * np.log(toxic_rate / base_rate)
        + (1 - toxic_rate) * np.log((1 - toxic_rate) / (1 - base_rate))
    )
    llr[toxic_rate < base_rate] = 0
    max_llr_per_doc = np.ones(doc_indices.max(initial=0) + 1)
    np.maximum.at(max_llr_per_doc, doc_indices, llr[feature_ids])
    relative_llr = np.bincount(
        feature_ids, llr[feature_ids] / max_llr_per_doc[doc_indices], len(doc_freq)
    ) / np.maximum(toxic_doc_freq, 1)
    # Among n features, chance alone yields a log-likelihood ratio (LLR) of nearly log n. Use a much higher threshold
    # for a feature whose documents are better explained by another feature.
    threshold = np.log(vocab_size + 1) - 2 + 6 * (1 - relative_llr)
    return (
        2
        * sigmoid(llr - threshold)
        * (np.maximum(toxic_rate - base_rate, 0) / (1 - base_rate)) ** 4
    )


@dataclass(frozen=True)
class ToxicityModel:
    embedding: Embedding
    network: Weights
    prior_log_odds: float = _LOG_ODDS_WITHOUT_EVIDENCE

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add a column with the probability that each document is toxic, without a shuffle.

        Only ``text`` is read, and all rows are preserved. Null texts and texts without words score 0.
        """
        return docs.withColumn(
            output_col, map_texts(docs, self.probabilities, "double")
        )

    def reject(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score below the threshold, preserving all input columns."""
        score_col = unique_column_name(docs, "score")
        return (
            self.score(docs, score_col)
            .where(F.col(score_col) < threshold)
            .drop(score_col)
        )

    def probabilities(self, texts: list[str]) -> np.ndarray:
        tokens = TokenizedTexts.of(texts)
        logits, _ = self._worst_windows(tokens, self._vectors(tokens))
        return sigmoid(self._log_odds(logits.astype(np.float64))) * (
            np.diff(tokens.offsets) > 0
        )

    def learn(
        self,
        texts: list[str],
        labels: np.ndarray,
        optimiser: Adam,
        lr_scale: float,
        rng: np.random.Generator,
    ) -> None:
        """Take one gradient step on the batch's cross-entropy loss, adding input noise to reduce overfitting."""
        tokens = TokenizedTexts.of(texts)
        vectors = self._vectors(tokens)
        vectors[:-1] += _INPUT_NOISE * rng.standard_normal(
            vectors[:-1].shape, np.float32
        )
        logits, top_windows = self._worst_windows(tokens, vectors)
        logits[1:, (rng.random(len(texts)) < _LONE_WINDOW_SHARE) & (labels == 1)] = (
            -np.inf
        )
        d_logits = (
            (sigmoid(self._log_odds(logits)) - labels) * sigmoid(logits) / len(texts)
        )
        padded_ids = top_windows.rows(tokens)
        d_network, d_inputs = gru.compute_gradients(
            self.network, vectors[padded_ids], top_windows.cores, d_logits.ravel()
        )
        optimiser.step(d_network, lr_scale * _RATE)
        token_ids = padded_ids[padded_ids >= 0]
        steps = lr_scale * _EMBEDDING_RATE * d_inputs[padded_ids >= 0]
        self.embedding.descend(tokens.words[token_ids], steps[:, :_EMBEDDING])
        ngram_counts = np.diff(tokens.gram_offsets)[token_ids]
        ngrams = tokens.grams[
            concat_ranges(tokens.gram_offsets[token_ids], ngram_counts)
        ]
        self.embedding.descend(
            ngrams, np.repeat(steps[:, _EMBEDDING:], ngram_counts, axis=0)
        )

    def _vectors(self, tokens: TokenizedTexts) -> np.ndarray:
        """Return the input vector for each distinct word, followed by a zero row for padding."""
        vectors = np.zeros((len(tokens.words) + 1, 2 * _EMBEDDING), np.float32)
        vectors[:-1, :_EMBEDDING] = self.embedding.lookup(tokens.words)
        vectors[:-1, _EMBEDDING:] = np.add.reduceat(
            self.embedding.lookup(tokens.grams), tokens.gram_offsets[:-1]
        )
        return vectors

    def _worst_windows(
        self, tokens: TokenizedTexts, vectors: np.ndarray
    ) -> tuple[np.ndarray, Windows]:
        """Return the top logits, indexed by rank and text, and their windows. Missing windows get a logit of -inf."""
        windows = Windows.over(tokens.offsets)
        logits = np.empty(len(windows.owners), np.float32)
        for batch_start in range(0, len(logits), _WINDOWS_AT_ONCE):
            batch_slice = slice(batch_start, batch_start + _WINDOWS_AT_ONCE)
            batch = windows.take(batch_slice)
            logits[batch_slice] = gru.compute_logits(
                self.network, vectors.take(batch.rows(tokens), axis=0), batch.cores
            )
        counts = np.bincount(windows.owners)
        ranks = np.arange(_WORST_WINDOWS)[:, None]
        top_indices = np.lexsort((-logits, windows.owners))[
            sizes_to_offsets(counts)[:-1] + np.minimum(ranks, counts - 1)
        ]
        return np.where(ranks < counts, logits[top_indices], -np.inf), windows.take(
            top_indices.ravel()
        )

    def _log_odds(self, logits: np.ndarray) -> np.ndarray:
        """Add each logit's softplus to the prior. It is non-negative, so benign windows cannot offset a toxic one."""
        return self.prior_log_odds + np.logaddexp(0, logits).sum(axis=0)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_documents: int = 4000,
    max_bytes: int = 16 << 20,
    steps: int = 400,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model on a sample of the labelled documents, where label 1 means toxic.

    Sampling is hash-based, so the model does not depend on partitioning. The sample contains at most
    ``max_documents`` untruncated texts totalling at most ``max_bytes``, with half the document quota for each class.
    Near-duplicates count once. If either class has no examples, the model scores every text as 0.
    """
    texts, sample_labels = _sample_training_data(
        docs, binary_labels(labels, label), max_documents, max_bytes, seed
    )
    return train_toxicity(texts, sample_labels, steps, seed)


def train_toxicity(
    texts: list[str], labels: np.ndarray, steps: int, seed: int
) -> ToxicityModel:
    unique_indices = _deduplicate_examples(texts, labels)
    texts, labels = [texts[index] for index in unique_indices], labels[unique_indices]
    rng = np.random.default_rng(seed)
    network = gru.init_weights(2 * _EMBEDDING, _UNITS, rng)
    class_indices = [np.flatnonzero(labels == value) for value in (0, 1)]
    if not all(len(indices) for indices in class_indices):
        empty_embedding = Embedding(
            pd.Index([], dtype=np.uint64), np.zeros((1, _EMBEDDING), np.float32)
        )
        return ToxicityModel(empty_embedding, network, -np.inf)
    hashes = [
        pd.unique(np.append(tokens.words, tokens.grams))
        for tokens in (TokenizedTexts.of([text]) for text in texts)
    ]
    model = ToxicityModel(Embedding.initial(hashes, labels, rng), network)
    optimiser = Adam(network)
    sampling_probs = [None, None]
    for step in range(steps):
        if step == steps // 4:
            sampling_probs[0] = _hard_negative_probabilities(
                model, [texts[index] for index in class_indices[0]]
            )
        batch_indices = np.concatenate(
            [
                rng.choice(indices, _DOCUMENTS_PER_CLASS, p=p)
                for indices, p in zip(class_indices, sampling_probs)
            ]
        )
        lr_scale = min(1, 2 - 2 * step / steps)
        model.learn(
            [texts[index] for index in batch_indices],
            labels[batch_indices],
            optimiser,
            lr_scale,
            rng,
        )
    return model


def _hard_negative_probabilities(
    model: ToxicityModel, clean_texts: list[str]
) -> np.ndarray:
    """Return sampling probabilities that favour hard negatives, the few clean texts with high toxicity scores.

    Only these examples teach the model which words can also be benign.
    """
    chunks = chunk_by_size(
        np.array([len(text) for text in clean_texts]), _CHARACTERS_AT_ONCE
    )
    weights = _LEAST_WEIGHT + np.concatenate(
        [model.probabilities(clean_texts[chunk]) for chunk in chunks]
    )
    return weights / weights.sum()


def _deduplicate_examples(texts: list[str], labels: np.ndarray) -> list[int]:
    """Return the indices of texts to keep after removing near-duplicates within each class by shingle overlap.

    Duplicates of a toxic text would otherwise make all of its rare words look toxic.
    """
    seen, unique_indices = set(), []
    for index, text in enumerate(texts):
        min_hashes = np.sort(hash_ngrams(Words.of([text]).hashes, 5))[:_SKETCH_SIZE]
        sketch = {(bool(labels[index]), value) for value in min_hashes.tolist()}
        if 2 * len(sketch & seen) <= len(sketch):
            unique_indices.append(index)
        seen |= sketch
    return unique_indices


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int, seed: int
) -> tuple[list[str], np.ndarray]:
    sort_keys = [F.xxhash64("doc_id", F.lit(seed)), "doc_id"]
    matched_labels = labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    clean_labels, toxic_labels = (
        matched_labels.where(F.col("label") == value)
        .orderBy(sort_keys)
        .limit(max_documents // 2)
        for value in (0, 1)
    )
    sampled_docs = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(clean_labels.union(toxic_labels)), "doc_id"
    )
    sampled_docs = materialize(
        sampled_docs.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    )
    selected_ids = []
    for _, doc_id, num_bytes in sorted(
        sampled_docs.select(*sort_keys, F.octet_length("text")).collect()
    ):
        if num_bytes <= max_bytes:
            selected_ids.append(doc_id)
            max_bytes -= num_bytes
    selected_ids_df = F.broadcast(
        create_local_df(docs.sparkSession, zip(selected_ids), "doc_id long")
    )
    rows = sorted(sampled_docs.join(selected_ids_df, "doc_id").collect())
    return [row.text for row in rows], np.array([row.label for row in rows], np.float32)
