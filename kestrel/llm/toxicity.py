"""Toxicity scores from bags of subwords.

Every word is a bag of byte n-grams, each with an embedding. The embeddings of a
passage are averaged into a linear softmax, and both are trained together in
numpy, so a misspelling shares most of its vectors with the word it imitates. A
text is as toxic as its most toxic passage; the passages cover the whole text.
As no layer lies between the average and the softmax, scoring needs one number
per n-gram: the projection of its embedding.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.samples import labelled_sample
from kestrel.llm.shared import held_out
from kestrel.llm.text_arrays import _LOWER, ALPHANUMERIC, spans, split_words, text_blocks, text_buffers
from kestrel.session import ship_package

SIZES = (3, 4, 5)
BUCKETS = 1 << 18
DIMENSIONS = 8
PASSAGE_WORDS = 12
#: Labelled rows of each class that the model is fitted on, at most, each with its whole text.
SAMPLE_PER_CLASS = 2000


def subwords(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash the byte n-grams of all words, word borders included.

    Returns the buckets of all n-grams, the word each belongs to, and the text of each word.
    """
    starts, ends, bounds = split_words(data, offsets, ALPHANUMERIC)
    lengths = ends - starts + 2
    firsts = np.cumsum(lengths) - lengths
    padded = np.full(int(lengths.sum()) + max(SIZES), 0x20, dtype=np.uint8)
    padded[spans(firsts + 1, lengths - 2)] = _LOWER[data[spans(starts, lengths - 2)]]
    packed = np.zeros(len(padded) - max(SIZES), dtype=np.uint64)
    buckets, words = [], []
    for n in range(max(SIZES)):
        packed |= padded[n:n + len(packed)].astype(np.uint64) << np.uint64(8 * n)
        if n + 1 in SIZES:
            at = spans(firsts, lengths - n)
            code = packed[at] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(n)
            code = (code ^ (code >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            buckets.append((code >> np.uint64(46)).astype(np.int32) % BUCKETS)
            words.append(np.repeat(np.arange(len(starts), dtype=np.int32), np.maximum(lengths - n, 0)))
    return np.concatenate(buckets), np.concatenate(words), np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))


def passages(text_of_word: np.ndarray, shift: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Cut each text's words into passages; return the passage of each word and the text of each passage."""
    first = np.searchsorted(text_of_word, text_of_word)
    part = (np.arange(len(text_of_word)) - first + shift) // PASSAGE_WORDS
    new = np.concatenate([[True], (np.diff(text_of_word) != 0) | (np.diff(part) != 0)])[:len(part)]
    return np.cumsum(new) - 1, text_of_word[new]


class SubwordModel:
    """Subword embeddings, averaged by passage, under a two-class softmax."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS))
        self.out = rng.normal(0, 0.1, (DIMENSIONS, 2))
        self.bias = np.zeros(2)

    def projection(self) -> np.ndarray:
        """What each n-gram adds to the log-odds of a passage, before averaging."""
        return (self.vectors @ (self.out[:, 1] - self.out[:, 0])).astype(np.float32)

    def passage_odds(self, word: np.ndarray, passage: np.ndarray) -> np.ndarray:
        """Log-odds of every passage, from the mean projection of each word's n-grams."""
        return np.bincount(passage, word) / np.bincount(passage) + (self.bias[1] - self.bias[0])

    def fit(self, texts: pa.Array, labels: np.ndarray, min_rounds: int = 18, batch: int = 64, min_steps: int = 1500, rate: float = 0.5, seed: int = 7) -> None:
        """Train on one passage per text and round.

        The first rounds take passages at random; later ones take the passage that
        the model finds most toxic, which is the one that a text's label speaks of.
        Small samples get more rounds, so that the model sees ``min_steps`` batches.
        """
        rng = np.random.default_rng(seed)
        # The sample's n-grams are the largest thing here, so they are made and read in parts.
        parts = []
        for first in range(0, len(texts), 256):
            found, words, owner = subwords(*text_buffers(texts.slice(first, 256)))
            parts.append((found[np.argsort(words, kind="stable")], np.bincount(words, minlength=len(owner)), owner + first))
        buckets, sizes, text_of_word = (np.concatenate(column) for column in zip(*parts))
        del parts
        word_start = np.append(0, np.cumsum(sizes))

        def word_means(step: int = 1 << 16) -> np.ndarray:
            projection, means = self.projection(), np.empty(len(text_of_word))
            for first in range(0, len(means), step):
                edges = word_start[first:first + step + 1]
                means[first:first + step] = np.add.reduceat(projection[buckets[edges[0]:edges[-1]]].astype(float), edges[:-1] - edges[0]) / np.diff(edges)
            return means

        squares, out_squares = np.full(BUCKETS, 1e-6), 1e-6
        rounds = max(min_rounds, -(-min_steps * batch // (2 * max(1, len(texts)))))
        for turn in range(rounds):
            passage, owner = passages(text_of_word, turn % PASSAGE_WORDS)
            odds = self.passage_odds(word_means(), passage) if turn >= rounds // 5 else rng.random(len(owner))
            ranked = np.lexsort((odds, owner))
            top = ranked[np.append(owner[ranked][1:] != owner[ranked][:-1], True)]
            extra = rng.choice(len(owner), min(len(owner), len(top)), replace=False)
            extra = extra[labels[owner[extra]] == 0]  # clean texts are clean throughout
            chosen = rng.permutation(np.concatenate([top, extra]))
            bounds = np.searchsorted(passage, np.arange(len(owner) + 1))
            for start in range(0, len(chosen), batch):
                part = chosen[start:start + batch]
                sizes = np.diff(bounds)[part]
                w = spans(bounds[part], sizes)
                counts = np.diff(word_start)[w]
                ids = buckets[spans(word_start[w], counts)]
                row = np.repeat(np.repeat(np.arange(len(part)), sizes), counts)
                share = np.repeat(1 / (np.repeat(sizes, sizes) * np.maximum(counts, 1)), counts)
                mean = np.stack([np.bincount(row, self.vectors[ids, d] * share, len(part)) for d in range(DIMENSIONS)], axis=1)
                scores = mean @ self.out + self.bias
                error = np.exp(scores - scores.max(axis=1, keepdims=True))
                error /= error.sum(axis=1, keepdims=True)
                error[np.arange(len(part)), labels[owner[part]]] -= 1
                back = error @ self.out.T
                unique, place = np.unique(ids, return_inverse=True)
                grad = np.stack([np.bincount(place, back[row, d] * share, len(unique)) for d in range(DIMENSIONS)], axis=1)
                squares[unique] += (grad**2).mean(axis=1)
                self.vectors[unique] -= rate * grad / np.sqrt(squares[unique])[:, None]
                out_grad = mean.T @ error / len(part)
                out_squares += (out_grad**2).mean()
                self.out -= 0.1 * rate * out_grad / np.sqrt(out_squares)
                self.bias -= 0.1 * rate * error.mean(axis=0)

    def score(self, projection: np.ndarray, column: pa.Array) -> np.ndarray:
        """Probability that each text is toxic: that of its most toxic passage, over two shifted cuts."""
        buckets, words, text_of_word = subwords(*text_buffers(column))
        empty = self.bias[1] - self.bias[0]
        best = np.full(len(column), -np.inf)
        if len(text_of_word):
            n = len(text_of_word)
            word = np.bincount(words, projection[buckets], n) / np.maximum(np.bincount(words, minlength=n), 1)
            for shift in (0, PASSAGE_WORDS // 2):
                passage, owner = passages(text_of_word, shift)
                np.maximum.at(best, owner, self.passage_odds(word, passage))
        best[np.isinf(best)] = min(empty, 0.0) - 1.0
        return 1 / (1 + np.exp(-np.clip(best, -30, 30)))


def train_toxicity(labelled: DataFrame, key: str, text: str, label: str, per_class: int = SAMPLE_PER_CLASS) -> SubwordModel | None:
    """Fit the model on a bounded sample of labelled texts (label 1: toxic); None when a class is missing."""
    rows = labelled.filter(F.length(text) > 0).select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"), F.col(text).cast("string").alias("text"))
    sample = labelled_sample(rows.filter("label in (0, 1)"), "label", "key", per_class)
    if sample["label"].nunique() < 2:
        return None
    model = SubwordModel()
    model.fit(pa.array(sample["text"], pa.string()), sample["label"].to_numpy())
    return model


def score_toxicity(docs: DataFrame, model: SubwordModel | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text: the key, score (0 to 1) and predicted (1 from a score of 0.5).

    Null texts and texts without words score low and are never predicted toxic;
    without a model every score is 0. Repeated rows stay, and other columns are
    ignored.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    projection, bias = (model.projection(), model.bias) if model else (None, None)

    def run(batches):
        scorer = SubwordModel.__new__(SubwordModel)
        scorer.bias = bias
        for block in text_blocks(batches, "text", 1_000_000):
            scores = scorer.score(projection, block.column("text")) if projection is not None else np.zeros(block.num_rows)
            yield pa.RecordBatch.from_arrays([block.column("key"), pa.array(scores)], names=["key", "score"])

    schema = rows.select("key", F.lit(0.0).alias("score")).schema
    scored = rows.mapInArrow(run, schema)
    return scored.select(F.col("key").alias(key), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def sampled_labels(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """About ``per_class`` labels of each class whose documents have a text, so that only keys are shuffled to find them."""
    filled = docs.filter(F.length(text) > 0).select(key)
    usable = labels.filter(F.col(label).isin(0, 1)).select(key, label)
    drawn = labelled_sample(usable.join(filled, key, "left_semi"), label, key, per_class)
    return docs.sparkSession.createDataFrame([(int(k), int(v)) for k, v in zip(drawn[key], drawn[label])], usable.schema)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents with a model trained on the labelled rows that are not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic").filter(~held_out("doc_id", 5))
    model = train_toxicity(docs.join(F.broadcast(sampled_labels(docs, labels, "doc_id", "text", "toxic")), "doc_id"), "doc_id", "text", "toxic")
    return score_toxicity(docs, model).select("doc_id", held_out("doc_id", 5).alias("held_out"), "score", "predicted")
