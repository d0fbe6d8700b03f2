"""Language identification with a small convolutional network over bytes.

Texts are cut into fixed-length windows of bytes. Filters of several widths run
over each window, the largest response of every filter is kept, and a softmax
layer turns them into language probabilities. The network is trained in numpy.
As its input is one byte of 256, a filter is a table of weights per byte value
and place, so scoring looks up weights instead of multiplying.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.samples import labelled_sample
from kestrel.llm.shared import held_out
from kestrel.llm.text_arrays import _LOWER, text_blocks, text_buffers
from kestrel.session import ship_package

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
#: Rows of each language that the network is fitted on, at most, each with its whole text.
SAMPLE_PER_LANGUAGE = 600
UNKNOWN = "und"


def byte_windows(data: np.ndarray, offsets: np.ndarray, length: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Cut every text into windows that cover all its bytes; return them (padded with 0) and the text each belongs to.

    Neighbouring windows share as many bytes as a filter needs to see every place.
    """
    step = length - max(WIDTHS) + 1
    sizes = np.diff(offsets)
    counts = np.maximum(1, -(-(sizes - (length - step)) // step)) * (sizes > 0)
    text = np.repeat(np.arange(len(sizes)), counts)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    begin = offsets[:-1][text] + nth * step
    place = begin[:, None] + np.arange(length)
    inside = place < offsets[1:][text][:, None]
    return np.where(inside, _LOWER[data[np.minimum(place, max(len(data) - 1, 0))]], 0).astype(np.uint8), text


class ByteNetwork:
    """Multi-width byte filters, max pooling and softmax."""

    def __init__(self, languages: list[str], filters: int = FILTERS, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages, self.filters = languages, filters
        self.weights = [rng.normal(0, 0.3, (w, 256, filters)).astype(np.float32) for w in WIDTHS]
        self.bias = np.zeros(len(WIDTHS) * filters, np.float32)
        self.out = rng.normal(0, 0.1, (len(WIDTHS) * filters, len(languages))).astype(np.float32)
        self.out_bias = np.zeros(len(languages), np.float32)

    def _responses(self, windows: np.ndarray) -> list[np.ndarray]:
        """Response of every filter at every place, by width."""
        found = []
        for table in self.weights:
            n = windows.shape[1] - len(table) + 1
            found.append(sum(table[k][windows[:, k:k + n]] for k in range(len(table))))
        return found

    def fit(self, windows: np.ndarray, labels: np.ndarray, epochs: int = 8, batch: int = 64, rate: float = 0.01, seed: int = 7) -> None:
        """Minimise the cross-entropy with Adam; gradients reach only the place where each filter responds most."""
        rng, f = np.random.default_rng(seed), self.filters
        params = [*self.weights, self.bias, self.out, self.out_bias]
        first, second, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
        for _ in range(epochs):
            order = rng.permutation(len(windows))
            for start in range(0, len(order), batch):
                x, y = windows[order[start:start + batch]], labels[order[start:start + batch]]
                responses = self._responses(x)
                peaks = [r.argmax(axis=1) for r in responses]
                pooled = np.concatenate([np.take_along_axis(r, p[:, None], 1)[:, 0] for r, p in zip(responses, peaks)], axis=1) + self.bias
                active = np.maximum(pooled, 0)
                error = _softmax(active @ self.out + self.out_bias)
                error[np.arange(len(y)), y] -= 1
                error /= len(y)
                back = (error @ self.out.T) * (pooled > 0)
                grads = []
                rows, cols = np.arange(len(x))[:, None], np.arange(f)
                for i, (table, peak) in enumerate(zip(self.weights, peaks)):
                    g = np.zeros_like(table)
                    for k in range(len(table)):
                        np.add.at(g[k], (x[rows, peak + k], np.broadcast_to(cols, peak.shape)), back[:, i * f:(i + 1) * f])
                    grads.append(g)
                grads += [back.sum(0), active.T @ error, error.sum(0)]
                step += 1
                for p, g, m, v in zip(params, grads, first, second):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Filter weights summed over two neighbouring bytes: those of places 0 and 1, and of places 2 and 3."""
        pair = np.zeros((2, 256, 256, len(WIDTHS) * self.filters), np.float32)
        for i, table in enumerate(self.weights):
            part = slice(i * self.filters, (i + 1) * self.filters)
            for k, weights in enumerate(table):
                pair[k // 2][..., part] += weights[:, None] if k % 2 == 0 else weights[None, :]
        return pair[0].reshape(65536, -1), pair[1].reshape(65536, -1)[:, self.filters:].copy()

    def log_probabilities(self, windows: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """Log-probability of every language for every window."""
        near, far = tables
        result = np.empty((len(windows), len(self.languages)), np.float32)
        for start in range(0, len(windows), 64):
            x = windows[start:start + 64].astype(np.int32)
            pairs = (x[:, :-1] << 8) | x[:, 1:]
            found = near[pairs[:, :-2]]
            found[..., self.filters:] += far[pairs[:, 2:]]
            pooled = np.maximum(found.max(axis=1) + self.bias, 0)
            result[start:start + 64] = np.log(_softmax(pooled @ self.out + self.out_bias) + 1e-9)
        return result


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def train_network(labelled: DataFrame, key: str, text: str, label: str, per_language: int = SAMPLE_PER_LANGUAGE) -> ByteNetwork | None:
    """Fit a network on a bounded sample: up to ``per_language`` whole texts of every language.

    Returns None when no row has both a text with letters and a label.
    """
    rows = labelled.filter(has_letter(F.col(text))).select(F.col(key).alias("key"), F.col(label).cast("string").alias("label"), F.col(text).cast("string").alias("text"))
    sample = labelled_sample(rows, "label", "key", per_language)
    if sample.empty:
        return None
    network = ByteNetwork(sorted(sample["label"].unique()))
    texts, codes = pa.array(sample["text"], pa.string()), np.searchsorted(network.languages, sample["label"])
    # In parts, as finding the windows takes many times their own memory.
    parts = [(start, *byte_windows(*text_buffers(texts.slice(start, 50)))) for start in range(0, len(texts), 50)]
    network.fit(np.concatenate([windows for _, windows, _ in parts]), np.concatenate([codes[start + owner] for start, _, owner in parts]))
    return network


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def predict_language(docs: DataFrame, network: ByteNetwork | None, text: str = "text", language: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add the likeliest language of every whole text and its probability.

    The windows' log-probabilities are averaged. Texts that are null or have no
    letter, and all texts when there is no network, are ``und`` with score 0.
    All rows and other columns stay; columns already named like the two results
    are replaced.
    """
    ship_package(docs.sparkSession)
    kept = docs.drop(language, score)
    # A struct keeps the caller's columns apart from this step's own.
    rows = kept.select(F.struct(*[F.col(f"`{c}`") for c in kept.columns]).alias("row"), F.col(text).cast("string").alias("text"),
                       has_letter(F.col(text)).alias("has_letter"))

    def run(batches):
        tables = network.tables() if network else None
        for block in text_blocks(batches, "text"):
            names, scores = np.full(block.num_rows, UNKNOWN, dtype=object), np.zeros(block.num_rows)
            if network:
                windows, owner = byte_windows(*text_buffers(block.column("text")))
                sums = np.zeros((block.num_rows, len(network.languages)))
                np.add.at(sums, owner, network.log_probabilities(windows, tables))
                chance = _softmax(sums / np.maximum(np.bincount(owner, minlength=block.num_rows), 1)[:, None])
                known = block.column("has_letter").to_numpy(zero_copy_only=False)
                names[known] = np.array(network.languages, dtype=object)[chance.argmax(axis=1)[known]]
                scores[known] = chance.max(axis=1)[known]
            yield pa.RecordBatch.from_arrays([block.column("row"), pa.array(names, pa.string()), pa.array(scores)], names=["row", "language", "score"])

    schema = rows.select("row", F.lit("").alias("language"), F.lit(0.0).alias("score")).schema
    return rows.mapInArrow(run, schema).select("row.*", F.col("language").alias(language), F.col("score").alias(score))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of every document with a network trained on the rows that are not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    network = train_network(docs.filter(~held_out("doc_id", 5)), "doc_id", "text", "lang")
    return predict_language(docs.select("doc_id", "text"), network).select("doc_id", held_out("doc_id", 5).alias("held_out"), "lang_pred", "score")
