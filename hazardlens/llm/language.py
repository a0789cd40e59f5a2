"""Language identification with a convolutional network over bytes.

Filters of several widths slide over fixed-length windows of a text; each
filter keeps its strongest response in a window, and a softmax layer turns
these into language probabilities.  A filter on bytes is a sum of one weight
per position and byte value, so applying it is table lookups and additions.
The network is trained in numpy on a bounded sample of labelled documents; a
text's prediction is the mean over all its windows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardlens.llm.words import text_groups

WINDOW_BYTES = 128
WIDTHS, FILTERS = (2, 3, 4), 12
# Training takes about this many documents of each language, and up to so many windows of each.
SAMPLE_DOCUMENTS, SAMPLE_WINDOWS = 1500, 4
EPOCHS, BATCH, RATE = 6, 128, 0.01
UNKNOWN = "und"


@dataclass
class Network:
    """Weights by filter width: (positions, byte values, filters); then a dense layer."""

    filters: list[np.ndarray]
    dense: np.ndarray
    bias: np.ndarray
    labels: list[str]

    def responses(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """Each width's responses: (windows, positions, filters)."""
        for weights in self.filters:
            width = len(weights)
            last = windows.shape[1] - width + 1
            total = weights[0].take(windows[:, :last], axis=0)
            for k in range(1, width):
                total += weights[k].take(windows[:, k:k + last], axis=0)
            yield total

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        pooled = np.concatenate([r.max(axis=1) for r in self.responses(windows)], axis=1)
        return _softmax(np.maximum(pooled, 0) @ self.dense + self.bias)


def _softmax(values: np.ndarray) -> np.ndarray:
    values = np.exp(values - values.max(axis=1, keepdims=True))
    return values / values.sum(axis=1, keepdims=True)


def train(windows: np.ndarray, answers: np.ndarray, labels: list[str], seed: int = 0) -> Network:
    """Adam on the cross entropy; every language weighs the same."""
    draw = np.random.default_rng(seed)
    size = FILTERS * len(WIDTHS)
    network = Network([draw.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
                      draw.normal(0, 0.1, (size, len(labels))).astype(np.float32), np.zeros(len(labels), np.float32), labels)
    weights = [*network.filters, network.dense, network.bias]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    balance = len(answers) / (len(labels) * np.maximum(np.bincount(answers, minlength=len(labels)), 1))
    step = 0
    for _ in range(EPOCHS):
        order = draw.permutation(len(windows))
        for begin in range(0, len(order), BATCH):
            own = order[begin:begin + BATCH]
            x, y = windows[own], answers[own]
            strongest, pooled = [], []
            for response in network.responses(x):
                at = response.argmax(axis=1)
                strongest.append(at)
                pooled.append(np.take_along_axis(response, at[:, None], axis=1)[:, 0])
            raw = np.concatenate(pooled, axis=1)
            active = np.maximum(raw, 0)
            error = _softmax(active @ network.dense + network.bias)
            error[np.arange(len(y)), y] -= 1
            error *= (balance[y] / len(y))[:, None].astype(np.float32)
            back = (error @ network.dense.T) * (raw > 0)
            gradients = []
            for i, (layer, at) in enumerate(zip(network.filters, strongest)):
                gradient = np.zeros_like(layer)
                part = back[:, i * FILTERS:(i + 1) * FILTERS]
                for k in range(len(layer)):
                    np.add.at(gradient[k], (np.take_along_axis(x, at + k, axis=1), np.arange(FILTERS)), part)
                gradients.append(gradient)
            gradients += [active.T @ error, error.sum(axis=0)]
            step += 1
            for w, g, m, s in zip(weights, gradients, means, squares):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                w -= RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    return network


def _windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All windows of the texts, and each text's first one; a text's last window ends in spaces."""
    counts = -(-np.diff(offsets) // WINDOW_BYTES)
    firsts = np.concatenate([[0], np.cumsum(counts)])
    windows = np.full((firsts[-1], WINDOW_BYTES), 32, dtype=np.uint8)
    shift = firsts[:-1] * WINDOW_BYTES - offsets[:-1]
    windows.ravel()[np.arange(len(data)) + np.repeat(shift, np.diff(offsets))] = data
    return windows, firsts


def _training_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in text_groups(batch.column(0)):
            windows, firsts = _windows(data, offsets)
            chosen = [(row, w) for row in range(len(offsets) - 1)
                      for w in np.unique(np.linspace(firsts[row], firsts[row + 1] - 1, SAMPLE_WINDOWS).astype(int))
                      if firsts[row + 1] > firsts[row]]
            if chosen:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([windows[w].tobytes() for _, w in chosen], pa.binary()),
                     batch.column(1).take(pa.array([first + row for row, _ in chosen]))], ["window", "label"])


def learn(labelled: DataFrame, *, id_col: str, text_col: str, label_col: str) -> Network | None:
    """A network for the labels of ``labelled``, or None if no labelled text has a letter."""
    rows = labelled.where(F.col(label_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    counts = {label: count for label, count in rows.groupBy(label_col).count().collect()}
    if not counts:
        return None
    # A document is in the sample by the hash of its id alone.
    share = F.create_map(*(F.lit(x) for label, n in counts.items() for x in (label, min(1.0, SAMPLE_DOCUMENTS / n))))
    place = F.pmod(F.xxhash64(F.col(id_col), F.lit(17)), F.lit(1 << 20)) / float(1 << 20)
    sample = (rows.where(place < share[F.col(label_col)]).select(F.col(text_col), F.col(label_col))
              .mapInArrow(_training_windows, "window binary, label string").toArrow().sort_by([("label", "ascending"), ("window", "ascending")]))
    labels = sorted(counts)
    kept = sample.num_rows
    windows = np.frombuffer(b"".join(sample["window"].to_pylist()), dtype=np.uint8).reshape(kept, WINDOW_BYTES)
    return train(windows, np.array([labels.index(x) for x in sample["label"].to_pylist()], dtype=np.int64), labels)


def languages(docs: DataFrame, learn_from: Column, *, id_col: str = "doc_id", text_col: str = "text",
              label_col: str = "lang") -> DataFrame:
    """(id, lang_pred, score) for every row of ``docs``; rows for which ``learn_from`` holds may be trained on.

    The text alone decides a prediction.  Texts that are null or have no letter
    get ``und`` with score 0.  Repeated rows get the same answer each.
    """
    network = docs.sparkSession.sparkContext.broadcast(
        learn(docs.where(learn_from), id_col=id_col, text_col=text_col, label_col=label_col))

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = network.value
        for batch in batches:
            for first, data, offsets in text_groups(batch.column(1)):
                count = len(offsets) - 1
                names, scores = np.full(count, UNKNOWN, dtype=object), np.zeros(count)
                windows, firsts = _windows(data, offsets)
                if model and len(windows):
                    found = np.concatenate([model.probabilities(windows[i:i + 256]) for i in range(0, len(windows), 256)])
                    full = np.flatnonzero(np.diff(firsts))
                    means = np.add.reduceat(found, firsts[full], axis=0, dtype=np.float64) / np.diff(firsts)[full, None]
                    names[full], scores[full] = np.array(model.labels, dtype=object)[means.argmax(axis=1)], means.max(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, count), batch.column(2).slice(first, count), pa.array(names, pa.string()), pa.array(scores)],
                    ["id", "letters", "lang_pred", "score"])

    letters = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), letters.alias("letters"))
            .mapInArrow(predict, "id long, letters boolean, lang_pred string, score double")
            .select(F.col("id").alias(id_col), F.when(F.col("letters"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
                    F.when(F.col("letters"), F.least("score", F.lit(1.0))).otherwise(0.0).alias("score")))


def language_report(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang") -> DataFrame:
    """``languages`` with a third of the documents, by the hash of their ids, held out from training."""
    held = F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(True))
    return (languages(docs, ~held, id_col=id_col, text_col=text_col, label_col=label_col)
            .select(id_col, held.alias("held_out"), "lang_pred", "score"))
