"""Text quality scores: random-indexing word vectors and a small calibrated network.

Every token has a fixed sparse random index vector. A token's context vector is the sum
of the index vectors found near it anywhere in the corpus, so tokens used alike get alike
vectors without a training pass. A text is the weighted mean of its tokens' vectors, and
a two-layer network, trained on labelled texts and calibrated by a temperature on a part
that it has not seen, turns that into the probability of good quality.

Texts are split into runs of letters and digits and runs of signs, with their case kept,
as odd signs and capitals mark much of the junk in web text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm.tables import summed_table
from clickloom.llm.tokens import EXACT, RUNS, owners, token_hashes

#: Tokens share this many vectors by hash, which bounds the table sent to workers to 4 MB.
BUCKETS = 1 << 14
DIMS = 64
#: Non-zero entries of an index vector, and neighbours on each side that count as context.
ENTRIES = 4
REACH = 2
#: Most labelled texts that the network learns from.
SAMPLE = 20_000
GROUP = 1 << 18

_random = np.random.default_rng(7)
_PLACES = _random.integers(0, DIMS, (BUCKETS, ENTRIES))
_SIGNS = _random.choice([-1.0, 1.0], (BUCKETS, ENTRIES))


@dataclass
class QualityModel:
    vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        return _sigmoid(_logits((pooled - self.centre) / self.spread, self.layers) / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _token_buckets(column: pa.Array):
    for row, tokens, bounds in token_hashes(column, RUNS, EXACT, GROUP):
        yield row, (tokens % np.uint64(BUCKETS)).astype(np.int64), bounds


def word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Context vectors of all token buckets over every text, scaled so that rare tokens weigh more."""
    cells = BUCKETS * DIMS

    def add(table: np.ndarray, batch: pa.RecordBatch) -> None:
        for _, tokens, bounds in _token_buckets(batch.column(0)):
            table[cells:] += np.bincount(tokens, minlength=BUCKETS)
            owner = owners(bounds)
            for step in range(1, REACH + 1):
                near = owner[step:] == owner[:-step]
                left, right = tokens[:-step][near], tokens[step:][near]
                for word, other in ((left, right), (right, left)):
                    for entry in range(ENTRIES):
                        table[:cells] += np.bincount(word * DIMS + _PLACES[other, entry],
                                                     _SIGNS[other, entry], cells)

    table = summed_table(docs.select(text), cells + BUCKETS, add)
    vectors, counts = table[:cells].reshape(BUCKETS, DIMS), table[cells:]
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    rarity = 1e-3 / (1e-3 + counts / max(counts.sum(), 1))
    return (vectors / np.maximum(length, 1e-9) * rarity[:, None]).astype(np.float32)


def pooled_vectors(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """The mean token vector of each text; zeros for an empty or missing one."""
    out = np.zeros((len(column), DIMS), np.float32)
    for row, tokens, bounds in _token_buckets(column):
        full = np.flatnonzero(np.diff(bounds))
        if len(full):
            sums = np.add.reduceat(vectors[tokens], bounds[full], axis=0)
            out[row + full] = sums / np.diff(bounds)[full, None]
    return out


def _logits(x: np.ndarray, layers: list[np.ndarray]) -> np.ndarray:
    w1, b1, w2, b2 = layers
    return np.tanh(x @ w1 + b1) @ w2 + b2[0]


def fit_network(x: np.ndarray, y: np.ndarray, hidden: int = 32, passes: int = 60, batch: int = 128,
                rate: float = 3e-3, decay: float = 1e-4, seed: int = 5) -> tuple[list[np.ndarray], float]:
    """Weights of a two-layer network (Adam, log loss) and the temperature that calibrates it."""
    random = np.random.default_rng(seed)
    order = random.permutation(len(x))
    held, order = order[:len(x) // 5], order[len(x) // 5:]
    layers = [random.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden),
              np.zeros(hidden), np.zeros(1)]
    means, squares = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers]
    step = 0
    for _ in range(passes):
        random.shuffle(order)
        for start in range(0, len(order), batch):
            rows = order[start:start + batch]
            active = np.tanh(x[rows] @ layers[0] + layers[1])
            error = (_sigmoid(active @ layers[2] + layers[3][0]) - y[rows]) / len(rows)
            back = np.outer(error, layers[2]) * (1 - active**2)
            slopes = [x[rows].T @ back, back.sum(0), active.T @ error, error.sum(keepdims=True)]
            step += 1
            for p, slope, mean, square in zip(layers, slopes, means, squares):
                slope = slope + decay * p
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                p -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    if not len(held):
        return layers, 1.0
    logits = _logits(x[held], layers)
    choices = np.geomspace(0.25, 8, 60)
    losses = [np.logaddexp(0, np.where(y[held] == 1, -1, 1) * logits / t).mean() for t in choices]
    return layers, float(choices[int(np.argmin(losses))])


def train_quality(docs: DataFrame, labelled: DataFrame, text: str = "text",
                  label: str = "quality", sample: int = SAMPLE) -> QualityModel:
    """Word vectors from all of ``docs``; the network from at most ``sample`` rows of ``labelled``.

    ``labelled`` has the texts with their 0/1 labels. Rows without a label are left out.
    Without any labelled row every text scores one half.
    """
    vectors = word_vectors(docs, text)

    def pool(batches):
        for batch in batches:
            pooled = pooled_vectors(batch.column(0), vectors)
            yield pa.RecordBatch.from_arrays(
                [pa.array([v.tobytes() for v in pooled], pa.binary()), batch.column(1)], ["v", "y"])

    rows = (labelled.select(F.col(text).alias("t"), F.col(label).cast("double").alias("y"))
            .where("y is not null").mapInArrow(pool, "v binary, y double").limit(sample).collect())
    x = np.array([np.frombuffer(r.v, np.float32) for r in rows], np.float64).reshape(-1, DIMS)
    y = np.array([r.y for r in rows])
    centre, spread = (x.mean(0), x.std(0) + 1e-6) if len(x) else (np.zeros(DIMS), np.ones(DIMS))
    layers, temperature = fit_network((x - centre) / spread, y)
    return QualityModel(vectors, centre, spread, layers, temperature)


def quality_score(model: QualityModel, text: str | Column = "text") -> Column:
    """The probability (0 to 1) that a text is of good quality; missing texts count as empty."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(pooled_vectors(column, model.vectors)), pa.float64())

    return score(text)
