"""A sigmoid feed-forward network trained by parameter averaging (McDonald, Hall and Mann, 2010).

In each epoch, every partition starts from the same weights and runs minibatch Adam (Kingma and
Ba, 2015) over all its rows; the results are then averaged. A single epoch therefore makes hundreds
of updates, and a large dataset needs no more epochs than a small one.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from operator import itemgetter
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, exp, stddev_pop

from tabscore.functions.barriers import with_pushdown_barrier
from tabscore.functions.sql_text import quoted
from tabscore.models.blocks import Block, cached, build_blocks
from tabscore.models.classifier import Examples, with_predictions_from_probability
from tabscore.models.leaf_masks import iter_chunk_slices
from tabscore.operators.arrays import map_rows
from tabscore.session import balanced_partition_count
from tabscore.sources.outputs import OutputFolder
from tabscore.sources.tables import read_table, create_small_dataframe

LAYERS_TABLE = "saved_layers"

_ROWS_PER_BLOCK = 600_000
_MAX_ROWS_PER_TASK = 2_000_000
_MINIBATCH_SIZE = 256
_MIN_STEPS = 32
_ADAM_BETA1 = 0.9
_ADAM_BETA2 = 0.999
_HALF = np.array(0.5, np.float32)

# The learning rate is halved when the relative loss improvement stays below _PLATEAU_THRESHOLD
# for _PATIENCE epochs.
_INITIAL_LEARNING_RATE = 0.02
_PLATEAU_THRESHOLD = 1e-4
_PATIENCE = 3


@dataclass(frozen=True)
class Network:
    """A fitted network. Each layer is an inputs x units weight matrix plus a final bias row."""

    features: tuple[str, ...]
    layers: Sequence[np.ndarray]

    @classmethod
    def load(cls, spark: SparkSession, folder: str, features: Sequence[str]) -> Self:
        layer_rows = sorted(read_table(spark, folder, LAYERS_TABLE).collect())
        if len(layer_rows[0].weights) != len(features) + 1:
            raise ValueError(f"The weights in {folder} do not match the feature list")
        return cls(tuple(features), [np.array(layer.weights) for layer in layer_rows])

    def save(self, spark: SparkSession, folder: str) -> None:
        rows = [
            (layer_no, layer.tolist())
            for layer_no, layer in enumerate(self.layers, start=1)
        ]
        layers_df = create_small_dataframe(
            spark, rows, "layer_no int, weights array<array<double>>"
        )
        OutputFolder(folder).parquet(LAYERS_TABLE, layers_df.coalesce(1))

    def log_odds(self, matrix: np.ndarray) -> np.ndarray:
        result = np.empty(len(matrix))
        for chunk in iter_chunk_slices(len(matrix)):
            activations = matrix[chunk]
            for layer in self.layers:
                # Use einsum because matmul rounding depends on a row's position in the batch.
                logits = np.einsum("ij,jk->ik", activations, layer[:-1]) + layer[-1]
                activations = _sigmoid(logits)
            result[chunk] = logits[:, 0]
        return result

    def transform(self, df: DataFrame) -> DataFrame:
        log_odds = map_rows(self.log_odds, self.features, "double")
        return with_predictions_from_probability(
            df, with_pushdown_barrier(1 / (1 + exp(-log_odds)))
        )


def fit_network(
    examples: Examples,
    hidden_layers: Sequence[int],
    max_iterations: int,
    tolerance: float,
    seed: int,
) -> Network:
    """Train for up to ``max_iterations`` epochs.

    Training stops early once the mean cross-entropy converges to within ``tolerance``.
    """
    columns = list(map(quoted, examples.features))
    stats = examples.rows.agg(*map(avg, columns), *map(stddev_pop, columns)).first()
    means, stddevs = np.reshape(stats, (2, -1))
    stddevs[stddevs == 0] = 1.0

    def standardize(matrix: np.ndarray) -> np.ndarray:
        inputs = np.ones((len(matrix), len(columns) + 1), np.float32)
        inputs[:, :-1] = (matrix - means) / stddevs
        return inputs

    shapes = [
        (n_in + 1, n_out) for n_in, n_out in pairwise([len(columns), *hidden_layers, 1])
    ]
    rng = np.random.default_rng(seed % 2**64)
    initial_weights = [
        rng.uniform(-1, 1, n * m) * np.sqrt(6 / (n + m)) for n, m in shapes
    ]
    # The state's rows are the weights and Adam's first and second moments of the gradient.
    state = np.outer([1, 0, 0], np.concatenate(initial_weights))
    step_size = _INITIAL_LEARNING_RATE
    losses = []
    n_stalled = 0
    blocks = build_blocks(examples, standardize, _ROWS_PER_BLOCK, seed)
    # Task startup costs about as much as training on a block, so each task handles several blocks.
    # Results are summed in partition order, which keeps training reproducible across clusters.
    indexed_rdd = blocks.mapPartitionsWithIndex(
        lambda idx, partition: ((idx, block) for block in partition)
    )
    n_tasks = balanced_partition_count(
        examples.rows.sparkSession, examples.n_rows, _MAX_ROWS_PER_TASK
    )
    with cached(indexed_rdd.coalesce(n_tasks)) as cached_rdd:
        for iteration in range(max_iterations):
            results_rdd = cached_rdd.mapValues(
                partial(_train_on_block, shapes, state, step_size, iteration)
            )
            sorted_results = sorted(results_rdd.collect(), key=itemgetter(0))
            averages = sum(sums for _, sums in sorted_results) / examples.n_rows
            state, loss = averages[:-1].reshape(state.shape), averages[-1]
            n_stalled = (
                n_stalled + 1
                if loss > min(losses, default=np.inf) * (1 - _PLATEAU_THRESHOLD)
                else 0
            )
            losses.append(loss)
            if (
                len(losses) > _PATIENCE
                and np.ptp(losses[-_PATIENCE - 1 :]) <= tolerance
            ):
                break
            if n_stalled >= _PATIENCE:
                step_size, n_stalled = step_size / 2, 0

    layers = _layers(state[0].copy(), shapes)
    layers[0][:-1] /= stddevs[:, None]
    layers[0][-1] -= means @ layers[0][:-1]
    return Network(examples.features, layers)


def _sigmoid(logits: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    result = np.multiply(logits, _HALF, out)
    np.tanh(result, result)
    result *= _HALF
    result += _HALF
    return result


def _layers(
    flat_params: np.ndarray, shapes: Sequence[tuple[int, int]]
) -> list[np.ndarray]:
    """Split a flat parameter vector into one matrix view per layer."""
    end_offsets = np.cumsum([n * m for n, m in shapes])
    return [
        part.reshape(shape)
        for part, shape in zip(np.split(flat_params, end_offsets), shapes)
    ]


def _train_on_block(
    shapes: Sequence[tuple[int, int]],
    state: np.ndarray,
    step_size: float,
    iteration: int,
    block: Block,
) -> np.ndarray:
    """Run one epoch of minibatch Adam over a block's shuffled rows.

    Return the flattened state weighted by the row count, with the total loss appended.
    """
    state = state.astype(np.float32)
    order = block.random(iteration).permutation(len(block.actual))
    moments = state[1:]
    moment_updates = np.empty_like(state[1:])
    (weights, first_moment, second_moment), (grads, squared_grads) = (
        state,
        moment_updates,
    )
    layers = _layers(weights, shapes)
    layer_grads = _layers(grads, shapes)
    labels = block.actual[order, None].astype(np.float32)
    ema_rates = np.float32([[1 - _ADAM_BETA1], [1 - _ADAM_BETA2]]).repeat(
        len(weights), axis=1
    )
    log_odds = np.empty(labels.shape)
    batch_size = min(len(order) // _MIN_STEPS + 1, _MINIBATCH_SIZE)
    for step, start in enumerate(range(0, len(order), batch_size), start=1):
        batch = slice(start, start + batch_size)
        inputs = block.values.take(order[batch], axis=0)
        log_odds[batch] = _backpropagate(layers, inputs, labels[batch], layer_grads)
        np.square(grads, squared_grads)
        moment_updates -= moments
        # The moments start as simple averages, then switch to exponential moving averages.
        moment_updates *= ema_rates if iteration else np.maximum(ema_rates, 1 / step)
        moments += moment_updates
        weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    loss = (
        np.maximum(log_odds, 0)
        + np.log1p(np.exp(-np.abs(log_odds)))
        - labels * log_odds
    ).sum()
    return np.append(state.astype(np.float64) * len(order), loss)


def _backpropagate(
    layers: Sequence[np.ndarray],
    inputs: np.ndarray,
    labels: np.ndarray,
    grads: list[np.ndarray],
) -> np.ndarray:
    """Write the gradient of the batch's total loss to ``grads`` and return the log-odds.

    The last column of ``inputs`` is all ones, so the first layer's products include its biases.
    """
    logits = inputs.dot(layers[0])
    hidden_activations = []
    for layer in layers[1:]:
        hidden_activations.append(_sigmoid(logits, out=logits))
        logits = hidden_activations[-1].dot(layer[:-1])
        logits += layer[-1]
    errors = _sigmoid(logits) - labels
    for activations, layer, grad in zip(
        hidden_activations[::-1], layers[::-1], grads[::-1]
    ):
        activations.T.dot(errors, out=grad[:-1])
        np.add.reduce(errors, out=grad[-1])
        activations -= activations * activations
        activations *= errors.dot(layer[:-1].T)
        errors = activations
    inputs.T.dot(errors, out=grads[0])
    return logits
