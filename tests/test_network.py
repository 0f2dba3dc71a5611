import numpy as np
import pytest

from tabscore.models.classifier import Examples
from tabscore.models.learners import NeuralNetwork
from tabscore.models.network import Network, _backpropagate
from tests.work import count_tasks


def test_learns_nonlinear_boundary_across_partitions_in_few_epochs(table):
    points = np.random.default_rng(0).normal(size=(24_000, 2))
    rows = [
        (n, a, 40 + 10 * b, int(a * b > 0)) for n, (a, b) in enumerate(points.tolist())
    ]
    df = table("id int, a double, b double, actual int", rows)
    examples = Examples(df, ("id",), ("a", "b")).arranged()
    assert examples.rows.rdd.getNumPartitions() > 1
    scored_df = NeuralNetwork(max_iterations=15).fit(examples).transform(df)
    assert scored_df.selectExpr("avg(int(prediction = actual))").first()[0] > 0.95


def test_score_is_independent_of_batch_size_and_row_position():
    rng = np.random.default_rng(0)
    network = Network((), [rng.normal(size=(16, 50)), rng.normal(size=(51, 1))])
    row = rng.normal(size=15)
    scores = np.hstack(
        [network.log_odds(np.tile(row, (n, 1))) for n in (1, 2, 7, 257, 1000)]
    )
    assert len(set(scores)) == 1


def test_task_count_scales_with_cores_without_changing_weights(spark, monkeypatch):
    columns = (
        "id",
        "sin(id) AS a",
        "cos(3 * id) AS b",
        "int(sin(id) > cos(3 * id)) AS actual",
    )
    df = spark.range(4000, numPartitions=20).selectExpr(*columns)
    examples = Examples(df, ("id",), ("a", "b"))
    weights = []
    n_tasks = {}

    def fit() -> None:
        layers = NeuralNetwork(max_iterations=10).fit(examples).layers
        weights.append([layer.tolist() for layer in layers])

    for n_cores in (20, 3):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", n_cores)
        n_tasks[n_cores] = count_tasks(spark, fit)
    assert 0 < n_tasks[3] < 60 < n_tasks[20]
    assert weights[0] == weights[1]


@pytest.mark.parametrize(
    "shapes", [[(4, 1)], [(4, 5), (6, 1)], [(4, 5), (6, 2), (3, 1)]]
)
def test_backpropagation_gradients_match_finite_differences(shapes):
    rng = np.random.default_rng(0)
    layers = [rng.normal(size=s) for s in shapes]
    gradients = [np.empty(s) for s in shapes]
    inputs = rng.normal(size=(9, 3))
    labels = rng.integers(2, size=9)
    _backpropagate(layers, np.c_[inputs, np.ones(9)], labels[:, None], gradients)

    def compute_loss() -> float:
        log_odds = Network((), layers).log_odds(inputs)
        return (np.logaddexp(0, log_odds) - labels * log_odds).sum()

    for layer, gradient in zip(layers, gradients):
        for index in np.ndindex(layer.shape):
            base_loss = compute_loss()
            layer[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )
