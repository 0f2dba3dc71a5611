"""The seven learners, each an immutable set of hyperparameters with a ``fit`` method."""

import math
import warnings
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields, replace
from typing import Any, ClassVar, Self

from pyspark.ml import classification, regression
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tabscore.models.bagging import fit_forest
from tabscore.models.bayes import GaussianBayes
from tabscore.models.boosting import BoostedTrees, fit_boosted_trees
from tabscore.models.classifier import Classifier, Examples
from tabscore.models.forest import (
    AnyForest,
    PruningSpec,
    Forest,
    ForestStats,
    score_pruned_forests,
)
from tabscore.models.linear import LinearModel, LogisticModel, SupportVectorModel
from tabscore.models.mllib import export_forest
from tabscore.models.network import Network, fit_network
from tabscore.spec import SEED

ParamGrid = Mapping[str, Sequence]

# MLlib's maximum tree depth, used to represent "no limit".
UNLIMITED_DEPTH = 30

_FEATURES_PER_SPLIT = {"sqrt": math.sqrt, "log2": math.log2, "all": float}

# scikit-learn aliases for our settings, followed by its settings that MLlib does not support.
_SETTING_ALIASES = {
    "n_estimators": "n_trees",
    "min_samples_leaf": "min_leaf_rows",
    "min_samples_split": "min_split_rows",
    "max_features": "feature_subset",
    "random_state": "seed",
    "C": "c",
    "max_iter": "max_iterations",
    "hidden_layer_sizes": "hidden_layers",
}
_UNSUPPORTED_SETTINGS = (
    "solver",
    "kernel",
    "gamma",
    "activation",
    "alpha",
    "learning_rate_init",
)


class Learner(ABC):
    """A model type and its hyperparameters. ``default_grid`` is the default tuning grid."""

    name: ClassVar[str]
    default_grid: ClassVar[ParamGrid]
    is_iterative: ClassVar[bool] = True

    def fit(self, examples: Examples) -> Classifier:
        """Fit a classifier, or return a constant model if either class is missing."""
        if not examples.has_both_classes:
            return Forest.constant(
                examples.features, examples.n_rows, examples.n_positive
            )
        return self.seeded(SEED)._fit(examples)

    @abstractmethod
    def _fit(self, examples: Examples) -> Classifier: ...

    def normalized(self, n_features: int) -> Self:
        """Return a canonical form of this learner, so equivalent settings compare equal."""
        return self

    def shared_fit(self, candidates: Sequence[Self]) -> Self:
        """Return the learner to fit for tuning; candidates with equal results share one fit."""
        return self

    def score_candidates(
        self, classifier: Classifier, candidates: Sequence[Self], df: DataFrame
    ) -> DataFrame:
        """Score ``df`` with each candidate sharing this fit, adding its index as ``candidate``."""
        return classifier.transform(df).withColumn("candidate", lit(0))

    def candidate_shapes(
        self, classifier: Classifier, candidates: Sequence[Self]
    ) -> list[ForestStats]:
        """Return tree size stats per candidate sharing this fit; empty except for single trees."""
        return [ForestStats()] * len(candidates)

    def seeded(self, seed: int) -> Self:
        """Return this learner with ``seed`` applied if it is randomised and has no seed set."""
        return replace(self, seed=seed) if getattr(self, "seed", seed) is None else self


def _validate_tree_settings(n_trees: int, max_depth: int, min_leaf_rows: int) -> None:
    if n_trees < 1 or min_leaf_rows < 1 or not 0 <= max_depth <= UNLIMITED_DEPTH:
        raise ValueError(
            f"Need a tree, a row per leaf and a depth from 0 to {UNLIMITED_DEPTH}"
        )


@dataclass(frozen=True)
class RandomForest(Learner):
    """Random forest. ``histogram_mb`` limits how many node histograms a task builds at once."""

    name = "random_forest"
    default_grid = {
        "max_depth": (3, 5, 10),
        "feature_subset": ("sqrt", "log2"),
        "min_leaf_rows": (1, 2),
        "n_trees": (100, 200),
    }

    n_trees: int = 100
    max_depth: int = 5
    min_leaf_rows: int = 1
    feature_subset: str = "sqrt"
    bootstrap: bool = True
    seed: int | None = None
    min_split_rows: int = 2
    histogram_mb: int = 256

    def __post_init__(self) -> None:
        if self.feature_subset not in _FEATURES_PER_SPLIT:
            raise ValueError(
                f"feature_subset must be one of {list(_FEATURES_PER_SPLIT)}"
            )

    @property
    def _cut(self) -> PruningSpec:
        return PruningSpec(self.n_trees, self.max_depth, self.min_split_rows)

    def _fit(self, examples: Examples) -> AnyForest:
        _validate_tree_settings(self.n_trees, self.max_depth, self.min_leaf_rows)
        subset_size = math.ceil(
            _FEATURES_PER_SPLIT[self.feature_subset](len(examples.features))
        )
        forest = fit_forest(
            examples,
            n_trees=self.n_trees,
            max_depth=self.max_depth,
            min_leaf_rows=self.min_leaf_rows,
            features_per_split=max(subset_size, 1),
            bootstrap=self.bootstrap,
            histogram_mb=self.histogram_mb,
            seed=self.seed,
        )
        return forest.pruned(self._cut) if self.min_split_rows > 2 else forest

    def normalized(self, n_features: int) -> Self:
        sizes = {
            name: math.ceil(size_fn(n_features))
            for name, size_fn in _FEATURES_PER_SPLIT.items()
        }
        subset = next(
            name for name in sizes if sizes[name] == sizes[self.feature_subset]
        )
        return replace(self, feature_subset=subset)

    def shared_fit(self, candidates: Sequence[Self]) -> Self:
        """Return settings for the largest forest, which can be pruned to each candidate."""
        return replace(
            self,
            n_trees=max(candidate.n_trees for candidate in candidates),
            max_depth=max(candidate.max_depth for candidate in candidates),
            min_split_rows=min(candidate.min_split_rows for candidate in candidates),
        )

    def score_candidates(
        self, classifier: AnyForest, candidates: Sequence[Self], df: DataFrame
    ) -> DataFrame:
        return score_pruned_forests(
            df, classifier, [candidate._cut for candidate in candidates], "candidate"
        )


@dataclass(frozen=True)
class DecisionTree(Learner):
    """A single decision tree trained on all rows and features, split by Gini impurity."""

    name = "decision_tree"
    default_grid = {"max_depth": (5, 10, 15), "min_split_rows": (2, 5, 10)}

    max_depth: int = 5
    min_leaf_rows: int = 1
    seed: int | None = None
    min_split_rows: int = 2

    @property
    def _cut(self) -> PruningSpec:
        return PruningSpec(1, self.max_depth, self.min_split_rows)

    def _fit(self, examples: Examples) -> AnyForest:
        # On a 0/1 label, variance picks the same splits as Gini impurity. MLlib's classifier
        # would merge sibling leaves that predict the same class, losing their probabilities.
        estimator = regression.RandomForestRegressor(
            numTrees=1,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            featureSubsetStrategy="all",
            bootstrap=False,
            seed=self.seed,
            cacheNodeIds=self.max_depth > 5,
        )
        model = estimator.fit(examples.vectors())
        tree = export_forest(examples.rows.sparkSession, model, examples.features)
        return tree.pruned(self._cut) if self.min_split_rows > 2 else tree

    def shared_fit(self, candidates: Sequence[Self]) -> Self:
        """Return settings for the largest tree; splits are greedy, so it contains the others."""
        return replace(
            self,
            max_depth=max(candidate.max_depth for candidate in candidates),
            min_split_rows=min(candidate.min_split_rows for candidate in candidates),
        )

    def score_candidates(
        self, classifier: AnyForest, candidates: Sequence[Self], df: DataFrame
    ) -> DataFrame:
        return score_pruned_forests(
            df, classifier, [candidate._cut for candidate in candidates], "candidate"
        )

    def candidate_shapes(
        self, classifier: AnyForest, candidates: Sequence[Self]
    ) -> list[ForestStats]:
        (tree,) = classifier.parts()
        return [tree.pruned(candidate._cut).shape for candidate in candidates]


@dataclass(frozen=True)
class GradientBoosting(Learner):
    name = "gradient_boosting"
    default_grid = {
        "n_trees": (100, 200),
        "learning_rate": (0.01, 0.1),
        "max_depth": (3, 5, 7),
    }

    n_trees: int = 100
    learning_rate: float = 0.1
    max_depth: int = 3
    min_leaf_rows: int = 1
    seed: int | None = None

    def _fit(self, examples: Examples) -> BoostedTrees:
        _validate_tree_settings(self.n_trees, self.max_depth, self.min_leaf_rows)
        if not 0 < self.learning_rate <= 1:
            raise ValueError("The learning rate must be above 0 and at most 1")
        return fit_boosted_trees(examples, **vars(self))


@dataclass(frozen=True)
class _PenalisedLinear(Learner):
    """Base for L2-regularised learners: minimise ``||w||^2 / 2 + c * loss``, intercept excluded."""

    estimator: ClassVar[type]
    model: ClassVar[type[LinearModel]]

    c: float = 1.0
    max_iterations: int = 1000
    tolerance: float = 1e-7

    def _fit(self, examples: Examples) -> LinearModel:
        # MLlib averages the loss instead of summing it, so the penalty is divided by c * n.
        mllib_model = self.estimator(
            regParam=1 / (self.c * examples.n_rows),
            standardization=False,
            maxIter=self.max_iterations,
            tol=self.tolerance,
        ).fit(examples.vectors())
        weights = mllib_model.coefficients.toArray().tolist()
        return self.model(mllib_model.intercept, dict(zip(examples.features, weights)))


@dataclass(frozen=True)
class LogisticRegression(_PenalisedLinear):
    name = "logistic_regression"
    default_grid = {"c": (0.1, 1.0, 10.0)}
    estimator = classification.LogisticRegression
    model = LogisticModel


@dataclass(frozen=True)
class LinearSvm(_PenalisedLinear):
    name = "svm"
    default_grid = {"c": (0.1, 1.0, 10.0)}
    estimator = classification.LinearSVC
    model = SupportVectorModel

    tolerance: float = 1e-5


@dataclass(frozen=True)
class NaiveBayes(Learner):
    name = "naive_bayes"
    default_grid = {"var_smoothing": (1e-9, 1e-8, 1e-7)}
    is_iterative = False

    var_smoothing: float = 1e-9

    def fit(self, examples: Examples) -> GaussianBayes:
        """Fit the model. A missing class has no distribution, which results in null scores."""
        return self._fit(examples)

    def _fit(self, examples: Examples) -> GaussianBayes:
        return GaussianBayes.fit(examples, self.var_smoothing)


@dataclass(frozen=True)
class NeuralNetwork(Learner):
    """Sigmoid multilayer perceptron, trained to convergence or for ``max_iterations`` epochs."""

    name = "neural_network"
    default_grid = {"hidden_layers": ((50,), (100,), (50, 50))}

    hidden_layers: tuple[int, ...] = (50,)
    max_iterations: int = 1000
    tolerance: float = 1e-6
    seed: int | None = None

    def _fit(self, examples: Examples) -> Network:
        return fit_network(examples, **vars(self))


LEARNERS: dict[str, type[Learner]] = {
    learner.name: learner
    for learner in (
        RandomForest,
        LogisticRegression,
        DecisionTree,
        NaiveBayes,
        GradientBoosting,
        NeuralNetwork,
        LinearSvm,
    )
}


def normalize_setting_names(settings: Mapping[str, Any]) -> dict[str, Any]:
    """Resolve aliases in settings or a parameter grid; drop unsupported keys with a warning."""
    if unsupported := [name for name in settings if name in _UNSUPPORTED_SETTINGS]:
        warnings.warn(
            f"Ignoring settings that MLlib lacks: {', '.join(unsupported)}",
            stacklevel=2,
        )
    return {
        _SETTING_ALIASES.get(key, key): value
        for key, value in settings.items()
        if key not in unsupported
    }


def make_learner(model_type: str, **settings) -> Learner:
    """Create a learner for ``model_type``, raising an error for an unknown type or setting.

    Values may be given as parsed from config files: lists for tuples, ``None`` for no limit, and
    strings for numbers, since YAML parses ``1e-9`` as a string.
    """
    if model_type not in LEARNERS:
        raise ValueError(
            f"Unknown model type {model_type!r}; choose from {list(LEARNERS)}"
        )
    settings = normalize_setting_names(settings)
    for name, unlimited_value in (
        ("max_depth", UNLIMITED_DEPTH),
        ("feature_subset", "all"),
    ):
        if name in settings and settings[name] in (None, "None"):
            settings[name] = unlimited_value
    field_types = {field.name: field.type for field in fields(LEARNERS[model_type])}
    for name, value in settings.items():
        if isinstance(value, list):
            settings[name] = tuple(value)
        elif isinstance(value, str) and field_types.get(name) in (int, float):
            settings[name] = field_types[name](value)
    return LEARNERS[model_type](**settings)
