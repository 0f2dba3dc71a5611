"""A classifier bundled with its feature list, providing everything needed to score raw rows."""

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from tabscore.functions.sql_text import quoted
from tabscore.models.bayes import GaussianBayes
from tabscore.models.boosting import BoostedTrees
from tabscore.models.classifier import Classifier, Examples
from tabscore.models.forest import Forest, LargeForest, load_forest
from tabscore.models.learners import Learner, make_learner
from tabscore.models.linear import LogisticModel, SupportVectorModel
from tabscore.models.mllib import BoostedTreesModel, NetworkModel
from tabscore.models.network import Network
from tabscore.models.regression import LeastSquaresModel
from tabscore.operators.features import FeatureList, UnseenPolicy
from tabscore.operators.preparation import fit_preparation
from tabscore.session import run_concurrently
from tabscore.sources.feature_store import load_features, save_features
from tabscore.sources.files import glob_paths
from tabscore.sources.outputs import OutputFolder
from tabscore.sources.tables import create_small_dataframe
from tabscore.spec import TableSpec

FitFeatures = Callable[[DataFrame, TableSpec], FeatureList]

# Maps the format name in a saved model's metadata to its classifier class.
MODEL_FORMATS = {
    "forest": Forest,
    "logistic": LogisticModel,
    "support_vectors": SupportVectorModel,
    "gaussian_bayes": GaussianBayes,
    "boosted_steps": BoostedTrees,
    "boosted_trees": BoostedTreesModel,
    "network": NetworkModel,
    "network_layers": Network,
    "least_squares": LeastSquaresModel,
}
_METADATA_TABLE = "model_record"
_METADATA_SCHEMA = (
    "format string, model_type string, settings string, files array<string>"
)


def _list_data_files(spark: SparkSession, folder: str) -> list[str]:
    """List a model's data file names. Each contains the ID of the write that produced it."""
    patterns = (f"{folder}/saved_*/part-*", f"{folder}/saved_*/*/part-*")
    paths = (path for pattern in patterns for path in glob_paths(spark, pattern))
    return sorted(path.rpartition("/")[2] for path in paths)


@dataclass(frozen=True)
class Model:
    """A feature list and classifier. ``learner`` holds the training settings, if known."""

    features: FeatureList
    classifier: Classifier
    learner: Learner | None = None

    @property
    def model_type(self) -> str | None:
        return self.learner.name if self.learner else None

    def score(self, df: DataFrame, unseen: UnseenPolicy = "extra") -> DataFrame:
        """Add the feature, ``score``, ``probability`` and ``prediction`` columns to raw rows.

        With ``unseen="null"``, rows containing an unseen category are dropped. Scoring is a
        projection, so it needs no shuffle and also works on streaming DataFrames.
        """
        if unseen == "null":
            return self.classifier.transform(self.features.scorable_rows(df))
        return self.classifier.transform(self.features.apply(df, unseen))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the features and classifier, then commit by writing a manifest of their files."""
        run_concurrently(
            spark,
            [
                lambda: save_features(spark, self.features, folder),
                lambda: self.classifier.save(spark, folder),
            ],
        )
        classifier_cls = (
            Forest
            if isinstance(self.classifier, LargeForest)
            else type(self.classifier)
        )
        format_name = next(
            name
            for name, format_cls in MODEL_FORMATS.items()
            if format_cls is classifier_cls
        )
        learner_info = (None, None)
        if self.learner:
            learner_info = (self.learner.name, json.dumps(asdict(self.learner)))
        metadata = (format_name, *learner_info, _list_data_files(spark, folder))
        OutputFolder(folder).json(
            _METADATA_TABLE, create_small_dataframe(spark, [metadata], _METADATA_SCHEMA)
        )

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        folder: str,
        classifier_cls: type[Classifier] | None = None,
    ) -> "Model":
        """Load a model, raising an error if any file is missing or comes from a different save.

        ``classifier_cls`` selects the classifier to read from a folder that was not written by
        ``save``. By default, such a folder is assumed to contain a forest.
        """
        learner = None
        metadata_path = OutputFolder(folder).location(_METADATA_TABLE)
        if glob_paths(spark, metadata_path):
            metadata = spark.read.json(metadata_path, _METADATA_SCHEMA).first()
            if metadata is None or metadata.files != _list_data_files(spark, folder):
                raise ValueError(f"The model in {folder} was only partly saved")
            if classifier_cls not in (None, MODEL_FORMATS[metadata.format]):
                raise ValueError(
                    f"The model in {folder} is stored as {metadata.format}"
                )
            classifier_cls = MODEL_FORMATS[metadata.format]
            if metadata.model_type:
                learner = make_learner(
                    metadata.model_type, **json.loads(metadata.settings)
                )
        features = load_features(spark, folder)
        load_classifier = (
            load_forest if classifier_cls in (None, Forest) else classifier_cls.load
        )
        return cls(features, load_classifier(spark, folder, features.names), learner)


def prepare_examples(
    df: DataFrame,
    spec: TableSpec,
    fit_features: FitFeatures = fit_preparation,
    keep: tuple[str, ...] = (),
) -> tuple[FeatureList, Examples]:
    """Fit features on the predictors of labelled training data, then apply them to that data."""
    features = fit_features(df, spec.predictors())
    prepared_df = features.apply(df).selectExpr(
        *spec.keys, *keep, *map(quoted, features.names), f"{spec.label.name} AS actual"
    )
    return features, Examples(prepared_df, spec.keys, tuple(features.names))


def train(df: DataFrame, spec: TableSpec, learner: Learner) -> Model:
    """Fit the feature preprocessing and the learner on labelled data."""
    features, examples = prepare_examples(df, spec)
    if learner.is_iterative:
        examples = examples.arranged()
    return Model(features, learner.fit(examples), learner)
