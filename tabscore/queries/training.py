"""Queries for model training, hyperparameter tuning and k-nearest-neighbour classification."""

from pyspark.sql import DataFrame, SparkSession

from tabscore.models import learners
from tabscore.models.forest import ForestStats
from tabscore.models.model import train
from tabscore.models.tuning import Tuning
from tabscore.operators.neighbours import NeighbourSearch
from tabscore.plans import ledger, training
from tabscore.plans.end_to_end import train_and_score
from tabscore.plans.neighbours import classify_by_neighbours, tune_neighbours
from tabscore.queries.features import AS_OF
from tabscore.queries.given import (
    read_surveys,
    read_raw_ledger_entries,
    read_deduplicated_applications,
)
from tabscore.settings import DEFAULT_SETTINGS, load_settings, run_job
from tabscore.sources.tables import read_table, table_path
from tabscore.sources.workspace import new_scratch_path, stage
from tabscore.spec import QUALIFIED, SURVEYS

LOGISTIC_TUNING = Tuning(learners.LogisticRegression.name)
TREE_TUNING = Tuning(
    learners.DecisionTree.name,
    grid=learners.DecisionTree.default_grid,
    fixed={"max_depth": 5, "min_leaf_rows": 2},
)
QUICK_SEARCH = NeighbourSearch(reach=0.7, quick=True)


def train_to_score_job(spark: SparkSession, tables: str) -> DataFrame:
    """Run the end-to-end pipeline with default settings: tune a forest and score all applications."""
    paths = {
        "uploads": table_path(tables, "survey_lines"),
        "renames": table_path(tables, "column_aliases"),
        "rules": table_path(tables, "field_rules"),
        "applications": table_path(tables, "applications"),
        "output": new_scratch_path(spark, "run"),
    }
    return run_job(spark, train_and_score, load_settings(DEFAULT_SETTINGS) | paths)


def _prepare_surveys_and_output(
    spark: SparkSession, tables: str
) -> tuple[DataFrame, str]:
    return read_table(spark, tables, "surveys"), new_scratch_path(spark, "training")


def model_training_job(spark: SparkSession, tables: str) -> DataFrame:
    """Cross-validate the accuracy of 24 forest candidates and evaluate the best on the test set."""
    return training.tune_model(spark, *_prepare_surveys_and_output(spark, tables))


def train_random_forest(spark: SparkSession, tables: str) -> DataFrame:
    """Train the default random forest and score the train and test sets."""
    return training.train_model(
        spark, *_prepare_surveys_and_output(spark, tables), learners.RandomForest()
    )


def train_decision_tree(spark: SparkSession, tables: str) -> DataFrame:
    """Train a small, interpretable decision tree and score the train and test sets."""
    return training.train_model(
        spark, *_prepare_surveys_and_output(spark, tables), learners.DecisionTree()
    )


def train_boosted_trees(spark: SparkSession, tables: str) -> DataFrame:
    """Train gradient-boosted trees and score the train and test sets."""
    learner = learners.GradientBoosting()
    return training.train_model(
        spark, *_prepare_surveys_and_output(spark, tables), learner
    )


def train_neural_network(spark: SparkSession, tables: str) -> DataFrame:
    """Train a neural network with one hidden layer and score the train and test sets."""
    learner = learners.NeuralNetwork()
    return training.train_model(
        spark, *_prepare_surveys_and_output(spark, tables), learner
    )


def train_logistic(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a logistic regression on all surveys and return its coefficients."""
    return training.fit_weights(spark, *_prepare_surveys_and_output(spark, tables))


def train_linear_svm(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a linear SVM on all surveys and return its coefficients."""
    return training.fit_weights(
        spark, *_prepare_surveys_and_output(spark, tables), learners.LinearSvm()
    )


def train_naive_bayes(spark: SparkSession, tables: str) -> DataFrame:
    """Train naive Bayes on all surveys and classify applications; unseen categories yield null."""
    surveys = read_surveys(spark, tables)
    output = new_scratch_path(spark, "training")
    model = train(QUALIFIED.apply(surveys), SURVEYS, learners.NaiveBayes())
    model.save(spark, training.get_model_path(output, learners.NaiveBayes.name))
    prepared = model.features.apply(read_deduplicated_applications(spark, tables))
    scored = model.classifier.transform(prepared)
    return scored.selectExpr("application_id", "score AS log_odds", "prediction")


def logistic_grid_search(spark: SparkSession, tables: str) -> DataFrame:
    """Grid-search three regularisation strengths, reporting accuracy on each of three folds."""
    fold_results = training.tune_on_all_rows(
        spark, *_prepare_surveys_and_output(spark, tables), LOGISTIC_TUNING
    )
    return fold_results.select(
        "candidate_no", "fold", "c", "n_test", "accuracy", "mean_accuracy", "is_best"
    )


def tree_tuning_job(spark: SparkSession, tables: str) -> DataFrame:
    """Report per-fold accuracy and tree statistics for nine max depth / min split size combinations."""
    fold_results = training.tune_on_all_rows(
        spark, *_prepare_surveys_and_output(spark, tables), TREE_TUNING
    )
    metric_columns = ("n_test", "accuracy", "mean_accuracy", "is_best")
    return fold_results.select(
        *TREE_TUNING.choices, "fold", *ForestStats._fields, *metric_columns
    )


def forest_cross_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Return the out-of-fold random forest prediction for each survey."""
    return training.cross_validate(
        spark, *_prepare_surveys_and_output(spark, tables)
    ).drop("score")


def learner_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Evaluate all seven learners on the same test set."""
    return training.compare_learners(
        spark, *_prepare_surveys_and_output(spark, tables)
    ).selectExpr(
        "model_name",
        "n_samples AS n_test",
        "tp + fn AS n_positive",
        "tp",
        "fp",
        "accuracy",
        "precision",
        "recall",
        "f1",
        "roc_auc",
    )


def train_on_ledger_features(spark: SparkSession, tables: str) -> DataFrame:
    """Train a forest on profile and ledger features to predict which businesses are high-value."""
    businesses = read_table(spark, tables, "businesses")
    entries = read_raw_ledger_entries(spark, tables)
    dataset = stage(ledger.build_business_value_table(businesses, entries, AS_OF))
    output = new_scratch_path(spark, "training")
    return training.train_model(spark, dataset, output, spec=ledger.BUSINESS_VALUE)


def _run_knn_classification(
    spark: SparkSession, tables: str, search: NeighbourSearch
) -> DataFrame:
    surveys_path = table_path(tables, "surveys")
    applications_path = table_path(tables, "applications")
    return classify_by_neighbours(
        spark, surveys_path, applications_path, new_scratch_path(spark, "votes"), search
    )


def knn_classify(spark: SparkSession, tables: str) -> DataFrame:
    """Classify applications by uniform and weighted votes of their five nearest surveys."""
    return _run_knn_classification(spark, tables, NeighbourSearch()).selectExpr(
        "application_id",
        "array_max(neighbours.distance) AS farthest_distance",
        "probability",
        "prediction",
        "weighted_probability",
    )


def knn_classify_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Classify applications with approximate k-NN (k=5), using one pass over the candidate cells."""
    return _run_knn_classification(spark, tables, QUICK_SEARCH).selectExpr(
        "application_id", "neighbours.id AS neighbour_ids", "probability", "prediction"
    )


def knn_grid_search(spark: SparkSession, tables: str) -> DataFrame:
    """Report cross-validated k-NN accuracy by distance metric, neighbour count and weighting."""
    return tune_neighbours(spark, *_prepare_surveys_and_output(spark, tables))
