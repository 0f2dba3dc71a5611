"""Jobs that train, tune and compare models. Models are saved as ``<model type>_model``."""

from collections.abc import Sequence
from contextlib import nullcontext
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit, when

from tabscore.functions.sql_text import quoted
from tabscore.models.classifier import Classifier, Examples
from tabscore.models.forest import AnyForest
from tabscore.models.learners import (
    LEARNERS,
    Learner,
    LinearSvm,
    LogisticRegression,
    RandomForest,
)
from tabscore.models.model import FitFeatures, Model, prepare_examples, train
from tabscore.models.regression import LeastSquaresModel, fit_least_squares
from tabscore.models.tuning import (
    SCORINGS,
    Trial,
    Tuning,
    best_trial,
    grid_search,
    out_of_fold_scores,
    score_with_each,
)
from tabscore.operators.cleaning import clean_values
from tabscore.operators.metrics import binary_metrics, confusion_counts
from tabscore.operators.preparation import fit_preparation
from tabscore.operators.sampling import (
    TEST_FRACTION,
    stratified_folds,
    stratified_split,
)
from tabscore.plans.evaluation import (
    compute_classification_metrics,
    load_forest_importance,
    with_actual_amount,
)
from tabscore.session import run_concurrently
from tabscore.sources.inputs import Source, load_rows
from tabscore.sources.outputs import OutputFolder
from tabscore.sources.tables import require_columns, create_small_dataframe
from tabscore.sources.workspace import checkpoint, stage
from tabscore.spec import SEED, SURVEYS, TableSpec


def label_and_split(
    df: DataFrame, spec: TableSpec, test_share: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Label raw rows and assign each to ``train`` or ``test`` with a stratified split."""
    return stratified_split(
        spec.label.apply(df), spec.label.name, spec.keys, test_share, seed
    )


def build_training_table(
    df: DataFrame, spec: TableSpec, test_share: float, seed: int
) -> DataFrame:
    """Materialize the keys, cleaned predictors, label and ``split`` for reuse during training."""
    predictors = spec.predictors().answers
    require_columns(df, predictors)
    required_cols = map(quoted, [*spec.keys, *predictors, spec.label.name, "split"])
    return stage(
        clean_values(
            label_and_split(df, spec, test_share, seed).select(*required_cols),
            predictors,
        )
    )


def _get_test_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    return df.where("split = 'test'").withColumnRenamed(spec.label.name, "actual")


def get_model_path(output: str, model_type: str) -> str:
    return OutputFolder(output).location(f"{model_type}_model")


def save_and_reload_model(spark: SparkSession, model: Model, model_path: str) -> Model:
    """Save and reload a model, so that evaluation uses exactly what later runs will load."""
    model.save(spark, model_path)
    return Model.load(spark, model_path)


def train_model(
    spark: SparkSession,
    surveys: Source,
    output: str,
    learner: Learner = RandomForest(),
    spec: TableSpec = SURVEYS,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Fit one learner on the training set, then write and return ``scores`` for both splits.

    Also writes ``feature_importance`` for a forest or a decision tree.
    """
    df = build_training_table(load_rows(spark, surveys, spec), spec, test_share, seed)
    model_path = get_model_path(output, learner.name)
    learner = learner.seeded(seed)
    model = save_and_reload_model(
        spark, train(df.where("split = 'train'"), spec, learner), model_path
    )
    folder = OutputFolder(output)
    output_cols = [*spec.keys, spec.label.name, "split", "probability", "prediction"]

    def write_scores() -> DataFrame:
        return folder.parquet("scores", model.score(df).select(*output_cols))

    def write_importance() -> None:
        if isinstance(model.classifier, AnyForest):
            folder.json("feature_importance", load_forest_importance(spark, model_path))

    scores, _ = run_concurrently(spark, [write_scores, write_importance])
    return scores


def fit_weights(
    spark: SparkSession,
    surveys: Source,
    output: str,
    learner: LogisticRegression | LinearSvm = LogisticRegression(),
    spec: TableSpec = SURVEYS,
) -> DataFrame:
    """Fit a linear model on all rows and return its weights and final objective value.

    If either class is missing, the objective has no minimum: no model is saved and the result is
    empty.
    """
    features, examples = prepare_examples(
        spec.label.apply(load_rows(spark, surveys, spec)), spec
    )
    examples = examples.arranged()
    if not examples.has_both_classes:
        return create_small_dataframe(
            spark, [], "term string, weight double, n_rows bigint, objective double"
        )
    classifier = learner.fit(examples)
    Model(features, classifier, learner).save(
        spark, get_model_path(output, learner.name)
    )
    return classifier.terms(spark).select(
        "*",
        lit(examples.n_rows).cast("bigint").alias("n_rows"),
        lit(classifier.objective(examples.rows, learner.c)).alias("objective"),
    )


def fit_models(
    spark: SparkSession,
    surveys: Source,
    output: str,
    learners: Sequence[Learner] = tuple(learner() for learner in LEARNERS.values()),
    spec: TableSpec = SURVEYS,
    seed: int = SEED,
) -> list[str]:
    """Fit the learners concurrently on all rows and return the paths of the saved models.

    If either class is missing, no model is trained or saved.
    """
    _require_distinct_learner_types(learners)
    features, examples = prepare_examples(
        spec.label.apply(load_rows(spark, surveys, spec)), spec
    )
    if not examples.has_both_classes:
        return []
    seeded_learners = [learner.seeded(seed) for learner in learners]

    def save_model(learner: Learner, classifier: Classifier) -> str:
        model_path = get_model_path(output, learner.name)
        Model(features, classifier, learner).save(spark, model_path)
        return model_path

    fitted_pairs = zip(
        seeded_learners, _fit_concurrently(spark, seeded_learners, examples)
    )
    return run_concurrently(
        spark, [partial(save_model, *pair) for pair in fitted_pairs]
    )


def _fit_concurrently(
    spark: SparkSession, learners: Sequence[Learner], examples: Examples
) -> list[Classifier]:
    """Fit the learners concurrently, caching the rows and vectors if several learners use them."""
    arranged = examples.arranged()
    with (
        arranged.cached() if len(learners) > 1 else nullcontext(arranged)
    ) as shared_examples:
        return run_concurrently(
            spark, [partial(learner.fit, shared_examples) for learner in learners]
        )


def _require_distinct_learner_types(learners: Sequence[Learner]) -> None:
    if len({learner.name for learner in learners}) < len(learners):
        raise ValueError("Compare one learner of each type; tuning compares settings")


def fit_estimate(
    spark: SparkSession, surveys: Source, output: str, spec: TableSpec = SURVEYS
) -> str | None:
    """Fit a linear regression on the label's numeric source and return the saved model's path.

    Preprocessing is fitted on all rows, and the regression on rows with a non-null target. If there
    are none, no model is saved and the result is ``None``.
    """
    df = load_rows(spark, surveys, spec)
    features = fit_preparation(df, spec.predictors())
    train_df = features.apply(with_actual_amount(df, spec))
    regressor = fit_least_squares(train_df, features.names, "actual")
    if regressor is None:
        return None
    model_path = get_model_path(output, LeastSquaresModel.name)
    Model(features, regressor).save(spark, model_path)
    return model_path


def search_and_refit(
    labelled_df: DataFrame,
    spec: TableSpec,
    tuning: Tuning,
    fit_features: FitFeatures = fit_preparation,
    seed: int = SEED,
) -> tuple[Model, list[Trial], Examples]:
    """Cross-validate every candidate on the same folds, then refit the best on all input rows."""
    folds_df = stratified_folds(labelled_df, spec.label.name, spec.keys, tuning.n_folds)
    features, examples = prepare_examples(folds_df, spec, fit_features, keep=("fold",))
    examples = examples.arranged()
    trials = grid_search(examples, tuning, seed)
    best_learner = best_trial(trials).learner
    return Model(features, best_learner.fit(examples), best_learner), trials, examples


def build_trial_table(
    spark: SparkSession, trials: Sequence[Trial], tuning: Tuning
) -> DataFrame:
    """Return one row per candidate with its number, hyperparameters, mean score and ``is_best``."""
    rows = [
        {
            "candidate_no": candidate_no,
            **{param: getattr(trial.learner, param) for param in tuning.choices},
            f"mean_{tuning.scoring}": trial.mean_score,
            "is_best": trial is best_trial(trials),
        }
        for candidate_no, trial in enumerate(trials, start=1)
    ]
    trials_df = spark.createDataFrame(pa.Table.from_pylist(rows))
    bigint_cols = [name for name, dtype in trials_df.dtypes if dtype == "bigint"]
    return trials_df.withColumns(
        {name: col(name).cast("int") for name in bigint_cols}
    ).coalesce(1)


def tune_model(
    spark: SparkSession,
    surveys: Source,
    output: str,
    tuning: Tuning = Tuning(),
    spec: TableSpec = SURVEYS,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Tune hyperparameters on the training set and save the best model.

    Writes and returns ``candidates``, with ``test_accuracy`` set for the best candidate only.
    """
    df = build_training_table(load_rows(spark, surveys, spec), spec, test_share, seed)
    train_df = df.where("split = 'train'")
    model, trials, examples = search_and_refit(train_df, spec, tuning, seed=seed)
    model = save_and_reload_model(
        spark, model, get_model_path(output, tuning.model_type)
    )
    test_scores = model.score(_get_test_rows(df, spec))
    accuracy = binary_metrics(confusion_counts(test_scores)).first().accuracy
    candidates = build_trial_table(spark, trials, tuning).select(
        *tuning.choices,
        lit(examples.n_rows).cast("bigint").alias("n_train"),
        f"mean_{tuning.scoring}",
        "is_best",
        when(col("is_best"), accuracy).alias("test_accuracy"),
    )
    return OutputFolder(output).json("candidates", candidates)


def tune_on_all_rows(
    spark: SparkSession,
    surveys: Source,
    output: str,
    tuning: Tuning = Tuning(),
    spec: TableSpec = SURVEYS,
    seed: int = SEED,
) -> DataFrame:
    """Tune hyperparameters without a test set and save the best candidate, refitted on all rows.

    Writes and returns ``fold_results``: each candidate's score per fold and, for a decision tree,
    its depth and smallest leaf and split sizes. If a class has fewer rows than there are folds, the
    folds are not comparable and the result is empty.
    """
    labelled_df = spec.label.apply(load_rows(spark, surveys, spec))
    model, trials, examples = search_and_refit(labelled_df, spec, tuning, seed=seed)
    model.save(spark, get_model_path(output, tuning.model_type))
    folds_comparable = (
        min(examples.n_positive, examples.n_rows - examples.n_positive)
        >= tuning.n_folds
    )
    rows = [
        (candidate_no, fold, *trial.shapes[fold], trial.sizes[fold], score)
        for candidate_no, trial in enumerate(trials, start=1)
        for fold, score in trial.scores.items()
        if folds_comparable
    ]
    schema = f"""candidate_no int, fold int, depth int, smallest_leaf bigint,
        smallest_split bigint, n_test bigint, {tuning.scoring} double"""
    fold_scores = create_small_dataframe(spark, rows, schema)
    fold_results = fold_scores.join(
        build_trial_table(spark, trials, tuning), "candidate_no"
    )
    return OutputFolder(output).json("fold_results", fold_results.coalesce(1))


def cross_validate(
    spark: SparkSession,
    surveys: Source,
    output: str,
    learner: Learner = RandomForest(),
    spec: TableSpec = SURVEYS,
    n_folds: int = 5,
) -> DataFrame:
    """Write and return the ``out_of_fold`` scores. Also write ``fold_metrics`` and ``mean_metrics``."""
    folder = OutputFolder(output)
    label_col = spec.label.name
    labelled_df = spec.label.apply(load_rows(spark, surveys, spec))
    predictors = spec.predictors().answers
    require_columns(labelled_df, predictors)
    folds_df = stratified_folds(labelled_df, label_col, spec.keys, n_folds)
    # Materialize once: inlining the fold cutoffs makes the preprocessing code too large for the JIT.
    staged_df = stage(
        folds_df.select(*map(quoted, [*spec.keys, *predictors, label_col, "fold"]))
    )
    scores = folder.parquet(
        "out_of_fold", out_of_fold_scores(staged_df, spec, learner, n_folds)
    )
    fold_metrics = compute_classification_metrics(
        scores.withColumnRenamed(label_col, "actual"), ["fold"]
    )
    fold_metrics = folder.json("fold_metrics", fold_metrics)
    folder.json(
        "mean_metrics", fold_metrics.agg(*(avg(name).alias(name) for name in SCORINGS))
    )
    return scores


def compare_learners(
    spark: SparkSession,
    surveys: Source,
    output: str,
    learners: Sequence[Learner] = tuple(learner() for learner in LEARNERS.values()),
    spec: TableSpec = SURVEYS,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Fit the learners concurrently on one split; write and return the test-set ``comparison``."""
    _require_distinct_learner_types(learners)
    model_names = [learner.name for learner in learners]
    df = build_training_table(load_rows(spark, surveys, spec), spec, test_share, seed)
    features, examples = prepare_examples(df.where("split = 'train'"), spec)
    classifiers = _fit_concurrently(
        spark, [learner.seeded(seed) for learner in learners], examples
    )
    prepared_df = features.apply(_get_test_rows(df, spec), unseen="extra")
    test_df = checkpoint(prepared_df.select("actual", *map(quoted, features.names)))
    scored_df = score_with_each(
        test_df, dict(zip(model_names, classifiers)), "model_name"
    )
    metrics_df = compute_classification_metrics(
        scored_df.fillna(0, ["prediction"]), ["model_name"]
    )
    models_df = create_small_dataframe(
        spark, [(name,) for name in model_names], "model_name string"
    )
    zero_fill_cols = [name for name in metrics_df.columns if name != "roc_auc"]
    comparison = models_df.join(metrics_df, "model_name", "left").fillna(
        0, zero_fill_cols
    )
    return OutputFolder(output).json("comparison", comparison.coalesce(1))
