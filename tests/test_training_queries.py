"""Test the training queries at full settings against reference fits and quality thresholds."""

import shutil
from functools import partial

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tabscore.models.model import Model
from tabscore.plans.training import fit_weights
from tabscore.queries import features, training
from tabscore.queries.statements import load_statements
from tabscore.session import run_concurrently, session_builder
from tabscore.sources.tables import table_path
from tabscore.spec import SURVEYS
from tests.comparison import run_sql
from tests.optimisers import (
    solve_hinge_weights,
    solve_logistic_weights,
    hinge_objective,
    logistic_objective,
)

STATEMENTS = load_statements()
PREDICTORS = list(SURVEYS.predictors().answers)
SMALL_TABLE_QUERIES = (
    training.train_linear_svm,
    training.logistic_grid_search,
    training.knn_grid_search,
    training.train_logistic,
    features.select_k_best,
)


def run_queries_concurrently(dirs_by_query: dict) -> dict:
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "8g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }

    def run_query(query) -> pd.DataFrame:
        return query(session, dirs_by_query[query]).toArrow().to_pandas()

    with session_builder().master("local[*]").config(
        map=spark_conf
    ).getOrCreate() as session:
        return dict(
            zip(
                dirs_by_query,
                run_concurrently(
                    session, [partial(run_query, query) for query in dirs_by_query]
                ),
            )
        )


@pytest.fixture(scope="module")
def prepared(small_tables) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the design matrix (intercept column first), labels as -1/1, and fold assignments."""
    query_names = ("survey_transform_job", "stratified_folds")
    rows = pd.merge(
        *(run_sql(STATEMENTS[name], small_tables).to_pandas() for name in query_names)
    )
    x = np.column_stack([np.ones(len(rows)), rows[PREDICTORS]])
    return x, 2 * rows.qualified_status.to_numpy() - 1, rows.fold.to_numpy()


@pytest.mark.parametrize(
    "query",
    [training.train_logistic, training.train_linear_svm, training.logistic_grid_search],
)
def test_single_class_input_returns_no_weights(spark, small_tables, tmp_path, query):
    positives = run_sql(
        "SELECT * REPLACE (9e3 AS daily_sales) FROM surveys", small_tables
    )
    pq.write_table(positives, tmp_path / "surveys.parquet")
    assert query(spark, str(tmp_path)).isEmpty()


def test_fitted_weights_are_saved_with_their_features(spark, small_tables, tmp_path):
    terms_df = fit_weights(spark, table_path(small_tables, "surveys"), str(tmp_path))
    copied_dir = shutil.copytree(
        tmp_path / "logistic_regression_model", tmp_path / "elsewhere"
    )
    loaded_model = Model.load(spark, str(copied_dir))
    assert loaded_model.features.names == PREDICTORS
    assert (
        loaded_model.classifier.terms(spark).collect()
        == terms_df.select("term", "weight").collect()
    )


@pytest.fixture(scope="module")
def labels(medium_tables) -> pd.DataFrame:
    sql = """SELECT DISTINCT application_id,
        if(daily_sales >= 5000 AND NOT isnan(daily_sales), 1, 0) AS label FROM applications"""
    return run_sql(sql, medium_tables).to_pandas()
