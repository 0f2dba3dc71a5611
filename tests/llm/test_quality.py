import math
from fractions import Fraction
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql.functions import col, expr

from tabscore.llm import queries
from tabscore.llm.quality import (
    RiskControlConfig,
    QualityRule,
    fit_cutoffs,
    evaluate_quality,
    max_allowed_rejections,
)
from tabscore.llm.signals import SIGNAL_COLUMNS, compute_signals
from tabscore.sources.tables import read_table
from tests.builders import collect_sorted_tuples
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, make_random_text

DOCS = "doc_id bigint, text string, lang string"
LABELS = "doc_id bigint, quality int"
SYMBOL_RISK_CONTROL = RiskControlConfig(
    rules=(QualityRule("symbols", "n_symbols", 1),), max_false_rejection=0.1
)


def tolerated(n: int, risk: Fraction, significance: Fraction) -> int:
    pmf = (
        math.comb(n, k) * risk**k * (1 - risk) ** (n - k)
        for k in range(int(n * risk) + 1)
    )
    return sum(cdf <= significance for cdf in accumulate(pmf)) - 1


def test_signals_match_brute_force(documents):
    rng = Random(0)
    fragments = ["a", "b", "é#", "🛒|", " ", " ", "\n", "\r\n", "\x0b", " ", "\x85"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 120))) for _ in range(400)]
    texts += [*EDGE_CASE_TEXTS, "a a a a", make_random_text(200_000, 1)]
    actual = compute_signals(documents(enumerate(texts))).select(
        "doc.doc_id", *SIGNAL_COLUMNS
    )
    assert collect_sorted_tuples(actual) == [
        (n, *brute_force.compute_quality_signals(text)) for n, text in enumerate(texts)
    ]


def test_binomial_bound_is_exact(table):
    sizes = [0, 1, 43, 44, 45, 300, 8000]
    actual = table("n bigint", zip(sizes)).select(
        "n", max_allowed_rejections(col("n"), 0.1, 0.01)
    )
    assert collect_sorted_tuples(actual) == [
        (n, tolerated(n, Fraction(1, 10), Fraction(1, 100))) for n in sizes
    ]


def test_fits_best_cutoff_per_stratum_within_risk_bound(cluttered, table):
    # (lang, symbol count, quality) for three strata: separable classes, overlapping classes, too few labels.
    examples = [("apart", n % 10, 1) for n in range(100)] + [("apart", 30, 0)] * 5
    examples += [(None, n, 1) for n in range(200)] + [
        (None, 100 + n // 3, 0) for n in range(300)
    ]
    examples += [("thin", 0, 1)] * 5 + [("thin", 300, 0)] * 5
    rows = [
        (n, make_random_text(60, n) + "#" * k, lang)
        for n, (lang, k, _) in enumerate(examples)
    ]
    labels = [(n, quality) for n, (*_, quality) in enumerate(examples)] + [
        (0, None),
        (None, 1),
    ]
    unlabelled = [(-1, make_random_text(60, 0) + "#" * 300, "new"), (None, None, None)]
    docs = cluttered(DOCS, rows + rows[-10:] * 20 + unlabelled)

    cutoffs = fit_cutoffs(docs, table(LABELS, labels + labels[:9]), SYMBOL_RISK_CONTROL)
    cutoff_by_stratum = {
        row.stratum: row.cutoffs["symbols"] for row in cutoffs.collect()
    }
    max_rejections = tolerated(200, Fraction(1, 10), Fraction(5, 100) / 3)
    assert cutoff_by_stratum == {
        '["apart"]': (19, 19.0, 100, 0, 5),
        "[null]": (
            199 - max_rejections,
            199.0 - max_rejections,
            200,
            max_rejections,
            3 * max_rejections,
        ),
    }
    evaluated_df = evaluate_quality(docs, cutoffs, SYMBOL_RISK_CONTROL)
    assert evaluated_df.select("doc.*").columns == docs.columns
    rejected = (
        evaluated_df.where("NOT kept")
        .groupBy("doc.lang", "base_failed")
        .count()
        .collect()
    )
    assert set(rejected) == {
        ("apart", False, 5),
        (None, False, 4 * max_rejections),
        (None, True, 1),
    }


@pytest.mark.parametrize("n_rows", [0, 2])
def test_applies_only_base_rule_without_labels(table, n_rows):
    docs = table(
        DOCS,
        [(49, make_random_text(49, 0), "en"), (50, make_random_text(50, 0), "en")][
            :n_rows
        ],
    )
    evaluated_df = evaluate_quality(docs, fit_cutoffs(docs, table(LABELS, [])))
    assert (
        collect_sorted_tuples(evaluated_df.select("doc.doc_id", "kept"))
        == [(49, False), (50, True)][:n_rows]
    )


def test_keeps_high_quality_sample_documents_without_python_udfs(
    spark, medium_tables, capsys
):
    evaluated_df = queries.quality_rules(spark, medium_tables)
    evaluated_df.where("kept").explain()
    plan = capsys.readouterr().out
    assert (
        "Python" not in plan
        and "Arrow" not in plan
        and plan.count("regexp_extract_all") == 1
    )
    labels = read_table(spark, medium_tables, "labels")
    labelled_df = evaluated_df.where("NOT base_failed").join(labels, "doc_id")
    retention_rates = dict(
        labelled_df.groupBy("quality").agg(expr("avg(int(kept))")).collect()
    )
    assert retention_rates[1] > 0.99 and retention_rates[0] < 0.1
