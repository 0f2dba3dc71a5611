"""Quality rules with cutoffs calibrated to bound the false rejection rate.

For every stratum and rule, each candidate cutoff is tested on a labelled holdout with an exact
binomial test. The null hypothesis is that its false rejection rate exceeds the rule's risk budget.
A rule's candidates are nested, so testing them from lenient to strict needs no multiple-testing
correction; Bonferroni correction is applied across rules and strata. Of the certified cutoffs,
the one that best separates bad documents from good ones is selected.
This is the learn-then-test scheme of Angelopoulos et al. (2021). Everything runs in Spark SQL.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    exp,
    expr,
    floor,
    lead,
    least,
    lit,
    log,
    map_from_entries,
    posexplode,
    sequence,
    struct,
    to_json,
    when,
)

from tabscore.functions.sql_text import quoted
from tabscore.llm.signals import SIGNAL_COLUMNS, compute_signals
from tabscore.operators.joins import join_lookup
from tabscore.sources.workspace import stage

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_BASE_FAILED_SQL = (
    f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
)
_POOLED_STRATUM = "thin strata"


@dataclass(frozen=True)
class QualityRule:
    """A rule that rejects texts whose ``score`` (SQL over the signals) exceeds a cutoff.

    Candidate cutoffs are the multiples of ``step``, fixed independently of the labels.
    """

    name: str
    score: str
    step: float
    n_steps: int = 400

    def level(self) -> Column:
        """Return the index of the strictest candidate cutoff that the text passes."""
        return least(ceil(expr(self.score) / self.step), lit(self.n_steps + 1))


DEFAULT_RULES = (
    QualityRule("symbols", "n_symbols / greatest(word_chars, 1)", 0.0025),
    QualityRule("repeated_lines", "n_dup_lines / greatest(n_words, 1)", 0.001),
    QualityRule("repeated_words", "n_repeat_words / greatest(n_words, 1)", 0.0025),
    QualityRule("long_words", "word_chars / greatest(n_words, 1)", 0.1),
)


@dataclass(frozen=True)
class RiskControlConfig:
    """Quality rules, stratification columns and the per-stratum false rejection bound.

    With probability ``confidence`` over the holdout, the rules together reject at most
    ``max_false_rejection`` of the good documents that pass the base rule, in all strata at once.
    """

    rules: tuple[QualityRule, ...] = DEFAULT_RULES
    strata: tuple[str, ...] = ("lang",)
    max_false_rejection: float = 0.1
    confidence: float = 0.95

    def __post_init__(self):
        if not (
            self.rules
            and 0 < self.max_false_rejection < 1
            and 0.5 < self.confidence < 1
        ):
            raise ValueError(
                "Give a rule, a risk between 0 and 1, and a confidence above a half"
            )

    def stratum(self) -> Column:
        values = [col(f"doc.{quoted(name)}").cast("string") for name in self.strata]
        return to_json(array(*values))


def max_allowed_rejections(n_good: Column, risk: float, alpha: float) -> Column:
    """Return the largest k with P(Binomial(n_good, risk) <= k) <= alpha, or -1 if there is none.

    ``alpha`` must be below 0.5.
    """

    def add_term(acc: Column, k: Column) -> Column:
        tail = acc.tail + exp(acc.log_mass)
        log_mass = (
            acc.log_mass + log((n_good - k) / (k + 1)) + math.log(risk / (1 - risk))
        )
        largest = when(tail <= alpha, k).otherwise(acc.largest)
        return struct(
            tail.alias("tail"), log_mass.alias("log_mass"), largest.alias("largest")
        )

    initial = struct(
        lit(0.0).alias("tail"),
        (n_good * math.log1p(-risk)).alias("log_mass"),
        lit(-1).cast("bigint").alias("largest"),
    )
    return aggregate(sequence(lit(0), floor(n_good * risk)), initial, add_term).largest


def _holdout_counts(
    docs: DataFrame, labels: DataFrame, config: RiskControlConfig
) -> DataFrame:
    """Count good and bad labelled documents that pass the base rule, by stratum, rule and level."""
    doc_labels = (
        labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
        .groupBy("doc_id")
        .agg((F.max("quality") > 0).alias("_good"))
    )
    columns = map(quoted, dict.fromkeys(["doc_id", "text", *config.strata]))
    holdout = compute_signals(
        join_lookup(docs.select(*columns), doc_labels, ["doc_id"], "inner")
    )
    # Duplicate rows are not independent samples, so they are dropped before counting.
    examples = holdout.where(f"NOT ({_BASE_FAILED_SQL})").select(
        "doc.doc_id",
        col("doc._good").alias("good"),
        config.stratum().alias("stratum"),
        array(*(rule.level() for rule in config.rules)).alias("levels"),
    )
    return (
        examples.distinct()
        .select("good", "stratum", posexplode("levels").alias("rule", "level"))
        .groupBy("stratum", "rule", "level")
        .agg(expr("count_if(good) AS n_good"), expr("count_if(NOT good) AS n_bad"))
    )


def fit_cutoffs(
    docs: DataFrame, labels: DataFrame, config: RiskControlConfig = RiskControlConfig()
) -> DataFrame:
    """Fit cutoffs, returning one row per ``stratum`` that has at least one certified cutoff.

    ``cutoffs`` maps each rule name to the candidate index ``level``, its ``value``, and the holdout
    counts ``n_good``, ``good_rejected`` and ``bad_rejected``. ``labels`` has ``doc_id`` and
    ``quality`` (0 or 1); null labels are ignored, and a document with conflicting labels counts as
    good. Strata with too few good documents to certify a cutoff are pooled, as recorded in
    ``tested_as``. Null is treated as a regular stratum value.
    """
    counts = stage(_holdout_counts(docs, labels, config))
    n_tests = max(1, counts.select("stratum").distinct().count()) * len(config.rules)
    risk = config.max_false_rejection / len(config.rules)
    alpha = (1 - config.confidence) / n_tests
    n_good = F.sum("n_good").over(Window.partitionBy("stratum", "rule"))
    is_testable = n_good >= math.log(alpha, 1 - risk)
    counts = counts.withColumn(
        "tested_as", when(is_testable, col("stratum")).otherwise(_POOLED_STRATUM)
    )

    test_window = Window.partitionBy("tested_as", "rule")
    desc_window = test_window.orderBy(desc("level"))
    # Each row is a candidate that rejects its level and all higher ones. The cutoff is the
    # midpoint between that level and the next lower observed level.
    lower_level = coalesce(lead("level").over(desc_window), col("level") - 1)
    candidates = (
        counts.groupBy("tested_as", "rule", "level")
        .agg(F.sum("n_good").alias("good"), F.sum("n_bad").alias("bad"))
        .select(
            "tested_as",
            "rule",
            "good",
            floor((col("level") + lower_level) / 2).alias("level"),
            F.sum("good").over(desc_window).alias("good_rejected"),
            F.sum("bad").over(desc_window).alias("bad_rejected"),
        )
    )
    candidate_sql = "struct(bad_rejected - good_rejected AS gain, level, good_rejected, bad_rejected)"
    best_sql = "array_max(filter(candidates, c -> c.gain > 0 AND c.good_rejected <= tolerated))"
    selected = (
        candidates.groupBy("tested_as", "rule")
        .agg(
            F.sum("good").alias("n_good"),
            expr(f"collect_list({candidate_sql}) AS candidates"),
        )
        .withColumn("tolerated", max_allowed_rejections(col("n_good"), risk, alpha))
        .selectExpr("tested_as", "rule", "n_good", f"inline(array({best_sql}))")
        .where("level IS NOT NULL")
    )
    rule_name = lit([rule.name for rule in config.rules])[col("rule")]
    value = lit([float(rule.step) for rule in config.rules])[col("rule")] * col("level")
    cutoff = struct(
        "level", value.alias("value"), "n_good", "good_rejected", "bad_rejected"
    )
    cutoff_map = map_from_entries(collect_list(struct(rule_name, cutoff))).alias(
        "cutoffs"
    )
    strata = counts.select("stratum", "tested_as").distinct()
    return stage(
        strata.join(selected.groupBy("tested_as").agg(cutoff_map), "tested_as")
    )


def evaluate_quality(
    docs: DataFrame, cutoffs: DataFrame, config: RiskControlConfig = RiskControlConfig()
) -> DataFrame:
    """Apply the base rule and the fitted cutoffs to each document.

    Returns the input row as the struct ``doc``, its signals, ``base_failed``, ``kept`` and
    ``failed_rules``. The base rule rejects texts of under 50 words (including null and empty ones)
    and texts with over half their words in repeated windows. Strata without cutoffs are checked
    against the base rule only. Rows are evaluated independently, so duplicate rows and null ids
    need no special handling.
    """
    signals = compute_signals(docs).withColumn("stratum", config.stratum())
    failures = [
        when(rule.level() > col("cutoffs")[rule.name].level, rule.name)
        for rule in config.rules
    ]
    evaluated = join_lookup(
        signals, cutoffs.select("stratum", "cutoffs"), ["stratum"]
    ).withColumns(
        {
            "base_failed": expr(_BASE_FAILED_SQL),
            "failed_rules": array_compact(array(*failures)),
        }
    )
    is_kept = expr("NOT base_failed AND size(failed_rules) = 0").alias("kept")
    return evaluated.select(
        "doc", *SIGNAL_COLUMNS, "base_failed", is_kept, "failed_rules"
    )
