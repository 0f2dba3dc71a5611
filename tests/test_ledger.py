from tabscore.plans import ledger
from tests.builders import collect_sorted_tuples


def test_rollup_partition_count_scales_with_entry_count(spark, monkeypatch, capsys):
    businesses_df = spark.range(8).toDF("business_id")
    entries_df = spark.range(700).selectExpr("id % 600 AS entry_id")
    entries_df = entries_df.selectExpr(
        "*", "entry_id % 7 AS business_id", "string(entry_id % 5) AS way"
    )
    rollups = ledger.possible_rollups(entries_df, ["entry_id", "business_id"])
    expected = collect_sorted_tuples(
        ledger.with_ledger_rollups(businesses_df, entries_df, rollups)
    )
    monkeypatch.setattr(ledger, "ENTRIES_PER_TASK", 55)
    actual_df = ledger.with_ledger_rollups(businesses_df, entries_df, rollups)
    actual_df.explain()
    plan = capsys.readouterr().out
    assert ", 13), REPARTITION_BY_NUM" in plan[plan.index("Expand") :]
    assert (
        collect_sorted_tuples(actual_df) == expected
        and sum(row[1] for row in expected) == 600
    )
