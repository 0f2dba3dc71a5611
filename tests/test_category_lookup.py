from tabscore.operators.encoding import category_counts
from tabscore.operators.preparation import fit_encoders
from tests.builders import collect_sorted_tuples


def test_lookup_codegen_size_is_independent_of_vocabulary_size(spark, capsys):
    line_counts = []
    for n_values in (3, 200):
        df = spark.range(400).selectExpr(
            "id", f"concat(' ', 100 + id % {n_values}) AS kind"
        )
        encoded_df = fit_encoders(df, ["kind"]).apply(df)
        assert collect_sorted_tuples(encoded_df) == [
            (row_id, row_id % n_values) for row_id in range(400)
        ]
        encoded_df.select("kind").explain("codegen")
        line_counts.append(capsys.readouterr().out.count("\n"))
    assert line_counts[0] == line_counts[1]


def test_category_counts_aggregates_raw_values_before_trimming(table, capsys):
    df = table("kind string", [("a",), (" a",), ("a",), (None,), ("\t",)])
    counts_df = category_counts(df, ["kind"])
    counts_df.explain()
    plan = capsys.readouterr().out
    assert "trim" not in plan[plan.index("partial_count") :]
    assert sorted(counts_df.collect()) == [("kind", "a", 3), ("kind", "missing", 2)]
