import csv
import io
import random
import sys
from datetime import date

import pytest
from pyspark.sql.functions import col

from tabscore.functions import business
from tabscore.functions.csv_fields import plain_number, split_fields
from tabscore.functions.labels import LabelRule
from tabscore.functions.missing import WHITESPACE, filled_category, is_blank, trimmed
from tabscore.functions.sql_text import double_literal, quoted, text_literal
from tests.builders import collect_sorted_tuples


def evaluate_expression(table, dtype, values, expression):
    df = table(f"id int, x {dtype}", enumerate(values)).select(
        "id", expression(col("x"))
    )
    return [value for _, value in collect_sorted_tuples(df)]


def test_whitespace_matches_unicode_white_space_property():
    python_whitespace = {
        chr(code) for code in range(sys.maxunicode) if chr(code).isspace()
    }
    assert set(WHITESPACE) == python_whitespace - set("\x1c\x1d\x1e\x1f")


def test_trimming_removes_only_whitespace(table):
    texts = [f"{space}a b{space}" for space in WHITESPACE]
    texts += [
        "",
        "a",
        "~a ",
        "\u200ba\u200b",
        "é ",
        " é",
        "\x1fa",
        "a\u3000",
        "à",
        WHITESPACE,
    ]
    assert evaluate_expression(table, "string", texts, trimmed) == [
        text.strip(WHITESPACE) for text in texts
    ]
    assert evaluate_expression(table, "string", texts, is_blank) == [
        not t.strip(WHITESPACE) for t in texts
    ]


def test_null_and_blank_categories_are_filled_with_placeholder(table):
    filled = evaluate_expression(
        table, "string", [None, "", "\t", " Mall"], filled_category
    )
    assert filled == ["missing", "missing", "missing", "Mall"]


@pytest.mark.parametrize(
    ("inclusive", "labels"), [(True, [0, 1, 1, 0, 0]), (False, [0, 0, 1, 0, 0])]
)
def test_label_rule_handles_threshold_boundary_and_missing_values(
    table, inclusive, labels
):
    rule = LabelRule("label", "x", 5000, inclusive)
    sales = [4999.0, 5000.0, 5001.0, None, float("nan")]
    assert (
        evaluate_expression(table, "double", sales, lambda _: rule.column()) == labels
    )


def test_csv_round_trip_preserves_fields(table):
    rng = random.Random(1)
    records = [
        ["".join(rng.choices('a,"\\ é', k=rng.randrange(5))) for _ in range(i % 6 + 1)]
        for i in range(300)
    ]
    records.append(['very "long", ' * 20_000, ""])
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert (
        evaluate_expression(
            table, "string", buffer.getvalue().splitlines(), split_fields
        )
        == records
    )


def test_fields_with_malformed_quotes_are_preserved_verbatim(table):
    lines = ['a"b,"c', '"a"b,c']
    assert evaluate_expression(table, "string", lines, split_fields) == [
        ['a"b', '"c'],
        ['"a"b', "c"],
    ]


def test_plain_number_parses_only_finite_decimal_numbers(table):
    valid_inputs = {
        "+7.0": 7.0,
        "007": 7.0,
        "1.2e+03": 1200.0,
        ".5": 0.5,
        "5.": 5.0,
        "-1E2": -100.0,
    }
    invalid_inputs = [
        "3d",
        "12,500",
        "1_000",
        "0x1",
        "٣",
        "1e999",
        "inf",
        ".",
        "1e",
        "1.2.3",
        None,
    ]
    parsed = evaluate_expression(
        table, "string", [*valid_inputs, *invalid_inputs], plain_number
    )
    assert parsed == [*valid_inputs.values(), *[None] * len(invalid_inputs)]


def test_invalid_dates_and_times_parse_to_null(table):
    dates = [
        " 2024-02-29\t",
        "2023-02-29",
        "2024-2-9",
        "0000-01-01",
        "2024-01-01 10:00",
        None,
    ]
    parsed = evaluate_expression(table, "string", dates, business.strict_date)
    assert parsed == [date(2024, 2, 29)] + [None] * 5
    times = ["23:59:59 ", "24:00:00", "07:75:00", "7:00:00", "8am", None]
    assert (
        evaluate_expression(table, "string", times, business.strict_hour)
        == [23] + [None] * 5
    )


def test_literals_and_identifiers_round_trip_through_sql_parser(spark):
    text = "it's \\ ${env:HOME} `x` 🛒"
    number = 0.1 + 0.2
    aliased_expr = f"{text_literal(text)} AS {quoted('a.`b')}"
    df = spark.range(1).selectExpr(aliased_expr, double_literal(number))
    assert tuple(df.first()) == (text, number)
    assert df.columns[0] == "a.`b"
