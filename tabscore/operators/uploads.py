"""Parse the lines of uploaded CSV files into typed records.

Uploads have different headers, which Spark's CSV reader cannot reconcile in one scan. They are
handled as a table of lines instead: ``file_id``, ``line_no`` (1 is the header) and ``line_text``.
Each line is parsed independently, so one large file parallelizes as well as many small ones.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_distinct,
    explode,
    expr,
    get,
    ifnull,
    isnull,
    lit,
    map_filter,
    map_from_arrays,
    posexplode,
    size,
    transform,
    when,
)

from tabscore.functions.barriers import with_pushdown_barrier
from tabscore.functions.csv_fields import (
    FIELD_TYPES,
    normalize_fields,
    infer_type_index,
    plain_number,
    split_fields,
)
from tabscore.functions.missing import is_blank
from tabscore.functions.sql_text import quoted
from tabscore.operators.joins import join_lookup
from tabscore.sources.workspace import checkpoint
from tabscore.spec import TableSpec

LINE_KEYS = ("file_id", "line_no")


def _parse_headers(lines: DataFrame) -> DataFrame:
    names = with_pushdown_barrier(split_fields(col("line_text"))).alias("names")
    return lines.where("line_no = 1").select("file_id", names)


def _resolve_header_positions(
    fields: Sequence[str], renames: Mapping[str, str]
) -> tuple[Column, Column]:
    """Return the renamed header and each field's first position in it (1-based, 0 if absent)."""
    renamed = col("names")
    if renames:
        rename_map = map_from_arrays(lit(list(renames)), lit(list(renames.values())))
        renamed = transform(renamed, lambda name: ifnull(rename_map[name], name))
    return renamed, transform(
        lit(list(fields)), lambda name: array_position(renamed, name)
    )


def _split_data_lines(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Join non-blank data lines to their file's layout and split them into fields."""
    data_lines = lines.where((col("line_no") > 1) & ~is_blank("line_text"))
    split_lines = join_lookup(data_lines, layouts, ["file_id"], "inner").withColumn(
        "fields", with_pushdown_barrier(split_fields(col("line_text")))
    )
    return split_lines.withColumn("rejected", expr("size(fields) > width"))


def check_headers(
    lines: DataFrame, fields: Sequence[str], renames: Mapping[str, str]
) -> DataFrame:
    """Return the match count and first matching column per file and field, after renaming."""
    renamed, positions = _resolve_header_positions(fields, renames)
    field_positions = _parse_headers(lines).select(
        "*",
        renamed.alias("renamed"),
        explode(map_from_arrays(lit(list(fields)), positions)).alias(
            "field_name", "place"
        ),
    )
    return field_positions.selectExpr(
        "file_id",
        "field_name",
        "place > 0 AS present",
        "size(filter(renamed, name -> name = field_name)) AS n_matches",
        "int(nullif(place, 0)) AS column_no",
        "get(names, int(place) - 1) AS header_name",
    )


def extract_fields(
    lines: DataFrame, fields: Sequence[str], renames: Mapping[str, str]
) -> DataFrame:
    """Extract the values of ``fields``, in order, into a ``texts`` array per non-blank data line.

    Columns are matched by name; those missing from the file or a short line are null. A line with
    more fields than its header is marked ``rejected``, as its values cannot be mapped to columns.
    """
    _, positions = _resolve_header_positions(fields, renames)
    layouts = _parse_headers(lines).select(
        "file_id",
        size("names").alias("width"),
        positions.cast("array<int>").alias("places"),
    )
    values = normalize_fields(
        expr("transform(places, place -> get(fields, place - 1))")
    )
    return _split_data_lines(lines, checkpoint(layouts)).select(
        *LINE_KEYS,
        "line_text",
        "rejected",
        with_pushdown_barrier(values).alias("texts"),
    )


def parse_lines(
    lines: DataFrame, spec: TableSpec, renames: Mapping[str, str]
) -> DataFrame:
    """Parse non-blank data lines into typed columns for ``spec.notes`` and ``spec.answers``.

    A measure that cannot be parsed as a plain number becomes null, and ``unreadable`` maps its name
    to the raw value. ``line_text`` is kept for ``rejected`` lines only.
    """
    fields = spec.notes + spec.answers
    raw_values = {name: expr(f"texts[{index}]") for index, name in enumerate(fields)}
    typed_df = extract_fields(lines, fields, renames).withColumns(
        {
            name: plain_number(value) if name in spec.measures else value
            for name, value in raw_values.items()
        }
    )
    invalid_values = array(
        *(when(isnull(quoted(name)), raw_values[name]) for name in spec.measures)
    )
    invalid_by_field = map_filter(
        map_from_arrays(lit(list(spec.measures)), invalid_values).cast(
            "map<string,string>"
        ),
        lambda _, value: value.isNotNull(),
    )
    return typed_df.withColumns(
        {
            "line_text": expr("if(rejected, line_text, NULL)"),
            "unreadable": invalid_by_field,
        }
    ).drop("texts")


def records(parsed_df: DataFrame) -> DataFrame:
    """Return the line keys and typed columns of the lines accepted by ``parse_lines``."""
    return parsed_df.where("NOT rejected").drop("rejected", "line_text", "unreadable")


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the line keys and raw text of the lines rejected by ``parse_lines``."""
    return parsed_df.where("rejected").select(*LINE_KEYS, "line_text")


def summarize_unparseable_numbers(parsed_df: DataFrame) -> DataFrame:
    """Count the records and files containing each unparseable value, per numeric field."""
    invalid_df = parsed_df.where("NOT rejected").select(
        "file_id", explode("unreadable").alias("field_name", "offending_text")
    )
    return invalid_df.groupBy("field_name", "offending_text").agg(
        count("*").alias("n_records"), count_distinct("file_id").alias("n_files")
    )


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values per file and column, or null if it is empty."""
    headers = checkpoint(_parse_headers(lines))
    data_lines = _split_data_lines(
        lines, headers.select("file_id", size("names").alias("width"))
    )
    values = when(~col("rejected"), normalize_fields(col("fields")))
    cells = data_lines.select("file_id", posexplode(values).alias("pos", "text"))
    column_stats = cells.groupBy("file_id", "pos").agg(
        count("text").alias("n_values"),
        F.max(infer_type_index(col("text"))).alias("type_no"),
    )
    columns = headers.select("file_id", posexplode("names").alias("pos", "header_name"))
    return columns.join(column_stats, ["file_id", "pos"], "left").select(
        "file_id",
        expr("pos + 1 AS column_no"),
        "header_name",
        expr("coalesce(n_values, 0) AS n_values"),
        get(lit(list(FIELD_TYPES)), "type_no").alias("inferred_type"),
    )
