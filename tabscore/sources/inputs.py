"""Job input loaders. Any table input can be a DataFrame or a path to Parquet or CSV files."""

from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    expr,
    lit,
    max_by,
    monotonically_increasing_id,
    raise_error,
    size,
    when,
)

from tabscore.functions.barriers import with_pushdown_barrier
from tabscore.functions.csv_fields import FIELD_TYPES, has_unclosed_quote, split_fields
from tabscore.operators.joins import join_lookup
from tabscore.operators.ordering import add_row_index
from tabscore.operators.uploads import LINE_KEYS, infer_types, extract_fields
from tabscore.sources.files import read_leading_bytes
from tabscore.sources.outputs import read_exported_schema, read_exported_csv
from tabscore.sources.tables import collect_at_most, require_columns
from tabscore.sources.workspace import checkpoint, stage
from tabscore.spec import TableSpec

Source = DataFrame | str
Renames = Source | Mapping[str, str] | None

MAX_COLUMN_NAMES = 10_000


def _is_parquet(spark: SparkSession, path: str) -> bool:
    return (
        path.rstrip("/").endswith(".parquet")
        or read_leading_bytes(spark, path, 4) == b"PAR1"
    )


def load_table(spark: SparkSession, source: Source) -> DataFrame:
    """Return a DataFrame unchanged, or read a path as Parquet or as CSV with a header row."""
    if isinstance(source, DataFrame):
        return source
    return (
        spark.read.parquet(source)
        if _is_parquet(spark, source)
        else scan_csv(spark, source)
    )


def load_rows(spark: SparkSession, source: Source, spec: TableSpec) -> DataFrame:
    """Load a table and ensure that it has the spec's key columns.

    CSV is parsed only once. If it has no key column, its rows are numbered in file order. CSV that
    a job exported with its keys is read back losslessly: type inference is skipped, and values such
    as ``NA`` remain strings.
    """
    schema = read_exported_schema(spark, source) if isinstance(source, str) else None
    if schema and set(spec.keys) <= set(schema.names):
        return stage(read_exported_csv(spark, source, schema, check_headers=True))
    df = load_table(spark, source)
    if isinstance(source, str) and not _is_parquet(spark, source):
        if spec.keys[0] not in df.columns:
            df = add_row_index(df, LINE_KEYS, spec.keys[0])
        df = stage(df.drop(*(key for key in LINE_KEYS if key not in spec.keys)))
    require_columns(df, spec.keys)
    return df


def load_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Load one row per uploaded line, from CSV (a file, directory or glob) or a table of lines."""
    if isinstance(source, DataFrame) or _is_parquet(spark, source):
        return load_table(spark, source)
    return add_line_numbers(
        add_file_metadata(spark.read.text(source, recursiveFileLookup=True))
    )


def add_file_metadata(text_df: DataFrame) -> DataFrame:
    """Add the file path and block offset to each line of a batch or streaming text source."""
    return text_df.selectExpr(
        "_metadata.file_path AS file_id",
        "_metadata.file_block_start AS block",
        "value AS line_text",
    )


def add_line_numbers(
    lines_df: DataFrame, keep: Callable[[DataFrame], DataFrame] = stage
) -> DataFrame:
    """Number each file's lines from 1, even when the file is split across several tasks.

    The files are read once and materialised by ``keep``, because a second scan could produce
    different splits, for example after executors are added or removed.
    """
    indexed_df = keep(lines_df.withColumn("slot", monotonically_increasing_id()))
    blocks_df = indexed_df.groupBy("file_id", "block").agg(
        F.max("slot").alias("last_slot"), count("*").alias("n_lines")
    )
    last_line_no = F.sum("n_lines").over(Window.partitionBy("file_id").orderBy("block"))
    offsets_df = blocks_df.select(
        "file_id", "block", (last_line_no - col("last_slot")).alias("shift")
    )
    return join_lookup(
        indexed_df, checkpoint(offsets_df), ["file_id", "block"], "inner"
    ).selectExpr("file_id", "slot + shift AS line_no", "line_text")


def _merge_multiline_records(
    spark: SparkSession, path: str, lines_df: DataFrame
) -> DataFrame:
    """Merge each CSV record that contains quoted line breaks into a single row.

    This needs a second read in multiline mode, where one task parses a whole file. Its result is
    used only for the files that contain such a record.
    """
    multiline_files_df = (
        lines_df.where(has_unclosed_quote(col("line_text")))
        .select("file_id")
        .distinct()
    )
    if (multiline_files_df := checkpoint(multiline_files_df)).isEmpty():
        return lines_df
    max_fields = F.max(size(split_fields(col("line_text"))))
    # Read one more field than the widest header, so records with extra fields are still detected.
    names = [
        f"_{i}"
        for i in range(lines_df.where("line_no = 1").agg(max_fields).first()[0] + 1)
    ]
    reader = spark.read.schema(", ".join(f"{name} string" for name in names))
    fields_df = reader.csv(path, multiLine=True, escape='"', recursiveFileLookup=True)
    quoted_fields = (
        f"""coalesce(concat('"', replace({name}, '"', '""'), '"'), '')"""
        for name in names
    )
    line = expr(f"trim(TRAILING ',' FROM concat_ws(',', {', '.join(quoted_fields)}))")
    records_df = add_line_numbers(
        add_file_metadata(fields_df.withColumn("value", line))
    )
    single_line_df = lines_df.join(multiline_files_df, "file_id", "left_anti")
    return single_line_df.unionByName(
        records_df.join(multiline_files_df, "file_id", "left_semi")
    )


def scan_csv(spark: SparkSession, source: Source) -> DataFrame:
    """Read CSV files with header rows into one DataFrame, inferring the column types.

    The result has the row keys ``file_id`` and ``line_no``, followed by the union of all files'
    columns. Schema inference costs one more scan than reading with a spec. A line with more
    fields than its header raises an error here, whereas the ingest job would quarantine it. Quoted
    fields may contain line breaks, in which case ``line_no`` counts the file's records.
    """
    lines_df = load_lines(spark, source)
    if isinstance(source, str) and not _is_parquet(spark, source):
        lines_df = _merge_multiline_records(spark, source, lines_df)
    type_rank = array_position(lit(list(FIELD_TYPES)), col("inferred_type"))
    merged_schema_df = (
        infer_types(lines_df)
        .groupBy("header_name")
        .agg(
            F.min("column_no").alias("place"),
            max_by("inferred_type", type_rank).alias("dtype"),
        )
    )
    columns = collect_at_most(merged_schema_df, MAX_COLUMN_NAMES, "column names")
    columns.sort(key=lambda column: (column.place, column.header_name))

    is_malformed = col("rejected") | has_unclosed_quote(col("line_text"))
    malformed_error = raise_error(
        expr("concat('Malformed line ', line_no, ' of ', file_id)")
    )
    fields_df = extract_fields(lines_df, [column.header_name for column in columns], {})
    raw_values = with_pushdown_barrier(
        when(is_malformed, malformed_error).otherwise(col("texts"))
    )
    return fields_df.withColumn("texts", raw_values).select(
        *LINE_KEYS,
        *(
            expr(f"CAST(texts[{i}] AS {column.dtype or 'string'})").alias(
                column.header_name
            )
            for i, column in enumerate(columns)
            if column.header_name not in LINE_KEYS
        ),
    )


def load_renames(spark: SparkSession, source: Renames) -> dict[str, str]:
    """Load the mapping from old to new header names. The last entry for a name takes precedence.

    ``source`` can be a mapping, a table of ``alias_no``, ``old_name`` and ``new_name``, or a CSV
    file with a header row and the two names in its first columns. A missing source gives an empty
    mapping.
    """
    if source is None or isinstance(source, Mapping):
        return dict(source or {})
    try:
        if isinstance(source, DataFrame) or _is_parquet(spark, source):
            renames_df = (
                load_table(spark, source)
                .orderBy("alias_no")
                .select("old_name", "new_name")
            )
        else:
            renames_df = spark.read.csv(source, header=True, escape='"')
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return {}
        raise
    entries = collect_at_most(renames_df, MAX_COLUMN_NAMES, "renames")
    return {old: new for old, new, *_ in entries if old is not None and new is not None}
