"""Read and write a job's named output tables in Parquet, CSV or JSON."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabscore.sources.files import read_text, write_text
from tabscore.sources.tables import table_path

# RFC 4180 with no trimming or normalisation, and microsecond-precision timestamps.
_LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Multiline CSV is not splittable (one task reads each file), so files must stay small.
_CSV_ROWS_PER_FILE = 500_000

# Spark also reads "" as null unless nullValue is overridden. U+FDD0 is a Unicode noncharacter.
_NULL_SENTINEL = "\ufdd0null\ufdd0"

# Sidecar file with the schema of the CSV files. Readers skip names with a leading underscore.
_SCHEMA_FILE = "_schema.json"


def read_exported_schema(spark: SparkSession, path: str) -> StructType | None:
    """Return the schema of a directory written by ``OutputFolder.csv``, or None for other paths."""
    schema_json = read_text(spark, f"{path.rstrip('/')}/{_SCHEMA_FILE}")
    return StructType.fromJson(json.loads(schema_json)) if schema_json else None


def read_exported_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    check_headers: bool = False,
) -> DataFrame:
    """Read CSV written by ``OutputFolder.csv``, distinguishing empty strings from nulls.

    With ``check_headers``, a file whose header does not match the schema raises an error.
    """
    reader = spark.read.schema(schema).options(**_LOSSLESS_CSV_OPTIONS)
    return reader.csv(
        path, multiLine=True, nullValue=_NULL_SENTINEL, enforceSchema=not check_headers
    )


@dataclass(frozen=True)
class OutputFolder:
    """Writes named tables under ``path`` and returns each one read back from storage.

    Writing an existing name overwrites only that table. Rerunning a job, even after a failure,
    therefore leaves one complete copy of each output and changes nothing else in the directory.
    """

    path: str

    def location(self, name: str) -> str:
        return f"{self.path.rstrip('/')}/{name}"

    def subfolder(self, name: str) -> "OutputFolder":
        return OutputFolder(self.location(name))

    def parquet(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        path = table_path(self.path, name)
        df.write.parquet(path, mode="overwrite", partitionBy=list(partition_by))
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def csv(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        writer = df.write.options(
            **_LOSSLESS_CSV_OPTIONS, maxRecordsPerFile=_CSV_ROWS_PER_FILE
        )
        writer.partitionBy(*partition_by).csv(self.location(name), mode="overwrite")
        write_text(
            df.sparkSession, f"{self.location(name)}/{_SCHEMA_FILE}", df.schema.json()
        )
        return read_exported_csv(df.sparkSession, self.location(name), df.schema)

    def json(self, name: str, df: DataFrame) -> DataFrame:
        df.write.json(self.location(name), mode="overwrite", ignoreNullFields=False)
        return df.sparkSession.read.schema(df.schema).json(self.location(name))
