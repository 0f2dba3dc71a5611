"""Upserts into plain Parquet, for streams that maintain the latest row per key."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct

from tabscore.sources.files import create_marker, glob_paths
from tabscore.sources.tables import create_small_dataframe

# Spark sets this while a micro-batch runs. The id is stable for the life of the checkpoint.
_QUERY_ID_PROPERTY = "sql.streaming.queryId"


class _Batch(NamedTuple):
    batch_id: int
    kind: str
    stream_id: str
    slot: int


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, upserted by one stream's consecutive batches.

    Each batch writes only its changed rows, to a directory that becomes visible once it has a
    commit marker. An interrupted write therefore leaves the previous version readable, and a
    replayed batch has no effect. Reads return the latest row per key, ordered by ``newest_by`` and
    then by batch id. Every ``compact_every``-th batch compacts the table into a full snapshot.

    Batches rotate through ``2 * compact_every`` directories, so the directory count is bounded and
    a directory is reused only long after it was superseded.
    """

    path: str
    schema: str
    keys: tuple[str, ...]
    newest_by: tuple[str, ...] = ()
    compact_every: int = 16

    def read(self, spark: SparkSession) -> DataFrame:
        return self._newest(self._versions(spark, self._live_batches(spark))).drop(
            "_batch"
        )

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Insert or replace the rows of ``changes_df``. Can be passed to ``foreachBatch``.

        Raises an error if the batch is out of sequence or from another stream. This happens after
        a checkpoint is reset or rolled back, and accepting the batch would lose or duplicate rows.
        """
        spark = changes_df.sparkSession
        live_batches = self._live_batches(spark)
        stream_id = spark.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY) or "none"
        last_batch = (
            live_batches[-1] if live_batches else _Batch(-1, "whole", stream_id, -1)
        )
        if stream_id != last_batch.stream_id or batch_id - last_batch.batch_id not in (
            0,
            1,
        ):
            raise RuntimeError(
                f"{self.path} expects batch {last_batch.batch_id + 1} of stream {last_batch.stream_id}, not"
                f" batch {batch_id} of stream {stream_id}. Restore its progress or use a new output"
            )
        if batch_id == last_batch.batch_id:
            # A stateful query commits its state only if the batch is evaluated.
            changes_df.write.format("noop").mode("append").save()
            return

        df = changes_df.withColumn("_batch", lit(batch_id).cast("bigint"))
        kind = "changes"
        if len(live_batches) >= self.compact_every:
            df = self._newest(df.unionByName(self._versions(spark, live_batches)))
            kind = "whole"
        slot = (last_batch.slot + 1) % (2 * self.compact_every)
        while any(batch.slot == slot for batch in live_batches):
            slot += 1
        df.write.parquet(self._folder(slot), mode="overwrite")
        create_marker(
            spark, f"{self._folder(slot)}/_batch.{batch_id}.{kind}.{stream_id}"
        )

    def _folder(self, slot: int) -> str:
        return f"{self.path}/slot-{slot}"

    def _live_batches(self, spark: SparkSession) -> list[_Batch]:
        """Return the committed batches in order, starting from the latest full snapshot."""
        batches = []
        for marker in glob_paths(spark, f"{self.path}/slot-*/_batch.*"):
            *_, slot_dir, marker_name = marker.split("/")
            _, batch_id, kind, stream_id = marker_name.split(".")
            batches.append(
                _Batch(int(batch_id), kind, stream_id, int(slot_dir.split("-")[1]))
            )
        snapshot_id = max(
            (batch.batch_id for batch in batches if batch.kind == "whole"), default=0
        )
        return sorted(batch for batch in batches if batch.batch_id >= snapshot_id)

    def _versions(self, spark: SparkSession, batches: list[_Batch]) -> DataFrame:
        schema = f"{self.schema}, _batch bigint"
        if not batches:
            return create_small_dataframe(spark, [], schema)
        return spark.read.schema(schema).parquet(
            *(self._folder(batch.slot) for batch in batches)
        )

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        latest_row = max_by(
            struct(*versions_df.columns), struct(*self.newest_by, "_batch")
        )
        return (
            versions_df.groupBy(*self.keys)
            .agg(latest_row.alias("_row"))
            .select("_row.*")
        )
