"""Find and remove repeated windows by partitioning a corpus into small blocks.

A suffix array or a Lempel-Ziv index processes one block of text at a time. To get exact results
over a corpus without comparing all pairs of blocks, text is split into segments and partitioned
by anchor:

1. Exact duplicates of an earlier document skip matching, since all their windows repeat.
2. Segments whose anchor occurs only once cannot repeat and are filtered out.
3. Identical segments are deduplicated: the earliest document's copy goes on to matching, and the
   others are marked as repeats.
4. Segments of skewed anchors (those with too many distinct segments) are split again with longer
   anchors, up to the full window. Block size stays bounded and no window is skipped.
5. A matcher finds the repeated windows in each block. An anchor never spans two blocks.

Hashes are used only for partitioning. Windows are compared by content.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct

from tabscore.llm.anchors import Units, split_at_anchors
from tabscore.llm.batches import (
    Texts,
    map_slices,
    merge_ranges,
    sizes_to_offsets,
    run_start_mask,
    run_start_indices,
    slice_batches,
)
from tabscore.llm.documents import (
    find_exact_duplicates,
    select_id_and_text,
    deduplicate_by_id,
    stage_and_cleanup_shuffle,
)
from tabscore.llm.fingerprints import find_shared_fingerprints
from tabscore.operators.arrays import to_list_array

MAX_PIECES_PER_ANCHOR = 2048

_COMBINE_BYTES = 1 << 24
_MAX_TEXT_LENGTH = 1 << 31
# Identical segments within a document share a row. Null content marks a known repeat.
_SEGMENTS_SCHEMA = (
    "doc_id bigint, starts array<bigint>, n_windows bigint, "
    "anchor bigint, anchor_place bigint, content binary"
)


@dataclass(frozen=True)
class RepeatConfig:
    """Settings for detecting repeated windows.

    ``match`` takes a block of segments, sorted by document and position, and returns one flag per
    window indicating whether it is a repeat. ``within_documents`` controls whether repeats within
    a single document count.
    """

    units: type[Units]
    length: int
    within_documents: bool
    match: Callable[[pa.RecordBatch], np.ndarray]
    max_pieces: int = MAX_PIECES_PER_ANCHOR

    def __post_init__(self):
        if self.length < 3:
            raise ValueError("A window has at least three units")

    @property
    def anchor_lengths(self) -> list[int]:
        n = self.length
        return sorted({-(-2 * n // 5), n - max(2, n // 8), n})


def _flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and value of every list element."""
    sizes = lists.value_lengths().fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), sizes), lists.flatten().to_numpy()


def _find_candidates(texts: DataFrame, n_bytes: int, config: RepeatConfig) -> DataFrame:
    """Return the texts that contain an anchor occurring more than once.

    Each entry of ``notes`` encodes a segment as ``first_window * length + n_windows - 1``.
    """
    length = config.length
    anchor_length = config.anchor_lengths[0]

    def extract_anchors(batch: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        units = config.units(batch)
        splits = split_at_anchors(units, length, anchor_length)
        first_windows = splits.firsts - units.offsets[splits.rows]
        return (
            splits.rows,
            splits.anchors,
            first_windows * length + splits.n_windows - 1,
        )

    n_expected = (
        2 * n_bytes // config.units.typical_bytes // (length - anchor_length + 2)
    )
    shared = find_shared_fingerprints(texts, extract_anchors, n_expected).repartition(
        "doc_id"
    )
    doc_ranges = (
        shared.groupBy("doc_id").agg(collect_list("note").alias("notes")).hint("merge")
    )
    return texts.join(doc_ranges, "doc_id").selectExpr(
        "doc_id", "array(0L) AS starts", "text", "notes"
    )


def _cut(
    texts: pa.RecordBatch, config: RepeatConfig, anchor_length: int
) -> pa.RecordBatch:
    """Split the window ranges encoded in ``notes`` into segments, each with one anchor.

    Each input text occurs in its document at every offset listed in ``starts``.
    """
    length = config.length
    units = config.units(Texts.of(texts["text"]))
    rows, encoded_ranges = _flatten_lists(texts["notes"])
    range_starts = units.offsets[rows] + encoded_ranges // length
    range_starts, range_ends = merge_ranges(
        range_starts, range_starts + encoded_ranges % length + 1
    )
    rows = np.searchsorted(units.offsets, range_starts, side="right") - 1
    passage_bytes = pa.array(
        units.spell(range_starts, range_ends + length - 1), pa.binary()
    )
    passages = config.units(Texts.of(passage_bytes))

    splits = split_at_anchors(passages, length, anchor_length)
    byte_ranges = passages.byte_ranges(
        splits.firsts, splits.firsts + splits.n_windows + length - 1
    )
    id_by_content: dict[bytes, int] = {}
    contents = passages.texts.excerpts(*byte_ranges)
    content_ids = np.fromiter(
        (id_by_content.setdefault(s, len(id_by_content)) for s in contents), np.int64
    )
    relative_starts = (
        splits.firsts
        + (range_starts - units.offsets[rows] - passages.offsets[:-1])[splits.rows]
    )

    segment_ids, base_offsets = _flatten_lists(texts["starts"].take(rows[splits.rows]))
    doc_ids = texts["doc_id"].to_numpy()[rows[splits.rows[segment_ids]]]
    starts = base_offsets + relative_starts[segment_ids]
    order = np.lexsort((starts, content_ids[segment_ids], doc_ids))
    group_starts = run_start_indices(doc_ids[order], content_ids[segment_ids[order]])
    segment_ids = segment_ids[order[group_starts]]
    return pa.record_batch(
        {
            "doc_id": doc_ids[order[group_starts]],
            "starts": to_list_array(
                starts[order], np.diff(group_starts, append=len(order))
            ),
            "n_windows": splits.n_windows[segment_ids],
            "anchor": splits.anchors[segment_ids].view(np.int64),
            "anchor_place": (splits.anchor_places - splits.firsts)[segment_ids],
            "content": pa.array(list(id_by_content), pa.binary()).take(
                content_ids[segment_ids]
            ),
        }
    )


def _combine_duplicate_segments(segments: pa.RecordBatch) -> pa.RecordBatch:
    """Mark segments that also occur in an earlier document of the batch as repeats.

    Their content is set to null and their anchor is replaced with ``doc_id`` to avoid shuffle skew.
    """
    doc_ids = segments["doc_id"].to_numpy()
    contents = segments["content"]
    content_ids = contents.dictionary_encode().indices.to_numpy()
    min_doc_ids = np.full(len(segments), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, content_ids, doc_ids)
    is_duplicate = doc_ids > min_doc_ids[content_ids]
    columns = dict(zip(segments.column_names, segments.columns))
    columns["anchor"] = np.where(is_duplicate, doc_ids, segments["anchor"].to_numpy())
    columns["content"] = contents.take(
        pa.array(np.arange(len(segments)), mask=is_duplicate)
    )
    return pa.record_batch(columns)


def _build_segments(
    texts: DataFrame, config: RepeatConfig, anchor_length: int
) -> DataFrame:
    """Split texts into segments, with null content for those found in an earlier document."""

    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _COMBINE_BYTES):
            parts = [
                _cut(part, config, anchor_length)
                for part in slice_batches([batch], "text")
            ]
            yield _combine_duplicate_segments(pa.concat_batches(parts))

    min_doc_id = F.min("doc_id").over(Window.partitionBy("anchor", "content"))
    is_unresolved = col("content").isNotNull() & (col("doc_id") == min_doc_id)
    segments = texts.mapInArrow(split_texts, _SEGMENTS_SCHEMA).withColumn(
        "is_open", is_unresolved
    )
    masked_exprs = (
        f"if(is_open, {c}, NULL) AS {c}" for c in ("anchor", "anchor_place", "content")
    )
    return segments.selectExpr("doc_id", "starts", "n_windows", *masked_exprs)


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup anchor-sorted rows into small batches, keeping each anchor within one batch."""
    pending = []
    for part in slice_batches(batches, "content"):
        rows = pa.concat_batches([*pending, part])
        last_anchor_start = run_start_indices(rows["anchor"].to_numpy())[-1]
        yield rows.slice(0, last_anchor_start)
        pending = [rows.slice(last_anchor_start)]
    yield from pending


def _match_segments(segments: DataFrame, config: RepeatConfig) -> DataFrame:
    """Partition segments by anchor and return the runs of repeated windows the matcher finds."""

    def match_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _rebatch_by_anchor(batches):
            run_starts = run_start_mask(block["anchor"].to_numpy())
            block = block.filter(~(run_starts & np.roll(run_starts, -1)))
            if not len(block):
                continue
            first_starts = pc.list_element(block["starts"], 0).to_numpy()
            block = block.take(np.lexsort((first_starts, block["doc_id"].to_numpy())))
            windows = np.flatnonzero(config.match(block))
            offsets = sizes_to_offsets(block["n_windows"].to_numpy())
            rows = np.searchsorted(offsets, windows, side="right") - 1
            run_starts = run_start_indices(rows, windows - np.arange(len(windows)))
            run_ids, base_offsets = _flatten_lists(
                block["starts"].take(rows[run_starts])
            )
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].take(rows[run_starts[run_ids]]),
                    "start": base_offsets
                    + (windows - offsets[rows])[run_starts[run_ids]],
                    "n_windows": np.diff(run_starts, append=len(windows))[run_ids],
                }
            )

    partitioned = segments.repartition("anchor").sortWithinPartitions("anchor")
    return partitioned.mapInArrow(
        match_blocks, "doc_id bigint, start bigint, n_windows bigint"
    )


def find_repeated_windows(docs: DataFrame, config: RepeatConfig) -> DataFrame:
    """Return runs of repeated windows as ``doc_id``, ``start`` and ``n_windows``.

    A run may extend past the end of its document.
    """
    duplicates, n_bytes = find_exact_duplicates(docs)
    run_dfs = [
        duplicates.selectExpr(
            "doc_id", "0L AS start", f"{_MAX_TEXT_LENGTH}L AS n_windows"
        )
    ]
    unique_docs = deduplicate_by_id(docs).join(
        duplicates.select("doc_id"), "doc_id", "left_anti"
    )
    texts = _find_candidates(unique_docs, n_bytes, config)
    to_match = []

    # Every occurrence of a segment with null content is a repeat. For other segments, only
    # occurrences after the first are known repeats, and only if within-document repeats count.
    later_starts_sql = (
        "slice(starts, 2, size(starts))" if config.within_documents else "NULL"
    )
    repeat_starts_sql = (
        f"explode(if(content IS NULL, starts, {later_starts_sql})) AS start"
    )
    for anchor_length in config.anchor_lengths:
        segments = stage_and_cleanup_shuffle(
            _build_segments(texts, config, anchor_length)
        )
        run_dfs.append(segments.selectExpr("doc_id", repeat_starts_sql, "n_windows"))
        segments = segments.where("anchor IS NOT NULL")
        if anchor_length == config.length:
            break
        anchor_counts = segments.groupBy("anchor").count()
        skewed_anchors = stage_and_cleanup_shuffle(
            anchor_counts.where(col("count") > config.max_pieces).drop("count")
        )
        if skewed_anchors.isEmpty():
            break
        to_match.append(segments.join(skewed_anchors, "anchor", "left_anti"))
        texts = (
            segments.join(skewed_anchors, "anchor", "left_semi")
            .repartition("doc_id")
            .sortWithinPartitions("doc_id", col("starts")[0])
            .selectExpr(
                "doc_id", "starts", "content AS text", "array(n_windows - 1) AS notes"
            )
        )
    run_dfs.append(
        _match_segments(reduce(DataFrame.unionByName, [segments, *to_match]), config)
    )
    return reduce(DataFrame.unionByName, run_dfs)


def _remove_spans(
    text: pa.Array, runs: pa.ListArray, config: RepeatConfig
) -> pa.StructArray:
    texts = Texts.of(text)
    units = config.units(texts)
    n_units = np.diff(units.offsets)
    n_runs = runs.value_lengths().fill_null(0).to_numpy()
    rows = np.repeat(np.arange(len(text)), n_runs)
    starts, n_windows = (field.to_numpy() for field in runs.flatten().flatten())
    ends = np.minimum(starts + n_windows + config.length - 1, n_units[rows])
    is_valid = ends - starts >= config.length
    starts, ends = merge_ranges(
        (rows << 32 | starts)[is_valid], (rows << 32 | ends)[is_valid]
    )
    rows = starts >> 32
    starts = starts & 0xFFFFFFFF
    ends = ends & 0xFFFFFFFF

    row_offsets = units.offsets[rows]
    byte_starts, byte_ends = units.byte_ranges(row_offsets + starts, row_offsets + ends)
    boundaries = np.column_stack([byte_starts, byte_ends]).ravel()
    interval_lengths = np.diff(boundaries, prepend=0, append=len(texts.data))
    keep_mask = np.repeat(np.arange(len(interval_lengths)) % 2 == 0, interval_lengths)
    n_spans = np.bincount(rows, minlength=len(text))
    bytes_removed_before = sizes_to_offsets(byte_ends - byte_starts)[
        sizes_to_offsets(n_spans)
    ]
    kept_text = Texts(
        texts.data[keep_mask], texts.offsets - bytes_removed_before
    ).to_arrow()
    spans = to_list_array(
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]), n_spans
    )
    return pa.StructArray.from_arrays(
        [n_units, spans, kept_text], ["n_units", "spans", "kept"]
    )


def remove_repeats(docs: DataFrame, config: RepeatConfig) -> DataFrame:
    """Remove repeated windows from each document.

    Returns ``doc_id``, ``n_units``, the maximal repeated ``spans`` (in units), and the remaining
    bytes as ``kept``.
    """
    runs = (
        find_repeated_windows(docs, config)
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(collect_list(struct("start", "n_windows")).alias("runs"))
    )
    texts = deduplicate_by_id(docs).join(runs.hint("merge"), "doc_id", "left")
    texts = texts.unionByName(
        select_id_and_text(docs).where("doc_id IS NULL"), allowMissingColumns=True
    )

    def remove(text: pa.Array, doc_runs: pa.Array) -> pa.Array:
        return _remove_spans(text, doc_runs, config)

    fields = "n_units: bigint, spans: array<struct<start: bigint, end: bigint>>, kept: binary"
    result = map_slices(remove, f"struct<{fields}>", col("text"), col("runs"))
    return texts.select("doc_id", result.alias("result")).select("doc_id", "result.*")
