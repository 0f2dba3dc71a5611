"""Detect and redact credentials, with all rules compiled into one automaton.

A single pass over the bytes finds every position where a rule matches. The rule's regex is run
only at those positions, to get the end of the match and the length of the secret. Rows are scanned
independently, so there is no shuffle and duplicate rows produce duplicate results.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from tabscore.llm.automaton import Automaton
from tabscore.llm.batches import Texts, map_slices, merge_ranges
from tabscore.operators.arrays import to_list_array

_SCAN_BYTES = 1 << 21


@dataclass(frozen=True)
class SecretRule:
    """An ASCII regex whose matches count if capture ``group`` has at least ``min_length`` bytes."""

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0
    ignore_case: bool = False


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=12,
        group=2,
        ignore_case=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=18),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([\w\s+/=]+-----END [A-Z ]+-----)?",
    ),
    SecretRule("github_token", r"gh[opsru]_[A-Za-z0-9]+", min_length=40),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]+", min_length=24),
    SecretRule("web_token", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", min_length=40),
    SecretRule(
        "url_password", r"://[\w.%-]+:([\w.%!$&*+=~-]+)@", min_length=6, group=1
    ),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES


class _Scanner:
    def __init__(self, rules: Sequence[SecretRule]):
        self.rules = tuple(rules)
        self.patterns = [
            re.compile(
                rule.pattern.encode("ascii"), re.IGNORECASE if rule.ignore_case else 0
            )
            for rule in rules
        ]
        self.automaton = Automaton.compile(self.patterns)

    def _matches(self, texts: Texts) -> Iterator[tuple[int, int, int, int]]:
        positions, rule_masks = self.automaton.match_starts(texts.data)
        data = memoryview(texts.data)
        for rule_index, (rule, pattern) in enumerate(zip(self.rules, self.patterns)):
            starts = positions[rule_masks & np.uint64(1 << rule_index) > 0]
            i = 0
            rows = np.searchsorted(texts.offsets, starts, side="right") - 1
            while i < len(starts):
                # Stop at the end of the row: the automaton also reports matches that span rows.
                match = pattern.match(data, starts[i], texts.offsets[rows[i] + 1])
                if (
                    match
                    and match.end(rule.group) - match.start(rule.group)
                    >= rule.min_length
                ):
                    yield rows[i], match.start(), rule_index, match.end()
                i = np.searchsorted(starts, match.end()) if match else i + 1

    def _find(self, texts: Texts) -> np.ndarray:
        """Return the row, start byte, rule index and end byte of all secrets, sorted by those."""
        return np.array(sorted(self._matches(texts)), dtype=np.int64).reshape(-1, 4).T

    def spans(self, column: pa.Array) -> pa.Array:
        texts = Texts.of(column)
        rows, starts, rule_indices, ends = self._find(texts)
        continuation_offsets = np.flatnonzero(texts.data & 0xC0 == 0x80)
        byte_offsets = np.stack([texts.offsets[rows], starts, ends])
        row_offsets, starts, ends = byte_offsets - np.searchsorted(
            continuation_offsets, byte_offsets
        )
        kinds = pa.array([rule.kind for rule in self.rules]).take(rule_indices)
        fields = [kinds, starts - row_offsets, ends - row_offsets]
        spans = pa.StructArray.from_arrays(fields, ["kind", "start", "end"])
        return to_list_array(spans, np.bincount(rows, minlength=len(column)))

    def redacted(self, column: pa.Array, marker: bytes) -> pa.Array:
        """Return each text with its secrets replaced by ``marker``, or null if it has none."""
        texts = Texts.of(column)
        results = [None] * len(column)
        rows, starts, _, ends = self._find(texts)
        for row in np.unique(rows):
            row_slice = slice(*np.searchsorted(rows, [row, row + 1]))
            secret_starts, secret_ends = merge_ranges(
                starts[row_slice], ends[row_slice]
            )
            kept_ranges = zip(
                [texts.offsets[row], *secret_ends],
                [*secret_starts, texts.offsets[row + 1]],
            )
            results[row] = marker.join(
                texts.data[start:end] for start, end in kept_ranges
            )
        return pa.array(results, pa.binary())


def scan_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Scan ``text`` and return ``doc_id`` and ``secrets`` for every row, dropping other columns.

    ``secrets`` lists (kind, start, end) in code points, sorted by start and then by rule order.
    Each rule reports its leftmost non-overlapping matches, excluding those that are too short;
    matches of different rules may overlap. A null or empty text yields an empty array.
    """
    return_type = "array<struct<kind: string, start: bigint, end: bigint>>"
    secrets = map_slices(
        _Scanner(rules).spans, return_type, col("text"), max_bytes=_SCAN_BYTES
    )
    return docs.select("doc_id", secrets.alias("secrets"))


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    marker: str = "[SECRET]",
) -> DataFrame:
    """Replace each contiguous run of secrets in ``text`` with ``marker``.

    All rows and columns are preserved. Null texts and texts without secrets are unchanged.
    """
    scanner, text = _Scanner(rules), col("text")

    def redact(column: pa.Array) -> pa.Array:
        return scanner.redacted(column, marker.encode())

    redacted = map_slices(redact, "binary", text, max_bytes=_SCAN_BYTES).cast("string")
    return docs.withColumn("text", coalesce(redacted, text))
