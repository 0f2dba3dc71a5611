"""Batch text tokenization with a ``tokenizers`` vocabulary file."""

import json
import os
from collections.abc import Callable
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tabscore.llm.batches import Texts, sizes_to_offsets

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Larger batches have a higher fraction of duplicate words, which are only encoded once.
ENCODE_BYTES = 1 << 23

_MAX_CACHE_BYTES = 40 << 20
_WORDS_PER_CALL = 256


def broadcast_encoder(
    spark: SparkSession, vocabulary_path: str | None = None
) -> Callable[[], "Encoder"]:
    """Broadcast the vocabulary and return a getter for the worker process's cached ``Encoder``.

    The file is only needed on the driver. Defaults to ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``.
    """
    path = vocabulary_path or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY
    )
    # Broadcast plain data so executors can deserialize it without this package. Each worker
    # process caches the value across tasks.
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
        return broadcast.value["encoder"]

    return get_encoder


def _is_word_separable(config: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE, where tokens never span words."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config["model"].get("type") == "BPE"
        and not config["model"].get("dropout")
        and config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            t["rstrip"] or " " in t["content"] for t in config.get("added_tokens", [])
        )
    )


def _may_follow_whitespace(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Flag positions that may directly follow a whitespace character.

    UTF-8 whitespace is one byte up to 0x20, two bytes led by 0xC2, or three led by 0xE1 to 0xE3.
    """
    prev1, prev2, prev3 = (data.take(positions - lag, mode="clip") for lag in (1, 2, 3))
    return (prev1 <= 0x20) | (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))


class Encoder:
    """Batch equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``.

    Truncation and padding are disabled. For byte-level BPE, texts are split before each word's
    leading space, and only words missing from this process's cache are sent to the tokenizer.
    Other tokenizer types encode each text in full.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._by_word = _is_word_separable(json.loads(definition))
        self._known_words = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, indexed by id. Byte-level tokens use one character per byte."""
        vocabulary = self._tokenizer.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            sizes[token_id] = len(token.content.encode())
        return sizes

    def _ids(self, text: bytes) -> list[int]:
        return self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )[0].ids

    def encode(self, column: pa.Array) -> pa.ListArray:
        """Return the uint32 token ids of each text, treating null as empty."""
        texts = Texts.of(column)
        if not self._by_word:
            ids = [
                np.array(self._ids(text.as_py()), np.uint32)
                for text in texts.to_arrow()
            ]
            return pa.array(ids, pa.list_(pa.uint32()))
        is_boundary = np.append(texts.data == 0x20, True)
        spaces = np.flatnonzero(is_boundary[:-1])
        is_boundary[spaces[_may_follow_whitespace(texts.data, spaces)]] = False
        is_boundary[texts.offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = Texts(texts.data, word_offsets).to_arrow().dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        list_offsets = ids.offsets.take(np.searchsorted(word_offsets, texts.offsets))
        return pa.ListArray.from_arrays(list_offsets, ids.values)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        # Build the hash table on the batch's words (the smaller side) and probe it with the cache.
        positions = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(positions >= 0)
        is_new = np.ones(len(words), dtype=bool)
        is_new[positions[cache_hits]] = False
        new_words = words.filter(is_new)
        new_ids = self._encode_words(Texts.of(new_words))
        ids = pa.concat_arrays([self._known_ids.take(cache_hits), new_ids])
        if self._known_words.nbytes + self._known_ids.nbytes < _MAX_CACHE_BYTES:
            self._known_words = pa.concat_arrays([self._known_words, new_words])
            self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        return ids.take(
            np.argsort(np.append(positions[cache_hits], np.flatnonzero(is_new)))
        )

    def _encode_words(self, words: Texts) -> pa.ListArray:
        """Encode words in batches, concatenating only where the tokenizer would split them again."""
        starts = words.offsets[:-1]
        is_batch_start = (words.data[starts] != 0x20) | _may_follow_whitespace(
            words.data, starts
        )
        is_batch_start[::_WORDS_PER_CALL] = True
        batch_offsets = np.append(starts[is_batch_start], words.offsets[-1])
        encoded = map(self._ids, words.excerpts(batch_offsets[:-1], batch_offsets[1:]))
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
        token_starts = sizes_to_offsets(self._token_bytes[ids])
        if token_starts[-1] != len(words.data):
            raise ValueError("The byte-level vocabulary does not cover every byte")
        list_offsets = np.searchsorted(token_starts, words.offsets).astype(np.int32)
        return pa.ListArray.from_arrays(list_offsets, ids)
