"""Tokenization with a ``tokenizers`` file, caching the token IDs of each distinct word per worker."""

import json
import os
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from claimloom.llm.arrays import (
    TextBuffer,
    to_binary_column,
    to_list_column,
    texts_from_arrow,
)

_MAX_CACHE_SIZE = 500_000
_LATIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"

# A byte-level vocabulary maps printable bytes to themselves and all other bytes to code points starting at U+0100.
_UNPRINTABLE_BYTES = sorted(set(range(256)) - set(map(ord, ByteLevel.alphabet())))
_BYTE_TO_UNICODE = np.arange(256, dtype="<u2")
_BYTE_TO_UNICODE[_UNPRINTABLE_BYTES] = 256 + np.arange(len(_UNPRINTABLE_BYTES))


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Send a tokenizer file to the executors; by default ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR``."""
    file = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    return spark.sparkContext.broadcast(
        {"definition": file.read_text(encoding="utf-8")}
    )


def get_encoder(broadcast: Broadcast) -> "Encoder":
    """Return this worker's encoder. It is stored in the broadcast value so later tasks reuse its word cache."""
    if "encoder" not in broadcast.value:
        broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
    return broadcast.value["encoder"]


class Encoder:
    """Caching encoder that matches ``Tokenizer.encode`` without added special tokens but runs several times faster.

    A byte-level tokenizer pre-tokenizes text with a regex before applying merges. Texts are split where that regex
    always splits, and the token IDs of each piece are cached. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        pre_tokenizer = self.tokenizer.pre_tokenizer
        added_tokens = json.loads(definition)["added_tokens"]
        self._splits_words = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and self.tokenizer.normalizer is None
            and all(map(_is_split_safe, added_tokens))
        )
        self._forget()

    def encode(self, column: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text, or an empty list for nulls."""
        if not self._splits_words:
            return self._encode_whole(column.fill_null(""))
        texts = texts_from_arrow(column)
        split_points = _find_split_points(texts)
        pieces = (
            to_binary_column(TextBuffer(texts.data, split_points))
            .view(pa.string())
            .dictionary_encode()
        )
        ids = self._look_up(pieces.dictionary).take(pieces.indices)
        return to_list_column(
            ids.values,
            ids.offsets.to_numpy()[np.searchsorted(split_points, texts.bounds)],
        )

    def _forget(self) -> None:
        self._pieces, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.int32())
        )

    def _look_up(self, pieces: pa.Array) -> pa.ListArray:
        if (
            len(self._pieces) > _MAX_CACHE_SIZE
            or len(self._ids.values) > 8 * _MAX_CACHE_SIZE
        ):
            self._forget()
        matches = pc.index_in(self._pieces, pieces).fill_null(-1).to_numpy()
        cache_indices = np.full(len(pieces), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = np.flatnonzero(cache_indices < 0)
        is_word = pc.match_substring_regex(
            pieces.take(misses), _LATIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        for indices, encode in (
            (misses[is_word], self._encode_words),
            (misses[~is_word], self._encode_whole),
        ):
            cache_indices[indices] = len(self._pieces) + np.arange(len(indices))
            self._pieces = pa.concat_arrays([self._pieces, pieces.take(indices)])
            self._ids = pa.concat_arrays([self._ids, encode(pieces.take(indices))])
        return self._ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode plain words directly with the model, one symbol per byte, as the pre-tokenizer never splits them."""
        texts = texts_from_arrow(words)
        tokenize = self.tokenizer.model.tokenize
        symbols = _BYTE_TO_UNICODE[texts.data].tobytes().decode("utf-16-le")
        ids, bounds = [], [0]
        for start, end in pairwise(texts.bounds.tolist()):
            ids += [token.id for token in tokenize(symbols[start:end])]
            bounds.append(len(ids))
        return to_list_column(pa.array(ids, pa.int32()), np.array(bounds))

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        ids = [
            self.tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return pa.array(ids, pa.list_(pa.int32()))


def _find_split_points(texts: TextBuffer) -> np.ndarray:
    """Return offsets where the byte-level regex always splits and both sides tokenize independently."""
    data = texts.data
    is_visible_ascii = data - ord("!") <= ord("~") - ord("!")
    # No whitespace character starts with one of these bytes.
    is_non_space = is_visible_ascii | (data - 0xC3 <= 0xE0 - 0xC3) | (data >= 0xE4)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[:-2] = (data[:-1] == ord(" ")) & is_non_space[1:]
    is_split[1:-1] |= ((data[:-1] | 32) - ord("a") < 26) & (data[1:] < ord("0"))
    is_split[2:-1] |= (
        is_visible_ascii[:-2] & (data[1:-1] == ord("\n")) & is_non_space[2:]
    )
    is_split[texts.bounds] = True
    return np.flatnonzero(is_split)


def _is_split_safe(token: dict) -> bool:
    """Return whether an added token is still recognized when texts are encoded piece by piece."""
    content = token["content"]
    is_context_sensitive = token["lstrip"] or token["rstrip"] or token["single_word"]
    return not (is_context_sensitive or content.isalpha() or min(content) < "0")
