"""Byte-level BPE tokenization with a vocabulary loaded from a merge-rank file."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession

from staylift.llm.arrays import lengths_to_offsets
from staylift.llm.words import (
    PADDING,
    Chunk,
    SpanCache,
    byte_class,
    byte_class_mask,
    apply_text_udf,
    slice_spans,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern, applied before the BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# No token contains a visible character followed by whitespace, so it is safe to split there.
VISIBLE = byte_class(rb"[!-~]")
SPACE = byte_class(rb"[ \t-\r]")

# BPE is slow on very long spans, so those with no split point are encoded in segments of this size.
SEGMENT_CHARS = 10_000


class Tokenizer:
    """Encodes full texts and appends one end token to each. Null is treated as empty.

    ``path`` is a file on the driver with one base64 token and its rank per line. The default
    vocabulary is read from the directory in the ``TOKENIZER_DIR`` environment variable.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        ) as lines:
            ranks = {
                base64.b64decode(token): int(rank)
                for token, rank in map(str.split, lines)
            }
        self.end_token = max(ranks.values()) + 1
        self._ranks = spark.sparkContext.broadcast(ranks)

    def count(self, column: str = "text") -> Column:
        """Return each text's token count. Tasks cache counts per word to avoid re-encoding."""
        ranks = self._ranks

        def count_tokens(chunks: Iterator[Chunk]) -> Iterator[pa.Array]:
            encode = _build_encoder(ranks.value)
            cache = SpanCache(lambda spans: [len(encode(span)) for span in spans])
            for chunk in chunks:
                data, splits, text_offsets = _segment_texts(chunk)
                token_offsets = lengths_to_offsets(
                    cache.values(data, splits[:-1], splits[1:])
                )
                yield pa.array(np.diff(token_offsets[text_offsets]) + 1)

        return apply_text_udf(count_tokens, "BIGINT", column)

    def encode(self, column: str = "text") -> Column:
        """Return each text's token IDs."""
        ranks, end_token = self._ranks, self.end_token

        def encode_chunks(chunks: Iterator[Chunk]) -> Iterator[pa.Array]:
            encode = _build_encoder(ranks.value)
            for chunk in chunks:
                data, splits, text_offsets = _segment_texts(chunk)
                spans = slice_spans(data, splits[:-1], splits[1:])
                ids = [
                    [
                        *(
                            token
                            for span in spans[start:stop]
                            for token in encode(span)
                        ),
                        end_token,
                    ]
                    for start, stop in zip(text_offsets, text_offsets[1:])
                ]
                yield pa.array(ids, pa.list_(pa.int32()))

        return apply_text_udf(encode_chunks, "ARRAY<INT>", column)


def _build_encoder(ranks: dict[bytes, int]) -> Callable[[bytes], list[int]]:
    bpe = tiktoken.Encoding(
        "corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary

    def encode(span: bytes) -> list[int]:
        text = span.decode(errors="replace")
        if len(text) <= SEGMENT_CHARS:
            return bpe(text)
        starts = range(0, len(text), SEGMENT_CHARS)
        return [
            token
            for start in starts
            for token in bpe(text[start : start + SEGMENT_CHARS])
        ]

    return encode


def _segment_texts(texts: Chunk) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Return the joined texts, their split points, and the indices of splits at text boundaries."""
    data = b"".join([*texts, PADDING])
    offsets = lengths_to_offsets([len(text) for text in texts])
    is_split = np.append(
        False, byte_class_mask(data, VISIBLE)[:-1] & byte_class_mask(data, SPACE)[1:]
    )
    is_split[offsets] = True
    splits = np.flatnonzero(is_split)
    return data, splits, np.searchsorted(splits, offsets)
