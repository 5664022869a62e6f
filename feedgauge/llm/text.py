"""Vectorized tokenization and hashing of text batches inside Spark tasks."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from feedgauge.llm import arrays

# Tasks process text in chunks of this size to bound memory usage.
CHUNK_BYTES = 1 << 19


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


# The two definitions of a word: a run of anything but ASCII whitespace, or a run of lowercase
# letters, digits and non-ASCII characters.
NON_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ values >> 30) * _MIX_MULTIPLIERS[0]
    values = (values ^ values >> 27) * _MIX_MULTIPLIERS[1]
    return values ^ values >> 31


def ngram_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return the hash of every n-gram of ``n`` consecutive words."""
    count = max(len(word_hashes) - n + 1, 0)
    hashes = np.full(count, n, np.uint64)
    for shift in range(n):
        hashes *= _GOLDEN_GAMMA
        hashes += word_hashes[shift : shift + count]
    return mix64(hashes)


class TextBatch(NamedTuple):
    """Concatenated UTF-8 texts; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBatch:
        """Build a batch from an Arrow string or binary array, treating nulls as empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets_buffer, data = column.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        return cls(data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0])

    def column(self) -> pa.Array:
        """Return the texts as an Arrow binary array."""
        return _binary_array(self.data, self.offsets)

    def decoded(self, index: int) -> str:
        return self.data[self.offsets[index] : self.offsets[index + 1]].decode(
            errors="replace"
        )

    def lower(self) -> TextBatch:
        """Lowercase ASCII letters, leaving all other characters unchanged."""
        return TextBatch(self.data.lower(), self.offsets)

    def mask(self, class_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to a ``byte_class``."""
        return np.frombuffer(self.data.translate(class_table), bool)

    def tally(self, class_table: bytes) -> np.ndarray:
        """Count the bytes in each text that belong to a ``byte_class``."""
        return arrays.segment_sums(self.mask(class_table), self.offsets)

    def words(self, class_table: bytes) -> WordSpans:
        """Tokenize each text into maximal runs of a ``byte_class``."""
        in_word = self.mask(class_table)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
        return WordSpans(self, starts, lengths, starts.searchsorted(self.offsets))

    def octets(self) -> np.ndarray:
        """Return the eight bytes starting at each position as a little-endian uint64."""
        return np.ndarray(len(self.data) + 1, "<u8", self.data + bytes(8), strides=1)

    def hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of the full contents of each span."""
        octets = self.octets()
        heads = octets[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(heads + lengths.astype(np.uint64) * _GOLDEN_GAMMA)
        long_spans = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_spans] - 1) >> 3
        span_idx = long_spans.repeat(tail_counts)
        tail_offsets = 8 * arrays.concat_ranges(np.ones_like(tail_counts), tail_counts)
        tails = (
            octets[starts[span_idx] + tail_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - tail_offsets, 8)]
        )
        tail_hashes = mix64(
            mix64(tails + hashes[span_idx]) + tail_offsets.astype(np.uint64)
        )
        hashes[long_spans] += np.add.reduceat(
            tail_hashes, arrays.lengths_to_offsets(tail_counts)[:-1]
        )
        return hashes

    def excerpts(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return the bytes of each span as an Arrow binary array."""
        data = np.frombuffer(self.data, np.uint8)[arrays.concat_ranges(starts, lengths)]
        return _binary_array(data, arrays.lengths_to_offsets(lengths))


class WordSpans(NamedTuple):
    """Byte spans of the words in a batch; text ``i`` has words ``offsets[i]:offsets[i + 1]``."""

    texts: TextBatch
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return self.texts.hashes(self.starts, self.lengths)

    def spellings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        boundaries = np.append(
            0, np.column_stack([self.starts, self.starts + self.lengths])
        )
        gaps_and_words = _binary_array(self.texts.data, boundaries)
        return gaps_and_words.take(np.arange(1, len(boundaries), 2))

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of the word n-grams within each text, and their per-text offsets."""
        counts = np.maximum(self.counts() - n + 1, 0)
        ngram_starts = arrays.concat_ranges(self.offsets[:-1], counts)
        return ngram_hashes(self.hashes(), n)[ngram_starts], arrays.lengths_to_offsets(
            counts
        )


def _binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def iter_text_chunks(
    column: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, TextBatch]]:
    """Yield ``(row slice, texts)`` chunks of about ``chunk_bytes`` bytes, never splitting a text."""
    offsets = arrays.lengths_to_offsets(
        pc.binary_length(column).fill_null(0).to_numpy()
    )
    for rows in arrays.chunk_slices(offsets, chunk_bytes):
        yield rows, TextBatch.of(column[rows])


def make_text_udf(
    func: Callable[..., Sequence], schema_ddl: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that maps a text column and any extra columns to a struct.

    ``func`` receives a ``TextBatch`` plus one Arrow array per extra column, and returns one
    sequence of values per field in ``schema_ddl``.
    """
    schema = StructType.fromDDL(schema_ddl)
    struct_type = to_arrow_type(schema)

    def process_batch(*columns: pa.Array) -> pa.Array:
        chunks = []
        for rows, texts in iter_text_chunks(columns[0], chunk_bytes):
            outputs = func(texts, *(column[rows] for column in columns[1:]))
            field_arrays = [
                pa.array(values, field.type)
                for values, field in zip(outputs, struct_type, strict=True)
            ]
            chunks.append(
                pa.StructArray.from_arrays(field_arrays, fields=list(struct_type))
            )
        return pa.chunked_array(chunks, struct_type).combine_chunks()

    # Marked nondeterministic only so the optimizer does not repeat the call in downstream filters.
    return arrow_udf(process_batch, schema).asNondeterministic()


def word_count(text: Column | str, class_table: bytes) -> Column:
    """Count the words in the lowercased text, returning 0 for null."""
    count_udf = make_text_udf(
        lambda texts: [texts.lower().words(class_table).counts()], "words long"
    )
    return count_udf(text)["words"]
