"""Exact deduplication of long substrings using sharded suffix arrays.

A *window* is a fixed-length byte string, identified by its start offset. Its *anchor* is a
minimizer: a shorter substring chosen by content alone, so equal windows have equal anchors.
A *passage* is a run of windows that share an anchor. Passages are sharded by anchor, and equal
windows are adjacent in a shard's suffix array.

Each step emits only first-seen windows (the ``fresh`` column). All others are implicitly
duplicates, so copies are collapsed before each shuffle and never need to be listed again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    octet_length,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from feedgauge.llm import arrays
from feedgauge.llm.corpus import (
    DOC_KEY,
    annotate_documents,
    select_with_key,
    let,
    store,
    stored_alone,
)
from feedgauge.llm.lyndon_sort import build_suffix_arrays
from feedgauge.llm.text import TextBatch, iter_text_chunks, mix64

_ANCHOR_BYTES = 32
_RANKED_BYTES = 8
_WINDOW_BATCH_SIZE = 1 << 16
_PASSAGE_BATCH_SIZE = 4_096
_SPAN_SCHEMA = "doc long, variant long, start long, end long"
_SPAN_COLUMNS = [*DOC_KEY, "start", "end"]


def _minimizer_positions(octets: np.ndarray, num_candidates: int) -> np.ndarray:
    """Return the leftmost minimum-hash position in each run of ``num_candidates`` positions."""
    position_mask = np.uint64((1 << len(octets).bit_length()) - 1)
    minima = mix64(octets.copy()) & ~position_mask | np.arange(
        len(octets), dtype=np.uint64
    )
    covered = 1
    while covered < num_candidates:
        step = min(covered, num_candidates - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return (minima & position_mask).view(np.int64)


def _passage_spans(
    texts: TextBatch, window: int, anchor_length: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield passages as arrays of text index, start offset, window count and anchor hash."""
    octets, offsets = texts.octets(), texts.offsets
    num_candidates = window - anchor_length + 1
    num_windows = len(texts.data) - window + 1
    text_bounds = np.concatenate([offsets, offsets - window + 1])
    for base in range(0, num_windows, _WINDOW_BATCH_SIZE):
        count = min(_WINDOW_BATCH_SIZE, num_windows - base)
        anchors = base + _minimizer_positions(
            octets[base : base + count + num_candidates - 1], num_candidates
        )
        is_boundary = anchors[1:] != anchors[:-1]
        is_boundary[
            text_bounds[(text_bounds > base) & (text_bounds < base + count)] - base - 1
        ] = True
        run_starts, run_lengths = arrays.find_runs_from_changes(is_boundary, count)
        text_idx = offsets.searchsorted(base + run_starts, "right") - 1
        in_bounds = base + run_starts + window <= offsets[text_idx + 1]
        run_starts = run_starts[in_bounds]
        chunk = TextBatch(texts.data[base : base + count + window], offsets[:0])
        hashes = chunk.hashes(
            anchors[run_starts] - base, np.full(len(run_starts), anchor_length)
        )
        yield text_idx[in_bounds], base + run_starts, run_lengths[
            in_bounds
        ], hashes.view(np.int64)


def _split_into_passages(
    segments: DataFrame, window: int, anchor_length: int, with_bytes: bool
) -> DataFrame:
    """Split document segments, given by ``start`` and ``bytes``, into passages."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_chunks(batch["bytes"]):
                shifts = batch["start"][rows].to_numpy() - texts.offsets[:-1]
                for text_idx, run_starts, run_lengths, anchors in _passage_spans(
                    texts, window, anchor_length
                ):
                    starts = run_starts + shifts[text_idx]
                    columns = {
                        name: batch[name][rows].take(text_idx) for name in DOC_KEY
                    }
                    columns |= {
                        "start": starts,
                        "end": starts + run_lengths,
                        "anchor": anchors,
                    }
                    if with_bytes:
                        columns["bytes"] = texts.excerpts(
                            run_starts, run_lengths + window - 1
                        )
                    yield pa.record_batch(columns)

    schema = f"{_SPAN_SCHEMA}, anchor long" + (", bytes binary" if with_bytes else "")
    return segments.select(*DOC_KEY, "start", "bytes").mapInArrow(split_batches, schema)


def _find_first_seen_in_shards(shards: pa.ListArray, window: int) -> pa.RecordBatch:
    """Return the runs of first-seen windows. Each shard is a list of passages in corpus order."""
    passages, shard_offsets = arrays.flatten_list_array(shards)
    texts = TextBatch.of(passages.field("bytes"))
    passage_idx = arrays.offsets_to_parent_indices(texts.offsets)
    suffixes = build_suffix_arrays(texts.data, texts.offsets[shard_offsets])
    suffixes = suffixes[suffixes + window <= texts.offsets[1:][passage_idx[suffixes]]]
    windows = np.ndarray(
        len(texts.data) - window + 1, f"S{window}", texts.data, strides=1
    )
    first_seen = np.sort(
        np.minimum.reduceat(suffixes, arrays.find_runs(windows[suffixes])[0])
    )

    run_starts, run_lengths = arrays.find_runs_from_changes(
        np.diff(first_seen) > 1, len(first_seen)
    )
    parent_idx = passage_idx[first_seen[run_starts]]
    starts = (
        passages.field("start").to_numpy()[parent_idx]
        + first_seen[run_starts]
        - texts.offsets[parent_idx]
    )
    keys = [passages.field(name).take(parent_idx) for name in DOC_KEY]
    return pa.record_batch([*keys, starts, starts + run_lengths], _SPAN_COLUMNS)


def _search_shards(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shards = batch["passages"]
        for rows in arrays.chunk_slices(
            arrays.flatten_list_array(shards)[1], _PASSAGE_BATCH_SIZE
        ):
            yield _find_first_seen_in_shards(shards[rows], window)


def _deduplicate_spans(segments: DataFrame, *group_cols: Column | str) -> DataFrame:
    first_position = F.min(struct(*DOC_KEY, "start")).alias("place")
    return (
        segments.groupBy(*group_cols, "bytes")
        .agg(first_position)
        .select("*", "place.*")
        .drop("place")
    )


def _find_first_seen_runs(
    segments: DataFrame, window: int, anchor_length: int, shard_passages: int
) -> DataFrame:
    """Return the runs of windows that are first occurrences within ``segments``."""
    passages = store(
        _deduplicate_spans(
            _split_into_passages(segments, window, anchor_length, with_bytes=True),
            "anchor",
        )
    )
    shard_size = col("count")
    shared_anchors = store(passages.groupBy("anchor").count().filter(shard_size > 1))
    is_oversized = (shard_size > shard_passages) & lit(anchor_length < window)

    # Equal windows have their anchor at the same offset, so a single passage has no duplicates.
    end = col("start") + octet_length("bytes") - window + 1
    singletons = passages.select("anchor", *DOC_KEY, "start", end.alias("end")).join(
        shared_anchors, "anchor", "anti"
    )
    shard_runs = (
        passages.join(shared_anchors.filter(~is_oversized), "anchor", "left_semi")
        .groupBy("anchor")
        .agg(
            sort_array(collect_list(struct(*DOC_KEY, "start", "bytes"))).alias(
                "passages"
            )
        )
        .sortWithinPartitions(F.size("passages"))
        .mapInArrow(partial(_search_shards, window=window), _SPAN_SCHEMA)
    )
    first_seen = shard_runs.unionByName(singletons.drop("anchor"))
    if shared_anchors.filter(is_oversized).isEmpty():
        return first_seen
    oversized = passages.join(
        shared_anchors.filter(is_oversized), "anchor", "left_semi"
    )
    next_anchor_length = min(window, anchor_length + window // 2)
    return first_seen.unionByName(
        _find_first_seen_runs(oversized, window, next_anchor_length, shard_passages)
    )


def _merge_adjacent_runs(runs: DataFrame) -> DataFrame:
    """Collect each document's disjoint runs into a sorted ``fresh`` array, merging adjacent ones."""
    starts = collect_list("start")
    ends = collect_list("end")
    boundaries = runs.groupBy(*DOC_KEY).agg(
        sort_array(array_except(starts, ends)).alias("start"),
        sort_array(array_except(ends, starts)).alias("end"),
    )
    return boundaries.select(*DOC_KEY, arrays_zip("start", "end").alias("fresh"))


def _make_span(start: Column, end: Column) -> Column:
    return struct(start.cast("long").alias("start"), end.cast("long").alias("end"))


def _drop_empty_spans(spans: Column) -> Column:
    return F.filter(spans, lambda span: span["start"] < span["end"])


def _complement_spans(spans: Column, size: Column) -> Column:
    """Return the complement of sorted, disjoint spans in ``[0, size)``; null means no spans."""
    starts = array_prepend(coalesce(spans["end"], array()), lit(0).cast("long"))
    ends = array_append(coalesce(spans["start"], array()), size.cast("long"))
    return _drop_empty_spans(zip_with(starts, ends, _make_span))


def _slice_bytes(data: Column, start: Column, end: Column) -> Column:
    return substring(data, (start + 1).cast("int"), (end - start).cast("int"))


def _remove_duplicate_bytes(
    data: Column, first_seen_runs: Column, window: int
) -> Column:
    """Keep a byte only if every window that covers it is a first occurrence."""
    size = octet_length(data).cast("long")

    def to_kept_span(run: Column) -> Column:
        start = when(run["start"] == 0, 0).otherwise(run["start"] + window - 1)
        return _make_span(
            start, when(run["end"] == size - window + 1, size).otherwise(run["end"])
        )

    def build_result(spans: Column) -> Column:
        pieces = transform(
            spans, lambda s: _slice_bytes(data, s["start"], s["end"]).cast("string")
        )
        return struct(
            size.alias("n_bytes"),
            _complement_spans(spans, size).alias("removed_spans"),
            array_join(pieces, "").cast("binary").alias("kept_bytes"),
        )

    kept_spans = coalesce(
        _drop_empty_spans(transform(first_seen_runs, to_kept_span)), array()
    )
    return let(
        when(size < window, array(_make_span(lit(0), size))).otherwise(kept_spans),
        build_result,
    )


def _text_bytes() -> Column:
    return coalesce("text", lit("")).cast("binary")


@stored_alone
def _find_first_seen_windows(
    docs: DataFrame, window: int, shard_passages: int
) -> DataFrame:
    """Return each document's runs of first-seen windows in the ``fresh`` column."""
    anchor_length = min(_ANCHOR_BYTES, max(_RANKED_BYTES, window // 3))
    doc_bytes = select_with_key(docs, _text_bytes().alias("bytes"))

    # Most anchors occur once. Finding them by hash keeps their text out of the shards.
    unique_passages = (
        _split_into_passages(
            doc_bytes.withColumn("start", lit(0)),
            window,
            anchor_length,
            with_bytes=False,
        )
        .groupBy("anchor")
        .agg(
            F.count("*").alias("count"),
            *(F.min(name).alias(name) for name in _SPAN_COLUMNS),
        )
        .filter(col("count") == 1)
    )
    unique_runs = store(_merge_adjacent_runs(unique_passages))
    candidate_bytes = _slice_bytes(col("bytes"), col("start"), col("end") + window - 1)
    candidates = (
        doc_bytes.join(unique_runs, list(DOC_KEY), "left")
        .select(
            "*",
            inline(_complement_spans(col("fresh"), octet_length("bytes") - window + 1)),
        )
        .select(*DOC_KEY, "start", candidate_bytes.alias("bytes"))
    )
    segments = _deduplicate_spans(candidates, xxhash64("bytes").alias("digest"))
    first_seen = _find_first_seen_runs(segments, window, anchor_length, shard_passages)
    return _merge_adjacent_runs(
        first_seen.unionByName(unique_runs.select(*DOC_KEY, inline("fresh")))
    )


def dedup_substrings(
    docs: DataFrame, window: int = 100, shard_passages: int = 64
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that also occurs earlier.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document.
    Substrings may overlap but never cross documents. Adds ``n_bytes``, ``removed_spans`` (maximal
    half-open byte ranges) and ``kept_bytes``, which is binary because a removal can split a
    multi-byte character. Texts shorter than the window are left unchanged.

    An anchor with more than ``shard_passages`` distinct passages is resharded with longer anchors,
    up to the window length. This bounds the size of each suffix array without affecting the result.
    """
    if window < _RANKED_BYTES:
        raise ValueError(f"The window must have at least {_RANKED_BYTES} bytes.")
    data = _text_bytes()
    first_seen = _find_first_seen_windows(docs, window, shard_passages)
    return annotate_documents(
        docs,
        first_seen,
        lambda row: let(
            data, lambda value: _remove_duplicate_bytes(value, row["fresh"], window)
        ),
    )
