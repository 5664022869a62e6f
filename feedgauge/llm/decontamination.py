"""Detect benchmark contamination in training documents using a suffix array per shard.

Matching runs map-side: each task indexes its documents one shard at a time and searches for
every suffix of every benchmark item. Only the matches are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    greatest,
    isnotnull,
    lit,
    min_by,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from feedgauge.llm import arrays
from feedgauge.llm.corpus import (
    DOC_KEY,
    annotate_documents,
    select_with_key,
    store,
    stored_alone,
    unique_column_name,
)
from feedgauge.llm.text import ALPHANUMERIC, TextBatch, iter_text_chunks, word_count
from feedgauge.llm.word_index import BREAK, STOP, find_maximal_matches

_SHARD_BYTES = 1 << 22
_ITEM_OVERHEAD_BYTES = 64


def _match_batches(
    batches: Iterator[pa.RecordBatch], items: Broadcast, window: int
) -> Iterator[pa.RecordBatch]:
    item_words = (
        TextBatch.of(items.value["text"].combine_chunks()).lower().words(ALPHANUMERIC)
    )
    encoded = item_words.spellings().dictionary_encode()
    queries = np.insert(encoded.indices.to_numpy() + 1, item_words.offsets[1:], STOP)
    item_starts = arrays.lengths_to_offsets(item_words.counts() + 1)
    token_to_item = arrays.offsets_to_parent_indices(item_starts)
    item_ids = items.value["item_id"].combine_chunks()
    min_lengths = np.minimum(item_words.counts(), window)[token_to_item]

    for batch in batches:
        for row_slice, texts in iter_text_chunks(batch["text"], _SHARD_BYTES):
            shard_words = texts.lower().words(ALPHANUMERIC)
            token_ids = pc.add(
                pc.index_in(shard_words.spellings(), encoded.dictionary), 1
            ).fill_null(BREAK)
            tokens = np.insert(token_ids.to_numpy(), shard_words.offsets[1:], BREAK)
            doc_starts = arrays.lengths_to_offsets(shard_words.counts() + 1)
            if matches := list(find_maximal_matches(tokens, queries, min_lengths)):
                shard_pos, query_pos, length = np.hstack(
                    [np.broadcast_arrays(*m) for m in matches]
                )
                doc_index, item_index = (
                    doc_starts.searchsorted(shard_pos, "right") - 1,
                    token_to_item[query_pos],
                )
                yield pa.record_batch(
                    {
                        **{
                            name: batch[name][row_slice].take(doc_index)
                            for name in (*DOC_KEY, "doc_id")
                        },
                        "item_id": item_ids.take(item_index),
                        "doc_word": shard_pos - doc_starts[doc_index],
                        "item_word": query_pos - item_starts[item_index],
                        "length": length,
                    }
                )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    if window < 1:
        raise ValueError("The window must have at least one word.")
    items = benchmark.select("item_id", "text").filter(isnotnull("text")).distinct()
    total_bytes = (
        items.agg(F.sum(octet_length("text") + _ITEM_OVERHEAD_BYTES)).first()[0] or 1
    )
    num_blocks = math.ceil(total_bytes / block_bytes)
    texts = select_with_key(docs, col("doc_id").cast("long"), "text")
    schema = (
        f"doc long, variant long, doc_id long, item_id {dict(items.dtypes)['item_id']}, "
        "doc_word long, item_word long, length long"
    )

    def match_block(block_id: int) -> DataFrame:
        block = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
        )
        broadcast_items = docs.sparkSession.sparkContext.broadcast(block.toArrow())
        matches = store(
            texts.mapInArrow(
                partial(_match_batches, items=broadcast_items, window=window), schema
            )
        )
        broadcast_items.unpersist()
        return matches

    return reduce(DataFrame.union, map(match_block, range(num_blocks))).distinct()


def find_verbatim_matches(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = 4 << 20
) -> DataFrame:
    """Return every maximal word sequence shared by a document and a ``benchmark`` item.

    Each row has ``doc_id``, ``item_id``, the match's starting word offset in each (``doc_word``,
    ``item_word``) and its ``length``. A match must span at least ``window`` words or an entire
    item. ASCII case and punctuation are ignored. The benchmark is sized up front and broadcast
    in blocks of about ``block_bytes``, each of which requires a separate scan of the documents.
    """
    return _find_matches(docs, benchmark, window, block_bytes).drop(*DOC_KEY)


def get_longest_matches(matches: DataFrame) -> DataFrame:
    """Return each item's longest match from ``find_verbatim_matches``, across all shards.

    Ties are broken by the lowest ``doc_id``, then the earliest offset.
    """
    order = struct(-col("length"), "doc_id", "doc_word", "item_word")
    best = min_by(struct("doc_id", "doc_word", "item_word", "length"), order)
    return (
        matches.groupBy("item_id").agg(best.alias("best")).select("item_id", "best.*")
    )


@stored_alone
def _aggregate_matches(
    docs: DataFrame, benchmark: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    start = col("doc_word")
    end = col("doc_word") + col("length")
    preceding_rows = (
        Window.partitionBy(*DOC_KEY)
        .orderBy(start)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_covered = greatest(
        end - greatest(start, F.max(end).over(preceding_rows)), lit(0)
    )
    return (
        _find_matches(docs, benchmark, window, block_bytes)
        .withColumn("newly_hit", newly_covered)
        .groupBy(*DOC_KEY)
        .agg(
            F.sum("newly_hit").alias("n_hit"),
            F.max("length").alias("longest_match"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = 4 << 20
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``longest_match``, ``item_ids`` and ``contaminated``.

    ``n_hit`` counts the words covered by any match from ``find_verbatim_matches``, and
    ``item_ids`` lists the distinct ids of the matched items. An item with a null id still flags
    the document but is not listed. Items and documents without words never match.
    """

    def build_fields(stats: Column) -> Column:
        return struct(
            coalesce(stats["n_hit"], lit(0)).alias("n_hit"),
            coalesce(stats["longest_match"], lit(0)).alias("longest_match"),
            coalesce(stats["item_ids"], array()).alias("item_ids"),
            stats.isNotNull().alias("contaminated"),
        )

    match_stats = _aggregate_matches(docs, benchmark, window, block_bytes)
    flagged = annotate_documents(docs, match_stats, build_fields, sparse=True)
    return flagged.withColumn("n_words", word_count("text", ALPHANUMERIC))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = 4 << 20
) -> DataFrame:
    """Return the rows of ``docs`` with no match in ``find_verbatim_matches``, adding no columns."""
    is_clean_col = unique_column_name()
    match_stats = _aggregate_matches(docs, benchmark, window, block_bytes)

    def build_clean_flag(stats: Column) -> Column:
        return struct(stats.isNull().alias(is_clean_col))

    return (
        annotate_documents(docs, match_stats, build_clean_flag, sparse=True)
        .filter(col(is_clean_col))
        .drop(is_clean_col)
    )
