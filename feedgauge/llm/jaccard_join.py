"""Exact Jaccard similarity self-join on word shingles, partitioned into tiles by size band.

1. Deduplication: documents with identical shingle sets are represented by one set.
2. Prefix filter: similar sets share one of their rarest shingles. The first set containing such
   a shingle is its ``hub``, and only sets with the same hub are compared. The later the shingle
   ranks in a set, the lower the maximum candidate size (``room``). This positional filter prunes
   pairs that share only boilerplate.
3. Length filter: each hub's sets are partitioned into *cells* of two adjacent size bands, and
   large cells are split into *tiles* (pairs of blocks).
4. Bitmap filter: within a tile, popcounts of hashed bitmaps give an upper bound on each pair's
   overlap (Sandes, Teodoro and Melo, 2020). Only sets in a remaining candidate pair are fetched
   and intersected.

Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    log2,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from feedgauge.llm import arrays
from feedgauge.llm.corpus import (
    DOC_KEY,
    annotate_documents,
    select_with_key,
    filter_by_keys,
    store,
    stored_alone,
)
from feedgauge.llm.shingle_sets import (
    FREQUENCY_TABLE_BITS,
    Similarity,
    Tile,
    compute_shingle_sets,
    compute_signatures,
)
from feedgauge.llm.sieve import KeyPrefilter
from feedgauge.llm.text import TextBatch, iter_text_chunks, make_text_udf
from feedgauge.operators.common.graphs import connected_components

_CELL_KEY = ["hub", "band"]
_TILE_KEY = [*_CELL_KEY, "first_block", "second_block"]
_MEMBER_COLUMNS = ["size", "set", "label", "is_resident", "bitmap"]
# When sizing blocks, a set's weight is its text length in units of this many bytes, rounded up.
_BYTES_PER_WEIGHT = 4_096
# Sample one in this many documents to rank shingles by frequency. The ranking does not affect
# which pairs are found.
_FREQUENCY_SAMPLING_FACTOR = 32


def _build_frequency_table(docs: DataFrame, rule: Similarity) -> np.ndarray:
    """Build a fixed-size log-frequency table that ranks boilerplate after rare shingles."""

    def hash_shingles(texts: TextBatch) -> list[list]:
        return [
            [
                hashes.view(np.int64)
                for hashes in compute_shingle_sets(texts, rule.shingle_words)
            ]
        ]

    slot = (
        shiftrightunsigned("shingle", 64 - FREQUENCY_TABLE_BITS)
        .cast("int")
        .alias("slot")
    )
    log_frequencies = (
        docs.filter(pmod(xxhash64("doc_id"), lit(_FREQUENCY_SAMPLING_FACTOR)) == 0)
        .select(
            make_text_udf(hash_shingles, "shingles array<long>")("text").alias("set")
        )
        .select(explode("set.shingles").alias("shingle"))
        .groupBy("shingle")
        .count()
        .filter(col("count") > 1)
        .groupBy(slot)
        .agg(log2(F.max("count")).cast("byte").alias("level"))
        .toArrow()
    )
    table = np.zeros(1 << FREQUENCY_TABLE_BITS, np.uint8)
    table[log_frequencies["slot"].to_numpy()] = log_frequencies["level"].to_numpy()
    return table


def _size_band(size: Column, rule: Similarity) -> Column:
    """Return the logarithmic size band of a set.

    Bands are slightly wider than the maximum size ratio of similar sets, so similar sets are at
    most one band apart.
    """
    return floor(log(size) / math.log(101 / rule.percent)).cast("int")


def _max_candidate_size(size: Column, rank: Column, rule: Similarity) -> Column:
    """Return the maximum size of a similar set sharing none of the ``rank`` rarest shingles."""
    return floor((size - rank) * (100 + rule.percent) / rule.percent) - size


def _iter_tiles(tiles: pa.ListArray, rule: Similarity) -> Iterator[tuple[slice, Tile]]:
    members, offsets = arrays.flatten_list_array(tiles)
    sizes = members.field("size").to_numpy()
    labels = members.field("label").to_numpy()
    is_resident = members.field("is_resident").to_numpy(zero_copy_only=False)
    bitmaps = members.field("bitmap").to_pylist()
    for start, end in pairwise(offsets.tolist()):
        span = slice(start, end)
        yield span, Tile(
            rule, sizes[span], bitmaps[span], labels[span], is_resident[span]
        )


def _filter_candidates(
    batches: Iterator[pa.RecordBatch], rule: Similarity
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members, offsets = arrays.flatten_list_array(batch["members"])
        is_candidate = np.concatenate(
            [t.contenders() for _, t in _iter_tiles(batch["members"], rule)]
        )
        tile_keys = batch.select(_TILE_KEY).take(
            arrays.offsets_to_parent_indices(offsets)[is_candidate]
        )
        yield pa.record_batch(
            tile_keys.columns + members.filter(is_candidate).flatten(),
            _TILE_KEY + _MEMBER_COLUMNS,
        )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], rule: Similarity, spanning: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = batch["members"].flatten()
        labels = members.field("label").to_numpy()
        chunks = iter_text_chunks(members.field("text"))
        sets = (
            hashes
            for _, texts in chunks
            for hashes in compute_shingle_sets(texts, rule.shingle_words)
        )
        links = []
        for span, tile in _iter_tiles(batch["members"], rule):
            tile_labels = labels[span]
            pairs = tile.links([next(sets) for _ in tile_labels], spanning)
            links += [
                (tile_labels[left], tile_labels[right], overlap)
                for left, right, overlap in pairs
            ]
            if links and (len(links) > 100_000 or span.stop == len(labels)):
                yield pa.record_batch(
                    list(np.array(links).T), ["src", "dst", "overlap"]
                )
                links = []


def _block_id(n_blocks: Column) -> Column:
    return pmod(xxhash64("set", "hub"), n_blocks)


def _build_adjacent_block_tiles(members: DataFrame) -> DataFrame:
    """Pair each block of a cell with the next one only, which is exhaustive for up to two blocks.

    The cell's ``pilot`` is replicated to every tile because, as the smallest ``is_resident`` set,
    it is the most likely match.
    """
    block = _block_id(col("blocks"))
    last_tile = greatest(col("blocks") - 2, lit(0))
    adjacent_tiles = sequence(greatest(block - 1, lit(0)), least(block, last_tile))
    pilot_tiles = when(col("set") == col("pilot"), sequence(lit(0), last_tile))
    tiled = members.withColumn(
        "first_block", explode(pilot_tiles.otherwise(adjacent_tiles))
    )
    return tiled.withColumn("second_block", col("first_block") + 1)


def _build_all_pairs_tiles(members: DataFrame) -> DataFrame:
    """Pair all blocks of a cell, skipping pairs where both blocks hold ``is_settled`` members."""
    is_settled = col("is_settled")
    n_unsettled = col("loose_blocks")
    block = when(is_settled, n_unsettled + _block_id(col("settled_blocks"))).otherwise(
        _block_id(n_unsettled)
    )
    n_paired_blocks = when(is_settled, n_unsettled).otherwise(
        n_unsettled + col("settled_blocks")
    )
    return (
        members.filter(n_unsettled > 0)
        .withColumn("partner", explode(sequence(lit(0), n_paired_blocks - 1)))
        .withColumn("first_block", least(block, "partner"))
        .withColumn("second_block", greatest(block, "partner"))
    )


def _apply_component_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    joined = df.join(labels, "label", "left")
    return joined.withColumn("label", coalesce("component", "label")).drop("component")


@stored_alone
def _compute_component_labels(links: DataFrame) -> DataFrame:
    symmetric_edges = (
        links.select("src", "dst").union(links.select("dst", "src")).distinct()
    )
    components = connected_components(store(symmetric_edges))
    return components.select(col("vertex").alias("label"), "component")


class _JaccardSelfJoin:
    """Document signatures and cell assignments for the self-join of one corpus."""

    def __init__(self, docs: DataFrame, rule: Similarity, block_sets: int) -> None:
        if not 0 < rule.percent <= 100 or rule.shingle_words < 1:
            raise ValueError(
                "Similarity needs 1 to 100 percent and at least one word a shingle."
            )
        self.docs = docs
        self.rule = rule
        self.block_sets = block_sets
        frequency_table = docs.sparkSession.sparkContext.broadcast(
            _build_frequency_table(docs, rule)
        )
        signature_udf = make_text_udf(
            lambda texts: compute_signatures(texts, rule, frequency_table.value),
            "size long, digest binary, rarest array<long>, bitmap binary",
        )
        weight = ceil(octet_length("text") / _BYTES_PER_WEIGHT).alias("weight")
        signatures = store(
            select_with_key(
                docs, "doc_id", weight, signature_udf("text").alias("signature")
            )
            .select("*", "signature.*", monotonically_increasing_id().alias("row"))
            .drop("signature")
        )
        # Identify each distinct shingle set by its smallest row ID.
        set_ids = (
            signatures.filter(col("size") > 0)
            .groupBy("digest")
            .agg(F.min("row").alias("set"))
        )
        rows = signatures.join(store(set_ids), "digest", "left")
        self.rows = store(rows.select(*DOC_KEY, "doc_id", "size", "row", "set"))
        duplicates = self.rows.filter(col("row") != col("set")).select("row")
        self.sets = signatures.join(duplicates, "row", "anti")
        self.sets = self.sets.withColumnRenamed("row", "set")
        self.members = store(self._cell_members())

    def _blocks(self, weight: Column) -> Column:
        return ceil(weight / self.block_sets)

    def _cell_members(self) -> DataFrame:
        postings = self.sets.select(
            "set", posexplode("rarest").alias("rank", "shingle")
        )
        hubs = store(
            postings.groupBy("shingle")
            .agg(F.min("set").alias("hub"), count("*").alias("count"))
            .filter(col("count") > 1)
            .drop("count")
        )
        shared_postings = postings.join(hubs, "shingle")
        hub_members = shared_postings.groupBy("hub", "set").agg(
            F.min("rank").alias("rank")
        )
        size = col("size")
        max_candidate_size = col("room")
        is_lower = col("is_lower")
        members = store(
            hub_members.join(self.sets.select("set", "size", "weight"), "set")
            .withColumn("room", _max_candidate_size(size, col("rank"), self.rule))
            .withColumn("is_lower", explode(lit([True, False])))
            .withColumn("band", _size_band(size, self.rule) + is_lower.cast("int"))
            .withColumn("is_resident", is_lower & (max_candidate_size >= size))
            .drop("rank", "is_lower")
        )
        resident_size = when(col("is_resident"), size)
        cells = members.groupBy(_CELL_KEY).agg(
            self._blocks(F.sum("weight")).alias("blocks"),
            when(count("*") > 1, F.min(resident_size)).alias("smallest"),
            min_by("set", resident_size).alias("pilot"),
        )
        return (
            members.join(store(cells.dropna()), _CELL_KEY)
            .filter(least(size, max_candidate_size) >= col("smallest"))
            .withColumn("label", col("set"))
            .drop("room", "smallest")
        )

    def _links(self, tiled: DataFrame, spanning: bool) -> DataFrame:
        """Return the ``src`` and ``dst`` labels and ``overlap`` of similar sets in each tile."""

        def group_by_tile(members: DataFrame, *extra_columns: str) -> DataFrame:
            member_list = sort_array(
                collect_list(struct(*_MEMBER_COLUMNS, *extra_columns))
            )
            return members.groupBy(_TILE_KEY).agg(member_list.alias("members"))

        with_bitmaps = tiled.join(self.sets.select("set", "bitmap"), "set").select(
            *_TILE_KEY, *_MEMBER_COLUMNS
        )
        filter_fn = partial(_filter_candidates, rule=self.rule)
        candidates = store(
            group_by_tile(with_bitmaps).mapInArrow(filter_fn, with_bitmaps.schema)
        )
        candidate_keys = store(
            self.sets.select(*DOC_KEY, "set").join(candidates, "set", "left_semi")
        )
        prefiltered = KeyPrefilter(candidate_keys.select(*DOC_KEY)).passed(
            select_with_key(self.docs, "text"), DOC_KEY
        )
        texts = prefiltered.join(candidate_keys, list(DOC_KEY))
        with_texts = candidates.join(texts.select("set", "text").distinct(), "set")
        verify_fn = partial(_verify_candidates, rule=self.rule, spanning=spanning)
        return store(
            group_by_tile(with_texts, "text").mapInArrow(
                verify_fn, "src long, dst long, overlap long"
            )
        )

    def all_links(self) -> DataFrame:
        block_counts = {"loose_blocks": col("blocks"), "settled_blocks": lit(0)}
        tiled = _build_all_pairs_tiles(
            self.members.withColumns({**block_counts, "is_settled": lit(False)})
        )
        return self._links(tiled, spanning=False).distinct()

    def _around_largest_component(self, members: DataFrame) -> DataFrame:
        weights = members.groupBy(*_CELL_KEY, "label").agg(
            F.sum("weight").alias("weight")
        )
        cells = weights.groupBy(_CELL_KEY).agg(
            F.max(struct("weight", "label"))["label"].alias("largest"),
            self._blocks(F.max("weight")).alias("settled_blocks"),
            self._blocks(F.sum("weight") - F.max("weight")).alias("loose_blocks"),
        )
        is_settled = col("label") == col("largest")
        return members.join(store(cells), _CELL_KEY).withColumn(
            "is_settled", is_settled
        )

    def labelled_rows(self) -> DataFrame:
        """Return the rows with their connected component ``label``, null for texts without words.

        A first pass over adjacent blocks connects most of a large near-duplicate group in linear
        time. The second pass then only compares pairs with at least one set outside the cell's
        largest component.
        """
        labels = _compute_component_labels(
            self._links(_build_adjacent_block_tiles(self.members), spanning=True)
        )
        rows = _apply_component_labels(
            self.rows.withColumn("label", col("set")), labels
        )
        large_cells = self.members.filter(col("blocks") > 2)
        if not large_cells.isEmpty():
            tiled = _build_all_pairs_tiles(
                self._around_largest_component(
                    _apply_component_labels(large_cells, labels)
                )
            )
            links = self._links(tiled, spanning=True)
            if not links.isEmpty():
                rows = _apply_component_labels(rows, _compute_component_labels(links))
        return rows


@stored_alone
def _find_duplicate_groups(
    docs: DataFrame, rule: Similarity, block_sets: int
) -> DataFrame:
    """Return each document's set ``size``, row count (``rows``) and group's ``first`` document."""
    rows = _JaccardSelfJoin(docs, rule, block_sets).labelled_rows()
    documents = rows.groupBy(*DOC_KEY, "doc_id", "size", "label").agg(
        count("*").alias("rows")
    )
    doc_ref = struct(*DOC_KEY, "doc_id")
    groups = documents.groupBy("label").agg(
        F.min(doc_ref).alias("first"), count("*").alias("n")
    )
    return documents.join(store(groups), "label", "left").withColumns(
        {"first": coalesce("first", doc_ref), "n": coalesce("n", lit(1))}
    )


def near_duplicate_groups(
    docs: DataFrame, rule: Similarity = Similarity(), block_sets: int = 1_024
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``component_size``.

    Groups are the connected components of the similarity graph, each identified by its smallest
    ``doc_id``. Text is split on whitespace and ASCII letters are lower-cased. A text shorter than
    the shingle length forms a single shingle, and a text without words matches nothing. A tile
    holds two blocks of about ``block_sets`` sets each, or fewer for long texts. ``block_sets``
    does not affect the result.
    """
    annotations = _find_duplicate_groups(docs, rule, block_sets).select(
        *DOC_KEY,
        col("size").alias("n_shingles"),
        col("first.doc_id").alias("component_id"),
        col("n").alias("component_size"),
    )
    return annotate_documents(docs, annotations)


def drop_near_duplicates(
    docs: DataFrame, rule: Similarity = Similarity(), block_sets: int = 1_024
) -> DataFrame:
    """Keep one row of the first document in each component, preserving the input columns."""
    is_first = (col("first.doc") == col("doc")) & (
        col("first.variant") == col("variant")
    )
    representatives = _find_duplicate_groups(docs, rule, block_sets).filter(is_first)
    unique_keys = representatives.filter(col("rows") == 1)
    duplicate_keys = representatives.filter(col("rows") > 1)
    unique_docs = filter_by_keys(docs, unique_keys)
    if duplicate_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_by_keys(docs, duplicate_keys).dropDuplicates(["doc_id", "text"])
    )


def find_similar_pairs(
    docs: DataFrame, rule: Similarity = Similarity(), block_sets: int = 1_024
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets and the document-to-set mapping.

    A set is identified by its smallest ``doc_id``. The first DataFrame has ``left_id``,
    ``right_id`` and their ``jaccard`` similarity. The second maps each ``doc_id`` to its
    ``set_id``, omitting documents without words.
    """
    self_join = _JaccardSelfJoin(docs, rule, block_sets)
    sets = store(
        self_join.rows.groupBy("set", "size").agg(F.min("doc_id").alias("set_id"))
    )
    overlap = col("overlap")
    pairs = (
        self_join.all_links()
        .join(sets.toDF("src", "src_size", "src_id"), "src")
        .join(sets.toDF("dst", "dst_size", "dst_id"), "dst")
        .select(
            least("src_id", "dst_id").alias("left_id"),
            greatest("src_id", "dst_id").alias("right_id"),
            (overlap / (col("src_size") + col("dst_size") - overlap)).alias("jaccard"),
        )
    )
    return pairs, self_join.rows.join(sets, "set").select("doc_id", "set_id")
