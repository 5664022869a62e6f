"""Near-duplicate line removal by edit distance, using only built-in DataFrame functions.

Each line is split into ``max_edits + 1`` segments, which are indexed by line length and segment
number. Each line probes that index with the few substrings that could match a segment, and the
resulting candidate pairs are verified with a banded edit distance.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    bit_count,
    bit_xor,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    first,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from feedgauge.llm import line_segments as segments
from feedgauge.llm.corpus import (
    DOC_KEY,
    annotate_documents,
    select_with_key,
    let,
    store,
    stored_alone,
)
from feedgauge.llm.edit_distance import (
    banded_levenshtein,
    char_count,
    slice_chars,
    to_code_points,
)
from feedgauge.llm.sieve import KeyPrefilter

# Index buckets with more lines than this are resegmented, or else joined on a grid of tasks.
_LINES_PER_TASK = 2_048
_MAX_GRID_SIDE = 64
# Approximate sample size for choosing a bucket's new cut points. Any cuts yield the same matches.
_CUTTING_LINES = 256


def _split_lines() -> Column:
    return split(coalesce("text", lit("")), "\n")


def _explode_lines(docs: DataFrame) -> DataFrame:
    return select_with_key(docs, "text").select(
        *DOC_KEY, posexplode(_split_lines()).alias("number", "line")
    )


def is_blank(line: Column) -> Column:
    """Return whether the line is empty or contains only ASCII whitespace."""
    return ~line.rlike(r"[^\x20\x09-\x0D]")


def _distinct_lines(docs: DataFrame, edits: int, min_length: int) -> DataFrame:
    """Return the ``id``, first ``place`` and join keys of each distinct line, without its text."""
    line, chars = col("line"), col("chars")
    meets_min_length = char_count(chars) >= min_length
    return store(
        _explode_lines(docs)
        .filter(~is_blank(line))
        .withColumn("chars", to_code_points(line))
        .select(
            xxhash64(line).alias("digest_high"),
            xxhash64(octet_length(line), line).alias("digest_low"),
            struct(*DOC_KEY, "number").alias("place"),
            when(meets_min_length, segments.index_keys(chars, edits)).alias("segments"),
            when(
                meets_min_length, segments.probe_keys(chars, edits, range(edits + 1))
            ).alias("probes"),
        )
        .groupBy("digest_high", "digest_low")
        .agg(
            F.min("place").alias("place"),
            *(first(c).alias(c) for c in ("segments", "probes")),
        )
        .select(
            monotonically_increasing_id().alias("id"), "place", "segments", "probes"
        )
    )


def _find_candidate_positions(lines: DataFrame) -> DataFrame:
    """Return the ``DOC_KEY`` and ``number`` of lines on either side of a probe/index key match."""
    buckets = (
        lines.select("id", explode("segments").alias("key"))
        .groupBy("key")
        .agg(F.min("id").alias("partner"))
    )
    candidate_ids = (
        lines.select("id", explode("probes").alias("key"))
        .join(store(buckets).hint("shuffle_hash"), "key")
        .filter(col("id") != col("partner"))
        .select(explode(array("id", "partner")).alias("id"))
        .distinct()
    )
    return store(lines.join(candidate_ids, "id", "left_semi").select("place.*"))


def _candidate_lines(docs: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the ``line`` at each position, with parity bitmaps ``singles`` and ``doubles``.

    Each character unigram and bigram flips one bit, selected by its hash. A single edit
    therefore changes at most two bits of ``singles`` and four bits of ``doubles``.
    """

    def parity_bitmap(ngram_size: int) -> Column:
        bit = F.hash(slice_chars(col("chars"), col("position"), ngram_size)).bitwiseAND(
            63
        )
        return bit_xor(call_function("shiftleft", lit(1).cast("long"), bit))

    prefiltered = KeyPrefilter(positions).passed(
        _explode_lines(docs), positions.columns
    )
    texts = store(
        prefiltered.join(positions, positions.columns, "left_semi").dropDuplicates(
            positions.columns
        )
    )
    parities = (
        texts.withColumn("chars", to_code_points("line"))
        .withColumn("position", explode(sequence(lit(0), char_count(col("chars")) - 1)))
        .groupBy(*DOC_KEY, "number")
        .agg(parity_bitmap(1).alias("singles"), parity_bitmap(2).alias("doubles"))
    )
    place = struct(*DOC_KEY, "number").alias("place")
    return store(
        texts.join(parities, [*DOC_KEY, "number"]).select(
            place, "line", "singles", "doubles"
        )
    )


def _confirmed(pairs: DataFrame, lines: DataFrame, edits: int) -> DataFrame:
    """Return the ``place`` of each ``probe`` within ``edits`` of a paired, earlier ``entry``."""

    def hamming_distance(field: str) -> Column:
        return bit_count(col(f"probe.{field}").bitwiseXOR(col(f"entry.{field}")))

    texts = lines.select("place", "line")
    return store(
        pairs.filter(col("entry.place") < col("probe.place"))
        .filter(
            (hamming_distance("singles") <= 2 * edits)
            & (hamming_distance("doubles") <= 4 * edits)
        )
        .select("probe.place", col("entry.place").alias("earlier"))
        .distinct()
        .join(texts.toDF("earlier", "earlier_line"), "earlier")
        .join(texts, "place")
        .filter(
            let(
                array(to_code_points("line"), to_code_points("earlier_line")),
                lambda pair: banded_levenshtein(pair[0], pair[1], edits) <= edits,
            )
        )
        .select("place")
        .distinct()
    )


def _assign_grid_cells(
    rows: DataFrame, line: str, hash_axis: str, replica_axis: str
) -> DataFrame:
    """Salt each line along one axis of its bucket's grid and replicate it along the other."""
    grid_size = least(ceil(col("size") / _LINES_PER_TASK), lit(_MAX_GRID_SIDE))
    salted = rows.withColumn(hash_axis, pmod(F.hash(f"{line}.place"), grid_size))
    return salted.select(
        line,
        "key",
        hash_axis,
        explode(sequence(lit(0), grid_size - 1)).alias(replica_axis),
    )


def _resegment_buckets(
    lines: DataFrame, index: DataFrame, probes: DataFrame, edits: int
) -> tuple[DataFrame, DataFrame]:
    """Rekey the index and probes of the given buckets, using cut points fitted to each bucket."""

    def with_chars(rows: DataFrame, line: str) -> DataFrame:
        texts = lines.select("place", "line")
        joined = rows.join(texts, col(f"{line}.place") == col("place"))
        return joined.select(line, "key", "size", to_code_points("line").alias("chars"))

    sample = index.filter(pmod(xxhash64("entry.place"), col("size")) < _CUTTING_LINES)
    cuts = store(
        segments.compute_entropy_balanced_cuts(with_chars(sample, "entry"), edits)
    )
    key_args = (col("chars"), col("key"), col("cuts"), edits)
    index_key = explode(segments.refined_index_keys(*key_args)).alias("key")
    probe_key = explode(segments.refined_probe_keys(*key_args)).alias("key")
    index = with_chars(index, "entry").join(cuts, "key")
    return (
        store(index.select("entry", index_key, col("size").alias("former_size"))),
        with_chars(probes, "probe").join(cuts, "key").select("probe", probe_key),
    )


def _probe_index(
    lines: DataFrame, index: DataFrame, probes: DataFrame, edits: int
) -> DataFrame:
    """Return the ``place`` of each ``probe`` within ``edits`` of an earlier same-key ``entry``.

    One match is enough, so each line is first compared with the earliest line of each bucket it
    probes. This resolves a cluster of near duplicates in linear time. Only unmatched probes are
    joined with whole buckets. A bucket that is skewed in both entries and probes is resegmented
    recursively, as long as each round at least halves its size.
    """
    size = col("size")
    buckets = index.groupBy("key").agg(
        F.min("entry").alias("entry"),
        count("*").alias("size"),
        (2 * count("*") <= F.max("former_size")).alias("has_halved"),
    )
    is_later = col("entry.place") < col("probe.place")
    probes = store(probes.join(store(buckets), "key").filter(is_later))
    initial_matches = _confirmed(probes, lines, edits)

    unmatched = probes.join(initial_matches, col("probe.place") == col("place"), "anti")
    probe_counts = store(unmatched.groupBy("key", "size", "has_halved").count())

    def filter_join_inputs(condition: Column) -> list[DataFrame]:
        join_inputs = (index, unmatched.select("probe", "key"))
        return [df.join(probe_counts.filter(condition), "key") for df in join_inputs]

    should_resegment = col("has_halved") & (least(size, "count") > _LINES_PER_TASK)
    grid_entries, grid_probes = filter_join_inputs(~should_resegment)
    pairs = _assign_grid_cells(grid_probes, "probe", "row", "column").join(
        _assign_grid_cells(grid_entries, "entry", "column", "row").hint("merge"),
        ["key", "row", "column"],
    )
    matches = initial_matches.union(_confirmed(pairs, lines, edits))
    if probe_counts.filter(should_resegment).isEmpty():
        return matches
    return matches.union(
        _probe_index(
            lines,
            *_resegment_buckets(lines, *filter_join_inputs(should_resegment), edits),
            edits,
        )
    )


def _find_near_duplicate_lines(lines: DataFrame, edits: int) -> DataFrame:
    """Return the ``place`` of each line that is within ``edits`` of an earlier line."""
    line = struct("place", "singles", "doubles")
    chars = col("chars")
    encoded = lines.withColumn("chars", to_code_points("line"))
    index_key = explode(segments.index_keys(chars, edits)).alias("key")
    probe_key = explode(
        segments.probe_keys(chars, edits, range(-edits, edits + 1))
    ).alias("key")
    index = encoded.select(
        line.alias("entry"), index_key, lit(math.inf).alias("former_size")
    )
    return _probe_index(
        lines, index, encoded.select(line.alias("probe"), probe_key), edits
    )


@stored_alone
def _find_first_occurrences(
    docs: DataFrame, max_edits: int, min_length: int
) -> DataFrame:
    """Return each document's line ``numbers`` that do not duplicate an earlier line."""
    lines = _distinct_lines(docs, max_edits, min_length)
    candidates = _candidate_lines(docs, _find_candidate_positions(lines))
    duplicates = _find_near_duplicate_lines(candidates, max_edits)
    first_occurrences = lines.join(duplicates, "place", "left_anti").select("place.*")
    return first_occurrences.groupBy(*DOC_KEY).agg(
        collect_list("number").alias("numbers")
    )


def _keep_selected_lines(found: Column) -> Column:
    def rebuild_text(lines: Column) -> Column:
        blank_numbers = array_compact(
            transform(lines, lambda line, n: when(is_blank(line), n))
        )
        numbers = sort_array(concat(coalesce(found["numbers"], array()), blank_numbers))
        return let(
            transform(numbers, lambda number: lines[number]),
            lambda kept_lines: struct(
                F.size(lines).cast("long").alias("n_lines"),
                (F.size(lines) - F.size(kept_lines))
                .cast("long")
                .alias("n_removed_lines"),
                when(isnotnull("text"), array_join(kept_lines, "\n")).alias(
                    "kept_text"
                ),
            ),
        )

    return let(_split_lines(), rebuild_text)


def dedup_lines(docs: DataFrame, max_edits: int = 2, min_length: int = 20) -> DataFrame:
    """Add ``n_lines``, ``n_removed_lines`` and ``kept_text``, the text without duplicate lines.

    A line is removed if it equals an earlier line (ordered by ``doc_id``, then line number), or
    if both have at least ``min_length`` characters and are within ``max_edits`` insertions,
    deletions and substitutions. Shorter lines must match exactly, since they would all resemble
    each other. Blank lines are always kept. A null or empty text counts as one blank line and is
    left unchanged.
    """
    if max_edits < 0 or min_length < 3 * (max_edits + 1):
        raise ValueError(
            "min_length must be at least three times the number of segments."
        )
    return annotate_documents(
        docs, _find_first_occurrences(docs, max_edits, min_length), _keep_selected_lines
    )
