"""Pseudonymization of PII and secrets, using consistent surrogates across a corpus."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    inline,
    sort_array,
    struct,
    when,
)

from feedgauge.llm.corpus import (
    DOC_KEY,
    annotate_documents,
    select_with_key,
    store,
    stored_alone,
)
from feedgauge.llm.entities import (
    DETECTORS,
    GIVEN_NAMES,
    Detector,
    NameFinder,
    find_mentions,
)
from feedgauge.llm.surrogates import SurrogateGenerator, apply_original_format
from feedgauge.llm.text import TextBatch, make_text_udf

_MAX_ATTEMPTS = 64
_SCAN_BATCH_SIZE = 1 << 22
_ENTITY_KEY = ["kind", "value"]
_SPAN_FIELDS = "start: int, end: int, kind: string"


def _extract_mentions(
    docs: DataFrame, detectors: Sequence[Detector | NameFinder]
) -> DataFrame:
    prefilter_pattern = "|".join(detector.hint for detector in detectors)

    def matches_regex(column: pa.Array, pattern: str) -> np.ndarray:
        return pc.match_substring_regex(column, pattern).to_numpy(zero_copy_only=False)

    def detect(texts: TextBatch) -> list[list]:
        column = texts.column()
        rows = np.flatnonzero(matches_regex(column, prefilter_pattern))
        candidates = column.take(rows)
        detector_masks = np.column_stack(
            [matches_regex(candidates, detector.hint) for detector in detectors]
        )
        mentions = [[] for _ in range(len(column))]
        for row, mask in zip(rows, detector_masks):
            mentions[row] = find_mentions(
                texts.decoded(row), [detectors[n] for n in mask.nonzero()[0]]
            )
        return [mentions]

    schema = f"mentions array<struct<{_SPAN_FIELDS}, value: string>>"
    mentions_col = make_text_udf(detect, schema, _SCAN_BATCH_SIZE)("text")["mentions"]
    return store(
        select_with_key(docs, mentions_col.alias("found"))
        .select(*DOC_KEY, inline("found"))
        .distinct()
    )


def _propose_surrogates(
    batches: Iterator[pa.RecordBatch], generator: SurrogateGenerator, attempt: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        proposals = [
            generator.propose(**entity, attempt=attempt) for entity in batch.to_pylist()
        ]
        yield batch.append_column("surrogate", pa.array(proposals, pa.string()))


def assign_surrogates(entities: DataFrame, generator: SurrogateGenerator) -> DataFrame:
    """Assign each ``kind`` and ``value`` a unique ``surrogate`` that is not a real value.

    A proposal is rejected if it collides with a real value or an assigned surrogate. If several
    values propose the same surrogate, the smallest value gets it. Rejected entities are retried.
    Given names are only permuted within their pools, so their surrogates may be real values.
    """
    pending = store(entities.select(_ENTITY_KEY).distinct())
    reserved = pending.filter(col("kind") != "given_name").withColumn(
        "surrogate", col("value")
    )
    assigned = []
    for attempt in range(_MAX_ATTEMPTS):
        propose = partial(_propose_surrogates, generator=generator, attempt=attempt)
        accepted = store(
            pending.mapInArrow(propose, "kind string, value string, surrogate string")
            .groupBy("kind", "surrogate")
            .agg(F.min("value").alias("value"))
            .join(
                reduce(DataFrame.unionByName, assigned, reserved),
                ["kind", "surrogate"],
                "anti",
            )
        )
        assigned.append(accepted)
        if accepted.count() == pending.count():
            return reduce(DataFrame.unionByName, assigned)
        pending = store(pending.join(accepted, _ENTITY_KEY, "anti"))
    raise RuntimeError(
        "The corpus has too many entities of one format to keep them distinct."
    )


def _rewrite_text(text: str, mentions: list[dict]) -> tuple[str, list[tuple]]:
    pieces, spans, read_pos, write_pos = [], [], 0, 0
    for mention in mentions:
        start = mention["start"]
        end = mention["end"]
        kind = mention["kind"]
        replacement = apply_original_format(text[start:end], kind, mention["surrogate"])
        pieces += [text[read_pos:start], replacement]
        read_pos, write_pos = end, write_pos + start - read_pos + len(replacement)
        spans.append((write_pos - len(replacement), write_pos, kind))
    return "".join([*pieces, text[read_pos:]]), spans


def _rewrite_batch(texts: TextBatch, mentions: pa.Array) -> list[tuple]:
    results = [
        _rewrite_text(texts.decoded(row), row_mentions) if row_mentions else (None, [])
        for row, row_mentions in enumerate(mentions.to_pylist())
    ]
    return list(zip(*results))


@stored_alone
def _build_edits(
    docs: DataFrame, key: bytes, name_pools: Sequence[Collection[str]]
) -> DataFrame:
    generator = SurrogateGenerator(key, name_pools)
    name_finder = NameFinder([name for pool in name_pools for name in pool])
    mentions = _extract_mentions(docs, (*DETECTORS, name_finder))
    edit = struct("start", "end", "kind", "surrogate")
    return (
        mentions.join(assign_surrogates(mentions, generator), _ENTITY_KEY)
        .groupBy(*DOC_KEY)
        .agg(sort_array(collect_list(edit)).alias("edits"))
    )


def replace_pii(
    docs: DataFrame, key: bytes, name_pools: Sequence[Collection[str]] = GIVEN_NAMES
) -> DataFrame:
    """Add ``safe_text`` and ``surrogates``, the kind and character span of each replacement.

    Replaces email addresses, phone, card, bank account and social security numbers, IPv4
    addresses, secrets and person names. Each entity maps to one surrogate across the corpus,
    regardless of punctuation or case, and distinct entities get distinct surrogates. The result
    is deterministic for a given ``key`` and corpus. ``name_pools`` are disjoint lists of given
    names, one per script and gender. Null texts and texts without entities are left unchanged.

    Detected entities are written to the shared directory, which must be as private as the input.
    """
    edits = _build_edits(docs, key, name_pools)
    rewrite_udf = make_text_udf(
        _rewrite_batch, f"safe_text string, surrogates array<struct<{_SPAN_FIELDS}>>"
    )

    def apply_edits(doc_edits: Column) -> Column:
        return rewrite_udf(when(doc_edits.isNotNull(), col("text")), doc_edits["edits"])

    rewritten = annotate_documents(docs, edits, apply_edits, sparse=True)
    return rewritten.withColumn("safe_text", coalesce("safe_text", "text"))
