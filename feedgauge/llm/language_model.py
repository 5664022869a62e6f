"""A hidden Markov language model, trained with Baum-Welch on the full corpus.

Each text is tokenised into lower-cased words followed by an end token. Frequent tokens have their
own emission symbols. All others map to a single *rare* symbol, whose probability is divided among
them in proportion to their smoothed training counts. This bounds the size of the model sent to
each task, while the remaining token counts, which grow with the corpus, are joined as a DataFrame.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    size,
)

from feedgauge.llm import arrays
from feedgauge.llm.corpus import (
    DOC_KEY,
    annotate_documents,
    select_with_key,
    store,
    stored_alone,
    with_struct_fields,
)
from feedgauge.llm.hmm import Hmm
from feedgauge.llm.text import NON_SPACE, TextBatch, iter_text_chunks, make_text_udf
from feedgauge.session import delete_staged

SMOOTHING = 0.1

_END, _RARE, _FIRST_WORD = 0, 1, 2
_SYMBOL_DTYPE = np.dtype("<u2")
_MAX_LEXICON_WORD_LENGTH = 64
# Batch sizes within a task: text bytes for encoding, tokens for training, symbol bytes for scoring.
_ENCODE_BATCH_SIZE = 1 << 22
_TRAIN_BATCH_SIZE = 1 << 17
_SCORE_BATCH_SIZE = 1 << 23


class LanguageModel(NamedTuple):
    """A trained model. ``lexicon`` holds the most frequent words' counts and ``tail`` the rest.

    ``rare_mass`` is the total smoothed count of words without their own symbol, plus that of one
    unseen word.
    """

    hmm: Hmm
    lexicon: Broadcast
    tail: DataFrame
    texts: int
    tokens: int
    distinct_tokens: int
    rare_mass: float


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [
            t.lower().words(NON_SPACE).spellings()
            for _, t in iter_text_chunks(batch["text"])
        ]
        word_counts = pc.value_counts(pa.chunked_array(words, pa.binary()))
        yield pa.record_batch(word_counts.flatten(), ["word", "count"])


def _split_vocabulary(counts: DataFrame, limit: int) -> tuple[pa.Table, DataFrame]:
    """Split word counts into a sorted lexicon of at most ``limit`` top words and the long tail."""
    count = col("count")
    cumulative_words = cutoff = 0
    histogram = (
        counts.groupBy("count").agg(F.count("*")).orderBy(count.desc()).limit(limit + 1)
    )
    for frequency, n_words in histogram.collect():
        cumulative_words += n_words
        if cumulative_words > limit:
            cutoff = frequency
            break
    in_lexicon = (count > cutoff) & (octet_length("word") <= _MAX_LEXICON_WORD_LENGTH)
    sort_keys = [("count", "descending"), ("word", "ascending")]
    return counts.filter(in_lexicon).toArrow().sort_by(sort_keys), counts.filter(
        ~in_lexicon
    )


def _encode_documents(docs: DataFrame, lexicon: Broadcast, symbols: int) -> DataFrame:
    """Return each row's ``symbols``, out-of-lexicon words and log-count sums of lexicon words."""

    def encode(texts: TextBatch) -> list:
        words = texts.lower().words(NON_SPACE)
        tokens, offsets = words.spellings(), words.offsets
        ranks = pc.index_in(tokens, lexicon.value["word"]).fill_null(-1).to_numpy()
        oov_indices = np.flatnonzero(ranks < 0)
        is_rare = (ranks < 0) | (ranks + _FIRST_WORD >= symbols)
        log_counts = np.append(
            np.log10(lexicon.value["count"].to_numpy() + SMOOTHING), 0
        )[ranks]
        symbol_ids = np.insert(
            np.where(is_rare, _RARE, ranks + _FIRST_WORD), offsets[1:], _END
        )
        byte_offsets = _SYMBOL_DTYPE.itemsize * (offsets + np.arange(len(offsets)))
        return [
            TextBatch(
                symbol_ids.astype(_SYMBOL_DTYPE).tobytes(), byte_offsets
            ).column(),
            arrays.to_list_array(
                tokens.take(oov_indices), oov_indices.searchsorted(offsets)
            ),
            arrays.segment_sums(log_counts, offsets),
            arrays.segment_sums(log_counts * is_rare, offsets),
        ]

    schema = "symbols binary, unlisted array<binary>, listed_logs double, listed_rare_logs double"
    encoding = make_text_udf(encode, schema, _ENCODE_BATCH_SIZE)("text")
    return select_with_key(docs, encoding.alias("encoding")).select(
        *DOC_KEY, "encoding.*"
    )


def _unpack_sequences(packed: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    return (
        np.frombuffer(packed.data, _SYMBOL_DTYPE),
        packed.offsets // _SYMBOL_DTYPE.itemsize,
    )


def _run_baum_welch_step(hmm: Hmm, sequences: DataFrame, segment_tokens: int) -> Hmm:
    """Run one Baum-Welch iteration, summing expected counts per partition and then globally."""
    state_cols = [f"state_{index}" for index in range(len(hmm.start))]
    shape = (1 + len(state_cols) + len(hmm.emission), len(state_cols))

    def sum_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape)
        for batch in batches:
            symbols, offsets = _unpack_sequences(TextBatch.of(batch["symbols"]))
            n_segments = -(-np.diff(offsets) // segment_tokens)
            relative_starts = segment_tokens * arrays.concat_ranges(
                np.zeros_like(n_segments), n_segments
            )
            segment_offsets = np.append(
                offsets[:-1].repeat(n_segments) + relative_starts, offsets[-1]
            )
            for chunk in arrays.chunk_slices(segment_offsets, _TRAIN_BATCH_SIZE):
                totals += hmm.expected_counts(
                    symbols, segment_offsets[chunk.start : chunk.stop + 1]
                )
        nonzero_rows = np.flatnonzero(totals.any(1))
        yield pa.record_batch(
            [nonzero_rows, *totals[nonzero_rows].T], ["row", *state_cols]
        )

    summed = (
        sequences.mapInArrow(
            sum_expected_counts,
            ", ".join(["row long", *(f"{c} double" for c in state_cols)]),
        )
        .groupBy("row")
        .agg(*(F.sum(c).alias(c) for c in state_cols))
        .toArrow()
    )
    totals = np.zeros(shape)
    totals[summed["row"].to_numpy()] = np.column_stack(
        [summed[c].to_numpy() for c in state_cols]
    )
    return Hmm.from_counts(totals)


def train_language_model(
    docs: DataFrame,
    states: int = 8,
    passes: int = 4,
    symbols: int = 8_192,
    lexicon_words: int = 250_000,
    segment_tokens: int = 256,
    seed: int = 0,
) -> LanguageModel:
    """Train for ``passes`` iterations on every token of every row, including duplicate rows.

    ``symbols`` caps the size of the emission vocabulary. Texts are split into segments of
    ``segment_tokens`` tokens to bound the memory use of the backward pass. ``lexicon_words`` only
    controls how many word counts are broadcast rather than joined.
    """
    if not _FIRST_WORD <= symbols <= min(lexicon_words, np.iinfo(_SYMBOL_DTYPE).max):
        raise ValueError(
            "symbols must lie between 2 and both lexicon_words and 65,535."
        )
    counts = store(
        docs.select("text")
        .mapInArrow(_count_words, "word binary, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    distinct_words, n_words = counts.agg(
        F.count("*"), coalesce(F.sum("count"), lit(0))
    ).first()
    lexicon_table, tail = _split_vocabulary(counts, lexicon_words)
    lexicon = docs.sparkSession.sparkContext.broadcast(lexicon_table)
    frequent_counts = lexicon_table["count"].to_numpy()[: symbols - _FIRST_WORD]
    n_rare_words = n_words - int(frequent_counts.sum())

    sequences = store(_encode_documents(docs, lexicon, symbols).select("symbols"))
    n_texts = sequences.count()
    hmm = Hmm.initial(np.append([n_texts, n_rare_words], frequent_counts), states, seed)
    for _ in range(passes):
        hmm = _run_baum_welch_step(hmm, sequences, segment_tokens)
    rare_mass = n_rare_words + SMOOTHING * (distinct_words - len(frequent_counts) + 1)
    delete_staged(sequences)
    distinct_tokens = distinct_words + (n_texts > 0)
    return LanguageModel(
        hmm, lexicon, tail, n_texts, n_words + n_texts, distinct_tokens, rare_mass
    )


@stored_alone
def _compute_scores(docs: DataFrame, model: LanguageModel) -> DataFrame:
    hmm = model.hmm
    encoded = _encode_documents(docs, model.lexicon, len(hmm.emission))
    encoded = store(encoded.withColumn("row", monotonically_increasing_id()))
    tail_matches = (
        encoded.select("row", explode("unlisted").alias("word"))
        .join(model.tail.hint("shuffle_hash"), "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("found"),
            F.sum(log10(col("count") / SMOOTHING + 1)).alias("above_unseen"),
        )
    )

    def score_sequences(packed: TextBatch) -> list[np.ndarray]:
        symbols, offsets = _unpack_sequences(packed)
        n_rare = arrays.segment_sums(symbols == _RARE, offsets)
        return [np.diff(offsets), n_rare, hmm.log10_likelihoods(symbols, offsets)]

    schema = "n_tokens long, n_rare long, symbol_score double"
    sequence_scores = make_text_udf(score_sequences, schema, _SCORE_BATCH_SIZE)(
        "symbols"
    )
    oov_log_sum = col("above_unseen") + col("n_unlisted") * math.log10(SMOOTHING)
    rare_log_sum = col("listed_rare_logs") + oov_log_sum
    score = (
        col("symbol_score") + rare_log_sum - col("n_rare") * math.log10(model.rare_mass)
    )
    total_mass = model.tokens + SMOOTHING * (model.distinct_tokens + 1)
    token_log_sum = (
        col("listed_logs") + oov_log_sum + math.log10(model.texts + SMOOTHING)
    )
    base_score = token_log_sum - col("n_tokens") * math.log10(total_mass)
    n_unknown = col("n_unlisted") - col("found") + int(model.texts == 0)
    scores = (
        with_struct_fields(
            encoded.withColumn("n_unlisted", size("unlisted")).drop("unlisted"),
            sequence_scores,
        )
        .drop("symbols")
        .join(tail_matches, "row", "left")
        .fillna(0, ["found", "above_unseen"])
        .select(
            *DOC_KEY,
            "n_tokens",
            (col("n_tokens") - n_unknown).alias("n_known"),
            score.alias("score"),
            base_score.alias("base_score"),
            F.pow(10.0, -score / col("n_tokens")).alias("perplexity"),
        )
    )
    return scores.dropDuplicates(list(DOC_KEY))


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``n_tokens``, ``n_known`` (seen in training), ``score``, ``base_score``, ``perplexity``.

    ``score`` is the exact log10 probability of the whole text under the model, and
    ``base_score`` is its log10 probability under a smoothed unigram baseline. A null or empty
    text is scored as the end token alone.
    """
    return annotate_documents(docs, _compute_scores(docs, model))
