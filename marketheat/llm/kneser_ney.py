"""Score texts with an interpolated modified Kneser-Ney language model.

See Chen and Goodman, *An Empirical Study of Smoothing Techniques for Language Modeling* (1998).
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketheat import paths
from marketheat.llm.arrays import hash_rows, lengths_to_offsets, row_sums
from marketheat.llm.columns import temp_column_name
from marketheat.llm.frames import with_text_results
from marketheat.llm.hash_arrays import fits_in_worker_memory
from marketheat.llm.ngram_counts import (
    FIRST_WORD,
    NgramCounts,
    count_ngrams,
    look_up_words,
    map_known_words,
    padded_tokens,
)
from marketheat.llm.routed_lookups import (
    PAYLOAD_SCHEMA,
    serialize_payload,
    route_lookups,
)
from marketheat.llm.words import TokenizedTexts, split_words
from marketheat.runtime import materialize, new_scratch_path

# Discounts for counts of 1, 2 and 3+, used when the data is too sparse to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Additive smoothing constant for the unigram baseline.
_BASELINE_SMOOTHING = 0.1
_CHUNK_BYTES = 4 * 2**20
_SCORES_SCHEMA = (
    "n_tokens long, n_known long, base_score double, score double, perplexity double"
)


@dataclass(frozen=True)
class CountHistogram:
    """The ``total`` of a table's counts, and the frequencies of counts 1, 2, 3, 4 and 5+."""

    total: int
    frequencies: tuple[int, ...]

    @property
    def discounts(self) -> np.ndarray:
        """The discounts for counts of 0, 1, 2 and 3+."""
        n = self.frequencies
        if all(n[:4]):
            ratio = n[0] / (n[0] + 2 * n[1])
            estimated = [k - (k + 1) * ratio * n[k] / n[k - 1] for k in (1, 2, 3)]
            if min(estimated) > 0:
                return np.array([0.0, *estimated])
        return np.array([0.0, *_FALLBACK_DISCOUNTS])


@dataclass(frozen=True)
class LanguageModel:
    """Stored n-gram ``counts`` and the summary statistics that convert them to probabilities."""

    counts: NgramCounts
    documents: int
    words: CountHistogram
    orders: tuple[CountHistogram, ...]

    @property
    def tokens(self) -> int:
        """The number of training tokens: all words, plus one end token per document."""
        return self.words.total + self.documents

    @property
    def distinct_tokens(self) -> int:
        return sum(self.words.frequencies) + (self.documents > 0)


def train_language_model(
    docs: DataFrame,
    order: int = 3,
    folder: str | None = None,
    worker_bytes: int | None = None,
) -> LanguageModel:
    """Train a language model on every n-gram of every text, without pruning.

    Each text is tokenized into ASCII-lowercased words followed by an end token. A null or empty
    text yields only the end token, and duplicate rows are all counted. Arrays are written to
    ``folder``, by default under ``spark.checkpoint.dir``. A model trained on no documents scores
    every text as 0. No worker loads the full vocabulary if it exceeds ``worker_bytes``; see
    ``fits_in_worker_memory``.
    """
    if order < 1:
        raise ValueError("the order must be positive")
    spark = docs.sparkSession
    folder = paths.qualified(
        spark, str(folder or new_scratch_path(spark, "language-model"))
    )
    counts = count_ngrams(docs, order, folder, worker_bytes)
    word_histogram, *ngram_histograms = _compute_count_histograms(spark, counts)
    return LanguageModel(counts, docs.count(), word_histogram, tuple(ngram_histograms))


def score_texts(
    docs: DataFrame, model: LanguageModel, worker_bytes: int | None = None
) -> DataFrame:
    """Add each full text's log10 probability as ``score``, and its per-token ``perplexity``.

    Also adds ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score`` (the score under
    a smoothed unigram model). Out-of-vocabulary words share the probability of one extra word.
    A null or empty text is scored as a single end token. Scores depend only on the text, not on
    ids. Duplicate rows are preserved, and empty input gives empty output. Other columns are
    preserved unless they share a name with a result column.

    If the model fits in ``worker_bytes`` (see ``fits_in_worker_memory``), every worker memory-maps
    it and no shuffle is needed. Otherwise, n-grams are routed to the tasks that map their shards.
    Both strategies produce the same scores.
    """
    if not fits_in_worker_memory(
        [model.counts.vocabulary, *model.counts.grams], worker_bytes
    ):
        return _score_with_routed_lookups(docs, model, worker_bytes)
    score_batch = partial(_score_with_local_lookups, model=model, mapped={})
    return with_text_results(
        docs, _SCORES_SCHEMA, score_batch, chunk_bytes=_CHUNK_BYTES
    )


def _score_with_local_lookups(
    texts: pa.Array, model: LanguageModel, mapped: dict
) -> tuple[np.ndarray, ...]:
    words = split_words(texts, lower=True)
    ngram_tables = model.counts.grams
    ids, word_counts = look_up_words(words, model.counts.vocabulary, mapped)
    lookups = zip(ngram_tables, _iter_ngram_hashes(words, ids, len(ngram_tables)))
    return _compute_scores(
        words,
        word_counts,
        (table.lookup(hashes, mapped) for table, hashes in lookups),
        model,
    )


def _score_with_routed_lookups(
    docs: DataFrame, model: LanguageModel, worker_bytes: int | None
) -> DataFrame:
    """Score rows and join the results back by row id. Text is only shuffled if it is selected."""
    row_id_col = temp_column_name("row")
    result_col = temp_column_name("result")
    ngram_tables = model.counts.grams
    score_cols = StructType.fromDDL(_SCORES_SCHEMA).names

    def build_payload(
        words: TokenizedTexts,
        ids: np.ndarray,
        word_counts: np.ndarray,
        row_ids: np.ndarray,
    ) -> pa.RecordBatch:
        return serialize_payload(ids, words.codes, words.offsets, word_counts, row_ids)

    def iter_lookup_hashes(*arrays: np.ndarray) -> Iterator[np.ndarray]:
        ids, codes, offsets, *_ = arrays
        return _iter_ngram_hashes(
            TokenizedTexts(pa.array(ids), codes, offsets), ids, len(ngram_tables)
        )

    def score_payload(
        ngram_stats: Iterator[np.ndarray], *arrays: np.ndarray
    ) -> pa.RecordBatch:
        ids, codes, offsets, word_counts, row_ids = arrays
        scores = _compute_scores(
            TokenizedTexts(pa.array(ids), codes, offsets),
            word_counts,
            ngram_stats,
            model,
        )
        return pa.record_batch([row_ids, *scores], [row_id_col, *score_cols])

    indexed_docs = materialize(
        docs.withColumn(row_id_col, F.monotonically_increasing_id())
    )
    texts = indexed_docs.select(F.make_valid_utf8("text").alias("text"), row_id_col)
    payloads = map_known_words(
        texts, model.counts.vocabulary, build_payload, PAYLOAD_SCHEMA, worker_bytes
    )
    scores = route_lookups(
        payloads,
        ngram_tables,
        iter_lookup_hashes,
        score_payload,
        f"{row_id_col} long, {_SCORES_SCHEMA}",
    )
    return (
        indexed_docs.join(
            scores.select(row_id_col, F.struct(*score_cols).alias(result_col)).hint(
                "merge"
            ),
            row_id_col,
        )
        .withColumns({name: F.col(result_col)[name] for name in score_cols})
        .drop(row_id_col, result_col)
    )


def _compute_scores(
    words: TokenizedTexts,
    word_counts: np.ndarray,
    ngram_stats: Iterator[np.ndarray],
    model: LanguageModel,
) -> tuple[np.ndarray, ...]:
    """Compute the score columns from word counts and the ``_iter_ngram_hashes`` lookup results."""
    n_tokens = words.counts + 1
    n_known = row_sums((word_counts > 0)[words.codes], words.offsets) + (
        model.documents > 0
    )

    def unigram_log_prob(count: np.ndarray | int) -> np.ndarray:
        total = model.tokens + _BASELINE_SMOOTHING * (model.distinct_tokens + 1)
        return np.log10((count + _BASELINE_SMOOTHING) / total)

    base_score = row_sums(
        unigram_log_prob(word_counts)[words.codes], words.offsets
    ) + unigram_log_prob(model.documents)
    score = row_sums(
        np.log10(_compute_probabilities(words, ngram_stats, model)),
        lengths_to_offsets(n_tokens),
    )
    return n_tokens, n_known, base_score, score, 10 ** (-score / n_tokens)


def _iter_ngram_hashes(
    words: TokenizedTexts, ids: np.ndarray, order: int
) -> Iterator[np.ndarray]:
    """Yield lookup hashes per order: distinct unigrams first, then the n-gram at every position."""
    # Hash each distinct word once. Special tokens come first and use their index as their id.
    yield hash_rows([np.concatenate([np.arange(FIRST_WORD, dtype=ids.dtype), ids])])
    tokens, _ = padded_tokens(words, ids, order)
    for n in range(2, order + 1):
        yield hash_rows(
            [tokens[offset : len(tokens) - n + 1 + offset] for offset in range(n)]
        )


def _compute_probabilities(
    words: TokenizedTexts, ngram_stats: Iterator[np.ndarray], model: LanguageModel
) -> np.ndarray:
    """Compute each token's probability, interpolating up from the uniform distribution."""
    stats = next(ngram_stats)
    order = len(model.orders)
    token_codes, positions = padded_tokens(
        words, np.arange(FIRST_WORD, len(stats)), order
    )
    n1, n2, *n3_plus = model.orders[0].frequencies
    context = np.array([[model.orders[0].total, n1, n2, sum(n3_plus)]])
    unigram_probs = _interpolate(
        stats[:, 0], context, model.orders[0], 1 / (model.distinct_tokens + 1)
    )

    probs = unigram_probs.take(token_codes)
    stats = stats.take(token_codes, axis=0)
    for histogram in model.orders[1:]:
        # The n-gram that ends just before a token is its context at the next order.
        context, stats = stats[:-1, 1:], next(ngram_stats)
        probs = _interpolate(stats[:, 0], context, histogram, probs[1:])
    return probs.take(positions - (order - 1))


def _interpolate(
    count: np.ndarray,
    context: np.ndarray,
    histogram: CountHistogram,
    lower_order_prob: np.ndarray | float,
) -> np.ndarray:
    """Interpolate the discounted n-gram estimate with the lower-order probability."""
    total = context[:, 0]
    discounts = histogram.discounts
    # An unseen context backs off entirely to the lower order.
    backoff_mass = sum((context[:, k] * discounts[k] for k in (1, 2, 3)), total == 0)
    return (
        count - discounts.take(count, mode="clip") + backoff_mass * lower_order_prob
    ) / np.maximum(total, 1)


def _compute_count_histograms(
    spark: SparkSession, counts: NgramCounts
) -> list[CountHistogram]:
    """Compute count histograms for the vocabulary and for each n-gram order."""
    count_columns = [(counts.vocabulary, 1), *((table, 0) for table in counts.grams)]

    def read_shard_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            for table_id, (table, column) in enumerate(count_columns):
                rows, occurrences = table.read_rows(shard)
                columns = [
                    np.full(len(rows), table_id),
                    rows[:, column].astype(np.int64),
                    occurrences,
                ]
                yield pa.record_batch(columns, ["table", "count", "times"])

    count = F.col("count")
    occurrences = F.col("times")
    frequencies = (
        F.sum(occurrences * (F.least(count, F.lit(5)) == n).cast("long"))
        for n in range(1, 6)
    )
    table_stats = (
        spark.range(counts.vocabulary.shards)
        .mapInArrow(read_shard_counts, "table long, count long, times long")
        .groupBy("table")
        .agg(F.sum(count * occurrences), F.array(*frequencies))
    )
    histograms = {
        table_id: CountHistogram(total, tuple(freqs))
        for table_id, total, freqs in table_stats.collect()
    }
    return [
        histograms.get(table_id, CountHistogram(0, (0,) * 5))
        for table_id in range(len(count_columns))
    ]
