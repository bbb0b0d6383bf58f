"""Toxicity scoring with a factorization machine over hashed terms.

The model learns pairwise term interactions, so an insult combined with the name of a group can
contribute more than the two terms do separately.
"""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketheat.llm.arrays import (
    from_list_array,
    offsets_to_row_indices,
    sorted_distinct,
    to_list_array,
)
from marketheat.llm.columns import temp_column_name
from marketheat.llm.factorization import (
    FactorizationMachine,
    FeatureRows,
    TrainingConfig,
    fit_factorization_machine,
)
from marketheat.llm.frames import release_memory, iter_text_chunks, with_text_results
from marketheat.llm.words import TokenizedTexts, hash_strings, split_words
from marketheat.runtime import materialize, collect_scalar

THRESHOLD = 0.7

_STEM_LENGTHS = (4, 5, 6)
_PUNCTUATION = string.punctuation + "¡¿«»‘’“”„…"
# Terms that occur in fewer documents have too few labels to learn from.
_MIN_DOC_FREQUENCY = 3
# Short texts repeat by chance, while long duplicates are copies, so duplicates of a text only
# count up to this many bytes in total.
_REPEATED_BYTES = 512


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization ``machine`` and the hashed ``terms`` that have weights or factors in it."""

    terms: np.ndarray
    machine: FactorizationMachine


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    max_bytes: int = 128 * 2**20,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a model on the documents that ``labels`` marks as ``toxic`` (1) or not (0).

    Documents are sampled by hash, up to ``max_documents`` ids and about ``max_bytes`` of
    untruncated text. Spark hashes their terms, and the solver uses every term that occurs in at
    least three documents, with no cap on vocabulary size. The text is the model's only input.

    Null ids and null labels are dropped, and an id with several labels is toxic if any label is.
    A text with several ids counts once per id if it is very short, and once otherwise. If there
    are no labelled documents, every score is 0.5.
    """
    sample = _sample_training_docs(docs, labels, max_documents, max_bytes)
    counts_by_term = sample.mapInArrow(
        _count_document_frequencies, "term long, documents long"
    ).groupBy("term")
    frequent_terms = counts_by_term.agg(F.sum("documents").alias("n")).filter(
        F.col("n") >= _MIN_DOC_FREQUENCY
    )
    terms = np.sort(frequent_terms.select("term").toArrow()["term"].to_numpy())
    active_features, machine = fit_factorization_machine(
        *_collect_training_data(sample, terms), training
    )
    release_memory()
    return ToxicityModel(terms[active_features], machine)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "score"
) -> DataFrame:
    """Add the probability that each full text is toxic, without a shuffle.

    Null or empty text scores the same as text with no known terms. Identical texts get the same
    score regardless of id. Duplicate rows are kept, and empty input produces empty output.
    """

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        return [model.machine.probabilities(_featurize_texts(texts, model.terms))]

    return with_text_results(docs, f"{output_col} double", score_batch)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose toxicity score is below ``threshold``, unchanged."""
    score_col = temp_column_name("score")
    return (
        score_toxicity(docs, model, score_col)
        .filter(F.col(score_col) < threshold)
        .drop(score_col)
    )


def _sample_training_docs(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> DataFrame:
    labels = labels.select("doc_id", "toxic").dropna()
    hash_bucket = F.pmod(F.xxhash64("doc_id"), F.lit(labels.count() + 1))
    sampled_labels = (
        labels.filter(hash_bucket < max_documents)
        .groupBy("doc_id")
        .agg(F.max((F.col("toxic").cast("int") > 0).cast("int")).alias("toxic"))
        .orderBy(hash_bucket, "doc_id")
        .limit(max_documents)
    )
    max_duplicates = (_REPEATED_BYTES / (F.octet_length("text") + 1)).cast("int")
    capped_ids = F.slice("ids", 1, 1 + max_duplicates)
    texts = materialize(
        docs.select(
            "doc_id", F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")
        )
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"), F.collect_set("doc_id").alias("ids"))
        .select(
            "text", "toxic", F.xxhash64("text").alias("draw"), F.explode(capped_ids)
        )
    )
    total_bytes = collect_scalar(texts.agg(F.sum(F.octet_length("text")))) or 1
    return texts.filter(F.pmod("draw", F.lit(total_bytes)) < max_bytes)


def _collect_training_data(
    sample: DataFrame, terms: np.ndarray
) -> tuple[FeatureRows, np.ndarray]:
    """Collect the sample's feature indices and labels in an order independent of partitioning."""

    def featurize_batch(texts: pa.Array) -> list[pa.Array]:
        rows = _featurize_texts(texts, terms)
        return [to_list_array(rows.features.astype(np.int32), rows.offsets)]

    featurized = with_text_results(
        sample.orderBy("draw"), "features array<int>", featurize_batch
    )
    table = featurized.select("features", "toxic").toArrow()
    return FeatureRows(*from_list_array(table["features"]), len(terms)), np.array(
        table["toxic"]
    )


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the document frequency of each term within each chunk."""
    for chunk in iter_text_chunks(batches):
        words, hashes = _tokenize_and_hash(chunk["text"])
        terms = sorted_distinct(hashes.ravel())
        counts = np.bincount(
            _build_feature_rows(words, hashes, terms).features, minlength=len(terms)
        )
        yield pa.record_batch([terms, counts], ["term", "documents"])


def _tokenize_and_hash(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    """Tokenize the texts and hash each distinct word's normalized form and stems.

    Words are lowercased and stripped of surrounding punctuation. Stems are fixed-length prefixes,
    which let the model generalize to inflected forms not seen in training.
    """
    words = split_words(texts)
    normalized = pc.utf8_trim(pc.utf8_lower(words.spellings), _PUNCTUATION)
    stem_hashes = (
        ~hash_strings(pc.utf8_slice_codeunits(normalized, 0, length))
        for length in _STEM_LENGTHS
    )
    return words, np.stack([hash_strings(normalized), *stem_hashes]).view(np.int64)


def _build_feature_rows(
    words: TokenizedTexts, hashes: np.ndarray, terms: np.ndarray
) -> FeatureRows:
    """Return, for each text, the indices of the ``terms`` it contains."""
    term_indices = pc.index_in(hashes.ravel(), pa.array(terms)).fill_null(-1).to_numpy()
    word_features = term_indices.reshape(hashes.shape)[:, words.codes]
    pairs = sorted_distinct(
        (offsets_to_row_indices(words.offsets) << 32 | word_features)[
            word_features >= 0
        ]
    )
    offsets = np.searchsorted(pairs >> 32, np.arange(len(words.offsets)))
    return FeatureRows(pairs & 0xFFFFFFFF, offsets, len(terms))


def _featurize_texts(texts: pa.Array, terms: np.ndarray) -> FeatureRows:
    return _build_feature_rows(*_tokenize_and_hash(texts), terms)
