"""A persistent inverted index that lets searches read posting lists instead of scanning texts.

The corpus is split into bounded-size shards, each with its own posting lists, so indexing needs no
shuffle and list size does not grow with the corpus. Statistics are aggregated at query time, so
documents can be added incrementally and scores stay exact.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from marketheat import paths
from marketheat.errors import MissingTableError
from marketheat.llm.arrays import (
    from_list_array,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
    to_list_array,
)
from marketheat.llm.frames import iter_text_chunks
from marketheat.llm.lexical_search import (
    VECTORS_SCHEMA,
    CorpusStats,
    TermIndex,
    rank_indexed,
)
from marketheat.llm.words import split_terms
from marketheat.runtime import literal_table

_SHARD_BYTES = 8 * 2**20
# Posting lists are sorted by term, so small Parquet pages let selective queries skip most data.
_LISTS_PER_PAGE = 512
_MAX_FILTER_TERMS = 1000

# Posting lists reference documents by shard-local index (``places``). Each shard also has a summary
# row under this sentinel, which is never a real term, with ``doc_ids`` and lengths in ``counts``.
_ALL_TERMS = ""
_POSTINGS_SCHEMA = pa.schema(
    {
        "shard": pa.string(),
        "term": pa.string(),
        "holders": pa.int64(),
        "occurrences": pa.int64(),
        "places": pa.list_(pa.int32()),
        "counts": pa.list_(pa.int32()),
        "doc_ids": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class StoredPostings:
    """An inverted index stored in a shared ``folder`` as named, immutable segments."""

    spark: SparkSession
    folder: str

    def add(self, docs: DataFrame, segment: str) -> None:
        """Index documents into a new segment and publish it atomically.

        Fails if the segment already exists, so reruns cannot index it twice. Texts are never
        truncated, and null or empty texts have no terms. Rows with a null id are dropped, duplicate
        rows each count, other columns are ignored, and empty input creates an empty segment.
        """
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_-]*", segment):
            raise ValueError(
                "a segment is named by a letter or digit, then also '-' and '_'"
            )
        segment_path = f"{self.folder}/{segment}"
        staging_path = f"{self.folder}/_{uuid.uuid4().hex}"
        if paths.exists(self.spark, segment_path):
            raise FileExistsError(f"{segment_path} is indexed already")
        texts = docs.select(
            F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
        )
        postings = texts.dropna().mapInArrow(
            _build_posting_lists, from_arrow_schema(_POSTINGS_SCHEMA)
        )
        postings.write.option("parquet.page.row.count.limit", _LISTS_PER_PAGE).parquet(
            staging_path
        )
        paths.rename(self.spark, staging_path, segment_path)

    def search(self, items: DataFrame, **options) -> DataFrame:
        """Search all segments, with the same ``options`` and results as ``rank_documents``."""
        if not paths.exists(self.spark, self.folder):
            raise MissingTableError(f"no index found in {self.folder}")
        reader = self.spark.read.schema(from_arrow_schema(_POSTINGS_SCHEMA))
        postings = reader.parquet(self.folder, recursiveFileLookup=True)
        return rank_indexed(
            lambda terms: _build_term_index(postings, terms), items, **options
        )


def _build_posting_lists(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, _SHARD_BYTES):
        shard = uuid.uuid4().hex
        words = split_terms(chunk["text"])
        shard_stats = np.count_nonzero(words.counts), len(words.codes)
        summary_row = (
            shard,
            _ALL_TERMS,
            *shard_stats,
            [],
            words.counts,
            chunk["doc_id"].to_numpy(),
        )
        yield pa.record_batch([[value] for value in summary_row], _POSTINGS_SCHEMA)

        terms = words.spellings.sort()
        keys = np.sort(
            words.numbered_by(terms).astype(np.int64) << 32
            | offsets_to_row_indices(words.offsets)
        )
        runs = run_offsets(keys)
        postings, counts = keys[runs[:-1]], np.diff(runs)
        term_offsets = run_offsets(postings >> 32)
        terms = terms.take(postings[term_offsets[:-1]] >> 32)
        columns = [
            pa.repeat(shard, len(terms)),
            terms,
            np.diff(term_offsets),
            row_sums(counts, term_offsets),
        ]
        columns += [
            to_list_array(values.astype(np.int32), term_offsets)
            for values in (postings, counts)
        ]
        yield pa.record_batch([*columns, pa.nulls(len(terms))], _POSTINGS_SCHEMA)


def _build_term_index(postings: DataFrame, vocabulary: pa.Array) -> TermIndex:
    """Build corpus statistics and per-shard document vectors for the terms in ``vocabulary``."""
    term_to_id = {term: i for i, term in enumerate(vocabulary.to_pylist())} | {
        _ALL_TERMS: -1
    }
    if len(term_to_id) <= _MAX_FILTER_TERMS:
        postings = postings.where(F.col("term").isin(list(term_to_id)))
    term_lookup = literal_table(
        postings.sparkSession, list(term_to_id.items()), "term string, number int"
    )
    matched_df = postings.join(F.broadcast(term_lookup), "term")

    term_stats = matched_df.groupBy("number").sum("holders", "occurrences").toArrow()
    term_ids, *stat_columns = (column.to_numpy() for column in term_stats.columns)
    doc_freqs, occurrences = totals = np.zeros((2, len(vocabulary) + 1), dtype=np.int64)
    totals[:, term_ids] = stat_columns
    corpus_stats = CorpusStats(int(doc_freqs[-1]), int(occurrences[-1]), doc_freqs[:-1])
    by_shard = matched_df.select(
        "shard", "number", "places", "counts", "doc_ids"
    ).groupBy("shard")
    return TermIndex(
        vocabulary,
        by_shard.applyInArrow(_postings_to_vectors, VECTORS_SCHEMA),
        corpus_stats,
    )


def _postings_to_vectors(postings: pa.Table) -> pa.Table:
    """Convert one shard's ``postings`` into a term-frequency vector per matching document."""
    postings = postings.sort_by("number")
    doc_ids, lengths = (
        postings[name][0].values.to_numpy() for name in ("doc_ids", "counts")
    )
    (doc_indices, offsets), (counts, _) = (
        from_list_array(postings[name][1:]) for name in ("places", "counts")
    )
    term_ids = postings["number"][1:].to_numpy()[offsets_to_row_indices(offsets)]
    sort_order = np.argsort(doc_indices, kind="stable")
    doc_offsets = run_offsets(doc_indices[sort_order])
    matched_indices = doc_indices[sort_order[doc_offsets[:-1]]]
    return pa.table(
        {
            "doc_id": doc_ids[matched_indices],
            "length": lengths[matched_indices].astype(np.int64),
            "terms": to_list_array(term_ids[sort_order], doc_offsets),
            "counts": to_list_array(counts[sort_order], doc_offsets),
        }
    )
