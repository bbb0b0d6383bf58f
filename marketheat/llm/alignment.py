"""Byte-level token alignment between two tokenizers, for cross-tokenizer distillation.

Both tokenizers, A and B, encode the text with a leading space and treat special tokens as plain
text. A *link* is a pair of an A token and a B token whose byte ranges overlap. Shared token
boundaries split a text into *groups*, the shortest runs of A and B tokens with identical bytes.

Texts are never truncated. A text has no tokens if it is null or empty, or if either tokenizer fails
to round-trip it exactly.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketheat.functions.columns import column_named
from marketheat.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
    to_list_array,
)
from marketheat.llm.bpe import Encoder
from marketheat.llm.frames import iter_text_chunks
from marketheat.llm.lockstep import TokenLinks, merge_in_lockstep
from marketheat.llm.vocabularies import read_vocabulary
from marketheat.runtime import materialize_as_parquet, materialize, collect_scalar

# The separator after an id: within a side, after side A, after side B, and at the end of a text.
_SEPARATORS = (",", "|", ";", "")


class _Tokens(NamedTuple):
    """One tokenizer's output: token ``ids``, their byte ``ends``, and per-text ``offsets``."""

    ids: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def align_tokens(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Return ``doc_id``, ``a_ids``, ``b_ids`` and ``links`` (in text order) for each row.

    A link holds the zero-based token positions ``a`` and ``b``, and ``cut`` if it ends a group.
    ``doc_id`` is passed through, so null ids and duplicate rows are preserved. Other columns are
    ignored, and empty input returns no rows.
    """

    def build_columns(a: _Tokens, b: _Tokens, links: TokenLinks) -> dict:
        text_indices = offsets_to_row_indices(links.offsets)
        a_pos = links.a - a.offsets[text_indices]
        b_pos = links.b - b.offsets[text_indices]
        fields = [a_pos.astype(np.int32), b_pos.astype(np.int32), links.cuts]
        return {
            "a_ids": to_list_array(a.ids, a.offsets),
            "b_ids": to_list_array(b.ids, b.offsets),
            "links": to_list_array(
                pa.StructArray.from_arrays(fields, ["a", "b", "cut"]), links.offsets
            ),
        }

    schema = "a_ids array<int>, b_ids array<int>, links array<struct<a: int, b: int, cut: boolean>>"
    return _map_alignments(docs, a_file, b_file, build_columns, schema)


def align_documents(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Summarize each row's alignment: ``doc_id``, ``n_a``, ``n_b``, ``n_groups`` and ``n_links``.

    In addition, ``groups`` formats the token ids as ``a1,a2|b1;a3|b2,b3``, ``pairs`` holds the
    distinct linked id pairs packed as ``a_id * 2**32 + b_id``, and ``repeats`` holds their link
    counts. ``doc_id`` is passed through, so null ids and duplicate rows are preserved. Other
    columns are ignored, and empty input returns no rows.
    """
    lookup_tables = {}

    def build_columns(a: _Tokens, b: _Tokens, links: TokenLinks) -> dict:
        return {
            "n_a": np.diff(a.offsets),
            "n_b": np.diff(b.offsets),
            "n_groups": row_sums(links.cuts, links.offsets),
            "n_links": np.diff(links.offsets),
            "groups": _format_groups(a, b, links, lookup_tables),
            **_count_distinct_pairs(a, b, links),
        }

    schema = (
        "n_a long, n_b long, n_groups long, n_links long, groups string, "
        "pairs array<long>, repeats array<int>"
    )
    return _map_alignments(docs, a_file, b_file, build_columns, schema)


def count_token_pairs(aligned: DataFrame) -> DataFrame:
    """Build a translation table of ``documents`` per linked pair from ``align_documents`` output.

    Each row has the ``pair``, its ``a_id`` and ``b_id``, and ``is_best``, which marks the highest
    document count for that A id. Tied pairs are all marked, and duplicate rows count separately.
    """
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").count()
    a_id = F.shiftright("pair", 32)
    doc_count = F.col("count")
    return counts.select(
        "pair",
        a_id.cast("int").alias("a_id"),
        (F.col("pair") % 2**32).cast("int").alias("b_id"),
        doc_count.alias("documents"),
        (doc_count == F.max(doc_count).over(Window.partitionBy(a_id))).alias("is_best"),
    )


def with_pair_support(
    aligned: DataFrame, max_broadcast_pairs: int = 500_000
) -> DataFrame:
    """Replace ``pairs`` and ``repeats`` with corpus-wide support metrics for each row's links.

    ``n_best`` counts the links whose pair is the best for its A id, and ``count_sum`` sums the
    pair's document count over all links; both are 0 for a row without links. Existing columns with
    these names are overwritten, and other columns are preserved.

    Pairs that account for more than ``1 / max_broadcast_pairs`` of all entries use a broadcast
    join, so at most that many are broadcast. Only the remaining pairs are shuffled, avoiding skew.
    """
    other_columns = aligned.drop("pairs", "repeats", "n_best", "count_sum").columns
    passthrough = F.struct(*map(column_named, other_columns)).alias("carried")
    row_id = F.monotonically_increasing_id().alias("row")
    staged = materialize_as_parquet(
        aligned.select(row_id, passthrough, "pairs", "repeats"), "aligned-pairs"
    )
    counts = materialize(
        count_token_pairs(staged).select("pair", "documents", "is_best")
    )
    entry_count = collect_scalar(counts.agg(F.sum("documents"))) or 0
    is_hot_key = F.col("documents") > entry_count / max_broadcast_pairs

    entries = staged.select("row", F.inline(F.arrays_zip("pairs", "repeats")))
    joined = entries.withColumnRenamed("pairs", "pair").join(
        F.broadcast(counts.filter(is_hot_key)), "pair", "left"
    )
    unmatched = joined.filter(F.col("documents").isNull()).drop("documents", "is_best")
    support = (
        joined.unionByName(unmatched.join(counts.filter(~is_hot_key), "pair"))
        .groupBy("row")
        .agg(
            F.sum(F.when(F.col("is_best"), F.col("repeats"))).alias("n_best"),
            F.sum(F.col("repeats") * F.col("documents")).alias("count_sum"),
        )
    )
    totals = (
        F.coalesce(name, F.lit(0)).alias(name) for name in ("n_best", "count_sum")
    )
    return staged.join(support, "row", "left").select("carried.*", *totals)


def _map_alignments(
    docs: DataFrame,
    a_file: str,
    b_file: str,
    build_columns: Callable[..., dict],
    schema: str,
) -> DataFrame:
    """Align texts in chunks, returning ``doc_id`` and ``build_columns(a, b, links)``."""
    vocabularies = [
        read_vocabulary(file, plain_specials=True) for file in (a_file, b_file)
    ]
    tokenizers = [
        (Encoder(docs.sparkSession, vocab), vocab.token_bytes())
        for vocab in vocabularies
    ]

    def align_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            a, b = _tokenize_lossless(chunk["text"], tokenizers)
            links = merge_in_lockstep(a.ends, b.ends, a.offsets)
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], **build_columns(a, b, links)}
            )

    text = F.make_valid_utf8("text")
    prefixed_text = (
        F.when(text != "", F.concat(F.lit(" "), text)).otherwise("").alias("text")
    )
    texts = docs.select(F.col("doc_id").cast("long"), prefixed_text)
    return texts.mapInArrow(align_partition, f"doc_id long, {schema}")


def _tokenize_lossless(
    texts: pa.Array, tokenizers: list[tuple[Encoder, pa.Array]]
) -> list[_Tokens]:
    """Encode with each tokenizer, keeping tokens only for texts that round-trip through both."""
    encoded, is_lossless = [], np.ones(len(texts), dtype=bool)
    for encoder, token_bytes in tokenizers:
        ids, offsets = encoder.encode(texts)
        byte_offsets, decoded = _concat_strings(token_bytes.take(ids), offsets)
        is_lossless &= pc.equal(decoded, texts.cast(decoded.type)).to_numpy(
            zero_copy_only=False
        )
        encoded.append(_Tokens(ids, byte_offsets[1:], offsets))
    return (
        encoded
        if is_lossless.all()
        else [_filter_tokens(tokens, is_lossless) for tokens in encoded]
    )


def _filter_tokens(tokens: _Tokens, text_mask: np.ndarray) -> _Tokens:
    counts = np.diff(tokens.offsets) * text_mask
    indices = concat_ranges(tokens.offsets[:-1], counts)
    ends = np.diff(tokens.ends, prepend=0)[indices].cumsum()
    return _Tokens(tokens.ids[indices], ends, lengths_to_offsets(counts))


def _concat_strings(
    parts: pa.Array, offsets: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return the byte offsets of ``parts`` and their concatenation for each row of ``offsets``.

    ``parts`` must be a newly built array, not a slice.
    """
    _, byte_offsets, data = parts.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int32, len(parts) + 1)
    buffers = [None, pa.py_buffer(byte_offsets[offsets]), data]
    return byte_offsets, pa.Array.from_buffers(parts.type, len(offsets) - 1, buffers)


def _format_groups(
    a: _Tokens, b: _Tokens, links: TokenLinks, lookup_tables: dict[int, pa.Array]
) -> pa.Array:
    """Format each text's groups as a string, using a lookup table of id-separator combinations."""
    cuts = np.flatnonzero(links.cuts)
    a_bounds, b_bounds = (
        np.append(0, positions.take(cuts) + 1) for positions in (links.a, links.b)
    )
    group_ends = (a_bounds + b_bounds)[1:]
    b_starts = a_bounds[1:] + b_bounds[:-1]
    is_side_switch = np.zeros(len(a.ids) + len(b.ids) + 1, dtype=bool)
    is_side_switch[b_starts] = is_side_switch[group_ends] = True
    is_b = np.logical_xor.accumulate(is_side_switch[:-1])
    entries = np.empty(len(is_b), dtype=np.int32)
    entries[np.flatnonzero(~is_b)], entries[np.flatnonzero(is_b)] = a.ids, b.ids
    bits = int(entries.max(initial=0)).bit_length()
    if bits not in lookup_tables:
        lookup_tables[bits] = pa.array(
            f"{n}{sep}" for n in range(2**bits) for sep in _SEPARATORS
        )
    offsets = a.offsets + b.offsets
    entries *= len(_SEPARATORS)
    entries[b_starts - 1] += 1
    entries[group_ends - 1] += 2
    entries[offsets[offsets > 0] - 1] += 1
    return _concat_strings(lookup_tables[bits].take(entries), offsets)[1]


def _count_distinct_pairs(
    a: _Tokens, b: _Tokens, links: TokenLinks
) -> dict[str, pa.ListArray]:
    """Count the links per distinct id pair in each text, using a single sort of packed keys."""
    a_bits, b_bits = (int(tokens.ids.max(initial=0)).bit_length() for tokens in (a, b))
    keys = offsets_to_row_indices(links.offsets) << a_bits | a.ids.take(links.a)
    keys <<= b_bits
    keys |= b.ids.take(links.b)
    keys.sort()
    runs = run_offsets(keys)
    keys = keys.take(runs[:-1])
    offsets = runs.searchsorted(links.offsets)
    pairs = (keys >> b_bits & 2**a_bits - 1) << 32 | keys & 2**b_bits - 1
    link_counts = np.diff(runs).astype(np.int32)
    return {
        "pairs": to_list_array(pairs, offsets),
        "repeats": to_list_array(link_counts, offsets),
    }
