"""Run the corpus operators with production parameters on a folder of Parquet tables."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketheat.llm import neighbours, toxicity
from marketheat.llm.alignment import align_documents, with_pair_support
from marketheat.llm.columns import id_fold
from marketheat.llm.decontamination import find_contamination
from marketheat.llm.kneser_ney import score_texts, train_language_model
from marketheat.llm.leakage import measure_item_leakage
from marketheat.llm.lexical_search import rank_documents
from marketheat.llm.minhash import SimilarityConfig
from marketheat.llm.mixing import mix_sources
from marketheat.llm.near_dedup import find_near_duplicate_groups
from marketheat.llm.packing import pack_documents
from marketheat.llm.substring_dedup import remove_repeated_passages
from marketheat.llm.succession import compare_with_next
from marketheat.llm.url_filter import classify_urls, create_rules_table
from marketheat.llm.wordpiece import PieceAutomaton, count_tokens

URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
PACKING_TOKENIZER = "byte_bpe_50k.json"
WORD_PIECE_TOKENIZER = "piece_bpe_32k.model"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``name.parquet`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(read_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each page is allowed, with the matching rule or the host's trust scores."""
    classified = classify_urls(
        read_table(spark, folder, "pages"), create_rules_table(spark, URL_RULES)
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def token_counts(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Count the words and greedy WordPiece tokens in each document."""
    automaton = PieceAutomaton.from_file(
        tokenizer_file(WORD_PIECE_TOKENIZER, tokenizers)
    )
    counts = count_tokens(read_table(spark, folder, "documents"), automaton)
    return counts.select("doc_id", "n_words", "n_tokens", "n_unknown")


def packed_pieces(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    docs = read_table(spark, folder, "documents")
    return pack_documents(docs, tokenizer_file(PACKING_TOKENIZER, tokenizers)).drop(
        "ids"
    )


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages seen in earlier documents; return word counts and a digest of what remains."""
    cleaned = remove_repeated_passages(read_table(spark, folder, "documents"))
    normalized_text = F.trim(F.regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    digest = F.sha2(F.coalesce(normalized_text, F.lit("")), 256)
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using an 85% similarity threshold on three-word shingles."""
    docs = read_table(spark, folder, "documents")
    return find_near_duplicate_groups(
        docs, SimilarityConfig(shingle_words=3, percent=85)
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours among all embeddings for each id divisible by 20."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors), vectors.filter("vec_id % 20 = 0")
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint each document and report how much and where it matches the next by descending id."""
    compared = compare_with_next(read_table(spark, folder, "documents"))
    return compared.select(
        "doc_id", "fingerprint", "next_id", "near_next", "next_matches"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    docs = read_table(spark, folder, "documents")
    held_out = id_fold(3) == 1
    model = toxicity.fit_toxicity(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a trigram language model trained on all but a 10% holdout."""
    docs = read_table(spark, folder, "documents")
    held_out = id_fold(10) == 0
    model = train_language_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def ranked_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten documents by BM25 score for each benchmark item."""
    docs, items = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return rank_documents(docs, items)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    docs, items = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def benchmark_leakage(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each benchmark item's verbatim overlap with the corpus and locate its longest match."""
    docs, items = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return measure_item_leakage(docs, items)


def tokenizer_alignment(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Align each document's byte-level tokens with its word pieces and report pair frequencies."""
    files = (
        tokenizer_file(name, tokenizers)
        for name in (PACKING_TOKENIZER, WORD_PIECE_TOKENIZER)
    )
    aligned = align_documents(read_table(spark, folder, "documents"), *files)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    with_support = with_pair_support(
        aligned.withColumn("groups_sha256", digest).drop("groups")
    )
    return with_support.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )
