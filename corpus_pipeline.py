"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output, and the input table directory.
All stages except the last preserve the input columns, regardless of their names. No stage
truncates long texts, and an empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketheat.llm.columns import temp_column_name
from marketheat.llm.mixing import mix_sources
from marketheat.llm.near_dedup import drop_near_duplicates
from marketheat.llm.packing import pack_documents
from marketheat.llm.queries import PACKING_TOKENIZER, read_table, tokenizer_file
from marketheat.llm.substring_dedup import remove_repeated_passages
from marketheat.llm.toxicity import drop_toxic, fit_toxicity
from marketheat.runtime import new_scratch_path

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 * 2**20


def _use_small_batches(spark: SparkSession) -> None:
    """Reduce the Arrow batch size; ``run`` restores it after writing the stage outputs.

    The stages share executors, so at Spark's default of 64 MB per batch, their off-heap
    buffers accumulate.
    """
    spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the ``labels`` table.

    Null, empty and very long texts are scored normally. Documents scoring exactly at the threshold
    are dropped. Duplicate rows get the same result. If there are no labels, nothing is dropped.
    """
    _use_small_batches(spark)
    return drop_toxic(docs, fit_toxicity(docs, read_table(spark, sf_dir, "labels")))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate documents, keeping the lowest ID in each cluster.

    Near-duplicates share at least 80% of their five-word shingles. All shingles are used, even for
    very long texts. Rows with no words or no ID are not clustered. Duplicate rows are kept once.
    """
    _use_small_batches(spark)
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50+ words that also occur in a lower-ID document, and update ``n_chars``.

    Documents with every word removed are dropped. Those with nothing removed, including null
    texts, are unchanged. Rows with the same ID, including duplicates, are each cleaned but are not
    deduplicated against each other.
    """
    _use_small_batches(spark)
    original_col = temp_column_name("original")
    row_without_text = F.struct("*").withField("text", F.lit(""))
    cleaned_df = remove_repeated_passages(
        docs.withColumn(original_col, row_without_text)
    )
    is_unchanged = F.col("n_removed") == 0
    row = F.col(original_col).withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
        row = row.withField("n_chars", length)
    filtered_df = cleaned_df.filter(
        is_unchanged | (F.col("n_removed") < F.col("n_words"))
    )
    return filtered_df.select(row.alias("row")).select("row.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size.

    Upsampled copies keep the original ID. Documents with no source are treated as a single source.
    Text size is measured in bytes with no cap; null or empty text counts as one byte. Duplicate
    rows are sampled the same number of times.
    """
    input_df = docs.select("doc_id", "text", "source", F.struct("*").alias("row"))
    return mix_sources(input_df).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and pack its chunks, with their token ``ids``, into 2,048-token sequences.

    Null or empty text becomes a single EOS token, and very long text spans multiple sequences.
    Duplicate rows are packed independently and share a sequence only by chance. Ties in length
    are broken by hash.
    """
    _use_small_batches(spark)
    return pack_documents(docs, tokenizer_file(PACKING_TOKENIZER))


PIPELINE_STAGES = [
    ("toxicity", reject_toxic),
    ("near_dedup", keep_one_of_each),
    ("substring_dedup", cut_repeated_passages),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the ``documents`` table and return the final stage's output.

    Each stage writes Parquet to a new subdirectory of ``output_dir`` named after the stage.
    ``output_dir`` defaults to a path under ``spark.checkpoint.dir``.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    original_batch_bytes = spark.conf.get(_BATCH_SETTING)
    try:
        for name, stage in PIPELINE_STAGES:
            stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
            docs = spark.read.parquet(f"{output_dir}/{name}")
    finally:
        spark.conf.set(_BATCH_SETTING, original_batch_bytes)
    return docs
