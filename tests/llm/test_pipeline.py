"""Pipeline tests on synthetic data with toxic text, duplicates, repeated passages and edge cases."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marketheat.runtime import literal_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_preserves_extra_columns,
    make_corpus,
    random_words,
    with_conflicting_columns,
)

PASSAGE = random_words(0, 60)
TOXIC = set(range(100, 400, 5))


def write_tables(spark, folder, rows) -> str:
    docs_df = make_corpus(spark, rows).withColumns(
        {
            "source": F.when(F.col("doc_id") < 380, "large"),
            "n_chars": F.length("text").cast("long"),
        }
    )
    with_conflicting_columns(docs_df).write.parquet(f"{folder}/documents.parquet")
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in range(100, 350)]
    literal_table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory) -> dict[str, list]:
    rows = [
        (doc_id, random_words(doc_id, 80, 300) + ["blargo"] * (doc_id in TOXIC))
        for doc_id in range(100, 400)
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (9, "a repeated row"),
        (9, "a repeated row"),
    ]
    rows += [
        (10, random_words(1, 200)),
        (11, random_words(1, 200)),
        (12, random_words(1, 195)),
    ]
    rows += [
        (20, random_words(2, 99) + PASSAGE),
        (21, PASSAGE + random_words(3, 99)),
        (22, PASSAGE),
    ]
    folder = write_tables(spark, tmp_path_factory.mktemp("corpus"), rows)
    corpus_pipeline.run(spark, folder, f"{folder}/out")
    paths = {name: f"out/{name}" for name, _ in corpus_pipeline.PIPELINE_STAGES}
    paths["input"] = "documents.parquet"
    return {
        name: spark.read.parquet(f"{folder}/{path}").collect()
        for name, path in paths.items()
    }


def get_dropped_ids(stages, before: str, after: str) -> set:
    ids_before, ids_after = (
        Counter(row.doc_id for row in stages[name]) for name in (before, after)
    )
    return set(ids_before - ids_after)


def test_each_filter_drops_only_expected_documents(stages):
    assert get_dropped_ids(stages, "input", "toxicity") == TOXIC
    assert get_dropped_ids(stages, "toxicity", "near_dedup") == {9, 11, 12}
    assert get_dropped_ids(stages, "near_dedup", "substring_dedup") == {22}


def test_substring_dedup_modifies_only_later_occurrence(stages):
    [changed] = set(stages["substring_dedup"]) - set(stages["input"])
    expected_text = " ".join(random_words(3, 99))
    assert (changed.doc_id, changed.text, changed.n_chars) == (
        21,
        expected_text,
        len(expected_text),
    )


def test_all_stages_except_last_preserve_input_columns(stages):
    for name, _ in corpus_pipeline.PIPELINE_STAGES[:-1]:
        assert stages[name][0].__fields__ == stages["input"][0].__fields__
        assert_preserves_extra_columns(stages[name])


def test_small_source_is_upsampled_and_every_copy_is_packed(stages):
    small_source_counts = {
        name: sum(not r.source for r in stages[name])
        for name in ("near_dedup", "mixing")
    }
    assert small_source_counts["mixing"] > 2 * small_source_counts["near_dedup"]
    packed_counts = Counter(
        piece.doc_id for piece in stages["packing"] if piece.piece == 0
    )
    assert packed_counts == Counter(row.doc_id for row in stages["mixing"])


def test_empty_input_returns_no_rows_and_session_config_is_restored(spark, tmp_path):
    original = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).collect() == []
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
        == original
        != str(2 * 2**20)
    )
