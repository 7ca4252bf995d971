"""Test that pipeline stages release native memory in the driver JVM."""

from pathlib import Path

import corpus_pipeline
from rollbook.session import create_local_df, trim_native_heap
from tests.support.compare import collect_sorted_rows


def test_trim_returns_freed_off_heap_memory_to_os(spark):
    status_path = Path(f"/proc/{spark.sparkContext._gateway.proc.pid}/status")

    def get_rss_mb() -> int:
        return int(status_path.read_text().partition("RssAnon:")[2].split()[0]) >> 10

    platform = spark._jvm.org.apache.spark.unsafe.Platform
    block_size = 100_000
    blocks = [platform.allocateMemory(block_size) for _ in range(2000)]
    for block in blocks:
        platform.setMemory(block, 1, block_size)
    # Keep some blocks allocated so the C allocator cannot return the rest to the OS on its own.
    in_use = set(blocks[19::20])
    for block in set(blocks) - in_use:
        platform.freeMemory(block)
    baseline_mb = get_rss_mb()
    assert trim_native_heap(spark)
    released_mb = baseline_mb - get_rss_mb()
    for block in in_use:
        platform.freeMemory(block)
    assert released_mb > 100


def test_stage_trims_native_heap_after_training_and_inference(spark, monkeypatch):
    trim_calls = []
    monkeypatch.setattr(corpus_pipeline, "trim_native_heap", trim_calls.append)
    # The text and its language are synthetic.
    docs_df = create_local_df(
        spark, [(1, "kalo mine", "aa")], "doc_id long, text string, lang string"
    )
    assert collect_sorted_rows(
        corpus_pipeline.keep_known_languages(spark, docs_df, "")
    ) == collect_sorted_rows(docs_df)
    assert trim_calls == [spark, spark]
