"""Token files round-trip the tokenizer's ids, and their ORC indexes enable data skipping."""

import random
from itertools import accumulate
from pathlib import Path

import pytest
from pyarrow import orc
from tokenizers import Tokenizer

from rollbook.llm.queries import get_tokenizer_path
from rollbook.llm.token_files import read_token_files, write_token_files
from tests.llm.support import create_documents_df
from tests.support.compare import collect_sorted_rows
from tests.support.sessions import configured

FRAGMENTS = [
    *"ab ,.'s7é語\n\t",
    "  ",
    "\n\n",
    "\xa0",
    " ",
    "\x85",
    "'ll",
    "<|endoftext|>",
    "🙂",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_and_offsets_round_trip(spark, tmp_path, name):
    rng = random.Random(1)
    doc_ids = sorted(rng.sample(range(-9999, 9999), 1500))
    texts = {
        doc_id: "".join(rng.choices(FRAGMENTS, k=rng.randrange(25)))
        for doc_id in doc_ids
    }
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    path = str(tmp_path / "tokens")
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_files(
            create_documents_df(spark, texts), path, get_tokenizer_path(name), end_id=2
        )
    tokens = [
        [*tokenizer.encode(texts[n], add_special_tokens=False).ids, 2] for n in doc_ids
    ]
    offsets = accumulate(map(len, tokens), initial=0)
    expected = list(zip(doc_ids, offsets, map(len, tokens), tokens))
    assert collect_sorted_rows(read_token_files(spark, path)) == expected
    files = sorted(Path(path).glob("*.orc"))
    assert len(files) > 1
    assert [
        n for file in files for n in orc.read_table(file)["doc_id"].to_pylist()
    ] == doc_ids


def test_orc_files_are_splittable_and_support_predicate_pushdown(spark, tmp_path):
    docs_df = spark.range(0, 60_000, 2).selectExpr(
        "id AS doc_id", "md5(string(id)) AS text"
    )
    path = str(tmp_path / "tokens")
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json")
    with configured(spark, {"spark.sql.shuffle.partitions": "1"}):
        write_token_files(docs_df, path, tokenizer_path, end_id=2, stripe_bytes=1 << 16)
    [file] = Path(path).glob("*.orc")
    assert orc.ORCFile(file).nstripes > 3

    def count_scanned_rows(condition: str) -> int:
        filtered_df = spark.read.orc(path).filter(condition)
        filtered_df.collect()
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows("doc_id = 30002") <= 1000
    assert (
        1501 <= count_scanned_rows("doc_id BETWEEN 10000 AND 13000") < 1501 + 2 * 1000
    )
    # This id is within a row group's min/max range, so only the Bloom filter can rule it out.
    assert count_scanned_rows("doc_id = 30003") == 0
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "128k"}):
        assert (
            spark.read.orc(path).selectExpr("spark_partition_id()").distinct().count()
            > 1
        )
