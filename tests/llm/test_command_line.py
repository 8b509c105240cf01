from __future__ import annotations

import pyarrow.parquet as pq

from reelcart.llm.__main__ import main
from tests.llm.support import write_corpus_dir, generate_text


def test_job_applies_cli_options_and_writes_output(spark, tmp_path):
    documents = [(n, generate_text(n, 5), "en", "web", 34) for n in range(60)]
    data_dir = write_corpus_dir(tmp_path, documents=documents)
    assert (
        main(["shard_documents", data_dir, str(tmp_path / "out"), "--n-shards", "3"])
        == 0
    )
    output = pq.read_table(tmp_path / "out" / "shard_documents_result").to_pydict()
    assert sorted(output["doc_id"]) == list(range(60)) and set(output["shard"]) == {
        0,
        1,
        2,
    }


def test_missing_table_returns_nonzero_exit_code(spark, tmp_path):
    assert main(["find_benchmark_leaks", str(tmp_path), str(tmp_path / "out")]) == 1
