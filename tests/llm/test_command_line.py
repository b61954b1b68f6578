"""Tests for the text-processing CLI."""

import pyarrow.parquet as pq

from seriesmill.llm.__main__ import main
from tests.llm.support import documents


def test_second_run_deduplicates_against_first_run(spark, tmp_path):
    for day, rows in enumerate(([(5, "seen")], [(1, "seen"), (2, "new")])):
        documents(spark, rows).write.parquet(f"{tmp_path}/{day}/documents.parquet")
        main(["exact-copies", f"{tmp_path}/{day}", f"{tmp_path}/out"])
    assert pq.read_table(tmp_path / "out/result").sort_by("doc_id")[
        "keep_id"
    ].to_pylist() == [5, 2]
