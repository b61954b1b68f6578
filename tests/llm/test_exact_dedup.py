"""Test exact deduplication against SQL, and the digest index across batches and sessions."""

import re

import pyarrow.parquet as pq

from seriesmill.llm import jobs, jobs_sql
from seriesmill.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    mark_exact_duplicates,
)
from tests.llm.support import documents, get_physical_plan
from tests.support import assert_same_rows


def test_sample_duplicates_match_sql(spark, tables, sql):
    assert_same_rows(
        jobs.exact_copies(spark, tables).toArrow(), sql(jobs_sql.EXACT_DEDUP_SQL)
    )


def test_marks_duplicates_in_edge_case_rows(spark, awkward, tmp_path):
    marked_df = mark_exact_duplicates(
        awkward, DigestIndex(spark, f"{tmp_path}/it's an index", 2)
    )
    duplicates = sorted(row[:4] for row in marked_df.collect() if row.group_size > 1)
    assert duplicates == [
        (-3, -3, 2, True),
        (1, 1, 2, True),
        (6, 1, 2, False),
        (7, -3, 2, False),
        (12, 12, 3, True),
        (12, 12, 3, True),
        (2**62, 12, 3, False),
    ]


def test_keeps_one_row_per_text_with_duplicate_ids(spark, tmp_path):
    df = documents(
        spark,
        [
            (1, "a"),
            (1, "a"),
            (2, "a"),
            (2, "b"),
            (3, None),
            (3, ""),
            (4, "c"),
            (None, "d"),
        ],
    )
    deduped_df = drop_exact_duplicates(df, DigestIndex(spark, str(tmp_path), 2))
    assert deduped_df.dtypes == df.dtypes
    assert sorted((row.doc_id, row.text or "") for row in deduped_df.collect()) == [
        (1, "a"),
        (2, "b"),
        (3, ""),
        (4, "c"),
    ]


def test_later_batches_deduplicate_against_index_idempotently(spark, tmp_path):
    def ingest(rows):
        for table in spark.catalog.listTables(pattern="digest_index_*"):
            spark.sql(f"DROP TABLE {table.name}")
        marked_df = mark_exact_duplicates(
            documents(spark, rows), DigestIndex(spark, str(tmp_path), buckets=len(rows))
        )
        return {row.doc_id: row.keep_id for row in marked_df.collect()}

    assert ingest([(5, "a"), (6, "b")]) == {5: 5, 6: 6}
    next_batch = [(1, "a"), *((doc_id, str(doc_id // 2)) for doc_id in range(10, 40))]
    assert (
        ingest(next_batch)
        == ingest(next_batch)
        == {1: 5} | {doc_id: doc_id // 2 * 2 for doc_id in range(10, 40)}
    )
    files = {
        file.name: pq.read_table(file)["digest"].to_pylist()
        for file in tmp_path.glob("digests/*.parquet")
    }
    assert sum(map(len, files.values())) == 17 and all(
        digests == sorted(digests) for digests in files.values()
    )
    assert {re.search(r"_(\d{5})\.", name)[1] for name in files} == {"00000", "00001"}


def test_index_join_shuffles_only_new_digests(spark, tmp_path):
    digests = spark.range(9).selectExpr("binary(string(id)) as digest")
    plan = get_physical_plan(
        DigestIndex(spark, str(tmp_path), 4).merge(digests, "left_anti")
    )
    assert (
        re.search("SortMergeJoin.*LeftAnti", plan)
        and "Bucketed: true" in plan
        and plan.count("Exchange") == 1
    )


def test_heavily_duplicated_text_triggers_skew_join(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 32)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 2)
    df = session.range(9000, numPartitions=6).selectExpr(
        "id as doc_id", "string(if(id % 3 = 1, -1, id)) as text"
    )
    marked_df = mark_exact_duplicates(df, DigestIndex(session, str(tmp_path), 2))
    assert sum(row[1:3] == (1, 3000) for row in marked_df.collect()) == 3000
    assert "skew=true" in get_physical_plan(marked_df)


def test_empty_input_returns_no_rows(spark, nothing, tmp_path):
    assert (
        mark_exact_duplicates(nothing, DigestIndex(spark, str(tmp_path), 2)).count()
        == 0
    )
