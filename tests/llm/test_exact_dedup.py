import hashlib
from collections import defaultdict

import pytest

from aislecast.llm import exact_dedup
from aislecast.llm.exact_dedup import (
    digest_documents,
    drop_exact_duplicates,
    find_exact_duplicates,
    open_index,
)
from aislecast.session import lent_settings
from aislecast.sources import files
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    collect_sorted_tuples,
)
from tests.support import physical_plan

ROWS = [
    *EDGE_CASE_DOCUMENTS,
    *((n, f"text {n % 7}") for n in range(-20, 40)),
    (50, "Text 1"),
    (51, "text 1 "),
]


def brute_force(rows: list[tuple]) -> list[tuple]:
    ids_by_hash = defaultdict(list)
    for doc_id, text in rows:
        ids_by_hash[hashlib.sha256((text or "").encode()).hexdigest()].append(doc_id)
    ranked = {
        sha: sorted(ids, key=lambda n: (n is None, -(n or 0)))
        for sha, ids in ids_by_hash.items()
    }
    return sort_rows(
        (n, ids[0], len(ids), rank == 0, sha)
        for sha, ids in ranked.items()
        for rank, n in enumerate(ids)
    )


def test_matches_brute_force(spark):
    result_df = find_exact_duplicates(
        documents(spark, ROWS, "digest", "kept", "row_no"), batches=3
    )
    assert collect_sorted_tuples(result_df.drop("identity")) == brute_force(ROWS)


def test_dedup_keeps_one_row_per_text_and_preserves_columns(spark):
    docs_df = documents(spark, ROWS, "identity", "row")
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduped_df, "doc_id") == sort_rows(
        row[:1] for row in brute_force(ROWS) if row[3]
    )


def test_dedup_shuffles_text_once(spark):
    with lent_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = physical_plan(drop_exact_duplicates(documents(spark, ROWS)))
    text_plan, key_plan = plan.split("Scan ExistingRDD")
    assert (
        text_plan.count("Exchange"),
        key_plan.count("Exchange hashpartitioning(identity"),
    ) == (1, 1)


def test_index_persists_and_append_is_idempotent(spark, tmp_path):
    first_batch = digest_documents(documents(spark, [(1, "a"), (2, "b"), (3, "b")]))
    second_batch = digest_documents(documents(spark, [(4, "a"), (5, "c")]))
    with open_index(spark, str(tmp_path), buckets=4) as index:
        index.append(first_batch)
    old_files = set(tmp_path.rglob("*.parquet"))
    with open_index(spark, str(tmp_path)) as index:
        index.append(second_batch)
        index.append(second_batch)
        assert collect_sorted_tuples(spark.table(index.table), "keep_id") == [
            (1,),
            (3,),
            (5,),
        ]
        assert collect_sorted_tuples(
            index.resolve(second_batch), "doc_id", "keep_id", "kept"
        ) == [(4, 1, False), (5, 5, True)]
        plan = physical_plan(index.unseen(second_batch))
    assert old_files < set(tmp_path.rglob("*.parquet"))
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


def make_digest_batch(spark, start: int, stop: int, id_shift: int = 0):
    return digest_documents(
        documents(spark, [(n + id_shift, f"text {n}") for n in range(start, stop)])
    )


def test_compacted_index_has_one_file_per_bucket_and_joins_without_sort(
    spark, tmp_path
):
    def count_sorts() -> int:
        with lent_settings(spark, exact_dedup._BUCKETED_READ_SETTINGS):
            return physical_plan(index.unseen(new_batch)).count("Sort [")

    new_batch = make_digest_batch(spark, 20, 90, id_shift=1000)
    with open_index(spark, str(tmp_path), buckets=2) as index:
        index.append(make_digest_batch(spark, 0, 30))
        index.append(make_digest_batch(spark, 30, 60))
        assert count_sorts() == 2
        index.compact()
        assert (count_sorts(), len(spark.table(index.table).inputFiles())) == (1, 2)
        index.append(new_batch)
        index.compact(buckets=3)
    with open_index(spark, str(tmp_path)) as index:
        assert len(spark.table(index.table).inputFiles()) == 3
        assert collect_sorted_tuples(spark.table(index.table), "keep_id") == sort_rows(
            (n,) for n in [*range(60), *range(1060, 1090)]
        )
        assert collect_sorted_tuples(
            index.resolve(new_batch).filter("kept"), "doc_id"
        ) == sort_rows((n,) for n in range(1060, 1090))


def test_interrupted_compaction_is_ignored(spark, tmp_path, monkeypatch):
    def fail_write(*_):
        raise OSError("stopped before the marker")

    with open_index(
        spark, str(tmp_path), buckets=2
    ) as index, monkeypatch.context() as patch:
        index.append(make_digest_batch(spark, 0, 3))
        patch.setattr(files, "write_bytes", fail_write)
        with pytest.raises(OSError):
            index.compact(buckets=5)
    with open_index(spark, str(tmp_path)) as index:
        index.append(make_digest_batch(spark, 2, 5))
        index.compact()
        assert collect_sorted_tuples(spark.table(index.table), "keep_id") == [
            (n,) for n in range(5)
        ]
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "buckets-2",
        "buckets-2.2",
        "buckets-5.1",
    ]


def test_empty_table(spark, tmp_path):
    assert drop_exact_duplicates(documents(spark, [])).count() == 0
    with open_index(spark, str(tmp_path)) as index:
        index.compact()
        assert spark.table(index.table).count() == 0
