import base64
import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from aislecast.llm.warc import (
    list_archives,
    read_archives,
    resolve_revisits,
    write_archives,
)
from aislecast.llm.warc_format import encode_record
from tests.llm.corpus import (
    sort_rows,
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)

SCHEMA = "page_id long, url string, html string"
# Synthetic test data: well-formed records to embed in payloads, and a URL that attempts header injection.
DECOY_RECORD = encode_record(
    {"WARC-Type": "response", "Page-ID": 666}, b"decoy", compress=False
)
PAGES = [
    (1, "http://a.test/ x\r\nContent-Length: 0\r\n\r\n", "<p>é😀</p>\r\n\r\n"),
    (2, None, None),
    (3, "", ""),
    (4, "http://a.test/" + "long" * 5000, DECOY_RECORD.decode() * 40),
    (
        5,
        "http://a.test/5",
        "WARC/1.1\r\nContent-Length: 99999999\r\n\r\n" * 3 + "WARC/1.0\r\n" * 50,
    ),
    (6, "http://a.test/6", DECOY_RECORD.decode().removesuffix("\r\n\r\n")),
    (7, "http://a.test/7", generate_text(7, 20_000)),
    *[(8, "http://a.test/8", "twice")] * 2,
    (None, "http://a.test/nameless", "twice"),
    (None, "http://a.test/nameless", "once"),
    *((n, f"http://a.test/{n}", generate_text(n % 20, 50)) for n in range(100, 160)),
]


def write_archive_file(output_dir, content: bytes, name: str = "a b.warc") -> str:
    (output_dir / name).write_bytes(content)
    return str(output_dir)


@pytest.mark.parametrize(("compress", "min_revisit_bytes"), [(False, 0), (True, 6)])
def test_round_trip_with_splits_smaller_than_records(
    spark, tmp_path, compress, min_revisit_bytes
):
    pages = with_conflicting_columns(
        spark.createDataFrame(PAGES, SCHEMA).coalesce(2), "payload", "first_id"
    )
    archives_df = write_archives(
        pages,
        str(tmp_path),
        compress=compress,
        min_revisit_bytes=min_revisit_bytes,
        file_bytes=20_000,
    )
    records = read_archives(archives_df, split_bytes=997).withColumn(
        "page_id", F.col("fields")["page-id"].cast("long")
    )
    resolved_df = resolve_revisits(records, "page_id", "payload", "payload_digest")
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        same_payload_ids = [
            other_id
            for other_id, _, other_html in PAGES
            if (other_html or "") == (html or "") and other_id is not None
        ]
        original_id = (
            min(same_payload_ids)
            if same_payload_ids and len(payload) >= min_revisit_bytes
            else page_id
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append(
            (
                page_id,
                "response" if original_id == page_id else "revisit",
                original_id,
                payload,
                digest,
            )
        )
    assert collect_sorted_tuples(
        resolved_df, "page_id", "record_type", "original.*"
    ) == sort_rows(expected)
    assert archives_df.count() > 2


def test_archives_are_standard_gzip_and_orphan_files_are_not_listed(spark, tmp_path):
    write_archives(spark.createDataFrame(PAGES[:1], SCHEMA), str(tmp_path))
    (archive_path,) = tmp_path.glob("*.warc.gz")
    header, _, block = gzip.decompress(archive_path.read_bytes()).partition(b"\r\n\r\n")
    assert header.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert (
        header.endswith(b"Content-Length: %d" % (len(block) - 4))
        and b"/%20x%0D%0AContent" in header
    )
    write_archive_file(
        tmp_path, archive_path.read_bytes(), "left-by-a-lost-task.warc.gz"
    )
    assert list_archives(spark, str(tmp_path)).count() == 1


def test_archive_nested_in_gzip_member_is_read_as_payload(spark, tmp_path):
    nested_archive = gzip.compress(DECOY_RECORD) * 30
    member = gzip.compress(
        encode_record({"WARC-Type": "resource"}, nested_archive, compress=False),
        compresslevel=0,
    )
    write_archive_file(tmp_path, b"", "empty.warc")
    records = read_archives(
        list_archives(spark, write_archive_file(tmp_path, member * 3, "a.warc.gz")),
        split_bytes=1500,
    )
    assert collect_sorted_tuples(records, "offset", "payload") == sort_rows(
        (n * len(member), nested_archive) for n in range(3)
    )


def test_truncated_record_raises_only_in_strict_mode(spark, tmp_path):
    # Deliberately corrupted: the third record is truncated.
    archives_df = list_archives(
        spark,
        write_archive_file(
            tmp_path, DECOY_RECORD * 2 + DECOY_RECORD[:-7] + DECOY_RECORD
        ),
    )
    with pytest.raises(ValueError, match="breaks"):
        read_archives(archives_df)
    assert read_archives(archives_df, strict=False).count() == 2


def test_empty_table(spark, tmp_path):
    assert (
        read_archives(
            write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path))
        ).collect()
        == []
    )
