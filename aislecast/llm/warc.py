"""Write WARC archives with revisit records, and read archives of any size in parallel.

A WARC file has no record index, and a payload may contain bytes that look like a record, or even a whole archive.
The reader therefore validates the chain of record boundaries. Each task scans its file split for *candidate*
records and computes the offset at which each one's successor would start. Pointer jumping, first within splits
and then across them, finds the candidates reachable from offset 0. Only these are real records.

Tasks open files through ``pyarrow.fs``, so archives can be stored on a shared disk, HDFS, S3 or GCS.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import batched, chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from aislecast.llm import warc_format
from aislecast.llm.rows import unwrap_rows, wrap_rows
from aislecast.llm.staging import Keep, scratch, stage
from aislecast.session import ship_package
from aislecast.sources import files

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
    }
)
_RECORDS_PER_BATCH = 1000


def write_archives(
    pages: DataFrame,
    output_dir: str,
    *,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    file_bytes: int = 2**30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write a record for each row's ``page_id``, ``url`` and ``html``, and return the files' ``path`` and ``size``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes
    a response record, and the others become revisit records that refer to it. The id is stored in the ``Page-ID``
    field. Files roll over once they reach ``file_bytes``. The returned manifest defines the archive and is also
    saved in ``output_dir`` for ``list_archives``. Orphan files left by failed tasks are not part of the archive.
    The directory must not already contain a manifest.

    A null html is written as an empty payload, and payloads are never truncated. A null id or URL omits the
    corresponding field; whitespace and control characters in URLs are percent-encoded. Null ids sort last.
    Duplicate rows each get a record, and all rows tied for the smallest id become responses. An empty input
    produces no archive files. Other columns are ignored.
    """
    spark = pages.sparkSession
    ship_package(spark)
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload")
    payloads = pages.select(
        F.col("page_id").cast("long"), F.make_valid_utf8("url").alias("url"), payload
    )
    payloads = payloads.withColumn("sha256", F.sha2("payload", 256))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _encode_page_record(page, warc_date, compress)
            for batch in batches
            for page in batch.to_pylist()
        )
        for first_record in records:
            path = f"{output_dir}/{uuid.uuid4().hex}.warc{'.gz' if compress else ''}"
            yield pa.record_batch(
                {
                    "path": [path],
                    "size": [
                        _write_archive_file(
                            path, chain([first_record], records), file_bytes
                        )
                    ],
                }
            )

    with scratch(spark) as keep:
        by_digest = payloads.where(F.length("payload") >= min_revisit_bytes).groupBy(
            "sha256"
        )
        duplicates = keep(
            by_digest.agg(
                F.min("page_id").alias("first_id"), F.count("*").alias("pages")
            ).where("pages > 1")
        )
        with_first_id = payloads.join(duplicates, "sha256", "left").select(
            "page_id", "url", "payload", "first_id"
        )
        keep(
            with_first_id.mapInArrow(write_partition, "path string, size long")
        ).write.parquet(f"{output_dir}/manifest")
    return list_archives(spark, output_dir)


def list_archives(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the ``path`` and ``size`` of the files in a directory's manifest, or of all WARC files if it has none."""
    if files.exists(spark, f"{archive_dir}/manifest"):
        return spark.read.schema("path string, size long").parquet(
            f"{archive_dir}/manifest"
        )
    warc_files = spark.read.load(
        archive_dir,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    return warc_files.select("path", F.col("length").alias("size"))


def read_archives(
    archives: DataFrame, *, split_bytes: int = 4 * 2**20, strict: bool = True
) -> DataFrame:
    """Read the files in ``archives`` into one row per record. ``.gz`` files have one gzip member per record.

    The columns are ``path``, ``offset``, ``record_type``, ``record_id``, ``url``, all ``fields`` keyed by
    lowercase name, the ``payload``, and its recomputed ``payload_digest``. If a record chain breaks before the
    end of its file, ``strict`` mode raises a ValueError; otherwise the records before the break are returned.
    Empty files yield no records, and a file that is listed twice is read once.
    """
    spark = archives.sparkSession
    ship_package(spark)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with scratch(spark) as keep:
        archives = keep(archives.select("path", "size").where("size > 0").distinct())
        split_starts = F.explode(
            F.sequence(F.lit(0), F.col("size") - 1, F.lit(split_bytes))
        ).alias("start")
        splits = archives.select("path", split_starts).withColumn(
            "end", F.col("start") + split_bytes
        )
        hops = splits.repartition(num_partitions, "path", "start").mapInArrow(
            _scan, "path string, start long, end long"
        )
        max_file_size = archives.agg(F.max("size")).first()[0] or 1
        record_ranges = stage(
            _find_reachable_hops(keep(hops), (max_file_size - 1) // split_bytes, keep)
        )
        if strict:
            range_ends = record_ranges.select("path", F.col("end").alias("size"))
            if corrupt_file := archives.join(
                range_ends, ["path", "size"], "left_anti"
            ).first():
                raise ValueError(
                    f"the chain of records breaks before the end of {corrupt_file.path}"
                )
    return record_ranges.repartition(num_partitions, "path", "start").mapInArrow(
        _parse_splits, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct of ``columns``, from the referenced response for revisits, else the record itself.

    It is null for a revisit whose response is missing. Drop the payloads first unless they are needed.
    """
    records = stage(records.drop("original"))
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    non_revisits = records.where(~is_revisit).withColumn("original", F.struct(*columns))
    originals = stage(
        non_revisits.selectExpr("record_id AS target", "original").dropDuplicates(
            ["target"]
        )
    )
    revisits = wrap_rows(
        records.where(is_revisit), target=F.col("fields")["warc-refers-to"]
    )
    return non_revisits.unionByName(
        unwrap_rows(revisits.join(originals, "target", "left"), "original")
    )


def _encode_page_record(page: dict, warc_date: str, compress: bool) -> bytes:
    payload, url = page["payload"], page["url"]
    digest = warc_format.sha1_base32(payload)
    is_revisit = page["first_id"] not in (None, page["page_id"])
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": url
        and re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(page["first_id"], digest),
        }
    return warc_format.encode_record(
        fields,
        http_header.encode() + (b"" if is_revisit else payload),
        compress=compress,
    )


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest}').urn}>"


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a path to a PyArrow filesystem and file path. Hadoop paths are unescaped and use ``s3a`` for S3."""
    return FileSystem.from_uri(
        path
        if path.startswith("/")
        else quote(re.sub("^s3a:", "s3:", path), safe="/:@")
    )


def _write_archive_file(path: str, records: Iterator[bytes], file_bytes: int) -> int:
    fs, fs_path = _resolve_filesystem(path)
    fs.create_dir(fs_path.rpartition("/")[0])
    bytes_written = 0
    with fs.open_output_stream(fs_path, compression=None, buffer_size=2**20) as file:
        while bytes_written < file_bytes and (record := next(records, None)):
            bytes_written += file.write(record)
    return bytes_written


@contextmanager
def _open_range(path: str, start: int, end: int) -> Iterator[warc_format.Reader]:
    """Yield a reader for the whole file, prefetching the given byte range in a single request."""
    fs, fs_path = _resolve_filesystem(path)
    with fs.open_input_file(fs_path) as file:
        file_size = file.size()
        prefetched = file.read_at(min(end, file_size) - start, start)

        def read(offset: int, length: int) -> bytes:
            length = min(length, file_size - offset)
            if length <= 0:
                return b""
            if start <= offset and offset + length <= end:
                return prefetched[offset - start : offset - start + length]
            return file.read_at(length, offset)

        yield read


def _scan(splits: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each candidate record's ``start`` and the ``end`` offset where its chain leaves the split or breaks."""
    for path, start, end in (
        split.values() for batch in splits for split in batch.to_pylist()
    ):
        compressed = path.endswith(".gz")
        magic = warc_format.GZIP_MAGIC if compressed else warc_format.RECORD_MAGIC
        with _open_range(path, start, end + len(magic)) as read:
            matches = re.finditer(
                re.escape(magic), read(start, end - start + len(magic) - 1)
            )
            offsets = [start + match.start() for match in matches]
            links = [
                (
                    offset,
                    warc_format.find_next_record_offset(
                        read, offset, compressed=compressed
                    ),
                )
                for offset in offsets
            ]
        if links := [link for link in links if link[1] is not None]:
            offsets, next_offsets = np.array(links).T
            next_indices = np.searchsorted(offsets, next_offsets).clip(
                max=len(links) - 1
            )
            pointers = np.where(
                offsets[next_indices] == next_offsets,
                next_indices,
                np.arange(len(links)),
            )
            for _ in range(len(links).bit_length()):
                pointers = pointers[pointers]
            yield pa.record_batch(
                {
                    "path": [path] * len(links),
                    "start": offsets,
                    "end": next_offsets[pointers],
                }
            )


def _find_reachable_hops(hops: DataFrame, max_hops: int, keep: Keep) -> DataFrame:
    """Return the hops reachable from offset 0 of each file. Each pointer-jumping iteration doubles the distance."""
    entry_offsets = hops.select(
        "path", F.explode(F.array(F.lit(0), "end")).alias("start")
    ).distinct()
    hops = hops.join(entry_offsets, ["path", "start"], "left_semi")
    hops = keep(
        hops.withColumns({"jump": F.col("end"), "is_reached": F.col("start") == 0})
    )
    for _ in range(max_hops.bit_length()):
        targets = hops.where("is_reached").selectExpr(
            "path", "jump AS start", "true AS is_hit"
        )
        next_jumps = hops.selectExpr("path", "start AS jump", "jump AS farther")
        joined = hops.join(targets, ["path", "start"], "left").join(
            next_jumps, ["path", "jump"], "left"
        )
        is_reached_expr = "is_reached OR is_hit IS NOT NULL AS is_reached"
        hops = keep(
            joined.selectExpr(
                "path", "start", "end", "farther AS jump", is_reached_expr
            )
        )
    return hops.where("is_reached").select("path", "start", "end")


def _parse_splits(stretches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path, start, end in (
        byte_range.values() for batch in stretches for byte_range in batch.to_pylist()
    ):
        with _open_range(path, start, end) as read:
            records = warc_format.read_records(
                read, start, end, compressed=path.endswith(".gz")
            )
            for chunk in batched(records, _RECORDS_PER_BATCH):
                yield pa.RecordBatch.from_pylist(
                    [_as_row(path, *record) for record in chunk], _RECORD_SCHEMA
                )


def _as_row(path: str, offset: int, fields: dict[str, str], block: bytes) -> dict:
    payload = warc_format.extract_payload(fields, block)
    return {
        "path": path,
        "offset": offset,
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "fields": fields,
        "payload": payload,
        "payload_digest": warc_format.sha1_base32(payload),
    }
