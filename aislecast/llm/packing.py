"""Pack tokenized documents into as few training sequences as possible, splitting only those that exceed the capacity.

The whole corpus is treated as one bin-packing problem. Spark builds a histogram of piece lengths, ``bin_plan``
computes a packing plan from it, and each piece is assigned a slot by its rank among pieces of the same length.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from aislecast.llm.bin_plan import Pattern, plan_bins
from aislecast.llm.rows import doc_id, row_hash, text_bytes, unwrap_rows, wrap_rows
from aislecast.llm.staging import scratch, stage
from aislecast.llm.tokenizer import load_encoder
from aislecast.operators.ranking import with_position
from aislecast.session import ship_package

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)
_SLOT_COLUMNS = (
    "length",
    "first_position",
    "pieces",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def split_into_pieces(
    docs: DataFrame, tokenizer_file: str, *, end_id: int, capacity: int = 2048
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32).

    ``end_id`` is appended to each document's token ids. Documents longer than ``capacity`` are split so that
    only the first piece can be partial. Null or empty text yields one piece containing only ``end_id``.
    Duplicate rows and rows with null ids each produce their own pieces. Empty input returns no rows.
    Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encode = load_encoder(tokenizer_broadcast.value)
            pieces = []
            for doc in batch.to_pylist():
                ids = np.append(
                    encode(doc.pop("text").decode(errors="replace")), end_id
                ).astype("<u4")
                for piece_index, end in enumerate(
                    reversed(range(len(ids), 0, -capacity))
                ):
                    start = max(end - capacity, 0)
                    pieces.append(
                        dict(
                            doc,
                            piece=piece_index,
                            start=start,
                            length=end - start,
                            ids=ids[start:end].tobytes(),
                        )
                    )
            yield pa.RecordBatch.from_pylist(pieces, _PIECE_SCHEMA)

    return docs.select(doc_id(), text_bytes().alias("text")).mapInArrow(
        tokenize_and_split, from_arrow_schema(_PIECE_SCHEMA)
    )


def pack_pieces(pieces: DataFrame, *, capacity: int = 2048) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each row. ``length`` must be between 1 and ``capacity``.

    Every row, including duplicates, is assigned exactly once, and sequences are filled contiguously from
    offset 0. Rows of equal length are ordered by hash, so the result is deterministic. Empty input returns
    no rows. Output columns overwrite input columns of the same name.
    """
    spark = pieces.sparkSession
    with scratch(spark) as stage_temp:
        wrapped_df = stage_temp(
            wrap_rows(pieces, length=F.col("length").cast("long")).withColumn(
                "tie", row_hash()
            )
        )
        length_counts = np.zeros(capacity + 1, np.int64)
        valid_length = F.when(
            F.col("length").between(1, capacity), F.col("length")
        ).otherwise(0)
        for length, count in wrapped_df.groupBy(valid_length).count().collect():
            length_counts[length] = count
        if length_counts[0]:
            raise ValueError(
                f"{length_counts[0]} pieces have no length from 1 to {capacity}"
            )
        ranked_df = with_position(wrapped_df, ["tie"], within=["length"])
    slots_df = stage(spark.createDataFrame(_build_slot_table(plan_bins(length_counts))))
    packed_df = ranked_df.join(slots_df, "length").withColumn(
        "place", F.col("position") - F.col("first_position")
    )
    packed_df = packed_df.where("place >= 0 AND place < pieces").selectExpr(
        "row",
        "first_sequence + place div per_sequence AS sequence_id",
        "first_offset + place % per_sequence * length AS offset",
    )
    return unwrap_rows(packed_df, "sequence_id", "offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id`` and collect the ``doc_ids`` and ``offsets`` needed for attention masks.

    ``packed_df`` is the output of ``pack_pieces``, so sequences fit the capacity and offsets are unique within each.
    Duplicate and null ids are preserved. Empty input returns no rows. Other columns are ignored.
    """
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    ).alias("ids")
    boundary_cols = F.col("pieces.doc_id").alias("doc_ids"), F.col(
        "pieces.offset"
    ).alias("offsets")
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select("sequence_id", ids, *boundary_cols)
    )


def _build_slot_table(plan: Sequence[Pattern]) -> pa.Table:
    """Build one row per (pattern, length), mapping a range of piece ranks to its starting sequence and offset."""
    slots = []
    assigned_counts = Counter()
    sequence_id = 0
    for n_bins, contents in plan:
        offset = 0
        for length, pieces_per_bin in contents:
            slots.append(
                (
                    length,
                    assigned_counts[length],
                    n_bins * pieces_per_bin,
                    pieces_per_bin,
                    sequence_id,
                    offset,
                )
            )
            assigned_counts[length] += n_bins * pieces_per_bin
            offset += length * pieces_per_bin
        sequence_id += n_bins
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T),
        names=_SLOT_COLUMNS,
    )
