"""Column expressions for documents, and helpers that pass input columns through without name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def text_bytes() -> Column:
    """Return the text as UTF-8. ``bytes.split`` tokenizes it like ``WORD_PATTERN``; ``bytes.lower`` maps only A-Z."""
    return text_or_empty().cast("binary")


def word_count() -> Column:
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def identity() -> Column:
    """Return a composite join key that identifies a document even if its id is null or shared with another text."""
    return F.struct(doc_id(), F.xxhash64(text_or_empty()).alias("text_hash")).alias(
        "identity"
    )


def wrap_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct and add the given working columns alongside it."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items())
    )


def unwrap_rows(df: DataFrame, *output_cols: str) -> DataFrame:
    """Unnest the ``row`` struct and append ``output_cols``, which replace input columns of the same name."""
    input_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in output_cols
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in input_cols), *output_cols
    )


def row_hash() -> Column:
    """Return a hash of the wrapped row, used as a deterministic tie-breaker for any column types."""
    return F.xxhash64(F.col("row").cast("string"))


def filter_by_identity(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per ``identity`` in ``keys_df``, deduplicating map-side before the only shuffle."""
    # Staged keys have nullable fields. Cast up front, since an implicit cast in the join would reshuffle the text.
    join_key = identity().cast("struct<doc_id: long, text_hash: long>")
    deduplicated_df = (
        wrap_rows(docs, identity=join_key)
        .groupBy("identity")
        .agg(F.min_by("row", row_hash()).alias("row"))
    )
    return unwrap_rows(
        deduplicated_df.join(keys_df.select("identity"), "identity", "left_semi")
    )
