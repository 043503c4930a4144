"""Build training sequences from raw documents: quality filtering, exact and fuzzy deduplication, mixing and packing.

Each stage takes the session, the previous stage's output and the data directory. All stages but the last return
only the columns of the ``documents`` table. Every stage returns empty output for empty input, treats null text as
empty, processes text without truncation, and preserves nulls in the other columns.
"""

from pyspark.sql import DataFrame, SparkSession

from aislecast.llm.exact_dedup import drop_exact_duplicates
from aislecast.llm.jaccard_join import drop_near_duplicates
from aislecast.llm.mixing import mix_sources, explode_copies
from aislecast.llm.quality import fit_quality_model, score_quality
from aislecast.llm.queries import pack_documents, read_table, build_cyclic_weights
from aislecast.llm.staging import scratch, stage

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including empty ones. The model is fit on the labels in ``sf_dir``.

    Duplicate rows get the same result, so they are either all kept or all dropped.
    """
    model = fit_quality_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return score_quality(docs.select(COLUMNS), model).filter("kept").select(COLUMNS)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the row with the largest ID."""
    return drop_exact_duplicates(docs.select(COLUMNS))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the smallest ID in each connected component.

    Documents are linked using a Jaccard similarity threshold of 0.8 on five-word shingles.
    """
    return drop_near_duplicates(docs.select(COLUMNS), width=5, threshold=0.8)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row 0 to 3 times, preserving its ID, so that each source's share of words follows its weight."""
    return explode_copies(
        mix_sources(docs.select(COLUMNS), build_cyclic_weights(docs))
    ).select(COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of every document, including repeated documents, into sequences of at most 2,048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    with scratch(spark) as materialize:
        for _, stage_fn in STAGES[:-1]:
            docs = materialize(stage_fn(spark, docs, sf_dir))
        return stage(STAGES[-1][1](spark, docs, sf_dir))
