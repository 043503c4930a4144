"""Queries that run each operator on a full table in a data directory and return compact, easily compared results."""

import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislecast.llm import warc
from aislecast.llm.exact_dedup import find_exact_duplicates
from aislecast.llm.jaccard_join import find_near_duplicates
from aislecast.llm.language_model import score_documents
from aislecast.llm.merkle import build_manifest
from aislecast.llm.mixing import mix_sources
from aislecast.llm.packing import split_into_pieces, pack_pieces
from aislecast.llm.periodic_runs import find_runs
from aislecast.llm.quality import fit_quality_model, score_quality
from aislecast.llm.rows import text_bytes, word_count
from aislecast.llm.secret_scan import PATTERNS, find_secrets
from aislecast.llm.staging import stage
from aislecast.llm.suffix_dedup import remove_repeats
from aislecast.llm.toxicity import fit_toxicity_model, score_toxicity
from aislecast.llm.url_filter import filter_urls, create_rule_table
from aislecast.operators.ranking import with_position
from aislecast.sources import files

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality long, toxic long",
    "pages": "page_id long, url string, html string",
}

URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)

_SQL_DIR = resources.files(__package__) / "sql"
ARCHIVED_PAGES_SQL = (_SQL_DIR / "archived_pages.sql").read_text("utf-8")
EXACT_DUPLICATES_SQL = (_SQL_DIR / "exact_duplicates.sql").read_text("utf-8")
NEAR_DUPLICATES_SQL = (_SQL_DIR / "near_duplicates.sql").read_text("utf-8")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to character models trained from those rules."""
    verdicts_df = filter_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"),
        create_rule_table(spark, URL_RULES),
    )
    return verdicts_df.drop("url")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by duplicated 200-byte substrings, with a digest of the rest."""
    n_bytes = F.length(text_bytes()).cast("long")
    return remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), window=200
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a corpus-sized mix weighted by ``build_cyclic_weights``."""
    sizes_df = stage(
        read_table(spark, data_dir, "documents").select(
            "doc_id", "source", word_count().alias("size")
        )
    )
    mixed_df = mix_sources(
        sizes_df,
        build_cyclic_weights(sizes_df),
        size=F.col("size"),
        budget=1.0,
        max_copies=3,
    )
    return mixed_df.selectExpr(
        "doc_id", "size", "source_size", "target", "copies * size AS taken", "copies"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on four fifths of the corpus."""
    scores_df = score_documents(
        read_table(spark, data_dir, "documents"), ~_is_held_out(5)
    )
    count_cols = ("n_tokens", "n_known", "train_tokens")
    return scores_df.selectExpr(
        "doc_id", "NOT is_training AS held_out", *count_cols, "base_score", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the rules and the model trained on ``labels.quality``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored_df = score_quality(
        docs, fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return scored_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "quality_score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability from a model trained on two thirds of ``labels.toxic``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~_is_held_out(3))
    )
    predicted = (F.col("score") >= 0.7).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", _is_held_out(3).alias("held_out"), "score", predicted
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files, read them back and summarize each page's record."""
    records = warc.read_archives(
        warc.write_archives(
            read_table(spark, data_dir, "pages"), files.create_scratch_dir(spark)
        )
    )
    page_id = F.col("fields")["page-id"].cast("long").alias("page_id")
    payload_bytes = F.length("payload").cast("long").alias("payload_bytes")
    records = records.select(
        "record_type", "record_id", "fields", page_id, payload_bytes, "payload_digest"
    )
    return warc.resolve_revisits(
        records, "page_id", "payload_bytes", "payload_digest"
    ).selectExpr(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        "if(record_type = 'revisit', original.page_id, NULL) AS refers_to",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group. The largest id in each group is the one to keep."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).drop(
        "identity"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's link count and connected component at Jaccard threshold 0.9 over three-word shingles."""
    components_df = find_near_duplicates(
        read_table(spark, data_dir, "documents"), width=3, threshold=0.9
    )
    return components_df.select("doc_id", "n_shingles", "component_id", "n_links")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence and offset assigned to each document piece; see ``pack_documents``."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def audit_summary(docs: DataFrame, delivered_docs: DataFrame) -> DataFrame:
    """Verify ``delivered_docs`` against the manifest of ``docs`` and include a digest of each Merkle proof."""
    sibling_hashes = F.expr(
        "array_join(flatten(transform(proof, step -> step.before || step.after)), '')"
    )
    audit_df = (
        build_manifest(docs, arity=3)
        .verify(delivered_docs)
        .withColumn("proof_sha256", F.sha2(sibling_hashes, 256))
    )
    return audit_df.select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per pattern, a digest of the matches, and all pattern and entropy spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    kinds = [pattern.kind for pattern in PATTERNS]
    return find_secrets(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *[F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds],
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def run_summary(docs: DataFrame) -> DataFrame:
    """Return each document's periodic run count, most repetitive run, and digests of its runs and collapsed text."""
    runs = F.col("runs")

    def pick_more_repetitive(best: Column, run: Column) -> Column:
        return F.when(
            run.length * best.period > best.length * run.period, run
        ).otherwise(best)

    run_lines = F.transform(
        runs,
        lambda run: F.concat(
            F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")
        ),
    )
    runs_df = find_runs(docs.select("doc_id", "text"), min_length=24, min_repeats=3)
    return runs_df.withColumn(
        "best", F.aggregate(runs, F.get(runs, 0), pick_more_repetitive)
    ).select(
        "doc_id",
        F.size(runs).cast("long").alias("n_runs"),
        "best.*",
        F.expr("1000 * best.length div best.period AS exponent_milli"),
        F.sha2(F.array_join(run_lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def build_cyclic_weights(docs: DataFrame) -> DataFrame:
    """Assign weights 1, 2, 3, 1, ... to the sources, sorted by code point with nulls last."""
    sources_df = with_position(
        docs.select("source").distinct(), [F.asc_nulls_last("source")]
    )
    return sources_df.select("source", (F.col("position") % 3 + 1).alias("weight"))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into sequences of 2,048 byte-level BPE tokens, using id 0 as the end-of-document token.

    Each piece's token ids are replaced by their CRC-32 checksum. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``.
    """
    tokenizer_file = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    pieces = split_into_pieces(docs, tokenizer_file, end_id=0, capacity=2048)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=2048
    )


def _is_held_out(n_folds: int) -> Column:
    """Flag rows in one of ``n_folds`` folds, assigned by the CRC-32 of ``doc_id``. Null ids are never held out."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(1)
