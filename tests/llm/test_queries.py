"""Test the queries and the pipeline on the input tables with duplicate and edge-case rows added."""

import math
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from aislecast.llm import queries
from aislecast.llm.staging import stage
from tests.llm import test_packing, test_quality, test_suffix_dedup
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    replace_random_words,
    sort_rows,
    collect_sorted_tuples,
    with_conflicting_columns,
    split_into_words,
)
from tests.support import assert_same_rows, connect


@pytest.fixture(scope="module")
def salted_dir(medium_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("salted")
    tables = {
        name: pq.read_table(f"{medium_dir}/{name}.parquet") for name in queries.SCHEMAS
    }
    edge_cases = [*EDGE_CASE_DOCUMENTS, (9020, "first part <|endoftext|> second part")]
    extra_rows = {
        "documents": [{"doc_id": doc_id, "text": text} for doc_id, text in edge_cases],
        "labels": [{"doc_id": 9001}, {"quality": 1, "toxic": 1}],
        "pages": [
            {"page_id": 9001},
            {"page_id": 9002, "html": ""},
            {"html": tables["pages"]["html"][0].as_py()},
        ],
    }
    for name, table in tables.items():
        parts = [
            table,
            table.slice(0, 5),
            pa.Table.from_pylist(extra_rows[name], table.schema),
        ]
        pq.write_table(pa.concat_tables(parts), output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            queries.archived_pages, queries.ARCHIVED_PAGES_SQL, id="archived_pages"
        ),
        pytest.param(
            queries.exact_duplicates,
            queries.EXACT_DUPLICATES_SQL,
            id="exact_duplicates",
        ),
        pytest.param(
            queries.near_duplicates, queries.NEAR_DUPLICATES_SQL, id="near_duplicates"
        ),
    ],
)
def test_query_matches_reference_sql(spark, salted_dir, query, sql):
    assert_same_rows(
        query(spark, salted_dir).toArrow(),
        connect(salted_dir).sql(sql).to_arrow_table(),
    )


@pytest.fixture(scope="module")
def docs(salted_dir) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{salted_dir}/documents.parquet")
            .select([0, 1])
            .to_pydict()
            .values(),
            strict=True,
        )
    )


@pytest.fixture
def result(spark, salted_dir):
    """Yield a function that collects a query's sorted rows; assert on teardown that the Spark config is unchanged."""
    original_conf = spark.conf.getAll
    yield lambda query, *columns: collect_sorted_tuples(
        query(spark, salted_dir), *columns
    )
    assert spark.conf.getAll == original_conf


def is_held_out(doc_id: int | None, folds: int) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % folds == 1


def test_url_verdicts_use_longest_matching_rule_with_model_fallback(result, salted_dir):
    def match_url_rule(url: str | None) -> tuple:
        host, path = re.match(
            "([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
        ).groups()
        host = host.encode().lower().decode()
        rules = [
            (rule, verdict, *rule.split("/", 1)) for verdict, rule in queries.URL_RULES
        ]
        matches = [
            rule[:2]
            for rule in rules
            if f".{host}".endswith(f".{rule[2]}") and path.startswith(f"/{rule[3]}")
        ]
        return (
            host,
            path,
            *max(matches, key=lambda match: len(match[0]), default=(None, None)),
        )

    actual = result(
        queries.url_verdicts,
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "block_chance",
    )
    pages = pq.read_table(f"{salted_dir}/pages.parquet").to_pylist()
    expected = sort_rows(
        (page["page_id"], *match_url_rule(page["url"])) for page in pages
    )
    assert (
        sort_rows(
            (*fields, rule, rule and verdict) for *fields, rule, verdict, _ in actual
        )
        == expected
    )
    assert all(
        verdict == ("block" if block_prob > 0.5 else "allow")
        for *_, rule, verdict, block_prob in actual
        if not rule
    )


def test_repeated_passages_match_reference(result, docs):
    expected = []
    for doc_id, spans, retained_bytes in test_suffix_dedup.brute_force(
        docs, window=200
    ):
        n_removed = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                n_removed + len(retained_bytes),
                n_removed,
                len(spans),
                sha256(retained_bytes).hexdigest(),
            )
        )
    assert result(queries.repeated_passages) == sort_rows(expected)


def test_source_mix_matches_reference(result, salted_dir):
    input_docs = pq.read_table(f"{salted_dir}/documents.parquet").to_pylist()
    sizes = [
        (doc["doc_id"], len(split_into_words(doc["text"])), doc["source"])
        for doc in input_docs
    ]
    totals = Counter()
    for _, size, source in sizes:
        totals[source] += size
    sorted_sources = sorted(totals, key=lambda source: (source is None, source))
    weights, targets = {
        source: rank % 3 + 1 for rank, source in enumerate(sorted_sources)
    }, {}
    while weights:
        budget_per_weight = (totals.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_targets = {
            source: 3 * totals[source]
            for source in weights
            if weights[source] * budget_per_weight > 3 * totals[source]
        }
        targets |= capped_targets or {
            source: weight * budget_per_weight for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }

    actual = result(
        queries.source_mix, "doc_id", "size", "source_size", "target", "taken"
    )
    expected = sort_rows(
        (doc_id, size, totals[source], targets[source])
        for doc_id, size, source in sizes
    )
    assert [row[:4] for row in actual] == [pytest.approx(row) for row in expected]
    assert all(
        sampled_size in (0, size, 2 * size, 3 * size)
        for _, size, *_, sampled_size in actual
    )
    for source, target in targets.items():
        _, doc_sizes, _, _, sampled_sizes = zip(
            *(row for row in actual if row[2] == totals[source]), strict=True
        )
        assert abs(sum(sampled_sizes) - target) <= max(doc_sizes) / 2 + 0.01


def test_language_model_matches_reference_counts_and_beats_unigram_baseline_on_held_out_documents(
    result, docs
):
    tokenized_docs = [
        (doc_id, is_held_out(doc_id, 5), [*split_into_words(text, lower=True), "\n"])
        for doc_id, text in docs
    ]
    counts = Counter(
        token
        for _, held_out, tokens in tokenized_docs
        if not held_out
        for token in tokens
    )
    total, expected = counts.total(), []
    for doc_id, held_out, tokens in tokenized_docs:
        baseline = sum(
            math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for token in tokens
        )
        expected.append(
            (
                doc_id,
                held_out,
                len(tokens),
                sum(token in counts for token in tokens),
                total,
                baseline,
            )
        )
    actual = result(queries.language_model_scores)
    assert [row[:-1] for row in actual] == [
        pytest.approx(row) for row in sort_rows(expected)
    ]
    assert (
        sum(score - baseline for _, held_out, *_, baseline, score in actual if held_out)
        > 0
    )


def test_quality_verdicts_match_reference_counts_and_reject_base_rule_failures(
    result, docs
):
    counts = [(doc_id, *test_quality.brute_force(text)) for doc_id, text in docs]
    actual = result(
        queries.quality_verdicts, "doc_id", *test_quality.BASE, "base_failed", "kept"
    )
    assert [row[:-1] for row in actual] == sort_rows(
        (*row, row[1] < 10 or 100 * row[5] > 20 * row[1]) for row in counts
    )
    assert {row[-2:] for row in actual} == {
        (True, False),
        (False, False),
        (False, True),
    }


def test_toxicity_on_held_out_documents(result, docs, salted_dir):
    actual = result(queries.toxicity_scores)
    assert [row[:2] for row in actual] == sort_rows(
        (doc_id, is_held_out(doc_id, 3)) for doc_id, _ in docs
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for *_, score, predicted in actual
    )
    labels = {
        row["doc_id"]: row["toxic"]
        for row in pq.read_table(f"{salted_dir}/labels.parquet").to_pylist()
    }
    confusion_matrix = Counter(
        (labels.get(doc_id), predicted)
        for doc_id, held_out, _, predicted in actual
        if held_out
    )
    assert confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]
    assert confusion_matrix[1, 1] >= confusion_matrix[1, 0]


def test_packed_pieces_match_tokenizer_ids_and_are_contiguous(result, docs):
    tokenizer = Tokenizer.from_file(str(test_packing.tokenizer_file()))
    expected = []
    for doc_id, text in docs:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        starts = [0, *range(len(token_ids) % 2048 or 2048, len(token_ids), 2048)]
        pieces = enumerate(np.split(token_ids, starts[1:]))
        expected += [
            (doc_id, n, starts[n], len(piece), zlib.crc32(piece.tobytes()))
            for n, piece in pieces
        ]
    actual = result(
        queries.packed_pieces,
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    )
    assert sort_rows(row[:5] for row in actual) == sort_rows(expected)
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted((*row[5:], row[3]) for row in actual):
        assert offset == sequence_lengths[sequence_id] <= 2048 - length
        sequence_lengths[sequence_id] += length


def test_each_stage_takes_effect(spark, salted_dir):
    input_df = queries.read_table(spark, salted_dir, "documents")
    high_quality_df = input_df.join(
        queries.read_table(spark, salted_dir, "labels").filter("quality = 1"),
        "doc_id",
        "left_semi",
    )
    original = high_quality_df.filter("n_chars > 5000").orderBy("doc_id").first()
    duplicate_rows = [
        (5000, original.text, None, None, None),
        (5001, replace_random_words(original.text, 0, 3), None, None, None),
    ]
    docs = input_df.union(spark.createDataFrame(duplicate_rows, input_df.schema))
    stage_outputs = {}
    for name, transform in corpus_pipeline.STAGES:
        docs = stage(
            transform(
                spark,
                with_conflicting_columns(docs, "kept", "size", "copies", "identity"),
                salted_dir,
            )
        )
        stage_outputs[name] = docs.collect()
    filtered_ids, exact_deduped_ids, near_deduped_ids, mixed_ids, packed_ids = (
        [row.doc_id for row in rows] for rows in stage_outputs.values()
    )
    assert all(
        list(rows[0].asDict()) == input_df.columns
        for rows in list(stage_outputs.values())[:-1]
    )
    assert {original.doc_id, 5000, 5001} <= set(filtered_ids) and not {
        9001,
        9002,
        9003,
    } & set(filtered_ids)
    assert (
        len(exact_deduped_ids)
        == len({row.text for row in stage_outputs["quality_rules"]})
        and original.doc_id not in exact_deduped_ids
    )
    assert (
        {5000, 5001} <= set(exact_deduped_ids)
        and 5001 not in near_deduped_ids
        and len(near_deduped_ids) > 0.8 * len(exact_deduped_ids)
    )
    assert set(mixed_ids) < set(near_deduped_ids) and len(set(mixed_ids)) < len(
        mixed_ids
    )
    assert Counter(
        row.doc_id for row in stage_outputs["best_fit_packing"] if row.piece == 0
    ) == Counter(mixed_ids)
    assert len(packed_ids) > len(mixed_ids)


def test_pipeline_runs_on_empty_tables(spark, salted_dir, tmp_path):
    for name in queries.SCHEMAS:
        pq.write_table(
            pq.read_schema(f"{salted_dir}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
