import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from aislecast.llm import ngram_counts
from aislecast.llm.language_model import (
    fit_mixture_weights,
    maximise_mixture_likelihood,
    score_documents,
)
from aislecast.llm.ngram_counts import Totals, count_ngrams
from aislecast.llm.staging import stage
from aislecast.session import lent_settings
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    replace_random_words,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
    split_into_words,
)

START, END = "\t", "\n"
IS_TRAINING = "doc_id % 5 != 1"


def extract_ngrams(text: str | None) -> list[list[tuple]]:
    tokens = [START, START, *split_into_words(text, lower=True), END]
    return [
        [tuple(tokens[end - length : end]) for length in (1, 2, 3)]
        for end in range(3, len(tokens) + 1)
    ]


def brute_force(rows: list[tuple], weights: np.ndarray) -> list[tuple]:
    train_mask = [
        doc_id is not None and (doc_id < 0 or doc_id % 5 != 1) for doc_id, _ in rows
    ]
    train_texts = [
        text
        for (_, text), is_training in zip(rows, train_mask, strict=True)
        if is_training
    ]
    train_ngrams = [
        ngram
        for text in train_texts
        for ngrams in extract_ngrams(text)
        for ngram in ngrams
    ]
    counts = Counter(train_ngrams)
    context_counts = Counter(ngram[:-1] for ngram in train_ngrams)
    train_tokens = context_counts[()]
    vocab_size = sum(len(ngram) == 1 for ngram in counts)
    results = []
    for (doc_id, text), is_training in zip(rows, train_mask, strict=True):
        num_known = base_score = score = 0
        for ngrams in extract_ngrams(text):
            usable = [ngram for ngram in ngrams if context_counts[ngram[:-1]]]
            mixture = weights[
                len(usable),
                context_counts[usable[-1][:-1]].bit_length() - 1,
                : len(usable) + 1,
            ]
            score += math.log10(
                mixture
                @ [
                    1 / (vocab_size + 1),
                    *(counts[n] / context_counts[n[:-1]] for n in usable),
                ]
            )
            base_score += math.log10(
                (counts[ngrams[0]] + 0.5) / (train_tokens + 0.5 * (vocab_size + 1))
            )
            num_known += counts[ngrams[0]] > 0
        results.append(
            (
                doc_id,
                is_training,
                len(extract_ngrams(text)),
                num_known,
                train_tokens,
                base_score,
                score,
            )
        )
    return sort_rows(results)


def fit_weights(docs_df, is_training, order: int) -> np.ndarray:
    return fit_mixture_weights(
        count_ngrams(
            docs_df, is_training, order, stage, shard_ngrams=10**9, waves=1, fan_in=1024
        )
    )


@pytest.mark.parametrize(
    ("fan_in", "waves"), [(1024, 3), (2, 2)], ids=["one level", "three levels"]
)
def test_matches_brute_force_on_edge_cases(spark, fan_in, waves):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *(
            (n, replace_random_words(generate_text(n % 12, 80), n, 20))
            for n in range(60)
        ),
    ]
    docs_df = documents(spark, rows, "is_training", "block", "score")
    weights = fit_weights(docs_df, F.expr(IS_TRAINING), 3)
    scores_df = score_documents(
        docs_df.repartition(5),
        F.expr(IS_TRAINING),
        shard_ngrams=10_000,
        waves=waves,
        fan_in=fan_in,
    )
    actual = collect_sorted_tuples(
        scores_df,
        "doc_id",
        "is_training",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )
    assert actual == [pytest.approx(row) for row in brute_force(rows, weights)]
    assert weights.sum(axis=2) == pytest.approx(1)


def test_held_out_text_scores_above_unigram_baseline_and_reversed_text(spark):
    texts = [
        " ".join(generate_text((n * 7 + step * step) % 40, 6) for step in range(10))
        for n in range(100)
    ]
    rows = [*enumerate(texts), (101, " ".join(reversed(texts[1].split())))]
    scores = {
        row.doc_id: row
        for row in score_documents(
            documents(spark, rows), F.expr(IS_TRAINING)
        ).collect()
    }
    assert all(
        row.score > row.base_score / 2
        for doc_id, row in scores.items()
        if doc_id != 101
    )
    assert scores[101].perplexity > 10 * scores[1].perplexity


def test_weight_fitting_excludes_counts_from_same_document(spark):
    docs_df = documents(
        spark,
        [(n, generate_text(n, 200) + f" own{n} phrase{n}" * 20) for n in range(40)],
    )
    assert fit_weights(docs_df, F.lit(True), 2)[2, 4, 2] < 0.15


def test_weights_are_near_optimal_for_exact_leave_one_out_estimates(spark):
    texts = [replace_random_words(generate_text(n % 12, 80), n, 30) for n in range(60)]
    ngrams_by_doc = [
        Counter(ngram for ngrams in extract_ngrams(text) for ngram in ngrams)
        for text in texts
    ]
    contexts_by_doc = [
        Counter(ngram[:-1] for ngram in doc_ngrams.elements())
        for doc_ngrams in ngrams_by_doc
    ]
    all_ngrams = sum(ngrams_by_doc, Counter())
    all_contexts = sum(contexts_by_doc, Counter())
    held_out = defaultdict(list)
    uniform_prob = 1 / (sum(len(ngram) == 1 for ngram in all_ngrams) + 1)
    for text, doc_ngrams, doc_contexts in zip(
        texts, ngrams_by_doc, contexts_by_doc, strict=True
    ):
        counts, context_counts = all_ngrams - doc_ngrams, all_contexts - doc_contexts
        for ngrams in extract_ngrams(text):
            usable = [ngram for ngram in ngrams if context_counts[ngram[:-1]]]
            bucket = len(usable), context_counts[usable[-1][:-1]].bit_length() - 1
            held_out[bucket].append(
                [
                    uniform_prob,
                    *(counts[ngram] / context_counts[ngram[:-1]] for ngram in usable),
                ]
            )

    weights = fit_weights(documents(spark, list(enumerate(texts))), F.lit(True), 3)
    excess_loss = 0
    for (max_order, log2_count), token_probs in held_out.items():
        estimates = np.array(token_probs)
        optimal = np.full(max_order + 1, 1 / (max_order + 1))
        for _ in range(300):
            optimal = (estimates * optimal / (estimates @ optimal)[:, None]).mean(
                axis=0
            )
        excess_loss += np.log(
            estimates
            @ optimal
            / (estimates @ weights[max_order, log2_count, : max_order + 1])
        ).sum()
    assert 0 <= excess_loss / all_contexts[()] < 0.01


def test_max_requests_per_aggregator_does_not_grow_with_block_count(spark, monkeypatch):
    group_sizes = []
    original_serve = ngram_counts._serve

    def measure_and_serve(requests_df, parent_df, stage_fn):
        staged_df = stage(requests_df)
        group_sizes.append(
            staged_df.groupBy("adder").count().agg(F.max("count")).first()[0]
        )
        return original_serve(staged_df, parent_df, stage_fn)

    def measure_max_group_size(num_blocks: int, fan_in: int) -> int:
        group_sizes.clear()
        docs_df = documents(spark, [(n, f"the word{n}") for n in range(num_blocks)])
        with lent_settings(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}
        ):
            counts = count_ngrams(
                docs_df, F.lit(True), 2, stage, shard_ngrams=100, waves=1, fan_in=fan_in
            )
        assert counts.totals == Totals(
            documents=num_blocks, tokens=3 * num_blocks, vocabulary=num_blocks + 2
        )
        return max(group_sizes)

    monkeypatch.setattr(ngram_counts, "_serve", measure_and_serve)
    assert measure_max_group_size(100, fan_in=100) == 100
    assert (
        max(
            measure_max_group_size(100, fan_in=20),
            measure_max_group_size(1000, fan_in=20),
        )
        < 2 * 20
    )


def test_expectation_maximisation_recovers_known_weights():
    components = np.array([[0.7, 0.1], [0.2, 0.2], [0.1, 0.7]])
    true_weights = np.array([[0.25, 0.75], [0.9, 0.1]])
    event_counts = 1e6 * (true_weights @ components.T).ravel()
    actual = maximise_mixture_likelihood(
        np.repeat([0, 1], 3), np.tile(components, (2, 1)), event_counts, np.ones((2, 2))
    )
    assert actual == pytest.approx(true_weights, abs=1e-3)


def test_empty_table_and_no_training_rows(spark):
    assert score_documents(documents(spark, []), F.lit(True), waves=1).collect() == []
    untrained_df = score_documents(documents(spark, [(1, "a b")]), F.lit(False))
    assert collect_sorted_tuples(
        untrained_df, "n_tokens", "n_known", "base_score", "score"
    ) == [(3, 0, 0.0, 0.0)]
