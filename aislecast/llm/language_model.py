"""Document scoring with an n-gram model smoothed by deleted interpolation (Jelinek-Mercer).

A token's probability interpolates the uniform distribution with the maximum-likelihood estimate of each order.
Mixture weights are bucketed by the longest context seen in training and by that context's count. They are
fitted by expectation-maximisation (EM) on leave-one-out counts: each training document is subtracted from the
counts and predicted from the rest. The model is not pruned, so it contains every n-gram in the corpus.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislecast.llm.ngram_counts import Block, CountedCorpus, Totals, count_ngrams
from aislecast.llm.staging import scratch, stage
from aislecast.session import ship_package

# Counts and probabilities are bucketed on a log2 scale. The last bucket represents a probability of 0.
_NUM_LOG2_BUCKETS = 64
_EM_STEPS, _EM_TOLERANCE = 500, 1e-5
_SCORES_SCHEMA = "doc_id long, is_training boolean, n_tokens long, n_known long, base_score double, score double"


def score_documents(
    docs: DataFrame,
    is_training: Column,
    *,
    order: int = 3,
    shard_ngrams: int = 1_500_000,
    waves: int = 3,
    fan_in: int = 1024,
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, then score all rows.

    Tokens are the words, with A-Z lower-cased, plus an end-of-sequence (EOS) token. Returns each row's ``doc_id``,
    ``is_training``, ``n_tokens``, ``n_known`` (tokens seen in training), ``score`` (the text's log10 probability),
    ``base_score`` (the same under a unigram model with add-half smoothing), ``train_tokens`` and ``perplexity``.
    All out-of-vocabulary words share one vocabulary entry. ``shard_ngrams``, ``waves`` and ``fan_in`` limit
    memory and disk usage; see ``count_ngrams``.

    Null or empty text contains only the EOS token, and long texts are not truncated. A null ``is_training`` is
    treated as false. Duplicate rows are each counted and scored, and null ids are allowed. Without training rows,
    every score is 0. Empty input returns no rows. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    with scratch(docs.sparkSession) as keep:
        corpus = count_ngrams(
            docs,
            is_training,
            order,
            keep,
            shard_ngrams=shard_ngrams,
            waves=waves,
            fan_in=fan_in,
        )
        totals = corpus.totals
        weights = fit_mixture_weights(corpus)
        scores = stage(
            corpus.map_blocks(
                lambda block, counts: _score_block(block, counts, totals, weights),
                _SCORES_SCHEMA,
            )
        )
    perplexity = F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))
    return scores.withColumns(
        {"train_tokens": F.lit(totals.tokens).cast("long"), "perplexity": perplexity}
    )


def fit_mixture_weights(corpus: CountedCorpus) -> np.ndarray:
    """Fit the mixture weights, indexed by (highest order with a seen context, log2 bucket of its count, order).

    Spark builds a histogram of held-out tokens by context bucket and log2-quantised estimates. Its size is bounded
    by the number of buckets rather than the corpus size, so one pass over the data serves all EM iterations.
    """
    totals = corpus.totals
    num_orders = corpus.order + 1
    histogram = corpus.map_blocks(
        lambda block, counts: _count_held_out_cells(block, counts, totals),
        "cell long, tokens long",
    )
    histogram = (
        stage(histogram.groupBy("cell").agg(F.sum("tokens").alias("tokens")))
        .toArrow()
        .sort_by("cell")
    )
    bucket, *prob_buckets = np.unravel_index(
        histogram["cell"].to_numpy(),
        (num_orders * _NUM_LOG2_BUCKETS, *[_NUM_LOG2_BUCKETS] * corpus.order),
    )
    uniform = np.full(len(bucket), 1 / (totals.vocabulary + 1))
    estimates = np.column_stack(
        [
            uniform,
            *(
                np.where(prob_bucket < _NUM_LOG2_BUCKETS - 1, 0.5**prob_bucket, 0)
                for prob_bucket in prob_buckets
            ),
        ]
    )
    # Give each usable order a pseudocount of 1 so that its weight never reaches 0.
    prior = np.tri(num_orders).repeat(_NUM_LOG2_BUCKETS, axis=0)
    return maximise_mixture_likelihood(
        bucket, estimates, histogram["tokens"].to_numpy(), prior
    ).reshape(num_orders, _NUM_LOG2_BUCKETS, num_orders)


def maximise_mixture_likelihood(
    bucket: np.ndarray,
    estimates: np.ndarray,
    token_counts: np.ndarray,
    prior: np.ndarray,
) -> np.ndarray:
    """Fit each bucket's mixture weights by EM, weighting the rows of component ``estimates`` by ``token_counts``."""
    weights = prior / prior.sum(axis=1, keepdims=True)
    for _ in range(_EM_STEPS):
        responsibilities = weights[bucket] * estimates
        responsibilities *= (token_counts / responsibilities.sum(axis=1))[:, None]
        expected_counts = prior + np.column_stack(
            [np.bincount(bucket, resp, len(prior)) for resp in responsibilities.T]
        )
        prev_weights = weights
        weights = expected_counts / expected_counts.sum(axis=1, keepdims=True)
        if np.abs(weights - prev_weights).max() < _EM_TOLERANCE:
            break
    return weights


def _iter_context_counts(
    block: Block, counts: np.ndarray, num_tokens: np.ndarray | int, num_docs: int
) -> Iterator[np.ndarray]:
    """Yield the context counts for each order. A token's context is the (n-1)-gram immediately preceding it."""
    yield np.broadcast_to(num_tokens, counts[0].shape)
    for lower_order_counts in counts[:-1]:
        yield block.previous(lower_order_counts, at_start=num_docs)


def _estimate_probabilities(
    block: Block, counts: np.ndarray, num_tokens: np.ndarray | int, num_docs: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's context bucket and its maximum-likelihood probability under each order."""
    highest_order, frequency, estimates = 0, 1, []
    for ngram_counts, context_counts in zip(
        counts, _iter_context_counts(block, counts, num_tokens, num_docs), strict=True
    ):
        is_seen = context_counts > 0
        highest_order = highest_order + is_seen
        frequency = np.where(is_seen, context_counts, frequency)
        estimates.append(ngram_counts / np.maximum(context_counts, 1))
    return highest_order * _NUM_LOG2_BUCKETS + np.frexp(frequency)[1] - 1, estimates


def _count_held_out_cells(block: Block, counts: np.ndarray, totals: Totals) -> pa.Table:
    counts -= block.own_counts()
    remaining_tokens = (totals.tokens - block.lengths)[block.token_docs]
    cells, estimates = _estimate_probabilities(
        block, counts, remaining_tokens, totals.documents - 1
    )
    for estimate in estimates:
        prob_bucket = np.clip(
            1 - np.frexp(estimate * np.sqrt(2))[1], 0, _NUM_LOG2_BUCKETS - 2
        )
        cells = cells * _NUM_LOG2_BUCKETS + np.where(
            estimate > 0, prob_bucket, _NUM_LOG2_BUCKETS - 1
        )
    cells, token_counts = np.unique(
        cells[block.is_training[block.token_docs]], return_counts=True
    )
    return pa.table({"cell": cells, "tokens": token_counts})


def _score_block(
    block: Block, counts: np.ndarray, totals: Totals, weights: np.ndarray
) -> pa.Table:
    bucket, estimates = _estimate_probabilities(
        block, counts, totals.tokens, totals.documents
    )
    components = [1 / (totals.vocabulary + 1), *estimates]
    mixture_probs = sum(
        weights[:, :, order].ravel()[bucket] * component
        for order, component in enumerate(components)
    )
    unigram_probs = (counts[0] + 0.5) / (totals.tokens + 0.5 * (totals.vocabulary + 1))
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "is_training": block.is_training,
            "n_tokens": block.lengths,
            "n_known": np.add.reduceat(counts[0] > 0, block.starts, dtype=np.int64),
            "base_score": np.add.reduceat(np.log10(unigram_probs), block.starts),
            "score": np.add.reduceat(np.log10(mixture_probs), block.starts),
        }
    )
