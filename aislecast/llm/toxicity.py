"""Lexicon-based toxicity scoring that handles misspellings and distinguishes abuse from quotation.

The lexicon is learnt from labelled documents. Each word of a text is fuzzy-matched against it with a Levenshtein
automaton. A match adds its term's weight to the evidence for its context: plain, addressed to the reader, reported or
quoted. A logistic regression with a weight per context converts these sums into a probability. Scoring requires no
shuffle.
"""

import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_64_intdigest

from aislecast.llm.fuzzy_trie import FuzzyTrie
from aislecast.llm.learning import sample_distinct_texts, fit_logistic, logistic
from aislecast.llm.rows import text_bytes, unwrap_rows, wrap_rows
from aislecast.llm.speech_context import CONTEXTS, LETTERS, classify_context
from aislecast.llm.staging import Keep, scratch
from aislecast.session import ship_package

# Maximum weight of a misspelling, as a fraction of the exact term's weight.
_MISSPELLING_WEIGHT = 0.8
# Thresholds for adding a word to the lexicon: the fraction of its documents that are toxic, and its log-likelihood
# ratio against the base rate.
_LEAST_PRECISION, _LEAST_SURPRISE = 0.8, 6.0
# Near-duplicates share an LSH band (two MinHashes of word trigrams) and have at least this word Jaccard similarity.
_BANDS, _LEAST_OVERLAP = 32, 0.5
_HASH_MULTIPLIERS = np.array(
    [xxh3_64_intdigest(bytes([n])) | 1 for n in range(2 * _BANDS)], np.uint64
)
# Under the prior, one insult makes a short text toxic unless it is reported or quoted. See ``_feature_columns``.
_PRIOR_WEIGHTS = (-4.0, 3.0, 2.0, 2.0, 2.0, 1.5)


@dataclass(frozen=True)
class Lexicon:
    """Exact-match and fuzzy-match weights for each term, plus an allowlist of harmless words that resemble a term."""

    terms: Mapping[str, tuple[float, float]]
    harmless: frozenset[str] = frozenset()
    max_edits: int = 1

    @cached_property
    def trie(self) -> FuzzyTrie:
        return FuzzyTrie(self.terms, self.max_edits)

    def assess(self, text: str) -> dict:
        """Return a text's ``evidence`` per context, its ``n_tokens``, and the distinct ``terms`` it matches."""
        tokens = text.lower().split()
        matches = [
            (pos, *match)
            for pos, match in enumerate(map(self._look_up, tokens))
            if match
        ]
        evidence = dict.fromkeys(CONTEXTS, 0.0)
        for pos, weight, _ in matches:
            evidence[classify_context(tokens, pos)] += weight
        return {
            "evidence": evidence,
            "n_tokens": len(tokens),
            "terms": sorted({term for _, _, term in matches}),
        }

    @cached_property
    def _look_up(self) -> Callable[[str], tuple[float, str] | None]:
        @lru_cache(maxsize=2**17)
        def find_max_weight_match(token: str) -> tuple[float, str] | None:
            matches = [
                self.trie.nearest(word)
                for word in LETTERS.findall(token)
                if word not in self.harmless
            ]
            if not any(matches):
                return None
            return max(
                (self.terms[term][edits > 0], term)
                for edits, term in filter(None, matches)
            )

        return find_max_weight_match

    def __reduce__(self):
        """Exclude cached properties when the lexicon is pickled for the executors."""
        return Lexicon, (self.terms, self.harmless, self.max_edits)


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    weights: tuple[float, ...] = _PRIOR_WEIGHTS


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    seed_terms: Sequence[str] = (),
    max_labels: int = 50_000,
    max_edits: int = 1,
    max_bytes: int = 2**20,
) -> ToxicityModel:
    """Fit a model of ``labels.toxic`` on at most ``max_labels`` distinct texts; see ``sample_distinct_texts``.

    Duplicates add no evidence: each text is counted once, as is each word in a group of near-duplicates.
    The lexicon contains ``seed_terms`` and every word with sufficient evidence. It is never truncated: ``ValueError``
    is raised if its terms or its harmless words exceed ``max_bytes``. A lexicon overfits its training texts, so the
    context weights are fitted on a 25% holdout set, using a lexicon learnt from the rest.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("words array<string>, bands array<long>")
    def compute_sketches(texts: pa.Array) -> pa.Array:
        result_type = pa.struct(
            {"words": pa.list_(pa.string()), "bands": pa.list_(pa.int64())}
        )
        return pa.array(
            [_compute_lsh_sketch(_decode(text)) for text in texts], result_type
        )

    with scratch(docs.sparkSession) as keep:
        sampled = sample_distinct_texts(docs, labels, "toxic", max_labels).withColumn(
            "sketch", compute_sketches(text_bytes())
        )
        texts = keep(sampled.select("digest", "label", "text", "sketch.*"))
        deduped = _discount_near_copies(texts, keep)
        is_holdout = F.pmod("digest", F.lit(4)) == 0
        fit_lexicon = partial(
            _learn_lexicon,
            seed_terms=seed_terms,
            max_edits=max_edits,
            max_bytes=max_bytes,
            keep=keep,
        )
        train_lexicon = fit_lexicon(deduped.where(~is_holdout))
        holdout_texts = deduped.where(is_holdout & ~F.col("is_copy")).select(
            "label", "text"
        )
        holdout = keep(
            _match_lexicon(holdout_texts, train_lexicon).select(
                "row.label", "evidence", "n_tokens"
            )
        )
        weights = fit_logistic(
            holdout, _feature_columns(), F.col("label"), _PRIOR_WEIGHTS, pull=1.0
        )
        return ToxicityModel(fit_lexicon(deduped), weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1, the ``evidence`` per context and the matched lexicon ``terms``.

    Each row is scored independently on its full text, so duplicate rows and null ids are supported. Null or empty
    text scores the same as text with no matches. Empty input returns no rows. Input columns with the same name as
    an output column are overwritten.
    """
    ship_package(docs.sparkSession)
    scored = _match_lexicon(docs, model.lexicon).withColumn(
        "score", logistic(model.weights, _feature_columns())
    )
    return unwrap_rows(scored, "score", "evidence", "terms")


def _decode(text: pa.BinaryScalar) -> str:
    return text.as_py().decode(errors="replace")


def _feature_columns() -> list[Column]:
    """Return the log-scaled model features.

    These are direct (plain plus addressed) evidence, in total and per 100 tokens, followed by addressed, reported
    and quoted evidence.
    """
    direct = F.col("evidence.plain") + F.col("evidence.addressed")
    features = (
        direct,
        100 * direct / (F.col("n_tokens") + 10),
        *(F.col(f"evidence.{context}") for context in CONTEXTS[1:]),
    )
    return list(map(F.log1p, features))


def _match_lexicon(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(lexicon)
    evidence_type = pa.struct(dict.fromkeys(CONTEXTS, pa.float64()))
    result_type = pa.struct(
        {
            "evidence": evidence_type,
            "n_tokens": pa.int64(),
            "terms": pa.list_(pa.string()),
        }
    )

    @F.arrow_udf(from_arrow_type(result_type))
    def match_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [broadcast_lexicon.value.assess(_decode(text)) for text in texts],
            result_type,
        )

    return wrap_rows(docs, found=match_texts(text_bytes())).select("row", "found.*")


def _compute_lsh_sketch(text: str) -> dict:
    """Return a text's distinct ``words`` and its MinHash LSH ``bands`` for near-duplicate detection."""
    words = LETTERS.findall(text.lower())
    if len(words) < 3:
        return {"words": list(set(words)), "bands": []}
    hashes = np.fromiter(
        map(xxh3_64_intdigest, map(str.encode, words)), np.uint64, len(words)
    )
    trigrams = (
        hashes[:-2] * _HASH_MULTIPLIERS[0]
        ^ hashes[1:-1] * _HASH_MULTIPLIERS[1]
        ^ hashes[2:]
    )
    minhashes = np.min(
        [
            np.outer(_HASH_MULTIPLIERS, trigrams[i : i + 4096]).min(1)
            for i in range(0, len(trigrams), 4096)
        ],
        0,
    )
    return {
        "words": list(set(words)),
        "bands": (minhashes[:_BANDS] * _HASH_MULTIPLIERS[2] ^ minhashes[_BANDS:])
        .view(np.int64)
        .tolist(),
    }


def _discount_near_copies(texts: DataFrame, keep: Keep) -> DataFrame:
    """Flag near-duplicates of an earlier same-label text as ``is_copy``, keeping only ``words`` new to their group."""
    bands = texts.select("digest", "label", F.explode("bands").alias("band"))
    buckets = bands.groupBy("label", "band").agg(
        F.min("digest").alias("first"), F.count("*").alias("size")
    )
    candidates = bands.join(keep(buckets.where("size > 1")), ["label", "band"]).where(
        "first < digest"
    )
    best_matches = keep(
        candidates.groupBy("digest").agg(
            F.mode("first", deterministic=True).alias("first")
        )
    )
    known_words = texts.selectExpr("digest AS first", "words AS known").join(
        F.broadcast(best_matches), "first", "left_semi"
    )
    pairs = (
        texts.select("digest", "label", "words")
        .join(F.broadcast(best_matches), "digest")
        .join(known_words, "first")
    )
    is_similar = F.size(F.array_intersect("words", "known")) >= _LEAST_OVERLAP * F.size(
        F.array_union("words", "known")
    )
    duplicates = keep(
        pairs.where(is_similar)
        .withColumn("words", F.array_except("words", "known"))
        .drop("known")
    )
    new_words = duplicates.withColumn("word", F.explode("words")).groupBy(
        "first", "label", "word"
    )
    new_words_by_text = new_words.agg(F.min("digest").alias("digest")).groupBy(
        "digest", "label"
    )
    deltas = keep(
        new_words_by_text.agg(F.collect_list("word").alias("words"))
    ).withColumn("is_copy", F.lit(True))
    originals = texts.drop("bands").join(
        F.broadcast(duplicates.select("digest")), "digest", "left_anti"
    )
    return originals.withColumn("is_copy", F.lit(False)).unionByName(
        deltas, allowMissingColumns=True
    )


def _learn_lexicon(
    sample: DataFrame,
    seed_terms: Sequence[str],
    max_edits: int,
    max_bytes: int,
    keep: Keep,
) -> Lexicon:
    """Select toxic terms, then fuzzy-match words from clean documents against them to find false positives.

    These words form the ``harmless`` allowlist. The more false positives a term has, the more likely an unseen
    word close to it is also harmless, so its misspelling weight is reduced.
    """
    words = sample.select("label", F.explode("words").alias("word"))
    count_exprs = F.count_if("label").alias("toxic"), F.count_if(~F.col("label")).alias(
        "clean"
    )
    counts = keep(words.groupBy("word").agg(*count_exprs))
    num_toxic, num_clean = sample.where("NOT is_copy").agg(*count_exprs).first()
    term_rows = _collect_words(
        keep(
            counts.where(_is_toxic_term((num_toxic + 1) / (num_toxic + num_clean + 2)))
        ),
        max_bytes,
    )
    support = {row.word: (row.toxic, row.clean) for row in term_rows} | {
        term.lower(): (100, 0) for term in seed_terms
    }
    unweighted_lexicon = sample.sparkSession.sparkContext.broadcast(
        Lexicon(dict.fromkeys(support, (1, 1)), max_edits=max_edits)
    )

    @F.arrow_udf("string")
    def find_nearest_term(words: pa.Array) -> pa.Array:
        return pa.array(
            [
                match and match[1]
                for match in map(
                    unweighted_lexicon.value.trie.nearest, words.to_pylist()
                )
            ],
            pa.string(),
        )

    clean_words = counts.where(
        F.col("toxic") < _LEAST_PRECISION * (F.col("toxic") + F.col("clean"))
    )
    false_positives = keep(
        clean_words.withColumn("term", find_nearest_term("word"))
    ).where("term != word")
    harmless_rows = _collect_words(false_positives, max_bytes)
    false_positive_counts = Counter(row.term for row in harmless_rows)
    terms = {}
    for term, (num_toxic, num_clean) in support.items():
        weight = num_toxic / (num_toxic + num_clean + 2)
        terms[term] = weight, weight * _MISSPELLING_WEIGHT * num_toxic / (
            num_toxic + 10 * false_positive_counts.get(term, 0)
        )
    return Lexicon(terms, frozenset(row.word for row in harmless_rows), max_edits)


def _is_toxic_term(toxic_rate: float) -> Column:
    """Return a predicate for words that occur in toxic documents significantly more often than the base rate."""
    num_toxic = F.col("toxic")
    num_clean = F.col("clean")
    precision = num_toxic / (num_toxic + num_clean)
    clean_log_ratio = F.when(
        num_clean > 0, num_clean * (F.log1p(-precision) - math.log1p(-toxic_rate))
    ).otherwise(0)
    log_likelihood_ratio = num_toxic * F.log(precision / toxic_rate) + clean_log_ratio
    return (precision >= max(_LEAST_PRECISION, toxic_rate)) & (
        log_likelihood_ratio >= _LEAST_SURPRISE
    )


def _collect_words(words: DataFrame, max_bytes: int) -> list[Row]:
    """Collect a materialized table to the driver, raising ``ValueError`` if its words are too large to broadcast."""
    if (size := words.agg(F.sum(F.octet_length("word"))).first()[0] or 0) > max_bytes:
        raise ValueError(
            f"a word list of {size} bytes is too large to broadcast; lower max_labels or raise max_bytes"
        )
    return words.collect()
