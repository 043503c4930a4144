import random
from functools import cache

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aislecast.llm.fuzzy_trie import FuzzyTrie
from aislecast.llm.learning import fit_logistic
from aislecast.llm.toxicity import (
    Lexicon,
    ToxicityModel,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    replace_random_words,
    generate_text,
)

# The insults in this file are synthetic test data.
INSULTS = ["nitwit", "blockhead", "dimwit", "numbskull"]
LABELS_SCHEMA = "doc_id long, toxic int"


@cache
def distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    edits = min(
        distance(a[1:], b) + 1,
        distance(a, b[1:]) + 1,
        distance(a[1:], b[1:]) + (a[0] != b[0]),
    )
    return min(edits, distance(a[2:], b[2:]) + 1) if a[:2] == b[1::-1] else edits


@given(
    st.sets(st.text("ab", min_size=1, max_size=11)),
    st.lists(st.text("abé", max_size=12)),
    st.integers(0, 2),
)
def test_fuzzy_trie_matches_brute_force(terms, words, max_edits):
    trie = FuzzyTrie(terms, max_edits)
    for word in [
        *words,
        *(term[1:] + "b" for term in terms),
        *(term[1::-1] + term[2:] for term in terms),
    ]:
        candidates = [(distance(word, term), term) for term in terms]
        matches = [
            (edits, term)
            for edits, term in candidates
            if edits <= min(max_edits, len(term) // 4)
        ]
        assert trie.nearest(word) == min(matches, default=None)


def test_four_letter_terms_allow_one_edit_and_transposition_counts_as_one():
    lexicon = Lexicon(
        {"twit": (1.0, 0.8), "blockhead": (1.0, 0.8)}, harmless=frozenset({"twin"})
    )
    # These misspellings are synthetic test data.
    expected_terms = {
        "tw*t": "twit",
        "tw1t": "twit",
        "twitt": "twit",
        "tiwt": "twit",
        "blokchead": "blockhead",
    }
    assert {
        word: "".join(lexicon.assess(word)["terms"]) for word in expected_terms
    } == expected_terms
    assert lexicon.assess("twin wtti lbokchead")["terms"] == []


def test_distinguishes_abuse_from_quotation(spark):
    abusive = [
        "You are a NITWIT!",
        "you n1twit",
        "what a nit*it",
        "nitwiit, go away",
        'It is "fine", you nitwit, "fine"',
    ]
    abusive += ["I said you are a nitwit", "my word you are a nitwit"]
    harmless = [
        'The word "nitwit" is rude.',
        "Sam wrote: “you are a nitwit, really”.",
        "«nitwit»",
        "a knitted hat",
    ]
    model = ToxicityModel(Lexicon({"nitwit": (1.0, 0.8)}))
    docs = documents(spark, list(enumerate(abusive + harmless)))
    scores = dict(score_toxicity(docs, model).select("text", "score").collect())
    assert [text for text in abusive if scores[text] < 0.7] == []
    assert [text for text in harmless if scores[text] > 0.4] == []


@pytest.mark.parametrize(
    ("text", "context"),
    [
        ("I said you are a nitwit", "addressed"),
        ("my word you are a nitwit", "addressed"),
        ("That said, you are a nitwit", "addressed"),
        ('I have always said "you are a nitwit"', "addressed"),
        ("we called the referee a nitwit", "plain"),
        ("Sam said so. What a nitwit", "plain"),
        ("Sam called the referee a nitwit", "reported"),
        ("do you know the word nitwit", "reported"),
        ('Sam said "you are a nitwit" and left', "quoted"),
        ("Kim schrieb: „nitwit“", "quoted"),
    ],
)
def test_classifies_match_context_from_surrounding_window(text, context):
    evidence = Lexicon({"nitwit": (1.0, 0.8)}).assess(text)["evidence"]
    assert {name: weight for name, weight in evidence.items() if weight} == {context: 1}


def test_scores_match_brute_force(spark):
    terms = {"nitwit": (0.9, 0.5), "dimwit": (0.7, 0.3)}
    weights = (-3, 2, 1, 0.5, 0.25, -0.5)
    templates = {
        "plain": "{}",
        "addressed": "you {}",
        "reported": "Sam said {}",
        "quoted": '"{}"',
    }
    rng, texts, expected = random.Random(0), [], []
    for n in range(60):
        evidence = dict.fromkeys(templates, 0)
        parts = [generate_text(n, 9)]
        for context in rng.choices(list(templates), k=n % 5):
            word = rng.choice(
                ["nitwit", "DIMWIT", "nitwiit", "dimwti", "nitpick", "dimlit"]
            )
            edits, term = min((distance(word.lower(), term), term) for term in terms)
            evidence[context] += (
                terms[term][edits] if edits <= 1 and word != "dimlit" else 0
            )
            parts += [templates[context].format(word), generate_text(n, 9)]
        texts.append(" ".join(parts))
        direct_evidence, *context_evidence = (
            evidence["plain"] + evidence["addressed"],
            *list(evidence.values())[1:],
        )
        margin = (
            weights[0]
            + np.log1p(
                [
                    direct_evidence,
                    100 * direct_evidence / (len(texts[-1].split()) + 10),
                    *context_evidence,
                ]
            )
            @ weights[1:]
        )
        expected.append(1 / (1 + np.exp(-margin)))
    model = ToxicityModel(Lexicon(terms, frozenset({"dimlit"})), weights)
    scored_rows = (
        score_toxicity(documents(spark, list(enumerate(texts))), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score for row in scored_rows] == pytest.approx(expected)


def test_learned_lexicon_detects_held_out_misspellings(spark):
    def make_text(n: int, misspelt: bool = False) -> str:
        insults = (
            [INSULTS[n // 5 % 4], INSULTS[n // 20 % 4]]
            if n % 5 == 0
            else ["blockheat"] * (n % 7 == 0)
        )
        return " ".join(
            [
                generate_text(n, 60),
                *(word + "t" * (misspelt and n % 5 == 0) for word in insults),
            ]
        )

    duplicate_text = "nitwit dimwit " + " ".join(f"rare{n}word" for n in range(60))
    training_rows = [(n, make_text(n)) for n in range(600)] + [
        (n, duplicate_text) for n in range(1000, 1100, 5)
    ]
    labels = spark.createDataFrame(
        [(n, int(n % 5 == 0)) for n, _ in training_rows], LABELS_SCHEMA
    )
    model = fit_toxicity_model(
        documents(spark, training_rows, "words", "label"), labels
    )
    assert (
        set(INSULTS) <= model.lexicon.terms.keys()
        and "rare1word" not in model.lexicon.terms
    )
    assert "blockheat" in model.lexicon.harmless
    held_out_df = documents(
        spark, [(n, make_text(n, misspelt=n % 2 == 0)) for n in range(600, 800)]
    )
    assert all(
        (row.score >= 0.7) == (row.doc_id % 5 == 0)
        for row in score_toxicity(held_out_df, model).collect()
    )


def make_labelled_texts(seeds: range) -> list[tuple[str, int]]:
    return [
        (
            generate_text(n, 60) + " you " + INSULTS[n // 5 % 4] * (n % 5 == 0),
            int(n % 5 == 0),
        )
        for n in seeds
    ]


def fit_on_texts(spark, texts: list[tuple[str, int]], **options) -> ToxicityModel:
    docs = documents(spark, [(n, text) for n, (text, _) in enumerate(texts)])
    labels = spark.createDataFrame(
        [(n, toxic) for n, (_, toxic) in enumerate(texts)], LABELS_SCHEMA
    )
    return fit_toxicity_model(docs, labels, **options)


@pytest.mark.parametrize(
    "edits", [pytest.param(0, id="exact"), pytest.param(8, id="near")]
)
def test_heavily_duplicated_toxic_text_does_not_skew_lexicon(spark, edits):
    duplicates = [
        (
            replace_random_words(generate_text(5000, 200), n, edits)
            + " you nitwit" * 3,
            1,
        )
        for n in range(200)
    ]
    model = fit_on_texts(spark, make_labelled_texts(range(400)) + duplicates)
    assert model.lexicon.terms.keys() == set(INSULTS)
    eval_rows = make_labelled_texts(range(400, 500)) + duplicates[:5]
    scored_rows = score_toxicity(
        spark.createDataFrame(eval_rows, "text string, toxic int"), model
    ).collect()
    assert [row.text for row in scored_rows if (row.score >= 0.7) != row.toxic] == []


def test_quoted_insult_weight_is_learned_from_labels(spark):
    quoted_texts = [
        (f'{generate_text(n, 60)} "nitwit" "dimwit"', 1) for n in range(1000, 1200)
    ]
    model = fit_on_texts(spark, make_labelled_texts(range(400)) + quoted_texts)
    held_out_df = documents(
        spark, [(1, f'{generate_text(2000, 60)} "nitwit" "dimwit"')]
    )
    fitted_score, default_score = (
        score_toxicity(held_out_df, candidate).first().score
        for candidate in (model, ToxicityModel(model.lexicon))
    )
    assert fitted_score >= 0.7 and default_score < 0.2


def test_raises_when_lexicon_is_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="too large to broadcast"):
        fit_on_texts(spark, make_labelled_texts(range(200)), max_bytes=10)


def test_duplicates_do_not_exhaust_sample_limit(spark):
    model = fit_on_texts(
        spark,
        make_labelled_texts(range(100)) + [(generate_text(5000, 60), 0)] * 2000,
        max_labels=101,
    )
    assert set(INSULTS) <= model.lexicon.terms.keys()


def test_edge_cases_with_seed_terms_and_no_labels(spark):
    docs = documents(
        spark,
        [*EDGE_CASE_DOCUMENTS, (1, generate_text(1, 20_000) + " you dimwit" * 5)],
        "score",
        "found",
        "terms",
    )
    model = fit_toxicity_model(
        docs, spark.createDataFrame([(1, None)], LABELS_SCHEMA), seed_terms=INSULTS
    )
    scored_rows = score_toxicity(docs, model).collect()
    assert len(scored_rows) == len(EDGE_CASE_DOCUMENTS) + 1 and all(
        0 < row.score < 1 for row in scored_rows
    )
    assert [(row.doc_id, row.terms) for row in scored_rows if row.score >= 0.7] == [
        (1, ["dimwit"])
    ]
    assert score_toxicity(docs.limit(0), model).collect() == []


def test_fit_logistic_recovers_coefficients_from_poor_initial_weights(spark):
    rng = np.random.default_rng(0)
    values = rng.normal(size=5000)
    labels = rng.random(5000) < 1 / (1 + np.exp(1 - 2 * values))
    training_df = spark.createDataFrame(
        zip(values.tolist(), labels.tolist(), strict=True), "x double, y boolean"
    ).coalesce(1)
    assert fit_logistic(
        training_df, [F.col("x")], F.col("y"), (3, -3), pull=0.1
    ) == pytest.approx((-1, 2), abs=0.15)
