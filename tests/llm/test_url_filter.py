import math
from collections import Counter

import pytest

from aislecast.llm.queries import URL_RULES
from aislecast.llm.staging import stage
from aislecast.llm.url_filter import filter_urls, gram_log_ratios, create_rule_table
from tests.llm.corpus import (
    sort_rows,
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import physical_plan

# All URLs in this file are synthetic test data.
CASES = [
    (
        "http://a.example.org/es/1?x#y",
        "a.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    ("HTTP://Example.ORG/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
    ("http://example.org/EN/12", "example.org", "/EN/12", "org/", "allow"),
    ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
    ("://org/", "org", "/", "org/", "allow"),
    ("http://É.com/fr/\nx", "É.com", "/fr/\nx", "com/fr/", "allow"),
    (
        "http://x.com/de/" + "😀" * 20_000,
        "x.com",
        "/de/" + "😀" * 20_000,
        "com/de/",
        "block",
    ),
    ("http://example.org?to=http://b.org/", "example.org", "", None, None),
    ("http://example.org:80/es/", "example.org:80", "/es/", None, None),
    ("example.org/es/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def test_rules_handle_edge_case_urls_duplicates_and_conflicting_columns(spark):
    pages = with_conflicting_columns(
        spark.createDataFrame([case[:1] for case in CASES * 2], "url string"),
        "HOST",
        "row",
        "a.b",
    )
    scored_df = filter_urls(pages, create_rule_table(spark, URL_RULES))
    rule_verdicts_df = scored_df.selectExpr(
        "url", "host", "path", "rule", "if(rule IS NULL, NULL, verdict) AS verdict"
    )
    assert collect_sorted_tuples(rule_verdicts_df) == sort_rows(CASES * 2)
    assert scored_df.columns[:4] == ["url", "row", "a.b", "host"]
    assert all(
        row.verdict in ("allow", "block") and 0 <= row.block_chance <= 1
        for row in scored_df.collect()
    )
    assert not {"Python", "Arrow", "Pandas"} & set(
        physical_plan(scored_df).replace("Eval", " ").split()
    )


def test_models_generalize_rules_to_unlisted_hosts(spark):
    def make_urls(domain: str, topic: str, count: int) -> list[tuple[str]]:
        return [
            (
                f"https://{generate_text(n, 1)}.{domain}/{topic}-{generate_text(-n, 1)}/{n}",
            )
            for n in range(count)
        ]

    listed = make_urls("spam.test", "casino-bonus", 150) + make_urls(
        "news.test", "weather-report", 150
    )
    unlisted = make_urls("other.test", "casino-bonus", 20) + make_urls(
        "other.test", "weather-report", 20
    )
    rules = create_rule_table(
        spark,
        [("block", "spam.test/"), ("allow", "spam.test/"), ("allow", "NEWS.test")],
    )
    scored_rows = filter_urls(
        spark.createDataFrame(listed + unlisted, "url string"), rules
    ).collect()
    assert sum(row.rule is None for row in scored_rows) == len(unlisted)
    assert all((row.verdict == "block") == ("casino" in row.url) for row in scored_rows)


def test_log_ratios_match_witten_bell_smoothing(spark):
    texts = {
        "allow": generate_text(1, 150),
        "block": generate_text(2, 40) + " zzz",
        None: "unseen letters",
    }
    ngrams = [
        (label, text[i : i + 3])
        for label, text in texts.items()
        for i in range(len(text) - 2)
    ]

    def estimate_probability(model_label: str, ngram: str) -> float:
        backoff_prob = (
            estimate_probability(model_label, ngram[1:])
            if len(ngram) > 1
            else 1 / (len({observed[-1] for _, observed in ngrams}) + 1)
        )
        next_char_counts = Counter(
            observed[-1]
            for label, observed in ngrams
            if label == model_label and observed[:-1].endswith(ngram[:-1])
        )
        return (
            (next_char_counts[ngram[-1]] + len(next_char_counts) * backoff_prob)
            / (next_char_counts.total() + len(next_char_counts))
            if next_char_counts.total() >= 3
            else backoff_prob
        )

    actual_df = gram_log_ratios(
        spark.createDataFrame(ngrams, "label string, gram string"), 3, 3, stage
    )
    expected = {
        ngram: math.log(
            estimate_probability("block", ngram) / estimate_probability("allow", ngram)
        )
        for _, ngram in ngrams
    }
    assert dict(actual_df.collect()) == pytest.approx(expected)


def test_empty_pages_or_rules(spark):
    pages = spark.createDataFrame([("http://a.org/",)], "url string")
    assert filter_urls(pages.limit(0), create_rule_table(spark, URL_RULES)).count() == 0
    assert collect_sorted_tuples(
        filter_urls(pages, create_rule_table(spark, [])), "verdict", "block_chance"
    ) == [("allow", 0.5)]
