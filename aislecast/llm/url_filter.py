"""Rule-based URL filtering, with a character n-gram classifier as the fallback for unmatched URLs.

URLs that match a rule provide the training labels. One Markov model is trained on allowed URLs and another on
blocked URLs. A URL's score is its per-character log-likelihood ratio under the two models, calibrated to a
probability on held-out labelled URLs. Everything runs in Spark SQL and the models are stored as tables, so
their size is not limited.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aislecast.llm.learning import fit_logistic, logistic
from aislecast.llm.rows import unwrap_rows, wrap_rows
from aislecast.llm.staging import Keep, scratch, stage

_VERDICTS = ("allow", "block")
# Control characters that mark the start and end of each URL.
_START, _END = "\x02", "\x03"
_CALIBRATION_MODULUS = 5


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str]]
) -> DataFrame:
    """Create a rule table from pairs such as ``("block", "example.org/ads/")``. Read long lists from files instead."""
    entries = F.array(
        *(F.struct(F.lit(verdict), F.lit(rule)) for verdict, rule in rules)
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(entries.cast("array<struct<verdict:string,rule:string>>"))
    )


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    *,
    order: int = 4,
    min_context: int = 3,
    block_above: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``log_ratio`` and ``block_chance`` for each row's ``url``.

    ``rules`` has the columns ``verdict`` (allow or block) and ``rule`` (a host and path prefix). A rule matches
    its host and all subdomains. The longest rule takes precedence, and ties resolve to block. If no rule matches,
    a URL is blocked when ``block_chance`` exceeds ``block_above``. The models predict each character from up to
    ``order - 1`` preceding characters, using only contexts seen at least ``min_context`` times.

    A null URL is treated as empty, and a URL without ``://`` has an empty host and path. URLs are never truncated.
    URLs are deduplicated for training, but every input row is returned. If no rule matches any URL, every
    probability is 0.5. Empty input returns no rows. Input columns with the same name as an output column are
    overwritten.
    """
    rows = wrap_rows(pages, url=F.coalesce(F.col("url"), F.lit("")))
    with scratch(pages.sparkSession) as keep:
        urls = keep(_parse_urls(rows.select("url").distinct()))
        urls = keep(
            urls.join(
                _find_best_matching_rules(urls, keep(_parse_rules(rules))),
                "url_no",
                "left",
            )
        )
        is_holdout = F.pmod(F.xxhash64("url"), F.lit(_CALIBRATION_MODULUS)) == 0
        ngrams = urls.select(
            "url_no",
            F.when(~is_holdout, F.col("label")).alias("label"),
            _explode_grams(order),
        )
        ratios = keep(gram_log_ratios(ngrams, order, min_context, keep))
        # Aggregate as decimals so the score does not depend on summation order.
        mean_ratio = (
            F.avg(F.col("log_ratio").cast("decimal(14, 9)"))
            .cast("double")
            .alias("log_ratio")
        )
        scored = keep(
            urls.join(
                ngrams.join(ratios, "gram").groupBy("url_no").agg(mean_ratio), "url_no"
            )
        )
        holdout = scored.filter(is_holdout & F.isnotnull("label"))
        features = [F.col("log_ratio")]
        block_prob = logistic(
            fit_logistic(
                holdout, features, F.col("label") == "block", prior=(0, 0), pull=0.05
            ),
            features,
        )
        verdict = F.coalesce(
            "label", F.when(block_prob > block_above, "block").otherwise("allow")
        )
        classified = stage(
            scored.withColumns({"block_chance": block_prob, "verdict": verdict})
        )
    return unwrap_rows(
        rows.join(classified, "url"),
        "host",
        "path",
        "rule",
        "verdict",
        "log_ratio",
        "block_chance",
    )


def gram_log_ratios(
    ngrams: DataFrame, order: int, min_context: int, keep: Keep
) -> DataFrame:
    """Compute the ``log_ratio`` of block to allow probability for the last character of each distinct ``gram``.

    Each verdict's model is trained on the rows with that ``label``. The models use Witten-Bell smoothing to
    interpolate from the empty context up to the longest, skipping contexts seen fewer than ``min_context`` times.
    """
    max_order_counts = ngrams.groupBy("gram").agg(
        *(F.count_if(F.col("label") == label).alias(label) for label in _VERDICTS)
    )
    suffixes = F.explode(
        F.array(*(F.right("gram", F.lit(length)) for length in range(1, order + 1)))
    )
    counts = (
        max_order_counts.withColumn("gram", suffixes)
        .groupBy("gram")
        .agg(*(F.sum(label).alias(label) for label in _VERDICTS))
    )
    # Window partitions stay small: a context has at most one row per character of the alphabet.
    context_window = Window.partitionBy(F.left("gram", F.length("gram") - 1))
    for label in _VERDICTS:
        context_count = F.sum(label).over(context_window)
        num_successors = F.count_if(F.col(label) > 0).over(context_window)
        has_support = context_count >= max(min_context, 1)
        discounted_prob = F.when(
            has_support, F.col(label) / (context_count + num_successors)
        ).otherwise(0.0)
        backoff = F.when(
            has_support, num_successors / (context_count + num_successors)
        ).otherwise(1.0)
        counts = counts.withColumns(
            {f"{label}_own": discounted_prob, f"{label}_backoff": backoff}
        )
    model = keep(counts.drop(*_VERDICTS))

    current_order = model.filter(F.length("gram") == 1)
    current_order = current_order.withColumns(
        dict.fromkeys(_VERDICTS, F.lit(1 / (current_order.count() + 1)))
    )
    probs = [
        (F.col(f"{label}_own") + F.col(f"{label}_backoff") * F.col(label)).alias(label)
        for label in _VERDICTS
    ]
    for length in range(2, order + 1):
        lower_order = current_order.select(F.col("gram").alias("ending"), *probs)
        current_order = model.filter(F.length("gram") == length).withColumn(
            "ending", F.right("gram", F.lit(length - 1))
        )
        current_order = current_order.join(lower_order, "ending")
    return current_order.select("gram", *probs).select(
        "gram", F.log(F.col("block") / F.col("allow")).alias("log_ratio")
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _parse_urls(urls: DataFrame) -> DataFrame:
    pattern = "://([^/?#]*)([^?#]*)"
    return urls.select(
        "url",
        F.monotonically_increasing_id().alias("url_no"),
        _lower_ascii(F.regexp_extract("url", pattern, 1)).alias("host"),
        F.regexp_extract("url", pattern, 2).alias("path"),
    )


def _parse_rules(rules: DataFrame) -> DataFrame:
    domain = F.substring_index("rule", "/", 1)
    verdict_error = F.raise_error(
        F.format_string("rule %s must say allow or block", "rule")
    )
    return rules.select(
        "rule",
        F.when(F.col("verdict").isin(*_VERDICTS), F.col("verdict"))
        .otherwise(verdict_error)
        .alias("label"),
        _lower_ascii(domain).alias("domain"),
        F.substr("rule", F.length(domain) + 1).alias("prefix"),
    )


def _find_best_matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join rules on each host's domain suffixes, up to the maximum rule depth, and keep the longest matching rule."""
    max_depth = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    depths = F.sequence(
        F.lit(1), F.least(F.size(F.split("host", r"\.")), F.lit(max_depth))
    )
    domains = urls.withColumn("depth", F.explode(depths)).selectExpr(
        "*", "substring_index(host, '.', -depth) domain"
    )
    matches = domains.join(rules, "domain").filter(F.startswith("path", "prefix"))
    best_rule = F.max(F.struct(F.length("rule"), "label", "rule")).alias("best")
    return (
        matches.groupBy("url_no")
        .agg(best_rule)
        .select("url_no", "best.rule", "best.label")
    )


def _explode_grams(order: int) -> Column:
    """Explode the padded URL into character n-grams, one ending at each character and one at the end marker."""
    padded = F.concat(
        F.lit(_START * (order - 1)), _lower_ascii(F.col("url")), F.lit(_END)
    )
    return F.explode(
        F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order}}}))."))
    ).alias("gram")
