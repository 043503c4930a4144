"""Detect credentials in text by known patterns and by high entropy, using only Spark SQL expressions.

Each character class extracts *candidates* from the text: maximal substrings over its alphabet. A window slides over
each candidate, with Shannon entropy log2(w) - sum(c * log2(c)) / w for window size w and character counts c. Each step
changes at most two counts, so the sum is updated incrementally. Overlapping or adjacent windows that reach the class's
threshold are merged into one span, unless the candidate is allow-listed.

All processing is row-local, so there is no shuffle and no key skew.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import floor, log2
from string import ascii_letters, ascii_uppercase, digits, hexdigits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislecast.llm.rows import unwrap_rows, text_or_empty, wrap_rows

# Store c * log2(c) in fixed point so that the rolling sum does not accumulate floating-point error.
_FIXED_POINT_SCALE = 2**32
_SPANS_TYPE = "array<struct<start: long, order: int, end: long, kind: string>>"


@dataclass(frozen=True)
class Pattern:
    """A Java regex rule that must never match ''. Capture group ``group`` must have ``least`` or more characters."""

    kind: str
    regex: str
    group: int = 0
    least: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """A rule that flags any ``window`` consecutive ``alphabet`` characters with per-character entropy >= ``bits``."""

    kind: str
    alphabet: str
    window: int
    bits: float


@dataclass(frozen=True)
class AllowList:
    """Exempts candidates that are in ``values``, match any of ``patterns``, or directly follow any of ``contexts``."""

    patterns: Sequence[str] = ()
    contexts: Sequence[str] = ()
    values: Sequence[str] = ()

    def clears(self, candidate: Column, preceding: Column) -> Column:
        is_allowed = candidate.isin(*self.values)
        for regex in self.patterns:
            is_allowed |= candidate.rlike(regex)
        for regex in self.contexts:
            is_allowed |= preceding.rlike(rf"(?:{regex})\z")
        return is_allowed


# Assignments to credential-like names, cloud access key ids, and long lowercase hex strings.
PATTERNS = (
    Pattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Pattern("access", "AKIA[A-Z0-9]{16,}"),
    Pattern("hex", "[0-9a-f]{24,}"),
)
# Each threshold is two to three standard deviations below the mean entropy of a random window.
CLASSES = (
    CharacterClass("entropy_hex", hexdigits, window=32, bits=3.25),
    CharacterClass("entropy_base32", ascii_uppercase + "234567", window=26, bits=3.65),
    CharacterClass(
        "entropy_base64", ascii_letters + digits + "+/_-", window=32, bits=4.25
    ),
)
# Common high-entropy false positives: numbers, words and paths, UUIDs, alphabets, placeholders and checksums.
DEFAULT_ALLOW_LIST = AllowList(
    patterns=(
        "^[0-9]+$",
        "^[A-Z_]+$",
        "^[A-Z]?[a-z/_-]+$",
        "(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
        "(?i)abcdefgh|01234567|example|placeholder",
        "^sha(256|384|512)-",
    ),
    contexts=(";base64,", r"(?i)\b(commit|checksum|md5|sha-?(1|256|512))\W{1,4}"),
)


def find_secrets(
    docs: DataFrame,
    *,
    patterns: Sequence[Pattern] = PATTERNS,
    classes: Sequence[CharacterClass] = CLASSES,
    allowed: AllowList = DEFAULT_ALLOW_LIST,
) -> DataFrame:
    """Add ``spans`` with each secret's ``kind``, ``start`` and exclusive ``end``, as zero-based code point offsets.

    Each pattern yields leftmost, non-overlapping matches, and a span covers the full match. The allow-list applies
    only to entropy-based detection. Spans of different kinds may overlap. They are sorted by start, with ties broken
    by the order of ``patterns`` and then ``classes``.

    Text is never truncated, and null or empty text has no spans. Returns one row per input row, including duplicates,
    and no rows for empty input. An existing ``spans`` column is overwritten; other columns pass through unchanged,
    including nulls.
    """
    text = text_or_empty()
    spans_by_rule = [_find_pattern_spans(text, pattern) for pattern in patterns] + [
        _find_entropy_spans(text, char_class, allowed) for char_class in classes
    ]
    kinds = [rule.kind for rule in (*patterns, *classes)]

    def label_spans(rule_index: int) -> Column:
        kind = F.lit(kinds[rule_index])
        return F.transform(
            spans_by_rule[rule_index],
            lambda span: F.struct(span.start, F.lit(rule_index), span.end, kind),
        ).cast(_SPANS_TYPE)

    sorted_spans = F.sort_array(
        F.concat(
            F.array().cast(_SPANS_TYPE), *map(label_spans, range(len(spans_by_rule)))
        )
    )
    spans = F.transform(
        sorted_spans,
        lambda span: _named_struct(kind=span.kind, start=span.start, end=span.end),
    )
    # Wrap the scan in a generator (explode) so it runs once, however many downstream expressions and filters use it.
    return unwrap_rows(wrap_rows(docs, spans=F.explode(F.array(spans))), "spans")


def redact_secrets(scanned_df: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Replace the parts of ``text`` covered by the ``spans`` from ``find_secrets`` with ``mask``.

    Overlapping or adjacent spans share one mask. Text without spans (even if null) and all other columns are unchanged.
    """
    spans = F.col("spans")

    def redact_text(precomputed: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(
                F.slice(precomputed.characters, start + 1, end - start), ""
            )

        def build_masked_segment(span: Column, i: Column) -> Column:
            prev_max_end = F.coalesce(F.get(precomputed.reach, i - 1), F.lit(0))
            return F.when(
                (i == 0) | (span.start > prev_max_end),
                F.concat(slice_text(prev_max_end, span.start), F.lit(mask)),
            )

        trailing_text = slice_text(
            F.element_at(precomputed.reach, -1), F.size(precomputed.characters)
        )
        return F.concat(
            F.array_join(F.transform(spans, build_masked_segment), ""), trailing_text
        )

    precomputed = _named_struct(
        characters=F.split("text", ""), reach=_running(spans.end, F.greatest)
    )
    return scanned_df.withColumn(
        "text",
        F.when(F.size(spans) > 0, _let(precomputed, redact_text)).otherwise(
            F.col("text")
        ),
    )


def _find_pattern_spans(text: Column, pattern: Pattern) -> Column:
    def is_long_enough(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match.value, pattern.regex, pattern.group))
            >= pattern.least
        )

    matches = _find_matches(text, pattern.regex)
    return F.filter(matches, is_long_enough) if pattern.least else matches


def _find_entropy_spans(
    text: Column, char_class: CharacterClass, allowed: AllowList
) -> Column:
    candidates = _find_matches(
        text, f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}"
    )
    filtered_candidates = F.filter(
        candidates, lambda match: ~allowed.clears(match.value, match.preceding)
    )
    return F.flatten(
        F.transform(
            filtered_candidates,
            lambda match: _merge_high_entropy_windows(
                match.value, match.start, char_class
            ),
        )
    )


def _find_matches(text: Column, regex: str) -> Column:
    """Return each match's ``value``, ``start``, ``end`` and the ``preceding`` text since the previous match.

    Spark returns matches and the gaps between them but no offsets, so offsets are derived from cumulative lengths.
    """

    def add_offsets(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, i: Column) -> Column:
            return _named_struct(
                value=values[i],
                start=end - F.length(values[i]),
                end=end,
                preceding=gaps[i],
            )

        lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            _running(lengths, lambda left, right: left + right), build_match
        )

    def locate_matches(values: Column) -> Column:
        return _let(
            F.when(F.size(values) > 0, F.split(text, regex)),
            lambda gaps: add_offsets(values, gaps),
        )

    return _let(F.regexp_extract_all(text, F.lit(regex), 0), locate_matches)


def _merge_high_entropy_windows(
    candidate: Column, offset: Column, char_class: CharacterClass
) -> Column:
    """Merge the high-entropy windows of a candidate starting at ``offset`` into (``start``, ``end``) spans."""
    window_size = char_class.window
    entropy_terms = [
        round(count * log2(count or 1) * _FIXED_POINT_SCALE)
        for count in range(window_size + 1)
    ]
    term_deltas = F.expr(
        f"array({', '.join(f'{entropy_terms[count + 1] - entropy_terms[count]}L' for count in range(window_size))})"
    )
    max_total = floor(
        (log2(window_size) - char_class.bits) * window_size * _FIXED_POINT_SCALE
    )

    def build_steps(codes: Column) -> Column:
        """Return each step's entering and leaving alphabet indices (-1 if nothing leaves) and the window's end."""
        return F.transform(
            codes,
            lambda code, i: _named_struct(
                entering=code,
                leaving=F.coalesce(F.get(codes, i - window_size), F.lit(-1)),
                end=offset + i + 1,
            ),
        )

    def slide_window(state: Column, step: Column) -> Column:
        increment = term_deltas[state.counts[step.entering]]
        decrement = F.get(term_deltas, F.get(state.counts, step.leaving) - 1)
        total = state.total + F.when(step.entering == step.leaving, 0).otherwise(
            increment - F.coalesce(decrement, F.lit(0))
        )
        counts = F.transform(
            state.counts,
            lambda count, code: count
            + (code == step.entering).cast("int")
            - (code == step.leaving).cast("int"),
        )
        start = step.end - window_size
        last_span = F.try_element_at(state.spans, F.lit(-1))
        extended_spans = F.array_append(
            F.slice(state.spans, 1, F.size(state.spans) - 1),
            last_span.withField("end", step.end),
        )
        spans = (
            F.when((start < offset) | (total > max_total), state.spans)
            .when(start <= last_span.end, extended_spans)
            .otherwise(
                F.array_append(state.spans, _named_struct(start=start, end=step.end))
            )
        )
        return _named_struct(counts=counts, total=total, spans=spans)

    codes = F.transform(
        F.split(candidate, ""),
        lambda character: F.position(character, F.lit(char_class.alphabet)) - 1,
    )
    initial_state = _named_struct(
        counts=F.array_repeat(F.lit(0), len(char_class.alphabet)),
        total=F.lit(0).cast("long"),
        spans=F.array().cast("array<struct<start: int, end: int>>"),
    )
    return F.aggregate(_let(codes, build_steps), initial_state, slide_window).spans


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute a prefix scan of non-negative numbers by recursive doubling, avoiding an array copy per element."""

    def scan_step(totals: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            totals,
            lambda total, i: combine(
                total, F.coalesce(F.get(totals, i - stride), F.lit(0))
            ),
        )

    def scan(initial_values: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(initial_values) + 1).cast("int")),
            initial_values,
            scan_step,
        )

    return _let(values, scan)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Spark otherwise re-evaluates it at each use in a lambda."""
    return F.transform(F.array(value), func)[0]


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
