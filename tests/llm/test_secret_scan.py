"""Test secret scanning against a brute-force sliding-window reference. All credentials are synthetic test data."""

import random
import re
from collections import Counter
from dataclasses import replace
from hashlib import sha256
from math import log2

import pyarrow as pa
import pyarrow.parquet as pq

from aislecast.llm import queries
from aislecast.llm.secret_scan import (
    DEFAULT_ALLOW_LIST,
    CLASSES,
    AllowList,
    find_secrets,
    redact_secrets,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
)
from tests.support import physical_plan

HEX, BASE32, BASE64 = CLASSES
# Maps each secret kind to (regex, capture group to check, minimum length of that group).
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def random_string(seed: int, alphabet: str, length: int) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


def find_spans_by_pattern(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (regex, group, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(regex, text)
        if len(match[group]) >= min_length
    ]


def find_spans_by_entropy(text: str, allow_list: AllowList) -> list[tuple]:
    spans = []
    for char_class in CLASSES:
        for match in re.finditer(
            f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}", text
        ):
            if any(
                re.search(regex.replace(r"\p{XDigit}", "[0-9a-fA-F]"), match[0])
                for regex in allow_list.patterns
            ):
                continue
            if any(
                re.search(rf"{regex}\Z", text[: match.start()][-30:])
                for regex in allow_list.contexts
            ):
                continue
            for start in range(match.start(), match.end() - char_class.window + 1):
                probs = [
                    count / char_class.window
                    for count in Counter(
                        text[start : start + char_class.window]
                    ).values()
                ]
                if -sum(prob * log2(prob) for prob in probs) >= char_class.bits:
                    extends_last_span = (
                        spans
                        and spans[-1][0] == char_class.kind
                        and start <= spans[-1][2]
                    )
                    spans.append(
                        (
                            char_class.kind,
                            spans.pop()[1] if extends_last_span else start,
                            start + char_class.window,
                        )
                    )
    return spans


def format_spans(spans: list[tuple]) -> str:
    return ",".join(
        f"{kind}:{start}:{end}"
        for kind, start, end in sorted(spans, key=lambda span: span[1])
    )


def test_secret_spans_match_reference_on_all_columns(spark, small_dir, tmp_path):
    key = random_string(0, BASE64.alphabet, 40)
    texts = [
        "token=token:abcdefgh, but PassWord'  :  'hunter22' and api_key=short",
        "😀é\x00 toKen=Kelvins toKen=abcdefg apikey:" + "0f" * 12,
        f"AKIA{'Q' * 15} AKIAAKIA{random_string(1, BASE32.alphabet, 12)}x {'a' * 23} G{'b' * 24}",
        f"{'A' * 50}{key}{'A' * 50}{key}{'z' * 20}{key}",
        " ".join(
            f"secret={random_string(seed, HEX.alphabet, seed % 45)}"
            for seed in range(1500)
        ),
        random_string(2, BASE64.alphabet[20:56], 20_000),
    ]
    rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in [*EDGE_CASE_DOCUMENTS, *enumerate(texts)]
    ]
    input_table = pq.read_table(f"{small_dir}/documents.parquet")
    table = pa.concat_tables(
        [input_table, pa.Table.from_pylist(rows, input_table.schema)]
    )
    pq.write_table(table, tmp_path / "documents.parquet")

    def build_expected_row(doc: dict) -> tuple:
        pattern_spans = find_spans_by_pattern(doc["text"] or "")
        entropy_spans = find_spans_by_entropy(doc["text"] or "", DEFAULT_ALLOW_LIST)
        counts = [
            sum(span[0] == kind for span in pattern_spans) for kind in SECRET_PATTERNS
        ]
        return (
            doc["doc_id"],
            *counts,
            sha256(format_spans(pattern_spans).encode()).hexdigest(),
            format_spans(pattern_spans + entropy_spans),
        )

    actual_df = queries.secret_spans(spark, str(tmp_path))
    assert collect_sorted_tuples(actual_df) == sort_rows(
        map(build_expected_row, table.to_pylist())
    )
    assert not re.search("Exchange|Python|Arrow|Pandas", physical_plan(actual_df))


def test_entropy_scan_detects_most_random_keys_per_class_and_ignores_prose(spark):
    keys = [
        (char_class.kind, random_string(seed, char_class.alphabet, 40))
        for char_class in CLASSES
        for seed in range(100)
    ]
    rows = [
        (doc_id, f"{generate_text(doc_id, 20)} {key} {generate_text(doc_id, 9)}")
        for doc_id, (_, key) in enumerate(keys)
    ]
    unspaced_text = (
        generate_text(0, 5000).replace("ós", "").replace("ü", "").replace(" ", "")
    )
    spans_by_id = dict(
        collect_sorted_tuples(
            find_secrets(
                documents(
                    spark, [*rows, (-1, f"{generate_text(0, 5000)} {unspaced_text}")]
                )
            ),
            "doc_id",
            "spans",
        )
    )
    detection_counts = Counter(
        kind
        for doc_id, (kind, _) in enumerate(keys)
        if any(span.kind == kind for span in spans_by_id[doc_id])
    )
    assert (
        min(detection_counts[char_class.kind] for char_class in CLASSES) >= 97
        and spans_by_id[-1] == []
    )


def test_allow_list_suppresses_only_entropy_matches(spark):
    key = random_string(3, BASE64.alphabet[:62], 44)
    digest = sha256(b"made up").hexdigest()
    texts = [
        f"data:image/png;base64,{key}",
        f"sha384-{key}",
        f"{key}EXAMPLE",
        BASE64.alphabet,
        key,
        f"commit {digest}",
    ]
    docs = documents(spark, list(enumerate(texts)))

    def get_detected_kinds(allow_list: AllowList) -> list[set]:
        return [
            {span.kind for span in row.spans}
            for row in find_secrets(docs, allowed=allow_list).collect()
        ]

    assert all(
        kinds & {HEX.kind, BASE64.kind} for kinds in get_detected_kinds(AllowList())
    )
    assert get_detected_kinds(replace(DEFAULT_ALLOW_LIST, values=[key])) == [
        set()
    ] * 5 + [{"hex"}]


def test_redaction_masks_overlapping_spans_once_and_preserves_other_columns(spark):
    digest = sha256(b"made up").hexdigest()
    rows = [
        (1, f'😀 token = "{digest}" é {digest}'),
        (2, "passwd=abcdef, said he"),
        (3, "clean"),
        (None, None),
    ]
    docs = documents(spark, rows, "spans", "row")
    redacted_df = redact_secrets(find_secrets(docs))
    assert redacted_df.columns == ["doc_id", "text", "row", "spans"]
    assert [row.text for row in redacted_df.collect()] == [
        '😀 [SECRET]" é [SECRET]',
        "[SECRET], said he",
        "clean",
        None,
    ]
    assert redact_secrets(find_secrets(docs.limit(0))).collect() == []
