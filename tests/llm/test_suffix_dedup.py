import random
import re
from collections import Counter

import pytest

from aislecast.llm.suffix_dedup import SuffixIndex, remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    replace_random_words,
    sort_rows,
    generate_text,
)


def brute_force(rows: list[tuple], window: int) -> list[tuple]:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        text[start : start + window]
        for _, text in texts
        for start in range(len(text) - window + 1)
    )
    results = []
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if window_counts[text[start : start + window]] > 1:
                duplicate_mask[start : start + window] = b"x" * window
        retained_bytes = bytes(
            byte
            for byte, is_duplicate in zip(text, duplicate_mask, strict=True)
            if not is_duplicate
        )
        results.append(
            (
                doc_id,
                [match.span() for match in re.finditer(b"x+", duplicate_mask)],
                retained_bytes,
            )
        )
    return sort_rows(results)


def collect_results(df) -> list[tuple]:
    return sort_rows(
        (row.doc_id, [tuple(span) for span in row.spans], bytes(row.kept))
        for row in df.collect()
    )


@pytest.fixture
def tiny_batches(spark):
    """Shrink Arrow batches so same-prefix groups cross batch boundaries, as normally only very large groups do."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 11)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_remove_repeats_matches_brute_force_on_edge_cases(spark):
    passage = generate_text(1, 70)
    letters = "".join(random.Random(0).choices("abcdefgh", k=800))
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *(
            (n, f"{generate_text(n, n % 9)} {passage} {generate_text(-n, 20)}")
            for n in range(10, 40)
        ),
        *(
            (n, replace_random_words(generate_text(2, 300), n, 4))
            for n in range(40, 44)
        ),
        (1, f"<{letters[:199]}> [{letters[200:400]}] é{letters[400:600]}"),
        (2, f"({letters[:199]}) ({letters[200:400]}) ©{letters[400:600]}"),
        (3, "a" * 201),
        (4, "b" * 200),
        (5, f"{letters[600:]}-{letters[600:]}"),
        (6, generate_text(9006, 60_000)[-100_000:-50_000]),
    ]
    deduped_df = remove_repeats(
        documents(spark, rows, "kept", "ranges", "identity", "head")
    )
    assert collect_results(deduped_df) == brute_force(rows, 200)


def test_index_merges_equal_sized_levels_and_persists_across_reopens(
    spark, tmp_path, tiny_batches
):
    rng = random.Random(1)
    rows = [
        (n, "".join(rng.choices("ab", [3, 1], k=rng.randrange(60)))) for n in range(100)
    ]
    levels = []
    for batch in range(5):
        index = SuffixIndex(spark, str(tmp_path), window=20)
        index.add(documents(spark, rows[batch::5]))
        levels.append(list(index.levels.values()))
    assert levels == [[1], [2], [2, 1], [4], [4, 1]]
    assert collect_results(index.remove_repeats(documents(spark, rows))) == brute_force(
        rows, 20
    )


def test_empty_table(spark):
    assert remove_repeats(documents(spark, []), batches=2).collect() == []
