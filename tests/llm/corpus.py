"""Synthetic test documents and pure-Python reference implementations of logic shared by the operators."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ka lo mi ren tu sha ver po din el ar qu ós ü".split()
_WORDS = {
    "".join(random.Random(n).choices(_SYLLABLES, k=1 + n % 4)) for n in range(4000)
}
_VOCABULARY = sorted(_WORDS, key=lambda word: (len(word), word))
_FREQUENCIES = [1 / (rank + 5) for rank in range(len(_VOCABULARY))]
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, num_words: int) -> str:
    """Generate random text with Zipf-like word frequencies."""
    return " ".join(random.Random(seed).choices(_VOCABULARY, _FREQUENCIES, k=num_words))


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with out-of-vocabulary words."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def split_into_words(text: str | None, *, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


# Null, empty and blank texts, unusual whitespace, a long text, duplicate rows, and null, duplicate and extreme ids.
EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r"),
    (9004, "one"),
    (9005, "No break wide\x1cÉ\x00 😀 </s>\r\nONE"),
    (9006, generate_text(9006, 60_000)),
    (9007, generate_text(9007, 60)),
    (9007, generate_text(9007, 60)),
    (9008, generate_text(9008, 70)),
    (9008, generate_text(9009, 70)),
    (None, generate_text(9010, 80)),
    (None, generate_text(9011, 80)),
    (None, None),
    (2**63 - 1, generate_text(9011, 80)),
    (-(2**63), "ONE"),
]


def documents(spark: SparkSession, rows: list[tuple], *extra_cols: str) -> DataFrame:
    """Create a ``doc_id``/``text`` DataFrame in up to three partitions, with ``extra_cols`` to test name collisions."""
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string").coalesce(3), *extra_cols
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.withColumns(dict.fromkeys(names, F.lit("extra"))) if names else df


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(map(tuple, df.select(*columns or "*").collect()))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)
