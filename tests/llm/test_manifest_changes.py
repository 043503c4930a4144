"""Tests for diffing two corpus releases from their manifests, without reading document text."""

from dataclasses import replace

import pytest

from aislecast.llm.merkle import build_manifest

FIELDS = ("doc_id", "source", "text")
# (source, doc_id) -> (texts in the first release, texts in the second release, expected change type)
CHANGE_CASES = {
    ("books", 1): (["untouched source"], ["untouched source"], None),
    ("web", 2): (["same"], ["same"], None),
    ("web", 3): (["long " * 50_000], ["long " * 50_000 + "!"], "altered"),
    ("web", 4): ([None], [""], "altered"),
    ("web", 5): (["copy"] * 2, ["copy"] * 3, "altered"),
    ("web", 6): (["one", "two"], ["two", "one"], None),
    ("web", 7): (["one"], ["one", "two"], "altered"),
    ("web", 8): (["moved"], [], "removed"),
    ("news", 8): ([], ["moved"], "added"),
    ("closed", 9): (["gone"], [], "removed"),
    (None, None): (["before"], ["after"], "altered"),
}


def make_manifest(spark, rows):
    return build_manifest(
        spark.createDataFrame(rows, "source string, doc_id long, text string"),
        fields=FIELDS,
    )


def changes(current, previous) -> dict:
    rows = current.changes_since(previous).collect()
    changes_by_key = {(row.source, row.doc_id): row.change for row in rows}
    assert len(changes_by_key) == len(rows)
    return changes_by_key


@pytest.fixture(scope="module")
def releases(spark):
    return [
        make_manifest(
            spark,
            [(*key, text) for key in CHANGE_CASES for text in CHANGE_CASES[key][i]],
        )
        for i in (0, 1)
    ]


def test_diff_reports_exactly_the_changed_documents(releases):
    previous, current = releases
    assert changes(current, previous) == {
        key: change for key, (_, _, change) in CHANGE_CASES.items() if change
    }
    assert changes(previous, previous) == {}


def test_diff_with_empty_corpus_reports_all_added_or_removed(spark, releases):
    empty_manifest = make_manifest(spark, [])
    keys = [key for key, (texts, _, _) in CHANGE_CASES.items() if texts]
    assert changes(releases[0], empty_manifest) == dict.fromkeys(keys, "added")
    assert changes(empty_manifest, releases[0]) == dict.fromkeys(keys, "removed")


def test_diff_rejects_manifests_with_different_fields(releases):
    with pytest.raises(ValueError, match="different fields"):
        releases[1].changes_since(replace(releases[0], fields=["text"]))
