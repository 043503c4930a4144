"""Classify from the surrounding words whether an insult is addressed to the reader, or only reported or quoted."""

import re
from collections.abc import Sequence

CONTEXTS = ("plain", "addressed", "reported", "quoted")
# Alphanumeric words, allowing single masking characters inside, as in "id*ot".
LETTERS = re.compile(r"[^\W_]+(?:[*@$!][^\W_]+)*")

_WINDOW = 8
# Maximum distance in words from the subject to the reporting verb, as in "I have always said".
_MAX_SUBJECT_DISTANCE = 3
_OPENS_QUOTE = re.compile(r"""[(\[]?["'“‘„«»]""")
_CLOSES_QUOTE = re.compile(r"""["'”’“»«]\W{0,3}$""")
_ENDS_SENTENCE = re.compile(r"[.!?]\W{0,3}$")
# Reporting verbs, nouns that introduce a mentioned word, and first- and second-person pronouns,
# in English, German, French and Spanish.
_REPORTING_VERBS = frozenset(
    "said says wrote called quoted sagte schrieb nannte écrit traité dijo llamó".split()
)
_MENTION_NOUNS = frozenset("word term insult slur wort mot palabra".split())
_FIRST_PERSON_WORDS = frozenset("i we ich wir j je nous yo nosotros".split())
_SECOND_PERSON_WORDS = frozenset(
    "you your yourself dich dein deine toi vous tú eres usted".split()
)


def classify_context(tokens: Sequence[str], index: int) -> str:
    """Classify the window around ``tokens[index]`` as one of ``CONTEXTS``. Tokens must be lowercase.

    Authors reporting or quoting their own words are treated as endorsing them, so this counts as neither reported
    nor quoted. A reporting verb alone does not override an insult addressed to the reader.
    """
    before = tokens[max(index - _WINDOW, 0) : index]
    after = tokens[index : index + _WINDOW + 1]
    sentence_start = max(
        (i + 1 for i, token in enumerate(before) if _ENDS_SENTENCE.search(token)),
        default=0,
    )
    sentence = _extract_words(before[sentence_start:])
    subjects = [
        sentence[max(i - _MAX_SUBJECT_DISTANCE, 0) : i]
        for i, word in enumerate(sentence)
        if word in _REPORTING_VERBS
    ]
    is_first_person = bool(subjects) and not _FIRST_PERSON_WORDS.isdisjoint(
        subjects[-1]
    )
    if _is_quoted(before, after) and not is_first_person:
        return "quoted"
    if sentence and sentence[-1] in _MENTION_NOUNS:
        return "reported"
    if not _SECOND_PERSON_WORDS.isdisjoint(_extract_words([*before, *after])):
        return "addressed"
    return "reported" if subjects and not is_first_person else "plain"


def _extract_words(tokens: Sequence[str]) -> list[str]:
    return LETTERS.findall(" ".join(tokens))


def _is_quoted(before: Sequence[str], after: Sequence[str]) -> bool:
    in_quote = False
    for token in before:
        if not in_quote and (opening_quote := _OPENS_QUOTE.match(token)):
            in_quote = not _CLOSES_QUOTE.search(token, opening_quote.end())
        else:
            in_quote = in_quote and not _CLOSES_QUOTE.search(token)
    return bool(in_quote or _OPENS_QUOTE.match(after[0])) and any(
        map(_CLOSES_QUOTE.search, after)
    )
