"""Patterns for detecting PII: validated formats that serve as seeds, and looser candidate matches."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")
PREFILTER_PATTERN = r"[0-9@]|[\[(]at[\])]"
CONTEXT_CHARACTERS = 48

# A run of characters that does not start an address also matches, with the capture group unset. Failing
# the match instead would make the regex engine retry at each character of the run, in quadratic time.
EMAIL_PATTERN = re.compile(
    r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"
)
IP_PATTERN = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

CANDIDATE_PATTERN = re.compile(
    r"""(?<![\w.%+:-])(?:
        [\w.%+-]++ (?:@|[ ]?[\[(]at[\])][ ]?) [\w-]++ (?:(?:\.|[ ]?[\[(]dot[\])][ ]?) [\w-]++)*+
      | [+(]?[0-9]++ (?:(?:[ ./-]|\)[ -]?|[ ]\() [0-9]++)++ \w*+
      | \w++ (?:(?:[.-]|::?) \w++)*+
    )""",
    re.VERBOSE,
)
IDENTIFIER_HINT_PATTERN = re.compile(r"@|[\[(]at[\])]|[0-9](?:[^0-9]*+[0-9]){3}")
MIN_CANDIDATE_LENGTH = 6
CONTEXT_WORD_PATTERN = re.compile(r"[^\W\d_]+")


class Mention(NamedTuple):
    """The span of an identifier in a text. ``kind`` is set only for seeds."""

    kind: str | None
    start: int
    end: int


def find_mentions(text: str) -> list[Mention]:
    """Return the seeds, followed by the candidates that do not overlap any seed."""
    mentions = list(find_seeds(text))
    seeds = sorted(mentions, key=lambda seed: seed.start)
    starts = [seed.start for seed in seeds]
    max_ends = [0, *accumulate((seed.end for seed in seeds), max)]
    for match in CANDIDATE_PATTERN.finditer(text):
        start, end = match.span()
        if end - start >= MIN_CANDIDATE_LENGTH and IDENTIFIER_HINT_PATTERN.search(
            match[0]
        ):
            if max_ends[bisect_left(starts, end)] <= start:
                mentions.append(Mention(None, start, end))
    return mentions


def find_seeds(text: str) -> Iterator[Mention]:
    """Yield the leftmost matches of each format that pass validation. Invalid matches are not rescanned."""
    valid_matches = (
        (
            match
            for match in EMAIL_PATTERN.finditer(text if "@" in text else "")
            if match[1]
        ),
        (
            match
            for match in IP_PATTERN.finditer(text)
            if match[1] and all(map(_is_octet, match[0].split(".")))
        ),
        (
            match
            for match in CARD_PATTERN.finditer(text)
            if _is_card_number(_extract_digits(match[0]))
        ),
        (
            match
            for match in PHONE_PATTERN.finditer(text)
            if 9 <= len(_extract_digits(match[0])) <= 15
        ),
    )
    for kind, matches in zip(KINDS, valid_matches, strict=True):
        yield from (Mention(kind, *match.span()) for match in matches)


def extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return a mention's context patterns: one or two adjacent words on its line, with ``_`` for the mention."""
    before = text[max(0, start - CONTEXT_CHARACTERS) : start].rpartition("\n")[2]
    after = text[end : end + CONTEXT_CHARACTERS].partition("\n")[0]
    left = CONTEXT_WORD_PATTERN.findall(before.lower())
    right = CONTEXT_WORD_PATTERN.findall(after.lower())
    contexts = (
        (left[-1:], []),
        (left[-2:], []),
        (left[-1:], right[:1]),
        ([], right[:2]),
    )
    return sorted(
        {
            " ".join([*prefix, "_", *suffix])
            for prefix, suffix in contexts
            if prefix or suffix
        }
    )


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_octet(digits: str) -> bool:
    significant = digits.lstrip("0")
    return len(significant) <= 3 and int(significant or 0) <= 255


def _is_card_number(digits: list[int]) -> bool:
    """Return whether the number has 13 to 19 digits and passes the Luhn check."""
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 13 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0
