"""Detection rules for the parts of a credential: identifiers, secrets and endpoints."""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
CERTAIN_KINDS = ("assign", "access", "hex")
KINDS = (*CERTAIN_KINDS, IDENTIFIER, SECRET, ENDPOINT)
MIN_ENTROPY_BITS = 3.5

# A scope ends at a blank line, a configuration section header or a document separator.
SCOPE_BREAK_PATTERN = re.compile(r"\n[ \t\r]*(?=\n|\[[^\[\]\n]+\][ \t\r]*\n|---)")
ASSIGNMENT_PATTERN = r"""["']? *[:=] *["']?"""
PLACEHOLDER_PATTERN = re.compile(r"[$<{%].*|[*x.]+|none|null|true|false", re.IGNORECASE)


def _is_high_entropy(token: str) -> bool:
    entropy = -sum(
        count * math.log2(count / len(token)) for count in Counter(token).values()
    ) / len(token)
    has_mixed_chars = all(
        any(map(predicate, token))
        for predicate in (str.isdigit, str.islower, str.isupper)
    )
    return has_mixed_chars and entropy >= MIN_ENTROPY_BITS


def _is_not_placeholder(value: str) -> bool:
    return not PLACEHOLDER_PATTERN.fullmatch(value)


@dataclass(frozen=True)
class DetectionRule:
    """A regex rule whose capture group is validated by ``accepts``.

    High-confidence (``certain``) rules report the full match; low-confidence rules report only the group.
    """

    kind: str
    role: str
    pattern: str
    accepts: Callable[[str], bool] = _is_not_placeholder

    @property
    def certain(self) -> bool:
        return self.kind in CERTAIN_KINDS


# Each pattern must behave identically in Python and in RE2, which is used to prefilter the texts.
DETECTION_RULES = (
    DetectionRule(
        "assign",
        SECRET,
        rf"(?i:password|passwd|secret|token|api_?key){ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        lambda value: len(value) >= 8,
    ),
    DetectionRule("access", IDENTIFIER, r"(AKIA[A-Z0-9]{12,})"),
    DetectionRule("hex", SECRET, r"([0-9a-f]{32,})"),
    DetectionRule(
        IDENTIFIER,
        IDENTIFIER,
        rf"(?i:user(?:_?name)?|login|uid|(?:client|account|app|key|tenant)_?s?id){ASSIGNMENT_PATTERN}([\w.@-]{{3,}})",
    ),
    DetectionRule(IDENTIFIER, IDENTIFIER, r"://([^\s:/@]+):[^\s/@]+@"),
    DetectionRule(SECRET, SECRET, r"://[^\s:/@]*:([^\s/@]+)@"),
    DetectionRule(
        SECRET,
        SECRET,
        rf"""(?i:pass(?:word|wd|phrase)?|pwd|secret|token|key){ASSIGNMENT_PATTERN}([^\s"',;]{{4,}})""",
    ),
    DetectionRule(SECRET, SECRET, r"([A-Za-z0-9+/_-]{20,}=*)", _is_high_entropy),
    DetectionRule(
        ENDPOINT,
        ENDPOINT,
        r"""://(?:[^\s/@]*@)?([A-Za-z0-9](?:[^\s"'<>,;()]*[A-Za-z0-9/])?)""",
    ),
    DetectionRule(
        ENDPOINT,
        ENDPOINT,
        rf"(?i:host(?:name)?|server|endpoint){ASSIGNMENT_PATTERN}([\w-]+(?:\.[\w-]+)+(?::[0-9]+)?)",
    ),
)


def find_credential_parts(
    text: str, rules: Iterable[DetectionRule]
) -> list[tuple[str, int, int, bool, str, int]]:
    """Return ``(kind, start, end, certain, role, scope)`` for each credential part in ``text``.

    Low-confidence parts contained in a high-confidence part or an endpoint are dropped.
    """
    candidates = {
        (*match.span(0 if rule.certain else 1), rule.certain, rule.role, rule.kind)
        for rule in rules
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if rule.accepts(match[1])
    }
    scope_breaks = (
        [match.start() for match in SCOPE_BREAK_PATTERN.finditer(text)]
        if candidates
        else []
    )
    parts, covered_end = [], 0
    sorted_candidates = sorted(
        candidates, key=lambda part: (part[0], -part[1], not part[2], part[3:])
    )
    for start, end, certain, role, kind in sorted_candidates:
        if certain or end > covered_end:
            parts.append(
                (kind, start, end, certain, role, bisect_right(scope_breaks, start))
            )
        if certain or role == ENDPOINT:
            covered_end = max(covered_end, end)
    return parts
