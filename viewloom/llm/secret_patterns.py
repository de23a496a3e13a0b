"""Regex-based secret detection. Matches are always reported and also label the tagger's training examples."""

import re
from typing import NamedTuple


class Span(NamedTuple):
    """A range of text in code points, with an exclusive ``end``."""

    kind: str
    start: int
    end: int


# Maps each kind to a regex whose last group captures the secret, and the secret's minimum length.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}

# Kind assigned to spans detected only by the tagger.
TAGGER_KIND = "tagged"


def find_pattern_spans(text: str, kind: str, whole_matches: bool = False) -> list[Span]:
    """Return the leftmost non-overlapping matches, excluding those whose secret is too short.

    Each span covers the secret. With ``whole_matches``, it also covers the name the secret is assigned to.
    """
    pattern, min_length = PATTERNS[kind]
    matches = (
        match
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match.groups()[-1]) >= min_length
    )
    return [
        Span(kind, *match.span(0 if whole_matches else match.lastindex))
        for match in matches
    ]
