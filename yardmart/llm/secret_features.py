"""Find candidate credentials in text and extract features for the secret classifier."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits, hexdigits
from typing import NamedTuple

CONTEXT_CHARS = 48

# Patterns that identify a credential by its surrounding syntax.
_DELIMITED_SECRET_PATTERN = (
    r"(?P<private_key>-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s\\]+"
    r"-----END [A-Z ]{0,20}PRIVATE KEY-----)"
    r"|://[\w.%-]{1,64}:(?P<url_password>[^\s/@:]+)@"
)
_ASSIGNMENT_PATTERN = (
    r"(?i:password|passwd|passphrase|pwd|secret|token|key|credentials?)[\"']? {0,4}(?:=>|:=|[:=])"
    r" {0,4}[\"']?(?P<assignment>[!#-&(-+\--:<-~]{5,}[!#-&(*+\-/-9<-~])"
)
# Any long token is also a candidate, unless it is a plain lowercase or capitalised word.
_TOKEN_PATTERN = (
    r"(?<![\w+/-])(?![A-Z]?[a-z]+(?![\w+/-]))"
    r"(?P<token>eyJ[\w-]{13,}\.[\w-]+\.[\w-]+|[\w+/-]{16,}={0,2})"
)
# Most specific first, or a long variable name would match as a token and hide its assigned value.
_CANDIDATE_PATTERNS = tuple(
    re.compile(pattern, re.ASCII)
    for pattern in (_DELIMITED_SECRET_PATTERN, _ASSIGNMENT_PATTERN, _TOKEN_PATTERN)
)
# Matches every text that contains a candidate, and runs on Arrow's much faster RE2 engine.
PREFILTER_PATTERN = (
    f"{_DELIMITED_SECRET_PATTERN}|{_ASSIGNMENT_PATTERN}"
    + r"|[0-9_+/-][\w+/-]{15}"
    + "".join(
        rf"|[A-Za-z][a-z]{{{run}}}[A-Z0-9_+/-][\w+/-]{{{14 - run}}}"
        for run in range(15)
    )
)

# Words that are common in identifiers, placeholders and prose about software.
DICTIONARY = frozenset("""
    access account admin after and api app application auth base before between bucket buffer build
    cache change check class client code config connection content context count create current
    data database default delete demo description document dummy empty enter environ environment
    error event example factory fake false field file first for format from function get group
    handler header here hidden home http image index input insert instance item key last length
    level list load local login main manager message method model module name network new next none
    not null number object option order output page parser pass password path placeholder private
    process project provider public query read record redacted replace request required resource
    response result sample secret server service session set settings size source start state
    status store stream string system table test text the this time todo token true type undefined
    update user value version view with word write your
    """.split())
# Nearby words that suggest a credential, a harmless identifier or an example, respectively.
CONTEXT_KEYWORDS = (
    frozenset(
        "access api apikey auth authorization bearer credential credentials key passphrase passwd "
        "password private pwd secret token".split()
    ),
    frozenset(
        "build cache card checksum commit digest etag fingerprint hash id integrity md order "
        "public request revision serial sha sort trace uuid version".split()
    ),
    frozenset("dummy example fake mock placeholder sample".split()),
)
# Path tokens that suggest live configuration, a checksum list or an example, respectively.
PATH_KEYWORDS = (
    frozenset(
        "conf config credentials deploy env ini pem prod properties secrets settings".split()
    ),
    frozenset("changelog checksums lock log manifest sum".split()),
    frozenset(
        "doc docs example examples fixtures mock readme sample spec test tests".split()
    ),
)
# Key prefixes used by well-known issuers.
ISSUER_PREFIXES = tuple(
    "-----BEGIN AIza AKIA ASIA eyJ gho_ ghp_ ghs_ github_pat_ glpat- hf_ npm_ pypi- rk_live_ sk- "
    "sk_live_ xoxb- xoxp-".split()
)

_CHAR_CLASS_IDS = {
    char: class_id
    for class_id, alphabet in enumerate((ascii_lowercase, ascii_uppercase, digits))
    for char in alphabet
}
_SUBWORD_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")


class Candidate(NamedTuple):
    """A potential secret, with its character offsets and same-line context."""

    kind: str
    start: int
    end: int
    value: str
    before: str
    after: str


def find_candidates(text: str) -> Iterator[Candidate]:
    """Yield all non-overlapping candidates in ``text``, from left to right."""
    for match in _iter_matches(_CANDIDATE_PATTERNS, text, 0, len(text)):
        kind = match.lastgroup
        start, end = match.span(kind)
        before = text[max(start - CONTEXT_CHARS, 0) : start].rpartition("\n")[2]
        after = text[end : end + CONTEXT_CHARS].partition("\n")[0]
        yield Candidate(kind, start, end, match[kind], before, after)


def _iter_matches(
    patterns: Sequence[re.Pattern], text: str, start: int, end: int
) -> Iterator[re.Match]:
    """Yield matches in text order, applying later patterns only between earlier captures."""
    if not patterns:
        return
    for match in patterns[0].finditer(text, start, end):
        yield from _iter_matches(
            patterns[1:], text, start, match.start(match.lastgroup)
        )
        yield match
        start = match.end(match.lastgroup)
    yield from _iter_matches(patterns[1:], text, start, end)


def extract_features(value: str, before: str, after: str, path: str) -> list[float]:
    """Return a candidate's length, character, dictionary coverage, path and context features."""
    words_before = _tokenize(before)
    words_after = _tokenize(after)
    length = max(len(value), 1)
    return [
        len(value),
        *_character_features(value),
        value.startswith(ISSUER_PREFIXES),
        sum(len(word) for word in _tokenize(value) if word in DICTIONARY) / length,
        any(word in value.lower() for word in CONTEXT_KEYWORDS[-1]),
        *(not keywords.isdisjoint(_tokenize(path)) for keywords in PATH_KEYWORDS),
        *(
            not keywords.isdisjoint(words)
            for words in (words_before[-1:], words_before[-3:-1], words_after[:2])
            for keywords in CONTEXT_KEYWORDS
        ),
        before.rstrip(" \"'").endswith((":", "=", "=>")),
        after.startswith("@"),
    ]


def _character_features(value: str) -> list[float]:
    """Return character-class transition rates, Shannon entropy and other randomness measures."""
    length = max(len(value), 1)
    num_bigrams = max(len(value) - 1, 1)
    transitions = Counter(pairwise(_CHAR_CLASS_IDS.get(char, 3) for char in value))
    codepoint_deltas = Counter(
        ord(second) - ord(first) for first, second in pairwise(value)
    )
    char_counts = Counter(value)
    return [
        *(
            transitions[first, second] / num_bigrams
            for first in range(4)
            for second in range(4)
        ),
        codepoint_deltas[0] / num_bigrams,
        codepoint_deltas[1] / num_bigrams,
        -sum(
            count / length * math.log2(count / length) for count in char_counts.values()
        ),
        sum(char_counts[char] for char in hexdigits) / length,
        sum(char_counts[char] for char in "aeiouAEIOU") / length,
        sum(char_counts[char] for char in "<>{}[]()") / length,
    ]


def _tokenize(text: str) -> list[str]:
    return [word.lower() for word in _SUBWORD_PATTERN.findall(text)]
