"""Allow or block URLs using glob rules, all evaluated in a single pass over each URL."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, regexp_extract, translate

from yardmart.llm.columns import block_udf, sanitize_text, with_fields
from yardmart.llm.globs import GlobAutomaton, escape

VERDICTS = ("allow", "block")

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for canonical URLs (host + path) that fully match any of its globs.

    See :class:`GlobAutomaton` for the syntax. Example: ``ads[0-9].*/**.gif``.
    """

    verdict: str
    name: str
    globs: tuple[str, ...]

    @classmethod
    def glob(cls, verdict: str, pattern: str) -> UrlRule:
        """Create a rule from a single glob, using the pattern as its name."""
        return cls(verdict, pattern, (pattern,))

    @classmethod
    def site(cls, verdict: str, host: str, path: str = "") -> UrlRule:
        """Create a rule for a host and all its subdomains, limited to the prefix ``path``."""
        name = host.translate(_ASCII_LOWERCASE_TABLE) + path
        suffixes = ("**",) if path else ("", "/**")
        globs = (
            prefix + escape(name) + suffix
            for prefix in ("", "*.")
            for suffix in suffixes
        )
        return cls(verdict, name, tuple(globs))


def apply_url_rules(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    default: str = "allow",
    url_col: str = "url",
) -> DataFrame:
    """Add each URL's ``host``, ``path``, matched ``rule`` and ``verdict`` as columns.

    The matching rule with the longest name takes precedence, with ties broken by list order. If
    none matches, ``rule`` is null and the verdict is ``default``. A URL that is null or lacks
    ``://`` has an empty host and path. URLs are never truncated. Rows are evaluated independently
    without a shuffle, so duplicates are preserved and empty input gives empty output. Existing
    columns with the four output names are overwritten.
    """
    if unknown := {default, *(rule.verdict for rule in rules)} - set(VERDICTS):
        raise ValueError(f"A verdict must be allow or block, not {sorted(unknown)}.")
    ranked = sorted(rules, key=lambda rule: -len(rule.name))
    automaton = GlobAutomaton.compile([glob for rule in ranked for glob in rule.globs])
    outcomes = pa.array(
        [
            (None, default),
            *((rule.name, rule.verdict) for rule in ranked for _ in rule.globs),
        ],
        pa.struct({"rule": pa.string(), "verdict": pa.string()}),
    )

    def match_rules(urls: pa.Array) -> pa.Array:
        return outcomes.take(automaton.first_match(urls.to_pylist()) + 1)

    host, path = parse_host_and_path(url_col)
    outcome = block_udf(match_rules, "rule string, verdict string")(concat(host, path))
    return with_fields(pages, outcome, host=host, path=path)


def parse_host_and_path(url_col: str) -> tuple[Column, Column]:
    """Extract a URL's canonical host and path, dropping the scheme, query and fragment.

    The host follows the first ``://`` and is ASCII-lowercased. The path keeps its case.
    """
    host, path = (
        regexp_extract(sanitize_text(url_col), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase), path
