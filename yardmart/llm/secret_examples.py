"""Synthetic labelled findings to bootstrap training until manually reviewed ones are available.

All values are randomly generated in publicly documented formats. None is a real credential.
"""

from __future__ import annotations

import random
import string
import textwrap
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from yardmart.llm.secret_features import DICTIONARY, find_candidates

_HEX_CHARS = "0123456789abcdef"
_UPPER_ALPHANUMERIC = string.ascii_uppercase + string.digits
_ALPHANUMERIC = string.ascii_letters + string.digits
_BASE64 = _ALPHANUMERIC + "+/"
_URL_SAFE = _ALPHANUMERIC + "-_"
# Token formats of well-known issuers, as (prefix, length after the prefix, alphabet).
_ISSUER_TOKEN_FORMATS = (
    ("AIza", 35, _URL_SAFE),
    ("AKIA", 16, _UPPER_ALPHANUMERIC),
    ("AKIA", 16, string.ascii_uppercase + "234567"),
    ("ASIA", 16, _UPPER_ALPHANUMERIC),
    ("ghp_", 36, _ALPHANUMERIC),
    ("glpat-", 20, _URL_SAFE),
    ("hf_", 34, string.ascii_letters),
    ("sk-", 48, _ALPHANUMERIC),
    ("sk_live_", 24, _ALPHANUMERIC),
    ("xoxb-", 46, _ALPHANUMERIC + "-"),
)
_SECRET_NAMES = "access_token api_key apiKey auth_token client_secret secret SECRET_KEY token".split()
_PASSWORD_NAMES = "DB_PASSWORD passphrase passwd password Password pwd".split()
_NON_SECRET_NAMES = (
    "cache_key checksum commit digest etag id public_key request_id sha256 uuid".split()
)
_ASSIGNMENT_TEMPLATES = (
    "{}={}",
    "{} = {}",
    '{} = "{}"',
    "{}='{}'",
    "{}: {}",
    '"{}": "{}",',
)
_GENERIC_PATHS = (
    "",
    "",
    "",
    "web",
    "src/client.py",
    "config/settings.yml",
    "deploy/prod.env",
)
_EXAMPLE_PATHS = (
    "README.md",
    "docs/setup.md",
    "examples/demo.py",
    "tests/fixtures/keys.json",
)
_CHECKSUM_PATHS = ("CHANGELOG", "go.sum", "manifest.json", "package-lock.json")


def generate_synthetic_findings(
    spark: SparkSession, num_lines: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate findings with ``value``, ``before``, ``after``, ``path`` and ``is_secret``."""
    generator = _SyntheticLineGenerator(seed)
    rows = []
    for i in range(num_lines):
        is_secret = i % 5 < 2
        line, path = generator.leak() if is_secret else generator.look_alike()
        prefix = generator.prose()
        suffix = generator.prose()
        for match in find_candidates(line):
            context = {
                "before": f"{prefix} {match.before}",
                "after": f"{match.after} {suffix}",
            }
            rows.append(
                {"value": match.value, **context, "path": path, "is_secret": is_secret}
            )
    return spark.createDataFrame(pa.Table.from_pylist(rows))


class _SyntheticLineGenerator(random.Random):
    """Generates random lines containing either a credential or a likely false positive."""

    WORDS = sorted(DICTIONARY)

    def leak(self) -> tuple[str, str]:
        prefix, length, alphabet = self.choice(_ISSUER_TOKEN_FORMATS)
        issuer_token = prefix + self.characters(alphabet, length)
        jwt = "eyJ" + ".".join(
            self.characters(_URL_SAFE, size) for size in (33, 90, 43)
        )
        pem_body = textwrap.fill(self.characters(_BASE64, 16 << self.randrange(6)), 64)
        pem_label = self.choice(("", "EC ", "OPENSSH ", "RSA ")) + "PRIVATE KEY"
        lines = (
            issuer_token,
            issuer_token,
            jwt,
            f"-----BEGIN {pem_label}-----\n{pem_body}\n-----END {pem_label}-----",
            self.assigned(_SECRET_NAMES, issuer_token),
            self.assigned(_SECRET_NAMES, self.opaque()),
            self.assigned(_SECRET_NAMES, self.opaque()),
            self.assigned(_PASSWORD_NAMES, self.opaque()),
            self.assigned(_PASSWORD_NAMES, self.password()),
            f"Authorization: Bearer {self.opaque()}",
            f"postgres://{self.choice(self.WORDS)}:{self.password()}@db.example.com",
        )
        return self.choice(lines), self.choice(_GENERIC_PATHS * 3 + _EXAMPLE_PATHS)

    def look_alike(self) -> tuple[str, str]:
        prefix, length, alphabet = self.choice(_ISSUER_TOKEN_FORMATS)
        masked_body = self.choice("xX0") * length
        example_body = self.characters(alphabet, length - 7) + "EXAMPLE"
        generic_lines = (
            self.opaque(),
            self.identifier(),
            "-".join(self.nonsense() for _ in range(self.randint(2, 5))),
            "/".join([self.nonsense(), self.nonsense(), str(self.randrange(10**5))]),
            self.characters(string.digits, self.randint(16, 24)),
            str(uuid.UUID(int=self.getrandbits(128))),
            prefix + self.choice((masked_body, example_body)),
            self.assigned(_NON_SECRET_NAMES, self.opaque()),
            f"{self.choice(_NON_SECRET_NAMES)} {self.opaque()}",
            self.assigned(
                _SECRET_NAMES, self.choice((prefix + masked_body, self.identifier()))
            ),
            self.assigned(_SECRET_NAMES + _PASSWORD_NAMES, self.placeholder()),
            self.assigned(_SECRET_NAMES + _PASSWORD_NAMES, self.placeholder()),
            f"{self.choice(('key', 'secret', 'token'))}: {self.nonsense()}",
            f"postgres://user:{self.placeholder()}@db.example.com",
        )
        path_specific_cases = (
            (
                f"example {self.assigned(_SECRET_NAMES, self.opaque())}",
                self.choice(_EXAMPLE_PATHS),
            ),
            (self.assigned(["key"], self.opaque()), self.choice(_CHECKSUM_PATHS)),
        )
        path = self.choice(_GENERIC_PATHS * 3 + _EXAMPLE_PATHS + _CHECKSUM_PATHS)
        return self.choice(
            [*((line, path) for line in generic_lines), *path_specific_cases]
        )

    def assigned(self, names: list[str], value: str) -> str:
        return self.choice(_ASSIGNMENT_TEMPLATES).format(self.choice(names), value)

    def characters(self, alphabet: str, length: int) -> str:
        return "".join(self.choices(alphabet, k=length))

    def opaque(self) -> str:
        length = self.choice((self.randint(16, 48), self.randint(16, 24), 32, 40, 64))
        return self.characters(
            self.choice(
                (_HEX_CHARS, _HEX_CHARS, _ALPHANUMERIC, _BASE64, _UPPER_ALPHANUMERIC)
            ),
            length,
        )

    def password(self) -> str:
        memorable = f"{self.nonsense().title()}{self.randrange(10**4)}{self.choice(('', '!', '#'))}"
        generated = self.characters(
            self.choice((_HEX_CHARS, _ALPHANUMERIC + "!#%*")), self.randint(8, 20)
        )
        return self.choice((memorable, memorable.lower(), generated, generated))

    def identifier(self) -> str:
        words = [self.word() for _ in range(self.randint(2, 5))]
        joined = self.choice("_-/.").join(words)
        return self.choice(
            (joined, joined.upper(), "".join(map(str.title, words)), joined + "_v2")
        )

    def placeholder(self) -> str:
        name = "_".join(self.sample(self.WORDS, self.randint(1, 3)))
        templates = (
            "{} <{}> ${{{}}} ${} {{{{{}}}}} your_{}_here settings.{} {}()".split()
        )
        values = [
            template.format(self.choice((name, name.upper()))) for template in templates
        ]
        return self.choice(
            [*values, self.choice("x*X") * self.randint(6, 32), "1234567890abcdef"]
        )

    def nonsense(self) -> str:
        syllables = range(self.randint(1, 4))
        return "".join(
            self.characters("bcdghlmnrst", 2) + self.choice("aeiou") for _ in syllables
        )

    def word(self) -> str:
        return self.choice(self.WORDS) if self.random() < 0.6 else self.nonsense()

    def prose(self) -> str:
        return " ".join(self.nonsense() for _ in range(self.randint(0, 3)))
