"""Tests for detecting exact and edited license text at any offset in a document."""

import random
from pathlib import Path

import pytest

from tests.support import make_df, collect_sorted_rows
from yardmart.llm.license_templates import TEMPLATES, LicenseTemplate
from yardmart.llm.licenses import BAND_ROWS, required_band_count, scan_licenses

MIT_GRANT = next(template.text for template in TEMPLATES if template.name == "MIT text")


def random_filler_text(rng, count):
    return " ".join(
        rng.choice(["of the", "in", f"w{rng.randrange(999)}"]) for _ in range(count)
    )


def test_band_count_bounds_false_negative_probability():
    bands = required_band_count(0.5, 1e-5)
    assert (1 - 0.5**BAND_ROWS) ** bands <= 1e-5 < (1 - 0.5**BAND_ROWS) ** (bands - 1)


def test_each_template_matches_only_itself_at_every_alignment():
    rng = random.Random(1)
    cases = [(template, offset) for template in TEMPLATES for offset in range(5)]
    texts = [
        f"{'x ' * offset}{template.text} y {random_filler_text(rng, 9 * offset)}"
        for template, offset in cases
    ]
    matches_df = scan_licenses(make_df("doc_id long, text string", enumerate(texts)))
    assert collect_sorted_rows(
        matches_df, "doc_id", "template", "containment", "first_word"
    ) == [
        (doc_id, template.name, 1.0, offset)
        for doc_id, (template, offset) in enumerate(cases)
    ]


def test_passage_has_full_containment_at_any_offset():
    rows = [(offset, "x " * offset + MIT_GRANT) for offset in range(0, 500, 7)]
    matches_df = scan_licenses(make_df("doc_id long, text string", rows))
    assert collect_sorted_rows(matches_df, "first_word", "containment") == [
        (offset, 1.0) for offset, _ in rows
    ]


def test_detects_license_from_terms_without_notice():
    license_dir = Path("/usr/share/common-licenses")
    spdx_ids = {name: name for name in ("Apache-2.0", "CC0-1.0", "LGPL-2.1", "MPL-2.0")}
    spdx_ids |= {name: f"{name}.0" for name in ("GPL-2", "GPL-3", "LGPL-3")}
    names = [*spdx_ids, "GFDL-1.3", "GPL-1", "LGPL-2", "MPL-1.1"]
    if not all((license_dir / name).exists() for name in names):
        pytest.skip("This system keeps no copies of the license texts.")
    rows = [
        (name, (license_dir / name).read_text().partition("END OF TERMS")[0])
        for name in names
    ]
    matches_df = scan_licenses(make_df("doc_id string, text string", rows))
    passage_matches_df = matches_df.filter("template LIKE '% passage'")
    assert collect_sorted_rows(passage_matches_df, "doc_id", "license") == sorted(
        spdx_ids.items()
    )


def test_scan_handles_edge_case_texts():
    rng = random.Random(2)
    edited = (
        MIT_GRANT.replace("any person", "any natural person")
        .replace("hereby ", "")
        .upper()
    )
    fragmented = f" {random_filler_text(rng, 60)} ".join(MIT_GRANT.split(", "))
    rows = [
        (1, f"{random_filler_text(rng, 40_000)}\n * ALL RIGHTS\n * RESERVED"),
        (2, edited),
        (3, fragmented),
        (
            4,
            "Released under the MIT License. Other parts are licensed under CC BY-SA 4.0",
        ),
        (4, "Released under the MIT License. " * 2000),
        (None, "all rights reserved"),
        (5, "all rights"),
        (6, "rights"),
        (7, ""),
        (8, None),
    ]
    df = make_df("doc_id long, text string", rows).selectExpr(
        "*", "1 AS license", "2 AS words"
    )
    assert collect_sorted_rows(
        scan_licenses(df), "doc_id", "license", "containment"
    ) == [
        (None, "LicenseRef-All-Rights-Reserved", 1.0),
        (1, "LicenseRef-All-Rights-Reserved", 1.0),
        (2, "MIT", 24 / 27),
        (4, "CC-BY-SA-4.0", 1.0),
        (4, "MIT", 1.0),
    ]
    assert collect_sorted_rows(scan_licenses(df.limit(0))) == []


def test_scan_supports_custom_templates():
    df = make_df("page int, body string", [(1, "Nur für: «interne Zwecke» bestimmt!")])
    custom_templates = [LicenseTemplate("Intern", "de", "für interne Zwecke")]
    assert collect_sorted_rows(
        scan_licenses(df, custom_templates, key="page", text="body")
    ) == [(1, "Intern", "de", 1.0, 1, 4, "für interne zwecke")]
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(
            df,
            [LicenseTemplate("MIT", "short", "MIT License")],
            key="page",
            text="body",
        )
