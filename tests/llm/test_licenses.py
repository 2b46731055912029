"""Test the license scan against brute-force shingle containment for every template and text."""

import re

import pytest

from newsloom.llm import jobs
from newsloom.llm.license_templates import TEMPLATES, LicenseTemplate
from newsloom.llm.licenses import LicenseScanSettings, with_licenses
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    replace_random_words,
    generate_text,
    table,
    sort_rows,
)


def _shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:], words[2:]))


def _expected_licenses(text, templates=TEMPLATES):
    text_shingles = _shingles(text)
    containment_scores = [
        (
            template,
            len(_shingles(template.text) & text_shingles)
            / len(_shingles(template.text)),
        )
        for template in templates
    ]
    max_by_family = {
        family: max(
            score for template, score in containment_scores if template.family == family
        )
        for family, _, _ in templates
    }
    return sorted(
        {
            (template.license, score)
            for template, score in containment_scores
            if score >= max(max_by_family[template.family], 0.8)
        }
    )


def _run_license_scan(spark, texts, *scan_args):
    rows = (
        with_licenses(table(spark, enumerate(texts)), *scan_args)
        .orderBy("doc_id")
        .collect()
    )
    return [row.licenses for row in rows]


def test_detects_every_template_at_every_window_offset(spark):
    texts = [
        f"{generate_text(n, n)}\n{template.text.upper()}\n{generate_text(n, n % 3)}"
        for template in TEMPLATES
        for n in range(8)
    ]
    actual = _run_license_scan(spark, texts)
    assert actual == [_expected_licenses(text) for text in texts]
    assert all(
        (template.license, 1.0) in actual[8 * i] for i, template in enumerate(TEMPLATES)
    )


def test_detects_edited_notices_that_meet_containment_threshold(
    spark, without_broadcasts
):
    # The license text is synthetic.
    templates = [LicenseTemplate("Own", "Own-1.0", generate_text(5, 60))]
    texts = [
        f"{generate_text(n, 100 + n)} {replace_random_words(templates[0].text, n, edits=n % 8)} {generate_text(n)}"
        for n in range(10, 70)
    ]
    expected = [_expected_licenses(text, templates) for text in texts]
    assert 20 < sum(map(bool, expected)) < 55
    assert _run_license_scan(spark, texts, templates) == expected


def test_distinguishes_license_variants_and_ignores_incidental_mentions(spark):
    expected_by_text = {
        "This work is licensed under the GNU General Public License, version 3.": [
            "GPL-3.0"
        ],
        f"{generate_text(1, 30_000)} Licensed under CC BY-NC 4.0. All rights reserved": [
            "All-Rights-Reserved",
            "CC-BY-NC-4.0",
        ],
        "She studied at MIT, lost her driving license and reserved all seats.": [],
    }
    assert [
        [name for name, _ in matches]
        for matches in _run_license_scan(spark, expected_by_text)
    ] == list(expected_by_text.values())


@pytest.mark.parametrize("piece", [1, 2, 3])
def test_lsh_bands_bound_false_negative_probability(piece):
    settings = LicenseScanSettings()
    rows_per_band = settings.rows_per_band(piece)
    assert (1 - (piece / settings.window) ** rows_per_band) ** settings.bands(
        piece, rows_per_band
    ) <= settings.miss_probability


def test_rejects_template_shorter_than_one_shingle(no_docs):
    with pytest.raises(ValueError, match="at least 3 words"):
        with_licenses(no_docs, [LicenseTemplate("MIT", "MIT", "MIT License")])


def test_preserves_edge_case_rows_and_handles_empty_input(odd_docs, no_docs):
    scanned_df = with_licenses(odd_docs)
    assert sort_rows(scanned_df.drop("licenses").collect()) == sort_rows(
        odd_docs.drop("licenses").collect()
    )
    assert with_licenses(no_docs).collect() == []


def test_job_reports_every_row_without_python_udfs(spark, odd_dir, capsys):
    report_df = jobs.scan_licenses(spark, odd_dir)
    assert sort_rows(report_df.collect()) == sort_rows(
        (row[0], False, [], None) for row in EDGE_CASE_ROWS
    )
    report_df.explain()
    assert "Python" not in (plan := capsys.readouterr().out) and "Arrow" not in plan
