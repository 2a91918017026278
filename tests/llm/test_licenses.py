"""Tests for license detection rules on synthetic license notices."""

import re

import pytest

from cuadra.llm.license_rules import FAMILY_RULES, RULES
from cuadra.llm.licenses import scan_licenses
from tests.llm.corpus import documents, generate_text, with_conflicting_columns

LICENSE_NOTICE_CASES = {
    None: "",
    "": "",
    "Released under the MIT License.": "mit",
    "Er kommt mit dem Zug. Submit license plates.": "",
    "Licensed under the Apache\nLicense, Version 2.0": "apache-2.0",
    "SPDX-License-Identifier: GPL-2.0-or-later": "gpl-2.0-or-later",
    "under the terms of the GNU General Public License as published by the Free Software Foundation, either "
    "version 3 of the License, or (at your option) any later version.": "gpl-3.0-or-later",
    "the GNU Lesser General Public License v2.1": "lgpl-2.1",
    "GNU Affero General Public License": "agpl",
    "Dual: GPLv3 and BSD 3-Clause": "bsd-3-clause,gpl-3.0",
    "Photo: CC BY-NC-SA 4.0": "cc-by-nc-sa-4.0",
    "https://creativecommons.org/licenses/by-sa/3.0/": "cc-by-sa-3.0",
    "Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
    "Mozilla Public License, v. 2.0": "mpl-2.0",
    "© 2020. Todos los derechos reservados.": "all-rights-reserved",
    "This file is not licensed under the MIT License but under the ISC License": "isc",
    "The engine grew to 1600 cc by 1975.": "",
    "This map is not in the public domain.": "",
}


@pytest.fixture(scope="module")
def scanned(spark):
    long_text = f"{generate_text(1, 50_000)} {'cc by ' * 3000}"
    rows = [
        *enumerate(LICENSE_NOTICE_CASES),
        *enumerate(LICENSE_NOTICE_CASES),
        (-1, long_text),
        (None, "one CC-BY-ND two"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "words", "rules", "first", "label"
    )
    results = scan_licenses(docs_df).collect()
    assert len(results) == len(LICENSE_NOTICE_CASES) + 2
    return {row.doc_id: row for row in results}


def test_best_matching_rule_determines_label(scanned):
    assert {
        text: ",".join(scanned[n].labels) for n, text in enumerate(LICENSE_NOTICE_CASES)
    } == LICENSE_NOTICE_CASES
    assert all(
        0 < row.score <= 1 if row.labels else row.score == 0 for row in scanned.values()
    )


def test_reports_suppressed_detections_with_positions(scanned):
    spans = {
        (detection.first, detection.last, detection.label, detection.suppressed)
        for detection in scanned[None].detections
    }
    assert spans == {(1, 2, "cc-by", True), (1, 3, "cc-by-nd", False)}


def test_finds_all_matches_in_long_text(scanned):
    starts = [
        detection.first
        for detection in scanned[-1].detections
        if RULES[detection.rule] in FAMILY_RULES
    ]
    assert starts == list(range(50_000, 56_000, 2))


def test_rules_are_distinct_and_well_formed():
    assert len(set(RULES)) == len(RULES) > 300
    for rule in RULES:
        assert re.compile(rule.pattern).groups == 0 and not re.fullmatch(
            rule.pattern, ""
        )
        assert rule.keywords == rule.keywords.lower() != ""
