"""Tests for license signature rules, the keyword prefilter and overlap resolution."""

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shelfpulse.llm import queries
from shelfpulse.llm.arrays import plain_words
from shelfpulse.llm.license_rules import RULES
from shelfpulse.llm.licenses import Detection, LicenseScanner, resolve_overlaps

SCANNER = LicenseScanner(RULES)


@pytest.mark.parametrize(
    "text, labels",
    [
        ("Licensed under the Apache License,\n * Version 2.0", ["apache-2.0"]),
        ("the GNU General Public License, version 3 or later", ["gpl-3.0"]),
        ("GNU Lesser General Public License v2.1", ["lgpl-2.1"]),
        ("GPLv2+ or AGPL-3.0", ["gpl-2.0", "agpl-3.0"]),
        ("CC BY-NC-SA 4.0, photos CC BY", ["cc-by-nc-sa", "cc-by"]),
        ("https://creativecommons.org/licenses/by-nd/4.0/", ["cc-by-nd"]),
        ("// SPDX-License-Identifier: MIT-0", ["mit-0"]),
        ("© 2021. Tous droits réservés", ["copyright", "all-rights-reserved"]),
        ("This is not licensed under the MIT License", []),
        ("Give 5 cc by mouth", []),
        ("submit license plates; the apache licenses", []),
    ],
)
def test_unsuppressed_detections_match_expected_labels(text, labels):
    detections = SCANNER.scan(plain_words(text.encode()))
    assert [d.label for d in detections if d.label and not d.suppressed] == labels


@settings(deadline=None, max_examples=12, suppress_health_check=list(HealthCheck))
@given(st.data())
def test_keyword_prefilter_has_no_false_negatives(data):
    for rule in RULES:
        assert f" {rule.keyword}" in " " + data.draw(
            st.from_regex(rule.pattern, fullmatch=True)
        )


def test_resolves_overlaps_by_containment_then_priority_then_rule_order():
    inner = Detection(0, "a", 90, 2, 3)
    outer = Detection(1, "b", 10, 0, 5)
    low_priority = Detection(2, "c", 20, 10, 14)
    high_priority = Detection(3, "d", 30, 13, 16)
    duplicate = high_priority._replace(rule=4)
    detections = resolve_overlaps(
        [duplicate, inner, low_priority, outer, high_priority]
    )
    assert [d.rule for d in detections if not d.suppressed] == [1, 3]
