"""The license notices in this file are synthetic test data and do not grant any license."""

import random
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from bandwatch.llm.licenses import LicenseRule, scan_licenses, load_default_rules
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)

BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted if this notice is provided with the distribution."""

NOTICES = {
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0"],
    "SPDX-License-Identifier: MIT-0": ["mit-0"],
    "See https://creativecommons.org/licenses/by-nc-sa/4.0/.": ["cc-by-nc-sa"],
    "Photo: CC BY-NC 4.0. Text: CC-BY 3.0": ["cc-by", "cc-by-nc"],
    "Creative Commons Attribution-NonCommercial-NoDerivatives": ["cc-by-nc-nd"],
    "the GNU Lesser General\nPublic License, version 2.1": ["lgpl-2.1"],
    "GNU General Public License as published by the FSF, either version 3": ["gpl-3.0"],
    "GNU Affero General Public License": ["agpl"],
    "Dual: the MIT License or the Apache License, Version 2.0": ["apache-2.0", "mit"],
    "Copyright (c) 2020 Nobody. ALL RIGHTS RESERVED.": ["copyright", "reserved"],
    "Alle Rechte vorbehalten. Tous droits réservés.": ["reserved"],
    BSD: ["bsd"],
    f"{BSD} THIS SOFTWARE IS PROVIDED AS IS.": ["bsd-2-clause"],
    f"{BSD} No name may be used to endorse or promote products.": ["bsd-3-clause"],
    "Submit license forms to the general public; acc by noon, cc bye, all rights reservedé": [],
}


def test_detects_licenses_in_notices(spark):
    result = scan_licenses(documents(spark, enumerate(NOTICES))).collect()
    assert {row.text: row.licenses for row in result} == NOTICES
    assert all((0 < row.license_score <= 1) == bool(row.licenses) for row in result)


@settings(max_examples=300, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.data())
def test_keyword_prefilter_has_no_false_negatives(data):
    for rule in data.draw(
        st.lists(st.sampled_from(load_default_rules()), min_size=8, max_size=8)
    ):
        assert rule.keyword in data.draw(
            st.from_regex(rule.pattern, fullmatch=True)
        ).split(" ")


def test_detections_match_brute_force(spark):
    rng = random.Random(0)
    words = " ".join(NOTICES).split()
    texts = [
        " ".join(
            word
            for start in rng.sample(range(len(words)), 6)
            for word in words[start : start + 9]
        )
        for _ in range(100)
    ]
    rules = load_default_rules()
    for row in scan_licenses(documents(spark, enumerate(texts))).collect():
        normalized = " ".join(re.findall(r"[^\W_]+", row.text.lower()))
        expected = {
            (rule.pattern, normalized[: match.start()].count(" "))
            for rule in rules
            for match in re.finditer(rf"(?<!\S)(?:{rule.pattern})(?!\S)", normalized)
        }
        assert {
            (detection.pattern, detection.start) for detection in row.detections
        } == expected


def test_resolves_identical_spans_by_priority_and_keeps_partial_overlaps(spark):
    rules = [
        LicenseRule("first", "a", "a b", 0.2),
        LicenseRule("second", "b", "a b", 0.9),
        LicenseRule("next", "c", "b c", 0.5),
    ]
    (row,) = scan_licenses(documents(spark, [(1, "a b c")]), rules).collect()
    assert (row.licenses, row.license_score) == (["first", "next"], 0.5)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "cc by"),
        (None, "cc by"),
        (3, f"{generate_text(1, 300_000)} cc_by"),
    ]
    result = scan_licenses(with_conflicting_columns(documents(spark, rows))).collect()
    assert_conflicting_columns_preserved(result)
    assert [row.n_words for row in result] == [0, 0, 2, 2, 300_002]
    starts = [[detection.start for detection in row.detections] for row in result]
    assert starts == [[], [], [0], [0], [300_000]]
    assert scan_licenses(documents(spark, [])).collect() == []
