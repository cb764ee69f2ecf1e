"""Test license detection on the sample corpus and on wording not seen in training."""

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    make_edge_case_corpus,
    generate_text,
    collect_texts,
)
from tillroll.llm.corpus import read_corpus
from tillroll.llm.licenses import fit_license_model, license_scan, scan_licenses

SAMPLE_NOTICES = {
    "Apache": "Apache License",
    "CC-BY-NC": "CC BY-NC",
    "GPL": "GNU General Public License",
    "MIT": "MIT License",
    "proprietary": "All rights reserved",
}

# The copyright holders and the unknown license are fictional.
PARAGRAPHS = {
    "The code in this folder is offered under the MIT licence, see the file COPYING.": "MIT",
    "Copyright 2020 Ann Example. All rights reserved. Licensed under the Apache License.": "Apache",
    "You may copy it under the terms of the GNU Lesser General\nPublic License, version 2.": "LGPL",
    "This server is covered by the GNU Affero General Public License.": "AGPL",
    "// SPDX-License-Identifier: GPL-2.0-or-later": "GPL",
    "Photo by Bo Example, shared under CC BY-SA 2.0.": "CC-BY-SA",
    "Redistribution and use in source and binary forms, with or without\nmodification, are "
    "permitted provided that these conditions are met:": "BSD",
    "© 2021 Example Press. ALL RIGHTS RESERVED": "proprietary",
    "This work is licensed under the Hollowmere Community License, version 7.": "unknown",
    "After a year at MIT she lost her pilot's license.": None,
    "The general public has rights to all of the reserved seats under the roof.": None,
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_license_model(make_edge_case_corpus(spark))


def test_detects_licenses_in_sample_corpus(spark, tables):
    texts = collect_texts(read_corpus(spark, tables))
    rows = license_scan(spark, tables).collect()
    assert len(rows) == len(texts) and any(row.families for row in rows)
    for row in rows:
        expected = [
            family
            for family, notice in SAMPLE_NOTICES.items()
            if notice in texts[row.doc_id]
        ]
        assert row.families == ",".join(expected) and row.license in (
            expected or ["none"]
        )


def test_handles_unseen_wording_unknown_licenses_and_hard_negatives(spark, model):
    texts = {
        i: f"{generate_text(i, 40)}\n{text}\n\n{generate_text(0, 9)}"
        for i, text in enumerate(PARAGRAPHS)
    }
    actual = {
        texts[doc_id]
        .encode()[finding.start : finding.end]
        .decode()
        .strip(): finding.family
        for doc_id, findings in scan_licenses(
            make_corpus(spark, texts), model
        ).collect()
        for finding in findings
    }
    assert actual == {text: family for text, family in PARAGRAPHS.items() if family}


def test_handles_edge_cases_and_empty_input(spark, model):
    texts = EDGE_CASE_TEXTS | {
        8: EDGE_CASE_TEXTS[8] + "\nReleased under the BSD License."
    }
    families = scan_licenses(make_edge_case_corpus(spark, texts), model).select(
        "doc_id", "findings.family"
    )
    assert dict(families.collect()) == dict.fromkeys(texts, []) | {8: ["BSD"]}
    empty_docs = make_corpus(spark, {})
    assert not scan_licenses(empty_docs, fit_license_model(empty_docs)).collect()
