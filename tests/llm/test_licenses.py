"""Test license detection, which matches the sentences of a notice in order."""

import pytest

from tests.comparing import assert_rows_equal, get_executed_plan
from tests.llm.samples import documents
from tests.samples import read_rows
from wordtide.llm import queries
from wordtide.llm.licenses import scan_licenses

BSD = [
    "Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that:",
    "1. Redistributions of source code must retain the above copyright\n *    notice.",
    "2. Redistributions in binary form must reproduce the above copyright notice.",
    "3. The name of the author may not be used to endorse or promote products derived from this software.",
]
GPL_HEADER = """\
# This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}General
# Public License as published by the Free Software Foundation; either version {} of the License{}."""
OR_LATER_CLAUSE = ", or (at your option) any later version"

NOTICES = {
    "Released under the MIT License.": ["MIT"],
    "junk | without | stops\nLICENCED UNDER THE APACHE LICENCE, VER. 2.0": [
        "Apache-2.0"
    ],
    "This file is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": [
        "MPL-2.0"
    ],
    "Licensed under CC BY-NC 4.0.": ["CC-BY-NC"],
    "Available under the Creative Commons Attribution-ShareAlike License.": [
        "CC-BY-SA"
    ],
    "Published under CC BY 4.0.": ["CC-BY"],
    "Distributed under GPLv3+.": ["GPL-3.0-or-later"],
    "// SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache-2.0", "MIT"],
    "All rights reserved. Some prose. Released under the MIT License.": [
        "MIT",
        "all-rights-reserved",
    ],
    "Tous droits r\xe9serv\xe9s.": ["all-rights-reserved"],
    GPL_HEADER.format("", 2, ""): ["GPL-2.0"],
    GPL_HEADER.format("", 3, OR_LATER_CLAUSE): ["GPL-3.0-or-later"],
    GPL_HEADER.format("Lesser ", 2.1, OR_LATER_CLAUSE): ["LGPL-2.1-or-later"],
    GPL_HEADER.format("Affero ", 3, ""): ["AGPL-3.0"],
    "\n * ".join(BSD): ["BSD-3-Clause"],
    "\n * ".join(BSD[:3]): ["BSD-2-Clause"],
    "\n * ".join(reversed(BSD)): [],
    "This is not licensed under the MIT License.": [],
    "They were released under guard. The MIT License came up later.": [],
    "I studied under a professor at MIT and lost my driving licence.": [],
    "word " * 300_000 + "Released under the ISC license": ["ISC"],
    "": [],
    None: [],
}

STORED_NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": (
        "GPL-3.0",
        "copyleft",
    ),
    "Licensed under CC BY-NC 4.0.": ("CC-BY-NC", "noncommercial"),
    "Licensed under the Apache License, Version 2.0.": ("Apache-2.0", "permissive"),
    "Released under the MIT License.": ("MIT", "permissive"),
    "All rights reserved.": ("all-rights-reserved", "proprietary"),
}


@pytest.fixture(scope="module")
def scanned(spark):
    return {
        row.doc_id: row
        for row in scan_licenses(documents(spark, enumerate(NOTICES))).collect()
    }


@pytest.mark.parametrize(("doc_id", "licenses"), list(enumerate(NOTICES.values())))
def test_detects_licenses_in_notice(scanned, doc_id, licenses):
    assert scanned[doc_id].licenses == licenses
    assert scanned[doc_id].license == next(iter(licenses), None)


def test_scans_rows_independently_without_shuffle(spark):
    rows = [(None, "All rights reserved.")] * 2 + [(None, "Nothing.")]
    result = scan_licenses(spark.createDataFrame(rows, "doc_id BIGINT, text STRING"))
    assert_rows_equal(
        result.select("category", "sentence_ids"),
        [("proprietary", ["rights-reserved"])] * 2 + [(None, [])],
    )
    assert "Exchange" not in get_executed_plan(result)


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).collect() == []


def test_detects_notices_in_stored_documents_without_false_positives(
    spark, medium_tables
):
    def get_expected_license(text):
        return next(
            (
                license_info
                for notice, license_info in STORED_NOTICES.items()
                if notice in text
            ),
            (None, None),
        )

    expected = [
        (row["doc_id"], *get_expected_license(row["text"]))
        for row in read_rows(medium_tables, "documents")
    ]
    assert_rows_equal(
        queries.license_scan(spark, medium_tables).select(
            "doc_id", "license", "category"
        ),
        expected,
    )
