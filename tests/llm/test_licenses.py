"""Tests for license detection on typical notices and potential false positives."""

import pytest

from tests.build import create_df, listed
from tests.compare import get_physical_plan
from tests.llm.corpus import create_documents_df
from tillbook.llm.licenses import scan_licenses

BSD_GRANT = """/* Copyright (c) 2020 Example. All rights reserved.
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE = (
    " * 1. Redistributions of source code must\n * retain the above copyright notice.\n"
)
BSD_BINARY = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_ENDORSEMENT = """ * 3. Neither the name of Example Inc. nor the names of its contributors may be
 * used to endorse or promote products derived from this software. */"""
BSD = BSD_GRANT + BSD_SOURCE + BSD_BINARY
MIT = """# Permission is hereby granted, free of charge, to any person obtaining
# a copy of this software, to deal in it without restriction. The above copyright notice
# and this permission notice shall be included in all copies."""
GNU = """This program is free software; you can redistribute it under the terms of the GNU {}General
Public License as published by the Free Software Foundation; either version {} of the License, or
(at your option) any later version."""
FILLER = "Nothing to see here. "

CASES = [
    (BSD + BSD_ENDORSEMENT, ["BSD-3-Clause"], "permissive"),
    (BSD, ["BSD-2-Clause"], "permissive"),
    (
        BSD + BSD_ENDORSEMENT + FILLER + BSD,
        ["BSD-2-Clause", "BSD-3-Clause"],
        "permissive",
    ),
    (BSD + FILLER * 9 + BSD_ENDORSEMENT, ["BSD-2-Clause"], "permissive"),
    (
        BSD_GRANT + BSD_BINARY + BSD_SOURCE,
        ["LicenseRef-AllRightsReserved"],
        "restricted",
    ),
    (MIT + " Released under the MIT Licence.", ["MIT"], "permissive"),
    (GNU.format("", 2), ["GPL-2.0-or-later"], "copyleft"),
    (GNU.format("Lesser ", 2.1), ["LGPL-2.1-or-later"], "copyleft"),
    (GNU.format("Affero ", 3), ["AGPL-3.0-or-later"], "copyleft"),
    (
        "Licensed under the GNU General Public License, version 3.",
        ["GPL-3.0-only"],
        "copyleft",
    ),
    (
        "SPDX-License-Identifier: MIT OR GPL-3.0-or-later",
        ["GPL-3.0-or-later", "MIT"],
        "copyleft",
    ),
    (
        "menu | home\nLICENSED UNDER THE APACHE LICENSE,\nVERSION 2.0.",
        ["Apache-2.0"],
        "permissive",
    ),
    (
        "Subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    ("Code is GPLv2.", ["GPL-2.0-only"], "copyleft"),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "restricted"),
    (
        "See creativecommons.org/licenses/by-sa/3.0/ for more",
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    ("Photo: CC BY-NC-ND", ["CC-BY-NC-ND"], "restricted"),
    ("Licensed under the Example Terms.", ["LicenseRef-Unknown"], "unknown"),
    (
        FILLER * 30_000 + "Placed in the public domain",
        ["LicenseRef-PublicDomain"],
        "public_domain",
    ),
    (
        "MIT graduates need a driving license. Er kommt mit. Submit license plates.",
        [],
        None,
    ),
    ("", [], None),
    (None, [], None),
]


@pytest.fixture(scope="module")
def scanned(spark):
    rows = [(n, text, n) for n, (text, _, _) in enumerate(CASES)]
    docs = create_df(
        spark,
        "doc_id long, text string, terms int",
        [*rows, rows[0], (None, MIT, None)],
    )
    return listed(scan_licenses(docs), "doc_id", "licenses", "terms", "sentence_ids")


@pytest.mark.parametrize("number", range(len(CASES)))
def test_detects_licenses_and_most_restrictive_terms(scanned, number):
    assert scanned[number][1:3] == CASES[number][1:]


def test_scans_duplicate_rows_and_rows_with_null_id(scanned):
    assert scanned[-2:] == [
        scanned[0],
        (None, ["MIT"], "permissive", ["mit_grant", "mit_notice"]),
    ]


def test_scan_uses_no_python_udfs_or_shuffles(spark):
    plan = get_physical_plan(
        scan_licenses(spark.range(3).selectExpr("string(id) AS text"))
    )
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
    assert scan_licenses(create_documents_df(spark, [])).count() == 0
