"""Test sentence-based detection of license notices. The copyright holders named here are fictional."""

from collections import Counter

from linklore.llm import queries
from linklore.llm.licenses import scan_licenses
from tests.llm.corpora import assert_conflicting_columns_preserved, documents

BSD = """/* Copyright (c) 2019 Example Makers. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright
 *    notice in the documentation.
"""
ENDORSEMENT = """ * 3. No name may be used to endorse or promote products derived from this
 *    software without specific prior written permission.
"""
MIT_PERMISSION = "Permission is hereby granted, free of charge, to any person obtaining a copy of it. "
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies. "

CASES = [
    ("Some words without a stop\nReleased under the MIT License.", "MIT", ["MIT"]),
    ("RELEASED UNDER THE\n# MIT LICENCE", "MIT", ["MIT"]),
    (
        'Licensed under the Apache License, Version 2.0 (the "License");',
        "Apache-2.0",
        ["Apache-2.0"],
    ),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        "GPL-3.0",
        ["GPL-3.0"],
    ),
    (
        "Distributed under the GNU Lesser General Public License v2.1",
        "LGPL-2.1",
        ["LGPL-2.1"],
    ),
    ("Released under GPLv2.", "GPL-2.0", ["GPL-2.0"]),
    (
        "This form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "MPL-2.0",
        ["MPL-2.0"],
    ),
    ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0", ["CC-BY-NC-4.0"]),
    (
        "Available under a Creative Commons Attribution-ShareAlike 3.0 licence.",
        "CC-BY-SA-3.0",
        ["CC-BY-SA-3.0"],
    ),
    (
        "// SPDX-License-Identifier: MIT OR Apache-2.0",
        "Apache-2.0",
        ["Apache-2.0", "MIT"],
    ),
    (
        "Released under the MIT License. Parts are licensed under GPL 3.",
        "GPL-3.0",
        ["GPL-3.0", "MIT"],
    ),
    (
        "© 2020 Example Makers\nAll rights reserved.",
        "All-Rights-Reserved",
        ["All-Rights-Reserved"],
    ),
    (
        "All rights reserved. Released under the MIT License.",
        "MIT",
        ["MIT", "All-Rights-Reserved"],
    ),
    (BSD, "BSD-2-Clause", ["BSD-2-Clause"]),
    (BSD + ENDORSEMENT, "BSD-3-Clause", ["BSD-3-Clause"]),
    (MIT_PERMISSION + "Anything may stand between. " + MIT_NOTICE, "MIT", ["MIT"]),
    (MIT_NOTICE + MIT_PERMISSION, "unknown", []),
    ("This is not licensed under the MIT License.", "unknown", []),
    ("Licensed under the Example Makers' own terms.", "unknown", []),
    ("Der Hund geht mit. It was released under pressure.", "none", []),
    ("word " * 500_000 + "Released under the ISC license.", "ISC", ["ISC"]),
    ("", "none", []),
    (None, "none", []),
]


def test_detects_license_notices(spark):
    result = scan_licenses(
        documents(spark, enumerate(text for text, _, _ in CASES))
    ).collect()
    assert [(row.license, row.licenses) for row in sorted(result)] == [
        case[1:] for case in CASES
    ]
    assert_conflicting_columns_preserved(result)


def test_adds_sentence_ids_and_category_to_each_row(spark):
    result = scan_licenses(
        documents(spark, [(None, BSD), (1, BSD), (1, BSD)])
    ).collect()
    sentence_ids = [
        "copyright",
        "rights-reserved",
        "bsd-permission",
        "bsd-source",
        "bsd-binary",
    ]
    assert [(row.category, row.sentence_ids) for row in result] == [
        ("permissive", sentence_ids)
    ] * 3


def test_handles_empty_input(spark):
    assert scan_licenses(documents(spark, [])).count() == 0


def test_scans_sample_without_python_udfs_or_shuffle(spark, sample_dir, capsys):
    result = queries.license_scan(spark, sample_dir)
    result.explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
    texts = [
        row.text or ""
        for row in queries.read_table(spark, sample_dir, "documents").collect()
    ]
    license_counts = Counter(name for row in result.collect() for name in row.licenses)
    assert license_counts["MIT"] == sum(
        "under the MIT License" in text for text in texts
    )
    assert license_counts["Apache-2.0"] == sum(
        "under the Apache License, Version 2.0" in text for text in texts
    )
