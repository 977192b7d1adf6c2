"""Tests for detecting licence notices in prose and source files. The copyright holders are fictional."""

import re

import pytest

from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    create_documents,
    create_edge_case_documents,
    prose,
)
from tests.support import assert_same_rows
from tillhouse.llm.license_rules import FAMILIES, RULES, SENTENCE_PATTERNS
from tillhouse.llm.license_scan import find_licenses

BSD_GRANT = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE = (
    " * 1. Redistributions of source code must retain the above copyright notice.\n"
)
BSD_BINARY = " * 2. Redistributions in binary form must reproduce the above\n *    copyright notice.\n"
BSD_ENDORSE = """ * 3. Neither the name of Acme Inc. nor the names of its contributors may be used to endorse or
 *    promote products derived from this software without specific prior written permission.
"""
WARRANTY_DISCLAIMER = ' * THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS "AS IS" AND ANY WARRANTIES ARE DISCLAIMED.\n'
COPYRIGHT_NOTICE = "/* Copyright (c) 2019 Acme Inc. All rights reserved.\n"
MIT = """# Permission is hereby granted, free of charge, to any person obtaining a
# copy of this software, to deal in it without restriction.
#
# The above copyright notice and this permission notice shall be included in all copies.
"""
GPL = """You can pass this program on and/or modify it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or (at your option) any later version."""

CASES = {
    "Released under the MIT License.": (["MIT"], "permissive"),
    "RELEASED  UNDER THE **MIT** LICENCE!": (["MIT"], "permissive"),
    "It was released. Under the MIT dome, they cheered for their rights.": ([], "none"),
    'Licensed under the Apache License, Version 2.0 (the "License").': (
        ["Apache-2.0"],
        "permissive",
    ),
    "Licenced under CC BY-NC-SA 4.0": (["CC-BY-NC-SA-4.0"], "non_commercial"),
    "Available under a Creative Commons Attribution-ShareAlike licence.": (
        ["CC-BY-SA"],
        "copyleft",
    ),
    "This file is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "// SPDX-License-Identifier: GPL-3.0-or-later": (["GPL-3.0-or-later"], "copyleft"),
    "Released under LGPLv2.1\nPublished under the MIT license": (
        ["LGPL-2.1", "MIT"],
        "copyleft",
    ),
    GPL: (["GPL-2.0-or-later"], "copyleft"),
    MIT: (["MIT"], "permissive"),
    COPYRIGHT_NOTICE: (["All-Rights-Reserved"], "restricted"),
    COPYRIGHT_NOTICE
    + BSD_GRANT
    + BSD_SOURCE
    + BSD_BINARY
    + BSD_ENDORSE
    + WARRANTY_DISCLAIMER: (["BSD-3-Clause"], "permissive"),
    COPYRIGHT_NOTICE
    + BSD_GRANT
    + BSD_SOURCE
    + BSD_BINARY
    + WARRANTY_DISCLAIMER: (["BSD-2-Clause"], "permissive"),
    BSD_GRANT + BSD_BINARY + BSD_SOURCE + WARRANTY_DISCLAIMER: ([], "unknown"),
    BSD_GRANT
    + BSD_SOURCE
    + " * Send us a postcard.\n"
    + BSD_BINARY
    + WARRANTY_DISCLAIMER: ([], "unknown"),
    "This is not licensed under the MIT License.": ([], "unknown"),
    "Licensed under the Apache License, Version 2.5.": ([], "unknown"),
    "Released under the Mitford licence.": ([], "unknown"),
    "Wir fahren mit dem Rad.": ([], "none"),
    f"{LONG_TEXT}\nThis work is in the public domain.\n{prose(1)}": (
        ["Public-Domain"],
        "public_domain",
    ),
}


@pytest.mark.overlapped
def test_detects_licenses_by_sentence_sequence(spark):
    rows = find_licenses(create_documents(spark, CASES)).orderBy("doc_id").collect()
    assert {
        text: (row.licenses, row.family) for text, row in zip(CASES, rows, strict=True)
    } == CASES
    assert rows[-1].sentence_ids == ["prose", "public-domain", "prose"]


@pytest.mark.overlapped
def test_edge_case_rows_have_no_license(spark):
    actual_df = find_licenses(create_edge_case_documents(spark)).selectExpr(
        "doc_id", "size(licenses)", "family", "size(sentence_ids)"
    )
    assert_same_rows(
        actual_df, [(doc_id, 0, "none", 0) for doc_id, _ in EDGE_CASE_TEXTS]
    )


def test_rules_reference_only_known_sentences_and_families():
    for rule in RULES:
        assert (
            rule.family in FAMILIES
            and set(re.findall(r"(\w[\w:.-]*) ", rule.sequence))
            <= SENTENCE_PATTERNS.keys()
        )
