import re

from pyspark.sql import functions as F

from shelfmark.llm.license_rules import RULES, SENTENCE_PATTERNS
from shelfmark.llm.licenses import scan_licenses
from tests.helpers import get_executed_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, prose

# Synthetic test notices based on standard license wording. They do not license anything.
BSD_START = """/* Copyright (c) 2020 Example Org. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
"""
BSD_BINARY = " * 2. Redistributions in binary form must reproduce the above\n *    copyright notice.\n"
BSD_ADVERTISING = " * 3. All advertising materials mentioning features or use of this software must say so.\n"
BSD_ENDORSEMENT = """ * 3. Neither name may be used to endorse or promote products derived from this software
 *    without specific prior written permission.\n"""
BSD_END = ' * THIS SOFTWARE IS PROVIDED "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED. */'
MIT = """# Permission is hereby granted, free of charge, to any person obtaining a copy of this software, to deal in it.
# The above copyright notice and this permission notice shall be included in all
# copies or substantial portions of the Software."""
GNU = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU {}General Public License as published by
the Free Software Foundation, either version {} of the License, or
(at your option) any later version."""

CASES = {
    BSD_START + BSD_BINARY + BSD_END: (["BSD-2-Clause"], "permissive"),
    BSD_START
    + BSD_BINARY
    + BSD_ENDORSEMENT
    + BSD_END: (["BSD-3-Clause"], "permissive"),
    BSD_START
    + BSD_BINARY
    + BSD_ADVERTISING
    + BSD_ENDORSEMENT
    + BSD_END: (["BSD-4-Clause"], "permissive"),
    BSD_START
    + BSD_ENDORSEMENT
    + BSD_BINARY
    + BSD_END: (["All-Rights-Reserved"], "proprietary"),
    BSD_START
    + "Licensees owe a fee. "
    + BSD_BINARY
    + BSD_END: (["All-Rights-Reserved"], "proprietary"),
    MIT: (["MIT"], "permissive"),
    GNU.format("", 3): (["GPL-3.0-or-later"], "copyleft"),
    GNU.format("Lesser ", 2.1): (["LGPL-2.1-or-later"], "copyleft"),
    "This work is licensed under the GNU General Public License, version 3.": (
        ["GPL-3.0"],
        "copyleft",
    ),
    "// SPDX-License-Identifier: GPL-2.0+": (["GPL-2.0-or-later"], "copyleft"),
    "This form is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "junk### without a stop\nLICENSED UNDER THE APACHE LICENCE, VERSION 2.0.": (
        ["Apache-2.0"],
        "permissive",
    ),
    "Name: x\nLicense: MIT": (["MIT"], "permissive"),
    "Licensed under CC BY-NC 4.0.": (["CC-BY-NC-4.0"], "non_commercial"),
    "Text is available under the Creative Commons Attribution-ShareAlike License 3.0": (
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    "Released under the MIT License.\nShared under CC BY-ND.\n"
    * 2: (["MIT", "CC-BY-ND"], "no_derivatives"),
    "This text is released into the public domain.": (
        ["Public-Domain"],
        "public_domain",
    ),
    "All rights reserved.": (["All-Rights-Reserved"], "proprietary"),
    "This is not licensed under the MIT License.": ([], "unknown"),
    "They lost a driving licence at MIT.": ([], "unknown"),
    "The cat is under the table mit einem Apache.": ([], "none"),
    f"{prose(0, 300_000)}\nReleased under GPLv2.\n{'license ' * 20_000}": (
        ["GPL-2.0"],
        "copyleft",
    ),
    **dict.fromkeys(EDGE_CASE_TEXTS, ([], "none")),
}


def test_scan_licenses_handles_edge_cases_duplicates_and_column_collisions(spark):
    docs_df = create_documents_df(spark, CASES).withColumns(
        {"Licenses": F.lit(1), "copy": F.explode(F.lit([1, 1]))}
    )
    scanned_df = scan_licenses(docs_df).select(
        "doc_id", "licenses", "license_category", "sentence_ids"
    )
    rows = scanned_df.collect()
    assert rows[::2] == rows[1::2]
    assert [(row.licenses, row.license_category) for row in rows[::2]] == list(
        CASES.values()
    )
    assert (
        rows[0].sentence_ids
        == "copyright rights-reserved bsd-grant bsd-source bsd-binary no-warranty".split()
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", get_executed_plan(scanned_df))


def test_rules_reference_only_defined_sentence_patterns():
    assert {
        name.rstrip("?") for rule in RULES for name in rule.sequence.split()
    } <= SENTENCE_PATTERNS.keys()
