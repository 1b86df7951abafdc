import re
import textwrap

from corridora.llm import queries
from corridora.llm.licences import detect_licences
from tests.support.compare import assert_rows, get_executed_plan, table

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
SAMPLE_LINES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": ALL_RIGHTS_RESERVED,
}

# The copyright holder is fictitious.
COPYRIGHT_NOTICE = "Copyright (c) 2020 Example Inc. All rights reserved. "
BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: """
BSD_SOURCE_CLAUSE = (
    "1. Redistributions of source code must retain the above copyright notice. "
)
BSD_BINARY_CLAUSE = (
    "2. Redistributions in binary form must reproduce the above copyright notice. "
)
BSD_ENDORSEMENT_CLAUSE = (
    "3. No name may be used to endorse or promote products derived from this software. "
)
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of it. "
MIT_NOTICE = (
    "The above copyright notice and this permission notice shall be included in all. "
)
WARRANTY_DISCLAIMER = "THE SOFTWARE IS PROVIDED “AS IS”, WITHOUT WARRANTY OF ANY KIND."
GNU_NOTICE_TEMPLATE = """You can redistribute it and/or modify it under the terms of the GNU {}General Public
License as published by the Free Software Foundation; either version {} of the License, or (at your
option) any later version."""

CASES = {
    COPYRIGHT_NOTICE
    + BSD_GRANT
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE
    + BSD_ENDORSEMENT_CLAUSE: (["BSD-3-Clause"], "permissive"),
    COPYRIGHT_NOTICE
    + COPYRIGHT_NOTICE
    + BSD_GRANT
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE: (["BSD-2-Clause"], "permissive"),
    BSD_GRANT
    + BSD_ENDORSEMENT_CLAUSE
    + BSD_BINARY_CLAUSE
    + BSD_SOURCE_CLAUSE: ([], "unknown"),
    MIT_GRANT + MIT_NOTICE + WARRANTY_DISCLAIMER: (["MIT"], "permissive"),
    MIT_GRANT + WARRANTY_DISCLAIMER: (["MIT-0"], "permissive"),
    GNU_NOTICE_TEMPLATE.format("", "2"): (["GPL-2.0-or-later"], "copyleft"),
    GNU_NOTICE_TEMPLATE.format("Lesser ", "2.1"): (
        ["LGPL-2.1-or-later"],
        "weak_copyleft",
    ),
    GNU_NOTICE_TEMPLATE.format("Affero ", "3"): (["AGPL-3.0-or-later"], "copyleft"),
    "Released under GPLv3.": (["GPL-3.0-only"], "copyleft"),
    "Released under the GPL.": (["GPL"], "copyleft"),
    "SPDX-License-Identifier: GPL-2.0+": (["GPL-2.0-or-later"], "copyleft"),
    "SPDX-License-Identifier: Apache-2.0 OR MIT": (["Apache-2.0", "MIT"], "permissive"),
    "SPDX-License-Identifier: BSD-3-Clause": (["BSD-3-Clause"], "permissive"),
    "It is subject to the terms of the Mozilla Public Licence, v. 2.0.": (
        ["MPL-2.0"],
        "weak_copyleft",
    ),
    "Available under Creative Commons Attribution-ShareAlike 3.0.": (
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    "Licence: CC BY-NC-ND": (["CC-BY-NC-ND"], "non_commercial"),
    "Released under the MIT License. All rights reserved.": (
        ["MIT", ALL_RIGHTS_RESERVED],
        "proprietary",
    ),
    "Released under the MIT License. " * 3: (["MIT"], "permissive"),
    COPYRIGHT_NOTICE: ([ALL_RIGHTS_RESERVED], "proprietary"),
    "This is not released under the MIT License.": ([], "none"),
    "She studied at MIT and wrote about the Apache License.": ([], "none"),
    "Licensed under the Example Gardening Terms.": ([], "unknown"),
}


def test_detects_sample_document_licences_without_python_udfs(spark, data_dir):
    result_df = queries.document_licences(spark, data_dir)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result_df))
    expected = []
    for doc in table(data_dir, "documents"):
        licences = [
            SAMPLE_LINES[line]
            for line in doc["text"].split("\n")
            if line in SAMPLE_LINES
        ]
        expected.append((doc["doc_id"], ",".join(dict.fromkeys(licences))))
    assert_rows(result_df.select("doc_id", "licences"), expected)


def test_detection_uses_clauses_and_their_order_regardless_of_formatting(frame):
    comment_blocks = [
        textwrap.indent(textwrap.fill(text.upper(), 30), " * ") for text in CASES
    ]
    terms_df = frame(enumerate([*CASES, *comment_blocks])).select(
        detect_licences().alias("terms")
    )
    actual_df = terms_df.select("terms.licences", "terms.category")
    assert_rows(actual_df, [*CASES.values()] * 2, ordered=True)


def test_handles_edge_case_rows_unknown_licences_and_notice_at_end_of_long_text(
    frame, odd_rows
):
    long_text = "A notice, released under. " * 2_000
    long_text += "Licensed under Own Terms! Released under CC0."
    *edge_case_results, long_text_result = (
        row[0]
        for row in frame([*odd_rows, (1, long_text)])
        .select(detect_licences())
        .collect()
    )
    assert edge_case_results == [([], "none", [], [])] * len(odd_rows)
    assert long_text_result[:3] == (
        ["CC0-1.0"],
        "public_domain",
        ["Unknown", "UnderCC0-1.0"],
    )
    assert long_text_result.unknown == ["licensed under own terms"]
    assert frame([]).select(detect_licences()).isEmpty()
