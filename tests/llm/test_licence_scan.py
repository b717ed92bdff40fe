"""Licence scan: statements planted in invented text, and sentences that only sound like licences."""

from geoforge.llm.licence_scan import find_licences, train_licences


def test_families_and_odd_rows(spark):
    plain = [f"Row {i} of the fence was painted under a grey sky\nand left to dry." for i in range(40)]
    lines = {
        "Released under the MIT License.": "mit", "NOTE: licensed under the Apache License, version 2.0": "apache-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "gpl-3.0", "Licensed under CC BY-NC 4.0.": "cc-by-nc-4.0",
        "Licensed under CC BY 4.0.": "cc-by-4.0", "All rights reserved.": "all-rights-reserved",
        "She renewed her license in May.": None, "All rights were respected.": None,
        # Versions and variants, and wordings that the templates don't have.
        "This work is licensed under the GNU General Public License, version 2": "gpl-2.0", "Licensed under CC BY-SA 4.0": "cc-by-sa-4.0",
        "Licensed under the Apache License, Version 1.1": None, "SPDX-License-Identifier: MIT": "mit", "// SPDX-License-Identifier: GPL-2.0-only": "gpl-2.0",
        "This library is distributed under the terms of the GNU Lesser General Public License, version 2.1": "lgpl-2.1",
        "This Source Code Form is licensed under the Mozilla Public License, v. 2.0.": "mpl-2.0", "This software is released under the ISC license": "isc",
        "The data are licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.": "cc-by-sa-3.0",
        "Licensed under the GNU Affero General Public License v3.0": "agpl-3.0", "The plan was licensed under version 3 of the rules.": None,
        "Copyright 2021 A. Example. Licensed under the Apache License, Version 2.0 (the License);": "apache-2.0",
    }
    rows = [(i, t, 0) for i, t in enumerate(plain)] + [(100 + i, f"{plain[i]}\n{line}", 1) for i, line in enumerate(lines)]
    rows += [(200, None, 1), (201, "", 1), (None, "All rights reserved.", 1), (100, rows[40][1], 1), (202, "word " * 100_000 + "\nAll rights reserved.", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, licences int")
    got = find_licences(docs, train_licences(docs)).collect()
    assert len(got) == len(rows)
    found = {r.doc_id: [(x.line, x.family) for x in r.licences] for r in got}
    expected = {i: [] for i in (*range(40), 200, 201)} | {None: [(0, "all-rights-reserved")], 202: [(1, "all-rights-reserved")]}
    assert found == expected | {100 + i: [(2, f)] if f else [] for i, f in enumerate(lines.values())}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert find_licences(docs, train_licences(docs)).count() == 0
