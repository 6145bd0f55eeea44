"""Short licence notices. The surrounding texts are made up."""

import pytest

from pagelens.llm import licenses

FILLER = "Some words that say nothing of the kind"
FOUND = {
    "SPDX-License-Identifier: MIT": {"MIT"},
    "// SPDX-License-Identifier: GPL-2.0-only": {"GPL-2.0"},
    "/* SPDX-License-Identifier: (Apache-2.0 OR MIT) */": {"Apache-2.0", "MIT"},
    "SPDX-License-Identifier: GPL-2.0-or-later WITH Classpath-exception-2.0 AND BSD-3-Clause": {"GPL-2.0", "BSD-3-Clause"},
    "SPDX-License-Identifier: Sleepycat and more": {"Sleepycat"},
    "License: MIT": {"MIT"},
    "# MIT License": {"MIT"},
    "The MIT License (MIT)": {"MIT"},
    "It is released under the GPL.": {"GPL"},
    "released under the GPL version 3": {"GPL-3.0"},
    "distributed under the GNU General Public License": {"GPL"},
    "Licensed under CC-BY-SA": {"CC-BY-SA"},
    "Licensed under CC-BY-SA 4.0": {"CC-BY-SA-4.0"},
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files": {"MIT"},
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met": {"BSD"},
    "available under the Eclipse Public License v. 2.0": {"EPL-2.0"},
    "Licensed under the Artistic License 2.0": {"Artistic-2.0"},
    "Distributed under the Boost Software License, Version 1.0.": {"BSL-1.0"},
    "This is not licensed under the MIT License.": set(),
    "It isn't released under the GPL.": set(),
    "The MIT museum has a license to show films": set(),
    "released under the GPL-compatible terms of nobody": set(),
}


@pytest.fixture(scope="module")
def found(spark):
    rows = [(i, f"{FILLER}\n{notice}\n{FILLER}", "x") for i, notice in enumerate(FOUND)]
    rows += [rows[0], (None, "License: MIT", "x"), (None, None, "x"), (900, "", "x"), (901, f"{FILLER} " * 30_000 + "\nLicense: ISC", "x")]
    return licenses.scan(spark.createDataFrame(rows, "doc_id bigint, text string, license string")).collect()


def test_short_notices(found):
    got = {i: {r.license for r in found if r.doc_id == i} for i in range(len(FOUND))}
    assert {notice: got[i] for i, notice in enumerate(FOUND)} == FOUND


def test_places_and_odd_rows(found):
    assert len({(r.doc_id, r.license) for r in found}) == len(found)
    rest = {(r.doc_id, r.license, r.first_word) for r in found if r.doc_id is None or r.doc_id >= len(FOUND)}
    assert rest == {(None, "MIT", 0), (901, "ISC", 240_000)}
    assert {r.first_word for r in found if r.doc_id == 0} == {11}


def test_no_documents(spark):
    assert licenses.scan(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
