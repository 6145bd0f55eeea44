"""Wordings by which texts name their licence: phrases, file headers and full licence texts."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import product
from pathlib import Path

# One file per licence, named after it.
FULL_TEXTS = Path(__file__).parent / "license_texts"

# What stands before a licence's name. A name of one or two words needs more before it,
# so that the phrase has five words.
LINKS = ["under", "under the", "under a", "under an", "terms of the"]
VERBS = ["licensed", "released", "distributed", "available", "published", "provided"]
SUBJECTS = ["project", "software", "code", "work", "library", "package", "program", "file", "repository", "dataset", "and", "it"]

NAMES = {
    "Artistic-2.0": ["Artistic License 2.0", "Artistic License Version 2.0"],
    "Apache-2.0": ["Apache License Version 2.0", "Apache License 2.0", "Apache License v2", "Apache 2.0", "Apache Software License 2.0"],
    "BSD": ["BSD License", "BSD style License"],
    "BSD-2-Clause": ["BSD 2 Clause", "2 Clause BSD", "Simplified BSD License", "FreeBSD License", "two clause BSD"],
    "BSD-3-Clause": ["BSD 3 Clause", "3 Clause BSD", "New BSD License", "Modified BSD License", "Revised BSD License", "three clause BSD"],
    "BSL-1.0": ["Boost Software License Version 1.0", "Boost Software License 1.0", "Boost Software License"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero", "Creative Commons CC0"],
    "EPL-1.0": ["Eclipse Public License Version 1.0", "Eclipse Public License v 1.0", "Eclipse Public License 1.0", "EPL 1.0"],
    "EPL-2.0": ["Eclipse Public License Version 2.0", "Eclipse Public License v 2.0", "Eclipse Public License 2.0", "EPL 2.0"],
    "ISC": ["ISC License"],
    "MIT": ["MIT License", "MIT", "Expat License", "MIT X11 License", "MIT style License"],
    "MPL-1.1": ["Mozilla Public License Version 1.1", "Mozilla Public License 1.1", "MPL 1.1"],
    "MPL-2.0": ["Mozilla Public License Version 2.0", "Mozilla Public License v 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "Unlicense": ["Unlicense"],
    "Zlib": ["zlib License"],
}
GNU = {"AGPL": ("Affero ", ["3"]), "GPL": ("", ["1", "2", "3"]), "LGPL": ("Lesser ", ["2.1", "3"])}
# Names without a version, for licences that have several.
UNVERSIONED = {
    "Apache": ["Apache License", "Apache Software License"],
    "Artistic": ["Artistic License"],
    "EPL": ["Eclipse Public License"],
    "GPL": ["GNU General Public License", "GNU GPL", "GPL"],
    "LGPL": ["GNU Lesser General Public License", "GNU LGPL", "LGPL"],
    "MPL": ["Mozilla Public License", "MPL"],
}
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution ShareAlike",
    "BY-NC": "Attribution NonCommercial",
    "BY-ND": "Attribution NoDerivatives",
    "BY-NC-SA": "Attribution NonCommercial ShareAlike",
    "BY-NC-ND": "Attribution NonCommercial NoDerivatives",
}
OPENING = (
    "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions "
    "of this Creative Commons {} 4.0 International Public License"
)


def _names() -> Iterator[tuple[str, str]]:
    yield from ((k, name) for k, names in NAMES.items() for name in names)
    for short, (kind, versions) in GNU.items():
        for v in versions:
            key, full = f"{short}-{v}" if "." in v else f"{short}-{v}.0", f"GNU {kind}General Public License"
            names = [f"{full} {w}{v}" for w in ("version ", "v", "v ", "")]
            names += [f"{gnu}{short}{w}{v}" for gnu, w in product(("", "GNU "), (" version ", " v", "v", " ", ""))]
            yield from ((key, name) for name in names)
    yield from (("AGPL-3.0", name) for name in ("GNU Affero General Public License", "GNU AGPL"))
    yield "LGPL-2.0", "GNU Library General Public License"
    for (short, full), v in product(CREATIVE_COMMONS.items(), ("2.0", "2.5", "3.0", "4.0")):
        apart = re.sub("(Share|Non|No)(?=[A-Z])", r"\1 ", full)
        for name in {f"CC {short} {v}", f"Creative Commons {full} {v}", f"Creative Commons {apart} {v}"}:
            yield f"CC-{short}-{v}", name


def short_names() -> dict[str, str]:
    """Licences by all their names, in lower case with single spaces. One that has
    several versions goes by its name alone where none is given."""
    names = [*_names(), *((k, name) for k, own in UNVERSIONED.items() for name in own)]
    for short, full in CREATIVE_COMMONS.items():
        names += [(f"CC-{short}", f"CC {short}"), (f"CC-{short}", f"Creative Commons {full}")]
    names += [(key, key) for key, _ in names]
    plain = {" ".join(re.findall("[a-z0-9]+", name.lower())): key for key, name in names}
    return plain | {name.replace("license", "licence"): key for name, key in plain.items()}


def _phrases(name: str) -> Iterator[str]:
    """The name after each link, with as many words before it as make five."""
    for link in LINKS:
        phrase = f"{link} {name}"
        short = 5 - len(re.findall(r"\w+", phrase))
        if short <= 0:
            yield phrase
        elif link != "terms of the":
            before = {1: VERBS, 2: [f"is {v}" for v in VERBS], 3: [f"{s} is {v}" for s, v in product(SUBJECTS, VERBS[:2])]}
            yield from (f"{b} {phrase}" for b in before[short])


def _headers() -> Iterator[tuple[str, str]]:
    for short, kind, v in [("AGPL-3.0", "Affero ", "3"), ("GPL-1.0", "", "1"), ("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"),
                           ("LGPL-2.0", "Library ", "2"), ("LGPL-2.1", "Lesser ", "2.1"), ("LGPL-3.0", "Lesser ", "3")]:
        for either in ("either ", ""):
            yield short, (
                f"under the terms of the GNU {kind}General Public License as published by the Free Software Foundation, "
                f"{either}version {v} of the License"
            )
        yield short, f"This work is licensed under the GNU {kind}General Public License, version {v}"
        yield short, f"under version {v} of the GNU {kind}General Public License as published by"
    yield "BSD", (
        "Redistribution and use in source and binary forms, with or without modification, "
        "are permitted provided that the following conditions are met"
    )
    yield "MIT", (
        "Permission is hereby granted, free of charge, to any person obtaining a copy "
        "of this software and associated documentation files"
    )
    yield "BSD", "Use of this source code is governed by a BSD-style license"
    yield "MIT", "Use of this source code is governed by an MIT-style license"
    for dual in ("Apache License, Version 2.0", "Apache 2.0", "Apache-2.0 license"):
        yield "MIT", f"{dual} or the MIT license"
        yield "MIT", f"{dual} or MIT license"


def wordings() -> list[tuple[str, str]]:
    """(licence, wording) pairs, each of five words or more."""
    found = [(k, p) for k, name in _names() for p in _phrases(name)]
    found += [(k, p.replace("License", "Licence")) for k, p in found if "License" in p]
    found += _headers()
    found += [(f"CC-{short}-4.0", OPENING.format(name)) for short, name in CREATIVE_COMMONS.items()]
    found += [(path.stem, path.read_text(encoding="utf-8")) for path in sorted(FULL_TEXTS.glob("*.txt"))]
    return list(dict.fromkeys(found))
