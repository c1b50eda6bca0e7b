"""Licence passages by licence: texts, standard notices, and words that place a work under a licence.

Every passage is found by its likeness to a template (see :mod:`wellspring.llm.license_scan`). As names and
versions differ by a word or two, a match then has to hold the words that tell its licence, in order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wellspring.llm.license_scan import scan_licenses

#: Names of each licence as they follow "licensed under"; the last is its SPDX identifier.
NAMES = {
    "MIT": ["MIT License", "MIT"],
    "ISC": ["ISC License", "ISC"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "BSD-2-Clause"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "BSD-3-Clause"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "CC0-1.0": ["CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal", "CC0 1.0"],
} | {
    f"{short}-{version}": [
        f"GNU {kind}General Public License, version {number}",
        f"version {number} of the GNU {kind}General Public License",
        f"GNU {kind}General Public License v{version}",
        f"GNU {kind}General Public License {version}",
        f"GNU {short} version {number}",
        f"{short} version {number}",
        f"{short}v{number}",
        f"{short} v{number}",
        f"{short} {version}",
    ]
    for short, kind, version in [
        ("GPL", "", "2.0"), ("GPL", "", "3.0"), ("LGPL", "Lesser ", "2.1"), ("LGPL", "Lesser ", "3.0"), ("AGPL", "Affero ", "3.0"),
    ]
    for number in [version.removesuffix(".0")]
} | {
    f"CC-{code}-4.0": [f"Creative Commons {name} 4.0 International License", f"Creative Commons {name} 4.0 License", f"Creative Commons {name} 4.0", f"CC {code} 4.0"]
    for code, name in {
        "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
        "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    }.items()
}
_PLACED = ["licensed under", "licensed under a", "licensed under the", "released under", "released under the", "distributed under the", "available under the", "SPDX-License-Identifier:"]

_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
    "the following disclaimer in the documentation and/or other materials provided with the distribution."
)
_AS_IS = ' THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES'
_GNU = (
    "you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software "
    "Foundation, either version {} of the License, or (at your option) any later version."
)
#: Standard notices: licence, text, and the words that tell it.
NOTICES = [
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.', ["apache license version 2 0"]),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", ["mozilla public license v 2 0"]),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.", ["waived all copyright"]),
    ("all-rights-reserved", "All rights reserved", ["all rights reserved"]),
    *[
        (f"{short}-{version}", _GNU.format(kind, number), [f"gnu {kind.lower()}general public license", f"version {number.replace('.', ' ')} of the license"])
        for short, kind, version in [("GPL", "", "2.0"), ("GPL", "", "3.0"), ("LGPL", "Lesser ", "2.1"), ("LGPL", "Lesser ", "3.0"), ("AGPL", "Affero ", "3.0")]
        for number in [version.removesuffix(".0")]
    ],
]
#: Openings of full texts: licence, text, the words that tell it, and about how many words the full text has from there on.
TEXTS = [
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        'files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, '
        "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software "
        "is furnished to do so, subject to the following conditions:",
        ["to deal in the software without restriction"], 170,
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
        ["with or without fee is hereby granted"], 120,
    ),
    ("BSD-2-Clause", _BSD + _AS_IS, ["following conditions are met"], 190),
    (
        "BSD-3-Clause",
        f"{_BSD} 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission." + _AS_IS,
        ["neither the name of"], 220,
    ),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION", ["version 2 0 january 2004"], 1600),
    ("MPL-2.0", 'Mozilla Public License Version 2.0 1. Definitions 1.1. "Contributor" means each individual or legal entity', ["mozilla public license version 2 0"], 2450),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal", ["cc0 1 0 universal"], 1070),
    *[
        (name, f"GNU {kind} PUBLIC LICENSE Version {version}, {day} Copyright (C) {year} Free Software Foundation, Inc.", [f"gnu {kind.lower()} public license version {version.replace('.', ' ')} {day.split()[0].lower()}"], size)
        for name, kind, version, day, year, size in [
            ("GPL-2.0", "GENERAL", "2", "June 1991", "1989, 1991", 2950), ("GPL-3.0", "GENERAL", "3", "29 June 2007", "2007", 5650),
            ("LGPL-2.1", "LESSER GENERAL", "2.1", "February 1999", "1991, 1999", 4400), ("LGPL-3.0", "LESSER GENERAL", "3", "29 June 2007", "2007", 1150),
            ("AGPL-3.0", "AFFERO GENERAL", "3", "19 November 2007", "2007", 5550),
        ]
    ],
    *[
        (code, f"{names[0].removesuffix(' License')} Public License By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions", [" ".join(re.findall("[a-z0-9]+", names[2].lower())) + " international public license"], 2500)
        for code, names in NAMES.items() if code.startswith("CC-")
    ],
]
_WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")


class _Template(NamedTuple):
    license: str
    text: str
    telling: list[str]
    full: int = 0


def _templates() -> dict[str, _Template]:
    words = lambda text: " ".join(_WORD.findall(text.lower()))
    placed = [_Template(code, f"{how} {name}", [words(f"{how.split()[-1]} {name}")]) for code, names in NAMES.items() for name in names for how in _PLACED]
    return {str(i): t for i, t in enumerate([*placed, *(_Template(*t) for t in [*NOTICES, *TEXTS])])}


def _passages(text: str, matches: list[dict], templates: dict[str, _Template]) -> Iterator[tuple[str, str]]:
    """(licence, passage) of the matches that tell their licence and stand in no other licence's text."""
    spans = [m.span() for m in _WORD.finditer(text)]
    told = []
    for m in matches:
        template = templates[m["license"]]
        first, last = m["first_word"], min(m["last_word"], len(spans) - 1)
        held = " ".join(text[a:b] for a, b in spans[first : last + 1]).lower()
        if all(re.search(rf"\b{telling}\b", held) for telling in template.telling):
            told.append((first, last, template))
    for first, last, template in told:
        inside = any(t.full and t.license != template.license and a < first <= a + t.full for a, _, t in told)
        # The copyright line of a licence's text stands right before it.
        line = template.license == "all-rights-reserved" and any(t.full and 0 < a - last <= 3 for a, _, t in told)
        if not inside and not line:
            yield template.license, text[spans[first][0] : spans[last][1]]


def license_passages(docs: DataFrame, id_column: str = "doc_id", threshold: float = 0.8) -> DataFrame:
    """One row per document and licence with the ``passages`` that put it under the licence, verbatim and in order.

    ``license`` is an SPDX identifier or ``all-rights-reserved``. Full texts are told by their opening; what
    they say about other licences doesn't count, nor do bare mentions. Case, white space and marks are
    ignored. Documents without a passage, and those whose text is NULL, have no row. Repeated rows are
    scanned each.
    """
    templates = _templates()
    found = scan_licenses(docs.select(id_column, "text"), {k: t.text for k, t in templates.items()}, threshold)
    found = found.where(F.size("licenses.matches") > 0).select(id_column, "text", F.col("licenses.matches").alias("matches"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, matches in zip(*(c.to_pylist() for c in batch.columns)):
                by_license: dict[str, list[str]] = {}
                for code, passage in _passages(text, matches, templates):
                    by_license.setdefault(code, []).append(passage)
                rows += [(doc_id, code, passages) for code, passages in by_license.items()]
            ids, codes, passages = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, batch.schema.field(0).type), pa.array(codes, pa.string()), pa.array(passages, pa.list_(pa.string()))],
                names=[id_column, "license", "passages"],
            )

    return found.mapInArrow(run, StructType([docs.schema[id_column], *StructType.fromDDL("license string, passages array<string>").fields]))
