"""Licence passages: each notice names its licence, and near ones don't."""

from __future__ import annotations

import random

from tests.llm.cases import documents, prose
from wellspring.llm.license_notices import NAMES, NOTICES, TEXTS, license_passages

GNU = "This program is free software{} you can redistribute it and/or modify\n * it under the terms of the GNU {}General Public License as published by\n * the Free Software Foundation; either version {} of the License, or\n * (at your option) any later version."
CASES = {
    "Released under the MIT License.": ["MIT"],
    "SPDX-License-Identifier: MIT": ["MIT"],
    "// SPDX-License-Identifier: BSD-3-Clause": ["BSD-3-Clause"],
    "This work is licensed under the GNU General Public License, version 3.": ["GPL-3.0"],
    "This work is licensed under the GNU General Public License, version 1.": [],
    "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    "Licensed under CC BY-NC-SA 4.0": ["CC-BY-NC-SA-4.0"],
    "Licensed under CC BY-NC-SA 3.0": [],
    "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.": ["CC-BY-NC-SA-4.0"],
    "Licensed under the Apache License, Version 2.0.": ["Apache-2.0"],
    "Licensed under the Apache License, Version 1.1.": [],
    "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy": ["MPL-2.0"],
    GNU.format(":", "", "3"): ["GPL-3.0"],
    GNU.format(";", "", "2"): ["GPL-2.0"],
    GNU.format(";", "Lesser ", "2.1"): ["LGPL-2.1"],
    GNU.format(":", "Affero ", "3"): ["AGPL-3.0"],
    "All rights reserved.": ["all-rights-reserved"],
    "We went to MIT and saw GPL code": [],
    "Copyright (c) 2020, A B\nAll rights reserved.\n\n" + TEXTS[2][1]: ["BSD-2-Clause"],
    "Copyright (c) 2020, A B. All rights reserved. " + TEXTS[3][1]: ["BSD-3-Clause"],
    TEXTS[1][1].upper(): ["ISC"],
    "Released under the MIT License. All rights reserved.": ["MIT", "all-rights-reserved"],
}


def test_each_notice_names_its_licence(spark):
    rng = random.Random(6)
    texts = list(CASES) + [f"{prose(rng, 40)}\n\n{t}\n\n{prose(rng, 40)}" for t in CASES]
    wanted = list(CASES.values()) * 2
    # A licence's own text speaks of others.
    agpl = next(t for code, t, *_ in TEXTS if code == "AGPL-3.0")
    texts.append(f"{agpl} {prose(rng, 900)} combine it with a work licensed under version 3 of the GNU General Public License into one")
    wanted.append(["AGPL-3.0"])
    texts += [t for _, t, *_ in [*NOTICES, *TEXTS]]
    wanted += [[code] for code, *_ in [*NOTICES, *TEXTS]]
    found: dict[int, list[str]] = {i: [] for i in range(len(texts))}
    for r in license_passages(documents(spark, [(i, t, 1) for i, t in enumerate(texts)], ", license int")).collect():
        found[r["doc_id"]].append(r["license"])
        assert r["passages"] and all(p in texts[r["doc_id"]] for p in r["passages"])
    wrong = {texts[i][:90]: (found[i], w) for i, w in enumerate(wanted) if sorted(found[i]) != sorted(w)}
    assert not wrong, list(wrong.items())


def test_every_name(spark):
    rows = [(i, f"It is released under the {name}, as you know", code) for i, (code, name) in enumerate((c, n) for c, names in NAMES.items() for n in names)]
    got = {r["doc_id"]: r["license"] for r in license_passages(documents(spark, rows, ", code string")).collect()}
    assert not {name: got.get(i) for i, name, code in rows if got.get(i) != code}
    assert license_passages(documents(spark, [(1, None), (2, "")])).count() == 0
