"""Licences of small made-up source trees, with headers as they stand in real files."""

import math
import re
import textwrap
from collections import Counter

import pytest

from shoplake.llm.licenses import HEADERS, TERM, Templates, effective_licences, standard_texts

FILES = "path string, text string"


def licences(spark, files):
    return {r.path: (r.licence, r.origin) for r in effective_licences(spark.createDataFrame(files, FILES)).collect()}


def commented(text, mark, width=60):
    return "\n".join(mark + line for line in textwrap.wrap(" ".join(text.split()), width))


def test_headers_in_source_files(spark):
    texts = standard_texts()
    code = "\n\nimport os\n\ndef run(path):\n    return [os.path.join(path, f) for f in os.listdir(path)]\n" * 5
    files = [(name, "#!/bin/sh\n" + commented("Copyright 2020 Ann Example. " + h, mark) + code)
             for (name, h), mark in zip(HEADERS.items(), ["# ", " * ", "// ", ";; ", "-- ", "% ", "\t"])]
    files += [(name, code + commented("Copyright (c) 2021, Ann Example " + texts[name], " * ", 72) + code)
              for name in ("MIT", "BSD-2-Clause", "BSD-3-Clause", "ISC", "Unlicense")]
    assert {p: l for p, (l, _) in licences(spark, files).items()} == {p: p for p, _ in files}


def test_whole_licence_files_and_lines(spark):
    files = [(f"{name}/LICENSE", f"{name}\n\nCopyright (c) 1999 Ann Example\n\n{text}") for name, text in standard_texts().items()]
    spdx = {"a": ("/* SPDX-License-Identifier: MIT */ int x;", "MIT"), "b": ("# SPDX-License-Identifier: GPL-2.0-or-later", "GPL-2.0"),
            "c": ("Code released under the MIT license.", "MIT"), "d": ("x\nLicensed under CC BY-NC 4.0.\ny", "CC-BY-NC-4.0"),
            "e": ("This work is licensed under the\nGNU General Public License, version 3.", "GPL-3.0"),
            "f": ("the license of this work is under the table", None), "g": ("ask for permission to license dogs", None),
            "h": ("SPDX-License-Identifier: Proprietary-1", None), "i": ("Your driving license, version 2, is valid", None)}
    got = {p: l for p, (l, _) in licences(spark, files + [(p, t) for p, (t, _) in spdx.items()]).items()}
    assert got == {f"{n}/LICENSE": n for n in standard_texts()} | {p: l for p, (_, l) in spdx.items()}


def test_licences_come_from_above(spark):
    mit, apache = standard_texts()["MIT"], HEADERS["Apache-2.0"]
    files = [("r/LICENSE", mit), ("r/a/b/f.py", "code"), ("r/a/COPYING.txt", apache), ("r/g.py", apache), ("r/h", ""),
             ("q/f", None), (None, "x"), ("r/LICENSE-notes/x", "x"), ("LICENSE", "none at all"), ("r/h", "")]
    df = spark.createDataFrame([(p, t, 7, p) for p, t in files], FILES + ", similarity int, above string")
    rows = effective_licences(df).collect()
    assert len(rows) == len(files) and all(r.above == r.path for r in rows)
    assert {r.path: (r.licence, r.origin) for r in rows} == {
        "r/LICENSE": ("MIT", "notice"), "r/a/b/f.py": ("Apache-2.0", "r/a"), "r/a/COPYING.txt": ("Apache-2.0", "notice"),
        "r/g.py": ("Apache-2.0", "notice"), "r/h": ("MIT", "r"), "q/f": (None, None), None: (None, None),
        "r/LICENSE-notes/x": ("MIT", "r"), "LICENSE": (None, None)}
    assert effective_licences(df.limit(0)).count() == 0


def test_similarity_is_the_cosine_of_weighted_terms(spark):
    templates = Templates({"A": "one two license three", "B": "two four"}, [("A", "under license one"), ("B", "license b")])
    every = [set(re.findall(TERM, t.lower())) for t in [*templates.texts.values(), *(h for _, h in templates.headers)]]
    seen = Counter(t for terms in every for t in terms)
    cosine = lambda a, b: sum(w(t) for t in a & b) / math.sqrt(sum(map(w, a)) * sum(map(w, b)))
    w = lambda t: math.log(6 / (seen[t] + 1)) ** 2
    files = [("LICENSE", "One, two license other"), ("x", "all under license two and one")]
    got = {r.path: (r.licence, r.similarity) for r in effective_licences(spark.createDataFrame(files, FILES), templates, 0.1).collect()}
    assert got["LICENSE"] == ("A", pytest.approx(cosine({"one", "two", "license", "other"}, every[0])))
    assert got["x"] == ("A", pytest.approx(cosine({"under", "license", "two"}, every[2])))


def test_a_very_long_text_is_read_to_its_end(spark):
    found = licences(spark, [("x", "word " * 300_000 + HEADERS["MPL-2.0"]), ("y", " " * 1_000_000 + "license")])
    assert found == {"x": ("MPL-2.0", "notice"), "y": (None, None)}
