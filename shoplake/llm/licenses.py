"""Licences of files: from their own headers or texts, else from the nearest licence file above.

Texts are compared with the standard texts and headers of known licences by the cosine
of TF-IDF vectors, over terms that occur or not.  A licence file is compared as a whole.
Elsewhere, each telling word of a text ("license", "permission", ...) is laid over the
same word of every header, and the words around it are compared, so that line breaks and
comment marks don't matter.  All of this happens within the file's row.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.tables import stored

#: Headers that licences ask for at the top of source files.
HEADERS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0""",
    "GPL-2.0": """This program is free software; you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation; either version 2 of the License, or (at
        your option) any later version.""",
    "GPL-3.0": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation, either version 3 of the License, or (at
        your option) any later version.""",
    "AGPL-3.0": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        Affero General Public License as published by the Free Software Foundation, either version 3 of the License,
        or (at your option) any later version.""",
    "LGPL-2.1": """This library is free software; you can redistribute it and/or modify it under the terms of the GNU
        Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License,
        or (at your option) any later version.""",
    "LGPL-3.0": """This library is free software: you can redistribute it and/or modify it under the terms of the GNU
        Lesser General Public License as published by the Free Software Foundation, either version 3 of the License,
        or (at your option) any later version.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
}
#: Names by which short notices call licences, as in "licensed under the ...".
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License"],
    "MIT": ["MIT License"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "ISC": ["ISC License"],
    "GPL-2.0": ["GNU General Public License, version 2"],
    "GPL-3.0": ["GNU General Public License, version 3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "MPL-2.0": ["Mozilla Public License, version 2.0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC0-1.0": ["CC0 1.0"],
}
#: Words by which headers are laid over a text; a header goes by the first of these that it has.
TELLING = ["spdx-license-identifier", "redistribution", "permission", "unencumbered", "license", "licensed"]
#: Names of files that license their directory and all below it.
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([.-][\w.-]+)?$"
TERM = r"[a-z0-9]+(?:[.-][a-z0-9]+)*"


def standard_texts() -> dict[str, str]:
    """The full licence texts that come with the library, by SPDX identifier."""
    return {p.stem: p.read_text() for p in sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))}


def _terms(text: str) -> list[str]:
    return re.findall(TERM, text.lower())


@dataclass(frozen=True)
class Templates:
    """What files are compared with: whole ``texts``, and ``headers`` (licence, header)."""

    texts: dict[str, str]
    headers: list[tuple[str, str]]

    @classmethod
    def standard(cls) -> Templates:
        """All texts, headers, short notices and SPDX lines of known licences.

        A text of up to 400 words also counts as a header.
        """
        texts = standard_texts()
        headers = [*HEADERS.items(), *((name, t) for name, t in texts.items() if len(_terms(t)) <= 400)]
        headers += [(name, f"licensed under {'' if called.startswith('CC') else 'the '}{called}")
                    for name, every in NAMES.items() for called in every]
        for name in sorted({*texts, *NAMES}):
            endings = ("", "-only", "-or-later") if "GPL" in name else ("",)
            headers += [(name, f"SPDX-License-Identifier: {name}{end}") for end in endings]
        return cls(texts, headers)

    @cached_property
    def weights(self) -> tuple[dict[str, float], float]:
        """Squared inverse document frequency of each template's terms, and that of any other term."""
        every = [*self.texts.values(), *(h for _, h in self.headers)]
        seen = Counter(t for text in every for t in set(_terms(text)))
        weight = lambda n: math.log((len(every) + 2) / (n + 1)) ** 2
        return {t: weight(n) for t, n in seen.items()}, weight(0)

    def _described(self, licence: str, text: str) -> dict:
        terms = _terms(text)
        told = next((t for t in TELLING if t in terms), None)
        return {"licence": licence, "terms": sorted(set(terms)), "size": len(terms), "told": told,
                "before": terms.index(told) if told else None,
                "norm": math.sqrt(sum(self.weights[0][t] for t in set(terms)))}

    def _weight(self, terms: Column) -> Column:
        """Sum of the squared weights of ``terms``.  Each is looked up in a slot of few terms."""
        known, other = self.weights
        slots: list[dict] = [{} for _ in range(len(known) + 1)]
        for t, w in known.items():
            slots[crc32(t.encode()) % len(slots)][t] = w
        table = F.from_json(F.lit(json.dumps(slots)), "array<map<string,double>>")
        slot = lambda t: F.get(table, (F.crc32(t.cast("binary")) % len(slots)).cast("int"))
        return F.aggregate(terms, F.lit(0.0), lambda total, t: total + F.coalesce(F.try_element_at(slot(t), t), F.lit(other)))

    def _likeness(self, terms: Column, template: Column) -> Column:
        """Cosine of some different terms and a template, with the template's licence."""
        shared = self._weight(F.array_intersect(terms, template["terms"]))
        cosine = F.try_divide(shared, F.sqrt(self._weight(terms)) * template["norm"])
        return F.struct(F.coalesce(cosine, F.lit(0.0)).alias("similarity"), template["licence"].alias("licence"))

    def _given(self, templates: list[dict]) -> Column:
        return F.from_json(F.lit(json.dumps(templates)), "array<struct<licence:string,terms:array<string>,size:int,"
                           "told:string,before:int,norm:double>>")

    def of_whole_text(self, terms: Column) -> Column:
        """The text that a file's ``terms`` resemble most: similarity and licence."""
        texts = self._given([self._described(*t) for t in self.texts.items()])
        return F.array_max(F.transform(texts, lambda t: self._likeness(F.array_distinct(terms), t)))

    def of_passages(self, terms: Column) -> Column:
        """The header that any passage of a file's ``terms`` resembles most: similarity and licence."""
        headers = [h for h in (self._described(*t) for t in self.headers) if h["told"]]

        def passage(at: Column, header: Column) -> Column:
            start = at - header["before"]
            first = F.greatest(start, F.lit(1))
            return F.array_distinct(F.slice(terms, first, header["size"] - (first - start)))

        def laid_over(told: str, its: Column) -> Column:
            places = F.filter(F.sequence(F.lit(1), F.size(terms)), lambda at: F.get(terms, at - 1) == told)
            return F.flatten(F.transform(places, lambda at: F.transform(its, lambda h: self._likeness(passage(at, h), h))))

        return F.array_max(F.concat(*(laid_over(told, self._given([h for h in headers if h["told"] == told]))
                                      for told in TELLING)))


def own_licence(path: Column, text: Column, terms: Column, templates: Templates, least: float) -> Column:
    """similarity and licence of what a file says itself, NULL below ``least``."""
    sure = lambda found: F.when(found["similarity"] >= least, found)
    whole = F.when(F.regexp_extract(path, r"[^/]*$", 0).rlike(LICENCE_FILE), sure(templates.of_whole_text(terms)))
    return F.when(F.size(terms) > 0, F.coalesce(whole, sure(templates.of_passages(terms))))


def _directory(path: Column) -> Column:
    return F.regexp_replace(path, r"/?[^/]*$", "")


def effective_licences(files: DataFrame, templates: Templates | None = None, least: float = 0.75) -> DataFrame:
    """The licence of each of ``files`` (path, text, ...) and where it comes from.

    A file's own header or text comes first.  A file without one takes the licence of
    the licence file in its directory or the nearest one above.  Returns the files'
    other columns, licence, similarity (of what decided) and ``origin``: ``notice``, the
    directory of the licence file, or NULL without a licence.  Columns of these names are
    replaced.  A NULL or empty text says nothing, a NULL path has no directory.  Of
    several licence files in a directory the most similar one counts.
    """
    templates = templates or Templates.standard()
    telling = "(?i)" + "|".join(TELLING)
    # Only texts with a telling word are read word by word.
    terms = F.when(F.col("text").rlike(telling), F.regexp_extract_all(F.lower("text"), F.lit(TERM), F.lit(0)))
    read = files.withColumn("__terms", terms)
    own = own_licence(F.col("path"), F.col("text"), F.col("__terms"), templates, least)
    found = stored(read.withColumns({"__own": own, "__directory": _directory(F.col("path"))})
                   .drop("text", "__terms", "licence", "similarity", "origin"), "own-licences")
    granted = (found.where(F.col("__own").isNotNull() & F.regexp_extract("path", r"[^/]*$", 0).rlike(LICENCE_FILE))
               .groupBy(F.col("__directory").alias("above")).agg(F.max("__own").alias("granted")))
    # Directories meet the licence files above them; files only meet their directory.
    steps = F.split("__directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    nearest = (found.where("__own is null and path is not null").select("__directory").distinct()
               .select("__directory", F.explode(F.array_distinct(above)).alias("above"))
               .join(granted, "above").groupBy("__directory")
               .agg(F.max(F.struct(F.length("above").alias("depth"), "above", "granted")).alias("__nearest")))
    decided = F.coalesce("__own", "__nearest.granted")
    return (found.join(nearest, "__directory", "left")
            .withColumns({"licence": decided["licence"], "similarity": decided["similarity"],
                          "origin": F.when(F.col("__own").isNotNull(), "notice").otherwise(F.col("__nearest.above"))})
            .drop("__own", "__directory", "__nearest"))
