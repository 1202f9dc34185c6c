"""Licences of files: stated in the file itself, or inherited from the nearest directory above."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatebook.llm.tables import stored

#: Name, kind, kind of work, version and date.
GNU_LICENSES = (
    ("GPL-2.0", "General", "program", "2", "June 1991"),
    ("GPL-3.0", "General", "program", "3", "29 June 2007"),
    ("LGPL-2.0", "Library General", "library", "2", "June 1991"),
    ("LGPL-2.1", "Lesser General", "library", "2.1", "February 1999"),
    ("LGPL-3.0", "Lesser General", "library", "3", "29 June 2007"),
    ("AGPL-3.0", "Affero General", "program", "3", "19 November 2007"),
)
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
#: Names and texts of common licences: notices in files, and openings of licence files.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                   "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    *((f"CC-{short}-{v}", f"Licensed under CC {short} {v}") for short in CREATIVE_COMMONS for v in ("4.0", "3.0", "2.5", "2.0")),
    *((f"CC-{short}-{v}", f"This work is licensed under a Creative Commons {long} {v} {kind} License")
      for short, long in CREATIVE_COMMONS.items()
      for v, kind in (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic"))),
    ("CC0-1.0", "Licensed under CC0 1.0"),
    ("CC0-1.0", "Creative Commons CC0 1.0 Universal"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    *((name, f"This work is licensed under the GNU {kind} Public License, version {v}") for name, kind, _, v, _ in GNU_LICENSES),
    *((name, f"GNU {kind} Public License Version {v}, {date}") for name, kind, _, v, date in GNU_LICENSES),
    *((name, f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} "
             f"Public License as published by the Free Software Foundation, either version {v} of the License, or (at your "
             "option) any later version.") for name, kind, work, v, _ in GNU_LICENSES),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            'documentation files (the "Software"), to deal in the Software without restriction'),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Unlicense", "Released under the Unlicense"),
)
#: Conditions that turn the two-clause BSD licence, which opens with the same words, into a longer one.
BSD_CONDITIONS = (
    ("BSD-4-Clause", re.compile(r"(?i)all\W+advertising\W+materials")),
    ("BSD-3-Clause", re.compile(r"(?i)neither\W+the\W+names?\W+of")),
)
TERM = re.compile(r"[^\W_]+(?:\.\d+)*")
VERSION = re.compile(r"(?i)\bv(?:ersion)?\W*(\d+(?:\.\d+)*)|\b(\d+\.\d+)\b")
#: Files of these names state the licence of their directory.
LICENSE_FILE = r"(?i)^(un)?licen[sc]e|^copying"


def terms(text: str) -> Counter[str]:
    return Counter(TERM.findall(text.lower()))


def versions(text: str) -> set[str]:
    """The version numbers in a text, 2.0 as 2."""
    return {re.sub(r"(\.0)+$", "", a or b) for a, b in VERSION.findall(text)}


def rarity(files: DataFrame, vocabulary: Sequence[str], text: str = "text") -> dict[str, float]:
    """The inverse document frequency of every word of ``vocabulary`` over all files."""
    words = F.split(F.lower(F.col(text)), r"[^\p{L}\p{N}.]+|\.(?!\d)")
    known = F.array_intersect(words, F.array(*map(F.lit, vocabulary)))
    counts = {r.word: r.n for r in files.select(F.explode(known).alias("word")).groupBy("word").agg(F.count("*").alias("n")).collect()}
    total = files.count()
    return {w: 1 + math.log((1 + total) / (1 + counts.get(w, 0))) for w in vocabulary}


def stated_license(files: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES, min_cosine: float = 0.75,
                   text: str = "text") -> DataFrame:
    """Add ``own_license``, ``license_score`` and ``license_text`` to every file.

    Each line and each paragraph of the whole text is compared with each
    template by the cosine of their word counts, weighted by rarity.  The best
    one of at least ``min_cosine`` counts, ties go to the first in the text.
    A section that names other versions than the template doesn't match it.
    Words that no template has weigh as much as an average one that some have.
    A null or empty text states none.  The columns replace others of these names.
    """
    counted = [(name, terms(t)) for name, t in templates]
    weight = rarity(files, sorted({w for _, c in counted for w in c}), text)
    average = sum(weight.values()) / len(weight)
    square = lambda counts: sum((n * weight.get(w, average)) ** 2 for w, n in counts.items())
    models = [(name, math.sqrt(square(c)), versions(t)) for (name, c), (_, t) in zip(counted, templates)]
    products: dict[str, list[tuple[int, float]]] = {}
    for at, (_, c) in enumerate(counted):
        for w, n in c.items():
            products.setdefault(w, []).append((at, n * weight[w] ** 2))
    # A text without any of a template's heaviest words can't reach the least cosine.
    heavy = set()
    for _, c in counted:
        rest = square(c)
        for word in sorted(c, key=lambda w: (-c[w] * weight[w], -len(w), w)):
            if rest < min_cosine**2 * square(c):
                break
            heavy.add(word)
            rest -= (c[word] * weight[word]) ** 2
    rare = re.compile("|".join(map(re.escape, sorted(heavy))))

    def best(content: str) -> tuple[str | None, float, str | None]:
        found = (None, 0.0, None)
        if not rare.search(content.lower()):
            return found
        lines = content.split("\n")
        paragraphs = (p for p in re.split(r"\n\s*\n", content) if "\n" in p)
        for section in (*lines, *paragraphs):
            if not rare.search(section.lower()):
                continue
            counts = terms(section)
            size, common = math.sqrt(square(counts)), [0.0] * len(models)
            for w, n in counts.items():
                for at, product in products.get(w, ()):
                    common[at] += n * product
            for (name, length, stated), product in zip(models, common):
                if product < min_cosine * size * length or product <= (found[1] + 1e-12) * size * length:
                    continue
                if not stated or not (named := versions(section)) or stated & named:
                    found = (name, min(1.0, product / (size * length)), section)
        if found[0] == "BSD-2-Clause":
            found = (next((name for name, condition in BSD_CONDITIONS if condition.search(content)), found[0]), *found[1:])
        return found

    @F.pandas_udf("own_license string, license_score double, license_text string")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([best(t or "") for t in batch], columns=["own_license", "license_score", "license_text"])

    return files.withColumn("own_license", scan(F.col(text))).withColumns({
        "license_score": F.col("own_license.license_score"), "license_text": F.col("own_license.license_text"),
        "own_license": F.col("own_license.own_license"),
    })


def directory(path: Column) -> Column:
    """The directory of a path; empty for a file at the top."""
    return F.regexp_replace(path, r"(^|/)[^/]*$", "")


def inherited_licenses(files: DataFrame) -> DataFrame:
    """Give files that state no licence the one of the nearest directory above that has a licence file.

    ``files`` holds ``path`` and the columns of ``stated_license``.  Of several
    licence files in a directory the one that is most like its template counts,
    then the first by path.  Adds ``license`` and ``license_from``: the
    directory that it comes from, or null if the file states it itself or
    there is none.  A file without a path can inherit nothing.
    """
    name = F.regexp_extract("path", r"[^/]*$", 0)
    owners = files.where(name.rlike(LICENSE_FILE) & F.col("own_license").isNotNull()).groupBy(
        directory(F.col("path")).alias("owner")
    ).agg(F.min_by("own_license", F.struct(-F.col("license_score"), "path")).alias("inherited"))
    folders = files.where(F.col("own_license").isNull() & F.col("path").isNotNull()).select(directory(F.col("path")).alias("folder")).distinct()
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = folders.select("folder", F.explode(F.array_distinct(above)).alias("owner")).join(owners, "owner").groupBy("folder").agg(
        F.max_by("inherited", F.length("owner")).alias("inherited"), F.max_by("owner", F.length("owner")).alias("owner")
    )
    missing = F.col("own_license").isNull()
    return files.join(nearest, missing & (directory(F.col("path")) == nearest["folder"]), "left").select(
        *(files[c] for c in files.columns if c not in ("license", "license_from")),
        F.coalesce(files["own_license"], nearest["inherited"]).alias("license"), nearest["owner"].alias("license_from"),
    )


def file_licenses(files: DataFrame) -> DataFrame:
    """``path``, ``license``, ``license_from``, ``license_score`` and ``license_text`` of every file with a ``path`` and a ``text``."""
    stated = stated_license(files.select("path", "text")).select("path", "own_license", "license_score", "license_text")
    return inherited_licenses(stored(stated)).drop("own_license")
