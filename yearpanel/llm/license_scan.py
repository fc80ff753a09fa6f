"""Find license notices in texts by MinHash bands over overlapping windows.

Templates and windows of a text are sets of shingles. Each window is twice as long as the templates
that it is meant for and starts one template length after the one before, so a notice always lies in
one window whole. Bands of one MinHash register each retrieve the templates that a window may hold.
The lengths of both bound the similarity of a template to a window with its notice from below; with the
template's own registers, this sets the number of bands, so that a notice is missed once in a million times.
Templates retrieved are compared exactly, by the share of their shingles that the window holds.
All steps are Spark expressions.

Texts and windows that can't hold enough of any template are set aside first: for each template
there are words of which every sufficient match has at least one.
"""

from __future__ import annotations

import json
import math
import struct

import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
#: Chance that no band of a template agrees with a window that holds its notice.
MISSED = 1e-6
#: Licenses without a version in their names.
NAMES = (
    ("MIT", "MIT License"), ("MIT", "Expat License"), ("ISC", "ISC License"), ("Zlib", "zlib License"),
    ("BSD-2-Clause", "BSD 2-Clause License"), ("BSD-2-Clause", "2-Clause BSD License"),
    ("BSD-2-Clause", "Simplified BSD License"), ("BSD-3-Clause", "BSD 3-Clause License"),
    ("BSD-3-Clause", "3-Clause BSD License"), ("BSD-3-Clause", "New BSD License"),
    ("BSD-3-Clause", "Modified BSD License"), ("Apache-2.0", "Apache 2.0 License"),
)
#: Licenses whose names end in a version, which notices write in several ways.
VERSIONED = (
    ("Apache-2.0", "Apache License", "2.0"), ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"), ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"), ("AGPL-3.0", "GNU Affero General Public License", "3"),
    ("MPL-2.0", "Mozilla Public License", "2.0"), ("EPL-1.0", "Eclipse Public License", "1.0"),
    ("EPL-2.0", "Eclipse Public License", "2.0"), ("BSL-1.0", "Boost Software License", "1.0"),
)
#: Short names of licenses and their versions, as in "GPLv3" or "GPL-3.0".
SHORT = (
    ("GPL-2.0", "GPL", "2"), ("GPL-3.0", "GPL", "3"), ("LGPL-2.1", "LGPL", "2.1"), ("LGPL-3.0", "LGPL", "3"),
    ("AGPL-3.0", "AGPL", "3"), ("MPL-2.0", "MPL", "2.0"), ("EPL-1.0", "EPL", "1.0"), ("EPL-2.0", "EPL", "2.0"),
    ("Apache-2.0", "Apache", "2.0"),
)
#: Creative Commons licenses: the short form of the terms and the long one.
COMMONS = (
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
    ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)
#: The notice that the GNU licenses ask for, with the kind of work, the license and its version.
GNU_NOTICE = (
    "This {} is free software: you can redistribute it and/or modify it under the terms of the {} as published "
    "by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
#: The start of all BSD licenses. It means the one of two clauses, unless the third follows.
BSD_START = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met"
)
#: License notices, by SPDX identifier and form.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a "
     "copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
     "software and associated documentation files (the \"Software\"), to deal in the Software without "
     "restriction, including without limitation the rights to use, copy, modify, merge, publish, "
     "distribute, sublicense, and/or sell copies of the Software"),
    ("BSD-2-Clause", BSD_START),
    ("BSD-3-Clause", "nor the names of its contributors may be used to endorse or promote products derived from this "
     "software without specific prior written permission"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
     "fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse "
     "Public License 2.0 which is available at"),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse "
     "Public License v1.0 which accompanies this distribution"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "CC0 1.0 Universal"),
    *NAMES,
    *((license_id, f"{name} {sign}{version}") for license_id, name, version in VERSIONED + SHORT
      for sign in ("", "v", "v. ", "version ")),
    *((license_id, f"{name}v{version}") for license_id, name, version in SHORT),
    *((license_id, GNU_NOTICE.format(work, name, version)) for license_id, name, version in VERSIONED
      if name.startswith("GNU") for work in ("program", "library")),
    *((f"CC-{short}-4.0", text) for short, long in COMMONS
      for text in (f"CC {short} 4.0", f"Creative Commons {long} 4.0 International")),
)
#: A tag that names licenses by their SPDX identifiers, or a field of a manifest such as ``license = "MIT"``.
TAG = r"""\b((?i:spdx-license-identifier|licen[cs]e))["']?\s*[:=]"""
SPDX_EXPRESSION = r"""\s*["']?(\(*[A-Za-z0-9.+-]+\)*(?:\s+(?:AND|OR|WITH)\s+\(*[A-Za-z0-9.+-]+\)*)*)"""


def plain_words(text: str) -> list[str]:
    """The words of a template as ``words_of`` gives them for a column."""
    return "".join(c if c.isalnum() and c.isascii() else " " for c in text.lower()).split()


def words_of(text: Column) -> Column:
    """ASCII words and numbers in lower case; other characters part them."""
    return F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda word: word != "")


def shingles_of(words: Column, width: Column) -> Column:
    """Hash of each run of ``width`` words; a shorter text has one run."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - width + 1, F.lit(1)))
    return F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, width)))


def word_runs(words: list[str]) -> list[list[str]]:
    """Each run of five words of a template; a shorter one is a single run."""
    return [words[i : i + SHINGLE_WORDS] for i in range(max(1, len(words) - SHINGLE_WORDS + 1))]


def template_shingles(text: str) -> list[int]:
    """The different shingles of a template, hashed as ``shingles_of`` does for a column."""
    hashes = []
    for run in word_runs(plain_words(text)):
        value = 42
        for word in run:
            value = xxhash.xxh64_intdigest(word.encode(), value)
        hashes.append(value - 2**64 if value >= 2**63 else value)
    return list(dict.fromkeys(hashes))


def telling_words(template: str, share: float) -> list[str]:
    """Words of which every match of ``share`` of the template's shingles has at least one.

    A set of words will do once the shingles without any of them are too few for a match. Forms of
    "license" come first, as most templates share them, then longer words, as they are rarer.
    """
    words = plain_words(template)
    runs = [set(run) for run in word_runs(words)]
    chosen: list[str] = []
    for word in sorted(set(words), key=lambda w: (not w.startswith("license"), w == "by", -len(w), w)):
        if sum(not run & set(chosen) for run in runs) < share * len(runs):
            break
        chosen.append(word)
    return chosen


def rivals(known: set[int], license_id: str, others: list[tuple[str, set[int]]], share: float) -> list[list[int]]:
    """For each template of another license that holds ``share`` of ``known``, the shingles it lacks.

    Notices of one family differ in a name or a number only, so a match needs one of these.
    """
    return [sorted(known - other) for name, other in others
            if name != license_id and known - other and len(known & other) >= share * len(known)]


def register(shingle: int, band: int) -> int:
    """Hash of a shingle for one band, as ``xxhash64(shingle, band)`` gives it in Spark."""
    value = xxhash.xxh64_intdigest(struct.pack("<q", shingle), 42)
    value = xxhash.xxh64_intdigest(struct.pack("<i", band), value)
    return value - 2**64 if value >= 2**63 else value


def template_bands(known: list[int], in_window: int, share: float) -> list[int]:
    """One register per band, for enough bands to find a window that holds ``share`` of ``known``.

    Such a window has up to ``in_window`` shingles. It agrees in a band if it holds the template's
    smallest shingle there and none of its other shingles is smaller, so a template with large
    registers needs more bands than its least similarity to a window suggests.
    """
    held = math.ceil(share * len(known))
    bands: list[int] = []
    missed = 1.0
    while missed > MISSED:
        bands.append(min(register(shingle, len(bands) + 1) for shingle in known))
        larger = 0.5 - bands[-1] / 2**64
        missed *= 1 - held / len(known) * larger ** max(0, in_window - held)
    return bands


def declared_licenses(docs: DataFrame) -> DataFrame:
    """Licenses that tags in ``docs`` name: doc_id, license, containment (1), first_word and start (false).

    Every license of an SPDX expression counts; exceptions and the endings for later versions are left
    out. A field called license counts where it names a license of the templates.
    """
    pieces = docs.where(F.col("doc_id").isNotNull() & F.lower("text").contains("licen") & F.col("text").rlike(TAG)).select(
        "doc_id", F.split("text", f"(?={TAG})", -1).alias("pieces")
    ).withColumn("sizes", F.transform("pieces", lambda p: F.size(words_of(p))))
    tags = pieces.select("doc_id", "sizes", F.posexplode("pieces").alias("tag", "piece")).where(F.col("piece").rlike(f"^{TAG}"))
    expression = F.regexp_replace(F.regexp_extract("piece", f"^{TAG}{SPDX_EXPRESSION}", 2), r"(?i)\s+WITH\s+[^\s)]+", "")
    before = F.aggregate(F.slice("sizes", 1, F.col("tag")), F.lit(0), lambda a, b: a + b)
    known = {name.lower(): name for name, _ in TEMPLATES}
    names = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])
    found = tags.select(
        "doc_id", before.alias("first_word"), F.lower(F.substring("piece", 1, 4)).alias("kind"),
        F.explode(F.split(expression, r"(?i)\s+(?:AND|OR)\s+")).alias("name"),
    )
    name = F.regexp_replace("name", r"(?i)^\(+|(?:-only|-or-later|\+)?[.)]*$", "")
    license_id = F.coalesce(F.element_at(names, F.lower("name")), F.when(F.col("kind") == "spdx", F.col("name")))
    return found.withColumn("name", name).where("name != ''").select(
        "doc_id", license_id.alias("license"), F.lit(1.0).alias("containment"), "first_word", F.lit(False).alias("start"),
    ).where("license is not null")


def find_licenses(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES,
                  share: float = 0.75) -> DataFrame:
    """One row per document and license found: doc_id, license, containment and first_word.

    containment is the largest share of a template's shingles in one window, and first_word the
    number of that window's first word, from 0. Tags count in full, from their own first word. Null and empty texts hold no license. Rows with one
    doc_id count as one document; those without it are left out.
    """
    scales: dict[tuple[int, int], dict] = {}
    others = [(license_id, set(template_shingles(text))) for license_id, text in templates]
    for license_id, text in templates:
        words, known = plain_words(text), template_shingles(text)
        key = 1 << (len(words) - 1).bit_length(), min(SHINGLE_WORDS, len(words))
        scale = scales.setdefault(key, {"telling": set(), "templates": []})
        scale["telling"].update(telling_words(text, share))
        scale["templates"].append({
            "license": license_id, "known": known, "start": text == BSD_START,
            "bands": template_bands(known, 2 * key[0] - key[1] + 1, share),
            "rivals": rivals(set(known), license_id, others, share),
        })

    def constant(values: list, kind: str) -> Column:
        return F.from_json(F.lit(json.dumps(values)), f"array<{kind}>")

    def of_scale(name: str, kind: str) -> Column:
        """What the row's scale has under ``name``, without a copy of it in every row."""
        return F.element_at(constant([list(s[name]) for s in scales.values()], f"array<{kind}>"), F.col("scale"))

    telling = of_scale("telling", "string")
    sizes = constant([
        {"scale": i, "reach": reach, "width": width, "n_bands": max(len(t["bands"]) for t in scale["templates"])}
        for i, ((reach, width), scale) in enumerate(scales.items(), 1)
    ], "struct<scale:int,reach:int,width:int,n_bands:int>")
    anywhere = sorted(set().union(*(s["telling"] for s in scales.values())))
    hopeful = docs.select("doc_id", F.lower("text").alias("text")).where(
        F.col("doc_id").isNotNull() & F.exists(constant(anywhere, "string"), lambda w: F.contains("text", w))
    )
    windows = hopeful.select("doc_id", words_of(F.col("text")).alias("words")).select(
        "doc_id", "words", F.inline(sizes)
    ).where(F.arrays_overlap("words", telling)).select(
        "doc_id", "scale", "reach", "width", "n_bands", "words",
        F.explode(F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.col("reach"))).alias("first_word"),
    ).withColumn("words", F.slice("words", F.col("first_word") + 1, 2 * F.col("reach"))).where(
        F.arrays_overlap("words", telling)
    ).select(
        "doc_id", "scale", "first_word", "n_bands", F.array_distinct(shingles_of(F.col("words"), F.col("width"))).alias("held")
    )
    registers = F.transform(
        F.sequence(F.lit(1), F.col("n_bands")),
        lambda band: F.array_min(F.transform("held", lambda shingle: F.xxhash64(shingle, band))),
    )
    template = "struct<license:string,start:boolean,known:array<long>,bands:array<long>,rivals:array<array<long>>>"
    retrieved = F.filter(
        of_scale("templates", template),
        lambda t: F.arrays_overlap("registers", t["bands"]) & F.forall(t["rivals"], lambda own: F.arrays_overlap("held", own)),
    )
    compared = F.transform(retrieved, lambda t: F.struct(
        t["license"].alias("license"), t["start"].alias("start"),
        (F.size(F.array_intersect("held", t["known"])) / F.size(t["known"])).alias("containment"),
    ))
    found = (
        windows.select("doc_id", "scale", "first_word", "held", registers.alias("registers"))
        .select("doc_id", "first_word", F.inline(compared)).where(F.col("containment") >= share)
        .select("doc_id", "license", "containment", "first_word", "start").union(declared_licenses(docs))
    )
    third_clause = F.max(F.col("license") == "BSD-3-Clause").over(Window.partitionBy("doc_id"))
    return (
        found.withColumn("third_clause", third_clause).where(~(F.col("start") & F.col("third_clause")))
        .groupBy("doc_id", "license")
        .agg(F.max(F.struct("containment", (-F.col("first_word")).alias("at"))).alias("best"))
        .select("doc_id", "license", "best.containment", (-F.col("best.at")).alias("first_word"))
    )
