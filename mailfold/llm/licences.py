"""Licence scans: notices and licence texts in documents compared with templates.

Texts are normalised to words and compared with templates by the Dice
coefficient over word bigrams.  What is compared are the lines of a text, the
whole text, and windows as long as the template, across line breaks: a notice
may be wrapped, or stand inside a long paragraph.  Every passage that reaches
the threshold shares one of any third of the template's bigrams with it, so
that only the surroundings of such marker bigrams are compared.  All of it is
DataFrame expressions, and only the matches are shuffled.
"""

from __future__ import annotations

import json
import math
import re
from importlib import resources

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Usual notices of common licences, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.",
                   'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                   "compliance with the License."),
    "MIT": ("Released under the MIT License.", "Licensed under the MIT License.",
            "This project is licensed under the terms of the MIT license."),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3.",
                "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                "option) any later version."),
    "GPL-2.0": ("This work is licensed under the GNU General Public License, version 2.",),
    "LGPL-3.0": ("This work is licensed under the GNU Lesser General Public License, version 3.",),
    "BSD-3-Clause": ("Licensed under the BSD 3-Clause License.",
                     "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.",
                  "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "CC0-1.0": ("This work is dedicated to the public domain under CC0 1.0.",),
}
for _file in sorted(resources.files(__package__).joinpath("licence_texts").iterdir(), key=lambda f: f.name):
    _licence = _file.name.removesuffix(".txt")
    TEMPLATES[_licence] = (*TEMPLATES.get(_licence, ()), _file.read_text(encoding="utf-8"))
THRESHOLD = 0.8
WORD, GAP = r"[\p{L}\p{N}]+", r"[^\p{L}\p{N}]"


def template_words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def bigrams(words: list[str]) -> list[str]:
    return [f"{a} {b}" for a, b in zip(words, words[1:])]


def marker_bigrams(grams: set[str], threshold: float) -> list[str]:
    """Bigrams of a template of which every text that reaches the threshold holds at least one.

    A text with ``a`` bigrams that shares ``s`` with a template of ``b`` has
    2s >= t(a + b) and a >= s, hence s >= tb / (2 - t): it misses at most
    b - tb / (2 - t) of them, and so cannot miss one more than that.  Long
    bigrams are taken, as they are rare in other texts.
    """
    missing = len(grams) - math.ceil(threshold * len(grams) / (2 - threshold) - 1e-9)
    return sorted(grams, key=lambda g: (-len(g), g))[:missing + 1]


def scan_licences(docs: DataFrame, threshold: float = THRESHOLD, templates: dict | None = None) -> DataFrame:
    """doc_id, licence, similarity, n_places and notice: the licences that each document names.

    One row per document and licence, with the best similarity and the
    text where it was found.  A notice counts for the licence of its most
    similar template only.  Documents without a licence have no row; NULL
    and empty texts have none.  Repeated rows count as one document; rows
    without doc_id are reported together under NULL.  Only ``doc_id`` and
    ``text`` are read.
    """
    known, places = [], {}
    for licence, notices in (templates or TEMPLATES).items():
        for notice in notices:
            grams = bigrams(template_words(notice))
            for marker in marker_bigrams(set(grams), threshold):
                places.setdefault(marker, []).extend({"t": len(known), "o": o} for o, g in enumerate(grams) if g == marker)
            known.append({"licence": licence, "words": len(grams) + 1, "grams": sorted(set(grams))})
    template = F.from_json(F.lit(json.dumps(known)), "array<struct<licence string, words int, grams array<string>>>")
    marks = F.from_json(F.lit(json.dumps(places)), "map<string, array<struct<t int, o int>>>")

    def once(df: DataFrame, **columns) -> DataFrame:
        """Adds columns through explode, which makes Spark work them out once per text, not once per use."""
        for name, column in columns.items():
            df = df.withColumn(name, F.explode(F.array(column)))
        return df

    words = F.split(F.lower(F.trim(F.regexp_replace("text", GAP + "+", " "))), " ")
    pairs = F.zip_with("_w", F.slice("_w", 2, F.greatest(F.size("_w") - 1, F.lit(0))), lambda a, b: F.concat(a, F.lit(" "), b))
    marked = once(once(docs.select("doc_id", "text"), _w=words), _g=F.array_compact(pairs)).drop("_w")
    found = F.transform("_g", lambda g, i: F.when(g.isin(list(places)), F.struct(i.alias("at"), g.alias("gram"))))
    marked = once(marked, _hits=F.array_compact(found)).filter(F.size("_hits") > 0)

    # Words with what follows them, and the numbers of the words that begin a line.
    marked = once(marked, _pieces=F.regexp_extract_all("text", F.lit(f"{WORD}{GAP}*"), F.lit(0))).drop("text")
    marked = once(marked, _starts=F.array_compact(F.transform("_pieces", lambda p, i: F.when(p.contains("\n"), i + 1))))
    size = F.size("_pieces")

    def spans(hit):
        """Template, first word and end of all that is compared around a marker, in one number each."""
        first = F.coalesce(F.array_max(F.filter("_starts", lambda s: s <= hit["at"])), F.lit(0))
        end = F.coalesce(F.array_min(F.filter("_starts", lambda s: s > hit["at"])), size)

        def number(t, a, b):
            return F.shiftleft(t.cast("long"), 56) + F.shiftleft(a.cast("long"), 28) + b

        def around(place):
            t, a = place["t"], hit["at"] - place["o"]
            return F.array(number(t, F.greatest(a, F.lit(0)), F.least(a + F.get(template, t)["words"], size)),
                           number(t, first, end), number(t, F.lit(0), size))
        return F.flatten(F.transform(F.element_at(marks, hit["gram"]), around))

    def match(span):
        a, b = F.shiftright(span, 28).bitwiseAND(F.lit((1 << 28) - 1)).cast("int"), span.bitwiseAND(F.lit((1 << 28) - 1)).cast("int")
        own, grams = F.get(template, F.shiftright(span, 56).cast("int")), F.slice("_g", a + 1, F.greatest(b - a - 1, F.lit(0)))
        dice = 2 * F.size(F.array_intersect(grams, own["grams"])) / (F.size(F.array_distinct(grams)) + F.size(own["grams"]))
        return F.struct(dice.alias("similarity"), (b - a).alias("words"), own["licence"].alias("licence"), a.alias("a"), b.alias("b"))

    marked = once(marked, _spans=F.array_distinct(F.flatten(F.transform("_hits", spans))))
    marked = once(marked, _all=F.transform("_spans", match))
    marked = once(marked, _all=F.sort_array(F.filter("_all", lambda m: m["similarity"] >= threshold), asc=False))
    # The most similar first; what overlaps it is the same notice.
    best = F.aggregate("_all", F.slice("_all", 1, 0), lambda kept, m: F.when(
        F.exists(kept, lambda k: (k["a"] < m["b"]) & (m["a"] < k["b"])), kept).otherwise(F.concat(kept, F.array(m))))
    notice = F.array_join(F.slice("_pieces", F.col("_m.a") + 1, F.col("_m.words")), "")
    return (marked.select("doc_id", "_pieces", F.explode(best).alias("_m"))
            .select("doc_id", "_m.licence", "_m.similarity", F.regexp_replace(notice, r"\s+$", "").alias("notice"))
            .groupBy("doc_id", "licence")
            .agg(F.max("similarity").alias("similarity"), F.count_distinct("notice").alias("n_places"),
                 F.max_by("notice", F.struct("similarity", "notice")).alias("notice")))
