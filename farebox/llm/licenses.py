"""Licence notices in documents.

Every line and every paragraph is compared with licence templates by the Dice
coefficient of their sets of word pairs. The sizes of two sets bound their
coefficient, so only templates of a similar length are compared at all. What
no line or paragraph explains is searched for notices among other words, in
windows of each template's length. However alike two texts are, the version
numbers of a template must stand in the passage, and a licence that a text
says it is not under does not count.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.corpus import text_of

# Notices by which texts and source files name their licence.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this "
                   "file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files (the \"Software\"), to deal in the Software without "
            "restriction, including without limitation the rights to use, copy, modify, merge, publish, "
            "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
            "Software is furnished to do so, subject to the following conditions:"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met:"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    *(("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the "
              f"GNU General Public License as published by the Free Software Foundation, either version {version} of "
              "the License, or (at your option) any later version.") for version in ("3", "2")),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    *((f"CC-{code}-4.0", f"This work is licensed under a Creative Commons {terms} 4.0 International License.")
      for code, terms in (("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                          ("BY-ND", "Attribution-NoDerivatives"),
                          ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                          ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
    *((code, f"This work is licensed under the GNU {name} General Public License, version {version}.")
      for code, name, version in (("LGPL-2.0", "Lesser", "2"), ("LGPL-2.1", "Lesser", "2.1"), ("LGPL-3.0", "Lesser", "3"),
                                  ("AGPL-3.0", "Affero", "3"))),
    *((code, f"This program is free software: you can redistribute it and/or modify it under the terms of the "
             f"GNU {name} General Public License as published by the Free Software Foundation, either version "
             f"{version} of the License, or (at your option) any later version.")
      for code, name, version in (("LGPL", "Lesser", "3"), ("LGPL", "Lesser", "2.1"), ("LGPL", "Lesser", "2"),
                                  ("AGPL", "Affero", "3"))),
    ("ISC", "Released under the ISC License."),
    ("ISC", "This project is licensed under the ISC License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted, provided that the above copyright notice and this permission notice appear in all "
            "copies."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring "
                "rights to this work."),
    ("Unlicense", "Released under the Unlicense."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("EPL-2.0", "Licensed under the Eclipse Public License, Version 2.0."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse "
                "Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"),
)
SIMILAR = 0.8
# Version numbers in a normalised text, where a dot has become a space.
VERSION = r"(?<!\S)([0-9]{1,2}(?: [0-9]{1,2})*)(?!\S)"
DENIED = r"(?<!\S)(?:not|never|no longer) (?:licensed|released|available|distributed) under" \
         r"(?: [^\s]+){1,8}? license(?: version| v)?(?: [0-9]{1,2}(?![0-9]))*"


def template_words(text: str) -> list[str]:
    """Words of a template, normalised as texts are."""
    return re.sub(r"[\W_]+", " ", text.lower()).split()


def template_pairs(text: str) -> list[str]:
    """Distinct word pairs of a template."""
    words = template_words(text)
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def template_versions(text: str) -> Column:
    """Version numbers of a template, without zeros at the end."""
    found = {re.sub("( 0)+$", "", v) for v in re.findall(VERSION, " ".join(template_words(text)))}
    return F.array(*map(F.lit, sorted(found))).cast("array<string>")


def same_versions(template: Column, passage: Column) -> Column:
    """Whether all version numbers of a template stand in a passage."""
    found = F.transform(F.regexp_extract_all(passage, F.lit(VERSION), F.lit(1)),
                        lambda v: F.regexp_replace(v, "( 0)+$", ""))
    return F.size(F.array_except(template["versions"], found)) == 0


def word_pairs(passage: Column) -> Column:
    """Distinct pairs of neighbouring words of a normalised passage."""
    return F.transform(F.array(F.split(passage, " ")), lambda words: F.array_distinct(F.transform(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0))),
        lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1)))))[0]


def notices_within(words: Column, known: list[tuple[str, str]], similar: float) -> Column:
    """Notices among other words: array of ``passage`` and ``match``, the best
    of windows that overlap (ties: the longer, then the earlier template)."""
    # A set with a coefficient of at least s holds this share of a template.
    share = similar / (2 - similar)
    table = F.array(*[F.struct(
        F.lit(-i).alias("place"), F.lit(name).alias("license"),
        F.lit(len(template_words(text))).alias("length"), template_versions(text).alias("versions"),
        F.lit(math.ceil(share * len(template_pairs(text)) - 1e-9)).alias("least"),
        F.array(*map(F.lit, template_pairs(text))).alias("pairs")) for i, (name, text) in enumerate(known)])
    every = F.array(*map(F.lit, sorted({pair for _, text in known for pair in template_pairs(text)})))

    def windows(x: Column) -> Column:
        def of_template(t: Column) -> Column:
            places = F.filter(F.transform(x["pairs"], lambda pair, i: F.when(
                F.array_contains(t["pairs"], pair), i)), lambda i: i.isNotNull())

            def measured(hits: Column) -> Column:
                # Enough of the template's pairs must lie within one window.
                starts = F.filter(hits, lambda start, i: F.coalesce(
                    F.get(hits, i + t["least"] - 1) - start < t["length"] - 1, F.lit(False)))

                def window(start: Column) -> Column:
                    own = F.array_distinct(F.slice(x["pairs"], start + 1, t["length"] - 1))
                    dice = 2 * F.size(F.array_intersect(own, t["pairs"])) / (F.size(own) + F.size(t["pairs"]))
                    # One word more shows whether a version number goes on.
                    text = F.array_join(F.slice(words, start + 1, t["length"] + 1), " ")
                    agreed = F.when((dice >= similar) & same_versions(t, text), dice).otherwise(0.0)
                    return F.struct(agreed.alias("similarity"), t["length"].alias("length"), t["place"].alias("place"),
                                    (-start).alias("start"), t["license"].alias("license"))
                return F.filter(F.transform(starts, window), lambda w: w["similarity"] >= similar)
            return F.transform(F.array(places), measured)[0]
        possible = F.filter(table, lambda t: (F.size(x["common"]) >= t["least"])
                            & (F.size(F.array_intersect(t["pairs"], x["common"])) >= t["least"]))
        return F.sort_array(F.flatten(F.transform(possible, of_template)), asc=False)

    kind = "array<struct<similarity:double,length:int,place:int,start:int,license:string>>"

    def apart(kept: Column, w: Column) -> Column:
        overlaps = F.exists(kept, lambda k: (-k["start"] < -w["start"] + w["length"])
                            & (-w["start"] < -k["start"] + k["length"]))
        return F.when(overlaps, kept).otherwise(F.array_append(kept, w))

    pairs = F.transform(words, lambda word, i: F.concat(word, F.lit(" "), F.coalesce(F.get(words, i + 1), F.lit(""))))
    found = F.transform(F.array(pairs), lambda p: F.struct(
        p.alias("pairs"), F.array_intersect(p, every).alias("common")))
    best = F.transform(found, lambda x: F.aggregate(windows(x).cast(kind), F.array().cast(kind), apart))[0]
    return F.transform(best, lambda w: F.struct(
        F.array_join(F.slice(words, 1 - w["start"], w["length"]), " ").alias("passage"),
        F.struct(w["similarity"], w["place"], w["license"]).alias("match")))


def find_licenses(docs: DataFrame, templates=TEMPLATES, similar: float = SIMILAR) -> DataFrame:
    """Return ``doc_id``, ``license``, ``similarity`` and ``passage``, one row
    for each different passage that matches a template, with its best match
    (ties: the earlier template). Passages are lines, paragraphs and, in the
    rest of the text, runs of words.

    Case, punctuation and line breaks do not count; version numbers must agree. Documents without a
    notice, null and empty texts give no row; repeated rows each give theirs.
    """
    known = [(name, template_pairs(text), template_versions(text)) for name, text in templates]
    sizes = [len(pairs) for _, pairs, _ in known]
    # |a| and |b| with 2|ab| / (|a| + |b|) >= s differ at most by this factor.
    factor = 2 / similar - 1
    table = F.array(*[F.struct(F.lit(-i).alias("place"), F.lit(name).alias("license"),
                               F.array(*map(F.lit, pairs)).alias("pairs"), versions.alias("versions"))
                      for i, (name, pairs, versions) in enumerate(known)])
    every = F.array(*map(F.lit, sorted({pair for _, pairs, _ in known for pair in pairs})))
    plain = F.regexp_replace(F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}\n]+", " "), DENIED, "|")
    passages = F.transform(
        F.array_distinct(F.concat(F.split(plain, "\n"), F.split(plain, r"\n\x20?\n[\x20\n]*"))),
        lambda p: F.trim(F.regexp_replace(p, r"[\x20\n]+", " ")))
    # A repeated pair counts once, so passages may be longer than their sets;
    # they are measured as sets below. Shorter ones can be left out at once.
    least = int(min(sizes) / factor)
    long_enough = F.filter(F.array_distinct(passages), lambda p: F.size(F.split(p, " ")) > least)
    paired = F.transform(long_enough, lambda p: F.struct(p.alias("passage"), word_pairs(p).alias("pairs")))
    near = F.filter(paired, lambda p: (F.size(p["pairs"]) <= int(max(sizes) * factor))
                    & F.arrays_overlap(p["pairs"], every))

    def best(p: Column) -> Column:
        def compared(t: Column) -> Column:
            a, b = F.size(p["pairs"]), F.size(t["pairs"])
            dice = 2 * F.size(F.array_intersect(p["pairs"], t["pairs"])) / (a + b)
            fits = (a <= b * factor) & (b <= a * factor) & (dice >= similar) & same_versions(t, p["passage"])
            return F.struct(F.when(fits, dice).otherwise(0.0)
                            .alias("similarity"), t["place"], t["license"])
        return F.struct(p["passage"], F.array_max(F.transform(table, compared)).alias("match"))

    whole = text_of(docs).select("doc_id", plain.alias("plain"), F.filter(
        F.transform(near, best), lambda m: m["match"]["similarity"] >= similar).alias("whole"))
    # A bare "|" is no word of a normalised text, so no window matches across it.
    joined = F.concat(F.lit(" "), F.regexp_replace("plain", r"[\x20\n]+", " "), F.lit(" "))
    rest = F.aggregate("whole", joined, lambda text, m: F.replace(
        text, F.concat(F.lit(" "), m["passage"], F.lit(" ")), F.lit(" | ")))
    split = whole.select("doc_id", "whole", F.split(F.trim(F.regexp_replace(rest, r"\x20+", " ")), " ").alias("words"))
    found = split.select("doc_id", F.explode(F.array_distinct(F.concat(
        "whole", notices_within(F.col("words"), list(templates), similar)))).alias("found"))
    return found.select("doc_id", "found.match.license", "found.match.similarity", "found.passage")
