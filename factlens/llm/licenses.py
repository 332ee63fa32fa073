"""Licence notices and headers inside documents, by MinHash and containment.

Texts are cut into overlapping windows that are at least as long as the licence
template looked for, and at most about four times as long. A window's MinHash
bands retrieve templates that share shingles with it. A window that holds a
whole template has a similarity of a quarter or more to it, so that with 32
bands of one hash the chance to miss it is below 0.0002. Retrieved templates are
then verified exactly: at least 0.8 of a template's shingles must stand in the
window. Versions and relatives of a licence differ in a few words, so of the
templates found at one place only those with the highest share count. Long
licences are known by their title and opening. Only built-in functions are used.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Words in a shingle, bands of a window, and the share of a template that a match must hold.
SHINGLE, BANDS, CONTAINED = 5, 32, 0.8

#: GNU licences: name, version, and the date and copyright years in the title of the full text.
_GNU = {
    "GPL-1.0": ("General Public License", "1", "February 1989", "1989"),
    "GPL-2.0": ("General Public License", "2", "June 1991", "1989, 1991"),
    "GPL-3.0": ("General Public License", "3", "29 June 2007", "2007"),
    "LGPL-2.0": ("Library General Public License", "2", "June 1991", "1991"),
    "LGPL-2.1": ("Lesser General Public License", "2.1", "February 1999", "1991, 1999"),
    "LGPL-3.0": ("Lesser General Public License", "3", "29 June 2007", "2007"),
    "AGPL-3.0": ("Affero General Public License", "3", "19 November 2007", "2007"),
}
#: Creative Commons licences and their versions, by the names used in their statements.
_CC = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
#: Names that one-line notices use for other licences.
_NAMED = {
    "MIT": ("MIT License",), "ISC": ("ISC License",),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License"),
    "Apache-2.0": ("Apache License 2.0", "Apache License, Version 2.0", "Apache 2.0 License"),
    "MPL-2.0": ("Mozilla Public License 2.0", "Mozilla Public License, Version 2.0"),
    "EPL-2.0": ("Eclipse Public License 2.0", "Eclipse Public License, Version 2.0"),
}
_CC_VERSIONS = {"2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}


def _families() -> dict[str, str | tuple[str, ...]]:
    """Templates of the licences whose versions share their wording."""
    out: dict[str, str | tuple[str, ...]] = {}
    for key, names in _NAMED.items():
        out[f"{key} notice"] = tuple(f"{verb} under the {name}." for name in names
                                     for verb in ("Licensed", "Released", "Distributed", "Available"))
    for key in (*_GNU, *_NAMED, *(f"CC-{key}-{version}" for key in _CC for version in _CC_VERSIONS), "CC0-1.0", "Unlicense"):
        out[f"{key} identifier"] = f"SPDX-License-Identifier: {key}"
    for key, (name, version, date, years) in _GNU.items():
        out[f"{key} notice"] = f"This work is licensed under the GNU {name}, version {version}."
        out[f"{key} header"] = (
            f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as "
            f"published by the Free Software Foundation, either version {version} of the License, or (at your option) any "
            "later version.")
        out[f"{key}-only header"] = (
            f"you can redistribute it and/or modify it under the terms of the GNU {name} version {version} as published by "
            "the Free Software Foundation.")
        out[f"{key} text"] = f"GNU {name} Version {version}, {date} Copyright (C) {years} Free Software Foundation, Inc."
    for key, name in _CC.items():
        for version, scope in _CC_VERSIONS.items():
            out[f"CC-{key}-{version} notice"] = f"Licensed under CC {key} {version}."
            out[f"CC-{key}-{version} statement"] = (
                f"This work is licensed under a Creative Commons {name} {version} {scope} License.")
    return out


#: Notices, header paragraphs and openings of common licences.
TEMPLATES = _families() | {
    "Apache-2.0 header": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required "
        "by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" "
        "BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."),
    "Apache-2.0 text": (
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, "
        "AND DISTRIBUTION",
        "\"License\" shall mean the terms and conditions for use, reproduction, and distribution as defined by Sections 1 "
        "through 9 of this document."),
    "MIT permission": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the "
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions:"),
    "BSD redistribution": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:"),
    "BSD endorsement clause": (
        "may be used to endorse or promote products derived from this software without specific prior written permission."),
    "BSD disclaimer": (
        "ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND "
        "FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."),
    "ISC permission": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    "MPL-2.0 header": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    "MPL-2.0 text": "Mozilla Public License Version 2.0 1. Definitions 1.1. \"Contributor\" means each individual or legal entity",
    "MPL-1.1 header": (
        "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use "
        "this file except in compliance with the License."),
    "MPL-1.1 text": "Mozilla Public License Version 1.1 1. Definitions. 1.0.1. \"Commercial Use\" means distribution",
    "EPL-1.0 header": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 "
        "which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html"),
    "EPL-2.0 header": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 "
        "which is available at https://www.eclipse.org/legal/epl-2.0/"),
    "EPL-1.0 text": "Eclipse Public License - v 1.0 THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE",
    "EPL-2.0 text": "Eclipse Public License - v 2.0 THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE",
    "CC0-1.0 dedication": (
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to "
        "this software to the public domain worldwide."),
    "CC0-1.0 waiver": "has waived all copyright and related or neighboring rights to",
    "CC0-1.0 text": "CC0 1.0 Universal CREATIVE COMMONS CORPORATION IS NOT A LAW FIRM AND DOES NOT PROVIDE LEGAL SERVICES.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}


def _shingles(text: Column) -> Column:
    """Hashes of the five-word shingles, in order, by letters and digits only.

    The mark before a licence identifier gets a fourth word, so that it and the shortest identifier fill a shingle.
    """
    marked = F.replace(F.lower(text), F.lit("spdx-license-identifier:"), F.lit("spdx-license-identifier is "))
    words = F.btrim(F.regexp_replace(marked, r"[^\p{L}\p{N}]+", " "))
    pattern = "(?=(" + " ".join(["[^ ]++"] * SHINGLE) + "))[^ ]++ ?"
    return F.transform(F.regexp_extract_all(words, F.lit(pattern)), lambda shingle: F.xxhash64(shingle))


def _bands(shingles: Column) -> Column:
    """MinHash values of a set of hashes; XOR with a constant stands for another order of all hashes."""
    def least(constant: int) -> Column:
        return F.array_min(F.transform(shingles, lambda h: h.bitwiseXOR(F.lit(constant))))

    return F.array(*(least((i * 0x9E3779B97F4A7C15 + (i << 59)) % (1 << 64) - (1 << 63)) for i in range(BANDS)))


def _templates(spark: SparkSession, templates: Mapping[str, str | tuple[str, ...]]) -> list[tuple[str, int, list[int]]]:
    """Name, window step and shingles of each template's wordings; the step is the next power of two."""
    wordings = [(name, text) for name, texts in templates.items() for text in ((texts,) if isinstance(texts, str) else texts)]
    table = spark.createDataFrame(wordings, "license string, text string")
    rows = table.select("license", F.array_distinct(_shingles(F.col("text"))).alias("shingles")).collect()
    short = [r.license for r in rows if not r.shingles]
    if short:
        raise ValueError(f"templates need {SHINGLE} words: {', '.join(short)}")
    return [(r.license, 1 << (len(r.shingles) - 1).bit_length(), r.shingles) for r in rows]


def find_licenses(docs: DataFrame, templates: Mapping[str, str | tuple[str, ...]] = TEMPLATES) -> DataFrame:
    """doc_id, license, containment and first_word of each licence template found in a document.

    ``templates`` maps names to texts, or to several wordings; a few thousand at
    most, since their shingles are part of the query. ``first_word`` counts
    words of letters and digits from 0; SPDX-License-Identifier counts as four. A match is left out if one with a higher
    containment covers at least half of its place. A licence that stands in a text more than
    once has one row, for its best match. NULL and empty texts have none, rows
    that share an id have theirs together, and rows without an id are one document.
    """
    spark = docs.sparkSession
    known = _templates(spark, templates)
    every = sorted({h for _, _, shingles in known for h in shingles})
    # a window can only share a MinHash value with a template if it holds one of the templates' shingles
    texts = docs.select("doc_id", _shingles(F.col("text")).alias("shingles")).withColumn("hits", F.filter(
        F.transform("shingles", lambda h, i: F.when(h.isin(every), i)), lambda i: i.isNotNull()))
    around = lambda step: F.transform(F.filter(F.array_distinct(F.flatten(F.transform(
        "hits", lambda i: F.array(i - i % step, i - i % step - step)))), lambda start: start >= 0),
        lambda start: F.struct(F.lit(step).alias("step"), start.alias("start")))
    places = F.flatten(F.array(*map(around, sorted({step for _, step, _ in known}))))
    windows = (texts.where(F.size("hits") > 0)
               .select("doc_id", "shingles", F.xxhash64("shingles").alias("text"), F.explode(places).alias("at"))
               .select("doc_id", "text", "at.step", "at.start",
                       F.slice("shingles", F.col("at.start") + 1, 2 * F.col("at.step")).alias("window")))
    table = spark.createDataFrame(known, "license string, step int, template array<bigint>")
    bands = lambda df, column: df.select("*", F.posexplode(_bands(F.col(column))).alias("band", "value"))
    # the templates' shingles are part of the query, so their 32 bands are small enough to broadcast
    found = (bands(windows, "window").join(F.broadcast(bands(table, "template")), ["step", "band", "value"])
             .withColumn("containment", F.size(F.array_intersect("window", "template")) / F.size("template"))
             .where(F.col("containment") >= CONTAINED)
             .withColumn("at", F.sort_array(F.transform(
                 F.filter("template", lambda h: F.array_contains("window", h)),
                 lambda h: F.array_position("window", h))))
             .withColumn("size", F.size("template"))
             .withColumn("begin", F.col("start") + F.get("at", F.floor(F.size("at") / 2).cast("int")) - F.floor(F.col("size") / 2))
             .select("doc_id", "text", "license", "containment", "start", (F.col("start") + F.get("at", F.lit(0)) - 1).alias("first_word"),
                     "begin", (F.col("begin") + F.col("size")).alias("end")).distinct())
    return _best_at_each_place(found).groupBy("doc_id", "license").agg(
        F.max("containment").alias("containment"), F.min_by("first_word", F.struct(-F.col("containment"), "start")).alias("first_word"))


def _best_at_each_place(found: DataFrame) -> DataFrame:
    """Matches without those that a better one covers by half; only matches in one run of overlaps are compared."""
    ordered = Window.partitionBy("doc_id", "text").orderBy("begin", "end", "license", "start")
    reach = F.max("end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    runs = (found.withColumn("joins", F.coalesce(reach > F.col("begin"), F.lit(False)))
            .withColumn("run", F.sum(F.when(F.col("joins"), 0).otherwise(1)).over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "text", "run")
            .agg(F.collect_list(F.struct("license", "containment", "start", "first_word", "begin", "end")).alias("all")))
    covers = lambda a, b: (b["containment"] > a["containment"]) & (
        2 * (F.least(a["end"], b["end"]) - F.greatest(a["begin"], b["begin"])) >= a["end"] - a["begin"])
    return runs.select("doc_id", F.inline(F.filter("all", lambda a: ~F.exists("all", lambda b: covers(a, b)))))


def license_scan(docs: DataFrame, templates: Mapping[str, str | tuple[str, ...]] = TEMPLATES) -> DataFrame:
    """doc_id, n_licenses and licenses (license, containment, first_word; by name) of every document."""
    found = (find_licenses(docs, templates).groupBy("doc_id")
             .agg(F.sort_array(F.collect_list(F.struct("license", "containment", "first_word"))).alias("licenses")))
    none = F.array().cast("array<struct<license:string,containment:double,first_word:bigint>>")
    return (docs.select("doc_id").join(found, "doc_id", "left")
            .select("doc_id", F.coalesce(F.size("licenses"), F.lit(0)).alias("n_licenses"),
                    F.coalesce("licenses", none).alias("licenses")))
