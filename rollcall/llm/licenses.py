"""Licence of every file of a source tree, in DataFrame operations only.

An SPDX identifier is read as it stands. Else the whole text is compared with
full licence texts, their openings and titles, and standard headers, by the
cosine of sparse TF-IDF vectors over runs of three words. Where it is near none
of them, single lines that speak of a licence are compared with short notices,
by the cosine of their words.

A file that states a licence has that one. Any other file
inherits from the nearest directory above it that holds a licence file, by a
join of its ancestor paths with the directories of licence files.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.common import stored

#: Typical notices of common licences.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "GPL-3.0": "This program is licensed under the GNU General Public License, version 3",
    "GPL-2.0": "This program is licensed under the GNU General Public License, version 2",
    "LGPL-3.0": "This library is licensed under the GNU Lesser General Public License, version 3",
    "MPL-2.0": "This file is subject to the terms of the Mozilla Public License, v. 2.0",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license, 3-clause",
    "CC-BY-4.0": "Licensed under CC BY 4.0, Creative Commons Attribution",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0, Creative Commons Attribution NonCommercial",
}
SIMILARITY = 0.5
#: Least cosine of a file and a licence text, opening, title or header.
NEAR_TEXT = 0.6
#: Lines of a licence text that often stand alone at the top of a file.
OPENING_LINES = 12
#: Full texts, named by SPDX identifier.
TEXTS = Path(__file__).resolve().parent / "license_texts"
_TITLES = {
    "AGPL-3.0": "GNU Affero General Public License Version 3, 19 November 2007",
    "Apache-2.0": "Apache License Version 2.0, January 2004",
    "CC-BY-4.0": "Creative Commons Attribution 4.0 International Public License",
    "CC-BY-NC-4.0": "Creative Commons Attribution-NonCommercial 4.0 International Public License",
    "GPL-1.0": "GNU General Public License Version 1, February 1989",
    "GPL-2.0": "GNU General Public License Version 2, June 1991",
    "GPL-3.0": "GNU General Public License Version 3, 29 June 2007",
    "LGPL-2.0": "GNU Library General Public License Version 2, June 1991",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1, February 1999",
    "LGPL-3.0": "GNU Lesser General Public License Version 3, 29 June 2007",
}
_HEADERS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
        on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
}
_GNU = {
    "AGPL-3.0": ("Affero General", "3"), "GPL-1.0": ("General", "1"), "GPL-2.0": ("General", "2"), "GPL-3.0": ("General", "3"),
    "LGPL-2.0": ("Library General", "2"), "LGPL-2.1": ("Lesser General", "2.1"), "LGPL-3.0": ("Lesser General", "3"),
}
_GNU_GRANTS = (
    "the GNU {name} Public License as published by the Free Software Foundation; either version {version} of the License, or (at your option) any later version.",
    "the GNU {name} Public License as published by the Free Software Foundation; version {version} of the License.",
    "the GNU {name} Public License version {version} as published by the Free Software Foundation.",
)
_GNU_HEADER = """is free software; you can redistribute it and/or modify it under the terms of {grant} This program is distributed
    in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or
    FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} Public License for more details."""
_SPDX_ID = "[A-Za-z0-9][A-Za-z0-9.+:-]*"
_SPDX = f"SPDX-License-Identifier:[ \\t]*([(]*{_SPDX_ID}[)]*(?: +(?:AND|OR|WITH) +[(]*{_SPDX_ID}[)]*)*)"
_NOTICE = r"(?i)licen[sc]e|copyright|spdx"
_LICENCE_FILE = r"(?i)^(licen[sc]e|copying)"


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit("[a-z]+(?:-[a-z]+)*|[0-9]+(?:[.][0-9]+)*"), F.lit(0))


def license_forms() -> list[tuple[str, str]]:
    """Licence and wording of every full text, opening, title and standard header."""
    out = [(path.stem, path.read_text()) for path in sorted(TEXTS.glob("*.txt"))]
    out += [(license, "\n".join(lines[:OPENING_LINES])) for license, text in out for lines in [text.split("\n")] if len(lines) > 10 * OPENING_LINES]
    out += [*_TITLES.items(), *_HEADERS.items()]
    for license, (name, version) in _GNU.items():
        out += [(license, _GNU_HEADER.format(grant=grant.format(name=name, version=version), name=name)) for grant in _GNU_GRANTS]
    return out


def _runs(text: Column) -> Column:
    """Distinct hashes of all runs of three terms."""

    def hashes(terms: Column) -> Column:
        places = F.when(F.size(terms) > 2, F.sequence(F.lit(0), F.size(terms) - 3)).otherwise(F.array().cast("array<int>"))
        return F.array_distinct(F.transform(places, lambda k: F.xxhash64(F.get(terms, k), F.get(terms, k + 1), F.get(terms, k + 2))))

    # The terms are bound to a variable, so that they are found once for each text.
    return F.flatten(F.transform(F.array(_terms(text)), hashes))


def spdx_identifiers(files: DataFrame) -> DataFrame:
    """``path, license`` of files with SPDX identifiers; several different ones all apply."""
    found = F.array_distinct(F.regexp_extract_all("text", F.lit(_SPDX), F.lit(1)))
    each = F.transform(found, lambda x: F.when((F.size(found) > 1) & x.contains(" OR "), F.concat(F.lit("("), x, F.lit(")"))).otherwise(x))
    return files.where(F.col("text").rlike(_SPDX)).select("path", F.array_join(each, " AND ").alias("license"))


def match_texts(files: DataFrame) -> DataFrame:
    """``path, license, similarity`` of files that are near a licence text, its opening, its title or a standard header.

    The similarity is the cosine of sparse TF-IDF vectors over runs of three
    terms. Runs that no licence has carry no weight, so the program below a
    header doesn't count against it.
    """
    forms = [(k, license, text) for k, (license, text) in enumerate(license_forms())]
    known = files.sparkSession.createDataFrame(forms, "form int, license string, text string")
    runs = known.select("form", "license", F.explode(_runs(F.col("text"))).alias("run"))
    weights = runs.groupBy("run").agg((F.log((F.lit(len(forms)) + 1) / F.count("*")) ** 2).alias("square"))
    runs = runs.join(weights, "run")
    sizes = runs.groupBy("form").agg(F.sum("square").alias("size"))
    # A file's own length is summed up like its products with the forms, under a null form.
    every = F.array(F.struct(F.lit(None).cast("string").alias("license"), F.lit(None).cast("double").alias("size"), F.lit(None).cast("int").alias("form")))
    vectors = runs.join(sizes, "form").groupBy("run", "square").agg(F.concat(every, F.collect_list(F.struct("license", "size", "form"))).alias("forms"))
    seen = files.where(F.col("text").rlike(_NOTICE)).select("path", F.explode(_runs(F.col("text"))).alias("run")).distinct()
    # The forms are a short list of constants.
    products = seen.join(F.broadcast(vectors), "run").select("path", "square", F.inline("forms")).groupBy("path", "form", "license", "size").agg(F.sum("square").alias("dot"))
    # At most one entry for each form.
    whole = products.groupBy("path").agg(F.max(F.when(F.col("form").isNull(), F.col("dot"))).alias("length"), F.collect_list(F.when(F.col("form").isNotNull(), F.struct("license", "size", "dot"))).alias("near"))
    cosines = whole.select("path", "length", F.inline("near")).select("path", "license", F.round(F.col("dot") / F.sqrt(F.col("length") * F.col("size")), 9).alias("similarity"))
    best = F.min(F.struct((-F.col("similarity")).alias("far"), "license")).alias("best")
    return cosines.where(F.col("similarity") >= NEAR_TEXT).groupBy("path").agg(best).select("path", "best.license", (-F.col("best.far")).alias("similarity"))


def _notices(files: DataFrame) -> DataFrame:
    """Distinct notice lines; one line may stand in very many files."""
    lines = F.split(F.col("text").cast("string"), "[\\n\\r]+")
    wanted = F.filter(lines, lambda line: line.rlike(_NOTICE))
    return files.where(F.col("text").rlike(_NOTICE)).select("path", F.explode(F.array_distinct(wanted)).alias("line"))


def match_notices(lines: DataFrame, templates: dict[str, str], similarity: float = SIMILARITY) -> DataFrame:
    """Best template of each line that is near one: ``line, license, similarity``."""
    spark = lines.sparkSession
    known = spark.createDataFrame(sorted(templates.items()), "license string, text string")
    total = len(templates)
    words = known.select("license", F.explode(_terms(F.col("text"))).alias("term")).groupBy("license", "term").agg(F.count("*").alias("tf"))
    weights = words.groupBy("term").agg(F.log((F.lit(total) + 1) / F.count("*")).alias("idf"))
    vectors = words.join(weights, "term").select("license", "term", "idf", (F.col("tf") * F.col("idf")).alias("w"))
    sizes = vectors.groupBy("license").agg(F.sqrt(F.sum(F.col("w") ** 2)).alias("size"))
    vectors = vectors.join(sizes, "license").select("license", "term", "idf", (F.col("w") / F.col("size")).alias("w"))

    tf = lines.select("line", F.explode(_terms(F.col("line"))).alias("term")).groupBy("line", "term").agg(F.count("*").alias("tf"))
    # The templates are a short list of constants.
    idf = F.broadcast(vectors.select("term", "idf").distinct())
    seen = tf.join(idf, "term").select("line", "term", (F.col("tf") * F.col("idf")).alias("v"))
    length = seen.groupBy("line").agg(F.sqrt(F.sum(F.col("v") ** 2)).alias("length"))
    dot = seen.join(F.broadcast(vectors.drop("idf")), "term").groupBy("line", "license").agg(F.sum(F.col("v") * F.col("w")).alias("dot"))
    near = dot.join(length, "line").select("line", "license", F.round(F.col("dot") / F.col("length"), 9).alias("similarity"))
    best = near.where(F.col("similarity") >= similarity).groupBy("line").agg(F.min(F.struct((-F.col("similarity")).alias("far"), "license")).alias("best"))
    return best.select("line", F.col("best.license").alias("license"), (-F.col("best.far")).alias("similarity"))


def scan_licenses(files: DataFrame, templates: dict[str, str] = TEMPLATES, similarity: float = SIMILARITY) -> DataFrame:
    """``path, license, similarity, stated_in`` of every distinct path of ``files`` (``path``, ``text``).

    ``stated_in`` is the file itself, or the licence file whose directory is the
    nearest above it; licence and similarity are null where neither exists. SPDX
    identifiers come first, then whole texts and headers, then single lines. Of
    several such lines the nearest to its template counts, then the first
    licence in alphabetical order. Null and empty texts state nothing; rows without a
    path are left out.
    """
    files = files.where("path is not null").select(F.col("path").cast("string").alias("path"), F.col("text").cast("string").alias("text"))
    notices = stored(_notices(files), "notices")
    matched = match_notices(notices.select("line").distinct(), templates, similarity)
    exact = spdx_identifiers(files).select("path", "license", F.lit(1.0).alias("similarity"), F.lit(0).alias("level"))
    whole = match_texts(files).withColumn("level", F.lit(1))
    lines = notices.join(matched, "line").select("path", "license", "similarity", F.lit(2).alias("level"))
    choice = F.min(F.struct("level", (-F.col("similarity")).alias("far"), "license")).alias("best")
    own = stored(exact.union(whole).union(lines).groupBy("path").agg(choice), "stated")

    name, folder = F.element_at(F.split("path", "/"), -1), F.regexp_replace("path", "/?[^/]*$", "")
    governs = own.where(name.rlike(_LICENCE_FILE)).groupBy(folder.alias("folder")).agg(F.min(F.struct("best", "path")).alias("rule"))
    paths = files.select("path").distinct()
    open_ = paths.join(own, "path", "left_anti").select("path", folder.alias("inside"))
    parts = F.split("inside", "/")
    above = open_.select("path", F.explode(F.transform(F.sequence(F.lit(0), F.size(parts)), lambda k: F.array_join(F.slice(parts, 1, k), "/"))).alias("folder"))
    nearest = above.join(governs, "folder").groupBy("path").agg(F.max_by("rule", F.length("folder")).alias("rule"))
    inherited = nearest.select("path", F.col("rule.best").alias("best"), F.col("rule.path").alias("stated_in"))
    known = own.select("path", "best", F.col("path").alias("stated_in")).union(inherited)
    return paths.join(known, "path", "left").select("path", F.col("best.license").alias("license"), (-F.col("best.far")).alias("similarity"), "stated_in")
