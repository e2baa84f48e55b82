"""License scans: match texts and notices to templates and let directories pass their license down.

Whole files and their blocks (comments, paragraphs) are compared with full license texts and source
headers, single lines and sentences with short notices.  The measure is the cosine of sparse TF-IDF
vectors, whose document frequencies come from the scanned files.  Files without a license of their
own take that of the nearest directory above them that holds a license file.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layergraph.llm.text import bind
from layergraph.operators.lineage import broadcast_if_small
from layergraph.session import cut

#: Short notices of common licenses, by SPDX identifier.
NOTICES = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0",),
    "MIT": (
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3",),
    "GPL-2.0": ("This work is licensed under the GNU General Public License, version 2",),
    "LGPL-3.0": ("Licensed under the GNU Lesser General Public License, version 3",),
    "BSD-3-Clause": (
        "Licensed under the BSD 3-Clause License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",),
    "CC-BY-4.0": ("Licensed under CC BY 4.0", "Creative Commons Attribution 4.0 International Public License"),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International Public License"),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
}
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {0}
as published by the Free Software Foundation, either version {1} of the License, or (at your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {0} for more details.

You should have received a copy of the {0} along with this program. If not, see <https://www.gnu.org/licenses/>."""
#: Headers of source files; their first paragraph is a template too.
HEADERS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.""",
    "GPL-2.0": _GNU_HEADER.format("GNU General Public License", "2"),
    "GPL-3.0": _GNU_HEADER.format("GNU General Public License", "3"),
    "LGPL-2.0": _GNU_HEADER.format("GNU Library General Public License", "2"),
    "LGPL-2.1": _GNU_HEADER.format("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": _GNU_HEADER.format("GNU Lesser General Public License", "3"),
    "AGPL-3.0": _GNU_HEADER.format("GNU Affero General Public License", "3"),
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "MPL-1.1": """The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may
not use this file except in compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/

Software distributed under the License is distributed on an "AS IS" basis, WITHOUT WARRANTY OF ANY KIND, either express or
implied. See the License for the specific language governing rights and limitations under the License.""",
}
#: Least cosine of a text and its template.
LEAST_COSINE = 0.75
#: File names whose license holds for their directory.
LICENSE_FILE = r"(?i)^(licen[sc]e|copying|notice)([.-].*)?$"
#: Possessive, so that a term of any length is matched without going back.
_TERM = r"[\p{L}\p{N}]++(?:[.-][\p{L}\p{N}]++)*+"
#: Lines that are no line comment, comments with an end mark, and what separates paragraphs.
_NO_COMMENT = r"(?m)^(?![ \t]*(?:#|//|--|;|%|\*|!|\"|'|(?i:dnl|rem)\b)).*$"
_ENCLOSED = r"(?s)/\*.*?\*/|<!--.*?-->|\(\*.*?\*\)|\{-.*?-\}|\"\"\".*?\"\"\"|'''.*?'''"
_PARAGRAPH_END = r"\n[^\p{L}\p{N}\n]*\n"


def full_texts() -> dict[str, tuple[str, ...]]:
    """Whole license texts, headers and their first paragraphs, by SPDX identifier."""
    texts = {path.stem: [path.read_text()] for path in sorted((Path(__file__).parent / "licenses").glob("*.txt"))}
    # The Affero license is the GPL under its own name but for one section.
    affero = texts["GPL-3.0"][0].replace("GNU General", "GNU Affero General").replace("GNU GENERAL", "GNU AFFERO GENERAL")
    texts["AGPL-3.0"] = [affero]
    for name, header in HEADERS.items():
        texts.setdefault(name, []).extend(dict.fromkeys((header, header.split("\n\n")[0])))
    return {name: tuple(found) for name, found in texts.items()}


def terms(text: Column) -> Column:
    """Lower-case terms; inner dots and hyphens belong to a term (``2.0``, ``by-nc``)."""
    return F.regexp_extract_all(F.lower(text), F.lit(_TERM), F.lit(0))


def document_frequencies(files: DataFrame) -> DataFrame:
    """``(term, n_files)``; the empty term has the number of all files."""
    found = F.array_distinct(terms(F.coalesce("text", F.lit(""))))
    return cut(files.select(F.explode(F.concat(found, F.array(F.lit("")))).alias("term")).groupBy("term").agg(F.count("*").alias("n_files")), "terms")


def weighted(texts: DataFrame, frequencies: DataFrame, n_files: int) -> DataFrame:
    """The TF-IDF ``weight`` of every term of ``texts``, a table of keys and a column ``text``."""
    keys = [c for c in texts.columns if c != "text"]
    counted = cut(texts.select(*keys, F.explode(terms(F.col("text"))).alias("term")).groupBy(*keys, "term").agg(F.count("*").alias("n")), "counted")
    known = cut(frequencies.join(counted.select("term").distinct(), "term", "left_semi"), "known")
    rarity = 1 + F.log((1 + n_files) / (1 + F.coalesce("n_files", F.lit(0))))
    return counted.join(broadcast_if_small(known), "term", "left").select(*keys, "term", ((1 + F.log("n")) * rarity).alias("weight"))


class Templates:
    """Templates as vectors, and what a text needs at least to be close to one.

    ``telling`` has terms of which every close text has one; a close text also has at least ``fewest``
    different terms of ``vocabulary``.  Both follow from the share of a template's square that its
    terms must cover, so no close text is lost by testing them first.
    """

    def __init__(self, vectors: dict[int, dict[str, float]]):
        self.vocabulary = sorted({t for v in vectors.values() for t in v})
        telling, self.fewest = set(), len(self.vocabulary)
        for vector in vectors.values():
            whole = sum(w * w for w in vector.values())
            heaviest = sorted(vector, key=lambda t: (-vector[t], t))
            missing, covered, n = whole, 0.0, 0
            for term in heaviest:
                if missing >= whole * LEAST_COSINE**2:
                    telling.add(term)
                    missing -= vector[term] ** 2
                if covered < whole * LEAST_COSINE**2:
                    covered, n = covered + vector[term] ** 2, n + 1
            self.fewest = min(self.fewest, n)
        self.telling = sorted(telling)

    def possible(self, found: Column) -> Column:
        """Whether a text with the terms ``found`` can be close to a template."""
        known = F.filter(F.array_distinct(found), lambda t: t.isin(self.vocabulary))
        return F.exists(found, lambda t: t.isin(self.telling)) & (F.size(known) >= self.fewest)


def candidates(text: Column, full: Templates, short: Templates) -> Column:
    """Parts of a text that can be close to a template, as (level, text).

    The whole text has level 2 and its comments and paragraphs 1, both for full texts; lines and
    sentences, also those across line breaks, have level 0 and are for short notices.
    """

    def parts(level: int, found: Column, templates: Templates) -> Column:
        possible = F.filter(F.array_distinct(found), lambda p: templates.possible(terms(p)))
        return F.transform(possible, lambda p: F.struct(F.lit(level).alias("level"), F.trim(p).alias("text")))

    blocks = F.concat(F.regexp_extract_all(text, F.lit(_ENCLOSED), F.lit(0)), F.split(text, _NO_COMMENT), F.split(text, _PARAGRAPH_END))
    sentences = F.concat(F.split(text, r"[\r\n]+|(?<=[.!?;])\s+"), F.split(text, _PARAGRAPH_END + r"|(?<=[.!?;])\s+"))
    none = F.array().cast("array<struct<level:int,text:string>>")
    return bind(
        F.array_distinct(terms(text)),
        lambda found: F.concat(
            F.when(full.possible(found), F.concat(parts(2, F.array(text), full), parts(1, blocks, full))).otherwise(none),
            F.when(short.possible(found), parts(0, sentences, short)).otherwise(none),
        ),
    )


def with_own_license(files: DataFrame, full: dict[str, tuple[str, ...]], short: dict[str, tuple[str, ...]]) -> DataFrame:
    """The files with ``_own`` (level, score, license, notice) instead of their text; null without a match.

    The whole text counts before its blocks and these before single sentences; then the best score.
    """
    frequencies = document_frequencies(files)
    n_files = (frequencies.where("term = ''").first() or {"n_files": 0})["n_files"]
    listed = [(name, text, level) for level, group in enumerate((short, full)) for name, texts in group.items() for text in texts]
    texts = F.from_json(F.lit(json.dumps([text for _, text, _ in listed])), "array<string>")
    vectors = cut(weighted(files.sparkSession.range(1).select(F.posexplode(texts).alias("template", "text")), frequencies, n_files), "templates")
    by_template: dict[int, dict[str, float]] = defaultdict(dict)
    for template, term, weight in vectors.select("template", "term", "weight").collect():
        by_template[template][term] = weight
    of_level = [Templates({i: v for i, v in by_template.items() if listed[i][2] == level}) for level in (0, 1)]
    scanned = cut(
        files.select(
            *(c for c in files.columns if c != "text"),
            F.monotonically_increasing_id().alias("_file"),
            candidates(F.coalesce("text", F.lit("")), of_level[1], of_level[0]).alias("_parts"),
        ),
        "candidates",
    )
    parts = scanned.select("_file", F.posexplode("_parts").alias("_at", "_part")).select("_file", "_at", F.col("_part.level").alias("level"), F.col("_part.text").alias("text"))
    side_by_side = vectors.groupBy("term").agg(*(F.sum(F.when(F.col("template") == i, F.col("weight"))).alias(f"w{i}") for i in by_template))
    products = weighted(parts, frequencies, n_files).join(F.broadcast(side_by_side), "term", "left").groupBy("_file", "_at", "level").agg(
        F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"), *(F.sum(F.col("weight") * F.col(f"w{i}")).alias(f"w{i}") for i in by_template)
    )

    def closest(level: int) -> Column:
        """The best template of a level; scores are rounded, as sums depend on the order of rows."""
        each = [
            F.struct(F.round(F.col(f"w{i}") / (F.col("length") * math.hypot(*v.values())), 9).alias("score"), F.lit(listed[i][0]).alias("license"))
            for i, v in by_template.items()
            if listed[i][2] == level
        ]
        return F.array_max(F.array(*each))

    best = products.select("_file", "_at", "level", F.when(F.col("level") > 0, closest(1)).otherwise(closest(0)).alias("best")).where(F.col("best.score") >= LEAST_COSINE)
    own = best.groupBy(F.col("_file").alias("_of")).agg(F.max(F.struct("level", "best.score", "best.license", (-F.col("_at")).alias("at"))).alias("_best"))
    found = F.struct("_best.level", "_best.score", "_best.license", F.get("_parts", -F.col("_best.at"))["text"].alias("notice"))
    return scanned.join(own, F.col("_file") == F.col("_of"), "left").select(
        *(c for c in files.columns if c != "text"), F.when(F.col("_best").isNotNull(), found).alias("_own")
    )


def directories_above(directory: Column) -> Column:
    """A directory and all above it up to the root ``''``, as (depth, directory)."""
    parts = F.filter(F.split(directory, "/"), lambda p: p != "")
    return bind(
        parts,
        lambda p: F.transform(F.sequence(F.lit(0), F.size(p)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(p, 1, n), "/").alias("above"))),
    )


def scan_licenses(files: DataFrame, notices: dict[str, tuple[str, ...]] = NOTICES) -> DataFrame:
    """Every file (path, text, ...) without its text, with license, score, notice and inherited_from.

    A file with a license text, header or notice of its own has that license; otherwise that of the
    nearest license file in its directory or above, named by ``inherited_from``.  All are null where
    neither exists, and for a null path without a notice.  If a directory has several license files,
    whole license texts count before headers and these before short notices; then the best score, then
    the first name.  Columns of ``files`` that clash with the result's names are replaced.
    """
    added = ("_own", "_directory", "_name", "_file", "_parts", "_of", "_best", "license", "score", "notice", "inherited_from")
    base = files.drop(*added)
    path = F.trim(F.coalesce(F.col("path"), F.lit("")))
    scanned = cut(
        with_own_license(base, full_texts(), notices).select(
            "*",
            F.regexp_extract(path, "[^/]*$", 0).alias("_name"),
            F.array_join(F.filter(F.split(F.regexp_replace(path, "[^/]*$", ""), "/"), lambda p: p != ""), "/").alias("_directory"),
        ),
        "licenses",
    )
    licensed = (
        scanned.where(F.col("_own").isNotNull() & F.col("path").isNotNull() & F.col("_name").rlike(LICENSE_FILE))
        .groupBy(F.col("_directory").alias("above"))
        .agg(F.min(F.struct((-F.col("_own.level")).alias("part"), (-F.col("_own.score")).alias("worst"), "path", F.col("_own.license").alias("license"))).alias("given"))
    )
    inherited = (
        scanned.where(F.col("_own").isNull() & F.col("path").isNotNull())
        .select("_directory")
        .distinct()
        .select(F.col("_directory").alias("_below"), F.inline(directories_above(F.col("_directory"))))
        .join(licensed, "above")
        .groupBy("_below")
        .agg(F.max_by("given", "depth").alias("_given"))
    )
    own = F.col("_own").isNotNull()
    return scanned.join(inherited, (F.col("_directory") == F.col("_below")) & ~own & F.col("path").isNotNull(), "left").select(
        *(c for c in base.columns if c != "text"),
        F.coalesce("_own.license", "_given.license").alias("license"),
        F.col("_own.score").alias("score"),
        F.col("_own.notice").alias("notice"),
        F.col("_given.path").alias("inherited_from"),
    )
