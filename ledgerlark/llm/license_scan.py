"""Finds the licence of every file: from notices in its text, or from the nearest licence file above it.

Licences are named by lines, by headers that wrap over several lines, and by their full text. Each such passage
of a file is compared with known notices and texts by the cosine of their TF-IDF weights. A file without a
notice of its own inherits the licence of the closest directory that has a licence file.
"""

from __future__ import annotations

import math
from collections import Counter
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlark.llm.graph import salted_join
from ledgerlark.llm.staging import stage

# Usual notices of common licences, under the licence's short name.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."),
    ("Apache-2.0", "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the NOTICE file distributed with this work for additional information regarding copyright ownership. The ASF licenses this file to you under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or copy at http://www.boost.org/LICENSE_1_0.txt)"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("OFL-1.1", "This Font Software is licensed under the SIL Open Font License, Version 1.1."),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:"),
)

# Licences whose headers have the same wording: short name, full name, version, and what the header calls the work.
GNU_LICENSES = (
    ("AGPL-3.0", "GNU Affero General Public License", "3", "program"),
    ("GPL-1.0", "GNU General Public License", "1", "program"),
    ("GPL-2.0", "GNU General Public License", "2", "program"),
    ("GPL-3.0", "GNU General Public License", "3", "program"),
    ("LGPL-2.0", "GNU Library General Public License", "2", "library"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1", "library"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3", "library"),
)

# Every known notice and text has one of these words.
NOTICE_WORDS = r"(?i)\b(?:licen[cs]ed?|permission|redistributions?|redistribute|warrant(?:y|ies)|public domain)\b"
LICENSE_FILES = r"(?i)^(?:licen[cs]e|copying|unlicense)(?:[.-][^/]*)?$"
LEAST_COSINE = 0.6
# Different licences have much wording in common, so a full text must be closer than a notice.
LEAST_TEXT_COSINE = 0.9

_LINE_COMMENT = r"[ \t]*(?:#|//|--|;|%)"


def license_texts() -> tuple[tuple[str, str], ...]:
    """Short name and full text of the known licences."""
    folder = resources.files(__package__).joinpath("licenses")
    return tuple((file.name.removesuffix(".txt"), file.read_text(encoding="utf-8"))
                 for file in sorted(folder.iterdir(), key=lambda file: file.name) if file.name.endswith(".txt"))


def gnu_notices() -> tuple[tuple[str, str], ...]:
    """The headers of the GNU licences: one sentence, the first paragraph, and all of it with either ending."""
    found = []
    for short, name, version, work in GNU_LICENSES:
        grant = f"This {work} is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software Foundation"
        later = f"{grant}, either version {version} of the License, or (at your option) any later version."
        rest = (f"This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
                f"MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details. You should have received a copy of the {name} along with this {work}")
        found += [(short, text) for text in (
            f"This work is licensed under the {name}, version {version}.", f"{grant}; version {version} of the License.", later,
            f"{later} {rest}. If not, see <https://www.gnu.org/licenses/>.",
            f"{later} {rest}; if not, write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA.")]
    return tuple(found)


def _terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}.]+|\.(?=\s|$)"), lambda term: term != "")


def _is_notice(text: Column) -> Column:
    return text.rlike(NOTICE_WORDS)


def _runs(parts: Column) -> Column:
    """Neighbouring elements of `parts` joined; a null parts two runs."""
    return F.filter(F.split(F.array_join(parts, "\n", "\f"), "\f"), _is_notice)


def with_passages(texts: DataFrame) -> DataFrame:
    """Replace `text` by `passages`, all parts of it that may name a licence. `whole` tells which texts are licence files.

    Passages are lines, lines with their neighbours, paragraphs, and neighbouring paragraphs of a header, without
    comment marks. Comments end where code begins. A licence file is also taken whole.
    """
    text = F.regexp_replace("text", r"\r\n?|\f", "\n")
    text = F.regexp_replace(text, r"/\*+|\*+/|\"\"\"|\'\'\'|<!--|-->", "\n\n")
    text = F.regexp_replace(text, rf"(?md)^({_LINE_COMMENT}[^\n]*)\n(?!{_LINE_COMMENT})", "$1\n\n")
    text = F.regexp_replace(text, rf"(?md)^(?!{_LINE_COMMENT})([^\n]+)\n(?={_LINE_COMMENT})", "$1\n\n")
    text = F.regexp_replace(text, r"(?md)^[ \t]*(?:#+|//+|\*+|--+|;+|%+)[ \t]*", "")
    no = F.array(F.lit(False))
    marks = F.transform("lines", _is_notice)
    split = (texts.withColumn("text", text).withColumn("lines", F.split("text", "\n")).withColumn("paragraphs", F.split("text", r"\n[ \t]*\n\s*"))
             .withColumn("marks", marks).withColumn("near", F.arrays_zip(F.col("lines").alias("line"), F.col("marks").alias("own"), F.concat(no, "marks").alias("before"),
                                                                         F.concat(F.slice("marks", 2, F.size("marks")), no).alias("after"))))

    def lines_with(*sides: str) -> Column:
        return _runs(F.transform("near", lambda at: F.when(F.greatest(*(at[side] for side in ("own", *sides, "own"))), at["line"])))

    header = F.transform("paragraphs", lambda part: F.when(_is_notice(part) | part.rlike(r"^\s*https?://\S+\s*$"), part))
    passages = F.concat(F.filter("lines", _is_notice), lines_with(), lines_with("before"), lines_with("before", "after"), F.filter("paragraphs", _is_notice), _runs(header),
                        F.when(F.col("whole"), F.array("text")).otherwise(F.array().cast("array<string>")))
    return split.withColumn("passages", F.array_distinct(F.transform(passages, lambda passage: F.trim(passage)))).drop("text", "lines", "paragraphs", "marks", "near")


def _known_terms(spark, known: list[tuple[str, str]]) -> tuple[DataFrame, float]:
    """Per term of the known notices and texts: its rarity among them, and its weight in each. Also the rarity of any other term."""
    rows = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(known)], "known int, text string")
    counts = [{} for _ in known]
    for row in rows.select("known", F.explode(_terms(F.col("text"))).alias("term")).groupBy("known", "term").count().collect():
        counts[row["known"]][row["term"]] = row["count"]
    texts_with = Counter(term for count in counts for term in count)
    rarity = {term: math.log((1 + len(known)) / (1 + n)) + 1 for term, n in texts_with.items()}
    norms = [math.sqrt(sum((n * rarity[term]) ** 2 for term, n in count.items())) for count in counts]
    weights = [(term, rare, [count.get(term, 0) * rare / norm for count, norm in zip(counts, norms, strict=True)]) for term, rare in rarity.items()]
    return spark.createDataFrame(weights, "term string, rarity double, weights array<double>"), math.log(1 + len(known)) + 1


def match_texts(texts: DataFrame) -> DataFrame:
    """The licence that each text names: text_key, whole, and best, a struct of rank, order (the negative cosine) and license.

    `texts` has text_key, whole and text. Terms are weighted by their rarity among the known notices and texts, so
    a text's result does not depend on other files. A full licence text (rank 0) decides before a notice (rank 1),
    because some notices open several licences; then the highest cosine, and on a tie the first licence by name.
    """
    full = license_texts()
    known = [*full, *NOTICES, *gnu_notices()]
    terms, unknown_rarity = _known_terms(texts.sparkSession, known)
    keys = ["text_key", "whole", "passage"]
    counted = (with_passages(texts).select("text_key", "whole", F.posexplode("passages").alias("passage", "line"))
               .select(*keys, F.explode(_terms(F.col("line"))).alias("term")).groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("tf")))
    weighted = counted.join(F.broadcast(terms), "term", "left").withColumn("weight", F.col("tf") * F.coalesce("rarity", F.lit(unknown_rarity)))
    products = weighted.groupBy(*keys).agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"),
                                           *(F.sum(F.col("weight") * F.get("weights", F.lit(i))).alias(f"known_{i}") for i in range(len(known))))
    matches = F.array(*(F.struct(F.lit(int(i >= len(full))).alias("rank"), (-F.round(F.col(f"known_{i}") / F.col("norm"), 9)).alias("order"), F.lit(name).alias("license"))
                        for i, (name, _) in enumerate(known)))
    close = F.filter(matches, lambda match: -match["order"] >= F.when(match["rank"] == 0, LEAST_TEXT_COSINE).otherwise(LEAST_COSINE))
    return products.select("text_key", "whole", F.array_min(close).alias("best")).groupBy("text_key", "whole").agg(F.min("best").alias("best")).where("best is not null")


def _folder(path: Column) -> Column:
    return F.regexp_replace(path, r"/?[^/]*$", "")


def inherit_licenses(folders: DataFrame, licensed: DataFrame) -> DataFrame:
    """For each distinct folder, the licence of the nearest folder at or above it: folder, license, license_folder.

    `licensed` has one row per folder with a licence file: folder, license.
    """
    parts = F.split("folder", "/")
    depths = F.explode(F.sequence(F.lit(0), F.size(parts)))
    above = (folders.select("folder").distinct().select("folder", parts.alias("parts"), depths.alias("depth"))
             .select("folder", "depth", F.array_join(F.slice("parts", 1, F.col("depth")), "/").alias("license_folder")))
    found = salted_join(above, licensed.withColumnRenamed("folder", "license_folder"), ["license_folder"], merge=False)
    return found.groupBy("folder").agg(F.max_by(F.struct("license", "license_folder"), "depth").alias("nearest")).select("folder", "nearest.*")


def scan_licenses(files: DataFrame) -> DataFrame:
    """The licence of every file: doc_id, path, license, cosine, origin (notice, folder or none), license_folder.

    `files` has doc_id, path and text. All of the text is searched, and the passage most like a known
    notice or licence decides. A null text has no notice, and a file with a null path inherits nothing. Licence
    files are recognised by name; of several in one folder, the most certain counts.
    """
    text = F.col("text").cast("string")
    named = F.coalesce(F.regexp_extract("path", r"[^/]*$", 0).rlike(LICENSE_FILES), F.lit(False))
    keyed = files.select("doc_id", "path", text.alias("text"), named.alias("whole"), F.when(_is_notice(text), F.unhex(F.md5(text))).alias("text_key"))
    # Equal texts are compared once.
    texts = keyed.where("text_key is not null").groupBy("text_key", "whole").agg(F.first("text").alias("text"))
    matched = stage(match_texts(texts), "matched-texts")
    placed = salted_join(keyed.drop("text"), matched, ["text_key", "whole"], "left", merge=False).withColumn("folder", _folder(F.col("path")))
    placed = stage(placed.select("doc_id", "path", "folder", "whole", "best"), "own-licenses")
    licensed = placed.where("whole and best is not null").groupBy("folder").agg(F.min("best").alias("best")).select("folder", "best.license")
    inherited = inherit_licenses(placed.where("folder is not null"), licensed)
    result = salted_join(placed, inherited, ["folder"], "left", merge=False)
    has_own = F.col("best").isNotNull()
    return result.select("doc_id", "path", F.coalesce("best.license", "license").alias("license"), (-F.col("best.order")).alias("cosine"),
                         F.when(has_own, "notice").when(F.col("license").isNotNull(), "folder").otherwise("none").alias("origin"),
                         F.when(~has_own, F.col("license_folder")).alias("license_folder"))
