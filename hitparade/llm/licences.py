"""Licences of files: what each file states itself, else what its nearest directory states.

Lines and paragraphs that speak of licensing, the comment at the head of each
file and each licence file as a whole are compared with licence templates as
sparse TF-IDF vectors. Directories take the licence of their own licence file; a file
without a statement takes that of its nearest ancestor directory that has one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Statements by which files name their licence, with the licence's SPDX identifier.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
)

_WARRANTY = ("THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT "
             "LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE "
             "COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES "
             "(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) "
             "HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) "
             "ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
        "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
        "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
        "documentation and/or other materials provided with the distribution. ")
_NAMES = ("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this "
          "software without specific prior written permission. ")
_MIT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "
        "\"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, "
        "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions:")
_ISC = ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the "
        "above copyright notice and this permission notice appear in all copies.")
_GNU = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software "
        "Foundation, either version {} of the License, or (at your option) any later version.")

# Titles of licence texts, standard notices and whole short licences.
TEXTS = (
    ("MIT", "MIT License"), ("MIT", "The MIT License (MIT)"), ("MIT", _MIT),
    ("MIT", _MIT + " The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. "
     "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF "
     "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY "
     "CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE "
     "SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."),
    ("BSD-2-Clause", "BSD 2-Clause License"), ("BSD-2-Clause", _BSD + _WARRANTY),
    ("BSD-3-Clause", "BSD 3-Clause License"), ("BSD-3-Clause", _BSD + _NAMES + _WARRANTY),
    ("ISC", "ISC License"), ("ISC", _ISC),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"), ("Apache-2.0", "Apache License Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
     "You may obtain a copy of the License at"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with "
     "this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"), ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("GPL-2.0", _GNU.format("General Public License", "2")), ("GPL-3.0", _GNU.format("General Public License", "3")),
    ("LGPL-2.1", _GNU.format("Lesser General Public License", "2.1")), ("LGPL-3.0", _GNU.format("Lesser General Public License", "3")),
    ("AGPL-3.0", _GNU.format("Affero General Public License", "3")),
    *((name, f"SPDX-License-Identifier: {name}") for name in (
        "MIT", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "ISC", "MPL-2.0", "Unlicense", "CC-BY-4.0", "CC-BY-SA-4.0", "CC-BY-NC-4.0")),
    *((name, f"SPDX-License-Identifier: {name}{more}") for name in ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0")
      for more in ("", "-only", "-or-later")),
)

_CUE = "(?i)licen[sc]e|permission|redistribution|public domain|spdx"
# The comment at the head of a file: one block, or up to 200 lines that each begin with a comment mark.
_HEADER = r"\A\s*+(?:/\*[\s\S]*?\*/|<!--[\s\S]*?-->|(?:[ \t]*+(?:[#;%]|//|--)[^\n]*+\n?){1,200})"
_LICENCE_FILE = "(?i)(^|/)(licen[sc]e|copying|unlicense)([.-][^/]*)?$"


def templates(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(TEMPLATES + TEXTS, "licence string, text string")


def terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), "[^\\p{L}\\p{N}]+"), lambda w: w != "")


def directory(path: Column) -> Column:
    """The directory of a path; the top directory is the empty string."""
    return F.regexp_replace(path, "(^|/)[^/]*$", "")


def stated(files: DataFrame, known: DataFrame, least: float) -> DataFrame:
    """``path``, ``licence`` and ``similarity`` of the best match among what each file says on licensing.

    A match of a whole licence file or file header goes before those of its
    paragraphs and lines. Ties go to the first licence by name.
    """
    by_term = (known.select("licence", F.col("text").alias("template"), F.explode(terms(F.col("text"))).alias("term"))
               .groupBy("licence", "template", "term").agg(F.count(F.lit(1)).alias("tf")))
    n = known.count()
    weights = by_term.groupBy("term").agg(F.log((n + 1.0) / (F.count(F.lit(1)) + 0.5)).alias("idf"))
    vectors = by_term.join(weights, "term").withColumn("w", F.col("tf") * F.col("idf"))
    vectors = vectors.join(vectors.groupBy("template").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("length")), "template")
    whole = F.when(F.col("path").rlike(_LICENCE_FILE), F.col("text")).otherwise(F.regexp_extract("text", _HEADER, 0))
    passages = F.array_distinct(F.concat(F.split("text", "\n"), F.split("text", r"\n[^\p{L}\p{N}\n]*+\n")))
    said = F.concat(F.array(F.struct(F.lit(0).alias("part"), whole.alias("line"))),
                    F.transform(passages, lambda x: F.struct(F.lit(1).alias("part"), x.alias("line"))))
    found = (files.filter(F.col("text").rlike(_CUE)).select("path", F.inline(said))
             .filter(F.col("line").rlike(_CUE)).select("path", "part", F.trim("line").alias("said")))
    # passages can be long, so a digest stands for them beside their terms
    lines = found.select("path", "part", F.md5(F.col("said").cast("binary")).alias("line"))
    # equal lines are matched once, however many files hold them
    counted = (found.select("said").distinct().select(F.md5(F.col("said").cast("binary")).alias("line"), terms(F.col("said")).alias("terms"))
               .select("line", F.explode("terms").alias("term")).groupBy("line", "term").agg(F.count(F.lit(1)).alias("n")))
    weighed = counted.join(weights, "term", "left").withColumn("v", F.col("n") * F.coalesce("idf", F.log(F.lit(2.0 * n + 2))))
    lengths = weighed.groupBy("line").agg(F.sqrt(F.sum(F.col("v") * F.col("v"))).alias("line_length"))
    matches = (weighed.join(vectors.select("term", "licence", "template", "w", "length"), "term")
               .groupBy("line", "licence", "template", "length").agg(F.sum(F.col("v") * F.col("w")).alias("dot")).join(lengths, "line")
               .select("line", "licence", (F.col("dot") / (F.col("length") * F.col("line_length"))).alias("similarity"))
               .filter(F.col("similarity") >= least))
    best = matches.groupBy("line").agg(F.min(F.struct((-F.col("similarity")).alias("s"), "licence")).alias("m"))
    return (lines.join(best, "line").groupBy("path").agg(F.min(F.struct("part", "m.s", "m.licence")).alias("m"))
            .select("path", F.col("m.licence").alias("licence"), (-F.col("m.s")).alias("similarity")))


def file_licences(files: DataFrame, known: DataFrame, least: float = 0.6) -> DataFrame:
    """One row per file: ``path``, ``licence``, ``similarity`` and ``stated_in`` (the file itself or a licence file).

    ``files`` has ``path`` and ``text``; other columns are ignored and repeated
    paths count once. Files without any licence keep nulls, as do null paths.
    ``least`` is the cosine from which a line counts as a statement.
    """
    files = files.select("path", "text")
    own = stated(files, known, least)
    paths = files.select("path").distinct()
    declared = (own.filter(F.col("path").rlike(_LICENCE_FILE)).select(directory(F.col("path")).alias("dir"), "licence", "similarity", F.col("path").alias("stated_in"))
                .groupBy("dir").agg(F.min(F.struct("stated_in", "licence", "similarity")).alias("found")))
    steps = F.split("dir", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(steps, 1, n), "/").alias("up")))
    # directories are resolved once each, so a directory with very many files costs no more than any other
    inherited = (paths.select(directory(F.col("path")).alias("dir")).distinct().select("dir", F.inline(above))
                 .join(declared.withColumnRenamed("dir", "up"), "up")
                 .groupBy("dir").agg(F.max_by("found", "depth").alias("found")))
    return (paths.join(own, "path", "left").withColumn("dir", directory(F.col("path"))).join(inherited, "dir", "left")
            .select("path", F.coalesce("licence", "found.licence").alias("licence"), F.coalesce("similarity", "found.similarity").alias("similarity"),
                    F.when(F.col("licence").isNotNull(), F.col("path")).otherwise(F.col("found.stated_in")).alias("stated_in")))
