"""Licences of files: from their own notices, or from the nearest licence file above them.

A text is searched for the standard headers, texts and statements of known licences.  All are taken as pairs of neighbouring
words, weighted by how few licences have them, so line breaks, comment signs, names and other text around a notice do not
matter: what counts is how much of the known wording stands together in one passage.  An SPDX line states the licence itself.
A file without a notice of its own inherits the licence of the nearest directory above it that has a licence file.
All of this is DataFrame code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from synclane.llm.tables import read_table, written

_GNU = ("This {what} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by "
        "the Free Software Foundation, either version {version} of the License, or (at your option) any later version.")
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this "
        "list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.")
_CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
                     "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                     "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}

# Usual wordings by SPDX identifier.  GNU licences without a version allow all that were published.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the Software), to deal in the Software without restriction, including without limitation the "
            "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
            "persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice "
            "and this permission notice shall be included in all copies or substantial portions of the Software."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
                   "with the License. You may obtain a copy of the License at"),
    ("BSD-2-Clause", _BSD),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", f"{_BSD} Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                     "promote products derived from this software without specific prior written permission."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                "distributed with this file, You can obtain one at"),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the License); you may not use this "
                "file except in compliance with the License."),
    *((f"GFDL-{version}", "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
                          f"Documentation License, Version {version}") for version in ("1.1", "1.2", "1.3")),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
    ("CC0-1.0", "Creative Commons CC0 1.0 Universal"),
    ("LicenseRef-all-rights-reserved", "All rights reserved."),
    *((f"{short}-{version}", text.format(what=what, name=name, version=version.removesuffix(".0")))
      for short, name, what, versions in (("GPL", "General Public License", "program", ("2.0", "3.0")),
                                          ("LGPL", "Lesser General Public License", "library", ("2.1", "3.0")),
                                          ("LGPL", "Library General Public License", "library", ("2.0",)),
                                          ("AGPL", "Affero General Public License", "program", ("3.0",)))
      for version in versions
      for text in (_GNU, "Licensed under the GNU {name}, version {version}.", f"Licensed under the GNU {short} version {{version}}.",
                   "under the terms of version {version} of the GNU {name}", "GNU {name} Version {version}, Free Software Foundation, Inc. "
                   "Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed.")),
    ("GPL-1.0-or-later", "Licensed under the GNU General Public License."),
    ("LGPL-2.1-or-later", "Licensed under the GNU Lesser General Public License."),
    ("AGPL-3.0-or-later", "Licensed under the GNU Affero General Public License."),
    *((f"CC-{short}-{version}", text.format(short=short, name=name, version=version))
      for short, name in _CREATIVE_COMMONS.items() for version in ("3.0", "4.0")
      for text in ("Licensed under CC {short} {version}.", "licensed under a Creative Commons {name} {version} International License.",
                   "Creative Commons {name} {version} International Public License")),
]
#: Only texts with one of these are searched; every template has one.
CUES = r"(?i)licen[cs]|reserved|hereby|public\s+domain|redistribut|creative\s+commons"
SPDX = r"(?i:SPDX-License-Identifier):[ \t]*(\(*[A-Za-z0-9][A-Za-z0-9.+:-]*\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[A-Za-z0-9][A-Za-z0-9.+:-]*\)*)*)"
LICENCE_FILES = r"(?i)^(?:licen[cs]es?|copying|notice)(?:\.[a-z0-9]+)?$"
LEAST_COSINE = 0.75
#: Pairs without which a wording belongs to another licence: versions, and which of the GNU licences it is.
NEEDED = r" [0-9]|^gnu (?:general|lesser|library|affero|free)"
#: A passage may have this many words more than the template.
MORE_WORDS = 20


def _pairs(text: Column | str) -> Column:
    """Neighbouring words, as ``at`` and ``pair``.  "Version 2.0", "v2" and "2" are the same."""
    plain = F.regexp_replace(F.lower(text), r"\b(?:version|v\.?)\s*(?=[0-9])|(?<=\bl?a?gpl)v(?=[0-9])|(?<=[0-9])\.0\b", " ")
    words = F.regexp_extract_all(plain, F.lit(r"[a-z0-9]+(?:[.-][a-z0-9]+)*"), F.lit(0))
    # The array around the words lets them be computed once.
    return F.flatten(F.transform(F.array(words), lambda w: F.transform(
        w, lambda word, i: F.struct(i.alias("at"), F.concat_ws(" ", word, F.get(w, i + 1)).alias("pair")))))


def _known_pairs(spark: SparkSession) -> DataFrame:
    """The templates' pairs: ``weight``, the template's ``whole`` weight and ``n_words``, and whether the pair is ``needed``.

    Weights are squares, so that the share a text covers is the square of a cosine.
    """
    templates = spark.createDataFrame([(i, *t) for i, t in enumerate(TEMPLATES)], "template int, licence string, notice string")
    pairs = templates.select("template", "licence", F.explode(_pairs("notice")).alias("p")).where("p.pair LIKE '% %'").groupBy(
        "template", "licence", "p.pair").agg(F.max("p.at").alias("at"))
    rarity = pairs.groupBy("pair").agg(((F.log(F.lit(1.0 + len(TEMPLATES)) / (1 + F.count("*"))) + 1) ** 2).alias("weight"))
    weighted = pairs.join(rarity, "pair").withColumn("needed", F.rlike("pair", F.lit(NEEDED)).cast("int"))
    sizes = weighted.groupBy("template").agg(F.sum("weight").alias("whole"), (F.max("at") + 2).alias("n_words"), F.sum("needed").alias("all_needed"))
    return weighted.drop("at").join(sizes, "template")


def match_notices(texts: DataFrame, known: DataFrame) -> DataFrame:
    """``row``, ``licence``, ``cosine`` and ``clear`` of the templates that texts hold; ``texts`` has ``row`` and its ``pairs``.

    ``cosine`` is that of the template and the part of it that stands in one passage.  NEEDED pairs must be there.  ``clear`` is
    the weight found less the weight missing: the best of several templates has most.
    """
    found = texts.select("row", F.explode("pairs").alias("p")).select("row", "p.*").join(F.broadcast(known), "pair")
    # Passages overlap by half, so that a notice lies in one of them as a whole.
    step = F.floor(F.col("at") / (F.col("n_words") + MORE_WORDS))
    placed = found.withColumn("passage", F.explode(F.array(step, step - 1)))
    once = placed.groupBy("row", "template", "passage", "pair").agg(*(F.first(c).alias(c) for c in ("licence", "weight", "whole", "needed", "all_needed")))
    passages = once.groupBy("row", "template", "passage").agg(
        F.first("licence").alias("licence"), F.sum("weight").alias("covered"), F.first("whole").alias("whole"),
        (F.sum("needed") == F.first("all_needed")).alias("named"))
    return passages.select("row", "licence", F.round(F.sqrt(F.col("covered") / F.col("whole")), 9).alias("cosine"), F.round(
        2 * F.col("covered") - F.col("whole"), 6).alias("clear"), "named").where((F.col("cosine") >= LEAST_COSINE) & F.col("named")).drop("named")


def file_licences(files: DataFrame, path: str = "path", text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """One row per file: ``path``, the columns in ``keep``, ``licence``, ``cosine`` and ``licence_from``.

    Of several notices the one with most known wording counts, and an SPDX line before all others.  ``licence_from`` is the
    file's own path or that of the licence file it inherits from; all three are NULL for files without a licence.  A file
    without a path has no directory, and one without a text has no notice.
    """
    keep = keep or []
    name = F.regexp_extract(F.col(path), r"([^/]*)$", 1)
    known = written(_known_pairs(files.sparkSession), "known-notices")
    wanted = [r["pair"] for r in known.select("pair").distinct().collect()]
    listed = written(files.select(
        F.monotonically_increasing_id().alias("row"), F.struct(*keep, F.col(path).alias("path")).alias("file"),
        F.regexp_replace(F.col(path), r"/?[^/]*$", "").alias("directory"), F.rlike(name, F.lit(LICENCE_FILES)).alias("for_directory"),
        F.nullif(F.regexp_extract(F.col(text), SPDX, 1), F.lit("")).alias("stated"),
        F.when(F.rlike(F.col(text), F.lit(CUES)), F.filter(_pairs(F.col(text)), lambda p: p["pair"].isin(wanted))).alias("pairs")), "notices")
    stated = listed.where("stated IS NOT NULL").select("row", F.col("stated").alias("licence"), F.lit(1.0).alias("cosine"), F.lit(float("inf")).alias("clear"))
    notices = match_notices(listed.where("stated IS NULL AND size(pairs) > 0"), known).unionByName(stated)
    best = notices.groupBy("row").agg(F.min(F.struct((-F.col("clear")).alias("unclear"), (-F.col("cosine")).alias("far"), "licence")).alias("best"))
    matched = written(best.join(listed.select("row", "directory", "for_directory", "file.path"), "row").select(
        "row", "directory", "for_directory", F.struct("best.*", "path").alias("own")), "matched-notices")
    own = matched.select("row", "own")
    # Directories, not files, look upwards: each lists itself and all above it.
    parts = F.split("directory", "/")
    above = listed.select("directory").where("directory IS NOT NULL").distinct().select("directory", F.explode(F.transform(
        F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("above")))).alias("a"))
    licensed = matched.where("for_directory").groupBy("directory").agg(
        F.min("own").alias("found")).withColumnRenamed("directory", "above")
    inherited = above.select("directory", "a.*").join(licensed, "above").groupBy("directory").agg(F.max_by("found", "depth").alias("inherited"))
    result = listed.select("row", "file", "directory").join(own, "row", "left").join(inherited, "directory", "left")
    taken = F.coalesce("own", "inherited")
    return result.select("file.*", taken["licence"].alias("licence"), (-taken["far"]).alias("cosine"), taken["path"].alias("licence_from"))


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licence of every document, taken as a file in the directory of its source."""
    docs = read_table(spark, base_dir, "documents")
    files = docs.select("doc_id", "text", F.concat_ws("/", "source", F.col("doc_id").cast("string")).alias("path"))
    return file_licences(files, keep=["doc_id"])
