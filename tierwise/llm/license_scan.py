"""License texts inside documents, with built-in Spark functions only.

Texts are cut into overlapping windows of WINDOW words. A window's MinHash values
over its five-word shingles are its bands; one value in common with a template's
window makes the document a candidate. A candidate counts if it holds enough of the
template's shingles, compared as text.

A window has at most 4 shingles. If one of them belongs to a template, each band
agrees with probability 1/4 or more, so 16 bands miss it once in 100 times, and every
shingle lies in two windows. A template of 8 words or more shares whole windows with
its copies, which always agree. A template of SHINGLE words has one shingle; it also
meets windows of that length, whose one shingle always agrees.

A template of fewer than SHINGLE words is one shingle of its own length. It is looked
up in every text, without bands.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHINGLE = 5
WINDOW = 8
STEP = 2
BANDS = 16
#: Seeds the hash of windows of one shingle.
SINGLE = -1
#: Template windows go to every executor, so their number is checked.
MAX_TEMPLATE_WORDS = 500_000

#: What texts under a licence hold, by SPDX identifier: short notices, the standard
#: header of source files, and a passage that opens the licence itself, so that the
#: whole licence is found, and also one that is cut off. Passages are short enough to
#: tell versions and sister licences apart; only the whole text of GPL-3.0, which names
#: the lesser licence, also counts as LGPL-3.0.
NOTICES: Mapping[str, tuple[str, ...]] = {
    "AGPL-3.0": (
        "terms of the GNU Affero General Public License as published by the Free",
        "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    ),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.", "Apache License Version 2.0, January 2004"),
    "BSD-2-Clause": ("Redistribution and use in source and binary forms, with or without modification, are permitted",),
    "BSD-3-Clause": (
        "nor the names of its contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission",
    ),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.", "Creative Commons Attribution 4.0 International"),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.", "Creative Commons Attribution-NonCommercial 4.0 International"),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.", "Creative Commons Attribution-ShareAlike 4.0 International"),
    "CC0-1.0": ("The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and Related Rights",),
    "GPL-2.0": (
        "under the terms of the GNU General Public License as published by the Free Software Foundation; "
        "either version 2 of the License",
        "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, "
        "either version 3 of the License",
        "The GNU General Public License is a free, copyleft license",
        "GNU GENERAL PUBLIC LICENSE Version 3",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "LGPL-2.1": (
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; "
        "either version 2.1 of the License",
        "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    ),
    "LGPL-3.0": (
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, "
        "either version 3 of the License",
        "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    ),
    "LicenseRef-All-Rights-Reserved": ("All rights reserved.",),
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Mozilla Public License Version 2.0 1. Definitions",
    ),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
}

#: Licences whose text is part of another's. A document with both has the longer one.
PART_OF: Mapping[str, str] = {"BSD-2-Clause": "BSD-3-Clause"}


def notices(spark: SparkSession) -> DataFrame:
    rows = [(name, text) for name, texts in NOTICES.items() for text in texts]
    return spark.createDataFrame(rows, "template_id string, text string")


def words(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def starts(length: Column, step: int) -> Column:
    """Where windows start so that every shingle of a text lies in one."""
    last = F.greatest(length - SHINGLE, F.lit(0))
    return F.when(length >= SHINGLE, F.sequence(F.lit(0), last, F.lit(step))).otherwise(F.array().cast("array<int>"))


def band_values(rows: DataFrame, key: str, step: int) -> DataFrame:
    """(key, band, value): the MinHash values of all windows of rows with ``words``. A
    window of WINDOW words also stands for the windows of one shingle that start at its
    first two words, so that none is left out at a step of two."""
    hashed = rows.select(key, F.transform("words", lambda w: F.xxhash64(w)).alias("h"))
    windows = F.transform(starts(F.size("h"), step), lambda i: F.slice("h", i + 1, WINDOW))
    each = hashed.select(key, F.explode(windows).alias("w"))
    shingles = [
        F.when(F.size("w") >= n + SHINGLE, F.xxhash64(*(F.get("w", F.lit(n + k)) for k in range(SHINGLE))))
        for n in range(WINDOW - SHINGLE + 1)
    ]
    each = each.select(key, *(s.alias(f"s{n}") for n, s in enumerate(shingles)))
    # Bands -1 and -2 are the windows of one shingle.
    each = each.withColumn("band", F.explode(F.sequence(F.lit(-STEP), F.lit(BANDS - 1))))
    hashes = [F.when(F.col(f"s{n}").isNotNull(), F.xxhash64(f"s{n}", "band")) for n in range(len(shingles))]
    value = F.least(*hashes)
    for n in range(STEP):
        single = F.when(F.col(f"s{n}").isNotNull(), F.xxhash64(f"s{n}", F.lit(SINGLE)))
        value = F.when(F.col("band") == -1 - n, single).otherwise(value)
    return each.select(key, "band", value.alias("value")).where("value is not null")


def shingle_texts(column: str) -> Column:
    """The distinct shingles of a word array, as text."""
    runs = F.transform(starts(F.size(column), 1), lambda i: F.array_join(F.slice(column, i + 1, SHINGLE), " "))
    return F.array_distinct(runs)


def license_matches(
    docs: DataFrame, templates: DataFrame, containment: float = 0.8, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(doc_id, template_id, containment): the templates that a document holds, and
    which part of their shingles. A template may have several texts; the best counts.
    Of a licence and another whose text holds it (PART_OF), only the longer is given.
    Templates without words, null texts and rows without an id have no match. Rows that
    repeat an id count once, with the best of them."""
    every = templates.select("template_id", words(F.col("text")).alias("words"))
    named = every.where(F.size("words") >= SHINGLE)
    size = every.agg(F.sum(F.size("words"))).first()[0] or 0
    if size > MAX_TEMPLATE_WORDS:
        raise ValueError(f"templates have {size} words; scan for at most {MAX_TEMPLATE_WORDS} at a time")
    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text")).where("doc_id is not null and text is not null")
    brief = band_values(named.where(F.size("words") == SHINGLE), "template_id", 1)
    longer = band_values(named.where(F.size("words") > SHINGLE), "template_id", 1).where("band >= 0")
    wanted = F.broadcast(brief.union(longer).drop("band").distinct())
    seen = band_values(rows.select("doc_id", words(F.col("text")).alias("words")), "doc_id", STEP)
    candidates = seen.join(wanted, "value").select("doc_id", "template_id").distinct()
    found = candidates.join(F.broadcast(named.select("template_id", shingle_texts("words").alias("wanted"))), "template_id")
    # The plain text is built before the join: inside the filter it would be built anew
    # for every shingle.
    plain = F.concat(F.lit(" "), F.array_join(words(F.col("text")), " "), F.lit(" "))
    plain = rows.select("doc_id", plain.alias("plain"))
    held = plain.join(found.withColumnRenamed("doc_id", "id"), F.col("doc_id") == F.col("id"))
    present = F.filter("wanted", lambda shingle: F.contains(F.col("plain"), F.concat(F.lit(" "), shingle, F.lit(" "))))
    share = F.size(present) / F.size("wanted")
    matches = held.select("doc_id", "template_id", share.alias("containment")).where(F.col("containment") >= containment)
    matches = matches.union(phrase_matches(plain, every.where(F.size("words").between(1, SHINGLE - 1))))
    family = F.coalesce(*(F.when(F.col("template_id") == part, F.lit(whole)) for part, whole in PART_OF.items()), "template_id")
    best = F.max(F.struct((F.col("template_id") == family).alias("whole"), "containment", "template_id")).alias("best")
    return matches.groupBy("doc_id", family.alias("family")).agg(best).select("doc_id", "best.template_id", "best.containment")


def phrase_matches(plain: DataFrame, brief: DataFrame) -> DataFrame:
    """The templates of fewer than SHINGLE words that a document holds, looked up while
    the text is read."""
    phrases = [(r.template_id, f" {' '.join(r.words)} ") for r in brief.collect()]
    found = [F.when(F.contains("plain", F.lit(phrase)), F.lit(name)) for name, phrase in phrases]
    names = F.array_compact(F.array(F.lit(None).cast("string"), *found))
    return plain.select("doc_id", F.explode(names).alias("template_id"), F.lit(1.0).alias("containment"))
