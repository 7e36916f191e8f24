"""License scan: which documents hold a license notice, and where.

Texts and templates are compared by shingles, five words in a row in lower case without
punctuation. A text is cut into overlapping windows, sized by powers of two so that every
template fits whole into some window. MinHash bands of a window retrieve the templates it may
hold: with ``BANDS`` bands of one value each, a template of which the window holds three
quarters is found with a probability above 0.9999. What is found is confirmed by the exact share
of the template's shingles in the window. Windows without any template shingle resemble no
template and are left out before they are hashed. Some notices differ in a word or two, such as
those of the GNU licenses; where several of them match the same words, the one with the highest share counts.

Texts that are null or shorter than five words hold nothing. The result has a row for each id and
template found; rows of the same id count as one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formline.llm.storage import stored
from formline.llm.words import once

SHINGLE = 5
BANDS = 48

#: Notices by which texts state their license, in the licenses' own words.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "Apache-2.0 notice": "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    "MIT": "Released under the MIT License",
    "MIT permission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "GPL notice": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
    "LGPL notice": "is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
    "AGPL notice": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "CC0-1.0": "waived all copyright and related or neighboring rights to",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-4.0 notice": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
}


def plain_words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), "[^a-z0-9]+"), "")


def shingle(words: Column, word: Column, at: Column) -> Column:
    """Hash of the words from ``at`` on; null where the text ends before."""
    following = [F.get(words, at + k) for k in range(1, SHINGLE)]
    return F.when(following[-1].isNotNull(), F.xxhash64(word, *following))


def bands(window: Column) -> Column:
    """A band's number with the least value of its hash function over the window."""
    least = lambda k: F.array_min(F.transform(window, lambda x: F.xxhash64(x, k)))
    return F.transform(F.sequence(F.lit(1), F.lit(BANDS)), lambda k: F.xxhash64(k, least(k)))


def templates(spark: SparkSession, notices: dict[str, str]) -> DataFrame:
    """Rows (license, words, shingles, rivals, fit) of the notices.

    ``rivals`` has the shingles of each other notice that shares more than half of this one's;
    ``fit`` is the least power of two that is not below the number of shingles of any of them.
    """
    rows = F.array(*[F.struct(F.lit(k).alias("license"), F.lit(v).alias("text")) for k, v in notices.items()])
    cut = spark.range(1).select(F.inline(rows)).withColumn("words", plain_words(F.col("text")))
    hashed = cut.withColumn("shingles", F.array_distinct(F.array_compact(F.transform("words", lambda x, i: shingle(F.col("words"), x, i)))))
    listed = hashed.agg(F.collect_list(F.struct("license", "shingles")).alias("others"))
    near = lambda x: (x.license != F.col("license")) & (2 * F.size(F.array_intersect(x.shingles, "shingles")) > F.size("shingles"))
    rivals = F.transform(F.filter("others", near), lambda x: x.shingles)
    paired = hashed.crossJoin(listed).withColumn("rivals", rivals)
    longest = F.greatest(F.size("shingles"), F.array_max(F.transform("rivals", F.size)))
    fit = F.pow(F.lit(2), F.ceil(F.log2(longest))).cast("int")
    return stored(paired.select("license", "words", "shingles", "rivals", fit.alias("fit")), "license-templates")


def outdone(window: Column, shingles: Column, rivals: Column) -> Column:
    """Whether rivals have higher shares in the window by the same words, one for each time that these words stand there."""
    share = lambda x: F.size(F.array_intersect(window, x)) / F.size(x)

    def explained(better: Column) -> Column:
        def by(rival: Column) -> Column:
            common = F.array_intersect(shingles, rival)
            places = F.size(F.filter(window, lambda x: F.array_contains(common, x)))
            return places < (F.size(better) + 0.5) * F.size(F.array_intersect(window, common))

        return F.exists(better, by)

    return once(F.filter(rivals, lambda x: share(x) > share(shingles)), explained)


def scan(docs: DataFrame, notices: dict[str, str] | None = None, least: float = 0.75) -> DataFrame:
    """Rows (doc_id, license, containment, first_word, window) of the notices found; positions count plain words from 0."""
    known = templates(docs.sparkSession, notices or NOTICES)
    # The notices are a list in code, so what is collected here is as small as that list.
    listed = known.collect()
    every = sorted({h for r in listed for h in r.shingles})
    starts = sorted({r.words[i] for r in listed for i in range(len(r.words) - SHINGLE + 1)})

    def hit(words: Column) -> Column:
        # Only a word that starts some template shingle can start a shared one.
        told = F.transform(words, lambda x, i: F.when(x.isin(starts), F.when(shingle(words, x, i).isin(every), i)))
        return once(F.array_compact(told), lambda places: F.when(F.size(places) > 0, F.array(F.struct(words.alias("words"), places.alias("places")))))

    hits = docs.select("doc_id", F.inline(once(plain_words(F.col("text")), hit)))
    fits = F.array(*[F.lit(n) for n in sorted({r.fit for r in listed})])
    # A window of 2n shingles starts every n: any run of n lies whole in one of them.
    sized = hits.withColumn("fit", F.explode(fits))
    begin = F.transform("places", lambda p: F.floor(p / F.col("fit")).cast("int") * F.col("fit"))
    both = F.array_distinct(F.concat(begin, F.transform(begin, lambda b: F.greatest(b - F.col("fit"), F.lit(0)))))
    windows = sized.withColumn("first_word", F.explode(both))
    inside = F.slice("words", F.col("first_word") + 1, 2 * F.col("fit") + SHINGLE - 1)
    held = once(inside, lambda w: F.array_compact(F.transform(w, lambda x, i: shingle(w, x, i))))
    windows = windows.select("doc_id", "fit", "first_word", held.alias("window"))

    listed_bands = known.select("license", "shingles", "rivals", "fit", F.explode(bands(F.col("shingles"))).alias("band"))
    retrieved = windows.withColumn("band", F.explode(bands(F.col("window")))).join(F.broadcast(listed_bands), ["fit", "band"])
    share = F.size(F.array_intersect("window", "shingles")) / F.size("shingles")
    best = F.max_by(F.struct("containment", "first_word", (2 * F.col("fit")).alias("window")), F.struct("containment", -F.col("first_word")))
    held = retrieved.withColumn("containment", share).where(F.col("containment") >= least)
    told = held.where(~outdone(F.col("window"), F.col("shingles"), F.col("rivals")))
    found = told.groupBy("doc_id", "license").agg(best.alias("best"))
    return found.select("doc_id", "license", "best.*")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in every document."""
    return scan(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
