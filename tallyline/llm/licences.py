"""Licence notices in documents, classified with DataFrame operations and Spark's own logistic regression.

Paragraphs are scored by a sparse model over word unigrams and bigrams. The
model knows a class for each licence family and one for other text. A family is
reported when it beats that class by a margin set on held-out text, and when
the paragraph names the licence or quotes its grant and also shares enough
words with one of the family's notices.
"""

from __future__ import annotations

import re
from collections import defaultdict
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.words import save

#: Names that notices use for each licence family.
NAMES = {
    "MIT": ["MIT", "MIT License", "Expat License"],
    "Apache-2.0": ["Apache-2.0", "Apache 2.0", "Apache License, Version 2.0", "Apache License 2.0"],
    "GPL-3.0": ["GPL-3.0", "GPLv3", "GNU GPL version 3", "GNU General Public License, version 3", "GNU General Public License v3.0"],
    "GPL-2.0": ["GPL-2.0", "GPLv2", "GNU GPL version 2", "GNU General Public License, version 2", "GNU General Public License v2.0"],
    "LGPL": ["LGPL", "LGPL-3.0", "LGPL-2.1", "GNU Lesser General Public License"],
    "AGPL-3.0": ["AGPL", "AGPL-3.0", "AGPLv3", "GNU Affero General Public License"],
    "BSD": ["BSD", "BSD License", "BSD-3-Clause", "BSD-2-Clause", "3-Clause BSD License"],
    "ISC": ["ISC", "ISC License"],
    "MPL-2.0": ["MPL-2.0", "MPL 2.0", "Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
    "EPL-2.0": ["EPL-2.0", "Eclipse Public License 2.0", "Eclipse Public License v. 2.0"],
    "BSL-1.0": ["BSL-1.0", "Boost Software License, Version 1.0", "Boost Software License"],
    "Zlib": ["zlib License", "zlib/libpng License"],
    "Unlicense": ["Unlicense", "The Unlicense"],
    "CC-BY": ["CC BY 4.0", "CC-BY-4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC": ["CC BY-NC 4.0", "CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA": ["CC BY-SA 4.0", "CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC0": ["CC0", "CC0 1.0", "CC0-1.0", "CC0 1.0 Universal"],
}
#: Sentences that put a work under a named licence.
PHRASES = [
    "Released under the {}.", "Released under {}.", "Licensed under {}.", "Licensed under the {}.", "Available under {}", "SPDX-License-Identifier: {}",
    "This work is licensed under a {}.", "This project is licensed under the terms of the {}.", "License: {}",
]
#: Sentences with which licences and their standard notices grant rights.
GRANTS = [
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files."),
    ("Apache-2.0", "You may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-3.0", "You can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or any later version."),
    ("GPL-2.0", "You can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or any later version."),
    ("LGPL", "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation."),
    ("AGPL-3.0", "You can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0."),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license."),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
]
#: Text that speaks of licences or names their words, but grants nothing.
OTHER = [
    "The driver lost a license and needs a new permit from the office.", "All rights reserved by the publisher of this book.",
    "Please read the license terms before you accept the agreement.", "She studied at MIT before she joined the company.",
    "A license is required to sell food in this city, and permission is granted by the council.", "The Apache helicopter landed at the base.",
    "The general public is free to use the library.", "BSD systems and GNU tools run on this machine.", "The project compared MIT, BSD and GPL code.",
]
NOTICES = [(family, phrase.format(name)) for family, names in NAMES.items() for name in names for phrase in PHRASES] + GRANTS
SHARED, QUANTILE, BACKGROUND, VARIANTS = 0.5, 0.999, 5_000, 6
_GAP = r"[^\p{L}\p{N}]+"


def _pattern(texts: list[str]) -> str:
    """Pattern that finds any of the texts, with anything but letters and digits between words.

    One short name alone keeps its case. Texts with the same first word share
    it, since a long list of alternatives is slow to try at every character.
    """
    exact, rest = [], defaultdict(list)
    for text in texts:
        first, *others = re.findall(r"[A-Za-z0-9]+", text)
        if not others and text.isupper():
            exact.append(first)
        else:
            rest[first.lower()].append("".join(_GAP + word for word in others))
    loose = [f"{first}(?:{'|'.join(others)})" for first, others in rest.items()]
    return rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join([*exact, '(?i:' + '|'.join(loose) + ')'])})(?![\p{{L}}\p{{N}}])"


#: What a paragraph must hold to be confirmed: the licence's name, or six words that begin its grant.
MARKS = {family: [*names, *(" ".join(grant.split()[:6]) for f, grant in GRANTS if f == family)] for family, names in NAMES.items()}
ANY_MARK = _pattern([mark for marks in MARKS.values() for mark in marks])
#: Paragraphs end at blank lines, and at lines that end a sentence; a wrapped notice stays whole.
PARAGRAPH_END = r"(?<=[.!?:;])[ \t\r]*\n|\n[ \t\r]*\n"


def word_grams(text: Column) -> Column:
    """Distinct lower-case words and pairs of neighbouring words."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(F.concat(words, F.slice(pairs, 1, F.greatest(F.size(words) - 1, F.lit(0)))))


def fit(spark: SparkSession, docs: DataFrame, background: int = BACKGROUND) -> tuple[DataFrame, dict[str, float], float]:
    """Weights by word gram and family, intercepts, and the margin over the unknown class.

    Trained on the notices, each with words left out at random, and on at most
    ``background`` documents' opening paragraphs as other text; a third is held out to set the margin.
    """
    notices = spark.createDataFrame(NOTICES + [("other", text) for text in OTHER], "family string, notice string")
    words = F.filter(F.split("notice", " "), lambda w: F.pmod(F.xxhash64(w, "variant", "notice"), F.lit(10)) >= F.col("variant") % 4)
    varied = notices.crossJoin(spark.range(VARIANTS).withColumnRenamed("id", "variant")).select("family", F.array_join(words, " ").alias("paragraph"), "variant")
    ids = docs.select("doc_id").dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(background).distinct()
    drawn = docs.join(F.broadcast(ids), "doc_id").select("doc_id", F.element_at(F.split("text", PARAGRAPH_END), 1).alias("paragraph")).where(~F.col("paragraph").rlike(ANY_MARK))
    drawn = drawn.select(F.lit("other").alias("family"), "paragraph", F.pmod(F.xxhash64("doc_id"), F.lit(VARIANTS)).alias("variant"))
    rows = save(varied.union(drawn).withColumn("grams", word_grams(F.col("paragraph"))), "licence-samples")
    families = sorted([*NAMES, "other"])
    label = F.array_position(F.array(*map(F.lit, families)), F.col("family")).cast("double") - 1
    counted = CountVectorizer(inputCol="grams", outputCol="features", binary=True).fit(notices.select(word_grams(F.col("notice")).alias("grams")))
    vectors = counted.transform(rows).withColumn("label", label)
    model = LogisticRegression(family="multinomial", regParam=0.002, elasticNetParam=0.2, maxIter=60).fit(vectors.where("variant % 3 != 2"))
    other = families.index("other") + 1
    raw = vector_to_array("rawPrediction")
    lead = F.array_max(F.concat(F.slice(raw, 1, other - 1), F.slice(raw, other + 1, len(families)))) - F.element_at(raw, other)
    held = model.transform(vectors.where("variant % 3 = 2 and family = 'other'")).agg(F.percentile(lead, F.lit(QUANTILE)).alias("margin")).first()
    matrix = model.coefficientMatrix.toArray()
    weights = [(gram, family, float(matrix[f, g])) for g, gram in enumerate(counted.vocabulary) for f, family in enumerate(families) if matrix[f, g]]
    intercepts = dict(zip(families, model.interceptVector.toArray().tolist(), strict=True))
    return spark.createDataFrame(weights, "gram string, family string, weight double"), intercepts, max(0.0, held.margin or 0.0)


def find_licences(docs: DataFrame, weights: DataFrame, intercepts: dict[str, float], margin: float) -> DataFrame:
    """``doc_id, paragraph_no, family, lead, shared`` for every licence notice.

    Null and empty texts have no notice; repeated rows are reported each; an
    empty table gives an empty result. Other columns are left out. Equal
    paragraphs are scored once, however many documents carry them.
    """
    # No other paragraph can be confirmed below, so texts without any mark are not taken apart.
    marked = docs.select("doc_id", "text").where(F.col("text").rlike(ANY_MARK))
    paragraphs = marked.select("doc_id", F.posexplode(F.split("text", PARAGRAPH_END)).alias("paragraph_no", "paragraph"))
    paragraphs = save(paragraphs.where(F.col("paragraph").rlike(ANY_MARK)), "licence-paragraphs")
    distinct = paragraphs.select("paragraph").distinct().withColumn("grams", word_grams(F.col("paragraph")))
    start = F.element_at(F.create_map(*[F.lit(x) for pair in intercepts.items() for x in pair]), F.col("family"))
    scored = distinct.select("paragraph", F.explode("grams").alias("gram")).join(weights, "gram").groupBy("paragraph", "family").agg(F.sum("weight").alias("score")).withColumn("score", F.col("score") + start)
    best = scored.where("family != 'other'").groupBy("paragraph").agg(F.max(F.struct("score", "family")).alias("best"))
    other = scored.where("family = 'other'").select("paragraph", F.col("score").alias("other"))
    lead = F.col("best.score") - F.coalesce("other", F.lit(intercepts["other"]))
    likely = best.join(other, "paragraph", "left").select("paragraph", F.col("best.family").alias("family"), lead.alias("lead")).where(F.col("lead") > margin)
    mark = reduce(lambda rest, family: F.when(F.col("family") == family, F.col("paragraph").rlike(_pattern(MARKS[family]))).otherwise(rest), MARKS, F.lit(False))
    notices = docs.sparkSession.createDataFrame(NOTICES, "family string, notice string").groupBy("family").agg(F.collect_list(word_grams(F.col("notice"))).alias("notices"))
    grams = word_grams(F.col("paragraph"))
    compared = likely.where(mark).withColumn("grams", grams).join(notices, "family")
    shared = F.array_max(F.transform("notices", lambda known: F.size(F.array_intersect("grams", known)) / F.least(F.size("grams"), F.size(known))))
    confirmed = compared.select("paragraph", "family", "lead", shared.alias("shared")).where(F.col("shared") >= SHARED)
    return paragraphs.join(confirmed, "paragraph").select("doc_id", "paragraph_no", "family", "lead", "shared")


def licence_report(spark: SparkSession, root: str) -> DataFrame:
    """Every licence notice in the documents."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return find_licences(docs, *fit(spark, docs))
