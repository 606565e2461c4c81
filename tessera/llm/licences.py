"""Finding licence notices with a trained paragraph classifier."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.sampling import hashed_sample
from tessera.runtime import reliable_checkpoint
from tessera.sources.tables import read_table

#: Usual short notices of each licence family.
NOTICES = {
    "apache": ["Licensed under the Apache License, Version 2.0.",
               "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
               "compliance with the License."],
    "bsd": ["Use of this source code is governed by a BSD-style license.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted."],
    "creative commons": ["Licensed under CC BY-NC 4.0.", "Licensed under CC BY-SA 4.0.",
                         "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.",
            "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License."],
    "mit": ["Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software."],
    "mozilla": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
}
#: Paragraphs of the corpus that stand for text without a licence, at most.
SAMPLE_ROWS = 5_000


def _ngrams(text: Column) -> Column:
    """Words of a paragraph, in lower case, and pairs of neighbouring words."""
    words = F.filter(F.split(F.lower(text), "[^\\p{L}\\p{N}]+"), lambda w: w != "")
    pairs = lambda w: F.zip_with(w, F.slice(w, 2, F.greatest(F.size(w) - 1, F.lit(0))), lambda a, b: F.concat_ws(" ", a, b))
    return F.concat(words, F.filter(pairs(words), lambda p: F.contains(p, F.lit(" "))))


def licence_notices(documents: DataFrame, notices: dict[str, list[str]] | None = None,
                    min_probability: float = 0.5, min_overlap: float = 0.6) -> DataFrame:
    """``(doc_id, paragraph, family, probability, overlap, text)`` of every paragraph
    of ``documents (doc_id, text)`` that is a licence notice.

    A paragraph is a line.  A logistic regression over hashed words and word
    pairs tells the families of ``notices`` and a class ``unknown`` apart; it
    learns from the notices, whole and with words missing, and from up to
    ``SAMPLE_ROWS`` paragraphs of the corpus that share little with any.  A family is
    reported where it is the likeliest class, has ``min_probability``, and the
    paragraph holds ``min_overlap`` of the n-grams of one of its notices.

    Only paragraphs with a word typical of notices are classified; ``notices`` of
    your own need one too (licence, permit, redistribute, copyright, CC, governed).
    Null and empty texts have no paragraphs.  Repeated rows give repeated findings.
    """
    spark = documents.sparkSession
    notices = notices or NOTICES
    families = [*notices, "unknown"]
    known = reliable_checkpoint(
        spark.createDataFrame([(i, t) for i, f in enumerate(notices) for t in notices[f]], "number int, text string")
        .select("number", _ngrams(F.col("text")).alias("grams")))
    templates = known.collect()
    overlap = lambda grams, t: (F.size(F.array_intersect(grams, F.array(*map(F.lit, sorted(set(t.grams))))))
                                / len(set(t.grams)))

    paragraphs = (documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "text")))
    # Every notice has one of these words, and a confirmed paragraph most of them.
    telling = "(?i)licen[sc]|permi|redistribut|copyright|\\bcc\\b|governed"
    likely = paragraphs.filter(F.col("text").rlike(telling)).withColumn("grams", _ngrams(F.col("text")))
    plain = (hashed_sample(documents.select("doc_id", "text"), SAMPLE_ROWS, "doc_id")
             .select(F.explode(F.slice(F.split("text", "\n"), 1, 3)).alias("text")).limit(SAMPLE_ROWS)
             .select(F.lit(len(notices)).alias("number"), _ngrams(F.col("text")).alias("grams"))
             .filter(F.greatest(*[overlap(F.col("grams"), t) for t in templates]) < 0.3))
    # Each notice as it is and with every fifth n-gram missing, from five starts.
    varied = known.select("number", F.explode(F.sequence(F.lit(-1), F.lit(4))).alias("gap"), "grams").select(
        "number", F.filter("grams", lambda g, i: i % 5 != F.col("gap")).alias("grams"))
    hashing = HashingTF(inputCol="grams", outputCol="features", numFeatures=1 << 14, binary=True)
    # One empty paragraph keeps the class ``unknown`` when the corpus is empty.
    nothing = spark.createDataFrame([(len(notices), [])], "number int, grams array<string>")
    model = LogisticRegression(labelCol="number", family="multinomial", regParam=1e-3, maxIter=60).fit(
        reliable_checkpoint(hashing.transform(varied.unionByName(plain).unionByName(nothing))))
    scored = (model.transform(hashing.transform(likely))
              .withColumn("probability", F.array_max(vector_to_array("probability")))
              .filter((F.col("prediction") < len(notices)) & (F.col("probability") >= min_probability)))
    confirmed = F.greatest(F.lit(0.0), *[F.when(F.col("prediction") == t.number, overlap(F.col("grams"), t))
                                         for t in templates])
    return (scored.withColumn("overlap", confirmed).filter(F.col("overlap") >= min_overlap)
            .select("doc_id", "paragraph", F.array(*map(F.lit, families))[F.col("prediction").cast("int")].alias("family"),
                    "probability", "overlap", "text"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All licence notices in ``documents``."""
    return licence_notices(read_table(spark, tables_dir, "documents"))
