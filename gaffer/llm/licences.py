"""Find licence notices in documents with a paragraph classifier.

Word and word-pair counts of each paragraph go into a logistic regression over
licence families and an unknown class. Its confidence limit is set on held-back
paragraphs, and a prediction stands only if the paragraph also shares enough
words with a template of that family. Everything runs as DataFrame operations.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaffer.llm.common import saved, thinned

UNKNOWN = "unknown"
#: Public licence notices, by family.
TEMPLATES = (
    ("apache", "Licensed under the Apache License, Version 2.0."),
    ("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("apache", "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND."),
    ("mit", "Released under the MIT License."),
    ("mit", "This project is licensed under the terms of the MIT license."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction."),
    ("bsd", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met."),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation."),
    ("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License."),
    ("lgpl", "Licensed under the GNU Lesser General Public License, version 2.1."),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("mpl", "Licensed under the Mozilla Public License, version 2.0."),
    ("creative-commons", "Licensed under CC BY-NC 4.0."),
    ("creative-commons", "Licensed under CC BY-SA 3.0."),
    ("creative-commons", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("public-domain", "This is free and unencumbered software released into the public domain."),
    ("public-domain", "To the extent possible under law, the author has waived all copyright and related rights to this work under CC0."),
    ("proprietary", "All rights reserved."),
    ("proprietary", "Copyright. All rights reserved. No part of this publication may be reproduced without prior written permission."),
)
#: Everyday sentences that share words with notices but grant nothing.
ORDINARY = (
    "He lost his driving license and had to pay a fine.",
    "The software was released last week under great pressure.",
    "You can find the file in the folder of this project.",
    "All rights of the child are protected by the general assembly.",
    "The apache helicopter is used by the public forces of several countries.",
    "The next version of the program will be free for students.",
    "This work is the terms of a common agreement, distributed to any person in the library.",
    "They studied at MIT and work in the public library.",
)

_WORDS = "filter(split(lower(paragraph), '[^\\\\p{L}\\\\p{N}]+'), w -> w <> '')"


@dataclass(frozen=True)
class LicenceModel:
    """The fitted pipeline, its families and the confidence from which a prediction stands."""

    pipeline: PipelineModel
    families: tuple[str, ...]
    confidence: float


def paragraphs(docs: DataFrame) -> DataFrame:
    """``doc_id, paragraph_no, paragraph`` for every line of text that is not blank."""
    lines = F.posexplode(F.split("text", "\\r?\\n"))
    rows = docs.select(F.col("doc_id").cast("long"), lines.alias("paragraph_no", "paragraph"))
    return rows.where(F.trim("paragraph") != "")


def _features() -> list:
    return [
        SQLTransformer(statement=f"SELECT *, {_WORDS} AS words FROM __THIS__"),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        HashingTF(numFeatures=1 << 12, binary=True, inputCol="words", outputCol="word_counts"),
        HashingTF(numFeatures=1 << 12, binary=True, inputCol="pairs", outputCol="pair_counts"),
        VectorAssembler(inputCols=["word_counts", "pair_counts"], outputCol="features"),
    ]


def _templates(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(list(TEMPLATES), "family string, paragraph string")


def learn_licences(docs: DataFrame, max_paragraphs: int = 4000) -> LicenceModel:
    """Train on the templates and, for the unknown class, on at most about ``max_paragraphs`` of ``docs``.

    Paragraphs that share most words with a template are left out of the
    unknown class. A fifth of the others is held back: the confidence limit is
    the largest that any of them reaches for a licence, and at least a half.
    """
    spark = docs.sparkSession
    few = thinned(docs.select("doc_id", "text").dropna(), "doc_id", max_paragraphs // 4)
    words = F.expr(_WORDS)
    telling = F.array(*[F.lit(w) for w in sorted({w for _, t in TEMPLATES for w in re.findall(r"\w+", t.lower())})])
    plain = paragraphs(few).where(F.size(F.array_intersect(words, telling)) < 0.5 * F.size(F.array_distinct(words)))
    ordinary = spark.createDataFrame([(UNKNOWN, t) for t in ORDINARY], "family string, paragraph string")
    held_back = F.pmod(F.xxhash64("paragraph"), F.lit(5)) == 0
    pool = saved(plain.select(F.lit(UNKNOWN).alias("family"), "paragraph"), "licences")
    families = (UNKNOWN, *dict.fromkeys(f for f, _ in TEMPLATES))
    number = F.array_position(F.array(*[F.lit(f) for f in families]), F.col("family")).cast("double") - 1
    rows = _templates(spark).union(ordinary).withColumn("weight", F.lit(20.0)).union(
        pool.where(~held_back).withColumn("weight", F.lit(1.0))
    )
    regression = LogisticRegression(
        featuresCol="features", labelCol="label", weightCol="weight", regParam=0.002, tol=1e-4, maxIter=25, family="multinomial"
    )
    pipeline = Pipeline(stages=[*_features(), regression]).fit(rows.coalesce(4).withColumn("label", number))
    chance = F.array_max(F.slice(vector_to_array("probability"), 2, len(families)))
    highest = pipeline.transform(pool.where(held_back)).agg(F.max(chance)).first()[0]
    return LicenceModel(pipeline, families, min(0.9, max(0.5, highest or 0.0)))


def find_licences(docs: DataFrame, model: LicenceModel, min_overlap: float = 0.5) -> DataFrame:
    """Licence notices in ``docs``: ``doc_id, paragraph_no, family, confidence, overlap, paragraph``.

    A paragraph is reported if the classifier is confident of a family and
    the paragraph holds at least ``min_overlap`` of the words of one of its
    templates. Null and empty texts have no paragraphs; repeated rows are
    reported again; other columns are ignored.
    """
    families = F.array(*[F.lit(f) for f in model.families])
    scored = model.pipeline.transform(paragraphs(docs))
    chances = vector_to_array("probability")
    confident = scored.where("prediction > 0").select(
        "doc_id",
        "paragraph_no",
        "paragraph",
        F.element_at(families, F.col("prediction").cast("int") + 1).alias("family"),
        F.element_at(chances, F.col("prediction").cast("int") + 1).alias("confidence"),
        "words",
    )
    sets = _templates(docs.sparkSession).select(
        "family", F.array_distinct(F.filter(F.split(F.lower("paragraph"), "[^\\p{L}\\p{N}]+"), lambda w: w != "")).alias("t")
    )
    # One row for each family: the size is that of the template list.
    known = F.broadcast(sets.groupBy("family").agg(F.collect_list("t").alias("templates")))
    shared = F.array_max(F.transform("templates", lambda t: F.size(F.array_intersect("words", t)) / F.size(t)))
    return (
        confident.where(F.col("confidence") >= model.confidence)
        .join(known, "family")
        .withColumn("overlap", shared)
        .where(F.col("overlap") >= min_overlap)
        .select("doc_id", "paragraph_no", "family", "confidence", "overlap", "paragraph")
    )
