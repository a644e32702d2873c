"""License scan by diagonal voting.

Every pair of neighbouring words of a text is joined to the places where known license
wordings have the same pair. Matches of one passage lie on a diagonal: their place in the
text less their place in the wording is constant. Diagonals collect votes; those close
together (a word was added or left out) are merged around the strongest. Such a span is
verified by how many different places of the wording it holds. Everything runs as Spark expressions, joins and aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strideline.llm.storage import saved

# Names of licenses, which must appear word for word, and their labels.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Sentences of the licenses themselves and their notices, which may be altered a little.
WORDINGS = {
    "licensed under the apache license version 2 0": "apache",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general"
    " public license": "gpl",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "unless required by applicable law or agreed to in writing software distributed under the license is distributed"
    " on an as is basis without warranties or conditions of any kind either express or implied": "apache",
    "the software is provided as is without warranty of any kind express or implied including but not limited to the"
    " warranties of merchantability fitness for a particular purpose and noninfringement": "mit",
    "this program is distributed in the hope that it will be useful but without any warranty without even the implied"
    " warranty of merchantability or fitness for a particular purpose": "gpl",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following"
    " disclaimer": "bsd",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby"
    " granted": "isc",
}
# Words that a passage may have more or fewer than the wording at one place, and the share
# of a wording's word pairs that a passage must have.
SHIFT = 3
SHARE = 0.7

_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _wordings(spark: SparkSession) -> DataFrame:
    """A row for each word pair of each wording: its hash, the wording, its pairs and the place."""
    rows = [
        (number, label, exact, wording.split())
        for number, (wording, label, exact) in enumerate(
            [(w, label, True) for w, label in NAMES.items()] + [(w, label, False) for w, label in WORDINGS.items()]
        )
    ]
    wordings = spark.createDataFrame(rows, "wording int, label string, exact boolean, words array<string>")
    pairs = wordings.select("*", F.posexplode("words").alias("place", "word"), (F.size("words") - 1).alias("pairs"))
    after = F.get("words", F.col("place") + 1)
    return pairs.where(after.isNotNull()).select(
        F.xxhash64("word", after).alias("pair"), "wording", "label", "exact", "pairs", "place"
    )


def _labels(column: Column) -> Column:
    return F.array_join(F.array_sort(F.collect_set(column)), ",")


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Find license names and passages in whole texts.

    Words are runs of ASCII letters (lower-cased), digits and non-ASCII characters.
    Returns one row per row of ``docs`` (``doc_id``, ``text``; other columns are ignored):
    doc_id; n_words; n_base, the places where a license is named word for word; first_word
    and last_word, the smallest and largest start of these (from 0, NULL without any);
    base_labels and labels, the licenses named and those found by name or passage (sorted,
    joined by commas, empty without any); score, the largest share of a wording that
    was found (0 without any); and passages, the quoted passages in order with their license,
    first and last word and share of the wording. NULL and empty texts have no words.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text).alias("text_hash"),
        F.split(F.lower(text), _BETWEEN_WORDS).alias("words"),
    )
    # Splitting leaves an empty string before a separator at the start and after one at the end.
    lead = (F.get("words", F.lit(0)) == "").cast("int")
    last = F.size("words") - 1
    tail = ((last > 0) & (F.get("words", last) == "")).cast("int")
    placed = split.select(
        "doc_id",
        "text_hash",
        lead.alias("lead"),
        (last + 1 - lead - tail).cast("long").alias("n_words"),
        "words",
        F.posexplode("words").alias("at", "word"),
    )
    pairs = placed.withColumn("pair", F.xxhash64("word", F.get("words", F.col("at") + 1)))
    is_last = F.col("at") == F.size("words") - 1  # every text keeps this row, match or not
    pairs = pairs.withColumn("pair", F.when(~is_last, F.col("pair"))).withColumn("ends", is_last)
    # The wordings are fixed and few, so they are always small enough to broadcast.
    found = pairs.join(F.broadcast(_wordings(docs.sparkSession)), "pair", "left")
    found = found.where(F.col("ends") | F.col("wording").isNotNull())
    start = (F.col("at") - F.col("lead") - F.col("place")).cast("long").alias("start")
    columns = ["doc_id", "text_hash", "n_words", "ends", "wording", "label", "exact", "pairs", "place"]
    found = saved(found.select(*columns, start))

    # Rows may repeat whole; equal ones are scanned as one text and counted.
    texts = found.where("ends").groupBy("doc_id", "text_hash", "n_words").agg(F.count("*").alias("copies"))
    key = ["doc_id", "text_hash", "wording", "label", "exact", "pairs"]
    votes = found.where(~F.col("ends")).select(*key, "start", "place").distinct()
    # A diagonal has no more places than its wording has words.
    diagonals = votes.groupBy(*key, "start").agg(F.count("*").alias("votes"), F.collect_list("place").alias("places"))
    names = diagonals.where(F.col("exact") & (F.col("votes") == F.col("pairs")))

    # Around each diagonal, those that a few added or missing words lead to.
    near = Window.partitionBy(key).orderBy("start").rangeBetween(-SHIFT, SHIFT)
    strength = F.struct("votes", -F.col("start"))
    passages = (
        diagonals.where(~F.col("exact"))
        .withColumn("strongest", F.max(strength).over(near) == strength)
        .withColumn("held", F.array_distinct(F.flatten(F.collect_list("places").over(near))))
        .withColumn("first", F.min(F.col("start") + F.array_min("places")).over(near))
        .withColumn("last", F.max(F.col("start") + F.array_max("places") + 1).over(near))
        .withColumn("share", F.size("held") / F.col("pairs"))
        # The main diagonal holds a good part of the wording; stray pairs don't add up to one.
        .where(F.col("strongest") & (F.col("share") >= SHARE) & (F.col("votes") >= F.col("pairs") * SHARE / 2))
    )
    passage = F.struct(F.col("first").alias("first_word"), F.col("last").alias("last_word"), "label", "share")
    spans = names.select(*key, "start", F.lit(1.0).alias("share")).unionByName(
        passages.select(*key, "share", passage.alias("passage")), allowMissingColumns=True
    )
    result = spans.groupBy("doc_id", "text_hash").agg(
        F.count("start").alias("n_base"),
        F.min("start").alias("first_word"),
        F.max("start").alias("last_word"),
        _labels(F.when(F.col("exact"), F.col("label"))).alias("base_labels"),
        _labels(F.col("label")).alias("labels"),
        F.max("share").alias("score"),
        F.array_sort(F.collect_list("passage")).alias("passages"),
    )
    result = result.withColumnsRenamed({"doc_id": "found_id", "text_hash": "found_hash"})
    return (
        texts.join(result, F.expr("doc_id <=> found_id AND text_hash = found_hash"), "left")
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
            "first_word",
            "last_word",
            F.coalesce("base_labels", F.lit("")).alias("base_labels"),
            F.coalesce("labels", F.lit("")).alias("labels"),
            F.coalesce("score", F.lit(0.0)).alias("score"),
            F.coalesce("passages", F.array()).alias("passages"),
        )
    )
