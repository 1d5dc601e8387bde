"""License scan by diagonal voting.

Every run of two words and every run of three words of a text is hashed and
joined with the places where the same run stands in a license template. A hit at
word ``i`` of the text and word ``j`` of the template votes for the diagonal
``i - j``: all hits of one unchanged copy share it. An inserted or
missing word moves the rest of a copy to a neighbouring diagonal, so near
diagonals of one template are merged into a span, and a span counts when its
matching runs touch enough of the template's words. Notices of related licenses share
most words, so of the notices found at one place only the one with most words there counts.

Short names and their variants, which add a version or a condition, are matched exactly, through
their two-word runs; of the variants that begin at one word only the longest counts. Notices are matched
through runs of ``NOTICE_RUN`` words that touch ``MIN_COVER`` of their words. The templates are a fixed,
small table, so they are broadcast and the texts do not move.

A null text counts as empty. Repeated rows are scanned each for itself.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowmill.sources.tables import read_table

MIN_COVER = 0.8
NEAR = 5
NOTICE_RUN = 3

# License names and the labels they stand for.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Names with a version or further conditions, as short grant lines give them.
VARIANTS = {
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu general public license v2": "gpl-2",
    "gnu general public license v3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "apache license version 2 0": "apache-2.0",
    "apache license 2 0": "apache-2.0",
    "mozilla public license": "mpl",
    "bsd 2 clause": "bsd",
    "bsd 3 clause": "bsd",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "cc0 1 0": "cc0",
}

# Opening words of the usual notices and their labels.
NOTICES = {
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
    "Public License as published by the Free Software Foundation": "gpl",
    "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
    "General Public License as published by the Free Software Foundation": "lgpl",
    "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
    "http://www.apache.org/licenses/LICENSE-2.0": "apache",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the Software), to deal in the Software without restriction": "mit",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met": "bsd",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies": "isc",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
    "not distributed with this file, You can obtain one at": "mpl",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
    "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa",
    "This work is licensed under a Creative Commons Attribution 3.0 Unported License": "cc-by",
    "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License": "cc-by-sa",
    "This is free and unencumbered software released into the public domain": "unlicense",
}

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def license_words(text: Column) -> Column:
    """Words of letters and digits with A-Z in lower case; other scripts are kept as they are."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))
    found = F.regexp_extract_all(lowered, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0))
    return F.coalesce(found, F.array().cast("array<string>"))


def run_hashes(words: Column, width: int) -> Column:
    """The hash of every run of ``width`` words, in order."""
    hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - width), lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(width)])
    )
    return F.when(F.size(words) >= width, hashes).otherwise(F.array().cast("array<long>"))


def templates(
    spark: SparkSession,
    names: Mapping[str, str] = NAMES,
    variants: Mapping[str, str] = VARIANTS,
    notices: Mapping[str, str] = NOTICES,
) -> DataFrame:
    """One row for each run of each template: ``run, template, label, kind, size`` (words), ``template_at``."""
    given = [(t, label, kind) for kind, of in (("name", names), ("variant", variants), ("notice", notices)) for t, label in of.items()]
    rows = [(i, *template) for i, template in enumerate(given)]
    words = spark.createDataFrame(rows, "template int, text string, label string, kind string").select(
        "template", "label", "kind", license_words(F.col("text")).alias("words")
    )
    hashes = F.when(F.col("kind") != "notice", run_hashes(F.col("words"), 2)).otherwise(run_hashes(F.col("words"), NOTICE_RUN))
    return words.select(
        "template", "label", "kind", F.size("words").alias("size"), F.posexplode(hashes).alias("template_at", "run")
    )


def license_spans(docs: DataFrame) -> DataFrame:
    """One row for each license span, and one without a template for every row of ``docs``.

    Columns: ``row`` (an id for the input row), ``doc_id, n_words, template, label,
    kind, is_name, start`` (first word of the span) and ``cover``.
    """
    words = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", license_words(F.col("text")).alias("words")
    )
    pairs, longer = run_hashes(F.col("words"), 2), run_hashes(F.col("words"), NOTICE_RUN)
    # The first entry is null: it matches no template and keeps the document in the result.
    runs = words.select(
        "row",
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.posexplode(F.concat(F.array(F.lit(None).cast("long")), pairs, longer)).alias("nth", "run"),
    )
    n_pairs = F.greatest(F.col("n_words") - 1, F.lit(0))
    at = F.when(F.col("nth") <= n_pairs, F.col("nth") - 1).otherwise(F.col("nth") - 1 - n_pairs)
    votes = (
        runs.join(F.broadcast(templates(docs.sparkSession)), "run", "left")
        .where(F.col("template").isNotNull() | (F.col("nth") == 0))
        .groupBy("row", "doc_id", "n_words", "template", "label", "kind", "size", (at - F.col("template_at")).alias("diagonal"))
        .agg(F.collect_set("template_at").alias("votes"), F.min(at).alias("start"))
    )
    exact = F.col("kind") != "notice"
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > F.when(exact, 0).otherwise(NEAR)
    width = F.when(exact, 2).otherwise(NOTICE_RUN)
    touched = F.flatten(F.transform(F.flatten(F.collect_list("votes")), lambda i: F.sequence(i, i + width - 1)))
    touched = F.size(F.array_distinct(touched))
    standing = F.struct("touched", "cover")
    here = Window.partitionBy("row", "kind").orderBy("start").rangeBetween(-NEAR, NEAR)
    longest = F.max("size").over(Window.partitionBy("row", "kind", "start"))
    chosen = F.when(F.col("kind") == "variant", F.col("size") == F.col("longest")).otherwise(standing == F.col("best"))
    return (
        votes.withColumn("apart", F.when(apart, 1).otherwise(0))
        .withColumn("span", F.sum("apart").over(along))
        .groupBy("row", "doc_id", "n_words", "template", "label", "kind", "size", "span")
        .agg(F.min("start").alias("start"), touched.alias("touched"))
        .withColumn("cover", F.col("touched") / F.col("size"))
        .where(F.col("template").isNull() | (F.col("cover") >= F.when(exact, 1.0).otherwise(MIN_COVER)))
        .withColumn("best", F.max(standing).over(here))
        .withColumn("longest", longest)
        .withColumn("is_name", F.col("kind") == "name")
        .where(F.col("template").isNull() | F.col("is_name") | chosen)
        .drop("span", "size", "touched", "best", "longest")
    )


def license_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """The licenses that every document names or quotes, and where it names them."""
    name = F.col("is_name")
    listed = lambda labels: F.array_join(F.array_sort(F.collect_set(labels)), ",")
    return (
        license_spans(read_table(spark, table_dir, "documents"))
        .groupBy("row", "doc_id", "n_words")
        .agg(
            F.count_if(name).alias("n_base"),
            F.min(F.when(name, F.col("start"))).cast("long").alias("first_word"),
            F.max(F.when(name, F.col("start"))).cast("long").alias("last_word"),
            listed(F.when(name, F.col("label"))).alias("base_labels"),
            listed(F.col("label")).alias("labels"),
            F.coalesce(F.max("cover"), F.lit(0.0)).alias("score"),
        )
        .drop("row")
    )
