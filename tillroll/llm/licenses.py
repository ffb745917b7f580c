"""License scans by diagonal voting.

All runs of three words of all documents are hashed and joined with the positions of the same runs
in the license templates. A quoted template shows as hits on one diagonal: document position minus
template position stays the same. Votes are counted by diagonal, neighbouring diagonals (words
added or left out) are merged, and a span is kept when the runs that it really shares with the
template, compared word by word, cover enough of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.shared import stored

RUN = 3
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that name a license; each place where the words stand consecutively counts.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Well-known notices, found also when some words are changed.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("apache-2", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance "
                 "with the License"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nd", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License"),
    ("gpl", "This work is licensed under the GNU General Public License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("agpl", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
]


#: Licenses whose notices differ from a sister's by a word only: one of these words must stand in the notice.
TELLING = {
    "cc-by-nc": ("noncommercial", "commercial"),
    "cc-by-sa": ("sharealike", "alike"),
    "cc-by-nd": ("noderivatives", "noderivs", "derivatives", "derivative", "derivs"),
    "lgpl": ("lesser", "library"),
    "agpl": ("affero",),
}
#: Their plain sisters, whose notices have none of the words.
PLAIN = {"cc-by": ("cc-by-nc", "cc-by-sa", "cc-by-nd"), "gpl": ("lgpl", "agpl")}


def words_of(text: Column | str) -> Column:
    """The words of the whole text: digits, lowered letters and characters beyond ASCII."""
    lowered = F.translate(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), LETTERS, LETTERS.lower())
    return F.filter(F.split(lowered, NOT_A_WORD), lambda w: w != "")


def with_words(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id`` and the ``words`` of the whole text."""
    return docs.select(F.col(id_col).alias("doc_id"), words_of(text_col).alias("words"))


def _telling_words() -> Column:
    """Places of the words that tell sister licenses apart, null in most documents."""
    words = [w for of_label in TELLING.values() for w in of_label]
    placed = F.filter(F.transform("words", lambda w, i: F.struct(i.alias("at"), w.alias("word"))),
                      lambda t: t["word"].isin(*words)
                      & ((t["word"] != "library") | (F.get("words", t["at"] - 1) == "gnu")))
    return F.when(F.arrays_overlap("words", F.array(*map(F.lit, words))), placed)


def _told_apart() -> Column:
    """Whether the telling words where the whole notice would stand (``first`` to ``last``) agree with the label."""
    def has(*labels: str) -> Column:
        words = [w for label in labels for w in TELLING[label]]
        return F.coalesce(F.exists("telling", lambda t: t["word"].isin(*words) & t["at"].between(F.col("first"), F.col("last"))),
                          F.lit(False))

    agrees = F.lit(True)
    for label in TELLING:
        agrees = F.when(F.col("label") == label, has(label)).otherwise(agrees)
    for label, sisters in PLAIN.items():
        agrees = F.when(F.col("label") == label, ~has(*sisters)).otherwise(agrees)
    return agrees


def runs(worded: DataFrame) -> DataFrame:
    """One row for each run of three words: ``pos`` (from 0), the ``run`` and its hash."""
    last = F.size("words") - RUN
    at = F.when(last >= 0, F.sequence(F.lit(0), last))
    return worded.select("*", F.explode(F.transform(at, lambda i: F.struct(
        i.alias("pos"), F.concat_ws(" ", *[F.get("words", i + k) for k in range(RUN)]).alias("run")))).alias("r")) \
        .select(*[c for c in worded.columns if c != "words"], "r.pos", "r.run", F.xxhash64("r.run").alias("hash"))


def template_runs(spark: SparkSession) -> DataFrame:
    """Positions of all runs of all templates; a fixed table of a few hundred rows."""
    rows = [(k, label, exact, text) for k, (label, text, exact) in enumerate(
        [(label, phrase, True) for phrase, label in PHRASES.items()] + [(label, text, False) for label, text in NOTICES])]
    table = spark.createDataFrame(rows, "template int, label string, exact boolean, text string")
    worded = with_words(table, "template", "text").withColumnRenamed("doc_id", "template")
    return runs(worded.withColumn("length", F.size("words") - RUN + 1)).join(
        table.select("template", "label", "exact"), "template") \
        .withColumnsRenamed({"pos": "template_pos", "run": "template_run"})


def license_spans(docs: DataFrame, coverage: float = 0.6, drift: int = 3, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Where documents quote a license: ``doc_id``, ``label``, ``exact``, ``start``, ``stop``, ``score``.

    ``start`` and ``stop`` are the first and last word of the span, counted from 0. Phrases must
    match completely (``exact``, score 1). Of a notice, the share ``coverage`` of its runs must be
    found, on diagonals at most ``drift`` words apart from one to the next; the share is the score. A run
    that is repeated counts once, and the span may be at most twice as long as the notice.
    Notices that differ by a word, such as "NonCommercial", are told apart by it.
    Rows with equal or null ids are documents of their own. Null, empty and short texts have no spans; repeated passages give a span each. Each span is one
    row, so a document may have several, also of one label. Other columns are ignored.
    """
    worded = with_words(docs, id_col, text_col).withColumn("row", F.monotonically_increasing_id()) \
        .withColumn("telling", _telling_words())
    hits = runs(worded).join(F.broadcast(template_runs(docs.sparkSession)), "hash") \
        .where(F.col("run") == F.col("template_run"))
    votes = stored(hits.withColumn("diagonal", F.col("pos") - F.col("template_pos")) \
        .groupBy("row", "doc_id", "telling", "template", "label", "exact", "length", "diagonal") \
        .agg(F.count("*").alias("votes"), F.min("pos").alias("start"), F.max("pos").alias("stop"),
             F.array_sort(F.collect_set("template_pos")).alias("places")))
    whole = votes.where("exact and votes = length").select(
        "doc_id", "label", "exact", "start", (F.col("stop") + RUN - 1).alias("stop"), F.lit(1.0).alias("score"))

    along = Window.partitionBy("row", "template").orderBy("diagonal")
    merged = votes.where("not exact") \
        .withColumn("gap", F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > drift, F.lit(True))) \
        .withColumn("band", F.sum(F.col("gap").cast("int")).over(along)) \
        .groupBy("row", "doc_id", "telling", "template", "label", "exact", "length", "band") \
        .agg(F.size(F.array_distinct(F.flatten(F.collect_set("places")))).alias("votes"), F.min("start").alias("start"), F.max("stop").alias("stop"),
             F.min("diagonal").alias("first"), (F.max("diagonal") + F.col("length") + RUN - 2).alias("last"))
    near = merged.withColumn("score", F.col("votes") / F.col("length")) \
        .where(F.col("score") >= coverage).where(F.col("stop") - F.col("start") < 2 * F.col("length")).where(_told_apart()) \
        .select("doc_id", "label", "exact", "start", (F.col("stop") + RUN - 1).alias("stop"), "score")
    return whole.unionByName(near)
