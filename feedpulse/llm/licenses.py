"""License notices in documents, found by votes on offset diagonals.

Every run of ``GRAM`` words of a document is hashed and joined to the places of the
same words in a table of license phrases and notices. A match votes for a diagonal,
the document position minus the template position. A whole phrase puts all its votes
on one diagonal. A longer notice that was edited puts them on neighbouring ones,
which are merged; its span counts when enough of the notice is there and the span is
not much longer than the notice. Licenses of one family share most of their words, so
the span must also hold the words that name this license, and none that name another.

Words are runs of letters and digits (any character beyond ASCII included), A-Z
lower-cased. Null and empty texts have no words. Repeated rows each get a row.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Words hashed together.
GRAM = 3

#: Diagonals this many words apart belong to one span.
DRIFT = 4

#: Share of a notice's word runs that a span must hold, and its greatest length against the notice's.
COVERED, STRETCH = 0.6, 1.5

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that name a license; only whole ones count.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Notices of public licenses, found even when edited.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction": "mit",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at": "apache-2",
    "this work is licensed under the gnu general public license version 2": "gpl-2",
    "you can redistribute it and or modify it under the terms of the gnu general public license as published by the "
    "free software foundation either version 2 of the license": "gpl-2",
    "this work is licensed under the gnu general public license version 3": "gpl-3",
    "you can redistribute it and or modify it under the terms of the gnu general public license as published by the "
    "free software foundation either version 3 of the license": "gpl-3",
    "this work is licensed under the gnu lesser general public license version 3": "lgpl",
    "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the "
    "free software foundation either version 2 1 of the license": "lgpl",
    "this work is licensed under the gnu affero general public license version 3": "agpl-3",
    "you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the "
    "free software foundation either version 3 of the license": "agpl-3",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by",
    "this work is licensed under a creative commons attribution sharealike 4 0 international license": "cc-by-sa",
    "this work is licensed under a creative commons attribution noderivatives 4 0 international license": "cc-by-nd",
    "this work is licensed under a creative commons attribution noncommercial 4 0 international license": "cc-by-nc",
    "this work is licensed under a creative commons attribution noncommercial sharealike 4 0 international license": "cc-by-nc-sa",
    "this work is licensed under a creative commons attribution noncommercial noderivatives 4 0 international license": "cc-by-nc-nd",
}

#: Words, or pairs of words, that tell licenses of one family apart.
DECIDING = {
    "v2": ("version 2", "license 2", "gpl 2", "v 2", "v2", "gplv2"),
    "v3": ("version 3", "license 3", "gpl 3", "v 3", "v3", "gplv3"),
    "lesser": ("lesser general", "library general"),
    "affero": ("affero general",),
    "nc": ("noncommercial", "non commercial", "nc"),
    "sa": ("sharealike", "share alike", "sa"),
    "nd": ("noderivatives", "noderivs", "no derivatives", "no derivs", "nd"),
}

#: Of each label, the keys of DECIDING that a notice must show, and those that it must not.
RULES = {
    "gpl-2": (("v2",), ("lesser", "affero")),
    "gpl-3": (("v3",), ("lesser", "affero")),
    "lgpl": (("lesser",), ()),
    "agpl-3": (("affero",), ()),
    "cc-by": ((), ("nc", "sa", "nd")),
    "cc-by-sa": (("sa",), ("nc",)),
    "cc-by-nd": (("nd",), ("nc",)),
    "cc-by-nc": (("nc",), ("sa", "nd")),
    "cc-by-nc-sa": (("nc", "sa"), ()),
    "cc-by-nc-nd": (("nc", "nd"), ()),
}


def _grams(words: str) -> str:
    """SQL for the hash of the GRAM words at each place of a word array."""
    rest = ", ".join(f"get({words}, i + {k})" for k in range(1, GRAM))
    return f"transform({words}, (w, i) -> xxhash64(w, {rest}))"


def _deciding(words: str) -> str:
    """SQL for the number (from 1) of the DECIDING key that starts at each place of a word array, else null."""
    quoted = lambda some: ", ".join(f"'{w}'" for w in sorted(some))
    cases = " ".join(f"when w in ({quoted(found)}) or concat(w, ' ', get({words}, i + 1)) in ({quoted(found)}) then {k}L"
                     for k, found in enumerate(DECIDING.values(), start=1))
    first = quoted({w.split()[0] for found in DECIDING.values() for w in found})
    return f"transform({words}, (w, i) -> case when w in ({first}) then case {cases} end end)"


def _decided() -> Column:
    """Whether a span shows the deciding words of its label; they may stand up to DRIFT words beside it, others only inside."""
    before = Window.partitionBy("row").orderBy("until").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    after = Window.partitionBy("row").orderBy(F.desc("until")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    place = {key: F.when(F.col("template") == -1 - k, F.col("start")) for k, key in enumerate(DECIDING, start=1)}
    last, following = ({key: pick(at).over(w) for key, at in place.items()} for pick, w in ((F.max, before), (F.min, after)))
    out = F.lit(True)
    for label, (needed, barred) in RULES.items():
        shown = [F.coalesce(last[k] >= F.col("from") - DRIFT, F.lit(False)) | F.coalesce(following[k] <= F.col("until") + DRIFT, F.lit(False))
                 for k in needed]
        hidden = [F.coalesce(last[k] < F.col("from"), F.lit(True)) for k in barred]
        out = out & ((F.col("label") != label) | reduce(and_, [*shown, *hidden]))
    return out


def template_places(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """hash, template, place, length (in word runs), label, whole: one row for each word run of each template."""
    rows = [(text, label, whole) for group, whole in ((phrases, True), (notices, False)) for text, label in group.items()]
    names = ", ".join(f"({k}, '{text}', '{label}', {str(whole).lower()})" for k, (text, label, whole) in enumerate(rows))
    words = spark.sql(f"select *, split(text, ' ') as words from values {names} as t(template, text, label, whole)")
    last = F.size("words") - GRAM
    return words.select("template", "label", "whole", (last + 1).alias("length"), F.posexplode(F.expr(_grams("words"))).alias("place", "hash")
                        ).where(F.col("place") < F.col("length"))


def scan(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES, id_col: str = "doc_id") -> DataFrame:
    """Per document: n_words, n_base (whole phrases), first_word and last_word (where the first and the last
    phrase start), base_labels (of phrases), labels (of notices too) and score, the best share of a template found."""
    places = template_places(docs.sparkSession, phrases, notices)
    # Each document ends with a mark that the templates hold too, so it stays without a match, and its length is known.
    # Deciding words follow that mark, each as its number at its own place; they match templates of one word.
    marks = docs.sparkSession.sql("select cast(-1 - id as int) as template, '' as label, id > 0 as whole, 1 as length, 0 as place, id as hash "
                                  f"from range({len(DECIDING) + 1})")
    words = docs.select(
        F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"),
        F.array_remove(F.split(F.lower(F.coalesce(F.col("text").cast("string"), F.lit(""))), NOT_WORD), "").alias("words"))
    listed = F.concat(F.expr(_grams("words")), F.array(F.lit(0).cast("long")), F.expr(_deciding("words")))
    runs = words.select("id", "row", F.size("words").alias("n"), F.posexplode(listed).alias("at", "hash"))
    votes = runs.join(F.broadcast(places.unionByName(marks)), "hash").withColumn(
        "at", F.when(F.col("at") > F.col("n"), F.col("at") - F.col("n") - 1).otherwise(F.col("at"))).repartition("row")

    diagonals = votes.groupBy("id", "row", "template", "label", "whole", "length", (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.count("*").alias("votes"), F.min("at").alias("first"), F.max("at").alias("last"))
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > DRIFT, F.lit(True)) | F.col("whole")
    spans = diagonals.withColumn("apart", apart).withColumn("span", F.sum(F.col("apart").cast("int")).over(along)).groupBy(
        "id", "row", "template", "label", "whole", "length", "span").agg(
        F.least(F.sum("votes"), F.col("length")).alias("votes"), F.min("diagonal").alias("start"),
        (F.max("last") - F.min("first") + 1).alias("reach"), F.min("first").alias("from"),
        (F.max("last") + F.when(F.col("template") >= 0, GRAM - 1).otherwise(0)).alias("until"))
    spans = spans.withColumn("decided", _decided())

    share, mark = F.col("votes") / F.col("length"), F.col("template") == -1
    base = F.col("whole") & (F.col("template") >= 0) & (F.col("votes") == F.col("length"))
    notice = ~F.col("whole") & ~mark & F.col("decided")
    found = base | (notice & (share >= COVERED) & (F.col("reach") <= STRETCH * F.col("length")))
    labels = lambda which: F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")
    return spans.groupBy("id", "row").agg(
        F.max(F.when(mark, F.col("start"))).cast("long").alias("n_words"),
        F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        labels(base).alias("base_labels"), labels(found).alias("labels"),
        F.coalesce(F.max(F.when(found, share)), F.lit(0.0)).alias("score"),
    ).drop("row").withColumnRenamed("id", id_col)
