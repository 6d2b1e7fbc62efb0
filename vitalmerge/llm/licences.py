"""Licences named in documents, by their sentences: known sentences become identifiers, and ordered rules read the identifiers.

Everything is Spark SQL functions. A text is cut at sentence ends and blank lines, so a licence may be
wrapped at any width or stand in a comment block. Sentences that could belong to a licence are normalised
to lower-case words, and a table gives each known one its identifier. It holds the telling words of a
sentence, as names, years and headings may stand before and after them. A rule matches when its
identifiers occur in its order; others may stand between.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Telling words of sentences in public licences and licence notices, normalised, and our identifiers for them.
SENTENCES = {
    "released under the mit license": "mit-notice",
    "licensed under the mit license": "mit-notice",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit-condition",
    "the software is provided as is without warranty of any kind express or implied": "as-is",
    "licensed under the apache license version 2 0": "apache-notice",
    "you may not use this file except in compliance with the license": "apache-compliance",
    "apache license version 2 0 january 2004": "apache-title",
    "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license to reproduce": "apache-grant",
    "licensed under the gnu general public license version 3": "gpl3-notice",
    "under the terms of the gnu general public license as published by the free software foundation either version 3 of the license": "gpl3-grant",
    "under the terms of the gnu general public license as published by the free software foundation either version 2 of the license": "gpl2-grant",
    "gnu general public license version 3 29 june 2007": "gpl3-title",
    "gnu general public license version 2 june 1991": "gpl2-title",
    "everyone is permitted to copy and distribute verbatim copies of this license document but changing it is not allowed": "gpl-verbatim",
    "licensed under cc by nc 4 0": "cc-by-nc-notice",
    "licensed under a creative commons attribution noncommercial 4 0 international license": "cc-by-nc-notice",
    "licensed under cc by 4 0": "cc-by-notice",
    "licensed under a creative commons attribution 4 0 international license": "cc-by-notice",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd-grant",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer": "bsd-binary",
    "nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission": "bsd-endorsement",
}
# Licence, whether its terms allow any use of the text, the identifiers it needs, in order, and one that it must not have.
RULES = [
    ("MIT", "permissive", ["mit-notice"], None),
    ("MIT", "permissive", ["mit-grant", "mit-condition"], None),
    ("Apache-2.0", "permissive", ["apache-notice"], None),
    ("Apache-2.0", "permissive", ["apache-title", "apache-grant"], None),
    ("GPL-3.0", "copyleft", ["gpl3-notice"], None),
    ("GPL-3.0", "copyleft", ["gpl3-grant"], None),
    ("GPL-3.0", "copyleft", ["gpl3-title", "gpl-verbatim"], None),
    ("GPL-2.0", "copyleft", ["gpl2-grant"], None),
    ("GPL-2.0", "copyleft", ["gpl2-title", "gpl-verbatim"], None),
    ("CC-BY-NC-4.0", "non-commercial", ["cc-by-nc-notice"], None),
    ("CC-BY-4.0", "permissive", ["cc-by-notice"], None),
    ("BSD-3-Clause", "permissive", ["bsd-grant", "bsd-endorsement"], None),
    ("BSD-2-Clause", "permissive", ["bsd-grant", "bsd-binary"], "bsd-endorsement"),
]
LIKELY = "(?i)licen[sc]|permi|copyright|warranty|redistribut"
SENTENCE_END = r"(?<=[.!?])\s+|\n[ \t\r]*\n"


def _identifiers(sentence: Column) -> Column:
    """Identifiers of the known sentences within a normalised one, in order of place."""
    held = [F.struct(F.instr(sentence, f" {words} ").alias("place"), F.lit(name).alias("id")) for words, name in SENTENCES.items()]
    return F.transform(F.array_sort(F.filter(F.array(*held), lambda x: x.place > 0)), lambda x: x.id)


def find_licences(docs: DataFrame) -> DataFrame:
    """``doc_id, licences, kinds, sentence_ids, unknown_sentences`` for every row.

    ``sentence_ids`` are the known sentences in text order; ``unknown_sentences`` counts those that
    speak of licences but are not known. Null and empty texts have none. Repeated rows stay.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    sentences = F.when(text.rlike(LIKELY), F.filter(F.split(text, SENTENCE_END), lambda s: s.rlike(LIKELY))).otherwise(F.array().cast("array<string>"))
    plain = F.transform(sentences, lambda s: F.regexp_replace(F.concat(F.lit(" "), F.lower(s), F.lit(" ")), "[^a-z0-9]+", " "))
    found = docs.select(F.col("doc_id").cast("long"), F.transform(plain, _identifiers).alias("ids"))
    found = found.select("doc_id", F.flatten("ids").alias("sentence_ids"), F.size(F.filter("ids", lambda x: F.size(x) == 0)).alias("unknown_sentences"))
    sequence = F.concat(F.lit(" "), F.array_join("sentence_ids", " "), F.lit(" "))
    held = []
    for name, kind, need, without in RULES:
        fits = sequence.rlike(" " + " (.* )?".join(need) + " ")
        if without:
            fits &= ~F.array_contains("sentence_ids", without)
        held.append(F.when(fits, F.struct(F.lit(name).alias("name"), F.lit(kind).alias("kind"))))
    matched = F.array_distinct(F.filter(F.array(*held), lambda x: x.isNotNull()))
    return found.withColumn("m", matched).select("doc_id", F.col("m.name").alias("licences"), F.array_distinct("m.kind").alias("kinds"), "sentence_ids", "unknown_sentences")


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licences that every document names."""
    return find_licences(spark.read.parquet(f"{sf_dir}/documents.parquet"))
