"""Licence recognition by known sentences and rules over their order, with DataFrame functions only."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ripple.session import table_path

#: What a licence sentence says, in lower case without punctuation, by identifier.
SENTENCES = {
    "apache2": "licensed under the apache license version 2 0",
    "mit_named": "under the mit license",
    "gpl3": "under the gnu general public license version 3",
    "gpl2": "under the gnu general public license version 2",
    "gpl_terms": "under the terms of the gnu general public license as published by the free software foundation",
    "gpl2_terms": "under the terms of the gnu general public license version 2",
    "gpl3_terms": "under the terms of the gnu general public license version 3",
    "gpl_version2": "gnu general public license as published by the free software foundation version 2",
    "gpl_version3": "gnu general public license as published by the free software foundation version 3",
    "version2": "either version 2 of the license",
    "version3": "either version 3 of the license",
    "later": "or at your option any later version",
    "lgpl_terms": "under the terms of the gnu lesser general public license",
    "mpl2": "subject to the terms of the mozilla public license v 2 0",
    "cc_by": "under cc by 4 0",
    "cc_by_sa": "under cc by sa 4 0",
    "cc_by_nc": "under cc by nc 4 0",
    "cc_by_name": "creative commons attribution 4 0 international",
    "cc_by_sa_name": "creative commons attribution sharealike 4 0 international",
    "cc_by_nc_name": "creative commons attribution noncommercial 4 0 international",
    "grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "the above copyright notice and this permission notice shall be included in all copies",
    "isc": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": "redistributions of source code must retain the above copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd_names": "may be used to endorse or promote products derived from this software without specific prior written permission",
    "as_is": "provided as is without warranty of any kind",
    "public_domain": "released into the public domain",
}

#: Licences by the sentences that state them, in their order. Earlier rules take their sentences first.
RULES = [
    ("BSD-3-Clause", ["bsd", "bsd_source", "bsd_binary", "bsd_names"]),
    ("BSD-2-Clause", ["bsd", "bsd_source", "bsd_binary"]),
    ("MIT", ["grant", "mit_notice"]),
    ("GPL-2.0-or-later", ["gpl_terms", "version2", "later"]),
    ("GPL-3.0-or-later", ["gpl_terms", "version3", "later"]),
    ("GPL-2.0-or-later", ["gpl_terms", "gpl_version2", "later"]),
    ("GPL-3.0-or-later", ["gpl_terms", "gpl_version3", "later"]),
    ("GPL-2.0-or-later", ["gpl2_terms", "later"]),
    ("GPL-3.0-or-later", ["gpl3_terms", "later"]),
    ("GPL-2.0-only", ["gpl_terms", "gpl_version2"]),
    ("GPL-3.0-only", ["gpl_terms", "gpl_version3"]),
    ("GPL-2.0-only", ["gpl2_terms"]),
    ("GPL-3.0-only", ["gpl3_terms"]),
    ("GPL-2.0-only", ["gpl2"]),
    ("GPL-3.0-only", ["gpl3"]),
    ("LGPL", ["lgpl_terms"]),
    ("Apache-2.0", ["apache2"]),
    ("MPL-2.0", ["mpl2"]),
    ("MIT", ["mit_named"]),
    ("ISC", ["isc"]),
    ("CC-BY-4.0", ["cc_by"]),
    ("CC-BY-SA-4.0", ["cc_by_sa"]),
    ("CC-BY-NC-4.0", ["cc_by_nc"]),
    ("CC-BY-4.0", ["cc_by_name"]),
    ("CC-BY-SA-4.0", ["cc_by_sa_name"]),
    ("CC-BY-NC-4.0", ["cc_by_nc_name"]),
    ("Public-Domain", ["public_domain"]),
]

#: Every known sentence has one of these words; other texts and sentences are passed over.
SIGNS = r"(?i)licen[sc]e|permission|permitted|redistribut|warranty|public domain|under cc|later version|endorse"
#: A sentence ends at its punctuation before a space, or at an empty line, but not
#: within "v. 2.0" or before "; version 2".
ENDS = r"(?!\.(?<=\b[vV]\.)\W+\d|;\W+(?i:version)\W+\d)[.;:!?]+\s+|\n\s*\n"


def sentence_ids(text: Column) -> Column:
    """Identifiers of the known sentences of a text, in their order."""
    sentences = F.filter(F.split(text, ENDS), lambda s: s.rlike(SIGNS))
    plain = F.transform(sentences, lambda s: F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(s), r"[^\p{L}\p{N}]+", " ")), F.lit(" ")))
    known = F.array(*(F.struct(F.lit(k).alias("id"), F.lit(f" {v} ").alias("says")) for k, v in SENTENCES.items()))

    def inside(sentence: Column) -> Column:
        """A wide sentence can hold several; they come in the order of their places."""
        found = F.filter(known, lambda k: F.contains(sentence, k["says"]))
        placed = F.transform(found, lambda k: F.struct(F.instr(sentence, k["says"]).alias("at"), k["id"].alias("id")))
        return F.transform(F.array_sort(placed), lambda p: p["id"])

    return F.flatten(F.transform(plain, inside))


def recognise(docs: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``keep`` with ``sentences``, ``licences`` and ``unmatched``.

    Sentences of a text that hold a known wording, whatever its case, punctuation
    and line breaks, become identifiers. Each rule replaces its run of identifiers by
    the licence, as often as it occurs; what no rule takes stays in ``unmatched``.
    Every row is returned; null texts and texts without a licence have empty lists.
    """
    none = F.array().cast("array<string>")
    text = F.col(text_col)
    found = docs.select(F.struct(*keep).alias("row"), F.when(text.rlike(SIGNS), sentence_ids(text)).alias("ids"))
    found = found.select("row", F.coalesce("ids", none).alias("ids"))

    # Identifiers as "<a><b>", licences as "[name]".
    run = F.array_join(F.transform("ids", lambda i: F.concat(F.lit("<"), i, F.lit(">"))), "")
    state = reduce(lambda seen, rule: F.replace(seen, F.lit("".join(f"<{i}>" for i in rule[1])), F.lit(f"[{rule[0]}]")), RULES, run)
    ruled = found.select("row", "ids", state.alias("state"))
    return ruled.select(
        "row.*", F.col("ids").alias("sentences"),
        F.array_distinct(F.regexp_extract_all("state", F.lit(r"\[([^\]]+)\]"), F.lit(1))).alias("licences"),
        F.regexp_extract_all("state", F.lit(r"<([^>]+)>"), F.lit(1)).alias("unmatched"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document states."""
    return recognise(spark.read.parquet(table_path(data_dir, "documents")), ["doc_id"])
