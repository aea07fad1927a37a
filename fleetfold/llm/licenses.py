"""Licence recognition from known sentences and ordered rules.

Each sentence of a text that could belong to a licence is normalised and mapped
to the identifiers of the known licence sentences in it. The sequence of identifiers is
then matched against rules, most specific first; a rule that matches uses up its
sentences, so the three clauses of one licence are not taken for another's two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Texts without any of these words hold no licence sentence.
_HINT = r"(?i)licen[cs]|copyright|warrant|redistribut|permission|spdx|public domain|creative commons|\bcc0\b|\bcc[ -]by\b|\b[al]?gpl"

# Sentences end at these places, but not after "v." and initials, nor at colons and
# semicolons, after which headers name the version or the licence itself.
_SENTENCE_END = r"(?i)(?<=[.!?])(?<!\b(?:[a-z]|vers?|inc|ltd|co)\.)\s+|\n\s*\n"

# Marks every licence in the expression after an SPDX tag: "MIT OR Apache-2.0" has two.
_SPDX_VALUE = (
    r"(?i)(SPDX-License-Identifier\s*:?\s*\(*|\G(?!^)[a-z0-9.+-]+\)*\s+(?:AND|OR)\s+\(*)(?=[a-z0-9])"
)


def _gnu(name: str, short: str, version: str) -> str:
    """A GNU licence of one version, which stands before or after its name."""
    published = r"(?: as published by the free software foundation(?: inc)?)?"
    return (
        rf"gnu {name}(?: {short})?{published}(?: either)?(?: v(?:er|ers|ersion)? ?{version}| {version} 0)\b"
        rf"|version {version}(?: 0)? of the gnu {name}|\b{short} ?(?:v|version )? ?{version}\b"
    )


_V2 = r"(?: v(?:er|ers|ersion)?)? ?2 0\b"

# Identifier and pattern of each known sentence: lower case, one space between
# words, no punctuation. A sentence can hold several; where two patterns begin at
# the same word, the first one decides.
SENTENCES = [
    ("agpl3", r"spdxid agpl 3 0|" + _gnu("affero general public license", "agpl", "3")),
    ("lgpl3", r"spdxid lgpl 3 0|" + _gnu("lesser general public license", "lgpl", "3")),
    ("lgpl21", r"spdxid lgpl 2 1|" + _gnu("lesser general public license", "lgpl", "2 1")),
    ("lgpl2", r"spdxid lgpl 2 0|" + _gnu("(?:lesser|library) general public license", "lgpl", "2")),
    ("gpl3", r"spdxid gpl 3 0|" + _gnu("general public license", "gpl", "3")),
    ("gpl2", r"spdxid gpl 2 0|" + _gnu("general public license", "gpl", "2")),
    ("agpl", r"gnu affero general public license|\bagpl\b"),
    ("lgpl", r"gnu (?:lesser|library) general public license|\blgpl\b"),
    ("gpl", r"gnu general public license|\bgpl\b"),
    ("gnu_warranty", r"without any warranty without even the implied warranty of merchantability or fitness for a particular purpose"),
    ("apache2", r"spdxid apache 2 0|apache license" + _V2),
    ("mpl2", r"spdxid mpl 2 0|mozilla public license" + _V2),
    ("epl2", r"spdxid epl 2 0|eclipse public license" + _V2),
    ("cc_by_nc_sa", r"(?:spdxid )?(?:cc by nc sa|attribution non ?commercial share ?alike) \d \d"),
    ("cc_by_nc_nd", r"(?:spdxid )?(?:cc by nc nd|attribution non ?commercial no ?deriv(?:ative)?s) \d \d"),
    ("cc_by_nc", r"(?:spdxid )?(?:cc by nc|attribution non ?commercial) \d \d"),
    ("cc_by_sa", r"(?:spdxid )?(?:cc by sa|attribution share ?alike) \d \d"),
    ("cc_by_nd", r"(?:spdxid )?(?:cc by nd|attribution no ?deriv(?:ative)?s) \d \d"),
    ("cc_by", r"(?:spdxid )?(?:cc by|creative commons attribution) \d \d"),
    ("cc0", r"(?:spdxid )?cc0|creative commons zero|to the extent possible under law .{0,200}waived all copyright"),
    ("mit_name", r"spdxid mit\b|\bmit license"),
    ("bsd3_name", r"spdxid bsd 3 clause|(?:bsd 3 clause(?: new or revised)?|3 clause bsd|new bsd) license"),
    ("bsd2_name", r"spdxid bsd 2 clause|(?:bsd 2 clause(?: simplified)?|2 clause bsd|simplified bsd) license"),
    ("isc_name", r"spdxid isc\b|\bisc license"),
    ("mit_grant", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc_grant", r"permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee"),
    ("mit_notice", r"this permission notice shall be included in all copies"),
    ("bsd_grant", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd_source", r"redistributions of source code must retain the above copyright notice"),
    ("bsd_binary", r"redistributions in binary form must reproduce the above copyright notice"),
    ("bsd_endorse", r"used to endorse or promote products derived from this software without"),
    ("unlicense", r"spdxid unlicense|free and unencumbered software released into the public domain"),
    ("as_is", r"(?:software|work) is provided.{0,200} as is .{0,200}without warrant"),
    ("unknown", r"spdxid [a-z0-9]+"),
]
_COPYRIGHT = r"^(copyright|c) .*\d{4}"  # counts for sentences that hold none of the above

# A header names its GNU licence again after the version, with other sentences between.
_AGAIN = "(?:(?:unknown |copyright )*+(?:{} |gnu_warranty ))*+"

# Licence and the run of sentence identifiers that states it, each followed by a
# space. Later rules see what earlier ones left.
RULES = [
    ("BSD-3-Clause", "bsd_grant bsd_source bsd_binary bsd_endorse (as_is )?"),
    ("BSD-2-Clause", "bsd_grant bsd_source bsd_binary (as_is )?"),
    ("MIT", "(mit_name )?mit_grant (mit_notice )?(as_is )?"),
    ("ISC", "(isc_name )?isc_grant (as_is )?"),
    ("AGPL-3.0", "agpl3 " + _AGAIN.format("agpl3?")),
    ("LGPL-3.0", "lgpl3 " + _AGAIN.format("lgpl3?")),
    ("LGPL-2.1", "lgpl21 " + _AGAIN.format("lgpl(?:21)?")),
    ("LGPL-2.0", "lgpl2 " + _AGAIN.format("lgpl2?")),
    ("GPL-3.0", "gpl3 " + _AGAIN.format("gpl3?")),
    ("GPL-2.0", "gpl2 " + _AGAIN.format("gpl2?")),
    ("AGPL", "(agpl )+"),
    ("LGPL", "(lgpl )+"),
    ("GPL", "(gpl )+"),
    ("Apache-2.0", "(apache2 )+"),
    ("MPL-2.0", "(mpl2 )+"),
    ("EPL-2.0", "(epl2 )+"),
    ("CC-BY-NC-SA", "(cc_by_nc_sa )+"),
    ("CC-BY-NC-ND", "(cc_by_nc_nd )+"),
    ("CC-BY-NC", "(cc_by_nc )+"),
    ("CC-BY-SA", "(cc_by_sa )+"),
    ("CC-BY-ND", "(cc_by_nd )+"),
    ("CC-BY", "(cc_by )+"),
    ("CC0-1.0", "(cc0 )+"),
    ("MIT", "(mit_name )+"),
    ("BSD-3-Clause", "(bsd3_name )+"),
    ("BSD-2-Clause", "(bsd2_name )+"),
    ("ISC", "(isc_name )+"),
    ("Unlicense", "(unlicense )+"),
]


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def recognise_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``sentence_ids`` and ``licenses`` to every row of ``docs``.

    ``sentence_ids`` lists the known licence sentences in text order, with
    ``unknown`` for a sentence that speaks of a licence in other words.
    ``licenses`` lists each licence found once, in the order of the rules, or
    ``unrecognised`` if none is found but unknown sentences are there. Both are empty for
    null, empty and other texts. Only built-in functions run, row by row, so a
    repeated row gets a repeated result. Input columns with the name of an added
    one are replaced.
    """
    keep = [c for c in docs.columns if c.lower() not in ("sentence_ids", "licenses")]
    plain = "trim(regexp_replace(replace(lower(s), 'licence', 'license'), '[^a-z0-9]+', ' '))"
    any_known = _literal("|".join(f"(?:{pattern})" for _, pattern in SENTENCES))
    known = " ".join(f"WHEN k RLIKE {_literal(f'^(?:{pattern})$')} THEN '{name}'" for name, pattern in SENTENCES)
    marked = F.regexp_replace(text, _SPDX_VALUE, "$1 spdxid ")
    sentences = F.when(
        F.col(text).rlike(_HINT), F.filter(F.split(marked, _SENTENCE_END), lambda s: s.rlike(_HINT))
    ).otherwise(F.array().cast("array<string>"))
    rules = ", ".join(f"struct('{name}' AS name, {_literal('(?<![a-z0-9_])' + rule)} AS run)" for name, rule in RULES)
    matched = f"""aggregate(
        array({rules}),
        struct(concat(array_join(sentence_ids, ' '), ' ') AS rest, CAST(array() AS array<string>) AS found),
        (s, r) -> IF(
            s.rest RLIKE r.run,
            struct(regexp_replace(s.rest, r.run, '; ') AS rest, array_append(s.found, r.name) AS found),
            s
        ),
        s -> array_distinct(s.found)
    )"""
    found = docs.select(*keep, sentences.alias("sentence_ids"))
    found = found.withColumn(
        "sentence_ids",
        F.expr(f"""flatten(transform(
            transform(transform(sentence_ids, s -> {plain}), p -> struct(p, regexp_extract_all(p, {any_known}, 0) AS found)),
            x -> IF(size(x.found) > 0,
                transform(x.found, k -> CASE {known} END),
                array(IF(x.p RLIKE {_literal(_COPYRIGHT)}, 'copyright', 'unknown')))))"""),
    )
    found = found.withColumn("licenses", F.expr(f"IF(size(sentence_ids) = 0, CAST(array() AS array<string>), {matched})"))
    unknown = (F.size("licenses") == 0) & F.array_contains("sentence_ids", "unknown")
    return found.withColumn("licenses", F.when(unknown, F.array(F.lit("unrecognised"))).otherwise(F.col("licenses")))


def licensed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Licence sentences and licences of every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return recognise_licenses(docs).drop("text")
