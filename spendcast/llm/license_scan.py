"""Licences named or quoted in a document, found sentence by sentence.

The text is normalised (lower case, letters and digits only) and searched for
known licence sentences. One may be wrapped over several lines, and must begin
and end where a line or a sentence does, apart from a lead-in such as "this
project is". The identifiers
of the known sentences, in text order, are then matched against an ordered
list of licence rules; the first rule for a licence that fits names it.

A null or empty text has no licence. Documents are judged one by one, so
repeated rows give repeated results.
"""

from __future__ import annotations

import re
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.llm.expressions import let
from spendcast.llm.tables import table

#: Licence identifiers as files declare them, and the identifier of what such a line says.
DECLARED = {
    "MIT": "mit", "ISC": "isc", "Apache-2.0": "apache2", "BSD-2-Clause": "bsd2", "BSD-3-Clause": "bsd3", "MPL-2.0": "mpl2",
    **{f"{name}-{version}{when}": f"{name.lower()}{version[0]}" for when in ("", "-only", "-or-later")
       for name, version in (("GPL", "2.0"), ("GPL", "3.0"), ("LGPL", "2.1"), ("LGPL", "3.0"), ("AGPL", "3.0"))},
    "CC-BY-4.0": "ccby4", "CC-BY-SA-4.0": "ccbysa4", "CC-BY-NC-4.0": "ccbync4",
}
GNU = {"gpl": "gnu general public license", "lgpl": "gnu lesser general public license", "agpl": "gnu affero general public license"}

#: Known sentences, normalised and without a lead-in, and the identifier of what each one says.
SENTENCES: dict[str, str] = {
    "licensed under the apache license version 2 0": "apache2",
    "licensed under the apache license version 2 0 the license": "apache2",
    "licensed under the apache license 2 0": "apache2",
    "you may not use this file except in compliance with the license": "apache2_use",
    "released under the mit license": "mit",
    "licensed under the mit license": "mit",
    "distributed under the mit license": "mit",
    "the mit license": "mit",
    "mit license": "mit",
    "licensed under the isc license": "isc",
    "isc license": "isc",
    "licensed under cc by nc 4 0": "ccbync4",
    "licensed under cc by 4 0": "ccby4",
    "licensed under cc by sa 4 0": "ccbysa4",
    "subject to the terms of the mozilla public license v": "mpl2",  # the full stop in "v. 2.0" ends it
    "subject to the terms of the mozilla public license version 2 0": "mpl2",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd_source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution": "bsd_binary",
    "neither the name of x nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission": "bsd_names",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit_notice",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies": "isc",
    "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies": "isc",
    "all rights reserved": "reserved",
    **{sentence: f"{short}{version[0]}" for short, name in GNU.items() for version in ("2", "2 1", "3") for sentence in (
        f"{name} version {version}",
        f"licensed under the {name} version {version}",
        f"you can redistribute it and or modify it under the terms of the {name} as published by the free software foundation either version {version} of the license or at your option any later version",
    )},
    **{f"spdx license identifier {re.sub('[^a-z0-9]', ' ', name.lower())}": said for name, said in DECLARED.items()},
}

#: Ordered rules: a licence, and the sentence identifiers that must follow each other.
#: What a rule has used isn't there for later ones.
RULES: list[tuple[str, tuple[str, ...]]] = [
    ("Apache-2.0", ("apache2", "apache2_use")),
    ("Apache-2.0", ("apache2",)),
    ("MIT", ("mit",)),
    ("MIT", ("mit_notice",)),
    ("ISC", ("isc",)),
    ("BSD-3-Clause", ("bsd_source", "bsd_binary", "bsd_names")),
    ("BSD-3-Clause", ("bsd3",)),
    ("BSD-2-Clause", ("bsd_source", "bsd_binary")),
    ("BSD-2-Clause", ("bsd2",)),
    ("MPL-2.0", ("mpl2",)),
    ("GPL-3.0", ("gpl3",)),
    ("GPL-2.0", ("gpl2",)),
    ("LGPL-3.0", ("lgpl3",)),
    ("LGPL-2.1", ("lgpl2",)),
    ("AGPL-3.0", ("agpl3",)),
    ("CC-BY-NC-4.0", ("ccbync4",)),
    ("CC-BY-SA-4.0", ("ccbysa4",)),
    ("CC-BY-4.0", ("ccby4",)),
]
#: What a text is if it reserves all rights and names no licence.
RESERVED = "proprietary"


#: In a normalised text, the end of a sentence or paragraph. A line break stays one.
END = "\x01"
#: Every known sentence has one of these.
HINT = "licen|copyright|rights"
#: "This project is", "The source code of it is": may come before a known sentence.
LEAD_IN = r"(?:(?:this|the|our|all)[ \n]+(?:[^ \n\x01]+[ \n]+){1,5}(?:is|are)[ \n]+)?"
#: Whose name the third condition protects differs from text to text. It may hold a full stop.
HOLDER = r"(?<=neither[ \n]the[ \n]name[ \n]of[ \n])(?:[^ \n\x01]+[ \n\x01]+){1,12}?(?=nor[ \n])"


def sentence_ids(text: Column) -> Column:
    """Identifiers of the known licence sentences of a text, in order.

    Sentences end at a blank line, or at a full stop, exclamation mark,
    question mark, colon or semicolon before white space; `2.0` doesn't end
    one, nor the colon of a declared identifier. A line without letters and
    digits counts as blank. A known sentence may also be followed by `see ...`."""
    known = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in SENTENCES.items()))
    longest_first = sorted(SENTENCES, key=len, reverse=True)
    sentence = (f"(?<=[\n{END}] ?){LEAD_IN}({'|'.join(s.replace(' ', '[ \n]+') for s in longest_first)})"
                f"(?= ?[\n{END}]|[ \n]+see[ \n])")
    ended = F.regexp_replace(
        F.lower(text), r"""(?<!spdx-license-identifier)[.!?:;]["')\]]*\s+|\n(?:[^\p{L}\p{N}\n]*\n)+""", END)
    clean = F.concat(F.lit(END), F.regexp_replace(ended, rf"[^\p{{L}}\p{{N}}\n{END}]+", " "), F.lit(END))
    found = F.when(F.lower(text).rlike(HINT), F.regexp_extract_all(F.regexp_replace(clean, HOLDER, "x "), F.lit(sentence), F.lit(1)))
    return F.transform(F.coalesce(found, F.array().cast("array<string>")),
                       lambda s: F.try_element_at(known, F.regexp_replace(s, r"[ \n]+", " ")))


def licenses(ids: Column) -> Column:
    """The licences whose rule fits the identifier sequence, in rule order."""
    rules = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(" " + "  ".join(seq) + " ").alias("said")) for name, seq in RULES])
    start = F.struct(F.concat(F.lit(" "), F.array_join(ids, "  "), F.lit(" ")).alias("left"),
                     F.array().cast("array<string>").alias("names"))
    found = F.aggregate(rules, start, lambda now, rule: F.when(now["left"].contains(rule["said"]), F.struct(
        F.replace(now["left"], rule["said"], F.lit("")).alias("left"),
        F.array_append(now["names"], rule["name"]).alias("names"))).otherwise(now), lambda now: F.array_distinct(now["names"]))
    return let(found, lambda names: F.when((F.size(names) == 0) & F.array_contains(ids, "reserved"), F.array(F.lit(RESERVED)))
               .otherwise(names))


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """docs with two columns more: license_sentences and licenses."""
    found = docs.withColumn("license_sentences", sentence_ids(F.col(text)))
    return found.withColumn("licenses", let(F.col("license_sentences"), licenses))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document with the licence sentences and licences found."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return scan_licenses(docs).select("doc_id", "license_sentences", "licenses")
