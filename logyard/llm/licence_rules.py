"""Licences named in texts, recognised sentence by sentence.

Sentences are normalised and looked up in a table of known licence sentences.
The identifiers found in a document, in order, are then matched against rules:
a licence is present when the sentences of one of its rules follow each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logyard.llm.tables import read_table

#: Known licence sentences by identifier, none with a mark inside at which texts are cut.
SENTENCES = {
    "apache-named": "Licensed under the Apache License, Version 2.0",
    "apache-you": "Licensed under the Apache License, Version 2.0 (the \"License\")",
    "apache-comply": "you may not use this file except in compliance with the License",
    "mit-named": "Released under the MIT License",
    "mit-licensed": "Licensed under the MIT License",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "mpl2-terms": "This Source Code Form is subject to the terms of the Mozilla Public License, v",
    "cc0-dedicated": "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide",
    "gpl3-named": "This work is licensed under the GNU General Public License, version 3",
    "gpl-free": "This program is free software",
    "gpl3-later": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "agpl3-later": "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "lgpl3-later": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "lgpl-free": "This library is free software",
    "lgpl-terms": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    "lgpl21-later": "either version 2.1 of the License, or (at your option) any later version",
    "gpl-terms": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "gpl2-later": "either version 2 of the License, or (at your option) any later version",
    "cc-by-nc-named": "Licensed under CC BY-NC 4.0",
    "cc-by-named": "Licensed under CC BY 4.0",
    "cc-by-sa-named": "Licensed under CC BY-SA 4.0",
}
#: Licences with the identifiers that must follow each other.
RULES = [
    ("Apache-2.0", ["apache-named"]),
    ("Apache-2.0", ["apache-you", "apache-comply"]),
    ("MIT", ["mit-named"]),
    ("MIT", ["mit-licensed"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("ISC", ["isc-grant"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("MPL-2.0", ["mpl2-terms"]),
    ("CC0-1.0", ["cc0-dedicated"]),
    ("AGPL-3.0-or-later", ["gpl-free", "agpl3-later"]),
    ("LGPL-3.0-or-later", ["gpl-free", "lgpl3-later"]),
    ("LGPL-2.1-or-later", ["lgpl-free", "lgpl-terms", "lgpl21-later"]),
    ("GPL-3.0", ["gpl3-named"]),
    ("GPL-3.0-or-later", ["gpl-free", "gpl3-later"]),
    ("GPL-2.0-or-later", ["gpl-free", "gpl-terms", "gpl2-later"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-named"]),
    ("CC-BY-4.0", ["cc-by-named"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-named"]),
]
#: Every known sentence holds one of these; other texts need no look-up.
MARKERS = "(?i)licen[sc]|copyright|permi|free software"
#: Where sentences end: at marks followed by white space. Texts are read three times:
#: with line ends as spaces, with sentences also ending at lines without words and after
#: copyright lines (wrapped notices), and with each line on its own.
_MARK = r"[.;:!?]+[^\w\s]*\s+"
_PARAGRAPH = (r"\n[^\p{L}\p{N}\n]*\n"
              r"|(?<=(?i:copyright|\(c\)|©)[^\n]{1,20}(?i:[0-9]{4}|year|yyyy)[^\n]{0,200})\n")
_READINGS = [_MARK, f"{_MARK}|{_PARAGRAPH}", _MARK + r"|\s*\n\s*"]


def normalised(sentence: Column) -> Column:
    """Letters and digits in lower case, everything between them one space."""
    return F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))


def _names(line: Column, ids: list[str]) -> Column:
    """Whether the found identifiers hold a rule's, other than as a part of a longer rule's."""
    sequence = "  ".join(ids)
    for _, longer in RULES:
        if len(longer) > len(ids) and f" {sequence} " in f" {'  '.join(longer)} ":
            line = F.replace(line, F.lit(f" {'  '.join(longer)} "), F.lit(" "))
    return F.contains(line, F.lit(f" {sequence} "))


def licences(docs: DataFrame) -> DataFrame:
    """One row per document (``doc_id``, ``text``) and licence found, with the
    identifiers of its licence sentences in text order.

    Texts that are null, empty or name no known licence have no row.
    """
    known = docs.sparkSession.createDataFrame(list(SENTENCES.items()), "sentence_id string, sentence string") \
        .select("sentence_id", normalised(F.col("sentence")).alias("sentence"))
    named = docs.select("doc_id", "text").where(F.regexp_like("text", F.lit(MARKERS)))
    readings = named.select("doc_id", F.posexplode(F.array(
        *[F.split("text", ends) for ends in _READINGS])).alias("reading", "parts"))
    found = readings.select("doc_id", "reading", F.posexplode("parts").alias("place", "sentence")) \
        .withColumn("sentence", normalised(F.col("sentence"))).join(F.broadcast(known), "sentence")
    ordered = found.groupBy("doc_id", "reading").agg(F.array_sort(
        F.collect_list(F.struct("place", "sentence_id"))).alias("found")) \
        .select("doc_id", F.col("found.sentence_id").alias("sentences"))
    line = F.concat(F.lit(" "), F.array_join("sentences", "  "), F.lit(" "))
    matched = [F.when(_names(line, ids), F.lit(name)) for name, ids in RULES]
    return ordered.select("doc_id", "sentences", F.explode(F.array_compact(F.array(*matched))).alias("licence")) \
        .groupBy("doc_id", "licence").agg(F.max("sentences").alias("sentences"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that documents name."""
    return licences(read_table(spark, folder, "documents"))
