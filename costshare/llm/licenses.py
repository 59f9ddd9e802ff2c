"""Licence notices inside documents.

Overlapping eight-word windows of a text get MinHash values over word pairs.
One shared value with a window of a template makes that template a candidate;
with 12 values, a notice that shares half of a window's pairs is found with
probability 1 - 0.5**12 > 0.999, and a phrase of four words with 0.998. A candidate counts when
at least 80% of its five-word shingles occur in the document, compared exactly; a phrase of four words
is one shingle. Where all that was found of one licence also belongs to a longer
find of another, only the other is reported: the words of an AGPL notice are no GPL notice.

Texts are compared in lower case by runs of letters and digits. Null and empty
texts hold no notice. Everything happens within the row: no shuffle and no join.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costshare.llm.expressions import bind, split_words, word_runs
from costshare.sources.tables import read_table

# Licences with the titles that follow "under the", in headings or in "SPDX-License-Identifier".
TITLES = {
    "AFL-3.0": ["Academic Free License version 3.0"],
    "AGPL": ["GNU Affero General Public License"],
    "AGPL-3.0": ["GNU Affero General Public License version 3", "GNU Affero General Public License v3.0", "GNU AGPL v3", "AGPL version 3"],
    "Apache-2.0": ["Apache License 2.0", "Apache License Version 2.0", "Apache 2.0 License", "Apache License v2.0"],
    "Artistic-2.0": ["Artistic License 2.0"],
    "BSD": ["BSD License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "BSL-1.0": ["Boost Software License Version 1.0", "Boost Software License 1.0"],
    "CDDL-1.0": ["Common Development and Distribution License"],
    "EPL-1.0": ["Eclipse Public License v1.0", "Eclipse Public License 1.0", "Eclipse Public License version 1.0"],
    "EPL-2.0": ["Eclipse Public License v2.0", "Eclipse Public License v. 2.0", "Eclipse Public License 2.0", "Eclipse Public License version 2.0"],
    "EUPL-1.2": ["European Union Public Licence v1.2", "European Union Public Licence version 1.2", "EUPL version 1.2"],
    "GFDL": ["GNU Free Documentation License"],
    "GPL": ["GNU General Public License", "GNU GPL License"],
    "GPL-2.0": ["GNU General Public License version 2", "GNU General Public License v2.0", "GNU GPL v2", "GPL version 2"],
    "GPL-3.0": ["GNU General Public License version 3", "GNU General Public License v3.0", "GNU GPL v3", "GPL version 3"],
    "ISC": ["ISC License"],
    "LGPL": ["GNU Lesser General Public License", "GNU Library General Public License"],
    "LGPL-2.1": ["GNU Lesser General Public License version 2.1", "GNU Lesser General Public License v2.1", "GNU LGPL v2.1", "LGPL version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License version 3", "GNU Lesser General Public License v3.0", "GNU LGPL v3", "LGPL version 3"],
    "MIT": ["MIT License", "Expat License"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License Version 2.0", "Mozilla Public License v. 2.0"],
    "OFL-1.1": ["SIL Open Font License Version 1.1", "SIL Open Font License 1.1"],
    "Unlicense": ["The Unlicense"],
    "WTFPL": ["Do What The Fuck You Want To Public License"],
    "Zlib": ["zlib License"],
}
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def short_forms() -> list[tuple[str, str]]:
    """Names of licences with the phrases that refer to them."""
    forms = [(name, f"under the {title.removeprefix('The ')}") for name, titles in TITLES.items() for title in titles if name != "Unlicense"]
    forms += [(name, f"under the terms of the {title.removeprefix('The ')}") for name, titles in TITLES.items() for title in titles]
    forms += [(name, f"SPDX-License-Identifier: {name}") for name in TITLES]
    for version in ("2.0", "2.5", "3.0", "4.0"):
        for code, title in CREATIVE_COMMONS.items():
            name = f"CC-{code}-{version}"
            forms += [(name, f"under CC {code} {version}"), (name, f"Creative Commons {title} {version}"),
                      (name, f"creativecommons.org/licenses/{code}/{version}"), (name, f"SPDX-License-Identifier: {name}")]
    return forms


# Notices and openings of licence texts by which works commonly name their licence.
NOTICES = [
    ("AGPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD", "Released under the BSD License."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("LGPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("LGPL", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software."),
    ("CC0-1.0", "Licensed under CC0 1.0"),
    ("CC0-1.0", "Creative Commons CC0 1.0 Universal"),
    ("CC0-1.0", "creativecommons.org/publicdomain/zero/1.0"),
    ("CC0-1.0", "SPDX-License-Identifier: CC0-1.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    *short_forms(),
]

SHINGLE_WORDS = 5
SHORT_WORDS = 4
WINDOW_PAIRS = 7
STRIDE = 4
MIN_CONTAINMENT = 0.8
# XOR with evenly spread masks puts the same hashes into 12 different orders.
MASKS = [i * 2**64 // 12 - 2**63 for i in range(12)]


def _words(text: Column) -> Column:
    return split_words(F.lower(text), r"[^\p{L}\p{N}]+")


def _shingles(words: Column) -> Column:
    return F.array_distinct(F.when(F.size(words) < SHINGLE_WORDS, word_runs(words, SHORT_WORDS)).otherwise(word_runs(words, SHINGLE_WORDS)))


def _runs(words: Column, known: list[int] | None = None) -> Column:
    """Shingles of both lengths, or only the ``known`` ones among them."""
    runs = F.concat(word_runs(words, SHORT_WORDS), word_runs(words, SHINGLE_WORDS))
    return F.array_distinct(runs if known is None else F.filter(runs, lambda r: r.isin(known)))


def _window_keys(pairs: Column, starts: Column) -> Column:
    """The MinHash values of the windows at ``starts``."""
    windows = F.transform(starts, lambda i: F.slice(pairs, i + 1, WINDOW_PAIRS))
    lowest = lambda window, mask: F.array_min(F.transform(window, lambda h: h.bitwiseXOR(F.lit(mask))))
    return F.flatten(F.transform(windows, lambda w: F.array(*[lowest(w, m) for m in MASKS])))


def _starts_near(pairs: Column, known: list[int]) -> Column:
    """Starts of the windows that hold a word pair of any template; no other window can share a value with one."""
    at = F.filter(F.transform(pairs, lambda h, i: F.when(h.isin(known), i)), lambda i: i.isNotNull())
    return F.array_distinct(F.flatten(F.transform(at, lambda i: F.array(i - i % STRIDE, F.greatest(i - i % STRIDE - STRIDE, F.lit(0))))))


def find_licenses(
    documents: DataFrame, notices: list[tuple[str, str]] = NOTICES, text: str = "text", into: str = "licenses"
) -> DataFrame:
    """``documents`` with ``into``: the sorted names of the licences whose notices each text holds.

    ``notices`` is a list of (name, text) kept by the caller, so its size does
    not depend on the documents. An existing column ``into`` is replaced.
    """
    pairs = word_runs(_words(F.col("notice")), 2)
    templates = (
        documents.sparkSession.createDataFrame(notices, "name string, notice string")
        .select(
            "name", pairs.alias("pairs"), _shingles(_words(F.col("notice"))).alias("shingles"), _runs(_words(F.col("notice"))).alias("runs"),
            F.array_distinct(_window_keys(pairs, F.sequence(F.lit(0), F.greatest(F.size(pairs) - WINDOW_PAIRS, F.lit(0))))).alias("keys"),
        )
        .collect()
    )
    known_pairs = sorted({h for t in templates for h in t["pairs"]})
    known_keys = sorted({k for t in templates for k in t["keys"]})
    known_runs = sorted({r for t in templates for r in t["runs"]})
    kind = "array<struct<name:string,keys:array<bigint>,shingles:array<bigint>,runs:array<bigint>>>"
    listed = F.from_json(F.lit(json.dumps([{k: t[k] for k in ("name", "keys", "shingles", "runs")} for t in templates])), kind)

    def matches(words: Column) -> Column:
        keys = bind(word_runs(words, 2), lambda found: _window_keys(found, _starts_near(found, known_pairs)))
        hits = F.filter(keys, lambda k: k.isin(known_keys))

        def verified(hits: Column) -> Column:
            def found(runs: Column) -> Column:
                held = F.filter(F.when(F.size(runs) > 0, listed), lambda t: F.arrays_overlap(hits, t["keys"]) & (
                    F.size(F.array_intersect(t["shingles"], runs)) >= MIN_CONTAINMENT * F.size(t["shingles"])
                ))
                return F.transform(held, lambda t: F.struct(t["name"].alias("name"), F.array_intersect(t["runs"], runs).alias("runs")))

            def best(held: Column) -> Column:
                inside = lambda t, u: (t["name"] != u["name"]) & (F.size(t["runs"]) < F.size(u["runs"])) & (F.size(F.array_except(t["runs"], u["runs"])) == 0)
                return F.transform(F.filter(held, lambda t: ~F.exists(held, lambda u: inside(t, u))), lambda t: t["name"])

            # Most candidates share a common word pair only; no shingle of a template is left of them.
            names = F.when(F.size(hits) > 0, bind(bind(_runs(words, known_runs), found), best))
            return F.coalesce(names, F.expr("cast(array() as array<string>)"))

        return F.sort_array(F.array_distinct(bind(hits, verified)))

    return documents.withColumn(into, bind(_words(F.col(text)), matches))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the number and the comma-joined names of the licences it names."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_licenses(documents)
    return found.select("doc_id", F.size("licenses").cast("long").alias("n_licenses"), F.array_join("licenses", ",").alias("licenses"))
