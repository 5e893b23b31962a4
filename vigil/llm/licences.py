"""Find and name licence notices by the Dice coefficient of word bigrams.

Each sentence, line and paragraph of a text is normalised and compared with
licence templates; a sentence may be wrapped over several lines, also in a
comment. The coefficient of two bigram sets can only reach the threshold if
their sizes are close, so the size of a passage leaves few templates to
compare. Passages without any of a few telling words state no licence.

Notices of related licences differ in a word or two, such as a version or
"Lesser". A template therefore only matches if the passage has the words that
set it apart from similar templates of other licences, and none of theirs.

The templates are a constant of the plan: nothing is joined or shuffled.
"""

from __future__ import annotations

import json
import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.quality import let

MIN_DICE = 0.8
#: Every notice contains one of these.
TELLING = ["licen", "permission", "redistribut", "public domain", "creative commons"]
#: Templates of two licences this close are told apart by the words in which they differ.
RIVAL_DICE = 0.5
#: Marks before and after the text of a comment line.
COMMENT_MARKS = r"(?m)^[ \t]*(?:#+|//+|/\*+|\*+/?|;+|--+|%+|<!--+|>+)|(?:\*+/|--+>)[ \t\r]*$"
SENTENCE_END = r"(?<=[.!?:;])\s+(?=\p{Lu})"

#: Licences by SPDX identifier: name with version as notices write it, and the date under the title of the full text.
NAMED = [
    ("Apache-2.0", "Apache License, Version 2.0", "January 2004 http www apache org licenses"),
    ("GPL-1.0", "GNU General Public License, version 1", "February 1989"),
    ("GPL-2.0", "GNU General Public License, version 2", "June 1991"),
    ("GPL-3.0", "GNU General Public License, version 3", "29 June 2007"),
    ("LGPL-2.0", "GNU Library General Public License, version 2", "June 1991"),
    ("LGPL-2.1", "GNU Lesser General Public License, version 2.1", "February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License, version 3", "29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License, version 3", "19 November 2007"),
    ("GFDL-1.2", "GNU Free Documentation License, version 1.2", "November 2002"),
    ("GFDL-1.3", "GNU Free Documentation License, version 1.3", "3 November 2008"),
    ("MPL-1.1", "Mozilla Public License, version 1.1", ""),
    ("MPL-2.0", "Mozilla Public License, version 2.0", ""),
    ("EPL-1.0", "Eclipse Public License, version 1.0", ""),
    ("EPL-2.0", "Eclipse Public License, version 2.0", ""),
    ("BSL-1.0", "Boost Software License, version 1.0", "August 17th, 2003"),
    ("Artistic-2.0", "Artistic License 2.0", ""),
    ("MIT", "MIT License", ""),
    ("ISC", "ISC License", ""),
    ("Zlib", "zlib License", ""),
    ("BSD-2-Clause", "BSD 2-Clause License", ""),
    ("BSD-3-Clause", "BSD 3-Clause License", ""),
]
#: Creative Commons licences: the elements of their names, and what follows each version.
CC_ELEMENTS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
               "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
CC_VERSIONS = {"2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}
#: Licences that grant by a sentence of their own.
GRANTS = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
            "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
            "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
            "subject to the following conditions:"),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from "
                     "this software without specific prior written permission."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
            "the above copyright notice and this permission notice appear in all copies."),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it "
             "freely, subject to the following restrictions:"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use this file except in "
                "compliance with the License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0."),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
]
#: A text with the first licence's passages holds those of the second as well, but grants only the first.
CONTAINS = {"BSD-3-Clause": "BSD-2-Clause"}


def standard_templates() -> list[tuple[str, str]]:
    """``(identifier, passage)``: grants, titles of full texts, and the usual sentences that name a licence."""
    found, named = list(GRANTS), [(name, f"the {text}") for name, text, _ in NAMED]
    found += [(name, f"{text} {date}") for name, text, date in NAMED if date or "ublic" in text]
    for name, text, _ in NAMED:
        if "General" in text:
            licence, version = text.split(", version ")
            found += [(name, f"This {work} is free software: you can redistribute it and/or modify it under the terms of the {licence} as published by the "
                             f"Free Software Foundation, either version {version} of the License, or (at your option) any later version.")
                      for work in (["program", "library"] if name.startswith("LGPL") else ["program"])]
    for elements, text in CC_ELEMENTS.items():
        for version, scope in CC_VERSIONS.items():
            name = f"CC-{elements}-{version}"
            named += [(name, f"CC {elements} {version}"), (name, f"a Creative Commons {text} {version} {scope} License"),
                      (name, f"the Creative Commons {text} {version} License")]
            found.append((name, f"Creative Commons {text} {version} {scope} Public License"))
    return found + [(name, f"{opening} {text}.") for name, text in named for opening in (
        "Licensed under", "Released under", "This work is licensed under", "This project is licensed under")]


def _words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def _dice(a: set, b: set) -> float:
    return 2 * len(a & b) / (len(a) + len(b))


def compiled(templates: list[tuple[str, str]]) -> list[dict]:
    """Each template with its bigrams, the words that a match ``needs`` and those it ``bars``.

    Needed are words that no template of a similar licence has, barred the
    similar template's words that no template of the own licence has.
    """
    known = [(name, words, {f"{a} {b}" for a, b in zip(words, words[1:])}) for name, text in templates if len(words := _words(text)) > 1]
    used: dict[str, set[str]] = {}
    for name, words, _ in known:
        used.setdefault(name, set()).update(words)
    out = []
    for name, words, grams in known:
        rivals = [(rival, set(other)) for rival, other, others in known if rival != name and _dice(grams, others) >= RIVAL_DICE]
        out.append({"licence": name, "grams": sorted(grams), "n": len(grams), "needs": sorted(set().union(*(set(words) - used[r] for r, _ in rivals))),
                    "bars": sorted(set().union(*(other - used[name] for _, other in rivals)))})
    return out


def normal_words(text: Column) -> Column:
    """Letters and digits in lower case; everything else separates words."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def bigrams(words: Column) -> Column:
    return F.array_distinct(F.zip_with(F.slice(words, F.lit(1), F.size(words) - 1), F.slice(words, F.lit(2), F.size(words) - 1),
                                       lambda a, b: F.concat_ws(" ", a, b)))


def licence_notices(docs: DataFrame, templates: list[tuple[str, str]] | None = None, id_col: str = "doc_id",
                    text_col: str = "text", min_dice: float = MIN_DICE) -> DataFrame:
    """Per document, the passages that match a licence template.

    Returns ``doc_id, licences, best, notices``: the sorted names of matching
    templates, the highest coefficient (null without a match), and each
    matching passage with its closest template (ties: the first name) and
    coefficient. A licence whose text another one contains is left out beside
    it. A document without matches, a null or an empty text has empty arrays.
    Repeated rows and null ids are treated like any other row.
    """
    known = compiled(standard_templates() if templates is None else templates)
    constant = F.from_json(F.lit(json.dumps(known)), "array<struct<licence:string,grams:array<string>,n:int,needs:array<string>,bars:array<string>>>")
    shortest = min((t["n"] for t in known), default=0)
    # 2 |A and B| / (|A| + |B|) >= t needs t / (2 - t) <= |A| / |B| <= (2 - t) / t.
    apart = (2 - min_dice) / min_dice * (1 + 1e-9)

    def closest(passage: Column) -> Column:
        def compare(words: Column, grams: Column) -> Column:
            size = F.size(grams)
            near = F.filter(constant, lambda t: (size * apart >= t["n"]) & (size <= t["n"] * apart) & (F.size(F.array_except(t["needs"], words)) == 0)
                            & ~F.arrays_overlap(t["bars"], words))
            return F.array_min(F.transform(near, lambda t: F.struct(
                (-2.0 * F.size(F.array_intersect(grams, t["grams"])) / (size + t["n"])).alias("dice"), t["licence"].alias("licence"))))
        few = lambda words: F.when((F.size(words) > shortest / apart) & (F.size(words) >= 2), let(bigrams(words), lambda grams: compare(words, grams)))
        return let(normal_words(passage), few)

    tells = lambda x: let(F.lower(x), lambda low: reduce(or_, [F.contains(low, F.lit(part)) for part in TELLING]))
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    plain = F.regexp_replace(text, COMMENT_MARKS, "")
    cuts = [F.split(text, rf"\n|{SENTENCE_END}"), F.split(text, r"\n"), F.split(text, r"\n\s*\n"),
            let(plain, lambda t: F.array_union(F.split(t, rf"\n\s*\n|{SENTENCE_END}"), F.split(t, r"\n\s*\n")))]
    passages = F.when(tells(text), F.array_distinct(F.concat(*cuts))).otherwise(F.array().cast("array<string>"))
    # Characters bound the words of a passage from below, so most need no splitting into words.
    matched = F.transform(F.filter(passages, lambda p: (F.length(p) >= 2 * shortest / apart) & tells(p)), lambda p: let(closest(p), lambda c: F.struct(
        p.alias("passage"), c["licence"].alias("licence"), (-c["dice"]).alias("dice"))))
    found = docs.select(docs[id_col].alias("doc_id"), F.filter(matched, lambda m: m["dice"] >= min_dice).alias("notices"))
    names = F.array_distinct(F.transform("notices", lambda m: m["licence"]))
    for whole, part in CONTAINS.items():
        names = F.when(F.array_contains(names, whole), F.array_remove(names, part)).otherwise(names)
    return found.select("doc_id", F.array_sort(names).alias("licences"),
                        F.array_max(F.transform("notices", lambda m: m["dice"])).alias("best"), "notices")


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all ``documents``."""
    return licence_notices(spark.read.parquet(f"{data_dir}/documents.parquet"))
