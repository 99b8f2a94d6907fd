"""Licence recognition by known sentences and ordered rules, in DataFrame functions only.

Texts are cut into sentences, normalised, and mapped to the identifiers of known
licence sentences. Rules, the most specific first, then name the licences whose
identifier sequences occur; what a rule has used is not used again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Sentences of common licences and licence notices, by identifier.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                 "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                 "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
                 "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
                 "furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or "
                  "substantial portions of the Software.",
    "apache-grant": "Licensed under the Apache License, Version 2.0 (the \"License\");",
    "apache-use": "you may not use this file except in compliance with the License.",
    "apache-text": "Subject to the terms and conditions of this License, each Contributor hereby grants to You a "
                   "perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license to "
                   "reproduce, prepare Derivative Works of, publicly display, publicly perform, sublicense, and "
                   "distribute the Work and such Derivative Works in Source or Object form.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                 "provided that the following conditions are met:",
    "bsd-endorse": "Neither the name of the copyright holder nor the names of its contributors may be used to "
                   "endorse or promote products derived from this software without specific prior written permission.",
    "bsd-endorse-author": "The name of the author may not be used to endorse or promote products derived from this "
                          "software without specific prior written permission.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
                 "fee is hereby granted, provided that the above copyright notice and this permission notice appear "
                 "in all copies.",
    "isc-grant-and": "Permission to use, copy, modify, and distribute this software for any purpose with or without "
                     "fee is hereby granted, provided that the above copyright notice and this permission notice "
                     "appear in all copies.",
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
                  "fee is hereby granted.",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial "
                  "applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    "boost-grant": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of "
                   "the software and accompanying documentation covered by this license (the \"Software\") to use, "
                   "reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative "
                   "works of the Software, and to permit third-parties to whom the Software is furnished to do so, "
                   "all subject to the following:",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "mpl-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "mpl-text": "\"Covered Software\" means Source Code Form to which the initial Contributor has attached the notice "
                "in Exhibit A, the Executable Form of such Source Code Form, and Modifications of such Source Code "
                "Form, in each case including portions thereof.",
    "gpl2-text": "By contrast, the GNU General Public License is intended to guarantee your freedom to share and "
                 "change free software--to make sure the software is free for all its users.",
    "gpl3-text": "The GNU General Public License is a free, copyleft license for software and other kinds of works.",
    "agpl3-text": "The GNU Affero General Public License is a free, copyleft license for software and other kinds of "
                  "works, specifically designed to ensure cooperation with the community in the case of network "
                  "server software.",
    "lgpl2-text": "This license, the Library General Public License, applies to some specially designated Free "
                  "Software Foundation software, and to any other libraries whose authors decide to use it.",
    "lgpl2.1-text": "This license, the Lesser General Public License, applies to some specially designated software "
                    "packages--typically libraries--of the Free Software Foundation and other authors who decide to "
                    "use it.",
    "lgpl3-text": "This version of the GNU Lesser General Public License incorporates the terms and conditions of "
                  "version 3 of the GNU General Public License, supplemented by the additional permissions listed "
                  "below.",
    "cc0": "To the extent possible under law, the author has waived all copyright and related rights to this work.",
    "cc0-text": "The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and "
                "Related Rights (defined below) upon the creator and subsequent owner(s) (each and all, an \"owner\") "
                "of an original work of authorship and/or a database (each, a \"Work\").",
}

#: Licences and the sentences that must follow one another for each; earlier rules go first.
RULES = [
    ("MIT", ["mit-grant", "mit-notice"]),
    ("Apache-2.0", ["apache-text", "apache-grant", "apache-use"]),
    ("Apache-2.0", ["apache-grant", "apache-use"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-endorse"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-endorse-author"]),
    ("MPL-2.0", ["mpl-text", "mpl-notice"]),
    ("MIT", ["mit-grant"]),
    ("Apache-2.0", ["apache-text"]),
    ("Apache-2.0", ["apache-grant"]),
    ("BSD-2-Clause", ["bsd-grant"]),
    ("ISC", ["isc-grant"]),
    ("ISC", ["isc-grant-and"]),
    ("0BSD", ["0bsd-grant"]),
    ("Zlib", ["zlib-grant"]),
    ("BSL-1.0", ["boost-grant"]),
    ("Unlicense", ["unlicense"]),
    ("MPL-2.0", ["mpl-text"]),
    ("MPL-2.0", ["mpl-notice"]),
]

#: GNU licences: short name, kind, version, and the sentence that stands for the full text.
GNU = [("AGPL", "Affero ", "3", "agpl3-text"), ("LGPL", "Lesser ", "3", "lgpl3-text"),
       ("LGPL", "Lesser ", "2.1", "lgpl2.1-text"), ("LGPL", "Library ", "2", "lgpl2-text"),
       ("GPL", "", "3", "gpl3-text"), ("GPL", "", "2", "gpl2-text")]
for _short, _kind, _version, _text in GNU:
    _name = f"{_short}-{_version if '.' in _version else _version + '.0'}"
    _terms = "you can redistribute it and/or modify it under the terms of"
    _by = "as published by the Free Software Foundation"
    _later = {f"{_name}-later{i}": f"{_terms} the GNU {_kind}General Public License {_by}{mark} either version {_version} "
                                   "of the License, or (at your option) any later version."
              for i, mark in enumerate(",;")}
    _only = {f"{_name}-only0": f"{_terms} the GNU {_kind}General Public License version {_version} {_by}.",
             f"{_name}-only1": f"{_terms} version {_version} of the GNU {_kind}General Public License {_by}."}
    SENTENCES |= _later | _only
    # The full text ends with a model notice, which says nothing about later versions for the text itself.
    RULES += [(f"{_name}-only", [_text, notice]) for notice in _later] + [(f"{_name}-only", [_text])]
    RULES += [(f"{_name}-or-later", [x]) for x in _later] + [(f"{_name}-only", [x]) for x in _only]

#: Names by which short notices call each licence.
NAMES = {
    "MIT": ["the MIT License", "the MIT license (MIT)"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0", "the Apache 2.0 License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the 3-Clause BSD License"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the 2-Clause BSD License"],
    "ISC": ["the ISC License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0"],
    "Unlicense": ["the Unlicense"],
} | {f"{short}-{version if '.' in version else version + '.0'}-only": [
    f"the GNU {kind}General Public License, version {version}", f"the GNU {kind}General Public License v{version}.0"]
    for short, kind, version, _ in GNU}
for _code, _kind in {"BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
                     "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
                     "BY-SA": "Attribution-ShareAlike", "BY": "Attribution"}.items():
    NAMES[f"CC-{_code}-4.0"] = [f"CC {_code} 4.0", f"a Creative Commons {_kind} 4.0 International License"]
    SENTENCES[f"cc-{_code.lower()}-text"] = (
        "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions "
        f"of this Creative Commons {_kind} 4.0 International Public License (\"Public License\").")
    RULES.append((f"CC-{_code}-4.0", [f"cc-{_code.lower()}-text"]))
NAMES["CC0-1.0"] = ["CC0 1.0"]
RULES += [("CC0-1.0", ["cc0"]), ("CC0-1.0", ["cc0-text"])]
for _licence, _names in NAMES.items():
    for _i, _words in enumerate(f"{start} {name}." for name in _names for start in (
            "Licensed under", "Released under", "This work is licensed under", "This project is licensed under",
            "This software is licensed under")):
        SENTENCES[f"{_licence}-name{_i}"] = _words
        RULES.append((_licence, [f"{_licence}-name{_i}"]))
    SENTENCES[f"{_licence}-tag"] = f"SPDX-License-Identifier: {_licence}"
    RULES.append((_licence, [f"{_licence}-tag"]))


def normalised(sentence: Column) -> Column:
    """Lower-case letters and digits with single spaces between words."""
    return F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))


def cut(text: Column) -> Column:
    """The sentences of a text, each as its normalised lines; lines without letters and digits are left out.

    A sentence ends at a punctuation mark followed by white space, and at a line without
    letters and digits, as between the title, the copyright line and the terms of a licence.
    """
    line_end = r"(?:\n|\r(?!\n))"
    sentences = F.split(text, rf"(?<=[.!?;:])\s+|{line_end}[^\p{{L}}\p{{N}}]*{line_end}")
    return F.transform(sentences, lambda s: F.filter(F.transform(F.split(s, r"[\r\n]+"), normalised), lambda x: x != ""))


def joined(lines: Column) -> Column:
    """The lines as one sentence; in the clause against endorsement, whoever is named becomes the copyright holder.

    The clause may start at "nor", after a name such as "Some Company Inc.".
    """
    return F.regexp_replace(F.array_join(lines, " "), "^n(either|or) the names? of .{1,300} may be used to endorse ",
                            "neither the name of the copyright holder nor the names of its contributors may be used to endorse ")


def known_parts(spark: SparkSession, sentences: dict[str, str]) -> tuple[dict[str, str], dict[str, list[str]]]:
    """The identifier of each normalised part, and the identifiers of each known sentence's parts.

    Known sentences are cut as texts are, since they may hold a ':' or ';' inside. The
    parts of sentence `x` are `x.1`, `x.2` and so on, or `x` if there is only one; a part
    that several sentences share has the identifier of the first.
    """
    cuts = spark.range(1).select(*[F.transform(cut(F.lit(t)), joined) for t in sentences.values()]).first()
    ids, parts = {}, {}
    for name, found in zip(sentences, cuts, strict=True):
        parts[name] = [ids.setdefault(part, f"{name}.{i}" if len(found) > 1 else name)
                       for i, part in enumerate(found, 1)]
    return ids, parts


def find_licences(docs: DataFrame, sentences: dict[str, str] | None = None,
                  rules: list[tuple[str, list[str]]] | None = None) -> DataFrame:
    """Licences named or quoted in every text of `docs` (doc_id, text).

    A sentence that isn't known as a whole is looked up line by line, and without its
    first lines, which may be a title or copyright line. Returns doc_id, sentence_ids
    (known sentences or their parts in text order) and licences (in rule order, each
    once); both are empty for a null or empty text. One row per input row; other
    columns are not read.
    """
    sentences, rules = sentences or SENTENCES, rules or RULES
    identifiers, parts_of = known_parts(docs.sparkSession, sentences)
    known = F.create_map(*[F.lit(x) for pair in identifiers.items() for x in pair])
    endings = sorted({" ".join(part.split(" ")[-2:]) for part in identifiers})
    most_words = max(part.count(" ") + 1 for part in identifiers)

    def found(part: Column) -> Column:
        return F.when(part.isin(list(identifiers)), F.try_element_at(known, part))

    def last_lines(lines: Column) -> Column:
        """The longest known sentence made of the last two or more lines, but not of all."""
        n = F.size(lines)
        starts = F.when((n > 2) & F.substring_index(joined(F.slice(lines, -2, 2)), " ", -2).isin(endings),
                        F.sequence(F.greatest(F.lit(2), n - most_words + 1), n - 1))
        hits = F.transform(starts, lambda i: found(joined(F.slice(lines, i, n))))
        return F.slice(F.filter(hits, lambda i: i.isNotNull()), 1, 1)

    def ids(lines: Column) -> Column:
        whole = F.array(found(joined(lines)))
        return F.when((F.size(lines) < 2) | whole[0].isNotNull(), whole).otherwise(
            F.concat(F.transform(lines, found), F.coalesce(last_lines(lines), F.array().cast("array<string>"))))

    parts = cut(F.coalesce(docs["text"].cast("string"), F.lit("")))
    sequence = F.filter(F.flatten(F.transform(parts, ids)), lambda i: i.isNotNull())
    found_ids = docs.select(docs["doc_id"].cast("bigint").alias("doc_id"), sequence.alias("sentence_ids"))

    left = F.concat(F.lit(" "), F.array_join("sentence_ids", "  "), F.lit(" "))
    state = F.struct(left.alias("left"), F.array().cast("array<string>").alias("names"))
    steps = F.array(*[F.struct(F.lit(name).alias("name"), F.lit("".join(
        f" {part} " for sentence in wanted for part in parts_of[sentence])).alias("wanted")) for name, wanted in rules])

    def apply(so_far: Column, rule: Column) -> Column:
        hit = F.contains(so_far["left"], rule["wanted"])
        return F.when(hit, F.struct(F.replace(so_far["left"], rule["wanted"], F.lit(" | ")).alias("left"),
                                    F.array_union(so_far["names"], F.array(rule["name"])).alias("names"))
                      ).otherwise(so_far)

    named = F.aggregate(steps, state, apply)["names"]
    return found_ids.select("doc_id", "sentence_ids", F.when(F.size("sentence_ids") > 0, named).otherwise(
        F.array().cast("array<string>")).alias("licences"))
