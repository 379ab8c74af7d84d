"""Licence scan: known licence sentences, matched in order against licence rules.

Known licence sentences are looked up at every word of a text, whatever its case, punctuation and
line ends, which turns the text into a sequence of sentence identifiers. A
rule names a licence and the identifiers that must follow each other in that
sequence; other text may stand between them within a limit of sentences.
"""

from __future__ import annotations

import re
import sys
from bisect import bisect
from collections.abc import Iterable, Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from spendlake.llm.tables import read
from spendlake.session import ship_by_value

#: Sentences of common licence notices, by identifier; of some, several wordings.
SENTENCES = {
    "apache-notice": ("under the Apache License, Version 2.0", "under the Apache License 2.0", "under the Apache 2.0 License",
                      "under Apache 2.0", "under Apache License 2.0", "SPDX-License-Identifier: Apache-2.0"),
    "apache-comply": "You may not use this file except in compliance with the License",
    "apache-copy": "You may obtain a copy of the License at",
    "as-is": "The software is provided \"as is\", without warranty of any kind",
    "bsd-notice": ("under the BSD License", "under a BSD License", "under the BSD 2-Clause License", "under the BSD 3-Clause License",
                   "SPDX-License-Identifier: BSD-2-Clause", "SPDX-License-Identifier: BSD-3-Clause"),
    "bsd-redistribution": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                          "provided that the following conditions are met",
    "cc-by-notice": ("under CC BY 4.0", "under a CC BY 4.0", "under the CC BY 4.0", "under a Creative Commons Attribution 4.0",
                     "under the Creative Commons Attribution 4.0"),
    "cc-by-nc-notice": ("under CC BY-NC 4.0", "under a CC BY-NC 4.0", "under the CC BY-NC 4.0",
                        "under a Creative Commons Attribution-NonCommercial 4.0", "under the Creative Commons Attribution-NonCommercial 4.0"),
    "cc-by-sa-notice": ("under CC BY-SA 4.0", "under a CC BY-SA 4.0", "under the CC BY-SA 4.0",
                        "under a Creative Commons Attribution-ShareAlike 4.0", "under the Creative Commons Attribution-ShareAlike 4.0"),
    "gpl3-notice": ("under the GNU General Public License, version 3", "under the GNU General Public License v3.0", "under the GNU GPL v3",
                    "under the GNU GPLv3", "under the GPL v3", "under the GPLv3", "under GPLv3", "under GPL-3.0",
                    "SPDX-License-Identifier: GPL-3.0", "SPDX-License-Identifier: GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-or-later"),
    "gpl-notice": ("under the GNU General Public License", "under the terms of the GNU General Public License", "under the GNU GPL", "under the GPL"),
    "gpl-redistribute": ("This program is free software: you can redistribute it and/or modify it under the terms of the "
                         "GNU General Public License"),
    "gpl-warranty": "This program is distributed in the hope that it will be useful, but without any warranty",
    "mit-notice": ("under the MIT License", "under the terms of the MIT License", "under an MIT License", "under MIT License",
                   "SPDX-License-Identifier: MIT"),
    "mit-permission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    "mpl-notice": ("subject to the terms of the Mozilla Public License, v. 2.0", "under the Mozilla Public License 2.0",
                   "under the Mozilla Public License, version 2.0", "SPDX-License-Identifier: MPL-2.0"),
    "reserved": "All rights reserved",
}
#: Licences and the sentences that show them, in order; of rules that overlap, the longest holds.
#: Open licences often follow a copyright line that reserves all rights.
RULES = (
    ("Apache-2.0", ("apache-notice",)),
    ("Apache-2.0", ("apache-notice", "apache-comply", "apache-copy")),
    ("Apache-2.0", ("reserved", "apache-notice")),
    ("BSD", ("bsd-notice",)),
    ("BSD", ("bsd-redistribution",)),
    ("BSD", ("reserved", "bsd-notice")),
    ("BSD", ("reserved", "bsd-redistribution")),
    ("CC-BY-4.0", ("cc-by-notice",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-notice",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-notice",)),
    ("GPL-3.0", ("gpl3-notice",)),
    ("GPL", ("gpl-notice",)),
    ("GPL", ("gpl-redistribute", "gpl-warranty")),
    ("MIT", ("mit-notice",)),
    ("MIT", ("mit-permission", "as-is")),
    ("MIT", ("reserved", "mit-notice")),
    ("MIT", ("reserved", "mit-permission", "as-is")),
    ("MPL-2.0", ("mpl-notice",)),
    ("proprietary", ("reserved",)),
)
#: Licences that forbid or restrict use as training data.
RESTRICTED = ("CC-BY-NC-4.0", "GPL", "GPL-3.0", "proprietary")

#: Ends of sentences and paragraphs; other line ends only wrap a sentence.
_END = re.compile(r"(?<=[.!?;:])\s+|\n(?=[^\w\n]*\n)")
_NOT_WORD = re.compile(r"[^a-z0-9]+")


def normalise(sentence: str) -> str:
    """Lower-case words and numbers with single spaces, so layout and punctuation do not matter."""
    return _NOT_WORD.sub(" ", sentence.lower()).strip()


def pattern_of(known: Iterable[str]) -> re.Pattern:
    """Finds the longest of the ``known`` normalised sentences at each word start."""
    longest_first = sorted(known, key=lambda k: (-len(k), k))
    sentences = "|".join(k.replace(" ", "[^a-z0-9]+") for k in longest_first) or "(?!)"
    return re.compile(rf"(?<![a-z0-9])(?=({sentences})(?![a-z0-9]))", re.IGNORECASE | re.ASCII)


def recognise(text: str | None, known: Mapping[str, str], pattern: re.Pattern) -> list[tuple[int, str]]:
    """(number of the sentence, identifier) of the known sentences in a text, in order.

    Of known sentences within each other, the longest counts.
    """
    found, end = [], 0
    for match in pattern.finditer(text or ""):
        if match.end(1) > end:
            end = match.end(1)
            found.append((match.start(), known[normalise(match[1])]))
    if not found:
        return []
    ends = [match.start() for match in _END.finditer(text)]
    return [(bisect(ends, at), name) for at, name in found]


def apply_rules(found: Sequence[tuple[int, str]], rules: Sequence[tuple[str, Sequence[str]]], gap: int) -> list[str]:
    """Licences whose rules match the identifiers in order, in order of appearance.

    At each position the longest rule that fits is taken and its sentences are used up.
    """
    licences, used = [], set()
    ordered = sorted(rules, key=lambda rule: -len(rule[1]))
    places: dict[str, list[int]] = {}
    for at, (_, name) in enumerate(found):
        places.setdefault(name, []).append(at)
    passed = dict.fromkeys(places, 0)  # places before these are used up or behind
    for at, (sentence, name) in enumerate(found):
        if at in used:
            continue
        for licence, wanted in ordered:
            if wanted[0] != name:
                continue
            taken, last = [at], sentence
            for other in wanted[1:]:
                own = places.get(other, [])
                i = max(bisect(own, taken[-1]), passed.get(other, 0))
                while i < len(own) and own[i] in used:
                    i += 1
                if i == len(own) or found[own[i]][0] - last > gap:
                    break
                taken.append(own[i])
                last = found[own[i]][0]
            if len(taken) == len(wanted):
                used.update(taken)
                if licence not in licences:
                    licences.append(licence)
                break
        own = places[name]
        while passed[name] < len(own) and (own[passed[name]] <= at or own[passed[name]] in used):
            passed[name] += 1
    return licences


def scan_licences(
    docs: DataFrame,
    sentences: Mapping[str, str | Sequence[str]] = SENTENCES,
    rules: Sequence[tuple[str, Sequence[str]]] = RULES,
    restricted: Sequence[str] = RESTRICTED,
    gap: int = 5,
) -> DataFrame:
    """Licences named in every row of ``docs`` (doc_id, text); other columns are ignored.

    Gives (doc_id, sentences, licences, restricted): the identifiers found in order, the
    licences their rules show, and whether one of those is ``restricted``. Sentences of a
    rule may lie up to ``gap`` sentences apart. NULL and empty texts have none.
    """
    known = {normalise(text): name for name, texts in sentences.items() for text in ([texts] if isinstance(texts, str) else texts)}
    barred = set(restricted)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pattern = pattern_of(known)
        for batch in batches:
            found = [recognise(text, known, pattern) for text in batch["text"]]
            licences = [apply_rules(names, rules, gap) for names in found]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].astype("Int64"),
                "sentences": [[name for _, name in names] for names in found],
                "licences": licences,
                "restricted": [bool(barred.intersection(names)) for names in licences],
            })

    schema = "doc_id long, sentences array<string>, licences array<string>, restricted boolean"
    return docs.select("doc_id", "text").mapInPandas(scan, schema)


def scan_document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence of every document that names one, to keep restricted texts out of training."""
    return scan_licences(read(spark, tables_dir, "documents"))


ship_by_value(sys.modules[__name__])
