"""Licences of files, from their own notices or from the nearest directory above.

Lines that speak of a licence are compared with the standard notice of each
licence by the cosine of sparse TF-IDF vectors. A file without a notice of its
own takes the licence of the nearest directory above it that holds a licence
file. Directories are resolved once each, however many files they hold.
"""

from __future__ import annotations

import functools
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.llm.frames import checkpointed, slices, texts_of

#: Least cosine of a notice and a template.
LEAST_COSINE = 0.6


def _gnu(title: str, short: str, version: str) -> list[str]:
    """The notices of a GNU licence, which differ in its title and version only."""
    full = f"GNU {title} General Public License".replace("  ", " ")
    return [f"This work is licensed under the {full}, version {version}", f"Licensed under the {full}, version {version}",
            f"{full} Version {version}", f"Licensed under the {short} version {version}",
            *(f"SPDX-License-Identifier: {short}-{version}{end}" for end in ("", " only", " or later")),
            f"This program is free software: you can redistribute it and/or modify it under the terms of the {full} as published "
            f"by the Free Software Foundation, either version {version} of the License, or (at your option) any later version",
            f"This program is free software; you can redistribute it and/or modify it under the terms of the {full} version "
            f"{version} as published by the Free Software Foundation"]


def _creative_commons(short: str, title: str) -> list[str]:
    return [f"Licensed under {short} 4.0", f"SPDX-License-Identifier: {short} 4.0",
            f"This work is licensed under a Creative Commons {title} 4.0 International License"]


# Standard short and long notices, as their licences' publishers word them, and common ways to name the licence in one line.
TEMPLATES = {
    "MIT": ["Released under the MIT License", "SPDX-License-Identifier: MIT", "The MIT License (MIT)",
            "This source code is licensed under the MIT license found in the LICENSE file in the root directory of this source tree",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the Software), to deal in the Software without restriction, including without limitation the "
            "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
            "permit persons to whom the Software is furnished to do so, subject to the following conditions"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "SPDX-License-Identifier: Apache-2.0",
                   "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
                   "compliance with the License"],
    "GPL-3.0": _gnu("", "GPL", "3"),
    "GPL-2.0": _gnu("", "GPL", "2"),
    "LGPL-3.0": _gnu("Lesser", "LGPL", "3"),
    "LGPL-2.1": _gnu("Lesser", "LGPL", "2.1"),
    "AGPL-3.0": _gnu("Affero", "AGPL", "3"),
    "BSD-3-Clause": ["Released under the BSD 3-Clause License", "SPDX-License-Identifier: BSD-3-Clause",
                     "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file",
                     "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                     "that the following conditions are met"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
                "Licensed under the Mozilla Public License, version 2.0", "SPDX-License-Identifier: MPL-2.0"],
    "CC-BY-4.0": _creative_commons("CC BY", "Attribution"),
    "CC-BY-SA-4.0": _creative_commons("CC BY-SA", "Attribution-ShareAlike"),
    "CC-BY-NC-4.0": _creative_commons("CC BY-NC", "Attribution-NonCommercial"),
    "CC0-1.0": ["Dedicated to the public domain under CC0 1.0", "Licensed under CC0 1.0 Universal", "SPDX-License-Identifier: CC0-1.0",
                "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"],
    "Proprietary": ["All rights reserved", "Copyright (c) All rights reserved",
                    "All rights reserved. No part may be reproduced without permission"],
}
#: Stands beside the notices of other licences too, and counts only without them.
RESERVED = "Proprietary"

_CUE = re.compile(r"licen[sc]|redistribut|permission\s+is\s+hereby|rights\s+reserved|public\s+domain|waived\s+all|\bcc[\s-]by|\bcc0")
# Indents, comment marks and quotes before the first word of a line.
_MARGIN = re.compile(r"^[^\w\n]+", re.M)
#: Lines that a notice may begin before the one that speaks of a licence, and characters that it may go on for after it.
LINES_BEFORE, LONGEST_NOTICE = 3, 1000
_SENTENCE = re.compile(r"[^.!?]+(?:[.!?](?=\S)[^.!?]*)*")
_TERM = re.compile(r"[a-z]+?(?=v[0-9])|[a-z]+|[0-9]+(?:\.[1-9][0-9]*)?")
LICENCE_FILES = r"(?i)^(un)?licen[sc]e|^copying|^notice"


class Templates:
    """TF-IDF vectors of the templates and the cosines of other lines with them."""

    def __init__(self, templates: dict[str, list[str]]):
        lines = [(name, Counter(_TERM.findall(line.lower()))) for name, own in templates.items() for line in own]
        seen = Counter(term for _, terms in lines for term in terms)
        self.weights = {term: 1 + math.log(len(lines) / n) for term, n in seen.items()}
        # A word that no template has weighs as much as one that a single template has.
        self.other = 1 + math.log(len(lines))
        self.by_term: dict[str, list[tuple[int, float]]] = {}
        self.names = [name for name, _ in lines]
        for i, (_, terms) in enumerate(lines):
            for term, weight in self._vector(terms).items():
                self.by_term.setdefault(term, []).append((i, weight))

    def _vector(self, terms: Counter) -> dict[str, float]:
        vector = {term: n * self.weights.get(term, self.other) for term, n in terms.items()}
        length = math.sqrt(sum(w * w for w in vector.values()))
        return {term: w / length for term, w in vector.items()}

    def match(self, line: str) -> tuple[float, str | None]:
        """The best cosine of a line in lower case and its licence; ties go to the template listed first."""
        cosines: dict[int, float] = {}
        for term, weight in self._vector(Counter(_TERM.findall(line.lower()))).items():
            for i, other in self.by_term.get(term, ()):
                cosines[i] = cosines.get(i, 0.0) + weight * other
        best = max(cosines, key=lambda i: (cosines[i], -i), default=None)
        return (0.0, None) if best is None else (cosines[best], self.names[best])


@functools.cache
def standard_templates() -> Templates:
    return Templates(TEMPLATES)


def _notices(text: str) -> dict[str, None]:
    """Lines and sentences that speak of a licence, in lower case; sentences may go on over lines up to an empty one."""
    plain = _MARGIN.sub("", text.lower())
    found: dict[str, None] = {}
    end = 0
    for cue in _CUE.finditer(plain):
        if cue.start() < end:
            continue
        start = plain.rfind("\n", 0, cue.start()) + 1
        end = plain.find("\n", start) % (len(plain) + 1)
        parts = [plain[start:end], *_SENTENCE.findall(plain[start:end])]
        for _ in range(LINES_BEFORE + 1):
            wrapped = plain[start:end + LONGEST_NOTICE].partition("\n\n")[0]
            parts += _SENTENCE.findall(wrapped.replace("\n", " "))
            if start < 2 or plain[start - 2] == "\n":
                break
            start = plain.rfind("\n", 0, start - 1) + 1
        found |= dict.fromkeys(filter(_CUE.search, parts))
    return found


def own_licence(text: str) -> tuple[str | None, float | None]:
    """The licence that a text names itself and its cosine; (None, None) if no notice is close enough to a template."""
    matches = [match for match in map(standard_templates().match, _notices(text)) if match[0] >= LEAST_COSINE]
    cosine, name = max(matches, key=lambda match: (match[1] != RESERVED, match[0]), default=(None, None))
    return name, cosine


def _own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        names, cosines = zip(*map(own_licence, texts_of(batch.column("text"))))
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("path"), pa.array(names, pa.string()),
                                          pa.array(cosines, pa.float64())], names=["id", "path", "own", "cosine"])


def find_licences(df: DataFrame, id_column: str, path_column: str, text_column: str) -> DataFrame:
    """``id``, ``path``, ``licence``, ``cosine`` and ``from_directory`` of every file.

    ``from_directory`` is null for a file with a notice of its own, else the
    directory whose licence file applies; the top directory is the empty
    string. If a directory has several licence files, the closest match counts,
    then the first name. A null path has no directory to inherit from, and null
    texts have no notice.
    """
    files = df.select(F.col(id_column).alias("id"), F.col(path_column).alias("path"), F.col(text_column).alias("text"))
    kind = dict(files.dtypes)["id"]
    files = checkpointed(files.mapInArrow(_own, f"id {kind}, path string, own string, cosine double")
                         .withColumn("directory", F.regexp_replace("path", "/?[^/]*$", "")))
    licensed = (files.filter(F.col("own").isNotNull() & F.regexp_replace("path", "^.*/", "").rlike(LICENCE_FILES))
                .groupBy(F.col("directory").alias("above"))
                .agg(F.min_by("own", F.struct(-F.col("cosine"), "path")).alias("inherited")))
    parts = F.split("directory", "/")
    above = (files.select("directory").filter("directory is not null").distinct()
             .select("directory", F.explode(F.transform(F.sequence(F.lit(0), F.size(parts)),
                                                        lambda n: F.array_join(F.slice(parts, 1, n), "/"))).alias("above")))
    nearest = (above.distinct().join(licensed, "above").groupBy("directory")
               .agg(F.max(F.struct(F.length("above").alias("depth"), "above", "inherited")).alias("nearest")))
    joined = files.join(nearest, "directory", "left")
    return joined.select("id", "path", F.coalesce("own", "nearest.inherited").alias("licence"), "cosine",
                         F.when(F.col("own").isNull(), F.col("nearest.above")).alias("from_directory"))
