"""Licences of the files in a source tree.

Lines that speak of licensing are compared with short notices of known licences, and whole header
blocks and files with their standard headers and texts, by the cosine of their word weights, rare
words counting more. A file without a notice of its own takes the licence
file of the nearest directory above it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.storage import set_aside, stored

#: Notices by which licences are usually declared, by SPDX identifier.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "SPDX-License-Identifier: Apache-2.0"],
    "MIT": ["Released under the MIT License", "SPDX-License-Identifier: MIT"],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License", "SPDX-License-Identifier: BSD-3-Clause"],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License", "SPDX-License-Identifier: BSD-2-Clause"],
    "GPL-2.0": ["This program is licensed under the GNU General Public License, version 2", "SPDX-License-Identifier: GPL-2.0"],
    "GPL-3.0": ["This program is licensed under the GNU General Public License, version 3", "SPDX-License-Identifier: GPL-3.0"],
    "LGPL-3.0": ["Licensed under the GNU Lesser General Public License, version 3", "SPDX-License-Identifier: LGPL-3.0"],
    "AGPL-3.0": ["Licensed under the GNU Affero General Public License, version 3", "SPDX-License-Identifier: AGPL-3.0"],
    "MPL-2.0": ["This file is subject to the terms of the Mozilla Public License, version 2.0", "SPDX-License-Identifier: MPL-2.0"],
    "CC0-1.0": ["Dedicated to the public domain under CC0 1.0 Universal", "SPDX-License-Identifier: CC0-1.0"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "Licensed under the Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", "Licensed under the Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "Licensed under the Creative Commons Attribution-NonCommercial 4.0 International License"],
    "Proprietary": ["All rights reserved. Unauthorized copying of this file is prohibited", "Proprietary and confidential"],
}
LEAST_SIMILARITY = 0.7
_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0}
General Public License as published by the Free Software Foundation, either version {1} of the License, or (at your
option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} General Public
License for more details. You should have received a copy of the GNU {0} General Public License along with this program.
If not, see <https://www.gnu.org/licenses/>."""
#: Standard headers of source files.
HEADERS = {
    "GPL-2.0": _GNU.format("", 2),
    "GPL-3.0": _GNU.format("", 3),
    "LGPL-2.1": _GNU.format("Lesser", "2.1"),
    "LGPL-3.0": _GNU.format("Lesser", 3),
    "AGPL-3.0": _GNU.format("Affero", 3),
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
governing permissions and limitations under the License.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
}
#: Whole texts share many common words, so they must be more alike than single lines.
LEAST_TEXT_SIMILARITY = 0.9
#: Lines of a header that speak of licensing are at most so far apart, and its ends so far from them.
HEADER_GAP = 8
#: Names of files that state the licence of their directory.
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)(\.[a-z]+)?$"

_SPEAKS = re.compile(r"licen[cs]e|copyright|rights reserved|public domain|hereby granted|redistribution and use|proprietary", re.I)
_TERM = re.compile(r"[a-z]+|\d+")


def _terms(text: str) -> Counter:
    return Counter(_TERM.findall(text.lower()))


def standard_texts() -> dict[str, list[str]]:
    """The full texts of licences, by SPDX identifier."""
    return {file.stem: [file.read_text(encoding="utf-8")] for file in sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))}


def header_blocks(text: str) -> list[str]:
    """The paragraphs around lines that speak of licensing, those near each other as one block; and
    the whole text. There are none if no line does."""
    lines = text.split("\n")
    runs: list[list[int]] = []
    for i in (i for i, line in enumerate(lines) if _SPEAKS.search(line)):
        if runs and i - runs[-1][1] <= HEADER_GAP:
            runs[-1][1] = i
        else:
            runs.append([i, i])
    blocks = []
    for first, last in runs:
        start, stop = first, last + 1
        while start > max(0, first - HEADER_GAP) and _TERM.search(lines[start - 1].lower()):
            start -= 1
        while stop < min(len(lines), last + 1 + HEADER_GAP) and _TERM.search(lines[stop].lower()):
            stop += 1
        blocks.append("\n".join(lines[start:stop]))
    return [*blocks, text] if blocks else []


class NoticeIndex:
    """The notices as sparse vectors of length one, listed by word."""

    def __init__(self, notices: dict[str, list[str]]) -> None:
        vectors = [(licence, _terms(text)) for licence, texts in notices.items() for text in texts]
        present = Counter(term for _, terms in vectors for term in terms)
        self.rarity = {term: 1 + math.log(len(vectors) / n) for term, n in present.items()}
        self.unknown = 1 + math.log(len(vectors))
        self.licences = [licence for licence, _ in vectors]
        self.by_term: dict[str, list[tuple[int, float]]] = {}
        for i, (_, terms) in enumerate(vectors):
            length = self._length(terms)
            for term, n in terms.items():
                self.by_term.setdefault(term, []).append((i, n * self.rarity[term] / length))

    def _length(self, terms: Counter) -> float:
        return math.sqrt(sum((n * self.rarity.get(term, self.unknown)) ** 2 for term, n in terms.items()))

    def nearest(self, passage: str) -> tuple[float, str]:
        """The greatest cosine with a notice, and its licence; of equals the first by name."""
        terms = _terms(passage)
        sums: Counter = Counter()
        for term, n in terms.items():
            for i, weight in self.by_term.get(term, ()):
                sums[i] += n * self.rarity[term] * weight
        length = self._length(terms)
        return min(((-total / length, self.licences[i]) for i, total in sums.items()), default=(0.0, ""))

    def scan(self, text: str) -> tuple[str, float] | None:
        """The best match among the text's sentences and lines that speak of licensing."""
        best = (0.0, "")
        at = 0
        while found := _SPEAKS.search(text, at):
            start = max(text.rfind("\n", 0, found.start()) + 1, text.rfind(". ", 0, found.start()) + 1)
            stops = [i for i in (text.find("\n", found.end()), text.find(". ", found.end())) if i >= 0]
            at = min(stops, default=len(text))
            best = min(best, self.nearest(text[start:at]))
        return (best[1], -best[0]) if best[1] else None


def licence_notice(text: Column, notices: dict[str, list[str]] = NOTICES, least: float = LEAST_SIMILARITY) -> Column:
    """A struct ``licence, similarity`` for a text; null without a notice that is similar enough."""
    lines, headers, texts = NoticeIndex(notices), NoticeIndex({k: [v] for k, v in HEADERS.items()}), NoticeIndex(standard_texts())

    def best(text: str) -> tuple[str, float] | None:
        blocks = header_blocks(text)
        whole = min(map(texts.nearest, blocks), default=(0.0, ""))
        if -whole[0] >= LEAST_TEXT_SIMILARITY:
            return whole[1], -whole[0]
        header = min(map(headers.nearest, blocks), default=(0.0, ""))
        line = lines.scan(text)
        return (header[1], -header[0]) if header[1] and (not line or -header[0] > line[1]) else line

    def scan(passages: pa.Array) -> pa.Array:
        found = [best(t.as_py() or "") for t in passages]
        kept = [{"licence": f[0], "similarity": f[1]} if f and f[1] >= least else None for f in found]
        return pa.array(kept, pa.struct([("licence", pa.string()), ("similarity", pa.float64())]))

    return F.arrow_udf(scan, "licence string, similarity double").asNondeterministic()(text.cast("string"))


def file_licences(files: DataFrame) -> DataFrame:
    """``files(path, text)`` without the text, with ``licence``, ``similarity`` of the notice to
    the licence's usual one, and ``stated_in``, the path of the file itself or of the licence file
    that it inherits from. All three are null if there is neither.

    Directories end at "/". Of several licence files in a directory the most similar notice counts,
    then the first path. A null text has no notice, and a file with a null path inherits nothing.
    Repeated rows and other columns stay, but for ones named like a new column. The directories of one path are few, and each directory
    is resolved once, however many files it holds."""
    files, others = set_aside(files.drop("licence", "similarity", "stated_in"), ["path", "text"])
    scanned = stored(files.withColumn("notice", licence_notice(F.col("text"))).drop("text"), "notices")
    directory = F.regexp_replace("path", "[^/]*$", "")
    stated = scanned.where(F.col("notice").isNotNull() & F.col("path").rlike(LICENCE_FILE))
    best = F.min(F.struct((-F.col("notice.similarity")).alias("order"), F.col("path").alias("stated_in"), "notice"))
    holders = stated.groupBy(directory.alias("above")).agg(best.alias("best"))
    directories = scanned.where("path is not null").select(directory.alias("directory")).distinct()
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda n: F.concat(F.array_join(F.slice(parts, F.lit(1), n), "/"), F.when(n > 0, F.lit("/")).otherwise(F.lit(""))))
    chains = directories.withColumn("above", F.explode(F.array_distinct(above)))
    nearest = chains.join(holders, "above").groupBy("directory").agg(F.max_by("best", F.length("above")).alias("inherited"))
    joined = scanned.withColumn("directory", directory).join(nearest, "directory", "left")
    own = F.col("notice").isNotNull()
    return joined.select(
        "path",
        *others,
        F.coalesce("notice.licence", "inherited.notice.licence").alias("licence"),
        F.coalesce("notice.similarity", "inherited.notice.similarity").alias("similarity"),
        F.when(own, F.col("path")).otherwise(F.col("inherited.stated_in")).alias("stated_in"),
    )
