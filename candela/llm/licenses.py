"""License wordings in documents, with conditional compression and word differences.

Lines that speak of licenses are gathered into blocks.  A block is compressed alone and with the
wordings of each license as a zstandard dictionary.  The license that makes it smallest is confirmed
word by word; if none of its wordings is there, the next one's turn comes, down to the last.  The words of a
confirmed wording are taken out and the rest is searched again, until no wording is left.
"""

from __future__ import annotations

import difflib
import re
from collections import Counter
from functools import lru_cache

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.common import documents
from candela.session import ship_package

#: Words that license texts use.
COMMON = r"licen[sc]e|copyright|©|warrant|redistribut|permission|public domain|all rights reserved"
#: Lines without markers that may lie between two lines of one block.
GAP = 8
#: Longer blocks are compared in parts of this many words, which overlap by half.
PART_WORDS = 600
#: The share of a wording's words that may be missing.
MISSING = 0.15
#: Wordings of up to SHORT words may have other words in between, one for every three.
SHORT = 15
#: Words that tell licenses apart.  Where a wording has one, neither it nor a number may be missing.
NAMES = {"mit", "apache", "gnu", "lesser", "affero", "mozilla", "cc", "by", "by-sa", "by-nc", "cc0", "attribution",
         "attribution-sharealike", "attribution-noncommercial"}
#: Words that make another license of a GNU license's name.
KINDS = {"lesser", "affero", "library"}


def _gnu(kind: str, version: str) -> list[str]:
    """The wordings of a GNU license: a notice, its name and the standard header."""
    name = f"GNU {kind}General Public License"
    return [f"This work is licensed under the {name}, version {version}.", f"{name}, version {version}",
            f"you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software "
            f"Foundation, either version {version}"]


#: The conditions that the BSD licenses share.
BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
       "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, "
       "this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the "
       "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
       "materials provided with the distribution.")
#: Wordings by SPDX identifier: names, common one-line notices, standard headers and short license texts.
WORDINGS = {
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS "
        "OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE "
        "AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR "
        "OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION "
        "WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
        "MIT License"],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "BSD-2-Clause": [BSD],
    "BSD-3-Clause": [
        BSD + " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission."],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Apache License, Version 2.0", "Apache License 2.0"],
    "GPL-2.0": _gnu("", "2"),
    "GPL-3.0": _gnu("", "3"),
    "LGPL-2.1": _gnu("Lesser ", "2.1"),
    "LGPL-3.0": _gnu("Lesser ", "3"),
    "AGPL-3.0": _gnu("Affero ", "3"),
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "Mozilla Public License, version 2.0"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.",
                  "This work is licensed under a Creative Commons Attribution 4.0 International License.",
                  "CC BY 4.0", "Creative Commons Attribution 4.0"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
                     "CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
                     "CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"],
    "CC0-1.0": ["This work is dedicated to the public domain under CC0 1.0 Universal.", "CC0 1.0"],
    "LicenseRef-All-Rights-Reserved": ["All rights reserved."],
}


def _markers() -> str:
    """What begins a block: a line without it holds no wording.  Wordings without any
    common word are known by their first name, which may not be missing."""
    rare = [w for wordings in WORDINGS.values() for w in wordings if not re.search(f"(?i){COMMON}", w)]
    names = {next(w for w in _words(text) if w in NAMES) for text in rare}
    return rf"(?i){COMMON}|\b(?:{'|'.join(sorted(map(re.escape, names)))})\b"


def _words(text: str) -> list[str]:
    return re.findall(r"[\w.+-]*\w", re.sub(r"\bv\.? ?(?=\d)", "version ", text.lower()))


MARKERS = _markers()


@lru_cache(maxsize=1)
def _templates():
    made = []
    for name, wordings in WORDINGS.items():
        data = zstandard.ZstdCompressionDict("\n".join(wordings).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        shrink = zstandard.ZstdCompressor(dict_data=data).compress
        for text in wordings:
            words = _words(text)
            strict = {w for w in words if w in NAMES or re.search(r"\d", w)} if NAMES & set(words) else set()
            made.append((name, words, Counter(words), strict, shrink))
    return made, zstandard.ZstdCompressor().compress


def _compared(matcher: difflib.SequenceMatcher, words: list[str], strict: set[str]):
    """Where the matcher's text holds a wording: matching runs, missing words and extra words, or None."""
    matcher.set_seq1(words)
    same, found = matcher.get_matching_blocks()[:-1], matcher.b
    spare = MISSING * len(words) - len(words) + sum(m.size for m in same)
    for end, a, b in ((0, 0, 1), (-1, -2, -1)):
        # Words far before or after the rest are there by chance.
        while len(same) > 1 and same[b].b - same[a].b - same[a].size > same[end].size <= spare and not strict.intersection(
                words[same[end].a:same[end].a + same[end].size]):
            spare -= same.pop(end).size
    held = {k for m in same for k in range(m.a, m.a + m.size)}
    missing = [w for k, w in enumerate(words) if k not in held]
    extra = [w for m, n in zip(same, same[1:]) for w in found[m.b + m.size:n.b]]
    if spare < 0 or strict.intersection(missing) or strict and KINDS.intersection(extra) or (
            len(words) <= SHORT and len(extra) > len(words) // 3):
        return None
    return same, missing, extra


def wordings_in(block: str) -> list[tuple[int, tuple[str, float, list[str], list[str]]]]:
    """Every license wording that a block holds, those of the license that compresses it best first:
    the number of its first word, and name, size reduction, missing words and extra words.

    A name or number that differs, such as a version, rules a wording out, and so do many missing words.
    """
    left, alone = _templates()
    data, found, hits, smaller = block.encode("utf-8", "replace"), _words(block), [], {}
    size = len(alone(data))
    while True:
        have = Counter(found)
        left = [t for t in left if all(map(have.__getitem__, t[3])) and (t[2] - have).total() <= MISSING * len(t[1])]
        matcher, best = difflib.SequenceMatcher(None, [], found, autojunk=False) if left else None, None
        for name, shrink in {t[0]: t[4] for t in left if t[0] not in smaller}.items():
            smaller[name] = max(0.0, (size - len(shrink(data))) / size)
        for license_name in sorted({t[0] for t in left}, key=lambda n: (-smaller[n], n)):
            for name, words, _, strict, _ in left:
                if name == license_name and (match := _compared(matcher, words, strict)):
                    rank = len(words) - 2 * len(match[1]) - len(match[2])
                    if best is None or rank > best[0]:
                        best = rank, name, words, match
            if best:
                break
        if best is None:
            return hits
        _, name, words, (same, missing, extra) = best
        taken = {k for m in same for k in range(m.b, m.b + m.size)}
        if not missing and not extra:  # all equal ones at once
            n = len(words)
            taken.update(k for at, w in enumerate(found) if w == words[0] and found[at:at + n] == words
                         for k in range(at, at + n))
        hits.append((min(taken), (name, smaller[name], missing, [w for w in extra if w])))
        found = ["" if k in taken else w for k, w in enumerate(found)]


def closest_wording(block: str) -> tuple[str, float, list[str], list[str]] | None:
    """The first of ``wordings_in``."""
    return next((hit for _, hit in wordings_in(block)), None)


def _parts(lines: list[str]) -> list[tuple[str, float, list[str], list[str]]]:
    """The wordings in all parts of a block, the best for each license."""
    words, best, half = " ".join(lines).split(), {}, PART_WORDS // 2
    for at in range(0, max(1, len(words) - half), half):
        # What begins in the second half is whole in the next part only.
        last = at + PART_WORDS >= len(words)
        end = 0 if last else len(_words(" ".join(words[at:at + half])))
        for start, hit in wordings_in(" ".join(words[at:at + PART_WORDS])):
            if (last or start < end) and (hit[0] not in best or len(hit[2]) < len(best[hit[0]][2])):
                best[hit[0]] = hit
    return list(best.values())


def _missing(hits) -> int:
    return sum(len(missing) for _, _, missing, _ in hits)


def license_notices(docs: DataFrame) -> DataFrame:
    """Every license wording found: doc_id, first_line and last_line of its block
    (from 0), license, reduction (of the compressed size, 0 to 1), missing and extra words.

    Null and empty texts have none.  Repeated rows are each searched, null
    doc_ids too.  Columns other than doc_id and text are ignored.
    """
    ship_package(docs.sparkSession)

    def search(batches):
        for batch in batches:
            rows = []
            for doc, texts in zip(batch["doc"], batch["lines"]):
                lines, marked = list(texts), [k for k, line in enumerate(texts) if re.search(MARKERS, line)]
                blocks: list[list[int]] = []
                for k in marked:
                    if blocks and k - blocks[-1][1] <= GAP + 1:
                        blocks[-1][1] = k
                    else:
                        blocks.append([k, k])
                for first, last in blocks:
                    hits = _parts(lines[first:last + 1])
                    if not hits or _missing(hits):
                        # The wording may begin or end with lines that have no marker.
                        wider = max(0, first - GAP), min(len(lines) - 1, last + GAP)
                        more = _parts(lines[wider[0]:wider[1] + 1])
                        if (len(more), -_missing(more)) > (len(hits), -_missing(hits)):
                            hits, (first, last) = more, wider
                    rows += [(doc, first, last, *hit) for hit in hits]
            yield pd.DataFrame(rows, columns=["doc", "first_line", "last_line", "license", "reduction", "missing", "extra"])

    likely = docs.where(F.col("text").rlike(MARKERS)).select(
        F.col("doc_id").cast("string").alias("doc"), F.split("text", "\n", -1).alias("lines"))
    found = likely.mapInPandas(search, "doc string, first_line int, last_line int, license string, reduction double, "
                                       "missing array<string>, extra array<string>")
    return found.select(F.col("doc").cast("long").alias("doc_id"), *found.columns[1:])


def license_report(spark: SparkSession, root: str) -> DataFrame:
    """The license wordings in all documents of the folder."""
    return license_notices(documents(spark, root))
