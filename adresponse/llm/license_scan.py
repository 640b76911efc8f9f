"""License statements in documents, by conditional compression.

Around each word that speaks of a license, blocks of words are cut out, however
the lines are wrapped. A block that shares wording with a template becomes much
smaller when it is compressed with the template as dictionary. The templates
that save most are then compared word by word, which confirms a statement and
tells similar licenses apart.
"""

from __future__ import annotations

import difflib
import re
from bisect import bisect_right
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adresponse.llm.words import split_words


def _gnu(name: str, version: str) -> list[str]:
    """Notices of a GNU license, and the title of its full text."""
    return [f"This work is licensed under the GNU {name}, version {version}.",
            f"Licensed under the GNU {name} v{version}.",
            f"is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by "
            f"the Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
            f"under the terms of the GNU {name} version {version} as published by the Free Software Foundation",
            f"GNU {name} Version {version}, {_DATES[name, version]} Copyright (C) Free Software Foundation, Inc."]


_DATES = {("General Public License", "2"): "June 1991", ("General Public License", "3"): "29 June 2007",
          ("Lesser General Public License", "2.1"): "February 1999", ("Lesser General Public License", "3"): "29 June 2007",
          ("Affero General Public License", "3"): "19 November 2007"}
_CC = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
       "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
       "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:")
_BSD_2 = (_BSD + " Redistributions of source code must retain the above copyright notice, this list of conditions and the "
          "following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of "
          "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.")

#: Notices by which documents state their license, and wording that only its
#: full text has, by SPDX identifier.
NOTICES = {
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ],
    "ISC": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "0BSD": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
             "hereby granted."],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"],
    "GPL-2.0": _gnu("General Public License", "2"),
    "GPL-3.0": _gnu("General Public License", "3"),
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3"),
    "AGPL-3.0": _gnu("Affero General Public License", "3"),
    "BSD-2-Clause": ["Released under the BSD 2-Clause License.", _BSD_2],
    "BSD-3-Clause": [
        "Released under the BSD 3-Clause License.", _BSD,
        _BSD_2 + " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission.",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "Licensed under the Mozilla Public License, version 2.0."],
    "EPL-2.0": ["made available under the terms of the Eclipse Public License 2.0"],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0."],
    "Zlib": ["Permission is granted to anyone to use this software for any purpose, including commercial applications, and "
             "to alter it and redistribute it freely, subject to the following restrictions:"],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "CC0-1.0": ["Released into the public domain under CC0 1.0.", "Licensed under CC0 1.0.",
                "Creative Commons Legal Code CC0 1.0 Universal"],
    **{f"CC-{kind}-{version}": [
        f"Licensed under CC {kind} {version}.",
        f"This work is licensed under a Creative Commons {name} {version} {scope} License.",
        f"to be bound by the terms and conditions of this Creative Commons {name} {version} {scope} Public License"]
       for kind, name in _CC.items() for version, scope in (("4.0", "International"), ("3.0", "Unported"), ("2.0", "Generic"))},
}
#: Every notice above, and any close to one, has at least one of these.
CUES = (r"(?i)licen[sc]|permission|redistribut|public\s+domain|creative\s+commons|unencumbered|free software|\bcc0|\bcc[\s-]+by\b"
        r"|(?-i:\b(?:MIT|ISC|BSD|GNU|Apache|Mozilla|Boost)\b)")
#: Words that make another license of a notice when they are added to it.
QUALIFIERS = {b"lesser", b"library", b"affero", b"nc", b"nd", b"sa", b"noncommercial", b"noderivatives", b"sharealike"}
#: Level of compression, and the share of a template's length that it has to
#: save of a block to be compared with it.
LEVEL, LEAST_SAVED = 19, 0.08
LINE_END = re.compile("\r\n|[\n\x0b\f\r\x85\u2028\u2029]")
_ID = r"\(*[A-Za-z0-9][\w.+-]*\)*"
#: A tag with one license or several.
TAG = re.compile(rf"SPDX-License-Identifier:\s*({_ID}(?:\s+(?:AND|OR|WITH)\s+{_ID})*)", re.I)


class NoticeFinder:
    """Finds the wording of license templates in texts."""

    def __init__(self, notices: dict[str, list[str]], differing: float):
        import zstandard

        def compressor(words: str = ""):
            known = zstandard.ZstdCompressionDict(words.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT) if words else None
            return zstandard.ZstdCompressor(level=LEVEL, write_checksum=False, write_content_size=False, dict_data=known)

        self.plain = compressor()
        #: Templates by the length of the blocks that are compressed with them.
        self.templates: dict[int, list[tuple]] = {}
        for name, texts in sorted(notices.items()):
            for text in texts:
                words = self.words(text)
                n = len(words)
                may_differ = max(int(differing * n), int(differing > 0 and n > 3))
                naming = {v + w for w in split_words(name) for v in (b"", b"v")}
                spelled = b" ".join(words)
                size = max(8, 1 << (n + may_differ - 1).bit_length())
                self.templates.setdefault(size, []).append(
                    (name, compressor(spelled.decode()), len(spelled), words, may_differ, naming, compressor(text)))

    @staticmethod
    def words(text: str) -> list[bytes]:
        return [w.replace(b"licence", b"license") for w in split_words(text)]

    @staticmethod
    def compare(template: list[bytes], words: list[bytes]) -> tuple[int, int, list[bytes], list[bytes]]:
        """Where in ``words`` the template begins and ends, and the words
        missing from and added to it."""
        changes = difflib.SequenceMatcher(None, template, words, autojunk=False).get_opcodes()
        same = [c for c in changes if c[0] == "equal"]
        start, end = same[0][3], same[-1][4]
        # Text before and after the notice doesn't belong to its wording.
        gone = [w for kind, a, b, _, _ in changes if kind != "equal" for w in template[a:b]]
        new = [w for kind, _, _, a, b in changes if kind != "equal" and start <= a and b <= end for w in words[a:b]]
        return start, end, gone, new

    def ranked(self, block: bytes, size: int) -> list[tuple]:
        """The templates that make the block much smaller when it is compressed
        with them as dictionary, those that save most of their own length first."""
        alone = len(self.plain.compress(block))
        shares = [((alone - len(t[1].compress(block))) / t[2], k) for k, t in enumerate(self.templates[size])]
        return [self.templates[size][k] for share, k in sorted(shares, reverse=True) if share >= LEAST_SAVED]

    def confirmed(self, template: tuple, words: list[bytes]) -> list[tuple[int, int, list[bytes], list[bytes]]]:
        """Every place in ``words`` where the template's wording stands, with
        the words missing from and added to it."""
        _, _, _, wording, may_differ, naming, _ = template
        found, rest = [], list(words)
        while True:
            match = difflib.SequenceMatcher(None, wording, rest, autojunk=False).find_longest_match()
            if match.size * (may_differ + 1) < len(wording) - may_differ:
                return found  # with so few words changed, a longer piece would be whole
            low = max(match.b - match.a - may_differ, 0)
            start, end, gone, new = self.compare(wording, rest[low:max(match.b - match.a, 0) + len(wording) + may_differ])
            if len(gone) + len(new) <= may_differ and not naming & {*gone} and not QUALIFIERS & {*new}:
                found.append((low + start, low + end, gone, new))
                rest[low + start:low + end] = [b""] * (end - start)
            else:
                rest[match.b:match.b + match.size] = [b""] * match.size

    def find(self, text: str) -> list[dict]:
        """Every license statement of a text, in order."""
        lines = LINE_END.split(text)
        by_line = [self.words(line) for line in lines]
        before = [0, *accumulate(map(len, by_line))]
        words = [w for line in by_line for w in line]
        reached, cues = 0, set()
        counted = 0
        for cue in re.finditer(CUES, text):
            counted += len(split_words(text[reached:cue.start()]))
            reached = cue.start()
            cues.add(counted)
        found = {}
        for size in self.templates:
            # A notice with a cue lies whole in one of two blocks of twice its length.
            for k in sorted({max(c // size - back, 0) for c in cues for back in (0, 1)}):
                first = k * size
                block = words[first:first + 2 * size]
                for template in self.ranked(b" ".join(block), size):
                    for start, end, gone, new in self.confirmed(template, block):
                        found[template[0], first + start, first + end] = template, gone, new
        rows = []
        for (name, start, end), (template, gone, new) in found.items():
            first, last = (bisect_right(before, at) - 1 for at in (start, end - 1))
            statement = "\n".join(lines[first:last + 1])
            alone, less = (len(c.compress(statement.encode("utf-8", "replace"))) for c in (self.plain, template[6]))
            rows.append((less - alone, len(gone) + len(new), name, start, end, {
                "line": first, "license": name, "saved": 1 - less / alone, "statement": statement,
                "differences": [f"-{w.decode()}" for w in gone] + [f"+{w.decode()}" for w in new]}))
        taken, kept = [], []
        for _, _, _, start, end, row in sorted(rows, key=lambda f: f[:5]):
            if all(end <= a or b <= start for a, b in taken):
                taken.append((start, end))
                kept.append((start, row))
        for k, line in enumerate(lines):
            for tag in TAG.finditer(line):
                for name in re.findall(r"[A-Za-z0-9][\w.+-]*", re.sub(r"(?i)\s(?:AND|OR|WITH\s+\S+)(?=\s|$)", " ", tag[1])):
                    kept.append((before[k], {"line": k, "license": name, "statement": line, "differences": [], "saved": None}))
        return [row for _, row in sorted(kept, key=lambda r: r[0])]


def license_statements(documents: DataFrame, notices: dict[str, list[str]] | None = None,
                       differing: float = 0.1) -> DataFrame:
    """``(doc_id, line, license, saved, differences, statement)`` for each
    license statement: the wording of a template, or a license in an SPDX tag.

    ``statement`` has the lines over which it runs, and ``line`` is the first.
    ``saved`` is the share of their compressed size that the template saves
    (null for a tag), and ``differences`` lists words missing (-) or added (+) against it, which
    are at most ``differing`` of the template's words, or one in a short
    template, and never those that name the license. Of templates that fit the
    same words the one that saves most counts. Null and empty texts, and those
    without a match, give nothing; a statement that occurs twice is given twice.
    """
    notices = notices or NOTICES
    texts = documents.where(F.col("text").rlike(CUES)).select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def match(batches):
        finder = NoticeFinder(notices, differing)
        for batch in batches:
            rows = [{"doc_id": doc_id, **row} for doc_id, text in zip(*(c.to_pylist() for c in batch.columns))
                    for row in finder.find(text)]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("doc_id", pa.int64()), ("line", pa.int32()), ("license", pa.string()), ("saved", pa.float64()),
                ("differences", pa.list_(pa.string())), ("statement", pa.string())]))

    return texts.mapInArrow(match, "doc_id long, line int, license string, saved double, differences array<string>, "
                                   "statement string")
