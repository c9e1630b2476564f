"""License notices found by conditional compression and confirmed word by word.

A block of text that quotes a license shrinks much more when the compressor already knows that
license.  Each candidate block is compressed alone and with every template as a raw dictionary;
the templates that save most are then compared with the block's words, and the notice counts only
if its wording differs little and no number in it differs at all.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.tables import load

# Usual notices of common licenses, by SPDX identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This work is subject to the terms of the Mozilla Public License, version 2.0."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright to this work under CC0 1.0."),
]
CANDIDATE = r"(?i)licen[sc]|copyright|permission is hereby|redistribution and use"
CONFIRMED = 3
MOST_DIFFERENT = 0.15
SENTENCE = re.compile(r"[.!?]\s+")
_word = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")


@dataclass
class Notice:
    license: str
    start: int
    end: int
    saved_bytes: int
    differences: int


class Scanner:
    """Finds notices of the given (license, wording) templates in texts."""

    def __init__(self, templates: list[tuple[str, str]]):
        self.templates = [(name, _word.findall(text.lower())) for name, text in templates]
        self.plain = zstandard.ZstdCompressor(level=3, write_content_size=False)
        self.primed = [zstandard.ZstdCompressor(level=3, write_content_size=False, dict_data=zstandard.ZstdCompressionDict(
            " ".join(words).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)) for _, words in self.templates]
        self.longest = max(len(words) for _, words in self.templates)
        self.opening = re.compile(CANDIDATE)

    def notices(self, text: str) -> Iterator[Notice]:
        """Notices in a text; each starts on a line that mentions a license, and none overlap."""
        done = 0
        for hit in self.opening.finditer(text):
            if hit.start() < done:
                continue
            line = max(done, text.rfind("\n", 0, hit.start()) + 1)
            # A notice begins with its line or, inside a paragraph, with its sentence.
            sentence = max((m.end() for m in SENTENCE.finditer(text, line, hit.start())), default=line)
            for begin in dict.fromkeys([line, sentence]):
                if found := self._match(text, begin):
                    done = found.end
                    yield found
                    break

    def _match(self, text: str, begin: int) -> Notice | None:
        words = []
        for m in _word.finditer(text, begin):
            words.append(m)
            if len(words) > self.longest:
                break
        ranked = []
        for i, (_, wording) in enumerate(self.templates):
            block = " ".join(m[0].lower() for m in words[:len(wording)]).encode()
            ranked.append((len(self.plain.compress(block)) - len(self.primed[i].compress(block)), i))
        best = None
        # Savings count as shares of the template, or long templates would win by length alone.
        ranked.sort(key=lambda r: (-r[0] / len(" ".join(self.templates[r[1]][1])), r[1]))
        for saved, i in ranked[:CONFIRMED]:
            name, wording = self.templates[i]
            part = words[:len(wording)]
            differences = _differences(wording, [m[0].lower() for m in part])
            if saved > 0 and differences is not None and (best is None or differences < best.differences):
                best = Notice(name, part[0].start(), part[-1].end(), saved, differences)
        return best


def _differences(wording: list[str], found: list[str]) -> int | None:
    """Words that differ, or None when too many do or any holding a digit does."""
    changed = [op for op in SequenceMatcher(None, wording, found, autojunk=False).get_opcodes() if op[0] != "equal"]
    count = sum(max(b - a, d - c) for _, a, b, c, d in changed)
    numbers = any(any(ch.isdigit() for ch in w) for _, a, b, c, d in changed for w in wording[a:b])
    return None if numbers or count > MOST_DIFFERENT * len(wording) else count


def license_notices(docs: DataFrame, templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """Every license notice in the whole texts of ``docs(doc_id, text)``.

    One row a notice: ``doc_id``, ``license``, ``start`` and ``end`` (characters), ``saved_bytes`` (by
    which the template shrinks the block) and ``differences`` (words that differ from it).  Texts
    without a notice, null ones included, have no row.  Repeated rows give repeated notices.
    """
    wordings = templates or TEMPLATES

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(wordings)
        for batch in batches:
            rows = [{"doc_id": doc_id, **vars(notice)} for doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text")))
                    for notice in scanner.notices(text)]
            yield pa.RecordBatch.from_pylist(rows, schema=kind)

    kind = pa.schema([("doc_id", pa.int64()), ("license", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                      ("saved_bytes", pa.int32()), ("differences", pa.int32())])
    candidates = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return candidates.filter(F.col("text").rlike(CANDIDATE)).mapInArrow(
        scan, "doc_id long, license string, start int, end int, saved_bytes int, differences int")


def scan_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in all documents of the ``documents`` table."""
    return license_notices(load(spark, data_dir, "documents"))
