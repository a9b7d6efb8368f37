"""Find licence notices by phrases and by templates with optional and replaceable parts.

A template is compiled to a small automaton over words. Optional parts may be
left out, replaceable parts take any words up to a limit, and all other wording
must match exactly. Only texts that contain the longest fixed run of words of a
template are tried against it.

Words are runs of digits, ASCII letters (case ignored) and all non-ASCII
characters. Null and empty texts have no words and no labels. Repeated rows are
scanned each. Columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_GNU = """under the <<optional>>terms of the<<end>> GNU {} <<optional>>as published by the Free Software Foundation<<end>>
    <<optional>>either<<end>> version {}"""
_BSD_START = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions
    are met <<any 1>> Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer
    <<any 1>> Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
    documentation and/or other materials provided with the distribution """
_BSD_NAMES = """<<any 1>> Neither the name of <<any 12>> nor the names of its contributors may be used to endorse or promote products derived from
    this software without specific prior written permission """
_BSD_END = """This software is provided by <<any 12>> "as is" and any express or implied warranties, including, but not limited to, the implied
    warranties of merchantability and fitness for a particular purpose are disclaimed. In no event shall <<any 12>> be liable for any direct,
    indirect, incidental, special, exemplary, or consequential damages (including, but not limited to, procurement of substitute goods or services;
    loss of use, data, or profits; or business interruption) however caused and on any theory of liability, whether in contract, strict liability,
    or tort (including negligence or otherwise) arising in any way out of the use of this software, even if advised of the possibility of such damage"""

TEMPLATES = {
    "agpl-3.0": _GNU.format("Affero General Public License", 3),
    "apache-2.0": "Licensed under the Apache License <<optional>>Version<<end>> 2.0",
    "bsd-2-clause": _BSD_START + _BSD_END,
    "bsd-3-clause": _BSD_START + _BSD_NAMES + _BSD_END,
    "cc-by-4.0": "Licensed under <<optional>>a<<end>> <<optional>>the<<end>> CC BY 4.0",
    "cc-by-nc-4.0": "Licensed under <<optional>>a<<end>> <<optional>>the<<end>> CC BY NC 4.0",
    "cc-by-sa-4.0": "Licensed under <<optional>>a<<end>> <<optional>>the<<end>> CC BY SA 4.0",
    "gpl-2.0": _GNU.format("General Public License", 2),
    "gpl-3.0": _GNU.format("General Public License", 3),
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
        is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
        The software is provided "as is" and <<any 8>> disclaims all warranties with regard to this software including all implied warranties of
        merchantability and fitness. In no event shall <<any 8>> be liable for any special, direct, indirect, or consequential damages or any damages
        whatsoever resulting from loss of use, data or profits, whether in an action of contract, negligence or other tortious action, arising out of
        or in connection with the use or performance of this software""",
    "lgpl-2.1": _GNU.format("Lesser General Public License", 2.1),
    "lgpl-3.0": _GNU.format("Lesser General Public License", 3),
    "mit": "<<optional>>Copyright <<any 12>><<end>> Released under the MIT License",
    "mit-text": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
        <<optional>>and associated documentation files<<end>> (the <<any 2>>), to deal in the <<any 2>> without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the <<any 2>>, and to permit persons
        to whom the <<any 2>> is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice
        <<optional>>(including the next paragraph)<<end>> shall be included in all copies or substantial portions of the <<any 2>>.
        The <<any 2>> is provided "as is", without warranty of any kind, express or implied, including but not limited to the warranties of
        merchantability, fitness for a particular purpose and noninfringement. In no event shall <<any 12>> be liable for any claim, damages or other
        liability, whether in an action of contract, tort or otherwise, arising from, out of or in connection with the <<any 2>> or the use or other
        dealings in the <<any 2>>""",
    "mpl-2.0": "subject to the terms of the Mozilla Public License <<any 1>> 2.0",
}
"""Notices by label. Between << and >> stand: optional ... end, and the most words that may replace a part."""

_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_FOLD).split()


class Template(NamedTuple):
    """Automaton over words: state k reads ``words[k]`` (None: any word) and goes to k + 1; ``skips`` read nothing."""

    words: list[bytes | None]
    skips: dict[int, list[int]]
    fixed: bytes

    @classmethod
    def compile(cls, markup: str) -> Template:
        words, skips, open_parts, runs = [], {}, [], []
        for part in re.split(r"<<(.*?)>>", markup):
            if part == "optional":
                open_parts.append(len(words))
            elif part == "end":
                skips.setdefault(open_parts.pop(), []).append(len(words))
            elif part.startswith("any "):
                first, count = len(words), int(part[4:])
                words += [None] * count
                for state in range(first, first + count):
                    skips.setdefault(state, []).append(first + count)
            else:
                words += words_of(part)
                if not open_parts:
                    runs.append(b" ".join(words_of(part)))
        return cls(words, skips, max(runs, key=len))

    def _reach(self, state: int) -> set[int]:
        found, left = set(), [state]
        while left:
            state = left.pop()
            if state not in found:
                found.add(state)
                left += self.skips.get(state, [])
        return found

    def search(self, words: list[bytes]) -> int | None:
        """Start of the first place where the template matches."""
        active: dict[int, int] = {}
        for at, word in enumerate(words):
            for state in self._reach(0):
                active.setdefault(state, at)
            moved: dict[int, int] = {}
            for state, start in active.items():
                if state < len(self.words) and self.words[state] in (None, word):
                    for reached in self._reach(state + 1):
                        moved[reached] = min(start, moved.get(reached, start))
            if len(self.words) in moved:
                return moved[len(self.words)]
            active = moved
        return None


def _places(joined: bytes, phrase: bytes) -> list[int]:
    """Word numbers at which a phrase starts."""
    found, at, counted, number = [], joined.find(phrase), 0, 0
    while at >= 0:
        number += joined.count(b" ", counted, at)
        counted = at
        found.append(number)
        at = joined.find(phrase, at + 1)
    return found


def find_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """Licence phrases and notices of every document.

    Returns doc_id, n_words, n_base (places of phrases), first_word and
    last_word (smallest and largest start of a phrase, from 0, or null),
    base_labels (of phrases), labels (of templates too) and score (1 for a
    whole notice, 0.5 for a phrase alone, 0 for neither).
    """
    compiled = {label: Template.compile(markup) for label, markup in templates.items()}
    spaced = {b" " + b" ".join(words_of(phrase)) + b" ": label for phrase, label in phrases.items()}

    def scan(text: str | None) -> tuple:
        words = words_of(text)
        joined = b" " + b" ".join(words) + b" "
        places = {label: _places(joined, phrase) for phrase, label in spaced.items()}
        starts = [at for found in places.values() for at in found]
        base = {label for label, found in places.items() if found}
        notices = {label for label, t in compiled.items() if b" " + t.fixed + b" " in joined and t.search(words) is not None}
        return (
            len(words), len(starts), min(starts, default=None), max(starts, default=None),
            ",".join(sorted(base)), ",".join(sorted(base | notices)), 1.0 if notices else 0.5 if base else 0.0,
        )

    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]

    def scan_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [scan(text.as_py()) for text in batch.column("text")]
            columns = zip(*found, strict=True) if found else [()] * len(names)
            arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays], names=["doc_id", *names])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan_all,
        f"doc_id {id_type}, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double",
    )


def license_scan(spark, sf_dir: str) -> DataFrame:
    """Licence labels of every document."""
    return find_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))
