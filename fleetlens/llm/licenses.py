"""Find licence texts and mentions with one automaton over all templates.

A generalised suffix automaton holds every run of words of every template.
Streaming a text through it gives, at each word, the longest run ending there
that some template holds. Short templates (names of licences) count where they
stand whole; long runs are chained, in order, into the span of a template.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.common import table

#: Names of licences and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Notices as their licences ask for them to be given, without names and years.
NOTICES = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.""",
    "apache": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.""",
    "gpl": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any
later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even
the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more
details.""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution.""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
}
#: Words of a run worth chaining, words between two runs of a chain, and the share of a notice that earns its label.
RUN, GAP, SHARE = 5, 20, 0.5

_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Runs of digits, letters and all non-ASCII characters, with A-Z as a-z."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORDS).split()


@dataclass
class State:
    length: int
    link: int = -1
    next: dict[bytes, int] = field(default_factory=dict)
    ends: set[tuple[int, int]] = field(default_factory=set)  # (template, words of it up to here)


@dataclass
class Span:
    label: str
    first: int
    last: int
    share: float


class Automaton:
    """Every run of words of ``templates`` (label, text), those of ``phrases`` to be found whole."""

    def __init__(self, phrases: dict[str, str], templates: dict[str, str]):
        self.labels = [*phrases.values(), *templates]
        texts = [words_of(t) for t in [*phrases, *templates.values()]]
        self.sizes, self.short = [len(t) for t in texts], len(phrases)
        self.states = [State(0)]
        for n, words in enumerate(texts):
            at = 0
            for i, word in enumerate(words):
                at = self._extend(at, word)
                self.states[at].ends.add((n, i + 1))
        for s in sorted(self.states[1:], key=lambda s: -s.length):
            self.states[s.link].ends |= s.ends
        # Phrases that runs of a state end in: those it holds whole, and those of the shorter runs it links to.
        self.whole: list[list[tuple[int, int]]] = [[] for _ in self.states]
        for i in sorted(range(1, len(self.states)), key=lambda i: self.states[i].length):
            s = self.states[i]
            least = self.states[s.link].length
            self.whole[i] = self.whole[s.link] + [
                (n, e) for n, e in s.ends if n < self.short and e == self.sizes[n] and least < e <= s.length]

    def _extend(self, last: int, word: bytes) -> int:
        states = self.states
        if word in states[last].next:
            known = states[last].next[word]
            return known if states[known].length == states[last].length + 1 else self._split(last, word)
        new = len(states)
        states.append(State(states[last].length + 1))
        while last >= 0 and word not in states[last].next:
            states[last].next[word] = new
            last = states[last].link
        if last < 0:
            states[new].link = 0
        else:
            known = states[last].next[word]
            exact = states[known].length == states[last].length + 1
            states[new].link = known if exact else self._split(last, word)
        return new

    def _split(self, at: int, word: bytes) -> int:
        """A state of its own for the shorter runs of the one that ``word`` leads to."""
        states = self.states
        old, new = states[at].next[word], len(states)
        states.append(State(states[at].length + 1, states[old].link, dict(states[old].next)))
        states[old].link = new
        while at >= 0 and states[at].next.get(word) == old:
            states[at].next[word] = new
            at = states[at].link
        return new

    def statistics(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """(place, state, length) of the longest run ending at each word that some template holds."""
        states, known = self.states, self.states[0].next
        at = length = 0
        for i, word in enumerate(words):
            if word not in known:
                at = length = 0
                continue
            while word not in states[at].next:
                at = states[at].link
                length = states[at].length
            at, length = states[at].next[word], length + 1
            yield i, at, length

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, str]], list[Span]]:
        """Starts and labels of all whole phrases, and the spans of notices that are chained from long runs."""
        phrases, runs, last = [], [], (-2, 0, 0)
        for i, at, length in self.statistics(words):
            for n, size in self.whole[at]:
                if size <= length:
                    phrases.append((i - size + 1, self.labels[n]))
            if last[2] >= RUN and not (i == last[0] + 1 and length == last[2] + 1):
                runs.append(last)
            last = (i, at, length)
        return phrases, self._chain(runs + [last] * (last[2] >= RUN))

    def _chain(self, runs: list[tuple[int, int, int]]) -> list[Span]:
        """Join runs that follow each other in a text and in a notice alike, at most ``GAP`` words apart."""
        done, opened = [], {}  # by notice: first and last word, end in the notice, words covered
        for end, at, length in runs:
            for n in {n for n, _ in self.states[at].ends if n >= self.short}:
                places = sorted(e for m, e in self.states[at].ends if m == n)
                first, last, reached, covered = opened.get(n, (0, -GAP - 9, 0, 0))
                # Runs may share words; those count once.
                new = [(e, min(length, end - last, e - reached)) for e in places if 0 < e - reached <= GAP + length]
                new = [x for x in new if x[1] > 0]
                if end - length - last <= GAP and new:
                    opened[n] = (first, end, new[0][0], covered + new[0][1])
                else:
                    if n in opened:
                        done.append((n, *opened[n]))
                    opened[n] = (end - length + 1, end, places[0], length)
        done += [(n, *o) for n, o in opened.items()]
        return [Span(self.labels[n], a, b, c / self.sizes[n]) for n, a, b, _, c in done if c >= SHARE * self.sizes[n]]


@cache
def licences() -> Automaton:
    """The automaton of the known names and notices, built once per process."""
    return Automaton(PHRASES, NOTICES)


def find_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``phrases`` and ``spans`` of every row of ``docs`` (doc_id, text).

    ``phrases`` are the places (from 0) and labels of licence names; ``spans``
    are notices with first and last word and the share of the notice that the
    text covers. Both are empty for null or empty texts. Rows may repeat.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        of = licences().scan
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = words_of(text)
                phrases, spans = of(words)
                rows.append((doc_id, len(words), [{"first": i, "label": x} for i, x in phrases], [vars(s) for s in spans]))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "phrases", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
            .mapInPandas(scan, "doc_id string, n_words long, phrases array<struct<first: long, label: string>>, "
                               "spans array<struct<label: string, first: long, last: long, share: double>>")
            .withColumn("doc_id", F.col("doc_id").cast(kind)))


def license_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence names and notices of every document; the score is the largest share of a name or notice found."""
    def labels(*of: str):
        return F.array_join(F.array_sort(F.array_distinct(F.concat(*[F.transform(c, lambda x: x["label"]) for c in of]))), ",")

    starts, size = F.transform("phrases", lambda p: p["first"]), F.size("phrases")
    return find_licenses(table(spark, base_dir, "documents")).select(
        "doc_id", "n_words", size.cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels("phrases").alias("base_labels"), labels("phrases", "spans").alias("labels"),
        F.when(size > 0, 1.0).otherwise(F.least(F.lit(1.0), F.coalesce(
            F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0)))).alias("score"))
