"""Word runs that repeat with a short period, and texts without the repeats.

A suffix automaton of a text's words holds, in its tree of suffix links, every
run of words on one path to the root. Appending a word is an access to the
path of the text so far: its nodes get the new end as the place where they
last ended. The path falls into segments that last ended together. Where the
distance to that earlier end is no more than the segment is long, the words
form a square; squares with one start and period are one run, which grows
until its last square.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run has at least so many words and so many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4


def suffix_tree(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """The suffix automaton's states: their lengths, their links, and the state of every prefix."""
    length, link, step, prefixes = [0], [-1], [{}], []
    last = 0
    for word in words:
        new = len(length)
        length.append(length[last] + 1)
        link.append(0)
        step.append({})
        while last >= 0 and word not in step[last]:
            step[last][word] = new
            last = link[last]
        if last >= 0:
            known = step[last][word]
            if length[known] > length[last] + 1:
                # The shorter runs of the known state get a state of their own.
                split = len(length)
                length.append(length[last] + 1)
                link.append(link[known])
                step.append(step[known].copy())
                link[known] = split
                while last >= 0 and step[last].get(word) == known:
                    step[last][word] = split
                    last = link[last]
                known = split
            link[new] = known
        prefixes.append(new)
        last = new
    return length, link, prefixes


def _heavy_tops(length: list[int], link: list[int]) -> list[int]:
    """The topmost state of the heavy chain that every state lies on; a path to the root meets few chains."""
    order = np.argsort(length, kind="stable").tolist()
    size, heavy = [1] * len(length), [0] * len(length)
    for at in reversed(order[1:]):
        above = link[at]
        size[above] += size[at]
        if not heavy[above] or size[at] > size[heavy[above]]:
            heavy[above] = at
    top = list(range(len(length)))
    for at in order[1:]:
        if heavy[link[at]] == at:
            top[at] = top[link[at]]
    return top


def _squares(words: list[int]) -> Iterator[tuple[int, int, int]]:
    """(end, distance, common): ``common`` words ending at ``end`` last ended ``distance`` before, no further apart."""
    length, link, prefixes = suffix_tree(words)
    top = _heavy_tops(length, link)
    # Segments of every chain, the deepest first: length of its lowest state, and where that last ended.
    chains: dict[int, list[tuple[int, int]]] = {}
    for end, at in enumerate(prefixes):
        last = -1
        while at > 0:
            reach, segments = length[at], chains.setdefault(top[at], [])
            met, done = [], 0
            while segments and segments[-1][0] <= reach:
                met.append(segments.pop())
                done = met[-1][0]
            if segments and done < reach:
                met.append((reach, segments[-1][1]))
            # From the longest common words down; a segment may go on in the next chain.
            for common, before in reversed(met):
                if before != last and end - before <= common:
                    yield end, end - before, common
                last = before
            segments.append((reach, end))
            at = link[top[at]]


def _recurring(words: np.ndarray, size: int) -> np.ndarray:
    """Places whose next ``size`` words stand elsewhere too (equal hashes; a chance one only adds a place)."""
    hashes = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for i in range(size):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + words[i:i + len(hashes)].astype(np.uint64) + np.uint64(1)
        hashes ^= hashes >> np.uint64(29)
    ordered = np.sort(hashes)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    return np.flatnonzero(np.isin(hashes, twice)) if len(twice) else np.zeros(0, np.int64)


def runs_of(words: list[bytes], least_words: int = LEAST_WORDS,
            least_periods: int = LEAST_PERIODS) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of ``words``, by start and period.

    A run is a stretch that no neighbouring word extends, with its smallest
    period. Inside one, so many words in a row always come again a period
    away. So only stretches where such word groups recur go to the automaton.
    """
    if least_periods < 2:
        raise ValueError("a run has at least two periods")
    if len(words) < least_words:
        return []
    number = {word: i for i, word in enumerate(dict.fromkeys(words))}
    if len(number) == len(words):
        return []
    numbers = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    size = min(max(least_words, least_periods * q) - 2 * q + 1 for q in range(1, least_words + 1))
    places = _recurring(numbers, size)
    found: dict[tuple[int, int], int] = {}
    for stretch in np.split(places, np.flatnonzero(np.diff(places) > 1) + 1):
        if len(stretch) + size - 1 < least_words:
            continue
        first = int(stretch[0])
        for end, period, common in _squares(numbers[first:int(stretch[-1]) + size].tolist()):
            if common + period >= max(least_words, least_periods * period):
                found[first + end - period - common + 1, period] = common + period
    return sorted((start, length, period) for (start, period), length in found.items())


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """``words`` with only the first period of every run left."""
    if not runs:
        return words
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return [words[i] for i in np.flatnonzero(keep)]


def collapse_runs(docs: DataFrame, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``collapsed`` of every row of ``docs`` (doc_id, text).

    Words end at ASCII white space and are numbered from 0. ``runs`` are all
    periodic runs by start and period; ``collapsed`` is the text with one
    period left of each, its words joined by one space. A null or blank text
    has no words, no runs and an empty ``collapsed``. Rows may repeat.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = (text or "").encode("utf-8", "surrogatepass").split()
                runs = runs_of(words, least_words, least_periods)
                rows.append((doc_id, len(words), [dict(zip(("start", "length", "period"), r)) for r in runs],
                             b" ".join(without_repeats(words, runs)).decode("utf-8", "surrogatepass")))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
            .mapInPandas(scan, "doc_id string, n_words long, "
                               "runs array<struct<start: long, length: long, period: long>>, collapsed string")
            .withColumn("doc_id", F.col("doc_id").cast(kind)))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, its longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smaller
    period. A document without runs has nulls for the longest.
    """
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    found = F.size("runs") > 0
    return collapse_runs(docs).withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), "best.length",
        (-F.col("best.period")).alias("period"), F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(F.when(found, F.concat(lines, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
