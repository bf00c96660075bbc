"""Licence scans: licence wording found in texts with a suffix automaton.

All known phrases and template texts go into one generalised suffix automaton
over their words. A text is streamed through it word by word, which gives at
every word the longest stretch of licence wording that ends there (its matching
statistics). Whole phrases are reported wherever they stand; long stretches of
a template are chained in template order into covered spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .text import map_texts, raw_texts, with_results

# Short phrases that name a licence, with the label each gives.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Opening or most telling sentences of public licence notices, by label.
TEMPLATES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0; you may not use this file "
                  "except in compliance with the License. You may obtain a copy of the License at",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, "
           "are permitted provided that the following conditions are met",
    "cc-by-nc": "Licensed under CC BY-NC 4.0",
    "cc-by-sa": "Licensed under CC BY-SA 4.0",
    "gpl-notice": "This program is free software: you can redistribute it and/or modify it under "
                  "the terms of the GNU General Public License as published by the Free Software "
                  "Foundation",
    "gpl-3.0": "This work is licensed under the GNU General Public License, version 3",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
           "software and associated documentation files, to deal in the Software without "
           "restriction",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, "
               "v. 2.0",
}

# Lower-cases A-Z and turns every ASCII character that is no letter or digit
# into a space; other bytes (all non-ASCII characters) belong to words.
_WORDS = bytes(
    b if b >= 0x80 or 48 <= b <= 57 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32
    for b in range(256))
_BLOCK = 1 << 20


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_WORDS).split()


def _word_blocks(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in blocks, so that a very long text needs little memory."""
    start = 0
    while len(text) - start > _BLOCK:
        block = text[start:start + _BLOCK].translate(_WORDS)
        cut = block.rfind(b" ")
        if cut < 0:  # one word longer than a block
            break
        yield block[:cut].split()
        start += cut + 1
    yield words_of(text[start:])


class LicenceAutomaton:
    """Generalised suffix automaton over the words of phrases and templates.

    ``min_words`` is the shortest stretch that counts towards a template,
    ``min_cover`` the part of a template that must be found to report it and
    ``max_gap`` the words that may lie between two chained stretches.
    """

    def __init__(self, phrases: dict[str, str], templates: dict[str, str],
                 min_words: int = 4, min_cover: float = 0.6, max_gap: int = 8):
        self.min_words, self.min_cover, self.max_gap = min_words, min_cover, max_gap
        self.vocabulary: dict[bytes, int] = {}
        self._next: list[dict[int, int]] = [{}]
        self._link, self._len = [-1], [0]
        found_in: list[dict[int, int]] = [{}]
        self.labels = [*phrases.values(), *templates]
        self.sizes, self.n_phrases = [], len(phrases)
        for k, source in enumerate([*phrases, *templates.values()]):
            state = 0
            words = words_of(source.encode())
            self.sizes.append(len(words))
            for i, word in enumerate(words):
                state = self._extend(state, self.vocabulary.setdefault(
                    word, len(self.vocabulary) + 1))
                found_in += [{} for _ in range(len(self._len) - len(found_in))]
                found_in[state].setdefault(k, i + 1)
        # A state stands wherever the longer states linked to it stand.
        for state in sorted(range(1, len(self._len)), key=self._len.__getitem__, reverse=True):
            for k, end in found_in[state].items():
                found_in[self._link[state]].setdefault(k, end)
        self._found_in = found_in
        # Fewer known words in a row than this hold neither a phrase nor a stretch.
        self._least = min([min_words, *self.sizes[:self.n_phrases]])
        # Whole phrases that end wherever a state does: its own and its suffixes'.
        self._ends: list[list[int]] = [[] for _ in self._len]
        for k, phrase in enumerate(phrases):
            state = 0
            for word in words_of(phrase.encode()):
                state = self._next[state][self.vocabulary[word]]
            self._ends[state].append(k)
        for state in sorted(range(1, len(self._len)), key=self._len.__getitem__):
            self._ends[state] += self._ends[self._link[state]]

    def _extend(self, last: int, word: int) -> int:
        known = self._next[last].get(word)
        if known is not None:
            if self._len[known] == self._len[last] + 1:
                return known
            return self._split(last, word, known)
        new = self._state(self._len[last] + 1, {}, 0)
        at = last
        while at >= 0 and word not in self._next[at]:
            self._next[at][word] = new
            at = self._link[at]
        if at >= 0:
            known = self._next[at][word]
            if self._len[known] != self._len[at] + 1:
                known = self._split(at, word, known)
            self._link[new] = known
        return new

    def _split(self, at: int, word: int, known: int) -> int:
        copy = self._state(self._len[at] + 1, dict(self._next[known]), self._link[known])
        self._link[known] = copy
        while at >= 0 and self._next[at].get(word) == known:
            self._next[at][word] = copy
            at = self._link[at]
        return copy

    def _state(self, length: int, following: dict[int, int], link: int) -> int:
        self._next.append(following)
        self._len.append(length)
        self._link.append(link)
        return len(self._len) - 1

    def scan(self, text: bytes) -> tuple[int, list[tuple[int, int]], list[tuple[int, int, int, int]]]:
        """Stream one text: (words, phrase places, template stretches).

        A place is (first word, phrase); a stretch is (first word, words,
        template, its end in the template), for every stretch of at least
        ``min_words`` that cannot be made longer.
        """
        places, stretches = [], []
        follow, link, size = self._next, self._link, self._len
        total = state = length = 0

        def close(end: int) -> None:
            if length >= self.min_words:
                stretches.extend((end - length, length, k, at)
                                 for k, at in self._found_in[state].items() if k >= self.n_phrases)

        for words in _word_blocks(text):
            ids = np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int32, len(words))
            known = np.concatenate([[False], ids > 0, [False]])
            edges = np.flatnonzero(known[1:] != known[:-1]).reshape(-1, 2)
            if length and not (len(edges) and edges[0][0] == 0):
                close(total)
                state = length = 0
            # Runs of known words inside a block that are too short need no look.
            keep = (edges[:, 1] - edges[:, 0] >= self._least) | (edges[:, 0] == 0) | (edges[:, 1] == len(ids))
            for start, end in edges[keep].tolist():
                if start:
                    state = length = 0
                for i, word in enumerate(ids[start:end].tolist(), total + start):
                    if word not in follow[state]:
                        close(i)
                        while state and word not in follow[state]:
                            state = link[state]
                        length = size[state]
                    state = follow[state].get(word, 0)
                    length = length + 1 if state else 0
                    for k in self._ends[state]:
                        if length >= self.sizes[k]:
                            places.append((i + 1 - self.sizes[k], k))
                if end < len(ids):
                    close(total + end)
                    state = length = 0
            total += len(words)
        close(total)
        return total, places, stretches

    def spans(self, stretches: list[tuple[int, int, int, int]]) -> list[tuple[int, int, str, float]]:
        """Chain stretches of a template in its order: (start, end, label, cover)."""
        chains: dict[int, list[list[int]]] = {}
        for start, length, k, at in sorted(stretches):
            own = chains.setdefault(k, [])
            if own and start - own[-1][1] <= self.max_gap and at > own[-1][2]:
                chain = own[-1]
                chain[3] += min(length, at - chain[2])
                chain[1], chain[2] = start + length, at
            else:
                own.append([start, start + length, at, length])
        return sorted(
            (start, end, self.labels[k], covered / self.sizes[k])
            for k, own in chains.items() for start, end, _, covered in own
            if covered >= self.min_cover * self.sizes[k])


SCAN_FIELDS = pa.schema([
    ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
    ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()),
    ("score", pa.float64()), ("spans", pa.string())])


def _report(automaton: LicenceAutomaton, text: bytes) -> tuple:
    total, places, stretches = automaton.scan(text)
    spans = automaton.spans(stretches)
    starts = [start for start, _ in places]
    base = {automaton.labels[k] for _, k in places}
    return (total, len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted(base)), ",".join(sorted(base | {label for _, _, label, _ in spans})),
            1.0 if places else min(1.0, max((cover for *_, cover in spans), default=0.0)),
            ",".join(f"{label}:{start}:{end}" for start, end, label, _ in spans))


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  phrases: dict[str, str] | None = None,
                  templates: dict[str, str] | None = None) -> DataFrame:
    """Find licence wording in every whole text: one row per input row.

    Returns the id and ``n_words``, ``n_base`` (places of whole phrases),
    ``first_word`` and ``last_word`` (smallest and largest start of a phrase,
    else NULL), ``base_labels``, ``labels`` (with those of covered templates),
    ``score`` (1 where a whole phrase stands, else the best covered part of a
    template) and ``spans`` (``label:start:end`` in words). A NULL text counts
    as empty; repeated rows are each reported; other columns play no part. An
    empty table gives an empty result.
    """
    phrases = PHRASES if phrases is None else phrases
    templates = TEMPLATES if templates is None else templates

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = LicenceAutomaton(phrases, templates)
        for batch in batches:
            yield with_results(batch, [_report(automaton, text) for text in raw_texts(batch)],
                               SCAN_FIELDS)

    return map_texts(docs, id_col, text_col, scan, SCAN_FIELDS)
