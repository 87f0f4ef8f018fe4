"""Licence notices in documents, by matching statistics over a generalised suffix automaton.

The automaton accepts every run of words of every licence template.  Streaming a document through it
gives, at each word, the longest run of template words that ends there.  Runs that follow each other
in a template are chained across small gaps; a chain that covers most of a template is a notice.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, LongType, StringType, StructField

from tessera.llm.frames import add_columns, utf8

#: Phrases that name a licence by themselves.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Opening words of common licence notices.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license": "apache-2",
    "this work is licensed under a creative commons attribution noncommercial 4 0 international license": "cc-by-nc",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by",
    "licensed under the gnu general public license version 3": "gpl-3",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2",
}
#: Bytes that end a word become spaces, A-Z become a-z; digits and everything beyond ASCII stay.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
LEAST_RUN = 3
GAP = 3


def licence_words(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


class SuffixAutomaton:
    """All runs of words of several templates, with the places where each run ends."""

    def __init__(self, templates: list[list[int]]) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends: list[set[tuple[int, int]]] = [set()]
        for number, words in enumerate(templates):
            last = 0
            for place, word in enumerate(words):
                last = self._extend(last, word, ends)
                ends[last].add((number, place))
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            ends[self.link[state]] |= ends[state]
        # For each state, where its run and the shorter runs it ends in stand, with their lengths.
        self.places: list[list[tuple[int, int, int]]] = []
        for state in range(len(self.link)):
            found: dict[tuple[int, int], int] = {}
            while state > 0 and self.length[state] >= LEAST_RUN:
                for end in sorted(ends[state]):
                    found.setdefault(end, self.length[state])
                state = self.link[state]
            self.places.append([(*end, longest) for end, longest in found.items()])

    def _state(self, length: int, ends: list[set[tuple[int, int]]]) -> int:
        self.next.append({})
        self.link.append(0)
        self.length.append(length)
        ends.append(set())
        return len(self.link) - 1

    def _split(self, state: int, word: int, ends: list[set[tuple[int, int]]]) -> int:
        """The state of exactly the run that extends ``state`` by ``word``."""
        old = self.next[state][word]
        if self.length[old] == self.length[state] + 1:
            return old
        new = self._state(self.length[state] + 1, ends)
        self.next[new], self.link[new], self.link[old] = dict(self.next[old]), self.link[old], new
        while state >= 0 and self.next[state].get(word) == old:
            self.next[state][word] = new
            state = self.link[state]
        return new

    def _extend(self, last: int, word: int, ends: list[set[tuple[int, int]]]) -> int:
        if word in self.next[last]:
            return self._split(last, word, ends)
        new = self._state(self.length[last] + 1, ends)
        state = last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        self.link[new] = self._split(state, word, ends) if state >= 0 else 0
        return new


class LicenceScanner:
    """Finds the phrases and notices of a set of templates in lists of words."""

    def __init__(self, phrases: dict[str, str], notices: dict[str, str]) -> None:
        texts = [licence_words(t.encode()) for t in [*phrases, *notices]]
        self.labels = [*phrases.values(), *notices.values()]
        self.phrases = len(phrases)
        self.sizes = [len(words) for words in texts]
        self.ids = {word: n for n, word in enumerate(sorted({w for words in texts for w in words}), 1)}
        self.automaton = SuffixAutomaton([[self.ids[w] for w in words] for words in texts])

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], dict[int, float]]:
        """((place, template) of every whole phrase, best cover of each template that has one)."""
        get, automaton = self.ids.get, self.automaton
        ids = [get(w, 0) for w in words]
        whole: list[tuple[int, int]] = []
        chains: dict[int, tuple[int, int, int]] = {}
        best: dict[int, float] = {}
        state = size = 0
        for at, word in enumerate(ids):
            if not word:
                state = size = 0
                continue
            while state and word not in automaton.next[state]:
                state = automaton.link[state]
                size = automaton.length[state]
            state = automaton.next[state].get(word, 0)
            size = size + 1 if state else 0
            if size < LEAST_RUN:
                continue
            for template, place, longest in automaton.places[state]:
                run = min(size, longest)
                if template < self.phrases and place == self.sizes[template] - 1 and run > place:
                    whole.append((at - place, template))
                covered, last_at, last_place = chains.get(template, (0, -GAP - 2, -1))
                if at - last_at == 1 and place == last_place + 1:
                    covered += 1
                elif at - run - last_at <= GAP and last_place <= place - run <= last_place + GAP:
                    covered += run
                elif covered <= run or at - last_at > GAP + LEAST_RUN:
                    covered = run
                else:
                    continue
                chains[template] = (covered, at, place)
                best[template] = max(best.get(template, 0.0), min(1.0, covered / self.sizes[template]))
        return whole, best


def scan_licences(
    docs: DataFrame, text: str = "text", phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
    cover: float = 0.8,
) -> DataFrame:
    """``docs`` with the licences that each text names, in place of the text.

    Adds ``n_words``, ``n_base`` (places where a phrase stands whole), ``first_word`` and ``last_word``
    (the first and last of these places, else null), ``base_labels`` (their licences), ``labels`` (also
    those of notices of which at least ``cover`` is there) and ``score`` (the best cover, 0 to 1).
    Labels are distinct, sorted and joined by commas.  A null or empty text has no words, no labels and
    score 0; repeated rows get equal results; input columns named like a new one are replaced.
    """
    scanner = LicenceScanner(phrases, notices)
    column = docs.columns.index(text)
    fields = [
        StructField("n_words", LongType()), StructField("n_base", LongType()), StructField("first_word", LongType()),
        StructField("last_word", LongType()), StructField("base_labels", StringType()),
        StructField("labels", StringType()), StructField("score", DoubleType()),
    ]

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        rows = []
        for data in utf8(batch.column(column)):
            words = licence_words(data)
            whole, best = scanner.scan(words)
            base = {scanner.labels[t] for _, t in whole}
            more = {scanner.labels[t] for t, share in best.items() if share >= cover}
            places = [p for p, _ in whole]
            rows.append((
                len(words), len(places), min(places, default=None), max(places, default=None),
                ",".join(sorted(base)), ",".join(sorted(base | more)), max(best.values(), default=0.0),
            ))
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
        return [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]

    return add_columns(docs, fields, compute, drop=(text,))
