"""Licence notices in texts, found with a suffix automaton of licence wordings.

One automaton holds every run of words of all templates and phrases. A text streams through it word by
word, which gives the matching statistics: the longest run ending at each word that stands somewhere in a
template. Long matches of one template that follow each other closely, in the text and in the template,
are chained into a span, so a notice is found although names, years or line prefixes interrupt it.
Phrases are reported wherever all their words stand consecutively.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from retailpulse.llm import tables
from retailpulse.llm.licence_wordings import PHRASES, TEMPLATES

#: Words of a match that counts for a chain, words of the text that may stand between two of its matches,
#: and share of the template that a chain has to cover.
LEAST_MATCH = 4
LARGEST_GAP = 12
LEAST_SHARE = 0.8

#: Lower case for A-Z, and a space for all else in ASCII but letters and digits.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

SPANS = T.ArrayType(T.StructType().add("label", "string").add("phrase", "boolean").add("first", "integer").add("last", "integer").add("share", "double"))


def words_of(text: str) -> list[bytes]:
    return text.encode().translate(PLAIN).split()


class Span(NamedTuple):
    """Words ``first`` to ``last`` of a text, and the share of the wording that they cover."""
    label: str
    phrase: bool
    first: int
    last: int
    share: float


class Chain(NamedTuple):
    first: int    # word of the text
    end: int      # behind the last word, in the text
    reached: int  # behind the last word, in the template
    covered: int  # words of the template


class Wordings:
    """Suffix automaton over several wordings.

    State 0 is the empty run. ``longest`` has the length of a state's longest run, ``link`` the state of
    its longest suffix that stands in more places.
    """

    def __init__(self, templates: Mapping[str, tuple[str, ...]], phrases: Mapping[str, str]):
        self.follow: list[dict[bytes, int]] = [{}]
        self.link, self.longest = [-1], [0]
        texts = [(label, False, text) for label, texts in templates.items() for text in texts]
        texts += [(label, True, text) for text, label in phrases.items()]
        #: Label of each wording, whether it is a phrase, and its number of words.
        self.wordings = [(label, phrase, len(words_of(text))) for label, phrase, text in texts]
        places: dict[int, set[tuple[int, int]]] = {}
        for number, (_, phrase, text) in enumerate(texts):
            state = 0
            for at, word in enumerate(words_of(text)):
                state = self.extended(state, word)
                if not phrase:
                    places.setdefault(state, set()).add((number, at + 1))
        by_length = sorted(range(1, len(self.link)), key=self.longest.__getitem__)
        for state in reversed(by_length):
            if self.longest[self.link[state]] >= LEAST_MATCH:
                places.setdefault(self.link[state], set()).update(places.get(state, ()))
        #: Places in templates where a state's runs end, for runs that are long enough to count.
        self.places = [sorted(places.get(state, ())) for state in range(len(self.link))]
        #: Whole wordings at the end of a state's runs, with their sizes.
        self.whole: list[list[tuple[int, int]]] = [[] for _ in self.link]
        for number, (_, _, text) in enumerate(texts):
            state = 0
            for word in words_of(text):
                state = self.follow[state][word]
            self.whole[state].append((self.wordings[number][2], number))
        for state in by_length:
            self.whole[state] += self.whole[self.link[state]]

    def new_state(self, follow: dict[bytes, int], link: int, longest: int) -> int:
        self.follow.append(follow)
        self.link.append(link)
        self.longest.append(longest)
        return len(self.link) - 1

    def split(self, before: int, word: bytes, state: int) -> int:
        """A state of its own for the runs of ``state`` that end a run of ``before`` and ``word``."""
        part = self.new_state(dict(self.follow[state]), self.link[state], self.longest[before] + 1)
        self.link[state] = part
        while before >= 0 and self.follow[before].get(word) == state:
            self.follow[before][word] = part
            before = self.link[before]
        return part

    def extended(self, last: int, word: bytes) -> int:
        """The state of the wording read so far, which ended in ``last``, with one more word."""
        known = self.follow[last].get(word)
        if known is not None:  # an earlier wording has this run
            return known if self.longest[known] == self.longest[last] + 1 else self.split(last, word, known)
        state = self.new_state({}, 0, self.longest[last] + 1)
        while last >= 0 and word not in self.follow[last]:
            self.follow[last][word] = state
            last = self.link[last]
        if last >= 0:
            known = self.follow[last][word]
            self.link[state] = known if self.longest[known] == self.longest[last] + 1 else self.split(last, word, known)
        return state

    def scan(self, words: list[bytes]) -> list[Span]:
        """The phrases and template spans in a text, in the order in which they begin."""
        chains: dict[int, list[Chain]] = {}
        found: dict[int, list[Chain]] = {}
        follow, link, longest, whole = self.follow, self.link, self.longest, self.whole
        state = length = 0
        for at, word in enumerate(words):
            after = follow[state].get(word)
            if after is None:
                if not state:
                    continue
                if length >= LEAST_MATCH:
                    self.chain(state, length, at, chains, found)
                while state and word not in follow[state]:
                    state = link[state]
                length = longest[state]
                after = follow[state].get(word)
                if after is None:
                    continue
            state, length = after, length + 1
            for size, number in whole[state]:
                if size <= length:
                    self.report(number, Chain(at + 1 - size, at + 1, size, size), found)
        if length >= LEAST_MATCH:
            self.chain(state, length, len(words), chains, found)
        spans = []
        for number, places in found.items():
            label, phrase, size = self.wordings[number]
            spans += [Span(label, phrase, place.first, place.end - 1, place.covered / size) for place in places]
        return sorted(spans, key=lambda span: (span.first, span.last, span.label))

    def chain(self, state: int, length: int, end: int, chains: dict[int, list[Chain]], found: dict[int, list[Chain]]) -> None:
        """Adds a match that ends before word ``end`` to the best chain that it can follow, in each template."""
        for number, reached in self.places[state]:
            near = [c for c in chains.get(number, ()) if end - length - c.end <= LARGEST_GAP]
            best = Chain(end - length, end, reached, length)
            for c in near:
                gain = min(end - c.end, reached - c.reached, length)
                if gain > 0 and c.covered + gain > best.covered:
                    best = Chain(c.first, end, reached, c.covered + gain)
            chains[number] = [*near, best]
            if best.covered >= LEAST_SHARE * self.wordings[number][2]:
                self.report(number, best, found)

    def report(self, number: int, place: Chain, found: dict[int, list[Chain]]) -> None:
        """Notes a place of a wording. Of overlapping places of a template, the one that covers most stays."""
        places = found.setdefault(number, [])
        if places and place.first < places[-1].end and not self.wordings[number][1]:
            place = max(places.pop(), place, key=lambda c: c.covered)
        places.append(place)


def scan(docs: DataFrame, templates: Mapping[str, tuple[str, ...]] = TEMPLATES, phrases: Mapping[str, str] = PHRASES) -> DataFrame:
    """``doc_id, n_words, spans`` for each row of ``docs(doc_id, text)``.

    Words are runs of letters, digits and characters beyond ASCII; A-Z count as lower case. ``spans`` has
    the label of each notice, whether it is a phrase, its first and last word counted from 0, and the share
    of the wording that the text holds. A null or empty text has no words and no spans; repeated rows
    are each scanned. The wordings are few and fixed, so every task builds the automaton for itself.
    """
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wordings = Wordings(templates, phrases)
        for part in parts:
            sizes, spans = [], []
            for text in part.column("text"):
                words = words_of(text.as_py())
                sizes.append(len(words))
                spans.append([span._asdict() for span in wordings.scan(words)])
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(spans, span_type)], ["doc_id", "n_words", "spans"])

    span_type = to_arrow_type(SPANS)
    texts = docs.select("doc_id", tables.whole_text().alias("text"))
    return texts.mapInArrow(batches, texts.select("doc_id").schema.add("n_words", "long").add("spans", SPANS))


def labels(spans: str = "spans", phrases_only: bool = False) -> Column:
    """The distinct labels of spans in code point order, joined by commas."""
    chosen = F.filter(spans, lambda span: span["phrase"]) if phrases_only else F.col(spans)
    return F.array_join(F.array_sort(F.array_distinct(F.transform(chosen, lambda span: span["label"]))), ",")
