"""Toxicity from a learned lexicon, matched with room for misspellings.

The lexicon holds words and word stems that labelled toxic documents use and
clean ones do not. Its trie is intersected with Levenshtein automata and the
product is determinised into one transition table over bytes, which then reads
all words of a batch side by side: a word is found when it is spelled like an
entry, or within one edit of a longer one. What each kind of match is worth is
learned from the same labelled sample. A match inside quotation marks or after
a reporting word counts less; further matches in the window around it count
more.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.llm.batches import map_column
from fieldwork.llm.textbytes import lowered, slices, text_buffer, words

SAMPLE_DOCS = 8000
LEXICON_TERMS = 400
STEM_CHARS = (4, 5, 6, 7)
FUZZY_CHARS = 5
WINDOW_WORDS = 12
QUOTED_WEIGHT = 0.5
# Log odds before any match, and the most that one match adds: a lone quoted term stays below even odds.
PRIOR = -4.5
MOST_EVIDENCE = 8.0

# Words that report someone else's speech.
REPORTING = ("said", "says", "quote", "quoted", "called", "word", "term", "dit", "sagte", "dijo")


@dataclass
class Automaton:
    """Transition table over bytes; ``term`` names the entry a word ending in
    a state matches (-1: none) and ``edits`` by how many edits."""

    table: np.ndarray
    term: np.ndarray
    edits: np.ndarray

    def match(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """End state of every word ``data[start:end]``; 0 is the dead state."""
        state = np.ones(len(start), np.int32)
        live, at = np.arange(len(start)), start.copy()
        while len(live):
            inside = at < end[live]
            live, at = live[inside], at[inside]
            state[live] = self.table[state[live], data[at]]
            alive = state[live] > 0
            live, at = live[alive], at[alive] + 1
        return state


def build_automaton(terms: list[tuple[str, bool]], fuzzy_from: int = FUZZY_CHARS) -> Automaton:
    """Intersect the trie of ``terms`` with Levenshtein automata of radius one.

    A term is a text and whether it is a stem; a stem matches every word that
    begins with it and allows no edits. Whole words of at least ``fuzzy_from``
    bytes allow one inserted, missing, changed or swapped byte.
    """
    children: list[dict[int, int]] = [{}]
    ends: dict[int, int] = {}
    stems: set[int] = set()
    longest: list[int] = [0]
    for index, (text, stem) in enumerate(terms):
        node, raw = 0, text.encode()
        for byte in raw:
            if byte not in children[node]:
                children.append({})
                longest.append(0)
                children[node][byte] = len(children) - 1
            node = children[node][byte]
            if not stem and len(raw) >= fuzzy_from:
                longest[node] = 1
        ends.setdefault(node, index)
        if stem:
            stems.add(node)
    longest[0] = int(any(longest))
    fuzzy_end = {node for node, index in ends.items() if len(terms[index][0].encode()) >= fuzzy_from and node not in stems}

    # A position is (trie node, edits, byte owed by a swap or -1).
    def close(positions: set) -> frozenset:
        for node, edits, owed in list(positions):
            if edits == 0 and owed < 0:
                positions.update((child, 1, -1) for child in children[node].values() if longest[child])
        return frozenset(positions)

    def step(positions: frozenset, byte: int) -> frozenset:
        out = set()
        for node, edits, owed in positions:
            if node in stems and edits == 0:
                out.add((node, 0, -1))
                continue
            if owed >= 0:
                if byte == owed:
                    out.add((node, 1, -1))
                continue
            if byte in children[node]:
                out.add((children[node][byte], edits, -1))
            if edits == 0:
                if longest[node]:
                    out.add((node, 1, -1))
                for first, child in children[node].items():
                    if longest[child]:
                        out.add((child, 1, -1))
                        if byte in children[child] and longest[children[child][byte]]:
                            out.add((children[child][byte], 1, first))
        return close(out)

    def verdict(positions: frozenset) -> tuple[int, int]:
        found = [(edits, ends[node]) for node, edits, owed in positions
                 if owed < 0 and node in ends and (edits == 0 or node in fuzzy_end)]
        edits, index = min(found, default=(0, -1))
        return index, edits

    used = sorted({byte for node in children for byte in node})
    start = close({(0, 0, -1)})
    number = {frozenset(): 0, start: 1}
    rows, queue = [np.zeros(256, np.int32)], [start]
    for positions in queue:
        other = step(positions, -1)
        for after in [other] + [step(positions, byte) for byte in used]:
            if after not in number:
                number[after] = len(number)
                queue.append(after)
        row = np.full(256, number[other], np.int32)
        row[used] = [number[step(positions, byte)] for byte in used]
        rows.append(row)
    verdicts = [verdict(p) for p in number]
    return Automaton(np.stack(rows), np.array([v[0] for v in verdicts], np.int32), np.array([v[1] for v in verdicts], np.int8))


@dataclass
class ToxicityModel:
    """The automaton and the weight of evidence of each (term, edits)."""

    automaton: Automaton
    terms: list[tuple[str, bool]]
    weight: np.ndarray
    prior: float

    def scores(self, column: pa.Array) -> np.ndarray:
        evidence = np.zeros(len(column))
        for row, index, edits, factor in _hits(self.automaton, column):
            np.maximum.at(evidence, row, self.weight[index, edits] * factor)
        return 1 / (1 + np.exp(-(self.prior + evidence)))


def _hits(automaton: Automaton, column: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """Text index, term, edits and context factor of the matches, slice by slice."""
    data, offsets = text_buffer(lowered(column))
    reports = build_automaton([(w, False) for w in REPORTING], fuzzy_from=99)
    for a, b in slices(offsets):
        part = data[offsets[a]:offsets[b]]
        found = words(part, offsets[a:b + 1] - offsets[a])
        state = automaton.match(part, found.start, found.end)
        at = np.flatnonzero(automaton.term[state] >= 0)
        if not len(at):
            continue
        row = found.row[at]
        quotes = np.cumsum(part == ord('"'))
        base = np.r_[0, quotes][offsets[row + a] - offsets[a]]
        quoted = (quotes[found.start[at]] - base) % 2 == 1
        before = np.maximum(at - 1, 0)
        told = reports.term[reports.match(part, found.start[before], found.end[before])] >= 0
        quoted |= told & (found.row[before] == row) & (before < at)
        left = np.searchsorted(at, at - WINDOW_WORDS)
        right = np.searchsorted(at, at + WINDOW_WORDS, side="right")
        left = np.maximum(left, np.searchsorted(row, row))
        right = np.minimum(right, np.searchsorted(row, row, side="right"))
        factor = np.where(quoted, QUOTED_WEIGHT, 1.0) * (1 + 0.25 * np.minimum(right - left - 1, 4))
        yield row + a, automaton.term[state[at]], automaton.edits[state[at]].astype(int), factor


def _term_documents(sample: DataFrame) -> DataFrame:
    """Per word and per stem: toxic and clean documents, and distinct words."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held: dict[tuple[str, bool], Counter] = defaultdict(Counter)
            for text, label in zip(batch["text"], batch["label"]):
                found = {w for w in "".join(c if c.isalnum() else " " for c in text.lower()).split() if not w.isdigit()}
                found = {(w, False) for w in found} | {(w[:n], True) for w in found for n in STEM_CHARS if len(w) > n}
                for term in found:
                    held[term][label] += 1
            yield pd.DataFrame({"term": [t for t, _ in held], "stem": [s for _, s in held],
                                "toxic": [c[1] for c in held.values()], "clean": [c[0] for c in held.values()]})

    return (sample.select("text", "label").mapInPandas(count, "term string, stem boolean, toxic long, clean long")
            .groupBy("term", "stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def _choose_terms(table: pd.DataFrame, most: int) -> list[tuple[str, bool]]:
    """Stems first where they add documents to their best word, then words
    that no chosen stem begins."""
    table = table.sort_values(["toxic", "term"], ascending=[False, True], kind="stable")
    best: dict[str, int] = {}
    for term, toxic in table.loc[~table["stem"], ["term", "toxic"]].itertuples(index=False):
        for n in STEM_CHARS:
            if len(term) > n:
                best[term[:n]] = max(best.get(term[:n], 0), toxic)
    stems: list[str] = []
    for term, toxic in sorted(table.loc[table["stem"], ["term", "toxic"]].itertuples(index=False), key=lambda r: (len(r[0]), -r[1], r[0])):
        if toxic >= 1.5 * best.get(term, 0) and not any(term.startswith(s) for s in stems):
            stems.append(term)
    chosen = [(t, False) for t in table.loc[~table["stem"], "term"] if not any(t.startswith(s) for s in stems)]
    return ([(s, True) for s in stems] + chosen)[:most]


def _cover(pairs: pd.DataFrame, least: int, depth: int = 3) -> list[int]:
    """Terms in order of the toxic documents that each helps to explain.

    Copies of one toxic document share its chance words as well as its abuse.
    A document that ``depth`` chosen terms explain lends no support to others,
    so chance words rarely follow the real ones into the lexicon.
    """
    exact = pairs.loc[(pairs["label"] == 1) & (pairs["edits"] == 0)]
    documents = [[depth, frozenset(terms)] for _, terms in exact.groupby("_id")["term"]]
    chosen: list[int] = []
    while True:
        support = Counter(t for left, terms in documents if left for t in terms if t not in chosen)
        if not support:
            return chosen
        best = max(support, key=lambda t: (support[t], -t))
        if support[best] < least:
            return chosen
        chosen.append(int(best))
        for document in documents:
            document[0] -= bool(document[0]) and best in document[1]


def fit_toxicity(sample: DataFrame, most_terms: int = LEXICON_TERMS) -> ToxicityModel:
    """Learn lexicon and weights from a bounded sample with ``_id``, ``text``
    and ``label`` (1: toxic).

    Without toxic documents the lexicon is empty and every text scores low.
    """
    counts = {int(r["label"]): r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = counts.get(1, 0), counts.get(0, 0)
    telling = _term_documents(sample).filter(
        (F.col("toxic") >= max(2, round(0.004 * toxic)))
        & (F.col("toxic") / F.lit(toxic + 1) > 50 * (F.col("clean") / F.lit(clean + 1))))
    terms = _choose_terms(telling.orderBy(F.desc("toxic"), "term").limit(50 * most_terms).toPandas(), most_terms)
    shared = sample.sparkSession.sparkContext.broadcast(build_automaton(terms))

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, term, edits, _ in _hits(shared.value, batch.column("text")):
                found = np.unique(np.stack([row, term, edits]), axis=1)
                yield pa.RecordBatch.from_pydict({"_id": batch.column("_id").take(pa.array(found[0])), "term": found[1],
                                                  "edits": found[2], "label": batch.column("label").take(pa.array(found[0]))})

    pairs = sample.select("_id", "text", "label").mapInArrow(matched, "_id long, term long, edits long, label int").toPandas()
    chosen = _cover(pairs, max(2, round(0.01 * toxic)))
    seen = np.zeros((max(len(terms), 1), 2, 2))
    np.add.at(seen, (pairs["term"], pairs["edits"], pairs["label"]), 1)
    seen = seen[chosen]
    ratio = np.log((seen[:, :, 1] + 0.1) / (toxic + 1)) - np.log((seen[:, :, 0] + 0.1) / (clean + 1))
    weight = np.clip(ratio, 0, MOST_EVIDENCE)
    weight[:, 1] = np.where(seen[:, 1].sum(1) > 0, weight[:, 1], 0.8 * weight[:, 0])
    terms = [terms[i] for i in chosen]
    return ToxicityModel(build_automaton(terms), terms, weight, PRIOR)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "toxicity_score") -> DataFrame:
    """Add each whole text's score from 0 to 1; above 0.5 it reads as toxic.

    Null and empty texts get the lowest score. An input column named
    ``score_col`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_column(docs, text_col, lambda column: pa.array(shared.value.scores(column), pa.float64()), score_col, "double")
