"""Benchmark decontamination with one Aho-Corasick automaton.

A benchmark window is a run of ten words.  Every such run holds one whole
block out of the item's words 1-5, 6-10, 11-15 and so on, so the automaton only
holds these blocks: one node for each character of the benchmark, not ten.  It
scans normalised text (A-Z lower-cased, one space between words); around each
block found, the hashes of the text's runs of ten words are looked up among
those of the benchmark.  Matches are mapped back to the original text.

A word is a run of ASCII letters and digits and of non-ASCII characters.  NULL
texts have no words; benchmark items without words match nothing; items with
fewer words than a window are one shorter window.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bgpscope.llm import hashing

WINDOW_WORDS = 10
#: Benchmark text, about, that one pass over the documents looks for.  Every task holds its automaton.
PASS_BYTES = 8_000_000
TO_WORDS = bytes((b + 32 if 65 <= b <= 90 else b) if chr(b).isascii() and chr(b).isalnum() or b >= 0x80 else 0x20
                 for b in range(256))
HITS = ("n_words long, n_hit long, items array<long>, span_starts array<long>, span_ends array<long>, "
        "first_words array<long>, last_words array<long>")


class Words:
    """The words of a text, joined by single spaces."""

    def __init__(self, plain: bytes):
        tokens = plain.split()
        self.text = b" " + b" ".join(tokens) + b" "
        self.lengths = np.fromiter(map(len, tokens), dtype=np.int64, count=len(tokens))
        self.ends = np.cumsum(self.lengths + 1)

    def __len__(self) -> int:
        return len(self.ends)

    def run(self, first: int, number: int) -> str:
        """Some words with the spaces around them, one character per byte."""
        return self.text[self.ends[first] - self.lengths[first] - 1:self.ends[first + number - 1] + 1].decode("latin-1")

    def hashes(self, first: np.ndarray, number: int) -> np.ndarray:
        """Hashes of the runs of ``number`` words that start at the given words."""
        prefix = hashing.prefix_hashes(np.frombuffer(self.text, dtype=np.uint8))
        return hashing.mix(hashing.span_hashes(prefix, self.ends[first] - self.lengths[first], self.ends[first + number - 1]))


class Benchmark:
    """Finds the windows of benchmark items in texts."""

    def __init__(self, items: list[tuple[int | None, str]], window: int = WINDOW_WORDS):
        self.window, self.block = window, (window + 1) // 2
        self.ids = [item for item, _ in items]
        self.short: list[tuple[int, set[int]]] = [(0, set())]
        numbers: dict[str, int] = {}
        blocks: set[str] = set()
        hashes, owners = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)]
        for owner, (_, text) in enumerate(items):
            words = Words(text.encode().translate(TO_WORDS))
            if len(words) >= window:
                blocks.update(words.run(i, self.block) for i in range(0, len(words) - self.block + 1, self.block))
                hashes.append(np.unique(words.hashes(np.arange(len(words) - window + 1), window)))
                owners.append(np.full(len(hashes[-1]), owner))
            elif len(words):
                number = numbers.setdefault(words.run(0, len(words)), len(self.short))
                if number == len(self.short):
                    self.short.append((len(words), set()))
                self.short[number][1].add(owner)
        self.hashes = np.concatenate(hashes)
        order = np.argsort(self.hashes, kind="stable")
        self.hashes, self.owners = self.hashes[order], np.concatenate(owners)[order]
        # A pattern's value: twice the number of the short item it is, plus one if it is a block.
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for pattern in blocks | numbers.keys() or {"\n"}:  # a line break occurs in no normalised text
            self.automaton.add_word(pattern, 2 * numbers.get(pattern, 0) + (pattern in blocks))
        self.automaton.make_automaton()

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray, set[int]]:
        """First words and numbers of words of all windows in a text, and the items they belong to."""
        found = np.array(list(self.automaton.iter(words.text.decode("latin-1"))), dtype=np.int64).reshape(-1, 2)
        last, value = np.searchsorted(words.ends, found[:, 0]), found[:, 1]
        owners: set[int] = set()
        sizes = np.array([self.short[v][0] for v in (value >> 1).tolist()], dtype=np.int64)
        for v in set((value >> 1).tolist()):
            owners |= self.short[v][1]
        firsts, sizes = (last - sizes + 1)[sizes > 0], sizes[sizes > 0]
        near = np.unique((last[value % 2 == 1] - self.block + 1)[:, None] - np.arange(self.window - self.block + 1))
        near = near[(near >= 0) & (near <= len(words) - self.window)]
        if len(near):
            hashes = words.hashes(near, self.window)
            low, high = (np.searchsorted(self.hashes, hashes, side) for side in ("left", "right"))
            near, low, high = near[low < high], low[low < high], high[low < high]
            for a, b in set(zip(low.tolist(), high.tolist())):
                owners.update(self.owners[a:b].tolist())
            firsts, sizes = np.concatenate([firsts, near]), np.concatenate([sizes, np.full(len(near), self.window)])
        return firsts, sizes, {self.ids[x] for x in owners} - {None}


def scan(text: str, benchmark: Benchmark, first_words=(), last_words=(), items=()) -> tuple:
    """What ``HITS`` lists for one text; hits of earlier passes, if any, are added."""
    plain = text.encode().translate(TO_WORDS)
    words = Words(plain)
    firsts, sizes, new = benchmark.find(words) if len(words) else ((), (), set())
    if not len(firsts) and not len(first_words):
        return len(words), 0, [], [], [], [], []
    change = np.zeros(len(words) + 1, dtype=np.int64)
    for at, by in ((firsts, 1), (np.add(firsts, sizes), -1), (first_words, 1), (np.add(last_words, 1), -1)):
        np.add.at(change, np.asarray(at, dtype=np.int64), by)
    hit = np.cumsum(change) > 0
    edges = np.flatnonzero(np.diff(hit, prepend=False))
    first, last = edges[::2], edges[1::2] - 1
    starts, ends = hashing.word_spans(np.frombuffer(plain, dtype=np.uint8))
    characters = np.cumsum((np.frombuffer(text.encode(), dtype=np.uint8) & 0xC0) != 0x80)
    return (len(words), int(hit.sum()), sorted(new.union(items)), (characters[starts[first]] - 1).tolist(),
            characters[ends[last] - 1].tolist(), first.tolist(), last.tolist())


def finder(items: list[tuple[int | None, str]], window: int):
    """A function on columns that scans texts for some benchmark items."""
    @F.pandas_udf(HITS)
    def hits(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        benchmark = Benchmark(items, window)
        for columns in batches:
            yield pd.DataFrame([scan(row[0], benchmark, *row[1:]) for row in zip(*columns)],
                               columns=[field.split()[0] for field in HITS.split(", ")])

    return hits


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, text_column: str = "text", window_words: int = WINDOW_WORDS,
                   into: str = "hits", pass_bytes: int = PASS_BYTES) -> DataFrame:
    """Add to each document a struct ``into``, in place of any column of that name, with the benchmark windows it holds.

    Its fields: ``n_words``, ``n_hit`` (words inside any window's occurrence),
    ``items`` (ids of the items found), ``span_starts`` and ``span_ends``
    (character positions of the maximal hit passages in the original text), and
    ``first_words`` and ``last_words`` (the same passages by number of word).

    A benchmark of more than about ``pass_bytes`` is looked for in several passes.
    """
    texts = benchmark.where("text is not null").select("item_id", "text")
    passes = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // pass_bytes + 1
    text, spot = F.coalesce(F.col(text_column), F.lit("")), F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    for number in range(passes):
        items = [(r["item_id"], r["text"]) for r in texts.where(spot == number).collect()]
        none = F.array().cast("array<long>")
        known = [F.col(into)[c] if number else none for c in ("first_words", "last_words", "items")]
        documents = documents.withColumn(into, finder(items, window_words)(text, *known))
        if number < passes - 1:
            documents = documents.checkpoint()
    return documents
