"""Best-fit-decreasing packing of tokenised documents into fixed-length sequences.

Pieces are placed from the longest to the shortest, each into the open
sequence with the least room that still holds it; a segment tree over the
remaining room finds that sequence.  Pieces of one length are alike, so the
plan only needs their number per length: at most one count per possible
length reaches the driver, whatever the size of the corpus.  Every piece then
takes its own place in that plan by its rank among the pieces of its length.

NULL and empty texts are one piece that holds only the end marker.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bgpscope.llm.passages import ranges

SEQUENCE_TOKENS = 2048
RANK_PARTS = 1024
#: New words that are encoded as one text; the tokenizer takes more time per word in long ones.
JOINED_WORDS = 100
#: Words that the tokenizer holds at a time, which takes it far more memory than their ids do.
GIVEN_WORDS = 100 * JOINED_WORDS
#: Texts whose ids are laid out at a time.
JOINED_TEXTS = 500
#: A control character that the tokenizer gives a token of its own.
MARK = "\x1e"
#: Letters, then perhaps punctuation.
SIMPLE_WORD = "^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<tail>[!-&(-/:;?]*)$"
#: Tokenizers with these rules take a simple word as two, its letters in lower case and its punctuation.
SIMPLE_RULES = [
    [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}],
    [{"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}, "behavior": "Removed", "invert": True},
     {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]]


def distinct_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words, each word's number among them, and where each text's words start and end."""
    split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
    words = split.flatten().dictionary_encode()
    return words.dictionary, np.asarray(words.indices), np.concatenate([[0], np.cumsum(np.asarray(pc.list_value_length(split)))])


class WordEncoder:
    """Encodes texts with a tokenizer that never joins text across white space.

    Each distinct word of a batch is encoded once.  Where the tokenizer ignores
    case and splits off punctuation, the spellings of a word count as one.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.normalizer = self.tokenizer.normalizer
        vocabulary = self.tokenizer.get_vocab()
        self.marks, self.ends = np.zeros((2, max(vocabulary.values()) + 1), dtype=bool)
        if len(mark := self._ids(MARK)) == 1:
            self.marks[mark] = True
        parts = json.loads(tokenizer_json)
        rules = [(parts["normalizer"] or {}).get("normalizers"), (parts["pre_tokenizer"] or {}).get("pretokenizers")]
        end = parts["model"].get("end_of_word_suffix")
        self.letters = False
        if rules == SIMPLE_RULES and end and all("<" in token["content"] for token in parts["added_tokens"]):
            self.letters = True
            self.ends[[number for token, number in vocabulary.items() if token.endswith(end)]] = True

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")

    def _coded(self, words: pa.Array, letters: bool = False) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """The ids of the words, and how many each has."""
        last, between = (self.ends, " ") if letters else (self.marks, f" {MARK} ")
        found, lengths = [], []
        # Letters in lower case need no normalisation, which takes half of the time.
        self.tokenizer.normalizer = None if letters else self.normalizer
        for start in range(0, len(words), GIVEN_WORDS):
            given = words[start:start + GIVEN_WORDS].to_pylist()
            groups = [given[at:at + JOINED_WORDS] for at in range(0, len(given), JOINED_WORDS)]
            for some, code in zip(groups, self.tokenizer.encode_batch_fast([between.join([*g, ""]) for g in groups], add_special_tokens=False)):
                ids = np.array(code.ids, dtype="<u4")
                cuts = np.flatnonzero(last[ids])
                if len(cuts) != len(some):
                    each = [self._ids(word) for word in some]
                    found.append(np.concatenate(each))
                    lengths.append(np.array([len(ids) for ids in each]))
                    continue
                found.append(ids if letters else ids[~last[ids]])
                lengths.append(np.diff(cuts, prepend=-1) - (not letters))
        return found, lengths

    def encode(self, texts: pa.Array, end_id: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For some texts at a time: their ids, each text's followed by ``end_id``, and where each text starts and ends."""
        known, codes, bounds = distinct_words(texts)
        simple = pc.extract_regex(known, SIMPLE_WORD) if self.letters else pa.nulls(len(known), pa.struct({"letters": pa.string(), "tail": pa.string()}))
        letters = pc.utf8_lower(pc.struct_field(simple, "letters")).dictionary_encode()
        tails = pc.struct_field(simple, "tail").dictionary_encode()
        parts = [self._coded(letters.dictionary, letters=True), self._coded(tails.dictionary), self._coded(known.filter(simple.is_null()))]
        # Part 0 is nothing, part 1 the end of a text; then come letters, punctuation and all other words.
        ids = np.concatenate([np.array([end_id], dtype="<u4"), *(x for found, _ in parts for x in found)])
        lengths = np.concatenate([[0, 1], *(x for _, n in parts for x in n)]).astype(np.int64)
        starts = np.cumsum(lengths) - lengths
        other = np.asarray(simple.is_null())
        of_word = np.zeros((len(known), 2), dtype=np.int64)
        of_word[~other, 0] = np.asarray(letters.indices.drop_null()) + 2
        of_word[~other, 1] = np.asarray(tails.indices.drop_null()) + 2 + len(letters.dictionary)
        of_word[other, 0] = np.arange(other.sum()) + 2 + len(letters.dictionary) + len(tails.dictionary)
        del parts, simple, letters, tails
        for at in range(0, len(texts), JOINED_TEXTS):
            until = bounds[at:at + JOINED_TEXTS + 1]
            ends = 2 * (until[1:] - until[0])
            laid = np.insert(of_word[codes[until[0]:until[-1]]].reshape(-1), ends, 1)
            sums = np.concatenate([[0], np.cumsum(lengths[laid])])
            yield ids[ranges(starts[laid], lengths[laid])], sums[np.concatenate([[0], ends + np.arange(1, len(until))])]


_encoders: dict[int, WordEncoder] = {}


def token_pieces(documents: DataFrame, tokenizer_file: str, sequence_tokens: int = SEQUENCE_TOKENS,
                 end_id: int = 0, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenise each document, end it with ``end_id`` and cut it where it exceeds a sequence.

    Returns ``doc_id, piece, start, length, ids`` with the ids as little-endian
    unsigned 32-bit numbers.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()

    @F.arrow_udf("array<binary>")
    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Tasks already keep all cores busy, and each thread of the tokenizer would hold memory of its own.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        key = hash(tokenizer_json)
        if key not in _encoders:
            _encoders[key] = WordEncoder(tokenizer_json)
        for texts in batches:
            for ids, bounds in _encoders[key].encode(texts, end_id):
                counts = -(-np.diff(bounds) // sequence_tokens)
                first = np.cumsum(counts) - counts
                cuts = np.repeat(bounds[:-1], counts) + (np.arange(counts.sum()) - np.repeat(first, counts)) * sequence_tokens
                offsets = (4 * np.append(cuts, bounds[-1])).astype(np.int32)
                cut = pa.Array.from_buffers(pa.binary(), len(cuts), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
                yield pa.ListArray.from_arrays(pa.array(np.append(first, len(cuts)), pa.int32()), cut)
            pa.default_memory_pool().release_unused()

    return (documents.select(F.col(id_column).alias("doc_id"),
                             F.posexplode(pieces(F.coalesce(F.col(text_column), F.lit("")))).alias("piece", "ids"))
            .select("doc_id", "piece", (F.col("piece").cast("long") * sequence_tokens).alias("start"),
                    (F.octet_length("ids") / 4).cast("long").alias("length"), "ids"))


class RoomTree:
    """Segment tree over the remaining room of open sequences."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.any = [False] * (2 * self.leaves)
        self.open: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def _mark(self, room: int) -> None:
        at = room + self.leaves
        self.any[at] = bool(self.open[room])
        while at > 1:
            at //= 2
            self.any[at] = self.any[2 * at] or self.any[2 * at + 1]

    def put(self, room: int, first: int, number: int) -> None:
        """Add ``number`` sequences from ``first`` on that all have this room left."""
        if room and number:
            self.open[room].append((first, number))
            self._mark(room)

    def take_tightest(self, length: int) -> tuple[int, int, int] | None:
        """Remove some sequences with the least room of at least ``length``."""
        at = length + self.leaves
        while not self.any[at]:
            while at % 2:  # a right child: nothing further right below this parent
                at //= 2
            if not at:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at if self.any[2 * at] else 2 * at + 1
        room = at - self.leaves
        first, number = self.open[room].pop()
        self._mark(room)
        return room, first, number


def plan_sequences(counts: dict[int, int], sequence_tokens: int) -> pd.DataFrame:
    """Best-fit-decreasing plan for ``{length: number of pieces}``.

    Each row places the pieces of one length from rank ``rank`` on: ``each`` of
    them side by side per sequence, from sequence ``first`` and ``offset`` on.
    """
    tree, rows, unused = RoomTree(sequence_tokens), [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            found = tree.take_tightest(length)
            if found is None:
                number = -(-left // (sequence_tokens // length))
                found = (sequence_tokens, unused, number)
                unused += number
            room, first, number = found
            each = room // length
            full = min(number, left // each)
            rows.append((length, rank, first, each, sequence_tokens - room))
            tree.put(room - each * length, first, full)
            placed, used = full * each, full
            if full < number and left > placed:  # the last pieces don't fill their sequence's share
                tree.put(room - (left - placed) * length, first + full, 1)
                placed, used = left, full + 1
            tree.put(room, first + used, number - used)
            rank, left = rank + placed, left - placed
    return pd.DataFrame(rows, columns=["length", "rank", "first", "each", "offset"])


def pack_pieces(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place pieces (``doc_id, piece, length``) into as few sequences as best fit finds.

    Adds ``sequence_id`` and ``offset``; the pieces of a sequence follow each
    other from offset 0 without gaps.
    """
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_PARTS))).checkpoint()
    sizes = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_sequences(counts, sequence_tokens)
    keys = plan["length"].to_numpy(dtype=np.int64) * (1 << 48) + plan["rank"].to_numpy(dtype=np.int64)
    order = np.argsort(keys)
    keys, columns = keys[order], {c: plan[c].to_numpy(dtype=np.int64)[order] for c in ("rank", "first", "each", "offset")}

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        row = np.searchsorted(keys, length.to_numpy() * (1 << 48) + rank.to_numpy(), side="right") - 1
        ahead = rank.to_numpy() - columns["rank"][row]
        each = columns["each"][row]
        return pd.DataFrame({"sequence_id": columns["first"][row] + ahead // each,
                             "offset": columns["offset"][row] + ahead % each * length.to_numpy()})

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece")) - 1
    ranked = pieces.withColumn("within", within).join(bases, ["length", "part"])
    return (ranked.withColumn("place", place("length", F.col("base") + F.col("within")))
            .select(*[c for c in pieces.columns if c != "part"], "place.*"))


def packed_sequences(placed: DataFrame) -> DataFrame:
    """The sequences themselves, from placed pieces that still have their ``ids``.

    Returns ``sequence_id, length, ids, pieces``; ``pieces`` tells which part
    of which document stands where (``offset, length, doc_id, piece, start``).
    """
    pieces = F.array_sort(F.collect_list(F.struct("offset", "length", "doc_id", "piece", "start", "ids")))
    ids = F.unhex(F.array_join(F.transform("parts", lambda p: F.hex(p["ids"])), ""))
    return (placed.groupBy("sequence_id").agg(pieces.alias("parts"))
            .select("sequence_id", F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + p["length"]).alias("length"),
                    ids.alias("ids"), F.transform("parts", lambda p: p.dropFields("ids")).alias("pieces")))
