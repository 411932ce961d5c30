"""Removal of passages that repeat across documents, exact to the byte.

Every 50-byte string is found wherever it occurs.  The strings are dealt out
by an anchor inside them, the eight bytes with the least hash, so equal strings
meet in one task and neighbours that share an anchor travel as one piece of
text.  There, prefix polynomial hashes give each string's hash in constant
time; strings with equal hashes are sorted and verified byte by byte.

Documents are read in blocks.  A piece that also stands in an earlier document
of its block is settled at once, so a passage in a third of all documents costs
one piece per block.  What a block sends to a task is one compressed row.  Tasks
hold the pieces of a few megabytes of text, and treat the strings of larger ones
in several turns.

NULL texts are empty; other columns are ignored.  Rows that repeat an id count
as one document: they lose what stands in documents with smaller ids, not what
they share.  An id of NULL is neither smaller nor larger than others, so those
rows stay whole and cut nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bgpscope.llm import hashing

MATCH_BYTES = 50
ANCHOR_BYTES = 8
#: Text that is searched for anchors at a time; less than 2**24.
BLOCK_BYTES = 1 << 21
#: Text, about, whose strings meet in one task; half as many strings are compared at a time.
BUCKET_BYTES = 1 << 22
#: Strings that are hashed at a time.
HASHED_STRINGS = 1 << 19
SLOT_BITS = 24
#: Of zstandard: 4 % smaller than its default of 3 on prose, in about the same time.
PACKING_LEVEL = 5
#: Ids with several texts that are sent to all tasks; more of them are joined.
BROADCAST_IDS = 100_000
FIELDS = ("doc_id", "version", "start", "length")


def window_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from every position on."""
    n, prefix = max(len(data) - size + 1, 0), hashing.prefix_hashes(data)
    return hashing.mix((prefix[size:] - prefix[:n]) * hashing.powers(hashing.BASE_INVERSE, len(prefix))[:n])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of the given ranges, one range after the other."""
    return np.arange(lengths.sum()) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)


def same_bytes(data: np.ndarray, left: np.ndarray, right: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Whether the bytes from ``left`` and from ``right`` on are equal, for the given lengths."""
    equal = np.ones(len(left), dtype=bool)
    for i in range(lengths.max(initial=0)):
        inside = i < lengths
        equal &= ~inside | (data[np.where(inside, left + i, 0)] == data[np.where(inside, right + i, 0)])
    return equal


def pack(fields: pd.DataFrame, data: bytes = b"") -> bytes:
    """Compress pieces and their bytes: of each field the steps from row to row, their first bytes together, and so on."""
    steps = np.diff(fields[list(FIELDS)].to_numpy(dtype="<i8").T, axis=1, prepend=0).astype("<i8")
    planes = np.ascontiguousarray(steps).reshape(-1).view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(len(fields).to_bytes(8, "little") + planes.tobytes() + data, PACKING_LEVEL)


def unpack(packed: bytes) -> tuple[pd.DataFrame, bytes]:
    raw = zstandard.decompress(packed)
    n = int.from_bytes(raw[:8], "little")
    end = 8 + 8 * n * len(FIELDS)
    steps = np.ascontiguousarray(np.frombuffer(raw[8:end], dtype=np.uint8).reshape(8, -1).T).view("<i8").reshape(len(FIELDS), n)
    return pd.DataFrame(dict(zip(FIELDS, np.cumsum(steps, axis=1)))), raw[end:]


def versions(texts: DataFrame) -> DataFrame:
    """Add ``version``, which tells apart different texts with the same id; 0 where an id has one text."""
    digest = F.xxhash64("text")
    several = (texts.groupBy("doc_id").agg(F.min(digest).alias("low"), F.max(digest).alias("high")).where("low < high")
               .select("doc_id", F.lit(True).alias("several")).checkpoint())
    return (texts.join(F.broadcast(several) if several.count() <= BROADCAST_IDS else several, "doc_id", "left")
            .select("doc_id", "text", F.when(F.col("several"), digest).otherwise(F.lit(0)).alias("version")))


def anchored_pieces(data: np.ndarray, lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of strings and anchor hash of each run of ``size``-byte strings with one anchor.

    ``data`` holds texts of the given lengths; no string crosses their borders.
    """
    if len(data) < size:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    hashes = window_hashes(data, ANCHOR_BYTES)
    least = (hashes & np.uint64(2**64 - 2**24)) | np.arange(len(hashes), dtype=np.uint64)  # ties: the leftmost
    width, reach = 1, size - ANCHOR_BYTES + 1
    while width < reach:
        step = min(width, reach - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    inside = np.arange(len(least)) + size <= np.repeat(np.cumsum(lengths), lengths)[:len(least)]
    edges = np.concatenate([[0], np.flatnonzero((np.diff(least) != 0) | np.diff(inside)) + 1, [len(least)]])
    starts, counts = edges[:-1][inside[edges[:-1]]], np.diff(edges)[inside[edges[:-1]]]
    return starts, counts, hashing.mix(least[starts] >> np.uint64(24))


def deal_out(texts: list[tuple[int, int, int, bytes]], size: int, buckets: int) -> Iterator[tuple[int, bool, bytes]]:
    """What a block of texts (id, version, start, bytes) sends: bucket, whether it is settled, and packed pieces."""
    data = np.frombuffer(b"".join(t[3] for t in texts), dtype=np.uint8)
    lengths = np.array([len(t[3]) for t in texts], dtype=np.int64)
    starts, counts, anchors = anchored_pieces(data, lengths, size)
    if not len(starts):
        return
    text = np.searchsorted(np.cumsum(lengths), starts, side="right")
    document, version, offset = (np.array([t[i] for t in texts], dtype=np.int64) for i in range(3))
    pieces = pd.DataFrame({"doc_id": document[text], "version": version[text], "length": counts + size - 1,
                           "start": starts - (np.cumsum(lengths) - lengths)[text] + offset[text]})
    spans = pieces["length"].to_numpy()
    content = hashing.span_hashes(hashing.prefix_hashes(data), starts, starts + spans)
    order = np.lexsort((document[text], content))
    new = np.concatenate([[True], np.diff(content[order]) != 0])
    first = np.empty_like(order)
    first[order] = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    later = np.flatnonzero((document[text] > document[text[first]]) & (spans == spans[first]))
    settled = np.zeros(len(starts), dtype=bool)
    settled[later[same_bytes(data, starts[later], starts[first[later]], spans[later])]] = True
    if settled.any():
        # Neighbouring pieces make one span.
        at = np.flatnonzero(settled)
        cut = np.flatnonzero((np.diff(at) != 1) | (np.diff(text[at]) != 0)) + 1
        heads, tails = at[np.concatenate([[0], cut])], at[np.concatenate([cut - 1, [len(at) - 1]])]
        whole = pieces.iloc[heads].assign(length=starts[tails] + spans[tails] - starts[heads])
        yield int(anchors[heads[0]] % np.uint64(buckets)), True, pack(whole)
    bucket = (anchors % np.uint64(buckets)).astype(np.int64)
    sent = np.flatnonzero(~settled)
    sent = sent[np.argsort(bucket[sent], kind="stable")]
    for some in np.split(sent, np.flatnonzero(np.diff(bucket[sent])) + 1):
        if len(some):
            yield int(bucket[some[0]]), False, pack(pieces.iloc[some], data[ranges(starts[some], spans[some])].tobytes())


def repeated_spans(pieces: pd.DataFrame, data: np.ndarray, size: int, at_a_time: int = BUCKET_BYTES // 2) -> pd.DataFrame:
    """Spans of the pieces whose ``size``-byte strings stand in an earlier document; ``data`` holds their bytes."""
    counts = pieces["length"].to_numpy() - size + 1
    row = np.repeat(np.arange(len(pieces), dtype=np.int32), counts)
    document = pieces["doc_id"].to_numpy()
    removed = np.zeros(len(row), dtype=bool)
    ends = np.cumsum(counts)
    parts = np.unique(np.concatenate([[0], np.searchsorted(ends, np.arange(HASHED_STRINGS, len(row), HASHED_STRINGS)), [len(pieces)]]))
    turns = len(row) // at_a_time + 1
    for turn in range(turns):
        chosen, found = [], []
        for a, b in zip(parts[:-1], parts[1:]):
            low, high = (int(ends[i - 1]) if i else 0 for i in (a, b))
            where = np.arange(low, high) + row[low:high].astype(np.int64) * (size - 1)
            hashes = window_hashes(data[low + a * (size - 1):high + b * (size - 1)], size)[where - low - a * (size - 1)]
            mine = np.flatnonzero(hashes % np.uint64(turns) == turn) if turns > 1 else slice(None)
            chosen.append(np.arange(low, high)[mine])
            found.append(hashes[mine])
        string, hashes = np.concatenate(chosen), np.concatenate(found)
        # Most strings occur once, which a table of slots shows without sorting them.
        slots = (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        number = np.arange(len(slots), dtype=np.int32)
        last = np.empty(1 << SLOT_BITS, dtype=np.int32)
        last[slots] = number
        shared = np.zeros(1 << SLOT_BITS, dtype=bool)
        shared[slots[last[slots] != number]] = True
        several = shared[slots]
        string, hashes = string[several], hashes[several]
        del slots, number, last, shared, several
        where, owner = string + row[string].astype(np.int64) * (size - 1), document[row[string]]
        while len(string):
            order = np.lexsort((owner, hashes))
            new = np.concatenate([[True], np.diff(hashes[order]) != 0])
            first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
            again = owner[order] > owner[first]
            equal = same_bytes(data, where[order[again]], where[first[again]], np.full(int(again.sum()), size))
            if equal.all():
                removed[string[order[again]]] = True
                break
            # Different strings share a hash: their rank among each other tells them apart.
            mixed = np.flatnonzero(np.isin(hashes, hashes[order[again][~equal]]))
            rank = np.unique(data[where[mixed][:, None] + np.arange(size)], axis=0, return_inverse=True)[1].reshape(-1)
            hashes[mixed] = hashing.mix(hashes[mixed] + rank.astype(np.uint64))
    at = np.flatnonzero(removed)
    if not len(at):
        return pieces.iloc[:0]
    cut = np.flatnonzero((np.diff(at) != 1) | (np.diff(row[at]) != 0)) + 1
    heads, tails = at[np.concatenate([[0], cut])], at[np.concatenate([cut - 1, [len(at) - 1]])]
    inside = heads - (ends - counts)[row[heads]]
    spans = pieces.iloc[row[heads]]
    return spans.assign(start=spans["start"].to_numpy() + inside, length=tails - heads + size)


def remove_repeated_passages(documents: DataFrame, size: int = MATCH_BYTES, block_bytes: int = BLOCK_BYTES,
                             bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Cut every byte covered by a ``size``-byte string that also starts in a document with a smaller id.

    Strings are judged on the texts as given.  Returns ``doc_id, n_bytes,
    n_removed, n_spans, kept`` with the remaining bytes.
    """
    texts = versions(documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    buckets = (documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // bucket_bytes + 1

    def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, filled = [], 0
        for batch in batches:
            for document, version, text in zip(batch["doc_id"], batch["version"], batch["text"]):
                data = text.encode()
                for start in range(0, len(data) - size + 1, block_bytes):
                    part = data[start:start + block_bytes + size - 1]
                    if filled + len(part) > 2 * block_bytes:
                        yield pd.DataFrame(deal_out(block, size, buckets), columns=["bucket", "settled", "pieces"])
                        block, filled = [], 0
                    block.append((document, version, start, part))
                    filled += len(part)
        yield pd.DataFrame(deal_out(block, size, buckets), columns=["bucket", "settled", "pieces"])

    def judged(rows: pd.DataFrame) -> pd.DataFrame:
        spans = [unpack(p)[0] for p in rows["pieces"][rows["settled"]]]
        open_pieces = [unpack(p) for p in rows["pieces"][~rows["settled"]]]
        if open_pieces:
            data = np.frombuffer(b"".join(d for _, d in open_pieces), dtype=np.uint8)
            spans.append(repeated_spans(pd.concat([p for p, _ in open_pieces], ignore_index=True), data, size, bucket_bytes // 2))
        return pd.concat(spans)[list(FIELDS)]

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut(texts: pd.Series, starts: pd.Series, lengths: pd.Series) -> pd.DataFrame:
        rows = []
        for text, start, length in zip(texts, starts, lengths):
            data = np.frombuffer(text.encode(), dtype=np.uint8)
            if not len(start):
                rows.append((len(data), 0, 0, data.tobytes()))
                continue
            cover = np.zeros(len(data) + 1, dtype=np.int64)
            np.add.at(cover, start, 1)
            np.add.at(cover, start + length, -1)
            gone = np.cumsum(cover)[:-1] > 0
            spans = int(np.count_nonzero(np.diff(np.concatenate([[0], gone.astype(np.int8)])) == 1))
            rows.append((len(data), int(gone.sum()), spans, data[~gone].tobytes()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    spans = (texts.where((F.octet_length("text") >= size) & F.col("doc_id").isNotNull())
             .select(F.col("doc_id").cast("long").alias("doc_id"), "version", "text")
             .mapInPandas(dealt, "bucket long, settled boolean, pieces binary")
             .groupBy("bucket").applyInPandas(judged, ", ".join(f"{f} long" for f in FIELDS))
             .groupBy("doc_id", "version").agg(F.collect_list("start").alias("starts"), F.collect_list("length").alias("lengths")))
    none = F.array().cast("array<long>")
    return (texts.join(spans, ["doc_id", "version"], "left")
            .select("doc_id", cut("text", F.coalesce("starts", none), F.coalesce("lengths", none)).alias("c")).select("doc_id", "c.*"))
