"""Text corpus operators against brute force, round trips and held-out rows."""

import math
import os
import random
import re
from collections import Counter
from hashlib import sha256
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bgpscope.llm import chat, decontaminate, exact, language, language_model, packing, passages, privacy, quality, similarity

SCHEMA = "doc_id long, text string, kept string"  # ``kept`` clashes with a result's column
WORDS = [f"w{i}" for i in range(400)]
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")


def corpus(seed=7):
    """Made-up texts: near and exact copies, odd white space, empty, NULL and very long ones."""
    rng = random.Random(seed)
    texts = [None, "", " \t\n", "one", "one two", "é ß 漢字 " * 3, " ".join(rng.choices(WORDS, k=30_000))]
    for size in (5, 9, 10, 11, 19, 20, 40, 150):
        words = rng.choices(WORDS, k=size)
        for _ in range(6):
            copy = list(words)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            texts.append(rng.choice([" ", "  ", "\n"]).join(copy))
    return [(i, t, "x") for i, t in enumerate(texts)]


@pytest.mark.parametrize("bits", [64, 1])
def test_exact_duplicates(spark, bits):
    rows = corpus()
    groups = {}
    for i, text, _ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    expected = {(i, min(ids), len(ids), i == min(ids), sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
    found = exact.exact_duplicates(spark.createDataFrame(rows, SCHEMA), chunk_bytes=64, fingerprint_bits=bits)
    assert {tuple(r) for r in found.collect()} == expected
    assert exact.exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_fingerprints_do_not_depend_on_the_chunks():
    text = random.Random(1).randbytes(5000)
    assert len({exact.fingerprint(text, n) for n in (1, 7, 4096, 10_000)}) == 1


@pytest.mark.parametrize("width,part,whole", [(3, 9, 10), (5, 8, 10), (1, 9, 10)])
def test_near_duplicates(spark, width, part, whole):
    rows = corpus()
    sets = {}
    for i, text, _ in rows:
        words = (text or "").split()
        sets[i] = {tuple(words[a:a + width]) for a in range(max(1, len(words) - width + 1))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:  # labels travel at most as far as there are documents
        before = dict(root)
        for a, b in combinations(sets, 2):
            both = len(sets[a] & sets[b])
            if both and whole * both >= part * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
        if root == before:
            break
    found = similarity.near_duplicates(spark.createDataFrame(rows, SCHEMA), width, part, whole)
    assert {tuple(r) for r in found.collect()} == {(i, len(s), root[i]) for i, s in sets.items()}


def test_benchmark_hits_point_at_the_original_text(spark):
    item = "Alpha beta, gamma delta epsilon zeta eta theta iota kappa lambda"
    rows = [(1, f"É before. {item.upper()}! After", ""), (2, "alpha beta", ""), (3, None, ""), (4, "say: Short one.", "")]
    benchmark = spark.createDataFrame([(7, item), (8, "short ONE"), (9, None), (10, "?!")], "item_id long, text string")
    hits = decontaminate.benchmark_hits(spark.createDataFrame(rows, SCHEMA), benchmark)
    got = {r["doc_id"]: (r["hits"], r["text"]) for r in hits.collect()}
    hit, text = got[1]
    assert (hit["n_words"], hit["n_hit"], hit["items"]) == (14, 11, [7])
    assert [text[a:b] for a, b in zip(hit["span_starts"], hit["span_ends"])] == [item.upper()]
    assert got[4][0]["items"] == [8] and got[2][0]["n_hit"] == 0 and got[3][0]["n_words"] == 0
    none = decontaminate.benchmark_hits(spark.createDataFrame(rows, SCHEMA), benchmark.limit(0))
    assert none.agg(F.sum("hits.n_hit")).first()[0] == 0


def benchmark_case(seed):
    """Made-up items and documents over few words, so that parts of windows repeat everywhere."""
    rng = random.Random(seed)
    words = ["a", "B", "é", "dd"]
    items = [(i % 37, " ".join(rng.choices(words, k=rng.choice([2, 5, 9, 10, 11, 14, 23, 60])))) for i in range(60)]
    items += [(None, " ".join(words * 3)), (99, None), (98, "?"), (97, items[9][1] + "!")]
    texts = []
    for _ in range(80):
        parts = [rng.choice([" ".join(rng.choices([*words, "x"], k=rng.randrange(1, 20))), rng.choice(items)[1] or "", "zz, "]) for _ in range(6)]
        texts.append(rng.choice([" ", " - ", "\n"]).join(parts))
    return items, [*texts, None, "", " ?", "x " * 50_000 + items[12][1]]


@pytest.mark.parametrize("pass_bytes", [decontaminate.PASS_BYTES, 700])
def test_benchmark_hits_equal_brute_force(spark, pass_bytes):
    items, texts = benchmark_case(4)

    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = {}
    for item, text in items:
        found = split(text)
        for a in range(max(1, len(found) - 9) if found else 0):
            windows.setdefault(tuple(found[a:a + 10]), set()).add(item)
    sizes, expected = {len(w) for w in windows}, {}
    for i, text in enumerate(texts):
        found, hit, of = split(text), set(), set()
        for size in sizes:
            for a in range(len(found) - size + 1):
                if tuple(found[a:a + size]) in windows:
                    hit.update(range(a, a + size))
                    of |= windows[tuple(found[a:a + size])]
        expected[i] = (len(found), len(hit), sorted(of - {None}))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = decontaminate.benchmark_hits(rows, spark.createDataFrame(items, "item_id long, text string"), pass_bytes=pass_bytes)
    assert {r["doc_id"]: tuple(r["hits"])[:3] for r in got.collect()} == expected
    assert 0 < sum(n > 0 for _, n, _ in expected.values()) and decontaminate.benchmark_hits(rows.limit(0), rows.select(
        F.col("doc_id").alias("item_id"), "text")).count() == 0


def test_packing_plan_is_best_fit_decreasing():
    rng = random.Random(3)
    for _ in range(30):
        size = rng.randrange(5, 60)
        lengths = sorted((rng.randint(1, size) for _ in range(rng.randrange(1, 300))), reverse=True)
        rooms = []
        for n in lengths:
            fitting = [(r, i) for i, r in enumerate(rooms) if r >= n]
            if fitting:
                rooms[min(fitting)[1]] -= n
            else:
                rooms.append(size - n)
        counts = {n: lengths.count(n) for n in set(lengths)}
        filled = {}
        for n, rows in packing.plan_sequences(counts, size).groupby("length"):
            ends = [*rows["rank"][1:], counts[n]]
            for row, end in zip(rows.itertuples(), ends):
                for k in range(end - row.rank):
                    spot = (row.first + k // row.each, row.offset + k % row.each * n)
                    filled.setdefault(spot[0], []).append((spot[1], n))
        assert len(filled) == len(rooms)
        for pieces in filled.values():
            at = 0
            for offset, n in sorted(pieces):
                assert offset == at
                at += n
            assert at <= size


@needs_tokenizers
def test_packed_sequences_hold_every_document(spark):
    from tokenizers import Tokenizer
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    rows = corpus()[:20] + [(50, "mark \x1e and <|endoftext|> it's", "")]
    pieces = packing.token_pieces(spark.createDataFrame(rows, SCHEMA), path, sequence_tokens=64).cache()
    placed = packing.pack_pieces(pieces, 64).cache()
    sequences = {r["sequence_id"]: r for r in packing.packed_sequences(placed).collect()}
    assert all(r["length"] <= 64 for r in sequences.values())
    documents = {}
    for r in placed.orderBy("doc_id", "piece").collect():
        ids = bytes(sequences[r["sequence_id"]]["ids"])[4 * r["offset"]:4 * (r["offset"] + r["length"])]
        documents[r["doc_id"]] = documents.get(r["doc_id"], b"") + ids
    tokenizer = Tokenizer.from_file(path)
    for i, text, _ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert documents[i] == b"".join(x.to_bytes(4, "little") for x in ids)


@needs_tokenizers
def test_encoding_keeps_no_words():
    # Made-up words: all spellings, accents, marks and control strings must come out as the tokenizer has them.
    import pyarrow as pa
    from tokenizers import Tokenizer
    path, rng = os.path.join(TOKENIZERS, "word_bpe_49k.json"), random.Random(5)
    with open(path, encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    letters = [*"abcABZéÉßÿŸÀØ.,;:!?'\"()-*&#%$/<|> 12\t\nΣş\x1e\u0301", "'s ", "<|endoftext|>"]
    texts = ["", " ", "\u212b \u212a \u0130 \u1e9e <|ENDOFTEXT|> it's DON'T a.b,c", *("".join(rng.choices(letters, k=200)) for _ in range(600)),
             *(" ".join("".join(rng.choices("abcdefgh", k=9)) for _ in range(1000)) for _ in range(60))]
    tokenizer, found = Tokenizer.from_file(path), []
    for ids, bounds in encoder.encode(pa.array(texts), 0):
        assert len(bounds) <= packing.JOINED_TEXTS + 1
        found += [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])]
    assert found == [tokenizer.encode(text, add_special_tokens=False).ids + [0] for text in texts]
    # Sixty thousand words later, nothing in the encoder is larger than its vocabulary.
    assert all(len(held) <= tokenizer.get_vocab_size() for held in vars(encoder).values() if hasattr(held, "__len__"))


@needs_tokenizers
def test_pipeline_ends_in_sequences_of_tokens(spark, small_dir):
    import corpus_pipeline
    from tokenizers import Tokenizer
    rows = [(1, "one two three", ""), (1, "four", ""), (None, "five six", ""), (None, None, ""), (2, " ".join(WORDS * 5), "")]
    sequences = corpus_pipeline.packed(spark, spark.createDataFrame(rows, SCHEMA), small_dir).collect()
    found = {}
    for r in sequences:
        assert len(r["ids"]) == 4 * r["length"] <= 4 * packing.SEQUENCE_TOKENS
        for p in r["pieces"]:
            found.setdefault((p["doc_id"], p["start"]), []).append(bytes(r["ids"])[4 * p["offset"]:4 * (p["offset"] + p["length"])])
    tokenizer, expected = Tokenizer.from_file(os.path.join(TOKENIZERS, "word_bpe_49k.json")), {}
    for i, text, _ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for a in range(0, len(ids), packing.SEQUENCE_TOKENS):
            expected.setdefault((i, a), []).append(b"".join(x.to_bytes(4, "little") for x in ids[a:a + packing.SEQUENCE_TOKENS]))
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in expected.items()}


@needs_tokenizers
def test_conversations_survive_formatting(spark):
    # Made-up turns that imitate control strings.
    texts = ["<|end|> <\\|turn|> hi", "漢字 é\n", None, "<|turn|>assistant<|text|>", ""]
    turns = [(1, i, role, t) for i, (role, t) in enumerate(zip(["user", "assistant", "assistant", "assistant", None], texts))]
    formatted = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"),
                                          os.path.join(TOKENIZERS, "byte_bpe_50k.json")).first()
    assert chat.read_turns(formatted["text"]) == [(r or "", t or "") for _, _, r, t in turns]
    learnt = chat.learnt_texts(formatted["text"], formatted["token_starts"], formatted["token_ends"], formatted["loss_mask"])
    assert learnt == ["漢字 é\n", "<|turn|>assistant<|text|>"]


@needs_tokenizers
def test_a_batch_of_conversations_is_encoded_in_pieces():
    # Made-up turns, more than one piece holds.
    roles, texts = pd.Series([["user", "assistant"]] * 40), pd.Series([["a question " * 4000, f"answer {i}"] for i in range(40)])
    pieces = list(chat.encode(Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json")), roles, texts))
    assert len(pieces) > 1 and all(piece["text"].str.len().sum() < chat.PIECE_CHARS + 50_000 for piece in pieces)
    assert [chat.read_turns(text)[1][1] for piece in pieces for text in piece["text"]] == [f"answer {i}" for i in range(40)]


def test_surrogates_keep_type_format_and_identity(spark):
    # Made-up personal data.
    rows = [(1, "Mail jo.12@mail7.example.com, call +1 (988) 555-2485. Mrs. Anna Weber paid with 4041894974608795", ""),
            (2, "jo.12@mail7.example.com and 4041 8949 7460 8795 from 10.1.2.3; password=e3b3ed3cc8", ""), (3, None, ""), (4, "plain", "")]
    got = {r["doc_id"]: r for r in privacy.replace_private_data(spark.createDataFrame(rows, SCHEMA), "key").collect()}
    assert {i: r["n_replaced"] for i, r in got.items()} == {1: 4, 2: 4, 3: 0, 4: 0}
    assert (got[3]["text"], got[4]["text"]) == (None, "plain")
    one, two = got[1]["text"], got[2]["text"]
    for secret in ("jo.12", "555-2485", "Anna", "Weber", "4041894974608795", "10.1.2.3", "e3b3ed3cc8"):
        assert secret not in one + two
    assert re.search(r"\S+@\S+\.com", one)[0].rstrip(",") == re.search(r"\S+@\S+\.com", two)[0]
    assert re.search(r"\d{16}", one)[0] == re.search(r"\d{4} \d{4} \d{4} \d{4}", two)[0].replace(" ", "")
    assert re.search(r"Mrs\. \w+a \w+ paid", one) and re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}\.", one)


def test_surrogates_with_missing_and_repeated_ids(spark):
    # Made-up personal data.
    rows = [(None, "from jo@mail.example.com", ""), (None, "ip 10.1.2.3 or jo@mail.example.com!", ""), (5, "password=e3b3ed3cc8 end", ""),
            (5, "to jo@mail.example.com and 10.1.2.3", ""), (5, "to jo@mail.example.com and 10.1.2.3", ""), (None, None, ""), (5, "plain", "")]
    got = privacy.replace_private_data(spark.createDataFrame(rows, SCHEMA), "key").collect()
    mail = next(r["text"] for r in got if (r["text"] or "").startswith("from "))[5:]
    ip = next(r["text"] for r in got if (r["text"] or "").startswith("ip "))[3:].split(" ")[0]
    secret = next(r["text"] for r in got if (r["text"] or "").startswith("password="))
    assert mail != "jo@mail.example.com" and ip != "10.1.2.3" and re.fullmatch(r"password=(?!e3b3ed3cc8)\w{10} end", secret)
    expected = [(None, f"from {mail}", 1), (None, f"ip {ip} or {mail}!", 2), (5, secret, 1), (5, f"to {mail} and {ip}", 2),
                (5, f"to {mail} and {ip}", 2), (None, None, 0), (5, "plain", 0)]
    assert Counter(map(tuple, got)) == Counter(expected)


def test_short_entities_get_distinct_surrogates(spark):
    # Made-up mailboxes of one letter: there are fewer surrogates of that length than mailboxes.
    boxes = [f"{letter}@mail.example.com" for letter in "abcdefghijklmnopqrstuvwxyz"]
    got = privacy.replace_private_data(spark.createDataFrame([(i, box, "") for i, box in enumerate(boxes)], SCHEMA), "key").collect()
    new = {r["text"] for r in got}
    assert len(new) == 26 and not new & set(boxes) and len({box.split("@")[1] for box in new}) == 1


def test_models_tell_texts_apart_on_held_out_rows(spark, small_dir):
    documents, labels = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("documents", "labels"))
    model = quality.fit_quality(documents, labels.where("doc_id % 5 <> 0"))
    scored = quality.score_quality(documents, model).join(labels, "doc_id").where("doc_id % 5 = 0")
    right = scored.select(F.avg(((F.col("score") >= 0.5).cast("int") == F.col("quality")).cast("int"))).first()[0]
    assert right >= 0.85
    scores = language_model.cross_entropy_difference(documents, labels.where("quality = 1 and doc_id % 5 <> 0"))
    means = {r["quality"]: r["s"] for r in scores.join(labels, "doc_id").groupBy("quality").agg(F.avg("score").alias("s")).collect()}
    assert means[1] < means[0]


def test_page_languages_use_all_evidence(spark, small_dir):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    texts = {r["lang"]: r["text"] for r in documents.where("length(text) > 300").select("lang", "text").collect()}
    pages = [(i, f"http://{lang}.example.org/{i}", f"<html lang='{lang}'><p>{texts[lang]}</p>") for i, lang in enumerate(sorted(texts) * 3)]
    empty = len(pages)
    pages += [(empty, "http://fr.example.org/x", "<html></html>"), (empty + 1, None, None)]
    got = {r["page_id"]: r["lang"] for r in language.identify_languages(
        spark.createDataFrame(pages, "page_id long, url string, html string"), documents).collect()}
    assert len(got) == len(pages) and got[empty] == "fr"
    assert all(got[i] == lang for i, lang in enumerate(sorted(texts) * 3))


def test_rare_languages_are_known(spark):
    # Made-up texts: one language has 3 of 20,000 documents, one of them without an id.
    rows = [(i, "the cat and the dog", "en") for i in range(19_997)] + [(i, "þetta er íslenska", "is") for i in (20_000, 20_001, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    languages, model = language.fit_text_model(documents, 100)
    cells = language.trigram_cells("íslenska")
    assert languages == ["en", "is"] and model[1, cells].sum() > model[0, cells].sum()
    pages = spark.createDataFrame([(1, "http://a.example/", "<html lang='is'>íslenska"), (2, "http://b.example/", "<html lang='en'>the dog")],
                                  "page_id long, url string, html string")
    assert {r["page_id"]: r["lang"] for r in language.identify_languages(pages, documents).collect()} == {1: "is", 2: "en"}


@pytest.mark.parametrize("block,bucket", [(passages.BLOCK_BYTES, passages.BUCKET_BYTES), (300, 1000), (60, 40)])
def test_repeated_passages_are_cut_to_the_byte(spark, block, bucket):
    rng = random.Random(5)
    shared = ["".join(rng.choices("ab é", k=n)) for n in (49, 50, 51, 90, 400)]
    rows = [(i, "".join(rng.choice([*shared, "".join(rng.choices("abcdef", k=rng.randrange(60)))]) for _ in range(rng.randrange(7))), "")
            for i in range(40)] + [(40, None, ""), (41, "x" * 3000, ""), (42, "y" + "x" * 70, "")]
    seen, expected = {}, set()
    texts = {i: (t or "").encode() for i, t, _ in rows}
    for i, text in texts.items():
        for a in range(len(text) - 49):
            seen.setdefault(text[a:a + 50], i)
    for i, text in texts.items():
        gone = {b for a in range(len(text) - 49) if seen[text[a:a + 50]] < i for b in range(a, a + 50)}
        kept = bytes(c for a, c in enumerate(text) if a not in gone)
        expected.add((i, len(text), len(gone), sum(a - 1 not in gone for a in gone), kept))
    found = passages.remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), block_bytes=block, bucket_bytes=bucket)
    assert {(*r[:4], bytes(r[4])) for r in found.collect()} == expected


def test_repeated_passages_with_missing_and_repeated_ids(spark):
    rng = random.Random(6)
    a, b, c = ("".join(rng.choices("abcdefgh", k=70)) for _ in range(3))
    rows = [(None, a, ""), (1, b, ""), (2, a + b, ""), (2, "-" + b + a, ""), (2, "-" + b + a, ""), (None, b + c, ""), (3, c + a, ""), (None, None, "")]
    got = passages.remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    expected = [(None, a), (1, b), (2, a), (2, "-" + a), (2, "-" + a), (None, b + c), (3, c), (None, "")]
    assert Counter((r["doc_id"], bytes(r["kept"]).decode()) for r in got) == Counter(expected)
    assert passages.remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_strings_that_share_a_hash_stay_apart(monkeypatch):
    rng = random.Random(8)
    texts = [rng.randbytes(60) for _ in range(5)]
    texts += [texts[3], texts[1][6:]]
    pieces = pd.DataFrame([(i, 0, 0, len(t)) for i, t in enumerate(texts)], columns=passages.FIELDS)
    monkeypatch.setattr(passages, "window_hashes", lambda data, size: np.arange(len(data), dtype=np.uint64) % np.uint64(3))
    spans = passages.repeated_spans(pieces, np.frombuffer(b"".join(texts), dtype=np.uint8), 50)
    covered = {(r.doc_id, b) for r in spans.itertuples() for b in range(r.start, r.start + r.length)}
    assert covered == {(5, b) for b in range(60)} | {(6, b) for b in range(54)}


def test_language_models_count_every_word_and_pair(spark):
    # Made-up words, more than 300,000 different ones.
    rng = random.Random(11)
    rows = [(i, " ".join(rng.choices(WORDS, k=300) + [f"u{i}x{j}" for j in range(8000)]), "") for i in range(40)]
    rows += [(None, "w1 W2 w3", ""), (40, None, ""), (41, " ", ""), (41, "w1 w2", "")]
    good = {1, 2, 41}

    def count(rows):
        words, pairs = Counter(), Counter()
        for _, text, _ in rows:
            found = (text or "").lower().split()
            words.update(found)
            words[None] += bool(found)
            pairs.update(zip([None, *found], found))
        return words, pairs, words.total() - words[None]

    def loss(text, words, pairs, total):
        found = (text or "").lower().split()
        chances = [0.6 * pairs[a, b] / max(words[a], 1) + 0.39 * words[b] / total + 0.01 / vocabulary for a, b in zip([None, *found], found)]
        return -sum(map(math.log, chances)) / max(len(found), 1)

    background, target = count(rows), count([r for r in rows if r[0] in good])
    vocabulary = len(background[0]) - 1
    expected = sorted((i or -1, len((t or "").split()), loss(t, *target), loss(t, *background)) for i, t, _ in rows)
    scores = language_model.cross_entropy_difference(
        spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(i,) for i in [*good, 1, None, 99]], "doc_id long"), chunk_bytes=1 << 19)
    found = sorted((r["doc_id"] or -1, *r[1:4]) for r in scores.collect())
    assert [r[:2] for r in found] == [r[:2] for r in expected]
    assert [x for r in found for x in r[2:]] == pytest.approx([x for r in expected for x in r[2:]])
