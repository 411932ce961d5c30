"""Fill-in-the-middle texts against Python's own tokens, and the way back."""

import re
from hashlib import sha256

from pyspark.sql import functions as F

from bgpscope.llm import fill_middle

# Made up for the tests: odd characters, markers inside texts, NULL, empty and very long ones.
TEXTS = [None, "", "a", "\n", "one two", "x<P>y", "<M>", "a < b <S", "<<P<S<", "é漢😀 z\r\n\tq" * 5, "word, " * 40_000, "b" * 300_000]


def expected(doc_id, text):
    text = text or ""
    tokens = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    a, b = sorted((h[0] % (len(tokens) + 1), h[1] % (len(tokens) + 1)))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(tokens), "plain", text, None, None
    prefix, middle, suffix = ("".join(part) for part in (tokens[:a], tokens[a:b], tokens[b:]))
    if h[3] % 100 < 20:
        return len(tokens), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle)
    return len(tokens), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle)


def test_fill_in_middle(spark):
    rows = [(i, text, "x") for i, text in enumerate(TEXTS * 6)] + [(3, "other text", "x"), (None, "no id", "x"), (None, "no id", "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, output string")  # ``output`` clashes with a result
    cut = fill_middle.fill_in_middle(documents)
    found = cut.withColumn("restored", fill_middle.original_text(F.col("output"), F.col("form"))).collect()
    got = sorted(((r.doc_id, r.restored, (r.n, r.form, r.output, r.prefix_chars, r.middle_chars)) for r in found), key=repr)
    assert got == sorted(((i, text or "", expected(i, text)) for i, text, _ in rows), key=repr)
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_no_documents(spark):
    assert fill_middle.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
