"""Fill-in-the-middle training texts, cut between tokens by one regular expression.

``regexp_count`` gives the number of tokens of a text.  Two keyed draws choose
how many of them come before and after the middle, and a pattern made for the
row counts them off with possessive groups, so one match yields all three
parts and long texts need no backtracking.  The parts change places behind the
markers ``<P>`` (prefix), ``<S>`` (suffix) and ``<M>`` (middle).

A text stays *plain* where it is empty, holds a marker itself, or is drawn to.
NULL texts count as empty; a NULL id draws like an empty one.  Rows that
repeat an id draw alike, each on its own text.  Columns other than the id and
the text are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN = "[A-Za-z]+|[^A-Za-z]"
MARKERS = ("<P>", "<S>", "<M>")


def draws(key: Column, seed: int) -> list[Column]:
    """Four numbers below 2**32 from the digest of ``seed:key``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, start, 8), 16, 10).cast("long") for start in (1, 9, 17, 25)]


def fill_in_middle(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", seed: int = 1,
                   plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Rearrange each document into prefix, suffix and middle.

    Returns ``doc_id, text, n, form, output, prefix_chars, middle_chars``.
    ``n`` counts tokens.  ``form`` is ``psm`` (prefix, suffix, middle), ``spm``
    (suffix first) or ``plain``, where the output is the text itself and both
    lengths are NULL.
    """
    first, second, plain, order = draws(F.col("doc_id"), seed)
    marked = F.lit(False)
    for marker in MARKERS:
        marked = marked | F.contains("text", F.lit(marker))
    form = (F.when((F.col("text") == "") | marked | (plain % 100 >= 100 - plain_percent), "plain")
            .when(order % 100 < suffix_first_percent, "spm").otherwise("psm"))
    counted = (documents.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
               .withColumns({"n": F.regexp_count("text", F.lit(TOKEN)).cast("long"), "form": form}))

    cuts = [first % (F.col("n") + 1), second % (F.col("n") + 1)]
    before = F.least(*cuts)
    pattern = F.concat(F.lit(rf"(?s)\A((?:{TOKEN}){{"), before, F.lit(rf"}}+)((?:{TOKEN}){{"), F.greatest(*cuts) - before,
                       F.lit(r"}+)(.*)\z"))
    parts = F.when(F.col("form") == "psm", "<P>$1<S>$3<M>$2").otherwise("<S>$3<P>$1<M>$2")
    output = F.when(F.col("form") == "plain", F.col("text")).otherwise(F.regexp_replace("text", pattern, parts))

    middle_at = F.locate("<M>", F.col("output"))
    prefix_chars = (F.when(F.col("form") == "psm", F.locate("<S>", F.col("output")) - 4)
                    .when(F.col("form") == "spm", middle_at - F.locate("<P>", F.col("output")) - 3))
    middle_chars = F.when(F.col("form") != "plain", F.length("output") - middle_at - 2)
    return counted.withColumn("output", output).withColumns(
        {"prefix_chars": prefix_chars.cast("long"), "middle_chars": middle_chars.cast("long")})


def original_text(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    return (F.when(form == "psm", F.regexp_replace(output, r"(?s)\A<P>(.*?)<S>(.*?)<M>(.*)\z", "$1$3$2"))
            .when(form == "spm", F.regexp_replace(output, r"(?s)\A<S>(.*?)<P>(.*?)<M>(.*)\z", "$2$3$1"))
            .otherwise(output))
