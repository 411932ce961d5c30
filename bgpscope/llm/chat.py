"""Chat formatting with loss masks that are aligned to token offsets.

A conversation is rendered as one text and encoded once.  Control strings mark
where a turn, its text and its end stand; they are single tokens, so no other
token crosses the border of a turn.  The tokens to learn from are found by a
binary search of each token's span among the sorted spans of assistant texts.

Control strings inside roles and texts are escaped reversibly: every ``<``,
any backslashes and ``|`` in a row get one more backslash.  NULL roles and
texts count as empty.  Turns are ordered by turn, role and text, NULL first;
repeated rows are repeated turns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
LEARNT_ROLE = "assistant"
FORMATTED = "text string, token_ids array<int>, token_starts array<int>, token_ends array<int>, loss_mask array<boolean>"
ENCODED = ["text", "token_ids", "token_starts", "token_ends", "loss_mask"]
PIECE_CHARS = 1 << 20


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(roles: list[str], texts: list[str]) -> tuple[str, list[tuple[int, int]]]:
    """The whole conversation, and the spans of the texts to learn from."""
    out, at, spans = [], 0, []
    for role, text in zip(roles, texts):
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role == LEARNT_ROLE and body:
            spans.append((at + len(head), at + len(head) + len(body)))
        out.append(head + body + END)
        at += len(out[-1])
    return "".join(out), spans


def read_turns(text: str) -> list[tuple[str, str]]:
    """Roles and texts back from a rendered conversation."""
    turns = [part.split(TEXT, 1) for part in text.replace(END, "").split(TURN)[1:]]
    return [(unescape(role), unescape(body)) for role, body in turns]


def learnt_texts(text: str, starts, ends, mask) -> list[str]:
    """The passages under the loss mask, unescaped."""
    covered = np.zeros(len(text) + 2, dtype=np.int8)
    for start, end in zip(np.asarray(starts)[mask], np.asarray(ends)[mask]):
        covered[start + 1:end + 1] = 1
    edges = np.flatnonzero(np.diff(covered))
    return [unescape(text[a:b]) for a, b in zip(edges[::2], edges[1::2])]


def encode(tokenizer: Tokenizer, roles: pd.Series, texts: pd.Series) -> Iterator[pd.DataFrame]:
    """Render and encode conversations, a piece of about ``PIECE_CHARS`` characters at a time.

    Tokens take many times the room of their text, so a batch is never held encoded as a whole.
    """
    rows, chars = [], 0
    for text, spans in map(render, roles, texts):
        coded = tokenizer.encode(text, add_special_tokens=False)
        tokens = np.array(coded.offsets, dtype=np.int32).reshape(-1, 2)
        borders = np.array([(-1, -1), *spans], dtype=np.int32)
        span = np.searchsorted(borders[:, 0], tokens[:, 0], side="right") - 1
        rows.append((text, np.array(coded.ids, dtype=np.int32), tokens[:, 0], tokens[:, 1], tokens[:, 1] <= borders[span, 1]))
        chars += len(text)
        if chars >= PIECE_CHARS:
            yield pd.DataFrame(rows, columns=ENCODED)
            rows, chars = [], 0
    if rows:
        yield pd.DataFrame(rows, columns=ENCODED)


def format_conversations(conversations: DataFrame, tokenizer_file: str) -> DataFrame:
    """Render and encode each conversation of ``conv_id, turn, role, text`` rows.

    Returns ``conv_id, text, token_ids, token_starts, token_ends, loss_mask``;
    token spans are character positions in ``text``.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()

    @F.pandas_udf(FORMATTED)
    def formatted(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.add_special_tokens([TURN, TEXT, END])
        for roles, texts in batches:
            yield from encode(tokenizer, roles, texts)

    turns = (conversations.select("conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                                                      F.coalesce("text", F.lit("")).alias("text")).alias("t"))
             .groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns")))
    return (turns.select("conv_id", formatted("turns.role", "turns.text").alias("f")).select("conv_id", "f.*"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Digests of the turns and learnt texts, read back from formatted conversations."""
    from hashlib import sha256

    @F.pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    def digests(texts: pd.Series, starts: pd.Series, ends: pd.Series, masks: pd.Series) -> pd.DataFrame:
        rows = []
        for text, start, end, mask in zip(texts, starts, ends, masks):
            turns = read_turns(text)
            learnt = "".join(learnt_texts(text, start, end, np.asarray(mask, dtype=bool)))
            rows.append((len(turns), sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                         len(learnt), sha256(learnt.encode()).hexdigest(), len(text)))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.select("conv_id", digests("text", "token_starts", "token_ends", "loss_mask").alias("d")).select("conv_id", "d.*")
