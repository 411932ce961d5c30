"""Conversation repair against a search through all edits of short conversations."""

import itertools
import random
import re
from hashlib import sha256

from bgpscope.llm import conversation_repair as repair

ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "": ""}
GAPS = ["", "u", "a", "ua", "au"]


def every_repair(initials, faults):
    """Least (cost, audit) by trying every edit of every turn and up to two new turns in each gap."""
    choices = []
    for initial, fault in zip(initials, faults):
        late = fault == "truncated"
        kept = [] if fault in ("blank", "duplicate") else [(late, "K", initial or "?"), (2 + late, "R", "u"), (2 + late, "R", "a")]
        choices.append([(3, "D", ""), *kept])
    found = []
    for edits in itertools.product(*choices):
        for gaps in itertools.product(GAPS, repeat=len(edits) + 1):
            roles = gaps[0] + "".join(role + gap for (_, _, role), gap in zip(edits, gaps[1:]))
            if re.fullmatch("(s?(ua)+)?", roles):
                audit = "I" * len(gaps[0]) + "".join(edit + "I" * len(gap) for (_, edit, _), gap in zip(edits, gaps[1:]))
                found.append((sum(price for price, _, _ in edits) + 2 * sum(map(len, gaps)), audit))
    return min(found)


def test_cheapest_edits():
    rng = random.Random(3)
    cases = [(initials, [None] * n) for n in range(4) for initials in itertools.product(ROLES, repeat=n)]
    cases += [(rng.choices("sua", k=3), rng.choices([None, "blank", "truncated"], k=3)) for _ in range(60)]
    cases += [(rng.choices("suat", k=4), rng.choices([None, "duplicate", "truncated"], k=4)) for _ in range(4)]
    for initials, faults in cases:
        assert repair.cheapest_edits(initials, faults) == every_repair(initials, faults), (initials, faults)


def test_long_conversations_stay_cheap():
    cost, audit = repair.cheapest_edits(["t"] * 100_001, [None] * 100_001)
    assert (cost, audit) == (200_003, "D" + "R" * 100_000)


# Made up for the test: one list of turns per conversation.
CONVERSATIONS = {
    1: [(0, "system", "Be kind."), (1, "user", "Hi?"), (2, "assistant", "Hello!\n")],
    2: [(None, "user", "No number."), (3, "user", "Cut off"), (3, "user", "Cut off"), (7, "assistant", None)],
    3: [(5, None, "Who?"), (5, "assistant", " \t"), (6, "assistant", "Fine.")],
    None: [(None, "user", "A:b\nc."), (None, "assistant", "Yes.")],
    4: [(0, "user", "long " * 200_000 + "."), (1, "assistant", "漢字.")],
}


def test_repaired_conversations(spark):
    rows = [(conv, *turn, "x") for conv, turns in CONVERSATIONS.items() for turn in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    known = spark.createDataFrame([(1,), (1,), (9,), (None,)], "conv_id long")
    found = {r.conv_id: r for r in repair.with_digest(repair.repair_conversations(turns, known)).collect()}
    assert len(found) == 6
    figures = {conv: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for conv, r in found.items()}
    assert figures == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        # The second user turn answers the first once it is reroled; its copy and the empty answer must go.
        2: (3, 1, 1, 1, 2, 9, "KRDD"),
        # A turn without a role becomes the user's.
        3: (0, 1, 0, 0, 2, 5, "RDK"),
        # Turns of equal number are read by role, so the answer comes first and both need a partner.
        None: (0, 0, 0, 0, 0, 4, "IKKI"),
        4: (0, 0, 0, 0, 0, 0, "KK"),
        9: (0, 0, 0, 0, 0, 0, ""),
    }
    assert found[None].repaired_sha256 == sha256(b"user:\nassistant:Yes.\nuser:A:b\nc.\nassistant:").hexdigest()
    assert found[2].repaired_sha256 == sha256(b"user:No number.\nassistant:Cut off").hexdigest()
    assert found[9].repaired_sha256 == sha256(b"").hexdigest()
    assert repair.repair_conversations(turns.limit(0)).count() == 0
