"""AS-path and community normalisation as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An AS set such as ``{1234,5678}``; it is deleted together with its braces.
AS_SET_RE = r"\{[^}]*\}"
# A run of ASCII digits that forms a whole word: it touches no letter, digit
# or underscore of any script.  ``AS13335`` yields nothing, ``1.10`` yields
# 1 and 10, ``-5`` yields 5.
HOP_RE = r"(?<![\p{L}\p{N}_])[0-9]+(?![\p{L}\p{N}_])"

# White space as understood by text stripping: ASCII white space, the
# information separators, NEL and every Unicode space separator.
WS_CLASS = r"\s\x{1c}-\x{1f}\x{85}\p{Z}"
STRIP_RE = rf"^[{WS_CLASS}]+|[{WS_CLASS}]+$"
# Community entries are split into pieces on runs of white space, colons,
# commas and parentheses; a piece made only of ASCII digits is one whole
# match of DIGIT_PIECE_RE (a digit run with a separator or an end on each side).
COMMUNITY_SEPARATORS = rf"{WS_CLASS}:,()"
DIGIT_PIECE_RE = rf"(?<![^{COMMUNITY_SEPARATORS}])[0-9]+(?![^{COMMUNITY_SEPARATORS}])"
# An entry that is already in ``a:b`` form and needs no rewriting.
PLAIN_COMMUNITY_RE = r"^[0-9]+:[0-9]+\z"


def strip_text(col: Column) -> Column:
    """Remove surrounding white space (tabs and Unicode spaces included)."""
    return F.regexp_replace(col, STRIP_RE, "")


def hop_tokens(as_path: Column) -> Column:
    """The hop texts of a raw path, after AS sets are deleted (NULL as empty)."""
    no_sets = F.regexp_replace(F.coalesce(as_path, F.lit("")), AS_SET_RE, "")
    return F.regexp_extract_all(no_sets, F.lit(HOP_RE), 0)


def hop_values(tokens: Column) -> Column:
    """Parse hop texts as longs; a hop that overflows becomes NULL."""
    return tokens.try_cast("array<bigint>")


def collapse_repeats(values: Column) -> Column:
    """Collapse consecutive equal hops into one (prepending); order is kept.

    ``values`` should be a plain column reference: it is read once per
    element inside the lambda, and Catalyst does not share sub-expressions
    across lambda boundaries.
    """
    return F.filter(values, lambda x, i: (i == 0) | (x != F.get(values, i - 1)))


def normalized_hops(values: Column) -> Column:
    """The parsed hops with repeats collapsed; NULL if any hop overflowed.

    ``values`` should be a plain column reference (see ``collapse_repeats``).
    """
    return F.when(F.size(F.array_compact(values)) == F.size(values), collapse_repeats(values))


def normalize_community(entry: Column) -> Column:
    """One community entry in ``a:b`` form when possible.

    The entry is stripped and split on runs of white space, colons, commas
    and parentheses.  If exactly two pieces are all ASCII digits they become
    ``first:second`` (leading zeros kept); otherwise a non-blank stripped entry
    stays as it is and a blank one becomes NULL (to be dropped).
    """
    stripped = strip_text(entry)
    digits = F.regexp_extract_all(entry, F.lit(DIGIT_PIECE_RE), 0)
    return (F.when(entry.rlike(PLAIN_COMMUNITY_RE), entry)
            .when(F.size(digits) == 2, F.array_join(digits, ":"))
            .when(stripped != "", stripped))


def normalize_communities(communities: Column) -> Column:
    """Normalise every entry of a community list; NULL counts as empty."""
    empty = F.array().cast("array<string>")
    normalized = F.transform(F.coalesce(communities, empty), normalize_community)
    return F.filter(normalized, lambda c: c.isNotNull())
