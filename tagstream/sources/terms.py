"""Tracked terms: which hashtags or phrases a track follows.

A term matches a post when it occurs in the post's effective text, case
ignored (Unicode lower-casing of both sides), with no ASCII letter, digit or
underscore right before or after it.  Spellings of one term that differ only
in case or surrounding white space act as one term.

The terms table is a job parameter: its rows are read to the driver and compiled into one regular expression, which Spark caches per
task and evaluates JVM-side.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import groupby
from os.path import commonprefix

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_TRACK = "harbor"

_EDGE_BEFORE = "(?<![A-Za-z0-9_])"
_EDGE_AFTER = "(?![A-Za-z0-9_])"


@dataclass(frozen=True)
class Term:
    term_id: int
    track: str
    term: str
    normalized: str
    added_at: object
    removed_at: object


def normalized_term(term: Column) -> Column:
    """Trim white space on both sides and lower-case."""
    return F.lower(F.regexp_replace(term, "^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$", ""))


def load_terms(terms: DataFrame, track: str | None = None) -> list[Term]:
    """All term rows (of one track, if given), with their normalized spelling."""
    rows = terms if track is None else terms.where(F.col("track") == F.lit(track))
    rows = rows.select(
        "term_id", "track", "term", normalized_term(F.col("term")).alias("normalized"),
        "added_at", "removed_at",
    )
    collected = rows.collect()
    if track is not None and not collected:
        raise ValueError(f"track {track!r} has no terms")
    return [Term(**r.asDict()) for r in collected]


def _escape(term: str) -> str:
    """Quote a term for a Java regex: escape ASCII punctuation, keep the rest."""
    out = []
    for ch in term:
        if ch.isascii() and not ch.isalnum():
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "".join(out)


def term_pattern(normalized_terms: list[str]) -> str:
    """One regex matching any of the (already lower-cased) terms at a word edge."""
    alternatives = sorted({t for t in normalized_terms if t}, key=lambda t: (-len(t), t))
    if not alternatives:
        return "(?!)"
    body = "|".join(_escape(t) for t in alternatives)
    return f"{_EDGE_BEFORE}(?:{body}){_EDGE_AFTER}"


def matches_terms(text: Column, normalized_terms: list[str]) -> Column:
    """True when the text mentions any term; null text gives null (never kept)."""
    return F.lower(text).rlike(term_pattern(normalized_terms))


def _any_of(terms: list[str]) -> str:
    """A regex for the longest of some sorted, different terms; common beginnings are read once."""
    branches = []
    for _, same in groupby((t for t in terms if t), key=lambda t: t[0]):
        same = list(same)
        start = commonprefix(same)
        rest = _any_of([t[len(start):] for t in same]) if len(same) > 1 else ""
        branches.append(_escape(start) + rest)
    return f"(?:{'|'.join(branches)})" + ("" if terms[0] else "?")


def found_terms(text: Column, normalized_terms: list[str]) -> Column:
    """The different terms that a text mentions, those inside longer ones included; null text gives null.

    A text is read once for all terms, unless some begin others, like "city"
    and "city budget".  Such terms can be found at the same place, so they are
    put on different levels, with one reading for each.
    """
    levels: dict[str, int] = {}
    for term in sorted(set(normalized_terms) - {""}, key=len):
        begins = [levels[term[:n]] for n in range(1, len(term))
                  if term[:n] in levels and not (term[n].isascii() and (term[n].isalnum() or term[n] == "_"))]
        levels[term] = max(begins, default=0) + 1
    found = [F.array().cast("array<string>")]
    for level in sorted(set(levels.values())):
        terms = sorted(t for t in levels if levels[t] == level)
        # Nothing is consumed, so terms that overlap are all found.
        pattern = f"{_EDGE_BEFORE}(?=({_any_of(terms)}){_EDGE_AFTER})"
        found.append(F.regexp_extract_all(F.lower(text), F.lit(pattern), 1))
    return F.array_distinct(F.concat(*found))
