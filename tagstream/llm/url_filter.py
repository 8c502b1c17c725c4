"""Judge URLs by host rules and a weighted vocabulary.

One Aho-Corasick automaton finds every strict and soft term of the vocabulary
in a single pass over the lower-cased URL.  A term counts only where it stands
as a word of its own, with no ASCII letter or digit on either side.  One
strict term rejects a URL, and so do several different soft ones.  Host rules
come first: where one fits, its verdict holds.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

#: Terms that reject a URL alone.
STRICT_TERMS = ("porn", "porno", "xxx", "hentai", "camgirls", "escorts", "warez", "malware", "phishing")
#: Terms that reject a URL together with others.
SOFT_TERMS = ("ads", "track", "tracker", "tracking", "click", "banner", "popup", "promo", "casino", "poker", "bet",
              "betting", "slots", "jackpot", "loan", "loans", "viagra", "pills", "crack", "keygen", "torrent",
              "nude", "sexy", "adult", "dating", "spam")
SOFT_LIMIT = 2


def split_url(url: str | None) -> tuple[str, str]:
    """Host, with A-Z in lower case, and path; both empty without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    stop = next((i for i, c in enumerate(rest) if c in "/?#"), len(rest))
    path = rest[stop:]
    end = next((i for i, c in enumerate(path) if c in "?#"), len(path))
    host = rest[:stop]
    return "".join(c.lower() if c.isascii() else c for c in host), path[:end]


class UrlRules:
    """Host rules: (host, path prefix) to verdict; the longest that fits wins."""

    def __init__(self, rules: Sequence[tuple[str, str]]):
        self.by_host: dict[str, list[tuple[str, str, str]]] = {}
        for rule, verdict in rules:
            host, slash, path = rule.partition("/")
            self.by_host.setdefault(host, []).append((slash + path, rule, verdict))

    def match(self, host: str, path: str) -> tuple[str | None, str | None]:
        """The winning rule and its verdict for a host or any domain above it."""
        labels, best = host.split("."), (None, None)
        for i in range(len(labels)):
            for prefix, rule, verdict in self.by_host.get(".".join(labels[i:]), ()):
                if path.startswith(prefix) and (best[0] is None or len(rule) > len(best[0])):
                    best = rule, verdict
        return best


def term_automaton(strict: Sequence[str], soft: Sequence[str]):
    """An automaton over all terms; each knows its text and whether it is strict."""
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for terms, is_strict in ((soft, False), (strict, True)):
        for term in terms:
            automaton.add_word(term, (term, is_strict))
    if len(automaton):
        automaton.make_automaton()
    return automaton


def _inside_word(text: str, at: int) -> bool:
    return 0 <= at < len(text) and text[at].isascii() and text[at].isalnum()


def find_terms(url: str | None, automaton) -> tuple[list[str], list[str]]:
    """The different strict and soft terms that stand as words in a URL, sorted."""
    strict, soft, text = set(), set(), (url or "").lower()
    if len(automaton) and text:
        for end, (term, is_strict) in automaton.iter(text):
            if not _inside_word(text, end + 1) and not _inside_word(text, end - len(term)):
                (strict if is_strict else soft).add(term)
    return sorted(strict), sorted(soft)


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = (), strict: Sequence[str] = STRICT_TERMS,
               soft: Sequence[str] = SOFT_TERMS, soft_limit: int = SOFT_LIMIT) -> DataFrame:
    """Give every row of ``pages(page_id, url)`` a verdict, ``allow`` or ``block``.

    ``rules`` are pairs like ("example.com/en/", "block").  Returns ``page_id,
    host, path, rule, verdict, strict_terms, soft_terms``; rule is null where
    none fits.  A null or empty URL has no host, path or term and is allowed.
    Repeated rows are judged alike; other columns are ignored.
    """
    schema = (f"page_id {pages.schema['page_id'].dataType.simpleString()}, host string, path string, rule string, "
              "verdict string, strict_terms array<string>, soft_terms array<string>")

    def judge(batches):
        table, automaton = UrlRules(rules), term_automaton(strict, soft)
        for batch in batches:
            rows = []
            for url in batch.column(1).to_pylist():
                host, path = split_url(url)
                rule, verdict = table.match(host, path)
                hits = find_terms(url, automaton)
                if verdict is None:
                    verdict = "block" if hits[0] or len(hits[1]) >= soft_limit else "allow"
                rows.append((host, path, rule, verdict, *hits))
            columns = list(zip(*rows)) if rows else [[]] * 6
            kinds = [pa.string()] * 4 + [pa.list_(pa.string())] * 2
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(list(c), kind) for c, kind in zip(columns, kinds))],
                ["page_id", "host", "path", "rule", "verdict", "strict_terms", "soft_terms"])

    return pages.select("page_id", "url").mapInArrow(judge, schema)
