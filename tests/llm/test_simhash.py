"""Fingerprints bit by bit, and the vantage-point search against comparing all pairs."""

from __future__ import annotations

import re

import numpy as np
import pytest
from xxhash import xxh64

from tagstream.llm import simhash


@pytest.mark.parametrize("text", [
    None, "", " \t\n", "One", "one TWO three four", "a b c d e f a b c d e", "É é x  Ångström B\x0bc\x0cd e f", "word " * 500])
def test_fingerprint_is_the_majority_of_shingle_hashes(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    assert simhash.fingerprint(text) == sum(
        1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups_of(size, links):
    label = list(range(size))
    for a, b in links:
        old, new = label[a], label[b]
        label = [new if x == old else x for x in label]
    return {frozenset(i for i in range(size) if label[i] == x) for x in label}


def codes_near(rng, centres, copies, flips):
    flipped = rng.integers(0, 64, (len(centres), copies, flips)).astype(np.uint64)
    return np.unique(centres[:, None] ^ np.bitwise_xor.reduce(np.uint64(1) << flipped, axis=2))


@pytest.mark.parametrize("centres,copies,flips", [(1, 1, 1), (2, 1, 1), (300, 1, 1), (40, 8, 3), (1, 300, 2), (3, 90, 5)])
def test_tree_connects_the_same_groups_as_all_pairs(centres, copies, flips):
    rng = np.random.default_rng(centres)
    codes = codes_near(rng, rng.integers(0, 1 << 64, centres, np.uint64), copies, flips)
    near = np.argwhere(np.bitwise_count(codes[:, None] ^ codes) <= 4)
    place = {c: i for i, c in enumerate(codes.tolist())}
    links = [(place[a], place[b]) for a, b in zip(*(x.tolist() for x in simhash.shard_links(codes, 4)))]
    assert all(np.bitwise_count(codes[a] ^ codes[b]) <= 4 for a, b in links)
    groups = groups_of(len(codes), near)
    assert groups_of(len(codes), links) == groups and len(links) == len(codes) - len(groups)


@pytest.mark.parametrize("centres,copies,most", [(12, 1, 1.0), (2000, 1, 0.5), (20, 100, 0.5)])
def test_branches_beyond_the_boundary_are_not_compared(monkeypatch, centres, copies, most):
    compared, bits_apart = [], simhash.bits_apart

    def counted(codes, others):
        found = bits_apart(codes, others)
        compared.append(found.size)
        return found

    monkeypatch.setattr(simhash, "bits_apart", counted)
    rng = np.random.default_rng(5)
    codes = codes_near(rng, rng.integers(0, 1 << 64, centres, np.uint64), copies, 2)
    simhash.shard_links(codes, 4)
    assert sum(compared) < most * len(codes) * (len(codes) - 1) / 2
