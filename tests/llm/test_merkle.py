"""Hash trees against trees built level by level in plain Python.  All texts are made up."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tagstream.llm import merkle

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int, copy string, tree string, kept string, path int"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row, text):
    fields = (row[0], row[3], row[2], row[4], text)
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields))


def root_and_paths(nodes):
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 8)
        for i in runs:
            run = nodes[i:i + 8]
            for j in range(len(run)):
                for leaf in below[i + j]:
                    paths[leaf].append(("".join(run[:j]), "".join(run[j + 1:])))
        nodes, below = [digest("".join(nodes[i:i + 8])) for i in runs], [sum(below[i:i + 8], []) for i in runs]
    return nodes[0], paths


def expected(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r, r[1]))):
        groups.setdefault(row[2], []).append(row)
    langs = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: root_and_paths([leaf_of(r, r[1]) for r in groups[lang]]) for lang in langs}
    root, upper = root_and_paths([trees[lang][0] for lang in langs])
    found = []
    for lang, above in zip(langs, upper):
        subroot, paths = trees[lang]
        for row, path in zip(groups[lang], paths):
            node = leaf_of(row, row[5])
            for before, after in path + above:
                node = digest(before + node + after)
            found.append((row[0], leaf_of(row, row[1]), subroot, root, path + above, node, node == root))
    return sorted(found, key=str)


def documents(count, langs):
    rows = []
    for i in range(count):
        text = [f"Text {i}", "", None, "Größe " * (i % 40)][i % 4]
        copy = text.lower() if text and i % 3 == 0 else text
        rows.append((i * 7 % count, text, langs[min(i % 11, len(langs) - 1)], "s" if i % 5 else None, i, copy, "t", "k", 1))
    return rows


@pytest.mark.parametrize("count, langs, levels", [
    (1, ["en"], 4), (9, [None], 4), (64, ["en"], 1), (700, ["en", None, "de", "", "é"], 4),
    (700, ["en", None, "de"], 1), (300, [f"l{i}" for i in range(11)], 2)])
def test_equals_trees_built_level_by_level(spark, count, langs, levels):
    rows = documents(count, langs)
    found = merkle.audited_manifest(spark.createDataFrame(rows, SCHEMA), "copy", sweep_levels=levels).collect()
    assert sorted(((*r[:4], [tuple(s) for s in r.path], *r[5:]) for r in found), key=str) == expected(rows)


def test_repeated_rows_and_null_ids_are_leaves_of_their_own(spark):
    rows = documents(20, ["en"]) + documents(20, ["en"])[:5] + [(None, "a", "en", None, 1, "a", "", "", 0)] * 30
    found = merkle.audited_manifest(spark.createDataFrame(rows, SCHEMA).repartition(5), "copy")
    known = {r[1:4] for r in expected(rows)}
    assert found.count() == 55 and {tuple(r) for r in found.select("leaf", "subroot", "root").collect()} == known
    assert found.where(F.col("doc_id").isNull() & F.col("verified")).count() == 30


def test_empty_table(spark):
    assert merkle.audited_manifest(spark.createDataFrame([], SCHEMA), "copy").count() == 0
