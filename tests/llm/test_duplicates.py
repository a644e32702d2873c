"""Duplicate texts against brute force. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from strideline.llm import near_duplicates as near
from strideline.llm.exact_duplicates import exact_duplicates, grace_groups, without_copies

DOCS = "doc_id long, text string, score string, digest string"  # the last two clash with names used inside


def made_up_texts():
    draw = random.Random(5)
    base = [f"w{draw.randrange(400)}" for _ in range(120)]
    texts = [" ".join(base)]
    for _ in range(40):  # near copies with up to three changed words
        words = base[:]
        for _ in range(draw.randrange(4)):
            words[draw.randrange(120)] = f"n{draw.randrange(10**6)}"
        texts.append(" ".join(words))
    texts += [" ".join(f"w{draw.randrange(400)}" for _ in range(n)) for n in (1, 3, 4, 5, 6, 90)]
    return texts + [texts[-1].upper(), texts[0].replace(" ", "\n\t"), "a b", "A  b ", "", "  ", None, None]


def brute_force(rows):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


@pytest.mark.parametrize("small_bucket", [64, 2])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, small_bucket):
    monkeypatch.setattr(near, "SMALL_BUCKET", small_bucket)
    rows = list(enumerate(made_up_texts(), 100))
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in rows], DOCS)
    found = near.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == brute_force(rows)


def test_no_documents_and_no_ids(spark):
    assert near.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0
    assert exact_duplicates(spark.createDataFrame([], DOCS)).count() == 0
    rows = near.near_duplicates(spark.createDataFrame([(None, "a b", None, None), (7, "a b", None, None)], DOCS)).collect()
    assert {(r.doc_id, r.component_id, r.kept) for r in rows} == {(None, 7, False), (7, 7, True)}


@pytest.mark.parametrize("table_bytes", [1 << 20, 50])
def test_exact_duplicates_equal_brute_force(spark, table_bytes):
    rows = list(enumerate(made_up_texts() * 2, 10)) + [(10, made_up_texts()[0]), (None, "alone"), (None, "alone")]
    key = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for _, t in rows]
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in rows], DOCS)
    found = exact_duplicates(docs, table_bytes).collect()
    expected = []
    for (i, _), k in zip(rows, key):
        ids = [j for (j, _), other in zip(rows, key) if other == k]
        expected.append((i, min((j for j in ids if j is not None), default=None), len(ids)))
    assert sorted(map(str, [(r.doc_id, r.keep_id, r.group_size) for r in found])) == sorted(map(str, expected))
    assert sum(r.kept for r in found) == len(set(key)) == without_copies(docs, table_bytes).count()
    assert without_copies(docs).columns == docs.columns


def test_spilled_groups_are_complete():
    rows = [(str(i % 700).encode() * 9, (i, 1, 1)) for i in range(5000)]
    found = dict(grace_groups(rows, table_bytes=300))
    assert len(found) == 700 and sum(t[2] for t in found.values()) == 5000
    assert found[b"5" * 9] == (5, 1, 8)
