"""Quality rules, hard negatives and spelling variants against brute force. All rows are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from strideline.llm import spelling
from strideline.llm.quality import judge_texts, with_text_counts


def _counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_text_counts_equal_brute_force(spark):
    draw = random.Random(1)
    texts = ["".join(draw.choices(["a ", "b\t", "c\n", "é", "#", " \x0b", " "], k=draw.randrange(90))) for _ in range(60)]
    texts += [None, "", " \n ", "one", "a b c d e " * 3, "x\n\n x\nx", "word " * 30_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "n_words long, text string")  # a name that is used inside
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rows = with_text_counts(docs).collect()
    assert {r.text: tuple(r[n] for n in names) for r in rows} == {t: _counts(t) for t in texts}
    assert len(rows) == len(texts)


def test_hosts_of_bad_texts_are_rejected(spark):
    good = " ".join(f"w{i}" for i in range(30))
    rows = [(i, good + f" {i}", "good", "x") for i in range(60)]
    rows += [(i, "few words" if i % 10 else good, "bad", "x") for i in range(100, 160)]
    rows += [(200, "few words", "small", "x"), (201, good, None, "x"), (202, "few", None, "x"), (None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, site string, host string")  # host clashes on purpose
    found = {r.doc_id: r for r in judge_texts(docs, "site").collect()}
    assert len(found) == len(rows)
    assert all(found[i].kept for i in range(60))
    assert not any(found[i].kept for i in range(100, 160)) and not found[100].base_failed
    assert found[201].kept and found[201].bad_share is None and not found[202].kept and not found[None].kept
    # One text says little about a host.
    assert found[200].bad_share < 0.7
    assert judge_texts(docs.limit(0), "site").count() == 0


@pytest.mark.parametrize("cell", [1_000_000, 3_000])
def test_spelling_variants_equal_brute_force(spark, monkeypatch, cell):
    monkeypatch.setattr(spelling, "CELL", cell)
    draw = random.Random(3)
    words = ["".join(draw.choices("abc", k=draw.randrange(4, 8))) for _ in range(1500)] + ["é" * 4000, "é" * 4001] * 3
    df = spark.createDataFrame([(w, 1) for w in words + [None, ""]], "word string, n int")
    counts = {w: n for w, n in Counter(words).items() if len(w) >= 5 and n >= 3}
    near = {w: set() for w in counts}
    for a in counts:
        for b in counts:
            if len(a) == len(b):
                close = sum(x != y for x, y in zip(a, b)) == 1
            else:
                close = len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(min(len(a), 9)))
            if close:
                near[a].add(b)
                near[b].add(a)
    best = {w: min(near[w], key=lambda x: (-counts[x], x), default=None) for w in counts}
    form = {w: b if b and counts[b] >= 2 * counts[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    expected = {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}
    assert any(form.values()) and set(map(tuple, spelling.spelling_variants(df).collect())) == expected
    assert spelling.spelling_variants(df.limit(0)).count() == 0


def test_words_of_texts(spark):
    texts = ["Ab-cÉdĀx", None, "", "÷ zzÀ", "Łódź"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = [(r.doc_id, r.word) for r in spelling.text_words(docs).collect()]
    assert rows == [
        (i, "".join(c.lower() if c < "\x80" else c for c in w)) for i, t in enumerate(texts) for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")
    ]
