"""Language, toxicity, search and pieces. All texts and vectors are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece

from strideline.llm.language import identify_languages, learn_languages
from strideline.llm.pieces import PieceModel, encode_pieces
from strideline.llm.search import top_k_search
from strideline.llm.toxicity import ExampleIndex, learn_toxicity, score_toxicity

SYLLABLES = {"aa": "ba be bi bo ta te ti to", "bb": "kra krö stu sti flo flö gna gnu", "cc": "ба бе би ту те ла ло ро"}


def text(draw, language, words=30):
    parts = SYLLABLES[language].split()
    return " ".join("".join(draw.choices(parts, k=3)) for _ in range(words))


def test_languages_of_unseen_texts(spark):
    draw = random.Random(1)
    known = [(text(draw, name), name) for name in SYLLABLES for _ in range(30)] + [(None, "aa"), ("x", None)]
    trees = learn_languages(spark.createDataFrame(known, "text string, lang string"))
    rows = [(text(draw, name), name, "clash") for name in SYLLABLES for _ in range(10)]
    rows += [(t, "und", None) for t in (None, "", " 12 !? ")]
    found = identify_languages(spark.createDataFrame(rows, "text string, expected string, Score string"), trees).collect()
    assert all(r.lang_pred == r.expected and 0 <= r.score <= 1 for r in found) and len(found) == 33
    nothing = learn_languages(spark.createDataFrame([], "text string, lang string"))
    assert identify_languages(spark.createDataFrame(rows[:1], "text string, a string, b string"), nothing).first().lang_pred == "und"


def test_toxic_words_are_learned_and_clean_texts_left_alone(spark):
    draw = random.Random(2)
    docs = [(i, text(draw, "aa") + (f" {draw.choice(['grr', 'brr'])} pfui" if i % 5 == 0 else "")) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)] + [(1, None)], "doc_id long, toxic int")
    docs = spark.createDataFrame([*docs, (400, None), (405, "")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in score_toxicity(docs, learn_toxicity(docs, labels)).collect()}
    assert all((score >= 0.5) == (i % 5 == 0 and i < 400) for i, score in scores.items()) and len(scores) == 402
    unlabelled = learn_toxicity(docs, labels.limit(0))
    assert score_toxicity(docs, unlabelled).count() == 402


def test_copies_of_toxic_examples_and_insults_in_punctuation_are_found(spark):
    draw = random.Random(5)
    docs = [(i, text(draw, "aa") + (" pfui" if i % 5 == 0 else "")) for i in range(300)]
    docs += [(300, text(draw, "bb")), (301, text(draw, "aa") + " pfui")]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(301)], "doc_id long, toxic int")
    index = learn_toxicity(spark.createDataFrame(docs, "doc_id long, text string"), labels)
    # The only example in its language, and an insult with signs around every word.
    unseen = [(1, docs[300][1]), (2, " ".join(f"¡{word.upper()}!!" for word in docs[301][1].split()))]
    first, second = score_toxicity(spark.createDataFrame(unseen, "doc_id long, text string"), index).orderBy("doc_id").collect()
    assert first.evidence[0].doc_id == 300 and first.evidence[0].similarity == pytest.approx(1)
    assert first.score >= 0.5 and second.score >= 0.5


def test_nearest_examples_equal_brute_force():
    draw = np.random.default_rng(3)
    counts = draw.poisson(0.2, (500, 40)) + np.eye(500, 40, dtype=int)
    counts[:, 0] += counts.sum(axis=1) == 0
    index = ExampleIndex(np.arange(40, dtype=np.uint64), draw.random(40) + 1, np.arange(500), np.zeros(500, int))
    vectors = [index.vector(np.flatnonzero(row), row[row > 0]) for row in counts]
    flat = [np.concatenate(parts) for parts in zip(*vectors)]
    index = ExampleIndex(index.terms, index.idf, index.ids, index.toxic, ((counts > 0).sum(axis=1), *flat))
    dense = np.zeros(counts.shape)
    for row, (places, weights) in zip(dense, vectors):
        row[places] = weights
    for i, (best, cosines) in enumerate(index.nearest(vectors, 7)):
        exact = np.round(dense @ dense[i], 9)
        assert best.tolist() == np.lexsort((np.arange(500), -exact))[:7].tolist()
        assert np.allclose(cosines, exact[best])


def test_search_equals_brute_force(spark):
    draw = np.random.default_rng(4)
    vectors = [[float(x) for x in draw.integers(-3, 4, 6) / 8] for _ in range(300)]  # many ties
    rows = list(enumerate(vectors)) + [(300, None), (301, [None] * 6), (302, [float("nan")] * 6), (None, vectors[0]), (303, [9e13, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in top_k_search(table, table.where("vec_id % 50 = 0")).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    usable = {i: [int(np.floor(256 * x)) for x in v] for i, v in [*rows[:300], rows[-1]]}
    for q in range(0, 300, 50):
        scores = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q)
        assert [found[q][k] for k in range(1, 6)] == [(i, -s) for s, i in scores[:5]]
    assert len(found) == 6
    few = top_k_search(table.limit(3), table.limit(1))
    assert few.count() == 2 and top_k_search(table.limit(0), table.limit(0)).count() == 0


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_equal_sentencepiece_and_decode_without_loss(spark, model_path):
    model, own = PieceModel.load(model_path), sentencepiece.SentencePieceProcessor(model_file=model_path)
    texts = ["", " ", "  two  spaces ", "Hello, world!\n\tinternationalization", "é漢字🙂\x00", "ab" * 200, "x"]
    assert model.encode_all(texts) == [own.encode(t) for t in texts]
    texts += ["▁ the sign ▁▁ itself", None]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, pieces int")
    first, second = (encode_pieces(docs, model, 0.3, seed).collect() for seed in (1, 2))
    assert all(r.lossless and (r.pieces is None) == (r.text is None) for r in first + second)
    assert [r.pieces for r in first] != [r.pieces for r in second]
    words = ["▁internationalization", "▁transformers", "é", "▁字🙂x"]
    assert model.segment_all(words) == {w: model.segment(w) for w in words}


def test_each_occurrence_of_a_word_draws_its_own_dropout(model_path):
    model, draw = PieceModel.load(model_path), random.Random(6)
    found = []
    for i in model.encode_all(["transformers " * 4_000], 0.3, 7)[0][:-1]:
        if model.texts[i].startswith(b" "):
            found.append([])
        found[-1].append(i)
    found = Counter(map(tuple, found))
    # Every merge that comes up is skipped with probability 0.3.
    skips = [tuple(i for i in range(40) if draw.random() < 0.3) for _ in range(4_000)]
    expected = Counter(model.segment("▁transformers", skipped)[0] for skipped in skips)
    assert len(found) > 5 and all(abs(found[ids] - n) < 6 * n**0.5 + 6 for ids, n in expected.items())
    assert model.encode_all(["transformers"], 1.0) == [[model.ids[c] for c in "▁transformers"]]
