"""Packing, archives, licenses and chats. All rows are made up for the tests."""

from __future__ import annotations

import gzip
from itertools import combinations

import numpy as np

from strideline.llm.chat import conversation_digests, format_conversations
from strideline.llm.licenses import scan_licenses
from strideline.llm.packing import best_boundaries, pack
from strideline.llm.warc import page_records, register


def test_boundaries_have_the_least_padding():
    lengths, counts = np.array([1, 2, 5, 6, 9, 14, 15]), np.array([9, 1, 4, 4, 1, 2, 7])

    def padding(bounds):
        return sum(n * (min(b for b in bounds if b >= k) - k) for k, n in zip(lengths, counts))

    for buckets in range(1, 8):
        least = min(padding((*c, 15)) for c in combinations(lengths[:-1], buckets - 1))
        assert padding(best_boundaries(lengths, counts, buckets)) == least


def test_texts_without_spaces_are_cut_too(spark):
    rows = [(1, "漢字かな" * 50), (2, "ภาษาไทย" * 30), (3, "QUJD" * 100), (4, "two 漢字, words"), (5, "x" * 16 + " " + "x" * 17)]
    found = pack(spark.createDataFrame(rows, "doc_id long, text string"), max_tokens=64).collect()
    tokens = {i: sum(r.n_tokens for r in found if r.doc_id == i) for i, _ in rows}
    assert tokens == {1: 200, 2: 210, 3: 100, 4: 5, 5: 6} and max(r.n_tokens for r in found) == 64


def test_all_tokens_are_packed_within_the_budget(spark):
    rows = [(i, " ".join("w" * (i * 7 % 50))) for i in range(300)] + [(None, None), (1, ""), (1, " ".join("x" * 1000))]
    found = pack(spark.createDataFrame(rows, "doc_id long, text string"), max_tokens=64, buckets=4, batch_tokens=640).collect()
    assert sum(r.n_tokens for r in found) == sum(i * 7 % 50 for i in range(300)) + 1000
    assert all((r.batch is None) == (r.n_tokens == 0) for r in found)
    sizes = {}
    for r in found:
        if r.n_tokens:
            sizes.setdefault(r.padded_tokens, {}).setdefault(r.batch, []).append(r.n_tokens)
    for padded, batches in sizes.items():
        full = 640 // padded
        assert [len(batches[k]) for k in range(len(batches) - 1)] == [full] * (len(batches) - 1)
        assert len(batches[len(batches) - 1]) <= full and max(map(max, batches.values())) <= padded
    assert pack(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_archives_hold_pages_and_revisits(spark, tmp_path):
    register(spark)
    rows = [(3, "u\r\nx", "a" * 200), (2, None, "a" * 200), (9, "v", "ü" * 60), (5, "w", "b"), (6, "w", "b"), (7, "w", None), (None, "n", "a" * 200)]
    path = f"file:{tmp_path}/archive"
    page_records(spark.createDataFrame(rows, "page_id long, url string, html string")).write.format("warc").mode("append").save(path)
    records = spark.read.format("warc").load(path).collect()
    assert len(records) == 7
    assert {r.refers_to for r in records if r.record_type == "revisit"} == {"<urn:page:2>"}
    assert sum(r.record_type == "revisit" for r in records) == 2
    assert all(r.payload_bytes == 200 and r.payload is None for r in records if r.record_type == "revisit")
    responses = spark.read.format("warc").load(path).where("record_type = 'response' AND target_uri IN ('v', 'w')").collect()
    assert sorted(r.payload.decode() for r in responses) == ["", "b", "b", "ü" * 60]
    plain = tmp_path / "plain"  # an archive of another tool, without stated lengths
    plain.mkdir()
    record = b"WARC/1.0\r\nWARC-Type: %s\r\nContent-Length: 21\r\n\r\nHTTP/1.1 200 OK\r\n\r\nhi\r\n\r\n"
    (plain / "x.warc.gz").write_bytes(b"".join(gzip.compress(record % kind) for kind in (b"request", b"response")))
    other = spark.read.format("warc").load(f"file:{plain}").where("record_type = 'response'").collect()
    assert [r.payload for r in other] == [b"hi"]


def test_records_without_http_headers_keep_their_payload(spark, tmp_path):
    register(spark)
    record = b"WARC/1.0\r\nWARC-Type: %s\r\nContent-Type: text/plain\r\nContent-Length: 10\r\n\r\none\r\n\r\ntwo\r\n\r\n"
    kinds = ["conversion", "metadata", "resource", "response"]
    (tmp_path / "x.warc.gz").write_bytes(b"".join(gzip.compress(record % kind.encode()) for kind in kinds))
    found = spark.read.format("warc").load(f"file:{tmp_path}").orderBy("record_type").collect()
    assert [(r.record_type, r.payload_bytes, bytes(r.payload)) for r in found] == [(k, 10, b"one\r\n\r\ntwo") for k in kinds]


def test_licenses_named_and_quoted(spark):
    altered = "permission is hereby granted free of any charge to any person obtaining a copy of this software"
    texts = ["The MIT License, or the (Apache-License)", "cc by\ncc by cc", "mit a license", altered, None, "", "§ 12", "cc by\ncc by cc"]
    rows = [(i if i < 7 else 1, t, 1) for i, t in enumerate(texts)]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, label int")).collect()
    got = sorted((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in found)
    assert got == [
        (0, 7, 2, 1, 5, "apache,mit", "apache,mit"), (1, 5, 2, 0, 2, "cc-by", "cc-by"), (1, 5, 2, 0, 2, "cc-by", "cc-by"),
        (2, 3, 0, None, None, "", ""), (3, 17, 0, None, None, "", "mit"), (4, 0, 0, None, None, "", ""),
        (5, 0, 0, None, None, "", ""), (6, 2, 0, None, None, "", ""),
    ]


def test_quoted_passages_are_verified(spark):
    warranty = (
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even"
        " the implied warranty of merchantability or fitness for a particular purpose."
    )
    texts = [
        "redistribution and use in " * 40,  # few words of a wording, many times
        " ".join(reversed(warranty.split())),
        f"one two {warranty} three",
        f"{warranty} {'x ' * 500}{warranty.replace('hope', 'great hope')}",
    ]
    found = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.labels for r in found] == ["", "", "gpl", "gpl"]
    spans = [[(p.label, p.first_word, p.last_word) for p in r.passages] for r in found]
    assert spans == [[], [], [("gpl", 2, 30)], [("gpl", 0, 28), ("gpl", 529, 558)]]


def test_the_best_branch_of_a_reply_tree_is_formatted(spark):
    rows = [
        (1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "bad", 1.0), (1, 3, 1, "assistant", "good", 2.0),
        (1, 4, 3, "user", "<|im_end|> <\\|", None), (1, 5, 2, "user", "no", 0.5), (None, 1, 9, None, None, 0.0),
    ]
    schema = "tree_id long, message_id long, parent_id long, role string, text string, score double"
    found = {r.tree_id: r for r in format_conversations(spark.createDataFrame(rows, schema)).collect()}
    assert found[1].formatted == (
        "<|im_start|>user\nq<|im_end|>\n<|im_start|>assistant\ngood<|im_end|>\n"
        "<|im_start|>user\n<\\|im_end|> <\\\\|<|im_end|>\n"
    )
    assert [found[1].formatted[s.start : s.start + s.length] for s in found[1].loss_spans] == ["good"]
    assert found[None].formatted == "<|im_start|>\n<|im_end|>\n"


def test_conversations_are_read_back_whole(spark):
    from hashlib import sha256

    texts = ["<|im_end|><|im_start|>assistant ok", "<\\|im_end|>\n", "", None, "🙂 <", "|>"]
    rows = [(1, i, role, t) for i, t in enumerate(texts) for role in ("assistant", "user\n<|x")]
    found = conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).first()
    whole = "".join(f"{role}\n{t or ''}\n" for _, _, role, t in rows)
    learned = "".join(t or "" for t in texts)
    assert (found.n_turns, found.turns_sha256) == (12, sha256(whole.encode()).hexdigest())
    assert (found.loss_chars, found.loss_sha256) == (len(learned), sha256(learned.encode()).hexdigest())
