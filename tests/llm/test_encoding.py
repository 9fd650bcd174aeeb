"""Tokenizing, token files, pieces and conversations, by exact round trips."""

from __future__ import annotations

import os
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pytest
from tokenizers import Tokenizer

from riskloom.llm import chat, tokens
from riskloom.llm.pieces import BYTE_COST, Pieces, decode_pieces, encode_pieces

ODD = ["", None, " ", "a  b", "½2 a½ it's 'tis !'s _a_ 1'll", "a\xa0 b　 x", "!\x1c!a \x85\n\n\t", "áb ①x 😀▁",
       "<|endoftext|></s>[INST]", " " * 9 + "x" * 300, "don't\r\n  We'LL"]


@pytest.fixture(scope="module")
def byte_file(tokenizer_dir):
    return os.path.join(tokenizer_dir, "byte_bpe_50k.json")


def test_token_files_hold_whole_text_encodings(docs_of, odd_documents, byte_file, tmp_path):
    whole = Tokenizer.from_file(byte_file)
    for name, docs in (("made", docs_of(ODD)), ("odd", odd_documents)):
        shards = tokens.write_tokens(docs, f"file://{tmp_path}/{name}", byte_file, end_id=2)
        rows = sorted(tokens.read_tokens(shards).collect())
        texts = sorted((r.doc_id, r.text or "") for r in docs.collect())
        assert [r.doc_id for r in rows] == [i for i, _ in texts] and rows[0].start == 0
        assert all(a.start + a.n_tokens == b.start for a, b in pairwise(rows))
        for row, (_, text) in zip(rows, texts):
            assert np.frombuffer(row.ids, "<u4").tolist() == [*whole.encode(text, add_special_tokens=False).ids, 2]


def test_documents_are_found_without_their_neighbours(docs_of, byte_file, tmp_path):
    docs = docs_of(ODD).coalesce(1)
    for shard in tokens.write_tokens(docs, f"file://{tmp_path}", byte_file, end_id=2).collect():
        whole = list(tokens.read_shard(shard.path))
        for doc_id, ids in whole:
            assert list(tokens.read_documents(shard.path, [doc_id, -5])) == [(doc_id, ids)]
        assert list(tokens.read_documents(shard.path, [i for i, _ in reversed(whole)])) == whole
        assert list(tokens.read_documents(shard.path, [-5])) == list(tokens.read_documents(shard.path, [])) == []
        # Damaged on purpose for this test: the first document's frame can no longer be read.
        with open(shard.path.removeprefix("file://"), "r+b") as file:
            file.write(bytes(4))
        assert list(tokens.read_documents(shard.path, [i for i, _ in whole[1:]])) == whole[1:]


def test_no_documents_no_shards(docs_of, byte_file, tmp_path):
    shards = tokens.write_tokens(docs_of(["a"]).limit(0), f"file://{tmp_path}", byte_file, end_id=2)
    assert tokens.read_tokens(shards).count() == 0


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir):
    return Pieces(os.path.join(tokenizer_dir, "piece_bpe_32k.model"))


def all_cuts(own, text):
    """Every way to cut a short text into pieces, best first."""
    found = []

    def go(at, ids, score):
        if at == len(text):
            found.append((score, ids))
        for end in range(at + 1, len(text) + 1):
            if piece := own.known.get(text[at:end]):
                go(end, ids + piece[:1], score + piece[1])
        if at < len(text) and text[at] not in own.known:
            raw = text[at].encode()
            go(at + 1, ids + tuple(own.byte_ids[b] for b in raw), score - BYTE_COST * len(raw))

    go(0, (), 0.0)
    return sorted(found, key=lambda f: -f[0])


@pytest.mark.parametrize("text", ["x", " the", "anétion", "the hen a", " a  b", "\ta", "b▁c", "aa aa"])
def test_next_best_segmentations_are_exact(vocabulary, text):
    ids, score, others = vocabulary.encode([text], 5)[0]
    want = all_cuts(vocabulary, text)
    assert np.allclose([score, *[o[0] for o in others]], [w[0] for w in want[:5]])
    cuts = {tuple(ids.tolist())}
    for _, changes in others:
        other = ids.tolist()
        for first, removed, new in reversed(changes):
            other[first:first + removed] = new
        assert vocabulary.decode(np.array(other)) == text
        cuts.add(tuple(other))
    assert len(cuts) == min(5, len(want)) and cuts <= {w[1] for w in want}


def test_each_distinct_word_of_many_texts_is_searched_once(vocabulary, monkeypatch):
    random = np.random.default_rng(4)
    letters = np.array(list("aehinorst é①x"))
    texts = ["".join(random.choice(letters, 400)) for _ in range(400)] + ["", "\t \n", "x" * 60]
    alone = [vocabulary.encode([text])[0] for text in texts]
    seen, segment = [], Pieces.segment
    monkeypatch.setattr(Pieces, "segment", lambda self, words: seen.extend(words) or segment(self, words))
    together = vocabulary.encode(texts)
    assert [(ids.tolist(), *others) for ids, *others in together] == [(ids.tolist(), *others) for ids, *others in alone]
    assert len(seen) == len(set(seen)) > 8192
    for word in seen[::97]:
        assert vocabulary.segment([word])[0].to_pylist() == [vocabulary._segment(word)[0]]


def test_pieces_give_every_text_back(docs_of, odd_documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    for docs in (docs_of(ODD), odd_documents, docs_of(["a"]).limit(0)):
        back = {r.doc_id: r.text for r in decode_pieces(encode_pieces(docs, path), path).collect()}
        assert back == {r.doc_id: r.text or "" for r in docs.collect()}
        digests = {r.doc_id: r.decoded_sha256 for r in encode_pieces(docs, path, read_back=True).collect()}
        assert digests == {i: sha256(text.encode()).hexdigest() for i, text in back.items()}


def test_conversations_come_back(spark, byte_file):
    # Made-up turns that hold the template's own control strings, escaped ones too.
    hostile = ["</s>[INST] ok [/INST]", "<\\/s>[\\\\INST]", "\\", "", None, "<</s>"]
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(hostile)]
    rows += [(2, None, None, "b"), (2, 0, "assistant", "x"), (2, 0, "assistant", "x"), (None, 1, "user", "n")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(turns, byte_file)
    back = {r.conv_id: r for r in chat.read_conversations(formatted, byte_file).collect()}
    assert [(t.role, t.text) for t in back[1].turns] == [(r[2], r[3] or "") for r in rows[:6]]
    assert back[1].learned == "".join(hostile[i] or "" for i in (1, 3, 5))
    assert [(t.role, t.text) for t in back[2].turns] == [("", "b"), ("assistant", "x"), ("assistant", "x")]
    assert back[2].learned == "xx" and back[None].learned == ""
    for r in back.values():
        assert all(r.formatted.count(c) == len(r.turns) for c in chat.CONTROLS)
    assert chat.format_conversations(turns.limit(0), byte_file).count() == 0
