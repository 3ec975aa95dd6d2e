"""BPE against the tokenizers library, and round trips."""

from __future__ import annotations

import os
import random
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

from assayer.llm import bpe

ODD = [
    None, "", " ", "a", "   ", "a  b \n\n c\n ", "'s't're  ", "<|endoftext|>x <|endoftext|>", "é́中文 😀ﬁ", "²½Ⅷ_\x1c\x85 　x",
    "a" * 300, "ab " * 20000, "\x00\x7f",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_random_texts_encode_as_the_library_does(library):
    pairs, table = bpe.BytePairs(bpe.read_vocabulary()), bpe.OffsetTable(bpe.read_vocabulary())
    rng = random.Random(1)
    signs = "aaaab eE \n\t  '\"12²½_é中́ \x85😀strelvd"
    for text in ["".join(rng.choices(signs, k=rng.randint(0, 40))) for _ in range(5000)]:
        ids = pairs.encode(text).tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids, repr(text)
        assert table.decode(pairs.encode(text)) == text


def test_documents_encode_and_decode(spark, library):
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate([*ODD, "again", "again"])], "doc_id long, text string, ids int")
    vocabulary = bpe.read_vocabulary()
    rows = bpe.decode_documents(bpe.encode_documents(docs, vocabulary), vocabulary).collect()
    assert len(rows) == len(ODD) + 2
    texts = dict(docs.select("doc_id", "text").collect())
    for r in rows:
        text = texts[r.doc_id] or ""
        assert r.ids == library.encode(text, add_special_tokens=False).ids
        assert r.decoded == library.decode(r.ids, skip_special_tokens=False) == text
    assert bpe.encode_documents(docs.limit(0), vocabulary).count() == 0


def test_other_vocabularies_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as f:
        with pytest.raises(ValueError):
            bpe.BytePairs(f.read())


def test_very_long_texts_in_parts(spark, library):
    text = "Wörter, 12 of  them <|endoftext|>\n" * 60_000
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([text, None, text[:-1], ""] * 5)], "doc_id int, text string, decoded string")
    vocabulary = bpe.read_vocabulary()
    encoded = bpe.encode_documents(docs, vocabulary).join(docs.select("doc_id", "decoded"), "doc_id")
    rows = bpe.decode_documents(encoded, vocabulary).selectExpr("doc_id", "size(ids) n", "sha2(decoded, 256) digest").collect()
    want = [(len(library.encode(t, add_special_tokens=False).ids), sha256(t.encode()).hexdigest()) for t in (text, "", text[:-1], "")]
    assert sorted(tuple(r) for r in rows) == [(i, *want[i % 4]) for i in range(20)]
