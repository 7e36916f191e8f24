import os
import random

from tokenizers import Tokenizer

from formline.llm import bpe
from formline.llm.bpe import VOCABULARY_FILE, Vocabulary, decode, encode, vocabulary_source
from tests.llm.rows import documents, odd_documents


def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def test_every_character_is_cut_and_encoded_as_by_the_library():
    points = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    texts = ["".join(f"a{c}1 {c}{c}" for c in points[i : i + 200]) for i in range(0, 0x30000, 200)]
    mine = Vocabulary(vocabulary_source())
    packed = mine.encode(texts)
    for text, ids, want in zip(texts, packed, library().encode_batch(texts, add_special_tokens=False)):
        assert list(memoryview(ids).cast("i")) == want.ids, text


def test_random_words_encode_as_by_the_library():
    rng = random.Random(7)
    letters = "aaeiounrstlhdé ß'.,\n\t 0123"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 300))) for _ in range(3000)]
    texts += ["a" * 5000, " " * 3000 + "x", "ab" * 4000, "<|endoftext|>", "x<|endoftext|> y<|endoftext|><|endoftext|>", "<|endoftext"]
    mine = Vocabulary(vocabulary_source())
    for text, ids, want in zip(texts, mine.encode(texts), library().encode_batch(texts, add_special_tokens=False)):
        ids = list(memoryview(ids).cast("i"))
        assert ids == want.ids, text
        assert mine.decode(ids) == text


def test_documents_come_back_unchanged(spark):
    source = vocabulary_source()
    for docs in (odd_documents(spark), documents(spark, [(1, "Größe 12 — naïve text")]), odd_documents(spark).limit(0)):
        tokens = encode(docs, source)
        back = decode(tokens, source)
        assert sorted(back.columns) == sorted(docs.columns)
        key = lambda r: (str(r.doc_id), r.text or "")
        assert sorted(map(key, back.collect())) == sorted(map(key, docs.collect()))


def test_decoding_in_the_same_step(spark, monkeypatch):
    monkeypatch.setattr(bpe, "AT_ONCE", 50)
    monkeypatch.setattr(bpe, "REMEMBERED_WORDS", 20)
    docs = odd_documents(spark).unionByName(documents(spark, [(i, f"Größe {i} — naïve text " * (i % 5)) for i in range(100)]))
    rows = encode(docs, vocabulary_source(), decoded=True).collect()
    assert sorted(r.text for r in rows) == sorted(r.text or "" for r in docs.collect())
    for r, want in zip(rows, library().encode_batch([r.text for r in rows], add_special_tokens=False)):
        assert r.token_ids == want.ids
