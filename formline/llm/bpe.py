"""Byte-pair encoding of texts to token ids, and back.

Encoding speculates and verifies: every word is first cut greedily into the longest
tokens of the vocabulary. Byte-pair merging gives the same tokens exactly if each adjacent
pair of them, merged on its own, stays the same two tokens, which is looked up for all new
words of a batch at once. Only words with a pair that fails are merged step by step.

The vocabulary comes from the file of a public byte-level tokenizer. It is read once by the
caller and travels with the job, so workers need no file. Texts are encoded whole; a null or
empty text has no tokens. Its special tokens are found in texts first, as the file asks.
"""

from __future__ import annotations

import functools
import heapq
import json
import os
import sys
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Workers get this module's code with the job and need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

VOCABULARY_FILE = "byte_bpe_50k.json"

#: How byte-level vocabularies cut a text into words before merging.
WORD = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Bytes up to which a word's pairs are searched in a plain list; longer ones use a heap.
SHORT_WORD = 64

#: Words, and characters in them, whose tokens a worker remembers before it starts afresh; likewise for pairs of tokens.
REMEMBERED_WORDS = 200_000
REMEMBERED_CHARS = 8_000_000

#: Bytes of texts or token ids that a worker handles at once, besides its input: one row at least.
AT_ONCE = 1 << 20


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def to_bytes(spelled: str, letters: dict[int, int] = {ord(c): b for b, c in enumerate(byte_letters())}) -> bytes:
    return spelled.translate(letters).encode("latin-1")


class Decoder:
    """The bytes of each token id, which is all that decoding needs."""

    def __init__(self, source: str):
        data = json.loads(source)
        special = {t["id"]: t["content"].encode() for t in data["added_tokens"]}
        found = {i: to_bytes(t) for t, i in data["model"]["vocab"].items() if i not in special} | special
        self.bytes_of = [found.get(i, b"") for i in range(1 + max(found))]

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


class Vocabulary(Decoder):
    def __init__(self, source: str):
        super().__init__(source)
        data = json.loads(source)
        special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.spelled = data["model"]["vocab"]
        self.ids = {self.bytes_of[i]: i for t, i in self.spelled.items() if t not in special}
        self.letters = [self.ids[bytes([b])] for b in range(256)]
        #: Length of the longest token that starts with three given bytes.
        self.longest: dict[bytes, int] = {}
        for token in sorted(self.ids, key=len):
            self.longest[token[:3]] = len(token)
        self.pairs = data["model"]["merges"]
        self.special = special
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.word = regex.compile(WORD)
        self.known_pairs: dict[int, bool] = {}
        self.words: dict[str, bytes] = {}
        self.chars = 0

    @functools.cached_property
    def merges(self) -> dict[tuple[int, int], int]:
        """Rank of each pair that merges, with the result in the low 32 bits; decoding does without it."""
        found = {}
        for rank, pair in enumerate(self.pairs):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            found[self.spelled[left], self.spelled[right]] = rank << 32 | self.spelled[left + right]
        return found

    def merged(self, word: bytes) -> list[int]:
        """Exact merging: the pair of lowest rank first, leftmost among equals."""
        ids = [self.letters[b] for b in word]
        if len(ids) <= SHORT_WORD:
            rank, none = self.merges.get, len(self.pairs) << 32
            ranks = [rank(p, none) for p in zip(ids, ids[1:])]
            while ranks and (best := min(ranks)) != none:
                i = ranks.index(best)
                ids[i : i + 2] = [best & 0xFFFFFFFF]
                del ranks[i]
                if i < len(ranks):
                    ranks[i] = rank((ids[i], ids[i + 1]), none)
                if i:
                    ranks[i - 1] = rank((ids[i - 1], ids[i]), none)
            return ids
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        waiting = [(self.merges[p], i, p) for i, p in enumerate(zip(ids, ids[1:])) if p in self.merges]
        heapq.heapify(waiting)
        while waiting:
            _, i, pair = heapq.heappop(waiting)
            j = after[i]
            if j >= len(ids) or (ids[i], ids[j]) != pair:
                continue
            ids[i], ids[j], after[i] = self.merges[pair] & 0xFFFFFFFF, -1, after[j]
            if after[j] < len(ids):
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(ids) and (ids[a], ids[b]) in self.merges:
                    heapq.heappush(waiting, (self.merges[ids[a], ids[b]], a, (ids[a], ids[b])))
        return [i for i in ids if i >= 0]

    def speculated(self, word: bytes) -> list[int]:
        """Greedy cut into the longest tokens."""
        found, at = [], 0
        while at < len(word):
            end = min(len(word), at + self.longest.get(word[at : at + 3], 2))
            while (token := self.ids.get(word[at:end])) is None:
                end -= 1
            found.append(token)
            at = end
        return found

    def learn(self, words: Iterable[str]) -> None:
        """Remember the tokens of new words: speculate for all, check all adjacent pairs, merge where one fails."""
        raw = [w.encode() for w in words]
        guesses = [self.speculated(w) for w in raw]
        flat = np.array([t for g in guesses for t in (*g, -1)], dtype=np.int64)
        # A token before the end of its word is paired with nothing (0): it must be what merging makes of it.
        codes = (flat[:-1] << 32) | (flat[1:] + 1)
        inner = flat[:-1] >= 0
        pairs, place = np.unique(codes[inner], return_inverse=True)
        good = np.ones(len(codes), dtype=bool)
        good[inner] = np.array([self.compatible(c) for c in pairs.tolist()], dtype=bool)[place]
        ends = np.cumsum([len(g) + 1 for g in guesses])
        failing = np.logical_or.reduceat(~np.append(good, True), np.concatenate(([0], ends[:-1])))
        for word, text, guess, wrong in zip(words, raw, guesses, failing.tolist()):
            self.words[word] = array("i", self.merged(text) if wrong else guess).tobytes()

    def compatible(self, code: int) -> bool:
        found = self.known_pairs.get(code)
        if found is None:
            pair = [code >> 32] + ([(code & 0xFFFFFFFF) - 1] if code & 0xFFFFFFFF else [])
            found = self.known_pairs[code] = self.merged(b"".join(self.bytes_of[t] for t in pair)) == pair
        return found

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Token ids of each text as packed 32-bit numbers."""
        cut = []
        for text in texts:
            parts = self.special_split.split(text or "") if self.special_split else [text or ""]
            cut.append([(p, None) if p in self.special else (None, self.word.findall(p)) for p in parts])
        if len(self.words) > REMEMBERED_WORDS or self.chars > REMEMBERED_CHARS:
            self.words.clear()
            self.chars = 0
        if len(self.known_pairs) > REMEMBERED_WORDS:
            self.known_pairs.clear()
        if new := list(set().union(*(found for parts in cut for _, found in parts if found)) - self.words.keys()):
            self.learn(new)
            self.chars += sum(map(len, new))
        packed = lambda token: np.int32(self.special[token]).tobytes()
        return [b"".join(packed(s) if s else b"".join(map(self.words.__getitem__, found)) for s, found in parts) for parts in cut]


def vocabulary_source(folder: str | None = None) -> str:
    """The vocabulary file's text, from ``folder`` or the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        return file.read()


def slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Smaller batches of about ``AT_ONCE`` bytes in ``column``, which bound what a worker holds besides its input."""
    for batch in batches:
        values = batch.column(column)
        sizes = pc.binary_length(values) if pa.types.is_string(values.type) else pc.multiply(pc.list_value_length(values), 4)
        ends = np.cumsum(pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + AT_ONCE, side="right")))
            yield batch.slice(start, end - start)
            start = end


def replaced(batch: pa.RecordBatch, column: str, name: str, values: pa.Array) -> pa.RecordBatch:
    """``batch`` without ``column`` and with ``values`` as its last column."""
    kept = [(n, c) for n, c in zip(batch.schema.names, batch.columns) if n != column]
    return pa.RecordBatch.from_arrays([*(c for _, c in kept), values], names=[*(n for n, _ in kept), name])


def id_lists(packed: list[bytes]) -> pa.ListArray:
    offsets = np.concatenate(([0], np.cumsum([len(p) // 4 for p in packed]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(packed), dtype=np.int32)))


def encode(docs: DataFrame, source: str, decoded: bool = False) -> DataFrame:
    """``docs`` with ``token_ids`` in place of ``text``, or with both, where ``text`` is decoded from the ids.

    Decoding in the same step saves workers of its own, each with a vocabulary.
    """

    def run(batches):
        vocabulary = Vocabulary(source)
        for batch in slices(batches, "text"):
            packed = vocabulary.encode(batch.column("text").to_pylist())
            found = replaced(batch, "text", "token_ids", id_lists(packed))
            if decoded:
                texts = [vocabulary.decode(memoryview(ids).cast("i")) for ids in packed]
                found = replaced(found, "text", "text", pa.array(texts, pa.string()))
            yield found

    rest = docs.drop("token_ids")
    result = rest.drop("text").withColumn("token_ids", F.lit(None).cast("array<int>"))
    return rest.mapInArrow(run, (result.withColumn("text", F.lit(None).cast("string")) if decoded else result).schema)


def decode(tokens: DataFrame, source: str) -> DataFrame:
    """``tokens`` with ``text`` in place of ``token_ids``."""

    def run(batches):
        decoder = Decoder(source)
        for batch in slices(batches, "token_ids"):
            texts = [decoder.decode(ids.values.to_numpy(zero_copy_only=False).tolist() if ids.is_valid else ()) for ids in batch.column("token_ids")]
            yield replaced(batch, "token_ids", "text", pa.array(texts, pa.string()))

    rest = tokens.drop("text")
    return rest.mapInArrow(run, rest.drop("token_ids").withColumn("text", F.lit(None).cast("string")).schema)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and digest of every document's token ids, and digest of the text decoded from them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    tokens = encode(docs, vocabulary_source(), decoded=True)
    joined = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return tokens.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(joined, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
