"""Near-duplicate texts: documents whose sets of five-word shingles have a Jaccard similarity of 0.75 or more.

Texts with equal sets form a class, and one of each class goes on. Its set is summed up by a SetSketch: 128
registers, each the least of exponential draws over all shingles, on an exponential scale and
truncated to 16 bits. Sketches of parts merge by their maxima, and two sets agree in a register
about as often as they overlap. Four registers make a band; sets that agree in one of the 32
bands are compared by the likelihood of all their registers. That leaves clusters of
documents that may be similar, whose whole texts then meet for exact similarities.

Two sets at the limit of 0.75 share no band with a probability near one in a million, and the
likelihood's margin is four standard errors. Within a group only the links that join it
are passed on, so thousands of copies cost no more than their number.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formline.llm.groups import components, packed
from formline.llm.storage import stored

# Workers get this module's code with the job and need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE = 5
SIMILAR = 75  # percent
REGISTERS = 128
BASE = 1.02
BANDS = 32
#: Four standard errors of a similarity of 0.75 estimated from the registers.
MARGIN = 4 * (0.75 * 0.25 / REGISTERS) ** 0.5

STEP = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: equal numbers stay equal, others look random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > 1_000_000:
            self.clear()
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found


def shingles(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Hashes of the distinct shingles of a text, sorted; a shorter text is one shingle."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    h = np.fromiter(map(hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    width = min(SHINGLE, len(h))
    joined = np.full(len(h) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        joined = joined * STEP + h[i : i + len(joined)]
    return np.unique(mixed(joined))


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """Registers of each set, one row a set. Every shingle throws ever later points onto random registers until none can count."""
    sizes = [len(s) for s in sets]
    state = np.concatenate(sets) if sets else np.empty(0, dtype=np.uint64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    at = np.zeros(len(state))
    least = np.full(len(sets) * REGISTERS, np.inf)
    while len(state):
        state = state + STEP
        draw = mixed(state)
        at = at - np.log(((draw >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / REGISTERS
        np.minimum.at(least, owner * REGISTERS + (draw % np.uint64(REGISTERS)).astype(np.int64), at)
        going = at < least.reshape(-1, REGISTERS).max(axis=1)[owner]
        state, owner, at = state[going], owner[going], at[going]
    scale = np.clip(np.floor(1 - np.log(least) / np.log(BASE)) + 512, 0, 65535)
    return scale.astype("<u2").reshape(-1, REGISTERS)


def sketch_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hashes = WordHashes()
    for batch in batches:
        for start in range(0, len(batch), 256):
            part = batch.iloc[start : start + 256]
            sets = [shingles(t, hashes) for t in part["text"]]
            digests = [xxhash.xxh3_128_digest(s.tobytes()) for s in sets]
            registers = [r.tobytes() if len(s) else None for r, s in zip(sketches(sets), sets)]
            yield pd.DataFrame({"doc_id": part["doc_id"].array, "n_shingles": [len(s) for s in sets], "digest": digests, "registers": registers})


def likely_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """The similarity under which the registers of two sets of known sizes are most likely."""
    above, below = (a > b).sum(axis=-1), (a < b).sum(axis=-1)
    share = (size_a / (size_a + size_b))[:, None]
    grid = np.linspace(0, 1, 41)[None] * np.minimum(share / (1 - share), (1 - share) / share)
    chance = lambda x: np.clip(-np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE), 1e-9, 1)
    up, down = chance(share - (1 - share) * grid), chance((1 - share) - share * grid)
    equal = np.clip(1 - up - down, 1e-9, 1)
    fit = above[:, None] * np.log(up) + below[:, None] * np.log(down) + (a.shape[-1] - above - below)[:, None] * np.log(equal)
    return np.take_along_axis(np.broadcast_to(grid, fit.shape), fit.argmax(axis=1)[:, None], axis=1)[:, 0]


def spanning(n: int, linked) -> Iterator[tuple[int, int]]:
    """Links that join the same members as all links do; ``linked(i, rest)`` tells which of ``rest`` link with i."""
    rest = np.arange(n)
    while len(rest):
        reached, rest = [int(rest[0])], rest[1:]
        while reached and len(rest):
            i = reached.pop()
            found = linked(i, rest)
            for j in rest[found].tolist():
                yield i, j
                reached.append(j)
            rest = rest[~found]


def runs(keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of each run of equal keys."""
    cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    return zip([0, *cuts.tolist()], [*cuts.tolist(), len(keys)])


def maybe_similar(group: pd.DataFrame) -> pd.DataFrame:
    """Links between members of the same band that their registers make plausible."""
    group = group.sort_values("bucket", kind="stable")
    ids, size = group["id"].to_numpy(), group["n_shingles"].to_numpy(dtype=float)
    registers = np.frombuffer(b"".join(group["registers"]), dtype="<u2").reshape(-1, REGISTERS)
    bounds = list(runs(group["bucket"].to_numpy()))
    first = np.repeat([s for s, _ in bounds], [e - s for s, e in bounds])
    plausible = lambda i, j: likely_similarity(registers[i], registers[j], size[i], size[j]) >= SIMILAR / 100 - MARGIN
    near = plausible(first, np.arange(len(ids)))
    links = [(first[near], np.flatnonzero(near))]
    for start, end in bounds:
        if not near[start:end].all():
            pairs = list(spanning(end - start, lambda i, rest: plausible(np.full(len(rest), start + i), start + rest)))
            links.append(tuple(start + np.array(pairs, dtype=np.int64).reshape(-1, 2).T))
    a, b = (ids[np.concatenate(x)] for x in zip(*links))
    return pd.DataFrame({"a": a, "b": b}).query("a != b").drop_duplicates()


def similar(group: pd.DataFrame) -> pd.DataFrame:
    """Links between texts of the same cluster whose whole shingle sets overlap enough."""
    group = group.sort_values("bucket", kind="stable")
    ids, hashes, links = group["id"].to_numpy(), WordHashes(), []
    for start, end in runs(group["bucket"].to_numpy()):
        sets = [shingles(t, hashes) for t in group["text"].iloc[start:end]]
        sizes = np.array([len(s) for s in sets])
        known, flat = np.unique(np.concatenate(sets), return_inverse=True)
        bounds = np.concatenate(([0], np.cumsum(sizes)))
        marked = np.zeros(len(known), dtype=np.int64)

        def linked(i, rest):
            mine = flat[bounds[i] : bounds[i + 1]]
            marked[mine] = 1
            common = np.add.reduceat(marked[flat], bounds[:-1])[rest]
            marked[mine] = 0
            return 100 * common >= SIMILAR * (sizes[i] + sizes[rest] - common)

        links += [(ids[start + i], ids[start + j]) for i, j in spanning(end - start, linked)]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, n_shingles, component_id, kept): the smallest id of each document's group, and whether it is its own.

    Documents without words link with nothing. Rows without an id are their own group, with
    a null ``component_id``, and are kept; rows that share an id share a group.
    """
    narrow = docs.select(F.col("doc_id").cast("long"), "text")
    sketched = stored(narrow.mapInPandas(sketch_batches, "doc_id long, n_shingles long, digest binary, registers binary"), "sketches")
    worded = sketched.where("n_shingles > 0 and doc_id is not null")
    classes = stored(worded.groupBy("digest").agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("registers").alias("registers")), "classes")

    width = 2 * REGISTERS // BANDS
    band = lambda k: F.xxhash64(k, F.substring("registers", k * width + 1, F.lit(width)))
    bands = classes.select("id", F.explode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), band)).alias("bucket"))
    dealt = packed(bands, pack=4000, block=20_000).join(classes.select("id", "n_shingles", "registers"), "id")
    links = dealt.drop("side").groupBy("task").applyInPandas(maybe_similar, "a long, b long")
    below = components(links)
    clusters = stored(below.union(below.select("component", "component").distinct()).toDF("id", "bucket"), "clusters")

    texts = narrow.select(F.col("doc_id").alias("id"), "text").join(clusters, "id", "left_semi")
    exact = packed(clusters, pack=400, block=2000).join(texts, "id").drop("side").groupBy("task").applyInPandas(similar, "a long, b long")
    # Documents of equal sets, and rows of the same id, are linked as they are.
    equal = worded.join(classes.select("digest", "id"), "digest").select(F.col("doc_id").alias("a"), F.col("id").alias("b"))
    groups = stored(components(exact.union(equal)), "groups")
    found = sketched.join(groups, F.col("doc_id") == F.col("id"), "left")
    component = F.coalesce("component", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
