"""Near-duplicate vectors: pairs with a cosine of 0.95 or more, and the groups they form.

Vectors are scaled to length one and hashed by quantised random projections (p-stable hashing for
Euclidean distance): a table's bucket is made of ten projections cut into steps. Vectors that share a bucket in
any of 24 tables are compared exactly, in double precision, whatever else they carry. At the
limit a pair shares none with a probability below one in a thousand, and less the closer it is.

Equal vectors are compared once and counted as often as they occur. Inside a bucket, cosines are
computed block by block; only counts and the links that join a group leave it. A pair counts in
the first table where it meets. Vectors that are null, zero or hold null or non-finite components
link with nothing.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formline.llm.groups import components, packed
from formline.llm.storage import stored

# Workers get this module's code with the job and need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SIMILAR = 0.95
TABLES = 24
PROJECTIONS = 10
STEP_WIDTH = 2.0
#: Rows of a cosine matrix computed at a time.
ROWS = 512


def unit(vectors: list) -> np.ndarray:
    matrix = np.array([np.asarray(v, dtype=np.float64) for v in vectors])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def buckets(matrix: np.ndarray) -> np.ndarray:
    """One 64-bit bucket a table for each unit vector."""
    rng = np.random.default_rng(matrix.shape[1])
    directions = rng.standard_normal((matrix.shape[1], TABLES * PROJECTIONS))
    steps = np.floor((matrix @ directions + rng.uniform(0, STEP_WIDTH, TABLES * PROJECTIONS)) / STEP_WIDTH).astype(np.int64)
    factors = rng.integers(1, 2**62, TABLES * PROJECTIONS) * 2 + 1
    return (steps * factors).reshape(len(matrix), TABLES, PROJECTIONS).sum(axis=2) + np.arange(TABLES) * (2**58 + 1) + matrix.shape[1]


def hash_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for _, part in batch.groupby(batch["embedding"].map(len)):
            yield part.assign(buckets=list(buckets(unit(part["embedding"]))))


def linked_in_buckets(group: pd.DataFrame) -> pd.DataFrame:
    """Rows (a, b, n): vectors linked with a that first meet it here, and links (a, b) that join the bucket's groups."""
    found = []
    for _, part in group.groupby("bucket", sort=False):
        ids, copies = part["id"].to_numpy(), part["copies"].to_numpy()
        matrix, tables = unit(part["embedding"]), np.stack(part["buckets"].to_numpy())
        table = int(np.flatnonzero((tables == part["bucket"].iloc[0]).all(axis=0))[0])
        side = part["side"].fillna(-1).to_numpy()
        near = np.zeros((len(ids), len(ids)), dtype=bool)
        counts = np.zeros(len(ids), dtype=np.int64)
        for start in range(0, len(ids), ROWS):
            rows = slice(start, start + ROWS)
            block = matrix[rows] @ matrix.T >= SIMILAR
            block &= (side[rows, None] != side) | (side[rows, None] < 0)
            block[np.arange(len(block)), start + np.arange(len(block))] = False
            near[rows] = block
            met = np.zeros_like(block)
            for t in range(table):
                met |= tables[rows, t, None] == tables[:, t]
            counts[rows] = (block & ~met) @ copies
        if near.any():
            found.append(pd.DataFrame({"a": ids, "b": ids, "n": counts})[counts > 0])
            found.append(pd.DataFrame(joining(near), columns=["a", "b"]).apply(lambda c: ids[c]).assign(n=0))
    return pd.concat(found) if found else pd.DataFrame({"a": [], "b": [], "n": []}, dtype="int64")


def joining(near: np.ndarray) -> np.ndarray:
    """Pairs (member, first member) of each connected part of a symmetric link matrix."""
    left, pairs = near.any(axis=1), []
    while left.any():
        first = int(left.argmax())
        reached = edge = np.arange(len(near)) == first
        while edge.any():
            edge = near[edge].any(axis=0) & ~reached
            reached = reached | edge
        pairs += [(i, first) for i in np.flatnonzero(reached).tolist() if i != first]
        left &= ~reached
    return np.array(pairs, dtype=np.int64).reshape(-1, 2)


def linked_vectors(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, n_links, component_id, kept) for every row of (vec_id, embedding).

    Rows without an id have no links, a null ``component_id``, and are kept.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
    sound = F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    usable = rows.where(sound & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull())
    # Adding zero turns -0.0 into 0.0.
    keyed = usable.select("vec_id", F.transform("embedding", lambda x: x + F.lit(0.0)).alias("embedding")).withColumn("digest", F.sha2(F.to_json(F.struct("embedding")), 256))
    classes = keyed.groupBy("digest").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
    schema = "digest string, id long, copies long, embedding array<double>, buckets array<long>"
    hashed = stored(classes.mapInPandas(hash_batches, schema), "vector-buckets")

    dealt = packed(hashed.select("id", F.explode("buckets").alias("bucket")), pack=4000, block=2000)
    links = dealt.join(hashed.drop("digest"), "id").groupBy("task").applyInPandas(linked_in_buckets, "a long, b long, n long")
    links = stored(links, "vector-links")
    counts = links.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    members = keyed.select("vec_id", "digest").join(hashed.select("digest", "id", "copies"), "digest")
    groups = components(links.select("a", "b").union(members.select("vec_id", "id")))
    linked = members.join(counts, "id", "left").select("vec_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    # Rows of the same id count all their links together; each gets the sum.
    linked = linked.groupBy(F.col("vec_id").alias("a")).agg(F.sum("n_links").alias("n_links"))
    joined = rows.select("vec_id").join(linked, F.col("vec_id") == F.col("a"), "left").join(groups, F.col("vec_id") == F.col("id"), "left")
    component = F.coalesce("component", "vec_id")
    return joined.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept")
    )


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every stored vector."""
    return linked_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding"))
