"""Nearest vectors by inner product through cross-polytope hashing.

A vector is turned by fast Hadamard pseudo-rotations and filed under the
signed axis it then lies closest to, once per table. A query looks into the
cells of its several closest axes in every table and ranks what it finds by
exact inner products of the original vectors. Candidates are filed apart by
length, so that an angle stands for an inner product. Lengths that few vectors
have are not hashed but met by every query, and a query that still finds fewer
than k others is compared with all vectors.

Equal vectors form one class: only a class's smallest ids can be among the k
nearest, so copies of one vector never fill a cell. Cells are cut into chunks
of bounded size, each met by all queries that look into the cell.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from fieldwork.llm.components import settled

TABLES = 8
PROBES = 16
CHUNK_ROWS = 20_000
# Longest to shortest vector filed together.
BAND = 1.1
# Vectors of a band that every query meets, instead of looking into about as many cells.
FEW = 1000
SEED = 11


def usable(vector: Column) -> Column:
    """Whether a vector is present, finite throughout and not zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the width is a power of two."""
    width, half = x.shape[1], 1
    while half < width:
        x = x.reshape(len(x), -1, 2, half)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2)
        half *= 2
    return x.reshape(len(x), width)


def closest_axes(x: np.ndarray, table: int, count: int) -> np.ndarray:
    """The ``count`` signed axes nearest to each row after rotation ``table``."""
    width = 1 << max(x.shape[1] - 1, 0).bit_length()
    turned = np.pad(x.astype(np.float32), ((0, 0), (0, width - x.shape[1])))
    signs = np.random.default_rng([SEED, table]).choice(np.array([-1, 1], np.float32), (3, width))
    for flip in signs:
        turned = hadamard(turned * flip)
    both = np.concatenate([turned, -turned], axis=1)
    count = min(count, both.shape[1])
    return np.argpartition(-both, count - 1, axis=1)[:, :count]


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _cells(rows: DataFrame, probes: int, longest: float, level: bool) -> DataFrame:
    """Each row once per table and probe, with its cell.

    With vectors of unequal length, the candidates of a band get one more
    component that makes them all equally long; queries get a zero there.
    Nearest by angle is then largest by inner product. The component stays
    small, as no vector of a band is much shorter than another. Where it
    doubles the number of axes, queries look into twice as many cells.
    """
    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x, count = _matrix(batch.column("vector")), probes
            if not level:
                spare = np.zeros(len(x))
                if probes == 1:
                    top = longest / BAND ** batch.column("band").to_numpy().astype(float)
                    spare = np.sqrt(np.maximum(top**2 - (x**2).sum(1), 0))
                elif x.shape[1] & (x.shape[1] - 1) == 0:
                    count = 2 * probes
                x = np.concatenate([x, spare[:, None]], axis=1)
            for table in range(TABLES):
                axes = closest_axes(x, table, count)
                take = batch.take(pa.array(np.repeat(np.arange(len(x)), axes.shape[1])))
                cell = (axes.ravel() + (table << 20)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*take.columns, pa.array(cell)], names=[*take.schema.names, "cell"])

    return rows.mapInArrow(file, ", ".join(f"`{n}` {t}" for n, t in rows.dtypes) + ", cell int")


def nearest(vectors: DataFrame, queries: Column, k: int, id_col: str = "vec_id", vector_col: str = "embedding",
            probes: int = PROBES) -> DataFrame:
    """The ``k`` nearest other rows of every row for which ``queries`` holds.

    Returns query_id, rank from 1, vec_id and score, the exact inner product in
    double precision; ties go to the smaller id. Vectors that are null, zero or
    hold a null or non-finite component take no part, nor do null ids. All
    vectors must have the same number of components. Repeated rows count once.
    """
    rows = vectors.filter(usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), queries.alias("asks"),
        F.xxhash64(vector_col).alias("class"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    least, most = rows.agg(F.min(length), F.max(length)).first()
    most = most or 1.0
    level = (least or most) > 0.999 * most

    smallest = Window.partitionBy("class").orderBy("id")
    classes = (rows.dropDuplicates(["class", "id"]).withColumn("_place", F.row_number().over(smallest)).filter(F.col("_place") <= k + 1)
               .groupBy("class").agg(F.sort_array(F.collect_list("id")).alias("ids"), F.first("vector").alias("vector"))
               .withColumn("band", F.lit(0) if level else F.greatest(F.floor(F.log(most / length) / float(np.log(BAND))), F.lit(0)).cast("int")))
    classes = settled(classes, "nearest-classes")
    bands = classes.groupBy("band").count().collect()  # one row per band
    hashed = F.col("band").isin([b["band"] for b in bands if b["count"] > FEW])
    asked = rows.filter("asks").groupBy("class").agg(F.first("vector").alias("vector"))

    filed = _cells(classes.filter(hashed), 1, most, level)
    sizes = filed.groupBy("cell", "band").agg(F.ceil(F.count("*") / CHUNK_ROWS).cast("int").alias("chunks"))
    sizes = F.broadcast(sizes)  # one row per table, signed axis and band
    filed = filed.join(sizes, ["cell", "band"]).withColumn("chunk", F.pmod(F.col("class"), F.col("chunks")).cast("int")).drop("chunks")
    looking = _cells(asked, probes, most, level).join(sizes.withColumnRenamed("band", "held_band"), "cell").withColumn(
        "chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).drop("chunks")

    def rank(key: tuple[pa.Scalar, ...], held: pa.Table, asking: pa.Table) -> pa.Table:
        out_class, out_near = [], []
        if held.num_rows and asking.num_rows:
            x, ids = _matrix(held["vector"]), held["ids"].to_pylist()
            q, name = _matrix(asking["vector"]), asking["class"].to_pylist()
            keep = min(k + 1, len(x))
            slack = 1e-9 * np.sqrt((x**2).sum(1).max() * (q**2).sum(1))
            for a in range(0, len(q), 256):
                score = q[a:a + 256] @ x.T
                cut = np.partition(score, len(x) - keep, axis=1)[:, len(x) - keep] - slack[a:a + 256]
                for i, line in enumerate(score):
                    found = np.flatnonzero(line >= cut[i])
                    exact = (x[found] * q[a + i]).sum(axis=1)
                    best = sorted((-s, v) for s, j in zip(exact.tolist(), found) for v in ids[j])[:k + 1]
                    out_class.append(name[a + i])
                    out_near.append([{"away": s, "id": v} for s, v in best])
        return pa.table({"class": pa.array(out_class, pa.int64()),
                         "near": pa.array(out_near, pa.list_(pa.struct([("away", pa.float64()), ("id", pa.int64())])))})

    def ranked(held: GroupedData, asking: GroupedData) -> DataFrame:
        return held.cogroup(asking).applyInArrow(rank, "class long, near array<struct<away:double,id:long>>")

    def all_ranked(held: DataFrame, asking: DataFrame) -> DataFrame:
        """Every block of queries meets every block of vectors."""
        blocks, parts = held.count() // CHUNK_ROWS + 1, asking.count() // CHUNK_ROWS + 1
        every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
        held = held.withColumn("block", F.pmod("class", F.lit(blocks)).cast("int")).withColumn("part", every(parts))
        asking = asking.withColumn("part", F.pmod("class", F.lit(parts)).cast("int")).withColumn("block", every(blocks))
        return ranked(held.groupBy("block", "part"), asking.groupBy("block", "part"))

    def closest(found: DataFrame) -> DataFrame:
        return found.groupBy("class").agg(F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("near")))), 1, k + 1).alias("near"))

    found = ranked(filed.groupBy("cell", "band", "chunk"), looking.groupBy("cell", "held_band", "chunk"))
    best = settled(closest(found.union(all_ranked(classes.filter(~hashed), asked))), "nearest-found")
    full = best.filter(F.size("near") > k)
    short = settled(asked.join(full, "class", "left_anti"), "nearest-short")
    if not short.isEmpty() and any(b["count"] > FEW for b in bands):
        best = full.union(closest(all_ranked(classes, short)))
    asking = rows.filter("asks").select("class", F.col("id").alias("query_id")).distinct()
    others = F.slice(F.filter("near", lambda n: n["id"] != F.col("query_id")), 1, k)
    return (asking.join(best, "class").select("query_id", F.posexplode(others).alias("place", "n"))
            .select("query_id", (F.col("place") + 1).alias("rank"), F.col("n.id").alias("vec_id"), (-F.col("n.away")).alias("score")))
