"""Near copies among embeddings: tiles compared in the order of their principal components."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from actuaria.llm.components import connected_components
from actuaria.llm.storage import saved

TILE = 1024
BINS = 1024
DIMENSIONS_AT_ONCE = 16
PARTIAL_SUMS = 16


def _unit_rows(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and unit vectors in double precision, for each vector length that occurs."""
    sizes = np.asarray(column.value_lengths())
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        matrix = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)
        matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
        yield rows, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Principal axes of all vectors, largest variance first, for each vector length.

    Tasks add up matrices of products; their number is cut down before the driver adds the last few.
    """
    schema = "size int, products array<double>"

    def products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, unit in _unit_rows(batch["embedding"]):
                total[unit.shape[1]] = total.get(unit.shape[1], 0) + unit.T @ unit
        yield _sums(total)

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, flat in zip(batch["size"].to_pylist(), batch["products"], strict=True):
                total[size] = total.get(size, 0) + np.asarray(flat.values).reshape(size, size)
        yield _sums(total)

    total: dict[int, np.ndarray] = {}
    for row in vectors.select("embedding").mapInArrow(products, schema).repartition(PARTIAL_SUMS).mapInArrow(add, schema).collect():
        total[row["size"]] = total.get(row["size"], 0) + np.reshape(row["products"], (row["size"], row["size"]))
    return {size: np.linalg.eigh(matrix)[1][:, ::-1] for size, matrix in total.items()}


def _sums(total: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array([m.ravel() for m in total.values()],
                                                                                  pa.list_(pa.float64()))], ["size", "products"])


def tile_links(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of a and of b with a partner, and which of them have a cosine of `threshold` or more.

    Leading dimensions are summed first.  What the others can add is at most the product of
    their norms, so rows without a partner in reach are left out as soon as that is known.
    """
    rows, columns = np.arange(len(a)), np.arange(len(b))
    cosines = np.zeros((len(a), len(b)))
    rest_a, rest_b = (np.sqrt(np.cumsum(m[:, ::-1] ** 2, axis=1))[:, ::-1] for m in (a, b))
    for low in range(0, a.shape[1], DIMENSIONS_AT_ONCE):
        high = low + DIMENSIONS_AT_ONCE
        cosines += a[rows, low:high] @ b[columns, low:high].T
        if high < a.shape[1]:
            near = cosines + np.outer(rest_a[rows, high], rest_b[columns, high]) >= threshold - 1e-9
            keep_a, keep_b = near.any(axis=1), near.any(axis=0)
            rows, columns, cosines = rows[keep_a], columns[keep_b], cosines[np.ix_(keep_a, keep_b)]
    return rows, columns, cosines >= threshold


def _roots(links: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest id that each row and each column reaches through the links of one pair of tiles."""
    far = np.iinfo(np.int64).max
    while True:
        new_b = np.minimum(b, np.where(links, a[:, None], far).min(axis=0, initial=far))
        new_a = np.minimum(a, np.where(links, new_b[None, :], far).min(axis=1, initial=far))
        if (new_a == a).all() and (new_b == b).all():
            return a, b
        a, b = new_a, new_b


def link_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Every vector's links to others of its label, and the group that links join it to.

    Two vectors link when their labels are equal and not null and their cosine is `threshold` or
    more.  Returns vec_id, n_links, component_id (smallest vec_id reachable, itself included) and
    kept (whether the vector stands for its group), one row for each input row.  Vectors that are
    null, empty or zero or hold null or non-finite components link with nothing, and so do vectors
    of unlike length.  Other columns are ignored.

    Equal vectors are compared once.  The others are ordered by their first principal component
    into tiles of about 1024; tiles whose components lie too far apart are never compared.
    """
    given = vectors.select("vec_id", "label", "embedding")
    usable = F.coalesce(F.exists("embedding", lambda x: x != 0) & ~F.exists(
        "embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))), F.lit(False))
    unique = saved(given.where(usable & F.col("label").isNotNull()).groupBy("label", "embedding")
                   .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    axes = principal_axes(unique)
    reach = float(np.sqrt(2 - 2 * threshold)) + 1e-9

    def turn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, unit in _unit_rows(batch["embedding"]):
                turned = unit @ axes[unit.shape[1]]
                part = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [part["id"], part["label"], part["copies"], pa.array([unit.shape[1]] * len(rows), pa.int32()),
                     pa.array(turned[:, 0]), pa.array([v.tobytes() for v in turned], pa.binary())],
                    ["id", "label", "copies", "size", "lead", "vector"])

    turned = unique.mapInArrow(turn, T.StructType([*(unique.schema[c] for c in ("id", "label", "copies")), T.StructField(
        "size", T.IntegerType()), T.StructField("lead", T.DoubleType()), T.StructField("vector", T.BinaryType())]))
    turned = turned.withColumn("bin", F.floor((F.col("lead") + 1) * (BINS / 2)))

    # A row's place in the order is its bin's start plus a hashed place within the bin.
    earlier = Window.partitionBy("label", "size").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = (turned.groupBy("label", "size", "bin").agg(F.count("*").alias("rows"))
            .withColumn("before", F.coalesce(F.sum("rows").over(earlier), F.lit(0))))
    place = F.col("before") + F.pmod(F.xxhash64("id"), F.col("rows"))
    tiles = saved(turned.join(bins, ["label", "size", "bin"]).withColumn("tile", F.floor(place / TILE))
                  .groupBy("label", "size", "tile").agg(
                      F.min("lead").alias("low"), F.max("lead").alias("high"),
                      F.collect_list(F.struct("id", "copies", "vector")).alias("rows")))

    outline = tiles.select("label", "size", "tile", "low", "high")
    right = outline.select("label", "size", *(F.col(c).alias(f"{c}_b") for c in ("tile", "low", "high")))
    pairs = outline.join(right, ["label", "size"]).where(
        (F.col("tile") <= F.col("tile_b")) & (F.col("low_b") - F.col("high") <= reach) & (F.col("low") - F.col("high_b") <= reach))
    work = (pairs.select("label", "size", "tile", "tile_b")
            .join(tiles.select("label", "size", "tile", "rows"), ["label", "size", "tile"])
            .join(tiles.select("label", "size", F.col("tile").alias("tile_b"), F.col("rows").alias("rows_b")),
                  ["label", "size", "tile_b"])
            .select((F.col("tile") == F.col("tile_b")).alias("same"), "rows", "rows_b"))

    def unpack(rows: pa.StructScalar) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids, copies, data = (rows.values.field(i) for i in range(3))
        return np.asarray(ids), np.asarray(copies), np.frombuffer(b"".join(data.to_pylist())).reshape(len(ids), -1)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for same, rows_a, rows_b in zip(batch["same"].to_pylist(), batch["rows"], batch["rows_b"], strict=True):
                (ids_a, copies_a, a), (ids_b, copies_b, b) = unpack(rows_a), unpack(rows_b)
                at_a, at_b, links = tile_links(a, b, threshold)
                ids_a, ids_b = ids_a[at_a], ids_b[at_b]
                if same:
                    links &= ids_a[:, None] != ids_b[None, :]
                root_a, root_b = _roots(links, ids_a, ids_b)
                out = [(ids_a, links @ copies_b[at_b], root_a)]
                if not same:
                    out.append((ids_b, copies_a[at_a] @ links, root_b))
                for ids, n, roots in out:
                    yield pa.RecordBatch.from_arrays([pa.array(x[n > 0], pa.int64()) for x in (ids, n, roots)], ["id", "n", "root"])

    # One pair of tiles is a few megabytes: few of them travel to a Python worker at once.
    found = saved(work.mapInArrow(compare, "id long, n long, root long"))
    groups = connected_components(found.select(F.col("id").alias("u"), F.col("root").alias("v")))
    linked = (unique.join(found.groupBy("id").agg(F.sum("n").alias("n")), "id", "left")
              .join(groups.withColumnRenamed("node", "id"), "id", "left")
              .select("label", "embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "id").alias("component_id")))
    return given.join(linked, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
