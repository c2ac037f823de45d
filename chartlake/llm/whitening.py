"""Whitening of embeddings: decorrelated components of unit variance, by distributed block matrices.

Rows are packed into blocks of a few megabytes. The product of the blocks with their own transposes gives the
scatter matrix, which is as wide as the vectors and small enough to be decomposed locally. Multiplying the
blocks by the resulting whitening matrix projects the rows.

Vectors hold whole numbers (see ``fixed_point``), so repeated ones, sums and deviations are exact, and entries far
from zero lose nothing when they are centred.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix, MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from chartlake.llm.tables import read_table
from chartlake.llm.tokens import slices
from chartlake.session import shared_dir

#: Numbers in one block; as doubles they take 2 MB.
BLOCK_ENTRIES = 262_144
#: Blocks that one task multiplies at a time.
BLOCKS_PER_TASK = 16
#: Entries beyond this cannot be told apart as doubles, so their vectors are left out like those with infinite entries.
LARGEST = 2.0 ** 46
MATRIX = pa.struct([("type", pa.int8()), ("numRows", pa.int32()), ("numCols", pa.int32()),
                    ("colPtrs", pa.list_(pa.int32())), ("rowIndices", pa.list_(pa.int32())),
                    ("values", pa.list_(pa.float64())), ("isTransposed", pa.bool_())])
PLACE = pa.struct([("row", pa.int64()), ("column", pa.int64())])
BLOCKS = StructType([StructField("place", StructType([StructField("row", LongType()), StructField("column", LongType())])),
                     StructField("matrix", MatrixUDT())])


def fixed_point(vector: Column | str, scale: int = 64, shift: int = 1_000_000) -> Column:
    """``floor(scale * entry) + shift`` of each entry; null if an entry is null or not finite."""
    vector = (F.col(vector) if isinstance(vector, str) else vector).cast("array<double>")
    fine = F.forall(vector, lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False)))
    return F.when(fine, F.transform(vector, lambda c: F.floor(scale * c) + shift))


def _packed(vectors: DataFrame, width: int) -> DataFrame:
    """One row per block: its number, the ids of its rows, and their entries as 64-bit integers."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for at, batch in enumerate(slices(batches, max(1, BLOCK_ENTRIES // width))):
            data = batch["vector"].flatten().to_numpy(zero_copy_only=False).astype("<i8")
            ids = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch["vec_id"])
            yield pa.RecordBatch.from_arrays(
                [pa.array([task], pa.int64()), pa.array([at], pa.int64()), ids, pa.array([data.tobytes()])],
                ["task", "at", "ids", "entries"])

    shared_dir(vectors.sparkSession)
    kind = vectors.schema["vec_id"].dataType.simpleString()
    # A checkpoint is read row by row; Parquet would be read by thousands of rows, and these are large.
    blocks = vectors.select("vec_id", "vector").mapInArrow(
        pack, f"task bigint, at bigint, ids array<{kind}>, entries binary").checkpoint()
    longest = (blocks.agg(F.max("at")).first()[0] or 0) + 1
    return blocks.select((F.col("task") * longest + F.col("at")).alias("block"), "ids", "entries")


def _each_block(blocks: DataFrame, make: Callable[[dict], pa.RecordBatch], schema: StructType | str) -> DataFrame:
    """What ``make`` returns for each row of ``blocks``."""
    return blocks.mapInArrow(lambda batches: (make(row) for batch in batches for part in slices([batch], 1)
                                              for row in part.to_pylist()), schema)


class Whitening:
    """The components of a fit list: mean, eigenvalues and the matrix that whitens centred rows."""

    def __init__(self, distinct: DataFrame, width: int, components: int):
        self.width = width
        blocks = _packed(distinct, width)

        def add(row: dict) -> pa.RecordBatch:
            entries = np.frombuffer(row["entries"], "<i8").reshape(-1, width)
            return pa.RecordBatch.from_arrays([pa.array([len(entries)]), pa.array([entries.sum(0).tolist()])], ["n", "sums"])

        added = _each_block(blocks.select("entries"), add, "n bigint, sums array<bigint>")
        sums = added.select("n", F.posexplode("sums")).groupBy("pos").agg(F.sum("n"), F.sum("col")).orderBy("pos").collect()
        self.n, self.sums = sums[0][1], np.array([r[2] for r in sums], np.int64)
        self.blocks, self.tasks = self._extent(blocks)

        rows = self._matrix(self._centred(blocks, None), self.blocks, 1)
        # The plain multiply() would bring all blocks to one task; the last number deals them to many.
        scatter = rows.transpose()._java_matrix_wrapper.call("multiply", rows._java_matrix_wrapper._java_model, self.tasks)
        covariance = BlockMatrix(scatter, width, width).toLocalMatrix().toArray() / self.n
        values, vectors = np.linalg.eigh((covariance + covariance.T) / 2)
        values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
        total = np.trace(covariance)
        self.defined = values > total * width * np.finfo(float).eps
        self.explained = values / total if total else np.zeros(len(values))
        self.matrix = np.where(self.defined, vectors / np.sqrt(np.where(self.defined, values, 1)), 0)
        self.identity_error = self._identity_error(blocks)

    def _extent(self, blocks: DataFrame) -> tuple[int, int]:
        """How far block numbers go, and how many tasks should multiply them."""
        last, count = blocks.agg(F.max("block"), F.count("*")).first()
        return last + 1, -(-count // BLOCKS_PER_TASK)

    def _centred(self, blocks: DataFrame, side: int | None) -> DataFrame:
        """Block matrix entries of centred rows, below each other or dealt to a square of ``side`` blocks."""
        n, sums, width = self.n, self.sums, self.width

        def centre(row: dict) -> pa.RecordBatch:
            entries = (np.frombuffer(row["entries"], "<i8").reshape(-1, width) * n - sums) / n
            at = divmod(row["block"], side or 1)
            matrix = pa.StructArray.from_arrays(
                [pa.array([1], pa.int8()), pa.array([len(entries)], pa.int32()), pa.array([width], pa.int32()),
                 pa.nulls(1, pa.list_(pa.int32())), pa.nulls(1, pa.list_(pa.int32())),
                 pa.ListArray.from_arrays(pa.array([0, entries.size], pa.int32()), pa.array(entries.ravel("F"))),
                 pa.array([False])], fields=list(MATRIX))
            return pa.RecordBatch.from_arrays([pa.array([{"row": at[0], "column": at[1]}], PLACE), matrix], ["place", "matrix"])

        return _each_block(blocks.select("block", "entries"), centre, BLOCKS)

    def _matrix(self, blocks: DataFrame, down: int, across: int) -> BlockMatrix:
        height = max(1, BLOCK_ENTRIES // self.width)
        return BlockMatrix(callMLlibFunc("createBlockMatrix", blocks, height, self.width, down * height, across * self.width),
                           height, self.width)

    def project(self, blocks: DataFrame) -> DataFrame:
        """(block, matrix) of each packed block: its whitened rows.

        MLlib deals a product to tasks by squares of its blocks, so a single column of blocks would be left to
        a few of them. Here the blocks form a square, and the whitening matrix stands at each place of its diagonal.
        """
        last, tasks = self._extent(blocks)
        side, spark = math.isqrt(last - 1) + 1, blocks.sparkSession
        width, components = self.matrix.shape
        small = DenseMatrix(width, components, self.matrix.ravel("F"))
        diagonal = BlockMatrix(spark.sparkContext.parallelize(range(side), max(tasks, 1)).map(lambda i: ((i, i), small)),
                               width, components, side * width, side * components)
        product = self._matrix(self._centred(blocks, side), side, side).multiply(diagonal)
        found = callMLlibFunc("getMatrixBlocks", product._java_matrix_wrapper._java_model).toDF("place", "matrix")
        return found.select((F.col("place._1").cast("bigint") * side + F.col("place._2")).alias("block"), "matrix")

    def _identity_error(self, blocks: DataFrame) -> float:
        """How far the covariance of the whitened fit list is from the identity, at its worst entry."""

        def square(row: dict) -> pa.RecordBatch:
            rows = np.array(row["matrix"]["values"]).reshape(row["matrix"]["numCols"], -1)
            return pa.RecordBatch.from_arrays([pa.array([(rows @ rows.T).ravel().tolist()])], ["products"])

        products = _each_block(self.project(blocks), square, "products array<double>")
        sums = products.select(F.posexplode("products")).groupBy("pos").agg(F.sum("col")).orderBy("pos").collect()
        covariance = np.array([r[1] for r in sums]).reshape(2 * [len(self.defined)]) / self.n
        return float(np.abs(covariance - np.diag(self.defined)).max())


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Each row of ``vectors`` (vec_id, vector of whole numbers) projected on up to ``components`` components.

    The components are fitted on each distinct vector once. Returns ``vec_id, component, n`` (distinct vectors),
    ``deviation`` (squared distance from the mean, times n squared; null if it exceeds 64 bits), ``whitened,
    explained`` (the component's share of the variance) and ``identity_error``. Components without variance have
    null as ``whitened``. Null vectors, and those whose length is not the most common one, are left out; an empty
    table gives none. Rows may repeat ids or lack them, and other columns are not read.
    """
    kind = vectors.schema["vec_id"].dataType.simpleString()
    schema = (f"vec_id {kind}, component int, n bigint, deviation bigint, whitened double, explained double, "
              "identity_error double")
    length = F.size("vector")
    common = (vectors.filter(length > 0).groupBy(length.alias("width")).count()
              .orderBy(F.desc("count"), F.desc("width")).first())
    if common is None:
        return vectors.sparkSession.createDataFrame([], schema)
    width = common["width"]
    vectors = vectors.filter(length == width).select("vec_id", "vector")
    fitted = Whitening(vectors.select("vector").distinct().select(F.lit(0).alias("vec_id"), "vector"), width, components)
    blocks = _packed(vectors, width)
    n, sums, explained, defined, error = fitted.n, fitted.sums, fitted.explained, fitted.defined, fitted.identity_error

    def deviations(row: dict) -> pa.RecordBatch:
        away = np.frombuffer(row["entries"], "<i8").reshape(-1, width) * n - sums
        exact = np.square(away.astype(float)).sum(1) < 2.0 ** 63 * (1 - 1e-12)
        return pa.RecordBatch.from_arrays(
            [pa.array([row["block"]]), pa.array([np.square(away).sum(1)], pa.list_(pa.int64())), pa.array([exact.tolist()])],
            ["block", "deviation", "exact"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            ids, matrix = batch["ids"].flatten(), batch["matrix"][0]
            whitened = matrix["values"].values.to_numpy().reshape(-1, len(ids)).T
            each = np.repeat(np.arange(len(ids)), whitened.shape[1])
            component = np.tile(np.arange(whitened.shape[1]), len(ids))
            exact = batch["exact"].flatten().to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(each)), pa.array(component + 1, pa.int32()), pa.array(np.full(len(each), n)),
                 pa.array(batch["deviation"].flatten().to_numpy()[each], mask=~exact[each]),
                 pa.array(whitened.ravel(), mask=~defined[component]), pa.array(explained[component]),
                 pa.array(np.full(len(each), error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    away = _each_block(blocks.select("block", "entries"), deviations, "block bigint, deviation array<bigint>, exact array<boolean>")
    return (fitted.project(blocks).join(blocks.select("block", "ids"), "block").join(away, "block")
            .select("ids", "deviation", "exact", "matrix").mapInArrow(rows, schema))


def whiten_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The first 16 whitened components of all embeddings."""
    embeddings = read_table(spark, root, "embeddings")
    return whiten(embeddings.select("vec_id", fixed_point("embedding").alias("vector")))
