"""Largest inner products, searched on randomly rotated one-bit codes (Gao and Long, 2024).

A vector's offset from the mean is rotated at random, and only the signs are kept. With two
correction scalars they give an unbiased estimate of any inner product and a bound on its error. A
vector is scored exactly only if that bound leaves it a chance of being among a query's nearest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, posexplode, row_number

from tradeledger.functions.expressions import derive
from tradeledger.llm.rows import deduplicate_by_id, shuffle_partitions
from tradeledger.llm.runs import find_equal_runs, from_list_array, run_positions
from tradeledger.scratch import materialize

_ELEMENTS_PER_BATCH = 1 << 20


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return from_list_array(vectors)[0].reshape(len(vectors), dimensions)


def _normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows at length 1, or 0 if they have none, and their lengths."""
    lengths = np.linalg.norm(vectors, axis=1)
    return vectors / np.where(lengths > 0, lengths, 1)[:, None], lengths


@dataclass(frozen=True)
class Quantizer:
    """The ``mean`` of the indexed vectors, and a ``rotation`` of their space into one with a dimension per bit."""

    mean: np.ndarray
    rotation: np.ndarray

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The packed sign bits of each vector, and its ``scale`` and ``error``.

        For a rotated query of length 1, ``scale`` times its product with the signs estimates its
        product with the vector's offset from the mean, with a standard deviation of at most ``error``.
        """
        bits = self.rotation.shape[1]
        directions, lengths = _normalize_vectors((vectors - self.mean) @ self.rotation)
        fit = np.clip(np.abs(directions).sum(axis=1), 1, np.sqrt(bits)) / np.sqrt(bits)
        errors = lengths * np.sqrt((1 - fit**2) / (bits - 1)) / fit
        return (
            np.packbits(directions > 0, axis=1),
            lengths / fit / np.sqrt(bits),
            errors,
        )


@dataclass(frozen=True)
class BitIndex:
    """``entries`` has the ``id``, ``vector``, ``code``, ``scale`` and ``error`` of all ``size`` indexed vectors."""

    entries: DataFrame
    size: int
    quantizer: Quantizer


def _select_valid_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = rows.select(
        col(id_col).cast("long"), col(vector_col).cast("array<double>")
    ).toDF("id", "vector")
    # NaN ranks above infinity, so it fails the test of the maximum.
    is_finite = (
        "array_min(vector) > double('-inf') AND array_max(vector) < double('inf')"
    )
    is_complete = "size(array_compact(vector)) = size(vector)"
    is_nonzero = "(array_min(vector) <> 0 OR array_max(vector) <> 0)"
    return deduplicate_by_id(vectors).where(
        f"{is_finite} AND {is_complete} AND {is_nonzero}"
    )


def _mean_vector(vectors: DataFrame) -> np.ndarray:
    """The mean of those vectors that have the commonest number of components."""
    commonest = (
        vectors.groupBy(F.size("vector").alias("n"))
        .count()
        .orderBy(desc("count"), "n")
        .first()
    )
    if commonest is None:
        return np.zeros(0)
    components = vectors.where(F.size("vector") == commonest["n"]).select(
        posexplode("vector")
    )
    means = components.groupBy("pos").agg(avg("col").alias("mean"))
    return means.toArrow().sort_by("pos")["mean"].to_numpy()


def build_index(
    rows: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    min_bits: int = 256,
    seed: int = 0,
) -> BitIndex:
    """Encode every vector with a bit per dimension. Few dimensions are padded to ``min_bits``, for tighter bounds.

    Vectors that are null, empty, zero, hold a null or non-finite component, or differ in length
    from the majority take no part. Rows that share an id are one vector, and rows without an id are
    left out. Other columns are ignored, whatever their names. An empty table gives an empty index.
    """
    vectors = _select_valid_vectors(rows, id_col, vector_col)
    mean = _mean_vector(vectors)
    bits = -(-max(len(mean), min_bits) // 64) * 64
    rotation, _ = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((bits, bits))
    )
    quantizer = Quantizer(mean, rotation[: len(mean)])

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = _ELEMENTS_PER_BATCH // bits + 1
        for part in (
            batch[first : first + step]
            for batch in batches
            for first in range(0, len(batch), step)
        ):
            codes, scales, errors = quantizer.encode(
                _to_matrix(part["vector"], len(mean))
            )
            columns = [
                *part.columns,
                [code.tobytes() for code in codes],
                scales,
                errors,
            ]
            yield pa.record_batch(columns, ["id", "vector", "code", "scale", "error"])

    schema = "id long, vector array<double>, code binary, scale double, error double"
    entries = materialize(
        vectors.where(F.size("vector") == len(mean)).mapInArrow(encode, schema)
    )
    return BitIndex(entries, entries.count(), quantizer)


class EntryBlock:
    """A block of index entries, ready to be searched with bounds that are ``deviations`` wide."""

    def __init__(
        self, entries: pa.Table, quantizer: Quantizer, deviations: float
    ) -> None:
        self.quantizer = quantizer
        self.ids = entries["id"].to_numpy()
        self.vectors = _to_matrix(entries["vector"], len(quantizer.mean))
        codes = np.frombuffer(b"".join(entries["code"].to_pylist()), np.uint8).reshape(
            len(entries), -1
        )
        scales = entries["scale"].to_numpy()
        # Estimates are in single precision, and in this unit so that they cannot overflow.
        self.unit = scales.max() or 1.0
        scales = (scales / self.unit).astype(np.float32)[:, None]
        self.scaled_signs = np.where(np.unpackbits(codes, axis=1), scales, -scales)
        self.margins = (deviations * entries["error"].to_numpy() / self.unit).astype(
            np.float32
        )

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pa.Table:
        """Each query's ``k`` best among the entries that it reranks."""
        asker, entry = np.nonzero(
            self.worth_reranking(queries, k + 1) & (query_ids[:, None] != self.ids)
        )
        scores = self._scores(queries, asker, entry)
        order = np.lexsort((self.ids[entry], -scores, asker))
        starts, counts = find_equal_runs(asker)
        best = order[run_positions(starts, np.minimum(counts, k))]
        return pa.table(
            {
                "query_id": query_ids[asker[best]],
                "id": self.ids[entry[best]],
                "score": scores[best],
            }
        )

    def worth_reranking(self, queries: np.ndarray, k: int) -> np.ndarray:
        """For each query, the entries whose upper bound reaches the ``k``-th exact score of its most promising."""
        k, tried = min(k, len(self.ids)), min(3 * k, len(self.ids))
        directions, _ = _normalize_vectors(queries)
        bounds = (directions @ self.quantizer.rotation).astype(
            np.float32
        ) @ self.scaled_signs.T + self.margins
        promising = np.argpartition(bounds, -tried, axis=1)[:, -tried:]
        exact = self._scores(
            directions, np.repeat(np.arange(len(queries)), tried), promising.ravel()
        )
        exact = (
            exact.reshape(-1, tried) - (directions @ self.quantizer.mean)[:, None]
        ) / self.unit
        to_beat = np.sort(
            np.minimum(exact, np.take_along_axis(bounds, promising, axis=1))
        )[:, [-k]]
        # The allowance for rounding keeps the copies of a vector together.
        return bounds >= (to_beat - 1e-4 * np.abs(to_beat)).astype(np.float32)

    def _scores(
        self, queries: np.ndarray, asker: np.ndarray, entry: np.ndarray
    ) -> np.ndarray:
        scores = np.empty(len(asker))
        step = _ELEMENTS_PER_BATCH // queries.shape[1] + 1
        for first in range(0, len(asker), step):
            part = slice(first, first + step)
            scores[part] = (queries[asker[part]] * self.vectors[entry[part]]).sum(
                axis=1
            )
        return scores


def _search_tile(
    queries: pa.Table,
    entries: pa.Table,
    quantizer: Quantizer,
    k: int,
    deviations: float,
) -> pa.Table:
    found = [
        pa.schema(
            [("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.float64())]
        ).empty_table()
    ]
    if len(queries) and len(entries):
        block = EntryBlock(entries, quantizer, deviations)
        ids = queries["id"].to_numpy()
        vectors = _to_matrix(queries["vector"], len(quantizer.mean))
        step = _ELEMENTS_PER_BATCH // len(entries) + 1
        found += [
            block.nearest(ids[i : i + step], vectors[i : i + step], k)
            for i in range(0, len(ids), step)
        ]
    return pa.concat_tables(found)


def search_index(
    index: BitIndex,
    queries: DataFrame,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    deviations: float = 2.5,
    block_entries: int = 16_384,
    block_queries: int = 2048,
) -> DataFrame:
    """The ``k`` nearest entries found for each query: ``query_id``, ``rank`` from 1, the entry's id and ``score``.

    ``score`` is the exact inner product, and ties go to the lesser id. An entry with the query's own
    id is never returned. The error bound is ``deviations`` standard deviations wide; more of them
    raise both recall and the number of reranked vectors. Every block of queries meets every block
    of entries in one task, which hands on ``k`` rows per query.

    Queries take part under the same conditions as vectors in ``build_index``. With fewer than ``k``
    other entries all are returned, and an empty index or table of queries gives no rows.
    """
    if k < 1:
        raise ValueError("At least one neighbour must be asked for.")
    quantizer = index.quantizer
    asking = _select_valid_vectors(queries, id_col, vector_col).where(
        F.size("vector") == len(quantizer.mean)
    )
    blocks = {
        "query_block": asking.count() // block_queries + 1,
        "entry_block": index.size // block_entries + 1,
    }

    def tiles(rows: DataFrame, own: str, other: str) -> GroupedData:
        rows = derive(rows, **{own: f"int(pmod(xxhash64(id), {blocks[own]}))"})
        rows = derive(rows, **{other: f"explode(sequence(0, {blocks[other] - 1}))"})
        return rows.repartition(shuffle_partitions(rows), *blocks).groupBy(*blocks)

    met = tiles(asking, "query_block", "entry_block").cogroup(
        tiles(index.entries, "entry_block", "query_block")
    )
    found = met.applyInArrow(
        lambda some_queries, entries: _search_tile(
            some_queries, entries, quantizer, k, deviations
        ),
        "query_id long, id long, score double",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return found.select(
        "query_id", rank.alias("rank"), col("id").alias(id_col), "score"
    ).where(col("rank") <= k)
