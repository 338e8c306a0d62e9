"""Embedding propagation over a large title-feature graph, without shuffling a vector per edge.

Titles are hash-partitioned into *blocks* and features (``traits``) into *bands*. The edges between
one block and one band form a *tile*, stored as a single row of packed arrays. A title's embedding
stays in its block's task until the last pass ends. A feature's embedding is shuffled once per block
that it occurs in, however many titles it has there. Sums are accumulated in double precision and
shuffled in single precision.

Packed ``sums`` have one row per dimension, premultiplied by the weights, and a last row of weights.
"""

import math
import sys
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflists.sources.scratch import materialize

# Pickle this module by value, so executors need the dependencies but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A task holds one block in memory: 4 bytes per edge and about 80 bytes per title or feature.
_MAX_EDGES_PER_BLOCK = 2**25
_MAX_TITLES_PER_BLOCK = 2**22
_MAX_FEATURES_PER_BLOCK = 2**23
_MIN_BLOCKS = 8
_BANDS_PER_BLOCK = 4
_ROWS_PER_BATCH = 2**16

# A tile stores its feature ids (``traits``), their edge counts (``degrees``), the block-local
# indices of their titles grouped by feature (``places``), and a slice of the block's ``titles``.
_ARRAY_DTYPES = {
    "traits": np.dtype("i8"),
    "degrees": np.dtype("i4"),
    "places": np.dtype("i4"),
    "titles": np.dtype(
        [("record", "i8"), ("links", "i4"), ("borrowers", "i4"), ("start", "u4")]
    ),
    "sums": np.dtype("f4"),
}
_SCHEMA = ", ".join(
    ["block int", "band int", *(f"{name} binary" for name in _ARRAY_DTYPES)]
)

Batches = Iterator[pa.RecordBatch]


def _compress_array(values: np.ndarray, dtype: np.dtype) -> bytes:
    """Compress an array with zstd, byte-shuffling it first for a better compression ratio."""
    planes = (
        np.frombuffer(values.astype(dtype).tobytes(), np.uint8)
        .reshape(-1, dtype.itemsize)
        .T
    )
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _decompress_array(data: bytes, dtype: np.dtype) -> np.ndarray:
    planes = pa.CompressedInputStream(pa.BufferReader(data), "zstd").read()
    return (
        np.frombuffer(planes, np.uint8)
        .reshape(dtype.itemsize, -1)
        .T.flatten()
        .view(dtype)
    )


def _packed(block: int, band: int, **arrays: np.ndarray) -> pa.RecordBatch:
    row = {"block": pa.array([block], pa.int32()), "band": pa.array([band], pa.int32())}
    for name, dtype in _ARRAY_DTYPES.items():
        value = _compress_array(arrays[name], dtype) if name in arrays else None
        row[name] = pa.array([value], pa.binary())
    return pa.record_batch(row)


def _unpack_tiles(batches: Batches) -> list[dict]:
    """Decompress a partition's rows and merge them into tiles, sorted by block and band."""
    tiles = {}
    for row in (row for batch in batches for row in batch.to_pylist()):
        tile = tiles.setdefault((row["block"], row["band"]), {})
        for name, value in row.items():
            if value is not None:
                tile[name] = (
                    _decompress_array(value, _ARRAY_DTYPES[name])
                    if name in _ARRAY_DTYPES
                    else value
                )
    return [tiles[key] for key in sorted(tiles)]


def _build_tiles(n_bands: int, batches: Batches) -> Batches:
    """Pack one block's edges and titles into tiles. Title rows use sentinel band ``n_bands``."""
    edge_dtype = np.dtype([("record", "i8"), ("trait", "i8")])
    band_chunks = [
        [np.empty(0, dtype)]
        for dtype in [*[edge_dtype] * n_bands, _ARRAY_DTYPES["titles"]]
    ]
    block = None
    for batch in batches:
        sorted_batch = batch.sort_by("band")
        columns = {
            name: sorted_batch[name].fill_null(0).to_numpy()
            for name in batch.schema.names
        }
        block = columns["block"][0]
        segments = np.unique(columns["band"], return_index=True, return_counts=True)
        for band, offset, length in zip(*segments, strict=True):
            rows = np.empty(length, band_chunks[band][0].dtype)
            for name in rows.dtype.names:
                rows[name] = columns[name][offset : offset + length]
            band_chunks[band].append(rows)
    if block is None:
        return
    titles = np.concatenate(band_chunks.pop())
    record_ids, order = np.unique(titles["record"], return_index=True)
    for band, title_slice in enumerate(np.array_split(titles[order], n_bands)):
        edges = np.concatenate(band_chunks.pop(0))
        edges = edges[np.argsort(edges["record"])]
        title_indices = np.searchsorted(record_ids, edges["record"])
        title_indices = title_indices[np.argsort(edges["trait"], kind="stable")]
        features, degrees = np.unique(edges["trait"], return_counts=True)
        yield _packed(
            block,
            band,
            traits=features,
            degrees=degrees,
            places=title_indices,
            titles=title_slice,
        )


class _Block:
    """The titles and tiles of one block, held in memory by a single task."""

    def __init__(self, tiles: list[dict], n_axes: int) -> None:
        self.titles = np.concatenate([tile.pop("titles") for tile in tiles])
        self.tiles = [tile for tile in tiles if len(tile["traits"])]
        has_sums = "sums" in self.tiles[0]
        for tile in self.tiles:
            shape = (n_axes + 1, len(tile["traits"]))
            tile["sums"] = (
                tile["sums"].reshape(shape) if has_sums else np.empty(shape, np.float32)
            )
        self._weights = self._totals(n_axes) if has_sums else None

    def _totals(self, row: int) -> np.ndarray:
        totals = np.zeros(len(self.titles))
        for tile in self.tiles:
            edge_values = np.repeat(tile["sums"][row].astype(float), tile["degrees"])
            np.add.at(totals, tile["places"], edge_values)
        return totals

    def positions(self, axis: int) -> np.ndarray:
        """Return each title's coordinate on one axis.

        This is the weighted mean of its features, or its ``start`` bit on the first pass.
        """
        if self._weights is None:
            return (self.titles["start"] >> axis & 1).astype(float)
        return self._totals(axis) / self._weights


def _sum_title_embeddings(n_axes: int, batches: Batches) -> Batches:
    """Update one block's title embeddings and emit their weighted partial sums per feature."""
    if not (tiles := _unpack_tiles(batches)):
        return
    block = _Block(tiles, n_axes)
    weights = 1 / np.sqrt(block.titles["links"])
    # Overwrite each row of sums after use, so only one dimension per title is in memory at a time.
    for row in range(n_axes + 1):
        values = weights * block.positions(row) if row < n_axes else weights
        for tile in block.tiles:
            offsets = np.cumsum(tile["degrees"]) - tile["degrees"]
            tile["sums"][row] = np.add.reduceat(values[tile["places"]], offsets)
    for tile in block.tiles:
        del tile["places"]
        yield _packed(**tile)


def _compute_feature_embeddings(
    n_titles: int, least_weight: float, batches: Batches
) -> Batches:
    """Merge one band's partial sums and emit the IDF-weighted feature embeddings for each block."""
    if not (tiles := _unpack_tiles(batches)):
        return
    features = np.unique(np.concatenate([tile["traits"] for tile in tiles]))
    n_rows = len(tiles[0]["sums"]) // len(tiles[0]["traits"])
    sums = np.zeros((n_rows, len(features)))
    degrees = np.zeros(len(features))
    feature_indices = [np.searchsorted(features, tile["traits"]) for tile in tiles]
    for tile, indices in zip(tiles, feature_indices, strict=True):
        sums[:, indices] += tile.pop("sums").reshape(n_rows, -1)
        degrees[indices] += tile["degrees"]
    sums *= np.maximum(np.log(n_titles / degrees), least_weight) / sums[-1]
    for tile, indices in zip(tiles, feature_indices, strict=True):
        yield _packed(tile["block"], tile["band"], sums=sums[:, indices])


def _emit_final_embeddings(axes: Sequence[str], batches: Batches) -> Batches:
    if not (tiles := _unpack_tiles(batches)):
        return
    block = _Block(tiles, len(axes))
    columns = {
        name: block.titles[name].astype(np.int64) for name in ("record", "borrowers")
    }
    columns |= {name: block.positions(axis) for axis, name in enumerate(axes)}
    yield from pa.table(columns).to_batches(_ROWS_PER_BATCH)


def estimate_block_count(links: int, titles: int, traits: int) -> int:
    """Estimate the number of blocks needed for each block to fit in a task's memory."""
    max_edges = (
        _MAX_EDGES_PER_BLOCK
        if traits <= _MAX_FEATURES_PER_BLOCK
        else _MAX_FEATURES_PER_BLOCK
    )
    return max(
        _MIN_BLOCKS,
        math.ceil(links / max_edges),
        math.ceil(titles / _MAX_TITLES_PER_BLOCK),
    )


class TiledGraph:
    """A bipartite graph of (``record``, ``trait``) edges, materialized as tiles.

    ``titles`` has one row per ``record``, with its ``links`` and ``borrowers`` counts and its
    initial embedding ``start``, encoded as one bit per dimension.
    """

    def __init__(self, links: DataFrame, titles: DataFrame, blocks: int) -> None:
        n_bands = blocks * _BANDS_PER_BLOCK
        self._tasks = {"block": blocks, "band": n_bands}
        block = F.pmod(F.xxhash64("record"), blocks).cast("int")
        band = F.coalesce(F.pmod("trait", n_bands), F.lit(n_bands))
        rows = links.select("record", "trait").unionByName(
            titles, allowMissingColumns=True
        )
        partitioned = rows.repartitionById(blocks, block).withColumns(
            {"block": block, "band": band}
        )
        self._tiles = materialize(
            partitioned.mapInArrow(partial(_build_tiles, n_bands), _SCHEMA), "tiles"
        )

    def _per(
        self,
        partition_col: str,
        tiles: DataFrame,
        func: Callable,
        schema: str = _SCHEMA,
    ) -> DataFrame:
        return tiles.repartitionById(
            self._tasks[partition_col], F.col(partition_col)
        ).mapInArrow(func, schema)

    def averaged(
        self, axes: Sequence[str], n_passes: int, n_titles: int, least_weight: float
    ) -> DataFrame:
        """Run the propagation and return each ``record`` with its ``borrowers`` and embedding.

        Titles are weighted by the inverse square root of their degree, and features by their
        inverse document frequency (IDF), floored at ``least_weight``.
        """
        tiles = self._tiles
        for _ in range(n_passes):
            sums = self._per("block", tiles, partial(_sum_title_embeddings, len(axes)))
            features = self._per(
                "band",
                sums,
                partial(_compute_feature_embeddings, n_titles, least_weight),
            )
            tiles = self._tiles.unionByName(features)
        schema = ", ".join(
            ["record long", "borrowers long", *(f"{axis} double" for axis in axes)]
        )
        return self._per("block", tiles, partial(_emit_final_embeddings, axes), schema)
