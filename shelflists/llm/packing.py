"""Pack tokenized documents into evenly filled sequences with little padding.

Documents are split into chunks at the sequence length, and the chunks are hash-partitioned into
groups of bounded size. Each group is packed independently using Karmarkar-Karp differencing. Token
ids go through a single shuffle.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflists.llm.arrays import to_list_array, owners, ranges, segment_offsets
from shelflists.llm.differencing import fit_windows
from shelflists.llm.tokenizer import ID_BYTES, Encoder
from shelflists.llm.words import slice_batches, text_or_empty

_CHUNK_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long"
_PACKED_CHUNK_SCHEMA = f"{_CHUNK_SCHEMA}, sequence_id long, offset long"
_SEQUENCE_SCHEMA = "sequence_id long, n_tokens long, ids binary, doc_ids array<long>, lengths array<long>"

# Each task runs BPE merges once per distinct word, so coalesce small partitions up to this size.
_TASK_BYTES = 128 << 20

# Maximum number of times the chunk length limit is halved to reduce padding.
_MAX_HALVINGS = 5

# Low bits of a sequence id that hold its index within the group. The high bits hold the group id.
_SEQUENCE_BITS = 32


def _serialize_token_ids(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.append(0, np.cumsum(lengths) * ID_BYTES).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4", copy=False))]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def _deserialize_token_ids(chunks: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(chunks["ids"].to_pylist()), "<u4")


def _split_chunks(chunks: pa.Table, max_length: int) -> pa.Table:
    """Split each chunk every ``max_length`` tokens."""
    lengths = chunks["length"].to_numpy()
    n_parts = -(-lengths // max_length)
    if n_parts.max() == 1:
        return chunks
    parent_indices = owners(n_parts)
    part_offsets = ranges(np.zeros_like(n_parts), n_parts) * max_length
    part_lengths = np.minimum(lengths[parent_indices] - part_offsets, max_length)
    return pa.table(
        {
            "doc_id": chunks["doc_id"].take(parent_indices),
            "start": chunks["start"].to_numpy()[parent_indices] + part_offsets,
            "length": part_lengths,
            "ids": _serialize_token_ids(_deserialize_token_ids(chunks), part_lengths),
            "doc_tokens": chunks["doc_tokens"].take(parent_indices),
        }
    )


def _rebatch(batches: Iterator[pa.RecordBatch], max_rows: int) -> Iterator[pa.Table]:
    """Regroup record batches into tables of at most ``max_rows`` rows."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        while len(table) > max_rows:
            yield table[:max_rows]
            table = table[max_rows:]
        buffered = table.to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)


@dataclass(frozen=True)
class Packer:
    """Tokenizes each row's full ``text``, appends ``end_id`` and packs it under its ``doc_id``.

    A document that fits in one sequence is not split unless its group would otherwise exceed
    ``max_padding``. The layout is deterministic, regardless of row order or partitioning.

    Null text is treated as empty and produces only the end token. Each row is a separate document,
    including duplicates and rows with null ids, which can occur after mixing. Other columns are
    ignored, and empty input produces no rows. Token ids are stored as little-endian uint32.
    """

    tokenizer_file: str
    end_id: int
    capacity: int = 2048
    max_padding: float = 0.03
    group_size: int = 1024

    def pieces(self, docs: DataFrame) -> DataFrame:
        """Return each chunk: ``length`` ids from ``start``, at ``offset`` in ``sequence_id``."""
        return self._packed(docs, lambda chunks: chunks, _PACKED_CHUNK_SCHEMA)

    def sequences(self, docs: DataFrame, pad_id: int) -> DataFrame:
        """Return each sequence and its document ids, padded unless its length is a power of two."""
        return self._packed(
            docs, lambda chunks: self._joined(chunks, pad_id), _SEQUENCE_SCHEMA
        )

    def _packed(
        self, docs: DataFrame, postprocess: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        def pack_group(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            next_id = key[0].as_py() << _SEQUENCE_BITS
            # A group only exceeds this limit when many duplicate rows cause skew.
            for table in _rebatch(batches, 2 * self.group_size):
                packed = self._place(table, next_id)
                next_id = packed["sequence_id"][-1].as_py() + 1
                yield from postprocess(packed).to_batches()

        texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
        text_bytes = F.octet_length("text")
        totals = texts.select(
            F.sum(text_bytes), F.sum(F.floor(text_bytes / self.capacity) + 1)
        ).first()
        n_bytes, max_chunks = (total or 0 for total in totals)
        n_tasks = max(
            n_bytes // _TASK_BYTES, docs.sparkSession.sparkContext.defaultParallelism
        )
        n_groups = max_chunks // self.group_size + 1
        group_id = F.pmod(F.xxhash64("doc_id", "start", "ids"), F.lit(n_groups))
        chunks = self._tokenized(texts.coalesce(n_tasks)).withColumn("group", group_id)
        return chunks.groupBy("group").applyInArrow(pack_group, schema)

    def _tokenized(self, texts: DataFrame) -> DataFrame:
        encoder = Encoder(self.tokenizer_file)

        def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                ids, lengths = encoder.encode(batch["text"])
                ids = np.insert(ids, np.cumsum(lengths), self.end_id)
                lengths = lengths + 1
                columns = {
                    "doc_id": batch["doc_id"],
                    "start": np.zeros_like(lengths),
                    "length": lengths,
                    "ids": _serialize_token_ids(ids, lengths),
                    "doc_tokens": lengths,
                }
                yield from _split_chunks(pa.table(columns), self.capacity).to_batches()

        return texts.mapInArrow(tokenize, _CHUNK_SCHEMA)

    def _place(self, chunks: pa.Table, first_id: int) -> pa.Table:
        """Assign a sequence id and offset to each chunk in a group, and sort by those columns."""
        sort_keys = [(column, "ascending") for column in ("doc_id", "start", "ids")]
        chunks = chunks.drop_columns("group").sort_by(sort_keys)
        ideal_windows = chunks["length"].to_numpy().sum() / self.capacity
        window_budget = int(
            max(np.ceil(ideal_windows), ideal_windows / (1 - self.max_padding))
        )
        for halvings in range(_MAX_HALVINGS + 1):
            chunks = _split_chunks(chunks, max(self.capacity >> halvings, 1))
            lengths = chunks["length"].to_numpy()
            max_windows = window_budget if halvings < _MAX_HALVINGS else len(lengths)
            if (
                windows := fit_windows(lengths, self.capacity, max_windows)
            ) is not None:
                break
        order = np.argsort(windows, kind="stable")
        windows = windows[order]
        global_offsets = segment_offsets(lengths[order])
        offsets = global_offsets - global_offsets[np.searchsorted(windows, windows)]
        packed = chunks.take(order).append_column("sequence_id", [windows + first_id])
        return packed.append_column("offset", [offsets])

    def _joined(self, packed: pa.Table, pad_id: int) -> pa.Table:
        sequence_ids, n_chunks = np.unique(
            packed["sequence_id"].to_numpy(), return_counts=True
        )
        lengths = packed["length"].to_numpy()
        n_tokens = np.add.reduceat(lengths, segment_offsets(n_chunks))
        padded_lengths = np.where(
            np.bitwise_count(n_tokens) == 1, n_tokens, self.capacity
        )
        ids = np.full(padded_lengths.sum(), pad_id, "<u4")
        ids[ranges(segment_offsets(padded_lengths), n_tokens)] = _deserialize_token_ids(
            packed
        )
        return pa.table(
            {
                "sequence_id": sequence_ids,
                "n_tokens": n_tokens,
                "ids": _serialize_token_ids(ids, padded_lengths),
                "doc_ids": to_list_array(packed["doc_id"].combine_chunks(), n_chunks),
                "lengths": to_list_array(lengths, n_chunks),
            }
        )
