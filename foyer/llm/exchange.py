"""Shuffle small fixed-width records as compressed blocks, since Spark rows would be several times larger."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from foyer.llm.arrays import find_run_boundaries

# Each task buffers this many bytes of records, then partitions them into at most FAN_OUT blocks. With more buckets
# than that, the shuffle runs in multiple stages so that blocks stay large regardless of input size.
BUFFER_BYTES = 16 << 20
FAN_OUT = 1024

BLOCK_SCHEMA = "address long, block binary"

RecordProducer = Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]]


@dataclass(frozen=True)
class Exchange:
    """A shuffle of NumPy records with dtype `record`, keyed by a `bucket` field that is less than `buckets`.

    The caller must ensure that each bucket fits in a task's memory.
    """

    record: np.dtype
    buckets: int
    fan_out: int = FAN_OUT

    def send(
        self, df: DataFrame, producer: RecordProducer, stage: int = 0
    ) -> DataFrame:
        """Apply `producer` to each partition's batches and pack the resulting records into blocks."""

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                self.pack(records, stage)
                for records in _buffer_records(producer(batches))
            )

        return df.mapInArrow(pack_partition, BLOCK_SCHEMA)

    def pack(self, records: np.ndarray, stage: int = 0) -> pa.RecordBatch:
        """Pack records into one compressed block per bucket range for the given stage."""
        keys = np.sort(
            (records["bucket"] // self._widths()[stage]).astype(np.int64) << 32
            | np.arange(len(records))
        )
        addresses, records = keys >> 32, records.take(keys & 0xFFFFFFFF)
        bounds = find_run_boundaries(addresses)
        blocks = pa.array(
            [_compress(records[start:end]) for start, end in pairwise(bounds)],
            pa.binary(),
        )
        return pa.record_batch({"address": addresses[bounds[:-1]], "block": blocks})

    def deliver(
        self,
        blocks: DataFrame,
        consumer: Callable[[np.ndarray], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Call `consumer` once per bucket with all of its records, in arbitrary order, and return the output rows."""

        def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
            return (
                _decompress(block, self.record)
                for batch in batches
                for block in batch["block"]
            )

        def process_bucket(bucket: pa.Table) -> pa.Table:
            return pa.table(consumer(_concatenate(list(unpack(bucket.to_batches())))))

        for stage in range(1, len(self._widths())):
            blocks = self.send(
                blocks.hint("rebalance", "address").sortWithinPartitions("address"),
                unpack,
                stage,
            )
        return blocks.groupBy("address").applyInArrow(process_bucket, schema)

    def _widths(self) -> list[int]:
        """Return the number of buckets per address at each stage."""
        widths = [1]
        while widths[0] * self.fan_out < self.buckets:
            widths.insert(0, widths[0] * self.fan_out)
        return widths


def make_records(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array from one array per field."""
    records = np.empty(len(fields["bucket"]), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def _concatenate(chunks: list[np.ndarray]) -> np.ndarray:
    """Concatenate structured arrays as raw bytes, which NumPy copies much faster than field by field."""
    return np.concatenate([chunk.view(np.uint8) for chunk in chunks]).view(
        chunks[0].dtype
    )


def _buffer_records(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, buffered_bytes = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        buffered_bytes += chunk.nbytes
        if buffered_bytes >= BUFFER_BYTES:
            yield _concatenate(buffer)
            buffer, buffered_bytes = [], 0
    if buffered_bytes:
        yield _concatenate(buffer)


def _compress(records: np.ndarray) -> bytes:
    """Transpose records into byte planes before applying zstd, so small and slowly changing numbers compress well."""
    planes = records.view(np.uint8).reshape(len(records), -1).T.tobytes()
    return len(planes).to_bytes(4) + pa.compress(planes, "zstd", asbytes=True)


def _decompress(block: pa.BinaryScalar, dtype: np.dtype) -> np.ndarray:
    payload = block.as_py()
    planes = np.frombuffer(
        pa.decompress(payload[4:], int.from_bytes(payload[:4]), "zstd"), np.uint8
    )
    return planes.reshape(dtype.itemsize, -1).T.copy().view(dtype).ravel()
