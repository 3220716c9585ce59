"""Digests of long ordered lists, one list after the other in bounded memory."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from cityreach.session import ship_kernels


def joined_sha256(rows: DataFrame, key: str, order: str, text: str, separator: str) -> DataFrame:
    """(key, sha256): lowercase hex of each key's texts in order, joined by ``separator``. Null texts count as empty.

    A key's rows are sorted on disk and read once, never held together: a digest takes its bytes in order anyway.
    """
    ship_kernels()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest, kind = None, None, None
        for batch in batches:
            done, kind = [], batch.schema.field(0).type
            for k, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if digest is None or k != last:
                    if digest is not None:
                        done.append((last, digest.hexdigest()))
                    last, digest = k, hashlib.sha256((t or "").encode())
                else:
                    digest.update((separator + (t or "")).encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], kind), pa.array([d for _, d in done])],
                                                 [key, "sha256"])
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([last], kind), pa.array([digest.hexdigest()])], [key, "sha256"])

    in_order = rows.repartition(key).sortWithinPartitions(key, order).select(key, text)
    return in_order.mapInArrow(run, StructType([rows.schema[key], StructField("sha256", StringType())]))
