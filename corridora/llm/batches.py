"""Pass columns to NumPy in size-bounded slices and return ragged results to Spark."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from corridora.functions.columns import ColumnLike
from corridora.llm.expressions import sanitize_text

_BYTES_PER_SLICE = 1 << 20
_BYTES_PER_BATCH = 4 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already configures a size.

    The JVM and the Python worker each hold several copies of a batch outside Spark-managed memory.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, 2 * _BYTES_PER_BATCH)


def map_texts(
    text: ColumnLike,
    function: Callable[[pa.Array], pa.Array],
    result_type: DataType | str,
) -> Column:
    """Compute one value per text by applying ``function`` to null-free :func:`slice_texts` output."""

    def map_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(map(function, slice_texts(texts))))

    set_default_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(map_slices, result_type)(sanitize_text(text))


def slice_texts(texts: pa.Array) -> list[pa.Array]:
    """Split an array into slices of whole texts, each at most 1 MiB plus one text.

    This bounds the memory usage of functions that allocate large intermediate arrays.
    """
    byte_offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    split_indices = np.flatnonzero(np.diff(byte_offsets // _BYTES_PER_SLICE)) + 1
    return [
        texts[start:stop]
        for start, stop in pairwise([0, *split_indices.tolist(), len(texts)])
    ]


def as_list(values: pa.Array) -> list:
    """Return strings or bytes as Python objects, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert item sizes to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def build_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and the length of each list."""
    return pc.list_flatten(column).to_numpy(), pc.list_value_length(column).to_numpy()


def build_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array with one field per keyword argument."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def iter_record_batches(
    rows: Iterable[dict], schema: pa.Schema, payload_field: str
) -> Iterator[pa.RecordBatch]:
    """Yield size-bounded record batches, estimating size from the bytes in ``payload_field``."""
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += len(row.get(payload_field, b"")) + 256
        if batch_bytes >= _BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(batch, schema)
