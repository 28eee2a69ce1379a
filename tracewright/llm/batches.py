"""Run NumPy code over Arrow batches, in slices of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tracewright.llm.columns import get_passthrough_columns, named
from tracewright.session import distribute_package

# Keep slices small: intermediate arrays are tens of times larger than the input text.
SLICE_BYTES = 1 << 19
_BYTES_PER_ROW = 128

# Spark's default 64 MB batches use hundreds of MB of off-heap memory per executor and would be sliced anyway.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * SLICE_BYTES

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[np.ndarray | pa.Array | list]


def map_batches(
    rows: DataFrame,
    compute: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply `mapInArrow` with a function that yields column arrays in schema order.

    Sets a small Arrow batch size on the session if none is configured.
    """
    spark = rows.sparkSession
    distribute_package(spark)
    spark.conf.set(
        _BATCH_SETTING, spark.conf.get(_BATCH_SETTING, None) or str(_BATCH_BYTES)
    )
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in compute(batches):
            typed_columns = zip(columns, arrow_schema.types, strict=True)
            arrays = [
                col if isinstance(col, pa.Array) else pa.array(col, dtype)
                for col, dtype in typed_columns
            ]
            yield pa.RecordBatch.from_arrays(arrays, names=arrow_schema.names)
        # Python workers are reused, and memory retained by Arrow's allocator is unavailable to NumPy.
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, schema)


def slice_batches(batches: Batches, max_bytes: int = SLICE_BYTES) -> Batches:
    """Split batches on row boundaries so each slice's first column exceeds `max_bytes` by at most one value."""
    for batch in batches:
        values = batch.column(0)
        lengths = (
            pc.list_value_length(values)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        sizes = lengths.fill_null(0).to_numpy().astype(np.int64) + _BYTES_PER_ROW
        yield from _split_at_boundaries(
            batch, np.diff((np.cumsum(sizes) - sizes) // max_bytes)
        )


def chunk_by_size(
    items: Iterable, size_fn: Callable[..., int], target_size: int
) -> Iterator[list]:
    """Group consecutive items into chunks, yielding each as soon as its total size reaches `target_size`."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += size_fn(item)
        if chunk_size >= target_size:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def add_computed_columns(
    rows: DataFrame,
    inputs: Sequence[Column],
    compute: Callable[..., Columns],
    added_schema: str,
    keep: Sequence[str] | None,
) -> DataFrame:
    """Add the columns that `compute` derives row by row from `inputs`. The largest input must come first.

    `keep` lists the passthrough columns (default: all). An added column replaces one of the same name.
    """
    added_fields = StructType.fromDDL(added_schema)
    passthrough_columns = get_passthrough_columns(rows, keep, added_fields.names)
    n_inputs = len(inputs)
    projected_df = rows.select(*inputs, *map(named, passthrough_columns))
    projected_df = projected_df.toDF(
        *(f"_{index}" for index in range(len(projected_df.columns)))
    )

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            yield [*batch.columns[n_inputs:], *compute(*batch.columns[:n_inputs])]

    schema = StructType([*projected_df.schema.fields[n_inputs:], *added_fields])
    return map_batches(projected_df, process_partition, schema).toDF(
        *passthrough_columns, *added_fields.names
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    compute: Callable[[Batches], Iterable[Columns]],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Group by non-null `keys` and stream each group through `compute`. Each batch has a single `order` value."""

    def split_on_key_change(batches: Batches) -> Batches:
        for batch in batches:
            changes = (
                pc.not_equal(batch[name][1:], batch[name][:-1])
                for name in [*keys, *order]
            )
            yield from _split_at_boundaries(
                batch, reduce(pc.or_, changes).to_numpy(zero_copy_only=False)
            )

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for _, group in groupby(
            split_on_key_change(batches),
            key=lambda batch: [batch[key][0].as_py() for key in keys],
        ):
            yield from compute(group)

    return map_batches(
        rows.repartition(*keys).sortWithinPartitions(*keys, *order),
        process_partition,
        schema,
    )


def compare_within_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    compare: Callable[[pa.RecordBatch, Batches], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Call `compare(build_batch, probe_batches)` for each block of rows with equal, non-null `keys`.

    The boolean column `visiting` marks probe rows, which are streamed. The build side is held in memory,
    so the caller must bound its size. Blocks with no build rows are skipped.
    """

    def process_block(batches: Batches) -> Iterable[Columns]:
        build_batches, probe_batches = [], iter(())
        for batch in batches:
            if batch["visiting"][0].as_py():
                probe_batches = chain([batch], batches)
                break
            build_batches.append(batch)
        return (
            compare(pa.concat_batches(build_batches), probe_batches)
            if build_batches
            else ()
        )

    return map_groups(rows, keys, process_block, schema, order=["visiting"])


def _split_at_boundaries(
    batch: pa.RecordBatch, differs_from_next: np.ndarray
) -> Batches:
    if len(batch):
        for start, end in pairwise(
            [0, *(np.flatnonzero(differs_from_next) + 1), len(batch)]
        ):
            yield batch.slice(start, end - start)
