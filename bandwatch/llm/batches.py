"""Apply vectorized functions to a DataFrame in size-bounded Arrow chunks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

import bandwatch

# Intermediate arrays use tens of times more memory than the chunk itself.
MAX_CHUNK_BYTES = 2**20

Columns = Sequence[pa.Array | np.ndarray | Sequence]


def map_partitions(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` to each partition's chunks, emitting one batch per column list it yields.

    The package is pickled by value with the tasks, so it need not be installed on executors.
    """
    cloudpickle.register_pickle_by_value(bandwatch)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(
            chunk for batch in batches for chunk in _split_batch(batch)
        ):
            yield pa.record_batch(
                list(map(_to_arrow_array, columns, arrow_schema.types)),
                schema=arrow_schema,
            )

    return rows.mapInArrow(process_partition, schema)


def flat_map_batches(
    rows: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply `func` to each chunk of `rows`, emitting one batch per column list it yields."""
    return map_partitions(
        rows, lambda chunks: chain.from_iterable(map(func, chunks)), schema
    )


def map_batches(
    rows: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: StructType | str
) -> DataFrame:
    """Apply `func` to each chunk of `rows`, emitting the returned columns as one batch."""
    return map_partitions(rows, lambda chunks: map(func, chunks), schema)


def with_computed_columns(
    rows: DataFrame,
    input_cols: Sequence[str],
    func: Callable[..., Columns],
    schema: str,
) -> DataFrame:
    """Add or replace the columns in `schema` with the result of applying `func` to `input_cols`."""
    computed_schema = StructType.fromDDL(schema)
    col_names = [name.lower() for name in rows.columns]
    input_indices = [col_names.index(name) for name in input_cols]
    computed_indices = {
        name.lower(): len(col_names) + i for i, name in enumerate(computed_schema.names)
    }
    output_indices = [computed_indices.get(name, i) for i, name in enumerate(col_names)]
    output_indices += [
        index for name, index in computed_indices.items() if name not in col_names
    ]
    fields = [[*rows.schema, *computed_schema][i] for i in output_indices]

    def add_columns(chunk: pa.RecordBatch) -> Columns:
        columns = [*chunk.columns, *func(*(chunk.column(i) for i in input_indices))]
        return [columns[i] for i in output_indices]

    # Use positional column names, since not every name survives serialization to Python.
    positional_schema = StructType(
        [StructField(f"c{i}", field.dataType) for i, field in enumerate(fields)]
    )
    result_df = map_batches(
        rows.toDF(*(f"c{i}" for i in range(len(col_names)))),
        add_columns,
        positional_schema,
    )
    return result_df.toDF(*(field.name for field in fields))


def rows_to_columns(rows: Iterable[Sequence], width: int) -> Columns:
    return list(zip(*rows)) or [[]] * width


def get_list_offsets(list_array: pa.ListArray) -> np.ndarray:
    """Return each list's start offset in `list_array.flatten()`, plus the final end offset."""
    offsets = list_array.offsets.to_numpy().astype(np.int64)
    return offsets - offsets[0]


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    if batch.num_rows > 1 and batch.nbytes > MAX_CHUNK_BYTES:
        midpoint = batch.num_rows // 2
        yield from _split_batch(batch.slice(0, midpoint))
        yield from _split_batch(batch.slice(midpoint))
    elif batch.num_rows:
        yield batch


def _to_arrow_array(
    column: pa.Array | np.ndarray | Sequence, kind: pa.DataType
) -> pa.Array:
    if not isinstance(column, pa.Array):
        return pa.array(column, kind)
    return column if column.type == kind else column.cast(kind)
