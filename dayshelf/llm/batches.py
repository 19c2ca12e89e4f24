"""Apply vectorised functions to a DataFrame in Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from dayshelf.llm.arrays import slices_by_size

SLICE_BYTES = 1 << 20


def split_batches(
    batches: Iterable[pa.RecordBatch], column: int | str, max_size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that ``column`` holds at most ``max_size`` bytes or list elements per batch.

    An oversized row gets its own batch.
    """
    for batch in batches:
        values = batch.column(column)
        sizes = (
            pc.list_value_length(values)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        for row_slice in slices_by_size(sizes.fill_null(0).to_numpy(), max_size):
            yield batch[row_slice]


def with_arrow_columns(
    df: DataFrame,
    func: Callable[..., Sequence],
    schema: str,
    *,
    inputs: Sequence[str] = ("text",),
    keep: Sequence[str] | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Append the columns declared in ``schema`` using ``mapInArrow``, without a shuffle.

    ``func`` receives one Arrow array per column in ``inputs`` and returns one array or list per new column.
    The output starts with the columns in ``keep`` (all by default); keeping fewer avoids serialising the rest to
    Python. An existing column with the same name as a new one is replaced. ``func`` is never called on an empty
    batch, and a row larger than ``slice_bytes`` is passed intact as a single-row batch.
    """
    added_schema = StructType.fromDDL(schema)
    arrow_types = [to_arrow_type(field.dataType) for field in added_schema]
    column_names = [name.lower() for name in df.columns]
    keep_indices = (
        range(len(column_names))
        if keep is None
        else [column_names.index(name.lower()) for name in keep]
    )
    passthrough_indices = [
        index for index in keep_indices if column_names[index] not in added_schema.names
    ]
    selected_indices = [
        *passthrough_indices,
        *(
            index
            for index in map(column_names.index, inputs)
            if index not in passthrough_indices
        ),
    ]
    input_indices = [
        selected_indices.index(column_names.index(name)) for name in inputs
    ]

    # Use positional aliases so that the caller's column names can't collide or need quoting.
    output_fields = [
        *(df.schema[index] for index in passthrough_indices),
        *added_schema,
    ]
    output_schema = StructType(
        [
            StructField(f"c{index}", field.dataType)
            for index, field in enumerate(output_fields)
        ]
    )
    aliased_df = df.toDF(*(f"c{index}" for index in range(len(column_names)))).select(
        *(f"c{index}" for index in selected_indices)
    )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, input_indices[0], slice_bytes):
            results = func(*map(batch.column, input_indices))
            new_columns = [
                _to_arrow_array(values, arrow_type)
                for values, arrow_type in zip(results, arrow_types, strict=True)
            ]
            yield pa.record_batch(
                [*batch.columns[: len(passthrough_indices)], *new_columns],
                output_schema.names,
            )

    return aliased_df.mapInArrow(process_batches, output_schema).toDF(
        *(field.name for field in output_fields)
    )


def _to_arrow_array(values: Sequence, arrow_type: pa.DataType) -> pa.Array:
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )
