"""Helpers for adding computed columns to a text DataFrame, regardless of the rest of its schema."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from reelrank.llm.buffers import to_byte_buffer, batch_slices

# Maximum bytes of text per batch, unless a single text is larger. Working memory is a few dozen times the batch size.
BATCH_BYTES = 2 << 20


def clean_text(col_name: str) -> Column:
    """Cast a column to a valid UTF-8 string, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name).cast("string"), F.lit("")))


def text_batch_slices(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts or lists totaling at most ``max_bytes``. An oversized value gets its own slice."""
    if pa.types.is_list(texts.type):
        return batch_slices(
            texts.offsets.to_numpy().astype(np.int64)
            * texts.type.value_type.byte_width,
            max_bytes,
        )
    return batch_slices(to_byte_buffer(texts)[1], max_bytes)


def apply_arrow_udf(
    func: Callable[..., dict],
    schema: str,
    text_col: Column,
    *other_cols: Column,
    portion_bytes: int = BATCH_BYTES,
) -> Column:
    """Build a struct column with ``func``, which maps Arrow arrays to a dict of field values, one value per row."""
    spark_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(spark_type))

    @F.arrow_udf(spark_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            inputs = batch.flatten()
            for batch_slice in text_batch_slices(inputs[0], portion_bytes):
                field_values = func(*(column[batch_slice] for column in inputs))
                arrays = [
                    pa.array(field_values[field.name], field.type) for field in fields
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    return process_batches(
        F.struct(
            *(
                column.alias(f"input{i}")
                for i, column in enumerate((text_col, *other_cols))
            )
        )
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def explode_structs(df: DataFrame, array_col: Column) -> DataFrame:
    """Explode an array of structs and promote its fields to columns, replacing any with the same names."""
    temp_col = unique_column_name(df, "_record")
    df = df.withColumn(temp_col, F.explode(array_col))
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Promote the fields of a struct to top-level columns, replacing any with the same names.

    The struct is passed through ``explode`` so that a downstream filter on one of its fields does not recompute it.
    """
    return explode_structs(df, F.array(struct_col))


def replace_spans(text: str, spans: list[dict], replacement: str) -> str:
    """Replace each span in ``text``, treating overlapping spans as one. ``spans`` must be sorted by start offset."""
    segments, position = [], 0
    for span in spans:
        if span["start"] >= position:
            segments.append(text[position : span["start"]])
        position = max(position, span["end"])
    return replacement.join([*segments, text[position:]])
