"""Run NumPy code over a DataFrame's text column in slices of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import closing
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

import tallyhouse
from tallyhouse.llm.arrays import bounded_slices, from_binary_array
from tallyhouse.llm.texts import Texts
from tallyhouse.operators.scratch import create_temp_folder

# A task's working memory is a small multiple of the slice size or of its longest text, whichever is larger.
SLICE_BYTES = 2**20

_shipped_to: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors through the shared folder, once per application."""
    if spark.sparkContext in _shipped_to:
        return
    package_dir = Path(tallyhouse.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    folder = create_temp_folder(spark, "code")
    zip_path = folder / f"{folder.name}.zip"
    with closing(zip_path.file_system.create(zip_path.hadoop_path)) as stream:
        stream.write(buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path.uri)
    _shipped_to.add(spark.sparkContext)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def sanitize_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 bytes replaced by U+FFFD."""
    return F.make_valid_utf8(F.col("text").cast("string"))


def iter_text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """Yield the texts in order, in slices of at most ``max_bytes`` bytes.

    Texts are never split, so a longer text gets its own slice. Null text is treated as empty.
    """
    data, offsets = from_binary_array(column, np.uint8)
    for start, stop in bounded_slices(offsets, max_bytes):
        yield Texts(
            data[offsets[start] : offsets[stop]].tobytes(),
            offsets[start : stop + 1] - offsets[start],
        )


def apply_text_udf(
    spark: SparkSession, func: Callable[[Texts], Mapping], schema: str
) -> Column:
    """Compute a struct column from ``text`` with an Arrow UDF. ``func`` must return one array per schema field."""
    ship_package(spark)
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def compute_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in iter_text_slices(batch):
                values = pa.record_batch(dict(func(texts)))
                yield pa.StructArray.from_arrays(
                    [values[f.name].cast(f.type) for f in fields], fields=fields
                )

    # The UDF is deterministic. Marking it otherwise stops the optimizer re-evaluating it for a filter on its result.
    return F.arrow_udf(compute_slices, return_type).asNondeterministic()(
        sanitize_text()
    )


def with_text_columns(
    docs: DataFrame, func: Callable[[Texts], Mapping], schema: str
) -> DataFrame:
    """Add the fields from ``apply_text_udf``, replacing columns with the same names. Only the text leaves the JVM."""
    temp_col = unique_column_name(docs, "computed")
    result_df = docs.withColumn(
        temp_col, apply_text_udf(docs.sparkSession, func, schema)
    )
    fields = result_df.schema[temp_col].dataType.names
    # Drop first, because replacing a duplicated column name would leave it duplicated and ambiguous.
    return (
        result_df.drop(*fields)
        .withColumns({field: F.col(temp_col)[field] for field in fields})
        .drop(temp_col)
    )
