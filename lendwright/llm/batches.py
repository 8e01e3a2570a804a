"""Python worker utilities for the corpus operators: size-limited Arrow batches and shared storage I/O."""

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from lendwright.runtime import ship_package

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "4m"
SLICE_BYTES = 2**19
SLICE_ROWS = 256


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the workers and lower the Arrow batch size, unless the session already sets it.

    The JVM and the Python worker each hold a batch off-heap, and Spark's default limit is 64 MB.
    """
    ship_package(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def slice_by_size(sizes: pa.Array, target_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Group consecutive rows into slices whose sizes total about ``target_size``. Rows are never split."""
    slice_ids = (
        np.cumsum(sizes.fill_null(0).to_numpy() + 1, dtype=np.int64) // target_size
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(slice_ids)]))


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    return (texts[row_slice] for row_slice in slice_by_size(pc.binary_length(texts)))


def map_texts(
    spark: SparkSession, text: Column, function: Callable, result_type: str
) -> Column:
    """Apply a function to each text value, converting only one slice of an Arrow batch to Python objects at a time."""
    return map_texts_with_factory(spark, text, lambda: function, result_type)


def map_texts_with_factory(
    spark: SparkSession, text: Column, factory: Callable[[], Callable], result_type: str
) -> Column:
    """Like ``map_texts``, but call ``factory`` once per task to create the function."""
    prepare_workers(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @F.arrow_udf(result_type)
    def map_text_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = factory()
        for texts in batches:
            yield from (
                pa.array(map(function, text_slice.to_pylist()), arrow_type)
                for text_slice in iter_text_slices(texts)
            )

    # Mark the UDF as nondeterministic so that Spark does not duplicate the call in every filter on its result.
    return map_text_batches.asNondeterministic()(text)


def map_rows(
    df: DataFrame, function: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition via Arrow through a function that consumes and yields tuples."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, len(batch), SLICE_ROWS):
                yield from zip(
                    *(
                        column.to_pylist()
                        for column in batch.slice(start, SLICE_ROWS).columns
                    )
                )

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for results in batched(function(iter_rows(batches)), SLICE_ROWS):
            yield pa.record_batch(
                [list(column) for column in zip(*results)], schema=arrow_schema
            )

    return df.mapInArrow(map_partition, schema)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with the scheme and authority that Spark resolves for it."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    return file_system.makeQualified(hadoop_path).toString()


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop URI to a PyArrow file system and path for use in Python tasks."""
    scheme, authority, path = re.fullmatch(r"(\w+):(?://([^/]*))?(/.*)", uri).groups()
    if scheme == "file":
        return fs.LocalFileSystem(), path
    file_system, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority or ''}/"
    )
    return file_system, root.rstrip("/") + path


def create_file(uri: str) -> pa.NativeFile:
    file_system, path = resolve_filesystem(uri)
    file_system.create_dir(path.rpartition("/")[0])
    return file_system.open_output_stream(
        path, compression=None, buffer_size=SLICE_BYTES
    )


def open_file(uri: str) -> pa.NativeFile:
    file_system, path = resolve_filesystem(uri)
    return file_system.open_input_file(path)
