"""Read and write tables and binary files on storage shared by all executors."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from starmart.scratch import new_scratch_path
from starmart.session import session_settings

_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Spark retains every executed plan string, and a literal table can add megabytes to one.
    "spark.sql.maxPlanStringLength": "16k",
}
# Rows can be megabytes each. Small row groups bound reader memory and keep files splittable.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
}


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new folder, by default in scratch space, and read it back.

    Upstream shuffle files are cleaned up immediately, so a job with several corpus-sized steps
    only needs enough disk for its largest step. Native memory used to plan the step is also
    released.
    """
    spark = df.sparkSession
    path = path or new_scratch_path(spark, "step")
    with session_settings(spark, _STEP_SETTINGS):
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    release_native_memory(spark)
    return spark.read.schema(df.schema).parquet(path)


def release_native_memory(spark: SparkSession) -> bool:
    """Release the driver JVM's freed native memory to the OS. Return False if unsupported.

    The C allocator otherwise retains each thread's peak allocation, so the process grows with the
    number of jobs until its container is killed. Equivalent to ``jcmd System.trim_native_heap``.
    """
    jvm = spark._jvm
    arguments = spark.sparkContext._gateway.new_array(jvm.Object, 4)
    arguments[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments[1] = "systemTrimNativeHeap"
    # The MBean server's concrete class is not open to reflection, so call through its interface.
    methods = jvm.Class.forName("javax.management.MBeanServer").getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    mbean_server = jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
    try:
        invoke_method.invoke(mbean_server, arguments)
    except Py4JJavaError:
        return False
    return True


@contextmanager
def stored_briefly(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``df`` in a temporary scratch folder that is deleted when the context exits."""
    spark = df.sparkSession
    temp_folder = new_scratch_path(spark, "brief")
    materialized_df = materialize(df, temp_folder)
    try:
        yield materialized_df
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(temp_folder)
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(
            path, True
        )


def write_file(folder: str, suffix: str, content: bytes | pa.Buffer) -> str:
    """Write a uniquely named file from a task and return its name.

    Readers get file names from a table committed by Spark, so they never see orphaned files from
    failed or duplicate task attempts.
    """
    filesystem, path = _resolve_filesystem(folder)
    name = f"{uuid.uuid4().hex}{suffix}"
    filesystem.create_dir(path)
    with filesystem.open_output_stream(f"{path}/{name}", compression=None) as stream:
        stream.write(content)
    return name


def map_file(folder: str, name: str) -> pa.Buffer:
    """Return a file's bytes, memory-mapped on a mounted file system and downloaded otherwise."""
    filesystem, path = _resolve_filesystem(folder)
    opener = (
        pa.memory_map
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file
    )
    with opener(f"{path}/{name}") as source:
        return source.read_buffer()


@lru_cache(maxsize=1)
def load_table(folder: str) -> pa.Table:
    """Load a Parquet table of bounded size in a task. Each worker caches the last table read."""
    filesystem, path = _resolve_filesystem(folder)
    return pq.read_table(
        path, filesystem=filesystem, use_threads=False
    ).combine_chunks()


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    if ":" not in folder:
        return fs.LocalFileSystem(), folder
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
