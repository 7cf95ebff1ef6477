"""Hadoop file system utilities for operations that Spark's readers and writers do not provide."""

import io
import uuid
from collections.abc import Mapping, Sequence
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession

# Hadoop settings to read folders recursively, with one split per file and one record per byte.
_SINGLE_BYTE_RECORD_CONF = {
    "fixedlengthinputformat.record.length": "1",
    "mapreduce.input.fileinputformat.input.dir.recursive": "true",
    "mapreduce.input.fileinputformat.split.minsize": str(2**62),
}

# Limit open file handles: a task keeps every file it probes open until it finishes.
_PROBES_PER_TASK = 32

_WRITE_BUFFER_BYTES = 1024 * 1024


class PathEntry(NamedTuple):
    """A file or folder, with its fully qualified path and percent-encoded URI."""

    path: str
    uri: str
    is_file: bool


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the absolute path of a location, including its file system scheme."""
    file_system, path = _resolve_path(spark, location)
    return file_system.makeQualified(path).toString()


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    file_system, path = _resolve_path(spark, pattern)
    return bool(file_system.globStatus(path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, path = _resolve_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or []
    ]


def glob_entries(
    spark: SparkSession, pattern: str, name_pattern: str = "*"
) -> list[PathEntry]:
    """Return files and folders matching ``pattern`` whose base names match ``name_pattern``."""
    file_system, path = _resolve_path(spark, pattern)
    statuses = file_system.globStatus(
        path, _get_java_class(spark, "org.apache.hadoop.fs.GlobFilter")(name_pattern)
    )
    matches = ((status.getPath(), status.isFile()) for status in statuses or [])
    return [
        PathEntry(jpath.toString(), jpath.toUri().toString(), is_file)
        for jpath, is_file in matches
    ]


def count_input_files(scan: DataFrame) -> int:
    """Return the number of input files that Spark listed for a scan."""
    return len(scan._jdf.inputFiles())


def list_input_files(scan: DataFrame) -> DataFrame:
    """Return a DataFrame with the ``uri`` of each input file of a scan.

    Unlike ``DataFrame.inputFiles``, this avoids a Py4J call per file.
    """
    spark = scan.sparkSession
    joined_uris = _get_java_class(spark, "org.apache.hadoop.util.StringUtils").join(
        " ", scan._jdf.inputFiles()
    )
    uris = pa.array(joined_uris.split(" ") if joined_uris else [], pa.string())
    return spark.createDataFrame(pa.table({"uri": uris}))


def get_file_size(spark: SparkSession, uri: str) -> int:
    """Return the size of a file in bytes."""
    file_system, path = _resolve_path(spark, unquote(uri))
    return file_system.getFileStatus(path).getLen()


def read_first_bytes(
    spark: SparkSession,
    roots: Sequence[str],
    n_bytes: int,
    options: Mapping[str, str],
    ignore_corrupt: bool = False,
) -> DataFrame:
    """Read the first decompressed bytes of each non-hidden file under ``roots``.

    Returns ``(path, place, byte)`` rows. Each file is one partition, and reading stops after
    ``n_bytes``. This requires a per-partition limit (``LocalLimit``), which the DataFrame API does
    not expose. With ``ignore_corrupt``, an unreadable file yields no rows instead of raising.
    """
    input_dirs = ",".join(
        map(
            _get_java_class(spark, "org.apache.hadoop.util.StringUtils").escapeString,
            roots,
        )
    )
    conf = _get_hadoop_conf(spark)
    conf.set("mapreduce.input.fileinputformat.inputdir", input_dirs)
    for key, value in {**_SINGLE_BYTE_RECORD_CONF, **options}.items():
        conf.set(key, value)
    class_names = (
        "mapreduce.lib.input.FixedLengthInputFormat",
        "io.LongWritable",
        "io.BytesWritable",
    )
    classes = [
        _get_java_class(spark, f"org.apache.hadoop.{name}")._java_lang_class
        for name in class_names
    ]
    pair_rdd = spark._jsc.newAPIHadoopRDD(conf, *classes)
    if ignore_corrupt:
        rdd_class = _get_java_class(spark, "org.apache.spark.rdd.NewHadoopRDD")
        pair_rdd = pair_rdd.wrapRDD(
            rdd_class(
                pair_rdd.context(), *classes, pair_rdd.rdd().getConf(), True, False
            )
        )
    bytes_rdd = pair_rdd.values()
    bytes_df = DataFrame(
        spark._jsparkSession.createDataFrame(bytes_rdd, classes[-1]), spark
    ).selectExpr(
        "input_file_name() AS path",
        "monotonically_increasing_id() AS place",
        "substring(bytes, 1, 1) AS byte",
    )
    local_limit_plan = bytes_df.limit(n_bytes)._jdf.queryExecution().analyzed().child()
    dataset_companion = getattr(
        _get_java_class(spark, "org.apache.spark.sql.classic.Dataset$"), "MODULE$"
    )
    n_tasks = max(bytes_rdd.getNumPartitions() // _PROBES_PER_TASK, 1)
    first_bytes_df = DataFrame(
        dataset_companion.ofRows(spark._jsparkSession, local_limit_plan), spark
    )
    return first_bytes_df.coalesce(n_tasks)


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file. Creation is atomic on both HDFS and object stores."""
    file_system, path = _resolve_path(spark, location)
    file_system.create(path, False).close()


class NewFile(io.RawIOBase):
    """A binary output stream for a file that must not already exist."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        file_system, path = _resolve_path(spark, location)
        self._stream = file_system.create(path, False)

    def writable(self) -> bool:
        return True

    def write(self, data: bytes) -> int:
        view = memoryview(data)
        for start in range(0, len(view), _WRITE_BUFFER_BYTES):
            self._stream.write(bytes(view[start : start + _WRITE_BUFFER_BYTES]))
        return len(view)

    def close(self) -> None:
        if not self.closed:
            super().close()
            self._stream.close()


class NewFolder:
    """A uniquely named folder under ``parent``, created and owned by this object."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.location = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._file_system, self._path = _resolve_path(spark, self.location)
        if self._file_system.exists(self._path):
            raise FileExistsError(self.location)
        self._file_system.mkdirs(self._path)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        if not self._file_system.delete(self._path, True) and self._file_system.exists(
            self._path
        ):
            raise OSError(f"Could not remove {self.location}")
        self._file_system.cancelDeleteOnExit(self._path)


class TemporaryFolder(NewFolder):
    """A new folder that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, parent, "halfstar")
        self._file_system.deleteOnExit(self._path)


def _resolve_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(_get_hadoop_conf(spark)), path


def _get_hadoop_conf(spark: SparkSession) -> JavaObject:
    """Return a copy of the Hadoop configuration used by the session's readers."""
    return spark._jsparkSession.sessionState().newHadoopConf()


def _get_java_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, name)
