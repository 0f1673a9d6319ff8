"""Hadoop file system utilities and scratch storage shared by all executors."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
COMMIT_MARKER = "_SUCCESS"
WRITE_COMMIT_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
FAST_GZIP = {"zlib.compress.level": "BEST_SPEED"}


class Storage:
    """File system operations that Spark's readers and writers do not provide."""

    def __init__(self, spark: SparkSession) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsc.hadoopConfiguration()

    def absolute(self, path: str) -> str:
        """Fully qualify a path, since a catalog resolves relative paths against its own folder."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        """Return whether ``path`` is a file. The path must exist."""
        fs, hadoop_path = self._locate(path)
        return fs.getFileStatus(hadoop_path).isFile()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a Hadoop glob pattern."""
        return sorted(status.getPath().toString() for status in self._matches(pattern))

    def count(self, pattern: str) -> int:
        """Count the paths that match a Hadoop glob pattern."""
        return len(self._matches(pattern))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def written_at(self, path: str) -> int:
        """Return a file's modification time in epoch milliseconds, per the file system's clock."""
        fs, hadoop_path = self._locate(path)
        return fs.getFileStatus(hadoop_path).getModificationTime()

    def touch(self, path: str) -> None:
        """Create an empty file."""
        fs, hadoop_path = self._locate(path)
        fs.create(hadoop_path, True).close()

    def read_text(self, path: str) -> str:
        """Read the contents of a small text file."""
        fs, hadoop_path = self._locate(path)
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file atomically by renaming a temp file. ``path`` must not exist."""
        folder, _, name = path.rpartition("/")
        temp_path = f"{folder}/_{name}-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(temp_path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(text.encode())
        self.move(temp_path, path)

    def make_folder(self, path: str) -> None:
        """Create a folder and its parents, unless they exist."""
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def move(self, source: str, target: str) -> None:
        """Move a file or folder to ``target``, which must not exist."""
        fs, hadoop_path = self._locate(target)
        if fs.exists(hadoop_path):
            raise FileExistsError(target)
        fs.mkdirs(hadoop_path.getParent())
        if not fs.rename(self._path(source), hadoop_path):
            raise OSError(f"could not move {source} to {target}")

    def _delete(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        fs.delete(hadoop_path, True)

    def _matches(self, pattern: str):
        fs, hadoop_path = self._locate(pattern)
        return fs.globStatus(hadoop_path) or []

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path


def is_local_session(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_root(spark: SparkSession) -> str:
    """Return the cluster's shared folder for checkpoints and intermediate tables.

    This is the session's ``spark.checkpoint.dir``. Only local sessions fall back to a temporary
    folder, because executors on other machines could not access it.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not is_local_session(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="cabledger-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{get_shared_root(spark)}/cabledger/{label}-{uuid.uuid4().hex}"


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a staging folder in ``parent`` that is hidden from readers and deleted on success.

    The folder is kept on failure, since it may hold the only valid copy of the staged data.
    """
    storage = Storage(spark)
    folder = f"{parent}/_staging-{uuid.uuid4().hex}"
    storage.make_folder(folder)
    yield folder
    storage._delete(folder)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to Parquet in the shared folder and read it back, truncating its lineage.

    The result is computed once, survives executor loss and gives the optimizer accurate size
    statistics. ``DataFrame.checkpoint`` keeps the estimated size instead, and with iterative
    self-joins that estimate grows until query planning takes hours.
    """
    return _write_and_read_back(rows, new_scratch_path(rows.sparkSession, label))


class IterationTables:
    """Like :func:`materialize` for each iteration of a loop, with cleanup of unused tables."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark = spark
        self._label = label
        self._folders: list[str] = []

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize the result of one iteration."""
        self._folders.append(new_scratch_path(self._spark, self._label))
        return _write_and_read_back(rows, self._folders[-1])

    def store_and_measure(
        self, rows: DataFrame, **aggregates: Column
    ) -> tuple[DataFrame, dict]:
        """Materialize the result of one iteration and collect aggregate metrics in the same job."""
        observation = Observation()
        metrics = (aggregate.alias(name) for name, aggregate in aggregates.items())
        return self.store(rows.observe(observation, *metrics)), observation.get

    def keep_only(self, *active_dfs: DataFrame) -> None:
        """Delete the tables stored by this instance that none of ``active_dfs`` reads."""
        referenced = {
            path.split("/")[-2] for df in active_dfs for path in df.inputFiles()
        }
        for folder in [
            path for path in self._folders if path.rpartition("/")[2] not in referenced
        ]:
            Storage(self._spark)._delete(folder)
            self._folders.remove(folder)


def _write_and_read_back(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
