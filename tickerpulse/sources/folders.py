"""Output folders: written once, found again when complete, never overwritten."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tickerpulse.session import new_run_dir


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, found = _fs(spark, path)
    return fs.exists(found)


def file_state(spark: SparkSession, path: str) -> tuple:
    """Name, size and time of every file under a path: it changes when the data does."""
    fs, found = _fs(spark, path)
    if not fs.exists(found):
        return ()
    files, state = fs.listFiles(found, True), []
    while files.hasNext():
        status = files.next()
        state.append((str(status.getPath()), status.getLen(), status.getModificationTime()))
    return tuple(sorted(state))


def newest_run(spark: SparkSession, root: str, table: str) -> str | None:
    """The run folder under ``root`` whose ``table`` was completed last; None without one."""
    fs, path = _fs(spark, root)
    done = []
    for status in fs.listStatus(path) if fs.exists(path) else ():
        run = str(status.getPath())
        _, marker = _fs(spark, f"{run}/{table}/_SUCCESS")
        if fs.exists(marker):
            done.append((fs.getFileStatus(marker).getModificationTime(), run))
    return max(done)[1] if done else None


def list_parts(spark: SparkSession, folder: str) -> list[str]:
    """Names of the committed ``part=...`` folders under ``folder``."""
    fs, path = _fs(spark, folder)
    if not fs.exists(path):
        return []
    names = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("part="):
            fs2, marker = _fs(spark, f"{folder}/{name}/_SUCCESS")
            if fs2.exists(marker):
                names.append(name[len("part="):])
    return sorted(names)


def write_once(df: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Write ``df`` to ``path`` unless an earlier run has done so.

    The files are written beside ``path`` and renamed when complete, so a run that was cut
    short leaves nothing there, and a rerun neither repeats nor removes what is stored.
    """
    fs, target = _fs(df.sparkSession, path)
    if fs.exists(target):
        return
    attempt = f"{path.rstrip('/').rpartition('/')[0]}/_attempt-{uuid.uuid4().hex}"
    df.write.format(file_format).save(attempt)
    if not fs.rename(_fs(df.sparkSession, attempt)[1], target):
        raise OSError(f"cannot rename {attempt} to {path}")


def new_version(spark: SparkSession, path: str) -> str:
    """A folder for the next version of what is kept under ``path``."""
    parent, _, name = path.rstrip("/").rpartition("/")
    return new_run_dir(spark, name, parent)


def last_version(spark: SparkSession, path: str) -> str:
    """The version under ``path`` whose ``meta`` file, written last, was completed last."""
    found = newest_run(spark, path, "meta")
    if found is None:
        raise FileNotFoundError(f"no complete version under {path}")
    return found
