"""Locations and file-system steps shared by the writers.

Outputs and checkpoints live under the shared folder the cluster names in
``spark.checkpoint.dir``.  Only when that setting is absent in a local
session (tests, a laptop) is a fresh temporary folder taken and registered
as the checkpoint folder.  File listing and renaming go through Hadoop's
``FileSystem`` so the same code works on HDFS, object stores and local disk.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up in local mode if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            "spark.checkpoint.dir is not set; name a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="telesales-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder below the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/telesales/{label}-{uuid.uuid4().hex}"


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath, jpath.getFileSystem(conf)


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists, or when it is a glob pattern matching something."""
    jpath, fs = _path(spark, path)
    matches = fs.globStatus(jpath)
    return matches is not None and len(matches) > 0


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Names of the plain files directly inside ``folder`` (empty if it is absent)."""
    jpath, fs = _path(spark, folder)
    if not fs.exists(jpath):
        return []
    return sorted(
        st.getPath().getName() for st in fs.listStatus(jpath) if st.isFile()
    )


def data_files(spark: SparkSession, folder: str) -> list[str]:
    """Data files of a Spark output folder, leaving out markers and checksums."""
    return [
        name
        for name in list_files(spark, folder)
        if not name.startswith(("_", ".")) and not name.endswith(".crc")
    ]


def is_complete(spark: SparkSession, folder: str) -> bool:
    """True when a Spark write into ``folder`` finished (its success marker exists)."""
    return exists(spark, f"{folder}/_SUCCESS")


def mkdirs(spark: SparkSession, path: str) -> None:
    jpath, fs = _path(spark, path)
    fs.mkdirs(jpath)


def touch(spark: SparkSession, path: str) -> None:
    jpath, fs = _path(spark, path)
    fs.create(jpath, True).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, replacing one of that name."""
    jpath, fs = _path(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    jpath, fs = _path(spark, path)
    stream = fs.open(jpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def list_dirs(spark: SparkSession, folder: str) -> list[str]:
    """Names of the sub-folders directly inside ``folder`` (empty if it is absent)."""
    jpath, fs = _path(spark, folder)
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory())


def files_id(spark: SparkSession, *paths: str) -> str:
    """A digest of the files below ``paths`` (glob patterns too): their names, sizes and times."""
    found = []
    for path in paths:
        jpath, fs = _path(spark, path)
        for status in fs.globStatus(jpath) or []:
            files = fs.listFiles(status.getPath(), True)
            while files.hasNext():
                file = files.next()
                found.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()[:32]
