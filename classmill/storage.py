"""Shared storage: reliable checkpoints, work directories and small files on any Hadoop file system."""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from classmill.session import is_local

logger = logging.getLogger(__name__)

OUTPUT_DIR_CONF_KEY = "spark.classmill.output.dir"


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, or else one in the warehouse, if all executors can see that."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if root is None:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/classmill-checkpoints"
        if (
            not is_local(spark)
            and _get_fs_and_path(spark, root)[0].getScheme() == "file"
        ):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
    if checkpoint_dir is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique work directory path in shared storage."""
    work_dir = f"{shared_root(spark)}/classmill/{prefix}-{uuid.uuid4().hex}"
    logger.info("Writing to %s", work_dir)
    return work_dir


def output_folder(spark: SparkSession, job_name: str) -> str:
    """Return a built-in job's output directory.

    If ``OUTPUT_DIR_CONF_KEY`` is set, this is a fixed path under it, so the job can resume. Otherwise it is a
    unique work directory.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF_KEY, None)
    return f"{root.rstrip('/')}/{job_name}" if root else work_folder(spark, job_name)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, so that it is computed once and survives executor loss."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the OS path if ``path`` is on a local or mounted disk, otherwise None."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def list_names(spark: SparkSession, directory: str, pattern: str = "*") -> list[str]:
    """Return the sorted names in a directory that match a glob pattern; empty if the directory does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    return sorted(
        status.getPath().getName() for status in fs.listStatus(hadoop_path, glob_filter)
    )


def require_empty_folder(spark: SparkSession, output_dir: str) -> None:
    """Fail fast with ``FileExistsError`` if the output directory is not empty."""
    if list_names(spark, output_dir):
        raise FileExistsError(f"The output folder {output_dir} is not empty")


def folder_bytes(spark: SparkSession, directory: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    return fs.getContentSummary(hadoop_path).getLength()


def count_matches(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return 0 if matches is None else len(matches)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file. Fails if the file already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"There is no file {path}")
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
