"""File and directory helpers for any Hadoop-compatible file system."""

from collections.abc import Iterator

from pyspark.sql import SparkSession


def list_dir(spark: SparkSession, directory: str) -> Iterator[str]:
    """Yield the entry names in a directory, or nothing if it does not exist."""
    file_system, path = _locate(spark, directory)
    if file_system.exists(path):
        entries = file_system.listStatusIterator(path)
        while entries.hasNext():
            yield entries.next().getPath().getName()


def find_first_visible_entry(spark: SparkSession, directory: str) -> str | None:
    """Return the first non-hidden entry name, or None. A failed write leaves only hidden ones."""
    visible_names = (
        name for name in list_dir(spark, directory) if not name.startswith(("_", "."))
    )
    return next(visible_names, None)


def path_exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _locate(spark, location)
    return file_system.exists(path)


def is_directory(spark: SparkSession, location: str) -> bool:
    file_system, path = _locate(spark, location)
    return file_system.getFileStatus(path).isDirectory()


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    file_system, path = _locate(spark, location)
    return file_system.getContentSummary(path).getLength()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI, with the scheme and authority that Spark would use."""
    file_system, path = _locate(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def mounted_path(spark: SparkSession, location: str) -> str | None:
    """Return the absolute path if `location` is on a local or mounted disk, otherwise None."""
    file_system, path = _locate(spark, location)
    uri = file_system.makeQualified(path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def is_write_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether the directory contains a `_SUCCESS` marker."""
    file_system, path = _locate(spark, f"{directory}/_SUCCESS")
    return file_system.exists(path)


def mark(spark: SparkSession, location: str) -> None:
    """Create an empty marker file."""
    file_system, path = _locate(spark, location)
    file_system.create(path).close()


def get_file_fingerprint(spark: SparkSession, location: str) -> str:
    """Return a fingerprint of a file's size and modification time, used to detect replacement."""
    file_system, path = _locate(spark, location)
    status = file_system.getFileStatus(path)
    return f"{status.getLen()}-{status.getModificationTime()}"


def commit_staging_dir(spark: SparkSession, staging_dir: str, location: str) -> None:
    """Rename a staging directory to its final `location`, which must not already exist."""
    file_system, path = _locate(spark, location)
    if file_system.exists(path) or not file_system.rename(
        _locate(spark, staging_dir)[1], path
    ):
        raise OSError(f"could not move {staging_dir} to {location}")


def remove_temp_dir(spark: SparkSession, temp_dir: str) -> None:
    """Recursively delete a temporary directory that the caller created during this run."""
    file_system, path = _locate(spark, temp_dir)
    file_system.delete(path, True)


def _locate(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
