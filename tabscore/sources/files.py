"""File utilities built on the Hadoop FileSystem API, so they work with any supported URI scheme."""

from contextlib import closing

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, location: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, path = resolve_path(spark, pattern)
    statuses = fs.globStatus(path) or ()
    return sorted(status.getPath().toString() for status in statuses)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return a fully qualified URI, using the default file system if the location has no scheme."""
    fs, path = resolve_path(spark, location)
    return fs.makeQualified(path).toString()


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file."""
    fs, path = resolve_path(spark, location)
    fs.create(path, False).close()


def read_leading_bytes(spark: SparkSession, pattern: str, n_bytes: int) -> bytes:
    """Read up to ``n_bytes`` from the first data file at or under a glob, or return ``b""`` if none."""
    fs, path = resolve_path(spark, pattern)
    for match in fs.globStatus(path) or ():
        root = match.getPath().toString()
        files = fs.listFiles(match.getPath(), True)
        while files.hasNext():
            file = files.next()
            relative_path = file.getPath().toString().removeprefix(root)
            if (
                file.getLen()
                and "/_" not in relative_path
                and "/." not in relative_path
            ):
                with closing(fs.open(file.getPath())) as stream:
                    return bytes(stream.readNBytes(n_bytes))
    return b""


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file, raising an error if it already exists."""
    fs, path = resolve_path(spark, location)
    with closing(fs.create(path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, location: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    fs, path = resolve_path(spark, location)
    if not (fs.isDirectory(path.getParent()) and fs.isFile(path)):
        return None
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()
