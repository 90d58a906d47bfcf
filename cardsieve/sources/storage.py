"""PyArrow access to the session's storage, for tasks that seek in files or control file names."""

import re
from collections.abc import Mapping
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from cardsieve.sources.folders import Folder

# Maps Hadoop S3 config keys (without the `fs.s3a.` prefix) to PyArrow options.
_S3_OPTIONS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}
STORAGE_ROOT = r"\A[A-Za-z][A-Za-z0-9+.-]*:(?://[^/]*)?/"


def get_arrow_filesystem(spark: SparkSession, folder: str) -> fs.FileSystem | None:
    """Return the filesystem for an existing folder, or None if PyArrow cannot access it.

    The filesystem uses the session's configuration, accepts paths from `strip_storage_root`, and
    can be serialized to executors.
    """
    path = Folder(spark, folder).path()
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    settings = (
        {} if path.startswith("file:") else dict(hadoop_conf.getValByRegex(r"^d?fs\."))
    )
    try:
        storage = connect(path, settings)
        is_accessible = (
            storage.get_file_info(strip_storage_root(path)).type != fs.FileType.NotFound
        )
    except (OSError, pa.ArrowException):
        return None
    return storage if is_accessible else None


def connect(path: str, settings: Mapping[str, str]) -> fs.FileSystem:
    """Create a PyArrow filesystem for a fully qualified path, applying supported Hadoop settings."""
    scheme, authority, *_ = urlsplit(path)
    if scheme in ("s3", "s3a"):
        options = {
            option: settings[prefix + name]
            for prefix in ("fs.s3a.", f"fs.s3a.bucket.{authority}.")
            for name, option in _S3_OPTIONS.items()
            if settings.get(prefix + name)
        }
        return fs.SubTreeFileSystem(authority, fs.S3FileSystem(**options))
    if scheme in ("hdfs", "viewfs"):
        storage = fs.HadoopFileSystem(
            f"{scheme}://{authority}", 0, extra_conf=dict(settings)
        )
        return fs.SubTreeFileSystem("/", storage)
    storage, root = fs.FileSystem.from_uri(f"{scheme}://{authority}/")
    return fs.SubTreeFileSystem(root, storage)


def strip_storage_root(path: str) -> str:
    """Remove the scheme and the host or bucket from a fully qualified path."""
    return re.sub(STORAGE_ROOT, "", path)
