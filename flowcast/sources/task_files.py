"""Direct file I/O from tasks, for formats that Spark has no reader or writer for.

Access goes through ``pyarrow.fs``, so files may be local, on HDFS or in an object store.
"""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem

from flowcast.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)


def resolve_filesystem(hadoop_path: str) -> tuple[FileSystem, str]:
    """Return the file system and path for a qualified Hadoop path, which unlike a URI is not percent-encoded."""
    scheme, authority, path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(/.*)", hadoop_path, re.DOTALL
    ).groups("")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}{quote(path)}"
    )


@contextmanager
def whole_file(file_system: FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it on success, so a failed task never exposes a partial file."""
    parent_dir, name = posixpath.split(path)
    temp_path = f"{parent_dir}/.{name}.{uuid.uuid4().hex}"
    file_system.create_dir(parent_dir)
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        yield file
    file_system.move(temp_path, path)
