"""Read and write files from inside tasks, for formats that Spark has no source or sink for."""

import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a fully qualified Hadoop path."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), rest
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )


def open_file(path: str) -> pa.NativeFile:
    """Open the file at a fully qualified path for random-access reads."""
    file_system, location = resolve_filesystem(path)
    return file_system.open_input_file(location)


@contextmanager
def whole_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a temporary file that is renamed to ``name`` on success.

    Retried tasks and jobs that watch the folder never see a partially written file.
    """
    file_system, location = resolve_filesystem(folder)
    file_system.create_dir(location)
    temp_path = f"{location}/.{uuid.uuid4().hex}.part"
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    file_system.move(temp_path, f"{location}/{name}")
