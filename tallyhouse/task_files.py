"""Writing files to the shared file system from inside tasks."""

import sys
import uuid
from collections.abc import Iterable
from urllib.parse import quote

from pyarrow import fs
from pyspark import cloudpickle

_BUFFER_BYTES = 1 << 20

# These functions travel with the job, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """The pyarrow file system and path for a qualified Hadoop path, which is not percent-encoded."""
    scheme, _, rest = location.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )


def write_file(folder: str, name: str, pieces: Iterable[bytes]) -> None:
    """Write a file under a hidden name and then give it its own, so that a retried task leaves no second copy."""
    file_system, path = resolve_filesystem(folder)
    unfinished = f"{path}/.{name}.{uuid.uuid4().hex}"
    file_system.create_dir(path)
    with file_system.open_output_stream(
        unfinished, compression=None, buffer_size=_BUFFER_BYTES
    ) as file:
        file.writelines(pieces)
    file_system.move(unfinished, f"{path}/{name}")
