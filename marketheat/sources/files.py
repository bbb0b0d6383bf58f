"""Single-file I/O inside tasks, for cases where Spark's data sources are too heavyweight."""

import contextlib
import math
import re
import uuid
from codecs import BOM_UTF8
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.fs

from marketheat.runtime import register_module_by_value

register_module_by_value(__name__)

_BLOCK_BYTES = 2**20
_PEEK_BYTES, _LONGEST_HEADER = 2**14, 2**20


def open_folder(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a folder URI to a PyArrow file system and path for use in a task."""
    if folder.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), folder.removeprefix("file:")
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))


def read_first_line(file_system: pyarrow.fs.FileSystem, path: str) -> bytes | None:
    """Return the first line (None for an empty file), reading and decompressing only the start."""
    buffer = b""
    with file_system.open_input_stream(path, compression="detect") as stream:
        while b"\n" not in buffer and (chunk := stream.read(_PEEK_BYTES)):
            buffer += chunk
            if len(buffer) > _LONGEST_HEADER:
                raise OSError(f"the first line of {path} is too long for a header")
    return (
        buffer.partition(b"\n")[0].removeprefix(BOM_UTF8).removesuffix(b"\r")
        if buffer
        else None
    )


def blocks_of(
    file_system: pyarrow.fs.FileSystem,
    path: str,
    start: int = 0,
    limit: float = math.inf,
) -> Iterator[bytes]:
    """Yield up to ``limit`` bytes from offset ``start`` in blocks, without decompressing."""
    with file_system.open_input_file(path) as file:
        file.seek(start)
        while limit and (block := file.read(min(_BLOCK_BYTES, limit))):
            limit -= len(block)
            yield block


def write_atomically(
    file_system: pyarrow.fs.FileSystem,
    path: str,
    blocks: Iterable[bytes | pa.Buffer],
    compression: str | None = None,
) -> str | None:
    """Write to a hidden temp file that readers skip, then rename. Return any error message."""
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/.{uuid.uuid4().hex}-{name}"
    try:
        file_system.create_dir(folder)
        with file_system.open_output_stream(
            temp_path, compression=compression
        ) as stream:
            for block in blocks:
                stream.write(block)
        file_system.move(temp_path, path)
    except OSError as error:
        with contextlib.suppress(OSError):
            file_system.delete_file(temp_path)
        return str(error)
    return None
