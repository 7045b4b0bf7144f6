"""Read and write named arrays as Arrow IPC files on shared storage from within tasks."""

import uuid
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem


def write_arrays(uri: str, arrays: Mapping[str, np.ndarray]) -> None:
    """Write the arrays to a file atomically, so that failed or retried tasks are safe."""
    filesystem, path = FileSystem.from_uri(uri)
    batch = pa.record_batch(
        {
            name: pa.LargeListArray.from_arrays([0, len(arr)], arr)
            for name, arr in arrays.items()
        }
    )
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(temp_path) as file, pa.ipc.new_file(
        file, batch.schema
    ) as writer:
        writer.write_batch(batch)
    filesystem.move(temp_path, path)


def open_arrays(uri: str) -> dict[str, np.ndarray]:
    """Return views of a file's arrays. Locally mounted files are memory-mapped; remote files are fetched once."""
    filesystem, path = FileSystem.from_uri(uri)
    with (
        pa.memory_map(path)
        if isinstance(filesystem, LocalFileSystem)
        else filesystem.open_input_file(path)
    ) as file:
        batch = pa.ipc.open_file(file).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}
