"""Store NumPy arrays in a shared folder so that any task can memory-map them.

Workers on the same machine share the mapped pages, which use no heap memory and need no broadcast.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles


def store_arrays(folder_uri: str, arrays: Mapping[str, np.ndarray]) -> str:
    """Write one-dimensional arrays to an Arrow file and return the file name.

    Each call generates a unique name. A file is read only after its task has reported the name, so orphaned files from
    failed or speculative attempts are harmless.
    """
    filesystem, folder = fs.FileSystem.from_uri(folder_uri)
    filesystem.create_dir(folder)
    name = f"{uuid.uuid4().hex}.arrow"
    batch = pa.record_batch(
        {
            key: pa.LargeListArray.from_arrays([0, len(array)], array)
            for key, array in arrays.items()
        }
    )
    with filesystem.open_output_stream(f"{folder}/{name}") as sink, pa.ipc.new_file(
        sink, batch.schema
    ) as writer:
        writer.write_batch(batch)
    return name


def memory_map_arrays(file_uri: str) -> dict[str, np.ndarray]:
    """Memory-map the stored arrays as read-only, zero-copy views."""
    filesystem, path = fs.FileSystem.from_uri(file_uri)
    if not isinstance(filesystem, fs.LocalFileSystem):
        path = fetch_to_local_cache(filesystem, path)
    batch = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
    return {key: batch[key].values.to_numpy() for key in batch.schema.names}


def fetch_to_local_cache(filesystem: fs.FileSystem, path: str) -> str:
    """Download a remote file to this executor's ``SparkFiles`` directory so that it can be memory-mapped.

    The local copy is only a cache: if the executor is lost, its replacement downloads the file again.
    """
    local_path = Path(
        SparkFiles.getRootDirectory(), posixpath.basename(path)
    ).absolute()
    if not local_path.exists():
        temp_path = local_path.with_suffix(f".{uuid.uuid4().hex}")
        fs.copy_files(
            path,
            str(temp_path),
            source_filesystem=filesystem,
            destination_filesystem=fs.LocalFileSystem(),
        )
        temp_path.replace(local_path)
    return str(local_path)
