"""Write (name, bytes) rows as files, which Spark has no writer for. Like ``xlsx``, this module is self-contained."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs


def write_files(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Write each row as a file under ``folder`` and yield the names. Task retries never leave a partial target file."""
    filesystem, root = fs.FileSystem.from_uri(
        quote(folder, safe=":/@").replace("s3a://", "s3://")
    )
    for batch in batches:
        for name, content in zip(*batch.columns):
            target_path = posixpath.join(root, name.as_py())
            parent_dir = posixpath.dirname(target_path)
            staging_path = posixpath.join(parent_dir, f"_draft-{uuid.uuid4().hex}")
            filesystem.create_dir(parent_dir)
            with filesystem.open_output_stream(staging_path) as stream:
                stream.write(content.as_buffer())
            filesystem.move(staging_path, target_path)
        yield batch.select([0])
