"""Executor-side file I/O for hashing files of any size and reading Parquet footers.

Spark can only load a binary file in full, so these functions open files through Arrow's file systems instead.
"""

import hashlib
import sys
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql.pandas.types import from_arrow_type

# Pickle this module by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CHUNK_BYTES = 8 << 20


def _open_file(path: str) -> pa.NativeFile:
    fs, fs_path = FileSystem.from_uri(
        quote(path.replace("s3a://", "s3://", 1), safe="/:@")
    )
    return fs.open_input_file(fs_path)


def can_open(path: str) -> bool:
    """Return whether Arrow can open a file listed by Spark. Some file systems are only supported by Spark."""
    try:
        _open_file(path).close()
    except (pa.ArrowException, OSError):
        return False
    return True


def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the SHA-256 checksum of the file at each ``path``, reading it in chunks."""
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        digest = hashlib.sha256()
        with _open_file(path) as file:
            while chunk := file.read(_CHUNK_BYTES):
                digest.update(chunk)
        yield pa.record_batch({"path": [path], "checksum": [digest.hexdigest()]})


def _type_name(data_type: pa.DataType) -> str:
    try:
        return from_arrow_type(data_type).simpleString()
    except TypeError:
        return str(data_type)


def _read_footer(file: dict) -> dict:
    with (
        pa.BufferReader(file["tail"]) if "tail" in file else _open_file(file["path"])
    ) as source:
        try:
            footer = pq.read_metadata(source)
        except (pa.ArrowInvalid, OSError):
            return {"path": file["path"]}
    columns = [
        f"{field.name} {_type_name(field.type)}"
        for field in footer.schema.to_arrow_schema()
    ]
    return {"path": file["path"], "row_count": footer.num_rows, "columns": columns}


def footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each file's row count and columns from its Parquet footer, or nulls if it isn't Parquet.

    The footer is read from the ``tail`` bytes if provided, otherwise from the file at ``path``.
    """
    schema = pa.schema(
        {"path": pa.string(), "row_count": pa.int64(), "columns": pa.list_(pa.string())}
    )
    return (
        pa.RecordBatch.from_pylist(list(map(_read_footer, batch.to_pylist())), schema)
        for batch in batches
    )
