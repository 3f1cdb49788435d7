"""Arrow IPC (Feather v2) export and re-read as a Spark data source.

Each write task streams its Arrow record batches into one ``.arrow`` file, so
no data passes through the driver. Only files of tasks that committed are
listed in the run's ``_manifest.json``, written at job commit; a retried or
failed task's leftovers are never read.

Files that other programs wrote are read too: a path may be one file, or a
folder of ``.arrow`` and ``.feather`` files without a manifest, with the schema
of the first. The footer of a file tells its record batches, which are shared
out, so several tasks read a large file.

Usage::

    register(spark)
    df.write.format("arrow_ipc").mode("append").save(run_dir)
    spark.read.format("arrow_ipc").load(run_dir)
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

FORMAT_NAME = "arrow_ipc"
MANIFEST = "_manifest.json"
#: About how much of a file one task reads.
SPLIT_BYTES = 64 << 20


def _fs_and_path(uri: str):
    from pyarrow import fs as pafs

    for scheme in ("s3a://", "s3n://"):  # Hadoop's names for what pyarrow calls s3
        uri = "s3://" + uri[len(scheme) :] if uri.startswith(scheme) else uri
    return pafs.FileSystem.from_uri(uri if "://" in uri else "file://" + uri)


@dataclass
class _FileWritten(WriterCommitMessage):
    path: str
    rows: int


class _Writer(DataSourceArrowWriter):
    def __init__(self, path: str, schema: StructType):
        self.path = path.rstrip("/")
        self.schema = schema

    def write(self, iterator):
        import pyarrow as pa
        from pyspark import TaskContext

        ctx = TaskContext.get()
        part = ctx.partitionId() if ctx else 0
        name = f"part-{part:05d}-{uuid.uuid4().hex}.arrow"
        fs, base = _fs_and_path(self.path)
        fs.create_dir(base, recursive=True)
        rows = 0
        writer = None
        with fs.open_output_stream(f"{base}/{name}") as sink:
            for batch in iterator:
                if writer is None:
                    writer = pa.ipc.new_file(sink, batch.schema)
                writer.write_batch(batch)
                rows += batch.num_rows
            if writer is not None:
                writer.close()
        if writer is None:
            return _FileWritten(path="", rows=0)
        return _FileWritten(path=name, rows=rows)

    def commit(self, messages):
        files = [m.path for m in messages if m is not None and m.path]
        manifest = {"schema": self.schema.json(), "files": sorted(files), "rows": sum(m.rows for m in messages if m)}
        fs, base = _fs_and_path(self.path)
        fs.create_dir(base, recursive=True)
        with fs.open_output_stream(f"{base}/{MANIFEST}") as out:
            out.write(json.dumps(manifest).encode("utf-8"))


class _Batches(InputPartition):
    def __init__(self, path: str, first: int, end: int):
        super().__init__((path, first, end))
        self.path, self.first, self.end = path, first, end


class _Reader(DataSourceReader):
    def __init__(self, files: list[str], schema: StructType):
        self.files, self.schema = files, schema

    def partitions(self):
        import pyarrow as pa

        parts = []
        for path in self.files:
            fs, p = _fs_and_path(path)
            with fs.open_input_file(p) as f:
                n, size = pa.ipc.open_file(f).num_record_batches, f.size()
            step = max(1, n * SPLIT_BYTES // max(size, 1))
            parts += [_Batches(path, k, min(n, k + step)) for k in range(0, n, step)]
        return parts or [_Batches("", 0, 0)]

    def read(self, partition):
        import pyarrow as pa
        from pyspark.sql.pandas.types import to_arrow_schema

        if not partition.path:
            return
        kinds = to_arrow_schema(self.schema)
        fs, p = _fs_and_path(partition.path)
        with fs.open_input_file(p) as f:
            reader = pa.ipc.open_file(f)
            for i in range(partition.first, partition.end):
                batch = reader.get_batch(i)
                columns = [batch[k.name].cast(k.type, safe=False) for k in kinds]
                yield pa.RecordBatch.from_arrays(columns, schema=kinds)


def _files_and_schema(path: str) -> tuple[list[str], StructType]:
    """The files of a manifest, or those found at ``path``."""
    import pyarrow as pa
    from pyarrow import fs as pafs
    from pyspark.sql.pandas.types import from_arrow_schema

    path = path.rstrip("/")
    fs, base = _fs_and_path(path)
    if fs.get_file_info(base).type == pafs.FileType.File:
        files = [path]
    elif fs.get_file_info(f"{base}/{MANIFEST}").type == pafs.FileType.File:
        with fs.open_input_stream(f"{base}/{MANIFEST}") as f:
            manifest = json.loads(f.read().decode("utf-8"))
        return [f"{path}/{name}" for name in manifest["files"]], StructType.fromJson(json.loads(manifest["schema"]))
    else:
        names = sorted(x.base_name for x in fs.get_file_info(pafs.FileSelector(base)))
        files = [f"{path}/{name}" for name in names if name.endswith((".arrow", ".feather"))]
    if not files:
        raise FileNotFoundError(f"no Arrow files at {path}")
    with fs.open_input_file(_fs_and_path(files[0])[1]) as f:
        found = pa.ipc.open_file(f).schema
    plain = pa.schema([pa.field(x.name, x.type.value_type if pa.types.is_dictionary(x.type) else x.type) for x in found])
    return files, from_arrow_schema(plain, prefer_timestamp_ntz=True)


class ArrowIpcDataSource(DataSource):
    """Spark data source ``arrow_ipc``: writes one file per task and a commit manifest, reads any Arrow IPC files."""

    @classmethod
    def name(cls):
        return FORMAT_NAME

    def schema(self):
        return _files_and_schema(self.options["path"])[1]

    def writer(self, schema, overwrite):
        return _Writer(self.options["path"], schema)

    def reader(self, schema):
        return _Reader(_files_and_schema(self.options["path"])[0], schema)


def register(spark: SparkSession) -> None:
    """Make the ``arrow_ipc`` format available in ``spark``."""
    spark.dataSource.register(ArrowIpcDataSource)
