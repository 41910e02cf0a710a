"""Read and write a corpus as binary token id files with Elias-Fano encoded document boundaries.

A folder holds the files and a ``manifest.json`` listing them in document id order. Each file has:

1. the concatenated token ids of its documents, as little-endian integers of 2 or 4 bytes;
2. each document's start offset and the final end offset, Elias-Fano encoded;
3. each document's id relative to the first document id, also Elias-Fano encoded;
4. a footer: the first document id, the byte sizes of sections 1, 2 and 3, the bytes per token id,
   and the magic bytes.

A trainer can memory-map section 1 directly. Files are accessed through ``pyarrow.fs``, so the
folder may be on a shared disk, HDFS, S3, GCS or Azure, and can be read without Spark.
"""

import json
import re
import struct
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from itertools import chain
from posixpath import join

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession

from martwright.llm.arrays import to_binary_array, lengths_to_offsets, slice_by_size
from martwright.llm.corpus import select_texts
from martwright.llm.elias_fano import EliasFano
from martwright.llm.encoding import TOKEN_ID, SharedTokenizer
from martwright.llm.tasks import MEGABYTE, iter_chunks, add_library_to_worker_path
from martwright.operators.sorting import cluster_by
from martwright.sources.storage import qualify_path, exists

MANIFEST = "manifest.json"

_FOOTER = struct.Struct("<qQQQB7s")
_MAGIC = b"TOKENS1"
_TOKENS_PER_READ = 2**20

# The document ids, token ids and token counts for a chunk of documents.
_Encoded = tuple[np.ndarray, np.ndarray, np.ndarray]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    file_tokens: int = 2**27,
) -> None:
    """Tokenize the documents, append ``end_id`` to each and write them in ascending id order.

    Each task streams its id range to files, rolling over to a new one after ``file_tokens`` tokens.
    Every task attempt uses unique file names, and the manifest is written last and lists only files
    from attempts that Spark accepted. Partial output from a lost executor is therefore never read.
    One row per file is collected to the driver.

    A null or empty text is encoded as just ``end_id``, and a document never spans files. Rows with
    a null id are dropped, rows are deduplicated by id, and other columns are ignored. Empty input
    produces a manifest with no files. Raises ``FileExistsError`` if the folder has a manifest.
    """
    spark = docs.sparkSession
    folder = qualify_path(spark, folder)
    if exists(spark, join(folder, MANIFEST)):
        raise FileExistsError(f"{folder} already holds token files")
    tokenizer = SharedTokenizer.from_file(spark, tokenizer_path)
    max_token_id = max(end_id, *tokenizer.encoder().tokenizer.get_vocab().values())
    id_type = np.dtype("<u2") if max_token_id < 2**16 else TOKEN_ID

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = (
            (
                chunk["doc_id"].to_numpy().copy(),
                *tokenizer.encoder().encode(chunk["text"], end_id),
            )
            for chunk in iter_chunks(batches, 2 * MEGABYTE)
        )
        for first_chunk in encoded:
            entry = _write_file(
                folder, chain([first_chunk], encoded), id_type, file_tokens
            )
            yield pa.RecordBatch.from_pylist([entry])

    file_system, path = _resolve_filesystem(folder)
    file_system.create_dir(path)
    add_library_to_worker_path(spark)
    schema = "name string, first_doc_id bigint, documents bigint, tokens bigint"
    manifest_rows = (
        cluster_by(select_texts(docs), ["doc_id"])
        .mapInArrow(write_partition, schema)
        .collect()
    )
    files = [
        row.asDict() for row in sorted(manifest_rows, key=lambda row: row.first_doc_id)
    ]
    with file_system.open_output_stream(join(path, MANIFEST)) as stream:
        stream.write(json.dumps({"end_id": end_id, "files": files}, indent=1).encode())


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, ids)`` for each stored document.

    ``start`` is the document's token offset in the corpus. ``ids`` holds little-endian unsigned
    32-bit integers regardless of the stored width.
    """
    folder = qualify_path(spark, folder)
    file_system, path = _resolve_filesystem(folder)
    with file_system.open_input_stream(join(path, MANIFEST)) as stream:
        files = json.loads(stream.read())["files"]

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with TokenFile(join(folder, entry["name"])) as file:
                yield from file.batches(entry["start"])

    names = pa.array([file["name"] for file in files], pa.string())
    starts = lengths_to_offsets(np.array([file["tokens"] for file in files], np.int64))[
        :-1
    ]
    add_library_to_worker_path(spark)
    files_df = spark.createDataFrame(pa.table({"name": names, "start": starts}))
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return files_df.repartition(max(1, len(files))).mapInArrow(read_partition, schema)


class TokenFile:
    """Reader for a single token file. Only its two Elias-Fano indexes are held in memory."""

    def __init__(self, location: str):
        file_system, path = _resolve_filesystem(location)
        self.file = file_system.open_input_file(path)
        footer = self.file.read_at(
            _FOOTER.size, max(0, self.file.size() - _FOOTER.size)
        )
        if len(footer) < _FOOTER.size or not footer.endswith(_MAGIC):
            self.file.close()
            raise ValueError(f"{location} is not a complete token file")
        self.first_doc_id, tokens_size, bounds_size, doc_ids_size, item_size, _ = (
            _FOOTER.unpack(footer)
        )
        self.id_type = np.dtype(f"<u{item_size}")
        self.bounds = EliasFano.from_bytes(self.file.read_at(bounds_size, tokens_size))
        self.doc_ids = EliasFano.from_bytes(
            self.file.read_at(doc_ids_size, tokens_size + bounds_size)
        )

    def __enter__(self) -> "TokenFile":
        return self

    def __exit__(self, *exc_info) -> None:
        self.file.close()

    def __len__(self) -> int:
        return len(self.doc_ids)

    def __getitem__(self, index: int) -> np.ndarray:
        """Return the token ids of the document at the given zero-based index."""
        return self._read(*self.bounds.select(index, index + 2).tolist())

    def find(self, doc_id: int) -> np.ndarray | None:
        """Return the token ids for ``doc_id``, or ``None`` if it is not in this file."""
        relative_id = doc_id - self.first_doc_id
        index = bisect_left(self.doc_ids, relative_id)
        return (
            self[index]
            if index < len(self) and self.doc_ids[index] == relative_id
            else None
        )

    def batches(self, start: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield all documents in the :func:`read_token_files` schema, offset by ``start``."""
        bounds = self.bounds.select(0, len(self) + 1).view(np.int64)
        lengths = np.diff(bounds)
        for rows in slice_by_size(lengths, _TOKENS_PER_READ):
            doc_ids = (
                self.doc_ids.select(rows.start, rows.stop).view(np.int64)
                + self.first_doc_id
            )
            token_ids = to_binary_array(
                self._read(bounds[rows.start], bounds[rows.stop]), lengths[rows]
            )
            columns = [doc_ids, start + bounds[rows], lengths[rows], token_ids]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    def _read(self, start: int, stop: int) -> np.ndarray:
        item_size = self.id_type.itemsize
        data = self.file.read_at((stop - start) * item_size, start * item_size)
        return np.frombuffer(data, self.id_type).astype(TOKEN_ID)


def _write_file(
    folder: str, encoded: Iterator[_Encoded], id_type: np.dtype, file_tokens: int
) -> dict:
    """Write chunks to one file until it reaches ``file_tokens``, and return its manifest entry."""
    file_system, path = _resolve_filesystem(folder)
    name = f"{uuid.uuid4().hex}.tokens"
    doc_ids = []
    lengths = []
    token_count = 0
    with file_system.open_output_stream(join(path, name)) as stream:
        for chunk_doc_ids, token_ids, chunk_lengths in encoded:
            stream.write(token_ids.astype(id_type))
            doc_ids.append(chunk_doc_ids)
            lengths.append(chunk_lengths)
            token_count += len(token_ids)
            if token_count >= file_tokens:
                break
        doc_ids = np.concatenate(doc_ids)
        first_doc_id = int(doc_ids[0])
        bounds = EliasFano.encode(
            lengths_to_offsets(np.concatenate(lengths))
        ).to_bytes()
        index = EliasFano.encode((doc_ids - first_doc_id).view(np.uint64)).to_bytes()
        sizes = token_count * id_type.itemsize, len(bounds), len(index)
        stream.write(
            bounds
            + index
            + _FOOTER.pack(first_doc_id, *sizes, id_type.itemsize, _MAGIC)
        )
    return {
        "name": name,
        "first_doc_id": first_doc_id,
        "documents": len(doc_ids),
        "tokens": token_count,
    }


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path or URI to an Arrow file system and path."""
    if "://" not in location or location.startswith("file:"):
        return LocalFileSystem(), re.sub(r"^file:(//)?", "", location)
    return FileSystem.from_uri(re.sub(r"^s3a:", "s3:", location))
