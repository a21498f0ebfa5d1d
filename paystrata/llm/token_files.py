"""Random-access binary storage for a tokenised corpus, using patched frame-of-reference (PFOR) blocks.

Each task streams its ``doc_id`` range into its own files, with this layout::

    blocks          see ``block_codec``
    block index     start offset of each block, then the end offset of the last one (int64 each)
    document index  doc_id (int64), null flag (one byte) and token count (int64) per document
    trailer         block count and document count (int64 each), then the magic bytes "PFORTOK1"

Integers are little-endian. Each task attempt uses unique file names, and the ``manifest`` Parquet table lists only
files from attempts that Spark committed, in order, so readers never see partial output from a lost executor.
Files are opened through PyArrow, which supports shared mounts, HDFS and the common object stores.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystrata.llm.arrays import slice_by_weight, counts_to_offsets
from paystrata.llm.block_codec import BLOCK_SIZE, decode_blocks, encode_blocks
from paystrata.llm.frames import read_table, valid_utf8_text, with_prefix_sum
from paystrata.llm.tokenization import Encoder, tokenizer_path
from paystrata.llm.workers import (
    BATCH_BYTES,
    Batches,
    map_arrow_partitions,
    rebatch_by_size,
)
from paystrata.storage.files import Location
from paystrata.storage.scratch import Scratch, new_shared_path

_MAGIC = b"PFORTOK1"
_TRAILER = struct.Struct("<qq8s")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("no_id", "?"), ("n_tokens", "<i8")])
_TOKENS_PER_BATCH = 1 << 19


class TokenFile:
    """Context manager for reading a token file. ``documents`` holds its document index."""

    def __init__(self, uri: str):
        fs, path = FileSystem.from_uri(uri)
        self._file = fs.open_input_file(path)
        trailer_offset = self._file.size() - _TRAILER.size
        trailer = self._file.read_at(_TRAILER.size, max(trailer_offset, 0))
        if trailer_offset < 0 or not trailer.endswith(_MAGIC):
            self._file.close()
            raise ValueError(f"{uri} is not a complete token file")
        n_blocks, n_documents, _ = _TRAILER.unpack(trailer)
        index_size = 8 * (n_blocks + 1) + _DOCUMENT_DTYPE.itemsize * n_documents
        indexes = self._file.read_at(index_size, trailer_offset - index_size)
        self._block_starts = np.frombuffer(indexes, "<i8", n_blocks + 1)
        self.documents = np.frombuffer(
            indexes, _DOCUMENT_DTYPE, offset=self._block_starts.nbytes
        )

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read the tokens in the non-empty range ``[start, stop)``, fetching only the blocks that contain them."""
        offsets = self._block_starts[start // BLOCK_SIZE : (stop - 1) // BLOCK_SIZE + 2]
        data = np.frombuffer(
            self._file.read_at(offsets[-1] - offsets[0], offsets[0]), np.uint8
        )
        return decode_blocks(data, offsets[:-1] - offsets[0])[start % BLOCK_SIZE :][
            : stop - start
        ]

    def __enter__(self) -> TokenFile:
        return self

    def __exit__(self, *_) -> None:
        self._file.close()


def _write_file(
    uri: str, batches: Iterable[tuple[np.ndarray, np.ndarray]], file_tokens: int
) -> tuple[int, int]:
    """Write (documents, tokens) batches until ``file_tokens`` is reached. Return the document and token counts."""
    fs, path = FileSystem.from_uri(uri)
    documents = []
    block_sizes = []
    pending = np.zeros(0, np.uint32)
    n_tokens = 0
    with fs.open_output_stream(path, compression=None) as file:

        def write_blocks(tokens: np.ndarray) -> None:
            for start in range(0, len(tokens), _TOKENS_PER_BATCH):
                data, sizes = encode_blocks(tokens[start : start + _TOKENS_PER_BATCH])
                file.write(data)
                block_sizes.append(sizes)

        for entries, tokens in batches:
            documents.append(entries)
            n_tokens += len(tokens)
            full_blocks, pending = np.split(
                np.concatenate((pending, tokens)),
                [(len(pending) + len(tokens)) // BLOCK_SIZE * BLOCK_SIZE],
            )
            write_blocks(full_blocks)
            if (
                n_tokens >= file_tokens
                or sum(map(len, documents)) * BLOCK_SIZE >= file_tokens
            ):
                break
        write_blocks(pending)
        block_starts = counts_to_offsets(np.concatenate(block_sizes)).astype("<i8")
        doc_index = np.concatenate(documents)
        file.write(
            block_starts.tobytes()
            + doc_index.tobytes()
            + _TRAILER.pack(len(block_starts) - 1, len(doc_index), _MAGIC)
        )
    return len(doc_index), n_tokens


def _write_partition(
    folder: str, encoder_bc: Broadcast, end_id: int, file_tokens: int, batches: Batches
) -> Iterator[tuple]:
    def encode_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        tokens, counts = encoder_bc.value.encode(batch["text"])
        entries = np.zeros(batch.num_rows, _DOCUMENT_DTYPE)
        entries["doc_id"], entries["no_id"] = (
            batch["doc_id"].fill_null(0),
            batch["doc_id"].is_null(),
        )
        entries["n_tokens"] = counts + 1
        return entries, np.insert(tokens, np.cumsum(counts), end_id)

    # Files roll over only at batch boundaries, so cap the batch size at the target file size.
    partition_id = TaskContext.get().partitionId()
    encoded_batches = map(
        encode_batch, rebatch_by_size(batches, min(BATCH_BYTES, file_tokens))
    )
    for file_index, first_batch in enumerate(encoded_batches):
        file_name = f"tokens-{partition_id:06d}-{file_index:04d}-{uuid4().hex}.pfor"
        n_documents, n_tokens = _write_file(
            f"{folder}/{file_name}", chain([first_batch], encoded_batches), file_tokens
        )
        yield [partition_id], [file_index], [file_name], [n_documents], [n_tokens]


def _to_uri(folder: Location) -> str:
    fs, path = folder.on_hadoop()
    uri = fs.makeQualified(path).toUri()
    scheme = "s3" if uri.getScheme() == "s3a" else uri.getScheme()
    return f"{scheme}://{uri.getAuthority() or ''}{quote(uri.getPath())}"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int = 0,
    file_tokens: int = 1 << 28,
) -> None:
    """Tokenise each ``text``, append ``end_id``, and write the token IDs to a new ``path`` in ``doc_id`` order.

    Null or empty text produces only ``end_id``. All rows are written: null ``doc_id`` values sort last, and ties are
    broken by text hash. Other columns are ignored. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    folder = Location(spark, path)
    if folder.exists():
        raise FileExistsError(path)
    folder.make_folder()
    sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64("text")
    sorted_docs = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    write_partition = partial(
        _write_partition,
        _to_uri(folder),
        spark.sparkContext.broadcast(Encoder(tokenizer)),
        end_id,
        file_tokens,
    )
    schema = "task int, number int, file string, n_documents long, n_tokens long"
    with Scratch(spark) as scratch:
        files = scratch.store(
            map_arrow_partitions(
                sorted_docs.select("doc_id", valid_utf8_text()), write_partition, schema
            )
        )
        files = with_prefix_sum(files, F.col("n_tokens"), ["task", "number"], scratch)
        manifest = files.selectExpr(
            "file", "sum_before as start", "n_documents", "n_tokens"
        )
        manifest.write.parquet((folder / "manifest").path)


def _scan(folder: str, manifest: Batches) -> Iterator[tuple]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in manifest):
        with TokenFile(f"{folder}/{entry['file']}") as file:
            doc_offsets = counts_to_offsets(file.documents["n_tokens"])
            for chunk in slice_by_weight(file.documents["n_tokens"], _TOKENS_PER_BATCH):
                documents, offsets = (
                    file.documents[chunk],
                    doc_offsets[chunk.start : chunk.stop + 1],
                )
                ids = pa.ListArray.from_arrays(
                    offsets - offsets[0],
                    file.read(offsets[0], offsets[-1]).view(np.int32),
                )
                doc_ids = pa.array(
                    documents["doc_id"].copy(), mask=documents["no_id"].copy()
                )
                yield doc_ids, entry["start"] + offsets[:-1], np.diff(offsets), ids


def _compute_checksums(folder: str, manifest: Batches) -> Iterator[tuple]:
    for *columns, ids in _scan(folder, manifest):
        tokens_by_doc = np.split(
            ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()[1:-1]
        )
        yield *columns, [zlib.crc32(doc_tokens) for doc_tokens in tokens_by_doc]


def _map_token_files(
    spark: SparkSession, path: str, partition_fn, last_field: str
) -> DataFrame:
    folder = Location(spark, path)
    manifest = spark.read.parquet((folder / "manifest").path)
    files = manifest.repartitionByRange(max(manifest.count(), 1), "start")
    return map_arrow_partitions(
        files,
        partial(partition_fn, _to_uri(folder)),
        f"doc_id long, start long, n_tokens long, {last_field}",
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each stored document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``."""
    return _map_token_files(spark, path, _scan, "ids array<int>")


def checksum_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_token_files``, but replace ``ids`` with ``ids_crc32``, their CRC-32 as little-endian uint32s."""
    return _map_token_files(spark, path, _compute_checksums, "ids_crc32 long")


def packed_token_ids(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read back each document's token range and checksum."""
    docs = read_table(spark, data_dir, "documents")
    path = path or new_shared_path(spark)
    write_token_files(docs, path, tokenizer_path("byte_bpe_50k.json", tokenizer_dir))
    return checksum_token_files(spark, path)
