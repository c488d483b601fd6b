"""Token ids in compressed files from which single documents can be read.

A file is a series of independent zstandard frames. Each data frame holds the
ids of some whole documents as little-endian 32-bit integers. Then come two
frames that plain zstandard readers skip: a directory of the documents and the
seek table, which gives every frame's sizes and the checksum of its contents in
the layout of zstandard's seekable format. A reader takes the table from the
end of the file and decompresses only the frames it needs.
"""

from __future__ import annotations

import json
import os
import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.llm.byte_pairs import default_tokenizer
from reviewlens.llm.pieces import PieceEncoder, can_cut, cut_up, end_to_end, kept_encoder, send_tokenizer
from reviewlens.llm.words import small_batches
from reviewlens.session import new_folder

END_OF_DOCUMENT = 2
# A frame is closed once it holds this many ids.
FRAME_IDS = 1 << 16

_SKIPPABLE, _DIRECTORY, _SEEKABLE = 0x184D2A5E, 0x184D2A5D, 0x8F92EAB1
# How a byte-level vocabulary writes a space.
_SPACE_LETTER = "\u0120"
_ROW_WORDS = 64
_HAS_CHECKSUMS = 1 << 7
# Sizes and checksum of a frame; the table's end; what comes before a skippable frame's contents.
_ENTRY, _FOOTER, _HEAD = "<III", "<IBI", "<II"
_ENTRY_SIZE, _FOOTER_SIZE, _HEAD_SIZE = map(struct.calcsize, (_ENTRY, _FOOTER, _HEAD))


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class TokenFileWriter:
    """Writes documents one after the other; ``close`` adds the directory and the seek table."""

    def __init__(self, stream: BinaryIO, id_type: pa.DataType):
        self._stream, self._id_type = stream, id_type
        self._compressor = zstandard.ZstdCompressor(level=3)
        self._entries: list[tuple[int, int, int]] = []
        self._waiting: list[bytes] = []
        self._waiting_ids = 0
        self._documents: list[tuple] = []

    def add(self, doc_id, ids: np.ndarray) -> None:
        self._documents.append((doc_id, len(ids), len(self._entries)))
        self._waiting.append(ids.astype("<u4").tobytes())
        self._waiting_ids += len(ids)
        if self._waiting_ids >= FRAME_IDS:
            self._end_frame()

    def _end_frame(self) -> None:
        data = b"".join(self._waiting)
        frame = self._compressor.compress(data)
        self._stream.write(frame)
        self._entries.append((len(frame), len(data), _checksum(data)))
        self._waiting, self._waiting_ids = [], 0

    def close(self) -> None:
        if self._waiting:
            self._end_frame()
        doc_ids, lengths, frames = zip(*self._documents, strict=True) if self._documents else ((), (), ())
        table = pa.table(
            {
                "doc_id": pa.array(doc_ids, self._id_type),
                "n_tokens": pa.array(lengths, pa.int64()),
                "frame": pa.array(frames, pa.int32()),
            }
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as out:
            out.write_table(table)
        directory = self._compressor.compress(sink.getvalue().to_pybytes())
        self._stream.write(struct.pack(_HEAD, _DIRECTORY, len(directory)) + directory)
        self._entries.append((_HEAD_SIZE + len(directory), 0, _checksum(b"")))
        seek_table = b"".join(struct.pack(_ENTRY, *e) for e in self._entries)
        seek_table += struct.pack(_FOOTER, len(self._entries), _HAS_CHECKSUMS, _SEEKABLE)
        self._stream.write(struct.pack(_HEAD, _SKIPPABLE, len(seek_table)) + seek_table)


class TokenFile:
    """Reads a file of ``TokenFileWriter``; ``directory`` lists doc_id, n_tokens and frame in order."""

    def __init__(self, file: BinaryIO):
        self._file = file
        file.seek(-_FOOTER_SIZE, os.SEEK_END)
        end = file.tell() + _FOOTER_SIZE
        n, _, magic = struct.unpack(_FOOTER, file.read(_FOOTER_SIZE))
        if magic != _SEEKABLE:
            raise ValueError("the file does not end in a seek table")
        start = end - _FOOTER_SIZE - n * _ENTRY_SIZE
        file.seek(start)
        self._entries = list(struct.iter_unpack(_ENTRY, file.read(n * _ENTRY_SIZE)))
        sizes = np.array([e[0] for e in self._entries], np.int64)
        self._starts = start - _HEAD_SIZE - np.cumsum(sizes[::-1])[::-1]
        file.seek(int(self._starts[-1]) + _HEAD_SIZE)
        packed = file.read(self._entries[-1][0] - _HEAD_SIZE)
        self.directory = pa.ipc.open_stream(zstandard.decompress(packed)).read_all()
        self._n_tokens = self.directory["n_tokens"].to_numpy()
        self._frame = self.directory["frame"].to_numpy()

    def frame(self, i: int) -> np.ndarray:
        """All ids of one frame, checked against its checksum."""
        self._file.seek(int(self._starts[i]))
        data = zstandard.decompress(self._file.read(self._entries[i][0]), max_output_size=self._entries[i][1])
        if _checksum(data) != self._entries[i][2]:
            raise ValueError(f"frame {i} is damaged")
        return np.frombuffer(data, "<u4")

    def document(self, row: int) -> np.ndarray:
        """The ids of the document in this row of the directory."""
        first = int(np.searchsorted(self._frame, self._frame[row]))
        skip = int(self._n_tokens[first:row].sum())
        return self.frame(int(self._frame[row]))[skip : skip + int(self._n_tokens[row])]

    def documents(self) -> Iterator[np.ndarray]:
        """The ids of every document in order, each frame read once."""
        ends = np.append(np.flatnonzero(np.diff(self._frame)) + 1, len(self._frame))
        row = 0
        for end in ends.tolist() if len(self._frame) else ():
            ids = self.frame(int(self._frame[row]))
            yield from cut_up(ids, np.cumsum(self._n_tokens[row:end]))
            row = end


def _open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")


def _library_encoder(contents: str) -> PieceEncoder:
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
    tokenizer = Tokenizer.from_str(contents)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    file = json.loads(contents)
    vocabulary = file["model"]["vocab"]
    starts_word = np.zeros(tokenizer.get_vocab_size() + 1, bool)
    starts_word[[i for token, i in vocabulary.items() if token[0] == _SPACE_LETTER]] = True

    def encode(strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        return end_to_end([np.array(e.ids, "<i4") for e in encoded])

    def encode_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Words are encoded in long rows: the ids that start with a space tell them apart.
        starts = np.append(np.arange(0, len(words), _ROW_WORDS), len(words)).astype(np.int32)
        rows = pc.binary_join(pa.ListArray.from_arrays(pa.array(starts), words), pa.scalar(" ", words.type))
        ids, _ = encode([" " + row for row in rows.to_pylist()])
        return ids, np.diff(np.append(np.flatnonzero(starts_word[ids]), len(ids)))

    return PieceEncoder(encode, encode_words, [t["content"] for t in file["added_tokens"]], can_cut(file))


def write_token_files(documents: DataFrame, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write the ids of every text into files under ``folder``; returns the list of files.

    Each document ends in id 2; null text counts as empty. Documents are in
    ascending doc_id order (null first, repeated ids by text) within and
    across files. The result has one row per file: file, first_id, n_documents,
    n_tokens and ``start``, the number of ids in all files before it. A task that
    runs again replaces its own file in one step.
    """
    spark = documents.sparkSession
    sent = send_tokenizer(spark, tokenizer or default_tokenizer())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, first = kept_encoder(sent, _library_encoder), None, None
        end = np.array([END_OF_DOCUMENT], np.int32)
        n_documents = n_tokens = 0
        files, top = _open_folder(folder)
        context = TaskContext.get()
        name = f"tokens-{context.partitionId():06d}.zst"
        unfinished = f"{top}/_{name}-{context.taskAttemptId()}"
        for batch in small_batches(batches):
            if writer is None and len(batch):
                files.create_dir(top)
                stream = files.open_output_stream(unfinished)
                writer, first = TokenFileWriter(stream, batch.schema.field("doc_id").type), batch.column("doc_id")[:1]
            for doc_id, ids in zip(
                batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text").to_pylist()), strict=True
            ):
                writer.add(doc_id, np.concatenate([ids, end]))
                n_documents, n_tokens = n_documents + 1, n_tokens + len(ids) + 1
        if writer is not None:
            writer.close()
            stream.close()
            files.move(unfinished, f"{top}/{name}")
            counts = [pa.array([n]) for n in (n_documents, n_tokens)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([name]), first, *counts], names=["file", "first_id", "n_documents", "n_tokens"]
            )

    schema = T.StructType(
        [
            T.StructField("file", T.StringType()),
            T.StructField("first_id", documents.schema["doc_id"].dataType),
            T.StructField("n_documents", T.LongType()),
            T.StructField("n_tokens", T.LongType()),
        ]
    )
    order = F.col("doc_id").asc_nulls_first()
    written = (
        documents.select("doc_id", "text")
        .repartitionByRange(order)
        .sortWithinPartitions(order, "text")
        .mapInArrow(write, schema)
    )
    written.write.parquet(f"{folder}/files")
    before = Window.orderBy(F.col("first_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    files = spark.read.parquet(f"{folder}/files")
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Read the listed files back: doc_id, start, n_tokens and ids_crc32 of every document.

    ``start`` counts the ids of all documents before it, and ``ids_crc32`` is
    the checksum of its own ids as little-endian 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, top = _open_folder(folder)
        for batch in batches:
            for name, start in zip(*(batch.column(c).to_pylist() for c in ("file", "start")), strict=True):
                with source.open_input_file(f"{top}/{name}") as stream:
                    file = TokenFile(stream)
                    sums = [zlib.crc32(ids.tobytes()) for ids in file.documents()]
                    lengths = file.directory["n_tokens"].combine_chunks()
                    starts = start + np.cumsum(lengths.to_numpy()) - lengths.to_numpy()
                    doc_ids = file.directory["doc_id"].combine_chunks()
                yield pa.RecordBatch.from_arrays(
                    [doc_ids, pa.array(starts), lengths, pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    schema = T.StructType(
        [
            T.StructField("doc_id", files.schema["first_id"].dataType),
            *[T.StructField(c, T.LongType()) for c in ("start", "n_tokens", "ids_crc32")],
        ]
    )
    one_each = files.select("file", "start", "first_id").repartition(max(1, files.count()))
    return one_each.mapInArrow(read, schema)


def token_file_contents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place, length and checksum in freshly written token files."""
    folder = new_folder(spark, "token-files")
    files = write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), folder)
    return read_token_files(files, folder)
