"""Token ids in binary files of compressed planes.

A file holds the ids of consecutive documents.  The ids are cut into chunks of
a fixed size; each chunk is transposed, so that the first bytes (or bits) of
all its ids lie together, then the second ones and so on, and each such plane
is compressed by zstandard on its own.  The layout, little-endian:

    magic "IDPL", version, 0 for byte or 1 for bit planes     4 + 2 + 2 bytes
    number of ids, ids in a chunk, planes in a chunk          8 + 4 + 4 bytes
    size of the document table                                8 bytes
    chunk index: the compressed size of every plane           4 bytes each
    document table: an Arrow stream of doc_id and n_tokens
    the planes, chunk by chunk

Bytes after the last plane have no meaning; Spark's writer adds a line end.
Files lie below ``number=<place in the order>/ids=<ids in the file>``, so the
position of every file is known from the listing alone.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockpulse.llm.tokens import byte_level_ranks, text_encoder

HEADER = "<4sHHQIIQ"
MAGIC, VERSION = b"IDPL", 1
#: Files that one task can write.
PER_TASK = 1 << 20


def to_planes(ids: np.ndarray, bits: bool) -> np.ndarray:
    """The 4 byte planes or 32 bit planes of unsigned 32-bit ids, one a row."""
    octets = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if not bits:
        return octets.T
    return np.packbits(np.unpackbits(octets, axis=1, bitorder="little"), axis=0, bitorder="little").T


def from_planes(planes: np.ndarray, n: int, bits: bool) -> np.ndarray:
    """The ``n`` ids of which ``to_planes`` made ``planes``."""
    octets = planes.T
    if bits:
        octets = np.packbits(np.unpackbits(octets, axis=0, count=n, bitorder="little"), axis=1, bitorder="little")
    return np.ascontiguousarray(octets).view("<u4").ravel()


class FileWriter:
    """Collects documents and gives the bytes of their file; only the last chunk is kept uncompressed."""

    def __init__(self, id_type: pa.DataType, chunk: int, bits: bool, level: int = 3):
        self.id_type, self.chunk, self.bits = id_type, chunk, bits
        self.doc_ids, self.lengths, self.waiting, self.n_waiting, self.n_ids = [], [], [], 0, 0
        self.sizes, self.planes, self.compressor = [], [], zstandard.ZstdCompressor(level=level)

    def add(self, doc_id, ids: np.ndarray) -> None:
        self.doc_ids.append(doc_id)
        self.lengths.append(len(ids))
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        self.n_ids += len(ids)
        if self.n_waiting >= self.chunk:
            ids = np.concatenate(self.waiting)
            full = len(ids) // self.chunk * self.chunk
            for at in range(0, full, self.chunk):
                self.compress(ids[at:at + self.chunk])
            self.waiting, self.n_waiting = [ids[full:]], len(ids) - full

    def compress(self, ids: np.ndarray) -> None:
        for plane in to_planes(ids, self.bits):
            self.planes.append(self.compressor.compress(plane.tobytes()))
            self.sizes.append(len(self.planes[-1]))

    def finish(self) -> bytes:
        if self.n_waiting:
            self.compress(np.concatenate(self.waiting))
        table = pa.record_batch([pa.array(self.doc_ids, self.id_type), pa.array(self.lengths, pa.int64())],
                                ["doc_id", "n_tokens"])
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as stream:
            stream.write_batch(table)
        documents = sink.getvalue().to_pybytes()
        header = struct.pack(HEADER, MAGIC, VERSION, self.bits, self.n_ids, self.chunk, 32 if self.bits else 4,
                             len(documents))
        return b"".join([header, np.array(self.sizes, "<u4").tobytes(), documents, *self.planes])


class FileReader:
    """Random access to the bytes of one file; raises ValueError if they are not of this format."""

    def __init__(self, content: bytes):
        magic, version, bits, self.n_ids, self.chunk, planes, n_table = struct.unpack_from(HEADER, content)
        if (magic, version) != (MAGIC, VERSION):
            raise ValueError("not a file of token planes")
        self.content, self.bits = content, bool(bits)
        n_chunks = -(-self.n_ids // self.chunk)
        sizes = np.frombuffer(content, "<u4", n_chunks * planes, struct.calcsize(HEADER)).reshape(n_chunks, planes)
        table = struct.calcsize(HEADER) + sizes.nbytes
        with pa.ipc.open_stream(memoryview(content)[table:table + n_table]) as stream:
            self.documents = stream.read_all()
        ends = table + n_table + np.cumsum(sizes, dtype=np.int64)
        self.ends, self.sizes = ends.reshape(sizes.shape), sizes

    def read_chunk(self, number: int) -> np.ndarray:
        """The ids of one chunk."""
        n, unpack = min(self.chunk, self.n_ids - number * self.chunk), zstandard.ZstdDecompressor().decompress
        planes = [np.frombuffer(unpack(self.content[end - size:end]), np.uint8)
                  for end, size in zip(self.ends[number].tolist(), self.sizes[number].tolist(), strict=True)]
        return from_planes(np.stack(planes), n, self.bits)

    def read(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the file; only the chunks that hold them are unpacked."""
        first = start // self.chunk
        chunks = [self.read_chunk(i) for i in range(first, -(-stop // self.chunk))]
        return np.concatenate([np.empty(0, "<u4"), *chunks])[start - first * self.chunk:stop - first * self.chunk]


def write_tokens(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int, file_ids: int = 1 << 24,
                 chunk: int = 1 << 16, bits: bool = False) -> None:
    """Encode ``docs`` (doc_id, text) and write the ids below ``folder``, in ascending order of doc_id.

    A document is its text's ids and then ``end_id``; a null text counts as
    empty.  Null ids come first, rows of one doc_id follow each other in an
    order that depends on their texts alone.  A file ends with the first
    document that takes it to ``file_ids`` ids.  An empty table writes no file.

    Files go through Spark's own writer: any file system that Spark knows will
    do, and of a task that is run again only one attempt's files remain.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(byte_level_ranks(tokenizer_json))

    def encode(batches):
        encoder, number, file = text_encoder(*shared.value), TaskContext.get().partitionId() * PER_TASK, None

        def row():
            return pa.RecordBatch.from_pydict({"number": [number], "ids": [file.n_ids], "value": [file.finish()]})

        for batch in batches:
            doc_ids = batch.column("doc_id")
            for doc_id, text in zip(doc_ids, batch.column("text"), strict=True):
                file = file or FileWriter(doc_ids.type, chunk, bits)
                file.add(doc_id.as_py(), np.append(encoder(text.as_py()), end_id).astype("<u4"))
                if file.n_ids >= file_ids:
                    yield row()
                    number, file = number + 1, None
        if file:
            yield row()

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["doc_id", F.xxhash64("text")]
    ordered = docs.select("doc_id", "text").repartitionByRange(parts, *order).sortWithinPartitions(*order)
    files = ordered.mapInArrow(encode, "number long, ids long, value binary")
    files.withColumn("value", F.col("value").cast("string")).write.partitionBy("number", "ids").text(folder)


def read_tokens(spark: SparkSession, folder: str, id_type: str = "long") -> DataFrame:
    """(doc_id, start, ids) of every document that ``write_tokens`` wrote below ``folder``.

    ``start`` counts the ids of all documents before it; ``ids`` are its own as
    little-endian unsigned 32-bit integers.  ``id_type`` is the type of doc_id.
    """
    schema = f"doc_id {id_type}, start long, ids binary"
    files = spark.read.format("binaryFile").load(folder)
    if "number" not in files.columns:
        return spark.createDataFrame([], schema)
    listed = files.select(F.col("number").cast("long"), F.col("ids").cast("long"))
    # One row a file, as many as Spark lists on its driver anyway.
    starts = listed.select("number", (F.sum("ids").over(Window.orderBy("number")) - F.col("ids")).alias("before"))

    def decode(batches):
        for batch in batches:
            for before, content in zip(batch.column("before").to_pylist(), batch.column("content"), strict=True):
                file = FileReader(content.as_py())
                lengths = file.documents["n_tokens"].to_numpy()
                ends = np.cumsum(lengths)
                for at in range(0, len(ends), 1024):
                    some = slice(at, at + 1024)
                    first = int(ends[at] - lengths[at])
                    ids = file.read(first, int(ends[some][-1])).tobytes()
                    cuts = np.concatenate([[first], ends[some]]) - first
                    own = [ids[4 * a:4 * b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.concat_arrays(file.documents["doc_id"][some].chunks), pa.array(before + first + cuts[:-1]),
                         pa.array(own, pa.binary())], ["doc_id", "start", "ids"])

    return (files.select(F.col("number").cast("long"), "content").join(F.broadcast(starts), "number")
            .select("before", "content").mapInArrow(decode, schema))
