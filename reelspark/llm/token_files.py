"""Token-id files that can be read one document at a time.

A file is a run of zstandard frames, one for each document, holding its ids as
little-endian unsigned 32-bit integers. Two skippable frames follow: the document
ids, and a seek table in the layout of zstandard's seekable format (for each
frame its compressed size, size and the low 32 bits of the XXH64 of its content).
Any zstandard reader can decompress the whole file; ``TokenFile`` decompresses
only the frames asked for and checks each against its checksum.

Documents are range-partitioned by id, so files follow one another in id order. A
task writes its file under a name of its own, and a manifest lists the files of
the tasks that succeeded: files left by lost or repeated tasks are never read.
"""

from __future__ import annotations

import os
import struct
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelspark.llm.frames import NULL_ID

#: Magic numbers of zstandard: a skippable frame, the seek table's frame, the end of a seek table.
SKIPPABLE, SEEK_TABLE, SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1

#: Words whose ids a Python worker remembers.
REMEMBERED = 1_000_000

#: Texts whose new words are encoded together.
TEXTS = 500

MANIFEST_SCHEMA = "part int, path string, documents long, ids long"


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a local path or a URI."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[5:].lstrip("/")
    # Spark's name for the object store that pyarrow calls s3.
    uri = uri.replace("s3a://", "s3://", 1) if uri.startswith("s3a://") else uri
    return fs.FileSystem.from_uri(uri)


class WordEncoder:
    """Encode texts with a tokenizer whose words never reach across white space.

    Each distinct word is encoded once and remembered, which gives the ids of the
    whole text for a fraction of the work.
    """

    def __init__(self, path: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.end = struct.pack("<I", end_id)
        self.known: dict[str, bytes] = {"": b""}

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Ids of each text and the end id, as little-endian 32-bit integers."""
        for k in range(0, len(texts), TEXTS):
            split = pc.split_pattern(pc.replace_substring(texts[k : k + TEXTS].fill_null(""), "\n", " "), " ")
            words = split.flatten().dictionary_encode()
            distinct = words.dictionary.to_pylist()
            new = [w for w in distinct if w not in self.known]
            found = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
            fresh = {word: array("I", encoding.ids).tobytes() for word, encoding in zip(new, found)}
            own = [fresh[w] if w in fresh else self.known[w] for w in distinct]
            # Frequent words come early, so the first ones are those worth keeping.
            if len(self.known) < REMEMBERED:
                self.known |= fresh
            place = words.indices.to_numpy()
            sizes = np.array([len(x) // 4 for x in own], np.int64)
            starts, sizes = (np.cumsum(sizes) - sizes)[place], sizes[place]
            upto = np.append(0, np.cumsum(sizes))
            ids = np.frombuffer(b"".join(own), "<u4")[np.repeat(starts - upto[:-1], sizes) + np.arange(upto[-1])]
            cuts = upto[np.append(0, np.cumsum(split.value_lengths()))].tolist()
            for a, b in zip(cuts[:-1], cuts[1:]):
                yield ids[a:b].tobytes() + self.end


@lru_cache(maxsize=1)
def loaded(path: str, end_id: int) -> WordEncoder:
    """The encoder with all words it has seen, kept by each Python worker between tasks."""
    return WordEncoder(path, end_id)


class TokenFileWriter:
    """Write documents to a token file."""

    def __init__(self, out):
        self.out, self.entries, self.documents, self.ids = out, [], [], 0
        self.compressor = zstandard.ZstdCompressor(level=1)

    def add(self, document: int, ids: bytes) -> None:
        frame = self.compressor.compress(ids)
        self.out.write(frame)
        self.entries.append((len(frame), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))
        self.documents.append(document)
        self.ids += len(ids) // 4

    def finish(self) -> None:
        documents = np.array(self.documents, "<i8").tobytes()
        self.out.write(struct.pack("<II", SKIPPABLE, len(documents)) + documents)
        table = np.array([*self.entries, (8 + len(documents), 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF)], "<u4").tobytes()
        self.out.write(struct.pack("<II", SEEK_TABLE, len(table) + 9) + table)
        self.out.write(struct.pack("<IBI", len(self.entries) + 1, 0x80, SEEKABLE))


class TokenFile:
    """Read documents of a token file by position."""

    def __init__(self, source):
        self.source, self.decompressor, end = source, zstandard.ZstdDecompressor(), source.size()
        entries, _, magic = struct.unpack("<IBI", source.read_at(9, end - 9))
        if magic != SEEKABLE:
            raise ValueError("no seek table at the end of the file")
        table = np.frombuffer(source.read_at(12 * entries, end - 9 - 12 * entries), "<u4").reshape(-1, 3)
        self.sizes, self.checksums = table[:-1, :2].astype(np.int64), table[:-1, 2]
        self.offsets = np.concatenate([[0], np.cumsum(table[:, 0], dtype=np.int64)])
        at = int(self.offsets[-2]) + 8
        self.documents = np.frombuffer(source.read_at(int(self.offsets[-1]) - at, at), "<i8")
        self.lengths = self.sizes[:, 1] // 4

    def read(self, position: int) -> bytes:
        """Ids of one document; fails if they differ from the checksum."""
        frame = self.source.read_at(int(self.sizes[position, 0]), int(self.offsets[position]))
        ids = self.decompressor.decompress(frame)
        if xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != self.checksums[position]:
            raise ValueError(f"document {position} differs from its checksum")
        return ids


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode all texts into token files in the new ``folder``, in ascending id
    order, and return the manifest: part, path, documents, ids.

    A null text is empty and holds only the end id. A null id is stored as the
    smallest 64-bit integer and comes first. Rows with equal ids are all kept, in
    the order of their texts.
    """
    store, path = open_store(folder)
    store.create_dir(path, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        encoder = loaded(tokenizer, end_id)
        part = TaskContext.get().partitionId()
        store, path = open_store(f"{folder}/part-{part:06d}-{uuid.uuid4().hex}.zst")
        with store.open_output_stream(path, compression=None) as out:
            writer = TokenFileWriter(out)
            batch = first
            while batch is not None:
                for document, ids in zip(batch["id"].to_pylist(), encoder.encode(batch["text"])):
                    writer.add(document, ids)
                batch = next(batches, None)
            writer.finish()
        name = f"{folder}/{os.path.basename(path)}"
        yield pa.RecordBatch.from_pylist([{"part": part, "path": name, "documents": len(writer.documents), "ids": writer.ids}], pa.schema([("part", pa.int32()), ("path", pa.string()), ("documents", pa.int64()), ("ids", pa.int64())]))

    rows = docs.select(F.coalesce(docs[id_col].cast("long"), F.lit(NULL_ID)).alias("id"), docs[text_col].cast("string").alias("text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows.repartitionByRange(parts, "id").sortWithinPartitions("id", "text").mapInArrow(write, MANIFEST_SCHEMA).write.parquet(f"{folder}/manifest")
    return read_manifest(docs.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of the token files in ``folder``: id, start (ids of all
    documents before it), n_tokens, ids (little-endian unsigned 32-bit integers)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                store, path = open_store(path)
                with store.open_input_file(path) as source:
                    file = TokenFile(source)
                    starts = start + np.cumsum(file.lengths) - file.lengths
                    for a in range(0, len(starts), 1000):
                        b = min(a + 1000, len(starts))
                        ids = pa.array([file.read(i) for i in range(a, b)], pa.binary())
                        yield pa.RecordBatch.from_arrays([pa.array(file.documents[a:b]), pa.array(starts[a:b]), pa.array(file.lengths[a:b]), ids], ["id", "start", "n_tokens", "ids"])

    # One row for each file, so a single task can number them.
    before = F.sum("ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    files = read_manifest(spark, folder).select("part", "path", F.coalesce(before, F.lit(0)).alias("start"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = files.repartition(parts, "part").select("path", "start").mapInArrow(read, "id long, start long, n_tokens long, ids binary")
    return found.withColumn("id", F.nullif("id", F.lit(NULL_ID)))
