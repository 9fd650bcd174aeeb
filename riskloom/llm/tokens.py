"""Write the token ids of documents to compact binary files, and read them back.

A token folder holds shards and one dictionary.  Each document's ids (little-endian,
16 bits each if the vocabulary allows it, else 32) are compressed on their own with
a shared zstandard dictionary, so that one short document can be read without its
neighbours.  A shard is laid out as::

    frames     one zstandard frame per document, in ascending order of doc_id
    index      per document: doc_id (int64), end of its frame (uint64), ids (uint64)
    footer     documents (uint64), bytes per id (uint64), first 16 bytes of the
               dictionary's SHA-256, the mark "TOKENS01"

The dictionary lies beside the shards, named after its hash.
"""

from __future__ import annotations

import hashlib
import os
import re
import struct
import uuid
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskloom.llm.sampling import hash_sample
from riskloom.session import table, work_path

MARK = b"TOKENS01"
FOOTER = "<QQ16s8s"
FOOTER_BYTES = struct.calcsize(FOOTER)
INDEX = np.dtype([("doc_id", "<i8"), ("end", "<u8"), ("ids", "<u8")])
SAMPLE_DOCS, SAMPLE_BYTES, DICTIONARY_BYTES = 2000, 20_000, 65_536
LEVEL = 3
MOST_KNOWN = 1_200_000

# Cuts a text only where byte-level tokenizers of this family cut it too: contractions,
# runs of letters and digits, runs of other signs (both with one space before them),
# and white space.  The control characters 1C to 1F are white space to Python alone.
_CHUNK = re.compile(r"'(?:[sdmt]|re|ve|ll)| ?[^\W_]+| ?(?:[^\s\w]|[_\x1c-\x1f])+"
                    r"|[^\S\x1c-\x1f]+(?![\S\x1c-\x1f])|[^\S\x1c-\x1f]+")


class Encoder(dict):
    """Encodes texts with a byte-level tokenizer, remembering the ids of each chunk.

    The tokenizer's own special tokens count as such where a text holds them, or as
    plain text if ``plain``.
    """

    def __init__(self, path: str, plain: bool = False):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain
        self.special = [] if plain else [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.pack = struct.Struct("<H" if self.kind.itemsize == 2 else "<I").pack

    def __missing__(self, chunk: str) -> bytes:
        ids = self.tokenizer.encode(chunk, add_special_tokens=False).ids
        found = self[chunk] = b"".join(map(self.pack, ids))
        return found

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, without special tokens around it, as bytes of type ``kind``."""
        if any(mark in text for mark in self.special):
            return b"".join(map(self.pack, self.tokenizer.encode(text, add_special_tokens=False).ids))
        if len(self) > MOST_KNOWN:
            # What came first is what is common.
            for chunk in list(islice(self, MOST_KNOWN // 2, None)):
                del self[chunk]
        return b"".join(map(self.__getitem__, _CHUNK.findall(text)))


_encoders: dict[tuple[str, bool], Encoder] = {}


def encoder(path: str, plain: bool = False) -> Encoder:
    """One encoder per Python process, so that tasks share what it remembers."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    if (path, plain) not in _encoders:
        _encoders[path, plain] = Encoder(path, plain)
    return _encoders[path, plain]


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if data else None


def train_dictionary(docs: DataFrame, tokenizer_path: str, end_id: int) -> bytes:
    """A dictionary for id arrays, trained on about 2,000 documents of up to 20 kB.

    With too few of them to train on, the dictionary is simply their ids.
    """
    sample = hash_sample(docs.select("doc_id", "text"), "doc_id", SAMPLE_DOCS)
    rows = sample.filter(F.octet_length("text").between(1, SAMPLE_BYTES)).collect()
    rows.sort(key=lambda r: (str(r.doc_id), r.text))
    own = encoder(tokenizer_path)
    end = np.array([end_id], own.kind).tobytes()
    samples = [own.encode(r.text) + end for r in rows]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES] if len(samples) > 1 else b""


def write_tokens(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int) -> DataFrame:
    """Encode ``text`` of every document and write token shards below ``folder``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Null counts
    as empty; every document ends with ``end_id``.  Shards hold ascending ranges of
    ``doc_id``; rows that repeat an id follow each other, a null id is written as
    the smallest number.  ``folder`` must be a path that all executors share.
    Returns one row per shard: ``path``, ``first_id``, ``documents``, ``ids``.  A task
    that runs again writes a shard of a new name, and only the finished one is listed.
    """
    trained = train_dictionary(docs, tokenizer_path, end_id)
    key = hashlib.sha256(trained).digest()[:16]
    files, root = FileSystem.from_uri(folder)
    files.create_dir(root, recursive=True)
    with files.open_output_stream(f"{root}/{key.hex()}.dictionary") as out:
        out.write(trained)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, index, end = encoder(tokenizer_path), [], 0
        last = np.array([end_id], own.kind).tobytes()
        press = zstandard.ZstdCompressor(LEVEL, dict_data=_dictionary(trained))
        name = f"shard-{uuid.uuid4().hex}.tokens"
        files, root = FileSystem.from_uri(folder)
        out = None
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = own.encode(text.as_py() or "") + last
                frame = press.compress(ids)
                out = out or files.open_output_stream(f"{root}/{name}")
                out.write(frame)
                end += len(frame)
                number = doc_id.as_py()
                index.append((-(1 << 63) if number is None else number, end, len(ids) // own.kind.itemsize))
        if out:
            index = np.array(index, INDEX)
            out.write(index.tobytes())
            out.write(struct.pack(FOOTER, len(index), own.kind.itemsize, key, MARK))
            out.close()
            yield pa.RecordBatch.from_pydict({
                "path": [f"{folder}/{name}"], "first_id": [int(index["doc_id"][0])],
                "documents": [len(index)], "ids": [int(index["ids"].sum())]})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(write, "path string, first_id long, documents long, ids long").checkpoint()


def read_shard(path: str) -> Iterator[tuple[int, bytes]]:
    """``doc_id`` and ids (unsigned, 32 bits each, little-endian) of each document of a shard."""
    files, name = FileSystem.from_uri(path)
    with files.open_input_file(name) as source:
        size = source.size()
        count, width, key, mark = struct.unpack(FOOTER, source.read_at(FOOTER_BYTES, size - FOOTER_BYTES))
        if mark != MARK:
            raise ValueError(f"not a token shard: {path}")
        begin = size - FOOTER_BYTES - count * INDEX.itemsize
        index = np.frombuffer(source.read_at(count * INDEX.itemsize, begin), INDEX)
        with files.open_input_stream(f"{os.path.dirname(name)}/{key.hex()}.dictionary") as stored:
            shared = _dictionary(stored.read())
        unpack = zstandard.ZstdDecompressor(dict_data=shared)
        source.seek(0)
        at = 0
        for doc_id, end, ids in index.tolist():
            plain = unpack.decompress(source.read(end - at), max_output_size=ids * width)
            yield doc_id, np.frombuffer(plain, f"<u{width}").astype("<u4").tobytes()
            at = end


def read_documents(path: str, doc_ids: list[int]) -> Iterator[tuple[int, bytes]]:
    """Like ``read_shard``, but only the documents with the given ids, without reading the others' frames.

    Rows that repeat an id all come; ids that the shard does not hold give nothing.
    """
    files, name = FileSystem.from_uri(path)
    with files.open_input_file(name) as source:
        size = source.size()
        count, width, key, mark = struct.unpack(FOOTER, source.read_at(FOOTER_BYTES, size - FOOTER_BYTES))
        if mark != MARK:
            raise ValueError(f"not a token shard: {path}")
        index = np.frombuffer(source.read_at(count * INDEX.itemsize, size - FOOTER_BYTES - count * INDEX.itemsize), INDEX)
        wanted = np.unique(np.array(doc_ids, np.int64))
        firsts, lasts = (np.searchsorted(index["doc_id"], wanted, side) for side in ("left", "right"))
        places = [i for first, last in zip(firsts.tolist(), lasts.tolist()) for i in range(first, last)]
        if not places:
            return
        with files.open_input_stream(f"{os.path.dirname(name)}/{key.hex()}.dictionary") as stored:
            unpack = zstandard.ZstdDecompressor(dict_data=_dictionary(stored.read()))
        for i in places:
            doc_id, end, ids = index[i].tolist()
            begin = int(index["end"][i - 1]) if i else 0
            plain = unpack.decompress(source.read_at(end - begin, begin), max_output_size=ids * width)
            yield doc_id, np.frombuffer(plain, f"<u{width}").astype("<u4").tobytes()


def read_tokens(shards: DataFrame) -> DataFrame:
    """Every document of the listed shards: ``doc_id``, ``start``, ``n_tokens``, ``ids``.

    ``start`` counts the ids of all documents before it, ``ids`` are unsigned 32-bit
    little-endian numbers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                rows, held = [], 0
                for doc_id, ids in read_shard(path):
                    rows.append((doc_id, start, len(ids) // 4, ids))
                    start, held = start + len(ids) // 4, held + len(ids)
                    if held > 8 << 20:
                        yield _batch(rows)
                        rows, held = [], 0
                yield _batch(rows)

    # One row per shard, so the table is small enough for one ordered window.
    before = Window.orderBy("first_id", "path").rowsBetween(Window.unboundedPreceding, -1)
    placed = shards.select("path", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"))
    return placed.repartition(max(1, shards.count())).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def _batch(rows: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
    names = ["doc_id", "start", "n_tokens", "ids"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays(
        [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names)


def token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files and return what the files hold for each."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = work_path(spark, "tokens", uuid.uuid4().hex)
    shards = write_tokens(table(spark, data_dir, "documents"), folder, path, end_id=2)
    return read_tokens(shards).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
