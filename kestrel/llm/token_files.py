"""Token ids of a corpus in Arrow stream files made for training loops.

Every file holds record batches of equal-length sequences: ``ids`` and ``mask``
are fixed-size lists, so sequence i of a memory-mapped file is a slice of its
buffer and nothing is copied. ``ends`` lists the documents that end in a
sequence, with the place after their last token. Documents follow each other
without a gap and may span sequences; only the last sequence of a file is padded
(mask false).
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.pieces import distinct_pieces, gather_tokens
from kestrel.llm.shared import make_folder, new_folder, output_file, stored
from kestrel.llm.text_arrays import text_blocks
from kestrel.session import ship_package

SEQUENCE_LENGTH = 2048
#: Sequences in a record batch; with the sequence length it fixes where a sequence lies in a file.
BATCH_SEQUENCES = 128
FILE_TOKENS = 64_000_000
TEXT_BLOCK = 32_000_000


class PieceEncoder:
    """Encode many texts with a tokenizer file, each distinct piece once.

    Pieces stay known from batch to batch, up to ``known_pieces`` of them.
    """

    def __init__(self, tokenizer_file: str, known_pieces: int = 2_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.id_type = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self.limit = known_pieces
        self._forget()

    def _forget(self) -> None:
        self.pieces, self.ids, self.bounds = pa.array([], pa.string()), np.zeros(0, self.id_type), np.zeros(1, np.int64)

    def _learn(self, pieces: pa.Array) -> None:
        """Encode new pieces and add them to the known ones."""
        ids, counts = [self.ids], []
        for start in range(0, len(pieces), 4096):
            part = pieces.slice(start, 4096).to_pylist()
            found = self.tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False)
            ids.append(np.array(found.ids, dtype=self.id_type))
            counts.append(np.bincount(np.array(found.word_ids, dtype=np.int64), minlength=len(part)))
        self.pieces = pa.concat_arrays([self.pieces, pieces])
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(np.concatenate(counts))])
        self.ids = np.concatenate(ids)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return all texts' ids and the n + 1 offsets between the texts; null is an empty text."""
        pieces, numbers, firsts = distinct_pieces(column)
        if len(self.pieces) + len(pieces) > self.limit:
            self._forget()
        places = pc.index_in(pieces, value_set=self.pieces)
        unknown = places.is_null()
        if places.null_count:
            known = len(self.pieces)
            self._learn(pieces.filter(unknown))
            fresh = unknown.to_numpy(zero_copy_only=False)
            places = places.fill_null(0).to_numpy(zero_copy_only=False).copy()
            places[fresh] = known + np.arange(int(fresh.sum()))
        return gather_tokens(self.ids, self.bounds, np.asarray(places)[numbers], firsts)


@functools.cache
def piece_encoder(tokenizer_file: str) -> PieceEncoder:
    """The encoder of this Python worker, which keeps its known pieces from task to task."""
    return PieceEncoder(tokenizer_file)


def file_schema(id_type, length: int) -> pa.Schema:
    return pa.schema([
        ("ids", pa.list_(pa.field("item", pa.from_numpy_dtype(id_type), nullable=False), length)),
        ("mask", pa.list_(pa.field("item", pa.bool_(), nullable=False), length)),
        ("ends", pa.list_(pa.struct([("doc_id", pa.int64()), ("end", pa.int32())]))),
    ], metadata={"sequence_length": str(length)})


class SequenceWriter:
    """Append documents to one stream file, batch by batch."""

    def __init__(self, sink, id_type, length: int = SEQUENCE_LENGTH, batch_sequences: int = BATCH_SEQUENCES):
        self.schema, self.length, self.room = file_schema(id_type, length), length, length * batch_sequences
        self.stream = pa.ipc.new_stream(sink, self.schema)
        self.ids, self.held, self.ends, self.total = [np.zeros(0, id_type)], 0, [], 0

    def append(self, doc_ids: list[int | None], ids: np.ndarray, offsets: np.ndarray) -> None:
        """Add documents whose ids are ``ids`` cut at ``offsets``; each has one token at least."""
        self.ends += zip(doc_ids, (offsets[1:] + self.held).tolist())
        self.ids.append(ids)
        self.held += len(ids)
        self.total += len(ids)
        if self.held >= self.room:
            self._write(self.held // self.room * self.room)

    def _write(self, n: int) -> None:
        flat = np.concatenate(self.ids)
        done = [x for x in self.ends if x[1] <= n]
        self.ends = [(k, end - n) for k, end in self.ends[len(done):]]
        self.ids, self.held = [flat[n:]], max(0, self.held - n)
        for start in range(0, n, self.room):
            stop = min(n, start + self.room)
            self._write_batch(flat[start:stop], [(k, end - start) for k, end in done if start < end <= stop])

    def _write_batch(self, flat: np.ndarray, ends: list[tuple]) -> None:
        rows = -(-len(flat) // self.length)
        mask = np.zeros(rows * self.length, dtype=bool)
        mask[:len(flat)] = True
        padded = np.zeros(rows * self.length, dtype=flat.dtype)
        padded[:len(flat)] = flat
        places = np.array([end for _, end in ends], dtype=np.int64)
        row = (places - 1) // self.length
        listed = pa.ListArray.from_arrays(
            pa.array(np.searchsorted(row, np.arange(rows + 1)), pa.int32()),
            pa.StructArray.from_arrays([pa.array([k for k, _ in ends], pa.int64()), pa.array(places - row * self.length, pa.int32())],
                                       fields=list(self.schema.field("ends").type.value_type)))
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), type=self.schema.field(i).type) for i, x in enumerate((padded, mask))]
        self.stream.write_batch(pa.RecordBatch.from_arrays([*columns, listed], schema=self.schema))

    def close(self) -> None:
        if self.held:
            self._write(self.held)
        self.stream.close()


class SequenceFile:
    """Random access to the sequences of one stream file; ids are views of its buffer."""

    def __init__(self, source):
        stream = pa.ipc.open_stream(pa.memory_map(source) if isinstance(source, str) else source)
        self.length = int(stream.schema.metadata[b"sequence_length"])
        self.batches = [b for b in stream]
        self.step = self.batches[0].num_rows if self.batches else 1

    def __len__(self) -> int:
        return sum(b.num_rows for b in self.batches)

    def sequence(self, i: int) -> np.ndarray:
        """The ids of sequence ``i``, without a copy."""
        at = i % self.step * self.length
        return self.batches[i // self.step].column(0).values.to_numpy()[at:at + self.length]

    def mask(self, i: int) -> np.ndarray:
        """True where sequence ``i`` holds tokens, false on padding (unpacked from its bits)."""
        at = i % self.step * self.length
        return self.batches[i // self.step].column(1).values.slice(at, self.length).to_numpy(zero_copy_only=False)

    def documents(self) -> Iterator[tuple[int | None, np.ndarray]]:
        """Yield every document's id and token ids, in the order they were written."""
        open_parts: list[np.ndarray] = []
        for batch in self.batches:
            flat, at = batch.column(0).values.to_numpy(), 0
            ends = batch.column(2)
            rows = np.repeat(np.arange(batch.num_rows), np.diff(ends.offsets.to_numpy()))
            entries = ends.flatten()
            for row, key, end in zip(rows.tolist(), entries.field(0).to_pylist(), entries.field(1).to_pylist()):
                stop = row * self.length + end
                parts, open_parts, at = [*open_parts, flat[at:stop]], [], stop
                yield key, parts[0] if len(parts) == 1 else np.concatenate(parts)
            open_parts.append(flat[at:])


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, key: str = "doc_id", text: str = "text",
                      length: int = SEQUENCE_LENGTH, folder: str | None = None) -> str:
    """Encode every whole text, end it with ``end_id`` and write the ids in ascending order of ``key``; return the folder.

    File names sort in the order of the corpus. A null or empty text has the end
    id alone; a null key comes first; rows with equal keys are ordered by text.
    An empty table gives files without sequences. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = folder or new_folder(spark, "token-files")
    make_folder(folder)

    def write(batches):
        encoder, part = piece_encoder(tokenizer_file), TaskContext.get().partitionId()
        blocks, more, files = text_blocks(batches, "text", TEXT_BLOCK), True, 0
        while more:
            more = False
            with output_file(folder, f"part-{part:06d}-{files:04d}.arrows") as sink:
                writer = SequenceWriter(sink, encoder.id_type, length)
                for block in blocks:
                    ids, offsets = encoder.encode(block.column("text"))
                    writer.append(block.column("key").to_pylist(), np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets)))
                    if writer.total >= FILE_TOKENS:
                        more = True
                        break
                writer.close()
            yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([files]), pa.array([writer.total])], names=["part", "file", "tokens"])
            files += 1

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    dealt = rows.repartitionByRange("key").sortWithinPartitions("key", "text")
    stored(dealt.mapInArrow(write, "part long, file long, tokens long"), "token-manifest")
    return folder


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read every document back from the files: doc_id, start (tokens before it in the corpus), n_tokens, ids_crc32."""
    ship_package(spark)
    schema = "path string, doc_id long, place long, n_tokens long, ids_crc32 long"

    def read(batches):
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                keys, sizes, sums = [], [], []
                for key, ids in SequenceFile(content.as_buffer()).documents():
                    keys.append(key)
                    sizes.append(len(ids))
                    sums.append(zlib.crc32(ids.astype("<u4").tobytes()))
                places = np.cumsum([0, *sizes])[:-1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path] * len(keys), pa.string()), pa.array(keys, pa.int64()), pa.array(places, pa.int64()),
                     pa.array(sizes, pa.int64()), pa.array(sums, pa.int64())], names=["path", "doc_id", "place", "n_tokens", "ids_crc32"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.arrows").load(folder).select("path", "content")
    docs = stored(files.mapInArrow(read, schema), "token-documents")
    # One row per file: the tokens in all files before it.
    from pyspark.sql import Window

    before = Window.orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    bases = docs.groupBy("path").agg(F.sum("n_tokens").alias("tokens")).select(
        "path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("base"))
    return docs.join(bases, "path").select("doc_id", (F.col("base") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")


def token_files(spark: SparkSession, sf_dir: str, tokenizer_file: str | None = None, end_id: int = 0) -> DataFrame:
    """Write all documents to token files and return each document's place, length and checksum as read from them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_token_files(spark, write_token_files(docs, tokenizer_file, end_id))
