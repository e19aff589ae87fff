"""Token-id files: documents encoded by a tokenizer and stored as Huffman-coded blocks in document order.

A file set is a folder with two Parquet tables. ``codebook`` has the code length of every id used. ``blocks`` has, for
each run of whole documents, their ids and lengths, the packed codes and the bits taken by every 64 ids, so that any
block can be decoded without the others and from many points at once. Spark commits both tables as a whole, on any
store.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailhead.llm.huffman import Codebook
from trailhead.llm.tables import stored, texts_of
from trailhead.session import new_run_dir

BLOCK_IDS = 1 << 17
KNOWN_WORDS = 5 << 18
# Marks that form a run of their own after letters.
MARKS = b".,;:!?$%&*#)|"
RAW = "part int, block int, first long, doc_ids array<long>, lengths array<int>, ids binary"
PACKED = "part int, block int, first long, doc_ids array<long>, lengths array<int>, checkpoints binary, payload binary"


class WordEncoder:
    """Encodes texts through a dictionary of words, for tokenizers that first split texts at white space and split
    runs of letters from punctuation, and that mark the last token of each such run with a suffix.

    The ids of a run do not depend on its neighbours then, so each word is given to the tokenizer once. The dictionary
    starts anew when it holds ``most`` words, which bounds its memory. Long words count as several.
    """

    def __init__(self, tokenizer_json: str, most: int = KNOWN_WORDS):
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        # Runs of letters need no splitting but at the spaces between them, which saves most of the time. Both
        # tokenizers use one model in memory.
        self.letters = Tokenizer(self.tokenizer.model)
        self.letters.normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        self.letters.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), self.tokenizer.pre_tokenizer[1]]
        )
        self.normalized = self.tokenizer.normalizer.normalize_str
        suffix = self.tokenizer.model.end_of_word_suffix
        vocabulary = self.tokenizer.get_vocab()
        self.ends_run = np.zeros(max(vocabulary.values()) + 1, bool)
        self.kind = "H" if len(self.ends_run) <= 1 << 16 else "I"
        self.ends_run[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.most, self.held, self.known = most, 0, {}
        self.marks: dict[bytes, bytes] = {b"": b""}

    def _ids(self, text: str) -> bytes:
        return array(self.kind, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _letters(self, runs: list[str]) -> list[bool]:
        """Which runs of letters are still all letters once normalized: one letter can become a letter and a mark, where
        the tokenizer splits. They are normalized together, as one text."""
        normal = self.normalized(" ".join(runs)).split(" ")
        return [run.isalpha() for run in (normal if len(normal) == len(runs) else map(self.normalized, runs))]

    def _learn(self, words: set[bytes]) -> None:
        """Add words to the dictionary. A run of letters, with or without marks after it, is encoded once in lower
        case, and all new runs are encoded together, as one text."""
        letters, others, marked = [], [], []
        for word in words:
            run = word.lower()
            if not run.isalpha():
                run = run.rstrip(MARKS)
                if not run.isalpha():
                    others.append((word, run))
                    continue
            letters.append(run)
            if run != word:
                marked.append((word, run))
        foreign = [(word, run) for word, run in others if run.decode().isalpha()]
        if foreign:
            checked = self._letters([run.decode() for _, run in foreign])
            foreign = [pair for pair, right in zip(foreign, checked) if right]
            letters += [run for _, run in foreign]
            marked += [(word, run) for word, run in foreign if run != word]
        for word in {word for word, _ in others}.difference(word for word, _ in foreign):
            self.known[word] = self._ids(word.decode())
        runs = set(letters).difference(self.known)
        if runs:
            found = self.letters.encode_batch_fast([b" ".join(runs).decode()], add_special_tokens=False)[0].ids
            ends = (np.flatnonzero(self.ends_run[found]) + 1).tolist()
            if len(ends) == len(runs):
                packed = array(self.kind, found)
                size, packed = packed.itemsize, packed.tobytes()
                self.known.update((r, packed[size * a : size * b]) for r, a, b in zip(runs, [0, *ends], ends))
            else:
                self.known.update((r, self._ids(r.decode())) for r in runs)
        for word, run in marked:
            marks = word[len(run) :]
            if marks not in self.marks:
                self.marks[marks] = self._ids(marks.decode())
            self.known[word] = self.known[run] + self.marks[marks]

    def encode(self, text: bytes) -> bytes:
        """Ids of a UTF-8 text, without special tokens, as an array of type ``kind``."""
        words = text.split()
        new = set(words).difference(self.known)
        if new:
            if self.held > self.most:
                self.held, self.known, new = 0, {}, set(words)
            self.held += len(new) + sum(map(len, new)) // 64
            self._learn(new)
        return b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str, most: int) -> WordEncoder:
    """One encoder for all tasks that a Python worker runs, so that words stay known from task to task."""
    return WordEncoder(tokenizer_json, most)


def encode_blocks(
    batches: Iterator[pa.RecordBatch], tokenizer_json: str, end_id: int, known_words: int
) -> Iterator[pa.RecordBatch]:
    """Encode one ordered range of documents into blocks of whole documents, with ``end_id`` after each."""
    encoder, part = _encoder(tokenizer_json, known_words), TaskContext.get().partitionId()
    squeeze = zstandard.ZstdCompressor(level=1)
    block, first = 0, 0
    doc_ids, ids, held = [], [], 0
    end = array(encoder.kind, [end_id]).tobytes()

    def flush():
        nonlocal block, first, doc_ids, ids, held
        packed, lengths = squeeze.compress(b"".join(ids)), [len(x) // len(end) for x in ids]
        row = pa.RecordBatch.from_arrays(
            [
                pa.array([part], pa.int32()), pa.array([block], pa.int32()), pa.array([first], pa.int64()),
                pa.array([doc_ids], pa.list_(pa.int64())), pa.array([lengths], pa.list_(pa.int32())),
                pa.array([packed], pa.binary()),
            ],
            ["part", "block", "first", "doc_ids", "lengths", "ids"],
        )
        block, first, doc_ids, ids, held = block + 1, first + held, [], [], 0
        return row

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            doc_ids.append(doc_id)
            ids.append(encoder.encode(text.as_py() or b"") + end)
            held += len(ids[-1]) // len(end)
            if held >= BLOCK_IDS:
                yield flush()
    if doc_ids:
        yield flush()


def _raw_ids(squeezed: bytes, lengths: list[int]) -> np.ndarray:
    raw = zstandard.decompress(squeezed)
    return np.frombuffer(raw, "<u2" if len(raw) == 2 * sum(lengths) else "<u4")


def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often one task's blocks hold each id."""
    counts = np.zeros(0, np.int64)
    for batch in batches:
        for ids, lengths in zip(batch.column("ids"), batch.column("lengths")):
            found = np.bincount(_raw_ids(ids.as_py(), lengths.as_py()), minlength=len(counts))
            found[: len(counts)] += counts
            counts = found
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(counts[used], pa.int64())], ["id", "n"])


def pack_blocks(batches: Iterator[pa.RecordBatch], codes: Codebook) -> Iterator[pa.RecordBatch]:
    """Blocks with their ids as Huffman codes, one block at a time."""
    for batch in batches:
        for k in range(batch.num_rows):
            row = batch.slice(k, 1)
            payload, checkpoints = codes.pack(_raw_ids(row.column("ids")[0].as_py(), row.column("lengths")[0].as_py()))
            kept = [row.column(n) for n in ("part", "block", "first", "doc_ids", "lengths")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array([checkpoints], pa.binary()), pa.array([payload], pa.binary())],
                ["part", "block", "first", "doc_ids", "lengths", "checkpoints", "payload"],
            )


def write_token_files(
    docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text",
    known_words: int = KNOWN_WORDS,
) -> None:
    """Encode every whole text, append ``end_id``, and write the ids to ``path`` in ascending id order.

    ``tokenizer_json`` is the tokenizer's definition itself, not a path, so executors need no file. A Python
    worker remembers up to ``known_words`` words with their ids, about 150 bytes each: fewer save memory, more save time.
    Null texts count
    as empty; null ids come first; repeated ids keep all their rows, ordered by text; without documents the tables are
    empty. Other columns are not read.
    """
    spark = docs.sparkSession
    ordered = texts_of(docs, id_col, text_col).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    raw = stored(ordered.mapInArrow(lambda b: encode_blocks(b, tokenizer_json, end_id, known_words), RAW), "ids")
    counts = raw.select("ids", "lengths").mapInArrow(count_ids, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    found = counts.toPandas()  # one row for each id of the vocabulary, at most
    codes = Codebook.of_counts(found["id"].to_numpy(np.int64), found["n"].to_numpy(np.int64))
    book = [(int(i), int(n)) for i, n in zip(codes.ids, codes.lengths)]
    spark.createDataFrame(book, "id long, bits int").coalesce(1).write.parquet(f"{path}/codebook")
    raw.mapInArrow(lambda b: pack_blocks(b, codes), PACKED).write.parquet(f"{path}/blocks")


def decode_blocks(batches: Iterator[pa.RecordBatch], codes: Codebook, digest: bool) -> Iterator[pa.RecordBatch]:
    """The documents of each block; with ``digest``, the CRC-32 of their ids in place of the ids."""
    for batch in batches:
        for row in (batch.slice(k, 1).to_pylist()[0] for k in range(batch.num_rows)):
            lengths = np.array(row["lengths"], np.int64)
            ids = codes.unpack(row["payload"], row["checkpoints"], int(lengths.sum())).astype("<u4")
            ends = np.cumsum(lengths)
            each = np.split(ids, ends[:-1])
            made = pa.array([zlib.crc32(x) for x in each], pa.int64()) if digest else pa.array(map(bytes, each), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - lengths, pa.int64()),
                    pa.array(lengths, pa.int64()), made,
                ],
                ["doc_id", "start", "n_tokens", "ids_crc32" if digest else "ids"],
            )


def read_token_files(spark: SparkSession, path: str, digest: bool = False) -> DataFrame:
    """The documents of a token-file folder: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before; ``ids`` are little-endian unsigned 32-bit integers. With
    ``digest``, their CRC-32 takes their place (``ids_crc32``), and the ids themselves stay in the Python workers.
    """
    book = np.array([tuple(r) for r in spark.read.parquet(f"{path}/codebook").collect()], np.int64).reshape(-1, 2)
    codes = Codebook(book[:, 0], book[:, 1])
    blocks = spark.read.schema(PACKED).parquet(f"{path}/blocks")
    held = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)
    parts = blocks.groupBy("part").agg(F.sum(held).alias("held"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = parts.select("part", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("begin"))
    placed = blocks.join(F.broadcast(begins), "part").select(
        (F.col("begin") + F.col("first")).alias("start"), "doc_ids", "lengths", "checkpoints", "payload"
    )
    return placed.mapInArrow(
        lambda b: decode_blocks(b, codes, digest),
        f"doc_id long, start long, n_tokens long, {'ids_crc32 long' if digest else 'ids binary'}",
    )


def token_file_digests(
    docs: DataFrame, tokenizer_json: str, end_id: int = 1, known_words: int = KNOWN_WORDS
) -> DataFrame:
    """Write ``docs`` to token files in the shared folder, read them back, and return each document's place and crc.

    Returns ``doc_id, start, n_tokens, ids_crc32``; see :func:`write_token_files` for odd rows.
    """
    path = f"{new_run_dir(docs.sparkSession, 'tokens')}/files"
    write_token_files(docs, path, tokenizer_json, end_id, known_words=known_words)
    return read_token_files(docs.sparkSession, path, digest=True)
