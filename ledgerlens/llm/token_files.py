"""Token ids in Arrow files of equal-length sequences.

Documents are encoded in ascending order of their ids, each followed by an end id,
and the ids are cut into sequences of equal length. A file is an Arrow IPC file whose
batches hold fixed-size lists: ``ids``, and ``mask``, which is false for the padding
behind a file's last id. Any sequence can be read without touching the others, and
without a copy if the file is mapped into memory. Two more columns, ``doc_ids`` and
``doc_starts``, tell which documents start in a sequence and where, so that documents
can be read back as well. A document never spans two files.
"""

from __future__ import annotations

import json
import os
import string
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import file_system, fresh_folder, staged

SEQUENCE = 2048
BATCH_SEQUENCES = 256
FILE_IDS = 1 << 26
CHUNK_BYTES = 1 << 21
REMEMBERED_WORDS = 600_000
JOINED_WORDS = 200
# ASCII punctuation but the apostrophe, which may belong to the letters after it
MARKS = string.punctuation.replace("'", "").encode()


class WordEncoder:
    """Ids of texts for tokenizers that drop white space and split letters from ASCII punctuation.

    New words are encoded by the tokenizers library and then remembered.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.full = Tokenizer.from_str(tokenizer_json)
        spec = json.loads(tokenizer_json)
        self.special = [t["content"].encode() for t in spec["added_tokens"]]
        self.plain = Tokenizer.from_str(json.dumps(spec | {"normalizer": None}))
        for tokenizer in (self.full, self.plain):
            tokenizer.no_truncation()
            tokenizer.no_padding()
        self.dtype = np.dtype("<u2" if self.full.get_vocab_size() <= 1 << 16 else "<u4")
        suffix = spec["model"].get("end_of_word_suffix")
        self.closes = np.zeros(self.full.get_vocab_size(), bool)  # tokens that end a word
        if suffix:
            self.closes[[i for token, i in self.full.get_vocab(False).items() if token.endswith(suffix)]] = True
        # words seen lately and before; those not seen for long are given up
        self.known: dict[bytes, bytes] = {}
        self.earlier: dict[bytes, bytes] = {}

    def _new(self, words: set[bytes]) -> list[bytes]:
        """The words that have not been seen lately or before."""
        self.known.update((w, self.earlier[w]) for w in words & self.earlier.keys())
        return [w for w in words if w not in self.known]

    def _ask(self, words: list[bytes]) -> None:
        """Learn words of any kind, one by one."""
        for word, encoded in zip(words, self.full.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)):
            self.known[word] = np.array(encoded.ids, self.dtype).tobytes()

    def _letters(self, words: set[bytes]) -> dict[bytes, str]:
        """Those of ``words`` that are letters only, with their normal form, which is letters only, too."""
        words = [w for w in words if w.decode().isalpha()]
        texts = b" ".join(words).decode()
        normal = self.full.normalizer.normalize_str(texts) if self.full.normalizer else texts
        return {w: n for w, n in zip(words, normal.split(" ") if words else [], strict=True) if n.isalpha()}

    def _ask_letters(self, words: dict[bytes, str]) -> None:
        """Learn words of letters, many in one text: each ends with the first token that ends a word."""
        texts = list(words.values())
        parts = [" ".join(texts[i : i + JOINED_WORDS]) for i in range(0, len(texts), JOINED_WORDS)]
        ids = np.array([i for e in self.plain.encode_batch_fast(parts, add_special_tokens=False) for i in e.ids], self.dtype)
        ends = ((np.flatnonzero(self.closes[ids]) + 1) * self.dtype.itemsize).tolist()
        if len(ends) != len(words):
            return self._ask(list(words))
        raw = ids.tobytes()
        self.known.update(zip(words, [raw[a:b] for a, b in zip([0, *ends], ends)]))

    def _learn(self, words: set[bytes]) -> None:
        words = self._new(words)
        special = any(s in b" ".join(words) for s in self.special)
        letters, others, split = self._letters({w.rstrip(MARKS) for w in words}), set(), []
        for word in words:
            start = word.rstrip(MARKS)
            if start not in letters or special and any(s in word for s in self.special):
                others.add(word)
            elif len(start) < len(word):
                others.add(word[len(start) :])
                split.append((word, start, word[len(start) :]))
        if new := self._new(letters.keys()):
            self._ask_letters({w: letters[w] for w in new})
        if new := self._new(others):
            self._ask(new)
        for word, start, marks in split:
            self.known[word] = self.known[start] + self.known[marks]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.known) > REMEMBERED_WORDS:
            self.earlier, self.known = self.known, {}
        words = [t.encode().split() for t in texts]  # bytes split at ASCII white space only
        if new := set(chain.from_iterable(words)) - self.known.keys():
            self._learn(new)
        return [np.frombuffer(b"".join(map(self.known.__getitem__, w)), self.dtype) for w in words]


@lru_cache(2)
def encoder_of(tokenizer_json: str) -> WordEncoder:
    """The encoder of a tokenizer, shared by the tasks that run one after another in a process."""
    return WordEncoder(tokenizer_json)


class SequenceWriter:
    """Writes documents to one file."""

    def __init__(self, path: str, length: int, dtype: np.dtype):
        system, place = file_system(path)
        self.path, self.length, self.dtype = path, length, dtype
        self.schema = pa.schema({
            "ids": pa.list_(pa.from_numpy_dtype(dtype), length), "mask": pa.list_(pa.bool_(), length),
            "doc_ids": pa.list_(pa.int64()), "doc_starts": pa.list_(pa.int32())})
        self.sink = system.open_output_stream(place)
        self.file = pa.ipc.new_file(self.sink, self.schema)
        self.ids: list[np.ndarray] = []
        self.docs: list[tuple[int, int]] = []
        self.held = self.written = self.count = 0
        self.first: int | None = None

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self.first = doc_id if self.first is None else self.first
        self.docs.append((doc_id, self.held))
        self.ids.append(ids)
        self.held += len(ids)
        self.count += 1
        if self.held >= self.length * BATCH_SEQUENCES:
            self._flush(self.held // self.length * self.length)

    def _flush(self, size: int) -> None:
        every = np.concatenate(self.ids)
        rows = -(-size // self.length)
        ids = np.zeros(rows * self.length, self.dtype)
        ids[:size] = every[:size]
        doc_ids, starts = np.array(self.docs, np.int64).reshape(-1, 2).T
        n = np.searchsorted(starts, size)
        ends = np.searchsorted(starts[:n], np.arange(rows + 1) * self.length).astype(np.int32)
        self.file.write_batch(pa.record_batch([
            pa.FixedSizeListArray.from_arrays(pa.array(ids), self.length),
            pa.FixedSizeListArray.from_arrays(pa.array(np.arange(len(ids)) < size), self.length),
            pa.ListArray.from_arrays(ends, pa.array(doc_ids[:n])),
            pa.ListArray.from_arrays(ends, pa.array((starts[:n] % self.length).astype(np.int32))),
        ], schema=self.schema))
        self.ids, self.docs = [every[size:]], [(d, s - size) for d, s in self.docs[n:]]
        self.held -= size
        self.written += size

    def close(self) -> dict:
        if self.held:
            self._flush(self.held)
        self.file.close()
        self.sink.close()
        return {"path": self.path, "first_doc": self.first, "documents": self.count, "n_ids": self.written}


def write_token_files(
    docs: DataFrame, tokenizer_json: str, end_id: int, folder: str | None = None, sequence: int = SEQUENCE
) -> DataFrame:
    """Encode ``docs`` (doc_id, text) and write them to files in ``folder``, by default a fresh one.

    Returns one row per file: path, first_doc, documents, n_ids and start, the number of ids in all
    files before it. Null texts count as empty and hold only the end id. Only files in this table
    count: a task that runs again writes new files, and what it left before is not listed.
    """
    folder = folder or fresh_folder(docs.sparkSession, "token-files")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer = encoder_of(tokenizer_json), None
        end = np.array([end_id], encoder.dtype)
        for batch in batches:
            ids, texts, size, held = batch["doc_id"].to_pylist(), [], 0, 0
            for i in range(batch.num_rows):
                texts.append(batch["text"][i].as_py() or "")
                size += len(texts[-1])
                if size < CHUNK_BYTES and i + 1 < batch.num_rows:
                    continue
                for doc_id, tokens in zip(ids[held:], encoder.encode(texts)):
                    writer = writer or SequenceWriter(f"{folder}/{uuid.uuid4().hex}.arrow", sequence, encoder.dtype)
                    writer.add(doc_id, np.concatenate([tokens, end]))
                    if writer.written >= FILE_IDS:
                        yield pa.RecordBatch.from_pylist([writer.close()])
                        writer = None
                held, texts, size = i + 1, [], 0
        if writer:
            yield pa.RecordBatch.from_pylist([writer.close()])

    system, place = file_system(folder)
    system.create_dir(place)
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id")
    files = staged(ordered.sortWithinPartitions("doc_id", "text").mapInArrow(
        run, "path string, first_doc long, documents long, n_ids long"), "token-file-list")
    before = F.sum("n_ids").over(Window.orderBy("first_doc", "path")) - F.col("n_ids")
    return files.withColumn("start", before)


def read_documents(files: DataFrame) -> DataFrame:
    """The documents in ``files``, as :func:`write_token_files` lists them.

    Returns doc_id, start (ids of all documents before it), n_tokens and ids (binary, little-endian
    unsigned integers of 4 bytes), with the end id.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from documents_of(row["path"], row["start"])

    count = max(1, files.count())
    return files.select("path", "start").repartition(count, "path").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids binary")


def open_file(path: str) -> pa.ipc.RecordBatchFileReader:
    """A file for random access; local files are mapped into memory, so that reading copies nothing."""
    system, place = file_system(path)
    local = system.type_name == "local"
    return pa.ipc.open_file(pa.memory_map(place) if local else system.open_input_file(place))


def sequence_at(reader: pa.ipc.RecordBatchFileReader, index: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and mask of one sequence of a file."""
    at = 0
    for i in range(reader.num_record_batches):
        batch = reader.get_batch(i)
        if index < at + batch.num_rows:
            return (batch["ids"][index - at].values.to_numpy(),
                    batch["mask"][index - at].values.to_numpy(zero_copy_only=False))
        at += batch.num_rows
    raise IndexError(index)


def documents_of(path: str, start: int) -> Iterator[pa.RecordBatch]:
    """The documents of a file, whose first id has the place ``start`` among all ids."""
    reader = open_file(path)
    open_doc, parts = None, []

    def rows(docs: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
        nonlocal start
        sizes = np.array([len(ids) for _, ids in docs], np.int64)
        starts = start + np.cumsum(sizes) - sizes
        start += int(sizes.sum())
        return pa.record_batch({
            "doc_id": np.array([d for d, _ in docs], np.int64), "start": starts, "n_tokens": sizes,
            "ids": pa.array([ids.astype("<u4").tobytes() for _, ids in docs], pa.binary())})

    for i in range(reader.num_record_batches):
        batch = reader.get_batch(i)
        length = batch.schema.field("ids").type.list_size
        size = int(batch["mask"].flatten().true_count)
        ids = batch["ids"].flatten().to_numpy()[:size]
        offset = np.repeat(np.arange(batch.num_rows), batch["doc_starts"].value_lengths().to_numpy()) * length
        firsts = batch["doc_starts"].flatten().to_numpy() + offset
        bounds = [*firsts.tolist(), size]
        parts.append(ids[: bounds[0]])
        done = []
        for doc_id, a, b in zip(batch["doc_ids"].flatten().to_pylist(), bounds, bounds[1:]):
            if open_doc is not None:
                done.append((open_doc, np.concatenate(parts)))
            open_doc, parts = doc_id, [ids[a:b]]
        if done:
            yield rows(done)
    if open_doc is not None:
        yield rows([(open_doc, np.concatenate(parts))])
