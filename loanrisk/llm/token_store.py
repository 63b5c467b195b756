"""Token ids of a corpus, written in document order as compressed segments and read back.

The store is a folder of Parquet files. Each row is one segment of whole
documents in the format of ``token_coder``, with the ids and lengths of its
documents beside it. Spark's commit makes the files appear at once or not at
all, and a task that is lost is run again.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanrisk.llm.arrow_rows import parts_of
from loanrisk.llm.scratch import Scratch
from loanrisk.llm.token_coder import decode, encode

END_ID = 2
#: Ids after which a segment is closed; a document is never split.
SEGMENT_IDS = 1 << 21
#: Pieces of words whose ids a Python worker remembers.
WORDS_KEPT = 1 << 20
SEGMENT = "first_doc long, n_ids long, doc_ids array<long>, lengths array<long>, data binary"


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


#: Text of printable Latin-1 characters and white space, which Unicode normalisation leaves alone.
LATIN = re.compile("[\t-\r !-~\u00a1-\u00ff]*")
#: The pieces that the tokenizer cuts lower-cased Latin-1 text into: word endings after an apostrophe,
#: letters, single digits, other characters.
LATIN_PIECES = re.compile("'(?:[stmd]|re|ve|ll)|[a-z\u00aa\u00b5\u00ba\u00df-\u00f6\u00f8-\u00ff]+"
                          "|[0-9\u00b2\u00b3\u00b9\u00bc-\u00be]"
                          "|[^\t-\r a-z\u00aa\u00b5\u00ba\u00df-\u00f6\u00f8-\u00ff0-9\u00b2\u00b3\u00b9\u00bc-\u00be]+")


def pieces_of(text: str) -> list[str]:
    """Parts of a text that no token reaches out of; words with other than Latin-1 characters are left whole."""
    if LATIN.fullmatch(text) and "<|" not in text:
        return LATIN_PIECES.findall(text.lower())
    words = re.findall("[^\t-\r ]+", text)
    return list(chain.from_iterable(
        LATIN_PIECES.findall(w.lower()) if LATIN.fullmatch(w) and "<|" not in w else [w] for w in words))


class WordEncoder:
    """Encodes texts with a tokenizer that drops case and white space, each different piece of a text once.

    White space always ends a token, and no token crosses from letters to digits or
    signs, so the ids of a text are those of its pieces in a row. Printable ASCII goes
    straight to the merges, as nothing before them would change or cut it.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}

    def _learn(self, pieces: list[str]) -> None:
        """Note the ids of new pieces, 4 bytes an id."""
        merge, others = self.tokenizer.model.tokenize, []
        for piece in pieces:
            if piece.isascii() and piece.isprintable() and "<|" not in piece:
                self.known[piece] = array("I", [token.id for token in merge(piece)]).tobytes()
            else:
                others.append(piece)
        encoded = self.tokenizer.encode_batch_fast(others, add_special_tokens=False)
        self.known.update(zip(others, [array("I", e.ids).tobytes() for e in encoded]))

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        if len(self.known) > WORDS_KEPT:
            self.known.clear()
        cut = list(map(pieces_of, texts))
        self._learn(list(set(chain.from_iterable(cut)).difference(self.known)))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), "<u4") for pieces in cut]


@lru_cache(maxsize=1)
def worker_encoder(path: str) -> WordEncoder:
    """The encoder of this Python worker; later tasks find the words it knows."""
    return WordEncoder(path)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Write the ids of every text, each followed by ``end_id``, in ascending ``doc_id`` order.

    ``docs`` needs ``doc_id`` (unique, not null) and ``text``; null text counts
    as empty. ``tokenizer`` is a file for the ``tokenizers`` library whose
    tokenizer drops white space; every node must have it at this path.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, held, docs_held, n = worker_encoder(tokenizer), [], [], 0

        def segment() -> pa.RecordBatch:
            lengths = np.array([len(x) for x in held], np.int64)
            columns = [pa.array([docs_held[0]]), pa.array([int(lengths.sum())]), pa.array([docs_held], pa.list_(pa.int64())),
                       pa.array([lengths], pa.list_(pa.int64())), pa.array([encode(np.concatenate(held))], pa.binary())]
            return pa.RecordBatch.from_arrays(columns, ["first_doc", "n_ids", "doc_ids", "lengths", "data"])

        for batch in batches:
            for part in parts_of(batch, "text"):
                docs_in, texts = (c.to_pylist() for c in part.columns)
                for doc, ids in zip(docs_in, encoder([t or "" for t in texts])):
                    held.append(np.append(ids, np.uint32(end_id)))
                    docs_held.append(doc)
                    n += len(ids) + 1
                    if n >= SEGMENT_IDS:
                        yield segment()
                        held, docs_held, n = [], [], 0
        if held:
            yield segment()

    (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(run, SEGMENT).write.parquet(path))


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of each document of a store, and its ``ids`` if asked for.

    ``start`` counts the ids of all documents before it. A damaged block makes
    the read fail.
    """
    segments = spark.read.schema(SEGMENT).parquet(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, lengths = decode(row["data"]), np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                parts = [ids[e - n:e] for e, n in zip(ends, lengths)]
                columns = [pa.array(np.full(len(parts), row["first_doc"])), pa.array(row["doc_ids"], pa.int64()),
                           pa.array(ends - lengths), pa.array(lengths),
                           pa.array([zlib.crc32(p.tobytes()) for p in parts], pa.int64())]
                if with_ids:
                    columns.append(pa.array([p.astype(np.int64) for p in parts], pa.list_(pa.int64())))
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["first_doc", "doc_id", "start", "n_tokens", "ids_crc32"] + ["ids"] * with_ids
    kinds = "first_doc long, doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids
    before = Window.orderBy("first_doc").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each segment of two million ids.
    offsets = segments.select("first_doc", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("offset"))
    return (segments.select("first_doc", "doc_ids", "lengths", "data").mapInArrow(run, kinds).join(offsets, "first_doc")
            .withColumn("start", F.col("start") + F.col("offset")).select(*names[1:]))


def token_index(spark: SparkSession, tables: str) -> DataFrame:
    """Write the ids of every text of ``documents`` and return what the written store says of each."""
    path = Scratch(spark, "tokens").path("segments")
    write_tokens(spark.read.parquet(f"{tables}/documents.parquet"), path, tokenizer_file("word_bpe_49k.json"))
    return read_tokens(spark, path, with_ids=False)
