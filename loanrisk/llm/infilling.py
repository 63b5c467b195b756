"""Documents turned into fill-in-the-middle examples.

A text's tokens are runs of ASCII letters and single other characters. The
places where tokens begin are kept as a set of byte offsets in containers of
65,536 places, as roaring bitmaps keep theirs: sorted offsets where few begin,
bits where many do, runs where they follow one another. Cumulative counts lead to
the container that holds the n-th place, and a local search finds it there. So two
lookups give both cuts of a text of any length.
"""

from __future__ import annotations

import hashlib
import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanrisk.llm.arrow_rows import with_columns_from

#: Places in a container.
SPAN = 1 << 16
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Percent of the documents that are rearranged, and of these the percent that begin with the suffix.
RATE, SUFFIX_FIRST = 90, 20

#: 1 for ASCII letters.
LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
#: The places of the 1 bits in a byte, lowest first.
BITS = [[i for i in range(8) if b >> i & 1] for b in range(256)]


class _Array:
    """Few places: their sorted offsets."""

    def __init__(self, places: np.ndarray):
        self.places = places.astype(np.uint16)

    def select(self, n: int) -> int:
        return int(self.places[n])


class _Bitmap:
    """Many places: a bit for each offset, and how many are set before each byte."""

    def __init__(self, places: np.ndarray):
        marks = np.zeros(SPAN, bool)
        marks[places] = True
        self.bits = np.packbits(marks, bitorder="little")
        self.before = np.cumsum(marks.reshape(-1, 8).sum(1)) - marks.reshape(-1, 8).sum(1)

    def select(self, n: int) -> int:
        byte = int(np.searchsorted(self.before, n, "right")) - 1
        return 8 * byte + BITS[self.bits[byte]][n - int(self.before[byte])]


class _Runs:
    """Places in a row: the first of each run, and how many places come before it."""

    def __init__(self, places: np.ndarray):
        self.before = np.flatnonzero(np.diff(places, prepend=-2) != 1)
        self.firsts = places[self.before].astype(np.uint16)

    def select(self, n: int) -> int:
        run = int(np.searchsorted(self.before, n, "right")) - 1
        return int(self.firsts[run]) + n - int(self.before[run])


class BoundarySet:
    """An ordered set of offsets that finds its n-th member."""

    def __init__(self, places: np.ndarray):
        """``places`` are sorted, each once."""
        self.size = len(places)
        ends = np.searchsorted(places, np.arange(SPAN, (int(places[-1]) if self.size else 0) + SPAN + 1, SPAN))
        self.before = np.concatenate(([0], ends))
        self.containers = [self._container(places[first:last] - i * SPAN)
                           for i, (first, last) in enumerate(zip(self.before, ends))]

    @staticmethod
    def _container(places: np.ndarray) -> _Array | _Bitmap | _Runs:
        """The container that takes the least room: 2 bytes a place, 4 a run, or a bit for every offset."""
        runs = 1 + int((np.diff(places) != 1).sum())
        if 4 * runs < min(2 * len(places), SPAN // 8):
            return _Runs(places)
        return _Array(places) if 2 * len(places) <= SPAN // 8 else _Bitmap(places)

    def __len__(self) -> int:
        return self.size

    def select(self, n: int) -> int:
        """The member that ``n`` others come before."""
        if not 0 <= n < self.size:
            raise IndexError(n)
        container = int(np.searchsorted(self.before, n, "right")) - 1
        return container * SPAN + self.containers[container].select(n - int(self.before[container]))


def token_bounds(text: bytes) -> BoundarySet:
    """Where the tokens of a UTF-8 text begin, and its end."""
    b = np.frombuffer(text, np.uint8)
    letter = LETTER[b]
    begins = (b & 0xC0) != 0x80
    begins[1:] &= ~(letter[1:] & letter[:-1])
    return BoundarySet(np.append(np.flatnonzero(begins), len(text)))


def characters(text: bytes) -> int:
    """Code points of a UTF-8 text."""
    return int(np.count_nonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80))


FIELDS = [T.StructField("n", T.LongType()), T.StructField("form", T.StringType()),
          T.StructField("prefix_chars", T.LongType()), T.StructField("middle_chars", T.LongType()),
          T.StructField("output", T.StringType())]


def rearranged(doc_id: object, text: bytes, seed: int = 1, rate: int = RATE,
               suffix_first: int = SUFFIX_FIRST) -> tuple[int, str, int | None, int | None, bytes]:
    """Tokens, form, characters of prefix and middle, and output of one text; its id and the seed decide the cuts."""
    bounds = token_bounds(text)
    n = len(bounds) - 1
    first, second, chosen, order = struct.unpack(">4I", hashlib.sha256(f"{seed}:{doc_id}".encode()).digest()[:16])
    if not text or chosen % 100 >= rate or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    start, end = map(bounds.select, sorted((first % (n + 1), second % (n + 1))))
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if order % 100 < suffix_first:
        form, output = "spm", b"".join((SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle))
    else:
        form, output = "psm", b"".join((PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))
    return n, form, characters(prefix), characters(middle), output


def fill_in_middle(docs: DataFrame, seed: int = 1, rate: int = RATE, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """``docs`` with ``n`` (tokens), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or
    ``plain``: the text as it is, for those left out by ``rate``, for empty or null
    text, and for text that holds one of the markers. The cuts depend on
    ``doc_id`` and ``seed`` alone, so rows that repeat give equal results, and a null
    id counts as the id ``None``. Columns called like the new ones are replaced.
    """

    def run(part: pa.RecordBatch) -> list[pa.Array]:
        names = part.schema.names
        texts = part.column(names.index("text")).cast(pa.binary())
        rows = [rearranged(doc, text.as_py() or b"", seed, rate, suffix_first)
                for doc, text in zip(part.column(names.index("doc_id")).to_pylist(), texts)]
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
        made = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
        return [*made[:-1], made[-1].cast(pa.string())]

    return with_columns_from(docs.drop(*(f.name for f in FIELDS)), "text", FIELDS, run)


def restored(output: str = "output", form: str = "form") -> F.Column:
    """The text that a rearranged ``output`` was made from; the markers occur once each, so they tell its parts."""
    parts = F.split(output, "<[PSM]>")
    in_order = F.when(F.col(form) == "psm", F.concat(F.get(parts, 1), F.get(parts, 3), F.get(parts, 2)))
    return in_order.when(F.col(form) == "spm", F.concat(F.get(parts, 2), F.get(parts, 3), F.get(parts, 1))).otherwise(
        F.col(output))


def infilling_examples(spark: SparkSession, tables: str) -> DataFrame:
    """Cuts and checksums of the examples made from every text of ``documents``, and of the texts restored from them."""
    made = fill_in_middle(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(), 256).alias("restored_sha256"))
