"""Removal of benchmark passages from training text.

A generalised suffix automaton holds every run of words in the test items.
Each document's words are streamed through it; the automaton's state and the
length of the longest match that ends at a word tell which windows of which
items end there. A window is ``WINDOW`` consecutive words of an item; an item
with fewer words is one window.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanrisk.llm.arrow_rows import with_columns_from

WINDOW = 10
#: Characters of item text in one automaton (about 300 MB in a task); more items get further automata.
AUTOMATON_CHARS = 2_000_000
#: A document that is covered by more than this share of its words is removed whole.
MAX_COVERAGE = 0.8

#: ASCII letters in lower case and digits stay, other ASCII is a blank; bytes of other characters stay.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(128)).lower() + bytes(range(128, 256))
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def words_of(text: bytes | None) -> list[bytes]:
    """The normalised words of a UTF-8 text."""
    return (text or b"").translate(WORD_BYTES).split()


@dataclass
class ItemAutomaton:
    """Suffix automaton of all items; state 0 is the empty run."""

    window: int = WINDOW
    step: list[dict[bytes, int]] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    size: list[int] = field(default_factory=lambda: [0])
    #: For each state, the windows that end where it is reached: their length and items.
    ends: list[tuple[tuple[int, frozenset[str]], ...]] = field(default_factory=list)

    def _state(self, size: int, step: dict[bytes, int], link: int) -> int:
        self.size.append(size)
        self.step.append(step)
        self.link.append(link)
        return len(self.size) - 1

    def _split(self, before: int, word: bytes) -> int:
        """The state of exactly the run that ``before`` stands for and ``word``."""
        at = self.step[before][word]
        if self.size[at] == self.size[before] + 1:
            return at
        copy = self._state(self.size[before] + 1, dict(self.step[at]), self.link[at])
        self.link[at] = copy
        while before >= 0 and self.step[before].get(word) == at:
            self.step[before][word] = copy
            before = self.link[before]
        return copy

    def add(self, words: list[bytes]) -> None:
        """Add all runs of an item's words."""
        last = 0
        for word in words:
            if word in self.step[last]:
                last = self._split(last, word)
                continue
            new, before = self._state(self.size[last] + 1, {}, 0), last
            while before >= 0 and word not in self.step[before]:
                self.step[before][word] = new
                before = self.link[before]
            if before >= 0:
                self.link[new] = self._split(before, word)
            last = new

    def mark(self, items: dict[str, list[list[bytes]]]) -> None:
        """Note at every state which windows end there."""
        own: list[dict[int, set[str]]] = [{} for _ in self.size]
        for item, texts in items.items():
            for words in texts:
                width, state = min(self.window, len(words)), 0
                for i, word in enumerate(words, 1):
                    state = self.step[state][word]
                    if i >= width > 0:
                        at = state
                        while self.size[self.link[at]] >= width:
                            at = self.link[at]
                        own[at].setdefault(width, set()).add(item)
        self.ends = [()] * len(self.size)
        for at in sorted(range(1, len(self.size)), key=self.size.__getitem__):
            self.ends[at] = self.ends[self.link[at]] + tuple((k, frozenset(v)) for k, v in own[at].items())

    def matches(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged spans of words (first, past the last) inside windows, and the items that have them."""
        step, link, size, ends = self.step, self.link, self.size, self.ends
        root, state, length, spans, found = step[0], 0, 0, [], set()
        for i, word in enumerate(words, 1):
            after = step[state].get(word)
            if after is None:
                if word not in root:
                    state = length = 0
                    continue
                while word not in step[state]:
                    state = link[state]
                length, after = size[state], step[state][word]
            state = after
            length += 1
            if ends[state]:
                widths = [k for k, items in ends[state] if k <= length and (found.update(items) or True)]
                if widths:
                    first = i - max(widths)
                    while spans and spans[-1][1] >= first:
                        first = min(first, spans.pop()[0])
                    spans.append((first, i))
        return spans, found


def item_automaton(items: dict[str, list[bytes | None]], window: int = WINDOW) -> ItemAutomaton:
    """The automaton of items given as texts by item id."""
    words = {item: [words_of(t) for t in texts] for item, texts in items.items()}
    made = ItemAutomaton(window)
    for texts in words.values():
        for text in texts:
            made.add(text)
    made.mark(words)
    return made


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def _automata(items: DataFrame, window: int) -> list:
    """Broadcast automata, each over a part of the items whose size is bounded."""
    rows = items.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).where("item_id is not null")
    chars = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts, made = 1 + chars // AUTOMATON_CHARS, []
    for part in range(parts):
        texts: dict[str, list[bytes | None]] = {}
        for row in rows.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).toLocalIterator():
            texts.setdefault(row.item_id, []).append(row.text)
        made.append(items.sparkSession.sparkContext.broadcast(item_automaton(texts, window)))
    return made


SPANS = T.ArrayType(T.ArrayType(T.LongType()))


def _matches(words: list[bytes], automata: list) -> tuple[list[tuple[int, int]], set[str]]:
    """Merged spans of words inside windows of any automaton, and the items that have them."""
    found = [a.value.matches(words) for a in automata]
    return _merged([s for spans, _ in found for s in spans]), set().union(*(ids for _, ids in found))


def find_items(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with ``n_words``, ``item_spans`` and ``item_ids``.

    ``item_spans`` lists the first word and the one past the last of each span
    inside windows, ``item_ids`` the items with such windows, sorted as
    strings. Null text has no words. Items with a null id are ignored, and rows
    that repeat an id add to the same item. All columns of ``docs`` stay, except
    that ones called like the new ones are replaced.
    """
    fields = [T.StructField("n_words", T.LongType()), T.StructField("item_spans", SPANS),
              T.StructField("item_ids", T.ArrayType(T.StringType()))]
    automata = _automata(items, window)

    def scan(part: pa.RecordBatch) -> list[pa.Array]:
        rows = []
        for text in part.column(part.schema.get_field_index("text")).cast(pa.binary()):
            words = words_of(text.as_py())
            spans, ids = _matches(words, automata)
            rows.append((len(words), spans, sorted(ids)))
        kinds = [pa.int64(), pa.list_(pa.list_(pa.int64())), pa.list_(pa.string())]
        return [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]

    return with_columns_from(docs.drop(*(f.name for f in fields)), "text", fields, scan)


def cut_words(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The text without the words in ``spans`` and what stands between them."""
    places, kept, at = [m.span() for m in WORD.finditer(text)], [], 0
    for first, last in spans:
        kept.append(text[at:places[first][0]])
        at = places[last - 1][1]
    return b"".join([*kept, text[at:]])


def remove_items(docs: DataFrame, items: DataFrame, window: int = WINDOW,
                 max_coverage: float = MAX_COVERAGE) -> DataFrame:
    """``docs`` without test items: same columns, spans inside windows cut out of ``text``.

    A document with more than ``max_coverage`` of its words in such spans goes.
    Where a cut brings words together that form a window again, they are cut
    too. Documents without a window are returned as they are.
    """
    automata, covered = _automata(items, window), "__covered"

    def clean(part: pa.RecordBatch) -> list[pa.Array]:
        texts, gone = [], []
        for value in part.column(part.schema.get_field_index("text")).cast(pa.binary()):
            text = value.as_py()
            words = words_of(text)
            spans, _ = _matches(words, automata)
            gone.append(sum(last - first for first, last in spans) > max_coverage * len(words))
            while spans and not gone[-1]:
                text = cut_words(text, spans)
                spans, _ = _matches(words_of(text), automata)
            texts.append(text)
        return [pa.array(texts, pa.binary()).cast(pa.string()), pa.array(gone, pa.bool_())]

    fields = [T.StructField("text", T.StringType()), T.StructField(covered, T.BooleanType())]
    return with_columns_from(docs, "text", fields, clean).where(~F.col(covered)).select(docs.columns)


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each text of ``documents`` lies inside passages of ``benchmark``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    found = find_items(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))
    hit = F.aggregate("item_spans", F.lit(0).cast("long"), lambda n, s: n + F.get(s, 1) - F.get(s, 0))
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
