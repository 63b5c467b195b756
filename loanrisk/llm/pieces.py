"""Encoding and decoding with a SentencePiece model whose pieces come from merges.

Merging pair by pair needs a queue for every text. Here a table holds, for each
prefix of a word, the one piece that the prefix's encoding ends with. An automaton
over all pieces names those that end at a place; the one that fits is found by
testing whether it can stand next to the last piece of the prefix before it. When
the table is full, the ids are read off it backwards. The work grows with the
length of the word, whatever it holds.
"""

from __future__ import annotations

import codecs
import re
from array import array
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanrisk.llm.arrow_rows import with_columns_from
from loanrisk.llm.token_store import tokenizer_file

#: What the model writes for a blank.
BLANK = "▁"
#: Blanks and then Latin letters, or blanks and then other characters. No piece reaches over the end of such a word.
WORD = re.compile(" *[A-Za-z\u00c0-\u024f]+| *[^ A-Za-z\u00c0-\u024f]+| +")
#: Words whose ids, and pairs of pieces whose fit, a Python worker remembers.
KEPT = 1 << 19
#: Longer words are encoded each time.
LONG_WORD = 64


def _each_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("each-byte", _each_byte)


class PieceCodec:
    """Ids of texts and texts of ids, for models with merges, byte fallback and no normalisation."""

    def __init__(self, path: str):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        if model.normalize(" ﬁ") != f"{BLANK}{BLANK}ﬁ":
            raise ValueError("the model changes texts before it cuts them")
        self.end_id = model.eos_id()
        hidden = {i for i in every if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
        self.text = {i: model.id_to_piece(i) for i in every if i not in hidden}
        if len(hidden) < 256 or any(len(WORD.findall(t.replace(BLANK, " "))) > 1 for t in self.text.values()):
            raise ValueError("the model has no bytes, or pieces that reach over the end of a word")
        self.bytes = [b"" if i in hidden else self.text[i].replace(BLANK, " ").encode() for i in every]
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        for b, i in enumerate(self.byte_ids):
            self.bytes[i] = bytes([b])

        # Pieces by the time of their merge: the highest score first. Single characters are there from the start.
        self.score = {t: model.get_score(i) for i, t in self.text.items()}
        order = sorted({s for t, s in self.score.items() if len(t) > 1}, reverse=True)
        time = {s: n for n, s in enumerate(order, 1)}
        self.time = {t: time[s] if len(t) > 1 else 0 for t, s in self.score.items()}
        self.halves = {t: self._merge(t)[1] for t in self.text.values()}
        # Where times repeat or a half comes later than the whole, only merging tells what happens first.
        count: dict[int, int] = {}
        for t in self.time.values():
            count[t] = count.get(t, 0) + 1
        self.irregular = {t for t, halves in self.halves.items()
                          if len(t) > 1 and (count[self.time[t]] > 1 or max(map(self.time.__getitem__, halves)) >= self.time[t])}

        self.automaton = ahocorasick.Automaton()
        self.id = {t: i for i, t in self.text.items()}
        for t in self.text.values():
            if len(t) == 1 or self.halves[t]:
                self.automaton.add_word(t, (len(t), t))
        self.automaton.make_automaton()
        self.fit: dict[tuple[str, str], bool] = {}
        self.words: dict[str, bytes] = {}

    def _merge(self, text: str) -> tuple[list[str], tuple[str, str] | tuple[()]]:
        """The pieces of a short text, merged pair by pair, and the last pair if one piece is left."""
        parts, pair = list(text), ()
        while len(parts) > 1:
            score, at = max((self.score.get(a + b, float("-inf")), -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if score == float("-inf"):
                return parts, ()
            pair = parts[-at], parts[1 - at]
            parts[-at:2 - at] = ["".join(pair)]
        return parts, pair

    def fits(self, left: str, right: str) -> bool:
        """Whether both pieces stay as they are when they stand side by side.

        Their merges are undone from the last to the first. They fit if at no time
        the parts that touch would have merged with each other instead.
        """
        known = self.fit.get((left, right))
        if known is None:
            if len(self.fit) > KEPT:
                self.fit.clear()
            if left in self.irregular or right in self.irregular:
                known = self._merge(left + right)[0] == [left, right]
            else:
                known = self._stay_apart(left, right)
            self.fit[left, right] = known
        return known

    def _stay_apart(self, left: str, right: str) -> bool:
        until = float("inf")
        while True:
            joint = self.time.get(left + right)
            if joint is not None and joint < until:
                return False
            if self.time[left] > self.time[right]:
                until, left = self.time[left], self.halves[left][1]
            elif self.time[right]:
                # Of equal merges the one further left comes first, and that is the joint one.
                until, right = self.time[right] + 0.5, self.halves[right][0]
            else:
                return True

    def _word(self, word: str) -> bytes:
        """The ids of one word with the blanks before it, 4 bytes an id."""
        last: list[str | None] = [None] * (len(word) + 1)
        fits = self.fits
        for end, (length, piece) in self.automaton.iter(word):
            if last[end + 1] is None:
                before = last[end + 1 - length]
                # Nothing comes before the first character, and nothing merges with one that the model lacks.
                if before is None or fits(before, piece):
                    last[end + 1] = piece
        at, ids = len(word), []
        while at:
            piece = last[at]
            if piece is None:
                ids += [self.byte_ids[b] for b in reversed(word[at - 1].encode())]
                at -= 1
            else:
                ids.append(self.id[piece])
                at -= len(piece)
        return array("I", reversed(ids)).tobytes()

    def encode(self, text: str) -> array:
        """The ids of a text, without an end id."""
        found = array("I")
        if not text:
            return found
        known, ids = self.words, []
        for word in WORD.findall(" " + text.replace(BLANK, " ")):
            of_word = known.get(word)
            if of_word is None:
                of_word = self._word(word.replace(" ", BLANK))
                if len(word) <= LONG_WORD:
                    if len(known) > KEPT:
                        known.clear()
                    known[word] = of_word
            ids.append(of_word)
        found.frombytes(b"".join(ids))
        return found

    def decode(self, ids: array) -> str:
        """The text of ids that ``encode`` gave, with or without an end id."""
        text = b"".join(map(self.bytes.__getitem__, ids))
        return text[text[:1] == b" ":].decode("utf-8", "each-byte")


@lru_cache(maxsize=1)
def worker_codec(path: str) -> PieceCodec:
    """The codec of this Python worker; later tasks find the words it knows."""
    return PieceCodec(path)


FIELDS = [T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())]


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """``docs`` with ``ids``, an end id last, and ``decoded``, the text that these ids stand for.

    Null text counts as empty and has the end id alone. ``decoded`` is the text
    itself but for the sign that the model writes for a blank, which becomes one.
    ``model`` is a SentencePiece file that every node has at this path. Columns
    called like the new ones are replaced.
    """

    def run(part: pa.RecordBatch) -> list[pa.Array]:
        codec, found, decoded = worker_codec(model), [], []
        for text in part.column(part.schema.get_field_index("text")):
            ids = codec.encode(text.as_py() or "")
            ids.append(codec.end_id)
            found.append(ids)
            decoded.append(codec.decode(ids))
        ends = [0]
        for ids in found:
            ends.append(ends[-1] + len(ids))
        values = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(b"".join(ids.tobytes() for ids in found))])
        return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values), pa.array(decoded, pa.string())]

    return with_columns_from(docs.drop(*(f.name for f in FIELDS)), "text", FIELDS, run)


def piece_checksums(spark: SparkSession, tables: str) -> DataFrame:
    """Number and checksum of the ids of every text of ``documents``, and the checksum of the text decoded from them."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    made = encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"))
    return made.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
