"""Encode texts with a merge-type SentencePiece vocabulary and decode them again.

Each word starts as single characters.  An agenda holds the adjacent pairs that form a
piece of the vocabulary, best score first and leftmost among equals; taking the top pair,
joining it and adding its new neighbours until none is left gives the word's pieces.
Characters outside the vocabulary become their UTF-8 bytes.

No piece has a space mark after another character, so a text's words can be encoded alone,
and each distinct word is encoded once per worker.  Every new word is also encoded by the
sentencepiece library, batch by batch, and a difference stops the job.

Null texts count as empty and give no ids.  Columns of the input are kept as they are,
except that ``ids`` and ``decoded`` replace columns of these names.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from sitepulse.llm.chunks import ChunkIds, by_size, plain_chunks

SPACE = "▁"
#: A run of spaces begins a word; a line end, which is no part of any piece, does so too.
CUT = re.compile(r"(?<! )(?= )|(?=\n)")
SHORT, NONE = 40, float("-inf")


class Pieces:
    """The vocabulary of a model file; it must be of the merge type and leave texts as they are."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_file=path)
        names = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        plain = [i for i in range(len(names)) if not (self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i))]
        self.ids = {names[i]: i for i in plain}
        self.scores = {names[i]: self.library.get_score(i) for i in plain}
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.texts = [n.replace(SPACE, " ").encode() for n in names]
        for b, i in enumerate(self.bytes):
            self.texts[i] = bytes([b])
        probe = " Ａ ﬁ  x"
        if any(re.search(f"[^{SPACE}]{SPACE}|\\n", n) for n in self.ids) or self.library.decode(self.library.encode(probe)) != probe:
            raise ValueError(f"{path}: only vocabularies with whole words and unchanged texts are supported")
        self.known = ChunkIds(self.checked)

    def word(self, word: str) -> list[int]:
        """The ids of one word, its leading spaces or line end included."""
        parts = list(word.replace(" ", SPACE))
        parts = self.join_short(parts) if len(parts) <= SHORT else self.join_long(parts)
        out: list[int] = []
        for p in parts:
            if p in self.ids:
                out.append(self.ids[p])
            else:
                out.extend([self.bytes[b] for b in p.encode()])
        return out

    def join_short(self, parts: list[str]) -> list[str]:
        """The agenda as a list, searched for its best pair each time: fastest for usual words."""
        score = self.scores.get
        agenda = [score(a + b, NONE) for a, b in zip(parts, parts[1:])]
        while agenda and (best := max(agenda)) > NONE:
            i = agenda.index(best)
            parts[i] += parts.pop(i + 1)
            del agenda[i]
            if i:
                agenda[i - 1] = score(parts[i - 1] + parts[i], NONE)
            if i < len(agenda):
                agenda[i] = score(parts[i] + parts[i + 1], NONE)
        return parts

    def join_long(self, parts: list[str]) -> list[str]:
        """The agenda as a heap, so that a text without spaces takes little more than linear time."""
        scores, end = self.scores, len(parts)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        agenda = [(-scores[pair], i, pair) for i in range(end - 1) if (pair := parts[i] + parts[i + 1]) in scores]
        heapq.heapify(agenda)
        while agenda:
            _, i, pair = heapq.heappop(agenda)
            j = after[i]
            if not parts[i] or j >= end or parts[i] + parts[j] != pair:
                continue  # one of the two has changed since
            parts[i], parts[j], k = pair, "", after[j]
            after[i] = k
            if k < end:
                before[k] = i
                if (new := pair + parts[k]) in scores:
                    heapq.heappush(agenda, (-scores[new], i, new))
            if (h := before[i]) >= 0 and (new := parts[h] + pair) in scores:
                heapq.heappush(agenda, (-scores[new], h, new))
        return [p for p in parts if p]

    def checked(self, words: list[str]) -> list[list[int]]:
        """The ids of new words, compared with the library's where it can take the word alone."""
        found = [self.word(w) for w in words]
        # The library puts a space first: the word's own, or before a line end a piece to leave out.
        alone = [i for i, w in enumerate(words) if w != " "]
        for i, theirs in zip(alone, self.library.encode([words[i].removeprefix(" ") for i in alone], num_threads=1)):
            if found[i] != (theirs if words[i][0] == " " else theirs[1:]):
                raise ValueError(f"{words[i]!r}: pieces {found[i]} differ from the library's {theirs}")
        return found

    def words(self, text: str) -> list[str]:
        """The words of a text, each with the spaces or the line end before it."""
        text = text.replace(SPACE, " ")
        if not text:
            return []
        if words := plain_chunks(text):
            words[0] = " " + words[0]
            return words
        return [w for w in CUT.split(" " + text) if w]

    def decode(self, ids: list[int]) -> str:
        """The text of the ids, without the space that encoding puts first."""
        texts = self.texts
        return b"".join([texts[i] for i in ids]).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=2)
def loaded(path: str) -> Pieces:
    return Pieces(path)


def encode(docs: DataFrame, model: str, text: str = "text") -> DataFrame:
    """``docs`` with ``ids`` (array of int), the pieces of each text, and ``decoded``, their text."""
    kept = docs.drop("ids", "decoded") if text not in ("ids", "decoded") else docs
    kept = kept.withColumn("__text", F.coalesce(F.col(text), F.lit(""))).drop(*{"ids", "decoded"} & {text})
    schema = StructType([f for f in kept.schema if f.name != "__text"] + [StructField("ids", ArrayType(IntegerType(), False), False), StructField("decoded", StringType(), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = loaded(model)
        for batch in batches:
            texts = batch.column("__text").to_pylist()
            rest = batch.drop_columns(["__text"])
            for part in by_size(texts):
                ids, ends = vocabulary.known.texts([vocabulary.words(t) for t in texts[part]])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))
                flat = ids.tolist()
                decoded = [vocabulary.decode(flat[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
                yield pa.RecordBatch.from_arrays([*rest[part].columns, lists, pa.array(decoded, pa.string())], names=[*rest.schema.names, "ids", "decoded"])

    return kept.mapInArrow(run, schema)
