"""Encode texts into the pieces of a SentencePiece vocabulary and back, sharing the work of words with common beginnings."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkline.llm.texts import map_texts
from inkline.sources.tables import read_table

MODEL = "piece_bpe_32k.model"
MARK = "▁"  # stands for a space, and is put before the text
# Words, and pairs of pieces, that a process remembers at most before it starts anew.
CACHED = 400_000
_BYTE = re.compile(r"<0x([0-9A-F]{2})>")


class Pieces:
    """The pieces of a model whose merges are ranked by score, with single bytes for unknown characters.

    Such a model joins neighbouring pieces, best score first. Its answer has a property that allows a forward
    pass: every two neighbours of it, alone, would be cut at the same place. So for each prefix of a word exactly one
    last piece is right, the one that agrees with the last piece of the prefix before it, and the last pieces of all
    prefixes are the forward scores of a Viterbi search in which disagreeing neighbours are ruled out.
    """

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        usual = [i for i in range(len(self.names)) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.ids = {self.names[i]: i for i in usual}
        self.scores = {self.names[i]: model.get_score(i) for i in usual}
        self.bytes = {int(m[1], 16): i for i, name in enumerate(self.names) if model.is_byte(i) and (m := _BYTE.fullmatch(name))}
        self.byte_of = {i: b for b, i in self.bytes.items()}
        self.endings = {piece[i:] for piece in self.ids for i in range(len(piece))}
        if any(MARK in piece.lstrip(MARK) for piece in self.ids) or len(self.bytes) < 256:
            raise ValueError(f"{path} has pieces over several words, or no pieces for single bytes")
        self.raw = [bytes([self.byte_of[i]]) if i in self.byte_of else name.encode() for i, name in enumerate(self.names)]
        self._agree: dict[tuple[str, ...], bool] = {}
        self._known: dict[str, list[int]] = {}

    def merge(self, text: str) -> list[str]:
        """Join neighbouring pieces, best score first and leftmost among equals, until none can be joined."""
        parts = list(text)
        while len(parts) > 1:
            best = max(range(len(parts) - 1), key=lambda i: (self.scores.get(parts[i] + parts[i + 1], -1e30), -i))
            if parts[best] + parts[best + 1] not in self.scores:
                break
            parts[best : best + 2] = [parts[best] + parts[best + 1]]
        return parts

    def agree(self, *pieces: str) -> bool:
        """Whether these neighbours, or a single piece, come out again when their text is cut alone."""
        if (known := self._agree.get(pieces)) is None:
            if len(self._agree) >= CACHED:
                self._agree.clear()
            known = self._agree[pieces] = self.merge("".join(pieces)) == list(pieces)
        return known

    def _last_piece(self, word: str, end: int, last: list[str]) -> str:
        """The last piece of ``word[:end]``, from those of its shorter prefixes. An unknown character is a piece of its own."""
        start = end - 1
        while start > 0 and word[start - 1 : end] in self.endings:
            start -= 1
        for at in range(start, end - 1):
            piece = word[at:end]
            if piece in self.ids and (self.agree(last[at], piece) if at else self.agree(piece)):
                return piece
        return word[end - 1 : end]

    def encode_words(self, words: set[str]) -> dict[str, list[int]]:
        """The ids of each word.

        In sorted order, words follow each other as in a depth-first walk of their trie: ``last`` is the path from
        its root, and what a word shares with the one before it is kept.
        """
        found, before, last = {}, "", [""]
        for word in sorted(words):
            shared = len(os.path.commonprefix((before, word)))
            del last[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                last.append(self._last_piece(word, end, last))
            pieces, end = [], len(word)
            while end:
                pieces.append(last[end])
                end -= len(last[end])
            found[word] = [i for piece in reversed(pieces) for i in self._piece_ids(piece)]
            before = word
        return found

    def _piece_ids(self, piece: str) -> list[int]:
        return [self.ids[piece]] if piece in self.ids else [self.bytes[b] for b in piece.encode()]

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text. Words that several texts have are encoded once."""
        cut = [_UNITS.findall(MARK + text.replace(" ", MARK)) if text else [] for text in texts]
        if len(self._known) >= CACHED:
            self._known.clear()
        known = self._known
        known.update(self.encode_words(set().union(*cut).difference(known)))
        return [[i for word in words for i in known[word]] for words in cut]

    def decode(self, ids: list[int]) -> str:
        """The text of the ids. Bytes that are no characters become U+FFFD."""
        raw = self.raw
        return b"".join([raw[i] for i in ids]).decode(errors="replace").replace(MARK, " ")[1:]


# Words with the marks before them. No piece joins a line break or a tab to anything, so they stand alone.
_UNITS = re.compile(rf"[\n\t]|{MARK}*[^{MARK}\n\t]+|{MARK}+")


@lru_cache(maxsize=1)
def load(path: str) -> Pieces:
    """The pieces of a model file, read once in each process."""
    return Pieces(path)


def encode_texts(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id of each row, the ``ids`` of its text's pieces, and whether they decode to the same text.

    ``model`` is the path of a model file that every executor can open. Null and empty texts have no
    pieces. Only a text that itself holds the mark for spaces does not decode to itself. Repeated rows give repeated rows.
    """

    def make():
        pieces = load(model)

        def encode(texts: list[str]) -> dict[str, list]:
            ids = pieces.encode(texts)
            return {"ids": ids, "round_trip": [pieces.decode(i) == text for i, text in zip(ids, texts, strict=True)]}

        return encode

    return map_texts(docs, make, "ids array<int>, round_trip boolean", id_col, text_col)


def decode_texts(encoded: DataFrame, model: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """The id of each row and the ``text`` of its pieces; null ids give null."""

    @F.pandas_udf("string")
    def decode(batch):
        return pd.Series([None if ids is None else load(model).decode(ids.tolist()) for ids in batch], dtype=object)

    return encoded.select(id_col, decode(F.col(ids_col)).alias("text"))


def model_path(model: str | None = None) -> str:
    """The given file, or the usual one in the folder named by TOKENIZER_DIR."""
    return model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def encoded_documents(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """Every document as piece ids, with their number and a check that they decode to the same text."""
    found = encode_texts(read_table(spark, tables_dir, "documents"), model_path(model))
    return found.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids", "round_trip")
