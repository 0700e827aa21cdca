"""Encoding and decoding with a SentencePiece BPE model by a streaming Viterbi pass.

Merging pairs by rank gives every prefix of a text exactly one last piece. So
the usual lattice works without adding up scores: a piece may follow another one
only if merging their joint text would leave just these two. The pass keeps, for
each boundary within one maximum piece length, the piece that leads there;
pieces are committed as soon as all boundaries of that window lead back to one.
White space always is such a boundary, since no piece goes on behind it, and
words that were seen before are taken from memory.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlog.llm.tokens import WordIds
from beatlog.sources.tables import read_table

SPACE = "\u2581"
# Pairs of pieces that a Python worker remembers.
REMEMBERED = 400_000


class PieceCoder(WordIds):
    """Ids of words as little-endian 32-bit numbers, computed when first asked for."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor
        super().__init__()
        model = SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        self.pieces = [model.id_to_piece(i) for i in range(size)]
        self.bytes = {int(self.pieces[i][3:5], 16): i for i in range(size) if model.is_byte(i)}
        plain = [i for i in range(size)
                 if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.ids = {self.pieces[i]: i for i in plain}
        self.ranks = {self.pieces[i]: -model.get_score(i) for i in plain}
        self.window = max(map(len, self.ids))
        self.reach: dict[str, int] = {}  # the longest piece that ends in two given characters
        for piece in self.ids:
            self.reach[piece[-2:]] = max(len(piece), self.reach.get(piece[-2:], 1))
        if len(self.bytes) != 256 or any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError(f"{model_file} needs byte pieces, and no piece may go on behind white space")
        self.values = [p.replace(SPACE, " ").encode() for p in self.pieces]
        for value, i in self.bytes.items():
            self.values[i] = bytes([value])
        for i in range(size):
            if model.is_control(i):
                self.values[i] = b""
        self.pairs: dict[tuple[str, str], bool] = {}

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the text of both pieces by rank ends with just these two."""
        parts = list(left + right) if left in self.ids else [right]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, np.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == np.inf:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        if len(self.pairs) >= REMEMBERED:
            self.pairs.clear()
        apart = self.pairs[left, right] = parts == ([left, right] if left in self.ids else [right])
        return apart

    def segment(self, text: str) -> Iterator[str]:
        """The pieces of ``text``, in which white space is already marked; a character without a piece stands alone."""
        last = {0: ""}  # for each boundary that is still open: the piece that ends there
        done = 0
        ids, pairs, reach = self.ids, self.pairs, self.reach
        for end in range(1, len(text) + 1):
            for start in range(max(done, end - reach.get(text[end - 2:end], 1)), end - 1):
                piece = text[start:end]
                if piece in ids:
                    before = last[start]
                    apart = pairs.get((before, piece))
                    if self._stay_apart(before, piece) if apart is None else apart:
                        last[end] = piece
                        break
            else:  # one piece must lead here, so it is the last character
                last[end] = text[end - 1]
            if end - done >= 4 * self.window or end == len(text):
                # Boundaries that a later piece can start from; walk back until all of them meet.
                open_ = {*range(max(done, end - self.window + 1), end + 1)}
                if end == len(text):
                    open_ = {end}
                while len(open_) > 1:
                    furthest = max(open_)
                    open_.remove(furthest)
                    open_.add(furthest - len(last[furthest]))
                common = at = open_.pop()
                sure = []
                while at > done:
                    sure.append(last[at])
                    at -= len(last[at])
                yield from reversed(sure)
                last = {i: p for i, p in last.items() if i >= common}
                done = common

    def compute(self, word: str) -> bytes:
        ids: list[int] = []
        for piece in self.segment(SPACE + word):
            found = self.ids.get(piece)
            ids += [found] if found is not None else [self.bytes[b] for b in piece.encode()]
        return np.array(ids, "<i4").tobytes()

    def encode(self, text: str) -> bytes:
        if not text:
            return b""
        if "  " in text or text[0] == " " or SPACE in text:  # runs of white space may form one piece
            words = re.findall(f"{SPACE}+[^{SPACE}]*", SPACE + text.replace(" ", SPACE))
            return b"".join(self[w[1:]] for w in words)
        return b"".join(map(self.__getitem__, text.split(" ")))

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> list[str]:
        """The texts of ``ids``, which the positions ``ends`` divide; the first one is the start."""
        pieces = pa.array(self.values, pa.large_binary()).take(pa.array(ids))
        if not len(pieces):
            return [""] * (len(ends) - 1)
        places = np.frombuffer(pieces.buffers()[1], np.int64)[ends].tolist()
        data = pieces.buffers()[2].to_pybytes()
        return [data[a:b].decode(errors="replace")[1:] for a, b in zip(places, places[1:])]


@lru_cache(maxsize=2)
def _coder(model_file: str) -> PieceCoder:
    return PieceCoder(model_file)


def encode_pieces(documents: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text",
                  decoded: bool = False) -> DataFrame:
    """``doc_id, ids``: the SentencePiece ids of each text; null and empty texts have none.

    With ``decoded``, the text that the ids stand for follows as ``text``, as
    from :func:`decode_pieces` but without sending the ids to Python again.
    Whole texts are encoded. Repeated rows are repeated; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(model_file)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = batch.slice(start, 500)
                coded = [coder.encode(t or "") for t in rows.column(1).to_pylist()]
                ends = np.cumsum([0, *map(len, coded)]) // 4
                flat = np.frombuffer(b"".join(coded), "<i4")
                out = {"doc_id": rows.column(0), "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))}
                if decoded:
                    out["text"] = pa.array(coder.decode(flat, ends), pa.string())
                yield pa.RecordBatch.from_pydict(out)

    return (documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(run, "doc_id long, ids array<int>" + ", text string" * decoded))


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` with ``text``, the text of its column ``ids``; null ids give null.

    It is the encoded text, but for the sign U+2581, which comes back as a space.
    """
    names = [c for c in encoded.columns if c != "text"]
    schema = encoded.select(*[f"`{c}`" for c in names]).withColumn("text", F.lit("").cast("string")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(model_file)
        for batch in batches:
            ids = batch.column(names.index("ids"))
            ends = np.cumsum([0, *(len(x) if x.is_valid else 0 for x in ids)])
            texts = coder.decode(ids.flatten().to_numpy(), ends)
            texts = [text if x.is_valid else None for text, x in zip(texts, ids)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*names, "text"])

    return encoded.select(*[f"`{c}`" for c in names]).mapInArrow(run, schema)


def piece_round_trip(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The piece ids of all ``documents``, and the checksum of the text that they decode to."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    decoded = encode_pieces(read_table(spark, base, "documents"), model, decoded=True)
    return decoded.select("doc_id", F.size("ids").alias("n_ids"), "ids", F.sha2("text", 256).alias("decoded_sha256"))
