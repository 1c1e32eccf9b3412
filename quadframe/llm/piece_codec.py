"""Encoding texts with a merge-type SentencePiece vocabulary, and decoding ids, without the library at run time.

Texts are cut where no piece can reach across, so that each word is encoded
once per worker and looked up from then on.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

SPACE = "▁"
LETTER = r"[^\W\d_]"
# Words and pairs of pieces that a worker remembers (some 50 MB each), and rows that it encodes at once.
WORDS_KEPT = 250_000
ROWS = 500
LONGEST_KEPT = 48


def word_pattern(pieces: Iterable[str]) -> re.Pattern[str]:
    """What cuts a text into words that can be encoded one by one, since no piece reaches from one into the next.

    Cuts are made in front of spaces, around white space that stands alone
    in the vocabulary, and between letters and signs that never meet in a
    piece.
    """
    pairs = {pair for piece in pieces for pair in zip(piece, piece[1:], strict=False)}
    if any(right == SPACE != left for left, right in pairs):
        raise ValueError("a piece holds a space behind other characters, so texts cannot be cut at spaces")
    joined = {char for pair in pairs for char in pair}
    with_letters = {x for left, right in pairs for x, y in ((left, right), (right, left)) if re.match(LETTER, y)}
    alone = "".join(char for char in "\n\r\t" if char not in joined)
    signs = re.escape("".join(char for char in string.punctuation if char not in with_letters))
    ends = f"(?=[{SPACE}{alone}%s]|\\Z)"
    kinds = [f"{LETTER}+" + ends % signs if signs else "", f"[{signs}]+(?={LETTER}|[{SPACE}{alone}]|\\Z)" if signs else "", f"[^{SPACE}{alone}]+"]
    return re.compile("|".join([*([f"[{alone}]"] if alone else []), f"{SPACE}*(?:{'|'.join(filter(None, kinds))})", f"{SPACE}+"]))


class Vocabulary:
    """The pieces of a merge-type model with identity normalisation, a space in front and byte fallback."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(library.get_piece_size())
        special = {i for i in ids if library.is_control(i) or library.is_unknown(i) or library.is_unused(i)}
        self.begin, self.end = library.bos_id(), library.eos_id()
        self.byte_ids = {int(library.id_to_piece(i)[1:-1], 16): i for i in ids if library.is_byte(i)}
        self.ids = {library.id_to_piece(i): i for i in ids if i not in special and not library.is_byte(i)}
        self.packed = {piece: i.to_bytes(4, "little") for piece, i in self.ids.items()}
        self.scores = {piece: library.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [b""] * len(ids)
        for byte, i in self.byte_ids.items():
            self.bytes[i] = bytes([byte])
        for piece, i in self.ids.items():
            self.bytes[i] = piece.replace(SPACE, " ").encode()
        # What a decoder writes for the unknown id.
        self.bytes[library.unk_id()] = " ⁇ ".encode()

        self.shorter: dict[str, str | None] = {}
        self.finder = ahocorasick.Automaton()
        for piece in self.ids:
            self.finder.add_word(piece, piece)
            self.shorter[piece] = next((piece[:n] for n in range(len(piece) - 1, 0, -1) if piece[:n] in self.ids), None)
        self.finder.make_automaton()
        self.word = word_pattern(self.ids)
        self.fits: dict[tuple[str, str], bool] = {}

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text by merging: always the best-scored pair, the leftmost of equals."""
        parts = list(text)
        while True:
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:], strict=False)]
            if not scores or (best := max(scores)) == -np.inf:
                return parts
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def adjacent(self, left: str, right: str) -> bool:
        """Whether merging the joined text of two pieces gives back these two; with ``left`` empty, the one."""
        if (known := self.fits.get((left, right))) is None:
            if len(self.fits) >= WORDS_KEPT:
                self.fits.clear()
            known = self.fits[left, right] = self.merged(left + right) == ([left, right] if left else [right])
        return known

    def pieces(self, text: str) -> list[str]:
        """The pieces that merging the whole of ``text`` gives, found by backtracking.

        A sequence is what merging gives exactly if all its adjacent pairs
        are. The longest match is tried first, then ever shorter ones. A
        position from which nothing fits is marked and never entered again.
        """
        longest: dict[int, str] = {}
        for last, piece in self.finder.iter(text):
            longest[last + 1 - len(piece)] = piece
        failed = bytearray(len(text) + 1)
        fits = self.fits
        out: list[str] = []
        at = 0
        piece = longest.get(0)
        while at < len(text):
            if at not in longest:
                # No piece starts here: the character stands alone and nothing merges across it.
                longest[at] = text[at]
                piece = text[at]
            left = out[-1] if out else ""
            while piece is not None and (failed[at + len(piece)] or not (fits.get((left, piece)) or self.adjacent(left, piece))):
                piece = self.shorter.get(piece)
            if piece is None:
                failed[at] = 1
                piece = out.pop()
                at -= len(piece)
                piece = self.shorter.get(piece)
            else:
                out.append(piece)
                at += len(piece)
                piece = longest.get(at)
        return out

    def word_ids(self, word: str) -> bytes:
        """Ids of one word as little-endian 32-bit integers; characters without a piece become their bytes."""
        pieces = self.pieces(word)
        try:
            return b"".join([self.packed[piece] for piece in pieces])
        except KeyError:
            spelled = lambda piece: b"".join(self.byte_ids[byte].to_bytes(4, "little") for byte in piece.encode("utf-8", "replace"))
            return b"".join(self.packed.get(piece) or spelled(piece) for piece in pieces)


class Words(dict):
    """Encoded words by text, filled on demand and emptied when full, so that a task's memory is bounded."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, word: str) -> bytes:
        ids = self.vocabulary.word_ids(word)
        if len(word) <= LONGEST_KEPT:
            if len(self) >= WORDS_KEPT:
                self.clear()
            self[word] = ids
        return ids


class Codec:
    """Encoder and decoder with the words met so far."""

    def __init__(self, model: bytes):
        self.vocabulary = Vocabulary(model)
        self.words = Words(self.vocabulary)

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of the whole text between the begin and end ids; a null text counts as empty."""
        marked = SPACE + text.replace(" ", SPACE) if text else ""
        body = b"".join(map(self.words.__getitem__, self.vocabulary.word.findall(marked)))
        return np.concatenate([[self.vocabulary.begin], np.frombuffer(body, "<u4"), [self.vocabulary.end]]).astype("<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids`` without the space put in front; a byte that is no valid UTF-8 becomes U+FFFD."""
        body = b"".join(map(self.vocabulary.bytes.__getitem__, ids.tolist()))
        text = body.removeprefix(b" ").decode("utf-8", "surrogateescape")
        return text if text.isascii() else re.sub("[\udc80-\udcff]", "�", text)


@lru_cache(maxsize=1)
def codec_of(model: bytes) -> Codec:
    """The codec of a Python worker, which keeps its words from one task to the next."""
    return Codec(model)


def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in smaller ones, so that no task holds the ids of many texts."""
    for batch in batches:
        for start in range(0, len(batch), ROWS):
            yield batch.slice(start, ROWS)


def with_ids(docs: DataFrame, model: bytes, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the ids of every whole text in a further column ``ids``, begin and end ids included.

    ``model`` is the content of a ``.model`` file (below a megabyte), which
    goes to every task. All rows and other columns stay as they are, except
    that a column already named ``ids`` is replaced. A null or empty text
    has just the begin and end ids.
    """
    docs = docs.drop(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(model)
        for batch in slices(batches):
            encoded = [codec.encode(x) for x in batch.column(text).to_pylist()]
            ends = np.cumsum([0, *map(len, encoded)]).astype(np.int32)
            flat = np.concatenate([*encoded, np.empty(0, "<u4")]).astype(np.int32)
            column = pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, ids])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(ids, ArrayType(IntegerType()))]))


def with_text(docs: DataFrame, model: bytes, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the decoded text of the column ``ids`` in a further column; null ids give an empty text."""
    docs = docs.drop(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(model)
        for batch in slices(batches):
            column = batch.column(ids)
            decoded = [codec.decode(row.values.to_numpy(zero_copy_only=False)) if row.is_valid else "" for row in column]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.string())], [*batch.schema.names, text])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(text, StringType())]))

