"""Encoding texts to SentencePiece ids and back.

An Aho-Corasick automaton over the pieces reads a text once.  At each position its output
links name every piece that ends there, and each of them may improve the best score of the
text up to that position (Viterbi); a BPE model's merge ranks settle at once which one it is.
What no piece covers is written as bytes, so decoding gives back exactly the text that was
encoded.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetables.llm import arrays
from pagetables.llm.pieces import ChunkIds, take, text_ids

SPACE = "▁"
BATCH_CHARS = 500_000
KNOWN_PAIRS = 300_000
#: Stands for a literal SPACE character in a text; no valid text holds a lone surrogate.
_LITERAL = "\udfff"
_CHUNKS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class Merges:
    """Which pieces may stand side by side once a BPE model has merged a text, by the pieces' merge ranks."""

    def __init__(self, ranks: dict[str, int]):
        self.ranks, self.halves = ranks, {}

    def parts(self, piece: str) -> tuple[str, ...]:
        """The two pieces that ``piece`` was merged from; () if its letters never merge into it."""
        if piece not in self.halves:
            symbols, never = list(piece), len(self.ranks)
            while len(symbols) > 2:
                rank, i = min((self.ranks.get(a + b, never), i) for i, (a, b) in enumerate(pairwise(symbols)))
                if rank == never:
                    symbols = []
                    break
                symbols[i:i + 2] = [symbols[i] + symbols[i + 1]]
            self.halves[piece] = tuple(symbols)
        return self.halves[piece]

    def may_follow(self, left: str, right: str) -> bool:
        """Whether no merge across the border comes before the ones that made the two pieces.

        The later of the two is taken apart, step by step back to single letters.  Of equal
        merges the leftmost comes first.
        """
        before = len(self.ranks)
        while True:
            if self.ranks.get(left + right, before) < before:
                return False
            made_left = self.ranks[left] if len(left) > 1 else -1
            made_right = self.ranks[right] if len(right) > 1 else -1
            if made_left > made_right:
                before, left = made_left, self.parts(left)[1]
            elif made_right >= 0:
                before, right = made_right + 1, self.parts(right)[0]
            else:
                return True


class Vocabulary:
    """The pieces of a SentencePiece model with byte fallback and their automaton.

    Unigram models store log probabilities, and the segmentation with the highest total wins.
    BPE models store merge ranks; there a piece can end at a position only if it may follow the
    piece before it, which leaves exactly the model's own segmentation.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        loaded = SentencePieceProcessor(model_proto=model)
        size = loaded.get_piece_size()
        special = [loaded.is_control(i) or loaded.is_unknown(i) or loaded.is_unused(i) for i in range(size)]
        self.byte_ids = {int(loaded.id_to_piece(i)[1:-1], 16): i for i in range(size) if loaded.is_byte(i)}
        if len(self.byte_ids) < 256:
            raise ValueError("the model has no byte fallback, so decoding could not restore every text")
        plain = [i for i in range(size) if not special[i] and not loaded.is_byte(i)]
        scores = np.array([loaded.get_score(i) for i in plain])
        self.merges, self.known_pairs = None, {}
        if (scores == np.round(scores)).all():
            order = np.argsort(-scores, kind="stable")
            self.merges = Merges({loaded.id_to_piece(plain[i]): rank for rank, i in enumerate(order.tolist())})
        self.automaton = ahocorasick.Automaton()
        self.whole_words = True
        for i, score in zip(plain, scores.tolist()):
            piece = loaded.id_to_piece(i)
            if self.merges and not self.merges.parts(piece):
                continue  # no text ever merges into it
            self.automaton.add_word(piece, (len(piece), score, i))
            self.whole_words &= SPACE not in piece.lstrip(SPACE)
        self.automaton.make_automaton()
        self.unknown = float(scores.min()) - 10

    def ids_of(self, chunk: str) -> list[int]:
        """The model's ids of a chunk."""
        return self.merged_ids(chunk) if self.merges else self.best_ids(chunk)

    def merged_ids(self, chunk: str) -> list[int]:
        """The ids of the one segmentation in which each piece may follow the one before it."""
        may_follow, known_pairs = self.merges.may_follow, self.known_pairs
        if len(known_pairs) > KNOWN_PAIRS:
            known_pairs.clear()
        # For each position: where the last piece of the text up to there starts, and its id (-1: no piece).
        back = [(p - 1, -1) for p in range(len(chunk) + 1)]
        for last, (length, _, i) in self.automaton.iter(chunk):
            if back[last + 1][1] >= 0:
                continue
            start = last + 1 - length
            before, left = back[start]
            if left >= 0:
                pair = left << 32 | i
                fits = known_pairs.get(pair)
                if fits is None:
                    fits = known_pairs[pair] = may_follow(chunk[before:start], chunk[start:last + 1])
                if not fits:
                    continue
            back[last + 1] = start, i
        return self._ids(chunk, back)

    def best_ids(self, chunk: str) -> list[int]:
        """The ids of the segmentation with the highest total score; of equal ones, that whose last pieces are longer."""
        score = [0.0] + [-np.inf] * len(chunk)
        back: list[tuple[int, int]] = [(0, -1)] * (len(chunk) + 1)
        ready = 0  # positions up to here have their best score

        def settle(upto: int) -> None:
            for p in range(ready + 1, upto + 1):
                if score[p - 1] + self.unknown > score[p]:
                    score[p], back[p] = score[p - 1] + self.unknown, (p - 1, -1)

        for last, (length, gain, i) in self.automaton.iter(chunk):
            if last > ready:
                settle(last)
                ready = last
            start = last + 1 - length
            if score[start] + gain > score[last + 1]:
                score[last + 1], back[last + 1] = score[start] + gain, (start, i)
        settle(len(chunk))
        return self._ids(chunk, back)

    def _ids(self, chunk: str, back: list[tuple[int, int]]) -> list[int]:
        """The ids along the way back from the end; a letter without a piece gives its bytes."""
        out, at = [], len(chunk)
        while at:
            start, i = back[at]
            if i < 0:
                char = chunk[start].replace(_LITERAL, SPACE).encode()
                out += [self.byte_ids[b] for b in reversed(char)]
            else:
                out.append(i)
            at = start
        return out[::-1]

    def cut(self, text: str) -> list[str]:
        """The text as the model reads it, cut before each word where no piece crosses into it."""
        text = SPACE + text.replace(SPACE, _LITERAL).replace(" ", SPACE)
        if not self.whole_words:
            return [text]
        if SPACE + SPACE in text or "\0" in text:
            return _CHUNKS.findall(text)
        return text.replace(SPACE, "\0" + SPACE)[1:].split("\0")


@lru_cache(maxsize=1)
def _piece_bytes(model: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The bytes that each id stands for, end to end, and where they start."""
    from sentencepiece import SentencePieceProcessor

    loaded = SentencePieceProcessor(model_proto=model)
    texts = []
    for i in range(loaded.get_piece_size()):
        piece = loaded.id_to_piece(i)
        special = loaded.is_control(i) or loaded.is_unknown(i) or loaded.is_unused(i)
        texts.append(b"" if special else bytes([int(piece[1:-1], 16)]) if loaded.is_byte(i) else piece.replace(SPACE, " ").encode())
    return np.frombuffer(b"".join(texts), np.uint8), np.concatenate([[0], np.cumsum([len(x) for x in texts])])


@lru_cache(maxsize=1)
def _loaded(model: bytes) -> tuple[Vocabulary, ChunkIds]:
    """The vocabulary of this worker process, and the ids of chunks, which the next task finds again."""
    vocabulary = Vocabulary(model)
    return vocabulary, ChunkIds(lambda chunks: [vocabulary.ids_of(x) for x in chunks])


def _batches(column: pa.Array) -> Iterator[pa.Array]:
    """Slices of a text column of about BATCH_CHARS bytes."""
    for part in arrays.slices(column, BATCH_CHARS):
        yield column.slice(part.first, part.last - part.first)


def _shared_model(docs: DataFrame, model_file: str):
    with open(model_file, "rb") as f:
        return docs.sparkSession.sparkContext.broadcast(f.read())


def encode(docs: DataFrame, model_file: str, text: str = "text", into: str = "ids") -> DataFrame:
    """``docs`` with the ids of each text in ``into``; null and empty texts have none.

    All rows and columns stay; a column already named ``into`` is replaced.
    """
    model = _shared_model(docs, model_file)

    @F.arrow_udf("array<int>")
    def ids(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary, known = _loaded(model.value)
        for column in columns:
            out = [pa.array([], pa.list_(pa.int32()))]
            for batch in _batches(column):
                flat, n = text_ids(batch.to_pylist(), vocabulary.cut, known)
                out.append(arrays.lists(pa.array(flat), n))
            yield pa.concat_arrays(out)

    return docs.withColumn(into, ids.asNondeterministic()(F.col(text)))


def decode(docs: DataFrame, model_file: str, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """``docs`` with the text that each list of ids stands for; a null list gives an empty text."""
    model = _shared_model(docs, model_file)

    @F.arrow_udf("string")
    def texts(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        data, starts = _piece_bytes(model.value)
        for column in columns:
            out = []
            for x in column:
                own = x.values.to_numpy(zero_copy_only=False).astype(np.int64) if x.is_valid else np.zeros(0, np.int64)
                out.append(take(data, starts, own)[0][1:].tobytes().decode("utf-8", "replace"))
            yield pa.array(out, pa.string())

    return docs.withColumn(into, texts.asNondeterministic()(F.col(ids)))
