"""SentencePiece encoding with seeded merge-dropout, and lossless decoding.

A merge model builds pieces from characters by merging the best pair of
neighbours again and again. With dropout, some candidate merges are skipped,
which gives a language model several segmentations of the same words to learn
from. Every occurrence of a word has a mask of its own, with a bit for each
candidate merge that says whether to skip it. A hash of the seed, the text and
the word's place in it picks the mask, so a task that runs again gives the same
pieces. Most masks skip nothing that a short word would merge, so many
texts are encoded together, and each word is merged once for each of its masks.
"""

from __future__ import annotations

import os
import re
import uuid
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from itertools import chain, count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailstar.llm.word_hash import mix

MODEL_FILE = "piece_bpe_32k.model"
DROPOUT = 0.1
SEED = 17
#: Masks to pick from, and their bits; words with more candidate merges start again.
MASKS = 2**16
MASK_BITS = 64
#: Characters of the texts that are encoded together.
TOGETHER = 2_000_000
#: Words of up to this many characters are merged together, longer ones by themselves.
SHORT_PART = 48

_PIECES = T.StructType().add("ids", T.ArrayType(T.IntegerType())).add("restored", T.BooleanType())
_NEVER = float("inf")
_LOW_BITS = np.array([2**k - 1 for k in range(MASK_BITS + 1)], np.uint64)
_SPACE = "▁"  # stands for a space inside pieces
#: Parts that no piece crosses: a word with the spaces before it, or a line end.
_PART = re.compile(" *[^ \n]+|\n| +")


@dataclass(frozen=True)
class Vocabulary:
    """The pieces of a merge model: their ids, priorities and the bytes they stand for."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    contents: list[bytes]


def load_vocabulary(folder: str | None = None) -> Vocabulary:
    """Read the model from ``folder``, or else from the folder that TOKENIZER_DIR names."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids, scores, byte_ids, contents = {}, {}, [0] * 256, []
    for i in range(len(model)):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte = int(piece[1:-1], 16)
            byte_ids[byte] = i
            contents.append(bytes([byte]))
        elif model.is_control(i) or model.is_unknown(i):
            contents.append(b"")
        else:
            piece = piece.replace(_SPACE, " ")
            ids[piece], scores[piece] = i, -model.get_score(i)
            contents.append(piece.encode())
    return Vocabulary(ids, scores, byte_ids, contents)


def skip_masks(dropout: float, seed: int) -> np.ndarray:
    """The masks of a seed; each bit is set with the probability of ``dropout``."""
    drawn = np.random.default_rng(seed).random((MASKS, MASK_BITS), np.float32) < dropout
    return np.packbits(drawn, axis=1, bitorder="little").view("<u8").ravel()


def _symbols(part: str, scores: dict[str, float], mask: int, bits: int) -> list[str]:
    """The pieces of a part of any length, from a heap of candidate merges."""
    symbols = list(part)
    end = len(symbols)
    after, before = list(range(1, end + 1)), list(range(-1, end - 1))
    pairs = map(str.__add__, symbols, symbols[1:])
    agenda = [(scores[pair], i, pair) for i, pair in enumerate(pairs) if pair in scores]
    heapify(agenda)
    candidate = -1
    while agenda:
        _, i, merged = heappop(agenda)
        j = after[i]
        if not symbols[i] or j == end or symbols[i] + symbols[j] != merged:
            continue  # one side has been merged with another neighbour
        candidate += 1
        if mask >> candidate % bits & 1:
            continue
        symbols[i], symbols[j] = merged, ""
        after[i] = j = after[j]
        if j != end:
            before[j] = i
            if (pair := merged + symbols[j]) in scores:
                heappush(agenda, (scores[pair], i, pair))
        if (h := before[i]) >= 0 and (pair := symbols[h] + merged) in scores:
            heappush(agenda, (scores[pair], h, pair))
    return list(filter(None, symbols))


def merge(part: str, vocabulary: Vocabulary, mask: int = 0, bits: int = MASK_BITS) -> tuple[bytes, int]:
    """Piece ids of one part of a text, as 32-bit integers, and how many merges gave them.

    The k-th candidate merge is skipped if the mask has bit k, counted modulo
    ``bits``. Characters without a piece become bytes.
    """
    symbols = _symbols(part, vocabulary.scores, mask, bits)
    ids, found = vocabulary.ids, array("i")
    for symbol in symbols:
        if symbol in ids:
            found.append(ids[symbol])
        else:
            found.extend(vocabulary.byte_ids[byte] for byte in symbol.encode())
    return found.tobytes(), len(part) - len(symbols)


class PairTable:
    """Which neighbours may merge, as arrays, to merge many words of one length together."""

    def __init__(self, vocabulary: Vocabulary):
        ids = vocabulary.ids
        self.edge = len(vocabulary.contents)  # an id that merges with none
        self.char_ids = np.full(max(map(ord, filter(lambda x: len(x) == 1, ids))) + 2, self.edge, np.int32)
        pairs = []
        for piece, i in ids.items():
            if len(piece) == 1:
                self.char_ids[ord(piece)] = i
            for cut in range(1, len(piece)):
                left, right = ids.get(piece[:cut]), ids.get(piece[cut:])
                if left is not None and right is not None:
                    pairs.append((left * (self.edge + 1) + right, i, vocabulary.scores[piece]))
        pairs.append((np.iinfo(np.int64).max, self.edge, _NEVER))
        keys, merged, scores = zip(*sorted(pairs), strict=True)
        self.keys = np.array(keys, np.int64)
        self.merged = np.array(merged, np.int32)
        self.scores = np.array(scores, np.float32)

    def candidates(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Score and piece of the merge of each pair; the score is infinite where there is none."""
        keys = left.astype(np.int64) * (self.edge + 1) + right
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.scores[at], np.float32(_NEVER)), self.merged[at]

    def merge(self, characters: np.ndarray, masks: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Merge every row as ``merge`` does one word. Returns its pieces, with -1 in the gaps."""
        n_words, length = characters.shape
        width = length + 2
        symbols = np.full((n_words, width), self.edge, np.int32)
        symbols[:, 1:-1] = characters
        scores, merged = self.candidates(symbols[:, :-1], symbols[:, 1:])
        symbols, merged = symbols.ravel(), np.pad(merged, ((0, 0), (0, 1))).ravel()
        agenda = np.pad(scores, ((0, 0), (0, 1)), constant_values=_NEVER)
        flat = agenda.ravel()  # the same memory
        places = np.arange(n_words * width)
        after, before = places + 1, places - 1
        rows, candidate = np.arange(n_words), 0
        while len(rows):
            best = rows * width + agenda[rows].argmin(axis=1)
            going = flat[best] < _NEVER
            rows, best = rows[going], best[going]
            skip = masks[rows] >> (np.uint64(candidate) % bits[rows]) & np.uint64(1) == 1
            candidate += 1  # each word still in work has had as many candidates
            flat[best[skip]] = _NEVER
            i = best[~skip]
            gone = after[i]
            j, h = after[gone], before[i]
            symbols[i], symbols[gone], flat[gone] = merged[i], -1, _NEVER
            after[i], before[j] = j, i
            flat[i], merged[i] = self.candidates(symbols[i], symbols[j])
            flat[h], merged[h] = self.candidates(symbols[h], symbols[i])
        return symbols.reshape(n_words, width)[:, 1:-1]


class _Words:
    """Distinct parts of texts, with the piece of each of their characters."""

    def __init__(self, parts: list[str], pairs: PairTable):
        self.parts = parts
        self.lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        self.starts = np.cumsum(self.lengths) - self.lengths
        codes = np.frombuffer("".join(parts).encode("utf-32-le"), np.uint32)
        self.characters = pairs.char_ids[np.minimum(codes, len(pairs.char_ids) - 1)]
        strange = np.add.reduceat(self.characters == pairs.edge, self.starts) > 0
        #: Parts to merge by themselves: long ones, and those with characters that become bytes.
        self.alone = strange | (self.lengths > SHORT_PART)


class _Merged(NamedTuple):
    """Piece ids of several parts, one after the other, and how many merges gave them."""

    ids: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    merges: np.ndarray


class Encoder:
    """Encodes texts with one vocabulary, dropout rate and seed."""

    def __init__(self, vocabulary: Vocabulary, dropout: float = DROPOUT, seed: int = SEED):
        self.vocabulary = vocabulary
        self.pairs = PairTable(vocabulary)
        self.seed = seed
        self.masks = skip_masks(dropout, seed) if dropout else None

    def picked(self, text: str, n_parts: int) -> np.ndarray:
        """The mask of each part of a text."""
        key = np.uint64(xxhash.xxh64_intdigest(text.encode(), self.seed))
        return self.masks[mix(key + np.arange(n_parts, dtype=np.uint64)) % np.uint64(MASKS)]

    def _merge_all(self, words: _Words, chosen: np.ndarray, masks: np.ndarray, bits: np.ndarray) -> _Merged:
        """What ``merge`` gives for each chosen word with its mask."""
        starts, sizes, merges = np.zeros((3, len(chosen)), np.int64)
        found, end = [], 0
        lengths = np.where(words.alone[chosen], 0, words.lengths[chosen])
        for length in np.unique(lengths[lengths > 0]).tolist():
            rows = np.flatnonzero(lengths == length)
            characters = words.characters[words.starts[chosen[rows], None] + np.arange(length)]
            pieces = self.pairs.merge(characters, masks[rows], bits[rows])
            kept = pieces >= 0
            sizes[rows] = size = kept.sum(axis=1)
            starts[rows] = end + np.cumsum(size) - size
            merges[rows] = length - size
            found.append(pieces[kept])
            end += len(found[-1])
        for row in np.flatnonzero(lengths == 0).tolist():
            ids, merges[row] = merge(words.parts[chosen[row]], self.vocabulary, int(masks[row]), int(bits[row]))
            found.append(np.frombuffer(ids, np.int32))
            starts[row], sizes[row] = end, len(found[-1])
            end += len(found[-1])
        return _Merged(np.concatenate(found), starts, sizes, merges)

    def encode_all(self, texts: list[str | None]) -> list[bytes]:
        """Piece ids of each text as 32-bit integers; none for a null or empty text."""
        parts_of = [_PART.findall(" " + text) if text else [] for text in texts]
        numbers: dict[str, int] = defaultdict(count().__next__)
        which = np.fromiter(map(numbers.__getitem__, chain.from_iterable(parts_of)), np.int64)
        if not len(which):
            return [b""] * len(texts)
        words = _Words(list(numbers), self.pairs)
        n_words = len(words.parts)
        merged = self._merge_all(
            words, np.arange(n_words), np.zeros(n_words, np.uint64), np.ones(n_words, np.uint64)
        )
        if self.masks is not None:
            # A mask has a bit for each merge of the plain word. Where skips bring
            # further candidates, it starts again.
            bits = np.minimum(merged.merges, MASK_BITS)
            picked = [self.picked(text, len(own)) for text, own in zip(texts, parts_of, strict=True) if own]
            masks = np.concatenate(picked) & _LOW_BITS[bits[which]]
            skipping = np.flatnonzero(masks)
            skipping = skipping[np.lexsort((masks[skipping], which[skipping]))]
            word, mask = which[skipping], masks[skipping]
            new = np.ones(len(skipping), bool)  # the first occurrence of each word and mask
            new[1:] = (word[1:] != word[:-1]) | (mask[1:] != mask[:-1])
            if len(skipping):
                varied = self._merge_all(words, word[new], mask[new], bits[word[new]].astype(np.uint64))
                which[skipping] = n_words + np.cumsum(new) - 1
                merged = _Merged(
                    np.concatenate([merged.ids, varied.ids]),
                    np.concatenate([merged.starts, len(merged.ids) + varied.starts]),
                    np.concatenate([merged.sizes, varied.sizes]),
                    np.concatenate([merged.merges, varied.merges]),
                )
        sizes = merged.sizes[which]
        ends = np.cumsum(sizes)
        places = np.arange(ends[-1]) + np.repeat(merged.starts[which] - ends + sizes, sizes)
        ids = merged.ids[places]
        bounds = np.concatenate([[0], ends])[np.cumsum([0, *map(len, parts_of)])].tolist()
        return [ids[start:end].tobytes() for start, end in pairwise(bounds)]

    def encode(self, text: str | None) -> bytes:
        """Piece ids of one text."""
        return self.encode_all([text])[0]


def decode(ids: list[int], vocabulary: Vocabulary) -> str:
    """The text that was encoded, whatever merges were skipped."""
    return b"".join(map(vocabulary.contents.__getitem__, ids))[1:].decode("utf-8")


def _arrow_rows(rows: list[bytes]) -> pa.Array:
    offsets = np.cumsum([0, *(len(row) // 4 for row in rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(rows), np.int32))


def _groups(texts: list[str | None]) -> Iterator[list[str | None]]:
    """Runs of texts to encode together; a longer text than that is a run of its own."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text or "") > TOGETHER:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text or "")
    if group:
        yield group


_encoders: dict[str, Encoder] = {}


def worker_encoder(job: str, vocabulary: Broadcast, dropout: float, seed: int) -> Encoder:
    """The encoder of a job, kept by a worker from one task to the next."""
    if job not in _encoders:
        _encoders.clear()
        _encoders[job] = Encoder(vocabulary.value, dropout, seed)
    return _encoders[job]


def piece_ids(
    spark: SparkSession, vocabulary: Vocabulary, dropout: float = DROPOUT, seed: int = SEED
) -> Callable[[str], Column]:
    """A column function from texts to ``ids``, their pieces, and ``restored``.

    The latter says whether decoding the pieces gave the text back.
    """
    shared = spark.sparkContext.broadcast(vocabulary)
    job = uuid.uuid4().hex

    @F.arrow_udf(_PIECES)
    def encoded(texts: pa.Array) -> pa.Array:
        encoder = worker_encoder(job, shared, dropout, seed)
        known = texts.to_pylist()
        rows = [row for group in _groups(known) for row in encoder.encode_all(group)]
        restored = [
            decode(np.frombuffer(row, np.int32).tolist(), shared.value) == (text or "")
            for row, text in zip(rows, known, strict=True)
        ]
        return pa.StructArray.from_arrays([_arrow_rows(rows), pa.array(restored)], ["ids", "restored"])

    return encoded


def piece_text(spark: SparkSession, vocabulary: Vocabulary) -> Callable[[str], Column]:
    """A column function from arrays of piece ids back to texts."""
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf(T.StringType())
    def decoded(rows: pa.Array) -> pa.Array:
        return pa.array([decode(ids or [], shared.value) for ids in rows.to_pylist()], pa.string())

    return decoded


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Pieces of every row of ``docs`` (doc_id, text, ...).

    Returns doc_id, piece_ids, n_pieces and restored: whether decoding gives
    the text back. A null text counts as empty and has no pieces.
    """
    pieces = piece_ids(docs.sparkSession, vocabulary)("text")
    return docs.select("doc_id", pieces.alias("pieces")).select(
        "doc_id",
        F.col("pieces.ids").alias("piece_ids"),
        F.size("pieces.ids").cast("long").alias("n_pieces"),
        F.col("pieces.restored").alias("restored"),
    )
