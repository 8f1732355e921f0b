"""Encoding texts into the pieces of a SentencePiece model, and back.

A text is cut where no piece can cross. The distinct parts are segmented by a Viterbi search
in numpy: parts of equal length advance together, character by character; hashes of all
substrings that end there are looked up among the sorted hashes of the pieces, and the best
way to each place is kept with a pointer back.

The result is the segmentation with the highest sum of piece scores, as the library computes
for unigram models. A model trained by merging has ranks instead of scores; a piece of
rank r then scores the logarithm of its share by Zipf's law. Characters without a piece become
byte pieces, so decoding gives back every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velolake.llm import text as tx
from velolake.llm.codes import PartCodes, ragged

SPACE = "▁"
UNKNOWN_PENALTY = 10.0


class Pieces:
    """The pieces of a model file: their scores, sorted hashes and bytes."""

    def __init__(self, model_file: str):
        from sentencepiece import sentencepiece_model_pb2 as pb

        model = pb.ModelProto()
        with open(model_file, "rb") as f:
            model.ParseFromString(f.read())
        rules = model.normalizer_spec
        if rules.name != "identity" or not rules.add_dummy_prefix or rules.remove_extra_whitespaces or not model.trainer_spec.byte_fallback:
            raise ValueError(f"{model_file}: only models that keep texts as they are, with a leading space and byte pieces, are supported")
        kinds = pb.ModelProto.SentencePiece
        plain = [(i, p.piece, p.score) for i, p in enumerate(model.pieces) if p.type in (kinds.NORMAL, kinds.USER_DEFINED)]
        texts = [t for _, t, _ in plain]
        if any(SPACE in t.lstrip(SPACE) or len(t) > 1 and "\n" in t for t in texts):
            raise ValueError(f"{model_file}: a piece crosses a space or line end")
        scores = np.array([s for *_, s in plain], np.float64)
        if model.trainer_spec.model_type == pb.TrainerSpec.BPE:
            rank = np.empty(len(scores))
            rank[np.argsort(-scores, kind="stable")] = np.arange(len(scores))
            scores = -np.log((rank + 2.7) * np.log(len(scores)))
        self.longest = max(map(len, texts))
        keys = np.array([self._hashes(self._characters([t]))[0, 0, len(t) - 1] for t in texts], np.uint64)
        order = np.argsort(keys)
        self.keys, self.scores, self.ids = keys[order], scores[order], np.array([i for i, *_ in plain], np.int32)[order]
        self.unknown_score = scores.min() - UNKNOWN_PENALTY
        self.byte_ids = np.zeros(256, np.int32)
        written = []
        for i, p in enumerate(model.pieces):
            if p.type == kinds.BYTE:
                self.byte_ids[int(p.piece[1:-1], 16)] = i
                written.append(bytes([int(p.piece[1:-1], 16)]))
            else:
                written.append(p.piece.replace(SPACE, " ").encode() if p.type in (kinds.NORMAL, kinds.USER_DEFINED) else b"")
        self.bytes = np.frombuffer(b"".join(written), np.uint8)
        self.byte_sizes = np.array([len(w) for w in written], np.int64)
        self.byte_starts = np.cumsum(self.byte_sizes) - self.byte_sizes

    @staticmethod
    def _characters(words: list[str]) -> np.ndarray:
        """Character codes of words of one length, a row for each."""
        return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(words), -1)

    def _hashes(self, characters: np.ndarray, start: int = 0) -> np.ndarray:
        """[word, 0, n]: hash of the n + 1 characters from ``start`` on, as far as pieces reach."""
        reach = characters[:, start : start + self.longest].astype(np.uint64) + np.uint64(1)
        up, _ = tx.powers(self.longest)
        return tx.mixed(np.cumsum(tx.mixed(reach) * up[: reach.shape[1]], axis=1))[:, None, :]

    def _segment(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """For words of one length: ids by their last character, -1 for an unknown one, and how far back each reaches."""
        characters = self._characters(words)
        n, length = characters.shape
        best = np.full((n, length + 1), -np.inf)
        best[:, 0] = 0
        back, ids = np.zeros((n, length + 1), np.int16), np.full((n, length + 1), -1, np.int32)
        for start in range(length):
            keys = self._hashes(characters, start)[:, 0]
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            known = self.keys[at] == keys
            gains = np.where(known, self.scores[at], -np.inf)
            gains[:, 0] = np.where(known[:, 0], gains[:, 0], self.unknown_score)
            reached = best[:, start, None] + gains
            span = slice(start + 1, start + 1 + keys.shape[1])
            better = reached > best[:, span]
            best[:, span] = np.where(better, reached, best[:, span])
            back[:, span] = np.where(better, np.arange(1, keys.shape[1] + 1), back[:, span])
            ids[:, span] = np.where(better, np.where(known, self.ids[at], -1), ids[:, span])
        return ids, back

    def encode(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the parts in a row, and how many each part has."""
        found: list = [None] * len(parts)
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        for length in np.unique(lengths):
            same = np.flatnonzero(lengths == length)
            for chosen in np.array_split(same, -(-len(same) * length // (1 << 17))):
                words = [parts[i].replace(" ", SPACE) for i in chosen]
                ids, back = self._segment(words)
                place, row = np.full(len(words), length), np.arange(len(words))
                steps = []
                while len(row):
                    steps.append((row, place, ids[row, place]))
                    place = place - back[row, place]
                    row, place = row[place > 0], place[place > 0]
                row, place, own = (np.concatenate(x) for x in zip(*reversed(steps)))
                order = np.argsort(row, kind="stable")
                row, place, own = row[order], place[order], own[order]
                for i, a, b in zip(chosen, *(np.searchsorted(row, np.arange(len(words)), side) for side in ("left", "right"))):
                    found[i] = own[a:b]
                for w in np.unique(row[own < 0]):
                    mine = row == w
                    found[chosen[w]] = np.concatenate(
                        [self.byte_ids[list(words[w][p - 1].encode("utf-8", "replace"))] if x < 0 else [x] for x, p in zip(own[mine], place[mine])]
                    )
        return np.concatenate(found).astype(np.int32), np.fromiter(map(len, found), np.int64, len(found))


@lru_cache(maxsize=2)
def _codes(model_file: str) -> tuple[Pieces, PartCodes]:
    pieces = Pieces(model_file)
    return pieces, PartCodes(pieces.encode)


def _parts(part: tx.Texts) -> tuple[tx.Texts, np.ndarray, np.ndarray, np.ndarray]:
    """Texts with a space before each that isn't empty, cut before each run of spaces and around line ends."""
    filled = part.bounds[:-1] < part.bounds[1:]
    data = np.insert(part.data, part.bounds[:-1][filled], 32)
    bounds = part.bounds + np.concatenate([[0], np.cumsum(filled)])
    cut = np.zeros(len(data) + 1, bool)
    space, line = data == 32, data == 10
    cut[:-1] = space | line
    cut[1:-1] &= ~(space[1:] & space[:-1])
    cut[1:] |= line
    cut[bounds] = True
    cuts = np.flatnonzero(cut) if len(data) else np.zeros(1, np.int64)
    return tx.Texts(data, bounds), cuts[:-1], cuts[1:], np.searchsorted(cuts[:-1], bounds)


def _decoded(pieces: Pieces, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts in a row without their leading spaces, and where each begins."""
    sizes = pieces.byte_sizes[ids]
    data = pieces.bytes[ragged(pieces.byte_starts[ids], sizes)]
    ends = np.concatenate([[0], np.cumsum(sizes)])[bounds]
    filled = ends[:-1] < ends[1:]
    return np.delete(data, ends[:-1][filled]), ends - np.concatenate([[0], np.cumsum(filled)])


def encode_documents(docs: DataFrame, model_file: str, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids`` and ``restored`` (whether decoding gives the text back) of every row.

    An empty or null text has no ids. A text with the sign that stands for a space inside
    pieces (U+2581) comes back with spaces. ``model_file`` must exist on every executor.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, codes = _codes(model_file)
        for batch in batches:
            at = 0
            for part in tx.slices(batch.column("text"), lower=False):
                ids, bounds = codes.lay_out(*_parts(part))
                data, places = _decoded(pieces, ids, bounds)
                if np.array_equal(places, part.bounds) and np.array_equal(data, part.data):
                    restored = np.ones(len(part), bool)
                else:
                    restored = np.array([np.array_equal(data[a:b], part.data[c:d]) for a, b, c, d in zip(places, places[1:], part.bounds, part.bounds[1:])])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(part)), pa.array(np.diff(bounds)), pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids)), pa.array(restored)],
                    ["doc_id", "n_tokens", "ids", "restored"],
                )
                at += len(part)

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids array<int>, restored boolean")


def decode(ids: Column, model_file: str) -> Column:
    """The text of piece ids; empty for none or null. Bytes that are no UTF-8 become replacement characters."""

    @F.arrow_udf("string")
    def texts(column: pa.Array) -> pa.Array:
        pieces, _ = _codes(model_file)
        offsets = column.offsets.to_numpy().astype(np.int64)
        own = column.values.to_numpy(zero_copy_only=False)[offsets[0] : offsets[-1]]
        data, places = _decoded(pieces, own, offsets - offsets[0])
        raw = data.tobytes()
        return pa.array([raw[a:b].decode("utf-8", "replace") for a, b in zip(places.tolist(), places[1:].tolist())], pa.string())

    return texts(F.coalesce(ids, F.array().cast("array<int>")))
