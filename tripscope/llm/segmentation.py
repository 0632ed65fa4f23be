"""Sampled SentencePiece segmentations of documents, and the way back to text.

A text can be cut into vocabulary pieces in many ways: the paths of a lattice. At each position a piece
that fits is taken with a probability by its rank and length, so every path has a probability, and each
document gets its ``k`` most favoured paths after Gumbel noise, which is sampling without replacement.
Noise is drawn from the top: a set of paths with a common start has one perturbed maximum, known before
any of them is followed. A best-first search therefore opens the best set only, follows it to one complete
path, and puts back the sets that branch off along the way.

No piece goes on over a space or a line end, so words are followed independently, all words of many texts at once.
The pieces that fit are looked up for all characters at once too, one more character in each step.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from xxhash import xxh3_64_intdigest

from tripscope.llm.texts import MULTIPLIER, mixed, rows_of

SPACE = "▁"
#: A piece of rank r and n characters is taken with a weight of n ** LENGTH_POWER / (r + 100).
LENGTH_POWER = 6
#: Characters of text followed at once.
BLOCK = 1_000_000


class PieceLattice:
    """The pieces that can start at a position, by the longest start of a piece found there (its state)."""

    def __init__(self, path: str):
        self.processor = model = SentencePieceProcessor(model_file=path)
        pieces, spelled = {}, {}
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                spelled[int(piece[3:-1], 16)] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                pieces[piece] = i
        self.byte_ids = [spelled.get(b, model.unk_id()) for b in range(256)]
        if any(SPACE in piece.lstrip(SPACE) or "\n" in piece or piece[0] not in pieces for piece in pieces):
            raise ValueError(f"{path}: pieces go on over spaces or lines, or characters have no piece of their own")
        for byte in range(128):  # a character of one byte without a piece is spelled by one id
            pieces.setdefault(chr(byte), self.byte_ids[byte])
        starts = sorted({piece[:i] for piece in pieces for i in range(1, len(piece) + 1)})
        states = {start: state for state, start in enumerate(starts, 1)}
        sums, ids, sizes, chances = [1.0], [-1], [1], [1.0]  # state 0: a character to be spelled in bytes
        for start, state in states.items():
            fitting = [(pieces[start[:n]], n) for n in range(1, len(start) + 1) if start[:n] in pieces]
            weights = np.array([n ** LENGTH_POWER / (100 + min(-model.get_score(i), len(pieces))) for i, n in fitting])
            weights /= weights.sum()
            sums += [*(state + np.cumsum(weights)[:-1]), state + 1.0]
            ids += [i for i, _ in fitting]
            sizes += [n for _, n in fitting]
            chances += list(weights)
        #: Choices in the order of states: where each ends on the line of states, piece, size, probability.
        self.sums, self.ids, self.sizes, self.chances = map(np.array, (sums, ids, sizes, chances))
        self.logs = np.log(self.chances)
        self._link(states)

    def _link(self, states: dict[str, int]) -> None:
        """Tables from a character to its state, and from a state and the next character to a longer one."""
        longer = [start for start in states if len(start) > 1]
        letters = {letter: i for i, letter in enumerate(sorted({start[-1] for start in longer}), 1)}
        rows = {state: i for i, state in enumerate(sorted({states[start[:-1]] for start in longer}), 1)}
        self.first, self.letters = np.zeros((2, 0x110000), np.int32)
        for start, state in states.items():
            if len(start) == 1:
                self.first[ord(start)] = state
        for letter, i in letters.items():
            self.letters[ord(letter)] = i
        self.rows = np.zeros(len(states) + 1, np.int32)
        self.rows[list(rows)] = list(rows.values())
        self.longer = np.zeros((len(rows) + 1, len(letters) + 1), np.int32)
        for start in longer:
            self.longer[rows[states[start[:-1]]], letters[start[-1]]] = states[start]

    def states_of(self, chars: np.ndarray) -> np.ndarray:
        """The state at each character; the last character must be a line end."""
        found, letters = self.first[chars], self.letters[chars]
        going, size = np.flatnonzero(self.rows[found]), 1
        while len(going):
            longer = self.longer[self.rows[found[going]], letters[going + size]]
            going, longer = going[longer > 0], longer[longer > 0]
            found[going] = longer
            size += 1
        return found

    def choose(self, state: np.ndarray, chance: np.ndarray) -> np.ndarray:
        return np.minimum(np.searchsorted(self.sums, state + chance, "right"), len(self.sums) - 1)

    def walk(self, states: np.ndarray, starts: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """One random path through every word: the choice at each position it touches, else -1."""
        found = np.full(len(states), -1, np.int32)
        place, end = starts[:-1], starts[1:]
        while len(place):
            choice = self.choose(states[place], _chance(keys, place - starts[0]))
            found[place] = choice
            place = place + self.sizes[choice]
            going = place < end
            place, end, keys = place[going], end[going], keys[going]
        return found

    def spelled(self, text: str, places: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """``ids`` with the bytes of characters that no piece has."""
        if (ids >= 0).all():
            return ids
        return np.concatenate([[i] if i >= 0 else [self.byte_ids[b] for b in text[place].encode()]
                               for place, i in zip(places.tolist(), ids.tolist())])

    def samples(self, texts: list[str], seeds: list[int], k: int) -> Iterator[list[tuple[np.ndarray, float, float]]]:
        """For each text up to ``k`` segmentations: ids, log-probability and log-probability of inclusion."""
        texts = [self.processor.normalize(text) for text in texts]
        bounds = np.cumsum([0, *map(len, texts)])
        chars = np.frombuffer("".join([f"{text}\n" for text in texts]).encode("utf-32-le"), np.uint32)
        ends = bounds[1:] + np.arange(len(texts))
        states, chars = np.delete(self.states_of(chars), ends), np.delete(chars, ends)
        space, line = chars == ord(SPACE), chars == ord("\n")
        starting = np.zeros(len(chars) + 1, bool)
        starting[1:-1] = (space[1:] & ~space[:-1]) | (line[1:] != line[:-1])
        starting[bounds] = True
        starts = np.flatnonzero(starting)
        counts = np.diff(np.searchsorted(starts, bounds))
        first = np.repeat(bounds[:-1], counts)  # so that noise depends on places within a text
        keys = np.repeat(np.array(seeds, np.uint64), counts) - first.astype(np.uint64) * MULTIPLIER
        walks = [self.walk(states, starts, keys + mixed(np.uint64([turn]))) for turn in range(k)]
        for text, seed, start, end in zip(texts, seeds, bounds, bounds[1:]):
            own = starts[np.searchsorted(starts, start):np.searchsorted(starts, end, "right")] - start
            yield self._best(text, states[start:end], own, [walk[start:end] for walk in walks], seed)

    def _best(self, text: str, states: np.ndarray, starts: np.ndarray, walks: list[np.ndarray],
              seed: int) -> list[tuple[np.ndarray, float, float]]:
        noise = np.random.default_rng(seed)
        # sets of paths: perturbed maximum, then the path they leave, where, and the choices ruled out there
        waiting = [(-float(noise.gumbel()), 0, None, 0, ())]
        found, least, number = [], -np.inf, 0
        while waiting:
            top, _, old, step, barred = heapq.heappop(waiting)
            if len(found) == len(walks):
                least = -top
                break
            fresh = walks[len(found)]
            if old is None:
                places = np.flatnonzero(fresh >= 0)
                choices = fresh[places]
            else:
                places, choices = self._branch(states, starts, fresh, *old, step, barred, noise)
            logs = np.concatenate([[0.0], np.cumsum(self.logs[choices])])
            found.append((self.spelled(text, places, self.ids[choices]), float(logs[-1])))
            rest = 1 - self.chances[choices[step:]]
            if barred:
                rest[0] -= self.chances[list(barred)].sum()
            steps = np.flatnonzero(rest > 1e-12)
            sets = logs[step + steps] + np.log(rest[steps])
            maxima = sets - np.log(np.exp(np.minimum(sets + top, 700)) + noise.exponential(size=len(sets)))
            for i in np.argsort(-maxima)[:len(walks)]:
                number, at = number + 1, int(steps[i])
                more = (*(barred if at == 0 else ()), int(choices[step + at]))
                heapq.heappush(waiting, (-float(maxima[i]), number, (places, choices), step + at, more))
        return [(ids, log, _inclusion(log - least)) for ids, log in found]

    def _branch(self, states: np.ndarray, starts: np.ndarray, fresh: np.ndarray, places: np.ndarray,
                choices: np.ndarray, step: int, barred: tuple[int, ...], noise: np.random.Generator) -> tuple:
        """The old path up to ``step``, another choice there, and new ones behind it."""
        place = int(places[step])
        end = int(starts[np.searchsorted(starts, place, "right")])
        low, high = np.searchsorted(self.sums, [states[place], states[place] + 1], "right")
        open_choices = np.setdiff1d(np.arange(low, high), barred)
        chances = self.chances[open_choices]
        choice = int(noise.choice(open_choices, p=chances / chances.sum()))
        new_places, new_choices = [place], [choice]
        while (place := place + int(self.sizes[choice])) < end:
            choice = int(self.choose(states[place], noise.random()))
            new_places.append(place)
            new_choices.append(choice)
        behind = end + np.flatnonzero(fresh[end:] >= 0)
        return (np.concatenate([places[:step], new_places, behind]).astype(np.int64),
                np.concatenate([choices[:step], new_choices, fresh[behind]]).astype(np.int64))


def _chance(keys: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Uniform numbers from 0 to 1 that depend on key and place only."""
    return (mixed(keys + places.astype(np.uint64) * MULTIPLIER) >> np.uint64(11)) * 2.0 ** -53


def _inclusion(excess: float) -> float:
    """log(1 - exp(-exp(excess))): how likely a path beats the best one left out."""
    return excess if excess < -30 else float(np.log(-np.expm1(-np.exp(min(excess, 700)))))


@lru_cache(maxsize=2)
def lattice(path: str) -> PieceLattice:
    """The lattice of the model in ``path``, loaded once by each Python process."""
    return PieceLattice(path)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of about ``BLOCK`` characters."""
    for batch in batches:
        start = size = 0
        for row, length in enumerate(batch.column(2).to_pylist()):
            size += length or 0
            if size >= BLOCK:
                yield batch.slice(start, row + 1 - start)
                start, size = row + 1, 0
        if start < batch.num_rows:
            yield batch.slice(start)


def _segmented(batches: Iterator[pa.RecordBatch], model: str, k: int, seed: int) -> Iterator[pa.RecordBatch]:
    pieces = lattice(model)
    for batch in _blocks(batches):
        keys, texts = zip(*[(xxh3_64_intdigest(str(doc_id), seed), text or "")
                            for doc_id, text in rows_of(batch, "doc_id", "text")])
        samples = list(pieces.samples(list(texts), list(keys), k))
        found = [sample for text in samples for sample in text]
        counts = [len(text) for text in samples]
        offsets = np.cumsum([0, *[len(ids) for ids, _, _ in found]])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(np.repeat(np.arange(len(counts)), counts))),
             pa.array(np.concatenate([np.arange(1, n + 1) for n in counts]).astype(np.int32)),
             pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                      pa.array(np.concatenate([ids for ids, _, _ in found]).astype(np.int32))),
             pa.array([log for _, log, _ in found], pa.float64()),
             pa.array([inclusion for _, _, inclusion in found], pa.float64())],
            names=["doc_id", "sample", "ids", "log_probability", "log_inclusion"])


def sample_segmentations(documents: DataFrame, model: str, k: int = 2, seed: int = 0,
                         decoded: bool = False) -> DataFrame:
    """Up to ``k`` different segmentations of every whole text, the most favoured first.

    ``model`` is a SentencePiece model file that every executor can read. ``log_inclusion`` is the log of
    the probability that a segmentation is among the ``k``, given the noise of the best one left out. The
    noise depends on doc_id and ``seed`` only, so reruns and repeated rows agree. Texts that are NULL or
    empty have one segmentation, without pieces; a text with fewer than ``k`` ways has them all.
    ``decoded`` adds the text that each segmentation gives back, as ``decode_pieces`` does, in the same pass.
    """
    kind = dict(documents.dtypes)["doc_id"]
    types = f"doc_id {kind}, sample int, ids array<int>, log_probability double, log_inclusion double"
    texts = documents.select("doc_id", "text", F.length("text").alias("size"))
    if decoded:
        return texts.mapInArrow(lambda batches: _decoded(_segmented(batches, model, k, seed), model),
                                f"{types}, decoded string")
    return texts.mapInArrow(lambda batches: _segmented(batches, model, k, seed), types)


def _decoded(batches: Iterator[pa.RecordBatch], model: str) -> Iterator[pa.RecordBatch]:
    processor = lattice(model).processor
    for batch in batches:
        ids = batch.column(batch.schema.get_field_index("ids"))
        pieces, bounds = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_numpy()
        texts = [processor.decode(pieces[start:end].tolist()) for start, end in zip(bounds, bounds[1:])]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                         names=[*batch.schema.names, "decoded"])


def decode_pieces(segmented: DataFrame, model: str) -> DataFrame:
    """``segmented`` with the text of its piece ids (column ``ids``) as ``decoded``; NULL ids give no text."""
    rest = segmented.drop("decoded")
    types = ", ".join(f"`{name}` {kind}" for name, kind in rest.dtypes)
    return rest.mapInArrow(lambda batches: _decoded(batches, model), f"{types}, decoded string")
