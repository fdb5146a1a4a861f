"""Sampled SentencePiece segmentations without replacement, and decoding.

A text has many segmentations into vocabulary pieces, each with a probability. Adding
independent Gumbel noise to every log-probability and taking the ``k`` largest sums draws
``k`` distinct segmentations. They are found by A* search over the lattice: the bound of a
set of segmentations is the largest perturbed value in it, drawn directly for the set as a
whole, so the search only opens sets that hold a result.

Words and runs of blanks start a unit of text of their own, as does every line break, and no
piece of the vocabulary reaches over such a start. The lattices of equal units are therefore
built once per batch, and all texts of a batch advance together. A unit may be of any length.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.wordhash import _tables, mix, ragged, slices, span_hashes, text_bytes

SLICE_BYTES = 1 << 18
DECODED_ROWS = 256  # rows spelled at a time
BYTE_LOG_PROB = -16.0  # of a piece that stands for a single byte
MARK = "\N{LOWER ONE EIGHTH BLOCK}"


@functools.cache
def piece_texts(path: str) -> list[bytes]:
    """What each piece of a vocabulary file spells; pieces that are never sampled spell nothing."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [b""] * model.get_piece_size()
    for i in range(len(texts)):
        if model.is_byte(i):
            texts[i] = bytes([int(model.id_to_piece(i)[1:-1], 16)])
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            text = model.id_to_piece(i).replace(MARK, " ").encode()
            if not text.strip(b" ") or b" " not in text[1:]:
                texts[i] = text
    return texts


class PieceTable:
    """Vocabulary pieces as byte strings with log-probabilities, found by hash.

    The vocabulary file ranks its pieces; as frequencies of words do, their probabilities
    follow Zipf's law: the piece of rank r has a weight of 1 / (r + 3).
    """

    def __init__(self, path: str, smoothing: float):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.texts = piece_texts(path)
        ids: dict[bytes, int] = {}
        logs = np.full(len(self.texts), BYTE_LOG_PROB)
        self.byte_ids = np.zeros(256, np.int32)
        for i, text in enumerate(self.texts):
            if model.is_byte(i):
                self.byte_ids[text[0]] = i
            elif text:
                ids[text] = i
                logs[i] = -math.log(3 - model.get_score(i))
        self.weights = np.exp(smoothing * logs)
        self.longest = max(map(len, ids), default=1)
        self.gain = math.exp(-smoothing * BYTE_LOG_PROB / 2)  # for each byte, so that products stay near 1
        # Every prefix of a piece has an entry, so that a search can stop early; -1: no piece.
        entries = {text[:n]: -1 for text in ids for n in range(1, len(text))} | ids
        raw = np.frombuffer(b"".join(entries), np.uint8)
        ends = np.cumsum([len(x) for x in entries])
        keys = span_hashes(raw, np.concatenate([[0], ends[:-1]]), ends)
        values = np.fromiter(entries.values(), np.int32, len(entries))
        # Entries that share a slot with another one move on to a further table.
        self.tables = []
        bits = max(10, (8 * len(keys)).bit_length())
        while len(keys):
            slot = self._slot(keys, bits, len(self.tables))
            first = np.unique(slot, return_index=True)[1]
            key, value = np.zeros(1 << bits, np.uint64), np.full(1 << bits, -2, np.int32)
            key[slot[first]], value[slot[first]] = keys[first], values[first]
            self.tables.append((bits, key, value))
            keys, values = np.delete(keys, first), np.delete(values, first)

    @staticmethod
    def _slot(keys: np.ndarray, bits: int, level: int) -> np.ndarray:
        return ((keys >> np.uint64(7 * level)) & np.uint64((1 << bits) - 1)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Piece id, -1 for a mere prefix, -2 for neither."""
        out = np.full(len(keys), -2, np.int32)
        for level, (bits, key, value) in enumerate(self.tables):
            slot = self._slot(keys, bits, level)
            out = np.where(key[slot] == keys, value[slot], out)
        return out


class Lattices:
    """The lattices of distinct units. Node ``i`` is a byte position of the units laid end
    to end; its edges are ``first[i]`` to ``first[i + 1] - 1``, each with a piece, a target
    and the probability of leaving the node by it."""

    def __init__(self, pieces: PieceTable, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        n = len(raw)
        stop = np.repeat(ends, ends - starts)
        power, inverse = _tables(n + 1)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * power[:n], out=total[1:])
        nodes, length = np.arange(n), 1
        # Every node has an edge for its single byte and one for each piece starting there.
        found_at, count = [(nodes, pieces.byte_ids[raw])], np.ones(n, np.int64)
        while len(nodes):
            found = pieces.find(mix((total[nodes + length] - total[nodes]) * inverse[nodes]))
            piece = found >= 0
            found_at.append((nodes[piece], found[piece]))
            count[nodes[piece]] += 1
            length += 1
            nodes = nodes[(found > -2) & (nodes + length <= stop[nodes])]
        self.first = np.concatenate([[0], np.cumsum(count)])
        self.piece, self.target = np.empty(self.first[-1], np.int32), np.empty(self.first[-1], np.int64)
        free = self.first[:-1].copy()
        for length, (nodes, ids) in enumerate(found_at):
            edge = free[nodes]
            self.piece[edge], self.target[edge] = ids, nodes + max(1, length)
            free[nodes] += 1
        source = np.repeat(np.arange(n), count)
        self.ends = np.zeros(n + 1, bool)
        self.ends[ends] = True
        # Weight of all ways from a node to its unit's end, longest distance last. Only ratios
        # count, so the nodes still in reach are rescaled before products leave the range of floats.
        weight = pieces.weights[self.piece] * pieces.gain ** (self.target - source)
        ahead, left = np.ones(n + 1), stop - np.arange(n)
        left = left.astype(np.min_scalar_type(int(left.max(initial=0))))  # narrow numbers sort faster
        block = max(32, pieces.longest)
        by_left = np.argsort(left, kind="stable")
        bounds = np.concatenate([[0], np.cumsum(np.bincount(left))])
        leave = np.zeros(len(weight))
        for distance, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
            these = by_left[a:b]
            if len(these):
                sizes = self.first[these + 1] - self.first[these]
                edges = ragged(self.first[these], sizes)
                to = self.target[edges]
                mass = weight[edges] * np.where(self.ends[to], 1.0, ahead[np.minimum(to, n)])
                at = np.cumsum(sizes) - sizes
                sums = np.add.reduceat(mass, at)
                leave[edges] = mass / np.repeat(sums, sizes)
                ahead[these] = sums
                if distance and distance % block == 0:
                    ahead[these[:, None] + np.arange(block)] /= sums[:, None]
        self.leave = leave
        running = np.cumsum(leave)
        self.upto = running - np.repeat((running - leave)[self.first[:-1]], np.diff(self.first)) if n else running

    def step(self, nodes: np.ndarray, draw: np.ndarray) -> np.ndarray:
        """The edge that each uniform draw picks at its node."""
        edge = self.first[nodes]
        last = self.first[nodes + 1] - 1
        going = np.flatnonzero((edge < last) & (self.upto[edge] < draw))
        while len(going):
            edge[going] += 1
            going = going[(edge[going] < last[going]) & (self.upto[edge[going]] < draw[going])]
        return edge


def _uniform(seed: np.ndarray, purpose: int, place: np.ndarray) -> np.ndarray:
    """A number in (0, 1) that depends on nothing but its arguments."""
    h = mix(mix(seed + np.uint64(purpose)) + place.astype(np.uint64))
    return ((h >> np.uint64(12)).astype(np.float64) + 0.5) / float(1 << 52)


def _below(log_mass: np.ndarray, bound: np.ndarray, draw: np.ndarray) -> np.ndarray:
    """The largest perturbed value in a set of the given log-probability, given a bound."""
    return log_mass - np.log(np.exp(np.minimum(log_mass - bound, 700)) - np.log(draw))


class _Path:
    """One segmentation of every text, and the bounds of the sets that branch off it."""

    def __init__(self, edges, offsets, bounds, log_prob, value):
        self.edges, self.offsets, self.bounds = edges, offsets, bounds
        self.log_prob, self.value = log_prob, value


class Sampler:
    def __init__(self, path: str, smoothing: float):
        self.pieces = PieceTable(path, smoothing)

    def sample(self, column: pa.Array, seeds: np.ndarray, k: int) -> list[dict]:
        """For each rank below ``k``: ids back to back with offsets, log-probability and
        inclusion score per text; texts with fewer segmentations have no ids there."""
        raw, offsets = text_bytes(column)
        n = len(offsets) - 1
        # A blank before each text lets its first word use the pieces of other words.
        raw, offsets = np.insert(raw, offsets[:-1], 0x20), offsets + np.arange(n + 1)
        cut = np.zeros(len(raw) + 1, bool)
        cut[offsets] = True
        blank = raw == 0x20
        cut[:-1] |= raw == 0x0A
        cut[:-1] |= blank & ~np.append(False, blank[:-1])
        starts = np.flatnonzero(cut)[:-1]
        sizes = np.diff(np.append(starts, len(raw)))
        unique, example, unit = np.unique(span_hashes(raw, starts, starts + sizes), return_index=True, return_inverse=True)
        ends = np.cumsum(sizes[example])
        begins = ends - sizes[example]
        lattice = Lattices(self.pieces, raw[ragged(starts[example], sizes[example])], begins, ends)
        self.lattice, self.unit_at = lattice, begins[unit]
        self.starts, self.offsets, self.seeds = starts, offsets, seeds
        # Where each byte of the batch lies in the lattices.
        texts = np.arange(n)
        top = -np.log(-np.log(_uniform(seeds, 1, np.zeros(n))))
        paths = [self._complete(0, texts, offsets[:-1], np.zeros(n), top, np.full(n, -1))]
        gone: list[dict[int, list[int]]] = [{}]
        for rank in range(1, k):
            paths.append(self._branch(rank, paths, gone))
        return self._results(paths, n)

    def _complete(self, rank, texts, places, log_prob, value, first_edge):
        """Draw the rest of a segmentation from a byte position on, for each text listed.
        ``first_edge`` fixes the first edge where it is not negative."""
        lat, unit_of = self.lattice, np.searchsorted(self.starts, places, "right") - 1
        last_unit = np.searchsorted(self.starts, self.offsets[texts + 1], "left")
        # All units of a text are independent of each other: walk through them at once.
        count = last_unit - unit_of
        owner = np.repeat(np.arange(len(texts)), count)
        unit = ragged(unit_of, count)
        place = self.starts[unit]
        head = np.cumsum(count) - count
        place[head] = places
        node = self.unit_at[unit] + place - self.starts[unit]
        walker, steps = np.arange(len(unit)), []
        forced = np.full(len(unit), -1)
        forced[head] = first_edge
        length = np.zeros(len(unit), np.int64)
        while len(walker):
            draw = _uniform(self.seeds[texts[owner[walker]]], 2 * rank + 2, place - self.offsets[texts[owner[walker]]])
            edge = lat.step(node, draw)
            if not steps:
                edge = np.where(forced >= 0, forced, edge)
            steps.append((walker, edge, place))
            length[walker] += 1
            place = place + lat.target[edge] - node
            node = lat.target[edge]
            going = ~lat.ends[node]
            walker, node, place = walker[going], node[going], place[going]
        at = np.cumsum(length) - length
        edges, where = np.empty(length.sum(), np.int64), np.empty(length.sum(), np.int64)
        for i, (w, e, p) in enumerate(steps):
            edges[at[w] + i], where[at[w] + i] = e, p
        sizes = np.bincount(owner, length, len(texts)).astype(np.int64)
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        text = np.repeat(np.arange(len(texts)), sizes)
        prob = lat.leave[edges].copy()
        fixed = first_edge >= 0
        prob[offsets[:-1][fixed]] = 1.0  # its probability is part of log_prob already
        logs = np.log(prob)
        total = np.cumsum(logs)
        before = total - logs - np.repeat((total - logs)[offsets[:-1]], sizes) + log_prob[text]
        with np.errstate(divide="ignore"):
            rest = before + np.log(np.maximum(1 - prob, 0))
        rest[prob > 1 - 1e-12] = -np.inf
        draw = _uniform(self.seeds[texts[text]], 2 * rank + 3, where - self.offsets[texts[text]])
        bounds = np.where(np.isfinite(rest), _below(np.where(np.isfinite(rest), rest, 0), value[text], draw), -np.inf)
        path = _Path(edges, offsets, bounds, before[offsets[1:] - 1] + logs[offsets[1:] - 1], value)
        path.texts, path.where, path.before = texts, where, before
        path.extra = {}
        return path

    def _best(self, paths):
        """Per text the highest bound among all sets that are still closed."""
        n = len(self.seeds)
        value, which, index = np.full(n, -np.inf), np.zeros(n, np.int64), np.zeros(n, np.int64)
        for p, path in enumerate(paths):
            if not len(path.texts):
                continue
            top = np.maximum.reduceat(path.bounds, path.offsets[:-1])
            hit = path.bounds == np.repeat(top, np.diff(path.offsets))
            spots = np.flatnonzero(hit)
            row = np.searchsorted(path.offsets, spots, "right") - 1
            spot = np.zeros(len(path.texts), np.int64)
            spot[row[::-1]] = spots[::-1]
            better = top > value[path.texts]
            texts = path.texts[better]
            value[texts], which[texts], index[texts] = top[better], p, spot[better]
        return value, which, index

    def _branch(self, rank, paths, gone):
        """The next segmentation of each text: open the closed set with the highest bound,
        pick one of its edges and complete it."""
        lat = self.lattice
        value, which, index = self._best(paths)
        texts = np.flatnonzero(np.isfinite(value))
        draws = _uniform(self.seeds[texts], 1000 + rank, np.zeros(len(texts)))
        places, logs, chosen, again = (np.empty(len(texts), t) for t in (np.int64, float, np.int64, float))
        closed = {}
        for j, (text, draw) in enumerate(zip(texts.tolist(), draws.tolist())):
            path, i = paths[which[text]], int(index[text])
            edge = int(path.edges[i])
            node = int(np.searchsorted(lat.first, edge, "right")) - 1
            taken = path.extra.get(i, []) + [edge]
            edges = [e for e in range(lat.first[node], lat.first[node + 1]) if e not in taken]
            mass = lat.leave[edges]
            pick = min(int(np.searchsorted(np.cumsum(mass), draw * mass.sum())), len(edges) - 1)
            left = mass.sum() - mass[pick]
            before = path.before[i] if i not in path.extra else path.extra_before[i]
            places[j], chosen[j], logs[j] = path.where[i], edges[pick], before + math.log(mass[pick])
            again[j] = before + math.log(left) if len(edges) > 1 and left > 1e-300 else -np.inf
            closed[j] = (taken, before)
            path.bounds[i] = -np.inf
        path = self._complete(rank, texts, places, logs, value[texts], chosen)
        path.extra_before = {}
        spread = _uniform(self.seeds[texts], 2000 + rank, np.zeros(len(texts)))
        for j, (taken, before) in closed.items():
            i = int(path.offsets[j])
            path.extra[i], path.extra_before[i] = taken, before
            if np.isfinite(again[j]):
                path.bounds[i] = _below(again[j:j + 1], value[texts[j]], spread[j:j + 1])[0]
        path.source = which[texts], index[texts]
        return path

    def _results(self, paths, n) -> list[dict]:
        threshold = self._best(paths)[0]
        out = []
        for rank, path in enumerate(paths):
            ids = self.lattice.piece[path.edges]
            if rank:  # the part before the branch is that of the path it left
                sources, spots = path.source
                heads = []
                for text, p, i in zip(path.texts.tolist(), sources.tolist(), spots.tolist()):
                    row = int(np.searchsorted(paths[p].texts, text))
                    start = int(paths[p].offsets[row])
                    heads.append(np.concatenate([out[p]["heads"][row], out[p]["own"][start:i]]))
                own = ids
                sizes = np.diff(path.offsets)
                ids = np.concatenate([x for j in range(len(heads)) for x in
                                      (heads[j], own[path.offsets[j]:path.offsets[j + 1]])] or [np.zeros(0, np.int32)])
                offsets = np.concatenate([[0], np.cumsum(sizes + np.array([len(h) for h in heads], np.int64))])
            else:
                own, offsets, heads = ids, path.offsets, [np.zeros(0, np.int32)] * n
            score = -np.expm1(-np.exp(np.minimum(path.log_prob - threshold[path.texts], 700)))
            out.append({"texts": path.texts, "ids": ids, "offsets": offsets, "log_prob": path.log_prob,
                        "inclusion": score, "own": own, "heads": heads})
        return out


_SAMPLERS: dict[tuple, Sampler] = {}


def sampler(path: str, smoothing: float) -> Sampler:
    """The sampler of a vocabulary file, kept for the life of the Python worker."""
    if (path, smoothing) not in _SAMPLERS:
        _SAMPLERS[path, smoothing] = Sampler(path, smoothing)
    return _SAMPLERS[path, smoothing]


def sample_segmentations(docs: DataFrame, model_path: str, k: int = 2, smoothing: float = 0.5, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """Up to ``k`` distinct segmentations of every text, drawn without replacement.

    Columns: the id, ``rank`` (0 for the highest perturbed value), ``ids``, ``log_prob`` and
    ``inclusion``, the probability that a draw with the same threshold includes this
    segmentation. Draws depend on the row's id and text alone, so equal rows get equal
    results in any run. ``smoothing`` below 1 flattens the distribution. A NULL or empty
    text has only a few segmentations of the blank that precedes every text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, limit=SLICE_BYTES):
                seeds = mix(piece.column("seed").to_numpy().view(np.uint64))
                for rank, found in enumerate(sampler(model_path, smoothing).sample(piece.column("text"), seeds, k)):
                    rows = len(found["texts"])
                    yield pa.RecordBatch.from_arrays([
                        piece.column("id").take(pa.array(found["texts"])), pa.array(np.full(rows, rank, np.int32)),
                        pa.ListArray.from_arrays(pa.array(found["offsets"].astype(np.int32)), pa.array(found["ids"].astype(np.int32))),
                        pa.array(found["log_prob"]), pa.array(found["inclusion"]),
                    ], ["id", "rank", "ids", "log_prob", "inclusion"])

    kind = dict(docs.dtypes)[id_col]
    return (docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(id_col), F.col(text_col)).alias("seed"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {kind}, rank int, ids array<int>, log_prob double, inclusion double")
            .withColumnRenamed("id", id_col))


def decode(encoded: DataFrame, model_path: str, ids_col: str = "ids") -> DataFrame:
    """Adds ``text``, the text that the ids spell."""

    @F.arrow_udf("string")
    def spell(ids: pa.Array) -> pa.Array:
        pieces, texts = pa.array(piece_texts(model_path), pa.binary()), []
        for at in range(0, len(ids), DECODED_ROWS):
            rows = ids.slice(at, DECODED_ROWS)
            offsets = pa.compute.subtract(rows.offsets, rows.offsets[0])
            spelled = pa.compute.binary_join(pa.ListArray.from_arrays(offsets, pieces.take(rows.flatten())), b"")
            texts += [text[1:].decode("utf-8", "replace") if valid else None
                      for text, valid in zip(spelled.to_pylist(), rows.is_valid().to_pylist())]
        return pa.array(texts, pa.string())

    return encoded.withColumn("text", spell(ids_col))
