"""Sampled SentencePiece segmentations of texts, and decoding them.

All ways to cut a text into pieces of the vocabulary form a lattice in which each
way has a probability.  ``sample_pieces`` draws several different ones without
replacement by the Gumbel top-k rule: it finds those whose log probability plus
Gumbel noise is largest, without listing any others.  The search keeps regions of
the lattice, each a start of a segmentation with the next pieces ruled out, by the
largest noisy value in them.  It takes the best region, draws the segmentation
that reaches this value and splits the rest of the region along its pieces.

Pieces never reach over a space, so the lattice of a text is that of its words in a
row, and each different word is prepared once for many texts.
"""

from __future__ import annotations

import itertools
import os
import re
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import MULTIPLIER, mix, texts

MODEL = "piece_bpe_32k.model"
SAMPLES = 2
SEED = 7
PREPARED = 3_000_000  # bytes of text whose words are prepared together
SPACE = "▁"
WORD = re.compile(rb" *[^ ]+| +")


class Vocabulary:
    """Pieces by the hash of their characters, with log probabilities.

    Models trained by merging pairs store the rank of a piece; its probability
    is then taken to fall with the rank, as word frequencies do.
    """

    def __init__(self, path: str):
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.pieces = [model.id_to_piece(i) for i in range(len(model))]
        self.bytes = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.spelled = np.array([p.encode() for p in self.pieces], object)
        for b, i in enumerate(self.bytes.tolist()):
            self.spelled[i] = bytes([b])
        scores = np.array([model.get_score(i) for i in ids])
        scores[scores < -1e8] = scores[scores > -1e8].min()
        if (scores == np.round(scores)).all():
            scores = -np.log(3 - scores)
        self.longest = max(len(self.pieces[i]) for i in ids)
        begun = [self.hashed(self.pieces[i]) for i in ids]
        hashes = mix(np.array([h[-1] for h in begun], np.uint64))
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], np.array(ids, np.int32)[order]
        self.scores = (scores - np.log(np.exp(scores).sum()))[order]
        self.unknown = self.scores.min() - 10
        self.maybe, self.goes_on = np.zeros((2, 1 << 22), bool)
        self.maybe[hashes >> np.uint64(42)] = True
        self.near = np.searchsorted(self.hashes >> np.uint64(46), np.arange(1 << 18)).astype(np.int32)
        self.goes_on[mix(np.array([x for h in begun for x in h[:-1]], np.uint64)) >> np.uint64(42)] = True

    @staticmethod
    def hashed(piece: str) -> list[int]:
        """The hash of every beginning of a piece, the whole piece last."""
        return list(itertools.accumulate(piece, lambda h, c: (h * int(MULTIPLIER) + ord(c) + 1) & 0xFFFFFFFFFFFFFFFF,
                                         initial=0))[1:]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each hash among the pieces, -1 if it has none."""
        place = self.near[keys >> np.uint64(46)]  # few pieces share the first bits
        below = np.flatnonzero(self.hashes[np.minimum(place, len(self.hashes) - 1)] < keys)
        while len(below):
            place[below] += 1
            below = below[place[below] < len(self.hashes)]
            below = below[self.hashes[place[below]] < keys[below]]
        place[place == len(self.hashes)] = -1
        return np.where(self.hashes[place] == keys, place, -1)

    def decode(self, ids: np.ndarray) -> str:
        """The text that pieces spell."""
        text = b"".join(self.spelled[ids].tolist())
        return text.replace(SPACE.encode(), b" ").decode(errors="replace")[1:]


class Lattice:
    """The pieces of many words: for each character the pieces that start there,
    shortest first, with their chance among all segmentations of the word.

    Few of the possible lengths are pieces, so those there are lie in flat arrays;
    ``first`` and ``options`` say where a character's are and how many.
    """

    def __init__(self, vocabulary: Vocabulary, words: list[bytes]):
        decoded = [w.decode(errors="replace") for w in words]
        self.characters = np.frombuffer("".join(decoded).replace(" ", SPACE).encode("utf-32-le"), np.uint32)
        n, self.longest = len(self.characters), vocabulary.longest
        lengths = np.fromiter(map(len, decoded), np.int64, len(words))
        self.ends = np.cumsum(lengths)
        left = np.repeat(self.ends, lengths) - np.arange(n)
        self.options, found = np.zeros(n, np.int32), []
        h, at = np.zeros(n, np.uint64), np.arange(n)
        for k in range(self.longest):
            h = h * MULTIPLIER + self.characters[at + k] + np.uint64(1)
            key = mix(h)
            some = np.flatnonzero(vocabulary.maybe[key >> np.uint64(42)])
            place = vocabulary.find(key[some])
            some, place = some[place >= 0], place[place >= 0]
            if k == 0:  # every character is a piece, if only one spelled in bytes
                places = np.full(n, -1, np.int32)
                places[some] = place
                some, place = at, places
            found.append((at[some], self.options[at[some]], place))
            self.options[at[some]] += 1
            more = np.flatnonzero(vocabulary.goes_on[key >> np.uint64(42)] & (left[at] > k + 1))
            h, at = h[more], at[more]
        # Characters with as many left in their word lie together, those at the ends of words first.
        order = np.argsort(left.astype(np.uint16) if left.max(initial=0) < 1 << 16 else left, kind="stable")
        options = self.options[order]
        firsts = np.cumsum(options, dtype=np.int32) - options
        self.first = np.empty(n, np.int32)
        self.first[order] = firsts
        self.ids = np.empty(options.sum(), np.int32)
        self.lengths, score = np.empty(len(self.ids), np.int8), np.empty(len(self.ids), np.float32)
        for k, (start, rank, place) in enumerate(found):
            to = self.first[start] + rank
            self.ids[to] = np.where(place < 0, -1, vocabulary.ids[place])
            self.lengths[to] = k + 1
            score[to] = np.where(place < 0, vocabulary.unknown, vocabulary.scores[place])
        del found
        total = np.zeros(n + self.longest, np.float32)  # log of all ways from a character to the end of its word
        cuts = np.searchsorted(left[order], np.arange(1, left.max(initial=0) + 2))
        for k in range(1, len(cuts)):
            at, many, begin = (x[cuts[k - 1]:cuts[k]] for x in (order, options, firsts))
            if not len(at):
                continue
            here, row = slice(begin[0], begin[-1] + many[-1]), np.repeat(np.arange(len(at)), many)
            length = self.lengths[here]
            ways = score[here] + np.where(length < k, total[at[row] + length], 0)
            top = np.maximum.reduceat(ways, begin - begin[0])
            shares = np.zeros((len(at), min(k, self.longest)), np.float32)
            shares[row, length - 1] = np.exp(ways - top[row])
            total[at] = top + np.log(shares.sum(1))
            score[here] = ways - total[at][row]
        self.chance = np.exp(score, out=score)
        self.upto = self.chance.copy()
        for k in range(1, options.max(initial=0)):
            at = firsts[options > k] + k
            self.upto[at] += self.upto[at - 1]
        self.upto /= np.repeat(self.upto[firsts + options - 1], options)
        self.beside = 1 - self.chance.astype(np.float64)  # the chance of another piece at the same start
        alone = np.repeat(options == 1, options)
        self.beside[alone] = 0
        small = np.flatnonzero((self.beside < 0.01) & ~alone)  # summed up, not left to rounding
        at = np.searchsorted(firsts, small, side="right") - 1
        row = np.repeat(np.arange(len(small)), options[at])
        piece = np.arange(len(row)) + np.repeat(firsts[at] - np.cumsum(options[at]) + options[at], options[at])
        others = np.zeros((len(small), self.longest), np.float32)
        others[row, self.lengths[piece] - 1] = np.where(piece == small[row], 0, self.chance[piece])
        self.beside[small] = others.sum(1)

    def options_at(self, start: int) -> tuple[int, np.ndarray, np.ndarray]:
        """The first piece at a character, the lengths of all there, and the chance of every length from 1 on."""
        first = int(self.first[start])
        here = slice(first, first + int(self.options[start]))
        chances = np.zeros(self.longest, np.float32)
        chances[self.lengths[here] - 1] = self.chance[here]
        return first, self.lengths[here], chances

    def draw(self, spans: list[tuple], randoms: list[np.random.Generator]) -> list[np.ndarray]:
        """For each text, pieces that fill its spans: their places, first characters and spans.

        ``spans`` holds the starts and ends for each text, whose noise comes from its own
        generator.  Many texts are drawn together, a piece of every span at a time.
        """
        sizes = np.array([len(starts) for starts, _ in spans])
        at, ends = (np.concatenate(x) for x in zip(*spans))
        span, text, steps = np.arange(len(at)), np.repeat(np.arange(len(spans)), sizes), []
        while len(at):
            noise = np.empty(len(at), np.float32)
            cuts = np.flatnonzero(np.diff(text, prepend=-1)).tolist()
            for i, a, b in zip(text[cuts].tolist(), cuts, [*cuts[1:], len(at)]):
                randoms[i].random(dtype=np.float32, out=noise[a:b])
            piece = self.first[at]
            beyond = np.flatnonzero(self.upto[piece] <= noise)
            while len(beyond):
                piece[beyond] += 1
                beyond = beyond[self.upto[piece[beyond]] <= noise[beyond]]
            steps.append((span, piece, at))
            at = at + self.lengths[piece]
            more = np.flatnonzero(at < ends)
            at, ends, span, text = at[more], ends[more], span[more], text[more]
        many = np.zeros(sizes.sum(), np.int64)
        for drawn, _, _ in steps:
            many[drawn] += 1
        first = np.cumsum(many) - many
        out = np.empty((3, many.sum()), np.int64)
        for k, (drawn, piece, at) in enumerate(steps):
            out[:, first[drawn] + k] = piece, at, drawn
        begins = np.cumsum(sizes) - sizes
        cuts = np.append(first, many.sum())[np.append(begins, sizes.sum())].tolist()
        out[2] -= np.repeat(begins, np.diff(cuts))
        return [out[:, a:b] for a, b in zip(cuts, cuts[1:])]


def search(lattice: Lattice, words: np.ndarray, samples: int, random: np.random.Generator):
    """The search for one text's segmentations: yields the spans to draw pieces for,
    takes those pieces, and returns what ``sample`` does."""
    ends = lattice.ends[words]
    begins = np.where(words > 0, lattice.ends[words - 1], 0)
    found, regions = [], []
    path = yield begins, ends
    value, split, ruled_out = random.gumbel(), 0, []
    while True:
        pieces, starts, _ = path
        before = np.zeros(len(pieces) + 1)
        np.cumsum(np.log(lattice.chance[pieces].astype(np.float64)), out=before[1:])
        found.append((path, before[-1]))
        # Regions beside this path: the same start and another next piece than those drawn there.
        beside = lattice.beside[pieces[split:]]
        if ruled_out:
            out = np.array([*ruled_out, lattice.lengths[pieces[split]]])
            beside[0] = np.delete(lattice.options_at(starts[split])[2], out - 1).sum()
        mass = before[split:-1] + np.log(beside)
        noisy = mass + random.gumbel(size=len(mass))
        for t in np.argpartition(-noisy, min(samples, len(noisy) - 1))[:samples].tolist() if len(noisy) else ():
            if mass[t] > -np.inf:
                best = -np.logaddexp(-value, -noisy[t])  # never above this region's own value
                out = [*(ruled_out if t == 0 else []), int(lattice.lengths[pieces[split + t]])]
                heappush(regions, (-best, len(found), t, path, split + t, out))
        if not regions or len(found) == samples:
            break
        value, _, _, path, split, ruled_out = heappop(regions)
        value = -value
        _, start, word = path[:, split]
        first, lengths, options = lattice.options_at(start)
        options = options.astype(np.float64)
        options[np.array(ruled_out) - 1] = 0
        length = random.choice(len(options), p=options / options.sum()) + 1
        piece = first + np.count_nonzero(lengths < length)
        ended = int(start + length == ends[word])
        rest = yield np.append(start + length, begins[word + 1:])[ended:], ends[word:][ended:]
        rest[2] += word + ended
        path = np.concatenate([path[:, :split], [[piece], [start], [word]], rest], axis=1)
    limit = -regions[0][0] if regions else -np.inf
    return [(path, log, float(-np.expm1(-np.exp(log - limit)))) for path, log in found]


def sample_texts(lattice: Lattice, texts: list[np.ndarray], samples: int, randoms: list[np.random.Generator]) -> list[list]:
    """What ``sample`` returns, for many texts whose pieces are drawn together."""
    searches = [search(lattice, words, samples, random) for words, random in zip(texts, randoms)]
    done, waiting = [None] * len(texts), [(i, next(s)) for i, s in enumerate(searches)]
    with np.errstate(divide="ignore"):
        while waiting:
            drawn = lattice.draw([spans for _, spans in waiting], [randoms[i] for i, _ in waiting])
            asked, waiting = waiting, []
            for (i, _), pieces in zip(asked, drawn):
                try:
                    waiting.append((i, searches[i].send(pieces)))
                except StopIteration as end:
                    done[i] = end.value
    return done


def sample(lattice: Lattice, words: np.ndarray, samples: int, random: np.random.Generator) -> list[tuple]:
    """``(pieces, log probability, score)`` of different segmentations of a text.

    ``words`` are places in the lattice.  ``score`` is the chance that a
    segmentation is among those sampled, given the noise of the first one left out.
    """
    return sample_texts(lattice, [words], samples, [random])[0]


def piece_ids(vocabulary: Vocabulary, lattice: Lattice, pieces: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Ids of pieces; characters outside the vocabulary become their bytes."""
    ids = lattice.ids[pieces]
    unknown = ids < 0
    if not unknown.any():
        return ids
    characters = lattice.characters[starts[unknown]]
    sizes = np.ones(len(ids), np.int64)
    sizes[unknown] += sum((characters >= least).astype(np.int64) for least in (0x80, 0x800, 0x10000))  # in UTF-8
    ids = np.repeat(ids, sizes)
    ids[ids < 0] = vocabulary.bytes[np.frombuffer(characters.tobytes().decode("utf-32-le").encode(), np.uint8)]
    return ids


@lru_cache(maxsize=1)
def vocabulary_at(path: str) -> Vocabulary:
    """One vocabulary for all tasks of a Python worker."""
    return Vocabulary(path)


def sample_pieces(docs: DataFrame, model: str, key: str = "doc_id", text: str = "text", samples: int = SAMPLES,
                  seed: int = SEED, decoded: bool = False) -> DataFrame:
    """``(key, sample, ids, n_pieces, log_probability, score)``, and the ``text`` that
    the ids spell if ``decoded``, which takes no second pass through Python.

    Every row of ``docs`` gets ``samples`` different segmentations, or all there
    are; ``ids`` are little-endian 32-bit numbers.  The noise depends on the seed
    and the integer key only.  A NULL or empty text has one segmentation without pieces.
    """
    columns = {"key": pa.int64(), "sample": pa.int32(), "ids": pa.binary(), "n_pieces": pa.int64(),
               "log_probability": pa.float64(), "score": pa.float64(), **({"text": pa.string()} if decoded else {})}

    def segment(batches):
        vocabulary = vocabulary_at(model)

        def done(held):
            places: dict[bytes, int] = {}
            rows = [(doc, [places.setdefault(w, len(places)) for w in words]) for doc, words in held]
            lattice, out = Lattice(vocabulary, list(places)), []
            randoms = [np.random.Generator(np.random.SFC64([seed, doc & 0xFFFFFFFFFFFFFFFF])) for doc, _ in rows]
            drawn = sample_texts(lattice, [np.array(words, np.int64) for _, words in rows], samples, randoms)
            for (doc, _), segmentations in zip(rows, drawn):
                for k, (path, log, score) in enumerate(segmentations):
                    ids = piece_ids(vocabulary, lattice, path[0], path[1])
                    out.append((doc, k, ids.tobytes(), len(ids), float(log), score,
                                *([vocabulary.decode(ids)] if decoded else [])))
            return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*out), columns.values())],
                                              list(columns))

        for batch in batches:
            held, size = [], 0
            for doc, t in zip(batch.column(0).to_pylist(), texts(batch)):
                held.append((doc, WORD.findall(b" " + t) if t else []))
                size += len(t)
                if size > PREPARED:
                    yield done(held)
                    held, size = [], 0
            if held:
                yield done(held)

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(segment, "key long, sample int, ids binary, n_pieces long, log_probability double, "
                                    "score double" + ", text string" * decoded).withColumnRenamed("key", key)


def decode_pieces(pieces: DataFrame, model: str, ids: str = "ids") -> DataFrame:
    """``pieces`` with the ``text`` that their ids spell; NULL ids give a NULL text."""
    @F.pandas_udf("string")
    def spell(column):
        vocabulary = vocabulary_at(model)
        return column.map(lambda x: None if x is None else vocabulary.decode(np.frombuffer(x, "<u4")))

    return pieces.withColumn("text", spell(F.col(ids)))


def document_segmentations(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Sampled segmentations of every document, with the text that each one spells."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return sample_pieces(docs, model, decoded=True)
