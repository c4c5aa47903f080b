"""The main text of web pages, found by a recurrent network that reads all blocks of a page.

Each block is described by its place in the page, its words, its length and how
much of it is links. Places and words are hashed to learnt vectors. One LSTM
reads the blocks from the top and one from the bottom, so the verdict on a
block draws on the whole page: a short line among paragraphs is text, the same
line in a menu is not.

The pages have no labels. The network is trained on made-up layouts filled with
the words of a bounded sample of the pages (see :mod:`meterflow.llm.pages`).

Defined results: a null or empty page has an empty text, and so has one without
main text. Repeated rows and rows that share an id are read each on their own.
An empty table gives no rows. Pages are read whole, however long they are.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.batches import in_parts
from meterflow.llm.pages import MARK, Block, Places, blocks, made_up_page

PLACE_ROWS, PLACE_SIZE = 2048, 16
WORD_ROWS, WORD_SIZE = 4096, 8
MEASURES = 3
INPUT = PLACE_SIZE + WORD_SIZE + MEASURES
STATE = 16
#: How much an element counts compared with the one inside it.
FADE = 0.6
KEPT_WORDS = 300_000


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Features:
    """Hashed elements and words of blocks; remembers the hashes of words."""

    def __init__(self) -> None:
        self.rows: dict[str, int] = {}

    def words(self, found: list[Block]) -> tuple[np.ndarray, np.ndarray]:
        """The row of each word of all blocks, and the number of words of each block."""
        if len(self.rows) > KEPT_WORDS:
            self.rows = {}
        split = [b.text.split() for b in found]
        every = list(chain.from_iterable(split))
        rows = list(map(self.rows.get, every))
        if None in rows:
            self.rows.update({w: crc32(w.lower().encode()) % WORD_ROWS for w, r in zip(every, rows, strict=True) if r is None})
            rows = list(map(self.rows.__getitem__, every))
        return np.array(rows, np.int64), np.array([len(s) for s in split], np.int64)

    @staticmethod
    def element(names: tuple[str, ...]) -> list[int]:
        """The rows of an element's tag and of the words of its class, id and role."""
        return [crc32(n.encode()) % PLACE_ROWS for n in names]

    @staticmethod
    def measures(found: list[Block], words: np.ndarray) -> np.ndarray:
        """Length, words and share of links."""
        sizes = np.array([len(b.text) for b in found], float)
        linked = np.array([b.linked for b in found], float)
        return np.stack([np.log1p(sizes) / 3 - 1, np.log1p(words) / 2 - 1, np.minimum(1, linked / sizes)], 1)


class Labeller:
    """A two-way LSTM over the blocks of a page. Its output is above zero for main text."""

    def __init__(self, rng: np.random.Generator) -> None:
        draw = lambda *shape: rng.normal(0, 0.3 / np.sqrt(shape[0]) if len(shape) > 1 and shape[0] < 100 else 0.1, shape)
        self.weights = {"place": draw(PLACE_ROWS, PLACE_SIZE), "word": draw(WORD_ROWS, WORD_SIZE), "out": draw(2 * STATE + INPUT, 1), "bias": np.zeros(1)}
        for way in "du":
            start = np.zeros(4 * STATE)
            start[STATE : 2 * STATE] = 1  # remember at first
            self.weights |= {f"{way}x": draw(INPUT, 4 * STATE), f"{way}h": draw(STATE, 4 * STATE), f"{way}b": start}

    @staticmethod
    def _turned(x: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Each page's blocks from the bottom up; ``x`` is by block number and page."""
        at = sizes - 1 - np.arange(len(x))[:, None]
        return x[np.where(at >= 0, at, np.arange(len(x))[:, None]), np.arange(x.shape[1])]

    def _read(self, x: np.ndarray, way: str, keep: bool) -> tuple[np.ndarray, list]:
        """The state after each block."""
        w = self.weights
        given = x @ w[way + "x"] + w[way + "b"]
        h = c = np.zeros((x.shape[1], STATE))
        states, steps = np.empty((*x.shape[:2], STATE)), []
        for t, part in enumerate(given):
            gates = part + h @ w[way + "h"]
            i, f, o = np.split(_sigmoid(gates[:, : 3 * STATE]), 3, 1)
            new = np.tanh(gates[:, 3 * STATE :])
            before, c = (h, c), f * c + i * new
            out = np.tanh(c)
            h = states[t] = o * out
            if keep:
                steps.append((i, f, o, new, *before, out))
        return states, steps

    def scores(self, x: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Scores by block number and page, for pages padded to the longest."""
        return self._forward(x, sizes, False)[0]

    def _forward(self, x: np.ndarray, sizes: np.ndarray, keep: bool) -> tuple[np.ndarray, np.ndarray, list, list]:
        down, steps_down = self._read(x, "d", keep)
        up, steps_up = self._read(self._turned(x, sizes), "u", keep)
        every = np.concatenate([down, self._turned(up, sizes), x], 2)
        return (every @ self.weights["out"])[:, :, 0] + self.weights["bias"], every, steps_down, steps_up

    def slopes(self, x: np.ndarray, sizes: np.ndarray, labels: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """How the mean loss changes with the weights and with the input."""
        scores, every, *steps = self._forward(x, sizes, True)
        real = np.arange(len(x))[:, None] < sizes
        wrong = (_sigmoid(scores) - labels) * real / real.sum()
        slope = {"out": np.einsum("tbi,tb->i", every, wrong)[:, None], "bias": wrong.sum(keepdims=True)[0]}
        back = wrong[:, :, None] * self.weights["out"][:, 0]
        down, up, into = back[:, :, :STATE], self._turned(back[:, :, STATE : 2 * STATE], sizes), back[:, :, 2 * STATE :]
        for way, pull, past, given in (("d", down, steps[0], x), ("u", up, steps[1], self._turned(x, sizes))):
            gates = self._back(pull, past, way)
            slope[way + "x"] = np.einsum("tbi,tbj->ij", given, gates, optimize=True)
            slope[way + "h"] = np.einsum("tbi,tbj->ij", np.stack([s[4] for s in past]), gates, optimize=True)
            slope[way + "b"] = gates.sum((0, 1))
            more = gates @ self.weights[way + "x"].T
            into = into + (more if way == "d" else self._turned(more, sizes))
        return slope, into * real[:, :, None]

    def _back(self, pull: np.ndarray, steps: list, way: str) -> np.ndarray:
        """The slope of every gate, from the last block to the first."""
        found = np.empty((*pull.shape[:2], 4 * STATE))
        dh = dc = np.zeros(pull.shape[1:])
        for t in range(len(steps) - 1, -1, -1):
            i, f, o, new, _, c, out = steps[t]
            dh = dh + pull[t]
            dc = dc + dh * o * (1 - out**2)
            found[t] = np.concatenate([dc * new * i * (1 - i), dc * c * f * (1 - f), dh * out * o * (1 - o), dc * i * (1 - new**2)], 1)
            dh, dc = found[t] @ self.weights[way + "h"].T, dc * f
        return found


def _padded(x: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Rows of all pages, one after the other, by block number and page."""
    out = np.zeros((int(sizes.max()), len(sizes), *x.shape[1:]))
    page = np.repeat(np.arange(len(sizes)), sizes)
    out[np.arange(len(x)) - np.repeat(np.cumsum(sizes) - sizes, sizes), page] = x
    return out


def train(texts: list[list[str]], pages: int = 800, rounds: int = 5, at_once: int = 40, rate: float = 0.02) -> Labeller:
    """Train on made-up pages with the words of ``texts``."""
    rng = np.random.default_rng(5)
    model, features, examples = Labeller(rng), Features(), []
    for _ in range(pages):
        places = Places()
        found = blocks(made_up_page(texts, rng), places)
        labels = np.array([b.text[0] == MARK for b in found], float)
        for b in found:
            b.text = b.text.replace(MARK, "").strip() or "-"
        rows, weights, of = [], [], []
        for n, b in enumerate(found):
            place, weight = b.place, 1.0
            while place:
                own = features.element(places.element[place])
                rows += own
                weights += [weight] * len(own)
                of += [n] * len(own)
                place, weight = places.within[place], weight * FADE
        words, counts = features.words(found)
        examples.append((labels, np.array(rows), np.array(weights), np.array(of), words, counts, features.measures(found, counts)))
    speed = {k: (np.zeros_like(w), np.zeros_like(w)) for k, w in model.weights.items()}
    step = 0
    for turn in range(rounds):
        for some in np.array_split(rng.permutation(pages), pages // at_once):
            labels, rows, weights, of, words, counts, measures = zip(*(examples[i] for i in some), strict=True)
            sizes = np.array([len(x) for x in labels])
            begins = np.cumsum(sizes) - sizes
            rows, weights, words, counts, of = *map(np.concatenate, (rows, weights, words, counts)), np.concatenate([o + b for o, b in zip(of, begins, strict=True)])
            word_of = np.repeat(np.arange(len(counts)), counts)
            w = model.weights
            x = np.concatenate([_sums(of, w["place"][rows] * weights[:, None], len(counts)), _sums(word_of, w["word"][words], len(counts)) / counts[:, None], np.concatenate(measures)], 1)
            slope, into = model.slopes(_padded(x, sizes), sizes, _padded(np.concatenate(labels), sizes))
            page = np.repeat(np.arange(len(sizes)), sizes)
            into = into[np.arange(len(x)) - np.repeat(begins, sizes), page]
            slope["place"] = _sums(rows, into[of, :PLACE_SIZE] * weights[:, None], PLACE_ROWS)
            slope["word"] = _sums(words, (into[:, PLACE_SIZE : PLACE_SIZE + WORD_SIZE] / counts[:, None])[word_of], WORD_ROWS)
            step += 1
            for name, s in slope.items():  # Adam
                mean, square = speed[name]
                mean += 0.1 * (s - mean)
                square += 0.01 * (s**2 - square)
                w[name] -= rate * (1 - turn / rounds) * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return model


def _sums(places: np.ndarray, vectors: np.ndarray, number: int) -> np.ndarray:
    """The sum of the vectors at each place below ``number``."""
    return np.stack([np.bincount(places, v, number) for v in vectors.T], 1)


class Extractor:
    """Finds the main text of pages."""

    def __init__(self, model: Labeller) -> None:
        self.model, self.features = model, Features()

    def inputs(self, found: list[Block], places: Places) -> np.ndarray:
        """What the network is told about each block."""
        w = self.model.weights
        at = np.zeros((len(places.within), PLACE_SIZE))
        for place in range(1, len(at)):  # an element's number is above that of the one around it
            at[place] = w["place"][self.features.element(places.element[place])].sum(0) + FADE * at[places.within[place]]
        words, counts = self.features.words(found)
        begins = np.cumsum(counts) - counts
        mean = np.add.reduceat(w["word"][words], begins) / counts[:, None]
        return np.concatenate([at[[b.place for b in found]], mean, self.features.measures(found, counts)], 1)

    def texts(self, pages: list[str | None]) -> list[str]:
        """The main text of each page; its blocks are joined by line ends."""
        places = Places()
        found = [blocks(p or "", places) for p in pages]
        out = [""] * len(pages)
        order = sorted((n for n, b in enumerate(found) if b), key=lambda n: len(found[n]))
        if not order:
            return out
        x = self.inputs([b for n in order for b in found[n]], places)
        ends = np.cumsum([0] + [len(found[n]) for n in order])
        # Pages of similar length are read together, so that little is padding.
        cuts = [0, *(i for i in range(1, len(order)) if i % 64 == 0 or len(found[order[i]]) > 2 * len(found[order[i - 1]])), len(order)]
        for begin, end in pairwise(cuts):
            sizes = np.diff(ends[begin : end + 1])
            scores = self.model.scores(_padded(x[ends[begin] : ends[end]], sizes), sizes)
            for page, n in enumerate(order[begin:end]):
                out[n] = "\n".join(b.text for b, s in zip(found[n], scores[:, page], strict=False) if s > 0)
        return out


@lru_cache(maxsize=1)
def _extractor(model: bytes) -> Extractor:
    """One extractor per worker process."""
    return Extractor(pickle.loads(model))


def learn(pages: DataFrame, id_col: str = "page_id", page: str = "html", sample: int = 200) -> bytes:
    """A network for these pages, trained in one task.

    The words of ``sample`` pages, chosen by a hash of their id, fill its training pages.
    """

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = [b.text.split() for batch in batches for p in batch.column(0).to_pylist() for b in blocks(p or "", Places())]
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(train(texts or [["text"]]))], pa.binary())], ["model"])

    order = F.xxhash64(id_col)
    known = pages.select(id_col).where(F.col(id_col).isNotNull()).distinct()
    chosen = [r[0] for r in known.orderBy(order, id_col).limit(sample).collect()]
    some = pages.where(F.col(id_col).isin(chosen)).select(F.col(page).alias("page"), order.alias("order"))
    row = some.orderBy("order", "page").limit(sample).select("page").coalesce(1).mapInArrow(fit, "model binary").first()
    return bytes(row.model) if row else pickle.dumps(train([["text"]]))


def main_text(page: Column, model: bytes) -> Column:
    """The main text of each page, never null."""

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([t for some in in_parts(batch) for t in _extractor(model).texts(some)], pa.string())

    return extract(page)
