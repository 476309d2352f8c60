"""A small causal self-attention model over subword ids, in numpy.

Every id has a vector of its own. One attention head looks back over a window of ids, and the id before
has a direct say. The softmax has two levels: the model gives the class of the next id, and counts give
the id within its class. Ids that begin a word and ids that go on with one have classes of their own, so the
model also says how likely a word ends.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

# Class 0 is the end of a text and what stands before it. The first STARTS classes begin a word. WINDOW positions
# are read at once and all but the first CONTEXT of them are scored, so windows overlap and each position is scored once.
END, STARTS, CLASSES, WINDOW, CONTEXT = 0, 32, 40, 32, 8
SINGLES, WIDTH, RATE = 23, 8, 0.2

# Windows between two updates of the weights, and windows worked on together, which fit the processor's cache.
BATCH, PART = 1024, 86

MASK = np.tri(WINDOW - CONTEXT, WINDOW, CONTEXT, np.float32)
ONES = np.ones(max(WINDOW, CLASSES), np.float32)


def group_starts(texts: list[np.ndarray]) -> dict[int, int]:
    """The class of each id that begins a word: the most frequent alone, others by k-means on their company."""
    ids, place = np.unique(np.concatenate(texts), return_inverse=True)
    counts = np.zeros((len(texts), len(ids)), np.float32)
    np.add.at(counts, (np.repeat(np.arange(len(texts)), [len(t) for t in texts]), place), 1)
    order = np.argsort(-counts.sum(0), kind="stable")
    single, rest = order[:SINGLES], order[SINGLES:]
    classes = dict(zip(ids[single].tolist(), range(1, SINGLES + 1), strict=False))
    if len(rest):
        company = np.sqrt(counts[:, rest]).T @ counts[:, single]
        company = np.sqrt(company / np.maximum(company.sum(1, keepdims=True), 1e-9))
        groups = STARTS - SINGLES - 1
        centres = company[np.linspace(0, len(rest) - 1, groups).astype(int)]
        for _ in range(15):
            nearest = (company @ centres.T - (centres ** 2).sum(1) / 2).argmax(1)
            for k in np.unique(nearest):
                centres[k] = company[nearest == k].mean(0)
        classes |= dict(zip(ids[rest].tolist(), (nearest + SINGLES + 1).tolist(), strict=True))
    return classes


def group_others(ids: np.ndarray) -> dict[int, int]:
    """The class of each id that goes on with a word: by frequency, each class about as frequent as the others."""
    kinds, counts = np.unique(ids, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    before = np.cumsum(counts[order]) - counts[order]
    return dict(zip(kinds[order].tolist(), (STARTS + before * (CLASSES - STARTS) // max(1, len(ids))).tolist(), strict=True))


def windows(ids: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids read and ids wanted of a text whose last id is ``end``; what is wanted after the text is -1."""
    scored = WINDOW - CONTEXT
    count = -(-len(ids) // scored)
    line = np.full(CONTEXT + count * scored + 1, end, np.int64)
    line[CONTEXT + 1:CONTEXT + 1 + len(ids)] = ids
    wanted = np.full(count * scored, -1, np.int64)
    wanted[:len(ids)] = ids
    return np.lib.stride_tricks.sliding_window_view(line, WINDOW)[:count * scored:scored], wanted.reshape(count, scored)


def batches(texts: Iterable[np.ndarray], end: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Windows of many texts in batches, in order."""
    held, size = [], 0
    for ids in texts:
        held.append(windows(ids, end))
        size += len(held[-1][0])
        if size >= BATCH:
            read, wanted = (np.concatenate(x) for x in zip(*held, strict=True))
            whole = size - size % BATCH
            for k in range(0, whole, BATCH):
                yield read[k:k + BATCH], wanted[k:k + BATCH]
            held, size = [(read[whole:], wanted[whole:])], size - whole
    if size:
        yield tuple(np.concatenate(x) for x in zip(*held, strict=True))


def exp(x: np.ndarray) -> np.ndarray:
    """e to the power of ``x``, in place, to about 1 % from -4 to 4: faster than numpy's, which takes one number at a time on some processors."""
    np.clip(x, -30, 60, out=x)
    x *= np.float32(1 / 32)
    half = x * np.float32(0.5)
    half += np.float32(1)
    x *= half
    x += np.float32(1)
    for _ in range(5):
        x *= x
    return x


class AttentionModel:
    """Weights in one flat array, so that copies trained apart can be averaged. ``classes`` has the class of each id.

    A copy that trains on takes ``square`` too, the squared slopes so far, which set each weight's rate.
    """

    def __init__(self, classes: np.ndarray, flat: np.ndarray | None = None, square: np.ndarray | None = None):
        self._classes = classes
        self._shapes = {"embed": (len(classes), WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH), "value": (WIDTH, WIDTH),
                        "out": (CLASSES, 2 * WIDTH), "usual": (CLASSES, 1)}
        size = sum(a * b for a, b in self._shapes.values())
        self.flat = np.random.default_rng(0).normal(0, 0.2, size).astype(np.float32) if flat is None else flat.astype(np.float32)
        self._w = self._views(self.flat)
        self.square = np.zeros_like(self.flat) if square is None else square.copy()

    def _views(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        found, at = {}, 0
        for name, (rows, columns) in self._shapes.items():
            found[name] = flat[at:at + rows * columns].reshape(rows, columns)
            at += rows * columns
        return found

    def _forward(self, read: np.ndarray) -> tuple[np.ndarray, ...]:
        """What each step gives; the last is every class's chance, by class and position, not yet divided by their sum."""
        w = self._w
        h = w["embed"].take(read, 0)
        own = h[:, CONTEXT:].reshape(-1, WIDTH)
        q = (own @ w["query"]).reshape(len(read), -1, WIDTH)
        k, v = ((h.reshape(-1, WIDTH) @ w[name]).reshape(h.shape) for name in ("key", "value"))
        looks = exp(q @ k.transpose(0, 2, 1))
        looks *= MASK
        looks /= (looks.reshape(-1, WINDOW) @ ONES[:WINDOW]).reshape(len(read), -1, 1)
        both = np.concatenate([(looks @ v).reshape(-1, WIDTH).T, own.T])
        worth = w["out"] @ both
        worth += w["usual"]
        return h, own, q, k, v, looks, both, exp(worth)

    def log_chances(self, read: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """For each id wanted the log probability of its class, and that of any class that begins a word."""
        found = []
        for k in range(0, len(read), PART):
            ids, chances = wanted[k:k + PART].ravel(), self._forward(read[k:k + PART])[-1]
            start = ONES[:STARTS] @ chances[:STARTS]
            total = start + ONES[STARTS:CLASSES] @ chances[STARTS:]
            picked = chances[self._classes[ids], np.arange(len(ids))]
            found.append((np.log(np.stack([picked, start])) - np.log(total))[:, ids >= 0])
        return np.concatenate(found, 1)

    def train(self, read: np.ndarray, wanted: np.ndarray) -> None:
        """One step on a batch of windows, each weight at a rate of its own (Adagrad)."""
        w, slope, moved, each = self._w, np.zeros_like(self.flat), [], np.float32(1 / (wanted >= 0).sum())
        g, flat = self._views(slope), lambda x: x.reshape(-1, WIDTH)
        for at in range(0, len(read), PART):
            ids = wanted[at:at + PART].ravel()
            h, own, q, k, v, looks, both, d = self._forward(read[at:at + PART])
            scored = each * (ids >= 0)
            d *= scored / (ONES[:CLASSES] @ d)
            d[self._classes[ids], np.arange(len(ids))] -= scored
            g["out"] += d @ both.T
            g["usual"] += d.sum(1, keepdims=True)
            d_both = w["out"].T @ d
            d_seen = np.ascontiguousarray(d_both[:WIDTH].T).reshape(q.shape)
            d_looks = d_seen @ v.transpose(0, 2, 1)
            d_looks *= looks
            d_looks -= looks * (d_looks.reshape(-1, WINDOW) @ ONES[:WINDOW]).reshape(len(h), -1, 1)
            d_q, d_k, d_v = flat(d_looks @ k), flat(d_looks.transpose(0, 2, 1) @ q), flat(looks.transpose(0, 2, 1) @ d_seen)
            g["query"] += own.T @ d_q
            g["key"] += flat(h).T @ d_k
            g["value"] += flat(h).T @ d_v
            d_h = d_k @ w["key"].T
            d_h += d_v @ w["value"].T
            d_h.reshape(h.shape)[:, CONTEXT:] += (d_both[WIDTH:].T + d_q @ w["query"].T).reshape(q.shape)
            moved.append(d_h)
        moved, places = np.concatenate(moved), read.ravel()
        for column in range(WIDTH):
            g["embed"][:, column] = np.bincount(places, moved[:, column], len(self._classes))
        self.square += slope * slope
        slope /= np.sqrt(self.square) + np.float32(1e-8)
        slope *= np.float32(RATE)
        self.flat -= slope
