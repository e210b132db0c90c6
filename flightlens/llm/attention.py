"""A small causal self-attention language model over subword ids, in numpy.

The next id is predicted as a class, from the attention over the ids before it,
times the id's share of its class. Frequent ids have a class of their own; the
others are grouped by the company they keep, which separates languages and
topics, so the context tells which rare words to expect.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

START, END = 49406, 49407
IDS = 49408
STRIP = 16  # ids scored together; each also sees the strip before its own
WIDTH, CLASSES, OWN = 16, 64, 32


def laid_out(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Where texts of the given lengths start if each is padded to whole strips; which strips open a text."""
    strips = -(-lengths // STRIP)
    ends = np.cumsum(strips)
    opens = np.zeros(int(ends[-1]) if len(ends) else 0, bool)
    opens[(ends - strips)[strips > 0]] = True
    return (ends - strips) * STRIP, opens, len(opens)


def spread_out(lengths: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Positions ``starts[i], starts[i] + 1, ...`` of every text in a row."""
    return np.arange(int(lengths.sum())) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)


_CAUSAL = np.where(np.tri(STRIP, dtype=bool), 0, -1e9).astype(np.float32)
_AGE = STRIP + np.arange(STRIP)[:, None] - np.arange(2 * STRIP)[None]  # how far back each key lies
_REACH = np.clip(_AGE, 0, 2 * STRIP - 1)


def _exp(x: np.ndarray) -> np.ndarray:
    """In place, of values cut to what 32 bits can hold and add up."""
    return np.exp(np.clip(x, -80, 80, out=x), out=x)


def _row_sums(x: np.ndarray) -> np.ndarray:
    """Sums over the last axis, which stays."""
    return (x.reshape(-1, x.shape[-1]) @ np.ones(x.shape[-1], x.dtype)).reshape(*x.shape[:-1], 1)


def _raised(x: np.ndarray) -> np.ndarray:
    """A fast stand-in for ``exp``, in place: linear between powers of two, 0 far below.

    Probabilities divide one of these values by the sum of all, so they still add up to 1.
    """
    x *= np.float32(2**23 / np.log(2))
    x += np.float32(127 * 2**23 - 366393)
    return np.maximum(x, 0, out=x).astype(np.int32).view(np.float32)


@dataclass
class AttentionModel:
    class_of: np.ndarray
    share: np.ndarray
    weights: dict[str, np.ndarray]

    def _forward(self, ids: np.ndarray, opens: np.ndarray) -> tuple[np.ndarray, ...]:
        """``ids (strips, STRIP)`` to class scores; each strip attends to itself and the one before."""
        w = self.weights
        x = np.take(w["embed"], ids.ravel(), axis=0)
        known = np.zeros((len(ids) + 1, STRIP, 3 * WIDTH), x.dtype)
        np.matmul(x, self._inner(), out=known[1:].reshape(-1, 3 * WIDTH))
        two_strips = (len(ids), 2 * STRIP, 3 * WIDTH)
        earlier = np.lib.stride_tricks.as_strided(known, two_strips, known.strides, writeable=False)
        q, k, v = known[1:, :, :WIDTH], earlier[:, :, WIDTH : 2 * WIDTH], earlier[:, :, 2 * WIDTH :]
        scores = np.matmul(q, k.transpose(0, 2, 1))
        scores += w["age"][_REACH]
        scores = _exp(scores)
        scores[:, :, STRIP:] *= _CAUSAL == 0
        scores[opens, :, :STRIP] = 0
        scores /= _row_sums(scores)
        seen = np.matmul(scores, v)
        logits = np.hstack([x, seen.reshape(-1, WIDTH)]) @ np.vstack([w["self"], w["out"]])
        logits += w["bias"]
        return x, q, k, v, scores, seen, logits.reshape(*ids.shape, CLASSES)

    def _inner(self) -> np.ndarray:
        return np.hstack([self.weights[name] for name in ("query", "key", "value")])

    def prepared(self) -> AttentionModel:
        """With what depends on one id alone worked out per id, for scoring."""
        w = self.weights
        self.by_id = np.concatenate([w["embed"] @ w["query"], w["embed"] @ w["key"], w["embed"] @ w["value"], np.ones((IDS, 1))], axis=1)
        self.by_id = self.by_id.astype(np.float32)
        self.next_class = (w["embed"] @ w["self"] + w["bias"]).astype(np.float32)
        self.reach = w["age"][_REACH].astype(np.float32)
        self.reach[:, STRIP:] += _CAUSAL
        return self

    def log_probabilities(self, ids: np.ndarray, opens: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Natural log probability of each target id after the ids up to its place; call ``prepared`` first."""
        known = np.zeros((len(ids) + 1, STRIP, self.by_id.shape[1]), np.float32)
        np.take(self.by_id, ids, axis=0, out=known[1:], mode="clip")
        q = known[1:, :, :WIDTH]
        two_strips = (len(ids), 2 * STRIP, known.shape[2])
        kv = np.lib.stride_tricks.as_strided(known, two_strips, known.strides, writeable=False)[:, :, WIDTH:]
        scores = np.matmul(q, kv[:, :, :WIDTH].transpose(0, 2, 1))
        scores += self.reach
        scores = _raised(scores)
        scores[opens, :, :STRIP] = 0
        seen = np.matmul(scores, kv[:, :, WIDTH:]).reshape(-1, WIDTH + 1)
        logits = (seen[:, :WIDTH] / seen[:, WIDTH:]) @ self.weights["out"]
        logits += np.take(self.next_class, ids.ravel(), axis=0)
        likely, goal = _raised(logits), targets.ravel()
        chance = likely[np.arange(len(goal)), self.class_of[goal]] / (likely @ np.ones(CLASSES, np.float32))
        return (np.log(np.maximum(chance, 1e-30)) + self.share[goal]).reshape(targets.shape)

    def gradients(self, ids: np.ndarray, opens: np.ndarray, targets: np.ndarray, real: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log-likelihood of the real targets."""
        g = self.sparse_gradients(ids, opens, targets, real)
        used, rows = g["embed"]
        g["embed"] = np.zeros_like(self.weights["embed"])
        g["embed"][used] = rows
        return g

    def sparse_gradients(self, ids: np.ndarray, opens: np.ndarray, targets: np.ndarray, real: np.ndarray) -> dict:
        """The same, with ``embed`` as the distinct ids and a row for each: all other rows are 0."""
        w = self.weights
        x, q, k, v, a, seen, logits = self._forward(ids, opens)
        d = _exp(logits.reshape(-1, CLASSES))
        d *= -(real.ravel() / max(1, real.sum())).astype(d.dtype)[:, None] / _row_sums(d)
        d[np.arange(len(d)), self.class_of[targets.ravel()]] += real.ravel() / max(1, real.sum())
        direct, out = np.vsplit(np.hstack([x, seen.reshape(-1, WIDTH)]).T @ d, 2)
        g = {"self": direct, "out": out, "bias": np.ones(len(d), d.dtype) @ d}
        d_seen = (d @ w["out"].T).reshape(seen.shape)
        d_s = np.matmul(d_seen, v.transpose(0, 2, 1))
        d_s -= np.einsum("sij,sij->si", a, d_s)[:, :, None]
        d_s *= a
        g["age"] = np.bincount(_REACH.ravel(), d_s.sum(axis=0).ravel(), 2 * STRIP)
        d_known = np.empty((*ids.shape, 3 * WIDTH), d.dtype)
        d_known[:, :, :WIDTH] = np.matmul(d_s, k)
        for first, part in ((WIDTH, np.matmul(d_s.transpose(0, 2, 1), q)), (2 * WIDTH, np.matmul(a.transpose(0, 2, 1), d_seen))):
            d_known[:, :, first : first + WIDTH] = part[:, STRIP:]
            d_known[:-1, :, first : first + WIDTH] += part[1:, :STRIP]
        d_known = d_known.reshape(-1, 3 * WIDTH)
        g |= zip(("query", "key", "value"), np.hsplit(x.T @ d_known, 3))
        d_x = d @ w["self"].T
        d_x += d_known @ self._inner().T
        order = np.argsort(ids.ravel().astype(np.uint16), kind="stable")
        in_order = ids.ravel()[order]
        firsts = np.flatnonzero(np.r_[True, in_order[1:] != in_order[:-1]])
        g["embed"] = in_order[firsts], np.add.reduceat(np.take(d_x, order, axis=0), firsts, axis=0)
        return g


def own_columns(counts: np.ndarray) -> np.ndarray:
    """A column for each of the most frequent ids, -1 for the others."""
    columns = np.full(IDS, -1)
    columns[np.argsort(-counts, kind="stable")[:OWN]] = np.arange(OWN)
    return columns


def add_company(company: np.ndarray, texts: list[np.ndarray], columns: np.ndarray) -> None:
    """Adds to ``company (IDS, OWN)`` how frequent ids share the texts that each id is in."""
    for ids in texts:
        own = columns[ids]
        company[np.unique(ids)] += np.bincount(own[own >= 0], minlength=OWN) / max(1, len(ids))


def _classes(company: np.ndarray, counts: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """A class per id: the most frequent have their own, the others go by the frequent ids around them."""
    column = own_columns(counts)
    company = np.sqrt(company / np.maximum(company.sum(axis=1, keepdims=True), 1e-9))
    known = np.flatnonzero((counts > 0) & (column < 0))
    centres = company[rng.choice(known, CLASSES - OWN)] if len(known) else np.zeros((CLASSES - OWN, OWN))
    for _ in range(8):
        near = (company[known] @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1) if len(known) else known
        for c in np.unique(near):
            centres[c] = np.average(company[known[near == c]], axis=0, weights=counts[known[near == c]])
    classes = np.arange(IDS) % (CLASSES - OWN) + OWN
    classes[known] = near + OWN
    classes[column >= 0] = column[column >= 0]
    return classes


def in_strips(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids, strips that open a text, the ids to predict and which of them are real, for texts from start to end."""
    lengths = np.array([len(t) - 1 for t in texts])
    starts, opens, n = laid_out(lengths)
    at = spread_out(lengths, starts)
    ids, targets, real = np.zeros(n * STRIP, np.int64), np.zeros(n * STRIP, np.int64), np.zeros(n * STRIP, np.float32)
    ids[at], targets[at], real[at] = np.concatenate([t[:-1] for t in texts]), np.concatenate([t[1:] for t in texts]), 1
    return ids.reshape(n, STRIP), opens, targets.reshape(n, STRIP), real.reshape(n, STRIP)


def ascend(weights: dict[str, np.ndarray], squares: dict[str, np.ndarray], slopes: dict, rate: float) -> None:
    """One adaptive gradient step, in place; a slope may be given as row numbers and their rows."""
    for name, g in slopes.items():
        at, g = g if isinstance(g, tuple) else (slice(None), g)
        squares[name][at] += g.astype(np.float32) ** 2
        weights[name][at] += (rate * g / np.sqrt(squares[name][at])).astype(np.float32)


def train_attention(
    texts: list[np.ndarray],
    steps: int = 1000,
    strips: int = 128,
    seed: int = 5,
    profile: tuple[np.ndarray, np.ndarray] | None = None,
) -> AttentionModel:
    """Fits the model to texts given as id arrays, by adaptive gradient steps on random runs of strips.

    ``profile`` has the counts and the company of ids in a larger corpus that the texts are from.
    """
    rng = np.random.default_rng(seed)
    texts = [np.r_[START, ids, END] for ids in texts] or [np.array([START, END])]
    if profile is None:
        counts, company = np.bincount(np.concatenate([t[1:] for t in texts]), minlength=IDS).astype(np.float64), np.zeros((IDS, OWN))
        add_company(company, texts, own_columns(counts))
    else:
        counts, company = profile
    classes = _classes(company, counts, rng)
    smooth = counts + 0.1
    share = np.log(smooth / np.bincount(classes, smooth, CLASSES)[classes]).astype(np.float32)
    small = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
    weights = {"embed": small(IDS, WIDTH) * 3, "age": np.zeros(2 * STRIP, np.float32)}
    weights |= {name: small(WIDTH, WIDTH) for name in ("query", "key", "value")}
    weights |= {"self": small(WIDTH, CLASSES), "out": small(WIDTH, CLASSES)}
    weights["bias"] = np.log(np.bincount(classes, smooth, CLASSES) / smooth.sum()).astype(np.float32)
    model = AttentionModel(classes, share, weights)
    ids, opens, targets, real = in_strips(texts)
    squares = {name: np.full_like(value, 1e-8) for name, value in weights.items()}
    for step in range(steps):
        first = int(rng.integers(0, max(1, len(ids) - strips)))
        run = slice(first, first + strips)
        open_run = opens[run].copy()
        open_run[0] = True
        ascend(weights, squares, model.sparse_gradients(ids[run], open_run, targets[run], real[run]), 0.1 * (1 - step / steps) + 0.005)
    return model
