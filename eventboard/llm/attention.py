"""A small causal self-attention language model over subword ids, in numpy.

Texts are cut into blocks of ``BLOCK`` tokens.  Each block sees itself and the
block before it, so windows overlap and every token is scored once, with 64 to 127
tokens of context.  Attention also weighs how far back a token lies, which tells
the order of words.  An id is written with three digits of base 32 and
predicted digit by digit; the digits' base rates come from counts over the
whole corpus, the network learns how context shifts them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BLOCK, WIDTH, BASE = 64, 8, 32
START, END = 1, 2
_CHUNK = 2048 // BLOCK
#: Blocks in a training step.
_BATCH = 1024 // BLOCK
#: Largest attention logit.
_STEEPEST = 40
_ONES = np.ones(BASE, np.float32)
#: How far back each key of a window lies from each token of its second block; 2 * BLOCK: ahead.
_BACK = np.arange(BLOCK, 2 * BLOCK)[:, None] - np.arange(2 * BLOCK)
_BACK[_BACK < 0] = 2 * BLOCK


def blocks(ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Inputs and targets of texts given end to end: ``inputs, targets`` (-1: padding), ``text`` and ``first`` per block.

    Each text gets an end token; inputs are the targets moved on by one, after a start token.
    """
    length = sizes + 1
    count = -(-length // BLOCK)
    at = np.repeat((np.cumsum(count) - count) * BLOCK - (np.cumsum(sizes) - sizes), sizes) + np.arange(len(ids))
    total = int(count.sum())
    targets, inputs = np.full(total * BLOCK, -1), np.full(total * BLOCK, END)
    targets[at] = ids
    start = (np.cumsum(count) - count) * BLOCK
    targets[start + sizes] = END
    inputs[1:] = np.where(targets[:-1] < 0, END, targets[:-1])
    inputs[start] = START
    first = np.zeros(total, bool)
    first[start // BLOCK] = True
    return inputs.reshape(-1, BLOCK), targets.reshape(-1, BLOCK), np.repeat(np.arange(len(sizes)), count), first


def base_rates(counts: np.ndarray) -> list[np.ndarray]:
    """Log rates of each digit given the digits before it, from the corpus counts of all ids."""
    cube = np.full(BASE ** 3, 0.05)
    cube[:len(counts)] += counts
    cube = cube.reshape(BASE, BASE, BASE)
    one, two = cube.sum((1, 2)), cube.sum(2)
    return [np.log(one / one.sum())[None].astype(np.float32),
            np.log(two / one[:, None]).astype(np.float32),
            np.log(cube / two[:, :, None]).reshape(-1, BASE).astype(np.float32)]


@dataclass
class Model:
    """Embedding, query/key/value projection, weight of each distance back, one output layer per digit, and the digits' base rates."""

    weights: dict[str, np.ndarray]
    rates: list[np.ndarray]

    def rows(self) -> np.ndarray:
        """All weights as rows of ``WIDTH`` numbers; the row of an id's embedding is the id."""
        return np.concatenate([w.reshape(-1, WIDTH) for w in self.weights.values()])

    def with_rows(self, rows: np.ndarray) -> Model:
        """This model with other weights, given as ``rows`` gives them."""
        ends = np.cumsum([w.size // WIDTH for w in self.weights.values()])
        parts = np.split(rows.astype(np.float32, copy=False), ends[:-1])
        return Model({k: p.reshape(w.shape) for (k, w), p in zip(self.weights.items(), parts)}, self.rates)

    def _attend(self, q: np.ndarray, k: np.ndarray, v: np.ndarray, first: np.ndarray):
        """What the tokens of each block take from their windows; attention weights and the sums to divide them by."""
        a = np.matmul(q, k.transpose(0, 2, 1))
        np.clip(a, -_STEEPEST, _STEEPEST, out=a)  # so that no sum is zero or infinite
        np.exp(a, out=a)
        a *= np.take(np.append(np.exp(self.weights["back"]), np.float32(0)), _BACK)
        a[first, :, :BLOCK] = 0
        total = (a.reshape(-1, 2 * BLOCK) @ np.ones(2 * BLOCK, np.float32)).reshape(len(a), BLOCK, 1)
        return np.matmul(a, v) / total, a, total

    def _predict(self, h: np.ndarray, targets: np.ndarray):
        """Each target's log probability; per digit the unscaled distribution, its sum, and where it holds the digit itself."""
        one, two = targets // (BASE * BASE), targets // BASE
        given = np.stack([np.zeros_like(one), one + 1, two + 1 + BASE], 1)
        z = h @ np.concatenate([self.weights[f"out{i}"] for i in range(3)], 1)
        z += np.take(np.concatenate(self.rates), given, 0).reshape(z.shape)
        at = np.stack([one, two % BASE, targets % BASE], 1) + np.arange(0, z.size, BASE).reshape(-1, 3)
        chosen = np.take(z, at)
        np.exp(z, out=z)
        mass = (z.reshape(-1, BASE) @ _ONES).reshape(-1, 3)
        return (chosen - np.log(mass)) @ _ONES[:3], z, mass, at

    def token_scores(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Natural log probability of every token of texts given end to end, and of each text's end."""
        inputs, targets, _, first = blocks(ids, sizes)
        logs = np.empty(targets.shape, np.float32)
        embed = self.weights["embed"]
        projected = embed @ self.weights["qkv"]
        for i in range(0, len(inputs), _CHUNK):
            # The block before the chunk comes along, so that each input is projected once.
            own = inputs[max(i - 1, 0):i + _CHUNK]
            own = own if i else np.concatenate([own[:1], own])
            flat = np.take(projected, own, 0)
            pairs = np.concatenate([flat[:-1, :, WIDTH:], flat[1:, :, WIDTH:]], 1)
            mixed = self._attend(flat[1:, :, :WIDTH], pairs[:, :, :WIDTH], pairs[:, :, WIDTH:], first[i:i + _CHUNK])[0]
            h = np.concatenate([np.take(embed, own[1:], 0), mixed], 2).reshape(-1, 2 * WIDTH)
            logs[i:i + _CHUNK] = self._predict(h, np.maximum(targets[i:i + _CHUNK].ravel(), 0))[0].reshape(-1, BLOCK)
        logs = logs.ravel()[targets.ravel() >= 0]
        ends = np.cumsum(sizes + 1) - 1
        return np.delete(logs, ends), logs[ends]


def fresh(counts: np.ndarray, seed: int = 7) -> Model:
    """An untrained model over the corpus counts of all ids."""
    random = np.random.default_rng(seed)
    draw = lambda *shape: (random.standard_normal(shape) * 0.1).astype(np.float32)
    return Model({"embed": draw(BASE ** 3, WIDTH) * 3, "qkv": draw(WIDTH, 3 * WIDTH) * 3,
                  "back": np.zeros(2 * BLOCK, np.float32),
                  **{f"out{i}": draw(2 * WIDTH, BASE) for i in range(3)}}, base_rates(counts))


def row_uses(ids: np.ndarray, sizes: np.ndarray, n_rows: int) -> np.ndarray:
    """How many tokens of the given texts use each row of weights."""
    uses = np.full(n_rows, float(len(ids) + len(sizes)))
    uses[:BASE ** 3] = np.bincount(ids, minlength=BASE ** 3)
    uses[[START, END]] += len(sizes)
    return uses


def train(ids: np.ndarray, sizes: np.ndarray, counts: np.ndarray) -> Model:
    """A new model after one pass over the given texts."""
    return fit(fresh(counts), ids, sizes)


def fit(model: Model, ids: np.ndarray, sizes: np.ndarray, rate: float = 0.01, seed: int = 7) -> Model:
    """``model`` after one more pass of Adam over all the given texts, in random order of blocks.

    Embeddings move only in steps that see their id.
    """
    if not len(sizes):
        return model
    rows = model.rows()
    model = model.with_rows(rows)
    w = model.weights  # parts of ``rows``, which each step changes in place
    inputs, targets, _, first = blocks(ids, sizes)
    before = np.roll(inputs, 1, 0)
    mean, square = np.zeros_like(rows), np.zeros_like(rows)
    others, latest = np.arange(len(w["embed"]), len(rows)), np.zeros(len(w["embed"]), np.int64)
    order = np.random.default_rng(seed).permutation(len(inputs))
    for step, start in enumerate(range(0, len(order), _BATCH), 1):
        pick = order[start:start + _BATCH]
        window = np.concatenate([before[pick], inputs[pick]], 1)
        x = np.take(w["embed"], window, 0)
        flat = (x.reshape(-1, WIDTH) @ w["qkv"]).reshape(len(pick), 2 * BLOCK, 3 * WIDTH)
        q, k, v = flat[:, BLOCK:, :WIDTH], flat[:, :, WIDTH:2 * WIDTH], flat[:, :, 2 * WIDTH:]
        mixed, a, total = model._attend(q, k, v, first[pick])
        h = np.concatenate([x[:, BLOCK:], mixed], 2).reshape(-1, 2 * WIDTH)

        real = targets[pick].ravel()
        _, z, mass, at = model._predict(h, np.maximum(real, 0))
        weight = ((real >= 0) / max((real >= 0).sum(), 1)).astype(np.float32)[:, None]
        z.reshape(-1, BASE)[:] *= (weight / mass).reshape(-1, 1)
        z.reshape(-1)[at] -= weight
        d_out = h.T @ z
        dh = (z @ np.concatenate([w[f"out{i}"] for i in range(3)], 1).T).reshape(len(pick), BLOCK, 2 * WIDTH)

        d_mixed = dh[:, :, WIDTH:] / total
        d_s = np.matmul(d_mixed, v.transpose(0, 2, 1))
        d_s -= np.einsum("bij,bij->bi", d_mixed, mixed)[:, :, None]
        d_s *= a
        d_near = np.ones(len(pick), np.float32) @ d_s.reshape(len(pick), -1)
        d_flat = np.zeros_like(flat)
        np.matmul(d_s, k, out=d_flat[:, BLOCK:, :WIDTH])
        np.matmul(d_s.transpose(0, 2, 1), q, out=d_flat[:, :, WIDTH:2 * WIDTH])
        np.matmul(a.transpose(0, 2, 1), d_mixed, out=d_flat[:, :, 2 * WIDTH:])
        d_flat = d_flat.reshape(-1, 3 * WIDTH)
        d_x = (d_flat @ w["qkv"].T).reshape(x.shape)
        d_x[:, BLOCK:] += dh[:, :, :WIDTH]

        # Each id's last place in the step stands for all its places.
        window = window.ravel()
        latest[window] = np.arange(len(window))
        last = latest[window]
        chosen = last == np.arange(len(window))
        place = (np.cumsum(chosen) - 1)[last]
        grad = np.concatenate([
            np.column_stack([np.bincount(place, d) for d in d_x.reshape(-1, WIDTH).T.astype(float, "C")]).ravel(), (x.reshape(-1, WIDTH).T @ d_flat).ravel(),
            np.bincount(_BACK.ravel(), d_near)[:2 * BLOCK], *(d_out[:, i * BASE:(i + 1) * BASE].ravel() for i in range(3))])
        grad = grad.astype(np.float32).reshape(-1, WIDTH)
        moved = np.concatenate([window[chosen], others])
        m, s = np.take(mean, moved, 0), np.take(square, moved, 0)
        m += 0.1 * (grad - m)
        s += 0.01 * (grad * grad - s)
        mean[moved], square[moved] = m, s
        rows[moved] -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return model
