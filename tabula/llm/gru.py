"""A gated recurrent network over word symbols with a class-factored softmax, in NumPy.

A symbol is a frequent word, or a band of rarer words.  The network first
predicts the symbol's class and then, for frequent words, the word in its
class.  It starts out as the unigram model of the corpus and learns from there
by backpropagation truncated to windows, the state carried from one to the next.
"""

from __future__ import annotations

import numpy as np

HIDDEN = 24
CLASS_WORDS = 32
#: Steps between which the gradient is cut, and steps scored at once.
WINDOW = 16
LEARNING_RATE = 0.05

Parameters = dict[str, np.ndarray]


def start(words: np.ndarray, bands: np.ndarray, seed: int = 0) -> Parameters:
    """Parameters of the unigram model: ``words`` and ``bands`` hold the weight of each symbol."""
    random = np.random.default_rng(seed)
    groups = -(-len(words) // CLASS_WORDS)
    in_class = np.zeros((groups, CLASS_WORDS))
    in_class.ravel()[: len(words)] = words
    classes = np.concatenate([in_class.sum(axis=1), bands])
    with np.errstate(divide="ignore", invalid="ignore"):
        word_bias = np.maximum(np.nan_to_num(np.log(in_class / in_class.sum(axis=1, keepdims=True))), -50.0)
        word_bias[in_class == 0] = -50.0
        class_bias = np.where(classes > 0, np.log(classes / classes.sum()), -50.0)
    n = len(words) + len(bands)
    small = lambda *shape: random.normal(0, 0.1, shape)
    made = {
        "input": small(n, 3 * HIDDEN),
        "state": small(HIDDEN, 3 * HIDDEN),
        "class": np.zeros((HIDDEN, len(classes))),
        "class_bias": class_bias,
        "word": np.zeros((groups, HIDDEN, CLASS_WORDS)),
        "word_bias": word_bias,
    }
    return {k: v.astype(np.float32) for k, v in made.items()}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _step(p: Parameters, symbol: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
    """The next state, and what its gradient needs."""
    given, kept = p["input"][symbol], state @ p["state"]
    gates = _sigmoid(given[:, : 2 * HIDDEN] + kept[:, : 2 * HIDDEN])
    hold, reset, recalled = gates[:, :HIDDEN], gates[:, HIDDEN:], kept[:, 2 * HIDDEN :]
    new = np.tanh(given[:, 2 * HIDDEN :] + reset * recalled)
    return new + hold * (state - new), hold, reset, recalled, new


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def _classes(p: Parameters, symbol: np.ndarray, n_words: int) -> np.ndarray:
    """The class of each symbol; bands come after the classes of words."""
    return np.where(symbol < n_words, symbol // CLASS_WORDS, symbol - n_words + len(p["word"]))


def _by_class(group: np.ndarray, groups: int) -> list[tuple[int, np.ndarray]]:
    """Rows of each class of words."""
    order = np.argsort(group, kind="stable")
    edges = np.searchsorted(group[order], np.arange(groups + 1))
    return [(c, order[a:b]) for c, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)) if a < b]


def log_probabilities(p: Parameters, states: np.ndarray, symbol: np.ndarray, n_words: int) -> np.ndarray:
    """Log-probability (natural) of each symbol after its state; of a band as a whole."""
    group = _classes(p, symbol, n_words)
    out = _log_softmax(states @ p["class"] + p["class_bias"])[np.arange(len(symbol)), group]
    for c, rows in _by_class(group, len(p["word"])):
        inside = _log_softmax(states[rows] @ p["word"][c] + p["word_bias"][c])
        out[rows] += inside[np.arange(len(rows)), symbol[rows] % CLASS_WORDS]
    return out


def score_texts(p: Parameters, symbols: np.ndarray, first: np.ndarray, n_words: int, begin: int) -> np.ndarray:
    """Log-probability of every whole text; ``first`` holds each one's first symbol plus the total.

    Texts advance together, longest first, and keep their state from window to
    window until they end.  ``begin`` is the symbol every text follows.
    """
    length = np.diff(first)
    order = np.argsort(-length, kind="stable")
    length, at = length[order], first[:-1][order]
    total = np.zeros(len(order))
    state = np.zeros((len(order), HIDDEN), dtype=np.float32)
    before = np.full(len(order), begin)
    for t in range(0, int(length[0]) if len(length) else 0, WINDOW):
        states, targets, rows = [], [], []
        for k in range(t, t + WINDOW):
            n = int(np.searchsorted(-length, -k, side="left"))
            if n == 0:
                break
            state = _step(p, before[:n], state[:n])[0]
            before = symbols[at[:n] + k]
            states.append(state)
            targets.append(before)
            rows.append(np.arange(n))
        found = log_probabilities(p, np.concatenate(states), np.concatenate(targets), n_words)
        total += np.bincount(np.concatenate(rows), found, len(total))
    out = np.empty(len(order))
    out[order] = total
    return out


def learn_texts(
    p: Parameters, memory: Parameters, symbols: np.ndarray, at: np.ndarray, length: np.ndarray, n_words: int, begin: int
) -> None:
    """Fit to every symbol of the texts that start ``at`` these places and are so long, in place.

    The texts advance together and keep their state from window to window until they end.
    """
    order = np.argsort(-length, kind="stable")
    at, length = at[order], length[order]
    state = np.zeros((len(order), HIDDEN), dtype=np.float32)
    before = np.full(len(order), begin)
    for t in range(0, int(length[0]) if len(length) else 0, WINDOW):
        n = int(np.searchsorted(-length, -t, side="left"))
        step = t + np.arange(WINDOW)
        inside = step < length[:n, None]
        window = np.where(inside, symbols[np.where(inside, at[:n, None] + step, 0)], -1)
        state = learn(p, memory, window, n_words, before[:n], state[:n])
        before = window[:, -1]


def learn(
    p: Parameters, memory: Parameters, symbols: np.ndarray, n_words: int, begin: int | np.ndarray, state: np.ndarray | None = None
) -> np.ndarray:
    """Fit to a batch of equally long stretches ``(text, step)``, window by window, in place.

    -1 ends a text early.  ``memory`` sums squared gradients, by which steps shrink.
    ``begin`` is the symbol before each stretch and ``state`` the one reached there,
    none at the begin of texts.  Returns the state after the stretches.
    """
    if state is None:
        state = np.zeros((len(symbols), HIDDEN), dtype=np.float32)
    inputs = np.concatenate([np.broadcast_to(begin, len(symbols))[:, None], symbols[:, :-1]], axis=1)
    for t in range(0, symbols.shape[1], WINDOW):
        y, x = symbols[:, t : t + WINDOW].T, np.maximum(inputs[:, t : t + WINDOW].T, 0)
        there = y.ravel() >= 0
        if not there.any():
            break
        trace = []
        for now in x:
            before = state
            state, *rest = _step(p, now, state)
            trace.append((before, *rest, state))
        states = np.concatenate([s[-1] for s in trace])
        rows = np.flatnonzero(there)
        symbol, given = y.ravel()[rows], states[rows]
        group = _classes(p, symbol, n_words)
        error = np.exp(_log_softmax(given @ p["class"] + p["class_bias"]))
        error[np.arange(len(rows)), group] -= 1
        grad = {k: np.zeros_like(v) for k, v in p.items() if k != "input"}
        to_input = []
        grad["class"], grad["class_bias"] = given.T @ error, error.sum(axis=0)
        back = error @ p["class"].T
        for c, r in _by_class(group, len(p["word"])):
            wrong = np.exp(_log_softmax(given[r] @ p["word"][c] + p["word_bias"][c]))
            wrong[np.arange(len(r)), symbol[r] % CLASS_WORDS] -= 1
            grad["word"][c], grad["word_bias"][c] = given[r].T @ wrong, wrong.sum(axis=0)
            back[r] += wrong @ p["word"][c].T
        from_output = np.zeros_like(states)
        from_output[rows] = back
        from_output = from_output.reshape(len(x), -1, HIDDEN)
        later = np.zeros_like(state)
        for k in range(len(x) - 1, -1, -1):
            before, hold, reset, recalled, new, _ = trace[k]
            error = from_output[k] + later
            d_new = error * (1 - hold) * (1 - new * new)
            d_hold = error * (before - new) * hold * (1 - hold)
            d_reset = d_new * recalled * reset * (1 - reset)
            inner = np.concatenate([d_hold, d_reset, d_new * reset], axis=1)
            to_input.append(np.concatenate([d_hold, d_reset, d_new], axis=1))
            grad["state"] += before.T @ inner
            later = error * hold + inner @ p["state"].T
        # only the symbols that were read change their row
        order = np.argsort(x[::-1].ravel(), kind="stable")
        seen, edges = np.unique(x[::-1].ravel()[order], return_index=True)
        steps = [("input", seen, np.add.reduceat(np.concatenate(to_input)[order], edges, axis=0))]
        for name, rows, g in [*steps, *((k, slice(None), g) for k, g in grad.items())]:
            g /= len(x)
            memory[name][rows] += g * g
            p[name][rows] -= LEARNING_RATE * g / np.sqrt(memory[name][rows] + 1e-6)
    return state
