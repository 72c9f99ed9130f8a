"""A small gated recurrent network over word types, in numpy.

The next type's probability is that of its class, times its own within the class, so
two short softmaxes stand for one over all types.  Many texts run side by side as
streams; a text lies whole in one stream and starts from an empty state, and the state
carries over from window to window.
"""

from __future__ import annotations

import heapq

import numpy as np

CLASSES, PER_CLASS = 32, 16
TYPES = CLASSES * PER_CLASS
UNITS = 16
STREAMS = 512
WINDOW = 16


def streams(lengths: np.ndarray, count: int = STREAMS) -> np.ndarray:
    """Token numbers by step and stream; texts follow each other in streams of like length.

    Streams are in falling order of length, and -1 fills those that have ended.
    """
    count = max(1, min(count, len(lengths)))
    first = np.cumsum(lengths) - lengths
    heap, held = [(0, k) for k in range(count)], [[] for _ in range(count)]
    for text in np.argsort(-lengths, kind="stable").tolist():
        filled, k = heap[0]
        held[k].append(text)
        heapq.heapreplace(heap, (filled + int(lengths[text]), k))
    sizes = {k: size for size, k in heap}
    grid = np.full((max(sizes.values()), count), -1, np.int64)
    for column, k in enumerate(sorted(sizes, key=lambda k: -sizes[k])):
        at = 0
        for text in held[k]:
            grid[at : at + lengths[text], column] = np.arange(first[text], first[text] + lengths[text])
            at += lengths[text]
    return grid


class Network:
    """Parameters by name, as float32 arrays."""

    SHAPES = {
        "inputs": (TYPES, 3 * UNITS), "state": (UNITS, 3 * UNITS),
        "classes": (UNITS + 1, CLASSES), "members": (CLASSES, UNITS + 1, PER_CLASS),
    }

    def __init__(self, parameters: dict[str, np.ndarray]):
        self.parameters = parameters
        self.squares = {name: np.full(value.shape, 1e-6, np.float32) for name, value in parameters.items()}

    @classmethod
    def fresh(cls, shares: np.ndarray) -> Network:
        """Small random weights; the outputs start at ``shares``, each type's part of all tokens."""
        rng = np.random.default_rng(7)
        parameters = {name: rng.normal(0, 0.1, shape).astype(np.float32) for name, shape in cls.SHAPES.items()}
        by_class = (shares + 1e-7).reshape(CLASSES, PER_CLASS)
        parameters["classes"][-1] = np.log(by_class.sum(axis=1))
        parameters["members"][:, -1] = np.log(by_class / by_class.sum(axis=1, keepdims=True))
        return cls(parameters)

    @classmethod
    def from_vector(cls, vector: np.ndarray) -> Network:
        parameters, at = {}, 0
        for name, shape in cls.SHAPES.items():
            size = int(np.prod(shape))
            parameters[name] = np.array(vector[at : at + size], np.float32).reshape(shape)
            at += size
        return cls(parameters)

    def vector(self) -> np.ndarray:
        return np.concatenate([self.parameters[name].ravel() for name in self.SHAPES])

    def log_probabilities(self, types: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Natural log of each token's probability, given all that its text has before it."""
        out = np.zeros(len(types))
        self._run(types, lengths, lambda tokens, _, values: out.__setitem__(tokens, values), learns=False)
        return out

    def learn(self, types: np.ndarray, lengths: np.ndarray, rate: float = 0.05) -> None:
        """One pass over the texts by backpropagation, cut at each window of steps."""
        self.rate = np.float32(rate)
        self._run(types, lengths, lambda *_: None, learns=True)

    def _run(self, types: np.ndarray, lengths: np.ndarray, emit, learns: bool) -> None:
        if not len(types):
            return
        grid = streams(lengths)
        starts = np.zeros(len(types) + 1, bool)
        starts[(np.cumsum(lengths) - lengths)[lengths > 0]] = True
        state = np.zeros((grid.shape[1], UNITS), np.float32)
        previous = np.zeros(grid.shape[1], np.int64)
        for top in range(0, len(grid), WINDOW):
            window = grid[top : top + WINDOW]
            live = int((window[0] >= 0).sum())
            window = window[:, :live]
            targets = types[np.maximum(window, 0)]
            inputs = np.concatenate((previous[None, :live], targets[:-1]))
            opens = starts[window]
            opens[window < 0] = True
            memory, hidden, state = self._forward(inputs, opens, state[:live])
            previous = targets[-1]
            real = (window >= 0).ravel()
            values, slopes = self._outputs(hidden.reshape(-1, UNITS), targets.ravel(), real, learns)
            emit(window.ravel()[real], None, values[real])
            if learns:
                self._backward(memory, slopes.reshape(hidden.shape), inputs, opens)

    def _forward(self, inputs: np.ndarray, opens: np.ndarray, state: np.ndarray):
        """States after each step's input; a text's first token is predicted from nothing."""
        table, weights = self.parameters["inputs"], self.parameters["state"]
        memory, hidden = [], np.empty((*inputs.shape, UNITS), np.float32)
        for step, (types, fresh) in enumerate(zip(inputs, opens)):
            given, carried = table[types], state @ weights
            gates = 1 / (1 + np.exp(-(given[:, : 2 * UNITS] + carried[:, : 2 * UNITS])))
            keep, reset = gates[:, :UNITS], gates[:, UNITS:]
            new = np.tanh(given[:, 2 * UNITS :] + reset * carried[:, 2 * UNITS :])
            memory.append((state, keep, reset, new, carried[:, 2 * UNITS :]))
            state = new + keep * (state - new)
            state[fresh] = 0
            hidden[step] = state
        return memory, hidden, state

    def _outputs(self, hidden: np.ndarray, targets: np.ndarray, real: np.ndarray, learns: bool):
        """Log probability of each target and, if it learns, the slopes by the states."""
        hidden = np.concatenate((hidden, np.ones((len(hidden), 1), np.float32)), axis=1)
        classes, members = targets // PER_CLASS, targets % PER_CLASS
        rows = np.arange(len(targets))
        values, chance = _softmax(hidden @ self.parameters["classes"], classes, rows)
        slopes = None
        if learns:
            chance[rows, classes] -= 1
            chance[~real] = 0
            slopes = chance @ self.parameters["classes"].T
            steps = {"classes": hidden.T @ chance, "members": np.zeros(self.SHAPES["members"], np.float32)}
        order = np.argsort(classes.astype(np.int16), kind="stable")
        bounds = np.searchsorted(classes[order], np.arange(CLASSES + 1))
        for k in range(CLASSES):
            own = order[bounds[k] : bounds[k + 1]]
            if not len(own):
                continue
            inside, weights = hidden[own], self.parameters["members"][k]
            part, chance = _softmax(inside @ weights, members[own], rows[: len(own)])
            values[own] += part
            if learns:
                chance[rows[: len(own)], members[own]] -= 1
                chance[~real[own]] = 0
                slopes[own] += chance @ weights.T
                steps["members"][k] = inside.T @ chance
        if learns:
            self._step(steps)
            slopes = slopes[:, :-1]
        return values, slopes

    def _backward(self, memory, slopes: np.ndarray, inputs: np.ndarray, opens: np.ndarray) -> None:
        weights = self.parameters["state"]
        own, carried = np.empty((2, *inputs.shape, 3 * UNITS), np.float32)
        later = np.zeros_like(slopes[0])
        for step in reversed(range(len(inputs))):
            state, keep, reset, new, mixed = memory[step]
            slope = slopes[step] + later
            slope[opens[step]] = 0
            by_new = slope * (1 - keep) * (1 - new * new)
            own[step, :, :UNITS] = slope * (state - new) * keep * (1 - keep)
            own[step, :, UNITS : 2 * UNITS] = by_new * mixed * reset * (1 - reset)
            own[step, :, 2 * UNITS :] = by_new
            carried[step] = own[step]
            carried[step, :, 2 * UNITS :] *= reset
            later = slope * keep + carried[step] @ weights.T
        states = np.concatenate([part[0] for part in memory])
        used = inputs.ravel()
        order = np.argsort(used.astype(np.int16), kind="stable")
        kinds, first = np.unique(used[order], return_index=True)
        table = np.zeros(self.SHAPES["inputs"], np.float32)
        table[kinds] = np.add.reduceat(own.reshape(-1, 3 * UNITS)[order], first)
        self._step({"inputs": table, "state": states.T @ carried.reshape(-1, 3 * UNITS)})

    def _step(self, slopes: dict[str, np.ndarray]) -> None:
        for name, slope in slopes.items():
            self.squares[name] += slope * slope
            self.parameters[name] -= self.rate * slope / np.sqrt(self.squares[name])


def _softmax(scores: np.ndarray, targets: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    np.clip(scores, -60, 60, out=scores)  # so that no exponential leaves float32
    chosen = scores[rows, targets]
    chance = np.exp(scores, out=scores)
    total = chance @ np.ones(chance.shape[1], np.float32)
    values = (chosen - np.log(total)).astype(np.float64)
    chance /= total[:, None]
    return values, chance
