"""A bidirectional gated recurrent network over bytes, in numpy."""

from __future__ import annotations

import numpy as np

_BLOCK = 8192


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def pad(sequences: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bytes as a (time, sequence) array, and each sequence's length."""
    lengths = np.fromiter(map(len, sequences), np.int64, len(sequences))
    steps = np.zeros((int(lengths.max(initial=0)), len(sequences)), np.uint8)
    steps.T[np.arange(len(steps)) < lengths[:, None]] = np.frombuffer(b"".join(sequences), np.uint8)
    return steps, lengths


class ByteTagger:
    """Gives every byte of a sequence a probability for each class.

    Two gated recurrent layers read the bytes forwards and backwards; a
    position's class follows from both states there. ``fit`` trains by
    backpropagation through time with Adam.
    """

    def __init__(self, classes: int, hidden: int = 16, seed: int = 7):
        rng = np.random.default_rng(seed)
        make = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
        self.hidden = hidden
        self.weights = {"out": make(2 * hidden, classes, scale=0.1), "bias": np.zeros(classes, np.float32)}
        for way in "fb":  # input rows hold the update gate, the reset gate and the candidate
            self.weights[f"in_{way}"] = make(256, 3 * hidden, scale=0.5)
            self.weights[f"gates_{way}"] = make(hidden, 2 * hidden, scale=hidden**-0.5)
            self.weights[f"new_{way}"] = make(hidden, hidden, scale=hidden**-0.5)

    def _read(self, steps: np.ndarray, way: str, keep: list | None = None) -> np.ndarray:
        """The state at every step; ``keep`` collects what the backward pass needs."""
        h, w = self.hidden, self.weights
        inputs, gates, new = w[f"in_{way}"], w[f"gates_{way}"], w[f"new_{way}"]
        state = np.zeros((steps.shape[1], h), np.float32)
        states = np.empty((*steps.shape, h), np.float32)
        for t in range(len(steps)):
            x = inputs[steps[t]]
            both = _sigmoid(x[:, :2 * h] + state @ gates)
            update, reset = both[:, :h], both[:, h:]
            candidate = np.tanh(x[:, 2 * h:] + (reset * state) @ new)
            if keep is not None:
                keep.append((state, update, reset, candidate))
            state = states[t] = state + update * (candidate - state)
        return states

    @staticmethod
    def _turn(steps: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Where each position of the reversed sequences comes from; padding stays at the end."""
        at = np.arange(len(steps))[:, None]
        return np.where(at < lengths, lengths - 1 - at, at)

    def _probabilities(self, forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
        h, w = self.hidden, self.weights
        scores = forward @ w["out"][:h] + backward @ w["out"][h:] + w["bias"]
        scores = np.exp(scores - scores.max(-1, keepdims=True))
        return scores / scores.sum(-1, keepdims=True)

    def label(self, sequences: list[bytes]) -> np.ndarray:
        """Class probabilities of every byte of all sequences in a row."""
        steps, lengths = pad(sequences)
        turn = self._turn(steps, lengths)
        forward = self._read(steps, "f")
        backward = self._read(np.take_along_axis(steps, turn, 0), "b")
        p = self._probabilities(forward, np.take_along_axis(backward, turn[:, :, None], 0))
        return p.transpose(1, 0, 2)[np.arange(len(steps)) < lengths[:, None]]

    def pool(self, sequences: list[bytes], bounds: np.ndarray) -> np.ndarray:
        """For each sequence, the sum of class probabilities from its first position in ``bounds`` up to its second."""
        out = np.zeros((len(sequences), len(self.weights["bias"])), np.float32)
        order = np.argsort(np.fromiter(map(len, sequences), np.int64, len(sequences)), kind="stable")
        for i in range(0, len(order), _BLOCK):
            part = order[i:i + _BLOCK]
            steps, lengths = pad([sequences[j] for j in part])
            turn = self._turn(steps, lengths)
            forward = self._read(steps, "f")
            backward = self._read(np.take_along_axis(steps, turn, 0), "b")
            p = self._probabilities(forward, np.take_along_axis(backward, turn[:, :, None], 0))
            at = np.arange(len(steps))[:, None]
            p[(at < bounds[part, 0]) | (at >= bounds[part, 1])] = 0
            out[part] = p.sum(0)
        return out

    def _back(self, way: str, steps: np.ndarray, kept: list, error: np.ndarray, grads: dict) -> None:
        """Backpropagation through time; ``error`` is the loss gradient at every state."""
        h, w = self.hidden, self.weights
        gates, new = w[f"gates_{way}"], w[f"new_{way}"]
        g_in, g_gates, g_new = np.zeros_like(w[f"in_{way}"]), np.zeros_like(gates), np.zeros_like(new)
        carried = np.zeros_like(error[0])
        for t in range(len(steps) - 1, -1, -1):
            state, update, reset, candidate = kept[t]
            d = carried + error[t]
            d_candidate = d * update * (1 - candidate * candidate)
            d_reset_state = d_candidate @ new.T
            d_both = np.concatenate([d * (candidate - state) * update * (1 - update),
                                     d_reset_state * state * reset * (1 - reset)], 1)
            carried = d * (1 - update) + d_reset_state * reset + d_both @ gates.T
            g_new += (reset * state).T @ d_candidate
            g_gates += state.T @ d_both
            np.add.at(g_in, steps[t], np.concatenate([d_both, d_candidate], 1))
        grads |= {f"in_{way}": g_in, f"gates_{way}": g_gates, f"new_{way}": g_new}

    def gradients(self, sequences: list[bytes], classes: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean cross-entropy over all positions, and its gradient for every weight."""
        h, w = self.hidden, self.weights
        steps, lengths = pad(sequences)
        turn = self._turn(steps, lengths)
        turned = np.take_along_axis(steps, turn, 0)
        kept_f, kept_b = [], []
        forward = self._read(steps, "f", kept_f)
        backward = np.take_along_axis(self._read(turned, "b", kept_b), turn[:, :, None], 0)
        p = self._probabilities(forward, backward)
        inside = np.arange(len(steps))[:, None] < lengths
        own = (np.arange(len(steps))[:, None], np.arange(len(sequences)), classes)
        loss = -float(np.log(p[own][inside] + 1e-12).mean())
        p[own] -= 1
        p *= (inside / inside.sum())[:, :, None].astype(np.float32)
        grads = {"bias": p.sum((0, 1)), "out": np.concatenate([np.tensordot(s, p, ((0, 1), (0, 1))) for s in (forward, backward)])}
        self._back("f", steps, kept_f, p @ w["out"][:h].T, grads)
        self._back("b", turned, kept_b, np.take_along_axis(p @ w["out"][h:].T, turn[:, :, None], 0), grads)
        return loss, grads

    def fit(self, sequences: list[bytes], classes: np.ndarray, steps: int = 1500, batch: int = 256,
            rate: float = 0.01, seed: int = 7) -> "ByteTagger":
        rng = np.random.default_rng(seed)
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            chosen = rng.integers(0, len(sequences), batch)
            _, grads = self.gradients([sequences[i] for i in chosen], classes[chosen])
            pace = rate * min(1, 2 * (1 - step / (steps + 1)))
            for k, g in grads.items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                self.weights[k] -= pace * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-7)
        return self
