"""A small bidirectional gated recurrent network with attention pooling, in numpy.

It reads windows of word inputs, runs a GRU in both directions, weighs the
states by learned attention and turns their mean into a probability.
"""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class WindowNetwork:
    """Parameters by name; ``forward`` and ``backward`` work on ``(windows, steps, inputs)``."""

    def __init__(self, inputs: int, hidden: int = 8, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        self.weights: dict[str, np.ndarray] = {"attend": rng.normal(0, 0.3, (2 * hidden, hidden)), "focus": rng.normal(0, 0.3, hidden), "out": rng.normal(0, 0.3, 2 * hidden), "bias": np.zeros(1)}
        for way in ("ahead", "back"):
            # The gates lie side by side: update, reset, candidate.
            self.weights |= {f"{way}_x": rng.normal(0, 0.4, (inputs, 3 * hidden)), f"{way}_h": rng.normal(0, 0.3, (hidden, 3 * hidden)), f"{way}_b": np.zeros(3 * hidden)}

    def copy(self, kind: type) -> WindowNetwork:
        """A network with the same weights as another float type."""
        other = WindowNetwork(1, self.hidden)
        other.weights = {name: w.astype(kind) for name, w in self.weights.items()}
        return other

    def _run(self, x: np.ndarray, way: str, trace: list | None) -> np.ndarray:
        h = self.hidden
        wx, wh, b = (self.weights[f"{way}_{part}"] for part in "xhb")
        state, states = np.zeros((len(x), h), x.dtype), np.empty((len(x), x.shape[1], h), x.dtype)
        steps = range(x.shape[1]) if way == "ahead" else reversed(range(x.shape[1]))
        for t in steps:
            own = x[:, t] @ wx + b
            gates = _sigmoid(own[:, : 2 * h] + state @ wh[:, : 2 * h])
            update, reset = gates[:, :h], gates[:, h:]
            candidate = np.tanh(own[:, 2 * h :] + (reset * state) @ wh[:, 2 * h :])
            if trace is not None:
                trace.append((t, state, update, reset, candidate))
            state = state + update * (candidate - state)
            states[:, t] = state
        return states

    def forward(self, x: np.ndarray, trace: dict | None = None) -> np.ndarray:
        """The probability of each window."""
        steps = {way: [] if trace is not None else None for way in ("ahead", "back")}
        states = np.concatenate([self._run(x, way, steps[way]) for way in steps], axis=2)
        hidden = np.tanh(states @ self.weights["attend"])
        weight = np.exp(hidden @ self.weights["focus"])
        weight /= weight.sum(1, keepdims=True)
        pooled = (weight[:, :, None] * states).sum(1)
        if trace is not None:
            trace |= {"steps": steps, "states": states, "hidden": hidden, "weight": weight, "pooled": pooled}
        return _sigmoid(pooled @ self.weights["out"] + self.weights["bias"])

    def backward(self, x: np.ndarray, labels: np.ndarray) -> tuple[dict[str, np.ndarray], float]:
        """Gradients of the mean log loss by the weights and, as ``inputs``, by ``x``; and the loss."""
        trace: dict = {}
        chance = np.clip(self.forward(x, trace), 1e-7, 1 - 1e-7)
        loss = -np.mean(labels * np.log(chance) + (1 - labels) * np.log(1 - chance))
        w, grads = self.weights, {}
        top = (chance - labels) / len(x)
        grads["out"], grads["bias"] = top @ trace["pooled"], np.array([top.sum()])
        pooled = top[:, None] * w["out"]
        weight, states, hidden = trace["weight"], trace["states"], trace["hidden"]
        share = (states * pooled[:, None, :]).sum(2)
        score = weight * (share - (weight * share).sum(1, keepdims=True))
        grads["focus"] = np.einsum("ws,wsh->h", score, hidden)
        inner = score[:, :, None] * w["focus"] * (1 - hidden**2)
        grads["attend"] = np.einsum("wsi,wsh->ih", states, inner)
        into = weight[:, :, None] * pooled[:, None, :] + inner @ w["attend"].T
        grads["inputs"] = np.zeros_like(x)
        for i, way in enumerate(("ahead", "back")):
            grads |= self._through_time(x, way, trace["steps"][way], into[:, :, i * self.hidden : (i + 1) * self.hidden], grads["inputs"])
        return grads, float(loss)

    def _through_time(self, x: np.ndarray, way: str, steps: list, into: np.ndarray, inputs: np.ndarray) -> dict[str, np.ndarray]:
        h, wh = self.hidden, self.weights[f"{way}_h"]
        dx, dh, db = (np.zeros_like(self.weights[f"{way}_{part}"]) for part in "xhb")
        carried = np.zeros((len(x), h), x.dtype)
        for t, state, update, reset, candidate in reversed(steps):
            carried = carried + into[:, t]
            d_candidate = carried * update * (1 - candidate**2)
            d_update = carried * (candidate - state) * update * (1 - update)
            through = d_candidate @ wh[:, 2 * h :].T
            d_reset = through * state * reset * (1 - reset)
            gates = np.concatenate([d_update, d_reset], axis=1)
            dh[:, : 2 * h] += state.T @ gates
            dh[:, 2 * h :] += (reset * state).T @ d_candidate
            all_gates = np.concatenate([gates, d_candidate], axis=1)
            dx += x[:, t].T @ all_gates
            inputs[:, t] += all_gates @ self.weights[f"{way}_x"].T
            db += all_gates.sum(0)
            carried = carried * (1 - update) + through * reset + gates @ wh[:, : 2 * h].T
        return {f"{way}_x": dx, f"{way}_h": dh, f"{way}_b": db}


class Adam:
    """Adam steps on the weights of a network."""

    def __init__(self, network: WindowNetwork, rate: float = 0.01):
        self.network, self.rate, self.steps = network, rate, 0
        self.mean = {name: np.zeros_like(w) for name, w in network.weights.items()}
        self.square = {name: np.zeros_like(w) for name, w in network.weights.items()}

    def step(self, grads: dict[str, np.ndarray]) -> None:
        self.steps += 1
        for name in self.mean:
            grad = grads[name]
            self.mean[name] += 0.1 * (grad - self.mean[name])
            self.square[name] += 0.001 * (grad**2 - self.square[name])
            mean, square = self.mean[name] / (1 - 0.9**self.steps), self.square[name] / (1 - 0.999**self.steps)
            self.network.weights[name] -= self.rate * mean / (np.sqrt(square) + 1e-8)
