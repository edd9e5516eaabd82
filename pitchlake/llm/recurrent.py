"""A small bidirectional gated recurrent network with attention pooling, in numpy.

Arrays are float32 and shaped (sequence, step, feature). One network call
handles a batch of sequences of equal length.
"""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def new_network(inputs: int, hidden: int, seed: int = 1) -> dict[str, np.ndarray]:
    """Parameters of an untrained network."""
    rng = np.random.default_rng(seed)
    shapes = {"q": (2 * hidden,), "w": (2 * hidden,), "c": (1,)}
    for side in "fb":
        shapes |= {f"W{side}": (inputs, 3 * hidden), f"U{side}": (hidden, 3 * hidden), f"b{side}": (3 * hidden,)}
    return {k: (rng.normal(size=s) * (0 if k[0] in "bc" else s[0] ** -0.5)).astype(np.float32) for k, s in shapes.items()}


def _run(gates: np.ndarray, u: np.ndarray, memory: list | None) -> np.ndarray:
    """Hidden states of one direction, from the input's share of the gates."""
    n, steps, width = gates.shape
    h = width // 3
    out = np.zeros((n, steps, h), np.float32)
    state = np.zeros((n, h), np.float32)
    for t in range(steps):
        own = state @ u
        zr = _sigmoid(gates[:, t, :2 * h] + own[:, :2 * h])
        z, r = zr[:, :h], zr[:, h:]
        new = np.tanh(gates[:, t, 2 * h:] + r * own[:, 2 * h:])
        if memory is not None:
            memory.append((state, z, r, new, own[:, 2 * h:]))
        state = new + z * (state - new)
        out[:, t] = state
    return out


def _run_back(grad: np.ndarray, u: np.ndarray, memory: list) -> tuple[np.ndarray, np.ndarray]:
    """Gradients with respect to the gates' input share and ``u``."""
    n, steps, h = grad.shape
    gates, du, carry = np.zeros((n, steps, 3 * h), np.float32), np.zeros_like(u), np.zeros((n, h), np.float32)
    for t in reversed(range(steps)):
        state, z, r, new, own = memory[t]
        d = grad[:, t] + carry
        dn = d * (1 - z) * (1 - new * new)
        dz = d * (state - new) * z * (1 - z)
        dr = dn * own * r * (1 - r)
        gates[:, t] = np.concatenate([dz, dr, dn], axis=1)
        through = np.concatenate([dz, dr, dn * r], axis=1)
        du += state.T @ through
        carry = d * z + through @ u.T
    return gates, du


def logits(net: dict[str, np.ndarray], x: np.ndarray, memory: dict | None = None) -> np.ndarray:
    """One logit per sequence; ``memory`` receives what :func:`gradients` needs."""
    sides = []
    for side, order in (("f", slice(None)), ("b", slice(None, None, -1))):
        steps = [] if memory is not None else None
        sides.append(_run((x[:, order] @ net[f"W{side}"]) + net[f"b{side}"], net[f"U{side}"], steps)[:, order])
        if memory is not None:
            memory[side] = steps
    hidden = np.concatenate(sides, axis=2)
    weight = np.exp(hidden @ net["q"])
    weight /= weight.sum(axis=1, keepdims=True)
    pooled = np.einsum("nt,nth->nh", weight, hidden)
    if memory is not None:
        memory |= {"hidden": hidden, "weight": weight, "pooled": pooled}
    return pooled @ net["w"] + net["c"][0]


def gradients(net: dict[str, np.ndarray], x: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean log loss of a batch."""
    m: dict = {}
    error = ((_sigmoid(logits(net, x, m)) - label) / len(x)).astype(np.float32)
    pooled = error[:, None] * net["w"]
    about = np.einsum("nth,nh->nt", m["hidden"] - m["pooled"][:, None], pooled) * m["weight"]
    hidden = m["weight"][:, :, None] * pooled[:, None] + about[:, :, None] * net["q"]
    out = {"w": error @ m["pooled"], "c": error.sum(keepdims=True), "q": np.einsum("nt,nth->h", about, m["hidden"])}
    h = hidden.shape[2] // 2
    for side, order, part in (("f", slice(None), slice(h)), ("b", slice(None, None, -1), slice(h, None))):
        gates, out[f"U{side}"] = _run_back(hidden[:, order, part], net[f"U{side}"], m[side])
        out[f"W{side}"] = np.einsum("nti,ntg->ig", x[:, order], gates)
        out[f"b{side}"] = gates.sum(axis=(0, 1))
    return out


def trained(net: dict[str, np.ndarray], batches, rate: float = 0.01) -> dict[str, np.ndarray]:
    """Fit a network to batches of (sequences, labels) with Adam."""
    mean = {k: np.zeros_like(v) for k, v in net.items()}
    square = {k: np.zeros_like(v) for k, v in net.items()}
    for step, (x, label) in enumerate(batches, 1):
        for k, g in gradients(net, x, label).items():
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.999 * square[k] + 0.001 * g * g
            net[k] = net[k] - np.float32(rate) * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)
    return net
