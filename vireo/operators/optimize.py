"""Minimising a smooth convex function whose value and gradient come from a distributed pass over the data."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np


def minimize_steps(evaluate: Callable[[np.ndarray], tuple[float, np.ndarray]], start: np.ndarray, memory: int = 10, tolerance: float = 1e-6) -> Iterator[np.ndarray]:
    """The points that limited-memory BFGS reaches, one per iteration, until the value hardly falls any more."""
    x = start
    value, gradient = evaluate(x)
    pairs: list[tuple[np.ndarray, np.ndarray]] = []
    while True:
        direction, kept = -gradient, []
        for s, y in reversed(pairs):
            a = (s @ direction) / (s @ y)
            direction = direction - a * y
            kept.append(a)
        if pairs:
            s, y = pairs[-1]
            direction = direction * ((s @ y) / (y @ y))
        for (s, y), a in zip(pairs, reversed(kept)):
            direction = direction + (a - (y @ direction) / (s @ y)) * s
        slope = gradient @ direction
        step = 1.0 if pairs else 1.0 / max(1.0, float(np.linalg.norm(gradient)))
        while slope < 0:
            new_value, new_gradient = evaluate(x + step * direction)
            if new_value <= value + 1e-4 * step * slope or step < 1e-10:
                break
            step /= 2
        if slope >= 0 or new_value >= value:
            return
        s, y = step * direction, new_gradient - gradient
        if s @ y > 0:
            pairs = [*pairs, (s, y)][-memory:]
        fell = value - new_value
        x, value, gradient = x + s, new_value, new_gradient
        yield x
        if fell <= tolerance * max(abs(value), 1e-12):
            return
