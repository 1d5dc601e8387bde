"""Right singular vectors of a small matrix by bidiagonal qd iteration.

A matrix is reduced to an upper bidiagonal one by Householder reflections. Its
squared singular values come from the differential qd transform with shifts
(dqds), which only adds and multiplies positive numbers between shifts and so keeps small values accurate. The vectors
come from twisted factorisations of the shifted product: two one-sided
factorisations meet where their common pivot is least, and the vector is read off
the multipliers. Vectors of values that lie close together are made orthogonal to each other.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
TINY = np.finfo(float).tiny
# Bounds for pivots and for parts of a vector on its way, so that no product leaves the range of doubles.
LEAST, HUGE = 1e-60, 1e60
CLOSE = 1e-3


def bidiagonalise(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal ``a``, upper diagonal ``b`` and orthogonal ``v`` with ``r @ v = u @ B`` for some orthogonal ``u``."""
    m = np.array(r, dtype=float)
    p = m.shape[1]
    v = np.eye(p)

    def mirror(x: np.ndarray) -> np.ndarray:
        """The unit normal of the plane that mirrors ``x`` onto the first axis; zero for a zero vector."""
        w = x.copy()
        w[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(w)
        return w / size if size > 0 else w

    for i in range(p):
        w = mirror(m[i:, i])
        m[i:, i:] -= 2 * np.outer(w, w @ m[i:, i:])
        if i < p - 2:
            w = mirror(m[i, i + 1 :])
            m[:, i + 1 :] -= 2 * np.outer(m[:, i + 1 :] @ w, w)
            v[:, i + 1 :] -= 2 * np.outer(v[:, i + 1 :] @ w, w)
    return np.diag(m).copy(), np.diag(m, 1).copy(), v


def _qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float]:
    """One dqds transform and the least pivot met; a negative one means that the shift was too large."""
    new_q, new_e, d = [], [], q[0] - shift
    least = d
    for ei, qi in zip(e, q[1:]):
        top = d + ei
        ratio = qi / top if top else 0.0
        new_q.append(top)
        new_e.append(ei * ratio)
        d = d * ratio - shift if top else qi - shift
        least = min(least, d)
    return [*new_q, d], new_e, least


def squared_singular_values(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The squares of the singular values of the bidiagonal matrix, largest first."""
    found, pieces = [], [([float(x) ** 2 for x in a], [float(x) ** 2 for x in b], 0.0)]
    while pieces:
        q, e, taken = pieces.pop()
        while q:
            cut = next((i for i in range(len(e) - 1, -1, -1) if e[i] <= EPS**2 * (taken + min(q[i], q[i + 1])) or e[i] < TINY), None)
            if cut is not None and cut < len(e) - 1:
                pieces.append((q[: cut + 1], e[:cut], taken))
                q, e = q[cut + 1 :], e[cut + 1 :]
                continue
            if cut is not None or len(q) == 1:
                found.append(taken + q.pop())
                e = e[:-1]
                continue
            # The least eigenvalue of the last two rows is a shift that is nearly always small enough.
            low, high, off = q[-1], q[-2] + e[-1], e[-1] * q[-1]
            half = (high + low) / 2
            shift = max(0.0, (high * low - off) / (half + np.sqrt(max(half**2 - high * low + off, 0.0))) if half else 0.0)
            for shift in (shift * (1 - 4 * EPS), shift / 2, shift / 16, 0.0):
                new_q, new_e, least = _qd_step(q, e, shift)
                if least >= 0:
                    break
            q, e, taken = new_q, new_e, taken + shift
    return np.sort(np.array(found))[::-1]


def _twisted_vectors(a: np.ndarray, b: np.ndarray, value: float):
    """Unit vectors of ``B'B`` near the eigenvalue ``value``, by falling quality of their twist."""
    p, n = len(a), range(len(a) - 1)
    d, l = a**2, b / a[:-1]
    floor = lambda x: x if abs(x) > LEAST else LEAST
    s, down = np.empty(p), np.empty(p - 1)
    s[0] = -value
    for i in n:
        down[i] = l[i] * d[i] / floor(s[i] + d[i])
        s[i + 1] = down[i] * l[i] * s[i] - value
    r, up = np.empty(p), np.empty(p - 1)
    r[-1] = d[-1] - value
    for i in reversed(n):
        ratio = d[i] / floor(d[i] * l[i] ** 2 + r[i + 1])
        up[i] = l[i] * ratio
        r[i] = r[i + 1] * ratio - value
    for k in np.argsort(np.abs(s + r + value), kind="stable"):
        z = np.zeros(p)
        z[k] = 1.0
        for i in range(k - 1, -1, -1):
            z[i] = -down[i] * z[i + 1]
            if abs(z[i]) > HUGE:
                z /= HUGE
        for i in range(k, p - 1):
            z[i + 1] = -up[i] * z[i]
            if abs(z[i + 1]) > HUGE:
                z /= HUGE
        yield z / np.linalg.norm(z)


def right_singular(r: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest squared singular values of the square matrix ``r`` and, as columns, their right vectors."""
    a, b, v = bidiagonalise(r)
    scale = max(np.abs(a).max(initial=0.0), np.abs(b).max(initial=0.0))
    if scale == 0:
        return np.zeros(most), v[:, :most]
    a, b = a / scale, b / scale
    values = squared_singular_values(a, b)
    # A pivot of zero has no factorisation; one of rounding size changes nothing that can be seen.
    a = np.where(np.abs(a) < EPS, EPS, a)
    b = np.where(np.abs(b) < EPS**2, EPS**2, b)
    vectors = np.zeros((len(a), min(most, len(a))))
    for j in range(vectors.shape[1]):
        near = np.flatnonzero(np.abs(values[:j] - values[j]) <= CLOSE * values[0])
        best = (-1.0, None)
        for z in _twisted_vectors(a, b, values[j]):
            rest = z - vectors[:, near] @ (vectors[:, near].T @ z)
            size = np.linalg.norm(rest)
            if size > best[0]:
                best = (size, rest / size if size else rest)
            if size > 0.5:
                break
        z = best[1] - vectors[:, :j] @ (vectors[:, :j].T @ best[1])
        vectors[:, j] = z / np.linalg.norm(z)
    return values[: vectors.shape[1]] * scale**2, v @ vectors
