"""Whole-number vectors in plain Python, for tests that compare with brute force."""

import hashlib
import math

import numpy as np

SCHEMA = "vec_id long, embedding array<float>, label int"


def whole(vector, scale):
    """floor(scale * x) of each component; nothing if one is missing or not finite."""
    if vector is None or any(x is None or not math.isfinite(x) for x in vector):
        return None
    return [math.floor(scale * float(np.float32(x))) for x in vector]


def starts(rows, seed, k):
    return sorted(rows, key=lambda r: hashlib.sha256(f"{seed}{r[0]}".encode()).hexdigest())[:k]
