"""A plain-Python scorer written straight from the rules, one comment at a
time, used to check the Spark expressions."""

from __future__ import annotations

import math
import re
import string
from decimal import ROUND_HALF_UP, Decimal


def _is_caps(t: str) -> bool:
    return t.isupper()


def score(text: str, lexicon: dict, modifiers: dict) -> float:
    words = text.split()
    toks = []
    for w in words:
        s = w.strip(string.punctuation)
        toks.append(w if len(s) < 3 else s)
    toks = [t for t in toks if len(t) > 1]
    if not toks:
        return 0.0
    n_caps = sum(1 for t in toks if _is_caps(t))
    cap_diff = 0 < n_caps < len(toks)
    vals = []
    for i, t in enumerate(toks):
        low = t.lower()
        if low not in lexicon:
            vals.append(0.0)
            continue
        v = lexicon[low]
        if _is_caps(t) and cap_diff:
            v = v + 0.733 if v > 0 else v - 0.733
        for d, wgt in ((1, 1.0), (2, 0.95), (3, 0.9)):
            if i - d < 0:
                break
            prev = toks[i - d]
            pl = prev.lower()
            if pl in lexicon:
                continue
            kind = modifiers.get(pl)
            sc = 0.0
            if kind in ("booster", "dampener"):
                sc = 0.293 if kind == "booster" else -0.293
                if v < 0:
                    sc = -sc
                if _is_caps(prev) and cap_diff:
                    sc = sc + 0.733 if v > 0 else sc - 0.733
            v = v + sc * wgt
            if kind == "negator":
                v = v * -0.74
        vals.append(v)
    lows = [t.lower() for t in toks]
    ci = next((i for i, t in enumerate(lows) if modifiers.get(t) == "contrast"), None)
    if ci is not None:
        vals = [v * 0.5 if i < ci else v * 1.5 if i > ci else v for i, v in enumerate(vals)]
    s = 0.0
    for v in vals:
        s += v
    ne = min(text.count("!"), 4) * 0.292
    nq = text.count("?")
    qa = 0.96 if nq > 3 else nq * 0.18 if nq > 1 else 0.0
    if s > 0:
        s += ne + qa
    elif s < 0:
        s -= ne + qa
    c = s / math.sqrt(s * s + 15)
    c = max(-1.0, min(1.0, c))
    return float(Decimal(repr(c)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP))
