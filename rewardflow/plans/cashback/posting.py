"""Posting rules for one request, in plain Python decimals, used inside the per-client replay.

These mirror the column rules in ``pricing.priced(posting=True)`` exactly, including SQL NULL
semantics: any comparison with a missing value is not true, and arithmetic with it is missing.
"""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

ZERO = Decimal(0)
CENT = Decimal("0.01")
BASIS = Decimal("0.0001")
HUNDRED = Decimal(100)
MAX_REFUND_RATIO = 100_000  # times the original amount; the ledger stores percentages below ten million


def _add(*xs):
    if any(x is None for x in xs):
        return None
    out = ZERO
    for x in xs:
        out += x
    return out


def _sub(a, b):
    return None if a is None or b is None else a - b


def _cmp(a, b, op):
    if a is None or b is None:
        return False
    return op(a, b)


def lt(a, b):
    return _cmp(a, b, lambda x, y: x < y)


def le(a, b):
    return _cmp(a, b, lambda x, y: x <= y)


def gt(a, b):
    return _cmp(a, b, lambda x, y: x > y)


def ge(a, b):
    return _cmp(a, b, lambda x, y: x >= y)


def round_to(x, unit):
    return None if x is None else x.quantize(unit, rounding=ROUND_HALF_UP)


def percent_of(amount, pct):
    if amount is None or pct is None:
        return None
    return round_to(amount * pct / HUNDRED, CENT)


def least(*xs):
    vals = [x for x in xs if x is not None]
    return min(vals) if vals else None


def price_post(U, M, R, T, B, L, X, r, k, D, amount, eco: bool, capx: bool):
    """(cashback, percent) of a post; U is the used amount of the request's bucket."""
    MR = _add(M, R)
    H = _sub(MR, U)
    if lt(U, M):
        base = percent_of(amount, _add(B, L))
        p = None if base is None else k * base
    elif eco:
        p = ZERO
    elif lt(U, MR):
        base = percent_of(amount, r)
        p = None if base is None else k * base
    elif ge(U, MR):
        p = ZERO
    else:
        p = None
    if le(H, ZERO):
        D = ZERO
    if eco and gt(p, ZERO):
        paid = least(p, T) if le(_add(p, U), M) else _sub(M, U)
    elif capx and k == 0:
        paid = ZERO
    elif capx and le(D, p) and ge(H, ZERO):
        paid = D
    elif le(p, T) and le(p, H) and gt(H, ZERO):
        paid = p
    elif gt(p, T) and le(T, H):
        paid = T
    elif gt(T, H) and (ge(p, T) or (gt(p, ZERO) and le(p, T))):
        paid = H
    else:
        paid = ZERO
    if lt(U, M):
        pct = _add(B, L, X)
    elif lt(U, MR):
        pct = r
    else:
        pct = ZERO
    if eco and ge(U, M):
        pct = ZERO
    return paid, pct


def reverse_amounts(refund, o_amount, o_cashback):
    """(cashback, percent) of one reversal row against an original."""
    q = round_to(refund / o_amount, CENT)
    if o_amount > refund:
        cb = -round_to(q * o_cashback, BASIS)
    else:
        cb = -o_cashback
    return cb, q * HUNDRED
