"""A plain-Python statement of the line rules, used to check the Spark parser row by row.

It reads one line at a time with the standard ``json`` module, so it shares
no code with the Spark implementation.
"""

from __future__ import annotations

import json
import re
from decimal import Decimal

_WS = re.compile(r"[ \t\n\r]*")
_DIGITS = re.compile(r"^[+-]?[0-9]+\Z")
_LO, _HI = -(2**63), 2**63 - 1
ABSENT = object()


class _Dup(ValueError):
    pass


def _no_dups(pairs):
    seen = {}
    for k, v in pairs:
        if k in seen:
            raise _Dup(k)
        seen[k] = v
    return seen


class WrittenInt(int):
    """A number that remembers its characters."""


class WrittenDecimal(Decimal):
    """A number that remembers its characters."""


def _written(kind):
    def read(text):
        number = kind(text)
        number.text = text
        return number
    return read


def _bad_constant(name):
    raise ValueError(name)


_decoder = json.JSONDecoder(
    object_pairs_hook=_no_dups, parse_float=_written(WrittenDecimal), parse_int=_written(WrittenInt), parse_constant=_bad_constant
)


def load_first(text: str):
    """The first JSON value of a line, ignoring text after it; raises on bad JSON."""
    start = _WS.match(text, 0).end()
    value, _ = _decoder.raw_decode(text, start)
    return value


def as_int(x):
    if isinstance(x, bool):
        return None
    if isinstance(x, int):
        return x if _LO <= x <= _HI else None
    if isinstance(x, Decimal):
        n = int(x)
        return n if _LO <= n <= _HI else None
    if isinstance(x, str) and _DIGITS.match(x):
        n = int(x)
        return n if _LO <= n <= _HI else None
    return None


def is_scalar(x):
    return x is not None and not isinstance(x, (dict, list))


def as_text(x):
    if x is ABSENT:
        return None
    if isinstance(x, bool):
        return "true" if x else "false"
    return getattr(x, "text", x)


def judge(line: str):
    """Return (reject_reason, post dict or None) for one non-empty line."""
    try:
        root = load_first(line)
    except (ValueError, RecursionError):
        return "malformed_json", None
    if not isinstance(root, dict):
        return "not_object", None
    def g(obj, k):
        return obj.get(k, ABSENT)

    i = g(root, "id")
    if i is ABSENT:
        return "missing_id", None
    if as_int(i) is None:
        return "invalid_id", None
    t = g(root, "text")
    if t is not ABSENT and not is_scalar(t):
        return "invalid_text", None
    u = g(root, "user")
    if u is ABSENT:
        return "missing_user", None
    if not isinstance(u, dict):
        return "invalid_user", None
    uid = g(u, "id")
    if uid is ABSENT:
        return "missing_user_id", None
    if as_int(uid) is None:
        return "invalid_user_id", None
    un = g(u, "name")
    if un is not ABSENT and not is_scalar(un):
        return "invalid_user_name", None
    fc = g(u, "followers_count")
    if fc is ABSENT:
        return "missing_followers_count", None
    if as_int(fc) is None:
        return "invalid_followers_count", None
    ts = g(root, "timestamp_ms")
    if ts is ABSENT:
        return "missing_timestamp_ms", None
    if as_int(ts) is None:
        return "invalid_timestamp_ms", None
    rs = g(root, "retweeted_status")
    rid, rname = None, ABSENT
    if rs is not ABSENT:
        if not isinstance(rs, dict):
            return "invalid_retweet", None
        ru = g(rs, "user")
        if ru is ABSENT:
            return "missing_retweet_user", None
        if not isinstance(ru, dict):
            return "invalid_retweet_user", None
        rid = g(ru, "id")
        if rid is ABSENT:
            return "missing_retweet_user_id", None
        if rid is not None and as_int(rid) is None:
            return "invalid_retweet_user_id", None
        rname = g(ru, "name")
        if rname is not ABSENT and not is_scalar(rname):
            return "invalid_retweet_user_name", None
    lang = g(root, "lang")
    if lang is not ABSENT and not is_scalar(lang):
        return "invalid_lang", None
    post = {
        "post_id": as_int(i),
        "text": as_text(t),
        "user_id": as_int(uid),
        "user_name": as_text(un),
        "followers_count": as_int(fc),
        "is_retweet": rs is not ABSENT,
        "retweeted_user_id": as_int(rid) if rid not in (None,) and rs is not ABSENT else 0,
        "retweeted_user_name": as_text(rname),
        "timestamp_ms": as_int(ts),
        "lang": as_text(lang),
    }
    return None, post
