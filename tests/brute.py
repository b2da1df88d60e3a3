"""Plain-Python reference computations over the topic table (no Spark)."""

from __future__ import annotations

import collections
import datetime as dt
import math
import re

import pandas as pd

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$")


def header(headers, name):
    if headers is None:
        return None
    for h in headers:
        if h["key"] == name:
            return None if h["value"] is None else bytes(h["value"]).decode("utf-8")
    return None


def instant(text):
    if text is None or not ISO.match(text):
        return None
    try:
        t = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def number(body, at):
    """The zigzag number at ``at`` and the position after it."""
    bits = shift = 0
    while True:
        bits |= (body[at] & 0x7F) << shift
        shift += 7
        at += 1
        if body[at - 1] < 0x80:
            return (bits >> 1) ^ -(bits & 1), at


def decoder(tables_dir):
    """Reads event values: two numbers and, from version 2 on, a channel or null."""
    reg = pd.read_parquet(f"{tables_dir}/schema_versions.parquet")
    reg = reg[reg.subject == "filing.transmitted-value"]
    versions = dict(zip(reg.schema_id, reg.version))

    def decode(v):
        if v is None:
            return True, None
        v = bytes(v)
        version = versions.get(int.from_bytes(v[1:5], "big")) if len(v) >= 5 and v[0] == 0 else None
        if version is None:
            return False, None
        try:
            product, at = number(v, 5)
            company, at = number(v, at)
            channel = None
            if version > 1:
                branch, at = number(v, at)
                if branch == 1:
                    size, at = number(v, at)
                    channel, at = v[at:at + size].decode("utf-8"), at + size
        except (IndexError, UnicodeDecodeError):
            return False, None
        data = {"product_code": product, "company_code": company, "channel": channel}
        return (True, {"data": data}) if at == len(v) else (False, None)
    return decode


def events(tables_dir):
    """Representative delivery per non-NULL id, with decoded fields."""
    t = pd.read_parquet(f"{tables_dir}/topic_records.parquet")
    t = t[t.topic == "filing.transmitted"].copy()
    t["id"] = [header(h, "id") for h in t.headers]
    t = t[t.id.notna()]
    t["ts"] = t.timestamp.dt.tz_convert("UTC").dt.tz_localize(None)
    t = t.sort_values(["ts", "partition", "offset"]).drop_duplicates("id", keep="first")
    decode = decoder(tables_dir)
    out = []
    for r in t.itertuples():
        ok, payload = decode(r.value)
        data = (payload or {}).get("data") or {}
        time = instant(header(r.headers, "time"))
        out.append(dict(id=r.id, ts=r.ts.to_pydatetime(), key=r.key, time=time,
                        date=None if time is None else time.date(),
                        type=header(r.headers, "type"), source=header(r.headers, "source"),
                        product_code=data.get("product_code"),
                        company_code=data.get("company_code"), channel=data.get("channel")))
    return out


def outcome_counts(evs, key):
    acc = collections.defaultdict(lambda: [0, 0, 0])
    for e in evs:
        a = acc[key(e)]
        a[0] += 1
        a[1] += e["company_code"] == 341
        a[2] += e["company_code"] == 350
    return [(*k, *v) for k, v in acc.items()]


def lag_seconds(e):
    return (e["ts"] - e["time"]).total_seconds()


def rank_bounds(values, q):
    s = sorted(values)
    n = len(s)
    lo = min(max(math.floor((q - 0.01) * n), 1), n)
    hi = min(max(math.ceil((q + 0.01) * n), 1), n)
    return s[lo - 1], s[hi - 1]
