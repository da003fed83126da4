"""Plain-Python versions of the rules, used to check the Spark jobs.

They follow the written rules line by line with no attempt at speed, over
the small inputs the tests use.
"""

from __future__ import annotations

import re

NULL_TOKEN = "\\N"
WHOLE = re.compile(r"^[+-]?[0-9]+$")
DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")


def strip_line(line: str) -> str:
    if line.startswith("\ufeff"):
        line = line[1:]
    if line.endswith("\r"):
        line = line[:-1]
    return line


def split_csv(text: str) -> list[str]:
    """Comma-separated fields; a field in double quotes (closed right before a
    comma or the end) may hold commas, and "" inside it stands for one quote."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf, closed = i + 1, [], False
            while j < n:
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    closed = j + 1 == n or text[j + 1] == ","
                    break
                buf.append(text[j])
                j += 1
            if closed:
                fields.append("".join(buf))
                i = j + 1
                if i >= n:
                    return fields
                i += 1
                continue
        k = text.find(",", i)
        if k == -1:
            fields.append(text[i:])
            return fields
        fields.append(text[i:k])
        i = k + 1


def _whole(field):
    if field is None or field == NULL_TOKEN:
        return None, False
    t = field.strip(" ")
    if WHOLE.match(t):
        v = int(t)
        if -(2**63) <= v < 2**63:
            return v, False
    return None, True


def _decimal(field):
    if field is None or field == NULL_TOKEN:
        return None, False
    t = field.strip(" ")
    if DECIMAL.match(t):
        return float(t), False
    return None, True


def parse_sales(line: str):
    """(id, product, amount, sale_date, bad) or None for a skipped line."""
    text = strip_line(line)
    if text == "":
        return None
    f = split_csv(text)
    def get(i):
        return f[i] if i < len(f) else None

    def nul(v):
        return None if v is None or v == NULL_TOKEN else v

    id_v, id_bad = _whole(get(0))
    am_v, am_bad = _decimal(get(2))
    id_bad = id_bad and get(0) != ""
    am_bad = am_bad and get(2) != ""
    return id_v, nul(get(1)), am_v, nul(get(3)), len(f) != 4 or id_bad or am_bad


def parse_event(line: str):
    """(user_id, event_type, event_data, timestamp, bad) or None for a skipped line."""
    text = strip_line(line)
    if text == "":
        return None
    commas = text.count(",")
    parts = text.split(",")
    first = parts[0]
    user, user_bad = _whole(first)
    if commas < 3:
        return user, parts[1] if commas >= 2 else None, None, None, True
    last = parts[-1]
    ts, ts_bad = _whole(last)
    middle = text[len(first) + len(parts[1]) + 2: len(text) - len(last) - 1]
    return user, parts[1], middle, ts, user_bad or ts_bad


def pagerank(nodes: list[str], edges: dict[tuple[str, str], float], damping=0.85, tol=1e-13) -> dict[str, float]:
    import numpy as np

    idx = {p: i for i, p in enumerate(sorted(nodes))}
    n = len(idx)
    out = np.zeros(n)
    m = np.zeros((n, n))
    for (s, d), w in edges.items():
        m[idx[d], idx[s]] += w
        out[idx[s]] += w
    for j in range(n):
        if out[j] > 0:
            m[:, j] /= out[j]
    r = np.full(n, 1.0 / n)
    while True:
        dangling = r[out == 0].sum()
        new = (1 - damping) / n + damping * (m @ r + dangling / n)
        if np.abs(new - r).sum() < tol:
            r = new
            break
        r = new
    return {p: float(r[i]) for p, i in idx.items()}
