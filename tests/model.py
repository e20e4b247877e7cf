"""A plain-Python model of the jobs, row by row, for checking the Spark results on small tables.

It follows the stated rules directly (strict JSON per line, distinct
tuples, pairwise sums) with no attempt at efficiency.
"""

from __future__ import annotations

import hashlib
import json
import math
import re
from collections import defaultdict
from decimal import Decimal

CLOCK = re.compile(r"^(\d+):(\d+):(\d+(?:\.\d*)?|\.\d+)$")
FILE_ID = re.compile(r"(\d+)_tracking[^/]*$")


def _only_nan(token: str) -> float:
    if token == "NaN":
        return float("nan")
    raise ValueError(token)


def parse_line(line: str):
    """The frame dict of a good line, or None."""
    if line.strip() == "":
        return None
    try:
        value = json.loads(line, parse_constant=_only_nan)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def reason(line: str) -> str | None:
    if line.strip() == "":
        return "blank"
    return None if parse_line(line) is not None else "malformed"


def clock_seconds(text):
    if not isinstance(text, str):
        return None
    m = CLOCK.match(text)
    if not m:
        return None
    return int(m.group(1)) * 3600 + int(m.group(2)) * 60 + float(m.group(3))


def match_id(source_file: str):
    m = FILE_ID.search(source_file)
    return int(m.group(1)) if m else None


def render(value) -> str:
    """Shortest round-trip decimal of the value as a double, no exponent; None or NaN is nan."""
    if value is None:
        return "nan"
    f = float(value)
    if math.isnan(f):
        return "nan"
    if math.isinf(f):
        return "inf" if f > 0 else "-inf"
    text = repr(f)
    if "e" in text or "E" in text:
        text = format(Decimal(text), "f")
    if "." not in text:
        text += ".0"
    return text


def sha(text: str) -> str:
    return hashlib.sha256(text.replace(" ", "").encode("utf-8")).hexdigest()


def _num(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        f = float(v)
        return None if math.isnan(f) else f
    return None


def _int(v):
    return v if isinstance(v, int) and not isinstance(v, bool) else None


def distinct_lines(feed_rows):
    """feed rows (source_file, line_no, received_at, line) with copies removed."""
    seen = {}
    for r in feed_rows:
        seen.setdefault((r["source_file"], r["line_no"]), r)
    return list(seen.values())


def frames(feed_rows):
    out = []
    for r in distinct_lines(feed_rows):
        f = parse_line(r["line"])
        if f is None:
            continue
        poss = f.get("possession") if isinstance(f.get("possession"), dict) else {}
        data = f.get("data") if isinstance(f.get("data"), list) else None
        out.append(
            {
                "source_file": r["source_file"],
                "match_id": match_id(r["source_file"]),
                "line_no": r["line_no"],
                "received_at": r["received_at"],
                "frame": _int(f.get("frame")),
                "period": _int(f.get("period")),
                "clock": f.get("timestamp") if isinstance(f.get("timestamp"), str) else None,
                "clock_seconds": clock_seconds(f.get("timestamp")),
                "possession_group": poss.get("group") if isinstance(poss.get("group"), str) else None,
                "possession_object": _int(poss.get("trackable_object")),
                "n_objects": len(data) if data is not None else 0,
                "data": data or [],
            }
        )
    return out


def rejects(feed_rows):
    return {
        (r["source_file"], r["line_no"]): reason(r["line"])
        for r in distinct_lines(feed_rows)
        if reason(r["line"]) is not None
    }


def spatial_fact(frame_rows):
    candidates = set()
    for f in frame_rows:
        for e in f["data"]:
            obj = _int(e.get("trackable_object")) if isinstance(e, dict) else None
            if obj is None:
                continue
            candidates.add(
                (f["match_id"], obj, f["period"], f["clock_seconds"], _num(e.get("x")), _num(e.get("y")), _num(e.get("z")))
            )
    best = {}
    for m, obj, period, ts, x, y, z in candidates:
        if m is None or period is None or ts is None:
            continue
        key = sha("".join(render(v) for v in (obj, period, ts, x, y, z, m)))
        order = tuple((v is not None, v if v is not None else 0.0) for v in (ts, x, y, z))
        if key not in best or order < best[key][0]:
            best[key] = (order, dict(id=key, match_id=m, timestamp=ts, trackable_object=obj, period=period, x=x, y=y, z=z))
    return [v[1] for v in best.values()]


def label(bucket: int, width: int) -> str:
    return f"{round(width * bucket / 60)}-{round((width * bucket + width - 1) / 60)}"


def intensity(spatial_rows, width=300):
    counts = defaultdict(int)
    for r in spatial_rows:
        if r["timestamp"] < 0:
            continue
        key = (r["match_id"], math.floor(r["timestamp"] / width))
        counts[key] += int(r["x"] is not None and r["y"] is not None)
    return {k: (label(k[1], width), v) for k, v in counts.items()}


def centroids(spatial_rows, width=120, ball=55):
    groups = defaultdict(list)
    for r in spatial_rows:
        if r["trackable_object"] == ball or r["timestamp"] < 0:
            continue
        groups[(r["match_id"], math.floor(r["timestamp"] / width), r["trackable_object"])].append(r)
    out = {}
    for key, rows in groups.items():
        xs = [r["x"] for r in rows if r["x"] is not None]
        ys = [r["y"] for r in rows if r["y"] is not None]
        out[key] = (
            sum(xs) / len(xs) if xs else None,
            sum(ys) / len(ys) if ys else None,
            len({r["period"] for r in rows}),
            len(rows),
        )
    return out


def spread(spatial_rows, count_once=False, width=120):
    buckets = defaultdict(list)
    for (m, b, obj), (cx, cy, periods, _) in centroids(spatial_rows, width).items():
        buckets[(m, b)].append((obj, cx, cy, 1 if count_once else periods))
    out = {}
    for key, points in buckets.items():
        pts = [p for p in points if p[1] is not None and p[2] is not None]
        if sum(p[3] for p in pts) < 2:
            out[key] = (label(key[1], width), None)
            continue
        total = 0.0
        for i in range(len(pts)):
            for j in range(i + 1, len(pts)):
                total += pts[i][3] * pts[j][3] * math.hypot(pts[i][1] - pts[j][1], pts[i][2] - pts[j][2])
        out[key] = (label(key[1], width), total)
    return out


def first_documents(doc_rows):
    best = {}
    for d in doc_rows:
        key = (d["received_at"], d["source_file"])
        if d["id"] not in best or key < best[d["id"]][0]:
            best[d["id"]] = (key, d)
    return [v[1] for v in best.values()]


def _freeze(value):
    if isinstance(value, dict):
        return tuple(sorted((k, _freeze(v)) for k, v in value.items()))
    if isinstance(value, list):
        return tuple(_freeze(v) for v in value)
    return value


def roster(doc):
    seen, out = set(), []
    for p in doc["players"] or []:
        key = _freeze(p)
        if key not in seen:
            seen.add(key)
            out.append(p)
    return out


def match_end(frame_rows):
    out = {}
    for f in frame_rows:
        cur = out.get(f["match_id"])
        c = f["clock_seconds"]
        out[f["match_id"]] = c if cur is None else (cur if c is None else max(cur, c))
    return out


def player_info(docs, ends):
    out = []
    for d in docs:
        for p in roster(d):
            start, end = clock_seconds(p["start_time"]), clock_seconds(p["end_time"])
            if start is None:
                played = 0.0
            elif end is not None:
                played = end - start
            else:
                e = ends.get(d["id"])
                played = None if e is None else e - start
            role = (p["player_role"] or {}).get("name") if p["player_role"] is not None else None
            out.append(dict(match_id=d["id"], player_id=p["id"], team_id=p["team_id"], trackable_object=p["trackable_object"],
                            player_role=role, start_seconds=start, end_seconds=end, seconds_played=played, entry=p))
    return out


def round_half_away(x: float) -> int:
    return int(math.copysign(math.floor(abs(x) + 0.5), x))


def performance_fact(info_rows):
    best = {}
    for r in info_rows:
        p = r["entry"]
        values = [r["team_id"], r["player_role"], r["seconds_played"], p["goal"], p["yellow_card"], p["red_card"], p["injured"], p["own_goal"], r["player_id"], r["match_id"]]
        if any(v is None for v in values) or len(r["player_role"]) > 255:
            continue
        text = (f"{r['match_id']}{r['player_id']}{r['team_id']}{render(r['seconds_played'])}{r['player_role']}"
                f"{p['goal']}{p['yellow_card']}{p['red_card']}{'True' if p['injured'] else 'False'}{p['own_goal']}")
        key = sha(text)
        row = dict(id=key, match_id=r["match_id"], player_id=r["player_id"], team_id=r["team_id"], player_role=r["player_role"],
                   seconds_played=round_half_away(r["seconds_played"]), goal=p["goal"], yellow_card=p["yellow_card"],
                   red_card=p["red_card"], injured=p["injured"], own_goal=p["own_goal"])
        if key not in best or r["player_id"] < best[key]["player_id"]:
            best[key] = row
    return list(best.values())


def possession_fact(frame_rows, info_rows):
    holders = {(f["match_id"], f["possession_object"], f["clock_seconds"]) for f in frame_rows if f["possession_object"] is not None}
    teams = defaultdict(set)
    for r in info_rows:
        if r["trackable_object"] is not None:
            teams[(r["match_id"], r["trackable_object"])].add(r["team_id"])
    best = {}
    for m, obj, ts in holders:
        for team in teams.get((m, obj), ()):
            if team is None or m is None:
                continue
            key = sha("".join(render(v) for v in (obj, ts, m, team)))
            order = ((ts is not None, ts or 0.0), obj, team, m)
            if key not in best or order < best[key][0]:
                best[key] = (order, dict(id=key, match_id=m, team_id=team, trackable_object=obj, timestamp=ts))
    return [v[1] for v in best.values()]
