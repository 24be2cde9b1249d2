"""Vessel tracks, stops, harbours and routes worked out one row at a time, to compare with."""

from collections import Counter, defaultdict
from math import asin, ceil, cos, floor, radians, sin, sqrt


def metres(a, b):
    lon1, lat1, lon2, lat2 = map(radians, (*a, *b))
    half = sin((lat2 - lat1) / 2) ** 2 + cos(lat1) * cos(lat2) * sin((lon2 - lon1) / 2) ** 2
    return 2 * 6_371_000 * asin(sqrt(min(half, 1)))


def positions(points):
    """``{vessel: {time: (lon, lat)}}`` at each full ten minutes."""
    tracks = defaultdict(set)
    for t, vessel, lon, lat in points:
        if abs(lon) <= 180 and abs(lat) <= 90:
            tracks[vessel].add((t, lon, lat))
    out = {}
    for vessel, track in tracks.items():
        track = sorted(track)

        def unreachable(a, b):
            far = metres(a[1:], b[1:])
            return far > 10_000 and far > 50 * abs(a[0] - b[0])

        kept = {}
        for i, p in enumerate(track):
            jump = 0 < i < len(track) - 1 and unreachable(track[i - 1], p) and unreachable(p, track[i + 1])
            if not jump:
                kept[p[0]] = max(kept.get(p[0], p[1:]), p[1:])
        times, found = sorted(kept), {}
        for a, b in zip(times, [*times[1:], None]):
            if a % 600 == 0:
                found[a] = kept[a]
            if b is not None and b - a <= 21_600:
                for t in range((a // 600 + 1) * 600, b, 600):
                    found[t] = tuple(x + (y - x) * (t - a) / (b - a) for x, y in zip(kept[a], kept[b]))
        if found:
            out[vessel] = found
    return out


def stops(where):
    """``(vessel, start, end, lon, lat)`` of every stop."""
    out = []
    for vessel, found in where.items():
        groups = []
        for t in sorted(found):
            ahead = [found.get(t + 600 * k) for k in range(1, 7)]
            if all(p is not None and metres(found[t], p) <= 500 for p in ahead):
                if groups and t <= groups[-1][1]:
                    groups[-1][1] = t + 3600
                else:
                    groups.append([t, t + 3600])
        for start, end in groups:
            at = [found[t] for t in range(start, end + 1, 600)]
            out.append((vessel, start, end, *(sum(axis) / len(at) for axis in zip(*at))))
    return out


def harbours(found):
    """``{(vessel, start): (is_core, harbour)}``."""
    near = {s[:2]: [(metres(s[3:], o[3:]), *o[:2]) for o in found if metres(s[3:], o[3:]) <= 500] for s in found}
    core = {key for key, around in near.items() if len(around) >= 10}
    home = {}
    for first in sorted(core):
        reached = [] if first in home else [first]
        while reached:
            key = reached.pop()
            if key not in home:
                home[key] = f"{first[0]}_{first[1]}"
                reached += [o[1:] for o in near[key] if o[1:] in core]
    out = {}
    for key, around in near.items():
        nearest = min((o for o in around if o[1:] in core), default=None)
        out[key] = key in core, home.get(key) or (nearest and home[nearest[1:]])
    return out


def itineraries(found, home):
    """``{vessel: [(harbour, start, end), ...]}`` in time order, stops without a harbour left out."""
    out = defaultdict(list)
    for vessel, start, end, *_ in sorted(found):
        if home[vessel, start][1]:
            out[vessel].append((home[vessel, start][1], start, end))
    return out


def traffic(calls):
    trips = defaultdict(list)
    for vessel, stays in calls.items():
        for a, b in zip(stays, stays[1:]):
            if a[0] != b[0]:
                trips[a[0], b[0]].append((vessel, b[1] - a[2]))
    return {pair: (len(t), len({v for v, _ in t}), sum(s for _, s in t) / len(t) / 3600) for pair, t in trips.items()}


def routes(calls):
    seen = defaultdict(list)
    for vessel, stays in calls.items():
        way = [h for i, (h, *_) in enumerate(stays) if i == 0 or stays[i - 1][0] != h]
        for i in range(len(way)):
            for j in range(i + 2, len(way) + 1):
                seen[">".join(way[i:j])].append(vessel)
    return {r: (r.count(">") + 1, len(set(v)), len(v)) for r, v in seen.items() if len(set(v)) >= 2}


def nearest(where):
    moments = defaultdict(list)
    for vessel, found in where.items():
        for t, p in found.items():
            moments[t].append((vessel, p))
    out = {}
    for t, there in moments.items():
        for vessel, p in there:
            others = [(floor(metres(p, q) + 0.5), other) for other, q in there if other != vessel]
            if others:
                out[vessel, t] = min(others)
    return out


def zoom_levels(points):
    seen = defaultdict(list)
    for _, vessel, lon, lat in points:
        x, y = ceil(lon / 0.01), ceil(lat / 0.01)
        for level in range(16):
            seen[level, -(-x // 2 ** level), -(-y // 2 ** level)].append(vessel)
    return {cell: (len(v), len(set(v))) for cell, v in seen.items()}


def hubs(where, found):
    """``{place: (moves_in, moves_out, score)}``, iterated with the weight of dead ends spread out."""
    at_rest = {(v, t) for v, start, end, *_ in found for t in range(start, end, 600)}
    moves = Counter()
    for vessel, track in where.items():
        for t, p in track.items():
            if t + 600 in track and (vessel, t) not in at_rest:
                a, b = (tuple(ceil(c / 0.01) for c in q) for q in (p, track[t + 600]))
                if a != b:
                    moves[a, b] += 1
    n_out, n_in = Counter(), Counter()
    for (a, b), n in moves.items():
        n_out[a] += n
        n_in[b] += n
    places = n_out.keys() | n_in.keys()
    score = dict.fromkeys(places, 1 / max(len(places), 1))
    for _ in range(150):
        lost = sum(score[p] for p in places if not n_out[p])
        fresh = dict.fromkeys(places, (0.15 + 0.85 * lost) / max(len(places), 1))
        for (a, b), n in moves.items():
            fresh[b] += 0.85 * score[a] * n / n_out[a]
        score = fresh
    return {p: (n_in[p], n_out[p], score[p]) for p in places}


def silences(reports, patience=21_600):
    """``{(vessel, last_seen, alarm, back)}``."""
    heard = defaultdict(set)
    for t, vessel, *_ in reports:
        heard[vessel].add(t)
    latest = max((t for times in heard.values() for t in times), default=0)
    return {(v, a, a + patience, b) for v, times in heard.items()
            for a, b in zip(sorted(times), [*sorted(times)[1:], None]) if (latest if b is None else b) - a > patience}
