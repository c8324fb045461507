"""Plain-Python versions of operators, for comparison on small rows."""

from __future__ import annotations

import heapq
import re
from collections import Counter

import xxhash


def simhash(text, shingle=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    runs = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(prints, distance=2):
    """Smallest id reachable over fingerprints that differ in at most ``distance`` bits."""
    root = {key: key for key in prints}

    def find(key):
        while root[key] != key:
            key = root[key]
        return key

    keys = sorted(prints)
    for i, a in enumerate(keys):
        for b in keys[i + 1 :]:
            if (prints[a] ^ prints[b]).bit_count() <= distance:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {key: find(key) for key in keys}


def benchmark_words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def contamination(docs, items, window=10):
    """Per document id: words, words hit and sorted ids of the items that occur."""
    passages = {}
    for item, text in items:
        words = benchmark_words(text)
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            passages.setdefault(tuple(words[i : i + size]), set()).add(str(item))
    sizes = {len(p) for p in passages}
    result = {}
    for key, text in docs:
        words, hit, found = benchmark_words(text), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                owners = passages.get(tuple(words[i : i + size]))
                if owners:
                    hit.update(range(i, i + size))
                    found |= owners
        result[key] = (len(words), len(hit), sorted(found))
    return result


def without_repeats(docs, length=35):
    """Per document id: words, words removed and the text left."""
    split = {key: re.findall(r"[^\x20\x09-\x0D]+", text or "") for key, text in docs}
    starts = Counter(tuple(w[i : i + length]) for w in split.values() for i in range(len(w) - length + 1))
    result = {}
    for key, words in split.items():
        gone = set()
        for i in range(len(words) - length + 1):
            if starts[tuple(words[i : i + length])] > 1:
                gone.update(range(i, i + length))
        result[key] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return result


def secrets(text):
    """Spans of secrets as (kind, start, end), by start and then in the order of the kinds."""
    text, found = text or "", []
    assign = re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
    )
    found += [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return [(("assign", "access", "hex")[kind], start, end) for start, kind, end in sorted(found)]


def targets(sizes, shares, most_epochs=3):
    """Words wanted per source, by handing on the excess until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {name: shares[i % len(shares)] for i, name in enumerate(names)}
    left, free, result = float(sum(sizes.values())), list(names), {}
    while free:
        level = left / sum(weight[n] for n in free)
        over = [n for n in free if level * weight[n] >= most_epochs * sizes[n]]
        if not over:
            return result | {n: level * weight[n] for n in free}
        for name in over:
            result[name] = float(most_epochs * sizes[name])
            left -= result[name]
            free.remove(name)
    return result


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def periodic_runs(tokens, least_length=24, least_periods=3):
    """All runs as (start, length, period), by trying every period."""
    found = []
    for period in range(1, len(tokens) // least_periods + 1):
        start = 0
        for i in range(len(tokens) - period + 1):
            if i + period < len(tokens) and tokens[i] == tokens[i + period]:
                continue
            length, stretch = i + period - start, tokens[start : i + period]
            smaller = any(
                all(stretch[k] == stretch[k + p] for k in range(length - p)) for p in range(1, period) if period % p == 0
            )
            if length >= max(least_length, least_periods * period) and not smaller:
                found.append((start, length, period))
            start = i + 1
    return sorted(found)


def without_runs(tokens, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(tokens) if i not in gone)


def faults(turns):
    """The first fault of each (role, text) turn."""
    result = []
    for i, (_, text) in enumerate(turns):
        said = "".join(words(text))
        if not said:
            result.append("blank")
        elif turns[i] in turns[:i]:
            result.append("duplicate")
        else:
            result.append("" if said[-1] in ".!?" else "truncated")
    return result


def cheapest_repair(turns):
    """Cost, edits and repaired turns, from all edits in order of cost."""
    found, heap = faults(turns), [(0, "", 0, ())]
    while True:
        cost, audit, at, kept = heapq.heappop(heap)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in kept)):
            return cost, audit, list(kept)
        steps = [(5, "I", at, ((role, ""),)) for role in ("user", "assistant")]
        if at < len(turns):
            role, text = turns[at]
            steps.append((2, "D", at + 1, ()))
            if found[at] in ("", "truncated"):
                extra = 5 if found[at] else 0
                steps.append((extra, "K", at + 1, ((role, text),)))
                steps += [(1 + extra, "R", at + 1, ((new, text),)) for new in ("user", "assistant")]
        for more, edit, then, added in steps:
            roles = "".join(role[:1] or "-" for role, _ in kept + added)
            if re.fullmatch("(s?(ua)*u?)?", roles):
                heapq.heappush(heap, (cost + more, audit + edit, then, kept + added))


def shingles(text, size=4):
    lowered = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(lowered[i : i + size]) for i in range(max(1, len(lowered) - size + 1))} if lowered else set()


def overlap_groups(sets, percent=80):
    """Smallest id reachable over sets that share ``percent`` of their union."""
    root = {key: key for key in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {key: low if r == high else r for key, r in root.items()}
    return root
