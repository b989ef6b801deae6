"""The same results by plain loops over a few rows, to compare the operators with."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def exact_groups(rows):
    """{(id, digest): (keep_id, size)} of (id, text) rows; ids are distinct."""
    groups = defaultdict(list)
    for doc, text in rows:
        groups[sha((text or "").translate(FOLD))].append(doc)
    return {(d, digest): (max(ids, key=lambda x: (x is not None, x)), len(ids))
            for digest, ids in groups.items() for d in ids}


def without_passages(rows, width=13):
    """{id: (words, removed, kept text)}; ids are distinct and not null."""
    first = {}
    for doc, text in sorted(rows):
        w = words(text)
        for i in range(len(w) - width + 1):
            first.setdefault(tuple(w[i : i + width]), doc)
    out = {}
    for doc, text in rows:
        w = words(text)
        gone = set()
        for i in range(len(w) - width + 1):
            if first[tuple(w[i : i + width])] < doc:
                gone.update(range(i, i + width))
        out[doc] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    return out


def contamination(rows, items, width=13):
    """{id: (words, hit words, items as sorted strings)}."""
    term = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    passages = defaultdict(set)
    for item, text in items:
        w = term.findall((text or "").translate(FOLD))
        size = min(width, len(w))
        for i in range(len(w) - size + 1) if w else ():
            passages[tuple(w[i : i + size])].add(str(item))
    sizes = {len(p) for p in passages}
    out = {}
    for doc, text in rows:
        w, hit, found = term.findall((text or "").translate(FOLD)), set(), set()
        for size in sizes:
            for i in range(len(w) - size + 1):
                if held := passages.get(tuple(w[i : i + size])):
                    hit.update(range(i, i + size))
                    found |= held
        out[doc] = (len(w), len(hit), sorted(found))
    return out


def similar(rows, threshold=0.8, width=5):
    """{id: (smallest id that links lead to, number of links)}; ids are distinct."""
    sets = {}
    for doc, text in rows:
        w = words(text)
        size = min(width, len(w))
        sets[doc] = {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if w else set()
    holders = defaultdict(set)
    for doc, shingles in sets.items():
        for s in shingles:
            holders[s].add(doc)
    links = defaultdict(set)
    for doc, shingles in sets.items():
        for other in set().union(*(holders[s] for s in shingles)) - {doc}:
            both = len(shingles & sets[other])
            if both >= threshold * (len(shingles) + len(sets[other]) - both):
                links[doc].add(other)
    label = {}
    for doc in sorted(sets):
        if doc in label:
            continue
        stack = [doc]
        while stack:
            x = stack.pop()
            if x not in label:
                label[x] = doc
                stack.extend(links[x])
    return {doc: (label[doc], len(links[doc])) for doc in sets}


def mix_targets(sizes, share=1.5, most=2, weights=(3, 1, 2)):
    """{source: target} by dealing what full sources leave over again and again."""
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, full = share * sum(sizes.values()), set()
    while True:
        left = total - sum(most * sizes[s] for s in full)
        free = [s for s in order if s not in full]
        target = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if target[s] > most * sizes[s]}
        if not over:
            return target | {s: most * sizes[s] for s in full}
        full |= over


def judge(url, rules, default="allow"):
    """(host, path, rule, verdict) by trying every (host, path, verdict) rule."""
    host = path = ""
    if url is not None and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split(r"[/?#]", rest, maxsplit=1)[0]
        path = re.split(r"[?#]", rest[len(host):], maxsplit=1)[0]
        host = host.translate(FOLD)
    fits = [(len(h + p), len(h), v, h + p) for h, p, v in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=None)
    return host, path, best and best[3], best[2] if best else default
