"""Plain single-process versions of the corpus operators, for comparison on small tables."""

from __future__ import annotations

import math
import re
from collections import defaultdict

import xxhash

SPACES = " \t\n\r\x0b\x0c"


def ascii_lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def source_targets(sizes, weights=(5, 2, 1), share=1.5, cap=2.0):
    """sizes: {source: words}; excess over a cap is shared again by weight until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    capped, total = set(), share * sum(sizes.values())
    while True:
        rest = total - sum(cap * sizes[s] for s in capped)
        scale = sum(weight[s] for s in order if s not in capped)
        target = {s: cap * sizes[s] if s in capped else rest * weight[s] / scale for s in order}
        above = {s for s in order if s not in capped and target[s] > cap * sizes[s]}
        if not above:
            return target
        capped |= above


def fingerprint(text):
    found = words(ascii_lower(text or ""))
    if not found:
        return 0
    shingles = [" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def components(prints, max_bits=3):
    """prints: [(id, fingerprint)] → {fingerprint: smallest id reachable}."""
    smallest = {}
    for doc_id, p in prints:
        smallest[p] = min(doc_id, smallest.get(p, math.inf))
    values = list(smallest)
    group = {p: p for p in values}

    def root(p):
        while group[p] != p:
            p = group[p]
        return p

    for i, a in enumerate(values):
        for b in values[:i]:
            if (a ^ b).bit_count() <= max_bits:
                group[root(a)] = root(b)
    first = defaultdict(lambda: math.inf)
    for p in values:
        first[root(p)] = min(first[root(p)], smallest[p])
    return {p: first[root(p)] for p in values}


def dedup_substrings(docs, window=50):
    """docs: [(id, text)] → [(id, kept words, words before)]."""
    first = {}
    for doc_id, text in docs:
        found = words(text)
        for i in range(len(found) - window + 1):
            key = tuple(found[i : i + window])
            first[key] = min(doc_id, first.get(key, doc_id))
    result = []
    for doc_id, text in docs:
        found = words(text)
        gone = set()
        for i in range(len(found) - window + 1):
            if first[tuple(found[i : i + window])] < doc_id:
                gone.update(range(i, i + window))
        result.append((doc_id, [w for i, w in enumerate(found) if i not in gone], len(found)))
    return result


def dedup_lines(docs, min_chars=20, min_documents=3):
    """docs: [(id, text)] → [(id, kept text, lines before, lines dropped)]."""
    holders = defaultdict(set)
    key = lambda line: ascii_lower(line.strip(SPACES))
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    result = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        stays = [
            line for line in lines
            if len(key(line)) < min_chars or len(holders[key(line)]) < min_documents or doc_id == max(holders[key(line)])
        ]
        result.append((doc_id, "\n".join(stays), len(lines), len(lines) - len(stays)))
    return result


def secrets(text):
    """Base findings (start, kind, end) straight from the patterns: any length first, short ones dropped after."""
    text, found = text or "", []
    assign = r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found += [(m.start(), 0, m.end()) for m in re.finditer(assign, text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(("assign", "access", "hex")[k], a, b) for a, k, b in sorted(found)]


def repaired_conversation(messages):
    """[(turn, role, text)] in order → (faults by count, cost, letters, repaired messages), over all states at once."""
    faults, seen = [], set()
    for _, role, text in messages:
        last = text.strip(SPACES)[-1:]
        faults.append(2 if not last else 3 if (role, text) in seen else int(last not in ".!?"))
        seen.add((role, text))
    after = {"": "user", "s": "user", "u": "assistant", "a": "user"}
    best = {"": (0, "", [])}

    def offer(states, state, found):
        if state not in states or found[:2] < states[state][:2]:
            states[state] = found

    for place in range(len(messages) + 1):
        for _ in range(2):
            for state, (cost, letters, said) in list(best.items()):
                offer(best, after[state][0], (cost + 2, letters + "I", said + [(after[state], "")]))
        if place == len(messages):
            break
        (_, role, text), fault, then = messages[place], faults[place], {}
        for state, (cost, letters, said) in best.items():
            offer(then, state, (cost + 3, letters + "D", said))
            if fault < 2:
                if role[:1] == after[state][0] or (role[:1] == "s" and not state):
                    offer(then, role[:1], (cost + fault, letters + "K", said + [(role, text)]))
                offer(then, after[state][0], (cost + 2 + fault, letters + "R", said + [(after[state], text)]))
        best = then
    cost, letters, said = min((best[s] for s in ("", "a") if s in best), key=lambda found: found[:2])
    return [faults.count(f) for f in (2, 3, 1)], cost, letters, said


def collocations(docs, max_words=3, min_count=10, covered=50, top=2000):
    """docs: [(lang, text)] → rows (lang, rank, phrase, a, l, r, n, score)."""
    count, total = defaultdict(int), defaultdict(int)
    for lang, text in docs:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(text or "")):
            found = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(found)
            for size in range(1, max_words + 1):
                for i in range(len(found) - size + 1):
                    count[lang, tuple(found[i : i + size])] += 1
    candidates = {p: a for p, a in count.items() if len(p[1]) > 1 and a >= min_count}
    rows = defaultdict(list)
    for (lang, phrase), a in candidates.items():
        n, inside = len(phrase), lambda longer: any(longer[i : i + n] == phrase for i in range(len(longer) - n + 1))
        if any(100 * b >= covered * a for (other, p), b in candidates.items() if other == lang and len(p) > n and inside(p)):
            continue
        parts = [(count[lang, phrase[:k]], count[lang, phrase[k:]]) for k in range(1, n)]
        score, _, l, r = min((10**6 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(parts))
        rows[lang].append((-score, -a, " ".join(phrase).encode(), l, r))
    return [
        (lang, rank, phrase.decode(), -a, l, r, total[lang], -score)
        for lang, own in rows.items() for rank, (score, a, phrase, l, r) in enumerate(sorted(own)[:top], 1)
    ]
