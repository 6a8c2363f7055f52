"""Plain-Python versions of the jobs, one row or one pair at a time, to compare results with."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import xxhash

ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
VISIBLE = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def alnum_words(text: str | None) -> list[str]:
    return ALNUM.findall((text or "").translate(LOWER))


def benchmark_hits(docs, items, size=10):
    windows = defaultdict(set)
    for item, text in items:
        w = alnum_words(text)
        for i in range(max(1, len(w) - size + 1) if w else 0):
            windows[tuple(w[i:i + size])].add(item)
    lengths = {len(w) for w in windows}
    out = {}
    for doc, text in docs:
        w, hit, found = alnum_words(text), set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if which := windows.get(tuple(w[i:i + n])):
                    hit.update(range(i, i + n))
                    found |= which
        names = sorted(str(x) for x in found if x is not None)
        out[doc] = (len(w), len(hit), len(names), sha(",".join(names)), bool(hit))
    return out


def base_licenses(docs):
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    out = {}
    for doc, text in docs:
        w, found = alnum_words(text), []
        for phrase, label in phrases.items():
            p = phrase.split()
            found += [(i, label) for i in range(len(w) - len(p) + 1) if w[i:i + len(p)] == p]
        out[doc] = (len(w), len(found), min(found)[0] if found else None, max(found)[0] if found else None,
                    ",".join(sorted({x for _, x in found})))
    return out


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        total += sum(divmod(int(d) * (1 + i % 2), 10))
    return total % 10 == 0


def base_personal_data(docs):
    number = lambda m: re.sub("[^0-9]", "", m)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(number(m)) <= 19 and _luhn(number(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(number(m)) <= 15),
    }
    out = {}
    for doc, text in docs:
        spans = [(kind, m.start(), m.end()) for kind, (pattern, valid) in kinds.items()
                 for m in re.finditer(pattern, text or "") if valid(m.group())]
        n = Counter(kind for kind, _, _ in spans)
        out[doc] = (*[n[k] for k in kinds], sha(",".join(f"{k}:{a}:{b}" for k, a, b in spans)))
    return out


def _components(nodes, links):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def fingerprint(text: str | None) -> int:
    w = VISIBLE.findall((text or "").translate(LOWER))
    shingles = [" ".join(w[i:i + 3]) for i in range(max(1, len(w) - 2))] if w else []
    h = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def simhash_groups(prints: dict[int, int], bits=2):
    ids = np.array(list(prints))
    values = np.array(list(prints.values()), np.uint64)
    links = [(int(ids[i]), int(ids[j])) for i in range(len(ids))
             for j in np.flatnonzero(np.bitwise_count(values[i + 1:] ^ values[i]) <= bits) + i + 1]
    return _components(prints, links)


def vector_links(rows, least=0.98):
    good = {i: np.asarray(v, float) for i, v, label in rows if label is not None and v is not None
            and None not in list(v) and np.isfinite(np.asarray(v, float)).all() and np.any(np.asarray(v, float))}
    label = {i: x for i, _, x in rows}
    ids, links = sorted(good), []
    for a, i in enumerate(ids):
        for j in ids[a + 1:]:
            x, y = good[i], good[j]
            if label[i] == label[j] and len(x) == len(y) and x @ y / np.sqrt((x @ x) * (y @ y)) >= least:
                links.append((i, j))
    n = Counter(x for link in links for x in link)
    root = _components([i for i, _, _ in rows], links)
    return {i: (n[i], root[i], root[i] == i) for i, _, _ in rows}


def repeated_passages(docs, size=35):
    words = [(doc, VISIBLE.findall(text or "")) for doc, text in docs]
    seen = Counter(hash(tuple(w[i:i + size])) for _, w in words for i in range(len(w) - size + 1))
    out = {}
    for doc, w in words:
        gone = {j for i in range(len(w) - size + 1) if seen[hash(tuple(w[i:i + size]))] > 1 for j in range(i, i + size)}
        kept = " ".join(x for j, x in enumerate(w) if j not in gone)
        out[doc] = (len(w), len(gone), sha(kept))
    return out


def token_rows(docs, tokenizer, end=2):
    out, start = {}, 0
    for doc, text in sorted(docs):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end]
        out[doc] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    return out


def ranked_documents(docs, items, k=50):
    """(item, rank, doc, score) by scoring each document for each item on its own."""
    bags = [(doc, Counter(alnum_words(text))) for doc, text in docs]
    bags = [(doc, bag, bag.total()) for doc, bag in bags if bag]
    n_docs, n_words = len(bags), sum(n for _, _, n in bags)
    df = Counter(word for _, bag, _ in bags for word in bag)
    out = set()
    for item, text in items:
        scores = []
        for doc, bag, n in bags:
            m = 50 + 50 * n * n_docs // n_words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10**9 * bag[w] // (1000 * bag[w] + 20 * m))
                        for w in set(alnum_words(text)) if w in bag)
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        out |= {(item, rank, doc, -loss) for rank, (loss, doc) in enumerate(sorted(scores)[:k], 1)}
    return out


def document_manifest(docs):
    """doc -> (leaf, subroot, root, proof digest, folded root, verified), one tree level at a time."""
    written = lambda values: sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    def tree(leaves):
        """The top of the tree, and for each leaf the digests left and right of its branch."""
        proofs, at = [[] for _ in leaves], list(range(len(leaves)))
        while len(leaves) > 1:
            for leaf, node in enumerate(at):
                run = leaves[node // 8 * 8:node // 8 * 8 + 8]
                proofs[leaf].append(("".join(run[:node % 8]), "".join(run[node % 8 + 1:])))
            leaves = [sha("".join(leaves[i:i + 8])) for i in range(0, len(leaves), 8)]
            at = [node // 8 for node in at]
        return leaves[0], proofs

    groups = defaultdict(list)
    for doc, text, lang, source, n_chars in docs:
        groups[lang].append((doc, source, lang, n_chars, text))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [tree([written(row) for row in sorted(groups[g], key=lambda r: r[0])]) for g in order]
    root, upper = tree([top for top, _ in trees])
    out = {}
    for g, (subroot, proofs), above in zip(order, trees, upper):
        for row, proof in zip(sorted(groups[g], key=lambda r: r[0]), proofs):
            proof = proof + above
            changed = zlib.crc32(str(row[0]).encode()) % 3 == 0 and row[4] is not None
            node = written((*row[:4], row[4].translate(LOWER))) if changed else written(row)
            for left, right in proof:
                node = sha(left + node + right)
            out[row[0]] = (written(row), subroot, root, sha("".join(a + b for a, b in proof)), node, node == root)
    return out


def nearest_vectors(vectors, k=20):
    """(query, rank, vector, score) from all inner products of whole numbers."""
    whole = [(i, [math.floor(64 * float(x)) for x in v]) for i, v in vectors
             if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for query, q in whole:
        if query % 20 == 0:
            scores = sorted((-sum(a * b for a, b in zip(q, v)), i) for i, v in whole if i != query and len(v) == len(q))
            out |= {(query, rank, i, -loss) for rank, (loss, i) in enumerate(scores[:k], 1)}
    return out
