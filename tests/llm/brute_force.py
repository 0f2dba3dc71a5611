"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter, defaultdict
from itertools import combinations, groupby

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def find_true_runs(flags: list[bool]) -> list[tuple[int, int]]:
    runs, offset = [], 0
    for flag, group in groupby(flags):
        size = len(list(group))
        if flag:
            runs.append((offset, offset + size))
        offset += size
    return runs


def repeated_bytes(docs: dict[int, str | None], length: int) -> dict[int, tuple]:
    """Return each document's size, removed spans and remaining bytes after deduplication."""
    seen, results = set(), {}
    for doc_id in sorted(docs):
        data = (docs[doc_id] or "").encode()
        removed = [False] * len(data)
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                removed[start : start + length] = [True] * length
            seen.add(window)
        remaining = bytes(
            byte for byte, is_removed in zip(data, removed) if not is_removed
        )
        results[doc_id] = len(data), find_true_runs(removed), remaining
    return results


def repeated_passages(docs: dict[int, str | None], length: int) -> dict[int, tuple]:
    """Return each document's word count, removed spans and remaining words after deduplication."""
    seen, results = set(), {}
    for doc_id in sorted(docs):
        words = WORD_PATTERN.findall(docs[doc_id] or "")
        windows = [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]
        removed = [False] * len(words)
        for start, window in enumerate(windows):
            if window in seen:
                removed[start : start + length] = [True] * length
        seen.update(windows)
        remaining = [word for word, is_removed in zip(words, removed) if not is_removed]
        results[doc_id] = len(words), find_true_runs(removed), remaining
    return results


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def components(nodes, edges) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def cluster_by_jaccard(
    sets: dict[int, set], threshold_percent: int = 75
) -> dict[int, int]:
    inverted_index = defaultdict(list)
    for doc_id, elements in sets.items():
        for element in elements:
            inverted_index[element].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    return components(
        sets,
        [
            (a, b)
            for (a, b), n in overlaps.items()
            if 100 * n >= threshold_percent * (len(sets[a]) + len(sets[b]) - n)
        ],
    )


def compute_quality_signals(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def find_secrets(text: str | None, rules) -> list[tuple[str, int, int]]:
    matches = [
        (match.start(), rule_index, rule.kind, match.end())
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(
            rule.pattern, text or "", re.A | (re.I if rule.ignore_case else 0)
        )
        if len(match[rule.group]) >= rule.min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]
