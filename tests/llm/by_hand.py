"""Single-machine reference implementations of the corpus operators, used to validate the distributed versions."""

import re
import string
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def ngrams(sequence, width):
    return [
        tuple(sequence[start : start + width])
        for start in range(len(sequence) - width + 1)
    ]


def shingles(text):
    tokens = words(text)
    return set(ngrams(tokens, min(5, len(tokens)))) if tokens else set()


def jaccard(left, right):
    return Fraction(len(left & right), len(left | right))


def components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for src, dst in edges:
        low, high = sorted([find_root(src), find_root(dst)])
        parents[high] = low
    return {node: find_root(node) for node in nodes}


def find_near_duplicates(texts, similarity):
    """Compare all pairs that share a shingle and return (id, shingle count, component id, kept) rows."""
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    postings = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            postings[shingle].append(doc_id)
    pairs = {
        pair
        for doc_ids in set(map(tuple, postings.values()))
        for pair in combinations(doc_ids, 2)
    }
    labels = components(
        texts,
        [
            (a, b)
            for a, b in pairs
            if jaccard(shingle_sets[a], shingle_sets[b]) >= Fraction(str(similarity))
        ],
    )
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in labels.items()
    )


def find_exact_repeat_positions(texts, width=50):
    """Return (id, position) for every word in a passage that also occurs in a document with a smaller id."""
    first_doc_by_hash, repeated = {}, set()
    for doc_id in sorted(texts):
        for start, passage in enumerate(ngrams(words(texts[doc_id]), width)):
            if first_doc_by_hash.setdefault(hash(passage), doc_id) < doc_id:
                repeated.update((doc_id, pos) for pos in range(start, start + width))
    return repeated


def local_alignment_score(item, passage):
    row, best_score = [0] * (len(passage) + 1), 0
    for item_word in item:
        prev_row, row = row, [0]
        for j, passage_word in enumerate(passage):
            row.append(
                max(
                    0,
                    prev_row[j] + (2 if item_word == passage_word else -1),
                    prev_row[j + 1] - 1,
                    row[-1] - 1,
                )
            )
        best_score = max(best_score, *row)
    return best_score


def _extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def _passes_luhn(digits):
    return (
        sum(
            sum(map(int, str(digit * (1 + pos % 2))))
            for pos, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 12 <= len(_extract_digits(match)) <= 19
        and _passes_luhn(_extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(_extract_digits(match)) <= 15,
    ),
}
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 12,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 16),
}


def find_pattern_spans(text, patterns):
    """Return (kind, start, end) for each valid match, sorted by start and then by pattern order."""
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in patterns.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])
