"""Brute-force reference implementations of the operators, for small inputs."""

import re
from collections import Counter, defaultdict
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def normalized_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def ngrams(words, length):
    return [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]


def shingles(text, length=5):
    words = split_on_whitespace((text or "").translate(LOWER))
    return set(ngrams(words, min(length, len(words)))) if words else set()


def near_duplicate_groups(docs, threshold_pct=80):
    """Return (doc_id, n_shingles, component) rows using all-pairs Jaccard similarity."""
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text in docs]
    parent = {doc_id: doc_id for doc_id, _ in shingle_sets}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for (a, left), (b, right) in combinations(
        [s for s in shingle_sets if s[0] is not None and s[1]], 2
    ):
        overlap = len(left & right)
        if 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap):
            low, high = sorted((find_root(a), find_root(b)))
            parent[high] = low
    return [
        (doc_id, len(doc_shingles), find_root(doc_id))
        for doc_id, doc_shingles in shingle_sets
    ]


def link_counts(docs, threshold_pct=80):
    """Return (doc_id, n_shingles, component, n_links) rows using all-pairs Jaccard similarity."""
    shingle_sets = [
        set() if doc_id is None else shingles(text) for doc_id, text in docs
    ]
    degrees = Counter()
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        ):
            degrees.update((a, b))
    return [
        (*row, degrees[index])
        for index, row in enumerate(near_duplicate_groups(docs, threshold_pct))
    ]


def contamination(docs, benchmark_items, window=13):
    """Return (doc_id, n_words, n_hit, item_ids, contaminated) for each document."""
    ngram_index = defaultdict(set)
    for item_id, text in benchmark_items:
        if words := normalized_words(text):
            for ngram in ngrams(words, min(window, len(words))):
                ngram_index[ngram].add(item_id)
    lengths, rows = set(map(len, ngram_index)), []
    for doc_id, text in docs:
        words = normalized_words(text)
        hit_positions = set()
        item_ids = set()
        for length in lengths:
            for start, ngram in enumerate(ngrams(words, length)):
                if ngram in ngram_index:
                    hit_positions.update(range(start, start + length))
                    item_ids |= ngram_index[ngram] - {None}
        is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        rows.append(
            (doc_id, len(words), len(hit_positions), sorted(item_ids), is_contaminated)
        )
    return rows


def without_repeated_passages(docs, window=20):
    """Return (doc_id, deduplicated text, n_words, n_removed) for each document."""
    seen, rows = set(), []
    for doc_id, text in sorted(docs):
        words, removed = split_on_whitespace(text), set()
        for start, ngram in enumerate(ngrams(words, window)):
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        deduped_text = " ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        rows.append((doc_id, deduped_text, len(words), len(removed)))
    return rows


def url_verdict(url, rules):
    """Return (host, path, rule, verdict) for the longest matching rule, allowing by default."""
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].translate(LOWER), match[2]) if match else ("", "")
    matching_rules = [
        (
            len(domain + prefix),
            verdict == "block",
            len(domain),
            domain + prefix,
            verdict,
        )
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(None, "allow"))[-2:]


def _passes_luhn(digits):
    doubled = "".join(
        str(int(digit) * (1 + i % 2)) for i, digit in enumerate(reversed(digits))
    )
    return sum(map(int, doubled)) % 10 == 0


def find_pii_spans(text):
    """Return (start, end, kind) for each email address, IP address, card number and phone number."""
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+){3}",
        "card": r"[0-9]([ -]?[0-9])+",
        "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    }
    validators = {
        "email": lambda value, digits: True,
        "ip": lambda value, digits: all(
            int(octet) <= 255 for octet in value.split(".")
        ),
        "card": lambda value, digits: 14 <= len(digits) <= 19 and _passes_luhn(digits),
        "phone": lambda value, digits: 10 <= len(digits) <= 15,
    }
    spans = [
        (*match.span(), kind)
        for kind, pattern in patterns.items()
        for match in re.finditer(pattern, text or "")
        if validators[kind](match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[0])


def order_minhash_similarity(left, right, k=2):
    """Return the probability that two random k-mers appear in both texts in the same order.

    The k-mers are numbered by occurrence and sampled from the union of both texts.
    """

    def index_kmers(text):
        counts, positions = Counter(), {}
        for position, kmer in enumerate(ngrams(text.split(), k)):
            positions[kmer, counts[kmer]] = position
            counts[kmer] += 1
        return positions

    left_pos = index_kmers(left)
    right_pos = index_kmers(right)
    pairs = combinations(left_pos.keys() & right_pos.keys(), 2)
    n_concordant = sum(
        (left_pos[a] < left_pos[b]) == (right_pos[a] < right_pos[b]) for a, b in pairs
    )
    union_size = len(left_pos.keys() | right_pos.keys())
    return n_concordant / (union_size * (union_size - 1) / 2)
