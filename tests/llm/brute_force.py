"""Brute-force reference implementations of the operators, used to compute expected test results."""

import base64
import math
import os
import re
from collections import Counter, defaultdict, deque
from functools import cache
from hashlib import sha256
from itertools import combinations
from pathlib import Path
from zlib import crc32

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from orderledger.llm.bpe import SPLIT_PATTERN


def tokenizer_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def library_tokenizer(name="byte_bpe_50k.json"):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(text, name="byte_bpe_50k.json"):
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids


@cache
def merge_ranks(name="byte_bpe_50k.tiktoken"):
    lines = Path(tokenizer_path(name)).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@cache
def rank_encoding(name="byte_bpe_50k.tiktoken", pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        name, pat_str=pattern, mergeable_ranks=merge_ranks(name), special_tokens={}
    )


def id_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text, size=5):
    tokens = words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    return (
        {tuple(tokens[i : i + size]) for i in range(max(len(tokens) - size, 0) + 1)}
        if tokens
        else set()
    )


def connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def near_duplicate_rows(texts, min_percent=75):
    """Return (doc_id, n_shingles, component_id, kept) rows for texts keyed by ID.

    Computes the exact Jaccard similarity of every pair of texts that share a shingle.
    """
    sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    postings = defaultdict(list)
    for doc_id, doc_shingles in sets.items():
        for shingle in doc_shingles:
            postings[shingle].append(doc_id)
    overlaps = Counter()
    for ids, count in Counter(map(tuple, postings.values())).items():
        for pair in combinations(ids, 2):
            overlaps[pair] += count
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if 100 * n >= min_percent * (len(sets[a]) + len(sets[b]) - n)
    ]
    components = connected_components(sets, edges)
    return sorted(
        (doc_id, len(sets[doc_id]), components[doc_id], components[doc_id] == doc_id)
        for doc_id in sets
    )


def base_counts(text):
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed) for a text."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(tokens) < 20 or 100 * n_repeated > 30 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def deficit_round_robin(queues, quanta):
    """Interleave the queues into a single list using deficit round robin scheduling."""
    queues, deficits, stream = [deque(queue) for queue in queues], [0] * len(queues), []
    while any(queues):
        for i, queue in enumerate(queues):
            deficits[i] += quanta[i]
            while queue and deficits[i] >= 1:
                stream.append(queue.popleft())
                deficits[i] -= 1
    return stream


def find_recurring_lines(texts, tree, keep_first=False):
    """Map each distinct text to its recurring templates, keyed by line number.

    With ``keep_first``, only include templates that also occur in an earlier text.
    """
    masked_lines, exact_lines, thresholds = {}, {}, {}
    for text in filter(None, dict.fromkeys(texts)):
        for line_no, line in enumerate(text.split("\n")):
            masked = tuple(
                "<*>" if re.search("[0-9@]|://", token) else token
                for token in words(line)
            )
            exact = exact_lines[text, line_no] = " ".join(words(line))
            if set(masked) - {"<*>"}:
                masked_lines[text, line_no] = masked
            elif masked:
                thresholds[exact] = tree.min_texts
            if (
                len(masked) >= tree.long_tokens
                or len("".join(words(line))) >= tree.long_chars
            ):
                thresholds[exact] = min(2, tree.min_texts)

    def token_keys(masked):
        return [
            (len(masked), masked[: tree.leading_tokens], i, token)
            for i, token in enumerate(masked)
        ]

    distinct_lines = {(text, masked) for (text, _), masked in masked_lines.items()}
    support = Counter(
        key
        for _, masked in distinct_lines
        for key in token_keys(masked)
        if key[-1] != "<*>"
    )

    @cache
    def to_template(masked):
        sorted_support = sorted(
            (support[key] for key in token_keys(masked) if key[-1] != "<*>"),
            reverse=True,
        )
        min_support = sorted_support[
            math.ceil(len(sorted_support) * tree.constant_percent / 100) - 1
        ]
        return " ".join(
            key[-1] if support[key] >= min_support else "<*>"
            for key in token_keys(masked)
        )

    n_texts = Counter(
        template
        for _, template in {
            (text, to_template(masked)) for text, masked in distinct_lines
        }
    )
    doc_freqs = Counter(
        line for _, line in {(text, line) for (text, _), line in exact_lines.items()}
    )
    recurring, first_texts = defaultdict(dict), {}

    def should_keep(text, *line_key):
        return keep_first and first_texts.setdefault(line_key, text) == text

    for (text, line_no), exact in exact_lines.items():
        if doc_freqs[exact] >= thresholds.get(exact, math.inf) and not should_keep(
            text, "wording", exact
        ):
            recurring[text][line_no] = exact
    for (text, line_no), masked in masked_lines.items():
        if n_texts[to_template(masked)] >= tree.min_texts and not should_keep(
            text, "template", to_template(masked)
        ):
            recurring[text][line_no] = to_template(masked)
    return recurring


def top_k(queries, vectors, k):
    """Return the top-k (query_id, rank, vec_id, score) rows by dot product, for integer vectors keyed by ID."""
    hits = []
    for query_id, query in queries.items():
        scores = {
            n: sum(x * y for x, y in zip(query, vector))
            for n, vector in vectors.items()
            if n != query_id
        }
        top_ids = sorted(scores, key=lambda n: (-scores[n], n))[:k]
        hits += [(query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, 1)]
    return sorted(hits)


def id_sort_key(doc_id):
    """Return a sort key that orders null IDs last."""
    return math.inf if doc_id is None else doc_id


def find_repeated_positions(rows, size=13):
    """For each (doc_id, text) row, return the word positions covered by an n-gram also found under a smaller ID."""

    def ngrams(text):
        tokens = words(text)
        return [tuple(tokens[i : i + size]) for i in range(len(tokens) - size + 1)]

    min_ids = {}
    for doc_id, text in sorted(rows, key=lambda row: id_sort_key(row[0]), reverse=True):
        min_ids.update(dict.fromkeys(ngrams(text), id_sort_key(doc_id)))
    return [
        {
            i + j
            for i, ngram in enumerate(ngrams(text))
            if min_ids[ngram] < id_sort_key(doc_id)
            for j in range(size)
        }
        for doc_id, text in rows
    ]


def terms(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def ngram_buckets(text, max_words=2, n_buckets=10_000):
    tokens = terms(text)
    ngrams = (
        tokens[i : i + size]
        for size in range(1, max_words + 1)
        for i in range(len(tokens) - size + 1)
    )
    return [crc32(" ".join(ngram).encode()) % n_buckets for ngram in ngrams]


def importance_resample(rows, target, percent=25, max_words=2, n_buckets=10_000):
    """Return (doc_id, n_features, weight, score, rank) for (doc_id, text) rows resampled towards the target texts."""
    doc_buckets = [ngram_buckets(text, max_words, n_buckets) for _, text in rows]
    doc_freq = Counter(bucket for buckets in doc_buckets for bucket in buckets)
    target_freq = Counter(
        bucket
        for text in target
        for bucket in ngram_buckets(text, max_words, n_buckets)
    )
    n_docs = doc_freq.total() + n_buckets
    n_target = target_freq.total() + n_buckets
    ratios = (
        (target_freq[bucket] + 1) * n_docs / ((doc_freq[bucket] + 1) * n_target)
        for bucket in range(n_buckets)
    )
    log_ratios = [math.floor(1000 * math.log(ratio)) for ratio in ratios]
    results = []
    candidates = []
    for (doc_id, text), buckets in zip(rows, doc_buckets):
        weight = sum(log_ratios[bucket] for bucket in buckets) // max(len(buckets), 1)
        uniform = (
            int(sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5
        ) / 2**32
        score = (
            None
            if doc_id is None
            else weight + math.floor(-1000 * math.log(-math.log(uniform)))
        )
        if doc_id is not None and len(terms(text)) >= 20:
            candidates.append((-score, doc_id, len(buckets), len(results)))
        results.append((doc_id, len(buckets), weight, score))
    sampled = sorted(candidates)[: percent * len(candidates) // 100]
    ranks = {candidate[-1]: rank for rank, candidate in enumerate(sampled, 1)}
    return [(*result, ranks.get(i)) for i, result in enumerate(results)]


def top_k_by_bm25(rows, queries, k=20):
    """Return the top-k (query_id, rank, doc_id, score) rows by scoring every query-document pair with BM25.

    ``rows`` holds (doc_id, text) tuples and ``queries`` maps query IDs to texts.
    """
    term_freqs = [
        (doc_id, Counter(terms(text))) for doc_id, text in rows if terms(text)
    ]
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)
    n_docs = len(term_freqs)
    n_terms = sum(tf.total() for _, tf in term_freqs)
    idf = {
        term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
        for term, df in doc_freqs.items()
    }
    doc_stats = [
        (doc_id, tf, 75 + 25 * tf.total() * n_docs // n_terms)
        for doc_id, tf in term_freqs
    ]

    def score(query_terms, tf, norm):
        matched_terms = (term for term in query_terms if term in tf)
        return sum(
            idf[term] * (10**9 * tf[term] // (1000 * tf[term] + 12 * norm))
            for term in matched_terms
        )

    hits = []
    for query_id, text in queries.items():
        query_terms = terms(text)
        scored = [
            (doc_id, score(query_terms, tf, norm)) for doc_id, tf, norm in doc_stats
        ]
        top_hits = sorted(
            (hit for hit in scored if hit[1] > 0),
            key=lambda hit: (-hit[1], id_sort_key(hit[0])),
        )[:k]
        hits += [(query_id, rank, *hit) for rank, hit in enumerate(top_hits, 1)]
    return hits
