"""Pure-Python reference implementations of the operators, without hashing or Spark."""

import math
import re
import string
from collections import Counter, defaultdict
from fractions import Fraction

WHITESPACE = " \t\n\x0b\x0c\r"
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower(text):
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def split_words(text):
    return re.findall(f"[^{WHITESPACE}]+", text or "")


def sliding_windows(items, width):
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def place(doc_id):
    return math.inf if doc_id is None else doc_id


def shingles(text, width):
    words = split_words(lower(text))
    return set(sliding_windows(words, min(width, len(words)))) if words else set()


def jaccard_groups(docs, width=5, threshold=0.75):
    """Compare all overlapping pairs and return (doc_id, n_shingles, component_id) rows."""
    shingle_sets = [shingles(text, width) for _, text in docs]
    groups = [{row} for row in range(len(docs))]
    postings = defaultdict(list)
    for row, shingle_set in enumerate(shingle_sets):
        for other, overlap in Counter(
            x for gram in shingle_set for x in postings[gram]
        ).items():
            union = len(shingle_set) + len(shingle_sets[other]) - overlap
            if other not in groups[row] and overlap >= Fraction(str(threshold)) * union:
                merged = groups[row] | groups[other]
                for member in merged:
                    groups[member] = merged
        for gram in shingle_set:
            postings[gram].append(row)
    return [
        (doc_id, len(shingle_set), min((docs[row][0] for row in group), key=place))
        for (doc_id, _), shingle_set, group in zip(docs, shingle_sets, groups)
    ]


def dedup_lines(docs, min_chars=40, min_docs=5):
    """Deduplicate common lines and return (doc_id, text, n_lines, n_dropped) rows."""
    index = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            index[lower(line.strip(WHITESPACE))].add(place(doc_id))
    common = (
        key
        for key, ids in index.items()
        if len(key) >= min_chars and len(ids) >= min_docs
    )
    owners = {key: max(index[key]) for key in common}
    result = []
    for doc_id, text in docs:
        lines, rank = (text or "").split("\n"), place(doc_id)
        kept = [
            line
            for line in lines
            if owners.get(lower(line.strip(WHITESPACE)), rank) == rank
        ]
        result.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return result


def dedup_substrings(docs, width=13):
    """Deduplicate passages and return (doc_id, space-joined text, n_words, n_removed) rows."""
    first_seen = {}
    for doc_id, text in sorted(docs, key=lambda doc: place(doc[0])):
        for window in sliding_windows(split_words(text), width):
            first_seen.setdefault(window, place(doc_id))
    result = []
    for doc_id, text in docs:
        words, removed = split_words(text), set()
        for start, window in enumerate(sliding_windows(words, width)):
            if first_seen[window] < place(doc_id):
                removed.update(range(start, start + width))
        deduped_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        result.append((doc_id, deduped_text, len(words), len(removed)))
    return result


def tokens(text):
    return [*split_words(lower(text)), None]


def unigram_scores(docs, train_docs):
    """Return (doc_id, n_tokens, n_known, score) rows from an add-one smoothed unigram model."""
    counts = Counter(token for _, text in train_docs for token in tokens(text))
    denominator = counts.total() + len(counts) + 1
    return [
        (
            doc_id,
            len(tokens(text)),
            sum(token in counts for token in tokens(text)),
            sum(
                math.log10((counts[token] + 1) / denominator) for token in tokens(text)
            ),
        )
        for doc_id, text in docs
    ]


def text_metrics(text):
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) for a text."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    counts = Counter(sliding_windows(words, 8))
    starts = [
        start
        for start, window in enumerate(sliding_windows(words, 8))
        if counts[window] > 1
    ]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len({start + offset for start in starts for offset in range(8)}),
    )
