"""A plain-Python statement of the classifier, for checking the Spark jobs.

It is written for clarity, not speed: every rule is applied one document at a
time, and every count is a loop.
"""

from __future__ import annotations

import math
from collections import Counter

import regex

WORD = r"\p{L}\p{Nd}_"
WS = " \t\n\x0b\x0c\r"
PUNCT = ":;,.+/{}()&$*%'?=!"
TRIM = "".join(chr(i) for i in range(33))
CLASSES = ("CCAT", "ECAT", "MCAT", "GCAT")


def jtrim(text: str) -> str:
    return text.strip(TRIM)


def normalize(t):
    return regex.sub(f"[{WS}]+", " ", t.lower())


def strip_entities(t):
    return t.replace("&quot;", "").replace("&amps", "")


def strip_punct(t):
    return t.translate({ord(c): None for c in PUNCT})


def drop_numbers(t):
    return regex.sub(rf"(?<![{WORD}])[0-9]{{1,9}}(?![{WORD}])[{WS}]?", "", t)


def drop_short(t):
    return jtrim(regex.sub(rf"(?<![{WORD}])[A-Za-z0-9_]{{1,3}}(?![{WORD}])", "", t))


def split_symbols(t):
    return regex.sub(rf"([{WORD}]+)", r" \1 ", t)


def remove_stop(t, words, fold=True):
    return " ".join(p for p in t.split(" ") if (p.lower() if fold else p) not in words)


def split_hyphens(t):
    return jtrim(regex.sub(r"[- ]+", " ", t))


def drop_digit_words(t):
    # Whole maximal runs of ASCII word characters that contain a digit.
    runs = regex.sub(r"[A-Za-z0-9_]+", lambda m: "" if regex.search("[0-9]", m.group()) else m.group(), t)
    return jtrim(runs)


def clean(body, stage1):
    t = body or ""
    t = normalize(t)
    t = strip_entities(t)
    t = strip_punct(t)
    t = drop_numbers(t)
    t = drop_short(t)
    t = split_symbols(t)
    t = remove_stop(t, set(stage1), fold=False)
    t = split_hyphens(t)
    return drop_digit_words(t)


def tokens(body, stage1):
    return [x for x in clean(body, stage1).split(" ") if x]


def train(docs: dict, doc_classes: dict, stage2, classes=CLASSES, substring=False, smoothing=1.0, least_documents=1):
    """docs: id -> tokens; doc_classes: id -> set of classes. Returns (L, priors, counts, V)."""
    stage2 = set(stage2)
    held_by = Counter(t for toks in docs.values() for t in set(toks) if t not in stage2)
    vocab = sorted(t for t, documents in held_by.items() if documents >= least_documents)
    counts = {c: Counter() for c in classes}
    for d, toks in docs.items():
        for c in doc_classes.get(d, ()):
            if c not in counts:
                continue
            if substring:
                for t in toks:
                    for w in vocab:
                        if w in t:
                            counts[c][w] += 1
            else:
                for t in toks:
                    if t not in stage2:
                        counts[c][t] += 1
    n = len(docs)
    totals = {c: sum(counts[c][w] for w in vocab) for c in classes}
    like = {(w, c): math.log((counts[c][w] + smoothing) / (totals[c] + smoothing * len(vocab))) for w in vocab for c in classes}
    priors = {}
    for c in classes:
        k = sum(1 for d in docs if c in doc_classes.get(d, ()))
        priors[c] = math.log(k / n) if k else float("-inf")
    return like, priors, counts, vocab


def score(toks, like, priors, vocab_set, classes=CLASSES):
    out = {}
    for c in classes:
        s = priors[c]
        for t in toks:
            s += like[(t, c)] if t in vocab_set else math.log(1e-10)
        out[c] = s
    return out


def best(scores, classes=CLASSES):
    rounded = {c: round(scores[c], 6) for c in classes}
    top = max(rounded.values())
    return next(c for c in classes if rounded[c] == top)
