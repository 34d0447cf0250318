"""Personal data in texts: fixed patterns, and identifiers found through their context.

Emails, addresses, cards and phone numbers are matched by rule.  They and long hexadecimal
keys are the seeds of a bootstrapping step: what stands in front of known identifiers, a label
(``token =``) or words (``account number``), becomes a pattern, patterns and identifiers score each other over a few rounds in Spark, and a
trusted pattern marks whatever identifier follows it, also of a shape no rule knows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicbayes.llm.texts import bound_batches
from topicbayes.session import reliable

KINDS = ("email", "ip", "card", "phone", "secret")

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: An identifier has eight characters or more, one of them a digit; shorter ones are mostly years and counts.  It may
#: be a whole word or, as in an address, a piece of one.
_WORD = re.compile(r"(?<![A-Za-z0-9._+/@-])[._+/@-]*+(?=[A-Za-z._+/@-]*+[0-9])([A-Za-z0-9][A-Za-z0-9._+/@-]{7,})")
_PIECE = re.compile(r"(?<![A-Za-z0-9_-])[_-]*+(?=[A-Za-z_-]*+[0-9])([A-Za-z0-9][A-Za-z0-9_-]{7,})")
_SIGN = re.compile(r"""([:=])[ \t]*["'(<]?$""")
_KEY = re.compile(r"[0-9a-f]{32,}")


def _luhn(digits: str) -> bool:
    total = 0
    for k, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + k % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def rule_spans(text: str) -> list[tuple[int, int, str]]:
    """The emails, addresses, cards and phones of a text: start, end (exclusive) and kind, by start, then kind as listed."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at + 1) if start < at else None
        if match:
            free = match.end()
            found.append((start, free, "email"))
        at = text.find("@", max(free, at + 1))
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in match[0].split(".")):
            found.append((*match.span(), "ip"))
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append((*match.span(), "card"))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 9 <= sum("0" <= c <= "9" for c in match[0]) <= 15:
                found.append((*match.span(), "phone"))
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


def _label(text: str, start: int) -> str:
    """What leads to an identifier: the word in front of a colon or equals sign, with the sign, or else the last two words."""
    before = text[max(0, start - 64) : start]
    sign = _SIGN.search(before)
    words = before[: sign.start()].split() if sign else before.rstrip(" \t\r\n\"'(<").split()
    if not words:
        return ""
    return f"{words[-1].lower()} {sign[1]}" if sign else " ".join(words[-2:]).lower()


def identifiers(text: str, known: list[tuple[int, int, str]]) -> list[tuple[int, int, str, int, str | None]]:
    """What may be an identifier: start, end, label in front (or empty), digest of its value, and kind if it is a seed."""
    found = {(start, end): (_label(text, start), kind) for start, end, kind in reversed(known)}
    for pattern in (_WORD, _PIECE):
        for match in pattern.finditer(text):
            start, end = match.span(1)
            while text[end - 1] in ".-":
                end -= 1
            if (start, end) not in found and not any(a < end and start < b for a, b, _ in known):
                label = _label(text, start) if pattern is _WORD else ""
                found[start, end] = (label, "secret" if _KEY.fullmatch(text, start, end) else None)
    out = []
    for (start, end), (label, kind) in sorted(found.items()):
        digest = int.from_bytes(blake2b(text[start:end].lower().encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)
        out.append((start, end, label, digest, kind))
    return out


_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])
_CANDIDATE = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("label", pa.string()), ("value", pa.int64()), ("kind", pa.string())])


def scan(docs: DataFrame) -> DataFrame:
    """For every row its doc_id, text_hash, rule-based spans and possible identifiers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, candidates = [], []
            for text in batch["text"]:
                text = text.as_py() or ""
                known = rule_spans(text)
                spans.append([dict(zip(("start", "end", "kind"), s, strict=True)) for s in known])
                candidates.append([dict(zip(("start", "end", "label", "value", "kind"), c, strict=True)) for c in identifiers(text, known)])
            yield pa.record_batch(
                [batch["doc_id"], batch["text_hash"], pa.array(spans, pa.list_(_SPAN)), pa.array(candidates, pa.list_(_CANDIDATE))],
                names=["doc_id", "text_hash", "base", "candidates"],
            )

    bound_batches(docs.sparkSession)
    text = F.col("text").cast("string")
    slim = docs.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    span, candidate = "struct<start: int, end: int, kind: string>", "struct<start: int, end: int, label: string, value: long, kind: string>"
    return slim.mapInArrow(read, f"doc_id long, text_hash long, base array<{span}>, candidates array<{candidate}>")


def score_patterns(links: DataFrame, rounds: int = 3, support: int = 3, trust: float = 0.7) -> DataFrame:
    """Trusted patterns: label and the kind of identifier that follows it.

    ``links`` has each distinct pair of a label and an identifier's digest, with the kind where the
    identifier is a seed.  A pattern scores the mean score of its identifiers for its best kind,
    with one unknown added; an identifier takes the score of its best pattern.  Every round is two
    aggregations, so neither a common label nor a common identifier gathers in one task.
    """
    seeds = links.where(F.col("kind").isNotNull()).groupBy("value").agg(F.min(F.struct(F.lit(1.0).alias("score"), "kind")).alias("best"))
    seeds = seeds.select("value", "best.*")
    sizes = links.groupBy("label").agg(F.count("*").alias("n"))
    scores, patterns = seeds, None
    for _ in range(rounds):
        votes = links.drop("kind").join(scores, "value").groupBy("label", "kind").agg(F.sum("score").alias("score"))
        best = votes.groupBy("label").agg(F.max(F.struct("score", "kind")).alias("best")).join(sizes, "label")
        patterns = reliable(best.select("label", "best.kind", "n", (F.col("best.score") / (F.col("n") + 1)).alias("score")), "patterns")
        found = links.drop("kind").join(patterns.where(F.col("n") >= support), "label").select("value", "score", "kind")
        scores = seeds.unionByName(found).groupBy("value").agg(F.max(F.struct("score", "kind")).alias("best")).select("value", "best.*")
    return patterns.where((F.col("n") >= support) & (F.col("score") >= trust)).select("label", F.col("kind").alias("found"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Every row's personal data: doc_id, text_hash, base and added, both arrays of start, end and kind.

    ``base`` holds what the rules match, ``added`` what the discovered patterns mark: identifiers
    behind a trusted label or trusted words, and the same identifiers wherever else they stand.  Positions are code
    points, ends exclusive.  Added spans never overlap base ones.  A null text is an empty one;
    rows come out one for one, repeated ones included.
    """
    scanned = reliable(scan(docs).withColumn("row", F.monotonically_increasing_id()), "personal-data")
    candidates = scanned.select("row", F.explode("candidates").alias("c")).select("row", "c.*")
    links = reliable(candidates.where("label != ''").groupBy("label", "value").agg(F.min("kind").alias("kind")), "identifier-links")
    patterns = score_patterns(links)
    trusted = links.join(patterns, "label").groupBy("value").agg(F.min("found").alias("found"))
    marked = candidates.join(trusted, "value").where(~F.coalesce(F.col("kind"), F.lit("")).isin(*KINDS[:4]))
    added = marked.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "end", F.col("found").alias("kind")))).alias("added"))
    nothing = F.array().cast("array<struct<start: int, end: int, kind: string>>")
    return scanned.join(added, "row", "left").select("doc_id", "text_hash", "base", F.coalesce("added", nothing).alias("added"))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, by start, then kind as listed, joined by commas."""
    rank = F.create_map(*[F.lit(x) for k, kind in enumerate(KINDS) for x in (kind, k)])
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), rank[s["kind"]].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))
    return F.array_join(F.transform(F.array_sort(keyed), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def describe_personal_data(found: DataFrame) -> DataFrame:
    """Counts by kind, a digest of the rule-based spans, and the list of all spans."""

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in KINDS[:4]]
    return found.select("doc_id", *counts, F.sha2(span_list(F.col("base")), 256).alias("base_sha256"), span_list(F.concat("base", "added")).alias("spans"))


def redact_documents(docs: DataFrame) -> DataFrame:
    """The same rows and columns, with every piece of personal data replaced by its kind, such as ``[email]``.

    ``n_chars``, where there is one, follows the new text.  A null text stays null.
    """
    found = find_personal_data(docs).where(F.size("base") + F.size("added") > 0)
    spans = found.groupBy("doc_id", "text_hash").agg(F.min(F.concat("base", "added")).alias("spans"))

    @F.arrow_udf("string")
    def redact(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
            parts, end = [], 0
            for start, stop, kind in sorted((s["start"], s["end"], s["kind"]) for s in found or ()):
                if start >= end:
                    parts += [text[end:start], f"[{kind}]"]
                end = max(end, stop)
            out.append(None if text is None else "".join([*parts, text[end:]]))
        return pa.array(out, pa.string())

    keyed = docs.withColumns({"\0hash": F.xxhash64(F.col("text").cast("string"))})
    spans = spans.select(F.col("doc_id").alias("\0id"), F.col("text_hash").alias("\0text"), F.col("spans").alias("\0spans"))
    joined = keyed.join(spans, keyed["doc_id"].eqNullSafe(F.col("\0id")) & (F.col("\0hash") == F.col("\0text")), "left")
    text = F.when(F.col("\0spans").isNull(), F.col("text")).otherwise(redact("text", "\0spans"))
    redacted = joined.withColumn("text", text)
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn("n_chars", F.when(F.col("\0spans").isNull(), F.col("n_chars")).otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return redacted.select(*docs.columns)
