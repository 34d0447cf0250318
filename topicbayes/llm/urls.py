"""Allowing and blocking web addresses by rule, and by a classifier where no rule fits.

Rules name a host with all its subdomains and the beginning of a path.  They also teach the
classifier: a logistic regression on hashed character n-grams of host and path, trained from
a small table of labelled addresses.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicbayes.llm.grams import gram_cells
from topicbayes.llm.samples import stratified
from topicbayes.llm.texts import blocks

GRAMS, CELLS = (2, 3, 4, 5), 1 << 12
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null.  ``example.net/en/`` fits that host, its subdomains, and such paths."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, rest = rule.partition("/")
        on_host = (host == name) | host.endswith(f".{name}")
        fits.append(F.when(on_host & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def gram_shares(hosts: pa.Array, paths: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """The n-grams of all addresses: row, cell (hosts and paths apart) and share in its row; and the number of rows."""
    rows, cells = [], []
    for part, texts in enumerate((hosts, paths)):
        for first, offsets, data in blocks(texts):
            for n in GRAMS:
                row, cell = gram_cells(offsets, data, n, CELLS)
                rows.append(row + first)
                cells.append(cell + part * CELLS)
    row = np.concatenate(rows) if rows else np.zeros(0, np.int64)
    cell = np.concatenate(cells) if cells else np.zeros(0, np.int64)
    return row, cell, 1 / np.maximum(np.bincount(row, minlength=len(hosts)), 1)[row], len(hosts)


@dataclass
class UrlModel:
    """Weights of the n-gram cells; a positive sum means block."""

    weights: np.ndarray
    bias: float

    def scores(self, hosts: pa.Array, paths: pa.Array) -> np.ndarray:
        row, cell, share, n = gram_shares(hosts, paths)
        return np.bincount(row, self.weights[cell] * share, minlength=n) + self.bias


def fit(hosts: list[str], paths: list[str], blocked: list[bool], steps: int = 400, penalty: float = 1e-4) -> UrlModel:
    """Logistic regression by accelerated gradient descent, both classes weighing the same."""
    row, cell, share, n = gram_shares(pa.array(hosts, pa.string()), pa.array(paths, pa.string()))
    y = np.array(blocked, float)
    if not 0 < y.sum() < n:
        return UrlModel(np.zeros(2 * CELLS), 1.0 if n and y.all() else -1.0)
    x = np.zeros((n, 2 * CELLS), np.float32)
    np.add.at(x, (row, cell), share)
    x *= 10
    weight = np.where(y == 1, 0.5 / y.sum(), 0.5 / (n - y.sum()))
    w, bias, speed, bias_speed = np.zeros(2 * CELLS), 0.0, np.zeros(2 * CELLS), 0.0
    for _ in range(steps):
        wrong = weight * (1 / (1 + np.exp(-(x @ (w + 0.9 * speed).astype(np.float32) + bias))) - y)
        speed = 0.9 * speed - 2.0 * (x.T @ wrong.astype(np.float32) + penalty * w)
        bias_speed = 0.9 * bias_speed - 0.5 * wrong.sum()
        w, bias = w + speed, bias + bias_speed
    return UrlModel(w * 10, float(bias))


def train(labelled: DataFrame, per_verdict: int = 2_000) -> UrlModel:
    """Learns from ``host``, ``path`` and ``verdict`` (allow or block) of about ``per_verdict`` different addresses each."""
    sample = stratified(labelled.select("host", "path", "verdict").where("verdict IS NOT NULL").distinct(), "verdict", F.concat("host", "path"), per_verdict)
    rows = sorted(sample.collect())
    return fit([r["host"] for r in rows], [r["path"] for r in rows], [r["verdict"] == "block" for r in rows])


def judge_urls(pages: DataFrame, rules: dict[str, str], model: UrlModel | None = None) -> DataFrame:
    """Adds host, path, rule and verdict to the ``url`` of every row.

    ``rules`` maps each rule to ``allow`` or ``block``.  A rule's verdict holds; addresses without a
    rule get the model's, which is trained from the addresses that the rules decide unless one is
    given.  A null address, or one without ``://``, has an empty host and path and is judged like
    any other.  With no rule-decided addresses to learn from, everything else is allowed.
    """
    url = F.col("url").cast("string")
    rest = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    parts = pages.select(*rest, url_host(url).alias("host"), url_path(url).alias("path"))
    ruled = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    decided = F.coalesce(*[F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in rules.items()], F.lit(None).cast("string"))
    if model is None:
        model = train(ruled.select("host", "path", decided.alias("verdict")))
    shared = pages.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def guess(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array(np.where(shared.value.scores(hosts, paths) > 0, "block", "allow").tolist(), pa.string())

    return ruled.withColumn("verdict", F.coalesce(decided, guess("host", "path")))
