"""How much of each document belongs to each class.

A document is taken as a mixture: each known token comes from class c with probability p(c)
times its likelihood there.  The shares are the positive numbers that sum to one and maximise

    sum over known tokens t of ln(sum over c of p(c) exp(L(t,c)))  +  sum over c of ln p(c)

The second sum keeps every share above zero and makes the maximum unique.  Newton steps find it
for many documents at once.  The function is self-concordant, so the Newton decrement bounds how
far each share still is from the maximum, relative to its size, and tells when to stop.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicbayes.operators.model import Model, likelihood_columns
from topicbayes.operators.scoring import lookup_join, token_occurrences

#: Largest relative distance of a share from its value at the maximum.
TOLERANCE = 1e-4
#: Documents whose shares are sought together.
GROUP = 512


def newton_step(shares: np.ndarray, counts: np.ndarray, likelihoods: np.ndarray, document: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One step for each document: its new shares, and the Newton decrement at the old ones.

    Every token has its number of occurrences, its likelihood in each class and the row of its
    document.  Rows ascend, and every document has a token.  In coordinates relative to the shares,
    the Hessian is the identity plus the tokens' outer products of class responsibilities.
    """
    first = np.flatnonzero(np.diff(document, prepend=-1))
    weighted = shares[document] * likelihoods
    responsible = weighted / weighted.sum(1, keepdims=True)
    occurrences = counts[:, None] * responsible
    gradient = 1 + np.add.reduceat(occurrences, first)
    hessian = np.eye(shares.shape[1]) + np.add.reduceat(occurrences[:, :, None] * responsible[:, None, :], first)
    toward, along = np.linalg.solve(hessian, np.stack([gradient, shares], 2)).transpose(2, 0, 1)
    # The step keeps the sum of the shares at one.
    step = toward - along * ((shares * toward).sum(1) / (shares * along).sum(1))[:, None]
    decrement = np.sqrt(np.einsum("ni,nij,nj->n", step, hessian, step))
    length = np.where(decrement < 0.25, 1.0, 1 / (1 + decrement))
    moved = shares * (1 + step * length[:, None])
    return moved / moved.sum(1, keepdims=True), decrement


def mixture_shares(counts: np.ndarray, likelihoods: np.ndarray, document: np.ndarray, n: int) -> np.ndarray:
    """The shares of ``n`` documents, given their tokens; those without tokens get equal shares."""
    shares = np.full((n, likelihoods.shape[1]), 1 / likelihoods.shape[1])
    active = np.unique(document)
    while len(active):
        row = np.searchsorted(active, document)
        shares[active], decrement = newton_step(shares[active], counts, likelihoods, row)
        active = active[decrement >= TOLERANCE]
        going = np.isin(document, active)
        counts, likelihoods, document = counts[going], likelihoods[going], document[going]
    return shares


def topic_shares(tokens: DataFrame, model: Model, id_col: str = "article_id") -> DataFrame:
    """One row per document and class: id, label and share.

    Tokens outside the vocabulary and the priors play no part.  A document without known tokens
    belongs to every class equally.
    """
    columns = likelihood_columns(model.classes)
    # Only the ratios between a token's likelihoods matter: scaled by the largest, none underflows.
    top = F.greatest(*columns) if len(columns) > 1 else F.col(columns[0])
    token = F.struct(F.col("n").cast("double").alias("n"), *[F.exp(F.col(l) - top).alias(l) for l in columns])
    joined = lookup_join(token_occurrences(tokens, id_col), model)
    documents = joined.groupBy(id_col).agg(F.collect_list(F.when(F.col(columns[0]).isNotNull(), token)).alias("tokens"))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, GROUP):
                ids, found = (batch[c].slice(at, GROUP) for c in (id_col, "tokens"))
                known = found.flatten()
                values = {c: known.field(c).to_numpy(zero_copy_only=False) for c in ("n", *columns)}
                document = np.repeat(np.arange(len(ids)), found.value_lengths().to_numpy())
                shares = mixture_shares(values["n"], np.column_stack([values[c] for c in columns]), document, len(ids))
                flat = pa.ListArray.from_arrays(np.arange(0, shares.size + 1, shares.shape[1], dtype=np.int32), pa.array(shares.ravel()))
                yield pa.record_batch([ids, flat], names=[id_col, "shares"])

    id_type = documents.schema[id_col].dataType.simpleString()
    solved = documents.mapInArrow(solve, f"{id_col} {id_type}, shares array<double>")
    entries = F.arrays_zip(F.lit(list(model.classes)).alias("label"), F.col("shares").alias("share"))
    return solved.select(id_col, F.explode(entries).alias("e")).select(id_col, "e.label", "e.share")
