"""Products that the same customers buy.

Only products that enough customers buy can form a pair that enough customers
buy, so the others go first. Those left are few: with b products a customer on
average, at most b / support of them reach the support. The customers of a task
then form a matrix of zeros and ones, and its product with itself counts all
pairs at once, without a row for each pair of each customer.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.joins import bounded_broadcast
from vitrine.sources.checkpoints import checkpointed

# Cells of a task's matrix, and products whose pairs are counted at a time.
CELLS = 1 << 24
BLOCK = 1024


def _pairs_in(baskets: list[np.ndarray], size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Numbers a < b of products and the baskets that hold both."""
    has = np.zeros((len(baskets), size), np.float32)
    has[np.repeat(np.arange(len(baskets)), [len(b) for b in baskets]), np.concatenate(baskets)] = 1
    for first in range(0, size, BLOCK):
        counts = has[:, first:first + BLOCK].T @ has
        a, b = np.nonzero(counts)
        later = b > a + first
        yield a[later] + first, b[later], counts[a[later], b[later]].astype(np.int64)


def products_bought_together(vendas: DataFrame, suporte_minimo: float = 0.01) -> DataFrame:
    """One row per pair of products that at least ``suporte_minimo`` of all buyers
    both bought: the buyers of both, the share of either product's buyers who also
    bought the other, and the lift. Sales without customer or product are ignored."""
    bought = checkpointed(vendas.where("id_cliente is not null and id_produto is not null").select("id_cliente", "id_produto").distinct())
    buyers = bought.select("id_cliente").distinct().count()
    share = Fraction(str(suporte_minimo))
    least = max(1, -(-share.numerator * buyers // share.denominator))
    products = checkpointed(bought.groupBy("id_produto").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least))
    names = np.array(sorted(r.id_produto for r in products.select("id_produto").toLocalIterator()), np.int64)
    size = len(names)  # at most the mean basket / suporte_minimo
    baskets = bought.join(bounded_broadcast(products.select("id_produto")), "id_produto", "left_semi")
    baskets = baskets.groupBy("id_cliente").agg(F.collect_list("id_produto").alias("produtos")).where(F.size("produtos") > 1).select("produtos")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = max(1, CELLS // size)
        for batch in batches:
            for k in range(0, batch.num_rows, rows):
                own = [np.searchsorted(names, b.values.to_numpy()) for b in batch.column(0).slice(k, rows)]
                for a, b, n in _pairs_in(own, size):
                    yield pa.RecordBatch.from_arrays([pa.array(names[a]), pa.array(names[b]), pa.array(n)], ["id_produto_a", "id_produto_b", "n"])

    both = baskets.mapInArrow(count, "id_produto_a long, id_produto_b long, n long")
    both = both.groupBy("id_produto_a", "id_produto_b").agg(F.sum("n").alias("compradores")).where(F.col("compradores") >= least)
    for side in "ab":
        both = both.join(products.select(F.col("id_produto").alias(f"id_produto_{side}"), F.col("n").alias(f"n_{side}")), f"id_produto_{side}")
    k, a, b = (F.col(c).cast("double") for c in ("compradores", "n_a", "n_b"))
    return both.select("id_produto_a", "id_produto_b", "compradores", (k / a).alias("confianca_ab"), (k / b).alias("confianca_ba"),
                       (k * F.lit(float(buyers)) / (a * b)).alias("lift"))
