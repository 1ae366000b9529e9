"""Sample a corpus so that sources, languages and topics take given shares of its tokens.

Tokens are summed per combination of the columns to balance. Iterative
proportional fitting scales these sums to each column's target shares in turn
until all hold together. A combination's fitted over its present tokens gives
the number of copies in which its documents are taken: the whole part for sure,
and one more with the probability that is left.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetry_engine.llm.storage import stored

# So many combinations of values are fitted by the driver and broadcast; more are fitted where they are stored.
DRIVER_COMBINATIONS = 200_000
NONE = "(none)"

# Words and marks by which a text's topic is told, in order of precedence.
TOPIC_PATTERNS = {
    "licences": r"(?i)\b(licen[sc]ed?|copyright)\b",
    "tables": r"\|[^|\n]{0,80}\|",
    "contacts": r"[\w.]+@[\w.]+\.\w+",
}


def topic_of(text: str) -> Column:
    """A coarse topic of a text; ``general`` if no pattern matches or the text is null."""
    found = F.lit(None).cast("string")
    for topic, pattern in reversed(TOPIC_PATTERNS.items()):
        found = F.when(F.col(text).rlike(pattern), topic).otherwise(found)
    return F.coalesce(found, F.lit("general"))


def tempered(shares: dict[str, float], power: float) -> dict[str, float]:
    """Shares raised to a power below 1, which helps the small ones, and scaled to sum to 1."""
    raised = {value: share**power for value, share in shares.items() if share > 0}
    return {value: share / sum(raised.values()) for value, share in raised.items()}


def rake(tokens: np.ndarray, places: list[np.ndarray], targets: list[np.ndarray], rounds: int = 500) -> np.ndarray:
    """Scale the tokens of combinations until their sums by each column's values are in the target shares.

    ``places`` tells, column by column, which value each combination has. Where
    no scaling meets all targets, it ends when it comes no closer to them.
    """
    if not len(tokens):
        return np.zeros(0)
    fitted, before = tokens / max(tokens.sum(), 1e-300), np.inf
    for _ in range(rounds):
        off = 0.0
        for place, target in zip(places, targets, strict=True):
            sums = np.bincount(place, fitted, len(target))
            off = max(off, float(np.abs(sums - target)[sums > 0].max(initial=0)))
            fitted = fitted * np.divide(target, sums, out=np.zeros_like(sums), where=sums > 0)[place]
        if off < 1e-9 or off > 0.999 * before:
            break
        before = off
    return fitted


def rake_stored(cells: DataFrame, names: list[str], power: float, rounds: int = 100) -> DataFrame:
    """Add ``fitted`` to combinations with ``tokens``: the same scaling as :func:`rake`, by grouped sums and joins."""
    total = cells.agg(F.sum("tokens")).first()[0]
    raised = F.pow(F.sum("tokens") / F.lit(float(total)), F.lit(power))
    scales = [cells.groupBy(name).agg(raised.alias("raised")).agg(F.sum("raised")).first()[0] for name in names]
    cells, before = cells.withColumn("fitted", F.col("tokens") / F.lit(float(total))), np.inf
    for _ in range(rounds):
        cells = cells.withColumn("off", F.lit(0.0))
        for name, scale in zip(names, scales, strict=True):
            sums = cells.groupBy(name).agg((raised / F.lit(scale)).alias("target"), F.sum("fitted").alias("now"))
            off = F.greatest("off", F.abs(F.col("now") - F.col("target"))).alias("off")
            fitted = (F.col("fitted") * F.col("target") / F.col("now")).alias("fitted")
            cells = stored(cells.join(sums, name).select(*names, "tokens", fitted, off), "mixing-fitted")
        off = cells.agg(F.max("off")).first()[0]
        if off < 1e-9 or off > 0.999 * before:
            break
        before = off
    return cells.drop("off")


def expected_copies(tokens: np.ndarray, fitted: np.ndarray, keep: float) -> np.ndarray:
    """How often to take each token so that a share of all tokens comes out, divided as the fitted ones are."""
    wanted = fitted * (keep * tokens.sum() / max(fitted.sum(), 1e-300))
    return np.divide(wanted, tokens, out=np.zeros_like(tokens), where=tokens > 0)


def mix_documents(
    documents: DataFrame, columns: dict[str, Column], power: float = 0.8, keep: float = 0.8, key: str = "doc_id", text: str = "text", seed: int = 0
) -> DataFrame:
    """One row per input row: ``key``, the balanced columns, ``tokens``, ``weight``, ``copies``, ``probability`` and ``selected``.

    ``columns`` names what to balance. Each column's target shares are its
    present shares of all tokens to the given power, scaled to sum to 1.
    Tokens are words here. Null values count as a value of their own, and a
    null text has one token. ``copies`` says how often to take a document, and
    ``weight`` how often on average; documents of combinations that need more
    tokens than they have are repeated. With copies counted, the result has
    about ``keep`` of all tokens, in the target shares. ``selected`` documents
    have a copy at least, which ``probability`` is the chance of.
    Repeated rows are selected together; an empty table gives no rows.
    """
    names = [f"by_{i}" for i in range(len(columns))]
    values = [F.coalesce(column.cast("string"), F.lit(NONE)).alias(name) for name, column in zip(names, columns.values(), strict=True)]
    words = F.greatest(F.size(F.split(F.coalesce(text, F.lit("")), " ")), F.lit(1)).cast("long")
    rows = stored(documents.select(F.col(key).alias("id"), *values, words.alias("tokens")), "mixing-tokens")

    cells = stored(rows.groupBy(*names).agg(F.sum("tokens").alias("tokens")), "mixing-combinations")
    if cells.count() > DRIVER_COMBINATIONS:
        cells = rake_stored(cells, names, power)
        wanted = F.lit(float(keep * cells.agg(F.sum("tokens")).first()[0] / cells.agg(F.sum("fitted")).first()[0]))
        weights = cells.select(*names, (F.col("fitted") * wanted / F.col("tokens")).alias("weight"))
    else:
        table = cells.toArrow()
        tokens = table["tokens"].to_numpy().astype(float)
        places = [np.unique(table[name].to_numpy(), return_inverse=True)[1] for name in names]
        raised = [np.bincount(place, tokens) ** power for place in places]
        fitted = rake(tokens, places, [share / max(share.sum(), 1e-300) for share in raised])
        table = table.select(names).append_column("weight", pa.array(expected_copies(tokens, fitted, keep)))
        weights = F.broadcast(documents.sparkSession.createDataFrame(table, ", ".join([*(f"{name} string" for name in names), "weight double"])))
    draw = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 40)) / (1 << 40)
    joined = rows.join(weights, names)
    shown = [F.when(F.col(name) != NONE, F.col(name)).alias(column) for name, column in zip(names, columns, strict=True)]
    copies = F.floor("weight") + (draw < F.col("weight") - F.floor("weight")).cast("long")
    chance = F.least("weight", F.lit(1.0)).alias("probability")
    return joined.select(F.col("id").alias(key), *shown, "tokens", "weight", copies.alias("copies"), chance, (copies > 0).alias("selected"))
