"""Document quality by hierarchical empirical Bayes.

The evidence of a document is a naive Bayes log-likelihood ratio over binned
traits of its text.  Sites carry information, too: the
share of good documents is estimated for each host and for each path below it.  A
sparse path leans on its host and a sparse host on the global share.  How strongly
is estimated from the documents: the less sites differ, compared with the documents
within them, the more documents the level above counts for (a nested analysis of
variance).  The estimate of the path, made without the document itself, is the prior
that the document's own evidence updates.

All statistics are grouped sums over small rows, so a host that holds a third of
all documents is reduced before the shuffle.  Labels are used wherever they exist.

Null and empty texts are judged by their traits like others.  Null hosts and paths
are sites of their own.  Without labels every document gets its site's prior of
one half and is kept.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from headline_analytics.llm.intermediate import written
from headline_analytics.llm.text_hashes import text_blocks, word_hashes

TRAITS = ("length", "symbols", "word_bytes", "stutter", "distinct")
BINS = 16
SMOOTHING = 1.0
KEEP_FROM = 0.5
BROADCAST_SITES = 100_000
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


@F.arrow_udf(ArrayType(IntegerType()))
def text_traits(texts: pa.Array) -> pa.Array:
    """The bin of each of ``TRAITS``, numbered across all traits."""
    found = [np.empty((0, len(TRAITS)), np.int32)]
    for block in text_blocks(texts):
        words, at = word_hashes(block)
        n = np.maximum(np.diff(at), 1)
        per_text = lambda flags, bounds: np.diff(np.append(0, np.cumsum(flags))[bounds])
        same = np.zeros(len(words), bool)
        same[1:] = words[1:] == words[:-1]
        distinct = np.array([len(np.unique(words[a:b])) for a, b in zip(at[:-1].tolist(), at[1:].tolist())])
        shares = [
            np.log2(n),
            8 * per_text(_SYMBOL[block.data], block.bounds) / n,
            np.diff(block.bounds) / n,
            BINS * per_text(same, at) / n,
            BINS * distinct / n,
        ]
        bins = np.clip(np.stack(shares, 1).astype(np.int32), 0, BINS - 1)
        found.append(bins + np.arange(len(TRAITS), dtype=np.int32) * BINS)
    values = np.concatenate(found)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * len(TRAITS), pa.int32()), pa.array(values.ravel(), pa.int32()))


def fit_evidence(traits: DataFrame, labels: DataFrame) -> list[float]:
    """Log-likelihood ratio (good against bad) of each bin, from (id, traits) and (id, label)."""
    counts = (
        traits.join(labels.dropna().distinct(), "id")
        .select("label", F.explode("traits").alias("bin"))
        .groupBy("bin")
        .agg(F.sum(F.col("label").cast("long")).alias("good"), F.count("*").alias("n"))
        .collect()  # one row for each bin
    )
    table = np.full((2, len(TRAITS) * BINS), SMOOTHING)
    for row in counts:
        table[:, row.bin] += row.good, row.n - row.good
    table = table.reshape(2, len(TRAITS), BINS)
    shares = np.log(table / table.sum(axis=2, keepdims=True))
    return (shares[0] - shares[1]).ravel().tolist()


def evidence(traits: Column, ratios: list[float]) -> Column:
    """The sum of a document's ratios."""
    table = F.array(*map(F.lit, ratios))
    return reduce(lambda a, b: a + b, (F.get(table, F.get(traits, F.lit(i))) for i in range(len(TRAITS))))


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def _good(share: float) -> Column:
    """How likely a document is good by its own evidence and the global share."""
    return 1 / (1 + F.exp(-(F.col("evidence") + F.lit(float(np.log(share / (1 - share)))))))


def _pull(between: float, groups: float, size: float, within: float, documents: float) -> float:
    """For how many documents the level above counts: variance within groups over that between them.

    ``between`` is the mean square of ``groups`` + 1 groups of about ``size`` documents.
    """
    spread = (between - within) / size if groups > 0 and size > 0 else 0.0
    return float(min(max(within / spread, 1.0), documents)) if spread > 0 else float(documents)


def prior(share: float, own: Column | float = 0.0, n_own: int = 0, sums: str = "") -> Column:
    """The prior of a site from its ``sums``, without ``n_own`` documents that add ``own`` to them."""
    good, n, host_good, host_n, path_pull, host_pull = (F.col(sums + c) for c in ("good", "n", "host_good", "host_n", "path_pull", "host_pull"))
    of_host = (host_good - own + host_pull * share) / (host_n - n_own + host_pull)
    return (good - own + path_pull * of_host) / (n - n_own + path_pull)


def site_priors(judged: DataFrame, share: float) -> DataFrame:
    """(host, path, prior), and the sums it comes from, from (host, path, evidence).

    ``share`` is the global share of good documents.
    """
    good = judged.select("host", "path", _good(share).alias("good"))
    paths = good.groupBy("host", "path").agg(F.sum("good").alias("good"), F.sum(F.col("good") ** 2).alias("squares"), F.count("*").alias("n"))
    hosts = paths.groupBy("host").agg(F.sum("good").alias("host_good"), F.sum("n").alias("host_n"))
    sites = written(paths.join(hosts.withColumnRenamed("host", "h"), F.col("host").eqNullSafe(F.col("h"))).drop("h"), "site-sums")
    part = F.col("n") / F.col("host_n")  # parts of a host add up to 1
    total = sites.agg(
        F.sum("n").alias("n"), F.sum("good").alias("good"), F.sum("squares").alias("squares"),
        F.count("*").alias("paths"), F.sum(part).alias("hosts"),
        F.sum(F.col("good") ** 2 / F.col("n")).alias("of_paths"), F.sum(part * F.col("host_good") ** 2 / F.col("host_n")).alias("of_hosts"),
        F.sum(part * F.col("n")).alias("path_sizes"), F.sum(F.col("n") * F.col("host_n")).alias("host_sizes"),
    ).first()
    path_pull = host_pull = 1.0
    if total.n:
        more_hosts, more_paths = round(total.hosts) - 1, total.paths - round(total.hosts)
        within = max(total.squares - total.of_paths, 0.0) / max(total.n - total.paths, 1)
        of_paths = (total.of_paths - total.of_hosts) / max(more_paths, 1)
        of_hosts = (total.of_hosts - total.good**2 / total.n) / max(more_hosts, 1)
        path_pull = _pull(of_paths, more_paths, (total.n - total.path_sizes) / max(more_paths, 1), within, total.n)
        # Hosts also differ by chance in their paths.
        host_pull = _pull(of_hosts, more_hosts, (total.n - total.host_sizes / total.n) / max(more_hosts, 1), max(within, of_paths), total.n)
    sites = sites.drop("squares").withColumns({"path_pull": F.lit(path_pull), "host_pull": F.lit(host_pull)})
    return sites.withColumn("prior", prior(share))


def with_quality(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """``rows`` with ``evidence``, ``prior``, ``quality`` (0 to 1) and ``kept``.

    ``rows`` has the columns id, host, path and traits, and is read several times;
    ``labels`` has id and label (1 for good).
    """
    labels = labels.select(F.col("id"), F.col("label").cast("int").alias("label"))
    ratios = fit_evidence(rows.select("id", "traits"), labels)
    good, n = labels.dropna().agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("*")).first()
    share = (good + 1) / (n + 2)
    sites = site_priors(rows.select("host", "path", evidence(F.col("traits"), ratios).alias("evidence")), share)
    small = sites.count() <= BROADCAST_SITES  # else both sides are shuffled by site
    sites = sites.select(F.struct("host", "path").alias("site"), F.struct(*(c for c in sites.columns if c not in ("host", "path", "prior"))).alias("sums"))
    judged = rows.withColumn("evidence", evidence(F.col("traits"), ratios)).withColumn("site", F.struct("host", "path"))
    judged = judged.join(F.broadcast(sites) if small else sites, "site")
    judged = judged.withColumn("prior", prior(share, _good(share), 1, "sums.")).drop("site", "sums")
    quality = 1 / (1 + F.exp(-(F.col("evidence") + _logit(F.col("prior")))))
    return judged.withColumn("quality", quality).withColumn("kept", F.col("quality") >= KEEP_FROM)
