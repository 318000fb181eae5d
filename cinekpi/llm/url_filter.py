"""Allow or block pages by URL: fixed rules first, a learned filter for the rest.

The filter is a logistic regression on hashed character n-grams of host and
path. It is trained on a small labelled table of URLs.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains, and paths with a prefix."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def host_of(url: Column) -> Column:
    """Text between ``://`` and the path, query or fragment, A-Z lower-cased."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """Text after the host up to the query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def apply_rules(pages: DataFrame, rules: list[Rule], url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, and the longest fitting ``rule`` with its ``rule_verdict``.

    Columns of these names that ``pages`` already has are replaced. Without a
    fitting rule both are null; a null URL has an empty host and path.
    """
    longest = sorted(rules, key=lambda r: (-len(r.name), r.name))
    first = lambda value: F.coalesce(F.lit(None).cast("string"), *[F.when(r.fits(F.col("host"), F.col("path")), value(r)) for r in longest])
    split = pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    return split.withColumns({"rule": first(lambda r: r.name), "rule_verdict": first(lambda r: r.verdict)})


class UrlModel:
    """Logistic regression on hashed n-grams, fitted by gradient descent."""

    def __init__(self, hosts: list[str], paths: list[str], blocked: list[bool], bits: int = 16, steps: int = 60):
        self.bits = bits
        self.weights = np.zeros(1 << bits)
        self.bias = 0.0
        y = np.asarray(blocked, float)
        if not len(y) or y.min() == y.max():
            self.bias = 0.0 if not len(y) else (8.0 if y[0] else -8.0)
            return
        rows, cols, values = self._features(hosts, paths)
        balance = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
        squares = np.full(1 << bits, 1e-8)
        for _ in range(steps):  # each weight has its own step size
            error = (self._chance(rows, cols, values, len(y)) - y) * balance
            slope = np.bincount(cols, error[rows] * values, 1 << bits) / len(y) + 1e-6 * self.weights
            squares += slope**2
            self.weights -= 0.5 * slope / np.sqrt(squares)
            self.bias -= error.mean()

    def _features(self, hosts: list[str], paths: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows, cols, values = [], [], []
        mask = (1 << self.bits) - 1
        for i, (host, path) in enumerate(zip(hosts, paths)):
            grams = {
                zlib.crc32(f"{part}{text[at : at + n]}".encode()) & mask
                for part, text in (("h", f"^{host}$"), ("p", f"^{path}$"))
                for n in (2, 3, 4)
                for at in range(max(1, len(text) - n + 1))
            }
            rows += [i] * len(grams)
            cols += sorted(grams)
            values += [len(grams) ** -0.5] * len(grams)
        return np.array(rows, np.int64), np.array(cols, np.int64), np.array(values)

    def _chance(self, rows: np.ndarray, cols: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(np.bincount(rows, self.weights[cols] * values, n) + self.bias, -30, 30)))

    def chance_blocked(self, hosts: list[str], paths: list[str]) -> np.ndarray:
        return self._chance(*self._features(hosts, paths), len(hosts))


def labelled_urls(ruled: DataFrame, limit: int = 5000) -> DataFrame:
    """The URLs that rules decide, as labels: at most ``limit`` of each verdict.

    They are chosen by hash, so they are spread over the table and stay the
    same in every run. Returns ``host``, ``path`` and ``verdict``.
    """
    known = ruled.where("rule is not null").select("host", "path", F.col("rule_verdict").alias("verdict")).distinct()
    pick = lambda v: known.where(F.col("verdict") == v).orderBy(F.xxhash64("host", "path"), "host", "path").limit(limit)
    return pick(ALLOW).union(pick(BLOCK))


def learn_urls(labelled: DataFrame) -> UrlModel:
    """A filter from a small table with ``host``, ``path`` and ``verdict``."""
    rows = labelled.collect()
    return UrlModel([r.host for r in rows], [r.path for r in rows], [r.verdict == BLOCK for r in rows])


def block_chance(pages: DataFrame, model: UrlModel) -> Callable[[Column, Column], Column]:
    """A column function from host and path to the chance that a page is blocked."""
    shared = pages.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def chance(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for hosts, paths in batches:
            yield pa.array(shared.value.chance_blocked(hosts.to_pylist(), paths.to_pylist()), pa.float64())

    return chance
