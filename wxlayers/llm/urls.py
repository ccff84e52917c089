"""Allowing or blocking URLs by listed rules, and by boosted trees where no rule fits."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxlayers.llm.sampling import sample_per_class
from wxlayers.llm.trees import BoostedTrees, fit_trees

#: Verdict and place; a place is a host with all its subdomains, then the start of a path.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both empty where it is null or has no ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), r"^[^?#]*", 0)
    return F.translate(host, CAPITALS, SMALL), path


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]], value: int) -> Column:
    """The verdict (``value`` 0) or place (1) of the longest rule that fits; null if none does."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r[1])):
        site, slash, start = rule[1].partition("/")
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule[value])).otherwise(found)
    return found


def url_features(urls: Sequence[str], suffixes: dict[str, float]) -> np.ndarray:
    """Lexical features of each URL: length, depth, digits, entropy, parameters and how often its suffixes are blocked.

    A suffix that no labelled URL has speaks for neither verdict.
    """
    rows = []
    for url in urls:
        url = url or ""
        rest = url.partition("://")[2]
        host = re.match(r"[^/?#]*", rest)[0].lower()
        path, _, query = rest[len(host) :].partition("?")
        counts = np.array(list(Counter(url).values())) / max(1, len(url))
        rows.append(
            [
                len(url),
                len(host),
                host.count("."),
                host.count("-"),
                path.count("/"),
                sum(map(url.count, "0123456789")) / max(1, len(url)),
                -sum(p * math.log2(p) for p in counts),
                query.count("=") + query.count("&"),
                *(suffixes.get(s, 0.5) for s in suffixes_of(host, path)),
            ]
        )
    return np.array(rows, float).reshape(-1, 10)


def suffixes_of(host: str, path: str) -> tuple[str, str]:
    """The last label of the host, and the first folder of the path."""
    return host.rpartition(".")[2], "/" + path.strip("/").partition("/")[0]


def suffix_shares(places: Sequence[tuple[str, str]], blocked: np.ndarray, prior: float = 5.0) -> dict[str, float]:
    """How much the labelled URLs with each suffix are blocked, as if both verdicts were equally frequent."""
    weights = np.where(blocked > 0, 0.5 / max(1, blocked.sum()), 0.5 / max(1, (1 - blocked).sum())) * len(blocked)
    found: dict[str, list[float]] = {}
    for place, b, w in zip(places, blocked, weights, strict=True):
        for suffix in suffixes_of(*place):
            total = found.setdefault(suffix, [prior / 2, prior])
            total[0] += w * b
            total[1] += w
    return {s: b / n for s, (b, n) in found.items()}


def fit_judge(urls: Sequence[str], places: Sequence[tuple[str, str]], blocked: np.ndarray) -> tuple[BoostedTrees, dict[str, float]]:
    """Boosted trees that tell blocked URLs from allowed ones, and the suffix statistics they use.

    While the trees learn, each half of the URLs is described by the suffixes of
    the other half, so they find out how far suffixes hold for URLs not seen.
    Copies that lack one suffix or both teach them to judge unknown ones by the
    rest.  The rarer verdict is repeated until both weigh about the same.
    """
    half, x = np.arange(len(urls)) % 2, np.zeros((len(urls), 10))
    for h in (0, 1):
        others = [p for p, other in zip(places, half, strict=True) if other != h]
        x[half == h] = url_features([u for u, mine in zip(urls, half, strict=True) if mine == h], suffix_shares(others, blocked[half != h]))
    unknown = [x.copy() for _ in range(3)]
    for copy, columns in zip(unknown, ([8], [9], [8, 9]), strict=True):
        copy[:, columns] = 0.5
    x, known = np.concatenate([x, *unknown]), blocked
    blocked = np.tile(blocked, 4)
    most = max(blocked.sum(), (1 - blocked).sum())
    times = np.where(blocked > 0, most // max(1, blocked.sum()), most // max(1, (1 - blocked).sum())).astype(int)
    return fit_trees(np.repeat(x, times, axis=0), np.repeat(blocked, times)), suffix_shares(places, known)


def judge_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, per_verdict: int = 5000
) -> DataFrame:
    """``host``, ``path``, the ``rule`` that fits and a ``verdict`` for every page.

    The URLs that rules cover are the labelled ones: boosted trees are fitted
    on about ``per_verdict`` of each verdict, drawn by a hash of ``page_id``,
    and judge all others.  With no labelled URL of either verdict, everything
    else is allowed.
    """
    host, path = split_url(F.col("url"))
    split = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    listed = split.withColumns(
        {
            "rule": matching_rule(F.col("host"), F.col("path"), rules, 1),
            "listed": matching_rule(F.col("host"), F.col("path"), rules, 0),
        }
    )
    labelled = sample_per_class(listed.where("listed is not null"), "listed", "page_id", per_verdict)
    known = labelled.select("url", "host", "path", "listed").toPandas()
    known = known.sort_values(["url", "path"], key=lambda c: c.map(lambda v: hashlib.md5((v or "").encode()).digest()))
    blocked = (known["listed"] == "block").to_numpy(float)
    trees, suffixes = fit_judge(list(known["url"]), list(zip(known["host"], known["path"], strict=True)), blocked)

    @F.pandas_udf("double")
    def risk(url: pd.Series) -> pd.Series:
        return pd.Series(trees.probability(url_features(url, suffixes)), url.index)

    return listed.withColumn("risk", risk("url")).select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("listed", F.when(F.col("risk") >= 0.5, "block").otherwise("allow")).alias("verdict"),
        "risk",
    )
