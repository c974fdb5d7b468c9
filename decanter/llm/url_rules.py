"""Allow and block rules for web addresses, by a sort-merge range join.

Written with its labels reversed ("com.example.www."), a host begins with the
key of every domain above it. So a rule covers an interval of the sorted
addresses, and the intervals are nested or apart, never crossed. One sweep over
addresses and rules in that order keeps the rules that are open on a stack.

The order is cut into ranges that tasks sweep on their own. Rules that opened
in an earlier range are looked up by the first key of each range. Addresses of
one host may fill many ranges, so a host of any size is fine.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decanter.session import stored

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """``page_id, host, path`` of ``page_id, url``; both parts are empty where there is no "://"."""
    rest = F.when(F.col("url").contains("://"), F.expr("substring(url, locate('://', url) + 3)")).otherwise("")
    split = pages.select("page_id", rest.alias("rest")).select(
        "page_id", "rest", F.regexp_extract("rest", "^[^/?#]*", 0).alias("host")
    )
    return split.select(
        "page_id",
        F.translate("host", _UPPER, _UPPER.lower()).alias("host"),
        F.regexp_extract(F.expr("substring(rest, length(host) + 1)"), "^[^?#]*", 0).alias("path"),
    )


def _key(host: str) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


class _OpenRules:
    """Rules of the hosts above the current address, outermost first."""

    def __init__(self):
        self.stack: list[tuple[str, str, dict[str, str]]] = []

    def move_to(self, key: str) -> None:
        while self.stack and not key.startswith(self.stack[-1][0]):
            self.stack.pop()

    def add(self, key: str, host: str, path: str, action: str) -> None:
        if not self.stack or self.stack[-1][0] != key:
            self.stack.append((key, host, {}))
        paths = self.stack[-1][2]
        paths[path] = max(action, paths.get(path, action))

    def best(self, path: str) -> tuple[str | None, str | None]:
        """The longest rule whose path begins ``path``; of equals, that of the longer host."""
        rule, action = None, None
        for _, host, paths in reversed(self.stack):
            for length in sorted({len(p) for p in paths}, reverse=True):
                if path[:length] in paths and length <= len(path):
                    if rule is None or len(host) + length > len(rule):
                        rule, action = host + path[:length], paths[path[:length]]
                    break
        return rule, action


def _sweep(default: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules, current = _OpenRules(), None
        for batch in batches:
            out = []
            for block, key, action, page_id, host, path in zip(*(c.to_pylist() for c in batch.columns)):
                if block != current:
                    rules, current = _OpenRules(), block
                rules.move_to(key)
                if action is not None:
                    rules.add(key, host, path, action)
                else:
                    rule, verdict = rules.best(path)
                    out.append((page_id, host, path, rule, verdict or default))
            columns = list(zip(*out)) or [()] * 5
            kinds = (pa.int64(), *[pa.string()] * 4)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], ["page_id", "host", "path", "rule", "verdict"]
            )

    return run


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Verdict on every address of ``pages`` (``page_id, url``).

    ``rules`` has ``host``, ``path`` and ``action``. A rule fits its host and
    all subdomains where the address's path starts with the rule's. The
    longest rule wins, counting host and path; of equal ones the greater
    action by name, so "block" beats "allow". Returns ``page_id``, ``host``
    (lower case), ``path``, ``rule`` (host and path, null where none fits) and
    ``verdict`` (``default`` where none fits), one row per input row. Null
    addresses and those without "://" have an empty host and path.
    """
    opened = rules.where("host is not null and path is not null and action is not null").select(
        F.translate("host", _UPPER, _UPPER.lower()).alias("host"), "path", "action"
    ).select(_key("host").alias("key"), "action", F.lit(None).cast("bigint").alias("page_id"), "host", "path")
    addresses = with_host_and_path(pages).select(
        _key("host").alias("key"), F.lit(None).cast("string").alias("action"), "page_id", "host", "path"
    )
    is_page = F.col("action").isNull()
    ranges = stored(
        addresses.unionByName(opened)
        .repartitionByRange("key", is_page, "path", "page_id")
        .select(F.spark_partition_id().alias("block"), "*"),
        "url-ranges",
    )
    # Every domain above the first host of a range, and that host itself.
    above = (
        ranges.groupBy("block").agg(F.min("key").alias("first"))
        .withColumn("labels", F.split("first", r"\."))
        .select("block", F.explode(F.expr(
            "transform(sequence(1, size(labels) - 1), n -> concat(array_join(slice(labels, 1, n), '.'), '.'))"
        )).alias("key"))
    )
    inherited = above.join(opened, "key").select("block", "key", "action", "page_id", "host", "path")
    return (
        ranges.unionByName(inherited)
        .repartition("block")
        .sortWithinPartitions("block", "key", is_page)
        .mapInArrow(_sweep(default), "page_id bigint, host string, path string, rule string, verdict string")
    )
