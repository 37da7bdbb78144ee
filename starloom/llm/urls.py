"""Allow and block lists for URLs, as a broadcast trie over reversed host labels and path segments."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, regexp_extract, translate

from starloom.llm.frames import make_arrow_udf, temp_column_name, text_or_empty

ALLOW, BLOCK = "allow", "block"
# The trie is broadcast to every worker, so its size is capped: about 300 MB at this many nodes.
MAX_NODES = 1_000_000

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_LOWER_CASE = str.maketrans(ascii_uppercase, ascii_lowercase)


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    @property
    def precedence(self) -> tuple[int, int, bool]:
        """Sort key that prefers the longest rule, then the longer host, then block over allow."""
        return len(self.host) + len(self.path), len(self.host), self.verdict == BLOCK


@dataclass(slots=True)
class _Node:
    # Keys are host labels or path segments. Segments keep their trailing slash, so the two never collide.
    children: dict[str, "_Node"] = field(default_factory=dict)
    rules: tuple[UrlRule, ...] = ()


class UrlTrie:
    """A trie of URL rules whose lookup cost depends on the depth of the URL, not the number of rules."""

    def __init__(self, rules: Iterable[UrlRule], max_nodes: int = MAX_NODES):
        self._root, node_count = _Node(), 0
        for verdict, host, path in rules:
            if (
                verdict not in (ALLOW, BLOCK)
                or not host
                or "/" in host
                or path[:1] not in ("", "/")
            ):
                raise ValueError(f"Not a valid rule: {verdict} {host} {path}")
            rule = UrlRule(verdict, host.translate(_LOWER_CASE), path)
            node = self._root
            for key in (*_reversed_host_labels(rule.host), *_path_segments(path)):
                node_count += key not in node.children
                node = node.children.setdefault(key, _Node())
            if rule not in node.rules:
                node_count += bool(node.rules)
                node.rules += (rule,)
            if node_count > max_nodes:
                raise ValueError(
                    f"The rules need more than {max_nodes} nodes, too many to broadcast."
                )

    def longest_match(self, host: str, path: str) -> UrlRule | None:
        segments = _path_segments(path)
        candidates = (
            rule
            for host_node in _walk(self._root, _reversed_host_labels(host))
            for node in _walk(host_node, segments)
            for rule in node.rules
        )
        # A rule that ends mid-segment is stored at its last complete segment, so check the full prefix.
        matches = (rule for rule in candidates if path.startswith(rule.path))
        return max(matches, key=lambda rule: rule.precedence, default=None)


def _reversed_host_labels(host: str) -> list[str]:
    return host.split(".")[::-1]


def _path_segments(path: str) -> list[str]:
    return [f"{segment}/" for segment in path.split("/")[:-1]]


def _walk(node: _Node, keys: list[str]) -> Iterator[_Node]:
    yield node
    for key in keys:
        if (node := node.children.get(key)) is None:
            return
        yield node


def apply_url_rules(
    pages_df: DataFrame,
    rules: Iterable[UrlRule],
    default: str = ALLOW,
    *,
    url_col: str = "url",
) -> DataFrame:
    """Match each URL against the rules and add ``host``, ``path``, ``rule`` and ``verdict`` columns.

    ``rule`` is the host and path of the longest matching rule. Ties prefer the longer host, then block over
    allow. If no rule matches, ``rule`` is null and ``verdict`` is ``default``.

    The host runs from the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased and any port
    or user info retained; the path follows it up to ``?`` or ``#``. Both are empty, and no rule matches, if the
    URL is null or lacks ``://``. There is no limit on URL length.

    Rows, including duplicates, are evaluated independently on their URL alone. Only columns with those four
    names are overwritten. Empty input gives empty output. No shuffle is needed.
    """
    spark = pages_df.sparkSession
    trie = spark.sparkContext.broadcast(UrlTrie(rules))

    def match_url(host: str, path: str) -> tuple[str, str, str | None, str]:
        rule = trie.value.longest_match(host, path)
        return (
            (host, path, rule.host + rule.path, rule.verdict)
            if rule
            else (host, path, None, default)
        )

    host, path = (
        regexp_extract(text_or_empty(url_col), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    match_udf = make_arrow_udf(
        spark, match_url, "host string, path string, rule string, verdict string"
    )
    temp_col = temp_column_name()
    result_df = pages_df.withColumn(
        temp_col, match_udf(translate(host, ascii_uppercase, ascii_lowercase), path)
    )
    return result_df.withColumns(
        {name: col(temp_col)[name] for name in ("host", "path", "rule", "verdict")}
    ).drop(temp_col)
