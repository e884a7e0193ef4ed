"""URL allowlist and blocklist filtering with a trie over reversed host labels and path segments."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, regexp_extract, translate

from riskloom.llm.batches import configure_python_tasks
from riskloom.llm.expressions import text_or_empty

ALLOW, BLOCK = "allow", "block"
MAX_TRIE_NODES = 1_000_000
MAX_RULE_CHARS = 32_000_000
_LOWER_ASCII = str.maketrans(ascii_uppercase, ascii_lowercase)


class Rule(NamedTuple):
    """``entry`` is a host and an optional start of a path, such as ``example.com/en/``. No host means any."""

    entry: str
    verdict: str


@dataclass(slots=True)
class _TrieNode:
    subdomains: dict[str, _TrieNode] = field(default_factory=dict)
    segments: dict[str, _TrieNode] = field(default_factory=dict)
    # Rules keyed by the text after the last slash in their path, which must be a prefix of the URL's next segment.
    endings: dict[str, Rule] = field(default_factory=dict)
    longest_ending: int = -1


class RuleTrie:
    """Matches URLs to rules. Lookup time depends on the URL, not on the number of rules.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The longest host
    takes precedence, then the longest path, then block over allow. Raises ``ValueError`` if the rule list
    is too large to broadcast.
    """

    def __init__(self, rules: Iterable[tuple[str, str]]):
        self._root = _TrieNode()
        self._nodes = self._chars = 0
        for entry, verdict in rules:
            self._add(entry, verdict)
            if self._nodes > MAX_TRIE_NODES or self._chars > MAX_RULE_CHARS:
                raise ValueError(
                    f"the rules exceed {MAX_TRIE_NODES:,} trie nodes or {MAX_RULE_CHARS:,} characters"
                )

    def _add(self, entry: str, verdict: str) -> None:
        if verdict not in (ALLOW, BLOCK):
            raise ValueError(f"the rule {entry} must say {ALLOW} or {BLOCK}")
        host, slash, rest = entry.partition("/")
        host = host.translate(_LOWER_ASCII)
        path = slash + rest
        *segments, last_segment = path.split("/")
        node = self._root
        for label in reversed(host.split(".") if host else []):
            node = self._child(node.subdomains, label)
        for segment in segments:
            node = self._child(node.segments, segment)
        if verdict == BLOCK or last_segment not in node.endings:
            node.endings[last_segment] = Rule(host + path, verdict)
        node.longest_ending = max(node.longest_ending, len(last_segment))
        self._chars += len(entry)

    def _child(self, children: dict[str, _TrieNode], name: str) -> _TrieNode:
        if name not in children:
            children[name] = _TrieNode()
            self._nodes += 1
        return children[name]

    def match(self, host: str, path: str) -> Rule | None:
        segments = path.split("/")
        node = self._root
        best_match = _match_path(node, segments)
        for label in reversed(host.split(".")):
            if (node := node.subdomains.get(label)) is None:
                break
            best_match = _match_path(node, segments) or best_match
        return best_match


def _match_path(node: _TrieNode, segments: list[str]) -> Rule | None:
    best_match = None
    for segment in segments:
        for prefix_length in range(min(len(segment), node.longest_ending) + 1):
            best_match = node.endings.get(segment[:prefix_length], best_match)
        if (node := node.segments.get(segment)) is None:
            break
    return best_match


def extract_host(url: str | Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, and lowercase its ASCII letters."""
    return translate(
        regexp_extract(text_or_empty(url), "://([^/?#]*)", 1),
        ascii_uppercase,
        ascii_lowercase,
    )


def extract_path(url: str | Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(text_or_empty(url), "://[^/?#]*([^?#]*)", 1)


def apply_url_rules(
    df: DataFrame,
    rules: Iterable[tuple[str, str]],
    url: str = "url",
    default: str = ALLOW,
) -> DataFrame:
    """Add ``host``, ``path``, the best-matching ``rule`` (or null) and its ``verdict`` (or ``default``).

    The trie is broadcast and there is no shuffle, so hot hosts do not cause skew. A URL that is null or has
    no ``://`` gets an empty host and path. Rows, including duplicates, are evaluated independently. Other
    columns are preserved unless their names collide with an output column.
    """
    configure_python_tasks(df.sparkSession)
    broadcast_trie = df.sparkSession.sparkContext.broadcast(RuleTrie(rules))

    @arrow_udf("entry string, verdict string")
    def match_rules(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        result_type = pa.struct([("entry", pa.string()), ("verdict", pa.string())])
        for hosts, paths in batches:
            matches = map(
                broadcast_trie.value.match, hosts.to_pylist(), paths.to_pylist()
            )
            yield pa.array([rule or (None, default) for rule in matches], result_type)

    return (
        df.withColumns({"host": extract_host(url), "path": extract_path(url)})
        .withColumn("rule", match_rules("host", "path"))
        .withColumns({"rule": col("rule.entry"), "verdict": col("rule.verdict")})
    )
