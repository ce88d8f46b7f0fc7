"""Allow or block URLs by longest-match rule lookup in a broadcast trie."""

import itertools
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindrift.llm.common.columns import named, with_arrow_columns
from spindrift.storage.scratch import Workspace

ALLOW, BLOCK = "allow", "block"
MAX_RULE_BYTES = 16 * 1024 * 1024

_ADDRESS_COLUMNS = ["host", "path"]
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@dataclass(frozen=True, slots=True)
class UrlRule:
    """A rule that matches URLs by host, including all subdomains, and by path prefix."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        well_formed = self.host and "/" not in self.host and self.path[:1] in ("", "/")
        if self.verdict not in (ALLOW, BLOCK) or not well_formed:
            raise ValueError(
                f"a rule is 'allow' or 'block', a host and maybe a path: {self}"
            )

    @classmethod
    def parse(cls, line: str) -> "UrlRule":
        """A rule from a line such as 'block example.com/de/'."""
        verdict, pattern = line.split()
        host, slash, path = pattern.partition("/")
        return cls(verdict, host, slash + path)

    @property
    def pattern(self) -> str:
        return self.host + self.path

    def precedence(self) -> tuple[int, int, bool]:
        """Return the ranking key: pattern length, then host length, then block over allow."""
        return len(self.pattern), len(self.host), self.verdict == BLOCK


@dataclass(slots=True)
class RuleTrie:
    """A trie keyed by reversed host labels, then by path segments with their trailing slash.

    The text after a rule's last slash is stored in the node's endings and is matched as a prefix
    of the next segment.
    """

    children: dict[str, "RuleTrie"] = field(default_factory=dict)
    endings: dict[str, UrlRule] = field(default_factory=dict)
    longest_ending: int = -1

    def add(self, rule: UrlRule) -> None:
        labels = rule.host.translate(_LOWER_CASE).split(".")
        *segments, ending = rule.path.split("/")
        node = self
        for edge in [*reversed(labels), *(f"{segment}/" for segment in segments)]:
            node = node.children.setdefault(edge, RuleTrie())
        node.endings[ending] = max(
            node.endings.get(ending, rule), rule, key=UrlRule.precedence
        )
        node.longest_ending = max(node.longest_ending, len(ending))

    def longest_match(self, host: str, path: str) -> UrlRule | None:
        return max(
            self._matches(host, path.split("/")), key=UrlRule.precedence, default=None
        )

    def _matches(self, host: str, segments: list[str]) -> Iterator[UrlRule]:
        node = self
        for label in reversed(host.split(".")):
            node = node.children.get(label)
            if node is None:
                return
            yield from node._path_matches(segments)

    def _path_matches(self, segments: list[str]) -> Iterator[UrlRule]:
        node = self
        for segment in segments:
            for length in range(min(len(segment), node.longest_ending) + 1):
                if segment[:length] in node.endings:
                    yield node.endings[segment[:length]]
            node = node.children.get(f"{segment}/")
            if node is None:
                return


def apply_url_rules(
    pages_df: DataFrame,
    rules: Iterable[UrlRule],
    default: str = ALLOW,
    max_rule_bytes: int = MAX_RULE_BYTES,
) -> DataFrame:
    """Add host, path, rule and verdict columns derived from the url column.

    The host spans from the first '://' to '/', '?', '#' or the end, with A-Z lowercased; it
    includes any port or user name. The path continues to '?', '#' or the end and keeps its case.
    Both are empty if the url is null or lacks '://'. If no rule matches, rule is null and verdict
    is the default: 'allow' makes the rules a blocklist, 'block' an allowlist.

    Rows are evaluated independently, so duplicates are preserved and empty input gives empty
    output. Existing columns with the output names are replaced; all others are preserved.

    Each broadcast trie holds at most max_rule_bytes of rule text. If the rules fit in one trie, no
    shuffle is needed. Otherwise the distinct (host, path) pairs are matched against each trie in
    turn and the longest match is joined back to the pages, giving the same result.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default is 'allow' or 'block', not {default!r}")
    url = F.make_valid_utf8(F.coalesce("url", F.lit("")))
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    pages_df = pages_df.drop(*_ADDRESS_COLUMNS, "rule", "verdict").withColumns(
        {"host": host, "path": path}
    )

    tries = _build_bounded_tries(rules, max_rule_bytes)
    first, second = next(tries), next(tries, None)
    if second is None:
        matched_df = _with_longest_match(pages_df, first)
    else:
        matched_df = _with_longest_match_across_tries(
            pages_df, itertools.chain([first, second], tries)
        )
    return matched_df.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def _build_bounded_tries(
    rules: Iterable[UrlRule], max_bytes: int
) -> Iterator[RuleTrie]:
    """Yield one or more tries of up to max_bytes of rule text; an oversized rule gets its own."""
    trie, trie_bytes = RuleTrie(), 0
    for rule in rules:
        rule_bytes = len(rule.pattern.encode())
        if trie_bytes and trie_bytes + rule_bytes > max_bytes:
            yield trie
            trie, trie_bytes = RuleTrie(), 0
        trie.add(rule)
        trie_bytes += rule_bytes
    yield trie


def _with_longest_match(addresses_df: DataFrame, trie: RuleTrie) -> DataFrame:
    """Add rule and verdict columns, which are null if no rule in this trie matches."""
    broadcast_trie = addresses_df.sparkSession.sparkContext.broadcast(trie)

    def match_batch(paths: pa.Array, hosts: pa.Array) -> list:
        matches = list(
            map(
                broadcast_trie.value.longest_match, hosts.to_pylist(), paths.to_pylist()
            )
        )
        patterns = [rule.pattern if rule else None for rule in matches]
        return [patterns, [rule.verdict if rule else None for rule in matches]]

    schema = "rule string, verdict string"
    return with_arrow_columns(
        addresses_df, match_batch, schema, F.col("path"), F.col("host")
    )


def _with_longest_match_across_tries(
    pages_df: DataFrame, tries: Iterable[RuleTrie]
) -> DataFrame:
    with Workspace(pages_df.sparkSession) as workspace:
        addresses_df = workspace.stage(pages_df.select(_ADDRESS_COLUMNS).distinct())
        match_dfs = [
            workspace.stage(_with_longest_match(addresses_df, trie).dropna())
            for trie in tries
        ]
        longest = F.max_by(F.struct("rule", "verdict"), _precedence()).alias("longest")
        by_address_df = (
            reduce(DataFrame.union, match_dfs).groupBy(_ADDRESS_COLUMNS).agg(longest)
        )
        best_match_df = workspace.result(
            by_address_df.select(*_ADDRESS_COLUMNS, "longest.*")
        )
    return pages_df.join(best_match_df, _ADDRESS_COLUMNS, "left").select(
        *map(named, pages_df.columns), "rule", "verdict"
    )


def _precedence() -> Column:
    """Return UrlRule.precedence as an expression over the rule and verdict columns."""
    host = F.substring_index("rule", "/", 1)
    return F.struct(F.length("rule"), F.length(host), F.col("verdict") == BLOCK)
