"""URL filtering with large allowlists and blocklists.

Each rule is a regular expression plus the tokens that any matching URL must contain. Rules are
indexed by their least frequent token in the input URLs. Each URL is tested only against the rules
indexed by its tokens, so its cost is nearly independent of the number of rules.

A small index is broadcast, and only its token counts are shuffled. A larger index, or one built
from a DataFrame of rules, is joined to the URL tokens instead.
"""

import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.sharing import share_if_small
from riskloom.llm.skew import join_skewed_lookup, with_group_aggregate
from riskloom.llm.texts import column, map_slices, text_or_empty, with_struct_fields
from riskloom.operators.bounded import (
    broadcast_if_small,
    create_local_table,
    measure_size_bytes,
)
from riskloom.sources.workspace import checkpoint

ALLOW, BLOCK = "allow", "block"
SITE, PATTERN = "site", "pattern"

# URLs that rarely point to prose: spam, gambling, adult, advertising, logins and downloads.
BLOCKLIST_PATTERNS = (
    "^spam^",
    "^casino^",
    "^viagra^",
    "^payday-loans^",
    "^porn^",
    "^xxx^",
    "||ads.",
    "||adserver.",
    "/adclick^",
    "/wp-login.php",
    "^add-to-cart=",
    ".exe|",
    ".apk|",
)

_TOKEN = "[A-Za-z0-9]+"
_URL_PARTS = re.compile(r"://([^/?#]*)([^?#]*)([^#]*)")
_ANY_SUBDOMAIN = r"\A(?:[^/?]*\.)?"
_WILDCARDS = {"*": "(?s:.*)", "^": r"(?:[^A-Za-z0-9]|\A|\Z)"}
_RULE_FIELDS = ("rule", "rule_kind", "verdict")
_VERDICT_FIELDS = ("host", "path", *_RULE_FIELDS)
_RULE_SCHEMA = "rule string, rule_kind string, verdict string"
_VERDICT_SCHEMA = f"host string, path string, {_RULE_SCHEMA}"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for URLs whose combined host, path and query match ``regex``."""

    name: str
    kind: str
    verdict: str
    regex: str
    tokens: frozenset[str]

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    @property
    def precedence(self) -> tuple:
        """Sort key ranking sites over patterns, then longer rules, then block over allow."""
        return self.kind == SITE, len(self.name), self.verdict == BLOCK, self.name


def site_rule(verdict: str, host: str, path: str = "/") -> Rule:
    """Build a rule matching a host and all its subdomains, with ``path`` as a path prefix."""
    name = _lower_ascii(host) + path
    regex = (
        rf"{_ANY_SUBDOMAIN}{re.escape(_lower_ascii(host))}(?![^/?]){re.escape(path)}"
    )
    return Rule(name, SITE, verdict, regex, _extract_complete_tokens(f"^{host}^{path}"))


def pattern_rule(verdict: str, pattern: str) -> Rule:
    """Build a case-insensitive rule from an Adblock-style pattern.

    ``*`` matches any text, and ``^`` matches one non-alphanumeric character or either end of the
    address. A leading ``||`` anchors to the start of the host or one of its labels, and a trailing
    ``|`` anchors to the end of the address.
    """
    anchor_label = pattern.startswith("||")
    anchor_end = pattern.endswith("|")
    body = pattern.removeprefix("||").removesuffix("|")
    body_regex = "".join(
        _WILDCARDS.get(character) or re.escape(character) for character in body
    )
    regex = "(?ai)" + _ANY_SUBDOMAIN * anchor_label + body_regex + r"\Z" * anchor_end
    return Rule(pattern, PATTERN, verdict, regex, _extract_complete_tokens(pattern))


def parse_rule(rule: str, kind: str, verdict: str) -> Rule:
    """Parse a filter list entry: a pattern, or a site such as ``example.org/news/``."""
    if kind == PATTERN:
        return pattern_rule(verdict, rule)
    if kind != SITE:
        raise ValueError(f"a rule's kind is {SITE!r} or {PATTERN!r}, not {kind!r}")
    host, slash, path = rule.partition("/")
    return site_rule(verdict, host, slash + path)


class RuleIndex:
    """Inverted index of rules by rarest token. Rules without tokens are tested on every URL."""

    def __init__(self, rules: Sequence[Rule], url_counts: Mapping[str, int]):
        self.rules = sorted(set(rules), key=lambda rule: rule.precedence, reverse=True)
        rule_counts = Counter(token for rule in self.rules for token in rule.tokens)

        def frequency_key(token: str) -> tuple:
            return url_counts.get(token, 0), rule_counts[token], token

        self.by_token: dict[str, list[int]] = defaultdict(list)
        for rule_idx, rule in enumerate(self.rules):
            self.by_token[min(rule.tokens, key=frequency_key, default="")].append(
                rule_idx
            )
        self._compiled: dict[int, re.Pattern] = {}

    def candidates(self, address: str) -> list[int]:
        """Return the indices of the rules that may match an address, highest precedence first."""
        tokens = {"", *map(str.lower, re.findall(_TOKEN, address))}
        return sorted(
            rule_idx for token in tokens for rule_idx in self.by_token.get(token, ())
        )

    def strongest(self, address: str) -> Rule | None:
        """Return the highest-precedence matching rule, or None if no rule matches.

        ``address`` is a URL without its scheme and fragment.
        """
        for rule_idx in self.candidates(address):
            if rule_idx not in self._compiled:
                self._compiled[rule_idx] = re.compile(self.rules[rule_idx].regex)
            if self._compiled[rule_idx].search(address):
                return self.rules[rule_idx]
        return None


def classify_urls(
    df: DataFrame,
    rules: Sequence[Rule] | DataFrame,
    url_col: str = "url",
    default: str = ALLOW,
    id_col: str = "page_id",
) -> DataFrame:
    """Classify each URL, adding ``host``, ``path``, ``rule``, ``rule_kind`` and ``verdict``.

    The host follows the first ``://`` and is ASCII-lowercased. ``rule`` is the highest-precedence
    match; unmatched URLs get a null rule and the default verdict. A URL that is null or lacks
    ``://`` gets an empty host and path. URLs without a host cannot be fetched, so they are blocked.

    For millions of rules, pass a DataFrame of ``rule``, ``rule_kind`` and ``verdict``; rows
    containing a null are ignored. A DataFrame, or a list exceeding ``sharing.MAX_SHARED_BYTES``, is
    joined instead of broadcast, with the same result. ``id_col`` is used only in that case, to salt
    the rows of skewed URLs.
    """
    spark = df.sparkSession
    urls = text_or_empty(url_col)
    if isinstance(rules, DataFrame):
        return _classify_with_joins(df, rules, urls, default, id_col)
    index = share_if_small(spark, RuleIndex(rules, _count_tokens(df, urls, rules)))
    if index is None:
        rules_df = spark.createDataFrame(
            [(r.name, r.kind, r.verdict) for r in rules], _RULE_SCHEMA
        )
        return _classify_with_joins(df, rules_df, urls, default, id_col)

    def classify_batch(batch: pa.Array) -> pa.Array:
        verdicts = [
            _classify_url(url, index.value, default) for url in batch.to_pylist()
        ]
        fields = [pa.array(field, pa.string()) for field in zip(*verdicts)]
        return pa.StructArray.from_arrays(fields, _VERDICT_FIELDS)

    return with_struct_fields(df, map_slices(classify_batch, urls, _VERDICT_SCHEMA))


def _classify_url(url: str, index: RuleIndex, default: str) -> tuple:
    host, path, query = (
        parts.groups() if (parts := _URL_PARTS.search(url)) else ("", "", "")
    )
    host = _lower_ascii(host)
    if not host:
        return host, path, None, None, BLOCK
    if rule := index.strongest(host + path + query):
        return host, path, rule.name, rule.kind, rule.verdict
    return host, path, None, None, default


def _count_tokens(df: DataFrame, urls: Column, rules: Sequence[Rule]) -> dict[str, int]:
    """Count occurrences of rule tokens in all URLs, collecting at most one row per rule token."""
    tokens = {token for rule in rules for token in rule.tokens}
    rule_tokens_df = create_local_table(df.sparkSession, zip(tokens), "token string")
    lookup_df = broadcast_if_small(
        rule_tokens_df, sum(len(token) + 16 for token in tokens)
    )
    url_tokens_df = df.select(
        F.explode(F.regexp_extract_all(urls, F.lit(_TOKEN), 0)).alias("token")
    )
    counts_df = url_tokens_df.groupBy(F.lower("token").alias("token")).count()
    # Spark pushes a broadcast semi-join below the aggregate; otherwise it joins aggregated rows.
    return dict(counts_df.join(lookup_df, "token", "left_semi").collect())


def _classify_with_joins(
    df: DataFrame, rules: DataFrame, urls: Column, default: str, id_col: str
) -> DataFrame:
    host, path, query = (
        F.regexp_extract(urls, _URL_PARTS.pattern, group) for group in (1, 2, 3)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parsed_df = df.select(
        F.struct("*").alias("row"),
        column(id_col).alias("id"),
        host.alias("host"),
        path.alias("path"),
        F.when(host != "", F.concat(host, path, query)).alias("address"),
    )
    addresses = checkpoint(parsed_df.select("address").dropna().distinct())
    matches_df = checkpoint(_select_highest_priority_rules(addresses, rules))
    joined_df = join_skewed_lookup(
        parsed_df, matches_df, ["address"], "id", measure_size_bytes(matches_df)
    )
    fallback_verdict = F.when(F.col("host") == "", BLOCK).otherwise(default)
    input_cols = (
        F.col("row")[c].alias(c) for c in df.columns if c.lower() not in _VERDICT_FIELDS
    )
    return joined_df.withColumn(
        "verdict", F.coalesce("verdict", fallback_verdict)
    ).select(*input_cols, *_VERDICT_FIELDS)


def _select_highest_priority_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-precedence rule for each distinct address that has a match."""
    tokens = F.transform(
        F.regexp_extract_all("address", F.lit(_TOKEN), 0), lambda t: F.lower(t)
    )
    tokens_df = addresses.withColumn(
        "token", F.explode(F.array_union(tokens, F.lit([""])))
    )
    candidates_df = join_skewed_lookup(
        tokens_df, _index_rules_by_rarest_token(rules, tokens_df), ["token"], "address"
    ).dropna()
    matches_df = candidates_df.filter(
        F.arrow_udf(_match_regexes, "boolean")("regex", "address")
    )
    precedence = F.struct(
        F.col("rule_kind") == SITE, F.length("rule"), F.col("verdict") == BLOCK, "rule"
    )
    top_rule = F.max_by(F.struct(*_RULE_FIELDS), precedence).alias("strongest")
    return matches_df.groupBy("address").agg(top_rule).select("address", "strongest.*")


def _index_rules_by_rarest_token(
    rules: DataFrame, url_tokens_df: DataFrame
) -> DataFrame:
    """Return each distinct rule with its ``regex`` and rarest ``token`` (empty if it has none)."""
    distinct_df = rules.select(*_RULE_FIELDS).dropna().distinct()
    exploded_df = checkpoint(
        distinct_df.mapInArrow(
            _explode_rule_tokens, f"{_RULE_SCHEMA}, regex string, token string"
        )
    )
    url_counts_df = url_tokens_df.groupBy("token").agg(F.count("*").alias("n_urls"))
    rule_counts_df = with_group_aggregate(
        exploded_df, "token", "rule", F.count("*").alias("n_rules")
    )
    counts_df = join_skewed_lookup(
        rule_counts_df, url_counts_df, ["token"], "rule"
    ).fillna({"n_urls": 0})
    rarest_token = F.min_by("token", F.struct("n_urls", "n_rules", "token")).alias(
        "token"
    )
    return checkpoint(counts_df.groupBy(*_RULE_FIELDS, "regex").agg(rarest_token))


def _explode_rule_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rules = ((row, parse_rule(*row.values())) for row in batch.to_pylist())
        yield pa.RecordBatch.from_pylist(
            [
                row | {"regex": rule.regex, "token": token}
                for row, rule in rules
                for token in rule.tokens or [""]
            ]
        )


def _match_regexes(regexes: pa.Array, addresses: pa.Array) -> pa.Array:
    pairs = zip(regexes.to_pylist(), addresses.to_pylist())
    return pa.array([re.search(*pair) is not None for pair in pairs], pa.bool_())


def _extract_complete_tokens(pattern: str) -> frozenset[str]:
    """Return the tokens that must appear as whole tokens in any matching URL.

    Tokens next to a ``*`` or an unanchored end are excluded, as they may be part of a longer token.
    """
    delimited_token_regex = rf"(?<=[^A-Za-z0-9*]){_TOKEN}(?=[^A-Za-z0-9*])"
    return frozenset(map(str.lower, re.findall(delimited_token_regex, pattern)))


def _lower_ascii(text: str) -> str:
    return text.encode().lower().decode()
