"""Secret scanning with a trigram inverted index, in Spark's own expressions only.

A regular expression can only match a text that holds certain three-character strings.
From each rule that condition is derived as alternatives, each a set of trigrams that
must all occur.  The index lists the documents of every trigram that some rule needs.
Intersecting the lists gives the candidates of each rule, and only those are searched
with the regular expression.  A rule without such a condition is run on every document.

Positions are counted in code points.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Longest list of alternative strings that is followed through a pattern.
MAX_ALTERNATIVES = 64


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and how long the named group has to be for a match to count.

    Patterns use what Java's and Python's syntax have in common.
    """

    kind: str
    pattern: str
    min_length: int
    group: int = 0


BASE_RULES = [
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]+", 24),
]
EXTRA_RULES = [
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0),
    Rule("github", r"(ghp|gho|ghu|ghs|ghr)_[A-Za-z0-9]+", 40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
    Rule("url_password", r"(https?|ftp|postgres|mysql|mongodb|redis|amqp)://[A-Za-z0-9._-]+:[^\s:@/]+@[A-Za-z0-9.-]+", 0),
]


def trigram_alternatives(pattern: str) -> list[frozenset[str]] | None:
    """Sets of lower-case trigrams of which one must occur in full in any text that matches.

    None if the pattern can match without a certain trigram.  Of the conditions that the
    pattern's parts give, the one with the longest strings is used.
    """
    required: list[set[str]] = []

    def strings(parts) -> set[str] | None:
        """All strings that the parts can match, or None; conditions met on the way are noted."""
        known: set[str] = {""}
        for kind, value in parts:
            part = one(kind, value)
            if part is not None and len(known) * len(part) <= MAX_ALTERNATIVES:
                known = {a + b for a in known for b in part}
            else:
                required.append(known)
                known, part = part or {""}, part
                if part is None:
                    known = {""}
                    whole[0] = False
        return known

    def one(kind, value) -> set[str] | None:
        name = str(kind)
        if name == "LITERAL":
            return {chr(value).lower()}
        if name == "IN" and all(str(k) == "LITERAL" for k, _ in value):
            return {chr(v).lower() for _, v in value}
        if name == "SUBPATTERN":
            return branch([value[3]])
        if name == "BRANCH":
            return branch(value[1])
        if name in ("MAX_REPEAT", "MIN_REPEAT") and value[1] == 1:
            inner = branch([value[2]])
            return None if inner is None else inner | ({""} if value[0] == 0 else set())
        return None

    def branch(choices) -> set[str] | None:
        """Strings of any choice; None, and no condition, if one of them is not a plain list of strings."""
        noted, outer = len(required), whole[0]
        whole[0] = True
        found = [strings(choice) for choice in choices]
        exact = whole[0] and len(required) == noted
        del required[noted:]
        whole[0] = outer
        return set().union(*found) if exact else None

    whole = [True]
    required.append(strings(regex_parser.parse(pattern)))
    best = max(required, key=lambda texts: min(map(len, texts)))
    if min(map(len, best)) < 3:
        return None
    return sorted({frozenset(text[i:i + 3] for i in range(len(text) - 2)) for text in best}, key=sorted)


def spans(text: Column, rule: Rule) -> Column:
    """``kind, start, end`` of the rule's matches, leftmost first and not overlapping.

    The texts between the matches and the matches themselves add up to the positions.
    Matches whose group is too short are left out afterwards, so they still take up their text.
    """
    pattern = F.lit(rule.pattern)
    matches = F.arrays_zip(F.regexp_extract_all(text, pattern, F.lit(0)).alias("text"),
                           F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("group"),
                           F.split(text, rule.pattern, -1).alias("before"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<kind:string,start:int,end:int>>").alias("found"))

    def add(state: Column, match: Column) -> Column:
        begin = state["at"] + F.length(match["before"])
        end = begin + F.coalesce(F.length(match["text"]), F.lit(0))
        span = F.struct(F.lit(rule.kind).alias("kind"), begin.alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(F.length(match["group"]) >= rule.min_length, F.array_append(state["found"], span))
                        .otherwise(state["found"]).alias("found"))

    return F.aggregate(matches, start, add, lambda state: state["found"])


def build_index(docs: DataFrame, rules: list[Rule], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Postings ``trigram, id`` for the trigrams that the rules need."""
    needed = sorted({t for rule in rules for option in trigram_alternatives(rule.pattern) or [] for t in option})
    present = [F.when(F.contains("lowered", F.lit(t)), F.lit(t)) for t in needed]
    lowered = docs.select(F.col(id_col).alias("id"), F.lower(text_col).alias("lowered"))
    return lowered.select("id", F.explode(F.array_compact(F.array(*present).cast("array<string>"))).alias("trigram"))


def candidates(index: DataFrame, rules: list[Rule]) -> DataFrame:
    """``id, kinds``: which rules can match in which documents, from the postings."""
    held = index.groupBy("id").agg(F.collect_set("trigram").alias("held"))  # no more than the rules' trigrams

    def holds(option: frozenset[str]) -> Column:
        return reduce(lambda a, b: a & b, [F.array_contains("held", t) for t in sorted(option)])

    possible = [F.when(reduce(lambda a, b: a | b, map(holds, options)), F.lit(rule.kind))
                for rule in rules if (options := trigram_alternatives(rule.pattern))]
    return (held.select("id", F.array_compact(F.array(*possible).cast("array<string>")).alias("kinds"))
            .where(F.size("kinds") > 0))


def find_secrets(docs: DataFrame, rules: list[Rule], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, spans`` for every row of ``docs``: the matches of all rules by start, then by rule.

    ``spans`` is an array of ``start, priority, end, kind``, with ends exclusive.  A null or
    empty text has none.  Ids must be unique; rows with a null id are searched as well, with
    every rule.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    indexed = [rule for rule in rules if trigram_alternatives(rule.pattern)]
    possible = candidates(build_index(texts, indexed, "id", "text"), indexed)
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")

    def search(rule: Rule) -> Column:
        if rule not in indexed:
            return spans(F.col("text"), rule)
        return F.when(F.col("id").isNull() | F.array_contains("kinds", rule.kind), spans(F.col("text"), rule)).otherwise(none)

    order = F.create_map(*[F.lit(x) for number, rule in enumerate(rules) for x in (rule.kind, number)])
    found = F.flatten(F.array(*map(search, rules)))
    ranked = F.array_sort(F.transform(found, lambda s: F.struct(
        s["start"].alias("start"), F.element_at(order, s["kind"]).alias("priority"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return texts.join(possible, "id", "left").select(F.col("id").alias(id_col), ranked.alias("spans"))


def _listed(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts and a digest of the base kinds, and the spans of all kinds."""
    found = find_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"), BASE_RULES + EXTRA_RULES)

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["priority"] < len(BASE_RULES))
    return found.select("doc_id", *[number(rule.kind) for rule in BASE_RULES],
                        F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
