"""Secrets in documents, found through a trigram index instead of running every pattern on every text.

Each rule's pattern is turned into a Boolean query over the trigrams that any match must hold. Spark
indexes those trigrams, intersects their postings per text, and runs a pattern only on the texts that
satisfy its query. A rule without mandatory trigrams runs on all texts. Everything is built from
DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from re import _constants as sre
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.tables import stored


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds candidates left to right; those whose ``group`` is shorter than ``least`` are no secrets."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: Assignments of passwords and keys, cloud access keys and long hexadecimal runs.
BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
#: Well-known token formats that carry their own prefix.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
RULES = BASE_RULES + MORE_RULES

#: A conjunction of alternatives, each a set of trigrams that occur together.
Query = list[frozenset[frozenset[str]]]


def trigram_query(pattern: str, most: int = 64) -> Query:
    """The trigrams, in lower case, that every match of ``pattern`` must contain.

    Literals are followed through groups, alternatives and small classes as sets of possible strings.
    Where these end or exceed ``most``, the strings so far become one alternative of the query.
    """
    clauses: Query = []

    def close(strings: set[str]) -> set[str]:
        if all(len(s) >= 3 for s in strings):
            clauses.append(frozenset(frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings))
        return {""}

    def exact(items) -> set[str] | None:
        """All strings that ``items`` can match, in lower case; None if there are too many."""
        out = {""}
        for op, value in items:
            if op is sre.LITERAL:
                more = {chr(value).lower()}
            elif op is sre.IN and all(o is sre.LITERAL for o, _ in value):
                more = {chr(v).lower() for _, v in value}
            elif op is sre.SUBPATTERN:
                more = exact(value[3])
            elif op is sre.BRANCH:
                options = [exact(branch) for branch in value[1]]
                more = None if None in options else set().union(*options)
            elif op in (sre.MAX_REPEAT, sre.MIN_REPEAT) and value[1] <= 5 and (once := exact(value[2])):
                runs = [reduce(lambda a, b: {x + y for x in a for y in b}, [once] * n, {""}) for n in range(value[0], value[1] + 1)]
                more = set().union(*runs)
            else:
                return None
            if more is None or len(out) * len(more) > most:
                return None
            out = {a + b for a in out for b in more}
        return out

    strings = {""}
    for item in _parser.parse(pattern):
        more = exact([item])
        short = more is not None and "" in more  # what may be absent adds alternatives but no trigrams
        if more is None or short or len(strings) * len(more) > most:
            strings = close(strings)
            strings = more if more and not short else strings
        else:
            strings = {a + b for a in strings for b in more}
    close(strings)
    return clauses


def trigram_index(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings of the given trigrams: a row (``trigram``, ``text_key``) for each one that a text holds, case aside."""
    lower = texts.select("text_key", F.lower("text").alias("lower"))
    held = F.array(*(F.when(F.contains("lower", F.lit(t)), F.lit(t)) for t in trigrams))
    return lower.select("text_key", F.explode(F.array_compact(held)).alias("trigram"))


def candidates(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """For each text that satisfies the query of any rule: ``text_key`` and ``kinds``, the rules to run on it."""
    queries = {rule.kind: query for rule in rules if (query := trigram_query(rule.pattern))}
    trigrams = sorted({t for query in queries.values() for clause in query for option in clause for t in option})
    postings = trigram_index(texts, trigrams)
    held = {t: F.col(f"t{i}") for i, t in enumerate(trigrams)}
    by_text = postings.groupBy("text_key").agg(*(F.max(F.col("trigram") == t).alias(f"t{i}") for i, t in enumerate(trigrams)))

    def satisfied(query: Query) -> Column:
        every = lambda option: reduce(Column.__and__, [held[t] for t in sorted(option)])
        return reduce(Column.__and__, [reduce(Column.__or__, map(every, clause)) for clause in query])

    kinds = F.array_compact(F.array(*(F.when(satisfied(query), F.lit(kind)) for kind, query in queries.items())))
    return by_text.select("text_key", kinds.alias("kinds")).where(F.size("kinds") > 0)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is computed once however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """Where the rule's matches lie, in characters: array of (start, order, kind, end).

    The text between matches and the matches themselves, laid end to end, give the positions. Appending to an array
    copies it, so n matches are added up in about sqrt(n) blocks of as many, each from where the blocks before it end.
    """
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    between = F.transform(F.split(text, rule.pattern, -1), F.length)
    parts = F.arrays_zip(between.alias("gap"), F.transform(matches, F.length).alias("match"), F.transform(values, F.length).alias("value"))
    none = F.array().cast("array<struct<start:int,order:int,kind:string,end:int>>")
    covered = lambda part: part["gap"] + F.coalesce(part["match"], F.lit(0))

    def add(state: Column, part: Column) -> Column:
        end = state["at"] + covered(part)
        span = F.struct((state["at"] + part["gap"]).alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        found = F.when(part["value"] >= rule.least, F.array_append(state["found"], span)).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    def in_blocks(parts: Column) -> Column:
        size = F.ceil(F.sqrt(F.size(parts))).cast("int")
        return F.transform(F.sequence(F.lit(1), F.size(parts), size), lambda first: F.slice(parts, first, size))

    def of_blocks(blocks: Column) -> Column:
        lengths = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda n, part: n + covered(part)))
        starts = F.aggregate(lengths, F.array(F.lit(0)), lambda starts, n: F.array_append(starts, F.element_at(starts, -1) + n))
        of_block = lambda block, start: F.aggregate(block, F.struct(start.alias("at"), none.alias("found")), add, lambda state: state["found"])
        return F.flatten(F.zip_with(blocks, F.slice(starts, 1, F.size(blocks)), of_block))

    found = _once(_once(parts, in_blocks), of_blocks)
    return F.when(F.regexp_like(text, F.lit(rule.pattern)), found).otherwise(none)


def with_spans(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every row of ``docs`` as the struct ``doc``, its ``text`` (null: empty) and its ``spans``.

    Spans are sorted by start, then in the order of ``rules``. Equal texts share their index entries,
    and repeated rows stay repeated.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select(F.struct("*").alias("doc"), text.alias("text"), F.xxhash64(text).alias("text_key"))
    found = stored(candidates(keyed.select("text_key", "text"), rules), "secret-candidates")
    joined = keyed.join(found, "text_key", "left")
    scanned = []
    for order, rule in enumerate(rules):
        spans = _spans(F.col("text"), rule, order)
        indexed = bool(trigram_query(rule.pattern))
        scanned.append(F.when(F.array_contains("kinds", rule.kind), spans) if indexed else spans)
    return joined.select("doc", "text", F.array_sort(F.flatten(F.array_compact(F.array(*scanned)))).alias("spans"))


def secret_report(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Secrets of every document: ``doc_id``, counts of the base kinds, a digest of their spans, and all spans.

    A span reads kind:start:end, in characters with the end exclusive; spans are joined by commas, so
    a document without secrets, or without text, has an empty string.
    """
    base = [rule.kind for rule in BASE_RULES]
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return with_spans(docs.select("doc_id", "text"), rules).select(
        "doc.doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base),
        F.sha2(joined(of(*base)), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def redacted(docs: DataFrame, mask: str = "[secret]", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; overlapping ones by a single mask.

    All rows and columns stay. Texts without secrets, null ones included, are not changed, and
    ``n_chars`` follows the text where the column exists.
    """

    def cut(state: Column, span: Column) -> Column:
        apart = span["start"] >= state["at"]
        gap = F.substring("text", state["at"] + 1, span["start"] - state["at"])
        out = F.when(apart, F.concat(state["out"], gap, F.lit(mask))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), out.alias("out"))

    finish = lambda state: F.concat(state["out"], F.substring("text", state["at"] + 1, F.length("text")))
    clean = F.aggregate("spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), cut, finish)
    rows = with_spans(docs, rules).select("doc", F.when(F.size("spans") > 0, clean).otherwise(F.col("doc.text")).alias("clean"))
    columns = {"text": F.col("clean"), "n_chars": F.length("clean").cast("long")}
    return rows.select(*(columns.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns))
