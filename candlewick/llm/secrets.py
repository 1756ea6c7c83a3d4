"""Find secrets in texts: known forms by pattern, unknown ones by entropy.

Everything is Spark SQL. A pattern's positions come from the lengths of the matches and of the text
between them. Long strings of token characters that mix letters and digits are candidates; a window
slides over each, and its Shannon entropy is kept up to date from the counts of the character that
enters and the one that leaves.
"""

from __future__ import annotations

from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: A whole run of the kind's characters matches, so its least length can stand in the pattern.
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
#: A run of token characters with a letter and a digit.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_=-]{20,}"

WINDOW = 20
#: Character class: who belongs to it, and the bits of entropy from which a window counts.
CLASSES = (("hex", r"^[0-9a-fA-F]+$", 3.0), ("alphanumeric", r"^[0-9A-Za-z]+$", 3.6), ("base64", r"", 3.8))
#: Strings that look random but aren't secret: UUIDs, dates and versions, paths and words joined by dashes, placeholders.
#: No group repeats here: Java's matcher would run out of stack on a long path.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^[0-9_/-]+$",
    r"^(?!.*?(?:[A-Za-z][0-9]|[0-9][A-Za-z]))/?[A-Za-z0-9](?:[A-Za-z0-9/_-]*[A-Za-z0-9])?/?$",
    r"(?i)example|placeholder|x{6}|0{8}|123456789",
)

_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: In the order that spans are sorted by.
_SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"


def find_secrets(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """For each document: doc_id, base and spans.

    base holds what the patterns find (kinds assign, access and hex), spans those and the kind
    entropy; both are arrays of start, rank, end (exclusive, in characters) and kind, by start and then rank.
    Null and empty texts have none. Rows repeat as they come; other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    patterns = {"assign": ASSIGN, "access": ACCESS, "hex": HEX, "entropy": CANDIDATE}
    found = docs.select("doc_id", text.alias("text")).select("doc_id", "text", *(F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias(k) for k, p in patterns.items()))
    long_enough = {"assign": lambda match: F.length(F.regexp_extract(match, ASSIGN, 2)) >= 12}
    spans = [_spans(kind, rank, pattern, long_enough.get(kind)) for rank, (kind, pattern) in enumerate(patterns.items()) if kind != "entropy"]
    placed = found.select("doc_id", F.array_sort(F.concat(*spans)).alias("base"), _random_spans(window).alias("random"))
    return placed.select("doc_id", "base", F.array_sort(F.concat("base", "random")).alias("spans"))


def _positions(kind: str, pattern: str) -> Column:
    """Each match of a kind with its start and its end."""
    between = F.split("text", pattern, -1)
    step = lambda at, i: F.struct(
        (at.end + F.length(F.get(between, i)) + F.length(F.get(F.col(kind), i))).alias("end"),
        F.concat(at.found, F.array(F.struct(
            (at.end + F.length(F.get(between, i))).alias("start"),
            (at.end + F.length(F.get(between, i)) + F.length(F.get(F.col(kind), i))).alias("end"),
            F.get(F.col(kind), i).alias("match"),
        ))).alias("found"),
    )
    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,end:int,match:string>>").alias("found"))
    return F.aggregate(F.sequence(F.lit(0), F.size(kind) - 1), start, step, lambda at: at.found)


def _spans(kind: str, rank: int, pattern: str, accept=None) -> Column:
    found = _positions(kind, pattern)
    if accept:
        found = F.filter(found, lambda x: accept(x.match))
    named = F.transform(found, lambda x: F.struct(x.start.alias("start"), F.lit(rank).alias("rank"), x.end.alias("end"), F.lit(kind).alias("kind")))
    return F.when(F.size(kind) > 0, named).otherwise(F.array()).cast(_SPANS)


def _random_spans(window: int) -> Column:
    allowed = lambda match: F.lit(False) if not ALLOWED else F.exists(F.array(*map(F.lit, ALLOWED)), lambda p: F.rlike(match, p))
    found = F.filter(_positions("entropy", CANDIDATE), lambda x: ~allowed(x.match))
    within = F.transform(found, lambda x: F.struct(x.start.alias("at"), _hot_windows(x.match, window).alias("hot")))
    hot = F.filter(within, lambda x: x.hot.first.isNotNull())
    named = F.transform(hot, lambda x: F.struct((x["at"] + x.hot.first).alias("start"), F.lit(3).alias("rank"), (x["at"] + x.hot.last).alias("end"), F.lit("entropy").alias("kind")))
    return F.when(F.size("entropy") > 0, named).otherwise(F.array()).cast(_SPANS)


def _hot_windows(match: Column, window: int) -> Column:
    """From the first window with enough entropy to the end of the last: first and last, else null.

    H = log2(w) - sum(n * log2(n)) / w over the counts n of a window of w characters.
    """
    least = F.lit(CLASSES[-1][2])
    for _, members, bits in reversed(CLASSES[:-1]):
        least = F.when(F.rlike(match, F.lit(members)), bits).otherwise(least)
    weight = F.array(*(F.lit(n * log2(n) if n else 0.0) for n in range(window + 2)))

    def slide(state: Column, at: Column) -> Column:
        i, enters, leaves = at.i, at.enters, at.leaves
        n_in, n_out = F.get(state.counts, enters), F.get(state.counts, leaves)
        same = enters == leaves
        total = F.when(same, state.total).otherwise(
            state.total + F.get(weight, n_in + 1) - F.get(weight, n_in) + F.when(leaves > 0, F.get(weight, n_out - 1) - F.get(weight, n_out)).otherwise(0.0)
        )
        counts = F.when(same, state.counts).otherwise(F.transform(state.counts, lambda n, k: n + F.when(k == enters, 1).when((k == leaves) & (k > 0), -1).otherwise(0)))
        hot = (i >= window) & (F.lit(log2(window)) - total / window >= least)
        return F.struct(
            counts.alias("counts"),
            total.alias("total"),
            F.when(hot, F.coalesce(state.first, i - window)).otherwise(state.first).alias("first"),
            F.when(hot, i).otherwise(state.last).alias("last"),
        )

    nothing = F.lit(None).cast("int")
    start = F.struct(F.array_repeat(F.lit(0), len(_ALPHABET) + 1).alias("counts"), F.lit(0.0).alias("total"), nothing.alias("first"), nothing.alias("last"))
    # Each character is looked up once; finding the i-th in a string takes time in proportion to i.
    codes = F.transform(F.filter(F.split(match, ""), lambda c: c != ""), lambda c: F.instr(F.lit(_ALPHABET), c))
    steps = lambda codes: F.transform(codes, lambda code, i: F.struct((i + 1).alias("i"), code.alias("enters"), F.when(i >= window, F.get(codes, i - window)).otherwise(0).alias("leaves")))
    ends = lambda s: F.struct(s.first.alias("first"), s["last"].alias("last"))
    return F.transform(F.array(codes), lambda codes: F.aggregate(steps(codes), start, slide, ends))[0]
