"""Credentials in text: fixed patterns plus a test battery for random strings.

Patterns find what announces itself (an assignment to ``password``, an access
key id, a long hexadecimal run). Other keys show only in being random. For those,
every long token that could be an encoded value goes through three tests in the
alphabet of its encoding: how evenly it uses the alphabet, how often it changes
between letters, case and digits, and whether neighbours follow in order.
Everything is built from Spark's own functions.

Each test is a likelihood ratio between an ordinary and a random token, so the
three combine into one p-value that holds at every length: ordinary tokens reach
a ratio of r with a chance below 1 / r. Thresholds are set per length class such
that the expected share of false finds stays below a given rate.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import comb, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ASSIGNED = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
# Kinds in the order in which spans with equal starts are listed.
KINDS = ("assign", "access", "hex", "random")

_TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+={0,2}"


_UPPER, _LOWER, _TEN = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
# Letters per thousand in words and identifiers, rare ones rounded up.
_USE = dict(zip(_LOWER, (80, 20, 35, 40, 115, 25, 22, 35, 75, 5, 12, 45, 30, 68, 72, 30, 4, 65, 65, 85, 32, 12, 15, 8, 18, 6), strict=True))
# Chance that an ordinary token goes on with a certain other kind of character.
_CHANGE = 0.1
# One ordinary token in 2 ** 10 is a series or repeats few characters.
_RARE = 10
# Halvings between the bound 1 / r, for three explanations together, and the tail
# itself, which is smaller as random tokens of 20 characters spread over many ratios.
_TAIL = 1


@dataclass(frozen=True)
class Encoding:
    name: str
    form: str
    alphabet: str

    @property
    def kinds(self) -> list[str]:
        """The upper-case letters, lower-case letters, digits and signs it has."""
        kinds = ("".join(c for c in self.alphabet if c in kind) for kind in (_UPPER, _LOWER, _TEN, "+/"))
        return [k for k in kinds if k]

    @property
    def surprise(self) -> list[float]:
        """Per character, in halvings, how much rarer it is in ordinary than in random tokens."""
        kind = {c: k for k in self.kinds for c in k}
        use = {c: _USE.get(c.lower(), 1) for c in self.alphabet}
        return [log2(sum(use[x] for x in kind[c]) / use[c] / len(self.alphabet)) for c in self.alphabet]


# A token belongs to the first encoding whose form it has. Each form asks for the
# digits or mixed case that a random value of 20 characters all but surely has.
ENCODINGS = (
    Encoding("hex", r"^(?=.*[0-9])(?=.*[a-f])[0-9a-f]+$|^(?=.*[0-9])(?=.*[A-F])[0-9A-F]+$", _TEN + "abcdef"),
    Encoding("base32", r"^(?=.*[2-7])(?=.*[A-Z])[A-Z2-7]+=*$|^(?=.*[2-7])(?=.*[a-z])[a-z2-7]+=*$", _LOWER + "234567"),
    Encoding("base36", r"^(?=.*[0-9])(?=.*[A-Z])[A-Z0-9]+$|^(?=.*[0-9])(?=.*[a-z])[a-z0-9]+$", _TEN + _LOWER),
    Encoding("base64", r"^(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z])[A-Za-z0-9+/_-]+=*$", _UPPER + _LOWER + _TEN + "+/"),
)


def _spans(text: Column, pattern: str, kind: str, keep) -> Column:
    """Places of the pattern's matches, counted in code points, end exclusive.

    A match is as long as the gap between the pieces that splitting leaves, so
    places follow from the lengths of pieces and matches."""
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    found = F.arrays_zip(gaps.alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,match:string>>").alias("spans"))

    def step(acc: Column, piece: Column) -> Column:
        begin = acc["at"] + piece["gap"]
        end = begin + F.coalesce(F.length(piece["match"]), F.lit(0))
        kept = piece["match"].isNotNull() & F.coalesce(keep(piece["match"]), F.lit(False))
        span = F.struct(begin.alias("start"), end.alias("end"), piece["match"].alias("match"))
        return F.struct(end.alias("at"), F.when(kept, F.array_append(acc["spans"], span)).otherwise(acc["spans"]).alias("spans"))

    spans = F.aggregate(found, start, step, lambda acc: acc["spans"])
    order = F.lit(KINDS.index(kind))
    listed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), order.alias("kind"), s["end"].alias("end"),
                                                   s["match"].alias("match")))
    return F.when(text.rlike(pattern), listed).otherwise(
        F.array().cast("array<struct<start:int,kind:int,end:int,match:string>>"))


def _tested(token: Column) -> Column:
    """Length class and the chance that an ordinary token looks as random, as a
    whole number of halvings (0 to 63); null for no known encoding."""
    def of(e: Encoding) -> Column:
        body = F.rtrim(token, F.lit("="))
        body = F.translate(body, "-_", "+/") if e.name == "base64" else F.lower(body)
        k, n = len(e.alphabet), F.length(body)
        places = F.transform(F.split(body, ""), lambda c: F.instr(F.lit(e.alphabet), c))
        # Words: common letters, and few changes of kind. A capital starts a word
        # or stands among others, which halves the chance of either.
        surprise = F.array(*map(F.lit, e.surprise))
        letters = F.aggregate(places, F.lit(0.0), lambda acc, p: acc + F.get(surprise, p - 1))
        changes = F.regexp_count(body, F.lit(r"(?<=[a-z])(?![a-z]|$)|(?<=[A-Z])(?![A-Za-z]|$)|(?<=[0-9])(?![0-9]|$)|(?<=[+/])(?![+/]|$)"))
        capitals = F.regexp_count(body, F.lit("(?<=[A-Z])(?=[A-Za-z])"))
        words = letters + capitals - changes * log2(_CHANGE) - (n - 1 - changes) * log2(1 - _CHANGE * (len(e.kinds) - 1))
        # Series: three neighbours in four are equal or next to each other in the alphabet.
        steps = F.zip_with(places, F.slice(places, 2, F.greatest(n - 1, F.lit(1))), lambda x, y: F.abs(x - y) <= 1)
        near = F.size(F.filter(steps, lambda close: close))
        series = 2 * (n - 1 - near) - near * log2((k + 1) / 4)
        # Repeats: any choice of at most half the alphabet, used evenly.
        used = F.size(F.array_distinct(places))
        choices = F.array(*[F.lit(log2(comb(k, d) * k / 2)) for d in range(1, k // 2 + 1)])
        repeats = n * F.log2(used / k) + F.get(choices, used - 1)
        halvings = F.floor(F.least(words, series + _RARE, repeats + _RARE) + _TAIL)  # least skips null
        return F.struct(F.floor(F.log2(n)).cast("int").alias("length_class"),
                        F.greatest(F.lit(0), F.least(halvings, F.lit(63))).cast("int").alias("halvings"))

    result = F.lit(None).cast("struct<length_class:int,halvings:int>")
    for e in reversed(ENCODINGS):
        result = F.when(token.rlike(e.form), of(e)).otherwise(result)
    return result


def _thresholds(tested: DataFrame, false_share: float) -> DataFrame:
    """Per length class the least evidence (in halvings) to report a token.

    Benjamini-Hochberg on the counts per class and halving, which are at most a
    few thousand rows: of m tokens, m / 2**h would reach h by chance, which must
    be at most ``false_share`` of those that do reach it."""
    counts = tested.groupBy("length_class", "halvings").agg(F.count("*").alias("n"))
    whole = Window.partitionBy("length_class")
    reached = F.sum("n").over(whole.orderBy(F.desc("halvings")))
    return (counts.select("length_class", "halvings", reached.alias("reached"), F.sum("n").over(whole).alias("m"))
            .where(F.col("m") / F.pow(F.lit(2.0), "halvings") <= false_share * F.col("reached"))
            .groupBy("length_class").agg(F.min("halvings").alias("least")))


def find_secrets(docs: DataFrame, false_share: float = 0.01) -> DataFrame:
    """Add to every column of ``docs`` the column ``secrets``.

    It is an array of (start, kind, end, match): places in ``text`` in code
    points, end exclusive, sorted by start and then kind. Kinds:

    - ``assign``: a keyword, ``:`` or ``=`` and a value of 12 or more characters;
    - ``access``: ``AKIA`` and upper-case letters or digits, 18 or more in all;
    - ``hex``: 16 or more lower-case hexadecimal digits;
    - ``random``: any other token that passes the test battery. Over the whole
      table, at most a share of ``false_share`` of these is expected to be false.

    Null and empty texts have no secrets. An existing column ``secrets`` is replaced."""
    text = F.coalesce("text", F.lit(""))
    fixed = F.concat(
        _spans(text, ASSIGNED, "assign", lambda m: F.length(F.regexp_extract(m, ASSIGNED, 2)) >= 12),
        _spans(text, r"AKIA[A-Z0-9]+", "access", lambda m: F.length(m) >= 18),
        _spans(text, r"[0-9a-f]{16,}", "hex", lambda m: F.lit(True)))
    tokens = F.transform(_spans(text, _TOKEN, "random", lambda m: m.rlike("[0-9]")), lambda s: F.struct(s, _tested(s["match"])))
    schema = "array<struct<span:struct<start:int,kind:int,end:int,match:string>,test:struct<length_class:int,halvings:int>>>"
    candidates = F.filter(tokens.cast(schema), lambda t: t["test"].isNotNull())
    tested = docs.select(F.explode(candidates).alias("t")).select("t.test.*")
    # One row with a threshold per length class: classes are powers of two, so 31 at most.
    least = _thresholds(tested, false_share).agg(F.map_from_entries(F.collect_list(F.struct("length_class", "least"))).alias("_least"))
    marked = docs.drop("secrets").withColumns({"_fixed": fixed, "_tokens": candidates}).join(F.broadcast(least))
    passed = F.filter("_tokens", lambda t: F.coalesce(t["test"]["halvings"] >= F.element_at("_least", t["test"]["length_class"]), F.lit(False)))
    # A token that a fixed pattern already covers is not listed again.
    new = F.filter(F.transform(passed, lambda t: t["span"]), lambda s: ~F.exists("_fixed", lambda f: (f["start"] < s["end"]) & (s["start"] < f["end"])))
    named = F.transform(F.array_sort(F.concat("_fixed", new)), lambda s: F.struct(
        s["start"].alias("start"), F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1).alias("kind"),
        s["end"].alias("end"), s["match"].alias("match")))
    return marked.withColumn("secrets", named).drop("_fixed", "_tokens", "_least")


def mask_secrets(found: DataFrame, mask: str = "[secret]") -> DataFrame:
    """Put ``mask`` in place of every span in the column ``secrets`` and drop it."""
    def step(acc: Column, s: Column) -> Column:
        begin = F.greatest(s["start"], acc["at"])
        more = F.when(s["end"] > acc["at"], F.array_append(acc["kept"], F.substring("text", acc["at"] + 1, begin - acc["at"]))).otherwise(acc["kept"])
        return F.struct(F.greatest(s["end"], acc["at"]).alias("at"), more.alias("kept"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("kept"))
    pieces = F.aggregate("secrets", start, step, lambda acc: F.array_append(acc["kept"], F.substring("text", acc["at"] + 1, F.length("text"))))
    return found.withColumn("text", F.when(F.size("secrets") > 0, F.array_join(pieces, mask)).otherwise(F.col("text"))).drop("secrets")
