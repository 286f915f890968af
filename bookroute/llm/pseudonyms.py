"""Personal numbers and dates replaced by keyed pseudonyms of the same format.

Each validated value is encrypted within its own format by a Feistel network:
a card number becomes another valid card number, a date another date of its
century. The mapping is a permutation under a secret key. Equal values get equal
pseudonyms in every document, and different values of a format never meet.
Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 10

# Candidates, longest forms first. Validation follows, see _classified. No group may
# repeat without a bound: each turn of it takes room on the stack. A domain has at
# most 127 parts.
_CANDIDATES = "|".join([
    r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+){1,126}+",
    r"(?<![\w.])\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})(?:[ .-]?\d{2,4}){2,3}(?!\w)",
    r"(?<![\w.+-])(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[.-]\d{3}[.-]|[2-9]\d\d [2-9]\d\d[ .-])\d{4}(?![\w-])",
    r"(?<![\w.-])\d{4}([ -])\d{4}\1\d{4}\1\d{4}(?![\w-])",
    r"(?<![\w.-])\d{4}([ -])\d{6}\2\d{5}(?![\w-])",
    r"(?<![\w.-])\d{13,19}(?![\w-])",
    r"(?<![\w.-])\d{3}-\d{2}-\d{4}(?![\w-])",
    r"(?<![\w.-])\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)",
    r"(?<![\w.-])(?:\d{4}([-/.])\d{1,2}\3\d{1,2}|\d{1,2}([-/.])\d{1,2}\4\d{4})(?:(?![\w-])|(?=[Tt]\d\d))",
])
# Date formats by the shape of the text; the first that gives a real date counts.
_DATE_FORMATS = [f for m, d in (("MM", "dd"), ("M", "d")) for s in "-/."
                 for f in (f"yyyy{s}{m}{s}{d}", f"{m}{s}{d}{s}yyyy", f"{d}{s}{m}{s}yyyy")]


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Replace personal values in the column ``text``; other columns stay.

    - card numbers (13 to 19 digits, grouped or not, first digit 3 to 6, right
      check digit): first digit and grouping stay, the check digit is right again;
      those of 16 digits from 2221 to 2720 stay in that range;
    - US social security numbers in the issued ranges, and stay in them;
    - phone numbers: the last ten digits change, layout and country code stay;
    - IPv4 addresses: another address;
    - dates with a four-digit year: another date of the same century and layout;
      a time after the date stays;
    - e-mail addresses: the local part becomes a keyed code; the domain stays.

    Adds ``n_pseudonyms``, the number of values replaced (replacing a column of
    that name). Values that fail validation stay as they are. A null text stays
    null with 0 values. Each row is handled alone, so repeated rows stay equal."""
    found = F.regexp_extract_all("text", F.lit(_CANDIDATES), F.lit(0))
    steps = F.transform(found, _classified)
    steps = F.transform(steps, _split)
    steps = F.transform(steps, lambda v: _encrypted(v, key))
    values = docs.withColumn("_values", F.when(F.col("text").rlike(r"[0-9]|@"), F.transform(steps, lambda v: _written(v, key))))
    between = F.split("text", _CANDIDATES, -1)
    joined = F.array_join(F.zip_with(between, F.col("_values"), lambda a, b: F.concat(a, F.coalesce(b["new"], F.lit("")))), "")
    count = F.size(F.filter("_values", lambda v: v["kind"] != ""))
    touched = F.coalesce(count, F.lit(0)) > 0
    return (values.withColumn("text", F.when(touched, joined).otherwise(F.col("text")))
            .withColumn("n_pseudonyms", F.when(touched, count).otherwise(0)).drop("_values"))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def luhn_sum(digits: Column) -> Column:
    """Sum that card numbers have as a multiple of ten, counted from the right."""
    def add(acc: Column, d: Column) -> Column:
        n = d.cast("int") * (acc["weight"])
        return F.struct((acc["sum"] + n - F.when(n > 9, 9).otherwise(0)).alias("sum"), (3 - acc["weight"]).alias("weight"))

    start = F.struct(F.lit(0).alias("sum"), F.lit(1).alias("weight"))
    return F.aggregate(F.split(F.reverse(digits), ""), start, add, lambda acc: acc["sum"])


def _date(value: Column) -> Column:
    return F.coalesce(*[F.try_to_timestamp(value, F.lit(f)) for f in _DATE_FORMATS]).cast("date")


def _classified(value: Column) -> Column:
    """The value with its digits and its kind, blank where validation fails."""
    digits = _digits(value)
    card = value.rlike(r"^[3-6][0-9 -]{12,}$") & (luhn_sum(digits) % 10 == 0)
    card2 = (value.rlike(r"^2(?:22[1-9]|2[3-9]\d|[3-6]\d\d|7[01]\d|720)[0-9 -]{12,}$")
             & (F.length(digits) == 16) & (luhn_sum(digits) % 10 == 0))
    ssn = value.rlike(r"^(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}$")
    ip = value.rlike(r"^(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)(?:\.(?!$)|$)){4}$")
    phone = value.rlike(r"^(?:\+|\(\d{3}\)|\d{3}[ .-]\d{3}[ .-]\d{4}$)") & F.length(digits).between(10, 15)
    date = value.rlike(r"^(?:\d{4}[-/.]\d\d?[-/.]\d\d?|\d\d?[-/.]\d\d?[-/.]\d{4})$") & _date(value).isNotNull()
    kind = (F.when(value.contains("@"), "email").when(ssn, "ssn").when(card, "card").when(card2, "card2").when(ip, "ip")
            .when(phone, "phone").when(date, "date").otherwise(""))
    return F.struct(value.alias("value"), digits.alias("digits"), kind.alias("kind"))


def _split(v: Column) -> Column:
    """The value as a pair (left, right) with left < a and right < b, where the
    pairs are just the values of its format."""
    kind, digits = v["kind"], v["digits"]
    payload = F.when(kind == "card", F.substr(digits, F.lit(2), F.length(digits) - 2)).otherwise(F.right(digits, F.lit(10)))
    half = F.floor(F.length(payload) / 2).cast("int")
    area, rest = F.substr(digits, F.lit(1), F.lit(3)).cast("bigint"), F.substr(digits, F.lit(4)).cast("bigint")
    day = _date(v["value"])
    century = F.floor(F.year(day) / 100).cast("int")
    first_day = F.make_date(century * 100, F.lit(1), F.lit(1))
    octets = F.transform(F.split(v["value"], r"\."), lambda o: o.cast("bigint"))

    def pair(left, right, a, b):
        return F.struct(left.cast("bigint").alias("left"), right.cast("bigint").alias("right"),
                        a.cast("bigint").alias("a"), b.cast("bigint").alias("b"))

    # Areas 1 to 899 without 666; groups 1 to 99 with serials 1 to 9999.
    ssn = pair(area - 1 - F.when(area > 666, 1).otherwise(0),
               (F.floor(rest / 10000) - 1) * 9999 + rest % 10000 - 1, F.lit(898), F.lit(99 * 9999))
    ip = pair(octets[0] * 256 + octets[1], octets[2] * 256 + octets[3], F.lit(65536), F.lit(65536))
    # A century has 36,525 = 75 x 487 days if its first year is a leap year, else 36,524 = 92 x 397.
    leap = century % 4 == 0
    b = F.when(leap, 487).otherwise(397)
    date = pair(F.floor(F.datediff(day, first_day) / b), F.datediff(day, first_day) % b, F.when(leap, 75).otherwise(92), b)
    number = pair(F.substr(payload, F.lit(1), half), F.substr(payload, half + 1),
                  F.pow(F.lit(10), half), F.pow(F.lit(10), F.length(payload) - half))
    card2 = pair(F.left(digits, F.lit(4)).cast("bigint") - 2221, F.substr(digits, F.lit(5), F.lit(11)), F.lit(500), F.lit(10 ** 11))
    parts = F.when(kind == "ssn", ssn).when(kind == "card2", card2).when(kind == "ip", ip).when(kind == "date", date).when(kind.isin("card", "phone"), number)
    return F.struct(v["value"].alias("value"), digits.alias("digits"), kind.alias("kind"), parts.alias("parts"),
                    F.when(kind == "date", first_day).alias("first_day"))


def _prf(key: str, *parts: Column) -> Column:
    """60 bits that depend on the key and all parts."""
    text = F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts])
    return F.conv(F.substr(F.sha2(text, 256), F.lit(1), F.lit(15)), 16, 10).cast("bigint")


def _encrypted(v: Column, key: str) -> Column:
    """One half after the other moves by a keyed function of the other half."""
    a, b = v["parts"]["a"], v["parts"]["b"]

    def turn(s: Column, i: Column) -> Column:
        left = F.when(i % 2 == 0, (s["left"] + _prf(key, v["kind"], i, a, b, s["right"])) % a).otherwise(s["left"])
        right = F.when(i % 2 == 1, (s["right"] + _prf(key, v["kind"], i, a, b, s["left"])) % b).otherwise(s["right"])
        return F.struct(left.alias("left"), right.alias("right"))

    start = F.struct(v["parts"]["left"].alias("left"), v["parts"]["right"].alias("right"))
    moved = F.when(v["parts"].isNotNull(), F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn))
    return F.struct(*[v[c].alias(c) for c in ("value", "digits", "kind", "parts", "first_day")], moved.alias("moved"))


def _padded(number: Column, below: Column) -> Column:
    return F.lpad(number.cast("string"), F.length(below.cast("string")) - 1, "0")


def _written(v: Column, key: str) -> Column:
    """The moved pair in the layout of the original value."""
    value, digits, kind, left, right = v["value"], v["digits"], v["kind"], v["moved"]["left"], v["moved"]["right"]
    number = F.concat(_padded(left, v["parts"]["a"]), _padded(right, v["parts"]["b"]))
    payload = F.when(kind == "card2", F.concat((left + 2221).cast("string"), F.lpad(right.cast("string"), 11, "0"))).otherwise(
        F.concat(F.left(digits, F.lit(1)), number))
    check = (10 - luhn_sum(F.concat(payload, F.lit("0"))) % 10) % 10
    area = left + 1 + F.when(left >= 665, 1).otherwise(0)
    ssn = F.concat(F.lpad(area.cast("string"), 3, "0"), F.lpad((F.floor(right / 9999) + 1).cast("string"), 2, "0"),
                   F.lpad((right % 9999 + 1).cast("string"), 4, "0"))
    day = F.date_add(v["first_day"], (left * v["parts"]["b"] + right).cast("int"))
    ip = F.concat_ws(".", *[x.cast("bigint").cast("string") for x in (F.floor(left / 256), left % 256, F.floor(right / 256), right % 256)])
    renewed = (F.when(kind.isin("card", "card2"), F.concat(payload, check.cast("string"))).when(kind == "ssn", ssn)
               .when(kind == "phone", F.concat(F.substr(digits, F.lit(1), F.length(digits) - 10), number)))
    filled = F.array_join(F.zip_with(F.split(value, "[0-9]", -1), F.split(renewed, ""),
                                     lambda s, d: F.concat(s, F.coalesce(d, F.lit("")))), "")
    date = F.coalesce(*[F.when(F.try_to_timestamp(value, F.lit(f)).isNotNull(), F.date_format(day, f)) for f in _DATE_FORMATS])
    email = F.concat(F.lit("u"), F.left(F.sha2(F.concat(F.lit(key + "|"), F.lower(value)), 256), F.lit(16)),
                     F.lit("@"), F.substring_index(value, "@", -1))
    new = (F.when(kind == "", value).when(kind == "email", email).when(kind == "ip", ip)
           .when(kind == "date", date).otherwise(filled))
    return F.struct(kind.alias("kind"), new.alias("new"))
