"""Find credentials in texts: by their form, and by how random they look.

Three patterns find assigned values, access ids and long hexadecimal strings.
Any other long token of letters and digits is tested for randomness in the
alphabet it seems to be written in: are its signs equally frequent (chi
squared), do low and high signs alternate as often as they should (runs), and
are neighbours unrelated (serial correlation)? Tokens that fail go; how strict
that is depends on all tokens of like length, so that the share of real secrets
among those sent away stays bounded. Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from musterboard.session import saved


ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
TOKEN = r"[A-Za-z0-9+/_-]{20,}"
KINDS = ("assign", "access", "hex")
ALPHABETS = {"hex": "0123456789abcdef", "upper hex": "0123456789ABCDEF", "base32": "234567ABCDEFGHIJKLMNOPQRSTUVWXYZ",
             "base36": "0123456789abcdefghijklmnopqrstuvwxyz", "upper base36": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
             "base62": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
             "base64": "+-/0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ_abcdefghijklmnopqrstuvwxyz"}
_SPANS = "array<struct<start:int,end:int,text:string,value:string>>"
_BLOCK = 128


def matches(text: Column, pattern: str, value_group: int = 0) -> Column:
    """All matches with their place in code points: the text between them gives the distances.

    Distances are added up in blocks of ``_BLOCK`` matches, then over the
    blocks, as a list that grows by one entry is copied each time.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)) if value_group else found
    each = F.arrays_zip(F.transform(F.split(text, pattern, -1), F.length).alias("gap"), found.alias("text"), values.alias("value"))
    block_starts = lambda x: F.sequence(F.lit(1), F.size(x), F.lit(_BLOCK))
    # As a function's argument, the list of matches is made once and not again for each block.
    blocks = F.get(F.transform(F.array(each), lambda x: F.transform(block_starts(x), lambda i: F.slice(x, i, _BLOCK))), 0)

    def add(a, x):
        start = a["at"] + x["gap"]
        end = start + F.coalesce(F.length(x["text"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), x["text"].alias("text"), x["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(a["spans"], F.array(span)).alias("spans"))

    def add_block(a, block):
        moved = F.transform(block["spans"], lambda s: F.struct((a["at"] + s["start"]).alias("start"), (a["at"] + s["end"]).alias("end"), s["text"], s["value"]))
        return F.struct((a["at"] + block["at"]).alias("at"), F.concat(a["blocks"], F.array(moved)).alias("blocks"))

    none = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))
    inside = F.transform(blocks, lambda block: F.aggregate(block, none, add))
    spans = F.aggregate(inside, F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPANS}>").alias("blocks")), add_block, lambda a: F.flatten(a["blocks"]))
    return F.when(text.rlike(pattern), F.filter(spans, lambda s: s["text"].isNotNull())).otherwise(F.array().cast(_SPANS))


def _apart(found: DataFrame) -> DataFrame:
    """Row, start, end and text of the tokens that overlap no known span of their text."""
    known = F.transform("known", lambda k: F.struct(k["start"].alias("start"), k["end"].alias("end"), F.lit(None).cast("string").alias("text")))
    token = F.transform("token", lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"), t["text"].alias("text")))
    spans = found.where(F.size("token") > 0).select("row", F.explode(F.concat(known, token)).alias("s")).select("row", "s.*")
    # In order of their starts, only known spans before it that end late, or the next one after it, can overlap a token.
    near = spans.selectExpr("*", "max(if(text is null, end, null)) over (partition by row order by start, end rows between unbounded preceding and 1 preceding) as before",
                            "lead(if(text is null, start, null)) ignore nulls over (partition by row order by start, end) as after")
    return near.where("text is not null and (before is null or before <= start) and (after is null or after >= end)").drop("before", "after")


def _unlikely(z: Column) -> Column:
    """About the chance of a standard normal value this far from 0."""
    return F.exp(-0.717 * F.abs(z) - 0.416 * z * z)


def _alphabet(token: Column) -> Column:
    """The alphabet of a token with letters and digits; null for words and numbers."""
    letters_and_digits = token.rlike("[0-9]") & token.rlike("[A-Za-z]")
    # The narrowest first: in a wider alphabet, signs that never occur look irregular.
    forms = {"hex": "[0-9a-f]+", "upper hex": "[0-9A-F]+", "base32": "[A-Z2-7]+", "base36": "[0-9a-z]+", "upper base36": "[0-9A-Z]+", "base62": "[A-Za-z0-9]+"}
    name = F.coalesce(*[F.when(token.rlike(f"^{form}$"), name) for name, form in forms.items()], F.lit("base64"))
    table = F.create_map(*[F.lit(x) for pair in ALPHABETS.items() for x in pair])
    return F.when(letters_and_digits, F.element_at(table, name))


def _with_chance(tokens: DataFrame) -> DataFrame:
    """``tokens`` (text, alphabet) with ``chance``: how likely a random string looks as irregular in the worst of three tests."""
    x, n, signs = F.col("x"), F.col("n"), F.length("alphabet").cast("double")
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, v: a + v)
    t = tokens.withColumn("x", F.transform(F.filter(F.split("text", ""), lambda c: c != ""), lambda c: F.position(c, F.col("alphabet")).cast("double")))
    t = t.withColumn("n", F.size("x").cast("double")).withColumn("mean", total(x) / n)

    squares = total(F.transform(F.array_distinct(x), lambda v: F.pow(F.size(F.filter(x, lambda w: w == v)).cast("double"), F.lit(2.0))))
    frequency = (signs / n * squares - n - (signs - 1)) / F.sqrt(2 * (signs - 1) * (n - 1) / n)

    high = F.size(F.filter(x, lambda v: v > signs / 2)).cast("double")
    pairs = F.arrays_zip(F.slice(x, F.lit(1), F.size(x) - 1).alias("a"), F.slice(x, F.lit(2), F.size(x) - 1).alias("b"))
    runs = 1 + F.size(F.filter(pairs, lambda p: (p["a"] > signs / 2) != (p["b"] > signs / 2)))
    both = 2 * high * (n - high)
    spread = F.sqrt(both * (both - n) / (n * n * (n - 1)))
    alternation = F.when(spread > 0, (runs - both / n - 1) / spread).otherwise(F.sqrt(n))

    mean = F.col("mean")
    variance = total(F.transform(x, lambda v: (v - mean) * (v - mean)))
    serial = F.when(variance > 0, total(F.transform(pairs, lambda p: (p["a"] - mean) * (p["b"] - mean))) / variance * F.sqrt(n) + 1 / F.sqrt(n)).otherwise(F.sqrt(n))
    return t.withColumn("chance", F.least(F.lit(1.0), 3 * F.least(*[_unlikely(z) for z in (frequency, alternation, serial)]))).drop("x", "n", "mean")


def _random_tokens(tokens: DataFrame, rate: float) -> DataFrame:
    """Those of ``tokens`` (text, chance) that a control of false discoveries at ``rate`` does not call irregular.

    Chances are counted in steps for each class of length, so the ranks that
    the control needs come from a small table instead of a sort of all tokens.
    """
    t = tokens.withColumn("size", F.floor(2 * F.log2(F.length("text")))).withColumn("step", F.floor(-4 * F.log(F.greatest("chance", F.lit(1e-50)))))
    counts = t.groupBy("size", "step").agg(F.count("*").alias("n"))
    by_size = Window.partitionBy("size")
    ranks = counts.withColumn("rank", F.sum("n").over(by_size.orderBy(F.desc("step")))).withColumn("all", F.sum("n").over(by_size))
    limits = ranks.where(F.exp(-F.col("step") / 4) <= rate * F.col("rank") / F.col("all")).groupBy("size").agg(F.min("step").alias("limit"))
    return t.join(limits, "size", "left").where("limit is null or step < limit")


def find_secrets(docs: DataFrame, rate: float = 0.01) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id and spans, in order of their start.

    A span has start and end in code points, end exclusive, and its kind:
    ``assign`` for a value of 12 signs or more given to a name like password or
    token, ``access`` for an access id, ``hex`` for 16 or more hexadecimal
    signs, and ``random`` for another token of 20 signs or more that looks
    random. Spans of one kind don't overlap; ``random`` ones overlap no other.
    ``rate`` bounds the share of random tokens among those left out. Null and
    empty texts have no spans. Repeated rows and null ids are kept as they are;
    an empty table gives no rows. Other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", matches(text, ASSIGN, 2).alias("assign"), matches(text, ACCESS).alias("access"),
                        matches(text, HEX).alias("hex"), matches(text, TOKEN).alias("token"))
    span = lambda kind: lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("place"), s["end"].alias("end"))
    known = F.concat(F.transform(F.filter("assign", lambda s: F.length(s["value"]) >= 12), span(0)), F.transform("access", span(1)), F.transform("hex", span(2)))
    found = saved(found.select("row", "doc_id", known.alias("known"), "token"), "secret-spans")

    tokens = saved(_with_chance(_apart(found).withColumn("alphabet", _alphabet(F.col("text"))).where("alphabet is not null")), "tokens")
    random = _random_tokens(tokens, rate).groupBy("row").agg(F.collect_list(F.struct("start", F.lit(len(KINDS)).alias("place"), "end")).alias("random"))

    kinds = F.array(*[F.lit(k) for k in (*KINDS, "random")])
    spans = F.array_sort(F.concat("known", F.coalesce("random", F.array().cast("array<struct<start:int,place:int,end:int>>"))))
    return found.join(random, "row", "left").select("doc_id", F.transform(spans, lambda s: F.struct(
        F.get(kinds, s["place"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans"))


def joined(spans: Column) -> Column:
    """Spans as text: kind:start:end, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
