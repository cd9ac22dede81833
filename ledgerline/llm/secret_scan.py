"""Secrets in texts: known forms, and strings that pass tests of randomness.

DataFrame operations only.  Strings long enough to be keys are tried against
the hypothesis that their characters are drawn at random from the alphabet of
their encoding: a chi-squared test of uniformity, a runs test and a serial
correlation test.  Strings for which that is rejected are ordinary text and are
cleared; the false-discovery rate, the share of random strings among the
cleared ones, is held for each class of length, because short strings of
either kind are harder to tell apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of known form, in the order in which equal places are listed.  The
#: third value is the least length of the group named by the second.
KINDS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: Kind of what only the tests of randomness find.
RANDOM = "random"
#: An equals sign only ends a string, so that the value of ``name=value`` is tested apart from its name.
CANDIDATE, LEAST_LENGTH = r"[A-Za-z0-9+/_-]{24,}=*", 24
#: Alphabets of encodings; the first whose pattern fits a string is taken to be its own.
ENCODINGS = (
    (r"^(?=.*[0-9])(?=.*[a-f])[0-9a-f]+$", "0123456789abcdef"),
    (r"^(?=.*[0-9])(?=.*[A-F])[0-9A-F]+$", "0123456789ABCDEF"),
    (r"^(?=.*[2-7])(?=.*[A-Z])[A-Z2-7]+=*$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    (r"^(?=.*[2-7])(?=.*[a-z])[a-z2-7]+=*$", "abcdefghijklmnopqrstuvwxyz234567"),
    (r"^(?=.*[0-9])(?=.*[A-Z])[A-Z0-9]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"),
    (r"^(?=.*[0-9])(?=.*[a-z])[a-z0-9]+$", "abcdefghijklmnopqrstuvwxyz0123456789"),
    (r"^(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z])[A-Za-z0-9]+$",
     "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"),
    (r"^(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z])[A-Za-z0-9+/_-]+=*$",
     "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
)
#: False-discovery rate, upper ends of the length classes, and steps per factor of ten of the p-value.
RATE, LENGTH_CLASSES, STEPS, MOST_STEPS = 0.01, (32, 48, 96), 10, 200


PLACES = "array<struct<start: int, end: int, kind: string, part: int>>"
#: Places of one text that are handled together, so that time does not grow with the square of their number.
BLOCK = 256


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _blocks(items: Column) -> Column:
    """An array in consecutive parts of BLOCK items; one empty part if it has none."""
    last = F.greatest(F.ceil(F.size(items) / BLOCK).cast("int") - 1, F.lit(0))
    return F.transform(F.sequence(F.lit(0), last), lambda n: F.slice(items, n * BLOCK + 1, BLOCK))


def _reached(blocks: Column, advance) -> Column:
    """The place reached before each block and after the last; ``advance(place, block)`` is where a block ends."""
    return F.aggregate(blocks, F.array(F.lit(0)), lambda done, block: F.concat(
        done, F.array(advance(F.element_at(done, -1), block))))


def _places(pattern: str, group: int, least: int, kind: str) -> Column:
    """The (start, end, kind, part) of the leftmost matches of a pattern in ``body``.

    ``part`` is the length of the given group, ``least`` or more.  Texts
    between the matches and the matches themselves alternate, so running
    lengths give the places in code points.
    """
    body, regex = F.col("body"), F.lit(pattern)
    gaps = F.transform(F.split(body, pattern, -1), F.length)
    sizes = F.transform(F.regexp_extract_all(body, regex, F.lit(0)), F.length)
    parts = F.transform(F.regexp_extract_all(body, regex, F.lit(group)), F.length)
    none = F.array().cast(PLACES)

    def step(done, match):
        start = done["at"] + match["0"]
        end = start + match["1"]
        found = F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), match["2"].alias("part"))
        return F.struct(F.coalesce(end, start).alias("at"),
                        F.when(end.isNull(), done["found"]).otherwise(F.concat(done["found"], F.array(found)))
                        .cast(PLACES).alias("found"))

    def passed(at, block):
        return F.aggregate(block, at, lambda n, m: n + m["0"] + F.coalesce(m["1"], F.lit(0)))

    def located(blocks):
        return F.flatten(F.zip_with(
            blocks, F.slice(_reached(blocks, passed), 1, F.size(blocks)),
            lambda block, at: F.aggregate(block, F.struct(at.alias("at"), none.alias("found")), step,
                                          lambda done: done["found"])))

    matches = _let(F.arrays_zip(gaps, sizes, parts), lambda found: _let(_blocks(found), located))
    return F.when(body.rlike(pattern), F.filter(matches, lambda m: m["part"] >= least)).otherwise(none)


def _logistic(z: Column) -> Column:
    """Probability of a standard normal value above ``z``."""
    x = 1.5976 * z + 0.07056 * z * z * z
    return 1 / (1 + F.exp(F.least(F.greatest(x, F.lit(-700.0)), F.lit(690.0))))


def _total(values: Column, term=lambda v: v) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, v: a + F.coalesce(term(v).cast("double"), F.lit(0.0)))


def _with(match: Column, **fields: Column) -> Column:
    """The place of a string with the given fields."""
    return F.struct(*(match[c].alias(c) for c in ("start", "end", "kind", "part")),
                    *(value.alias(name) for name, value in fields.items()))


def _alphabet(match: Column, token: Column) -> Column:
    """A string with the alphabet of its encoding, null if it has none."""
    letters = F.coalesce(*(F.when(token.rlike(pattern), F.lit(letters)) for pattern, letters in ENCODINGS))
    return _with(match, token=token, letters=letters)


def _values(match: Column) -> Column:
    """The positions of its characters in the alphabet."""
    plain = F.translate(F.rtrim(match["token"], F.lit("=")), "-_", "+/")
    return _with(match, k=F.length(match["letters"]).cast("double"),
                 v=F.transform(F.split(plain, ""), lambda c: F.instr(match["letters"], c) - F.lit(1)))


def _sums(match: Column) -> Column:
    """What the three tests need: repeats, high values, turns between high and low, moments and lagged products."""
    v, k = match["v"], match["k"]
    nexts = F.slice(v, 2, F.size(v))
    repeats = F.transform(F.array_distinct(v), lambda x: F.size(F.filter(v, lambda y: x == y)))
    return _with(match, k=k, n=F.size(v).cast("double"), squares=_total(repeats, lambda c: c * c),
                 high=_total(v, lambda x: (x * 2 >= k).cast("int")),
                 turns=_total(F.zip_with(v, nexts, lambda x, y: ((x * 2 >= k) != (y * 2 >= k)).cast("int"))),
                 sum=_total(v), power=_total(v, lambda x: x * x), lagged=_total(F.zip_with(v, nexts, lambda x, y: x * y)),
                 ends=(F.element_at(v, 1) + F.element_at(v, -1)).cast("double"))


def _scores(match: Column) -> Column:
    """Standard normal scores of uniformity, runs and serial correlation."""
    n, df, mean = match["n"], match["k"] - 1, match["sum"] / match["n"]
    chi = F.greatest(match["squares"] * match["k"] / n - n, F.lit(1e-9))
    product = 2 * match["high"] * (n - match["high"])
    spread = F.sqrt(F.greatest(product * (product - n) / (n * n * (n - 1)), F.lit(1e-9)))
    lagged = match["lagged"] - mean * (2 * match["sum"] - match["ends"]) + (n - 1) * mean * mean
    variance = F.greatest(match["power"] - n * mean * mean, F.lit(1e-9))
    return _with(match, uniform=(F.pow(chi / df, F.lit(1 / 3)) - (1 - 2 / (9 * df))) / F.sqrt(2 / (9 * df)),
                 runs=F.when(product > 0, F.abs(match["turns"] - product / n) / spread).otherwise(F.lit(9.0)),
                 serial=F.abs(lagged / variance + 1 / n) * F.sqrt(n))


def _surprise(match: Column) -> Column:
    """Minus the logarithm of the product of the three p-values."""
    least = F.lit(1e-300)
    return _with(match, half=-(F.log(F.greatest(_logistic(match["uniform"]), least))
                               + F.log(F.greatest(2 * _logistic(match["runs"]), least))
                               + F.log(F.greatest(2 * _logistic(match["serial"]), least))))


def _combined(match: Column) -> Column:
    """Fisher's combination of the three tests."""
    half = F.greatest(match["half"], F.lit(0.0))
    return _with(match, p=F.exp(-half) * (1 + half + half * half / 2))


def _scanned(docs: DataFrame, keep: Column) -> DataFrame:
    """``keep`` with ``base``, the places of known forms, and ``tried``, the tested strings with their p-values."""
    body = docs.select(keep, F.coalesce(F.col("text").cast("string"), F.lit("")).alias("body"))
    base = F.concat(*(_places(p, g, n, kind) for kind, (p, g, n) in KINDS.items()))
    found = body.withColumns({"base": base, "tried": _places(CANDIDATE, 0, LEAST_LENGTH, RANDOM)})
    tokens = F.regexp_extract_all("body", F.lit(CANDIDATE), F.lit(0))
    coded = F.filter(F.zip_with("tried", tokens, _alphabet), lambda m: m["letters"].isNotNull())
    found = found.withColumn("tried", coded)
    for stage in (_values, _sums, _scores, _surprise, _combined):
        found = found.withColumn("tried", F.transform("tried", stage))
    return found


def _length_class(length: Column) -> Column:
    return sum(((length > end).cast("int") for end in LENGTH_CLASSES), F.lit(0))


def _step(p: Column) -> Column:
    """A p-value as whole steps below 1, rounded towards 1."""
    return F.least(F.floor(-F.log10(F.greatest(p, F.lit(1e-300))) * STEPS), F.lit(MOST_STEPS)).cast("int")


def clearing_steps(scanned: DataFrame) -> list[int]:
    """For each class of length, the step from which on strings are cleared as ordinary text.

    The step-up rule of Benjamini and Hochberg over a histogram of p-values,
    which has a bounded number of rows at any input size.
    """
    tested = scanned.select(F.explode("tried").alias("t"))
    counts = tested.groupBy(_length_class(F.col("t.part")).alias("class"), _step(F.col("t.p")).alias("step")).count()
    bins = {(r["class"], r["step"]): r["count"] for r in counts.collect()}
    limits = []
    for number in range(len(LENGTH_CLASSES) + 1):
        total = sum(c for (k, _), c in bins.items() if k == number)
        limit, below = MOST_STEPS + 1, 0
        for step in range(MOST_STEPS, -1, -1):
            below += bins.get((number, step), 0)
            if below and 10 ** (-step / STEPS) <= RATE * below / total:
                limit = step
        limits.append(limit)
    return limits


def _spans(limits: list[int]) -> Column:
    """Known forms and strings left as random, by start and then kind."""
    steps = F.array(*(F.lit(n) for n in limits))
    left = F.filter("tried", lambda m: _step(m["p"]) < F.get(steps, _length_class(m["part"])))

    def meet(a, b):
        return (a["start"] < b["end"]) & (b["start"] < a["end"])

    known = F.transform(_let(F.sort_array("base"), _blocks), lambda block: F.struct(
        F.array_min(block["start"]).alias("start"), F.array_max(block["end"]).alias("end"), block.alias("places")))
    left = _let(known, lambda blocks: F.filter(left, lambda m: ~F.exists(
        blocks, lambda block: meet(m, block) & F.exists(block["places"], lambda b: meet(m, b)))))
    plain = F.transform(left, lambda m: F.struct(*(m[c].alias(c) for c in ("start", "end", "kind", "part"))))
    return _ordered(F.concat("base", plain))


def _ordered(spans: Column) -> Column:
    order = F.array(*(F.lit(k) for k in [*KINDS, RANDOM]))
    keyed = F.transform(spans, lambda m: F.struct(m["start"].alias("start"),
                                                  F.array_position(order, m["kind"]).alias("rank"),
                                                  m["end"].alias("end"), m["kind"].alias("kind")))
    return F.transform(F.sort_array(keyed), lambda m: F.struct(
        m["kind"].alias("kind"), m["start"].alias("start"), m["end"].alias("end")))


def find_secrets(docs: DataFrame) -> DataFrame:
    """For every row of ``docs``: doc_id, ``base`` and ``spans``, arrays of (kind, start, end).

    ``base`` has the matches of the known forms, ``spans`` also the strings of
    24 characters or more that look random and overlap none of them.  Places
    count code points from 0, the end is exclusive.  A null text has none.
    """
    scanned = _scanned(docs, F.col("doc_id")).drop("body").checkpoint()
    limits = clearing_steps(scanned)
    return scanned.select("doc_id", _ordered(F.col("base")).alias("base"), _spans(limits).alias("spans"))


def mask_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; other texts and columns stay as they are.

    A column ``n_chars`` is set to the new length where a text was changed.
    """
    limits = clearing_steps(_scanned(docs, F.lit(0).alias("row")).select("tried"))
    scanned = _scanned(docs, F.struct("*").alias("row")).select("row", "body", _spans(limits).alias("spans"))

    def end(at, block):
        return F.greatest(at, F.array_max(block["end"]))

    def masked_block(block, at):
        def step(text):
            return lambda a, m: F.when(m["start"] >= a["at"], F.struct(
                m["end"].alias("at"), F.concat(a["text"], F.substring(text, a["at"] - at + 1, m["start"] - a["at"]),
                                               F.lit(mark)).alias("text"))
            ).otherwise(F.struct(F.greatest(a["at"], m["end"]).alias("at"), a["text"].alias("text")))

        return _let(F.substring("body", at + 1, end(at, block) - at), lambda text: F.aggregate(
            block, F.struct(at.alias("at"), F.lit("").alias("text")), step(text), lambda a: a["text"]))

    def joined(blocks, reached):
        rest = F.substring("body", F.element_at(reached, -1) + 1, F.length("body"))
        return F.array_join(F.concat(F.zip_with(blocks, F.slice(reached, 1, F.size(blocks)), masked_block),
                                     F.array(rest)), "")

    masked = _let(_blocks(F.col("spans")), lambda blocks: _let(
        _reached(blocks, end), lambda reached: joined(blocks, reached)))
    changed = scanned.select("row", F.when(F.size("spans") > 0, masked).alias("masked"))
    new = {"text": F.col("masked"), "n_chars": F.length("masked")}
    return changed.select(*(F.coalesce(new[c].cast(t), F.col("row")[c]).alias(c) if c in new else F.col("row")[c].alias(c)
                            for c, t in docs.dtypes))
