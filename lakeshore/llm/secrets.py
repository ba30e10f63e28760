"""Secrets in text: known credential forms, and strings that a battery of randomness tests picks out.

Everything is Spark SQL functions; text never leaves the JVM.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.session import read_table


class Form(NamedTuple):
    """A credential form; ``value`` names the pattern's group that must have ``least`` characters."""

    kind: str
    pattern: str
    value: int = 0
    least: int = 1


FORMS = (
    Form("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Form("access", r"AKIA[A-Z0-9]{12,}"),
    Form("hex", r"[0-9a-f]{32,}"),
)
#: Whole runs of 20 or more encoding characters that mix letters and digits.
CANDIDATE = Form("random", r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}={0,2}")
#: Expected share of ordinary strings among those reported as random.
FALSE_DISCOVERIES = 0.01
#: A string is no longer taken for random if a test finds its value this unlikely.
LEAST_RANDOM = 0.001
MASK = "[SECRET]"
_SPAN = "array<struct<start:int,end:int,kind:string,found:string>>"
_BINS_PER_DECADE = 10
_BLOCK_BITS = 12  # masking cuts texts into blocks of 4,096 characters

#: Inferred encodings: a pattern for the whole string, its alphabet, the sizes of the alphabet's classes, and how
#: often two characters of an ordinary string in that alphabet are equal and its character class changes. Ordinary
#: strings of hex digits are numbers with a few letters, those of one case are words with a few digits. The rates are
#: those of source code and documentation: in a corpus whose only hex strings are keys, keys would pass for ordinary.
ENCODINGS = (
    (r"^[0-9a-f]+$", "0123456789abcdef", (10, 6), 0.09, 0.11),
    (r"^[0-9A-F]+$", "0123456789ABCDEF", (10, 6), 0.09, 0.11),
    (r"^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", (26, 6), 0.055, 0.09),
    (r"^[0-9a-z]+$", "0123456789abcdefghijklmnopqrstuvwxyz", (10, 26), 0.075, 0.08),
    (r"^[0-9A-Z]+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ", (10, 26), 0.075, 0.08),
    ("", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", (26, 26, 10, 2), 0.06, 0.25),
)


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value worked out once, also inside lambda functions."""
    return F.transform(F.array(value), body)[0]


def _running(values: Column, join, step: int = 1) -> Column:
    """Each value joined with all before it, or with all after it if ``step`` is -1.

    The reach doubles each time, so n values take n log n joins.
    """
    def doubled(values: Column) -> Column:
        rounds = F.sequence(F.lit(0), F.ceil(F.log2(F.greatest(F.size(values), F.lit(1)))).cast("int"))
        return F.aggregate(rounds, values, lambda done, r: _let(step * F.pow(F.lit(2), r).cast("int"), lambda reach: F.transform(
            done, lambda x, i: F.coalesce(join(x, F.get(done, i - reach)), x))))

    return _let(values, doubled)


def spans(text: Column, form: Form) -> Column:
    """Leftmost non-overlapping matches of a form: start, end (exclusive, in code points), kind and matched text."""
    parts = F.struct(F.regexp_extract_all(text, F.lit(form.pattern), F.lit(0)).alias("found"),
                     F.regexp_extract_all(text, F.lit(form.pattern), F.lit(form.value)).alias("value"),
                     F.transform(F.split(text, form.pattern, -1), F.length).alias("gaps"))

    def placed(p: Column) -> Column:
        steps = F.transform(p["gaps"], lambda gap, i: gap + F.coalesce(F.length(F.get(p["found"], i - 1)), F.lit(0)))
        found = _let(_running(steps, lambda a, b: a + b), lambda starts: F.transform(p["found"], lambda found, i: F.struct(
            F.get(starts, i).alias("start"), (F.get(starts, i) + F.length(found)).alias("end"), F.lit(form.kind).alias("kind"),
            F.when(F.length(F.get(p["value"], i)) >= form.least, found).alias("found"))))
        return F.filter(found, lambda s: s["found"].isNotNull())

    return F.when(text.rlike(form.pattern), _let(parts, placed)).otherwise(F.array()).cast(_SPAN)


def _upper_tail(z: Column) -> Column:
    """P(Z > z) for a standard normal Z, within 0.3% also far out, by Borjesson and Sundberg's bound; as at 12 beyond that."""
    def tail(z: Column) -> Column:
        return F.exp(-z * z / 2) / ((0.661 * z + 0.339 * F.sqrt(z * z + 5.51)) * math.sqrt(2 * math.pi))

    return _let(F.greatest(F.least(z, F.lit(12.0)), F.lit(-12.0)), lambda z: F.when(z < 0, 1 - tail(-z)).otherwise(tail(z)))


def randomness(found: Column) -> Column:
    """Test one string as ``struct<random, ordinary>``.

    ``random`` is the Bonferroni-corrected p-value of three tests against
    random characters of the inferred encoding: chi-squared uniformity over
    the alphabet, the number of runs of character classes, and the serial
    correlation of neighbours. ``ordinary`` is the chance that an ordinary
    string of the same length and encoding has so few equal characters and so many class changes:
    the longer the string, the more it can tell.
    """
    text = F.rtrim(F.translate(found, "=_-", " +/"))
    chosen = None
    for pattern, alphabet, classes, matches, changes in reversed(ENCODINGS):
        shares = [c / sum(classes) for c in classes]
        case = F.struct(F.lit(alphabet).alias("alphabet"), F.lit(float(len(alphabet))).alias("size"),
                        F.lit(sum(s**2 for s in shares)).alias("s2"), F.lit(sum(s**3 for s in shares)).alias("s3"),
                        F.lit(matches).alias("matches"), F.lit(changes).alias("changes"))
        chosen = case if chosen is None else F.when(text.rlike(pattern), case).otherwise(chosen)

    def measured(b: Column) -> Column:
        t = b["text"]
        chars = F.split(t, "")
        squares = F.aggregate(F.array_distinct(chars), F.lit(0.0),
                              lambda a, c: a + F.pow(F.length(t) - F.length(F.replace(t, c, F.lit(""))), F.lit(2)))
        classes = F.regexp_replace(F.regexp_replace(F.regexp_replace(F.regexp_replace(t, "[A-Z]+", "U"), "[a-z]+", "l"), "[0-9]+", "9"), "[+/]+", "+")
        values = F.transform(chars, lambda c: F.instr(b["e"]["alphabet"], c).cast("double"))
        return F.struct(F.length(t).cast("double").alias("n"), squares.alias("squares"), F.length(classes).cast("double").alias("runs"),
                        values.alias("values"), b["e"].alias("e"))

    def tested(m: Column) -> Column:
        n, e = m["n"], m["e"]
        chi = (e["size"] * m["squares"] / n - n - (e["size"] - 1)) / F.sqrt(2 * (e["size"] - 1) * (n - 1) / n)
        spread = (n - 1) * e["s2"] * (1 - e["s2"]) + 2 * (n - 2) * (e["s3"] - e["s2"] * e["s2"])
        runs = (m["runs"] - 1 - (n - 1) * (1 - e["s2"])) / F.sqrt(spread)
        mean = F.aggregate(m["values"], F.lit(0.0), lambda a, x: a + x) / n
        serial = _let(F.transform(m["values"], lambda x: x - mean), lambda d: F.aggregate(
            F.zip_with(F.slice(d, F.lit(1), F.size(d) - 1), F.slice(d, F.lit(2), F.size(d) - 1), lambda x, y: x * y), F.lit(0.0), lambda a, x: a + x)
            / F.greatest(F.aggregate(d, F.lit(0.0), lambda a, x: a + x * x), F.lit(1e-9)))
        least = F.least(_upper_tail(chi), 2 * _upper_tail(F.abs(runs)), 2 * _upper_tail(F.abs(serial * F.sqrt(n) + 1 / F.sqrt(n))))
        pairs = e["matches"] * n * (n - 1) / 2
        fewer_matches = (pairs - (m["squares"] - n) / 2) / F.sqrt(pairs)
        more_changes = (m["runs"] - 1 - e["changes"] * (n - 1)) / F.sqrt(e["changes"] * (1 - e["changes"]) * (n - 1))
        return F.struct(F.least(3 * least, F.lit(1.0)).alias("random"), _upper_tail((fewer_matches + more_changes) / 2**0.5).alias("ordinary"))

    return _let(F.struct(text.alias("text"), chosen.alias("e")), lambda b: _let(measured(b), tested))


def _evidence(ordinary: Column) -> Column:
    """A p-value's strength in tenths of a decade, rounded down so that it is never overstated."""
    return F.floor(-F.log10(ordinary) * _BINS_PER_DECADE).cast("int")


def _candidates(text: Column) -> Column:
    return F.transform(spans(text, CANDIDATE), lambda s: F.struct(s.alias("span"), randomness(s["found"]).alias("p")))


def discovery_threshold(docs: DataFrame, rate: float = FALSE_DISCOVERIES) -> int | None:
    """The least evidence that keeps false discoveries at ``rate`` over all candidates of the corpus.

    Benjamini-Hochberg on a histogram of p-values, which has a few hundred
    rows at most. None if no string qualifies.
    """
    strings = docs.where(docs["text"].rlike(CANDIDATE.pattern)).select(F.explode(_candidates(docs["text"])).alias("c"))
    bins = strings.groupBy(_evidence(F.col("c.p.ordinary")).alias("bin")).count()
    ranked = bins.selectExpr("bin", "sum(count) over (order by bin desc) as rank", "sum(count) over () as total")
    return ranked.where(F.pow(F.lit(10.0), -F.col("bin") / _BINS_PER_DECADE) <= rate * F.col("rank") / F.col("total")).agg(F.min("bin")).first()[0]


def find_secrets(text: Column, threshold: int | None) -> Column:
    """All spans of a text by start, then kind in the order of ``FORMS``, random strings last.

    A random string inside or across a known form is part of that finding and
    not reported again. Null and empty texts have no spans.
    """
    text = F.coalesce(text, F.lit(""))
    known = F.concat(*(spans(text, f) for f in FORMS))
    if threshold is None:
        return _ordered(known)
    random = F.filter(_candidates(text), lambda c: (_evidence(c["p"]["ordinary"]) >= threshold) & (c["p"]["random"] >= LEAST_RANDOM))
    return _let(_ordered(F.concat(known, F.transform(random, lambda c: c["span"]))), _without_repeats)


def _without_repeats(found: Column) -> Column:
    """Ordered spans without the random strings that overlap a known form."""
    known = lambda s: s["kind"] != CANDIDATE.kind
    bounds = F.struct(_running(F.transform(found, lambda s: F.when(known(s), s["end"]).otherwise(0)), F.greatest).alias("reached"),
                      _running(F.transform(found, lambda s: F.when(known(s), s["start"]).otherwise(2**31 - 1)), F.least, -1).alias("next"))
    return _let(bounds, lambda b: F.filter(found, lambda s, i: known(s) | (
        (F.get(b["reached"], i) <= s["start"]) & (F.get(b["next"], i) >= s["end"]))))


def _ordered(found: Column) -> Column:
    kinds = F.array(*(F.lit(f.kind) for f in (*FORMS, CANDIDATE)))
    keyed = F.transform(found, lambda s: F.struct(s["start"], F.array_position(kinds, s["kind"]).alias("order"), s.alias("span")))
    return F.transform(F.array_sort(keyed), lambda k: k["span"])


def _masked(text: Column, found: Column, mask: str) -> Column:
    """The text with ``mask`` in place of each group of overlapping spans, of which there is at least one."""
    def joined(b: Column) -> Column:
        def between(start: Column, end: Column) -> Column:  # only reads the blocks in between, since Spark counts characters from the start
            first = F.shiftright(start, _BLOCK_BITS)
            near = F.array_join(F.slice(b["blocks"], first + 1, F.shiftright(end, _BLOCK_BITS) - first + 1), "")
            return F.substring(near, start - F.shiftleft(first, _BLOCK_BITS) + 1, end - start)

        def piece(span: Column, i: Column) -> Column:
            done = F.coalesce(F.get(b["reached"], i - 1), F.lit(0))
            return F.when(span["start"] >= done, F.concat(between(done, span["start"]), F.lit(mask))).otherwise("")

        return F.concat(F.array_join(F.transform(found, piece), ""), between(F.element_at(b["reached"], -1), F.length(text)))

    return _let(F.struct(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{1 << _BLOCK_BITS}}}"), F.lit(0)).alias("blocks"),
                         _running(F.transform(found, lambda s: s["end"]), F.greatest).alias("reached")), joined)


def mask_secrets(docs: DataFrame, mask: str = MASK) -> DataFrame:
    """Replace every secret in ``text`` by ``mask``; overlapping ones by one mask. All rows and columns stay."""
    text = docs["text"]
    masked = _let(find_secrets(text, discovery_threshold(docs)), lambda found: F.when(F.size(found) == 0, text).otherwise(_masked(text, found, mask)))
    return docs.select(*(masked.alias(c) if c == "text" else docs[c] for c in docs.columns))


def _listed(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all ``documents``: counts by known form, a digest of those spans, and all spans as text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = docs.select("doc_id", find_secrets(docs["text"], discovery_threshold(docs)).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    known = F.filter("found", lambda s: s["kind"] != CANDIDATE.kind)
    return found.select("doc_id", *(count(f.kind).alias(f"n_{f.kind}") for f in FORMS),
                        F.sha2(_listed(known), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))
