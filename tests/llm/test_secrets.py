import hashlib
import math
import random
import re
import string

from pyspark.sql import functions as F

from lakeshore.llm import secrets

ASSIGN = re.compile(r"""((?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def plain(text):
    text = text or ""
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 32]
    return ",".join(f"{k}:{s}:{e}" for s, _, k, e in sorted(found))


def made_up_texts():
    """Invented credentials among prose and identifiers; none is real."""
    rng = random.Random(4)
    key = lambda n, chars=string.ascii_letters + string.digits: "".join(rng.choices(chars, k=n))
    texts = [None, "", "no secrets here", "password=short token:abcdefgh1 PassWd = 'x.y/z+12345'", "password=token:abcdefghij",
             f"é\U0001f511 AKIA{key(12, string.ascii_uppercase)} AKIAAKIA123 {key(40, '0123456789abcdef')}", f"API_KEY='{key(30)}' apikey: {key(7)}",
             "secret==x\nsecret = =abcdefgh", f"ſecret=abcdefghijk {key(31, '0123456789abcdef')}"]
    texts += [f"see {key(40)} and order_item_2024_summary_table_v2 or report2023finalversionprinted" for _ in range(40)]
    return texts


def test_spans_match_plain_search(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, found string")
    threshold = secrets.discovery_threshold(docs)
    rows = docs.select("doc_id", secrets.find_secrets(docs["text"], threshold).alias("s")).collect()
    for r in rows:
        text = texts[r.doc_id]
        assert ",".join(f"{s.kind}:{s.start}:{s.end}" for s in r.s if s.kind != "random") == plain(text)
        assert all(text[s.start:s.end] == s.found for s in r.s)
    random_found = [s.found for r in rows if r.doc_id >= 9 for s in r.s if s.kind == "random"]
    assert len(random_found) >= 36 and all(len(f) == 40 for f in random_found)


def test_keys_of_every_encoding_stand_out(spark):
    """Invented keys, one to nine ordinary identifiers; none is real."""
    rng = random.Random(6)
    upper, lower = string.digits + string.ascii_uppercase, string.digits + string.ascii_lowercase
    kinds = {"upper hex": (upper[:16], 40), "lower hex": (lower[:16], 31), "base32": (string.ascii_uppercase + "234567", 32),
             "lower base36": (lower, 32), "upper base36": (upper, 32), "base62": (string.ascii_letters + string.digits, 32)}
    keys = [(kind, "".join(rng.choices(chars, k=n))) for kind, (chars, n) in kinds.items() for _ in range(60)]
    words = "order item summary table report final version printed customer address delivery window linen pillow".split()
    joined = lambda: rng.choice(["_", "", "-"]).join([*rng.sample(words, 4), str(rng.randrange(2000, 2030))])
    ordinary = [rng.choice([str.upper, str.lower])(joined()) for _ in range(9 * len(keys) - 40)] + [f"{rng.randrange(10**5)}00000{rng.randrange(10**12)}{c}" for c in "abcdef" * 7][:40]
    docs = spark.createDataFrame([*keys, *(("ordinary", x) for x in ordinary)], "kind string, text string").repartition(8)
    found = docs.select("kind", F.size(secrets.find_secrets(docs["text"], secrets.discovery_threshold(docs))).cast("boolean").cast("double").alias("found"))
    shares = {r.kind: r.share for r in found.groupBy("kind").agg(F.avg("found").alias("share")).collect()}
    assert shares.pop("ordinary") < 0.01
    assert min(shares.values()) > 0.75, shares


def test_masking_keeps_the_rest(spark):
    docs = spark.createDataFrame([(1, "a token=abcdefgh12 b", 5), (1, None, None), (2, "plain", 5)], "doc_id long, text string, n int")
    masked = secrets.mask_secrets(docs)
    assert masked.columns == docs.columns
    assert sorted(masked.collect(), key=str) == sorted([(1, "a [SECRET] b", 5), (1, None, None), (2, "plain", 5)], key=str)
    assert secrets.mask_secrets(docs.where(F.lit(False))).count() == 0


def test_text_full_of_secrets(spark):
    """Digests made up for the test: many in one text take about as long as in many texts."""
    digests = [hashlib.md5(str(i).encode()).hexdigest() for i in range(100_000)]
    docs = spark.createDataFrame([(1, "é\n".join(digests))], "doc_id long, text string")
    found = docs.select(secrets.find_secrets(docs["text"], 10).alias("s")).selectExpr("size(s) n", "s[99999].start last", "exists(s, x -> x.kind = 'random') again").first()
    assert tuple(found) == (100_000, 99_999 * 34, False)
    fewer = spark.createDataFrame([("é\n".join(digests[:20_000]),)], "text string")
    assert secrets.mask_secrets(fewer).first().text == "é\n".join([secrets.MASK] * 20_000)


def test_overlapping_secrets_get_one_mask(spark):
    """Made-up values at block borders: an assigned digest is two findings in one place."""
    texts = ["x " * n + f"token={'0123456789abcdef' * 2}ff tail" for n in (0, 2030, 2044, 2048, 5000)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert sorted(r.text for r in secrets.mask_secrets(docs).collect()) == sorted(re.sub("token=[0-9a-f]+", secrets.MASK, t) for t in texts)


def test_small_tail_probabilities(spark):
    tails = spark.createDataFrame([(z,) for z in (-9.0, -1.0, 0.0, 1.0, 3.0, 5.0, 6.0, 11.0)], "z double").select("z", secrets._upper_tail(F.col("z")).alias("p"))
    assert all(math.isclose(r.p, math.erfc(r.z / 2**0.5) / 2, rel_tol=0.003) for r in tails.collect())
