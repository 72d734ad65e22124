"""Find personal data: e-mail addresses, IP addresses, card numbers and phone numbers.

Strict rules find what is certainly one of the four. Generous generators propose further spans,
which may overlap them and each other: addresses written with (at) and (dot), and anything that
looks like a long number. Gradient-boosted trees judge the proposals by their format and by the
words before them. They learn from examples whose answer is known: addresses and numbers are rewritten
in the looser ways that people write them, and their digits are also arranged as dates, versions, prices
and other harmless numbers. At most ``SEEDS`` strict matches of the table give such examples, in their own
surroundings, and made-up ones join them, so that small tables are judged in the same way. Scores are
calibrated on examples the trees haven't seen: the threshold is the lowest score from which at least
``PRECISION`` of the examples are right, and proposals above it are added. Strict matches always stay.

All work is in built-in functions and Spark's own trees. Texts are read once; from then on only
the spans move. Positions follow from the lengths of the matches and of the text between them.

Defined cases: NULL counts as empty; a document without matches gives a row with zeros and an empty
list; a row loaded twice gives one row.
"""

from __future__ import annotations

import string
from functools import reduce
from operator import or_

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from confsift.sources.shared import shared_table
from confsift.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone"]

# The strict patterns, as one writes them:
#   email  [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
#   ip     [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
#   card   [0-9]([\x20-]?[0-9])+
#   phone  \+[0-9][\x20().0-9-]+[0-9]
# Below, a match may only start where a run of its characters starts or the last match ended, and
# repetitions give nothing back: the same matches, in time proportional to the text. Numbers look for
# their digit first, as few characters are one.
EMAIL_START = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
DIGIT_START = r"(?=[0-9])(?:\G|(?<![0-9]))"
STRICT = {
    "email": EMAIL_START + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": DIGIT_START + r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": DIGIT_START + r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
GENEROUS = {
    "email": EMAIL_START + r"\x20?(?:@|[(\[]at[)\]])\x20?[A-Za-z0-9-]++(?:\x20?(?:\.|[(\[]dot[)\]])\x20?[A-Za-z0-9-]++)++",
    "number": DIGIT_START + r"[0-9](?:[\x20()./-]{0,2}[0-9]){6,}+",
}

# Signs of which every match has one. Looking for them takes a fraction of a pattern's time, and many texts have none.
SIGNS = {"strict:email": ["@"], "strict:phone": ["+"], "generous:email": ["@", "at)", "at]"]}

OCTETS = r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"

# Characters before a match that its features look at.
CONTEXT = 24
HINTS = r"(?i)(?:tel|phone|fon|call|mobile|cell|fax|card|visa|mastercard|amex|mail|contact|kontakt|whatsapp)\W*$"

OTHER_HINTS = r"(?i)(?:version|release|build|isbn|issn|order|invoice|article|item|page|no|nr|id|since|from|v|usd|eur|[$€£#=])[\s.:]*$"

# Strict matches of the table that examples are made from, at most, and made-up ones of each kind.
SEEDS = 2_000
MADE_UP = 400
PRECISION = 0.99

# How people write addresses loosely, and sentences that resemble them ($1 at $2 dot $3).
ADDRESS = r"^([^@]+)@([^.]+)\.(.+)$"
LOOSE = {
    "email": ["$1(at)$2.$3", "$1 (at) $2 (dot) $3", "$1[at]$2[dot]$3", "$1 [at] $2 [dot] $3", "$1 (at) $2.$3", "$1 @ $2.$3"],
    # Each # stands for the next digit of the number, and ~ for a digit other than the next one.
    "phone": ["### ### ####", "###-###-####", "(###) ###-####", "###.###.####", "0### #######", "0###/#######", "0### ### ####",
              "001 ### ### ####", "1-###-###-####", "tel: ##########", "phone ### ####", "call ###-####"],
    "card": ["####.####.####.####", "####/####/####/####", "####  ####  ####  ####", "card ####.####.####.####"],
    "short card": ["#### ###### #####", "####-######-#####", "amex ###############"],
}
HARMLESS = {
    "email": ["$1 @ $2. Then $3", "$1 (at) $2. The $3", "$1 @ $2. $3 is", "$1 [at] $2. $3 was"],
    "phone": ["20##-0#-1#", "19##-1#-0#", "1#.0#.20##", "0#/1#/19##", "199#-200#", "20##/0#/1# 1#:##", "20##-0#-2# 0#.##", "201#0#1#",
              "version 1#.0.#####", "v#.#.#####.###", "1#.#.#####.####", "#.#.#######", "#.###.###", "##.###.###", "# ### ###",
              "## ### ###", "### ### ###.##", "$######.##", "$ #.###.###", "#####.##", "#######.##", "#######", "########", "##########",
              "order ###-#######", "ID-########", "no. ### ####", "ISBN 978-#-####-####-#", "978-#-###-#####-#", "9##.###.###.###",
              "a#######f", "c########", "########b", "d##########c", "f##########", "e############a", "tel########d"],
    "card": ["####.####.####.###~", "#### #### #### ###~", "###############~", "####/####/####/###~", "b################c", "################a"],
    "short card": ["#### ###### ####~", "##############~", "####-######-####~", "e###############d", "f###############"],
}

FEATURES = ["is_email", "n_digits", "n_groups", "longest_group", "first_group", "last_group", "n_signs", "n_dots", "has_year", "luhn",
            "ends_sentence", "hinted", "other_hint", "in_word", "after_sign", "before_sign"]


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits has a right check digit."""
    back = F.reverse(number)

    def value(i: Column) -> Column:
        d = F.substring(back, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return F.when(d > 9, d - 9).otherwise(d)

    total = F.aggregate(F.transform(F.sequence(F.lit(1), F.length(number)), value), F.lit(0), lambda a, b: a + b)
    return total % 10 == 0


def matches(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every match of every pattern: id, text_key, source ('strict:email', ...), found, start, end
    (code points), before, after. Documents without any have one row of NULLs."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    patterns = {f"strict:{k}": p for k, p in STRICT.items()} | {f"generous:{k}": p for k, p in GENEROUS.items()}

    def hits(source: str, pattern: str) -> Column:
        """The matches with the text between them, each as length and edges. All are zipped, since a lambda that
        looks into the gaps would split the text again for every match."""
        gaps = F.transform(F.split(text, pattern, -1), lambda gap: F.struct(
            F.length(gap).alias("length"), F.right(gap, F.lit(CONTEXT)).alias("end"), F.left(gap, F.lit(1)).alias("first")))
        found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
        zipped = F.arrays_zip(found.alias("found"), gaps.alias("gap"), F.slice(gaps, 2, 1 << 30).alias("next"))
        # There is one gap more than matches.
        rows = F.transform(F.filter(zipped, lambda z: z["found"].isNotNull()), lambda z, i: F.struct(
            F.lit(source).alias("source"), i.alias("nth"), z["found"].alias("found"), z["gap"]["length"].alias("gap"),
            z["gap"]["end"].alias("before"), z["next"]["first"].alias("after")))
        some = F.regexp_like(text, F.lit(pattern))
        if source in SIGNS:
            some = reduce(or_, [F.contains(text, F.lit(sign)) for sign in SIGNS[source]]) & some
        return F.when(some, rows).otherwise(F.array())

    every = F.concat(*[hits(s, p) for s, p in patterns.items()])
    rows = (docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_key"), F.explode_outer(every).alias("m"))
            .select("id", "text_key", "m.*"))
    so_far = Window.partitionBy("id", "text_key", "source").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.length("found")).over(so_far)
    return (rows.repartition("id", "text_key").dropDuplicates(["id", "text_key", "source", "nth"])
            .withColumn("end", end).withColumn("start", F.col("end") - F.length("found")))


def strict_kind() -> Column:
    """The kind of a strict match that passes its check, else NULL."""
    kind, n = F.substring_index("source", ":", -1), F.length(digits(F.col("found")))
    right = (F.when(kind == "email", True).when(kind == "ip", F.col("found").rlike(OCTETS))
             .when(kind == "phone", n.between(8, 15))
             .when(kind == "card", F.when(n.between(16, 19), luhn(digits(F.col("found")))).otherwise(False)))
    return F.when(F.col("source").startswith("strict:") & right, kind)


def with_features(spans: DataFrame) -> DataFrame:
    """What the trees look at: the format of the match and the text around it."""
    number, groups = digits(F.col("found")), F.filter(F.split("found", "[^0-9]+"), lambda g: g != "")
    length = lambda group: F.coalesce(F.length(group), F.lit(0)).cast("double")
    return spans.select(
        "*", F.col("source").endswith(":email").cast("double").alias("is_email"), F.length(number).cast("double").alias("n_digits"),
        F.size(groups).cast("double").alias("n_groups"),
        F.coalesce(F.array_max(F.transform(groups, lambda g: F.length(g))), F.lit(0)).cast("double").alias("longest_group"),
        length(F.get(groups, F.lit(0))).alias("first_group"), length(F.get(groups, F.size(groups) - 1)).alias("last_group"),
        F.length(F.regexp_replace("found", "[A-Za-z0-9 ]", "")).cast("double").alias("n_signs"),
        F.regexp_count("found", F.lit(r"\.")).cast("double").alias("n_dots"),
        F.col("found").rlike("(?<![0-9])(?:19|20)[0-9]{2}(?![0-9])").cast("double").alias("has_year"),
        F.col("found").rlike(r"[A-Za-z0-9]\.\s").cast("double").alias("ends_sentence"),
        F.when(F.length(number).between(12, 19), luhn(number)).otherwise(False).cast("double").alias("luhn"),
        F.col("before").rlike(HINTS).cast("double").alias("hinted"), F.col("before").rlike(OTHER_HINTS).cast("double").alias("other_hint"),
        (F.coalesce(F.col("before").rlike(r"\w$"), F.lit(False)) | F.coalesce(F.col("after").rlike(r"^\w"), F.lit(False))).cast("double").alias("in_word"),
        F.coalesce(F.col("before").rlike(r"[^\s(+]$"), F.lit(False)).cast("double").alias("after_sign"),
        F.coalesce(F.col("after").rlike(r"[^\s.,;:!?)]"), F.lit(False)).cast("double").alias("before_sign"))


def made_up(spark: SparkSession) -> DataFrame:
    """Addresses and numbers by chance: kind, found, before, after."""
    draw = lambda what: F.lpad(F.pmod(F.xxhash64(F.lit(what), "id"), F.lit(10**15)).cast("string"), 15, "0")
    name = lambda what, n: F.left(F.translate(draw(what), string.digits, "aeionrstlm"), F.lit(n) + F.col("id") % 5)
    checked = lambda number: F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda c: F.concat(number, c.cast("string"))), luhn)[0]
    top = F.element_at(F.array(*map(F.lit, ["com", "org", "net", "de", "fr", "co.uk", "info"])), (F.col("id") % 7 + 1).cast("int"))
    seeds = {"email": F.concat(name("name", 3), F.lit("@"), name("host", 4), F.lit("."), top), "phone": F.left(draw("phone"), F.lit(12)),
             "card": checked(draw("card")), "short card": checked(F.left(draw("short"), F.lit(14)))}
    seed = F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), found.alias("found")) for k, found in seeds.items()]))
    return spark.range(MADE_UP).select(seed.alias("s")).select("s.*", F.lit("").alias("before"), F.lit("").alias("after"))


def filled(form: Column, number: Column) -> Column:
    """``form`` with its # and ~ replaced by the digits of ``number``."""
    def step(state: Column, sign: Column) -> Column:
        digit = F.substring(number, state["at"], F.lit(1))
        other = F.translate(digit, "0123456789", "1234567890")
        return F.struct(F.concat(state["text"], F.when(sign == "#", digit).when(sign == "~", other).otherwise(sign)).alias("text"),
                        (state["at"] + sign.isin("#", "~").cast("int")).alias("at"))

    return F.aggregate(F.split(form, ""), F.struct(F.lit("").alias("text"), F.lit(1).alias("at")), step, lambda s: s["text"])


def examples(seeds: DataFrame) -> DataFrame:
    """Proposals with a known answer, as the generators see them: the columns of ``matches``, ``label``
    and ``seed``, which all forms of one address or number share.

    ``seeds`` are addresses and numbers as ``made_up`` gives them."""
    ways = [F.struct(F.lit(kind).alias("kind"), F.lit(label).alias("label"), F.lit(form).alias("form"))
            for label, forms in ((1, LOOSE), (0, HARMLESS)) for kind, every in forms.items() for form in every]
    number = digits(F.col("found"))
    number = F.when(F.col("kind") == "phone", F.concat(F.right(number, F.lit(10)), number)).otherwise(number)
    written = F.when(F.col("kind") == "email", F.regexp_replace("found", F.lit(ADDRESS), F.col("w.form"))).otherwise(filled(F.col("w.form"), number))
    # The text around a match stays, without further numbers or addresses.
    around = lambda c: F.regexp_replace(c, r"[0-9@+(\[]", "")
    texts = (seeds.select("*", F.explode(F.filter(F.array(*ways), lambda w: w["kind"] == F.col("kind"))).alias("w"))
             .select(F.struct(F.xxhash64("kind", "found").alias("seed"), "w.label", "w.form").alias("id"),
                     F.concat(around("before"), written, around("after")).alias("text")))
    found = matches(texts, "id", "text").where(F.col("source").startswith("generous:"))
    return found.withColumn("label", F.col("id.label").cast("double")).withColumn("seed", F.col("id.seed"))


def add_proposals(spans: DataFrame) -> DataFrame:
    """The proposals that the trees take for personal data and that overlap no strict match:
    id, text_key, kind, start, end."""
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features").transform
    known = spans.where(F.col("kind").isin("email", "phone", "card"))
    # A sample by hash, so that reruns agree.
    share = min(1, SEEDS / max(known.count(), 1))
    known = known.where(F.pmod(F.xxhash64(F.lit("draw"), "id", "start"), F.lit(1_000_000)) < int(1_000_000 * share))
    seeds = known.select("kind", "found", "before", "after").unionByName(made_up(spans.sparkSession))
    sample = shared_table(with_features(examples(seeds)).select("seed", "label", *FEATURES), "examples")
    # A third is held back for the thresholds, with all forms of one address or number together.
    learned, held = assemble(sample.where("pmod(seed, 3) > 0")), assemble(sample.where("pmod(seed, 3) = 0"))
    trees = GBTClassifier(maxIter=12, maxDepth=4, maxBins=32, seed=1).fit(learned)
    score = F.floor(vector_to_array("probability")[1] * 100)
    # At most 101 scores for each of two kinds.
    scored = (trees.transform(held).groupBy("is_email", score.alias("score"))
              .agg(F.sum("label").alias("right"), F.count(F.lit(1)).alias("n")).orderBy(F.desc("score")).collect())
    limits = {0.0: 101, 1.0: 101}
    for is_email in limits:
        right = n = 0
        for r in (r for r in scored if r["is_email"] == is_email):
            right, n = right + r["right"], n + r["n"]
            if right >= PRECISION * n:
                limits[is_email] = r["score"]
    limit = F.when(F.col("is_email") == 1, limits[1.0]).otherwise(limits[0.0])
    kind = F.when(F.col("is_email") == 1, "email").when((F.col("n_digits") >= 15) & (F.col("luhn") == 1), "card").otherwise("phone")
    proposals = assemble(with_features(spans.where(F.col("source").startswith("generous:") & ~F.col("overlaps"))))
    taken = trees.transform(proposals).where(score >= limit)
    return taken.select("id", "text_key", kind.alias("kind"), "start", "end")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document: the id, n_<kind> and ``strict`` (the strict matches), ``spans`` (with
    those added). Both are arrays of (kind, start, end), by kind as in KINDS and then by start."""
    spans = matches(docs, id_col, text_col).withColumn("kind", strict_kind())
    # Strict matches before and after, in the order of their starts, tell whether one overlaps.
    order = Window.partitionBy("id", "text_key").orderBy("start")
    strict_end, strict_start = F.when(F.col("kind").isNotNull(), F.col("end")), F.when(F.col("kind").isNotNull(), F.col("start"))
    left = F.max(strict_end).over(order.rangeBetween(Window.unboundedPreceding, 0)) > F.col("start")
    right = F.min(strict_start).over(order.rangeBetween(0, Window.unboundedFollowing)) < F.col("end")
    spans = spans.withColumn("overlaps", F.coalesce(left, F.lit(False)) | F.coalesce(right, F.lit(False)))
    spans = shared_table(spans, "spans")
    # Every document has a row here, with or without a kind.
    rows = spans.select("id", "text_key", "kind", "start", "end", F.lit(True).alias("strict")).unionByName(
        add_proposals(spans).withColumn("strict", F.lit(False)))
    rank = F.array_position(F.lit(KINDS), F.col("kind"))
    span = F.when(F.col("kind").isNotNull(), F.struct(rank.alias("rank"), "start", "end", "kind", "strict"))
    found = rows.groupBy("id", "text_key").agg(F.array_sort(F.collect_set(span)).alias("all"))
    short = lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    strict = F.filter("all", lambda s: s["strict"])
    return found.select(
        F.col("id").alias(id_col),
        *[F.size(F.array_remove(F.transform(strict, lambda s: s["kind"] == k), False)).cast("long").alias(f"n_{k}") for k in KINDS],
        F.transform(strict, short).alias("strict"), F.transform("all", short).alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with every span (kind, start, end) replaced by its kind in brackets. Where spans overlap,
    all characters of any of them go."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at"))

    def step(state: Column, s: Column) -> Column:
        before = F.substring(text, (state["at"] + 1).cast("int"), F.greatest(s["start"] - state["at"], F.lit(0)).cast("int"))
        name = F.when(s["end"] > state["at"], F.concat(F.lit("["), s["kind"], F.lit("]"))).otherwise("")
        return F.struct(F.concat(state["done"], before, name).alias("done"), F.greatest(s["end"], state["at"]).cast("long").alias("at"))

    return F.aggregate(ordered, start, step, lambda s: F.concat(s["done"], F.substring(text, (s["at"] + 1).cast("int"), F.length(text))))


def documents_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data in every document. Spans are written as kind:start:end, joined by commas."""
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", *[f"n_{k}" for k in KINDS], F.sha2(written("strict"), 256).alias("base_sha256"),
                        written("spans").alias("spans"))
